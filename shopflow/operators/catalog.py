"""The product catalogue derived from browsing, and product naming.

Seven product event types can name a product and its page. One scan assigns each
event its type's priority; the catalogue keeps, per product, the sighting with the
smallest (priority, time, event id) via a ``min`` over a struct, an aggregate that
combines map-side, so a product seen by a hot crawler never gathers into one task.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F

from shopflow.functions.lookups import PRODUCT_EVENT_PRIORITY
from shopflow.functions.text import title_case

CATALOG_COLUMNS = ["product_id", "ip", "url"]

# The page parser runs in Python workers; shipping this module's functions by
# value lets them run where the package itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _present(col: Column) -> Column:
    return col.isNotNull() & (col != F.lit(""))


def product_candidates(events: DataFrame, priorities: list[str] = PRODUCT_EVENT_PRIORITY) -> DataFrame:
    """Every product event with a product id and page URL, with its type's priority.
    Types 1-6 use product_id (else viewing_product_id) and current_url; the last
    type uses viewing_product_id and referrer_url."""
    prio = F.array_position(F.array(*[F.lit(p) for p in priorities]), F.col("collection"))
    last = len(priorities)
    pid = (F.when(prio == last, F.col("viewing_product_id"))
           .when(_present(F.col("product_id")), F.col("product_id"))
           .otherwise(F.col("viewing_product_id")))
    url = F.when(prio == last, F.col("referrer_url")).otherwise(F.col("current_url"))
    picked = events.where(F.col("collection").isin(*priorities)).select(
        prio.cast("long").alias("priority"), pid.alias("product_id"), "ip", url.alias("url"),
        "time_stamp", F.col("_id").alias("event_id"))
    return picked.where(_present(F.col("product_id")) & _present(F.col("url")))


def build_product_catalog(candidates: DataFrame) -> DataFrame:
    """One row per product: ip and url of its first sighting by priority, time, id."""
    first = F.min(F.struct("priority", "time_stamp", "event_id", "ip", "url"))
    return (candidates.groupBy("product_id").agg(first.alias("_f"))
            .select("product_id", F.col("_f.ip").alias("ip"), F.col("_f.url").alias("url")))


def url_last_segment(url: Column) -> Column:
    """Last segment of a URL's path: scheme, host, query, fragment and the last
    segment's ';params' removed; nothing percent-decoded."""
    no_scheme = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.\-]*:", "")
    no_host = F.regexp_replace(no_scheme, r"^//[^/?#]*", "")
    path = F.regexp_extract(no_host, r"^[^?#]*", 0)
    segment = F.substring_index(path, "/", -1)
    return F.substring_index(segment, ";", 1)


def name_from_url(url: Column) -> Column:
    """Product name from the URL's last path segment: '.html' and '.htm' removed,
    hyphens to spaces, stripped, title-cased when longer than 3 characters."""
    seg = F.replace(F.replace(url_last_segment(url), F.lit(".html"), F.lit("")), F.lit(".htm"), F.lit(""))
    text = F.regexp_replace(F.regexp_replace(seg, "-", " "), r"(?U)^\s+|\s+\z", "")
    return F.when(F.length(text) > 3, title_case(text))


def name_products_from_urls(catalog: DataFrame) -> DataFrame:
    return catalog.select(*CATALOG_COLUMNS, name_from_url(F.col("url")).alias("product_name"))


def _pct(part: Column, total: Column) -> Column:
    exact = part.cast("decimal(38,0)") * 100 / total.cast("decimal(38,0)")
    return F.when(total > 0, F.round(exact, 1).cast("double"))


def name_coverage(named: DataFrame) -> DataFrame:
    """One row: products, named and unnamed counts, with percentages to 1 decimal."""
    agg = named.agg(F.count(F.lit(1)).alias("total"), F.count("product_name").alias("named"))
    unnamed = F.col("total") - F.col("named")
    return agg.select("total", "named", unnamed.alias("unnamed"),
                      _pct(F.col("named"), F.col("total")).alias("named_pct"),
                      _pct(unnamed, F.col("total")).alias("unnamed_pct"))


def pending_products(catalog: DataFrame, done: DataFrame) -> DataFrame:
    """Catalogue products whose id has no record of work done (any outcome)."""
    return catalog.select(*CATALOG_COLUMNS).join(done.select("product_id"), "product_id", "left_anti")


class _NameParser(HTMLParser):
    """Collects the text nodes of the first h1 and of the title.

    A text node ends where a tag or comment stands, not at a lone "<"; inside a title or
    textarea, tags are text too.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.h1_depth = 0
        self.h1_seen = False
        self.h1_done = False
        self.h1_parts: list[str] = []
        self.in_title = False
        self.title_seen = False
        self.title_done = False
        self.title_parts: list[str] = []
        self.text: list[str] = []
        self.plain: str | None = None

    def end_text(self):
        node, self.text = "".join(self.text).strip(), []
        if self.h1_depth > 0 and not self.h1_done:
            self.h1_parts.append(node)
        if self.in_title:
            self.title_parts.append(node)

    def close(self):
        super().close()
        self.end_text()

    def handle_comment(self, data):
        if self.plain:
            self.text.append(f"<!--{data}-->")
        else:
            self.end_text()

    def handle_starttag(self, tag, attrs):
        if self.plain:
            self.text.append(self.get_starttag_text())
            return
        self.end_text()
        if tag in ("title", "textarea"):
            self.plain = tag
        if tag == "h1" and not self.h1_done:
            self.h1_seen = True
            self.h1_depth += 1
        elif tag == "title" and not self.title_done:
            self.title_seen = True
            self.in_title = True

    def handle_endtag(self, tag):
        if self.plain and tag != self.plain:
            self.text.append(f"</{tag}>")
            return
        self.plain = None
        self.end_text()
        if tag == "h1" and self.h1_depth > 0:
            self.h1_depth -= 1
            if self.h1_depth == 0:
                self.h1_done = True
        elif tag == "title" and self.in_title:
            self.in_title = False
            self.title_done = True

    def handle_data(self, data):
        self.text.append(data)


def name_from_html(page: str | None) -> str | None:
    """First h1's text nodes stripped and joined; else the title before '|'."""
    if page is None:
        return None
    parser = _NameParser()
    try:
        parser.feed(page)
        parser.close()
    except Exception:
        return None
    if parser.h1_seen:
        return "".join(parser.h1_parts)
    if parser.title_seen:
        title = "".join(parser.title_parts).strip()
        return title.split("|", 1)[0].strip()
    return None


def _name_batches(batches):
    for pdf in batches:
        ok = (pdf["http_status"] == 200) & pdf["html"].notna()
        names = [name_from_html(h) if good else None for h, good in zip(pdf["html"], ok)]
        out = pdf.drop(columns=["html", "http_status"])
        out["product_name"] = pd.Series(names, index=pdf.index, dtype="object")
        yield out


def product_names_from_html(pages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Name each fetched page (status 200 with a body) with the stdlib HTML parser,
    run in Arrow batches on the executors. Other rows get a null name."""
    keep = keep or ["product_id", "url", "fetched_at"]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.select(*keep).schema.fields)
    return pages.select(*keep, "http_status", "html").mapInPandas(
        _name_batches, schema=f"{schema}, product_name string")


def latest_pages(pages: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with http_status and html of their latest fetch (greatest fetched_at, then url).

    ``pages`` is a table as read from files. The choice is made without the page text, which is
    then read for the chosen rows alone, found by file and row number. Targets never fetched
    are left out.
    """
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    fetches = pages.select("product_id", F.struct("fetched_at", "url", place.alias("place")).alias("fetch"))
    chosen = (fetches.join(targets.select("product_id").distinct(), "product_id", "left_semi")
              .groupBy("product_id").agg(F.max("fetch").alias("fetch"))
              .select("product_id", "fetch.place.file", "fetch.place.row"))
    texts = pages.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), "http_status", "html")
    return targets.join(chosen, "product_id").join(texts, ["file", "row"]).drop("file", "row")
