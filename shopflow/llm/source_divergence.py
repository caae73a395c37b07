"""Audit how the word use of each source departs from that of its language and of other sources.

Two reports per source: its distance from every other source of the language, summed over all
common terms, and the terms that it uses more than the language does, most striking first.

A term's excess rises with its count in the source and falls with its count in the language.
So a term that ``k`` others beat on both counts, and by name on a tie, cannot be among the
first ``k``. Partitions keep the terms that fewer than ``k`` others beat (a dominance
skyband), which are few; these are merged and ranked exactly.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.frames import texts_in_small_batches
from shopflow.session import checkpoint_root

MIN_DOCS = 30
TOP = 50
SCALE = 1_000_000_000
SMOOTHING = 5
# A term is a run of ASCII letters and of characters beyond ASCII. On the bytes of a text,
# A-Z become lower case and every other ASCII character a space.
LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
HELD = 200_000  # terms that a task counts before it hands them on
SLICE = 4_000  # terms of a language that one task compares, about
CELLS = 2_000_000  # sources x terms compared at a time
COUNTS = "lang string, source string, term binary, times long, docs long"


def audit_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP, text_col: str = "text",
                  lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """(lang, source, part, item, value, rank) for every (lang, source) that occurs.

    Terms in at least ``min_docs`` documents of a language are kept for it. A source's share of
    a term is ``1 + floor(SCALE * (count + 5) / (all its counts + 5 * kept terms))``, and
    likewise the language's. Part ``pair``: ``item`` is another source of the language,
    ``value`` the sum of the shares' differences over all kept terms. Part ``term``: ``item`` is a
    term that the source uses more than the language, ``value`` the excess; ``top`` at most. Ranks
    follow the value, falling, then the item's UTF-8 bytes.

    Null texts, languages and sources count as ''. A language without kept terms has pairs of
    value 0 and no terms; a source that is alone in its language has no pairs. Repeated rows
    count each time. Other columns are not looked at, and an empty table gives no rows.
    """
    checkpoint_root(docs.sparkSession)
    texts_in_small_batches(docs)
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in (
        (lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = (named.withColumn("text", F.col("text").cast("binary")).mapInPandas(_count_terms, COUNTS)
              .groupBy("lang", "source", "term").agg(F.sum("times").alias("times"), F.sum("docs").alias("docs")).checkpoint())
    kept = (counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("times").alias("lang_times"))
            .where(F.col("docs") >= min_docs).drop("docs"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_times").alias("lang_total"))
    cells = counts.drop("docs").join(kept, ["lang", "term"]).checkpoint()
    totals = cells.groupBy("lang", "source").agg(F.sum("times").alias("total"))
    groups = (named.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
              .na.fill(0, ["total", "terms", "lang_total"]).checkpoint())
    shares = (cells.join(groups, ["lang", "source"])
              .select("lang", "source", "term", "times", "lang_times", "terms",
                      _share("times", "total").alias("p"), _share("lang_times", "lang_total").alias("q")))
    return _pairs(groups, shares).unionByName(_terms(shares, top))


def _share(count: str, total: str) -> Column:
    """Whole numbers of up to 38 digits, so that no count is too large to be exact."""
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    part, whole = wide(count) + SMOOTHING, wide(total) + SMOOTHING * wide("terms")
    return F.call_function("div", F.lit(SCALE).cast("decimal(10,0)") * part, whole) + 1


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences and documents of each term, added up within a task as far as memory allows."""
    found: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            times, docs = found.setdefault((lang, source), (Counter(), Counter()))
            here = Counter(text.translate(LETTERS).split())
            times.update(here)
            docs.update(here.keys())
        if sum(len(times) for times, _ in found.values()) > HELD:
            yield from _counted(found)
            found.clear()
    yield from _counted(found)


def _counted(found: dict) -> Iterator[pd.DataFrame]:
    for (lang, source), (times, docs) in found.items():
        if times:
            yield pd.DataFrame({"lang": lang, "source": source, "term": list(times), "times": list(times.values()),
                                "docs": [docs[t] for t in times]})


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.col("item").cast("binary"))
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", F.col("value").cast("long").alias("value"),
                       F.row_number().over(best).alias("rank"))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Distances between the sources of each language.

    The terms of a language are dealt into slices. A slice holds the shares of all sources as
    a matrix and gives one partial sum per pair, however many terms it has.
    """
    last = F.floor(F.col("terms") / SLICE).cast("int")
    rest = _share("none", "total")  # the share of a term that a source does not use
    known = (groups.withColumn("none", F.lit(0)).where("terms > 0")
             .select("lang", F.explode(F.sequence(F.lit(0), last)).alias("slice"), "source",
                     F.lit(None).cast("binary").alias("term"), rest.cast("long").alias("p")))
    used = shares.select("lang", F.pmod(F.xxhash64("term"), last + 1).cast("int").alias("slice"), "source", "term",
                         F.col("p").cast("long").alias("p"))
    sums = (known.unionByName(used).groupBy("lang", "slice")
            .applyInPandas(_distances, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    # Every pair has a row, also where a language has no kept terms.
    other = groups.select("lang", F.col("source").alias("item"))
    every = groups.select("lang", "source").join(other, "lang").where("source <> item")
    return _ranked(every.join(sums, ["lang", "source", "item"], "left").na.fill(0, ["value"]), "pair")


def _distances(rows: pd.DataFrame) -> pd.DataFrame:
    unused = rows[rows["term"].isna()].sort_values("source")
    used = rows[rows["term"].notna()]
    names, rest = unused["source"].to_numpy(), unused["p"].to_numpy(np.int64)
    row, (column, terms) = np.searchsorted(names, used["source"]), pd.factorize(used["term"])
    total, share = np.zeros((len(names), len(names)), np.int64), used["p"].to_numpy(np.int64)
    width = max(1, CELLS // max(1, len(names)))
    for start in range(0, len(terms), width):
        here = (column >= start) & (column < start + width)
        table = np.repeat(rest[:, None], min(width, len(terms) - start), axis=1)
        table[row[here], column[here] - start] = share[here]
        for k in range(len(names)):
            total[k] += np.abs(table - table[k]).sum(axis=1)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool)) if len(terms) else (np.zeros(0, int),) * 2
    return pd.DataFrame({"lang": rows["lang"].iloc[0], "source": names[one], "item": names[other], "value": total[one, other]})


def _terms(shares: DataFrame, top: int) -> DataFrame:
    """The terms with the largest excess over the language, from merged skybands."""
    over = shares.where("p > q").select("lang", "source", "term", "times", "lang_times", (F.col("p") - F.col("q")).cast("long").alias("value"))

    def of_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bands: dict[tuple[str, str], pd.DataFrame] = {}
        for batch in batches:
            for key, rows in batch.groupby(["lang", "source"], sort=False):
                bands[key] = skyband(pd.concat([bands[key], rows]) if key in bands else rows, top)
        yield from bands.values()

    merged = (over.mapInPandas(of_partition, over.schema).groupBy("lang", "source")
              .applyInPandas(lambda rows: skyband(rows, top), over.schema))
    return _ranked(merged.withColumn("item", F.col("term").cast("string")), "term").where(F.col("rank") <= top)


def skyband(rows: pd.DataFrame, k: int, block: int = 256) -> pd.DataFrame:
    """The rows that fewer than ``k`` others dominate: ``times`` as high, ``lang_times`` as low, ``term`` earlier."""
    name = rows["term"].rank(method="first").to_numpy(np.int64)
    high, low = rows["times"].to_numpy(np.int64), rows["lang_times"].to_numpy(np.int64)
    order = np.lexsort((name, low, -high))  # whoever dominates a row comes before it
    low, name, kept = low[order], name[order], np.zeros(0, np.int64)
    for start in range(0, len(order), block):
        here = np.arange(start, min(start + block, len(order)))
        # Rows that are out already need not be asked: what they dominate, those that beat them do too.
        before = np.concatenate([kept, here])
        beats = (low[before] <= low[here, None]) & (name[before] < name[here, None]) & (before < here[:, None])
        kept = np.concatenate([kept, here[beats.sum(axis=1) < k]])
    return rows.iloc[order[kept]]
