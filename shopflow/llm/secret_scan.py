"""Find secrets in texts, and weaker traces of credentials where their parts stand together.

Keys and passwords of a known form are reported wherever they stand. A long random-looking
token, a user or client name, or an address proves nothing alone; each is reported only when
complementary parts of a credential, which do not overlap it, start within the same scope, a
stretch of ``scope`` characters to either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.frames import identified
from shopflow.llm.spans import blank_out, find_spans, of_kind
from shopflow.session import checkpoint_root

SCOPE = 200
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"[0-9a-f]{32,}+"
ACCOUNT = (r"""(?i)(?<![a-z0-9])(?:user(?:_?name|_?id)?|login|account|client_?id|access_?key_?id|key_?id)"""
           r"""["']?\x20*+[:=]\x20*+["']?[a-z0-9@._-]{3,}+""")
RANDOM = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
ENDPOINT = r"""(?i)https?://[^\s"'<>]++"""
# What each kind of span is within a credential.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret",
         "account": "identifier", "random": "secret", "endpoint": "endpoint"}
BASE = ("assign", "access", "hex")


def find_secrets(docs: DataFrame, scope: int = SCOPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document (id, version): ``base`` and ``spans``, arrays of (rank, kind, start, end).

    ``base`` has the kinds assign, access and hex; ``spans`` has them too, and linked weak
    parts: random (a token of 20 characters or more with both letter cases and digits) and
    account when an identifier and a secret meet, endpoint when it meets both. Both arrays
    are in order of start, then kind. A null text has no spans. ``version`` is a hash of the
    text; rows that repeat id and text are one document.
    """
    checkpoint_root(docs.sparkSession)
    text = F.col("text")
    base = F.concat(
        of_kind("assign", 0, find_spans(text, ASSIGN), lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 8),
        of_kind("access", 1, find_spans(text, ACCESS, "AKIA")),
        of_kind("hex", 2, find_spans(text, HEX)))
    seen = (identified(docs, id_col, text_col)
            .select("*", base.alias("base"), of_kind("account", 3, find_spans(text, ACCOUNT)).alias("accounts")))
    # Without an identifier nothing weak can be linked, so most texts are not searched for more.
    named = (F.size("accounts") > 0) | F.exists("base", lambda s: s["kind"] == "access")
    more = F.concat("accounts", of_kind("random", 4, find_spans(text, RANDOM), _mixed),
                    of_kind("endpoint", 5, find_spans(text, ENDPOINT, "://")))
    parts = (seen.select("id", "version", "base", F.when(named, more).otherwise(F.col("accounts")).alias("weak"))
             .dropDuplicates(["id", "version"]).checkpoint())
    return (parts.join(_linked(parts, scope).withColumnsRenamed({"id": "__id", "version": "__version"}),
                       F.col("id").eqNullSafe(F.col("__id")) & (F.col("version") == F.col("__version")), "left")
            .select("id", "version", _by_start(F.col("base")).alias("base"),
                    _by_start(F.when(F.col("linked").isNull(), F.col("base"))
                              .otherwise(F.concat("base", "linked"))).alias("spans")))


def mask_secrets(docs: DataFrame, scope: int = SCOPE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with every span of :func:`find_secrets` replaced by ``[secret]``."""
    return blank_out(docs, find_secrets(docs, scope, id_col, text_col), id_col, text_col, "spans",
                     lambda kind: F.lit("[secret]"))


def _mixed(token: Column) -> Column:
    return token.rlike("[a-z]") & token.rlike("[A-Z]") & token.rlike("[0-9]")


def _by_start(spans: Column) -> Column:
    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"])))
    return F.transform(order, lambda s: F.struct(s["rank"], s["kind"], s["start"], s["end"]))


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """(id, version, linked): the weak spans with complementary parts beside them.

    An interval join by merging: the starts and ends of a document's parts are sorted together.
    Going forward, the last start among the parts that have ended says how near the closest part
    before a span is; going backward, likewise for the parts after it. Parts that overlap a span
    are neither, so a part is never its own complement, and crowded texts take linear work.
    """
    role = F.element_at(F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair]), F.col("kind"))
    every = (parts.where(F.size("weak") > 0).select("id", "version", F.inline(F.concat("base", "weak"))).withColumn("role", role))
    edges = every.select("*", F.inline(F.array(*[F.struct(F.lit(at_start).alias("opens"), F.col(c).alias("at"))
                                                 for c, at_start in (("end", False), ("start", True))])))
    document = Window.partitionBy("id", "version")
    before = document.orderBy("at", "opens").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = document.orderBy(F.desc("at"), F.desc("opens")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    meets = {}
    for r in ("identifier", "secret"):
        of_role = lambda opens: F.when((F.col("role") == r) & (F.col("opens") == opens), F.col("start"))
        near = F.when(F.col("opens"), F.max(of_role(False)).over(before) >= F.col("start") - scope).otherwise(
            F.min(of_role(True)).over(after) <= F.col("start") + scope)
        meets[r] = F.coalesce(near, F.lit(False)) | (F.col("role") == r)
    met = (edges.select("*", *[m.alias(f"meets_{r}") for r, m in meets.items()]).where(~F.col("kind").isin(*BASE))
           .groupBy("id", "version", "rank", "kind", "start", "end")
           .agg(*[F.max(f"meets_{r}").alias(r) for r in meets]))
    return (met.where("identifier and secret")
            .groupBy("id", "version").agg(F.collect_list(F.struct("rank", "kind", "start", "end")).alias("linked")))
