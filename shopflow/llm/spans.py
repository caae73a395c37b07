"""Find, name and blank out stretches of text by patterns, in built-in expressions alone.

Positions count code points from 0; ends are exclusive. Patterns should use possessive
quantifiers (``++``, ``*+``): those match without recursion, however long the text is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import attach, free_name, with_text

OPEN, CLOSE, OTHER = "\x01", "\x02", "\x03"


def find_spans(text: Column, pattern: str | Column, gate: str | None = None) -> Column:
    """Array of (start, end, match) of the leftmost non-overlapping matches in ``text``.

    ``gate`` is a string that every match holds; texts without it are not searched. The
    matches are marked with control characters and cut there, in time linear in the text.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    # Marks that the text holds already would be taken for ours; no pattern matches them.
    clean = F.when(F.contains(text, F.lit(OPEN)) | F.contains(text, F.lit(CLOSE)),
                   F.translate(text, OPEN + CLOSE, OTHER + OTHER)).otherwise(text)
    pieces = F.split(F.regexp_replace(clean, pattern, F.lit(f"{OPEN}$0{CLOSE}")), OPEN)
    cut = F.transform(pieces, lambda p: F.struct(
        F.length(p).alias("size"), F.substring_index(p, CLOSE, 1).alias("match")))
    none = F.array().cast("array<struct<start:int,end:int,match:string>>")
    state = lambda at, found: F.struct(at.alias("at"), found.alias("found"))
    # The first piece precedes all matches; each other one is a match, a mark and what follows.
    placed = F.aggregate(
        cut, state(F.lit(-1), none),
        lambda a, p: F.when(a["at"] < 0, state(p["size"], a["found"])).otherwise(state(
            a["at"] + p["size"] - 1, F.array_append(a["found"], F.struct(
                a["at"].alias("start"), (a["at"] + F.length(p["match"])).alias("end"), p["match"].alias("match"))))),
        lambda a: a["found"])
    if gate:
        return F.when(F.contains(text, F.lit(gate)), placed).otherwise(none)
    return F.when(text.isNotNull(), placed).otherwise(none)


def of_kind(kind: str, rank: int, found: Column, valid=None) -> Column:
    """Array of (rank, kind, start, end) of the found spans whose match is ``valid``."""
    if valid is not None:
        found = F.filter(found, lambda s: valid(s["match"]))
    return F.transform(found, lambda s: F.struct(F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                                                 s["start"].alias("start"), s["end"].alias("end")))


def joined(spans: Column) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def blank_out(docs: DataFrame, found: DataFrame, id_col: str, text_col: str, spans: str, label) -> DataFrame:
    """``docs`` with each span of ``found`` (id, version, ``spans``) replaced by ``label(kind)``.

    Of overlapping spans the first one's label stands for the whole stretch.
    """
    mark = free_name(docs, "spans")
    both = attach(docs, found.select("id", "version", F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"], s["end"], s["kind"]))).alias("spans")), id_col, text_col, mark)
    text, found = F.col(text_col), F.col(mark)["spans"]
    state = lambda out, at: F.struct(out.alias("out"), at.alias("at"))
    masked = F.aggregate(
        found, state(F.array().cast("array<string>"), F.lit(0)),
        lambda a, s: state(
            F.when(s["start"] >= a["at"], F.concat(a["out"], F.array(
                F.substring(text, a["at"] + 1, s["start"] - a["at"]), label(s["kind"])))).otherwise(a["out"]),
            F.greatest(a["at"], s["end"])),
        lambda a: F.concat(F.array_join(a["out"], ""), F.substring(text, a["at"] + 1, F.length(text))))
    return with_text(both, text_col, F.when(F.size(found) > 0, masked).otherwise(text)).drop(mark)
