"""Find runs of consecutive text parts (lines, sentences) that stand in a corpus more than once.

Runs of ``span`` parts, or of more where those are short, are hashed; a run's first occurrence, by document id and
position, stays, and all later ones are covered. Covered runs of a document overlap, so
they are merged into stretches, and the text is put together from what lies between.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.frames import attach, free_name, identified, texts_in_small_batches, with_text
from shopflow.session import checkpoint_root

BLANK = " \t\r\n\f\x0b"


def drop_later_runs(docs: DataFrame, parts: Column, glue: str, span: int, min_chars: int,
                    id_col: str, text_col: str) -> DataFrame:
    """``docs`` without repeated runs, plus ``n_removed``, the number of parts taken out.

    ``parts`` cuts the text column into parts that, joined with ``glue``, give it back. A run
    has ``span`` parts, and as many more as it takes to have ``min_chars`` characters.
    """
    checkpoint_root(docs.sparkSession)
    texts = identified(docs, id_col, text_col)
    # Where no two texts share an id, the hash that tells them apart need not go through the shuffles.
    alone = texts.groupBy("id").agg(F.min("version").alias("a"), F.max("version").alias("b")).where("a <> b").isEmpty()
    texts = texts.withColumn("version", F.lit(0)) if alone else texts
    kept = _gaps(_later_runs(_runs(texts, parts, text_col, span, min_chars)))
    kept = kept.drop("version") if alone else kept
    mark, whole, rest = (free_name(docs, n) for n in ("kept_parts", "all_parts", "rest"))
    # Texts are cut a second time, but only those that lose something.
    both = attach(docs, kept, id_col, text_col, mark).withColumn(whole, F.when(F.col(mark).isNotNull(), parts))
    gaps, tail = F.col(mark)["gaps"], F.col(mark)["tail"]
    left = F.concat(F.flatten(F.transform(gaps, lambda g: F.slice(whole, g["first"] + 1, g["size"]))),
                    F.slice(whole, tail + 1, F.greatest(F.size(whole) - tail, F.lit(0))))
    both = (both.withColumn(rest, left)
            .withColumn("n_removed", F.when(F.col(text_col).isNotNull(), F.coalesce(
                F.when(F.col(rest).isNotNull(), F.size(whole) - F.size(rest)), F.lit(0)).cast("long"))))
    return with_text(both, text_col, F.when(F.col(rest).isNull(), F.col(text_col))
                     .otherwise(F.array_join(rest, glue))).drop(mark, whole, rest)


def _runs(docs: DataFrame, parts: Column, text_col: str, span: int, min_chars: int) -> DataFrame:
    """One row per run: (id, version, key1, key2, first, last), positions counted in parts.

    The two keys are 96 bits of hash, enough to tell a million million runs apart.
    """
    units = F.transform(parts, lambda p, i: F.struct(
        i.alias("at"), F.xxhash64(F.btrim(p, F.lit(BLANK))).alias("h"), F.length(F.btrim(p, F.lit(BLANK))).alias("n")))
    docs = docs.where("text is not null").withColumnRenamed("text", text_col).select(
        "id", "version", F.filter(units, lambda u: u["n"] > 0).alias("units"))
    if min_chars > span:
        return _reaching_runs(docs, span, min_chars)
    # Each part has a character at least, so all runs have the same number of parts.
    # Each part beside those that follow it: one row per run.
    follow = [F.slice("units", k + 1, F.size("units") - (span - 1)).alias(f"u{k}") for k in range(span)]
    runs = docs.select("id", "version", F.inline(F.when(F.size("units") >= span, F.arrays_zip(*follow))))
    hashes = [F.col(f"u{k}.h") for k in range(span)]
    return (runs.select("id", "version", F.xxhash64(*hashes).alias("key1"), 
                        F.shiftright(F.xxhash64(F.lit(span), *hashes[::-1]), 32).cast("int").alias("key2"),
                    F.col("u0.at").alias("first"), F.col(f"u{span - 1}.at").alias("last")))


def _reaching_runs(docs: DataFrame, span: int, min_chars: int) -> DataFrame:
    """The shortest runs with enough parts and characters, from each part on and up to each part."""
    @F.pandas_udf("key1 array<long>, key2 array<int>, start array<int>, stop array<int>")
    def find(hashes: pd.Series, chars: pd.Series) -> pd.DataFrame:
        rows = [_shortest_runs(h, n, span, min_chars) for h, n in zip(hashes, chars)]
        return pd.DataFrame(rows, columns=["key1", "key2", "start", "stop"])

    # Documents with too few parts are sent too: a filter here would cut all texts twice.
    texts_in_small_batches(docs)
    docs = docs.select("id", "version", F.col("units.at").alias("at"), find("units.h", "units.n").alias("runs"))
    runs = docs.select("id", "version", "at", F.inline(F.arrays_zip("runs.key1", "runs.key2", "runs.start", "runs.stop")))
    return runs.select("id", "version", "key1", "key2", F.get("at", "start").alias("first"), F.get("at", F.col("stop") - 1).alias("last"))


def _shortest_runs(hashes: np.ndarray, chars: np.ndarray, span: int, min_chars: int) -> tuple:
    """Two keys, the start and the end (exclusive) of each run, as arrays."""
    size = len(chars)
    total, at = np.concatenate([[0], np.cumsum(chars, dtype=np.int64)]), np.arange(size + 1)
    stop = np.maximum(np.searchsorted(total, total + min_chars, side="left"), at + span)
    start = np.minimum(np.searchsorted(total, total - min_chars, side="right") - 1, at - span)
    # A run that is the shortest both ways is taken once.
    runs = np.unique(np.concatenate([(at * (size + 1) + stop)[stop <= size], (start * (size + 1) + at)[start >= 0]]))
    start, stop = runs // (size + 1), runs % (size + 1)
    data = np.asarray(hashes, np.int64).tobytes()
    keys = np.frombuffer(b"".join(hashlib.blake2b(data[8 * a:8 * b], digest_size=16).digest()
                                  for a, b in zip(start.tolist(), stop.tolist())), np.int64)
    return keys[::2], (keys[1::2] >> 32).astype(np.int32), start.astype(np.int32), stop.astype(np.int32)


def _later_runs(runs: DataFrame) -> DataFrame:
    """(id, version, first, last) of every run but the first with its content.

    A run that overlaps its own first occurrence covers only what lies after that.
    """
    # Written out, so that the join below is dealt anew: a run that occurs very often is then
    # spread over several tasks.
    first = (runs.groupBy("key1", "key2")
             .agg(F.min(F.struct("id", "version", "first", "last")).alias("origin"), F.count("*").alias("times"))
             .where("times > 1").drop("times").checkpoint())
    here = F.col("id").eqNullSafe(F.col("origin.id")) & (F.col("version") == F.col("origin.version"))
    return (runs.join(first, ["key1", "key2"])
            .where(~(here & (F.col("first") == F.col("origin.first"))))
            .select("id", "version", F.when(here, F.greatest("first", F.col("origin.last") + 1))
                    .otherwise(F.col("first")).alias("first"), "last")
            .where("first <= last"))


def _gaps(covered: DataFrame) -> DataFrame:
    """Merge covered stretches: per document the parts between them, and where the tail starts."""
    before = Window.partitionBy("id", "version").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    return (covered.distinct()
            .withColumn("open", F.coalesce(F.max("last").over(before) + 1, F.lit(0)))
            .groupBy("id", "version")
            .agg(F.sort_array(F.collect_list(F.when(F.col("first") > F.col("open"), F.struct(
                F.col("open").alias("first"), (F.col("first") - F.col("open")).alias("size"))))).alias("gaps"),
                (F.max("last") + 1).alias("tail")))
