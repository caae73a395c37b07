"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_ROWS = 1_000


def identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, version, text): the id and a text hash, which together name a row's document.

    Rows that share an id but not a text stay apart; rows that repeat both are one
    document. Other columns are left out, so their names cannot clash.
    """
    return docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"),
                       F.col(text_col).alias("text"))


def attach(docs: DataFrame, found: DataFrame, id_col: str, text_col: str, name: str) -> DataFrame:
    """``docs`` plus a struct column ``name`` with the columns of ``found`` for the row's
    document (null where there is none). ``found`` has one row per (id, version), or per id if
    it has no version."""
    of_id, of_version = (free_name(docs, n) for n in ("id_of", "version_of"))
    single = "version" not in found.columns
    facts = found.select(F.col("id").alias(of_id), (F.lit(None) if single else F.col("version")).alias(of_version),
                         F.struct(*[c for c in found.columns if c not in ("id", "version")]).alias(name))
    same = docs[id_col].eqNullSafe(facts[of_id])
    same = same if single else same & (F.xxhash64(docs[text_col]) == facts[of_version])
    return docs.join(facts, same, "left").drop(of_id, of_version)


def texts_in_small_batches(docs: DataFrame) -> None:
    """Let Spark send at most ``BATCH_ROWS`` rows at a time to Python workers in this session.

    Texts can be long, and a worker holds a batch several times over.
    """
    conf, name = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(name)) <= BATCH_ROWS:
        conf.set(name, str(BATCH_ROWS))


def free_name(docs: DataFrame, base: str) -> str:
    """A column name that ``docs`` does not have yet, in any letter case."""
    taken = {c.lower() for c in docs.columns}
    while base.lower() in taken:
        base += "_"
    return base


def with_text(docs: DataFrame, text_col: str, text: Column) -> DataFrame:
    """``docs`` with a new text; a length column ``n_chars``, if there is one, follows it."""
    out = docs.withColumn(text_col, text)
    if "n_chars" in docs.columns and text_col != "n_chars":
        out = out.withColumn("n_chars", F.length(text_col).cast(docs.schema["n_chars"].dataType))
    return out
