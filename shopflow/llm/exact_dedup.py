"""Find texts that are equal but for the case of A-Z, with counting quotient filters.

Each partition packs the 64-bit fingerprints of its texts into a counting quotient filter:
the leading bits (quotient) name a slot, which holds the sorted remainders with their
counts. Filters merge slot by slot without loss, so a fingerprint's total count is exact,
and hot texts reach a slot as one entry per partition. Only texts whose fingerprint counts
more than one are compared byte for byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import free_name
from shopflow.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SLOT_SIZE = 16_384
FILTER = "quotient long, remainders array<long>, counts array<long>"


def find_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      slot_size: int = SLOT_SIZE) -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id stays. A null text counts as empty. A null
    id never wins over another; a group with null ids alone has a null ``keep_id`` and its
    rows are kept. Rows that repeat an id and its text count one by one and are kept or
    dropped alike. ``slot_size`` is the number of fingerprints that a filter slot is laid out for.
    """
    checkpoint_root(docs.sparkSession)
    texts = (docs.select(F.col(id_col).alias("id"), _normalised(text_col).alias("bytes"))
             .withColumn("text_sha256", F.sha2("bytes", 256)))
    digests = texts.select("id", "text_sha256").checkpoint()
    bits = max(0, int(np.ceil(np.log2(max(1, digests.count() / slot_size)))))
    repeated = repeated_fingerprints(digests.select(F.xxhash64("text_sha256").alias("f")), bits)

    # Byte verification: grouping on the bytes themselves merges true copies only.
    groups = (texts.withColumn("f", F.xxhash64("text_sha256")).join(repeated, "f", "left_semi")
              .groupBy("text_sha256", "bytes").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1").drop("bytes"))
    alone = F.col("group_size").isNull()
    return (digests.join(groups, "text_sha256", "left")
            .select(F.col("id").alias(id_col),
                    F.when(alone, F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    (alone | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that :func:`find_exact_copies` does not keep."""
    mark = free_name(docs, "dropped_id")
    dropped = (find_exact_copies(docs, id_col, text_col).where(~F.col("kept"))
               .select(F.col(id_col).alias(mark), F.col("text_sha256").alias(f"{mark}_sha")).distinct())
    same = (docs[id_col].eqNullSafe(dropped[mark])
            & (F.sha2(_normalised(docs[text_col]), 256) == dropped[f"{mark}_sha"]))
    return docs.join(dropped, same, "left_anti")


def repeated_fingerprints(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """The values of the one long column that occur more than once, as column ``f``."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = [np.unique(b.iloc[:, 0].to_numpy(np.int64), return_counts=True) for b in batches]
        if seen:
            yield _slots(*_merged([v for v, _ in seen], [n for _, n in seen]), quotient_bits)

    def merge(slot: pd.DataFrame) -> pd.DataFrame:
        remainders, counts = _merged(list(slot["remainders"]), list(slot["counts"]))
        high = int(slot["quotient"].iloc[0]) << (64 - quotient_bits) if quotient_bits else 0
        return pd.DataFrame({"f": _signed(remainders[counts > 1].astype(np.uint64) | np.uint64(high))})

    return fingerprints.mapInPandas(build, FILTER).groupBy("quotient").applyInPandas(merge, "f long")


def _normalised(text: str | Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _merged(values: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs: each value once, in order, with the sum of its counts."""
    value, at = np.unique(np.concatenate(values), return_inverse=True)
    total = np.zeros(len(value), np.int64)
    np.add.at(total, at, np.concatenate(counts))
    return value, total


def _slots(values: np.ndarray, counts: np.ndarray, quotient_bits: int) -> pd.DataFrame:
    """Lay out values as a filter: one row per occupied slot, remainders in order."""
    order = np.argsort(values.view(np.uint64))
    unsigned, counts = values.view(np.uint64)[order], counts[order]
    shift = np.uint64(64 - quotient_bits)
    quotient = unsigned >> shift if quotient_bits else np.zeros(len(unsigned), np.uint64)
    remainder = unsigned & ((np.uint64(1) << shift) - np.uint64(1)) if quotient_bits else unsigned
    slots, starts = np.unique(quotient, return_index=True)
    return pd.DataFrame({"quotient": slots.astype(np.int64),
                         "remainders": np.split(_signed(remainder), starts[1:]),
                         "counts": np.split(counts, starts[1:])})
