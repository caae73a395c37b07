"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Meet in the middle: every distinct fingerprint is sent to all values within half the
allowed distance. Two fingerprints within the whole distance meet at one value at least,
so a shuffle on those values finds every link without comparing all pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.frames import free_name, texts_in_small_batches
from shopflow.operators.components import connected_components
from shopflow.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCK = 1 << 16  # shingles hashed at a time, so that a long text needs little memory


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id that can be reached over links of at most
    ``max_bits`` differing bits (an even number). Null, empty and blank texts have
    fingerprint zero, which links like any other. Rows with a null id take part in no
    link; their component is null. Repeated rows get the same result each.
    """
    if max_bits < 0 or max_bits % 2:
        raise ValueError("max_bits must be an even number, 0 or more")
    checkpoint_root(docs.sparkSession)
    texts_in_small_batches(docs)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([_simhash(t, shingle_words) for t in texts], dtype="int64")

    prints = docs.select(F.col(id_col).alias("id"), simhash(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
                         .alias("f")).checkpoint()
    # Copies share a fingerprint: from here on it stands for them, under their smallest id.
    distinct = prints.where("id is not null").groupBy("f").agg(F.min("id").alias("first_id"))
    roots = connected_components(_links(distinct, max_bits))
    found = (distinct.join(roots, distinct["first_id"] == roots["node"], "left")
             .select("f", F.coalesce("component", "first_id").alias("component_id")))
    return (prints.join(found, "f", "left")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: that with the smallest id.

    Rows with a null id stay.
    """
    mark = free_name(docs, "dropped_id")
    dropped = (near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
               .where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias(mark)).distinct())
    return docs.join(dropped, docs[id_col] == dropped[mark], "left_anti")


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """(left, right) ids of linked fingerprints, enough of them to connect each group.

    All fingerprints at one meeting value lie within ``max_bits`` of each other, so a chain
    through them in order stands for all their pairs.
    """
    masks = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    masks = F.array(*[F.lit(m - (1 << 64) if m >> 63 else m) for m in masks])
    variants = distinct.select("f", "first_id", F.explode(masks).alias("mask")).select(
        F.col("f").bitwiseXOR(F.col("mask")).alias("variant"), "f", "first_id")
    meeting = Window.partitionBy("variant").orderBy("f")
    return (variants.select("f", F.col("first_id").alias("left"), F.lag("first_id").over(meeting).alias("right"),
                            F.lag("f").over(meeting).alias("other"))
            .where(F.col("other").isNotNull() & (F.bit_count(F.col("f").bitwiseXOR(F.col("other"))) <= max_bits))
            .select("left", "right").distinct())


def _simhash(text: bytes, width: int) -> int:
    """Bits that are set in over half the XXH64 hashes of the text's word shingles.

    On bytes, lower() and split() treat ASCII letters and white space alone.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    total, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        part = words[start:start + BLOCK + width - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(width))))
        hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])
