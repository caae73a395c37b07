"""Turn the ``documents`` table into token ids for training a language model.

Five stages, each written as Parquet and read again, so that a stopped run has lost one
stage at most and a lost executor recomputes one stage's tasks:

1. language ID drops documents without a recognisable language, and names that of unlabelled ones;
2. line dedup takes out line blocks that other documents hold;
3. near-dedup keeps one document of each group of near-copies;
4. mixing puts the documents in an order that follows target weights of their sources;
5. encoding turns each text into SentencePiece ids.

All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.language_id import UNKNOWN, fit_languages, predict_languages
from shopflow.llm.line_dedup import dedup_lines
from shopflow.llm.mixing import mix_sources
from shopflow.llm.piece_codec import encode_texts
from shopflow.llm.queries import documents, held_out
from shopflow.llm.simhash import drop_near_duplicates
from shopflow.session import new_work_dir, shuffle_partitions


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null or has no letter, so that no language can be told.

    Documents without a language get the predicted one.
    """
    seen = predict_languages(docs, fit_languages(docs.where(~held_out()))).where(F.col("lang_pred") != UNKNOWN)
    return seen.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out later occurrences of three-line blocks; documents stay, if only as empty texts."""
    return dedup_lines(docs).select(docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-copies."""
    return drop_near_duplicates(docs).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in mixed order: over the numbered files, and by row within each."""
    return (mix_sources(docs).repartitionByRange(shuffle_partitions(spark), "mix_position")
            .sortWithinPartitions("mix_position").select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, source, mix_order, token_ids, n_tokens); ``mix_order`` rises in the order of the mix.

    ``docs`` is read from the files of the mix, whose numbers and rows hold that order.
    """
    file = F.regexp_extract("_metadata.file_name", r"part-([0-9]+)", 1).cast("long")
    placed = docs.select("doc_id", "source", "text", (file * (1 << 40) + F.col("_metadata.row_index")).alias("mix_order"))
    return encode_texts(placed).select("doc_id", "source", "mix_order", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; their tables stay under the shared work folder."""
    docs, folder = documents(spark, sf_dir), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
