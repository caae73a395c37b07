"""The corpus operators applied to the whole tables of a folder.

Each function takes (spark, tables_dir). Those over ``documents`` return one row per document,
unless they say otherwise.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.exact_dedup import find_exact_copies
from shopflow.llm.language_id import fit_languages, predict_languages
from shopflow.llm.line_dedup import dedup_lines
from shopflow.llm.mixing import mix_sources
from shopflow.llm.personal_data import find_personal_data
from shopflow.llm.piece_codec import encode_texts
from shopflow.llm.quality_rules import judge_quality
from shopflow.llm.secret_scan import find_secrets
from shopflow.llm.sentence_dedup import dedup_sentences
from shopflow.llm.simhash import near_duplicates
from shopflow.llm.source_divergence import audit_sources
from shopflow.llm.spans import count_kind, joined
from shopflow.llm.token_files import read_token_files, write_token_files
from shopflow.llm.whitening import fit_whitening, usable_vectors, whitened
from shopflow.session import new_work_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def repeated_line_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without line blocks that earlier documents hold."""
    return dedup_lines(documents(spark, tables_dir)).select("doc_id", "text", "n_removed")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data, and of words that give it away."""
    found = find_personal_data(documents(spark, tables_dir))
    return found.select(F.col("id").alias("doc_id"),
                        *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
                        F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without passages that earlier documents hold."""
    return dedup_sentences(documents(spark, tables_dir)).select("doc_id", "text", "n_removed")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return find_exact_copies(documents(spark, tables_dir))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in a mix of sources by smoothed weights."""
    return mix_sources(documents(spark, tables_dir)).select("doc_id", "source", "mix_slot", "mix_position")


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of secrets, and of credential parts that stand together."""
    found = find_secrets(documents(spark, tables_dir))
    return found.select(F.col("id").alias("doc_id"),
                        *[count_kind(F.col("base"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(joined(F.col("base")), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and group of near-duplicates."""
    return near_duplicates(documents(spark, tables_dir))


def held_out() -> Column:
    """True for the quarter of the documents that language ID does not learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's predicted language, learned from three quarters of the labelled ones."""
    docs = documents(spark, tables_dir)
    texts = docs.select("doc_id", "text", held_out().alias("held_out"))
    return predict_languages(texts, fit_languages(docs.where(~held_out()))).drop("text")


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts, fit to a public vocabulary, and verdict."""
    return judge_quality(documents(spark, tables_dir).select("doc_id", "text")).drop("text")


def token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to its very text."""
    encoded = encode_texts(documents(spark, tables_dir).select("doc_id", "text"))
    return encoded.select("doc_id", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"), "lossless")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as binary token files and tell, from these files, what each document has there."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(documents(spark, tables_dir), folder)
    checked = read_token_files(spark, folder, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "long")
    return checked.withColumnsRenamed({"id": "doc_id", "measured": "ids_crc32"})


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's whitened components, one row each, from vectors of whole numbers.

    ``deviation`` is the vector's exact squared distance from the mean times n squared; it is
    null where it does not fit a long.
    """
    whole = F.transform("embedding", lambda c: (F.floor(c.cast("double") * 64) + 1_000_000).cast("long"))
    vectors = (usable_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding"), "embedding")
               .select("vec_id", whole.alias("x")))
    model = fit_whitening(vectors, "x")
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    # One sum per dimension; the number of dimensions does not grow with the rows.
    sums = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("s")).orderBy("pos").collect()
    apart = F.zip_with("x", F.array(*[F.lit(r["s"]) for r in sums]), lambda x, s: (x * model.n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda a, d: (a + d * d).cast("decimal(38,0)"))
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    return (vectors.select("vec_id", "x", deviation.try_cast("long").alias("deviation"))
            .select("vec_id", "deviation", F.posexplode(whitened(F.col("x"), model)))
            .select("vec_id", (F.col("pos") + 1).cast("int").alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
                    F.col("col").alias("whitened"), F.get(explained, F.col("pos")).alias("explained"),
                    F.lit(model.identity_error).alias("identity_error")))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source is from the others of its language, and the terms that set it apart."""
    return audit_sources(documents(spark, tables_dir))
