"""Tell the language of texts: first its family, then the language within the family.

Features are hashed byte pairs and triples of the lower-case text, so no language needs
rules of its own. Linear support vector machines, trained by Spark on labelled documents,
decide one against one: between families, and between the languages of each family, where
the texts are most alike.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.frames import texts_in_small_batches

BUCKETS = 4_096
SAMPLE_PER_LANGUAGE = 600
UNKNOWN = "und"
# Language families by ISO 639-1 code; a code that is not listed is a family of its own.
FAMILIES = {
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "germanic": ("af", "da", "de", "en", "fo", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"), "celtic": ("br", "cy", "ga", "gd"), "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "uz"), "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "semitic": ("am", "ar", "he", "mt"), "malayic": ("id", "ms"),
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

Pairs = dict[tuple[str, str], tuple[np.ndarray, float]]


class LanguageModel:
    """One linear decision per pair of families, and per pair of languages within a family."""

    def __init__(self, languages: list[str], families: Pairs, within: Pairs):
        self.languages, self.families, self.within = languages, families, within

    def predict(self, text: str) -> tuple[str, float]:
        """(language, score): the score is the lesser confidence of the two steps, 0 to 1."""
        if not self.languages:
            return UNKNOWN, 0.0
        features = _features(text)
        family, first = _winner(sorted({_family(x) for x in self.languages}), self.families, features)
        language, second = _winner([x for x in self.languages if _family(x) == family], self.within, features)
        return language, min(first, second)


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Train on about ``per_language`` documents of each language, chosen by a hash of the id.

    Rows without a language or a letter teach nothing. With one language there is nothing to
    decide, and with none every text is ``und``.
    """
    usable = (labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
              .where("lang is not null").where(_has_letter(F.col("text"))))
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if len(languages) < 2:
        return LanguageModel(languages, {}, {})
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)])
    drawn = F.shiftrightunsigned(F.xxhash64("id"), 1) / float(1 << 63) < F.element_at(share, F.col("lang"))

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(_features)

    family = F.create_map(*[F.lit(x) for lang in languages for x in (lang, _family(lang))])
    sample = (usable.where(drawn)
              .select("lang", F.element_at(family, F.col("lang")).alias("family"),
                      array_to_vector(features("text")).alias("features")).persist())
    try:
        families = _train(sample, "family", sorted({_family(x) for x in languages}))
        within: Pairs = {}
        for name in sorted({_family(x) for x in languages}):
            within |= _train(sample, "lang", [x for x in languages if _family(x) == name])
    finally:
        sample.unpersist()
    return LanguageModel(languages, families, within)


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score``.

    A text that is null or has no letter is ``und`` with score 0. Input columns of those two
    names are replaced; all others pass through and are not looked at.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(UNKNOWN, 0.0) if t is None else model.predict(t) for t in texts], columns=["lang", "score"])

    texts_in_small_batches(docs)
    docs = docs.drop("lang_pred", "score")
    # Texts without letters are not worth sending to Python.
    seen = predict(F.when(_has_letter(F.col(text_col)), F.col(text_col)))
    return docs.withColumn("lang_pred", seen).select(
        *[docs[c] for c in docs.columns], F.col("lang_pred.lang").alias("lang_pred"), F.col("lang_pred.score").alias("score"))


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _family(language: str) -> str:
    return FAMILY_OF.get(language, language)


def _features(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs and triples."""
    b = np.frombuffer(text.lower().encode(), np.uint8).astype(np.uint32)
    pairs = b[:-1] * np.uint32(257) + b[1:]
    triples = pairs[:-1] * np.uint32(65_599) + b[2:]
    counts = sum(np.bincount((x * np.uint32(2_654_435_761)) >> np.uint32(20), minlength=BUCKETS) for x in (pairs, triples))
    return np.sqrt(counts / max(1, counts.sum()))


def _train(sample: DataFrame, column: str, names: list[str]) -> Pairs:
    pairs: Pairs = {}
    for one, other in combinations(names, 2):
        rows = sample.where(F.col(column).isin(one, other)).select(
            (F.col(column) == one).cast("double").alias("label"), "features")
        fitted = LinearSVC(maxIter=10, regParam=1e-3, standardization=False).fit(rows)
        pairs[one, other] = fitted.coefficients.toArray(), fitted.intercept
    return pairs


def _winner(names: list[str], pairs: Pairs, features: np.ndarray) -> tuple[str, float]:
    """The name that wins most of its decisions, and how sure its weakest one is."""
    margins: dict[str, list[float]] = {n: [] for n in names}
    for (one, other), (weights, intercept) in pairs.items():
        if one in margins and other in margins:
            margin = float(weights @ features + intercept)
            margins[one].append(margin)
            margins[other].append(-margin)
    best = max(names, key=lambda n: (sum(m > 0 for m in margins[n]), sum(margins[n])))
    return best, float(1 / (1 + np.exp(-3 * min(margins[best])))) if margins[best] else 1.0
