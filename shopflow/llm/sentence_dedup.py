"""Remove passages that other documents already hold, by spans of consecutive sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.repeats import drop_later_runs

SPAN = 2
MIN_CHARS = 120
# A sentence ends at each stop or line end; white space alone is no sentence.
SENTENCE_END = r"(?<=[.!?。！？\n])"


def dedup_sentences(docs: DataFrame, span: int = SPAN, min_chars: int = MIN_CHARS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without sentences that a non-first occurrence of a repeated span covers.

    A span is the shortest run of at least ``span`` sentences that has ``min_chars`` characters,
    from each sentence on and up to each sentence: long sentences count in pairs, short ones
    in longer runs, and a passage is covered to both its ends. Of equal spans the one with
    the smallest (id, position) stays. Added column: ``n_removed``, the number of sentences taken out.

    Null and empty texts, and texts too short for a span, come back as they are
    (``n_removed`` is null for a null text). A null id sorts first. Rows that repeat both id
    and text are one document and share its result. Other columns pass through; an input
    column named ``n_removed`` is replaced.
    """
    return drop_later_runs(docs.drop("n_removed"), F.split(text_col, SENTENCE_END), "", span, min_chars,
                           id_col, text_col)
