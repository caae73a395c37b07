"""Remove text blocks that other documents already hold, by windows of three lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.repeats import drop_later_runs

WINDOW = 3


def dedup_lines(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without lines that lie in a later occurrence of a repeated window of lines.

    A window is ``window`` consecutive lines that hold more than white space, compared
    without white space at their ends. Of equal windows the one with the smallest (id,
    position) stays. Added column: ``n_removed``, the number of lines taken out.

    Null and empty texts, and texts with fewer lines than a window, come back as they are
    (``n_removed`` is null for a null text). A null id sorts first. Rows that repeat both id
    and text are one document and share its result. Other columns pass through; an input
    column named ``n_removed`` is replaced.
    """
    return drop_later_runs(docs.drop("n_removed"), F.split(text_col, "\n"), "\n", window, 1, id_col, text_col)
