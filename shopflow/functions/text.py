"""String expressions with the exact white-space and case rules the models need."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode-aware white space at either end. Spark's trim() only removes ASCII
# spaces, so tabs and no-break spaces need a regex; \z (not $) is the true end.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def ustrip(col: Column) -> Column:
    """Strip leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def blank_to_null(col: Column) -> Column:
    """Strip, then turn an empty result into null."""
    return F.nullif(ustrip(col), F.lit(""))


def title_case(col: Column) -> Column:
    """Title-case text: in each maximal run of letters the first letter is upper
    case and the rest lower case ('gold ring 1.0crt' -> 'Gold Ring 1.0Crt').

    The text is lower-cased and split after every non-letter, so each piece starts
    with the first letter of a run (or is a lone non-letter); upper-casing each
    piece's first character and joining the pieces gives the result.
    """
    pieces = F.split(F.lower(col), r"(?<=\P{L})")
    capped = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(capped, ""))


def regex_literal(text: str) -> str:
    """Quote text for use inside a Java regular expression."""
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\/" else ch for ch in text)
