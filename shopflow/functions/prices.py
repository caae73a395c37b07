"""Local-format price text to a number, by the shop's first-match rules.

1. contains an apostrophe (Swiss grouping): drop apostrophes;
2. ends with a digit, a comma and two digits (1.234,50): drop dots, comma -> point;
3. ends with a digit, a dot and two digits (1,234.50): drop commas;
4. anything else is null.

The rewritten text must then be a plain decimal number; '1 234,50' is not, and
gives null (or an error when ``strict``).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def rewrite_price(raw: Column) -> Column:
    """The decimal text the rules produce, or null when no rule applies."""
    return (F.when(raw.contains("'"), F.regexp_replace(raw, "'", ""))
            .when(raw.rlike(r"[0-9],[0-9]{2}\z"), F.regexp_replace(F.regexp_replace(raw, r"\.", ""), ",", "."))
            .when(raw.rlike(r"[0-9]\.[0-9]{2}\z"), F.regexp_replace(raw, ",", "")))


def parse_price(raw: Column, strict: bool = False) -> Column:
    """Price text to DOUBLE by the first-match rules above."""
    text = rewrite_price(raw)
    number = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    if strict:
        return F.when(text.isNotNull() & number.isNull(),
                      F.raise_error(F.concat(F.lit("unreadable price: "), raw)).cast("double")
                      ).otherwise(number)
    return number


def is_decimal_text(text: Column) -> Column:
    return text.rlike(_DECIMAL)


def decimal_or_null(text: Column) -> Column:
    """Text read as a decimal number (to DOUBLE); null when it is not one."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))
