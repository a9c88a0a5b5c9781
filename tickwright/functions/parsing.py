"""Text → typed values, with the exact acceptance rules of the price feed.

Spark's own casts are more lenient than the feed's rules (they accept ``1.5f``,
hexadecimal floats and date-only times), so each parser first checks the text
against a pattern and only then casts. Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A price is a decimal or scientific number, or Infinity / NaN, optionally
# surrounded by white space. Anything else (``1,234.50``, ``1_000``, ``12.5.1``,
# ``abc``, ``null``, empty) is not a price.
PRICE_PATTERN = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?Infinity|[+-]?NaN)\s*$"

# An ISO-8601 date-time: space or T separator, seconds required, an optional
# fraction of up to six digits and an optional ``Z`` or ``±hh:mm`` offset.
LOCAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
OFFSET_PATTERN = r"(?:Z|[+-][0-9]{2}:[0-9]{2})"


def parse_price(text: Column | str) -> Column:
    """Price text → 32-bit float, or NULL when the text is not a number.

    Rounds to the nearest float; too large gives infinity and too small gives 0.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract(c, PRICE_PATTERN, 1).try_cast("float")


def valid_price(price: Column | str) -> Column:
    """A price above zero that is not NaN; positive infinity counts.

    The price is named once, because a filter on a parsed price parses the text for every mention of it.
    """
    c = F.col(price) if isinstance(price, str) else price
    return F.nanvl(c, F.lit(0.0).cast("float")) > 0


def parse_timestamp(text: Column | str) -> Column:
    """Capture-time text → TIMESTAMP (an instant), NULL when malformed.

    Text without an offset is UTC; an offset shifts to the same instant. The
    result does not depend on the session time zone.
    """
    c = F.col(text) if isinstance(text, str) else text
    # Nearly all text has an offset, so that is tried first and most text is matched once.
    zoned = F.when(c.rlike(LOCAL_TIME_PATTERN + OFFSET_PATTERN + r"\z"), c.try_cast("timestamp"))
    return zoned.when(c.rlike(LOCAL_TIME_PATTERN + r"\z"), F.concat(c, F.lit("Z")).try_cast("timestamp"))


def parsed_once(**columns: Column) -> Column:
    """The given columns, worked out once per row however many later filters and columns use them.

    Filters on plain columns move ahead of them and would parse the text again.
    """
    return F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()])))


def has_quote(symbol: Column | str, quote: str = "USDT") -> Column:
    """Symbol ends with the quote currency: case-sensitive, untrimmed, NULL fails."""
    c = F.col(symbol) if isinstance(symbol, str) else symbol
    return F.coalesce(c.endswith(F.lit(quote)), F.lit(False))
