"""Column expressions that parse the raw listing text.

Every function maps Column to Column and stays inside Spark's built-in
expression set, so whole-stage code generation covers it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roomrate import config

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Leading or trailing white space, Unicode-aware.
OUTER_SPACE_PATTERN = r"(?U)^\s+|\s+$"
# The first number in bathroom text.
BATH_NUMBER_PATTERN = r"([0-9]+\.?[0-9]*)"
# ISO calendar date text.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove surrounding white space, tabs and newlines included."""
    return F.regexp_replace(_col(c), OUTER_SPACE_PATTERN, "")


def strip_name(c) -> Column:
    """As `strip`, but text between two visible ASCII characters, as nearly all names are, is not searched."""
    clean = F.substring(_col(c), 1, 1).between("!", "~") & F.substring(_col(c), -1, 1).between("!", "~")
    return F.when(clean, _col(c)).otherwise(strip(c))


def parse_decimal(c) -> Column:
    """Text to double when it is a plain decimal number, else null."""
    s = strip(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_money(c) -> Column:
    """'$1,234.00' style text to dollars; junk, empty text and null give null."""
    return parse_decimal(F.translate(_col(c), "$,", ""))


def usable_price(price_usd) -> Column:
    return _col(price_usd).isNotNull() & (_col(price_usd) > 0)


def bath_shared(c) -> Column:
    """1 when the lower-cased text mentions a shared bathroom, else 0 (null text too)."""
    return F.when(F.lower(_col(c)).contains("shared"), 1).otherwise(0).cast("int")


def bath_count(c) -> Column:
    """0.5 for a half bath, else the first number in the text, else null."""
    t = F.lower(_col(c))
    number = F.regexp_extract(t, BATH_NUMBER_PATTERN, 1)
    return (
        F.when(t.contains("half"), F.lit(0.5))
        .otherwise(F.when(number != "", number.try_cast("double")))
        .cast("double")
    )


def flag(c) -> Column:
    """1 when the lower-cased text is exactly 't' or 'true', else 0; null gives 0."""
    return (
        F.when(F.lower(_col(c)).isin(*config.TRUE_SPELLINGS), 1).otherwise(0).cast("int")
    )


def iso_date(c) -> Column:
    """A valid YYYY-MM-DD calendar date, else null."""
    s = _col(c)
    return F.when(s.rlike(ISO_DATE_PATTERN), F.try_to_date(s, "yyyy-MM-dd"))


def tenure_years(c, as_of: str = config.TENURE_AS_OF) -> Column:
    """Whole days from the date text to as_of over 365.25, floored at 0; bad dates give null."""
    days = F.datediff(F.lit(as_of).cast("date"), iso_date(c))
    years = days / F.lit(config.DAYS_PER_YEAR)
    return F.when(years < 0, F.lit(0.0)).otherwise(years).cast("double")


def item_list(c) -> Column:
    """A JSON or single-quoted list of names to stripped, lower-cased names.

    Anything that is not one list (an object, junk, null, text after the list) gives the
    empty list. Parsed as the only element of an outer list, the text must end with it.
    Order and repeats are kept; a null element reads as the text 'none'.
    """
    parsed = F.from_json(F.concat(F.lit("["), _col(c), F.lit("]")), "array<array<string>>")
    # The lambda names the parsed text, which would be parsed again for every mention of it.
    only = F.transform(F.array(parsed), lambda lists: F.when(F.size(lists) == 1, lists[0]))[0]
    items = F.coalesce(only, F.array().cast("array<string>"))
    return F.transform(items, lambda x: F.lower(strip_name(F.coalesce(x, F.lit("None")))))


def column_slug(item, prefix: str = config.AMENITY_PREFIX,
                max_len: int = config.AMENITY_NAME_LEN) -> Column:
    """Indicator column name: runs outside [a-z0-9] become '_', outer '_' stripped, cut."""
    s = F.regexp_replace(_col(item), "[^a-z0-9]+", "_")
    s = F.regexp_replace(s, "^_+|_+$", "")
    return F.concat(F.lit(prefix), F.substring(s, 1, max_len))


def cell(c, grid: float = config.GRID_DEG) -> Column:
    """Grid cell key: degrees / grid rounded half to even, as bigint."""
    return F.rint(_col(c).cast("double") / F.lit(grid)).cast("bigint")


def nan_to_null(c) -> Column:
    x = _col(c)
    return F.when(~F.isnan(x), x)
