"""Column functions for cleaning and classifying labels."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` would remove only spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def folded(text: Column) -> Column:
    """Strip and lowercase text for matching manually entered labels."""
    return F.lower(strip(text))


def fill_null(text: Column | str, default: str = "Unknown") -> Column:
    """Replace null with ``default``, leaving other values unchanged."""
    return F.coalesce(text, F.lit(default))


def trim_or_default(text: Column, default: str) -> Column:
    """Trim surrounding spaces, returning ``default`` if the result is null or empty."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed).otherwise(default)


def first_match(
    rules: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the value of the first matching (condition, value) rule, or ``default``."""
    (condition, value), *remaining_rules = rules
    case_expr = F.when(condition, value)
    for condition, value in remaining_rules:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def lookup(key: Column, mapping: Mapping) -> Column:
    """Look up ``key`` in a small constant mapping, returning null if it is missing."""
    map_column = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_column, key)
