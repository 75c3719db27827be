"""Column functions for cleaning and truncating raw text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    length,
    lit,
    substring,
    substring_index,
    trim,
    upper,
    when,
)

# Whitespace characters to strip from trailer, tractor and driver names.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Case-insensitive placeholder that dispatchers enter for unidentified equipment.
PLACEHOLDER = "UNKNOWN"


def strip(text: Column) -> Column:
    """Strip all leading and trailing whitespace, unlike `trim`, which only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return when(text != "", text)


def is_valid_equipment_id(text: Column) -> Column:
    """Check that an already trimmed ID is neither empty nor the placeholder."""
    return ~text.rlike(rf"(?i)\A(?:{PLACEHOLDER})?\z")


def first_item(comma_list: Column) -> Column:
    """Return the first item of a comma-separated string, without trimming it."""
    return substring_index(comma_list, ",", 1)


def truncate(text: Column, max_length: int, suffix: str = "") -> Column:
    """Truncate to `max_length` characters, appending `suffix` if the text was longer."""
    truncated = concat(substring(text, 1, max_length), lit(suffix))
    return when(length(text) > max_length, truncated).otherwise(text)


def place_name(text: Column) -> Column:
    """Normalize a town or state name for comparison, returning null if it is empty."""
    return null_if_empty(upper(trim(text)))
