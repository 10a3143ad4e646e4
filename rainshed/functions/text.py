"""String cleaning and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_count,
    substring_index,
    when,
)

# Every character with the Unicode property White_Space. Spark's ``trim`` removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def name_key(name: Column) -> Column:
    """Normalize a name for matching: trim, lowercase, and replace null with an empty string."""
    return coalesce(lower(strip(name)), lit(""))


def last_segment(uri: Column) -> Column:
    """Return the text after a URI's last slash, or null for an empty URI."""
    return when(uri != "", substring_index(uri, "/", -1))


def is_village_code(code: Column) -> Column:
    """Check whether a dotted area code has all four levels, from province to village."""
    return regexp_count(code, lit(r"\.")) == 3
