"""Column functions for whitespace tokenization."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    lit,
    regexp_count,
    regexp_extract_all,
    replace,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
OPTIONAL_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace. Return 0 for null."""
    return regexp_count(or_empty(text), lit(WORD_PATTERN)).cast("bigint")


def slice_words(text: Column, start: Column, count: Column) -> Column:
    """Return ``count`` words from zero-based word index ``start``, keeping trailing whitespace."""
    words = regexp_extract_all(text, lit(WORD_PATTERN + OPTIONAL_WHITESPACE_PATTERN), 0)
    return array_join(F.slice(words, (start + 1).cast("int"), count.cast("int")), "")


def remove_whitespace(text: Column) -> Column:
    """Remove all ASCII whitespace. Literal replacements are much faster than a regex."""
    return reduce(lambda acc, char: replace(acc, lit(char)), WHITESPACE, or_empty(text))
