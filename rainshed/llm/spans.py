"""Find and mask text spans using only column functions, without a shuffle.

A span is a struct with at least ``kind``, ``start`` and ``end``. Offsets are zero-based code points
and ``end`` is exclusive. All functions are subquadratic in text length and number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    floor,
    format_string,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

CONTEXT_CHARS = 48
_CODE_POINT_BYTES = 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would recompute it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan by doubling strides. ``combine`` must have identity 0."""
    exponents = sequence(lit(0), floor(log2(size(values) + 1)).cast("int"))
    strides = transform(
        exponents, lambda bits: call_function("shiftleft", lit(1), bits)
    )
    return aggregate(
        strides,
        values,
        lambda acc, stride: transform(
            acc, lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0)))
        ),
    )


def find_matches(text: Column, pattern: str, kind: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with their ``value`` and context.

    The ``before`` and ``after`` context never extends into adjacent matches.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        offset_deltas = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return transform(
            prefix_scan(offset_deltas, lambda x, y: x + y),
            lambda end, i: struct(
                lit(kind).alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    return let(
        regexp_extract_all(text, lit(pattern), 0),
        lambda values: let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: build_spans(values, gaps),
        ),
    )


def sort_spans(spans: Column) -> Column:
    """Sort spans by start, longest first, and add ``reached``, the maximum end of preceding spans.

    The sort is stable for spans with identical offsets.
    """
    keyed = transform(
        spans,
        lambda span, i: struct(
            span["start"].alias("start"),
            (-span["end"]).alias("shortness"),
            i.alias("place"),
            span.alias("it"),
        ),
    )
    return let(
        sort_array(keyed)["it"],
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda ends: transform(
                sorted_spans,
                lambda span, i: span.withField(
                    "reached", coalesce(get(ends, i - 1), lit(0))
                ),
            ),
        ),
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Overlapping spans merge under the first span's mask."""

    def slice_utf32(utf32: Column, start: Column, end: Column) -> Column:
        return substring(
            utf32, start * _CODE_POINT_BYTES + 1, (end - start) * _CODE_POINT_BYTES
        )

    def decode_utf32(utf32: Column) -> Column:
        # Prepend a byte order mark so a leading zero-width no-break space is not mistaken for one.
        return decode(concat(lit("\ufeff".encode("utf-32-be")), utf32), "UTF-32")

    def apply_masks(utf32: Column) -> Column:
        leading_spans = F.filter(
            sort_spans(spans), lambda span: span["start"] >= span["reached"]
        )
        parts = transform(
            leading_spans,
            lambda span: concat(
                decode_utf32(slice_utf32(utf32, span["reached"], span["start"])),
                format_string("[%s]", upper(span["kind"])),
            ),
        )
        tail = slice_utf32(utf32, array_max(spans["end"]), length(text))
        return concat(array_join(parts, ""), decode_utf32(tail))

    # Slicing UTF-8 by code point requires a scan from the start; fixed-width UTF-32 does not.
    utf32_text = encode(make_valid_utf8(text), "UTF-32")
    return when(size(spans) > 0, let(utf32_text, apply_masks)).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    return array_join(
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
        ",",
    )


def count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def contains_any_word(text: Column, words: str) -> Column:
    """Check case-insensitively for any of the words, including as part of an identifier."""
    choices = "|".join(words.split())
    return text.rlike(
        rf"(?:(?<!\p{{L}})|(?<=\p{{Ll}})(?=\p{{Lu}}))(?iu:{choices})(?!\p{{Ll}})"
    )
