"""Strict JSON parsing on top of Spark's built-in parsers.

Those parsers stop after the first value and ignore trailing content. To require exactly one value,
the text is parsed as an array element, next to a sentinel containing the text's hash. The sentinel
appears at the expected index only if the text was exactly one complete value.

Parsed values are wrapped in single-element arrays, which are empty if parsing failed. Adding them
to a DataFrame with ``explode_outer`` keeps the optimizer from inlining the parse into every filter
and projection that uses it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    explode_outer,
    from_json,
    get,
    is_valid_utf8,
    lit,
    md5,
    size,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    xxhash64,
)

# JSON path of the parsed value within a column added by ``with_parsed``.
VALUE_PATH = "$[0]"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_object(text: Column, *fields: str) -> Column:
    """Parse a JSON object into an array holding one struct of the given "name: type" fields.

    The array is empty if the JSON is invalid or does not match the schema. Other fields are
    skipped, which makes this several times faster than parsing into a VARIANT.
    """
    sentinel = xxhash64(text)
    sentinel_json = concat(lit('{"_seal":'), sentinel, lit("}"))
    items = concat_ws(",", sentinel_json, text, sentinel_json)
    schema = (
        f"items array<struct<{', '.join([*fields, '_seal: bigint'])}>>, misfit string"
    )
    parsed = from_json(
        concat(lit('{"items":['), items, lit("]}")), schema, _STRICT_JSON_OPTIONS
    )

    def is_valid(record: Column) -> Column:
        before, after = (get(record["items"], index)["_seal"] for index in (0, 2))
        return record["misfit"].isNull() & (before == sentinel) & (after == before)

    return transform(
        F.filter(array(parsed), is_valid), lambda record: record["items"][1]
    )


def _parse_variant(text: Column) -> Column:
    sentinel = xxhash64(text)
    parsed = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    return F.filter(
        array(parsed), lambda pair: try_variant_get(pair, "$[1]", "bigint") == sentinel
    )


def with_parsed(rows: DataFrame, text: Column, name: str) -> DataFrame:
    """Add a VARIANT column with the parsed value at ``VALUE_PATH``, or null for invalid JSON."""
    return rows.withColumn(name, explode_outer(_parse_variant(text)))


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value. Objects use the faster parser."""
    is_parsable = (size(parse_object(text)) == 1) | (size(_parse_variant(text)) == 1)
    return is_parsable & is_valid_utf8(text)


def canonical_json(text: Column) -> Column:
    """Normalize the whitespace, escapes and key order of a JSON value. Return null if invalid."""
    return to_json(try_variant_get(get(_parse_variant(text), 0), VALUE_PATH, "variant"))


def document_md5(text: Column) -> Column:
    """Compute the MD5 checksum of a document's canonical JSON, so formatting has no effect."""
    return md5(canonical_json(text))


def string_at(variant: Column, path: str) -> Column:
    """Extract the JSON string at a path, or null if the value is missing or not a string.

    The binary cast acts as a type check: any value casts to string, but only strings to binary.
    """
    return try_variant_get(variant, path, "binary").cast("string")
