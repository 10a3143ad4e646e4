"""Parse, validate and flatten forecast documents.

A document is ``{"lokasi": {...}, "data": [{"cuaca": [[slot, ...], ...]}, ...]}``, either bare or in
the ``data`` field of an envelope. Regular documents match this schema exactly and are parsed
directly. Irregular documents fall back to VARIANT, which is slower but distinguishes null from
missing fields and loses only the invalid element when cast to the schema. Both paths ignore unknown
fields.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    desc,
    exists,
    explode_outer,
    expr,
    flatten,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    try_variant_get,
    when,
    zeroifnull,
    zip_with,
)

from rainshed.bronze.snapshots import run_day
from rainshed.functions.coercion import coerce
from rainshed.functions.jsontext import VALUE_PATH, parse_object, string_at, with_parsed
from rainshed.operators.dedup import first_per_key
from rainshed.schemas import PLACE_FIELDS, SLOT_FIELDS, TEXT
from rainshed.session import once_per_application


def parse_documents(snapshots: DataFrame, slot_fields: Iterable[str] = ()) -> DataFrame:
    """Replace each snapshot's ``body`` with its parsed fields.

    ``place`` holds the typed location fields, even if the rest of the document is invalid.
    ``reason`` holds the validation error; if it is null, ``slots`` holds the requested slot fields
    as strings, in document order. ``metadata`` comes from the envelope, or is null if there is none.
    """
    slot = f"struct<{', '.join(f'{name}: string' for name in slot_fields)}>"
    is_irregular = isnull("regular")
    documents = snapshots.withColumn(
        "regular", explode_outer(_parse_regular_document(slot))
    )
    metadata = try_variant_get("parsed", f"{VALUE_PATH}._metadata", "variant")
    payload_columns = {
        "lokasi": coalesce("regular.lokasi", _get_payload_field(".lokasi", "variant")),
        "blocks": _get_payload_field(
            ".data", f"array<struct<cuaca: array<array<{slot}>>>>"
        ),
    }
    slots = coalesce(
        "regular.slots", when(isnull("reason"), _parse_irregular_slots(slot))
    )
    return (
        with_parsed(documents, when(is_irregular, col("body")), "parsed")
        .withColumn("metadata", coalesce("regular.metadata", metadata))
        .withColumns(payload_columns)
        .withColumn("reason", when(is_irregular, _first_validation_error()))
        .select(
            *snapshots.drop("body").columns,
            "metadata",
            "reason",
            _parse_place().alias("place"),
            array_compact(slots).alias("slots"),
        )
    )


def validate_snapshots(snapshots: DataFrame) -> DataFrame:
    """Report whether each snapshot is a valid document, with its slot count and lineage."""
    return parse_documents(snapshots).select(
        *snapshots.drop("body").columns,
        isnotnull("metadata").alias("enveloped"),
        isnull("reason").alias("readable"),
        array_size("slots").cast("bigint").alias("slots"),
        string_at(col("metadata"), "$.operator_id").alias("operator_id"),
        string_at(col("metadata"), "$.content_md5").alias("content_md5"),
        "reason",
    )


def parse_typed_documents(snapshots: DataFrame) -> DataFrame:
    """Replace each snapshot's ``body`` with ``reason``, ``place`` and typed ``slots``."""
    documents = parse_documents(snapshots, SLOT_FIELDS).drop("metadata")
    return documents.withColumn("slots", _typed_slots())


def flatten_documents(documents: DataFrame) -> DataFrame:
    """Explode typed documents into one row per slot, with a 1-based ``slot_no``.

    No rows are dropped. A document without slots, readable or not, produces one row with a null
    ``slot_no``, so every document appears in the output.
    """
    document_columns = documents.drop("place", "slots").columns
    slots = documents.select("*", posexplode_outer("slots").alias("position", "slot"))
    return slots.select(
        *document_columns, expr("position + 1 AS slot_no"), "place.*", "slot.*"
    )


def flatten_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse snapshots into typed documents and flatten them."""
    return flatten_documents(parse_typed_documents(snapshots))


def publish_decisions(snapshots: DataFrame) -> DataFrame:
    """Determine whether Silver was publishable from the snapshots available as of each run day.

    Each key contributes only the delta between a day's snapshot and its previous one. Cumulative
    sums of the deltas give each day's state without a cross join of keys and days.
    """
    validated = validate_snapshots(snapshots).select(
        "snapshot_key",
        "run_stamp",
        "run_ts",
        run_day("run_stamp").alias("run_day"),
        lit(1).alias("documents"),
        (~col("readable")).cast("int").alias("unreadable"),
        zeroifnull("slots").alias("slot_rows"),
    )
    daily = first_per_key(
        validated, ["snapshot_key", "run_day"], desc("run_stamp"), desc("run_ts")
    )

    metrics = ("documents", "unreadable", "slot_rows")
    key_window = Window.partitionBy("snapshot_key").orderBy("run_day")
    deltas = daily.withColumns(
        {n: col(n) - lag(n, 1, 0).over(key_window) for n in metrics}
    )
    # This window is unpartitioned, but its input has only one row per run day.
    cumulative_window = Window.orderBy("run_day")
    totals = deltas.groupBy("run_day").agg(
        *[F.sum(F.sum(name)).over(cumulative_window).alias(name) for name in metrics]
    )
    return totals.withColumn("publish", expr("unreadable = 0 AND slot_rows > 0"))


# The expressions below are memoized because building them takes hundreds of JVM calls.


@once_per_application
def _parse_regular_document(slot: str) -> Column:
    """Parse ``metadata``, ``lokasi`` and ``slots`` from a body that matches the schema exactly."""
    body = col("body")
    payload_ddl = f"lokasi: variant, data: array<struct<cuaca: array<array<{slot}>>>>"

    def extract_fields(document: Column, payload: Column) -> Column:
        slots = flatten(flatten(payload["data"]["cuaca"])).alias("slots")
        metadata = document["_metadata"].alias("metadata")
        return struct(metadata, payload["lokasi"].alias("lokasi"), slots)

    def is_regular(parsed: Column) -> Column:
        envelope_matches = parsed["metadata"].isNotNull() == likely_enveloped
        return (
            envelope_matches
            & _is_object(parsed["lokasi"])
            & parsed["slots"].isNotNull()
        )

    likely_enveloped = body.contains('"_metadata"')
    enveloped = parse_object(body, "_metadata: variant", f"data: struct<{payload_ddl}>")
    bare = parse_object(body, "_metadata: variant", payload_ddl)
    candidate = when(
        likely_enveloped, transform(enveloped, lambda d: extract_fields(d, d["data"]))
    )
    return F.filter(
        candidate.otherwise(transform(bare, lambda d: extract_fields(d, d))), is_regular
    )


@once_per_application
def _get_payload_field(path: str, data_type: str) -> Column:
    """Extract a field from an irregular document, or null if it is missing or cannot be cast."""
    enveloped, bare = (
        try_variant_get("parsed", root + path, data_type)
        for root in (f"{VALUE_PATH}.data", VALUE_PATH)
    )
    return when(isnotnull("metadata"), enveloped).otherwise(bare)


def _is_object(variant: Column) -> Column:
    return isnotnull(try_variant_get(variant, "$", "struct<>"))


@once_per_application
def _first_validation_error() -> Column:
    """Return an irregular document's first error. Fields may be missing but not null or mistyped."""
    has_data = isnotnull(_get_payload_field(".data", "variant"))
    cuaca_values = array_compact(
        _get_payload_field(".data", "array<struct<cuaca: variant>>")["cuaca"]
    )
    cuaca_array_count = size(array_compact("blocks.cuaca"))
    return (
        when(isnull("parsed"), "the body is not valid JSON")
        .when(
            isnull(_get_payload_field("", "struct<>")), "the document is not an object"
        )
        .when(
            isnotnull("lokasi") & ~_is_object(col("lokasi")), "lokasi is not an object"
        )
        .when(isnull("blocks") & has_data, "data is not an array")
        .when(exists("blocks", isnull), "an element of data is not an object")
        .when(cuaca_array_count < size(cuaca_values), "cuaca is not an array")
    )


@once_per_application
def _parse_irregular_slots(slot: str) -> Column:
    """Parse an irregular document's slots, grouped or ungrouped. Non-objects become null."""
    groups = flatten(array_compact("blocks.cuaca"))
    ungrouped = _get_payload_field(".data", f"array<struct<cuaca: array<{slot}>>>")[
        "cuaca"
    ]
    single_slots = flatten(array_compact(ungrouped))
    merged = zip_with(
        groups, single_slots, lambda group, item: coalesce(group, array(item))
    )
    return coalesce(flatten(merged), array())


@once_per_application
def _parse_place() -> Column:
    """Parse the location fields. Missing strings default to empty; explicit nulls are preserved."""
    fields = []
    for name, dtype in PLACE_FIELDS.items():
        value = coerce(try_variant_get("lokasi", f"$.{name}", "string"), dtype)
        if dtype == TEXT:
            is_missing = isnull(try_variant_get("lokasi", f"$.{name}", "variant"))
            value = coalesce(value, when(is_missing, ""))
        fields.append(value.alias(name))
    return struct(*fields)


@once_per_application
def _typed_slots() -> Column:
    """Cast slot fields inside the array.

    Casting them as top-level columns generates a method too large for the JIT compiler.
    """

    def cast_slot(slot: Column) -> Column:
        return struct(
            *[
                coerce(slot[name], dtype).alias(name)
                for name, dtype in SLOT_FIELDS.items()
            ]
        )

    return transform("slots", cast_slot)
