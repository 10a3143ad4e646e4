"""Tests for document validation and flattening, using Python's JSON parser as the reference."""

import json
from datetime import datetime
from random import Random

from rainshed.bronze.snapshots import select_snapshots
from rainshed.silver.documents import flatten_snapshots, validate_snapshots
from tests.builders import make_forecast_document, wrap_in_envelope, make_slot, stored
from tests.support import collect_rows, collect_sorted_rows, table, utc


def snapshots(spark, *bodies):
    objects = [stored(f"{index:04}", 12, body) for index, body in enumerate(bodies)]
    return select_snapshots(table(spark, "bronze_objects", objects))


def reference_parse_document(body: str) -> tuple[bool, list | None]:
    """Return ``(has_envelope, slots)``, where ``slots`` is None if the body is malformed."""
    try:
        parsed = json.loads(body)
    except ValueError:
        return False, None
    has_envelope = isinstance(parsed, dict) and "_metadata" in parsed
    payload = parsed.get("data") if has_envelope else parsed
    if not (isinstance(payload, dict) and isinstance(payload.get("lokasi", {}), dict)):
        return has_envelope, None
    blocks = payload.get("data", [])
    if not isinstance(blocks, list):
        return has_envelope, None
    if not all(
        isinstance(b, dict) and isinstance(b.get("cuaca", []), list) for b in blocks
    ):
        return has_envelope, None
    groups = [
        g if isinstance(g, list) else [g]
        for block in blocks
        for g in block.get("cuaca", [])
    ]
    return has_envelope, [
        slot for group in groups for slot in group if isinstance(slot, dict)
    ]


def corrupt_randomly(rng: Random, value):
    """Return a copy with elements randomly dropped or replaced. The corruption is synthetic."""
    if rng.random() < 0.06:
        return rng.choice(
            [None, 7, "", "_metadata", [], {}, [None], [{"t": 1}], {"t": 2}]
        )
    if isinstance(value, list):
        return [corrupt_randomly(rng, item) for item in value]
    if isinstance(value, dict) and "t" not in value:
        return {
            key: corrupt_randomly(rng, item)
            for key, item in value.items()
            if rng.random() < 0.93
        }
    return value


def test_corrupt_document_parsing_matches_reference_parser(spark):
    rng = Random(0)
    groups = [[{"t": 10}, {"t": 11}], [{"t": 12}]]
    payload = {
        "lokasi": {"adm4": "a"},
        "data": [{"cuaca": groups}, {"cuaca": [[{"t": 13}]]}],
        "x": 1,
    }
    templates = [payload, {"_metadata": {"source": "s"}, "data": payload}]
    bodies = [
        json.dumps(corrupt_randomly(rng, rng.choice(templates))) for _ in range(1500)
    ]
    bodies += [body[:-1] for body in bodies[:20]] + [body + "}" for body in bodies[:20]]
    bodies += [body.replace("_metadata", "\\u005fmetadata") for body in bodies[:60]]
    bodies += [
        body.replace("lokasi", "Lokasi").replace("{", '{"x": 0, ', 1)
        for body in bodies[:60]
    ]
    expected = [reference_parse_document(body) for body in bodies]

    validation_rows = collect_sorted_rows(
        validate_snapshots(snapshots(spark, *bodies)),
        "object_path",
        "enveloped",
        "slots",
        "reason",
    )
    assert [
        (has_envelope, count, not reason)
        for _, has_envelope, count, reason in validation_rows
    ] == [
        (has_envelope, None if slots is None else len(slots), slots is not None)
        for has_envelope, slots in expected
    ]
    flattened_df = flatten_snapshots(snapshots(spark, *bodies)).filter(
        "slot_no IS NOT NULL"
    )
    assert collect_sorted_rows(flattened_df, "snapshot_key", "slot_no", "t") == [
        (f"{index:04}", slot_no, slot.get("t"))
        for index, (_, slots) in enumerate(expected)
        for slot_no, slot in enumerate(slots or [], 1)
    ]


def test_casting_is_consistent_across_regular_irregular_and_enveloped_documents(spark):
    slot = make_slot(
        datetime="2026-01-16T12:00:00+07:00",
        t="31",
        hu=63.0,
        tcc=63.5,
        ws=True,
        tp=1e-7,
    )
    regular = make_forecast_document("a", slot, desa=None, lat="-0.5", lon="east")
    irregular = regular.replace('"cuaca": [', '"cuaca": [7, ')
    flattened_df = flatten_snapshots(
        snapshots(
            spark,
            regular,
            irregular,
            wrap_in_envelope(regular),
            wrap_in_envelope(irregular),
        )
    )

    assert (
        collect_rows(flattened_df, "adm1", "desa", "lat", "lon")
        == [("", None, -0.5, None)] * 4
    )
    expected_measures = (31.0, 63, None, None, 1e-7, None)
    assert (
        collect_rows(flattened_df, "t", "hu", "tcc", "ws", "tp", "wd_to")
        == [expected_measures] * 4
    )
    expected_timestamps = (utc("2026-01-16 05:00"), datetime(2025, 12, 30, 9))
    assert (
        collect_rows(flattened_df, "datetime", "local_datetime")
        == [expected_timestamps] * 4
    )
