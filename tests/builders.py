"""Builders for small, well-formed synthetic input rows. Any field can be overridden."""

import json
from datetime import timedelta

from tests.support import utc

START = utc("2025-12-30 02:00")


def make_slot(step: int = 0, **overrides) -> dict:
    """Build a forecast slot ``step`` three-hour intervals after ``START``."""
    slot_ts = START + timedelta(hours=3 * step)
    return {
        "datetime": f"{slot_ts:%Y-%m-%dT%H:%M:%SZ}",
        "local_datetime": f"{slot_ts + timedelta(hours=7):%Y-%m-%d %H:%M:%S}",
        **{"t": 25, "hu": 70, "ws": 4.5, "tp": 0, "weather": 61, "wd": "N"},
        **overrides,
    }


def make_forecast_document(code: str, *slots: dict, **place) -> str:
    """Build a forecast JSON document with one group of slots, defaulting to a single slot."""
    base_location = {
        "adm4": code,
        "kotkab": "Kota",
        "kecamatan": "Hulu",
        "desa": f"Desa {code}",
    }
    location = {**base_location, "lat": 0.0, "lon": 60.0, **place}
    return json.dumps(
        {"lokasi": location, "data": [{"cuaca": [list(slots) or [make_slot()]]}]}
    )


def wrap_in_envelope(payload: str, **metadata) -> str:
    return f'{{"_metadata": {json.dumps(metadata)}, "data": {payload}}}'


def stored(key: str, day: int, body: str) -> tuple:
    """Build a bronze object row for a key's snapshot on the given day of January 2026."""
    return (
        f"forecast/{key}/raw_202601{day:02}T040000Z.json",
        utc(f"2026-01-{day:02} 05:00"),
        body,
    )


def landed(code: str, day: int, content: str) -> tuple:
    """Build a landing file row for the run on the given day of January 2026."""
    return f"{code}.json", utc(f"2026-01-{day:02} 04:00"), content


def make_binding(**variables) -> str:
    """Build a knowledge base binding as JSON. Variables set to None are left unbound."""
    bound_variables = {
        name: value for name, value in variables.items() if value is not None
    }
    return json.dumps(
        {
            name: {"type": "literal", "value": str(v)}
            for name, v in bound_variables.items()
        }
    )


def pull(day: int, *bindings: str) -> list[tuple]:
    """Build the rows for bindings pulled on the given day of January 2026."""
    pulled_at = utc(f"2026-01-{day:02} 02:00")
    return [
        (1000 * day + index, pulled_at, binding)
        for index, binding in enumerate(bindings)
    ]


def make_archive_row(
    slot_id: int, adm4: str = "1.1.1.1", step: float = 0, run: float = 0, **overrides
) -> dict:
    """Build an archive row for the slot ``step`` three-hour intervals after ``START``.

    ``run`` is the run time in hours, counted from 48 hours before ``START``.
    """
    slot_ts = START + timedelta(hours=3 * step)
    run_ts = START + timedelta(hours=run - 48)
    return {
        **{"slot_id": slot_id, "run_ts": run_ts, "received_at": run_ts, "adm4": adm4},
        **{
            "kotkab": "Kota",
            "kecamatan": "Hulu",
            "desa": f"Desa {adm4}",
            "lat": 0.0,
            "lon": 60.0,
        },
        "datetime": slot_ts,
        "local_datetime": (slot_ts + timedelta(hours=7)).replace(tzinfo=None),
        **{"t": 25.0, "hu": 70, "ws": 4.5, "tp": 0.0, "weather": 61, "wd": "N"},
        **overrides,
    }
