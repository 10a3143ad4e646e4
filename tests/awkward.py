"""Small input tables in which most rows are malformed or cover an edge case.

All data here, including the corrupted text, is synthetic.
"""

import hashlib
import json
import math
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.builders import (
    make_archive_row,
    make_binding,
    make_forecast_document,
    wrap_in_envelope,
    make_slot,
)
from tests.support import utc, write_inputs

CODES = [f"1.{r}.{d}.{v}" for r in (1, 2, 10) for d in (1, 2) for v in (1, 2, 3)]
CODES += ["1.1.1.1 ", "1.2", "...", "é.1.1.1", "\U0001f327.1.1.1", "\uffee.1.1.1"]
# These villages have a valid document and a valid profile for every seed.
VALID_CODES = CODES[3:7]
NAMES = [
    "Sari",
    " SARI\xa0",
    "Sarí",
    "Sari Baru",
    "Sri",
    "O'Hara",
    "",
    None,
    "ab" * 160,
]
REGENCIES = ["Tirwalaksa", "Tirwalaksa", "tirwalaksa ", "Kota", "", None]
DISTRICTS = ["Hulu", "Hulu", "\u2003hulu", "Hilir", "", None]
NUMERIC_EDGE_CASES = [
    63,
    63.0,
    63.5,
    "63",
    "+6.3e1",
    " 63",
    "1d",
    "NaN",
    "1e999",
    "",
    None,
    True,
    [1],
    -7,
    101,
]
TIMESTAMP_EDGE_CASES = [
    *("2026-01-01T09:00:00+07:00", "2026-01-01 02:00:00", "2026-01-01T02:00:00.25"),
    *(
        "2026-03-08 02:30:00",
        "2026-02-30T00:00:00Z",
        "2026-01-01T25:00:00",
        "",
        "soon",
        None,
        5,
    ),
]
INVALID_FORECAST_BODIES = [
    *("", "<html>busy</html>", '{"lokasi": {"adm4": ', "{} {}", "1, 2", "{'a': 1}"),
    *(
        "null",
        "[]",
        "{}",
        '"text"',
        "0",
        "false",
        "[0]",
        '{"lokasi": null}',
        '{"data": {}}',
    ),
    '{"lokasi": {"adm4": "1.1.1.2", "desa": "Sri", "lat": "0.02", "lon": 60}, "data": [7]}',
    '{"lokasi": {"adm4": "1.1.1.3"}, "data": [{"cuaca": null}]}',
    '{"lokasi": {"adm4": "1.1.2.1"}, "data": [{}, {"cuaca": []}]}',
]


def write_edge_case_inputs(folder: Path, seed: int = 0) -> str:
    random = Random(seed)
    files = _generate_forecast_files(random)
    return write_inputs(
        folder,
        code_lines=_generate_code_lines(random),
        fetch_responses=_generate_fetch_responses(random),
        forecast_files=files,
        checksum_registry=_generate_checksum_registry(random, files),
        bronze_objects=_generate_bronze_objects(random),
        forecast_slots=_slots(random),
        profile_bindings=_generate_bindings(random),
        entity_statements=_generate_statements(random),
        entity_labels=_generate_labels(random),
        match_reviews=[
            (
                index,
                f"Q{random.randrange(40)}",
                random.choice(CODES),
                random.random() < 0.3,
            )
            for index in range(150)
        ],
        table_versions=[
            (
                name,
                version,
                utc(f"2026-01-{random.randint(12, 16)}"),
                random.random() < 0.6,
                size,
            )
            for name in ("a", "A", "a ", "b", "c", "d", "")
            for version in random.sample(range(12), random.randint(1, 5))
            for size in random.choices([None, 0, 2**40])
        ],
    )


def _random_coordinate(random: Random) -> float:
    """Return a coordinate on a grid around zero, so that ties and exact boundary values occur."""
    return random.randint(-5, 5) * 0.025


def _generate_forecast_body(random: Random, code: str) -> str:
    if random.random() < 0.25:
        return random.choice(INVALID_FORECAST_BODIES)
    slots = []
    for _ in range(random.randint(1, 8)):
        slot = make_slot(
            random.randrange(6), weather=random.choice([0, 1, 3, 61, 95, 17])
        )
        numeric_field = random.choice(["t", "hu", "ws", "tp", "tcc", "vs", "wd_deg"])
        timestamp_field = random.choice(
            ["datetime", "local_datetime", "analysis_date", "unknown"]
        )
        slot |= {
            numeric_field: random.choice(NUMERIC_EDGE_CASES),
            timestamp_field: random.choice(TIMESTAMP_EDGE_CASES),
        }
        slots.append(slot)
    location = {
        "desa": random.choice(NAMES),
        "kecamatan": random.choice(DISTRICTS),
        "kotkab": random.choice(REGENCIES),
        "lat": random.choice(
            [_random_coordinate(random)] * 4
            + [str(_random_coordinate(random)), None, "north"]
        ),
        "lon": _random_coordinate(random),
    }
    document = json.loads(
        make_forecast_document(
            random.choice([code] * 6 + [CODES[0], "", None]), *slots, **location
        )
    )
    if random.random() < 0.3:
        document["data"].append(
            {"cuaca": [make_slot(7), None, [make_slot(8), 7, [make_slot(9)]]]}
        )
    return json.dumps(
        document, indent=random.choice([None, 1]), ensure_ascii=random.random() < 0.5
    )


def _generate_code_lines(random: Random) -> list[tuple]:
    lines = [
        "",
        "#1.1.1.1",
        "  #9.9.9.9",
        "\t1.1.1.2\xa0",
        "1.1.1.1.1",
        *random.choices(CODES, k=40),
    ]
    return [(3 * index, line) for index, line in enumerate(lines)]


def _generate_fetch_responses(random: Random) -> list[tuple]:
    return [
        (code, attempt, random.choice([200, 200, 404, 429, 500, 503, None]), None, body)
        for code in CODES
        for attempt in random.sample(range(1, 8), 5)
        for body in [
            random.choice(
                [
                    _generate_forecast_body(random, code),
                    random.choice(INVALID_FORECAST_BODIES),
                    None,
                ]
            )
        ]
    ]


def _generate_forecast_files(random: Random) -> list[tuple]:
    run_times = [
        "17 04:00:00",
        "18 04:00:00.2",
        "18 04:00:00.7",
        "18 04:00:30",
        "19 23:59:59",
    ]
    files = []
    for name in [
        *(f"{code}.json" for code in CODES[:15]),
        "_x.json",
        ".y.json",
        "a.JSON",
        "b.txt",
    ]:
        contents = [_generate_forecast_body(random, name[:-5]) for _ in range(3)]
        for run_time in random.sample(run_times, random.randint(1, 5)):
            files.append((name, utc(f"2026-01-{run_time}"), random.choice(contents)))
    return files


def _generate_checksum_registry(random: Random, files: list[tuple]) -> list[tuple]:
    checksums = {
        name[:-5]: hashlib.md5(text.encode()).hexdigest()
        for name, _, text in files[::4]
    }
    fetch_entries = [("fetch", code, "0" * 32) for code in random.sample(CODES, 5)]
    return [("forecast", *entry) for entry in checksums.items()] + fetch_entries


def _generate_bronze_objects(random: Random) -> list[tuple]:
    timestamps = [
        "20260112T040000Z",
        "20260112T050000Z",
        "20260114T999999Z",
        "20260117T040000Z",
    ]
    objects = [
        ("forecast/a/b/raw_20260112T040000Z.json", "{}"),
        ("forecast/_manifest.json", "{}"),
    ]
    objects.append(("forecast/a/raw_20260112T040000Z.json\n", "{}"))
    for key in [*CODES, f"{CODES[0]}-copy"]:
        for timestamp in random.sample(timestamps, random.randint(1, 3)):
            body = _generate_forecast_body(random, key.removesuffix("-copy"))
            if random.random() < 0.6:
                body = wrap_in_envelope(
                    body,
                    operator_id=random.choice(["a", 7, None]),
                    content_md5="0" * 32,
                )
            objects.append((f"forecast/{key}/raw_{timestamp}.json", body))
    objects += [
        (f"forecast/{code}/raw_20260117T050000Z.json", make_forecast_document(code))
        for code in VALID_CODES
    ]
    base_write_time = utc("2026-01-12")
    return [
        (path, base_write_time + timedelta(hours=random.randrange(99)), body)
        for path, body in objects
    ]


def _slots(random: Random) -> list[dict]:
    coords_by_code = {
        code: {"lat": _random_coordinate(random), "lon": _random_coordinate(random)}
        for code in [*CODES, "", None]
    }
    edge_measurements = [None, math.nan, math.inf, -math.inf, -0.5, -5.0, 55.0, 55.5]
    rows = []
    for slot_id in random.sample(range(10**6), 2500):
        code = random.choice([*coords_by_code, CODES[0], CODES[0], CODES[0]])
        step = random.choice(
            [random.randrange(12), random.randrange(60), random.randrange(300) / 2]
        )
        row = make_archive_row(
            slot_id,
            code,
            step,
            random.choice([0, 0.001, 0.002, 24, 48, 100]),
            **coords_by_code[code],
        )
        row["received_at"] += timedelta(hours=random.choice([0, 0.5, 24, 25, 90]))
        row["weather"] = random.choice(
            [0, 1, 2, 3, 45, 60, 63, 95, 95, 97, 97, 17, None]
        )
        row["t"] = random.choice(
            [18.0, 19.5, 20.0, 28.0, 35.0, 36.25, random.choice(edge_measurements)]
        )
        row["hu"] = random.choice([0, 55, 72, 100, 101, -1, None])
        row["ws"], row["tp"] = (
            random.choice([0.0, 0.1, 2.3, 7.0, random.choice(edge_measurements)])
            for _ in "12"
        )
        row["kotkab"] = REGENCIES[
            (len(code or "") + sum((code or "").encode())) % len(REGENCIES)
        ]
        row["weather_desc"] = random.choice(
            ["Cerah", " CERAH\t", "Hujan Petir", "", None]
        )
        override_column, values = random.choice(
            [
                ("datetime", [None, utc("1969-12-31 22:30")]),
                (
                    "local_datetime",
                    [None, row["local_datetime"] + timedelta(seconds=0.5)],
                ),
                (
                    "local_datetime",
                    [datetime(2026, 3, 8, 2, 30), datetime(1969, 1, 1, 0, 0, 0, 1)],
                ),
                ("lat", [None, math.nan, 95.0, _random_coordinate(random)]),
                ("lon", [None, math.nan]),
                *[("desa", NAMES), ("kotkab", REGENCIES), ("kecamatan", DISTRICTS)],
                *[("wd", [None, "", "SW"])] * 12,
            ]
        )
        rows.append({**row, override_column: random.choice(values)})
    return rows + random.choices(rows, k=200)


def _generate_bindings(random: Random) -> list[tuple]:
    def generate_binding() -> str:
        if random.random() < 0.05:
            return random.choice(
                ["[]", '{"item": "Q1"}', '{"item": {"value": "Q2"}', "null"]
            )
        entity = f"Q{random.randrange(40)}"
        return make_binding(
            item=random.choice(
                [f"http://kb.example/{entity}"] * 8 + [entity, "", "x/", None]
            ),
            itemLabel=random.choice(
                [*NAMES, entity, "Q12a", "Q1\n", "Sarri", "ab" * 159 + "x"]
            ),
            typeLabel=random.choice(["desa", "kelurahan", None]),
            parent=random.choice(["a/Q90", "a/Q91", "", None]),
            parentLabel=random.choice(DISTRICTS),
            pop=random.choice([*NUMERIC_EDGE_CASES, 0, 1000, 1000, 2500]),
            area=random.choice([None, 0, 2.5, ".5", "3.", "wide"]),
            lat=random.choice(
                [None, _random_coordinate(random), _random_coordinate(random), 40]
            ),
            lon=random.choice(
                [None, _random_coordinate(random), _random_coordinate(random)]
            ),
        )

    initial = [generate_binding() for _ in range(90)] + [
        make_binding(
            item=f"P{code}",
            itemLabel=f"Desa {code}",
            parentLabel="Hulu",
            pop=900,
            area=1.5,
        )
        for code in VALID_CODES
    ]
    updated = initial[10:] + [generate_binding() for _ in range(15)]
    snapshots = [
        initial,
        random.sample(initial, len(initial)),
        updated,
        random.sample(updated, len(updated)),
    ]
    return [
        (1000 * week + index, utc("2026-01-02") + timedelta(weeks=week), binding)
        for week, bindings in enumerate(snapshots)
        for index, binding in enumerate(bindings)
    ]


def _generate_statements(random: Random) -> list[tuple]:
    entities = ["Q9000000001", *(f"Q{number}" for number in range(70))]
    rows = []
    for index, entity in enumerate(entities):
        parent_candidates = entities[max(0, index - 3) : index + 1]
        for _ in range(random.choice([0, 1, 1, 1, 1, 1, 2, 2, 3])):
            parent = random.choice(
                [*parent_candidates * 4, random.choice(entities), "Q999", None]
            )
            rows.append((entity, "parent", parent, None, None))
        for _ in range(random.randrange(3)):
            entity_type = random.choice(
                ["Q9000000011", "Q9000000012", "Q9000000013", None]
            )
            quantity = random.choice(
                ["900", "+63", "63.0", "63.5", "0", "-4", "many", None]
            )
            rows.append((entity, "type", entity_type, None, None))
            rows.append(
                (entity, random.choice(["population", "area"]), quantity, None, None)
            )
            rows.append(
                (entity, "coordinate", None, random.choice([None, 1.0, 2.0]), 60.0)
            )
    root_child_rows = [
        ("Q3", "parent", "Q9000000001", None, None),
        ("Q3", "type", "Q9000000011", None, None),
    ]
    return rows + rows[::7] + root_child_rows


def _generate_labels(random: Random) -> list[tuple]:
    entities = ["Q9000000011", *(f"Q{number}" for number in range(70))]
    return [
        (entity, lang, random.choice([f"{lang} {entity}", ""]))
        for entity in entities
        for lang in random.sample(["id", "en", "jv", "ID"], random.randrange(4))
    ]
