"""Tests for reading folders of small files."""

import hashlib

import pytest

from rainshed.bronze.audits import describe_files
from rainshed.errors import EmptyInputError, MissingInputError, UnreadableInputError
from rainshed.silver.profiles import flatten_bindings
from rainshed.sources import files as file_sources
from rainshed.sources.files import scan_folder, scan_objects, scan_run_folders
from rainshed.sources.query_results import parse_bindings
from tests.builders import make_binding, wrap_in_envelope, landed
from tests.support import collect_sorted_rows, table, utc


def write_files(root, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def test_scan_returns_one_row_per_json_file_with_exact_bytes(spark, tmp_path):
    # The empty file and the invalid UTF-8 file are synthetic edge cases.
    contents = {
        "1.2.3.4": b'{\r\n"a": "\xc3\xa9"\n}',
        "_a b:[c]": b"1",
        ".e": b"",
        "f": b'"\xff"',
    }
    files = {
        f"20260118T043000Z/{code}.json": content for code, content in contents.items()
    }
    ignored_paths = [
        "20260118T043000Z/g.JSON",
        "20260118T043000Z/h.json.part",
        "notes/i.json",
        "j.json",
    ]
    root = write_files(tmp_path, files | dict.fromkeys(ignored_paths, b"{}"))

    run_ts = utc("2026-01-18 04:30")
    assert collect_sorted_rows(
        describe_files(scan_run_folders(spark, f"file://{root}"))
    ) == [
        (
            run_ts,
            code,
            len(content),
            hashlib.md5(content).hexdigest(),
            code not in (".e", "f"),
        )
        for code, content in sorted(contents.items())
    ]


def test_scan_folder_reads_one_run_and_scan_objects_is_recursive(spark, tmp_path):
    root = write_files(tmp_path, {"a.json": b"1", "b/c/d/e.json": b"2"})
    run_ts = utc("2026-01-18")
    assert collect_sorted_rows(scan_folder(spark, root, run_ts)) == [
        ("a.json", run_ts, "1")
    ]
    objects_df = scan_objects(spark, root).filter("modified_at IS NOT NULL")
    assert collect_sorted_rows(objects_df, "object_path", "body") == [
        ("a.json", "1"),
        ("b/c/d/e.json", "2"),
    ]


def test_paginated_listing_returns_all_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(file_sources, "_ENTRIES_PER_BATCH", 64)
    files = {f"{i}.json": b"1" * (i % 3) for i in range(1_000)}
    files_df = scan_folder(spark, write_files(tmp_path, files), utc("2026-01-18"))
    assert dict(collect_sorted_rows(files_df, "file_name", "content")) == {
        name: content.decode() for name, content in files.items()
    }


def test_missing_and_empty_folders_raise(spark, tmp_path):
    with pytest.raises(MissingInputError):
        scan_run_folders(spark, str(tmp_path / "absent"))
    with pytest.raises(EmptyInputError):
        scan_run_folders(
            spark, write_files(tmp_path, {"20260118T043000Z/a.txt": b"{}"})
        )


def test_parse_bindings_combines_result_pages_in_order(spark):
    def make_page(*items):
        return f'{{"results": {{"bindings": [{", ".join(make_binding(item=item) for item in items)}]}}}}'

    pages = [
        landed("2", 9, wrap_in_envelope(make_page("Q1"))),
        landed("1", 9, make_page("Q3", "Q2")),
    ]
    bindings_df = parse_bindings(
        table(spark, "forecast_files", [*pages, landed("3", 9, make_page())])
    )
    actual = collect_sorted_rows(
        flatten_bindings(bindings_df), "binding_id", "entity_id"
    )
    assert actual == [(1, "Q3"), (2, "Q2"), (3, "Q1")]

    # Simulate a truncated page.
    with pytest.raises(UnreadableInputError, match="3.json"):
        parse_bindings(
            table(
                spark, "forecast_files", [*pages, landed("3", 9, make_page("Q4")[:-9])]
            )
        )
