"""Test the pipeline end to end: failure recovery, idempotent reruns, blocked runs and the CLI."""

from pathlib import Path
from unittest.mock import patch

import pytest

from rainshed.analytics.reports import regency_overview
from rainshed.cli import main
from rainshed.gold.star import Star
from rainshed.plans.refresh import Refresh, full_refresh
from rainshed.silver import documents
from tests.builders import (
    make_archive_row,
    make_binding,
    make_forecast_document,
    landed,
    pull,
    make_slot,
    stored,
)
from tests.support import Stopped, collect_rows, fail_before_commit, write_inputs

TABLES = {
    "bronze_objects": [
        stored("a", 12, make_forecast_document("a")),
        stored("b", 18, make_forecast_document("b")),
    ],
    "forecast_files": [
        landed(
            "b", 18, make_forecast_document("b", make_slot(0, t=31), make_slot(1, t=34))
        )
    ],
    "profile_bindings": pull(
        2, make_binding(item="Q1", itemLabel="Desa a", parentLabel="Hulu", pop=700)
    ),
}
EXPECTED_OVERVIEW = [("Kota", 2, 700, 3, 3, 30.0)]


def list_commit_files(lake) -> set[Path]:
    return set(Path(lake.root.uri).glob("**/versions/*.json"))


def test_refresh_resumes_idempotently_and_keeps_published_data_when_blocked(
    spark, lake, tmp_path
):
    inputs = write_inputs(tmp_path / "first", **TABLES)
    with fail_before_commit(lake.gold("dim_location"), after=1), pytest.raises(Stopped):
        Refresh(lake, inputs).run()
    commits_before_resume = list_commit_files(lake)

    assert collect_rows(full_refresh(spark, inputs, lake.root.uri)) == EXPECTED_OVERVIEW
    commits_after_resume = list_commit_files(lake)
    assert {
        path.parts[-3] for path in commits_after_resume - commits_before_resume
    } == {"dim_location", "fact_forecast"}
    assert collect_rows(full_refresh(spark, inputs, lake.root.uri)) == EXPECTED_OVERVIEW
    assert list_commit_files(lake) == commits_after_resume

    tables_without_forecast = TABLES | {
        "forecast_files": [landed("b", 19, '"maintenance"')]
    }
    blocked_overview_df = full_refresh(
        spark,
        write_inputs(tmp_path / "second", **tables_without_forecast),
        lake.root.uri,
    )
    assert collect_rows(blocked_overview_df) == [("Kota", 1, 700, 1, 1, 25.0)]
    assert Refresh(lake).is_blocked()
    assert collect_rows(regency_overview(Star.published(lake))) == EXPECTED_OVERVIEW


def test_refresh_parses_latest_documents_once(lake, tmp_path):
    with patch.object(
        documents, "with_parsed", wraps=documents.with_parsed
    ) as parse_spy:
        Refresh(lake, write_inputs(tmp_path / "inputs", **TABLES)).run()
    assert parse_spy.call_count == 1


def test_refresh_runs_only_requested_stage(lake):
    Refresh(lake).run("dim_weather")
    assert [path.parts[-3] for path in list_commit_files(lake)] == ["dim_weather"]
    with pytest.raises(ValueError, match="Unknown stage"):
        Refresh(lake).run("platinum")


def test_cli_runs_end_to_end_from_code_list_to_report(spark, lake, tmp_path, capsys):
    (tmp_path / "1.1.1.1.json").write_text(
        make_forecast_document("1.1.1.1", desa="Sari")
    )
    (tmp_path / "codes.txt").write_text("1.1.1.1\n1.1.1.2\n")
    (tmp_path / "people.sql").write_text(
        "SELECT nama_desa FROM dim_location WHERE populasi > :least"
    )
    claims = [("type", "Q9000000011"), ("parent", "Q9000000001"), ("population", "700")]
    graph_dir = write_inputs(
        tmp_path / "graph",
        entity_statements=[("Q1", *claim) for claim in claims],
        entity_labels=[("Q1", "id", "Sari"), ("Q9000000001", "en", "Hulu")],
    )
    root = lake.root.uri
    url_template = f"file://{tmp_path}/{{adm4}}.json"

    assert main(["report", root, "hottest"]) == 2
    assert (
        main(
            [
                "fetch",
                root,
                f"{tmp_path}/codes.txt",
                url_template,
                "--attempts=1",
                "--rate=99",
            ]
        )
        == 1
    )
    for command in (
        ["ingest", root],
        ["extract", root, graph_dir],
        ["refresh", root],
        ["export", root],
    ):
        assert main(command) == 0

    for report in ("hottest", "risk-ranking-by-name"):
        assert main(["report", root, report]) == 0
        assert "Sari" in capsys.readouterr().out
    assert main(["report", root, "affected-districts-top50"]) == 0
    assert "Hulu" in capsys.readouterr().out
    assert main(["explore", root, "map", "--risk", "Tinggi", "--min-t", "0"]) == 0
    assert "Sari" in capsys.readouterr().out
    output_path = str(tmp_path / "answer")
    sql_path = f"{tmp_path}/people.sql"
    assert (
        main(["sql", root, sql_path, "--param=least=99", "--output", output_path]) == 0
    )
    assert collect_rows(spark.read.parquet(output_path)) == [("Sari",)]


def test_cli_runs_job_by_name(spark, tmp_path, capsys):
    inputs = write_inputs(tmp_path, forecast_slots=[make_archive_row(1, t=31.5)])
    assert main(["job", "dashboard.measure_bounds", inputs]) == 0
    assert "31.5" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["job", "dashboard.nothing", inputs])
