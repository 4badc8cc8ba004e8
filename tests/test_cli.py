import json

import pytest

from filinglake import cli
from filinglake.cli import discover_jobs, main
from tests.building import (
    make_data_dir,
    make_page_body,
    collect_sorted_tuples,
    write_file,
)


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert (
        "gold_bank_metrics" in discover_jobs() and "read_table" not in discover_jobs()
    )


def test_run_passes_job_parameters_and_writes_output(spark, odd_data, tmp_path):
    output_dir = str(tmp_path / "result")
    command = [
        "run",
        "latest_quarter_summary",
        "--data",
        odd_data,
        "--output",
        output_dir,
    ]
    assert main([*command, "--set", "periods=2"]) == 0
    assert spark.read.parquet(output_dir).count() == 2
    with pytest.raises(SystemExit, match="'quarters'; it takes periods"):
        main([*command, "--set", "quarters=2"])


def test_fetch_records_responses_and_exits_nonzero_on_partial_failure(
    spark, tmp_path, monkeypatch
):
    responses = {
        "history": (200, make_page_body({"CERT": 1}, total=1)),
        "summary": (500, ""),
    }
    monkeypatch.setattr(
        cli,
        "HttpFetcher",
        lambda url: lambda request, _: responses[request["endpoint"]],
    )
    command = ["fetch", "--url", "https://filings.example", "--data", str(tmp_path)]
    assert main([*command, "--endpoint", "history", "--endpoint", "summary"]) == 1
    audit_df = discover_jobs()["api_fetch_audit"](spark, str(tmp_path))
    assert collect_sorted_tuples(audit_df, "endpoint", "outcome") == [
        ("history", "complete"),
        ("summary", "failed"),
    ]


def test_backfill_and_merge_update_same_table(spark, database, tmp_path):
    filings = [{"cert": 1, "repdte": date} for date in ("20221231", "20230331")]
    data_dir = make_data_dir(tmp_path, financials=filings)
    target_args = ["--database", database, "--table", "silver"]
    main(
        [
            "backfill",
            "--data",
            data_dir,
            "--first",
            "2023-01-01",
            "--last",
            "2023-12-31",
            *target_args,
        ]
    )
    assert spark.table(f"{database}.silver").count() == 1
    main(
        [
            "merge",
            "silver",
            "--delivery",
            f"{data_dir}/financials.parquet",
            *target_args,
        ]
    )
    assert spark.table(f"{database}.silver").count() == 2


def test_build_exits_nonzero_when_data_test_fails(spark, database, tmp_path):
    write_file(
        tmp_path / "financials/array/a.json", json.dumps([{"CERT": 1, "REPDTE": "bad"}])
    )
    assert main(["build", "--stage", str(tmp_path), "--database", database]) == 1


def test_watch_loads_available_files_and_preserves_session_conf(
    spark, database, tmp_path
):
    write_file(tmp_path / "history/ndjson/a.json", "{}\n{}\n")
    original_conf = spark.conf.getAll
    assert (
        main(["watch", "documents", "--folder", str(tmp_path), "--database", database])
        == 0
    )
    assert collect_sorted_tuples(
        spark.table(f"{database}.load_log"), "rows_loaded"
    ) == [(2,)]
    assert spark.conf.getAll == original_conf


def test_refresh_compact_and_audit(spark, database, tmp_path, capsys):
    data_dir = make_data_dir(tmp_path, financials=[{"cert": 1, "repdte": "20221231"}])
    assert (
        main(["refresh", "--data", data_dir, "--database", database, "--number", "3"])
        == 0
    )
    assert (
        main(["compact", "--database", database, "--table", "silver_financials"]) == 0
    )
    assert main(["audit", "--database", database]) == 0
    stdout = capsys.readouterr().out
    assert "2022-12-31" in stdout and stdout.count("gold_bank_metrics") == 24
