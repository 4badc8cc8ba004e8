"""Tests for job outputs, failure recovery and idempotent reruns."""

import json
import logging

import pytest

from filinglake.audits.feeds import landing_file_validation
from filinglake.audits.tables import summarize_by_report_date
from filinglake.jobs import bronze, incremental, layers
from filinglake.jobs.declarative import refresh_layers, summarize_refresh
from filinglake.jobs.warehouse import build_and_test, publish_staging
from filinglake.plans.gold import bank_metrics
from filinglake.plans.silver import build_silver_filings, build_mergeable_filings
from filinglake.sinks.tables import append_rows, describe_table
from tests.building import (
    parse_utc,
    data_files,
    make_data_dir,
    day,
    make_raw_df,
    make_page_body,
    collect_sorted_tuples,
    write_file,
)
from tests.comparing import assert_same_rows
from tests.measuring import collect_job_metrics


def create_api_responses_df(spark, assets):
    record = {
        "CERT": 1,
        "REPDTE": "20240331",
        "ASSET": assets,
        "INTINC": 2,
        "EINTEXP": 1,
    }
    return make_raw_df(
        spark,
        "api_responses",
        [{"body": make_page_body(record)}, {"run_id": 2, "status": 500}],
    )


def create_filings_df(spark, first_id, ingested_at, *rows):
    records = [
        dict(zip(("cert", "repdte", "asset"), row), ingested_at=parse_utc(ingested_at))
        for row in rows
    ]
    return make_raw_df(spark, "financials", records, first_id)


def test_medallion_run_resumes_from_failed_task(spark, database, monkeypatch, caplog):
    def fail(*_):
        raise OSError("the cluster went away")

    caplog.set_level(logging.INFO, "filinglake")
    assert layers.run_medallion(create_api_responses_df(spark, 100), database) == [
        "bronze",
        "silver",
        "gold",
    ]
    assert "total_rows=1" in caplog.text and "avg_nim=4.0" in caplog.text
    assert collect_sorted_tuples(
        spark.table(f"{database}.failed_fetches"), "run_id"
    ) == [(2,)]

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(layers, "refresh_silver", fail)
        layers.run_medallion(create_api_responses_df(spark, 200), database)
    assert collect_sorted_tuples(layers.read_gold(spark, database), "total_assets") == [
        (100,)
    ]

    assert layers.run_medallion(create_api_responses_df(spark, 300), database) == [
        "silver",
        "gold",
    ]
    assert collect_sorted_tuples(layers.read_gold(spark, database), "total_assets") == [
        (200,)
    ]
    table_metadata = [
        describe_table(spark, f"{database}.{t}") for t in layers.LAYER_TABLES.values()
    ]
    partition_columns = [table["partition_columns"] for table in table_metadata]
    assert partition_columns == [["repdte"], ["report_date"], ["report_date"]]


def test_declarative_refresh_overwrites_tables_and_appends_to_event_log(
    spark, database
):
    refresh_layers(create_api_responses_df(spark, 100), database)
    summary_df = summarize_refresh(
        spark, database, refresh_layers(create_api_responses_df(spark, 0), database)
    )
    assert collect_sorted_tuples(
        summary_df.where("row_count = 1"), "quality", "metric"
    ) == [
        ("bronze", "rows"),
        ("gold", "rows"),
        ("silver", "non_null_capital_ratio"),
        ("silver", "positive_assets"),
        ("silver", "rows"),
    ]
    assert spark.table(f"{database}.event_log").count() == 8
    table_metadata = [
        describe_table(spark, f"{database}.{t}") for t in layers.LAYER_TABLES.values()
    ]
    assert [len(table["columns"]) for table in table_metadata if table["comment"]] == [
        18,
        15,
        24,
    ]


def test_staging_view_reflects_appended_documents(spark, database):
    def append_document(first_id, assets):
        raw_json = json.dumps({"CERT": 1, "REPDTE": 20240331, "ASSET": assets})
        documents_df = make_raw_df(
            spark, "financial_documents", [{"raw_data": raw_json}], first_id
        )
        append_rows(documents_df, f"{database}.documents")

    append_document(1, 100)
    view = publish_staging(spark, f"{database}.documents", database)
    assert collect_sorted_tuples(spark.table(view), "total_assets") == [(100,)]
    append_document(2, 50)
    assert collect_sorted_tuples(spark.table(view), "total_assets") == [(50,)]
    assert describe_table(spark, view)["type"] == "VIEW"


def test_warehouse_build_fails_until_restatement_fills_null_assets(
    spark, database, tmp_path
):
    filing = {"CERT": 1, "REPDTE": "20240331"}
    write_file(
        tmp_path / "financials/array/1.json",
        json.dumps([filing | {"ASSET": 1}, filing]),
    )
    # Simulate an HTML error page saved in place of a JSON file.
    write_file(tmp_path / "financials/array/2.json", "<html>")
    first_build = build_and_test(spark, str(tmp_path), database)
    assert not first_build.passed and first_build.tests.count() == 5
    failed_tests = collect_sorted_tuples(first_build.tests.where("NOT passed"))
    assert failed_tests == [("stg_financials", "total_assets", 1, 1, False)]

    write_file(
        tmp_path / "financials/array/0.json", json.dumps([filing | {"ASSET": 2}])
    )
    assert build_and_test(spark, str(tmp_path), database).passed
    assert spark.table(f"{database}_bronze.financials_documents").count() == 3
    gold_metadata = describe_table(spark, f"{database}_gold.gold_bank_metrics")
    assert gold_metadata["comment"] and all(
        column["comment"] for column in gold_metadata["columns"][:2]
    )


def test_invalid_files_are_quarantined_unchanged(spark, database, tmp_path):
    # The second file is deliberately malformed.
    contents = ("[]", "[é\r\n")
    files = [
        {"dataset": "history", "layout": "array", "content": text} for text in contents
    ]
    landing_file_validation(
        spark, make_data_dir(tmp_path, landing_files=files), database
    )
    assert collect_sorted_tuples(
        spark.table(f"{database}.quarantined_files"), "content"
    ) == [("[é\r\n",)]


def test_out_of_order_and_repeated_merges_match_single_batch(spark, database):
    table = f"{database}.silver"
    old_df = create_filings_df(
        spark, 1, "2024-01-01", (1, "20230331", 1), (None, "x", 2), (2, "20230630", 3)
    )
    new_df = create_filings_df(
        spark, 9, "2024-02-01", (1, "20230331", None), (None, None, 4), (None, "", 5)
    )
    for batch_df in (new_df, old_df, old_df):
        incremental.merge_silver(batch_df, table)
    assert_same_rows(
        incremental.read_silver(spark, table),
        build_mergeable_filings(old_df.union(new_df)),
    )


def test_refresh_shuffles_each_filing_once_per_table(spark, database):
    filings_df = create_filings_df(
        spark, 1, "2024-05-01", *((cert, "20240331", 10) for cert in range(100))
    )
    metrics = collect_job_metrics(
        spark, lambda: layers.refresh_silver_and_gold(filings_df, database, 1)
    )
    assert metrics["shuffled_rows"] == 2 * 100
    assert_same_rows(
        layers.read_gold(spark, database),
        bank_metrics(build_silver_filings(filings_df)),
    )


def test_gold_repair_matches_full_rebuild(spark, database):
    quarters = ("20230331", "20230930", "20231231", "20240331")
    old_df = create_filings_df(
        spark, 1, "2024-05-01", *((c, q, 10) for c in (1, 2, 3, None) for q in quarters)
    )
    new_df = create_filings_df(
        spark, 99, "2024-06-01", (1, "20230630", 20), (2, "20240331", 10), (None, "", 5)
    )
    table = f"{database}.{layers.GOLD_TABLE}"
    layers.refresh_gold(build_silver_filings(old_df), database)

    upserts_df = incremental.repair_gold(build_silver_filings(new_df), table)
    assert collect_sorted_tuples(
        upserts_df, "cert", "report_date", "change_type", "assets_qoq_chg"
    ) == [
        (None, None, "inserted", None),
        (None, day("2023-03-31"), "follower", 100),
        (1, day("2023-06-30"), "inserted", 100),
        (1, day("2023-09-30"), "follower", -50),
        (2, day("2024-03-31"), "replaced", 0),
    ]
    rebuilt_df = bank_metrics(build_silver_filings(old_df.union(new_df)))
    assert_same_rows(layers.read_gold(spark, database), rebuilt_df)
    incremental.repair_gold(build_silver_filings(new_df), table)
    assert_same_rows(layers.read_gold(spark, database), rebuilt_df)


@pytest.mark.parametrize("kind", ["VIEW", "MANAGED"])
def test_last_repair_table_contains_all_upserts(spark, database, kind):
    old_df = create_filings_df(
        spark, 1, "2024-05-01", (1, "20230930", 10), (2, "20230930", 10)
    )
    changes_df = build_silver_filings(
        create_filings_df(spark, 9, "2024-06-01", (1, "20230630", 20), (None, "", 5))
    )
    table = f"{database}.{layers.GOLD_TABLE}"
    layers.refresh_gold(build_silver_filings(old_df), database)
    if kind == "MANAGED":
        append_rows(changes_df, f"{table}_last_repair")
    incremental.repair_gold(changes_df, table)
    expected_df = incremental.compute_gold_upserts(
        bank_metrics(build_silver_filings(old_df)), changes_df
    )
    assert collect_sorted_tuples(
        spark.table(f"{table}_last_repair")
    ) == collect_sorted_tuples(expected_df)
    assert spark.catalog.getTable(f"{table}_last_repair").tableType == kind


def test_backfill_overwrites_only_partitions_in_date_range(spark, database):
    table = f"{database}.silver"
    dates = ("20221231", "20230331", "20230630", "20230231")
    incremental.initialize_silver(
        create_filings_df(spark, 1, "2024-01-01", *((1, d, 1) for d in dates)), table
    )
    out_of_range_files = {
        path for path in data_files(spark, table) if "=2023" not in path
    }
    dates = ("20221231", "20230331", "20231231", "20230231")
    bronze_df = create_filings_df(spark, 9, "2024-02-01", *((1, d, 2) for d in dates))
    for _ in range(2):
        incremental.backfill_silver(
            bronze_df, table, day("2023-01-01"), day("2023-12-31")
        )
    totals_df = summarize_by_report_date(incremental.read_silver(spark, table))
    assert collect_sorted_tuples(totals_df, "report_date", "asset_total") == [
        (None, 1),
        (day("2022-12-31"), 1),
        (day("2023-03-31"), 2),
        (day("2023-12-31"), 2),
    ]
    assert len(out_of_range_files) == 2 and out_of_range_files < data_files(
        spark, table
    )


def test_master_merge_is_order_independent_and_idempotent(spark, database):
    def make_snapshot_df(first_id, loaded_at, *banks):
        rows = [
            {"cert": cert, "name": name, "loaded_at": parse_utc(loaded_at)}
            for cert, name in banks
        ]
        return make_raw_df(spark, "institutions", rows, first_id)

    table = f"{database}.master"
    old_df = make_snapshot_df(1, "2021-06-01", (1, "Old Name"))
    new_df = make_snapshot_df(
        5, "2023-06-01", (1, "Twice"), (1, None), (2, "New"), (None, "Nobody")
    )
    for snapshot_df in (new_df, old_df, new_df):
        incremental.merge_master(snapshot_df, table)
    master_df = incremental.read_master(spark, table)
    assert collect_sorted_tuples(
        master_df, "cert", "name", "year(loaded_at)", "year(first_loaded_at)"
    ) == [
        (1, None, 2023, 2021),
        (2, "New", 2023, 2023),
    ]
    assert collect_sorted_tuples(spark.table(f"{table}_rejects"), "name") == [
        ("Nobody",)
    ]


def test_bronze_preserves_arbitrary_report_date_strings(spark, database):
    dates = ["2" * 300, "__HIVE_DEFAULT_PARTITION__", "20240331", "é\n%"]
    responses_df = make_raw_df(
        spark,
        "api_responses",
        [{"body": make_page_body(*({"REPDTE": d} for d in dates))}],
    )
    direct_df = bronze.load_direct_datasets(responses_df, database)["financials"]
    for df in (layers.refresh_bronze(responses_df, database), direct_df):
        assert collect_sorted_tuples(df, "repdte") == [
            (date,) for date in sorted(dates)
        ]


def test_direct_load_applies_audit_columns_partitioning_and_schema_evolution(
    spark, database
):
    def load(*pages):
        responses = [
            {
                "endpoint": endpoint,
                "body": make_page_body(*records),
                "fetched_at": parse_utc("2025-03-04T05:06:07"),
            }
            for endpoint, *records in pages
        ]
        return bronze.load_direct_datasets(
            make_raw_df(spark, "api_responses", responses), database, True
        )

    large_id = 2**53 + 1
    first_load = load(
        ("financials", {"CERT": 1, "EQ": 8, "ID": large_id}, {"ID": 0.5}),
        ("failures", {"CERT": 2}),
    )
    audit_columns = ("unix_seconds(_ingested_at)", "_source", "_batch_id")
    assert collect_sorted_tuples(first_load["financials"], "eq", "id") == [
        (None, "0.5"),
        (8, str(large_id)),
    ]
    assert set(collect_sorted_tuples(first_load["financials"], *audit_columns)) == {
        (
            parse_utc("2025-03-04T05:06:07").timestamp(),
            "fdic_financials",
            "20250304_050607",
        )
    }
    assert [name for name in first_load["failures"].columns if name[0] == "_"] == [
        "_ingested_at"
    ]
    table_metadata = {
        name: describe_table(spark, f"{database}.{name}") for name in first_load
    }
    assert {
        name: table.get("partition_columns") for name, table in table_metadata.items()
    } == {
        "financials": ["repdte"],
        "institutions": None,
        "failures": None,
    }

    second_load = load(("financials", {"cert": "3", "Eq": "n/a", "NOTE": None}))
    assert collect_sorted_tuples(second_load["financials"], "cert", "eq", "id") == [
        (3, "n/a", None)
    ]
    assert collect_sorted_tuples(second_load["failures"], "cert") == [(2,)]
    assert collect_sorted_tuples(
        bronze.get_field_stats(spark, database, "financials")
    ) == [
        ("CERT", 1, 1, 1),
        ("EQ", 1, 1, 1),
        ("ID", 1, 1, 0),
        ("NOTE", 2, 1, 0),
    ]


def test_failed_refresh_is_reported_and_next_refresh_recovers(spark, database):
    def get_status():
        return collect_sorted_tuples(
            layers.get_refresh_status(spark, database),
            "table_name",
            "written_by",
            "asset_total",
        )

    old_df, new_df = (
        create_filings_df(spark, 1, "2024-01-01", (1, "20230331", assets))
        for assets in (5, -7)
    )
    layers.refresh_silver_and_gold(old_df, database, 1)
    with pytest.raises(layers.RefreshFailed, match=layers.GOLD_TABLE):
        layers.refresh_silver_and_gold(
            new_df, database, 2, {layers.GOLD_TABLE: "total_assets > 0"}
        )
    assert get_status() == [(layers.GOLD_TABLE, 1, 5), (layers.SILVER_TABLE, 2, -7)]
    layers.refresh_silver_and_gold(new_df, database, 3)
    assert get_status() == [(layers.GOLD_TABLE, 3, -7), (layers.SILVER_TABLE, 3, -7)]
