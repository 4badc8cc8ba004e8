"""Tests for the filing streaming jobs, with restarts between input batches."""

import math
import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from filinglake.jobs.incremental import read_silver
from filinglake.jobs.layers import read_gold
from filinglake.plans.gold import bank_metrics
from filinglake.plans.silver import build_silver_filings, build_mergeable_filings
from filinglake.sources.tables import refresh_and_read_table
from filinglake.streaming import filings
from filinglake.streaming.runner import STREAM_SETTINGS, read_filing_stream, run_stream
from tests.building import (
    make_arrow_table,
    parse_utc,
    data_files,
    day,
    make_raw_df,
    quarter_ends,
    collect_sorted_tuples,
)
from tests.comparing import assert_same_rows
from tests.measuring import collect_job_metrics


class StreamingHarness:
    def __init__(self, spark, folder, database):
        self.spark = spark
        self.folder = folder
        self.database = database
        self.delivered = 0

    def deliver(self, *rows):
        # Write to a hidden file, then rename it, so a running stream never reads a partial file.
        staging_path = self.folder / "_arriving"
        pq.write_table(
            make_arrow_table("financials", rows, self.delivered + 1), staging_path
        )
        staging_path.rename(self.folder / f"{self.delivered}.parquet")
        self.delivered += len(rows)

    def start(self, job, **options):
        return job(self.spark, str(self.folder), self.database, **options)

    def process(self, job, *rows):
        self.deliver(*rows)
        self.start(job)

    def everything(self):
        return self.spark.read.parquet(str(self.folder))

    def table(self, name):
        return refresh_and_read_table(self.spark, f"{self.database}.{name}")


@pytest.fixture
def inbox(spark, tmp_path, database):
    return StreamingHarness(spark, tmp_path, database)


def make_filing(cert, repdte, loaded="2025-01-01", **financials):
    return {
        "cert": cert,
        "repdte": repdte,
        "ingested_at": parse_utc(loaded),
        **financials,
    }


def test_layers_match_batch_results_after_each_run_and_crash_recovery(
    spark, inbox, monkeypatch
):
    def assert_layers_match_batch():
        source_df = inbox.everything()
        silver_df = read_silver(spark, f"{inbox.database}.silver_financials")
        assert_same_rows(
            inbox.table("bronze_financials").drop("delivery_no"), source_df
        )
        assert_same_rows(silver_df, build_mergeable_filings(source_df))
        assert_same_rows(
            read_gold(spark, inbox.database),
            bank_metrics(build_silver_filings(source_df)),
        )

    def simulate_crash(*_):
        raise OSError("stopped between silver and gold")

    job = filings.refresh_on_arrival
    inbox.process(
        job, make_filing(1, "20230331", asset=10), make_filing(1, "20230930", asset=40)
    )
    assert_layers_match_batch()
    late_rows = [
        make_filing(1, "20230630", asset=20),
        make_filing(1, "20230331", "2020-01-01"),
        make_filing(None, "x"),
    ]
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(filings, "repair_gold", simulate_crash)
        inbox.process(job, *late_rows)
    inbox.start(job)
    assert_layers_match_batch()


def test_gold_refresh_handles_gaps_and_null_keys_and_skips_unaffected_partitions(
    spark, inbox
):
    job = filings.refresh_on_arrival
    gold_table = f"{inbox.database}.gold_bank_metrics"
    inbox.process(
        job,
        *(make_filing(cert, "20230930", asset=40, roa=2.0) for cert in (None, 1, 2, 3)),
        make_filing(2, "20200331", asset=10, roa=0.5),
        make_filing(3, "x", asset=20, roa=1.0),
        make_filing(1, "20231231", asset=80),
    )
    files_before = data_files(spark, gold_table)
    late_rows = [make_filing(cert, "20230630", asset=5) for cert in (None, 1)]
    for batch in (late_rows, [make_filing(2, "20200331", "2021-01-01", asset=99)]):
        inbox.process(job, *batch)
        expected_df = bank_metrics(build_silver_filings(inbox.everything()))
        assert_same_rows(read_gold(spark, inbox.database), expected_df)
    assert files_before & data_files(spark, gold_table) == {
        path for path in files_before if "2023-09-30" not in path
    }


def test_micro_batch_shuffles_financials_once_each_for_silver_and_gold(spark, inbox):
    def make_random_filings(certs):
        ratio_cols = ("nperfv", "rbc1rwaj", "roa", "roe")
        return [
            make_filing(cert, repdte, **{name: rng.random() for name in ratio_cols})
            for cert in certs
            for repdte in quarter_ends(2023, 2023)
        ]

    job, rng, inbox.spark = (
        filings.refresh_on_arrival,
        random.Random(0),
        spark.newSession(),
    )
    inbox.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    inbox.process(job, *make_random_filings(range(2_000)))
    inbox.deliver(*make_random_filings(range(1_500, 2_500)))
    baseline_bytes = collect_job_metrics(
        spark, build_mergeable_filings(inbox.everything()).collect
    )["shuffled_bytes"]
    assert (
        baseline_bytes
        < collect_job_metrics(spark, lambda: inbox.start(job))["shuffled_bytes"]
        < 2.5 * baseline_bytes
    )


def test_restating_older_quarter_does_not_overwrite_latest_position(inbox):
    job = filings.track_positions
    inbox.process(
        job,
        make_filing(1, "20230630", asset=5),
        make_filing(2, "20230630", asset=6, roa=1.0),
    )
    inbox.process(
        job,
        make_filing(1, "20230331", "2026-01-01", asset=7),
        make_filing(2, "20230630", asset=8, roa=math.nan),
        make_filing(2, "bad"),
        make_filing(None, "20230630"),
    )
    positions = collect_sorted_tuples(
        inbox.table("bank_positions"), "cert", "asset", "roa", "deliveries"
    )
    assert positions == [(1, 5, None, 2), (2, 8, None, 2)]


def test_running_stream_counts_late_rows_by_ingestion_date(inbox):
    inbox.deliver(
        make_filing(1, "20230331", "2020-01-01T23:59", asset=0),
        make_filing(1, "x", "2025-01-01"),
    )
    query = inbox.start(filings.monitor_expectations, every="100 milliseconds")
    try:
        query.processAllAvailable()
        inbox.deliver(make_filing(2, "20230331", "2020-01-01", asset=1, rbc1rwaj=9.0))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(inbox.table("daily_expectations")) == [
        (day("2020-01-01"), "test", 2, 0, 1, 0, 1),
        (day("2025-01-01"), "test", 1, 1, 1, 1, 1),
    ]


def test_drops_duplicates_regardless_of_lateness_and_keeps_restatements(inbox):
    job = filings.pass_distinct_filings
    inbox.process(
        job,
        make_filing(1, "x", "2015-01-01", roa=0.0),
        make_filing(None, None, roa=math.nan),
    )
    inbox.process(
        job,
        make_filing(1, "x", roa=-0.0),
        make_filing(None, None),
        make_filing(1, "x", roa=0.5),
    )
    distinct_rows = collect_sorted_tuples(
        inbox.table("distinct_filings"), "cert", "roa"
    )
    assert distinct_rows == [(None, None), (1, 0.0), (1, 0.5)]


def test_alerts_keep_lowest_ratio_and_are_never_retracted(spark, inbox):
    banks_df = make_raw_df(
        spark, "institutions", [{"cert": 1, "name": "Old"}, {"cert": 1, "name": "New"}]
    )
    job = partial(filings.raise_capital_alerts, institutions=banks_df, threshold=8)
    inbox.process(
        job,
        make_filing(1, "20230331", rbc1rwaj=5.0),
        make_filing(2, "20220331", rbc1rwaj=7.0),
    )
    inbox.process(
        job,
        make_filing(1, "20230331", "2024-06-01", rbc1rwaj=7.5),
        make_filing(2, "20220331", "2026-06-01", rbc1rwaj=12.0),
        make_filing(3, "20230331", rbc1rwaj=8.0),
        make_filing(4, "20230331", rbc1rwaj=-math.inf),
    )
    alerts_df = inbox.table("capital_alerts")
    assert collect_sorted_tuples(
        alerts_df, "cert", "lowest_ratio", "year(first_seen_at)", "name"
    ) == [
        (1, 5.0, 2024, "New"),
        (2, 7.0, 2025, None),
    ]


def test_position_updates_are_appended_and_periodically_compacted(spark, inbox):
    job = partial(filings.track_positions, compact_every=2)
    updates_table = filings.POSITION_UPDATES_TABLE
    inbox.process(job, *(make_filing(cert, "20230331", asset=0) for cert in range(4)))
    initial_files = data_files(spark, f"{inbox.database}.{updates_table}")
    inbox.process(job, make_filing(1, "20230630", asset=1))
    assert initial_files < data_files(spark, f"{inbox.database}.{updates_table}")
    for cert in (2, 3):
        inbox.process(job, make_filing(cert, "20230630", asset=cert))
    assert collect_sorted_tuples(
        inbox.table(updates_table).groupBy("delivery_no").count()
    ) == [(2, 4), (3, 1)]
    assert collect_sorted_tuples(inbox.table("bank_positions"), "cert", "asset") == [
        (n, n) for n in range(4)
    ]


def test_stream_inherits_caller_config_without_modifying_it(spark, inbox):
    def capture_confs(batch_df, _):
        captured_confs.extend(
            [caller_session.conf.getAll, batch_df.sparkSession.conf.getAll]
        )

    caller_session = spark.newSession()
    captured_confs = []
    caller_session.conf.set("spark.sql.shuffle.partitions", "3")
    inbox.deliver(make_filing(1, "20230331"))
    original_conf = caller_session.conf.getAll
    run_stream(
        read_filing_stream(caller_session, str(inbox.folder)),
        inbox.database,
        "look",
        None,
        capture_confs,
    )
    assert captured_confs[0] == original_conf
    assert captured_confs[1]["spark.sql.shuffle.partitions"] == "3"
    assert all(
        captured_confs[1][key] == original_conf.get(key, value)
        for key, value in STREAM_SETTINGS.items()
    )
