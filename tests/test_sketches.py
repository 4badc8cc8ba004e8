"""Tests comparing sketch-based estimates with exact results."""

import pytest

from filinglake.analytics import sketches
from filinglake.analytics.duckdb_sql import BANK_COUNTS_SQL, PEER_MARGINS_SQL
from tests.building import make_data_dir, quarter_ends
from tests.comparing import run_sql

HEAVY_HITTER_COUNTS = {1: 20_000, 2: 900, 3: 700, 4: 300}


@pytest.fixture(scope="module")
def crowd(tmp_path_factory):
    """Build a dataset that exceeds every sketch's capacity and has heavy hitters and null keys."""
    dates = quarter_ends(2023, 2024)
    rows = [
        {
            "cert": 100 + n % 30_011,
            "repdte": dates[n % 8],
            "asset": 1000,
            "eintexp": 0.0,
        }
        | {"intinc": float(n * 7919 % 1009)}
        for n in range(45_000)
    ]
    rows += [
        {"cert": cert, "repdte": "20230215"}
        for cert, n in HEAVY_HITTER_COUNTS.items()
        for _ in range(n)
    ]
    rows += [{"cert": None, "repdte": "20230331"}] * 5_000 + [
        {"cert": 5, "repdte": "bad"}
    ]
    return make_data_dir(tmp_path_factory.mktemp("crowd"), financials=rows)


def test_approx_bank_counts_are_within_tolerance_and_stored_sketches_are_small(
    spark, crowd, database
):
    exact_counts = run_sql(crowd, BANK_COUNTS_SQL).to_pylist()
    estimates = sketches.approx_bank_counts(spark, crowd, database).collect()
    estimates_by_period = {row.period: row for row in estimates}
    assert len(estimates_by_period) == len(exact_counts) == 11
    for row in exact_counts:
        assert estimates_by_period[row["period"]].row_count == row["row_count"]
        assert estimates_by_period[row["period"]].approx_banks == pytest.approx(
            row["banks"], rel=0.05
        )
    sketch_sizes = [
        len(row.banks)
        for row in spark.table(f"{database}.bank_count_sketches").collect()
    ]
    assert len(sketch_sizes) == 8 and max(sketch_sizes) < 17_000


def test_approx_quantiles_are_observed_margins_within_rank_tolerance(spark, crowd):
    margins_pdf = run_sql(crowd, PEER_MARGINS_SQL).to_pandas()
    estimates = sketches.approx_peer_quantiles(spark, crowd).collect()
    assert len(estimates) == 8 * len(sketches.PERCENTILES)
    for row in estimates:
        group = margins_pdf.nim[margins_pdf.report_date == row.report_date]
        min_rank = (group < row.approx_nim).sum() + 1
        max_rank = (group <= row.approx_nim).sum()
        target_rank = row.percentile / 100 * len(group)
        tolerance = 0.01 * len(group) + 1
        assert row.bank_count == len(group)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


def test_approx_heavy_refilers_returns_only_heavy_hitters(spark, crowd):
    total_rows = 45_000 + sum(HEAVY_HITTER_COUNTS.values()) + 1
    heavy_hitters = sketches.approx_heavy_refilers(spark, crowd).collect()
    assert sorted(row.cert for row in heavy_hitters) == [1, 2, 3]
    for row in heavy_hitters:
        assert row.total_rows == total_rows
        assert row.approx_rows == pytest.approx(
            HEAVY_HITTER_COUNTS[row.cert], abs=0.005 * total_rows
        )
