"""Tests for generic operators against brute-force references, using random data with a hot key."""

import bisect
import itertools
import random

import numpy as np
import pytest

from filinglake.operators.as_of import join_as_of
from filinglake.operators.chains import resolve_chains
from filinglake.operators.changes import QuarterlySeries
from filinglake.operators.latest import keep_earliest, keep_latest
from filinglake.operators.quality import (
    check_not_null,
    evaluate_expectations,
    flag_rows,
    flag_summary,
    find_null_rows,
)
from filinglake.operators.ranks import exact_quantiles, with_percent_rank
from filinglake.operators.records import records_to_table
from filinglake.operators.top import newest_records
from filinglake.operators.versions import build_versions
from tests.building import make_df_from_columns, collect_sorted_tuples


def test_keep_latest_preserves_whole_rows_and_groups_null_keys(spark):
    df = make_df_from_columns(
        spark, key=[1, 1, None, None], seen=[1, 2, 4, 3], value=[7, None, 8, 9]
    )
    assert collect_sorted_tuples(keep_latest(df, ["key"], ["seen"])) == [
        (None, 4, 8),
        (1, 2, None),
    ]
    assert collect_sorted_tuples(keep_earliest(df, ["key"], ["seen"])) == [
        (None, 3, 9),
        (1, 1, 7),
    ]


def test_keep_latest_breaks_ties_deterministically(spark):
    for values in ([1, 3, 2], [3, 2, 1]):
        df = make_df_from_columns(spark, key=[1, 1, 1], seen=[5, 5, 5], value=values)
        assert collect_sorted_tuples(keep_latest(df, ["key"], ["seen"])) == [(1, 5, 3)]


def test_inferred_types_widen_to_fit_all_values(spark):
    json_strings = [
        '{"A": 1, "B": 1, "C": 1, "D": null}',
        '{"A": null, "B": 2.5, "C": "x"}',
        "[]",
    ]
    df = records_to_table(
        make_df_from_columns(spark, text=json_strings).selectExpr(
            "parse_json(text) record"
        )
    )
    assert df.dtypes == [
        ("a", "bigint"),
        ("b", "double"),
        ("c", "string"),
        ("d", "string"),
    ]
    assert collect_sorted_tuples(df) == [
        (None,) * 4,
        (None, 2.5, "x", None),
        (1, 1.0, "1", None),
    ]


def test_null_values_yield_null_flags_and_fail_expectations(spark):
    df = make_df_from_columns(spark, n=[1, 2, 3], x=[None, 0, 5], y=[None, None, 1])
    flagged_df = flag_rows(df, {"zero": "x = 0"})
    assert collect_sorted_tuples(flagged_df, "n", "dq_zero") == [
        (1, None),
        (2, True),
        (3, False),
    ]
    assert flag_summary(flagged_df).first().asDict() == {"total_rows": 3, "zero": 1}
    assert collect_sorted_tuples(flag_summary(flagged_df.limit(0))) == [(0, None)]
    assert collect_sorted_tuples(evaluate_expectations(df, {"positive": "x > 0"})) == [
        ("positive", 1, 2)
    ]
    assert collect_sorted_tuples(check_not_null(df, ["n", "y"])) == [
        ("n", 3, 0, True),
        ("y", 3, 2, False),
    ]
    assert collect_sorted_tuples(find_null_rows(df, ["x", "y"], keep=["n"])) == [
        ("x", 1),
        ("y", 1),
        ("y", 2),
    ]


def test_quarterly_windows_respect_missing_quarters(spark):
    series = QuarterlySeries("bank", "q")
    df = make_df_from_columns(
        spark, bank=[1] * 5, q=[1, 2, 3, 4, 6], x=[10.0, 90.0, 30.0, 20.0, 60.0]
    )
    window_exprs = [series.earlier("x"), series.earlier("x", 4), series.following("x")]
    assert collect_sorted_tuples(
        df, "q", *window_exprs, series.trailing_median("x")
    ) == [
        (1, None, None, 90, 10),
        (2, 10, None, 30, 50),
        (3, 90, None, 20, 30),
        (4, 30, None, None, 25),
        (6, None, 90, None, 30),
    ]


def test_as_of_join_matches_effective_event_and_preserves_nulls(spark):
    df = make_df_from_columns(spark, key=[1, 1, 1, 2, None], day=[1, 5, 9, 5, 5])
    tags = ["a", None, "c", "d"]
    events_df = make_df_from_columns(
        spark, key=[1, 1, 1, None], since=[5, 7, 10, 1], tag=tags
    )
    assert collect_sorted_tuples(join_as_of(df, events_df, "key", "day", "since")) == [
        (None, 5, None, None),
        (1, 1, None, None),
        (1, 5, 5, "a"),
        (1, 9, 7, None),
        (2, 5, None, None),
    ]


def test_resolve_chains_matches_brute_force_traversal(spark):
    rng = random.Random(1)
    edges = {node: node + 1 for node in range(37)}
    edges |= {100: 101, 101: 102, 102: 100, 103: 100, 104: 103}
    edges |= {
        node: rng.choice([5, rng.randrange(200, 420)]) for node in range(200, 400)
    }

    def traverse(node):
        for hops in range(len(edges) + 1):
            if node not in edges:
                return node, hops
            node = edges[node]
        return None, None

    edges_df = make_df_from_columns(spark, a=list(edges), b=list(edges.values()))
    assert collect_sorted_tuples(resolve_chains(edges_df, "a", "b")) == [
        (a, b, *traverse(a)) for a, b in edges.items()
    ]


def test_chains_stay_within_their_group(spark):
    edges_df = make_df_from_columns(spark, a=[1, 2, 3], b=[2, 3, 4], year=[1, 1, 2])
    chains_df = resolve_chains(edges_df, "a", "b", within=["year"])
    assert collect_sorted_tuples(chains_df, "a", "chain_end") == [
        (1, 3),
        (2, 3),
        (3, 4),
    ]


@pytest.mark.parametrize("n", [1, 333, 950, 5000])
def test_newest_records_returns_exact_top_n(spark, n):
    rng = random.Random(2)
    sequence = rng.sample(range(-(10**6), 10**6), 1000)
    periods = [rng.choice([None, 1, 2, 2, 2, 3]) for _ in sequence]
    sorted_rows = sorted(
        zip(periods, sequence), key=lambda row: (row[0] or 0, row[1]), reverse=True
    )
    actual_df = newest_records(
        make_df_from_columns(spark, p=periods, s=sequence), "p", "s", n
    )
    assert collect_sorted_tuples(actual_df, "row_no", "p", "s") == [
        (i, *row) for i, row in enumerate(sorted_rows[:n])
    ]


@pytest.fixture(scope="module")
def samples():
    """Generate groups of size 1-29, plus large normal, narrow-range and heavily tied groups."""
    rng = np.random.default_rng(3)
    groups = {size: rng.integers(0, 9, size) / 2 for size in range(1, 30)}
    groups |= {
        size: rng.normal(size=size) for size in (499, 1000, 1001, 2002, 4003, 30_000)
    }
    groups[-1] = 1 + rng.random(9_000) * 1e-9
    groups[-2] = np.where(rng.random(9_000) < 0.6, 0.0, rng.normal(size=9_000))
    return groups


@pytest.fixture(scope="module")
def sample_rows(spark, samples):
    pairs = [
        (group, x)
        for group, values in samples.items()
        for x in [*values.tolist(), None]
    ]
    group, x = map(list, zip(*pairs))
    return make_df_from_columns(
        spark, id=list(range(len(pairs))), g=group, x=x
    ).repartition(5)


def test_quantiles_are_exact(samples, sample_rows):
    probabilities = {
        "low": 0,
        "q1": 0.25,
        "mid": 0.5,
        "near": 0.5005,
        "p99": 0.99,
        "top": 1,
    }
    actual = {
        g: quantiles
        for g, *quantiles in exact_quantiles(
            sample_rows, ["g"], "x", probabilities
        ).collect()
    }
    assert actual.keys() == samples.keys()
    for group, values in samples.items():
        expected = np.quantile(values, list(probabilities.values()))
        assert actual[group] == pytest.approx(expected, rel=0, abs=1e-14)


def test_percent_ranks_are_exact(samples, sample_rows):
    sorted_samples = {group: sorted(values) for group, values in samples.items()}
    ranked_rows = (
        with_percent_rank(sample_rows, ["g"], "x", row_key="id").toArrow().to_pylist()
    )
    assert sorted(row["id"] for row in ranked_rows) == list(range(sample_rows.count()))
    for row in ranked_rows:
        values, x = sorted_samples[row["g"]], row["x"]
        expected = (
            None
            if x is None
            else bisect.bisect_left(values, x) / max(len(values) - 1, 1)
        )
        assert (row["rank"], row["group_rows"]) == (expected, len(values) + 1)


@pytest.mark.parametrize("hot_key_rows", [None, 20, 10**6])
def test_versions_are_independent_of_hot_key_splitting(spark, hot_key_rows):
    rng = random.Random(4)
    histories = {
        key: rng.choices([None, 1, 2], k=rng.randint(1, 6)) for key in range(20)
    }
    histories[100] = rng.choices([None, 1], k=200)
    histories[101] = [7] * 300
    histories[102] = [1] * 250 + [2] * 10 + [1] * 240
    expected = []
    for key, history in histories.items():
        runs = [
            list(run)
            for _, run in itertools.groupby(enumerate(history), lambda row: row[1])
        ]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        expected += [
            (key, *run[0], n + 1, end_times[n], len(run)) for n, run in enumerate(runs)
        ]
    rows = [
        (key, time, x)
        for key, history in histories.items()
        for time, x in enumerate(history)
    ]
    key, time, x = map(list, zip(*rng.sample(rows, len(rows))))
    actual_df = build_versions(
        make_df_from_columns(spark, k=key, t=time, x=x),
        ["k"],
        ["t"],
        ["x"],
        hot_key_rows,
    )
    assert collect_sorted_tuples(actual_df) == expected
