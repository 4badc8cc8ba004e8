from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from filinglake.audits.tables import audit_database
from filinglake.operators.quality import enforce
from filinglake.sinks import merge
from filinglake.sinks.compaction import compact_table
from filinglake.sinks.merge import recover_table, upsert, upsert_latest
from filinglake.sinks.tables import (
    append_rows,
    database_folder,
    describe_table,
    ensure_database,
    ensure_table,
    overwrite_partitions,
    table_property,
    write_table,
)
from tests.building import make_df_from_columns, data_files, collect_sorted_tuples


def test_overwrite_merges_or_replaces_schema(spark, database):
    old_df = make_df_from_columns(spark, a=[1], b=["x"])
    new_df = make_df_from_columns(spark, c=[""], a=[2])
    for mode in ("merge", "replace"):
        write_table(old_df, f"{database}.{mode}d")
        write_table(new_df, f"{database}.{mode}d", schema_mode=mode)
    audit_df = audit_database(spark, database).where(
        "NOT is_partition AND file_count * byte_count > 0"
    )
    assert collect_sorted_tuples(
        audit_df.drop("is_partition", "file_count", "byte_count")
    ) == [
        ("merged", "a", 1, "bigint", 1, 1),
        ("merged", "b", 2, "string", 1, 0),
        ("merged", "c", 3, "string", 1, 1),
        ("replaced", "a", 2, "bigint", 1, 1),
        ("replaced", "c", 1, "string", 1, 1),
    ]


def test_full_refresh_drops_old_partitions_and_preserves_string_partition_values(
    spark, database
):
    table = f"{database}.t"
    write_table(make_df_from_columns(spark, p=["old"], x=[0]), table, ["p"])
    df = make_df_from_columns(spark, p=["007", "N/A", "7 ", None], x=[1, 2, 3, 4])
    assert collect_sorted_tuples(
        write_table(df, table, ["p"])
    ) == collect_sorted_tuples(df)
    assert describe_table(spark, table)["partition_columns"] == ["p"]


def test_comments_and_table_properties_are_persisted(spark, database):
    table = f"{database}.t"
    write_table(
        make_df_from_columns(spark, a=[1]),
        table,
        comment="A bank's table",
        column_comments={"a": "The first"},
        properties={"quality": "gold"},
    )
    ensure_table(spark, table, {"other": "string"})
    metadata = describe_table(spark, table)
    assert metadata["comment"] == "A bank's table"
    assert [(c["name"], c["comment"]) for c in metadata["columns"]] == [
        ("a", "The first")
    ]
    assert table_property(spark, table, "quality") == "gold"
    assert table_property(spark, f"{database}.absent", "quality") is None


def create_versioned_df(spark, *rows):
    p, k, version, x = map(list, zip(*rows))
    typed_df = make_df_from_columns(
        spark, k=[*k, 0], version=[*version, 0], x=[*x, ""], p=[*p, 0]
    )
    return typed_df.where("version > 0")


@pytest.fixture
def table(spark, database):
    df = create_versioned_df(
        spark, (1, 1, 5, "a"), (1, None, 5, "b"), (2, 1, 5, "c"), (None, 1, 5, "d")
    )
    write_table(df, f"{database}.t", ["p"])
    return f"{database}.t"


def test_table_missing_from_catalog_is_reregistered_at_existing_location(
    spark, database, table
):
    database_dir = database_folder(spark, database)
    reregistered_table = f"{ensure_database(spark, None, database_dir)}.t"
    assert not ensure_table(
        spark, reregistered_table, dict(spark.table(table).dtypes), ["p"]
    )
    assert collect_sorted_tuples(
        spark.table(reregistered_table)
    ) == collect_sorted_tuples(spark.table(table))

    overwritten_table = f"{ensure_database(spark, None, database_dir)}.t"
    for df in (
        create_versioned_df(spark, (1, 1, 1, "y")),
        create_versioned_df(spark, (2, 1, 1, "z")),
    ):
        assert collect_sorted_tuples(
            write_table(df, overwritten_table, ["p"])
        ) == collect_sorted_tuples(df)
    overwrite_partitions(
        create_versioned_df(spark, (3, 1, 1, "kept apart")), overwritten_table
    )
    assert collect_sorted_tuples(spark.read.parquet(f"{database_dir}/t"), "x") == [
        ("kept apart",),
        ("z",),
    ]


def test_partition_overwrite_preserves_other_partitions(spark, table):
    overwrite_partitions(make_df_from_columns(spark, p=[1], x=["z"]), table)
    actual_rows = collect_sorted_tuples(spark.table(table), "p", "k", "x")
    assert actual_rows == [(None, 1, "d"), (1, None, "z"), (2, 1, "c")]


def test_upsert_latest_skips_stale_rows_and_rewrites_only_changed_partitions(
    spark, table
):
    files_before = data_files(spark, table)
    updates_df = create_versioned_df(
        spark, (1, None, 6, None), (2, 1, 4, "old"), (None, 2, 1, "new")
    )
    upsert_latest(updates_df, table, ["p", "k"], ["version"])
    files_after = data_files(spark, table)
    assert collect_sorted_tuples(spark.table(table), "p", "k", "x") == [
        (None, 1, "d"),
        (None, 2, "new"),
        (1, None, None),
        (1, 1, "a"),
        (2, 1, "c"),
    ]
    assert files_before & files_after == {
        path for path in files_before if "/p=2/" in path
    }

    upsert_latest(updates_df, table, ["p", "k"], ["version"])
    upsert_latest(updates_df.limit(0), table, ["p", "k"], ["version"])
    assert data_files(spark, table) == files_after


@pytest.fixture
def interrupted_delivery(spark, table, monkeypatch):
    def drop_partition_and_fail(*_):
        spark.sql(f"ALTER TABLE {table} DROP PARTITION (p = 1)")
        raise OSError(
            "stopped between removing a partition and moving its successor in"
        )

    updates_df = create_versioned_df(spark, (1, 1, 1, "replaced"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(merge, "overwrite_partitions", drop_partition_and_fail)
        upsert(updates_df, table, ["p", "k"])
    return updates_df


def test_interrupted_upsert_can_be_retried_without_data_loss(
    spark, table, interrupted_delivery
):
    upsert(interrupted_delivery, table, ["p", "k"])
    assert collect_sorted_tuples(spark.table(table), "x") == [
        ("b",),
        ("c",),
        ("d",),
        ("replaced",),
    ]


def test_recovery_does_not_replay_stale_upsert_after_full_refresh(
    spark, table, interrupted_delivery
):
    write_table(create_versioned_df(spark, (1, 1, 9, "rebuilt")), table, ["p"])
    assert collect_sorted_tuples(recover_table(spark, table), "x") == [("rebuilt",)]


@pytest.mark.parametrize("partition_by", [[], ["p"]])
def test_task_failure_during_write_leaves_table_unchanged(
    spark, database, partition_by
):
    def run_failing_write(table):
        df = spark.range(1_000).selectExpr("id % 3 AS p", "id AS other")
        check = partial(enforce, constraint="other + rand() < 900")
        with pytest.raises(SparkRuntimeException, match="a row breaks"):
            write_table(df, table, partition_by, while_writing=check)

    table = f"{database}.t"
    old_df = make_df_from_columns(spark, x=["a", "b"], p=[1, 2])
    write_table(old_df, table, partition_by, comment="Old", properties={"run": "1"})
    metadata = describe_table(spark, table)
    files = data_files(spark, table)
    run_failing_write(table)
    assert (describe_table(spark, table), data_files(spark, table)) == (metadata, files)
    assert collect_sorted_tuples(spark.table(table)) == collect_sorted_tuples(old_df)
    run_failing_write(f"{database}.new")
    assert not spark.catalog.tableExists(f"{database}.new")

    assert collect_sorted_tuples(
        write_table(spark.table(table).where("p = 2"), table, partition_by)
    ) == [("b", 2)]
    database_dir = Path(database_folder(spark, database).removeprefix("file:"))
    assert len(list(database_dir.rglob("*.parquet"))) == len(data_files(spark, table))


def test_table_is_replaced_in_place_when_path_has_special_characters(spark, tmp_path):
    table = f"{ensure_database(spark, None, str(tmp_path / 'a b%20c'))}.t"
    for value in ("old", "new: 100%"):
        write_table(make_df_from_columns(spark, x=[1], p=[value]), table, ["p"])
    assert collect_sorted_tuples(spark.table(table)) == [(1, "new: 100%")]
    assert collect_sorted_tuples(compact_table(spark, table), "p", "files_after") == [
        ("new: 100%", 1)
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["a b%20c"]


def test_schema_merge_uses_incoming_column_type(spark, database):
    write_table(make_df_from_columns(spark, a=[1], b=[1]), f"{database}.t")
    merged_df = write_table(
        make_df_from_columns(spark, B=["n/a"]), f"{database}.t", schema_mode="merge"
    )
    assert merged_df.columns == ["a", "b"] and collect_sorted_tuples(merged_df) == [
        (None, "n/a")
    ]


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_failure(
    spark, table, monkeypatch
):
    def drop_partition_and_fail(*_):
        spark.sql(f"ALTER TABLE {table} DROP PARTITION (p = 1)")
        raise OSError(
            "stopped between removing a partition and moving its successor in"
        )

    for _ in range(4):
        append_rows(
            create_versioned_df(spark, (1, 1, 5, "a"), (None, 2, 1, None)), table, ["p"]
        )
    rows = collect_sorted_tuples(spark.table(table))
    untouched_files = {f for f in data_files(spark, table) if "p=2" in f}
    stats = {
        row.p: row for row in compact_table(spark, table, target_bytes=2_000).collect()
    }
    assert {p: row.files_before for p, row in stats.items()} == {None: 5, 1: 5, 2: 1}
    assert all(
        row.files_after <= -(-row.bytes_before // 2_000) < 5 for row in stats.values()
    )

    append_rows(create_versioned_df(spark, (1, 9, 9, "z")), table, ["p"])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(merge, "overwrite_partitions", drop_partition_and_fail)
        compact_table(spark, table)
    assert collect_sorted_tuples(compact_table(spark, table), "files_after") == [
        (1,),
        (1,),
        (1,),
    ]
    assert collect_sorted_tuples(spark.table(table)) == [*rows, (9, 9, "z", 1)]
    assert untouched_files < data_files(spark, table)
