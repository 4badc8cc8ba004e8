"""Tests for writing, scanning and loading synthetic landing files, some deliberately truncated."""

import gzip
import json
import os

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException

from filinglake.audits.feeds import landing_file_validation
from filinglake.sinks.landing import land_arrays, land_ndjson
from filinglake.sinks.tables import database_folder, ensure_database
from filinglake.sources import landing
from filinglake.sources.landing import scan_arrays, scan_ndjson
from filinglake.sources.tables import refresh_and_read_table
from filinglake.streaming.documents import (
    audit_load_log,
    document_table,
    load_documents,
)
from filinglake.streaming.ndjson import (
    summarize_inferred_fields,
    load_inferred_columns,
    load_ndjson_columns,
)
from filinglake.streaming.runner import read_file_stream, run_stream
from tests.building import (
    parse_utc,
    make_df_from_columns,
    data_files,
    make_data_dir,
    collect_sorted_tuples,
    write_file,
)
from tests.measuring import collect_job_metrics

CERT = "try_variant_get(raw_data, '$.CERT', 'int')"


@pytest.fixture
def root(tmp_path):
    return tmp_path / "landing zone+1"


@pytest.fixture
def elements(spark):
    record_expr = (
        "named_struct('data', named_struct('CERT', id, 'NAME', concat('é\"\\n', id)))"
    )
    # The filter empties the first partition, which must not produce an empty file.
    ids_df = spark.range(-12, 25, 1, 3).where("id >= 0")
    element_expr = f"to_variant_object({record_expr})"
    return ids_df.selectExpr("'institutions' AS dataset", f"{element_expr} AS element")


def test_ndjson_round_trip(spark, root, elements):
    land_ndjson(elements, str(root), parse_utc("2025-03-04T05:06:07"))
    (landing_dir,) = root.glob("dataset=institutions/layout=ndjson/*")
    assert landing_dir.name.startswith("landing=institutions_20250304T050607")
    df = scan_ndjson(spark, str(root), {"CERT": "bigint"}).rows
    assert collect_sorted_tuples(df, "cert", "name") == [
        (n, f'é"\n{n}') for n in range(25)
    ]


def test_arrays_round_trip_with_bounded_file_size(spark, root, elements):
    indexed_df = elements.selectExpr(
        "*", "0 AS page", "INT(element:data.CERT) AS place"
    )
    land_arrays(indexed_df, str(root), array_bytes=200, order_by=["page", "place"])
    land_arrays(elements.limit(0), str(root))
    payloads = [gzip.decompress(path.read_bytes()) for path in root.rglob("*.gz")]
    certs_per_file = sorted(
        [element["data"]["CERT"] for element in json.loads(payload)]
        for payload in payloads
    )
    assert len(payloads) == 5 and max(map(len, payloads)) < 200 + 40
    assert [cert for certs in certs_per_file for cert in certs] == list(range(25))
    df = scan_arrays(spark, str(root), strict=True).rows
    assert collect_sorted_tuples(df, "to_json(element)") == collect_sorted_tuples(
        elements, "to_json(element)"
    )


def test_ndjson_scan_discovers_all_fields_and_skips_malformed_files(
    spark, root, caplog
):
    write_file(root / "a.json", '{"CERT": 1, "EQ": 2}\r\n \t\n')
    later_record = {"OFFICES": 3, "EQ": 0.5, "CERT": "2", "cert": "9"}
    write_file(root / "later/b 1.json.gz", json.dumps({"data": later_record}))
    write_file(root / "cut.json", '{"CERT": 3, "UNSEEN": 1, "EQ": "text"}\n{"CERT": ')
    scan = scan_ndjson(spark, str(root), {"CERT": "bigint"})
    assert scan.rows.columns[:4] == ["source_file", "cert", "eq", "offices"]
    assert collect_sorted_tuples(scan.rows) == [
        ("a.json", 1, 2.0, None, None),
        ("later/b 1.json.gz", 2, 0.5, 3, "9"),
    ]
    assert collect_sorted_tuples(scan.malformed_files, "source_file") == [("cut.json",)]
    assert "cut.json" in caplog.text


def test_array_scan_skips_malformed_file_or_raises_in_strict_mode(spark, root):
    write_file(root / "history/good.json.gz", "[1,\n null]")
    write_file(root / "history/cut.json.gz", "[1, 2")
    listing_df = make_df_from_columns(
        spark,
        path=["history/good.json.gz"],
        file_id=[7],
        file_name=["as sent"],
        dataset=["events"],
        landed_at=[parse_utc("2025-01-01T23:00")],
    )
    scan = scan_arrays(spark, str(root), listing=listing_df)
    lineage = (7, "as sent", "events", "2025-01-01 23:00:00")
    columns = ("element_no", "file_id", "source_file", "dataset", "STRING(loaded_at)")
    assert collect_sorted_tuples(scan.rows, *columns) == [(0, *lineage), (1, *lineage)]
    assert collect_sorted_tuples(scan.malformed_files) == [
        (None, "history/cut.json.gz")
    ]
    with pytest.raises(SparkRuntimeException, match="cut.json.gz"):
        scan_arrays(spark, str(root), strict=True).rows.count()


def test_loads_files_once_regardless_of_age_and_quarantines_malformed_files(
    spark, root, database
):
    def load():
        load_documents(spark, str(root), database)

    lines = "".join(f'{{"CERT": {cert}}}\r\n' for cert in range(100))
    write_file(root / "history/ndjson/long.json", lines)
    write_file(root / "history/ndjson/cut.json", lines + "{")
    write_file(root / "summary/ndjson/empty.json.gz", "")
    load()
    write_file(root / "summary/ndjson/zero bytes.json", "")
    load()
    write_file(root / "history/array/old.json.gz", '[{"CERT": 100}, {"CERT": 100}]')
    os.utime(root / "history/array/old.json.gz", (1, 1))
    load()
    files_before_rerun = data_files(spark, f"{database}.history_documents")
    load()

    assert data_files(spark, f"{database}.history_documents") == files_before_rerun
    ordered_df = spark.table(f"{database}.history_documents").orderBy(
        "load_no", "element_no"
    )
    assert [row[0] for row in ordered_df.selectExpr(CERT).collect()] == [
        *range(100),
        100,
        100,
    ]
    assert collect_sorted_tuples(
        audit_load_log(spark, database), "source_file", "status", "rows_loaded"
    ) == [
        ("history/array/old.json.gz", "loaded", 2),
        ("history/ndjson/cut.json", "rejected", 0),
        ("history/ndjson/long.json", "loaded", 100),
        ("summary/ndjson/empty.json.gz", "loaded", 0),
        ("summary/ndjson/zero bytes.json", "loaded", 0),
    ]
    assert collect_sorted_tuples(
        refresh_and_read_table(spark, f"{database}.quarantine"), "text"
    ) == [(lines + "{",)]
    assert len(list(root.rglob("*.json*"))) == 5


def test_task_result_size_does_not_scale_with_file_count(spark, root, database):
    def measure_result_bytes(num_files):
        def count_batch(batch_df, _):
            batch_counts.append(batch_df.count())

        for index in range(num_files):
            write_file(root / f"{num_files}/history/array/{index}.json", "[]")
        batch_counts = []
        stream_df = read_file_stream(session, f"{root}/{num_files}")
        metrics = collect_job_metrics(
            spark,
            lambda: run_stream(stream_df, database, str(num_files), None, count_batch),
        )
        assert batch_counts == [num_files]
        return metrics["result_bytes"]

    session = spark.newSession()
    session.conf.unset("spark.sql.sources.parallelPartitionDiscovery.threshold")
    assert 0 < measure_result_bytes(2_000) < 2 * measure_result_bytes(200)


def test_strict_load_commits_nothing_until_malformed_file_is_fixed(
    spark, root, database
):
    def load():
        load_documents(spark, str(root), database, strict=True)

    write_file(root / "history/array/a.json.gz", '[{"CERT": 1}]')
    load()
    write_file(root / "history/array/b.json.gz", '[{"CERT": 2}]')
    write_file(root / "history/array/c.json.gz", '[{"CERT": 3}')
    with pytest.raises(StreamingQueryException, match="c.json.gz"):
        load()
    assert collect_sorted_tuples(
        refresh_and_read_table(spark, f"{database}.history_documents"), CERT
    ) == [(1,)]
    write_file(root / "history/array/c.json.gz", '[{"CERT": 3}]')
    load()
    assert collect_sorted_tuples(
        refresh_and_read_table(spark, f"{database}.history_documents"), CERT
    ) == [(1,), (2,), (3,)]


def test_ndjson_load_evolves_schema_and_fails_on_malformed_line(spark, root, database):
    def load():
        load_ndjson_columns(spark, str(root), database, "institutions")

    write_file(root / "institutions/ndjson/a.json", '{"CERT": 1}\n')
    load()
    write_file(
        root / "institutions/ndjson/b.json",
        '{"_run_id": 5, "data": {"CERT": 2, "EQ": 8}}',
    )
    load()
    write_file(root / "institutions/ndjson/c.json", '{"CERT": 3}\n[]')
    with pytest.raises(StreamingQueryException, match="c.json"):
        load()
    loaded_df = refresh_and_read_table(spark, f"{database}.institutions").where(
        "_loaded_at IS NOT NULL"
    )
    assert collect_sorted_tuples(
        loaded_df, "cert", "eq", "_run_id", "_source_file"
    ) == [
        (1, None, None, "institutions/ndjson/a.json"),
        (2, 8, 5, "institutions/ndjson/b.json"),
    ]


def test_ndjson_readers_are_consistent_across_file_contents_and_sizes(
    spark, root, database, tmp_path
):
    line = '{"CERT": 1}\n'
    validity_cases = {
        ("", ""): True,
        ("\r\n", " \t"): True,
        ("", '{"A": 1, "A": 2}\r'): True,
        ("\ufeff", ""): False,
        ("", "\r"): False,
        ("", "\r\r\n"): False,
        ("", "{}\r{}"): False,
        ("", "[]"): False,
    }
    counts_by_content = {"": 0} | {
        prefix
        + line * num_lines
        + suffix: num_lines + suffix.count("{") if is_valid else None
        for (prefix, suffix), is_valid in validity_cases.items()
        for num_lines in (2, 3_000)
    }
    expected = {}
    for index, (content, record_count) in enumerate(counts_by_content.items()):
        for name in (f"history/ndjson/{index}.json", f"history/ndjson/{index}.json.gz"):
            write_file(root / name, content)
            expected[name] = record_count
    (root / "history/ndjson/torn.json.gz").write_bytes(
        gzip.compress(line.encode() * 999)[:-9]
    )
    expected["history/ndjson/torn.json.gz"] = None

    files = [
        {"dataset": "history", "layout": "ndjson", "content": text}
        for text in counts_by_content
    ]
    validation_df = landing_file_validation(
        spark, make_data_dir(tmp_path, landing_files=files)
    )
    assert collect_sorted_tuples(validation_df, "file_id", "record_count") == list(
        enumerate(counts_by_content.values(), 1)
    )
    load_documents(spark, str(root), database)
    loaded_count_expr = "IF(status = 'loaded', rows_loaded, NULL)"
    assert (
        dict(
            collect_sorted_tuples(
                audit_load_log(spark, database), "source_file", loaded_count_expr
            )
        )
        == expected
    )
    scan = scan_ndjson(spark, str(root))
    scanned_counts = collect_sorted_tuples(scan.rows.groupBy("source_file").count())
    scanned_counts += collect_sorted_tuples(scan.malformed_files, "source_file", "NULL")
    assert dict(scanned_counts) == {
        name: record_count
        for name, record_count in expected.items()
        if record_count != 0
    }


@pytest.mark.parametrize("split_bytes", [13, 1_000])
def test_large_file_is_split_across_partitions_without_broadcast(
    spark, root, monkeypatch, split_bytes
):
    monkeypatch.setattr(landing, "SPLIT_BYTES", split_bytes)
    monkeypatch.setattr(landing, "OPEN_BYTES", 1)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lines = [
        json.dumps({"CERT": n}) + " " * (n % 3 * 9) for n in range(split_bytes // 2)
    ]
    write_file(root / "backfill.json", "\r\n".join(lines))
    rows = collect_sorted_tuples(
        scan_ndjson(session, str(root)).rows, "cert", "spark_partition_id()"
    )
    assert [cert for cert, _ in rows] == list(range(len(lines)))
    assert len({partition_id for _, partition_id in rows}) >= 5


def test_ndjson_scan_supports_wide_records(spark, root):
    write_file(root / "a.json", json.dumps({f"F{n}": n for n in range(2_001)}))
    df = scan_ndjson(spark, str(root)).rows
    assert len(df.columns) == 2_002 and collect_sorted_tuples(df, "f0", "f2000") == [
        (0, 2_000)
    ]


def test_document_load_supports_many_datasets(spark, root, database):
    datasets = [*(f"set{n}" for n in range(1_000)), "Ünusual set"]
    for dataset in datasets:
        write_file(
            root / dataset / "array/a.json", "[1]" if dataset in datasets[-2:] else "[]"
        )
    load_documents(spark, str(root), database)
    assert collect_sorted_tuples(
        audit_load_log(spark, database), "count(*)", "sum(rows_loaded)"
    ) == [(1_001, 2)]
    assert (
        refresh_and_read_table(spark, document_table(database, datasets[-1])).count()
        == 1
    )


def test_infers_types_from_first_values_and_preserves_type_mismatches(
    spark, root, database
):
    def write_and_load(name, database, *records):
        write_file(root / name, "\n".join(map(json.dumps, records)))
        load_inferred_columns(spark, str(root), database)

    write_file(root / "banks/ndjson/cut.json", '{"EQ": true}\n' * 9 + "{")
    initial_records = [
        {"EQ": 1, "OK": True, "TIE": 1},
        {"eq": 2.5, "TIE": "x"},
        {"EQ": "n/a", "LATE": None},
    ]
    write_and_load("banks/ndjson/1.json", database, *initial_records)
    # Existing field types must not be re-inferred when the table is missing from the catalog.
    restarted_db = ensure_database(spark, None, database_folder(spark, database))
    write_and_load(
        "banks/ndjson/2.json",
        restarted_db,
        {"Eq": "4", "OK": 1, "TIE": [1], "LATE": 7},
        {"EQ": ""},
    )

    assert collect_sorted_tuples(summarize_inferred_fields(spark, restarted_db)) == [
        ("banks", "EQ", "number", 5, 3, 2, 7.5),
        ("banks", "LATE", "number", 5, 1, 0, 7.0),
        ("banks", "OK", "boolean", 5, 1, 1, None),
        ("banks", "TIE", "text", 5, 3, 0, None),
    ]
    type_mismatches = collect_sorted_tuples(
        refresh_and_read_table(spark, f"{restarted_db}.banks"), "explode(_misfits)"
    )
    assert type_mismatches == [("EQ", ""), ("EQ", "n/a"), ("OK", "1")]
