import datetime
import json
import math
import random

import pytest
from pyspark.errors import SparkRuntimeException

from filinglake.functions import banking, dates, documents, numbers
from filinglake.functions.expressions import literal, sanitize_identifier
from filinglake.functions.registry import register_sql_functions
from filinglake.operators.records import records_to_table
from tests.building import parse_utc, make_df_from_columns, day, quarter_ends


def evaluate(spark, expression, inputs):
    """Evaluate a SQL expression with `inputs` as column `x` and map each input to its result."""
    rows = make_df_from_columns(spark, x=list(inputs)).selectExpr(expression).collect()
    return dict(zip(inputs, (row[0] for row in rows)))


def test_parse_compact_date_accepts_only_valid_calendar_dates(spark):
    def reference_parse(text):
        try:
            return datetime.date(int(text[:4]), int(text[4:6]), int(text[6:]))
        except ValueError:
            return None

    years = ("0000", "0001", "1500", "1900", "2000", "2023", "2024", "9999")
    texts = [
        f"{y}{month:02}{d:02}" for y in years for month in range(14) for d in range(33)
    ]
    assert evaluate(spark, dates.parse_compact_date("x"), texts) == {
        t: reference_parse(t) for t in texts
    }


def test_parse_compact_date_returns_null_for_other_formats(spark):
    texts = [
        "",
        "N/A",
        "2023-03-31",
        "2023331",
        "20231231 ",
        "20231231\n",
        "+0231231",
        "２0231231",
    ]
    assert set(
        evaluate(spark, dates.parse_compact_date("x"), [*texts, None]).values()
    ) == {None}


def test_parse_compact_date_strict_raises_on_invalid_date_but_allows_null(spark):
    strict_expr = dates.parse_compact_date("x", strict=True)
    expected = {"20240229": day("2024-02-29"), None: None}
    assert evaluate(spark, strict_expr, expected) == expected
    with pytest.raises(SparkRuntimeException, match="20230229"):
        evaluate(spark, strict_expr, ["20230229"])


def test_parse_quarter_end_matches_parse_compact_date_and_returns_null_if_invalid(
    spark,
):
    texts = [*quarter_ends(2023, 2024), "00010331", "99991231"]
    parse_expr = dates.parse_quarter_end("x")
    assert evaluate(spark, parse_expr, texts) == evaluate(
        spark, dates.parse_compact_date("x"), texts
    )
    assert set(
        evaluate(spark, parse_expr, ["", "N/A", "20231301", "9" * 30]).values()
    ) == {None}


def test_quarter_label_and_previous_quarter_end(spark):
    labels = {day("2024-01-01"): "2024-Q1", day("2023-12-31"): "2023-Q4", None: None}
    assert evaluate(spark, dates.quarter_label("x"), labels) == labels
    previous_ends = {
        day("2024-01-01"): day("2023-12-31"),
        day("2023-08-15"): day("2023-06-30"),
    }
    assert (
        evaluate(
            spark, dates.quarter_end(f"{dates.quarter_number('x')} - 1"), previous_ends
        )
        == previous_ends
    )


def test_load_timestamps_are_interpreted_in_utc(spark):
    # The first timestamp falls in the session time zone's DST overlap, the second in its DST gap.
    batch_ids = {
        parse_utc("2025-04-05T14:30:01.5"): "20250405_143001",
        parse_utc("2025-09-28T02:30:00"): "20250928_023000",
    }
    assert evaluate(spark, dates.format_batch_id("x"), batch_ids) == batch_ids
    assert evaluate(spark, dates.to_utc_date("x"), batch_ids) == {
        ts: ts.date() for ts in batch_ids
    }


def test_arithmetic_returns_null_instead_of_raising(spark):
    quotients = {0: None, None: None, -4: -1.75, 2: 3.5}
    assert evaluate(spark, numbers.safe_divide("7", "x"), quotients) == quotients
    changes = {0: None, -5: None, None: None, 4: 25.0}
    assert evaluate(spark, numbers.percent_change("5", "x"), changes) == changes
    actual = evaluate(
        spark, numbers.finite_or_null("x"), [math.nan, math.inf, -math.inf, 1e308]
    )
    assert list(actual.values()) == [None, None, None, 1e308]


def test_peer_group_lower_bounds_are_inclusive(spark):
    groups = {
        -1: 1,
        99_999: 1,
        100_000: 2,
        10**6: 3,
        10**7: 4,
        10**8 - 1: 4,
        10**8: 5,
        None: 5,
    }
    assert evaluate(spark, banking.peer_group_sort("x"), groups) == groups
    labels = {10**6: "Regional ($1B-$10B)", None: "Unknown"}
    assert evaluate(spark, banking.peer_group("x", if_null="Unknown"), labels) == labels


def test_registered_functions_are_callable_from_sql(spark):
    register_sql_functions(spark)
    row = spark.sql(
        """SELECT quarter_label(compact_date('20240215')), safe_divide(1, 0), safe_divide(1, -4),
               annualize(3, DATE'2024-09-30'), net_interest_margin(30, 10, 1000, DATE'2024-06-30'),
               peer_group(5), peer_group_sort(NULL)"""
    ).first()
    assert tuple(row) == ("2024-Q1", None, -0.25, 4.0, 4.0, "Community (<$100M)", 5)


def test_literals_round_trip_through_sql(spark):
    values = [
        "it's",
        "back\\slash",
        "${spark.master}",
        "{x}",
        "",
        0.1,
        -3,
        day("0001-01-01"),
        None,
    ]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )


def test_sanitize_identifier_avoids_collisions():
    names = [
        sanitize_identifier(text) for text in ("history", "History", "a b", "a-b", "")
    ]
    assert names[0] == "history" and len(set(names)) == 5


# Synthetic inputs, most intentionally malformed, mapped to (is one JSON value, is one JSON array).
JSON_TEXTS = {
    ' [1, {"a": null}]\r\n': (True, True),
    "[]": (True, True),
    '{"a": 1}': (True, False),
    "null": (True, False),
    '""': (True, False),
    "": (False, False),
    "[1] x": (False, False),
    "[1][2]": (False, False),
    "[1],[2]": (False, False),
    "[1]]": (False, False),
    "[1,": (False, False),
    "[1,]": (False, False),
    "[NaN]": (False, False),
    "[01]": (False, False),
    "['a']": (False, False),
    '["a\tb"]': (False, False),
}


def test_strict_json_parsing_validates_entire_input(spark):
    value_expr = documents.parse_strict_json("x")
    array_expr = documents.parse_strict_json_array("x")
    validity_expr = f"struct({value_expr} IS NOT NULL, {array_expr} IS NOT NULL)"
    assert evaluate(spark, validity_expr, JSON_TEXTS) == JSON_TEXTS


def test_json_validity_matches_standard_library(spark):
    # Fuzz the parsers with randomly mutated synthetic documents.
    def reference_validate(text):
        try:
            return True, isinstance(json.loads(text), list)
        except ValueError:
            return False, False

    def mutate(text):
        for _ in range(rng.randint(1, 2)):
            start = rng.randint(0, len(text))
            end = start + rng.choice([0, 0, 1, 1, 5, 99])
            text = (
                text[:start]
                + rng.choice(["", *"[]{}\",:\\ \t\n\f0.e-+x/'"])
                + text[end:]
            )
        return text

    rng = random.Random(7)
    valid_texts = [
        '[{"data": {"A": -1.5e3, "B": "x\\u00e9\\""}}, null, []] ',
        '{"k": [true, 0]}',
        "10",
    ]
    texts = {mutate(text) for text in valid_texts for _ in range(2_000)}
    value_expr = documents.parse_strict_json("x")
    array_expr = documents.parse_strict_json_array("x")
    actual = evaluate(
        spark, f"struct({value_expr} IS NOT NULL, {array_expr} IS NOT NULL)", texts
    )
    assert [text for text in texts if actual[text] != reference_validate(text)] == []


# Raw JSON field values mapped to their expected (bigint, double, string) conversions.
FIELD_VALUES = {
    "120": (120, 120.0, "120"),
    "120.0": (120, 120.0, "120.0"),
    "-12.7": (-12, -12.7, "-12.7"),
    '"-12.7"': (-12, -12.7, "-12.7"),
    '"007"': (7, 7.0, "007"),
    "1e10": (10**10, 1e10, "1.0E10"),
    "9007199254740993": (9007199254740993, 9007199254740992.0, "9007199254740993"),
    "9223372036854775808": (None, 2.0**63, "9223372036854775808"),
    "1e999": (None, None, "Infinity"),
    '"1e3"': (None, None, "1e3"),
    '"1,250"': (None, None, "1,250"),
    '" 7"': (None, None, " 7"),
    '"7\\n"': (None, None, "7\n"),
    '"NaN"': (None, None, "NaN"),
    '""': (None, None, ""),
    "true": (None, None, "true"),
    "[1]": (None, None, "[1]"),
    "null": (None, None, None),
}


@pytest.mark.parametrize("field", ["ASSET", "it's [odd]?"])
def test_numeric_casts_accept_only_numbers_and_plain_decimal_strings(spark, field):
    record_expr = f"""parse_json(concat({literal('{"' + field + '": ')}, x, '}}'))"""
    field_exprs = [
        documents.field_value(record_expr, field, dtype)
        for dtype in ("bigint", "double", "string")
    ]
    assert (
        evaluate(spark, f"struct({', '.join(field_exprs)})", FIELD_VALUES)
        == FIELD_VALUES
    )


def test_records_to_table_matches_single_field_casts(spark):
    fields = {"ASSET": "bigint", "asset": "double", "it's `odd`\\": "string", "": "int"}
    input_df = make_df_from_columns(spark, x=list(FIELD_VALUES))
    members_expr = " || ',' || ".join(
        f"{literal(json.dumps(field))} || ':' || x" for field in fields
    )
    records_df = input_df.selectExpr(
        "x", f"parse_json('{{' || {members_expr} || '}}') AS record"
    )
    result_df = records_to_table(records_df, fields, keep=["x"])
    assert {row.x: row[1:4] for row in result_df.collect()} == FIELD_VALUES


def test_unwrap_record_unwraps_only_when_data_is_an_object(spark):
    expected_counts = {
        '{"data": {"A": 1, "B": null}, "score": 0}': 2,
        '{"data": {}}': 0,
        '{"data": null, "A": 1, "B": 2}': 3,
        '{"data": [{"A": 1}]}': 1,
        "[1]": 0,
        "null": 0,
    }
    record_expr = documents.unwrap_record("parse_json(x)")
    assert (
        evaluate(spark, documents.field_count(record_expr), expected_counts)
        == expected_counts
    )
