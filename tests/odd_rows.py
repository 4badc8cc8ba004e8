"""Synthetic edge-case rows for every raw table. The malformed JSON is intentional."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.building import make_arrow_table, parse_utc, make_page_body, quarter_ends

INVALID_DATES = [
    None,
    "",
    "20231301",
    "20230229",
    "2023-03-31",
    "20231231\n",
    "00000331",
    "２０２３1231",
]

BAND_BOUNDARIES = (None, -1, 0, 99_999, 10**5, 10**6, 10**8)

# Ratios and ingestion times for one filing, covering ties, non-finite values and year boundaries.
RESTATEMENTS = [
    (1.0, "2023-12-31T23:59:59.999999"),
    (math.nan, "2024-01-01"),
    (None, "2024-01-01"),
    (-math.inf, "2024-01-01"),
    (1.0, "2024-01-01"),
    (0.0, "2022-12-31T12:00"),
    (-0.0, "2022-12-31T12:00"),
    (7.0, "2026-01-01"),
]

FINANCIALS = [
    {"cert": 70001, "repdte": text, "asset": n} for n, text in enumerate(INVALID_DATES)
]
FINANCIALS += [
    {"cert": None, "repdte": text, "asset": 5, "intinc": 2.0, "eintexp": 1.0}
    for text in (None, "20241231", "20240229")
]
FINANCIALS += [
    {
        "cert": 70002,
        "repdte": text,
        "asset": assets,
        "dep": 0,
        "intinc": 0.0,
        "eintexp": 1.0,
    }
    for text, assets in zip(quarter_ends(2022, 2023), BAND_BOUNDARIES)
]
FINANCIALS += [
    {
        "cert": 70003,
        "repdte": "20230630",
        "roa": ratio,
        "rbc1rwaj": ratio,
        "ingested_at": parse_utc(timestamp),
    }
    for ratio, timestamp in RESTATEMENTS
]
FINANCIALS += [
    {
        "cert": -4,
        "repdte": text,
        "asset": 200,
        "dep": 300,
        "intinc": 50.0 - n,
        "eintexp": 0.0,
    }
    for n, text in enumerate(quarter_ends(2013, 2015))
]

DOCUMENT_TEXTS = [
    None,
    "",
    "7",
    '"text"',
    '[{"CERT": 70001, "REPDTE": "20230331"}]',
    '{"CERT": 70001, "REPDTE": "20230331"} trailing',
    '{"CERT": 70001, "REPDTE": "20230331"}]',
    "{'CERT': 70001, 'REPDTE': '20230331'}",
    '{"CERT": 70001, "REPDTE": "20230331", "ASSET": 1',
    '{"cert": 70001, "repdte": "20230331"}',
    '{"CERT": null, "REPDTE": "20230331"}',
    '{"CERT": "N/A", "REPDTE": 20230331, "ASSET": "12.9"}',
    '{"CERT": 70002, "REPDTE": 20230331.0, "ASSET": -12.9}',
    '{"data": [1], "CERT": 70003.0, "REPDTE": "20230630", "ASSET": 1e3, "ROA": 25e-2}',
    '{"data": {"CERT": "70004", "REPDTE": "20230630", "ASSET": true, "DEP": " 7", "ROA": "1e3"}}',
    '{"CERT": 70005, "REPDTE": "20230630", "ASSET": 9223372036854775808, "ROE": {"x": 1}}',
    ' {"CERT": 70006, "REPDTE": "", "ASSET": "", "ROA": "NaN"}\n',
]

FILING = {"CERT": 70001, "REPDTE": "20230331", "ASSET": 5}
EDGE_CASE_BANK = {
    "cert": 1,
    "CERT": "2",
    "ACTIVE": "1.5",
    "NAME": ' Å\t"b" ',
    "odd name?": [1],
}
EDGE_CASE_ELEMENTS = [None, 3, [], {}, {"data": None}, EDGE_CASE_BANK]

RESPONSES = [
    {"run_id": 9001, "status": 429, "body": make_page_body(FILING)},
    {"run_id": 9001, "attempt": 2, "body": make_page_body(FILING)[:-1]},
    {
        "run_id": 9001,
        "attempt": 3,
        "body": make_page_body(FILING, {"data": FILING | {"ASSET": 6}}, total=3),
    },
    {
        "run_id": 9001,
        "attempt": 4,
        "body": make_page_body(FILING),
        "fetched_at": parse_utc("2025-04-05T14:30"),
    },
    {"run_id": 9002, "page_limit": 1, "body": make_page_body(FILING, total=2)},
    {"run_id": 9002, "page_limit": 1, "page_offset": 1, "status": None},
    {"run_id": 9003, "body": make_page_body(FILING) + "{}"},
    {"run_id": 9004, "body": '{"data": {"CERT": 1}}'},
    {"run_id": 9005, "body": make_page_body(total="4")},
    {
        "run_id": 9006,
        "body": make_page_body(
            *({"CERT": 70009, "REPDTE": d} for d in ("", "a/b=c", " 1 "))
        ),
    },
]
RESPONSES += [
    {
        "run_id": 9007,
        "endpoint": endpoint,
        "body": make_page_body(*EDGE_CASE_ELEMENTS, total=2.0),
    }
    for endpoint in ("institutions", "summary", "unheard_of")
]

FILES = [
    {"dataset": dataset, "layout": layout, "content": content}
    for dataset, layout, content in [
        ("institutions", "ndjson", ""),
        ("institutions", "ndjson", ""),
        ("institutions", "array", ""),
        (
            "institutions",
            "ndjson",
            ' \t\r\n{"CERT": 1, "NAME": "é "}\r\n\n{"data": {"CERT": 2}}',
        ),
        ("institutions", "ndjson", '{"CERT": 1}\n[]\n'),
        ("institutions", "ndjson", '{"CERT": 1}{"CERT": 2}\n'),
        ("institutions", "ndjson", '{"CERT": 1}\r{"CERT": 2}\n'),
        ("financials", "array", "[]"),
        ("financials", "array", "[1],[2]"),
        ("financials", "array", '[{"CERT": 1, "REPDTE": "20230331"}]]'),
        ("financials", "array", '{"CERT": 1, "REPDTE": "20230331"}'),
        (
            "financials",
            "array",
            '[null, "x",\n {"CERT": "-", "REPDTE": 1, "A": [], "B": true}]\n',
        ),
        ("Odd set", "array", '[{"a": {}}]'),
        ("history", "csv", "[]"),
    ]
]

INSTITUTIONS = [
    {"cert": 70001, "name": "Same Day Bank", "stname": "  ", "active": 1},
    {"cert": 70001, "name": "same day bank", "stname": " lower ", "active": 1},
    {
        "cert": -4,
        "name": "",
        "stname": "\tTabbed",
        "loaded_at": parse_utc("2022-01-01"),
    },
    {"cert": None, "loaded_at": parse_utc("2024-01-01")},
]

HISTORY = [
    {"cert": cert, "acq_cert": acquirer_cert, "procdate": date, "action": " merged "}
    for cert, acquirer_cert, date in [
        (70001, 70002, "20230101"),
        (70002, 70003, "20230102"),
        (70003, 70002, "20230103"),
        (70004, 70004, "20230101"),
        (-4, 70010, "20140101"),
        (-4, 70011, "20140101"),
        (70011, 70012, "bad"),
        (None, 70001, "20230101"),
    ]
]

FAILURES = [
    {
        "cert": 70002,
        "faildate": "20231231",
        "cost": math.nan,
        "asset": 5,
        "restype": " ",
    },
    {"cert": 70002, "faildate": "2022", "cost": 1.0, "asset": 0},
    {"cert": -4, "faildate": "20141231"},
    {"cost": 1.0},
    {"cost": 2.0},
]

SUMMARY = [
    {"repdte": "19991231", "asset": 0, "intinc": math.nan},
    {"repdte": "19991231", "asset": 0, "intinc": math.nan},
    {"repdte": "20230630", "asset": 3, "nonii": 1.0},
    {"repdte": "20230630", "asset": 3, "nonii": 2.0},
    {},
]

EDGE_CASE_ROWS = {
    "financials": FINANCIALS,
    "financial_documents": [{"raw_data": text} for text in DOCUMENT_TEXTS],
    "api_responses": RESPONSES,
    "landing_files": FILES,
    "institutions": INSTITUTIONS,
    "bank_history": HISTORY,
    "bank_failures": FAILURES,
    "industry_summary": SUMMARY,
}


def write_with_edge_case_rows(source: Path, target: Path) -> str:
    """Copy the raw tables from `source` to `target`, appending edge-case rows to each."""
    for name, rows in EDGE_CASE_ROWS.items():
        edge_case_table = make_arrow_table(name, rows, first_id=10**9)
        source_table = pq.read_table(source / f"{name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            target / f"{name}.parquet",
        )
    return str(target)
