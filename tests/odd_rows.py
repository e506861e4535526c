"""Synthetic edge-case rows to append to the sample tables. Some are deliberately malformed."""

import itertools
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

INPUT_TABLES = (
    "suggestion_snapshots",
    "suggestion_types",
    "extract_lines",
    "model_replies",
    "store_objects",
    "market_names",
    "market_owners",
    "report_requests",
)

_SNAPSHOT_VALUES = {
    "guid": [None, "", " ", "é", "\U0001f642", "～", *(f"odd-{i}" for i in range(101))],
    "sugg_posted_date": [
        "2025-3-9 02:30",
        "\xa013/02/2025\t",
        "2025/12/31T23:59:59.999999-08:00",
        "2025-02-30",
        "2025-01-06",
        "2025-01-06 00:00:00.000001",
        "2025",
        "2025-01-01Z",
        "2025-01-01 24:00",
        "1999-12-31",
        None,
    ],
    "sugg_expiry_date": [None, "2099-12-31", "2025-01-13", "", "1/1/2020"],
    "actioned_vod__c": ["1", "1e0", "+1.", "0.999", "1d", "4294967297", None],
    "dismissed_vod__c": ["1", "\t1 ", "Infinity"],
    "metric_group_sk": ["ODD", "\u3000ODD", "ODD", "odd"],
    "prod_name": [
        "GB_A_B",
        "_",
        "_X",
        "ZZ_",
        "ZZ",
        "01_X",
        "a/b=c:*_X",
        "ZZ_(+)",
        "ZZ_Q\nR",
        "GB_X",
        None,
        "",
        "ZZ _X",
    ],
    "sugg_name": ["CEI", "CEIx", "", "a.*b", "x x", None],
    "survey_dismissal_answer_1": [
        "٣. Arabic digit.",
        "7.",
        " 1. Kept",
        "Away .",
        "...",
        'a "quote", a \\ and a\r\nbreak',
        "\U0001f642" * 70,
        "",
        None,
    ],
    "hcp_id": ["HCO", "xhco", "", None, "R1", "A1HCO", "A2", "A3"],
    "rep_id": ["", None, "R1", "r1", "R2"],
    "salesforce_sk": ["ORG_FIELD_ORG_FIELD_X", "X", "", None, "X", "X", "X"],
    "generated_date": [
        date(2025, 1, 1),
        date(2025, 3, 31),
        date(2025, 7, 1),
        date(2025, 12, 31),
        date(2026, 6, 1),
    ],
    "source_file": ["\U0001f642", "～", "odd"],
}

_SUMMARIES = [
    None,
    "",
    " ⚠ down",
    "| |\n- only ⚠ a sign\n\n-no bullet\r\n•\xa0\xa0**a**\\#",
    "– first\nA | | B | **C\nD** \\\\_ *** ** end!? 2.5. ",
    "Items to review\n- "
    + "word " * 26
    + "\n- "
    + "word " * 25
    + "\nOverview\n- x\nItems to review\n- FAILURE1",
    "Overview\nfailures\nRecommended next step",
    "(+) a.*b, (+) a.*bc x(+) a.*b; (+) x x x x. (+) CEI",
]
_ARRAYS = [
    "] [",
    "[]",
    '["a"] x ["b"]',
    '["a"], ["b"]',
    '["a"]} ["b"]',
    "['a']",
    '["a",]',
    "[null]",
    '["true"]',
    "[-12]",
]


def make_edge_case_rows() -> dict[str, list[dict]]:
    value_cycles = {
        column: itertools.cycle(values) for column, values in _SNAPSHOT_VALUES.items()
    }
    snapshots = [
        {column: next(values) for column, values in value_cycles.items()}
        | {"row_no": n}
        for n in range(400)
    ]
    reply_texts = [
        (kind, text) for kind in ("email", "panel") for text in _SUMMARIES
    ] + [("reasons", text) for text in _ARRAYS]
    replies = [
        {
            "reply_id": -n,
            "received_at": datetime(2027, 1, 1),
            "reply_kind": kind,
            "reply_text": text,
        }
        | {"market": "ZZ", "brand": "(+)", "page_no": 1, "expected_count": 1}
        for n, (kind, text) in enumerate(reversed(reply_texts), start=1)
    ]
    extract_lines = ['rep_id|"gu|id"|guid', "1|2|3|", "\xa0", "1", '"a|b"|""|"NA"']
    object_keys = [
        "landing/REPORTING_EXTRACT_.txt",
        "landing/REPORTING_EXTRACT_1.txt/x",
        "lake/generated_date=2025-1/a/b.parquet",
    ]
    date_ranges = [
        ("2025-01-01", "2025-01-01"),
        ("2025-1-1", "2025-02-01"),
        ("", "x"),
        ("2025-01-01", "2026-06-01"),
    ]
    return {
        "suggestion_snapshots": snapshots + snapshots[:50],
        "suggestion_types": [
            {"line_no": 1001, "metric_sk": " ODD", "suggestion_type": "Send a VAE"},
            {"line_no": 1002, "metric_sk": "ODD", "suggestion_type": "Insight"},
            {"line_no": 1003, "metric_sk": "\t", "suggestion_type": "Send a VAE"},
            {"line_no": 1004, "metric_sk": "NA", "suggestion_type": ""},
        ],
        "extract_lines": [
            {
                "file_name": "REPORTING_EXTRACT_a b+%.txt",
                "line_no": 7 * n,
                "line_text": line,
            }
            for n, line in enumerate(extract_lines, start=1)
        ],
        "model_replies": replies * 2,
        "store_objects": [
            {
                "object_key": key,
                "size_bytes": 0,
                "modified_at": datetime(2025, 3, 9, 2, 30),
            }
            for key in object_keys
        ],
        "market_names": [
            {
                "country_code": "ZZ",
                "country_name": "Zédland, the “made-up” one with a long name",
            }
        ],
        "market_owners": [
            {
                "line_no": 1001,
                "country_code": "\tzz",
                "owner_email": "a@b.example",
                "cc_emails": ";<TBD>, c ;;",
            }
        ],
        "report_requests": [
            {"request_id": -n, "requested_at": datetime(2026, 1, 1), "country": country}
            | {"start_date": start, "end_date": end}
            for n, (country, (start, end)) in enumerate(
                itertools.product(["zz", "aLL", " gb"], date_ranges), start=1
            )
        ],
    }


def copy_with_edge_case_rows(source_dir: Path, target_dir: Path) -> Path:
    for name, rows in make_edge_case_rows().items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables(
                [source_table, pa.Table.from_pylist(rows, source_table.schema)]
            ),
            target_dir / f"{name}.parquet",
        )
    return target_dir


def copy_without_rows(source_dir: Path, target_dir: Path) -> Path:
    for name in INPUT_TABLES:
        pq.write_table(
            pq.read_schema(source_dir / f"{name}.parquet").empty_table(),
            target_dir / f"{name}.parquet",
        )
    return target_dir
