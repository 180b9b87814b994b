"""Generate small test tables. All rows are synthetic, and many are deliberately corrupted."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from leadsmith.schema import (
    BINARY_COLUMNS,
    CONSTANT_COLUMNS,
    INPUT_TYPES,
    LEAD_TYPES,
    NOMINAL_COLUMNS,
    UPLOAD_EXCLUDED_COLUMNS,
    ORDINAL_LEVELS,
)

NAN, INF = math.nan, math.inf
START_TIME = datetime(2025, 3, 3)

# Edge cases for quoting, variable substitution, trimming, case folding and Unicode comparison.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "Select",
    "Other",
    "other",
    "Unknown",
    "NA",
    "it's",
    'say "hi", twice',
    "a\\b",
    "${env:HOME}",
]
EDGE_CASE_STRINGS += [
    "`tick`",
    "café",
    "café",
    "\U0001f600",
    "～",
    "two\nlines",
    "x" * 3000,
]
EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, -1.0, -0.0, -7.5, 1e6]
OUTCOME_VALUES = [
    "1",
    "0",
    "Yes",
    "No",
    "True",
    "False",
    "1.0",
    "0.0",
    " 1",
    "yes",
    "2",
    "1d",
    "1e0",
    "1.9",
    "-1",
    "1e30",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}
_ARROW_TYPES |= {"boolean": pa.bool_(), "time": pa.timestamp("us")}
_CELL_TYPE = pa.struct(
    {
        "string_value": pa.string(),
        "long_value": pa.int64(),
        "boolean_value": pa.bool_(),
        "double_value": pa.float64(),
    }
)
_ARROW_TYPES |= {
    "names": pa.list_(pa.struct({"name": pa.string()})),
    "records": pa.list_(pa.list_(_CELL_TYPE)),
}

TABLE_SCHEMAS = {
    "leads": LEAD_TYPES,
    "baseline_leads": {
        c: dtype for c, dtype in LEAD_TYPES.items() if c != "last_notable_activity"
    }
    | {"converted": "string", "sales_desk": "string"},
    "new_leads": {"upload_id": "bigint", "row_no": "int", "received_at": "time"}
    | {c: dtype for c, dtype in INPUT_TYPES.items() if c not in UPLOAD_EXCLUDED_COLUMNS}
    | {
        "quoted_fee": "double",
        "callback_asked": "int",
        "sms_consent": "boolean",
        "agent_note": "string",
    },
    "lead_outcomes": {
        "lead_number": "bigint",
        "converted": "string",
        "recorded_at": "time",
    },
    "past_scores": {
        "lead_number": "bigint",
        "model_version": "string",
        "scored_at": "time",
        "score": "double",
    },
    "csv_files": {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "time",
        "header_line": "string",
    },
    "csv_lines": {"file_id": "bigint", "line_no": "int", "line_text": "string"},
    "warehouse_pages": {
        "statement_id": "string",
        "page_no": "int",
        "column_metadata": "names",
        "records": "records",
    },
}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows,
            pa.schema(
                {c: _ARROW_TYPES[dtype] for c, dtype in TABLE_SCHEMAS[name].items()}
            ),
        ),
        path,
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]], parts: int = 3) -> str:
    """Write each table as a directory of Parquet part files so that Spark reads it in multiple tasks."""
    for name in TABLE_SCHEMAS:
        for part in range(parts):
            write_table(
                data_dir / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                tables.get(name, [])[part::parts],
            )
    return str(data_dir)


def make_clean_lead(rng: random.Random, lead_number: int, shift: float = 0) -> dict:
    """Generate a lead whose time on site and tags strongly predict conversion, and whose city is uninformative."""
    converted = rng.random() < 0.4
    visits = rng.randrange(8) + shift
    lead = {
        "prospect_id": f"person-{lead_number}",
        "lead_number": lead_number,
        "converted": int(converted),
        "total_visits": float(visits),
        "total_time_spent_on_website": max(
            0, int(rng.gauss(1100 if converted else 350, 250))
        ),
        "page_views_per_visit": round(rng.expovariate(0.4), 2) + shift,
        "asymmetrique_activity_score": (
            None if rng.random() < 0.3 else float(rng.randrange(7, 19)) + shift
        ),
        "asymmetrique_profile_score": (
            None if rng.random() < 0.3 else float(rng.randrange(11, 21)) + shift
        ),
    }
    lead |= {
        column: rng.choices(["No", "Yes"], [1, 0.2 + shift])[0]
        for column in BINARY_COLUMNS
    }
    lead |= {
        column: rng.choice([*levels, None]) for column, levels in ORDINAL_LEVELS.items()
    }
    lead |= {
        column: rng.choices("abcd", [5, 4, 1, 0.5 + 5 * shift])[0]
        for column in NOMINAL_COLUMNS
    }
    return (
        lead
        | dict.fromkeys(CONSTANT_COLUMNS, "No")
        | {"tags": "keen" if converted == (rng.random() < 0.8) else "cool"}
    )


def corrupt_lead(rng: random.Random, lead: dict, rate: float) -> dict:
    """Return a copy of the lead with each value replaced by an edge case with probability ``rate``."""
    edge_cases = {
        "string": [None, None, *EDGE_CASE_STRINGS],
        "double": EDGE_CASE_NUMBERS,
        "int": [None, 2, 0],
        "bigint": [None, 1],
    }
    return {
        c: rng.choice(edge_cases[LEAD_TYPES[c]]) if rng.random() < rate else value
        for c, value in lead.items()
    }


def format_csv_record(values) -> str:
    texts = ("" if value is None else str(value) for value in values)
    return ",".join(
        '"' + t.replace('"', '""') + '"' if set(t) & set(',"\r\n') else t for t in texts
    )


def _make_landed_tables(rng: random.Random, leads: list[dict]) -> dict[str, list[dict]]:
    columns = list(LEAD_TYPES)
    titles = [c.replace("_", " ").title().replace("l V", "lV") for c in LEAD_TYPES]
    layouts = [
        (format_csv_record(titles), columns),
        ("﻿" + ",".join(f'"{title}"' for title in reversed(titles)), columns[::-1]),
        (
            "lead_number,totalvisits,total_visits,Tags",
            ["lead_number", "total_visits", "lead_number", "tags"],
        ),
        (
            " Lead  Number ,City,city,,crmID2X,",
            ["lead_number", "city", "tags", "search", "total_visits", "search"],
        ),
        (
            "LeadNumber,Total Time Spent on Website",
            ["lead_number", "total_time_spent_on_website"],
        ),
        *((header, columns) for header in (None, "", "﻿", 'a,"b')),
    ]
    numeric_strings = [
        "12.0",
        "1e1",
        " 7 ",
        "+3",
        ".5",
        "5.",
        "1d",
        '"3,5"',
        "inf",
        "1e999",
        "2147483648",
        "NA",
        '""',
    ]
    malformed_lines = [
        None,
        "",
        "  ",
        'a"b,1',
        '"a"b,1',
        '"open,1',
        "a\nb",
        "1," * 50,
        "7",
        "True,FALSE",
    ]
    lines = {file_id: list(malformed_lines) for file_id in range(len(layouts) + 1)}
    lines[4] += [f"{value},{value}" for value in numeric_strings]
    for position, lead in enumerate(leads):
        file_id = 0 if position % 2 else rng.randrange(1, 6)
        lines[file_id].append(
            format_csv_record(lead[column] for column in layouts[file_id][1])
        )
    headers = [*(header for header, _ in layouts), None, "flag,note"]
    lines[len(headers) - 1] = ["True,1", "false,x", ",2.5"]
    files = [
        {
            "file_id": file_id,
            "file_name": "leads.csv",
            "received_at": START_TIME,
            "header_line": header,
        }
        for file_id, header in enumerate([*headers, "no,lines"])
        if file_id != len(layouts)
    ]
    rows = [
        {"file_id": f, "line_no": n, "line_text": t}
        for f, texts in lines.items()
        for n, t in enumerate(texts, 1)
    ]
    return {"csv_files": files, "csv_lines": rows}


def _make_warehouse_pages(rng: random.Random, leads: list[dict]) -> list[dict]:
    def make_cell(value) -> dict | None:
        if rng.random() < 0.02:
            edge_cases = [
                {"string_value": "1d"},
                {"string_value": " 4.0"},
                {"boolean_value": True, "double_value": 2.0},
            ]
            return rng.choice(
                [
                    None,
                    {"long_value": 2**40},
                    {"double_value": 2.5},
                    {"double_value": 2.0**63},
                    *edge_cases,
                ]
            )
        return {
            {str: "string_value", int: "long_value"}.get(
                type(value), "double_value"
            ): value
        }

    pages = []
    for page_no in range(1, 7):
        columns = rng.sample(list(LEAD_TYPES), len(LEAD_TYPES))
        names = [
            {"total_visits": "TotalVisits", "newspaper": "IS_ARCHIVED"}.get(
                c, c.upper()
            )
            for c in columns
        ]
        records = [
            [make_cell(lead[column]) for column in [*columns, "city", "city"]]
            for lead in leads[page_no - 1 :: 6]
        ]
        records += [None, [], records[0][:5]]
        metadata = [{"name": name} for name in [*names, "tags"]]
        pages.append(
            {
                "statement_id": f"s{page_no % 2}",
                "page_no": page_no,
                "column_metadata": metadata,
                "records": records,
            }
        )
    empty_pages = [
        {**pages[0], "page_no": 7, "records": None},
        {**pages[0], "page_no": 9, "records": []},
    ]
    return [*pages, pages[0], pages[0], *empty_pages]


def _make_skewed_uploads(rng: random.Random, leads: list[dict]) -> list[dict]:
    """Assign leads to skewed uploads: one gets over a third of the rows, while many get only one or a few."""
    uploads, row_counts = [], {}
    for lead in leads:
        upload_id = 0 if rng.random() < 0.35 else int(rng.expovariate(0.12)) + 1
        row_counts[upload_id] = row_counts.get(upload_id, 0) + 1
        received_at = START_TIME + timedelta(days=upload_id % 4, hours=23, minutes=59)
        extra_fields = {
            "quoted_fee": rng.choice(
                [None, None, NAN, round(rng.uniform(100, 900), 2)]
            ),
            "callback_asked": rng.choices([0, 1, None], [5, 4, 1])[0],
            "sms_consent": rng.choice([True, False, None]),
            "agent_note": rng.choice([None, *EDGE_CASE_STRINGS]),
        }
        uploads.append(
            {
                "upload_id": upload_id,
                "row_no": row_counts[upload_id],
                "received_at": received_at,
                **lead,
                **extra_fields,
            }
        )
    return uploads


def tables(
    size: int, rate: float, copies: int = 0, seed: int = 1
) -> dict[str, list[dict]]:
    """Generate all tables, corrupting a fraction ``rate`` of values and adding ``copies`` duplicates of one stored lead."""
    rng = random.Random(seed)

    def make_leads(count: int, start_number: int, shift: float = 0) -> list[dict]:
        return [
            corrupt_lead(rng, make_clean_lead(rng, start_number + n, shift), rate)
            for n in range(count)
        ]

    def sample_timestamp() -> datetime:
        return START_TIME + timedelta(hours=12 * rng.randrange(5))

    stored_leads, uploads = make_leads(size, 1000), _make_skewed_uploads(
        rng, make_leads(size // 2, 5000)
    )
    stored_leads += [
        lead | {"prospect_id": "catch-all"} for lead in make_leads(size // 10, 1000)
    ]
    stored_leads += stored_leads[:5] + stored_leads[:1] * copies
    outcomes = [
        {
            "lead_number": u["lead_number"],
            "converted": rng.choice([None, *OUTCOME_VALUES]),
        }
        for u in uploads[::2] * 3
    ]
    outcomes += [
        {"lead_number": number, "converted": "1"}
        for number in (None, 99, *[1] * copies)
    ]
    scored_leads = [rng.choice(stored_leads) for _ in range(size)] + [
        {"lead_number": number} for number in (None, 99)
    ]
    scores = [
        {
            "lead_number": lead["lead_number"],
            "model_version": rng.choice(["v1", "v2"]),
            "score": rng.choice(
                [
                    None,
                    NAN,
                    55.0,
                    0.5,
                    *[round(rng.random() * 0.7 + 0.3 * (lead.get("converted") == 1), 1)]
                    * 9,
                ]
            ),
        }
        for lead in scored_leads
    ]
    scores += [
        {
            "lead_number": stored_leads[0]["lead_number"],
            "model_version": "probe",
            "score": 0.25,
        }
    ] * copies
    return {
        "leads": stored_leads,
        "baseline_leads": [
            lead | {"converted": rng.choice(OUTCOME_VALUES), "sales_desk": "north"}
            for lead in make_leads(size // 3, 1, 1)
        ],
        "new_leads": uploads,
        "lead_outcomes": [
            outcome | {"recorded_at": sample_timestamp()} for outcome in outcomes
        ],
        "past_scores": [score | {"scored_at": sample_timestamp()} for score in scores],
        "warehouse_pages": _make_warehouse_pages(rng, make_leads(size * 2 // 3, 7000)),
        **_make_landed_tables(rng, make_leads(size, 9000, shift=3)),
    }


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Generate heavily corrupted tables where a third of stored leads duplicate one row and columns span every null-rate tier."""
    dataset = tables(240, rate=0.15, copies=130)
    for position, lead in enumerate(dataset["leads"]):
        lead |= {"lead_profile": None, "newspaper": "No"}
        if position % 240 < 170:
            lead["asymmetrique_profile_score"] = None
    for upload in dataset["new_leads"]:
        if upload["received_at"].day == START_TIME.day + 1:
            upload |= {"country": None, "total_visits": NAN}
    return dataset
