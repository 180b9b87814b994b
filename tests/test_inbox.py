"""Test that multiline CSV records are read intact across input splits. All test files are synthetic."""

from __future__ import annotations

import random

import pytest

from leadsmith.errors import InvalidDataError
from leadsmith.functions.records import MISSING_TOKENS
from leadsmith.sources import inbox
from leadsmith.sources.tables import read_table
from tests.made_up import EDGE_CASE_STRINGS, format_csv_record
from tests.support import (
    TIGHT_LIMITS,
    override_limits,
    parse_reference_records,
    settings,
)


def read_landed_records(spark, input_dir, **options) -> dict[str, list[str]]:
    files_df, lines_df = inbox.read_csv_folder(spark, str(input_dir), **options)
    rows = sorted(lines_df.collect())
    return {
        file.file_name: [
            file.header_line,
            *(row.line_text for row in rows if row.file_id == file.file_id),
        ]
        for file in files_df.collect()
    }


@pytest.mark.parametrize("lowered", [{}, TIGHT_LIMITS], ids=["small", "large"])
def test_well_formed_csv_records_round_trip(spark, tmp_path, lowered):
    rng = random.Random(1)

    def generate_record() -> str:
        return format_csv_record(
            "".join(rng.choices('a",\né\r', k=rng.randrange(5))) for _ in range(3)
        )

    records_by_file = {
        name: [generate_record() for _ in range(150)] for name in ("one.csv", "two.csv")
    }
    for name, records in records_by_file.items():
        (tmp_path / name).write_text("\r\n".join(records), encoding="utf-8", newline="")
    with override_limits(spark, **lowered), settings(
        spark, {"spark.sql.files.maxPartitionBytes": 300}
    ):
        assert read_landed_records(spark, tmp_path) == records_by_file


def test_record_boundaries_match_sequential_parser_on_random_text(spark, tmp_path):
    rng = random.Random(2)
    tokens = ["a", ",", '"', '"', '""', ',"', '",', "\n", "\n", "\r\n", "\r"]
    text_by_file = {
        f"{index}.csv": "".join(rng.choices(tokens, k=400)) + "\n"
        for index in range(12)
    }
    for name, text in text_by_file.items():
        (tmp_path / name).write_text(text, newline="")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        actual = read_landed_records(spark, tmp_path, header_may_wrap=False)
    assert actual == {
        name: list(parse_reference_records(text).values())
        for name, text in text_by_file.items()
    }


def test_isolates_unbalanced_quotes_and_reads_very_long_records(spark, tmp_path):
    records_by_file = {
        "strays.csv": [
            "id,note",
            '1,"cut short',
            "2,fine",
            '3,"two\nlines"',
            '4,5" disk',
            '5,6"',
            '6,"never closed',
        ],
        "long.csv": ["id,note", '1,"' + f"2,{'x' * 1000}\n" * 17_000 + '"', "3,fine"],
    }
    for name, records in records_by_file.items():
        (tmp_path / name).write_text("\n".join(records))
    assert read_landed_records(spark, tmp_path) == records_by_file


def test_read_table_returns_all_records_across_input_splits(spark, tmp_path):
    input_dir = tmp_path / "leads.csv"
    input_dir.mkdir()
    records = [
        format_csv_record([lead_number, text, "Yes", lead_number / 4])
        for lead_number, text in enumerate(EDGE_CASE_STRINGS * 5)
    ]
    text = "\n".join(
        ["Lead Number,Tags,Converted,TotalVisits", *records, "", "998,short"]
    )
    (input_dir / "first.csv").write_text(text, encoding="utf-8")
    expected_leads = [
        (n, None if tags in MISSING_TOKENS else tags, 1, n / 4)
        for n, tags in enumerate(EDGE_CASE_STRINGS * 5)
    ]
    with override_limits(spark, rowsPerTask=40), settings(
        spark, {"spark.sql.files.maxPartitionBytes": 900}
    ):
        assert sorted(read_table(spark, str(input_dir)).collect()) == [
            *expected_leads,
            (998, "short", 0, None),
        ]
    (input_dir / "second.csv").write_text("Tags,Lead Number\na,1")
    with pytest.raises(InvalidDataError, match="differ in their headers"):
        read_table(spark, str(input_dir))


def test_read_table_raises_on_malformed_records(spark, tmp_path):
    (tmp_path / "leads.csv").write_text(
        'Lead Number,City\n1,Pune\n2,"Thane\n3,Goa\n4,Agra,surplus\n'
    )
    with pytest.raises(InvalidDataError, match="2 malformed records, from line 3 on"):
        read_table(spark, str(tmp_path / "leads.csv"))


def test_small_files_are_coalesced_into_few_tasks(spark, tmp_path):
    sc = spark.sparkContext
    records_by_file = {
        f"{n}.csv": ["id,note", f'{n},"two\nlines"', "0,x"] for n in range(600)
    }
    for name, records in records_by_file.items():
        (tmp_path / f"from-{name}").mkdir()
        (tmp_path / f"from-{name}" / name).write_text("\n".join(records))
    sc.setLocalProperty("spark.jobGroup.id", "small files")
    try:
        assert read_landed_records(spark, tmp_path) == records_by_file
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup("small files")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    max_tasks = max(
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    )
    assert max_tasks <= max(8, 2 * sc.defaultParallelism)
    assert spark.conf.get("spark.sql.files.openCostInBytes", None) is None
