"""Split a directory of CSV files into headers and records.

Spark's multiline CSV reader processes each file in a single task, and one unmatched quote can
consume the rest of the file. This module instead reads files of any size as lines, in parallel.
Starting at the next unread line, a record is the well-formed text up to an unquoted line ending,
or just that line if there is no such text. Every line therefore belongs to exactly one record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadsmith.functions.records import (
    closes_quoted_field,
    opens_quoted_field,
    continues_quoted_field,
    strip_bom,
)
from leadsmith.functions.sql import aggregate, assign
from leadsmith.operators.joins import LookupTable, join_lookup
from leadsmith.operators.ordering import running_totals
from leadsmith.runtime import materialize, preferring, store
from leadsmith.schema import LINE_KEY
from leadsmith.sources.folders import require_path

# Lines are read with their trailing carriage return, because inside a quoted field it is part of the value.
_STRIP_TRAILING_CR_SQL = (
    "IF(endswith(text, char(13)), left(text, length(text) - 1), text)"
)
# Spark's default file open cost is 4 MB, which would create a task for every 32 small files.
_HEAD_BYTES = 64 * 1024
_LISTINGS_PER_CORE = 2


def _scan_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read every line with its ``file``, input split (``block``) and a consecutive id within the split (``place``)."""
    scan_settings = {
        "spark.sql.files.openCostInBytes": _HEAD_BYTES,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": (
            _LISTINGS_PER_CORE * spark.sparkContext.defaultParallelism
        ),
    }
    with preferring(spark, scan_settings):
        raw_lines = spark.read.text(
            require_path(spark, location, "CSV folder"),
            lineSep="\n",
            recursiveFileLookup=True,
        )
        return store(
            raw_lines.selectExpr(
                "xxhash64(_metadata.file_path) AS file",
                "_metadata.file_path",
                "CAST(_metadata.file_modification_time AS timestamp_ntz) AS received_at",
                "_metadata.file_block_start AS block",
                "monotonically_increasing_id() AS place",
                "value AS text",
            )
        )


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a zero-based ``line_no``, derived from per-block line counts to avoid sorting the text."""
    blocks = aggregate(
        lines, ["file", "block"], "min(place) AS start", "count(1) AS lines"
    )
    offset_sql = (
        "sum(lines) OVER (PARTITION BY file ORDER BY block) - lines - start AS shift"
    )
    with_offsets = join_lookup(
        lines, blocks.selectExpr("file", "block", offset_sql), ["file", "block"]
    )
    return assign(with_offsets, {"line_no": "int(place + shift)"}).drop(
        "block", "place", "shift"
    )


def _find_multiline_spans(lines: DataFrame, header_may_wrap: bool) -> DataFrame:
    """Return the ``first_line`` and ``last_line`` numbers of each multiline record.

    A boundary (``turn``) is a line that cannot occur mid-record, so each span runs from one boundary to the next.
    """
    text_without_bom = f"IF(line_no = 0, {strip_bom('text')}, text)"
    boundaries = lines.where(f"NOT {continues_quoted_field('text')}").selectExpr(
        "file",
        "line_no",
        f"({header_may_wrap} OR line_no > 0) AND {opens_quoted_field(text_without_bom)} AS opens",
        f"{closes_quoted_field(_STRIP_TRAILING_CR_SQL)} AS closes",
    )
    boundaries = materialize(
        running_totals(boundaries, ["file"], "line_no", {"turns": "1"}).where(
            "opens OR closes"
        )
    )
    starts = boundaries.where("opens").selectExpr(
        "file", "turns_so_far AS turn", "line_no AS first_line"
    )
    ends = boundaries.where("closes").selectExpr(
        "file", "turns_so_far - 1 AS turn", "line_no AS last_line"
    )
    candidate_spans = running_totals(
        starts.join(ends, ["file", "turn"]), ["file"], "turn", {"spans": "1"}
    )
    # A boundary that ends one record cannot start the next, so keep every other span in a consecutive run.
    span_runs = running_totals(
        assign(candidate_spans, {"run": "turn - spans_so_far"}),
        ["file", "run"],
        "turn",
        {"links": "1"},
    )
    return span_runs.where("links_so_far % 2 = 1").select(
        "file", "first_line", "last_line"
    )


def _assemble_records(lines: DataFrame, header_may_wrap: bool) -> DataFrame:
    span_lines = assign(
        _find_multiline_spans(lines, header_may_wrap),
        {"line_no": "explode(sequence(first_line, last_line))"},
    )
    span_lookup = LookupTable(span_lines.drop("last_line"), ["file", "line_no"])
    columns = ["file", "line_no", "text"]
    if span_lookup.is_empty:
        return lines.select(*columns)
    with_spans = span_lookup.attach(lines.select(*columns))
    record_text_sql = "array_join(sort_array(collect_list(struct(line_no, text))).text, char(10)) AS text"
    multiline_records = materialize(
        aggregate(
            with_spans.where("first_line IS NOT NULL"),
            ["file", "first_line"],
            record_text_sql,
        )
    )
    return (
        with_spans.where("first_line IS NULL").select(*columns).union(multiline_records)
    )


def read_csv_folder(
    spark: SparkSession, location: str, header_may_wrap: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Recursively read a directory of CSV files into ``files`` and ``lines`` DataFrames.

    Each record has the number of its first line and its original text without the final line ending. A file's
    id is a hash of its path and first two lines, so it is stable when lines are appended and changes when
    the file is replaced. If ``header_may_wrap`` is false, only the first line is treated as the header.
    """
    lines = _add_line_numbers(_scan_lines(spark, location))
    metadata_exprs = (
        "bit_xor(xxhash64(file, line_no, text)) AS file_id",
        "max(struct(file_path, received_at)) AS origin",
    )
    file_metadata = materialize(
        aggregate(
            assign(lines.where("line_no < 2"), {"text": _STRIP_TRAILING_CR_SQL}),
            ["file"],
            *metadata_exprs,
        )
    )
    records = _assemble_records(lines, header_may_wrap).selectExpr(
        "file", "line_no", f"{_STRIP_TRAILING_CR_SQL} AS line_text"
    )
    files = file_metadata.join(records.where("line_no = 0"), "file").selectExpr(
        "file_id",
        "substring_index(origin.file_path, '/', -1) AS file_name",
        "origin.*",
        "line_text AS header_line",
    )
    data_records = join_lookup(
        records.where("line_no > 0"), file_metadata.select("file", "file_id"), ["file"]
    )
    return files, data_records.select(*LINE_KEY, "line_text")
