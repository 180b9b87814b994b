"""Tests that direct and Hadoop writes both produce one text file per partition key."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from leadsmith.sources import text_files
from leadsmith.sources.text_files import write_text_files


def read_part_files(root: Path) -> list[tuple[Path, bytes]]:
    return sorted(
        (file.parent.relative_to(root), file.read_bytes())
        for file in root.rglob("part-*")
    )


def test_direct_write_matches_hadoop_output_without_extra_files(
    spark, tmp_path, monkeypatch
):
    text_expr = "CASE id % 4 WHEN 1 THEN concat('é,', id, char(13)) WHEN 2 THEN '' WHEN 3 THEN string(X'ff0a41') END AS text"
    lines_df = spark.range(25_000).selectExpr(
        "nullif(id % 7 - 2, 3) AS file_id",
        "id DIV 20000 AS part",
        "-id AS n",
        text_expr,
    )
    direct_dir = tmp_path / "by tasks"
    hadoop_dir = tmp_path / "by hadoop"
    partition_keys = ["file_id", "part"]
    write_text_files(lines_df, partition_keys, "n", f"file:{direct_dir}", 2)
    with pytest.raises(AnalysisException, match="already exists"):
        write_text_files(lines_df, partition_keys, "n", str(direct_dir), 2)
    monkeypatch.setattr(text_files, "mounted_path", lambda *_: None)
    write_text_files(lines_df, partition_keys, "n", str(hadoop_dir), 2)

    assert len(read_part_files(direct_dir)) == 14 and read_part_files(
        direct_dir
    ) == read_part_files(hadoop_dir)
    assert {file.name for file in direct_dir.rglob("*") if file.is_file()} == {
        "part-00000.txt",
        "_SUCCESS",
    }
