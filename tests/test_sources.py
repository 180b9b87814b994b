"""Tests for readers and writers: atomic commits, lossless round trips and clear errors."""

from __future__ import annotations

import pytest

from leadsmith.errors import MissingInputError, InvalidDataError
from leadsmith.functions.sql import literal
from leadsmith.runtime import create_small_dataframe
from leadsmith.schema import to_ddl
from leadsmith.sources.csv_files import read_csv_export, write_csv_export
from leadsmith.sources.database import jdbc_options, jdbc_partition_options
from leadsmith.sources.folders import replacing, write_text
from leadsmith.sources.stores import AppendOnlyTable, KeyedTable
from leadsmith.sources.tables import align_to_schema, read_table, prepare_training_leads
from tests.made_up import NAN, EDGE_CASE_STRINGS
from tests.support import assert_same_table, override_limits


def test_sql_literal_round_trips_edge_case_strings(spark):
    assert (
        list(spark.range(1).selectExpr(*map(literal, EDGE_CASE_STRINGS)).first())
        == EDGE_CASE_STRINGS
    )


def test_append_matches_columns_by_name_and_is_idempotent_per_run_id(spark, tmp_path):
    table = AppendOnlyTable(
        spark, str(tmp_path), {"id": "bigint", "x": "double", "note": "string"}
    )
    assert table.read().count() == 0
    df = create_small_dataframe(
        spark,
        [(NAN, "dropped", 1), (2.5, "dropped", 2)],
        "x double, extra string, id int",
    )
    assert [table.append(df, run_id) for run_id in ("a", "b", "a")] == [1, 2, 1]
    assert (
        table.read().orderBy("id").collect()
        == [(1, None, None)] * 2 + [(2, 2.5, None)] * 2
    )
    assert read_table(spark, str(tmp_path)).columns == ["id", "x", "note"]


def test_failed_append_leaves_table_unchanged(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path), {"id": "bigint"})
    table.append(spark.range(3))
    with pytest.raises(Exception, match="last row"):
        table.append(
            spark.range(100, numPartitions=4).selectExpr(
                "IF(id = 99, raise_error('last row'), id) AS id"
            )
        )
    assert (table.folder.versions(), table.read().count()) == ([1], 3)


def test_keyed_table_returns_latest_row_per_key(spark, tmp_path):
    schema = {"key": "string", "n": "int"}
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    for rows in ([("a", 1), ("b", 2), (None, 3)], [("a", None), (None, 4)]):
        table.append(create_small_dataframe(spark, rows, to_ddl(schema)))
    assert dict(table.read().collect()) == {"a": None, "b": 2, None: 4}


def test_keyed_table_reads_from_latest_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "SNAPSHOT_EVERY", 2)
    schema = {"key": "string", "n": "int"}
    table = KeyedTable(spark, str(tmp_path), schema, ["key"])
    for run, key in [*enumerate("abcb"), (3, "b"), (4, "c")]:
        table.append(
            create_small_dataframe(spark, [(key, run)], to_ddl(schema)), f"run-{run}"
        )
    assert dict(table.read().collect()) == {"a": 0, "b": 3, "c": 4}
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "version=4",
        "version=5",
    }


def test_output_is_replaced_only_on_success(spark, tmp_path):
    (tmp_path / "other.txt").write_text("not ours")
    for text in ("old", "new"):
        with replacing(spark, str(tmp_path)) as staging_dir:
            write_text(spark, f"{staging_dir}/report.txt", text)
    with pytest.raises(ConnectionError), replacing(spark, str(tmp_path)) as staging_dir:
        write_text(spark, f"{staging_dir}/report.txt", "half")
        raise ConnectionError
    assert [(tmp_path / name).read_text() for name in ("report.txt", "other.txt")] == [
        "new",
        "not ours",
    ]
    assert [path.read_text() for path in tmp_path.glob("_replaced/*/report.txt")] == [
        "old"
    ]


def test_csv_export_round_trips(spark, tmp_path):
    schema = {"id": "int", "text": "string", "x": "double"}
    rows = [
        (i, text, i / 7 or None)
        for i, text in enumerate([None, '"', *EDGE_CASE_STRINGS])
    ]
    df = create_small_dataframe(spark, rows, to_ddl(schema))
    write_csv_export(df, str(tmp_path / "export"))
    assert_same_table(
        read_csv_export(spark, str(tmp_path / "export"), schema).toArrow(), df.toArrow()
    )


def test_csv_read_normalises_column_names_and_casts_to_lead_schema(spark, tmp_path):
    # Synthetic file with a duplicate column name and a malformed number.
    csv_text = 'Lead Number,TotalVisits,Converted,City,City\n7,1d,Yes,"a, ""b""",x\n8.0,2.5,maybe,NA,\n'
    (tmp_path / "leads.csv").write_text(csv_text)
    leads_df = read_table(spark, str(tmp_path / "leads.csv"))
    assert leads_df.columns == [
        "lead_number",
        "total_visits",
        "converted",
        "city",
        "city_1",
    ]
    assert leads_df.collect() == [(7, None, 1, 'a, "b"', "x"), (8, 2.5, 0, None, None)]


def test_read_table_does_not_modify_session_config(spark, sample_dir):
    original_conf = dict(spark.conf.getAll)
    read_table(spark, f"{sample_dir}/leads.parquet")
    assert dict(spark.conf.getAll) == original_conf


def test_align_to_schema_casts_strings_adds_missing_columns_and_drops_extras(spark):
    df = create_small_dataframe(
        spark,
        [("1e1", 1), ("1.5", 2), ("9007199254740993.0", 3)],
        "n string, extra int",
    )
    aligned_df = align_to_schema(df, {"city": "string", "n": "bigint"})
    assert aligned_df.collect() == [(None, 10), (None, None), (None, 9007199254740993)]


@pytest.mark.parametrize(
    ("rows", "schema", "complaint"),
    [
        ([], "converted int", "empty"),
        ([(1,)], "city int", "no column"),
        ([(0,), (2,)], "converted int", "one class"),
    ],
)
def test_invalid_training_data_is_rejected(spark, rows, schema, complaint):
    with pytest.raises(InvalidDataError, match=complaint):
        prepare_training_leads(create_small_dataframe(spark, rows, schema))


def test_jdbc_options_are_built_from_url_and_session_config(spark):
    # The host and user are placeholders; no connection is opened.
    with override_limits(
        spark, **{"jdbc.user": "reader", "connections": 3, "rowsPerTask": 10}
    ):
        options = jdbc_options(spark, "jdbc:postgresql://db.example/sales#public.leads")
        partition_options = jdbc_partition_options(
            spark, "lead_number", 5, 900, rows=1000
        )
    assert (
        options.items()
        >= {
            "url": "jdbc:postgresql://db.example/sales",
            "dbtable": "public.leads",
            "user": "reader",
        }.items()
    )
    assert partition_options == {
        "partitionColumn": "lead_number",
        "lowerBound": "5",
        "upperBound": "900",
        "numPartitions": "3",
    }
    assert jdbc_partition_options(spark, "lead_number", None, None, rows=0) == {}
    with pytest.raises(MissingInputError):
        jdbc_options(
            spark, "jdbc:postgresql://db.example/sales#leads; DROP TABLE leads"
        )
