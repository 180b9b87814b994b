"""Streams give the batch answer whatever the arrival order, and across a stop at the worst moment."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from leadsmith.plans import streams_sql
from leadsmith.plans.catalog import location
from leadsmith.sources.stores import AppendOnlyTable
from leadsmith.streaming import monitors, rows
from tests import made_up
from tests.support import assert_same_table, run_sql

# Each job with the table that it knows beforehand, the table that arrives, and its final result.
STREAMS = {
    rows.stream_csv_lines: ("csv_files", "csv_lines", streams_sql.LINE_COUNTS_BY_FILE),
    monitors.stream_drift: ("leads", "new_leads", streams_sql.DAILY_NOMINAL_DRIFT),
    monitors.stream_missing_shares: (
        "leads",
        "new_leads",
        streams_sql.DAILY_MISSING_SHARES,
    ),
    monitors.stream_labels: ("new_leads", "lead_outcomes", streams_sql.CURRENT_LABELS),
    monitors.stream_metrics: ("leads", "past_scores", streams_sql.DAILY_METRICS),
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_a_stream_that_stops_after_writing_counts_nothing_twice(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    known, arriving, statement = STREAMS[job]
    records = made_up.make_edge_case_tables()[arriving][::-1]
    inbox = tmp_path / "inbox"
    append = AppendOnlyTable.append

    def run():
        return job(
            spark, location(awkward_dir, known), str(inbox), str(tmp_path / "output")
        )

    def append_then_stop(*arguments):
        append(*arguments)
        raise ConnectionError("stopped before the batch was marked as done")

    made_up.write_table(inbox / "first.parquet", arriving, records[::2])
    run()
    made_up.write_table(inbox / "late.parquet", arriving, records[1::2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="marked as done"
    ):
        patch.setattr(AppendOnlyTable, "append", append_then_stop)
        run()
    assert_same_table(run().toArrow(), run_sql(awkward_dir, statement))
