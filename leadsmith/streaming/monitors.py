"""Streaming jobs that maintain stored reports by upserting only the rows each micro-batch changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.functions.sql import aggregate, assign, ident, literal_array
from leadsmith.functions.values import missing_to_null
from leadsmith.operators.counts import count_levels, unpivot_columns
from leadsmith.operators.drift import jensen_shannon, judged
from leadsmith.operators.imputation import numeric_strategy_expr, text_strategy_expr
from leadsmith.operators.joins import LookupTable, join_lookup, join_column_stats
from leadsmith.operators.metrics import CONFUSION_COLUMNS, RATES, confusion_counts
from leadsmith.operators.outcomes import (
    get_latest_outcomes,
    build_label_lookup,
    join_scores_to_labels,
)
from leadsmith.runtime import materialize
from leadsmith.schema import (
    LEAD_TYPES,
    NUMERIC_COLUMNS,
    OUTCOME_TYPES,
    SCORE_LOG_TYPES,
    UPLOAD_NOMINAL_COLUMNS,
    UPLOAD_TEXT_COLUMNS,
    UPLOAD_TYPES,
)
from leadsmith.sources.stores import KeyedTable
from leadsmith.sources.tables import read_table, with_event_date
from leadsmith.streaming.feeds import TriggerConfig, read_file_stream, run_foreach_batch

_DAY_COLUMN_KEY_TYPES = {"received_day": "date", "column_name": "string"}
_LEVEL_TYPES = {**_DAY_COLUMN_KEY_TYPES, "level": "string", "n": "bigint"}
_DRIFT_TYPES = {
    **_DAY_COLUMN_KEY_TYPES,
    "current_count": "bigint",
    "distance": "double",
    "drifted": "boolean",
}
_MISSING_STATS_TYPES = {
    **_DAY_COLUMN_KEY_TYPES,
    "row_count": "bigint",
    "missing_count": "bigint",
    "missing_share": "double",
    "strategy": "string",
    "strategy_changed": "boolean",
}
_LABEL_TYPES = {
    "lead_number": "bigint",
    "entry_count": "bigint",
    "label": "int",
    "recorded_day": "date",
}
_DAY_VERSION_KEY_TYPES = {"scored_day": "date", "model_version": "string"}
_METRIC_TYPES = {
    **_DAY_VERSION_KEY_TYPES,
    **dict.fromkeys(CONFUSION_COLUMNS, "bigint"),
    **dict.fromkeys(RATES, "double"),
}


def stream_drift(
    spark: SparkSession,
    baseline: str,
    uploads: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track each nominal column's daily drift from the baseline in OUTPUT/drift."""
    baseline_counts_df = materialize(
        count_levels(read_table(spark, baseline), UPLOAD_NOMINAL_COLUMNS)
    )
    levels_table = KeyedTable(
        spark, f"{output}/levels", _LEVEL_TYPES, [*_DAY_COLUMN_KEY_TYPES, "level"]
    )
    report_table = KeyedTable(
        spark, f"{output}/drift", _DRIFT_TYPES, _DAY_COLUMN_KEY_TYPES
    )

    def write_batch(updates_df: DataFrame, run_id: str) -> None:
        levels_table.append(updates_df, run_id)
        affected_counts_df = levels_table.read().join(
            updates_df.select("received_day").distinct(), "received_day", "left_semi"
        )
        report_table.append(
            judged(
                jensen_shannon(baseline_counts_df, affected_counts_df, ["received_day"])
            ),
            run_id,
        )

    stream_df = with_event_date(read_file_stream(spark, uploads, UPLOAD_TYPES, pace))
    run_foreach_batch(
        count_levels(stream_df, UPLOAD_NOMINAL_COLUMNS, ["received_day"]),
        output,
        pace,
        write_batch,
    )
    return report_table.read()


def _count_missing_values(df: DataFrame, keys: list[str]) -> DataFrame:
    missing_count_exprs = (
        f"count_if({missing_to_null(ident(c), LEAD_TYPES[c])} IS NULL) AS {ident(c)}"
        for c in (*NUMERIC_COLUMNS, *UPLOAD_TEXT_COLUMNS)
    )
    return aggregate(df, keys, "count(1) AS row_count", *missing_count_exprs)


def _assign_imputation_strategies(
    missing_counts_df: DataFrame, keys: list[str]
) -> DataFrame:
    columns = {
        column: ident(column) for column in (*NUMERIC_COLUMNS, *UPLOAD_TEXT_COLUMNS)
    }
    share_expr = "try_divide(missing_count, row_count)"
    strategy_expr = f"IF(array_contains({literal_array(NUMERIC_COLUMNS)}, column_name), {numeric_strategy_expr(share_expr)}, {text_strategy_expr(share_expr)})"
    return assign(
        unpivot_columns(
            missing_counts_df, columns, "missing_count", [*keys, "row_count"]
        ),
        {"missing_share": share_expr, "strategy": strategy_expr},
    )


def stream_missing_shares(
    spark: SparkSession,
    baseline: str,
    uploads: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track daily missing-value rates in OUTPUT/gaps, and flag columns whose imputation strategy differs from the baseline."""
    baseline_strategies_df = materialize(
        _assign_imputation_strategies(
            _count_missing_values(read_table(spark, baseline), []), []
        ).selectExpr("column_name", "strategy AS trained")
    )
    report_table = KeyedTable(
        spark, f"{output}/gaps", _MISSING_STATS_TYPES, _DAY_COLUMN_KEY_TYPES
    )

    def write_batch(updates_df: DataFrame, run_id: str) -> None:
        strategies_df = join_column_stats(
            _assign_imputation_strategies(updates_df, ["received_day"]),
            baseline_strategies_df,
        )
        report_table.append(
            assign(strategies_df, {"strategy_changed": "strategy != trained"}), run_id
        )

    run_foreach_batch(
        _count_missing_values(
            with_event_date(read_file_stream(spark, uploads, UPLOAD_TYPES, pace)),
            ["received_day"],
        ),
        output,
        pace,
        write_batch,
    )
    return report_table.read()


def stream_labels(
    spark: SparkSession,
    uploads: str,
    outcomes: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the latest label of each uploaded lead into OUTPUT/labels as outcomes and corrections arrive."""
    lead_lookup = LookupTable(
        read_table(spark, uploads).select("lead_number").distinct(), ["lead_number"]
    )
    labels_table = KeyedTable(spark, f"{output}/labels", _LABEL_TYPES, ["lead_number"])

    def write_batch(updates_df: DataFrame, run_id: str) -> None:
        labels_table.append(with_event_date(updates_df, "recorded"), run_id)

    # Drop outcomes of unknown leads before aggregating to keep them out of the state store.
    known_leads_df = (
        F.broadcast(lead_lookup.table) if lead_lookup.is_small else lead_lookup.table
    )
    outcomes_df = read_file_stream(spark, outcomes, OUTCOME_TYPES, pace).join(
        known_leads_df, "lead_number", "left_semi"
    )
    run_foreach_batch(get_latest_outcomes(outcomes_df), output, pace, write_batch)
    return labels_table.read()


def stream_metrics(
    spark: SparkSession,
    data: str,
    scores: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Update each model version's daily confusion counts and rates in OUTPUT/metrics as its scores are logged.

    The stored counts serve as the state. Labels are therefore joined per micro-batch, where a skewed
    join key (a lead that is scored repeatedly) can be spread across many tasks.
    """
    label_lookup = build_label_lookup(read_table(spark, data))
    key_columns = list(_DAY_VERSION_KEY_TYPES)
    report_table = KeyedTable(spark, f"{output}/metrics", _METRIC_TYPES, key_columns)

    def write_batch(batch_df: DataFrame, run_id: str) -> None:
        batch_counts_df = confusion_counts(
            with_event_date(join_scores_to_labels(batch_df, label_lookup), "scored"),
            key_columns,
            "score",
        )
        previous_counts_df = report_table.read().selectExpr(
            *key_columns, f"struct({', '.join(CONFUSION_COLUMNS)}) AS earlier"
        )
        totals_df = assign(
            join_lookup(batch_counts_df, previous_counts_df, key_columns),
            {
                column: f"{column} + coalesce(earlier.{column}, 0)"
                for column in CONFUSION_COLUMNS
            },
        )
        report_table.append(assign(totals_df, RATES), run_id)

    run_foreach_batch(
        read_file_stream(spark, scores, SCORE_LOG_TYPES, pace),
        output,
        pace,
        write_batch,
    )
    return report_table.read()
