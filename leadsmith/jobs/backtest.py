"""Backtest weekly retraining on historical uploads to measure whether it improves model performance."""

from __future__ import annotations

from datetime import date
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from leadsmith.functions.sql import assign
from leadsmith.jobs.training import (
    fit_production_models_with_additions,
    load_preparation_estimator,
)
from leadsmith.models.lead_model import LeadModel
from leadsmith.operators.joins import join_lookup
from leadsmith.operators.metrics import binary_metrics
from leadsmith.operators.outcomes import attach_outcomes, get_labelled_uploads
from leadsmith.runtime import run_in_parallel, materialize, store
from leadsmith.schema import UPLOAD_KEY
from leadsmith.sources.tables import (
    select_labelled_leads,
    read_labelled_leads,
    read_table,
)

_ROW_COUNT_COLUMNS = ("training_rows", "positive_rows")
_MODEL_VARIANTS = ("frozen", "retrained")
# Limits how many binned rows are held at once, regardless of the number of weeks in the backtest.
_FIT_BATCH_SIZE = 8


def backtest_retraining(
    spark: SparkSession, data: str, uploads: str, outcomes: str, preparation: str
) -> DataFrame:
    """Score each week's uploads with a frozen baseline model and one retrained on data available as of that Monday.

    Each row includes both models' probabilities and weekly ROC AUCs. Stored data and the served model are not modified.
    """
    estimator = load_preparation_estimator(spark, preparation)
    leads = read_labelled_leads(spark, data)
    uploads_df = read_table(spark, uploads)
    outcomes_df = read_table(spark, outcomes)
    week_start_expr = "date_sub(to_date(received_at), weekday(received_at))"
    eval_df = store(
        assign(
            attach_outcomes(uploads_df, outcomes_df), {"week_start": week_start_expr}
        )
    )
    # Safe to collect: there is only one row per calendar week.
    weeks = [
        row.week_start for row in eval_df.select("week_start").distinct().collect()
    ]

    def get_labelled_uploads_as_of(week: date | None) -> DataFrame:
        if week is None:
            return leads.limit(0)
        cutoff = f"TIMESTAMP_NTZ '{week} 00:00:00'"
        labelled_df = get_labelled_uploads(
            uploads_df.where(f"received_at < {cutoff}"),
            outcomes_df.where(f"recorded_at < {cutoff}"),
        )
        return store(select_labelled_leads(labelled_df))

    batches = (
        run_in_parallel(spark, get_labelled_uploads_as_of, week_batch)
        for week_batch in batched([None, *weeks], _FIT_BATCH_SIZE)
    )
    frozen_fit, *weekly_fits = (
        fit
        for batch in batches
        for fit in fit_production_models_with_additions(leads, batch, estimator)
    )
    eval_df = store(
        frozen_fit[0]
        .transform(eval_df)
        .withColumnRenamed("probability", "frozen_probability")
    )
    columns = [
        *UPLOAD_KEY,
        "week_start",
        "label",
        *_ROW_COUNT_COLUMNS,
        *(f"{variant}_probability" for variant in _MODEL_VARIANTS),
    ]

    def score(df: DataFrame, model: LeadModel, row_counts: dict[str, int]) -> DataFrame:
        column_exprs = {
            "retrained_probability": "probability",
            **{name: f"{row_counts[name]}L" for name in _ROW_COUNT_COLUMNS},
        }
        return assign(model.transform(df), column_exprs).select(*columns)

    scoring_args = [
        (eval_df.where(eval_df.week_start.eqNullSafe(week)), *fit)
        for week, fit in zip(weeks, weekly_fits)
    ]
    scored = run_in_parallel(
        spark, lambda args: score(*args), scoring_args or [(eval_df, *frozen_fit)]
    )
    report_df = scored = materialize(reduce(DataFrame.union, scored))
    for variant in _MODEL_VARIANTS:
        metrics_df = binary_metrics(
            scored.where("label IS NOT NULL"), ["week_start"], f"{variant}_probability"
        )
        report_df = join_lookup(
            report_df,
            metrics_df.selectExpr("week_start", f"roc_auc AS {variant}_auc"),
            ["week_start"],
        )
    return report_df.select(
        *columns, *(f"{variant}_auc" for variant in _MODEL_VARIANTS)
    )
