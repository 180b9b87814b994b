"""Batch jobs that score leads with the served model."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from leadsmith.functions.labels import format_percentage, predicted, prediction_label
from leadsmith.functions.sql import assign, ident, literal
from leadsmith.functions.values import nan_to_null
from leadsmith.jobs.reports import evaluate, four_decimals
from leadsmith.models.lead_model import LeadModel
from leadsmith.models.registry import ModelRegistry
from leadsmith.operators.profile import top_n_with_group_size
from leadsmith.operators.sampling import sample_rows
from leadsmith.runtime import limit, materialize
from leadsmith.schema import LINE_KEY, UPLOAD_KEY
from leadsmith.sources.folders import replacing
from leadsmith.sources.landed import (
    IS_READABLE,
    validate_lines,
    get_rejected_lines,
    write_annotated_files,
)
from leadsmith.sources.tables import read_labelled_leads, read_table, with_event_date

log = logging.getLogger(__name__)


def score_to_json(
    spark: SparkSession, registry: str, uploads: str, output: str
) -> DataFrame:
    """Write each uploaded lead with its predicted class and percent probability to OUTPUT/predictions as JSON."""
    scored_df = (
        ModelRegistry(spark, registry).load().transform(read_table(spark, uploads))
    )
    prediction_exprs = {
        "predicted_conversion": predicted("probability"),
        "prediction_probability": format_percentage("probability"),
    }
    scored_df = materialize(
        assign(
            scored_df,
            {
                **{c: nan_to_null(ident(c), dtype) for c, dtype in scored_df.dtypes},
                **prediction_exprs,
            },
        )
    )
    with replacing(spark, output) as output_dir:
        scored_df.write.json(f"{output_dir}/predictions", ignoreNullFields=False)
    return scored_df


def score_csv_files(
    spark: SparkSession, registry: str, files: str, lines: str, output: str
) -> DataFrame:
    """Score landed CSV files and write them to OUTPUT/scored with a Prediction column.

    Unparseable lines are written to OUTPUT/unreadable with a rejection reason.
    """
    model = ModelRegistry(spark, registry).load()
    headers_df = read_table(spark, files)
    return score_validated_lines(
        model, headers_df, validate_lines(headers_df, read_table(spark, lines)), output
    )


def score_validated_lines(
    model: LeadModel, headers_df: DataFrame, validated_df: DataFrame, output: str
) -> DataFrame:
    """Score lines returned by `validate_lines` and write the same outputs as `score_csv_files`."""
    spark = validated_df.sparkSession
    scored_df = assign(
        model.transform(validated_df.where(IS_READABLE)),
        {"prediction": prediction_label("probability")},
    )
    scored_df = materialize(
        scored_df.select(
            *LINE_KEY,
            "line_text",
            "lacking",
            "lead_number",
            "probability",
            "prediction",
        )
    )
    with replacing(spark, output) as output_dir:
        write_annotated_files(
            headers_df,
            scored_df,
            "prediction",
            "Prediction",
            f"{output_dir}/scored",
            limit(spark, "rowsPerTask"),
        )
        get_rejected_lines(validated_df, kept=IS_READABLE).write.parquet(
            f"{output_dir}/unreadable"
        )
    if unreadable_count := spark.read.parquet(f"{output}/unreadable").count():
        log.warning(
            "%d lines could not be read; see %s/unreadable.", unreadable_count, output
        )
    return scored_df.drop("line_text", "lacking")


def hot_leads(
    spark: SparkSession, registry: str, uploads: str, count: int = 100
) -> DataFrame:
    """Return the top COUNT uploaded leads per day, ranked by conversion probability."""
    scored_df = (
        ModelRegistry(spark, registry)
        .load()
        .transform(with_event_date(read_table(spark, uploads)))
    )
    scored_df = materialize(
        scored_df.select("received_day", *UPLOAD_KEY, "lead_number", "probability")
    )
    top_leads = top_n_with_group_size(
        scored_df,
        "received_day",
        "probability DESC, upload_id, row_no",
        count,
        "day_rows",
    )
    return top_leads.select(
        "received_day", "rank_no", "day_rows", *UPLOAD_KEY, "lead_number", "probability"
    )


def smoke_test(
    spark: SparkSession, registry: str, data: str, size: int = 300
) -> DataFrame:
    """Check that the served model loads, and evaluate its predictions on a random sample of stored leads."""
    model = ModelRegistry(spark, registry).load()
    scored_df = model.transform(
        materialize(sample_rows(read_labelled_leads(spark, data), size))
    )
    scored_df = materialize(
        scored_df.selectExpr(
            "sample_no",
            "lead_number",
            "label",
            "probability",
            f"{predicted('probability')} AS prediction",
        )
    )
    metrics = four_decimals(evaluate(scored_df, "Smoke test"))
    return assign(
        scored_df,
        {name: f"double({literal(value)})" for name, value in metrics.items()},
    )
