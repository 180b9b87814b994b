"""Jobs that fit and apply feature preprocessing and export the cleaned dataset for analysts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadsmith.functions.sql import assign, ident
from leadsmith.models.preparation import Preparation, PreparationModel
from leadsmith.operators.cleaning import CleanLayout, clean_leads
from leadsmith.operators.encoding import downcast_to_booleans, plan_boolean_downcast
from leadsmith.operators.sampling import with_fingerprint
from leadsmith.runtime import materialize
from leadsmith.schema import (
    LEAD_TYPES,
    TARGET_COLUMN,
    UPLOAD_KEY,
    UPLOAD_NUMERIC_COLUMNS,
)
from leadsmith.sources.csv_files import deduplicate_column_names, write_csv_export
from leadsmith.sources.folders import VersionedFolder, replacing, require_path
from leadsmith.sources.tables import read_labelled_leads, read_table, require_rows


def get_latest_preparation_path(spark: SparkSession, base_path: str) -> str:
    """Return the path of the latest preprocessor version saved under ``base_path``."""
    return VersionedFolder(spark, base_path).latest("saved preparation")


def declare_preparation(spark: SparkSession, preparation: str) -> int:
    """Save an unfitted feature preprocessor. This is sufficient for training, which refits it on each fold."""
    return VersionedFolder(spark, preparation).commit(
        partial(Preparation().write_to, spark)
    )


def fit_preparation(spark: SparkSession, data: str, preparation: str) -> DataFrame:
    """Fit the feature preprocessor on a lead table, save it as the latest version and return its fitted statistics."""
    leads = read_table(spark, data)
    require_rows(leads, "lead table")
    VersionedFolder(spark, preparation).commit(
        partial(Preparation().fit(leads).write_to, spark)
    )
    return PreparationModel.read_from(
        spark, get_latest_preparation_path(spark, preparation)
    ).figures()


def apply_preparation(
    spark: SparkSession,
    preparation: str,
    uploads: str,
    output: str,
    key: Sequence[str] = UPLOAD_KEY,
) -> DataFrame:
    """Preprocess uploads, writing the features to OUTPUT/features and the feature names to OUTPUT/slots."""
    preprocessor = PreparationModel.read_from(
        spark, get_latest_preparation_path(spark, preparation)
    )
    features_df = assign(
        preprocessor.transform(read_table(spark, uploads)),
        {"slots": preprocessor.vocabulary.slots()},
    )
    with replacing(spark, output) as output_dir:
        features_df.select(
            *key, *preprocessor.ranges, "slots", "flagged"
        ).write.parquet(f"{output_dir}/features")
        preprocessor.slot_names().write.parquet(f"{output_dir}/slots")
    return spark.read.parquet(f"{output}/features")


def export_clean_dataset(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Clean a lead table and export it for analysts.

    OUTPUT/modelling is a CSV export with one-hot encoded columns and the target, but no ids. OUTPUT/cleaned
    holds the same data before encoding, includes lead numbers and is the input to the experiment jobs.
    """
    leads = with_fingerprint(read_labelled_leads(spark, data), LEAD_TYPES)
    with replacing(spark, output) as output_dir:
        clean_leads(leads, ["lead_number", "label", "fingerprint"]).write.parquet(
            f"{output_dir}/cleaned"
        )
        cleaned_df = read_cleaned(spark, output_dir)
        names, expressions = zip(
            *CleanLayout(cleaned_df).exported(), (TARGET_COLUMN, "label")
        )
        select_exprs = (
            f"{expr} AS {ident(name)}"
            for name, expr in zip(deduplicate_column_names(names), expressions)
        )
        write_csv_export(
            cleaned_df.selectExpr(*select_exprs), f"{output_dir}/modelling"
        )
    return read_cleaned(spark, output).drop("fingerprint")


def read_cleaned(spark: SparkSession, export_path: str) -> DataFrame:
    return spark.read.parquet(
        require_path(spark, f"{export_path}/cleaned", "cleaned export")
    )


def narrow_binary_columns(
    spark: SparkSession,
    data: str,
    output: str,
    columns: Sequence[str] = UPLOAD_NUMERIC_COLUMNS,
) -> DataFrame:
    """Downcast numeric 0/1 columns to boolean, write the table to OUTPUT/narrowed and return the downcast plan."""
    df = read_table(spark, data)
    downcast_plan = materialize(plan_boolean_downcast(df, columns))
    with replacing(spark, output) as output_dir:
        downcast_to_booleans(df, downcast_plan).write.parquet(f"{output_dir}/narrowed")
    return downcast_plan
