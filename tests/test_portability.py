"""Test stages in a user-defined MLlib pipeline: persistence and support for binary columns of any type."""

from __future__ import annotations

import pytest
from pyspark.ml import Pipeline, PipelineModel

from leadsmith.functions.sql import assign
from leadsmith.models.boosting import BoostingParams
from leadsmith.models.lead_model import BoostedClassifier, LeadClassifier, LeadModel
from leadsmith.models.preparation import Preparation
from leadsmith.schema import ColumnRoles
from leadsmith.sources.tables import align_to_schema

ROLES = ColumnRoles(
    numeric=("total_visits",),
    logged=(),
    binary=("search",),
    ordinal={},
    nominal=("city",),
)
FEW_TREES_CONFIG = BoostingParams(trees=5)
BINARY_ENCODINGS = {
    "int": "int(search = 'Yes')",
    "double": "coalesce(double(search = 'Yes'), double('NaN'))",
    "boolean": "search = 'Yes'",
}


@pytest.fixture(scope="module")
def leads(spark):
    return spark.range(90).selectExpr(
        "id",
        "double(id % 7) AS total_visits",
        "CASE WHEN id % 10 = 0 THEN NULL WHEN id % 3 = 0 THEN 'Yes' ELSE 'No' END AS search",
        "concat('city ', id % 4) AS city",
        "int(id % 3 = 0) AS converted",
    )


@pytest.fixture(scope="module")
def pipeline(spark, tmp_path_factory) -> Pipeline:
    pipeline_path = str(tmp_path_factory.mktemp("recipe") / "pipeline")
    Pipeline(
        stages=[Preparation(ROLES), BoostedClassifier(ROLES, FEW_TREES_CONFIG)]
    ).save(pipeline_path)
    return Pipeline.load(pipeline_path)


@pytest.fixture(scope="module")
def fitted(pipeline, leads) -> PipelineModel:
    return pipeline.fit(leads)


def scores(model, leads) -> list[float]:
    return [
        row.probability
        for row in sorted(model.transform(leads).select("id", "probability").collect())
    ]


def test_pipeline_model_save_and_load_preserves_scores(fitted, leads, tmp_path):
    fitted.save(str(tmp_path / "fitted"))
    reloaded_scores = scores(PipelineModel.load(str(tmp_path / "fitted")), leads)
    assert (
        reloaded_scores == scores(fitted, leads)
        and reloaded_scores[3] > 0.5 > reloaded_scores[4]
    )


@pytest.mark.parametrize("kind", BINARY_ENCODINGS)
def test_numeric_and_boolean_encodings_are_equivalent_to_yes_no(
    pipeline, fitted, leads, kind
):
    encoded_df = assign(leads, {"search": BINARY_ENCODINGS[kind]})
    assert (
        scores(fitted, encoded_df)
        == scores(fitted, leads)
        == scores(pipeline.fit(encoded_df), leads)
    )
    assert (
        align_to_schema(encoded_df, {"search": "string"}).collect()
        == leads.select("search").collect()
    )


def test_lead_classifier_save_and_load_preserves_scores(fitted, leads, tmp_path):
    estimator_path = str(tmp_path / "recipe")
    model_path = str(tmp_path / "model")
    LeadClassifier(Preparation(ROLES), FEW_TREES_CONFIG).save(estimator_path)
    LeadClassifier.load(estimator_path).fit(leads).save(model_path)
    assert scores(LeadModel.load(model_path), leads) == scores(fitted, leads)
