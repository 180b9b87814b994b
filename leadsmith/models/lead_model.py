"""Spark ML stages for lead classification, either on preprocessed columns or with preprocessing included."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.models import boosting
from leadsmith.models.boosting import BoostedTrees, BoostingParams
from leadsmith.models.preparation import (
    Preparation,
    PreparationModel,
    categorical_positions,
    prepared_features_expr,
)
from leadsmith.models.saving import SavableStage
from leadsmith.operators.sampling import with_draw
from leadsmith.schema import LEAD_ROLES, ColumnRoles
from leadsmith.sources.folders import read_json, require_path, write_json
from leadsmith.sources.tables import with_label

PRODUCTION_PARAMS = BoostingParams(trees=100, max_depth=3, learning_rate=0.1)


def _read_settings(spark: SparkSession, location: str) -> BoostingParams:
    return BoostingParams(
        **read_json(
            spark, require_path(spark, f"{location}/settings.json", "saved classifier")
        )
    )


def _read_trees(spark: SparkSession, location: str) -> BoostedTrees:
    return BoostedTrees.from_json(
        read_json(spark, require_path(spark, f"{location}/trees.json", "saved model"))
    )


class BoostedClassifier(Estimator, SavableStage):
    """Estimator that follows a `Preparation` with the same roles. Trains on ``label``, falling back to the target column."""

    def __init__(
        self,
        roles: ColumnRoles = LEAD_ROLES,
        settings: BoostingParams = PRODUCTION_PARAMS,
    ):
        super().__init__()
        self.roles, self.settings = roles, settings

    def _fit(self, dataset: DataFrame) -> BoostedModel:
        labelled_df = dataset if "label" in dataset.columns else with_label(dataset)
        training_df = labelled_df.withColumn(
            "features", F.expr(prepared_features_expr(self.roles))
        )
        if self.settings.row_share >= 1:
            # Row subsampling is disabled, so skip the shuffle needed to generate random draws.
            training_df = training_df.withColumn("draw", F.lit(0))
        elif "draw" not in training_df.columns:
            training_df = with_draw(
                training_df.select("label", "features"), self.settings.seed
            )
        return BoostedModel(
            self.roles,
            boosting.fit(training_df, self.settings, categorical_positions(self.roles)),
        )

    def write_to(self, spark: SparkSession, location: str) -> None:
        Preparation(self.roles).write_to(spark, location)
        write_json(spark, f"{location}/settings.json", asdict(self.settings))

    @classmethod
    def read_from(cls, spark: SparkSession, location: str) -> BoostedClassifier:
        return cls(
            Preparation.read_from(spark, location).roles,
            _read_settings(spark, location),
        )


class BoostedModel(Model, SavableStage):
    """Fitted model whose `transform` adds a ``probability`` column to preprocessed leads."""

    def __init__(self, roles: ColumnRoles, trees: BoostedTrees):
        super().__init__()
        self.roles, self.trees = roles, trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "probability",
            self.trees.probability(F.expr(prepared_features_expr(self.roles))),
        )

    def write_to(self, spark: SparkSession, location: str) -> None:
        Preparation(self.roles).write_to(spark, location)
        write_json(spark, f"{location}/trees.json", self.trees.to_json())

    @classmethod
    def read_from(cls, spark: SparkSession, location: str) -> BoostedModel:
        return cls(
            Preparation.read_from(spark, location).roles, _read_trees(spark, location)
        )


class LeadClassifier(Estimator, SavableStage):
    """Estimator that fits a `LeadModel` on raw leads with a ``label`` column."""

    def __init__(
        self,
        preparation: Preparation | None = None,
        settings: BoostingParams = PRODUCTION_PARAMS,
    ):
        super().__init__()
        self.preparation = preparation or Preparation()
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> LeadModel:
        preparation_model = self.preparation.fit(dataset)
        classifier = BoostedClassifier(preparation_model.roles, self.settings)
        return LeadModel(
            preparation_model,
            classifier.fit(preparation_model.transform(dataset)).trees,
        )

    def write_to(self, spark: SparkSession, location: str) -> None:
        BoostedClassifier(self.preparation.roles, self.settings).write_to(
            spark, location
        )

    @classmethod
    def read_from(cls, spark: SparkSession, location: str) -> LeadClassifier:
        return cls(
            Preparation.read_from(spark, location), _read_settings(spark, location)
        )


class LeadModel(Model, SavableStage):
    """Fitted model whose `transform` adds a ``probability`` column to raw leads and leaves the other columns unchanged."""

    def __init__(self, preparation: PreparationModel, trees: BoostedTrees):
        super().__init__()
        self.preparation, self.trees = preparation, trees

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_df = self.preparation.features(dataset, dataset.columns)
        return features_df.withColumn("probability", self.trees.probability()).drop(
            "features"
        )

    def write_to(self, spark: SparkSession, location: str) -> None:
        self.preparation.write_to(spark, f"{location}/preparation")
        write_json(spark, f"{location}/trees.json", self.trees.to_json())

    @classmethod
    def read_from(cls, spark: SparkSession, location: str) -> LeadModel:
        trees = _read_trees(spark, location)
        return cls(PreparationModel.read_from(spark, f"{location}/preparation"), trees)
