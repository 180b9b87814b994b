"""Feature preprocessing: imputation, skew correction, outlier capping, encoding and scaling.

All statistics are computed from the training data at fit time, so a row's features never depend on
the other rows in the scoring batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

from leadsmith.errors import InvalidDataError
from leadsmith.functions.sql import (
    aggregate,
    assign,
    case_by_column,
    ident,
    literal_array,
)
from leadsmith.functions.values import clip, ordinal_encode, min_max_scale
from leadsmith.models.boosting import feature_array
from leadsmith.models.saving import SavableStage
from leadsmith.operators.counts import (
    count_levels,
    count_numeric_values,
    collect_column_stats,
    remap_value_counts,
    summarise_value_counts,
)
from leadsmith.operators.encoding import Vocabulary, encode_ordinals
from leadsmith.operators.imputation import (
    ImputationRule,
    Imputer,
    SharedDonorPool,
    donors_of,
    was_flagged,
)
from leadsmith.operators.treatment import cap_exprs, deskew_exprs, log_transform_counts
from leadsmith.runtime import run_in_parallel, materialize, create_small_dataframe
from leadsmith.schema import LEAD_ROLES, ColumnRoles
from leadsmith.sources.folders import read_json, require_path, write_json
from leadsmith.sources.tables import cast_column_sql

_DONORS_SCHEMA = "point array<double>, n bigint"
_LEVELS_SCHEMA = "column_name string, level string, n bigint"
_COLUMN_STATS_SCHEMA = """column_name string, role string, strategy string, lower_fence double, upper_fence double,
    scale_min double, scale_max double, level_count bigint"""


def _cast_feature_columns(df: DataFrame, roles: ColumnRoles) -> DataFrame:
    """Cast each feature column to its expected type. Missing columns are added as nulls."""
    actual_types = dict(df.dtypes)
    expected_types = {
        **dict.fromkeys(roles.numeric, "double"),
        **dict.fromkeys(roles.text, "string"),
    }
    to_cast = {
        column: dtype
        for column, dtype in expected_types.items()
        if actual_types.get(column) != dtype
    }
    return assign(
        df,
        {
            column: cast_column_sql(column, actual_types, dtype, roles.binary)
            for column, dtype in to_cast.items()
        },
    )


def prepared_features_expr(roles: ColumnRoles) -> str:
    """Return a SQL expression that assembles the preprocessed columns into a booster's feature array."""
    return feature_array(
        [*map(ident, roles.features), *map(was_flagged, roles.numeric)]
    )


def categorical_positions(roles: ColumnRoles) -> list[int]:
    return [
        index for index, column in enumerate(roles.features) if column in roles.nominal
    ]


class Preparation(Estimator, SavableStage):
    """Preprocessing estimator, configured with the feature columns and their roles."""

    def __init__(self, roles: ColumnRoles = LEAD_ROLES):
        super().__init__()
        self.roles = roles

    def write_to(self, spark: SparkSession, location: str) -> None:
        write_json(spark, f"{location}/roles.json", asdict(self.roles))

    @classmethod
    def read_from(cls, spark: SparkSession, location: str) -> Preparation:
        """Load an estimator from the column roles of a saved `Preparation` or `PreparationModel`."""
        return cls(
            ColumnRoles.from_json(
                read_json(
                    spark,
                    require_path(spark, f"{location}/roles.json", "saved preparation"),
                )
            )
        )

    def _fit(self, dataset: DataFrame) -> PreparationModel:
        df = _cast_feature_columns(dataset, self.roles)
        return self._fit_counted(partial(donors_of, df), *self._counts(df))

    def fit_without_each(
        self, dataset: DataFrame, folds: Sequence[int]
    ) -> list[PreparationModel]:
        """Fit one model per ``fold``, holding that fold out. Value counts are computed once for all fits."""
        return self.fit_each(dataset, "fold", [f"fold != {fold}" for fold in folds])

    def fit_each(
        self, dataset: DataFrame, key: str, conditions: Sequence[str]
    ) -> list[PreparationModel]:
        """Fit one model per SQL filter on the ``key`` column. Value counts are computed once for all fits."""
        df = _cast_feature_columns(dataset, self.roles)
        (numeric_counts, level_counts), donor_pool = self._counts(
            df, [key]
        ), SharedDonorPool(df, key)

        def fit_subset(condition: str) -> PreparationModel:
            return self._fit_counted(
                partial(donor_pool.where, condition),
                remap_value_counts(numeric_counts.where(condition), "value", "value"),
                remap_value_counts(level_counts.where(condition), "level", "level"),
            )

        return run_in_parallel(df.sparkSession, fit_subset, conditions)

    def _counts(self, df: DataFrame, keys: Sequence[str] = ()) -> list[DataFrame]:
        counts = count_numeric_values(df, self.roles.numeric, keys), count_levels(
            df, self.roles.text, keys
        )
        return run_in_parallel(df.sparkSession, materialize, counts)

    def _fit_counted(
        self, get_donors: Callable, numeric_counts: DataFrame, level_counts: DataFrame
    ) -> PreparationModel:
        roles = self.roles
        imputer = Imputer.fit(get_donors, numeric_counts, level_counts)
        if not imputer.fills:
            raise InvalidDataError(
                "The training table has too few rows to leave a fold out."
            )
        imputed_levels = imputer.filled_levels(level_counts)

        def compute_numeric_bounds() -> dict[str, tuple]:
            summary = summarise_value_counts(
                log_transform_counts(
                    imputer.filled_numbers(numeric_counts), roles.logged
                )
            )
            range_exprs = (
                clip(bound, "lower_fence", "upper_fence")
                for bound in ("min_value", "max_value")
            )
            return collect_column_stats(
                summary, "lower_fence", "upper_fence", *range_exprs
            )

        def compute_ordinal_ranges() -> dict[str, tuple]:
            code_expr = case_by_column(
                {
                    column: ordinal_encode("level", ranks)
                    for column, ranks in roles.ranked.items()
                }
            )
            range_exprs = (
                f"double(min({code_expr})) AS least",
                f"double(max({code_expr})) AS greatest",
            )
            return collect_column_stats(
                aggregate(imputed_levels, ["column_name"], *range_exprs),
                "least",
                "greatest",
            )

        def build_vocabulary() -> Vocabulary:
            is_nominal = (
                f"array_contains({literal_array([*roles.nominal, ''])}, column_name)"
            )
            return Vocabulary(imputed_levels.where(is_nominal), roles.nominal)

        steps = (compute_numeric_bounds, compute_ordinal_ranges, build_vocabulary)
        numeric_bounds, ordinal_ranges, vocabulary = run_in_parallel(
            numeric_counts.sparkSession, lambda step: step(), steps
        )
        fences = {column: numeric_bounds[column][:2] for column in roles.numeric}
        ranges = {column: numeric_bounds[column][2:] for column in roles.numeric}
        ranges |= {
            column: ordinal_ranges.get(column, (None, None)) for column in roles.ranked
        }
        return PreparationModel(roles, imputer, fences, ranges, vocabulary)


class PreparationModel(Model, SavableStage):
    """Preprocessing model fitted by `Preparation`.

    `transform` converts numeric, binary and ordinal features to scaled doubles and nominal features
    to level codes, adds ``flagged``, and passes all other columns through.
    """

    def __init__(
        self,
        roles: ColumnRoles,
        imputer: Imputer,
        fences: dict,
        ranges: dict,
        vocabulary: Vocabulary,
    ):
        super().__init__()
        self.roles = roles
        self.imputer = imputer
        self.fences = fences
        self.ranges = ranges
        self.vocabulary = vocabulary

    def _transform(self, dataset: DataFrame) -> DataFrame:
        roles = self.roles
        # Encode string columns first, because every later step copies the whole row.
        text_imputed_df = self.imputer.fill_texts(_cast_feature_columns(dataset, roles))
        imputed_df = self.imputer.fill_numbers(
            self.vocabulary.encode(encode_ordinals(text_imputed_df, roles.ranked))
        )
        treated_df = assign(
            assign(imputed_df, deskew_exprs(roles.numeric, roles.logged)),
            cap_exprs(self.fences),
        )
        return assign(
            treated_df,
            {
                column: min_max_scale(ident(column), *bounds)
                for column, bounds in self.ranges.items()
            },
        )

    @property
    def sources(self) -> tuple[str, ...]:
        """The source column of each element of ``features``. Missing-value indicators come last."""
        return (*self.roles.features, *self.roles.numeric)

    def features(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return ``keep_columns`` unchanged, plus the ``features`` array used as booster input."""
        feature_columns = [
            column for column in self.roles.features if column in df.columns
        ]
        input_df = df.selectExpr(
            f"struct({', '.join(map(ident, keep_columns))}) AS _kept", *feature_columns
        )
        return self.transform(input_df).selectExpr(
            "_kept.*", f"{prepared_features_expr(self.roles)} AS features"
        )

    def figures(self) -> DataFrame:
        """Return the fitted statistics, one row per feature."""
        null_bounds = (None, None)
        vocab_sizes = self.vocabulary.sizes
        rows = [
            (
                c,
                self.roles.role_of(c),
                strategy,
                *self.fences.get(c, null_bounds),
                *self.ranges.get(c, null_bounds),
                vocab_sizes.get(c),
            )
            for c, (strategy, _) in self.imputer.fills.items()
        ]
        return create_small_dataframe(
            self.vocabulary.table.sparkSession, rows, _COLUMN_STATS_SCHEMA
        )

    def slot_names(self) -> DataFrame:
        """Return the column and level for each one-hot slot."""
        offset_expr = case_by_column(
            {column: str(offset) for column, offset in self.vocabulary.offsets.items()}
        )
        return self.vocabulary.numbered().selectExpr(
            f"code + {offset_expr} AS slot", "column_name", "level"
        )

    def write_to(self, spark: SparkSession, location: str) -> None:
        Preparation(self.roles).write_to(spark, location)
        stats = {
            "fills": self.imputer.fills,
            "fences": self.fences,
            "ranges": self.ranges,
        }
        write_json(spark, f"{location}/figures.json", stats)
        self.vocabulary.table.write.parquet(f"{location}/levels")
        if self.imputer.donors is not None:
            self.imputer.donors.write.parquet(f"{location}/donors")

    @classmethod
    def read_from(cls, spark: SparkSession, location: str) -> PreparationModel:
        roles = Preparation.read_from(spark, location).roles
        stats = read_json(
            spark, require_path(spark, f"{location}/figures.json", "fitted preparation")
        )
        rules = {
            column: ImputationRule(*rule) for column, rule in stats["fills"].items()
        }
        has_donors = any(rule.strategy == "neighbours" for rule in rules.values())
        donors_df = (
            spark.read.schema(_DONORS_SCHEMA).parquet(f"{location}/donors")
            if has_donors
            else None
        )
        level_counts = spark.read.schema(_LEVELS_SCHEMA).parquet(f"{location}/levels")
        return cls(
            roles,
            Imputer(rules, donors_df),
            stats["fences"],
            stats["ranges"],
            Vocabulary(level_counts, roles.nominal),
        )
