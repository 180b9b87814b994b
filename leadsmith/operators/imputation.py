"""Missing value imputation, using either a fixed strategy or one tiered by each column's missing share."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cache, partial
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame

from leadsmith.functions.sql import (
    aggregate,
    array_of,
    assign,
    case_by_column,
    ident,
    quote_identifiers,
    literal,
    literal_array,
)
from leadsmith.functions.values import finite_or_null
from leadsmith.operators.counts import (
    count_levels,
    count_numeric_values,
    collect_column_stats,
    compute_modes,
    remap_value_counts,
    summarise_value_counts,
)
from leadsmith.operators.joins import join_lookup
from leadsmith.operators.neighbours import (
    point_expr,
    true_indices_expr,
    aggregate_donor_points,
    with_neighbour_means,
)
from leadsmith.operators.treatment import pivot_group_stats
from leadsmith.runtime import materialize
from leadsmith.schema import UNKNOWN

# Missing share thresholds at which a column moves to the next imputation tier.
LOW_MISSING_THRESHOLD = 0.05
HIGH_MISSING_THRESHOLD = 0.5

_MISSING_SHARE_EXPR = "try_divide(row_count - value_count, row_count)"


def numeric_strategy_expr(share: str) -> str:
    return f"""CASE
        WHEN {share} < {LOW_MISSING_THRESHOLD}D THEN 'median'
        WHEN {share} < {HIGH_MISSING_THRESHOLD}D THEN 'neighbours'
        ELSE 'zero_flag'
    END"""


def text_strategy_expr(share: str) -> str:
    return f"IF({share} < {HIGH_MISSING_THRESHOLD}D, 'mode', 'unknown')"


def plan_numeric_imputation(
    value_counts: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Choose each numeric column's strategy and fill value. For 'neighbours', the fill value is the fallback."""
    summary_df = summarise_value_counts(value_counts, [*keys, "column_name"])
    plan_df = assign(
        summary_df,
        {
            "missing_share": _MISSING_SHARE_EXPR,
            "strategy": numeric_strategy_expr(_MISSING_SHARE_EXPR),
        },
    )
    fill_expr = "CASE strategy WHEN 'median' THEN median WHEN 'neighbours' THEN mean ELSE 0D END"
    return plan_df.selectExpr(
        *keys, "column_name", "missing_share", "strategy", f"{fill_expr} AS fill_number"
    )


def text_plan(levels: DataFrame) -> DataFrame:
    """Choose each text column's strategy and fill value from its level counts."""
    plan_df = assign(
        compute_modes(levels),
        {
            "missing_share": _MISSING_SHARE_EXPR,
            "strategy": text_strategy_expr(_MISSING_SHARE_EXPR),
        },
    )
    return plan_df.selectExpr(
        "column_name",
        "missing_share",
        "strategy",
        f"IF(strategy = 'mode', mode, '{UNKNOWN}') AS fill_text",
    )


def imputation_plan(value_counts: DataFrame, levels: DataFrame) -> DataFrame:
    return plan_numeric_imputation(value_counts).unionByName(
        text_plan(levels), allowMissingColumns=True
    )


def _flagged_columns_expr(conditions: Mapping[str, str]) -> str:
    """Build SQL for a sorted, comma-separated list of the columns whose condition is true."""
    name_exprs = ", ".join(
        f"IF({conditions[column]}, {literal(column)}, NULL)"
        for column in sorted(conditions)
    )
    return f"concat_ws(',', {name_exprs})" if conditions else "''"


def was_flagged(column: str) -> str:
    """Build a SQL predicate on ``flagged`` that is true for rows where the column was zero-filled."""
    return f"(find_in_set({literal(column)}, flagged) > 0)"


def donors_of(
    table: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    points_df = table.selectExpr(
        *quote_identifiers(keys), f"{point_expr(columns)} AS _point"
    )
    return materialize(aggregate_donor_points(points_df, len(columns), keys))


class SharedDonorPool:
    """Thread-safe cache of a table's donor counts by ``key``, shared across fits on subsets of the table."""

    def __init__(self, table: DataFrame, key: str):
        self._counted = cache(partial(donors_of, table, keys=[key]))
        self._counting = Lock()

    def where(self, condition: str, columns: Sequence[str]) -> DataFrame:
        """Return the donors (see `donors_of`) from the rows whose key satisfies a SQL condition."""
        with self._counting:
            donors_df = self._counted(tuple(columns))
        return materialize(
            aggregate(donors_df.where(condition), ["point"], "sum(n) AS n")
        )


def impute_from_neighbours(
    table: DataFrame,
    donors_df: DataFrame,
    fallbacks: Mapping[str, float | None],
    searches: list | None = None,
) -> DataFrame:
    """Impute the columns in ``fallbacks`` from the nearest donors, using the fallback value if there are none."""
    columns = list(fallbacks)
    missing_indices = true_indices_expr(
        f"{finite_or_null(ident(column))} IS NULL" for column in columns
    )
    query_df = assign(
        table, {"_point": point_expr(columns), "_wanted": missing_indices}
    )
    means_df = with_neighbour_means(
        query_df, donors_df, len(columns), searches=searches
    )
    fill_exprs = {
        c: f"coalesce(_point[{i}], try_element_at(_means, {i}), {literal(fallbacks[c])})"
        for i, c in enumerate(columns)
    }
    return assign(means_df, fill_exprs).select(*map(ident, table.columns))


def knn_impute(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute columns from the three nearest neighbours, measuring distance over those same columns."""
    donors_df = donors_of(table, columns)
    mean_exprs = (
        f"try_divide(sum(n * point[{i}]), sum(IF(point[{i}] IS NULL, 0, n)))"
        for i in range(len(columns))
    )
    return impute_from_neighbours(
        table, donors_df, dict(zip(columns, donors_df.selectExpr(*mean_exprs).first()))
    )


class ImputationRule(NamedTuple):
    strategy: str
    value: float | str


@dataclass(frozen=True)
class Imputer:
    """Tiered imputation rules fitted on one table, which can be applied to that table or any other."""

    fills: dict[str, ImputationRule]
    donors: DataFrame | None
    searches: list = field(default_factory=list, compare=False, repr=False)

    @classmethod
    def fit(
        cls,
        get_donors: Callable[[Sequence[str]], DataFrame],
        value_counts: DataFrame,
        levels: DataFrame,
    ) -> Imputer:
        """Fit on a table's value and level counts, calling ``get_donors`` for columns that need KNN imputation."""
        plan = collect_column_stats(
            imputation_plan(value_counts, levels),
            "strategy",
            "fill_number",
            "fill_text",
        )
        rules = {
            c: ImputationRule(strategy, number if text is None else text)
            for c, (strategy, number, text) in sorted(plan.items())
        }
        knn_columns = [
            column for column, rule in rules.items() if rule.strategy == "neighbours"
        ]
        return cls(rules, get_donors(knn_columns) if knn_columns else None)

    def tier(self, *strategies: str) -> dict[str, float | str]:
        return {
            column: rule.value
            for column, rule in self.fills.items()
            if rule.strategy in strategies
        }

    def transform(self, table: DataFrame) -> DataFrame:
        """Impute the fitted columns present in the table and add ``flagged``."""
        return self.fill_texts(self.fill_numbers(table))

    def fill_texts(self, table: DataFrame) -> DataFrame:
        fill_values = {
            c: value
            for c, value in self.tier("mode", "unknown").items()
            if c in table.columns
        }
        return assign(
            table,
            {
                c: f"coalesce({ident(c)}, {literal(value)})"
                for c, value in fill_values.items()
            },
        )

    def fill_numbers(self, table: DataFrame) -> DataFrame:
        """Impute the numeric columns and add ``flagged``."""
        fill_values = self.tier("median", "zero_flag")
        fill_exprs = {
            c: f"coalesce({finite_or_null(ident(c))}, {literal(value)})"
            for c, value in fill_values.items()
        }
        flagged_expr = _flagged_columns_expr(
            {c: f"{finite_or_null(ident(c))} IS NULL" for c in self.tier("zero_flag")}
        )
        if self.donors is not None:
            table = impute_from_neighbours(
                table, self.donors, self.tier("neighbours"), self.searches
            )
        return assign(table, {**fill_exprs, "flagged": flagged_expr})

    def filled_levels(self, levels: DataFrame) -> DataFrame:
        """Return the training level counts as they would be after imputation."""
        fill_expr = case_by_column(
            {
                column: literal(value)
                for column, value in self.tier("mode", "unknown").items()
            }
        )
        return remap_value_counts(
            levels.where("n > 0"), "level", f"coalesce(level, {fill_expr})"
        )

    def filled_numbers(self, value_counts: DataFrame) -> DataFrame:
        """Return the training value counts after imputation. Donors represent all rows, so are imputed instead."""
        fill_expr = case_by_column(
            {
                column: literal(value)
                for column, value in self.tier("median", "zero_flag").items()
            }
        )
        if knn_fallbacks := self.tier("neighbours"):
            points_df = self.donors.selectExpr(
                "n AS _n",
                *(f"point[{i}] AS {ident(c)}" for i, c in enumerate(knn_fallbacks)),
            )
            imputed_df = impute_from_neighbours(
                points_df, self.donors, knn_fallbacks, self.searches
            )
            imputed_df = imputed_df.unpivot(
                "_n", quote_identifiers(knn_fallbacks), "column_name", "value"
            )
            non_knn_df = value_counts.where(
                f"NOT array_contains({literal_array(knn_fallbacks)}, column_name)"
            )
            value_counts = non_knn_df.unionByName(
                imputed_df.withColumnRenamed("_n", "n")
            )
        return remap_value_counts(
            value_counts, "value", f"coalesce(value, {fill_expr})"
        )


def impute_by_tier(
    table: DataFrame,
    numeric: Sequence[str],
    text: Sequence[str] = (),
    booleans: Sequence[str] = (),
) -> DataFrame:
    """Fit an imputer on the table and apply it. Null booleans become false."""
    counts = count_numeric_values(table, numeric), count_levels(table, text)
    imputed_df = Imputer.fit(partial(donors_of, table), *counts).transform(table)
    return assign(
        imputed_df, {column: f"coalesce({ident(column)}, false)" for column in booleans}
    )


def impute_groups_by_tier(
    table: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Impute numeric columns independently within each group, processing all groups at once."""
    plan_df = plan_numeric_imputation(
        count_numeric_values(table, columns, [key]), [key]
    )
    pivoted_df = pivot_group_stats(plan_df, key, columns, "strategy, fill_number")
    values = [finite_or_null(ident(column)) for column in columns]
    knn_conditions = [f"_of{i}.strategy = 'neighbours'" for i in range(len(columns))]
    point = array_of(
        f"IF({uses_knn}, {value}, NULL)"
        for uses_knn, value in zip(knn_conditions, values)
    )
    missing_indices = true_indices_expr(
        f"{uses_knn} AND {value} IS NULL"
        for uses_knn, value in zip(knn_conditions, values)
    )
    query_df = materialize(
        assign(
            join_lookup(table, pivoted_df, [key]),
            {"_point": point, "_wanted": missing_indices},
        )
    )

    means_df = with_neighbour_means(
        query_df,
        aggregate_donor_points(query_df, len(columns), [key]),
        len(columns),
        [key],
    )
    fill_exprs = {
        c: f"coalesce({values[i]}, try_element_at(_means, {i}), _of{i}.fill_number)"
        for i, c in enumerate(columns)
    }
    flagged_expr = _flagged_columns_expr(
        {
            c: f"_of{i}.strategy = 'zero_flag' AND {values[i]} IS NULL"
            for i, c in enumerate(columns)
        }
    )
    return assign(means_df, {**fill_exprs, "flagged": flagged_expr}).select(
        *table.columns, "flagged"
    )


def compute_fill_values(
    value_counts: DataFrame, mode_columns: Sequence[str] = ()
) -> dict[str, float | None]:
    """Return each column's fill value: the mode for ``mode_columns``, otherwise the median."""
    uses_mode = (
        f"column_name IN ({', '.join(map(literal, mode_columns)) or literal('')})"
    )
    medians_df = summarise_value_counts(
        value_counts.where(f"NOT {uses_mode}")
    ).selectExpr("column_name", "median AS filler")
    fill_df = medians_df.unionByName(
        compute_modes(value_counts.where(uses_mode), "value").selectExpr(
            "column_name", "mode AS filler"
        )
    )
    return {
        column: value
        for column, (value,) in collect_column_stats(fill_df, "filler").items()
    }


def fill_missing(
    table: DataFrame, fill_values: Mapping[str, float | None]
) -> DataFrame:
    """Replace null, NaN and infinite values with a per-column constant. The columns are cast to double."""
    return assign(
        table,
        {
            c: f"coalesce({finite_or_null(ident(c))}, {literal(value)})"
            for c, value in fill_values.items()
        },
    )


def impute_median_and_mode(
    table: DataFrame, numeric: Sequence[str], ordinals: Sequence[str] = ()
) -> DataFrame:
    """Impute numeric columns with their median and integer ordinal columns with their mode."""
    value_counts = count_numeric_values(table, [*numeric, *ordinals])
    imputed_df = fill_missing(
        table,
        compute_fill_values(
            materialize(value_counts) if ordinals else value_counts, ordinals
        ),
    )
    return assign(imputed_df, {column: f"int({ident(column)})" for column in ordinals})
