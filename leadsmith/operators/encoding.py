"""Categorical encoding: ordinal, label and one-hot encoding, and rare level grouping."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from leadsmith.functions.sql import (
    aggregate,
    array_of,
    assign,
    ident,
    literal,
    literal_array,
    compact_array,
)
from leadsmith.functions.values import ordinal_encode
from leadsmith.operators.counts import (
    count_levels,
    collect_column_stats,
    remap_value_counts,
)
from leadsmith.operators.joins import LookupTable, join_lookup, join_column_stats
from leadsmith.operators.ordering import top_n_per_key, running_totals
from leadsmith.runtime import (
    limit,
    materialize,
    checkpoint_with_stats,
    store,
    total_bytes_sql,
)
from leadsmith.schema import OTHER, PLACEHOLDER, UNKNOWN

# A level is retained if it covers at least MIN_LEVEL_SHARE of the rows and is among the MAX_LEVELS most frequent.
MIN_LEVEL_SHARE = 0.3
MAX_LEVELS = 3


def encode_ordinals(
    df: DataFrame, ordered_levels: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each string with its position in the column's ordered levels. Unlisted values become null."""
    return assign(
        df,
        {
            column: ordinal_encode(ident(column), levels)
            for column, levels in ordered_levels.items()
        },
    )


def _level_index_expr(value_expr: str, counts: Mapping[str, int]) -> str:
    """Build SQL for a value's index in the sorted levels. Spark searches linearly, so frequent levels go first."""
    if not counts:
        return "int(NULL)"
    codes, levels = zip(
        *sorted(enumerate(sorted(counts)), key=lambda item: -counts[item[1]])
    )
    return f"get({literal_array([None, *codes])}, int(array_position({literal_array(levels)}, {value_expr})))"


class Vocabulary:
    """Mapping from each column's levels to zero-based codes, assigned in code point order.

    Low-cardinality columns are encoded with inline literals during the scan; the rest use a lookup join.
    """

    def __init__(self, levels: DataFrame, columns: Sequence[str]):
        """Build the vocabulary from ``levels``, which has one row per column_name and level with its count ``n``."""
        spark = levels.sparkSession
        non_null_df = levels.where("level IS NOT NULL").select(
            "column_name", "level", "n"
        )
        self.columns = list(columns)
        self.table, stats = checkpoint_with_stats(
            non_null_df, bytes=total_bytes_sql(non_null_df)
        )
        row_budget, byte_budget, inline_columns = (
            limit(spark, "inlineLevels"),
            limit(spark, "fetchBytes"),
            self.columns,
        )
        self.sizes, self._joined = {}, {}
        if stats["rows"] > row_budget or stats["bytes"] > byte_budget:
            sizes_df = aggregate(
                self.table,
                ["column_name"],
                "count(1) AS size",
                f"{total_bytes_sql(non_null_df)} AS bytes",
            )
            sizes = collect_column_stats(sizes_df, "size", "bytes")
            codes_df = materialize(self.numbered())
            for column, (num_levels, num_bytes) in sorted(
                sizes.items(), key=lambda item: item[1]
            ):
                row_budget, byte_budget, self.sizes[column] = (
                    row_budget - num_levels,
                    byte_budget - num_bytes,
                    num_levels,
                )
                if min(row_budget, byte_budget) < 0:
                    lookup_df = codes_df.where(
                        f"column_name = {literal(column)}"
                    ).select("level", "code")
                    self._joined[column] = LookupTable(
                        lookup_df.toDF(column, "_code"), [column]
                    )
            inline_columns = [
                column for column in self.columns if column not in self._joined
            ]
        counts = self.table.where(self.table.column_name.isin(inline_columns)).collect()
        self._inline = {
            c: {level: n for column, level, n in counts if column == c}
            for c in inline_columns
        }
        self.sizes = {
            c: len(self._inline[c]) if c in inline_columns else self.sizes[c]
            for c in self.columns
        }

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Vocabulary:
        return cls(count_levels(df, columns), columns)

    @property
    def width(self) -> int:
        return sum(self.sizes.values())

    @property
    def offsets(self) -> dict[str, int]:
        """Start index of each column's levels in the combined one-hot vector."""
        return dict(zip(self.columns, accumulate(self.sizes.values(), initial=0)))

    def numbered(self) -> DataFrame:
        cumulative_df = running_totals(
            self.table, ["column_name"], "level", {"levels": "1"}
        )
        return cumulative_df.selectExpr(
            "column_name", "level", "int(levels_so_far - 1) AS code"
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each level with its code. Missing values and unseen levels become null."""
        encoded_df = assign(
            df,
            {
                column: _level_index_expr(ident(column), counts)
                for column, counts in self._inline.items()
            },
        )
        if not all(lookup.is_small for lookup in self._joined.values()):
            # A shuffle join reads its input twice, the first time to detect skewed keys.
            encoded_df = store(encoded_df)
        for column, lookup in self._joined.items():
            encoded_df = assign(lookup.attach(encoded_df), {column: "_code"}).drop(
                "_code"
            )
        return encoded_df.select(*map(ident, df.columns))

    def slots(self) -> str:
        """Build SQL for the active one-hot indices of the encoded columns, in ascending order."""
        return compact_array(
            f"{ident(column)} + {offset}" for column, offset in self.offsets.items()
        )


def add_one_hot_indices(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the active one-hot indices (``slots``), the vector size (``width``) and the count of unseen values."""
    non_null_count = " + ".join(
        f"int({ident(column)} IS NOT NULL)" for column in vocabulary.columns
    )
    encoded_df = assign(
        vocabulary.encode(assign(df, {"_filled": non_null_count})),
        {"slots": vocabulary.slots()},
    )
    return assign(
        encoded_df,
        {"unseen_count": "_filled - size(slots)", "width": str(vocabulary.width)},
    ).drop("_filled")


def one_hot_encode_drop_first(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the ``active`` indicator names and the vector ``width``, dropping each column's first sorted level."""
    stats_df = aggregate(
        count_levels(df, columns),
        ["column_name"],
        "min(level) AS lowest",
        "count(level) AS size",
    )
    stats = collect_column_stats(stats_df, "lowest", "greatest(size - 1, 0)")
    active_exprs = (
        f"IF({ident(c)} != {literal(stats[c][0])}, concat({literal(c + '_')}, {ident(c)}), NULL)"
        for c in columns
    )
    return assign(
        df,
        {
            "active": compact_array(active_exprs),
            "width": f"int({sum(size for _, size in stats.values())})",
        },
    )


def _fill_unknown_expr(value_expr: str) -> str:
    return f"coalesce(nullif({value_expr}, '{PLACEHOLDER}'), '{UNKNOWN}')"


def group_rare_levels(
    levels: DataFrame, min_share: float = MIN_LEVEL_SHARE, max_levels: int = MAX_LEVELS
) -> DataFrame:
    """Compute each level's share from level counts and map rare levels to 'Other'.

    Nulls and the placeholder count as the level 'Unknown'. If more than ``max_levels`` reach ``min_share``,
    only the most frequent are retained, with ties broken by ascending level.
    """
    counts_df = materialize(
        remap_value_counts(levels.where("n > 0"), "level", _fill_unknown_expr("level"))
    )
    stats_df = join_column_stats(
        counts_df, aggregate(counts_df, ["column_name"], "sum(n) AS total")
    )
    is_frequent = f"n / total >= {literal(float(min_share))}"
    if min_share * (max_levels + 1) <= 1:
        top_df = top_n_per_key(
            stats_df.where(is_frequent), ["column_name"], "n DESC, level", max_levels
        )
        stats_df = join_lookup(
            stats_df,
            top_df.select("column_name", "level", "rank_no"),
            ["column_name", "level"],
        )
        is_frequent = "rank_no IS NOT NULL"
    group_expr = f"IF({is_frequent}, level, '{OTHER}') AS grouped_level"
    return stats_df.selectExpr(
        "column_name", "level", "n AS row_count", "n / total AS share", group_expr
    )


def replace_rare_levels(
    df: DataFrame,
    columns: Sequence[str],
    min_share: float = MIN_LEVEL_SHARE,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Replace each value with its grouped level, leaving at most ``max_levels`` per column besides 'Other'."""
    groups_df = group_rare_levels(count_levels(df, columns), min_share, max_levels)
    frequent_levels = (
        groups_df.where(f"grouped_level != '{OTHER}'")
        .select("column_name", "level")
        .collect()
    )

    def grouped_level_expr(column: str) -> str:
        in_list = ", ".join(
            [
                literal(OTHER),
                *(literal(level) for name, level in frequent_levels if name == column),
            ]
        )
        return f"IF({_fill_unknown_expr(ident(column))} IN ({in_list}), {_fill_unknown_expr(ident(column))}, '{OTHER}')"

    return assign(df, {column: grouped_level_expr(column) for column in columns})


def plan_boolean_downcast(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count missing, zero, one and other values per numeric column, and mark 0/1 columns for a boolean downcast."""
    dtypes = dict(df.dtypes)
    predicates = {
        "missing": "IS NULL",
        "zero": "= 0",
        "one": "= 1",
        "other": "NOT IN (0, 1)",
    }

    def counts_struct_expr(column: str) -> str:
        value_expr = f"nanvl(double({ident(column)}), NULL)"
        counts = ", ".join(
            f"count_if({value_expr} {predicate}) AS {name}_count"
            for name, predicate in predicates.items()
        )
        return f"struct({literal(column)} AS column_name, {counts}, {literal(dtypes[column])} AS stored_type)"

    counts_df = df.selectExpr(
        f"{array_of(map(counts_struct_expr, columns))} AS tallies"
    ).selectExpr("inline(tallies)")
    return assign(
        counts_df, {"narrowed_type": "IF(other_count = 0, 'boolean', stored_type)"}
    ).drop("stored_type")


def downcast_to_booleans(df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Cast the 0/1 columns identified by `plan_boolean_downcast` to boolean, preserving nulls."""
    boolean_columns = collect_column_stats(plan_df.where("narrowed_type = 'boolean'"))
    return assign(
        df,
        {
            c: f"CASE {ident(c)} WHEN 1 THEN true WHEN 0 THEN false END"
            for c in boolean_columns
        },
    )
