"""Lookup joins that adapt to table size and key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.functions.sql import (
    aggregate,
    assign,
    quote_identifiers,
    unique_column_name,
)
from leadsmith.runtime import limit, checkpoint_with_stats, total_bytes_sql

# Maximum number of keys to salt. Any key beyond this limit accounts for less than 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000


class LookupTable:
    """A lookup table with one row per join key, checkpointed and sized once for reuse across joins."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.table, stats = checkpoint_with_stats(table, bytes=total_bytes_sql(table))
        self.is_empty = stats["rows"] == 0
        self.is_small = stats["bytes"] <= limit(table.sparkSession, "broadcastBytes")

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table, broadcasting the table if it is small.

        Otherwise use a sort-merge join, salting any key (including null) that exceeds
        ``rowsPerTask`` to spread its rows across multiple tasks.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)

        key_expr = f"struct({', '.join(quote_identifiers(self.keys))})"
        num_salts_expr = (
            f"ceil(count(1) / {limit(df.sparkSession, 'rowsPerTask')}) AS _salts"
        )
        num_salts_df = aggregate(
            df.selectExpr(f"{key_expr} AS _key"), ["_key"], num_salts_expr
        )
        hot_keys_df, stats = checkpoint_with_stats(
            num_salts_df.where("_salts > 1")
            .orderBy(F.desc("_salts"))
            .limit(_MAX_SALTED_KEYS)
        )
        if stats["rows"] == 0:
            return df.join(self.table.hint("shuffle_merge"), self.keys, how)

        key_col, num_salts_col, salt_col = (
            unique_column_name(df, name) for name in ("_key", "_salts", "_salt")
        )

        def add_salt(input_df: DataFrame, salt_expr: str) -> DataFrame:
            joined_df = assign(input_df, {key_col: key_expr}).join(
                F.broadcast(hot_keys_df.toDF(key_col, num_salts_col)), key_col, "left"
            )
            return assign(joined_df, {salt_col: salt_expr}).drop(key_col, num_salts_col)

        # Salt by input partition ID so that exact duplicate rows can also be spread across tasks.
        salted_df = add_salt(
            df, f"pmod(spark_partition_id(), coalesce({num_salts_col}, 1))"
        )
        replicated_df = add_salt(
            self.table, f"explode(sequence(0, coalesce({num_salts_col}, 1) - 1))"
        )
        return salted_df.join(
            replicated_df.hint("shuffle_merge"), [*self.keys, salt_col], how
        ).drop(salt_col)


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup ``table`` with one row per key, choosing the join strategy by the table's size."""
    return LookupTable(table, keys).attach(df, how)


def join_column_stats(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Broadcast join statistics with one row per column (and stage). Their size is bounded by the schema."""
    return df.join(F.broadcast(stats_df), list(keys))
