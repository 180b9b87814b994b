"""Running totals and rankings that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from leadsmith.functions.sql import aggregate, assign, quote_identifiers
from leadsmith.runtime import limit, materialize, checkpoint_with_stats, task_count


def running_totals(
    counts: DataFrame, keys: Sequence[str], order_by: str, weights: Mapping[str, str]
) -> DataFrame:
    """Add the inclusive cumulative sum ``<weight>_so_far`` and the total ``<weight>_total`` per key.

    ``counts`` has one row per key and ``order_by`` value, so frequent values do not cause skew.
    ``weights`` maps names to SQL expressions. Input too large for one task is range-partitioned;
    each partition is summed independently and offset by the total of the preceding partitions.
    """
    spark = counts.sparkSession
    keyed_df = assign(
        counts,
        {**weights, "_group": f"struct({', '.join(quote_identifiers(keys)) or '0'})"},
    )
    keyed_df, stats = checkpoint_with_stats(keyed_df)
    cumulative_window = f"ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    if stats["rows"] <= limit(spark, "rowsPerTask"):
        running_sums = {
            f"{w}_so_far": f"sum({w}) OVER (PARTITION BY _group {cumulative_window})"
            for w in weights
        }
        totals = {f"{w}_total": f"sum({w}) OVER (PARTITION BY _group)" for w in weights}
        return assign(keyed_df, {**running_sums, **totals}).drop("_group")

    # Range boundaries are sampled, so materialize to ensure both reads see the same partitions.
    partitioned_df = keyed_df.repartitionByRange(
        task_count(spark, stats["rows"]), "_group", order_by
    )
    partitioned_df = materialize(
        assign(partitioned_df, {"_range": "spark_partition_id()"})
    )
    subtotals = aggregate(
        partitioned_df, ["_group", "_range"], *(f"sum({w}) AS {w}" for w in weights)
    )
    preceding_window = "PARTITION BY _group ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = subtotals.selectExpr(
        "_group",
        "_range",
        *(
            f"coalesce(sum({w}) OVER ({preceding_window}), 0) AS _{w}_before"
            for w in weights
        ),
        *(f"sum({w}) OVER (PARTITION BY _group) AS {w}_total" for w in weights),
    )
    running_sums = {
        f"{w}_so_far": f"_{w}_before + sum({w}) OVER (PARTITION BY _group, _range {cumulative_window})"
        for w in weights
    }
    result_df = assign(partitioned_df.join(offsets, ["_group", "_range"]), running_sums)
    return result_df.drop("_group", "_range", *(f"_{w}_before" for w in weights))


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered by ``rank_no``.

    Spark also applies the row-number limit before the shuffle, so each task sends at most
    ``n`` rows per key, regardless of group size.
    """
    ranked_df = assign(
        df,
        {
            "rank_no": f"row_number() OVER (PARTITION BY {', '.join(quote_identifiers(keys))} ORDER BY {order_by})"
        },
    )
    return ranked_df.where(f"rank_no <= {n}")


def add_report_rank(
    report: DataFrame, order_by: str, rank_function: str = "row_number"
) -> DataFrame:
    """Add ``rank_no`` to an aggregated report (one row per column or model) and sort by it."""
    return assign(
        report, {"rank_no": f"{rank_function}() OVER (ORDER BY {order_by})"}
    ).orderBy("rank_no")
