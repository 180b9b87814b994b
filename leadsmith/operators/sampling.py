"""Deterministic random splits, folds and samples that do not depend on row order.

A row's random key, ``draw``, is a hash of its content, its index among exact duplicates, and the seed.
Duplicates are therefore assigned independently, no primary key is needed, and task retries give the same result.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.functions.sql import aggregate, assign, quote_identifiers
from leadsmith.operators.joins import join_lookup
from leadsmith.operators.ordering import running_totals
from leadsmith.runtime import limit, materialize, checkpoint_with_stats, task_count

SEED = 42
NUM_FOLDS = 5

# Key ranges are hash-partitioned across tasks, so each task needs several to balance the load.
_RANGES_PER_TASK = 8
# Matching rows are repartitioned to avoid skew before being exploded back into duplicates.
_IS_HEAVILY_DUPLICATED = "_copies > 100"
# Dropping this many low-order bits buckets the random keys into 4096 ranges.
_RANGE_BITS = 52


def with_fingerprint(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``fingerprint``, a 96-bit hash of the row's content. Computing it early lets other columns be dropped."""
    if "fingerprint" in df.columns:
        return df
    quoted_columns = quote_identifiers(columns or df.columns)
    # Spark's hash functions skip nulls, so the null pattern is hashed too.
    hash_args = ", ".join(
        [*quoted_columns, *(f"{column} IS NULL" for column in quoted_columns)]
    )
    return assign(
        df,
        {
            "fingerprint": f"struct(xxhash64({hash_args}) AS high, hash({hash_args}) AS low)"
        },
    )


def _assign_random_keys_and_count(df: DataFrame, seed: int) -> tuple[DataFrame, int]:
    df = with_fingerprint(df)
    chunk_size = limit(df.sparkSession, "rowsPerTask")
    distinct_df = aggregate(df, df.columns, "count(1) AS _copies")
    distinct_df, stats = checkpoint_with_stats(
        distinct_df,
        total="sum(_copies)",
        copied=f"sum(IF({_IS_HEAVILY_DUPLICATED}, _copies, 0))",
    )
    chunks = assign(
        distinct_df, {"_start": f"explode(sequence(0L, _copies - 1, {chunk_size}L))"}
    )
    if (stats["copied"] or 0) > chunk_size:
        num_partitions = task_count(df.sparkSession, stats["copied"])
        rebalanced_chunks = chunks.where(_IS_HEAVILY_DUPLICATED).repartition(
            num_partitions, "fingerprint", "_start"
        )
        chunks = chunks.where(f"NOT {_IS_HEAVILY_DUPLICATED}").unionByName(
            rebalanced_chunks
        )
    exploded_df = assign(
        chunks,
        {
            "_copy": f"explode(sequence(_start, least(_copies, _start + {chunk_size}) - 1))"
        },
    )
    key_exprs = {
        "draw": f"xxhash64({seed}, fingerprint, _copy)",
        "_tie": "struct(fingerprint, _copy)",
    }
    return (
        assign(exploded_df, key_exprs).drop(
            "fingerprint", "_copies", "_start", "_copy"
        ),
        stats["total"] or 0,
    )


def with_draw(df: DataFrame, seed: int = SEED) -> DataFrame:
    """Replace ``fingerprint`` with the 64-bit random key ``draw`` and the tie-breaker ``_tie``."""
    return _assign_random_keys_and_count(df, seed)[0]


def with_stratum_position(
    keyed_df: DataFrame, row_count: int, strata: Sequence[str] = ("label",)
) -> DataFrame:
    """Add each row's zero-based ``position`` in its stratum, ordered by ``draw``, and the stratum size ``stratum_rows``.

    Random keys are uniform, so their high-order bits split a stratum into evenly sized buckets that are
    sorted independently. The total ``row_count`` sets the number of buckets but never affects the result.
    """
    bucket_bits = (
        _RANGES_PER_TASK * task_count(keyed_df.sparkSession, row_count)
    ).bit_length()
    bucketed_df = assign(keyed_df, {"_draws": f"shiftright(draw, {64 - bucket_bits})"})
    keys = [*strata, "_draws"]
    bucket_counts = running_totals(
        aggregate(bucketed_df, keys, "count(1) AS n"), strata, "_draws", {"n": "n"}
    )
    offsets = bucket_counts.selectExpr(
        *keys, "n_so_far - n AS _start", "n_total AS stratum_rows"
    )
    position = f"_start + row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY draw, _tie) - 1"
    return assign(
        join_lookup(bucketed_df, offsets, keys, "inner"), {"position": position}
    ).drop("_draws", "_start", "_tie")


def shuffle_within_classes(labelled_df: DataFrame, seed: int = SEED) -> DataFrame:
    """Assign each row a random position within its class, used to derive splits and folds."""
    return with_stratum_position(*_assign_random_keys_and_count(labelled_df, seed))


def _test_row_count_expr(test_fraction: float) -> str:
    return f"floor({test_fraction} * stratum_rows + 0.5)"


def subset_expr(test_fraction: float) -> str:
    """Return SQL over `shuffle_within_classes` output marking a fraction of each class as 'test', to the nearest row."""
    return f"IF(position < {_test_row_count_expr(test_fraction)}, 'test', 'train')"


def fold_expr(num_folds: int = NUM_FOLDS, test_fraction: float = 0) -> str:
    """Return SQL over `shuffle_within_classes` output for each training row's one-based fold, or 0 for test rows."""
    return f"int(IF(position < {_test_row_count_expr(test_fraction)}, 0, (position - {_test_row_count_expr(test_fraction)}) % {num_folds} + 1))"


def inner_fold_expr(outer_fold: str, num_folds: int = NUM_FOLDS) -> str:
    """Return SQL over `shuffle_within_classes` output for the one-based inner fold of rows outside ``outer_fold``."""
    skipped_count = f"(position + {num_folds} - {outer_fold}) DIV {num_folds}"
    return f"int((position - {skipped_count}) % {num_folds} + 1)"


def stratified_split(
    labelled_df: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    return assign(
        shuffle_within_classes(labelled_df, seed),
        {"subset": subset_expr(test_fraction)},
    )


def stratified_folds(
    labelled_df: DataFrame, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    return assign(
        shuffle_within_classes(labelled_df, seed), {"fold": fold_expr(num_folds)}
    )


def random_split(
    df: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Assign each row to 'test' with probability ``test_fraction``, without stratification."""
    subset = f"IF(shiftrightunsigned(draw, 11) < {int(test_fraction * 2**53)}, 'test', 'train')"
    return assign(with_draw(df, seed), {"subset": subset}).drop("_tie")


def take_smallest_random_keys(keyed_df: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` rows with the smallest ``draw``, in ascending order.

    A plain limit makes every partition send ``n`` rows to a single task. To avoid that, rows are
    first counted per bucket of random keys, and unneeded buckets are filtered out.
    """
    bucket_counts = sorted(
        keyed_df.groupBy(F.shiftright("draw", _RANGE_BITS)).count().collect()
    )
    for (bucket, _), cumulative_count in zip(
        bucket_counts, accumulate(count for _, count in bucket_counts)
    ):
        if cumulative_count >= n:
            keyed_df = keyed_df.where(F.shiftright("draw", _RANGE_BITS) <= bucket)
            break
    return keyed_df.orderBy("draw").limit(n)


def sample_rows(df: DataFrame, n: int, seed: int = SEED) -> DataFrame:
    """Sample ``n`` rows without replacement, numbered by ``sample_no``. Only fingerprints are shuffled to select them."""
    df = with_fingerprint(df)
    smallest_keys = (
        with_draw(df.select("fingerprint"), seed).orderBy("draw", "_tie").limit(n)
    )
    sampled_fingerprints = materialize(
        smallest_keys.selectExpr(
            "row_number() OVER (ORDER BY draw, _tie) AS sample_no", "_tie.fingerprint"
        )
    )
    matched_df = df.join(
        F.broadcast(sampled_fingerprints), "fingerprint", "left_semi"
    ).distinct()
    return matched_df.join(F.broadcast(sampled_fingerprints), "fingerprint").drop(
        "fingerprint"
    )
