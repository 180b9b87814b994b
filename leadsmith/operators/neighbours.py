"""Nearest-neighbour search over points with missing values, and KNN imputation.

Distance is the mean squared difference over the columns that are non-null in both points, rounded
to six decimals. The search avoids a cross join of receivers (points to impute) and donors:

1. Identical rows are aggregated into one weighted point.
2. A search *space* holds the donors for one group, target column and set of distance columns.
   Donors are projected onto those columns and aggregated again.
3. An oversized space is split recursively into small leaves, at quantiles of the column with the
   largest spread.
4. Each receiver first searches its own leaf to get an upper bound on the distance, then searches all
   leaves within that bound. No other leaf can contain a nearer donor, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from leadsmith.functions.sql import (
    aggregate,
    array_of,
    assign,
    ident,
    quote_identifiers,
    literal,
    literal_array,
)
from leadsmith.functions.values import finite_or_null
from leadsmith.operators.joins import LookupTable, join_lookup
from leadsmith.operators.ordering import top_n_per_key
from leadsmith.runtime import limit, checkpoint_with_stats, repartition_for_work

NUM_NEIGHBOURS = 3

_CELL_KEYS = ["space", "path"]
# During a search, ``point`` is a struct and ``spot`` is its hash. Putting the hash first short-circuits most key comparisons.
_RECEIVER_COLUMNS = ["spot", "space", "point"]
_FAN_OUT = 32
_POINTS_PER_SPLIT = 256
_DISTANCE_SCALE = "1e6D"


def point_expr(columns: Sequence[str]) -> str:
    return array_of(finite_or_null(ident(column)) for column in columns)


def true_indices_expr(conditions: Iterable[str]) -> str:
    """Return SQL for an array of the indices of the true conditions. Unlike ``filter``, this supports codegen."""
    return f"concat({', '.join(f'IF({condition}, array({i}), array())' for i, condition in enumerate(conditions))})"


def _point_struct_expr(coordinates: Iterable[str]) -> str:
    return f"struct({', '.join(f'{sql} AS x{i}' for i, sql in enumerate(coordinates))})"


def _point_to_struct(array: str, width: int) -> str:
    """Convert a point to a struct. With array<double> keys, Spark would interpret a lambda on every comparison."""
    return _point_struct_expr(f"{array}[{i}]" for i in range(width))


def _point_to_array(width: int) -> str:
    return array_of(f"point.x{i}" for i in range(width))


def aggregate_donor_points(
    df: DataFrame, width: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Group rows by ``keys`` and ``_point`` into weighted donors (keys, point, n)."""
    points = df.selectExpr(
        *quote_identifiers(keys), f"{_point_to_struct('_point', width)} AS point"
    )
    return assign(
        aggregate(points, [*keys, "point"], "count(1) AS n"),
        {"point": _point_to_array(width)},
    )


def _non_null_bitmask_expr(width: int) -> str:
    return " + ".join(f"IF(point.x{i} IS NULL, 0L, {2**i}L)" for i in range(width))


def _donor_struct_expr(width: int, *extra_fields: str) -> str:
    return f"struct({', '.join(['point', f'bit_count({_non_null_bitmask_expr(width)}) AS shared', *extra_fields])})"


def _distance_expr(width: int) -> str:
    """Return SQL for the scaled distance from ``point`` to the donor ``d``."""
    sum_of_squares = " + ".join(
        f"coalesce(pow(point.x{i} - d.point.x{i}, 2), 0D)" for i in range(width)
    )
    return f"rint(({sum_of_squares}) / d.shared * {_DISTANCE_SCALE})"


def _distance_array_expr(donors: str, width: int) -> str:
    return f"transform({donors}, d -> {_distance_expr(width)})"


class _NeighbourQueries:
    """The receivers of a search: one per distinct point and ``target``, the index of a value to impute.

    A search space is (keys, target, measured), where ``measured`` is a bitmask of the receiver's
    non-null columns. A group has at most one space per column and missingness pattern.
    """

    def __init__(self, points: DataFrame, keys: Sequence[str], width: int):
        """``points`` must contain the keys, ``point`` and ``wanted``, the array of indices to impute."""
        self.keys, self.width = list(keys), width
        distinct_points = assign(
            points, {"point": _point_to_struct("point", width)}
        ).distinct()
        missing_df = assign(
            distinct_points,
            {"target": "explode(wanted)", "measured": _non_null_bitmask_expr(width)},
        )
        stat_exprs = (
            {"asked": "collect_set(struct(space.target, space.measured))"}
            if not keys
            else {}
        )
        receivers, stats = checkpoint_with_stats(
            self._placed(missing_df).select(*_RECEIVER_COLUMNS), **stat_exprs
        )
        self.receivers = repartition_for_work(
            receivers, stats["rows"] * _FAN_OUT, "spot"
        )
        self.asked = frozenset(
            (space["target"], space["measured"]) for space in stats.get("asked", ())
        )

    def _placed(self, points: DataFrame) -> DataFrame:
        keys = quote_identifiers(self.keys)
        space = f"struct({', '.join([*keys, 'target', 'measured'])})"
        return assign(
            points, {"space": space, "spot": f"xxhash64({', '.join([*keys, 'point'])})"}
        )

    def offers(self, donors: DataFrame) -> DataFrame:
        """Return one row per donor and eligible search space, with its target ``value`` and projected point."""
        if self.keys:
            spaces = self.receivers.select("space.*").distinct()
            spaces_by_group = aggregate(
                spaces, self.keys, "collect_list(struct(target, measured)) AS asked"
            )
            donors = join_lookup(donors, spaces_by_group, self.keys, "inner")
        else:
            pairs = array_of(
                f"struct({target}, {bitmask}L)"
                for target, bitmask in sorted(self.asked)
            )
            donors = assign(
                donors,
                {
                    "asked": f"CAST({pairs} AS array<struct<target: int, measured: bigint>>)"
                },
            )
        projected_point = _point_struct_expr(
            f"IF(bit_get(measured, {i}) = 1, point[{i}], NULL)"
            for i in range(self.width)
        )
        projected_donors = assign(
            donors.selectExpr("*", "inline(asked)"),
            {"value": "point[target]", "point": projected_point},
        )
        return self._placed(
            projected_donors.where(
                f"value IS NOT NULL AND {_non_null_bitmask_expr(self.width)} != 0"
            ).drop("asked")
        )


def _compute_splits(cell_points: DataFrame, width: int) -> DataFrame:
    """Compute each oversized cell's axis of largest spread, its split thresholds and three sample donors.

    All are derived from a sample of ``cell_points``. Sampling affects how balanced the leaves are,
    but never which donors are found.
    """
    sample_df = cell_points.where(
        f"pmod(xxhash64(path, point), size) < {_POINTS_PER_SPLIT}"
    )
    columns = array_of(f"sort_array(collect_list(point.x{i}))" for i in range(width))

    def spread_expr(x: str) -> str:
        is_splittable = f"count({x}) BETWEEN 1 AND count(1) - 1 OR min({x}) < max({x})"
        return (
            f"IF({is_splittable}, nanvl(stddev_pop({x}), 0D) * sqrt(count({x})), -1D)"
        )

    spreads = array_of(spread_expr(f"point.x{i}") for i in range(width))
    sample_donors = f"slice(sort_array(collect_list({_donor_struct_expr(width)})), 1, {NUM_NEIGHBOURS}) AS witnesses"
    cells = aggregate(
        sample_df,
        [*_CELL_KEYS, "size", "common"],
        f"{columns} AS columns",
        f"{spreads} AS extents",
        sample_donors,
    )
    split_axis = "int(array_position(extents, array_max(extents)) - 1)"
    # Target 75% of leaf capacity so that few child cells need another split.
    num_children = f"int(least({_FAN_OUT}, ceil(size / {0.75 * limit(cell_points.sparkSession, 'leafPoints')}D)))"
    cells = assign(
        cells.where("array_max(extents) >= 0"),
        {"axis": split_axis, "xs": f"columns[{split_axis}]", "parts": num_children},
    )
    quantiles = (
        "transform(sequence(1, parts - 1), part -> xs[int(part * size(xs) / parts)])"
    )
    cells = assign(
        cells,
        {
            "cuts": f"array_distinct(filter({quantiles}, cut -> cut < element_at(xs, -1)))"
        },
    )
    split_fields = "axis, bit_get(common, axis) = 0 AS has_gaps, IF(size(cuts) > 0, cuts, array(xs[0])) AS cuts, witnesses"
    return cells.selectExpr(*_CELL_KEYS, f"struct({split_fields}) AS split")


def _child(coordinate: str) -> str:
    """Return SQL counting the split thresholds below a coordinate. Unlike a lambda filter, this supports codegen."""
    return f"int(array_position(sort_array(concat(split.cuts, array({coordinate}))), {coordinate}) - 1)"


class _DonorTree:
    """A spatial index that stores donors in small leaves, along with the splits at each tree level.

    Donors with a null in the split column go to child -1, which every receiver visits.
    """

    def __init__(self, donors: DataFrame, width: int):
        max_leaf_size = limit(donors.sparkSession, "leafPoints")
        pending_df, stats = checkpoint_with_stats(
            assign(donors.select("space", "point", "gift"), {"path": "''"})
        )
        self.width, self.levels, leaf_dfs = width, [], []
        self.along = f"{_point_to_array(width)}[split.axis]"
        while stats["rows"] > max_leaf_size:
            cell_sizes = aggregate(
                pending_df,
                _CELL_KEYS,
                "count(1) AS size",
                f"bit_and({_non_null_bitmask_expr(width)}) AS common",
            )
            oversized = LookupTable(
                cell_sizes.where(f"size > {max_leaf_size}"), _CELL_KEYS
            )
            if oversized.is_empty:
                break
            self.levels.append(
                LookupTable(
                    _compute_splits(
                        oversized.attach(pending_df.drop("gift"), "inner"), width
                    ),
                    _CELL_KEYS,
                )
            )
            with_splits = self.levels[-1].attach(pending_df)
            leaf_dfs.append(with_splits.where("split IS NULL").drop("split"))
            child = f"coalesce({_child(self.along)}, -1)"
            next_level_df = assign(
                with_splits.where("split IS NOT NULL"),
                {"path": f"concat(path, '/', {child})"},
            )
            pending_df, stats = checkpoint_with_stats(next_level_df.drop("split"))
        leaf_expr = f"collect_list({_donor_struct_expr(width, 'gift')}) AS leaf"
        self.leaves = LookupTable(
            aggregate(
                reduce(DataFrame.unionByName, leaf_dfs, pending_df),
                _CELL_KEYS,
                leaf_expr,
            ),
            _CELL_KEYS,
        )

    def with_fallback(self, receivers: DataFrame) -> DataFrame:
        """Add ``fallback``: an upper bound on the third-nearest distance, from the sample donors of ancestor cells."""
        routed_df = assign(receivers, {"path": "''", "fallback": "double('inf')"})
        kth_distance = f"get(sort_array({_distance_array_expr('split.witnesses', self.width)}), {NUM_NEIGHBOURS - 1})"
        updates = {
            "fallback": f"least(fallback, {kth_distance})",
            "path": f"concat(path, '/', {_child(self.along)})",
        }
        for splits in self.levels:
            routed_df = assign(splits.attach(routed_df), updates).drop("split")
        return routed_df.drop("path")

    def visit(self, receivers: DataFrame) -> DataFrame:
        """Return each receiver's nearest donors, including ties, from every leaf within its search radius ``reach``.

        If receivers have a ``cutoff`` column, return the donors up to that distance, which avoids sorting the leaves.
        """
        routed_df = assign(receivers, {"path": "''"})
        child_range = f"sequence({_child(f'{self.along} - reach')}, {_child(f'{self.along} + reach')})"
        children = f"explode_outer(IF(split.has_gaps, array_append({child_range}, -1), {child_range}))"
        for splits in self.levels:
            next_level_df = assign(splits.attach(routed_df), {"child": children})
            routed_df = assign(
                next_level_df, {"path": "concat_ws('/', path, string(child))"}
            ).drop("split", "child")

        joined_df = self.leaves.attach(routed_df, "inner")
        if "cutoff" in receivers.columns:
            candidates = assign(
                joined_df.selectExpr(*_RECEIVER_COLUMNS, "cutoff", "explode(leaf) d"),
                {"distance": _distance_expr(self.width)},
            )
            return candidates.where("distance <= cutoff").select(
                *_RECEIVER_COLUMNS, "distance", "d.gift.*"
            )
        joined_df = assign(
            joined_df, {"distances": _distance_array_expr("leaf", self.width)}
        )
        # Avoid a nullable cutoff or an inner explode: Spark infers filters from them, and each recomputes the distances.
        cutoff = f"coalesce(sort_array(distances)[least(size(distances), {NUM_NEIGHBOURS}) - 1], double('inf'))"
        joined_df = assign(joined_df, {"cutoff": cutoff})
        candidates = joined_df.selectExpr(
            *_RECEIVER_COLUMNS,
            "leaf",
            "cutoff",
            "posexplode_outer(distances) AS (place, distance)",
        )
        nearest = candidates.where("distance <= cutoff").selectExpr(
            *_RECEIVER_COLUMNS, "distance", "leaf[place] AS donor"
        )
        return nearest.select(*_RECEIVER_COLUMNS, "distance", "donor.gift.*")


def _find_candidates(
    receivers: DataFrame, tree: _DonorTree, approx_factor: float = 1.0
) -> DataFrame:
    """Return the ``distance`` and payload (``gift``) fields of a small superset of each receiver's nearest donors.

    With ``approx_factor`` above 1, fewer leaves are searched and the third-nearest distance found
    is at most ``approx_factor`` times the exact one.
    """
    if tree.levels:
        local_candidates = tree.visit(assign(receivers, {"reach": "0D"}))
        bounds = top_n_per_key(
            local_candidates, _RECEIVER_COLUMNS, "distance", NUM_NEIGHBOURS
        ).where(f"rank_no = {NUM_NEIGHBOURS}")
        # A single column may account for the entire squared difference. The margins allow for rounding error.
        max_distance = (
            f"coalesce((distance + 1) / {literal(approx_factor)}, fallback + 1)"
        )
        radius_expr = f"sqrt({max_distance} / {_DISTANCE_SCALE} * bit_count(space.measured)) * 1.000001D AS reach"
        bounded_df = tree.with_fallback(receivers).join(
            bounds.select(*_RECEIVER_COLUMNS, "distance"), _RECEIVER_COLUMNS, "left"
        )
        bounded_df = bounded_df.selectExpr(
            *_RECEIVER_COLUMNS, radius_expr, "coalesce(distance, fallback) AS cutoff"
        )
        bounded_df, stats = checkpoint_with_stats(bounded_df)
        receivers = repartition_for_work(bounded_df, stats["rows"] * _FAN_OUT, "spot")
    return tree.visit(receivers)


def with_neighbour_means(
    df: DataFrame,
    donors: DataFrame,
    width: int,
    keys: Sequence[str] = (),
    searches: list | None = None,
) -> DataFrame:
    """Add ``_means``, which maps each index in ``_wanted`` to its mean over the nearest donors.

    ``df`` must contain ``_point`` and ``_wanted``; ``donors`` comes from `aggregate_donor_points`. Donors
    tied at the cutoff distance share the remaining weight equally. An index without donors has no entry.
    Calls with the same ungrouped donors can share a ``searches`` list as a cache, so each tree is built once.
    """
    query_points = df.where("size(_wanted) > 0").selectExpr(
        *quote_identifiers(keys), "_point AS point", "_wanted AS wanted"
    )
    queries = _NeighbourQueries(query_points, keys, width)
    searches = [] if searches is None else searches
    tree = next(
        (
            cached_tree
            for cached_spaces, cached_tree in searches
            if queries.asked <= cached_spaces
        ),
        None,
    )
    if tree is None:
        payload_expr = "struct(sum(n) AS n, sum(n * value) AS total) AS gift"
        tree = _DonorTree(
            aggregate(queries.offers(donors), _RECEIVER_COLUMNS, payload_expr), width
        )
        searches.append((queries.asked, tree))

    candidates = _find_candidates(queries.receivers, tree)
    totals_by_distance = aggregate(
        candidates,
        [*_RECEIVER_COLUMNS, "distance"],
        "sum(n) AS n",
        "sum(total) AS total",
    )
    nearer_count = f"sum(n) OVER (PARTITION BY {', '.join(_RECEIVER_COLUMNS)} ORDER BY distance) - n"
    weighted_df = assign(
        totals_by_distance, {"places": f"least(n, {NUM_NEIGHBOURS} - ({nearer_count}))"}
    ).where("places > 0")
    means = aggregate(
        weighted_df,
        _RECEIVER_COLUMNS,
        "sum(places * (total / n)) / sum(places) AS mean",
    )
    join_keys = [*keys, "_place"]
    entries = means.selectExpr("spot", "space.*", "point AS _place", "mean")
    mean_maps = aggregate(
        entries,
        ["spot", *join_keys],
        "map_from_entries(collect_list(struct(target, mean))) AS _means",
    )
    return join_lookup(
        assign(df, {"_place": _point_to_struct("_point", width)}),
        mean_maps.drop("spot"),
        join_keys,
    ).drop("_place")


def find_approx_neighbours(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    approx_factor: float = 2.0,
) -> DataFrame:
    """Return one row per missing value, with the IDs of three approximate nearest donors and their mean value.

    The farthest donor returned is within ``approx_factor`` times the exact third-nearest distance.
    Values without donors fall back to the column mean.
    """
    points = df.selectExpr(
        f"struct({', '.join(quote_identifiers(id_columns))}) AS id",
        f"{point_expr(columns)} AS point",
    )
    checkpointed_df, stats = checkpoint_with_stats(
        points, **{f"mean{i}": f"avg(point[{i}])" for i in range(len(columns))}
    )
    missing_indices = true_indices_expr(
        f"point[{i}] IS NULL" for i in range(len(columns))
    )
    queries = _NeighbourQueries(
        checkpointed_df.selectExpr("point", f"{missing_indices} AS wanted"),
        [],
        len(columns),
    )
    keyed_df = assign(
        checkpointed_df,
        {"spot": "xxhash64(point)", "place": _point_to_struct("point", len(columns))},
    )
    # Rows with identical coordinates are equidistant, so three per point are enough.
    donors = top_n_per_key(keyed_df, ["spot", "place"], "id", NUM_NEIGHBOURS).select(
        "id", "point"
    )
    projected_donors = top_n_per_key(
        queries.offers(repartition_for_work(donors, stats["rows"])),
        _RECEIVER_COLUMNS,
        "id",
        NUM_NEIGHBOURS,
    )
    tree = _DonorTree(
        assign(projected_donors, {"gift": "struct(id, value)"}), len(columns)
    )
    candidates = _find_candidates(queries.receivers, tree, approx_factor)

    nearest = top_n_per_key(
        candidates, _RECEIVER_COLUMNS, "distance, id", NUM_NEIGHBOURS
    )
    imputed_df = aggregate(
        nearest,
        _RECEIVER_COLUMNS,
        "sort_array(collect_list(id)) AS donors",
        "avg(value) AS mean",
    )
    imputed_df = imputed_df.select("spot", "point", "space.target", "donors", "mean")
    missing_df = keyed_df.selectExpr(
        "id", "spot", "place AS point", f"explode({missing_indices}) AS target"
    )
    column_means = literal_array(stats[f"mean{i}"] for i in range(len(columns)))
    return join_lookup(missing_df, imputed_df, ["spot", "point", "target"]).selectExpr(
        "id.*",
        f"{literal_array(columns)}[target] AS column_name",
        "coalesce(donors, array()) AS donors",
        f"coalesce(mean, double({column_means}[target])) AS filled_value",
    )
