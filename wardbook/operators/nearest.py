"""Exact k-nearest-neighbour search on the globe, with cost that scales with point count rather than density.

1. Among co-located points, only the first ``k + 1`` by id can be neighbours of any point. The rest
   have the same neighbours as the last of those, so they are excluded from the search.
2. Each point computes its distance to adjacent points on a space-filling curve. The k-th nearest
   gives an upper bound for its true neighbours.
3. Each point probes the few grid cubes within its bound, using the finest suitable grid level.
   Dense areas have tight bounds and therefore small cubes. An earth-centred 3D grid needs no
   special handling at the poles or the date line.
4. Each cube returns its first members by id. If its remaining members could still beat the point's
   tightened bound, the search continues in its child cubes until no probes are pending.
"""

import math
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    cos,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    radians,
    rint,
    sequence,
    sin,
    sort_array,
    sqrt,
    struct,
    when,
)

from wardbook.functions.geo import EARTH_RADIUS_M, half_chord_to_metres, z_order
from wardbook.operators.joins import join_lookup, salted_join
from wardbook.operators.ordering import SlicedGroups, top_n_per_group
from wardbook.sources.scratch import checkpoint, eager_shuffle_cleanup, written

# Maximum number of members a cube returns per probe. In cubes of two metres or less, nearly all
# distances tie and are ordered by id, so a small limit is enough.
CUBE_ANSWERS = 1000
TINY_CUBE_ANSWERS = 32

# Coordinates are integers in units of about a nanometre. A level-n cube has edges of 2**n units.
_UNITS_PER_METRE = 2**30
_RADIUS = EARTH_RADIUS_M * _UNITS_PER_METRE
_MIN_GRID_LEVEL = 31
_LEVEL_STEP = 2
_AXES = ("x", "y", "z")
_POSITION_KEYS = ["group", *_AXES]
_CUBE_KEYS = ["group", "level", "cube_x", "cube_y", "cube_z"]
_MAX_ID = 2**63 - 1


def find_nearest_neighbours(
    points: DataFrame, k: int, max_distance_m: int
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours in its group, ordered by distance in whole metres, then id.

    ``points`` must have a unique bigint ``id``, a ``group``, a valid ``latitude`` and ``longitude``, and
    an arbitrary ``value``. The result has ``id``, ``rank``, ``other_id``, ``distance_m`` and ``other_value``.
    """
    curve_index = z_order("latitude", "longitude").alias("curve")
    # Every step is materialised to a checkpoint or table, so its shuffle files can be removed afterwards.
    with eager_shuffle_cleanup(points.sparkSession):
        points = checkpoint(
            points.select(
                "id", "group", "value", *_cartesian_coordinates(), curve_index
            )
        )
        candidates = SlicedGroups.of(
            top_n_per_group(points, _POSITION_KEYS, ["id"], k + 1, "on_spot"),
            ["group"],
            ["curve", "id"],
        )
        neighbours = _search_neighbours(
            checkpoint(_with_bounds(candidates, k, max_distance_m)), candidates.rows, k
        )

    result_columns = ["rank", "other_id", "distance_m", "other_value"]
    shared_neighbours = neighbours.filter(isnotnull("full_spot")).select(
        "full_spot.*", col("id").alias("last_leading_id"), *result_columns
    )
    colocated_results = join_lookup(points, shared_neighbours, _POSITION_KEYS).filter(
        col("id") > col("last_leading_id")
    )
    return neighbours.select("id", *result_columns).unionByName(
        colocated_results.select("id", *result_columns)
    )


def _cartesian_coordinates() -> list[Column]:
    latitude = radians("latitude")
    longitude = radians("longitude")
    unit_vector = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    return [
        rint(component * _RADIUS).cast("long").alias(axis)
        for axis, component in zip(_AXES, unit_vector)
    ]


def _half_chord(offsets: list[Column]) -> Column:
    """Return half the chord length between two positions that differ by ``offsets``, in earth radii."""
    x, y, z = (offset.cast("double") for offset in offsets)
    return sqrt(x * x + y * y + z * z) / (2 * _RADIUS)


def _distance_metres(offsets: list[Column]) -> Column:
    return half_chord_to_metres(_half_chord(offsets))


def _neighbour_sort_key(distance: Column, other_id: Column) -> Column:
    """Build a struct that orders neighbours by distance, then id."""
    return struct(distance.cast("long").alias("distance_m"), other_id.alias("other_id"))


def _with_bounds(candidates: SlicedGroups, k: int, max_distance_m: int) -> DataFrame:
    """Add ``bound``, an upper bound on the k-th neighbour's sort key, from the ``2 * k`` adjacent points on the curve."""
    curve_window = candidates.within_slice
    lags = [lag for lag in range(-k, k + 1) if lag]
    adjacent_positions = {
        f"other_{lag + k}": F.lag("position", lag).over(curve_window) for lag in lags
    }
    with_adjacent = candidates.sliced.withColumn(
        "position", struct(*_AXES)
    ).withColumns(
        adjacent_positions
        | {"greatest_id": F.max("id").over(curve_window.rowsBetween(-k, k))}
    )
    chords = [
        _half_chord([col(name)[axis] - col(axis) for axis in _AXES])
        for name in adjacent_positions
    ]
    kth_chord = sort_array(
        array(*[coalesce(chord, lit(math.inf)) for chord in chords])
    )[k - 1]
    curve_bound = when(
        col("chord") < math.inf,
        _neighbour_sort_key(half_chord_to_metres(col("chord")), col("greatest_id")),
    )
    bound = least(curve_bound, _neighbour_sort_key(lit(max_distance_m), lit(_MAX_ID)))
    return with_adjacent.withColumn("chord", kth_chord).select(
        "id", "on_spot", *_POSITION_KEYS, bound.alias("bound")
    )


def _search_neighbours(
    query_points: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return the ``k`` nearest candidates within each query point's bound.

    A query point is complete once it has no pending probes. Its pairs are ranked once and skipped in later iterations.
    """
    probes = query_points.withColumn("level", _initial_grid_level(query_points))
    members = _assign_candidates_to_cubes(candidates, probes)
    for axis in _AXES:
        probes = probes.withColumn(
            f"cube_{axis}", explode(sequence(*_cube_index_range(axis)))
        )

    matches = _meet(probes, members, k)
    top_k = _best(_build_candidate_pairs(matches, k), k)
    completed = []
    while not (pending_probes := matches.filter("more")).isEmpty():
        # Ranking already partitioned the pairs by id, so this join doesn't shuffle them again.
        flagged = checkpoint(
            top_k.join(pending_probes.select("id", "more").distinct(), "id", "left")
        )
        completed.append(flagged.filter(isnull("more")).drop("more"))
        partial_results = flagged.filter("more").drop("more")
        kth_neighbours = partial_results.filter(col("rank") == k)
        bounds = kth_neighbours.select(
            "id",
            _neighbour_sort_key(col("distance_m"), col("other_id")).alias("improved"),
        )
        pending_probes = pending_probes.join(bounds, "id", "left").withColumn(
            "bound", least("bound", "improved")
        )
        probes = written(_subdivide_probes(pending_probes).select(*probes.columns))
        members = join_lookup(
            _assign_candidates_to_cubes(candidates, probes),
            probes.select(*_CUBE_KEYS).distinct(),
            _CUBE_KEYS,
            "semi",
        )
        matches = _meet(probes, members, k)
        # Deduplicate, since a child cube may return a candidate that its parent already returned.
        top_k = _best(
            _build_candidate_pairs(matches, k)
            .unionByName(partial_results.drop("rank"))
            .repartition("id")
            .distinct(),
            k,
        )
    return reduce(DataFrame.unionByName, completed, checkpoint(top_k))


def _initial_grid_level(query_points: DataFrame) -> Column:
    """Choose each query point's initial level: the finest in use with cube edges at least twice its search radius.

    Each level in use shuffles a copy of all candidates. A level is therefore merged into the next coarser one
    while its query point count, weighted by the growth in cube area, is below the total count. The minimum
    level is never merged, since its small per-cube limit is what keeps ties in dense clusters cheap.
    """
    steps_above_min = ceil(
        (log2(2.0 * _search_radius()) - _MIN_GRID_LEVEL) / _LEVEL_STEP
    )
    finest_level = (_MIN_GRID_LEVEL + _LEVEL_STEP * steps_above_min).cast("int")
    counts = dict(query_points.groupBy(finest_level).count().collect())
    level_cases, weight = [], 0
    for level, coarser_level in pairwise(sorted(counts)):
        weight = (weight + counts[level]) * 4 ** (coarser_level - level)
        if level == _MIN_GRID_LEVEL or weight >= sum(counts.values()):
            level_cases.append(when(finest_level <= level, level))
            weight = 0
    return coalesce(*level_cases, lit(max(counts, default=_MIN_GRID_LEVEL)))


def _search_radius() -> Column:
    """Return the maximum offset along any axis that can still round to the bound's distance."""
    return col("bound.distance_m") * _UNITS_PER_METRE + math.ceil(
        0.501 * _UNITS_PER_METRE
    )


def _cube_index(coordinate: Column) -> Column:
    return call_function("shiftright", coordinate, col("level"))


def _cube_origin(cube: Column, level: str = "level") -> Column:
    return call_function("shiftleft", cube, col(level))


def _cube_index_range(axis: str) -> tuple[Column, Column]:
    return _cube_index(col(axis) - _search_radius()), _cube_index(
        col(axis) + _search_radius()
    )


def _assign_candidates_to_cubes(candidates: DataFrame, probes: DataFrame) -> DataFrame:
    """Assign each candidate to its cube at each of the few levels being probed."""
    levels = probes.agg(collect_set("level")).first()[0]
    return candidates.withColumn(
        "level", explode(lit(levels).cast("array<int>"))
    ).select(
        "group",
        "level",
        *[_cube_index(col(axis)).alias(f"cube_{axis}") for axis in _AXES],
        *[col(name).alias(f"other_{name}") for name in ("id", "value", *_AXES)],
    )


def _meet(probes: DataFrame, members: DataFrame, k: int) -> DataFrame:
    """Join probes to cube members, keeping those within the bound and any at the per-cube limit (flagged ``more``)."""
    tiny_cube_limit = max(TINY_CUBE_ANSWERS, k + 2)
    default_limit = max(CUBE_ANSWERS, k + 2)
    cube_limit = when(col("level") <= _MIN_GRID_LEVEL, tiny_cube_limit).otherwise(
        default_limit
    )
    top_members = (
        top_n_per_group(members, _CUBE_KEYS, ["other_id"], default_limit, "turn")
        .filter(col("turn") <= cube_limit)
        .withColumn("more", col("turn") == cube_limit)
    )
    offsets = [col(f"other_{axis}") - col(axis) for axis in _AXES]
    within_radius = greatest(*[F.abs(offset) for offset in offsets]) <= _search_radius()
    joined = salted_join(probes, top_members, _CUBE_KEYS).withColumn(
        "distance_m", _distance_metres(offsets)
    )
    matches = joined.filter(col("more") | (within_radius & _within_bound()))
    return checkpoint(
        matches.select(*probes.columns, "other_id", "other_value", "distance_m", "more")
    )


def _within_bound() -> Column:
    return (col("other_id") != col("id")) & (
        _neighbour_sort_key(col("distance_m"), col("other_id")) <= col("bound")
    )


def _build_candidate_pairs(matches: DataFrame, k: int) -> DataFrame:
    """Pair query points with candidates. Only points that represent excluded co-located points keep their position."""
    shared_position = when(col("on_spot") == k + 1, struct(*_POSITION_KEYS)).alias(
        "full_spot"
    )
    return matches.filter(_within_bound()).select(
        "id", shared_position, "other_id", "other_value", "distance_m"
    )


def _best(pairs: DataFrame, k: int) -> DataFrame:
    return top_n_per_group(pairs, ["id"], ["distance_m", "other_id"], k, "rank")


def _subdivide_probes(pending_probes: DataFrame) -> DataFrame:
    """Return probes for the child cubes where a member with an id above ``other_id`` could beat the bound."""
    child_probes = pending_probes.withColumns(
        {
            "outer_level": col("level"),
            "level": greatest(col("level") - _LEVEL_STEP, lit(0)),
        }
    )
    min_offsets = []
    for axis in _AXES:
        cube = col(f"cube_{axis}")
        first_child = _cube_index(_cube_origin(cube, "outer_level"))
        last_child = _cube_index(_cube_origin(cube + 1, "outer_level") - 1)
        child_probes = child_probes.withColumn(
            f"cube_{axis}", explode(sequence(first_child, last_child))
        )
        child_probes = child_probes.filter(cube.between(*_cube_index_range(axis)))
        min_offsets.append(
            greatest(
                _cube_origin(cube) - col(axis),
                col(axis) - _cube_origin(cube + 1) + 1,
                lit(0),
            )
        )
    return child_probes.filter(
        _neighbour_sort_key(_distance_metres(min_offsets), col("other_id"))
        < col("bound")
    )
