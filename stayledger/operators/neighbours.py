"""Exact geospatial k-nearest-neighbour search that scales linearly regardless of point density.

A single grid with cells as wide as the search radius would compare all pairs in a city centre.
Instead:

1. Points at the same site (group and coordinates) are pruned to the k + 1 smallest ids, since ties
   are broken by id.
2. Sites are assigned to grids of doubling cell size. A site's search cell (`home`) is its smallest
   cell with at least k + 1 points. Those points give an upper bound on its search radius (`reach`).
3. Each search cell collects one candidate set from the cells within that radius, and its sites
   select their neighbours from that set.

Few sites can share a search cell, or they would have been assigned a smaller one. The exception is
the smallest cell size, where all distances round to 0 metres, so candidates are pruned by id.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    floor,
    lit,
    sort_array,
    struct,
)

from stayledger.functions.geo import to_ecef, haversine_distance
from stayledger.operators.joins import skew_join
from stayledger.operators.ranking import keep_latest, top_n_per_group
from stayledger.sources.scratch import materialize

_AXES = "xyz"
_SITE = ["group", "latitude", "longitude"]
_CELL = ["group", "side", *(f"cell_{axis}" for axis in _AXES)]

# In metres. The diagonal of a cubic cell this size is under half a metre.
_MIN_CELL_SIZE = 0.25

# Up to this radius, great-circle distance is at most `_CURVATURE_FACTOR` times the chord length.
MAX_RADIUS = 100_000
_CURVATURE_FACTOR = 1.0001

# A distance that rounds to n metres can be almost half a metre longer.
_ROUNDING_TOLERANCE_METRES = 0.501


def _assign_grid_cells(points_df: DataFrame, cell_sizes: Sequence[float]) -> DataFrame:
    cell_columns = {f"cell_{axis}": expr(f"floor({axis} / side)") for axis in _AXES}
    return points_df.withColumn("side", explode(lit(cell_sizes))).withColumns(
        cell_columns
    )


def _select_search_cells(grid_df: DataFrame, min_points: int, radius: int) -> DataFrame:
    """Return each site's cell `home`, radius `reach` and `last_id` of the points that bound it."""
    bounds = [expr(f"{agg}({a}) AS {agg}_{a}") for a in _AXES for agg in ("min", "max")]
    cells_df = (
        top_n_per_group(grid_df, _CELL, ["id"], min_points, "place_in_cell")
        .groupBy(*_CELL)
        .agg(
            (count("*") == min_points).alias("full"),
            F.max("id").alias("last_id"),
            *bounds,
        )
        .filter(f"full OR side >= {radius}")
    )
    max_squared_distance = " + ".join(
        f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in _AXES
    )
    radius_bound = f"IF(full, floor(sqrt({max_squared_distance}) * {_CURVATURE_FACTOR} + {_ROUNDING_TOLERANCE_METRES}), NULL)"
    site_cells_df = skew_join(grid_df.filter("place = 1"), cells_df, _CELL).selectExpr(
        *_CELL,
        "latitude",
        "longitude",
        *_AXES,
        "last_id",
        f"least({radius_bound}, {radius}) AS reach",
    )
    search_cell = struct(*_CELL)
    return keep_latest(site_cells_df, _SITE, ["side"]).withColumn("home", search_cell)


def _find_candidates(search_cells_df: DataFrame, grid_df: DataFrame) -> DataFrame:
    """Return every `candidate` neighbour for the sites in each search cell (`home`)."""
    bounding_box = [
        expr(
            f"{agg}({axis} {sign} (reach + {_ROUNDING_TOLERANCE_METRES}D)) AS {agg}_{axis}"
        )
        for axis in _AXES
        for agg, sign in (("min", "-"), ("max", "+"))
    ]
    probes_df = search_cells_df.groupBy("home", "group", "side").agg(
        expr("IF(max(reach) = 0, max(last_id), NULL) AS last_id"), *bounding_box
    )
    for a in _AXES:
        cell_range = f"sequence(floor(min_{a} / side), floor(max_{a} / side))"
        probes_df = probes_df.withColumn(f"cell_{a}", explode(expr(cell_range)))
    in_bounding_box = " AND ".join(
        f"{axis} BETWEEN min_{axis} AND max_{axis}" for axis in _AXES
    )
    candidate = struct("id", "value", "latitude", "longitude", *_AXES).alias(
        "candidate"
    )
    nearby_df = skew_join(grid_df, probes_df, _CELL)
    return nearby_df.filter(
        f"{in_bounding_box} AND id <= coalesce(last_id, id)"
    ).select("home", candidate)


def _find_nearest_per_site(
    search_cells_df: DataFrame, candidates_df: DataFrame, num_nearest: int
) -> DataFrame:
    squared_distance = " + ".join(
        f"({a} - candidate.{a}) * ({a} - candidate.{a})" for a in _AXES
    )
    coordinates = map(
        col, ["latitude", "longitude", "candidate.latitude", "candidate.longitude"]
    )
    pairs_df = (
        skew_join(search_cells_df, candidates_df, ["home"])
        .filter(f"sqrt({squared_distance}) <= reach + {_ROUNDING_TOLERANCE_METRES}D")
        .select(
            *_SITE,
            "candidate.id",
            "candidate.value",
            floor(haversine_distance(*coordinates) + 0.5).alias("metres"),
        )
    )
    sorted_neighbours = sort_array(collect_list(struct("metres", "id", "value")))
    nearest_df = top_n_per_group(
        pairs_df, _SITE, ["metres", "id"], num_nearest, "place"
    )
    return nearest_df.groupBy(*_SITE).agg(sorted_neighbours.alias("neighbours"))


def find_nearest_neighbours(points_df: DataFrame, k: int, radius: int) -> DataFrame:
    """Add `neighbours`: the `k` nearest other points in the same `group` within `radius` metres.

    `points_df` must have a unique `id`, a `group` and a valid `latitude` and `longitude`, all
    non-null, plus an arbitrary `value`. Neighbours are structs of rounded `metres`, `id` and
    `value`, sorted in that order.
    """
    if not 1 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must be from 1 to {MAX_RADIUS} metres")
    # Fetch one extra neighbour to allow for the self-match, which is removed at the end.
    num_nearest = k + 1
    max_level = math.ceil(math.log2(radius / _MIN_CELL_SIZE))
    cell_sizes = [_MIN_CELL_SIZE * 2**level for level in range(max_level + 1)]

    pruned_df = top_n_per_group(points_df, _SITE, ["id"], num_nearest, "place")
    ecef_df = materialize(
        pruned_df.withColumns(to_ecef(col("latitude"), col("longitude")))
    )
    search_cells_df = materialize(
        _select_search_cells(
            _assign_grid_cells(ecef_df, cell_sizes), num_nearest, radius
        )
    )
    used_cell_sizes = search_cells_df.agg(collect_set("side")).first()[0] or cell_sizes
    site_neighbours_df = _find_nearest_per_site(
        search_cells_df,
        _find_candidates(search_cells_df, _assign_grid_cells(ecef_df, used_cell_sizes)),
        num_nearest,
    )
    neighbours_sql = (
        f"slice(filter(neighbours, n -> n.id != id AND n.metres <= {radius}), 1, {k})"
    )
    return skew_join(points_df, site_neighbours_df, _SITE).withColumn(
        "neighbours", expr(neighbours_sql)
    )
