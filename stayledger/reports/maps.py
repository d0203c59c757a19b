"""Map layers on a latitude/longitude grid. The grid does not wrap at the antimeridian."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from stayledger.functions.geo import has_valid_coordinates
from stayledger.functions.licenses import is_active
from stayledger.functions.measures import total_revenue
from stayledger.operators.components import connected_components, with_component
from stayledger.operators.joins import skew_join
from stayledger.sources.scratch import materialize

ZOOM_LEVELS = (16, 64, 256, 1024)
STREET_ZOOM_LEVEL = 256


def listing_heat_map(
    gold: DataFrame, cells_per_degree: Sequence[int] = ZOOM_LEVELS
) -> DataFrame:
    """Aggregate total listings, unlicensed listings and estimated revenue by cell and zoom level."""
    zoom = col("cells_per_degree")
    return (
        gold.filter(has_valid_coordinates())
        .withColumn("cells_per_degree", explode(lit(list(cells_per_degree))))
        .groupBy(
            zoom,
            floor(col("latitude") * zoom).alias("cell_y"),
            floor(col("longitude") * zoom).alias("cell_x"),
        )
        .agg(
            count("*").alias("listings"),
            count_if(~is_active()).alias("inactive_listings"),
            total_revenue(),
        )
    )


def smoothed_heat_map(
    gold: DataFrame, cells_per_degree: int = STREET_ZOOM_LEVEL, radius: int = 3
) -> DataFrame:
    """Estimate total and unlicensed listing density using a quartic kernel (`radius` in cells)."""
    y = col("latitude") * cells_per_degree
    x = col("longitude") * cells_per_degree

    def explode_nearby_cells(position: Column) -> Column:
        return explode(sequence(floor(position) - radius, floor(position) + radius))

    dy = y - (col("cell_y") + 0.5)
    dx = x - (col("cell_x") + 0.5)
    squared_distance = dy * dy + dx * dx
    kernel_base = 1 - squared_distance / radius**2
    weight = kernel_base * kernel_base
    return (
        gold.filter(has_valid_coordinates())
        .withColumn("cell_y", explode_nearby_cells(y))
        .withColumn("cell_x", explode_nearby_cells(x))
        .filter(squared_distance < radius**2)
        .groupBy("cell_y", "cell_x")
        .agg(
            count("*").alias("nearby_listings"),
            F.sum(weight).alias("density"),
            F.sum(when(is_active(), 0.0).otherwise(weight)).alias("inactive_density"),
        )
    )


def unlicensed_hot_spots(
    gold: DataFrame, cells_per_degree: int = STREET_ZOOM_LEVEL, min_listings: int = 3
) -> DataFrame:
    """Cluster adjacent cells with at least `min_listings` unlicensed listings each into hot spots.

    A hot spot is identified by its southernmost, then westernmost cell.
    """
    # Cell ids are row-major, with a padding column so adjacency does not wrap between rows.
    y_offset = 90 * cells_per_degree
    x_offset = 180 * cells_per_degree
    width = 2 * x_offset + 2
    cell_id = (col("cell_y") + y_offset) * width + col("cell_x") + x_offset
    dense_cells = materialize(
        listing_heat_map(gold, [cells_per_degree])
        .filter(col("inactive_listings") >= min_listings)
        .select(cell_id.alias("cell"), "cell_y", "cell_x", "inactive_listings")
    )
    forward_neighbours = array(
        *(col("cell") + offset for offset in (1, width - 1, width, width + 1))
    )
    edges = dense_cells.select(
        "cell", explode(forward_neighbours).alias("touching")
    ).join(dense_cells.select(col("cell").alias("touching")), "touching", "left_semi")
    members = with_component(
        dense_cells, "cell", connected_components(edges, "cell", "touching")
    )
    hot_spots = members.groupBy("component").agg(
        count("*").alias("spot_cells"),
        F.sum("inactive_listings").alias("spot_listings"),
    )
    return skew_join(members, hot_spots, ["component"]).selectExpr(
        "cell_y",
        "cell_x",
        "inactive_listings",
        f"component DIV {width} - {y_offset} AS spot_y",
        f"component % {width} - {x_offset} AS spot_x",
        "spot_cells",
        "spot_listings",
    )
