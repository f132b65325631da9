"""Spatial aggregation, nearest-neighbour search and density clustering of ads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    isnotnull,
    lit,
    min_by,
    zeroifnull,
)

from wardbook.functions.geo import grid_cell, is_valid_point
from wardbook.operators.components import label_components
from wardbook.operators.joins import join_lookup
from wardbook.operators.nearest import find_nearest_neighbours
from wardbook.operators.ordering import max_per_key
from wardbook.operators.quantiles import exact_median
from wardbook.plans.market.offers import is_offer, unit_price
from wardbook.sources.scratch import checkpoint

CELL_KEYS = ["cell_y", "cell_x"]
# Cells per degree, giving cell sizes of about 14 km, 1.7 km and 220 m.
ZOOM_LEVELS = (8, 64, 512)
# Exceeds the number of cells around the globe at any zoom, so both cell indices can be packed into one id.
_ROW_STRIDE = 2**31


def get_geolocated_ads(raw: DataFrame) -> DataFrame:
    """Return each ad's latest offer with valid coordinates, adding its ``unit_price``."""
    offers = raw.filter(is_offer() & is_valid_point())
    latest = max_per_key(
        offers,
        ["ad_id"],
        ["list_time", "price", "size", "latitude", "longitude", "category"],
    )
    return latest.withColumn("unit_price", unit_price())


def build_price_grid(raw: DataFrame) -> DataFrame:
    """Compute the ad count and median unit price per zoom level, grid cell and category."""
    zoom = col("cells_per_degree")
    cells = (
        get_geolocated_ads(raw)
        .withColumn("cells_per_degree", explode(lit(list(ZOOM_LEVELS))))
        .withColumns(
            {
                "cell_y": grid_cell("latitude", zoom),
                "cell_x": grid_cell("longitude", zoom),
            }
        )
    )
    return exact_median(
        cells,
        ["cells_per_degree", *CELL_KEYS, "category"],
        "unit_price",
        "median_unit_price",
        count="ads",
    )


def find_comparables(raw: DataFrame, count: int = 5, radius_m: int = 1000) -> DataFrame:
    """Find each ad's exact nearest neighbours in the same category, breaking ties by lowest ad id."""
    points = get_geolocated_ads(raw).withColumnsRenamed(
        {"ad_id": "id", "category": "group", "unit_price": "value"}
    )
    neighbours = find_nearest_neighbours(points, count, radius_m)
    return neighbours.toDF(
        "ad_id",
        "comparable_rank",
        "comparable_ad_id",
        "distance_m",
        "comparable_unit_price",
    )


def find_dense_zones(
    raw: DataFrame,
    cells_per_degree: int = ZOOM_LEVELS[-1],
    min_density_ratio: float = 1.5,
) -> DataFrame:
    """Find cells with at least ``min_density_ratio`` times the mean ad count and group adjacent ones into zones."""
    cells = checkpoint(
        raw.filter(isnotnull("ad_id") & is_valid_point())
        .groupBy(
            grid_cell("latitude", cells_per_degree).alias("cell_y"),
            grid_cell("longitude", cells_per_degree).alias("cell_x"),
        )
        .agg(count_distinct("ad_id").alias("ads"))
    )
    cell_count, total_ads = cells.agg(F.count("*"), zeroifnull(F.sum("ads"))).first()
    dense_cells = cells.filter(
        col("ads") * float(cell_count) >= min_density_ratio * total_ads
    )
    dense_cells = dense_cells.withColumn(
        "cell", col("cell_y") * _ROW_STRIDE + col("cell_x")
    )

    # Adjacency is symmetric, so checking the eastern and three northern neighbours finds every edge.
    neighbours = array(
        *[
            col("cell") + offset
            for offset in (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)
        ]
    )
    edges = dense_cells.select(
        col("cell").alias("from_cell"), explode(neighbours).alias("cell")
    ).join(dense_cells, "cell", "semi")
    labelled = label_components(dense_cells, "cell", edges, "zone")
    zone_stats = labelled.groupBy("zone").agg(
        F.min("cell_y").alias("zone_y"),
        min_by("cell_x", "cell").alias("zone_x"),
        F.count("*").alias("zone_cells"),
        F.sum("ads").alias("zone_ads"),
    )
    return join_lookup(labelled, zone_stats, ["zone"]).drop("zone", "cell")
