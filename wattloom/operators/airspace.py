"""Drone restriction zones and population density at asset locations. x is longitude and y is latitude."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    ceil,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    max_by,
    sequence,
    size,
    sort_array,
    try_add,
    when,
)

from wattloom.functions.geometry import close_ring, covers, is_valid_ring, ring_edges
from wattloom.functions.numbers import parse_plain_decimal
from wattloom.operators.skew import join_lookup
from wattloom.session import materialize

CELLS_PER_DEGREE = 64
_COORDINATE_LIMITS = {"x": 180.0, "y": 90.0}


def parse_asset_points(assets: DataFrame) -> DataFrame:
    """Return ``asset_id``, ``x`` and ``y``. Both coordinates are null unless both are plain decimals within range."""
    x = parse_plain_decimal(col("longitude"))
    y = parse_plain_decimal(col("latitude"))
    in_range = (F.abs(x) <= _COORDINATE_LIMITS["x"]) & (
        F.abs(y) <= _COORDINATE_LIMITS["y"]
    )
    return assets.select(
        "asset_id", when(in_range, x).alias("x"), when(in_range, y).alias("y")
    )


def _close_zone_rings(features: DataFrame) -> DataFrame:
    zones = features.filter(col("layer") == "restriction")
    return zones.select(
        "feature_id", "restriction_id", close_ring(col("ring")).alias("ring")
    )


def get_valid_zones(features: DataFrame) -> DataFrame:
    """Return the restriction features that have valid geometry, with their ``ring`` closed."""
    return _close_zone_rings(features).filter(is_valid_ring(col("ring")))


def get_invalid_zones(features: DataFrame) -> DataFrame:
    """Return the restriction features whose geometry must be repaired before assets can be checked against it."""
    return _close_zone_rings(features).filter(~is_valid_ring(col("ring")))


def _tile(coordinate: Column) -> Column:
    return floor(coordinate / col("tile_size"))


def _tile_zones(zones: DataFrame) -> DataFrame:
    """Split each zone's bounding box into square tiles, each with the edges an eastward ray can intersect.

    The tile size is a power of four chosen per zone: a few tiles across for a polygon with few vertices and
    up to 64 for a detailed one. The spatial index scales with the number of zones, not their area.
    """
    bounds = {
        f"{axis}_{name}": greatest(
            least(bound_fn(f"ring.{axis}"), lit(limit)), lit(-limit)
        )
        for axis, limit in _COORDINATE_LIMITS.items()
        for name, bound_fn in (("min", array_min), ("max", array_max))
    }
    extent = expr("greatest(x_max - x_min, y_max - y_min, 1e-3)")
    tiles_across = least(greatest(size("ring") / 4, lit(8)), lit(64))

    def explode_tiles(axis: str) -> Column:
        return explode(sequence(_tile(col(f"{axis}_min")), _tile(col(f"{axis}_max"))))

    def intersects_tile_row(edge: Column) -> Column:
        return col("tile_y").between(
            _tile(least(edge.y1, edge.y2)), _tile(greatest(edge.y1, edge.y2))
        )

    return (
        zones.withColumns({**bounds, "edges": ring_edges(col("ring"))})
        .withColumn("tile_size", F.pow(4.0, ceil(log(4.0, extent / tiles_across))))
        .withColumn("tile_y", explode_tiles("y"))
        .withColumn("edges", F.filter("edges", intersects_tile_row))
        .withColumn("tile_x", explode_tiles("x"))
        .withColumn(
            "edges",
            F.filter(
                "edges", lambda edge: _tile(greatest(edge.x1, edge.x2)) >= col("tile_x")
            ),
        )
        .select(
            "tile_size", "tile_x", "tile_y", "feature_id", "restriction_id", "edges"
        )
    )


def join_points_to_zones(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per point and containing zone, boundary included, using an equi-join on tiles."""
    tiles = materialize(_tile_zones(zones))
    tiled_points = (
        points.filter(isnotnull("x"))
        .withColumn("tile_size", tiles.agg(collect_set("tile_size")).scalar())
        .withColumn("tile_size", explode_outer("tile_size"))
        .withColumns({"tile_x": _tile(col("x")), "tile_y": _tile(col("y"))})
    )
    return (
        join_lookup(
            tiled_points,
            tiles.filter(size("edges") > 0),
            ["tile_x", "tile_y", "tile_size"],
        )
        .filter(covers(col("edges"), col("x"), col("y")))
        .select("asset_id", "feature_id", "restriction_id")
    )


def restrictions(points: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the zones that contain each asset. An unmatched asset gets one row with null zone columns."""
    return points.join(join_points_to_zones(points, zones), "asset_id", "left").select(
        "asset_id", "feature_id", "restriction_id", isnotnull("x").alias("located")
    )


def get_population_cells(features: DataFrame) -> DataFrame:
    """Return the population density of each grid cell, keeping the highest ``feature_id`` among duplicates."""
    cells = features.filter(col("layer") == "population")
    return cells.groupBy("cell_x", "cell_y").agg(
        max_by("density", "feature_id").alias("density")
    )


def _join_points_to_cells(points: DataFrame, cells: DataFrame) -> DataFrame:
    indexed_points = points.withColumns(
        {f"cell_{axis}": floor(col(axis) * CELLS_PER_DEGREE) for axis in "xy"}
    )
    return join_lookup(indexed_points, materialize(cells), ["cell_x", "cell_y"], "left")


def population(points: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the density of each asset's cell and the maximum density in its 3x3 neighbourhood."""
    offsets = explode(lit([-1, 0, 1]))
    neighbourhoods = (
        cells.withColumn("dx", offsets)
        .withColumn("dy", offsets)
        .groupBy(
            try_add("cell_x", "dx").alias("cell_x"),
            try_add("cell_y", "dy").alias("cell_y"),
        )
        .agg(
            F.max(when(expr("dx = 0 AND dy = 0"), col("density"))).alias("density"),
            F.max("density").alias("max_density_nearby"),
        )
    )
    return _join_points_to_cells(points, neighbourhoods).select(
        "asset_id", *neighbourhoods.columns
    )


def preflight_report(
    points: DataFrame, zones: DataFrame, cells: DataFrame
) -> DataFrame:
    """Report each asset's flight status, applicable restrictions and population density."""
    restricted = (
        join_points_to_zones(points, zones)
        .groupBy("asset_id")
        .agg(
            count("*").alias("zones"),
            array_join(sort_array(collect_set("restriction_id")), ",").alias(
                "restrictions"
            ),
        )
    )
    status = (
        when(isnull("x"), "no_location")
        .when(col("zones") > 0, "restricted")
        .otherwise("clear")
    )
    return (
        _join_points_to_cells(points, cells)
        .join(restricted, "asset_id", "left")
        .fillna({"zones": 0, "restrictions": ""})
        .select("asset_id", status.alias("status"), "zones", "restrictions", "density")
    )
