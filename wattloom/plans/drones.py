"""Plans that prepare drone inspections of the grid assets.

An asset has a location if its latitude and longitude are plain decimals within the valid range. A map
service response is valid if it is a single JSON object with a ``results`` array.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattloom.operators import airspace, zone_replies
from wattloom.session import new_scratch_path, spread
from wattloom.sources.datasets import read_table
from wattloom.sources.tables import publish


def _read_points_and_features(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    points = airspace.parse_asset_points(read_table(spark, data_dir, "grid_assets"))
    return points, read_table(spark, data_dir, "map_features")


def drone_preflight_report(
    spark: SparkSession, data_dir: str, *, store: str | None = None
) -> DataFrame:
    """Publish the restrictions and population density at every asset, and quarantine invalid zones.

    Returns one row per asset, with a ``status`` of ``restricted``, ``clear`` or ``no_location``.
    """
    store = store or new_scratch_path(spark)
    points, features = _read_points_and_features(spark, data_dir)
    publish(airspace.get_invalid_zones(features), f"{store}/quarantined_zones")
    zones = airspace.get_valid_zones(features)
    cells = airspace.get_population_cells(features)
    return publish(
        airspace.preflight_report(points, zones, cells), f"{store}/preflight_report"
    )


def asset_restrictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every restriction zone that contains each asset.

    Zone boundaries are inclusive. An asset outside all zones gets a single row with null zone columns.
    """
    points, features = _read_points_and_features(spark, data_dir)
    return airspace.restrictions(points, airspace.get_valid_zones(features))


def asset_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the population density at and around each asset.

    A flight beyond visual line of sight may drift, so ``max_density_nearby`` covers the asset's grid cell and
    the eight adjacent cells.
    """
    points, features = _read_points_and_features(spark, data_dir)
    return airspace.population(points, airspace.get_population_cells(features))


def zone_responses_flatten(
    spark: SparkSession,
    data_dir: str,
    *,
    store: str | None = None,
    language: str = "en",
) -> DataFrame:
    """Publish the zones listed in the stored map responses, and quarantine invalid responses.

    Returns one row per response and zone, with altitude limits in metres and the notice period in hours.
    A response without zones produces one row at position 0.
    """
    store = store or new_scratch_path(spark)
    responses = read_table(spark, data_dir, "zone_responses")
    parsed_df = zone_replies.with_results(spread(responses))
    zones = publish(
        zone_replies.flatten_zones(parsed_df, language), f"{store}/reply_zones"
    )
    invalid_df = responses.join(
        zones.filter(col("position") <= 1), "response_id", "left_anti"
    )
    publish(invalid_df, f"{store}/quarantined_replies")
    return zones


def asset_permit_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight permit notice period and contact emails for each asset.

    Uses the longest notice period among the zones in the asset's latest valid response. If there is no
    valid response, all detail columns are null.
    """
    responses = zone_replies.with_results(
        spread(read_table(spark, data_dir, "zone_responses"))
    )
    return zone_replies.build_permit_notices(
        read_table(spark, data_dir, "grid_assets"), responses
    )


def asset_restriction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the drone restrictions added or lifted at each asset between consecutive map responses.

    Invalid responses are skipped and do not lift restrictions. Changes to a zone's attributes are not reported.
    """
    responses = zone_replies.with_results(
        spread(read_table(spark, data_dir, "zone_responses"))
    )
    return zone_replies.detect_restriction_changes(responses)
