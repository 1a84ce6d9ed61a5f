"""Parse stored map service responses, which list the restriction zones at an asset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    flatten,
    from_json,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    regexp_extract,
    size,
    sort_array,
    struct,
    transform,
    try_add,
    try_multiply,
    unix_micros,
    when,
)

from wattloom.functions.json_text import json_struct
from wattloom.functions.numbers import parse_number
from wattloom.functions.once import evaluate_once, let
from wattloom.operators.keyed import get_latest_by_key
from wattloom.operators.ordered import with_previous_value
from wattloom.operators.skew import with_hot_key_chunks
from wattloom.session import materialize

LANGUAGES = ("de", "fr", "it", "en")
# An ISO 8601 duration of whole days, whole hours or both.
_ISO_DURATION_PATTERN = r"\AP(?=.)(?:(\d+)D)?(?:T(\d+)H)?\z"


def duration_hours(text: Column) -> Column:
    """Convert a day/hour duration such as ``P5DT12H`` to hours. Return null for any other format."""
    parts = (regexp_extract(text, _ISO_DURATION_PATTERN, group) for group in (1, 2))
    days, hours = (concat(lit("0"), digits).try_cast("int") for digits in parts)
    return when(
        text.rlike(_ISO_DURATION_PATTERN), try_add(try_multiply(days, lit(24)), hours)
    )


def with_results(responses: DataFrame) -> DataFrame:
    """Add ``results`` as an array of JSON strings, or null if the body is not an object with that array.

    Entries are parsed individually downstream, so that a malformed entry does not invalidate the others.
    """
    return evaluate_once(
        responses,
        "results",
        json_struct(col("body"), "results ARRAY<STRING>")["results"],
    )


def _parse_entry(entry: Column, attributes_schema: str) -> Column:
    return from_json(entry, f"featureId STRING, attributes STRUCT<{attributes_schema}>")


def flatten_zones(parsed_df: DataFrame, language: str = "en") -> DataFrame:
    """Explode each valid response into one typed row per zone, or a single row at position 0 if it has none."""
    if language not in LANGUAGES:
        raise ValueError(
            f"the language must be one of {', '.join(LANGUAGES)}, not {language!r}"
        )
    attributes_schema = (
        f"zone_name_{language} STRING, zone_restriction_{language} STRING, auth_name_{language} ARRAY<STRING>, "
        "zone_restriction_id STRING, zone_reason_id STRING, "
        "air_vol_lower_limit STRING, air_vol_upper_limit STRING, auth_intervalbefore ARRAY<STRING>"
    )
    entries = parsed_df.filter(isnotnull("results")).select(
        "response_id", "asset_id", posexplode_outer("results").alias("index", "entry")
    )
    zone = col("entry.attributes")
    return evaluate_once(
        entries, "entry", _parse_entry(col("entry"), attributes_schema)
    ).select(
        "response_id",
        "asset_id",
        coalesce(col("index") + 1, lit(0)).alias("position"),
        col("entry.featureId").try_cast("long").alias("feature_id"),
        zone[f"zone_name_{language}"].alias("zone_name"),
        zone["zone_restriction_id"].alias("restriction_id"),
        zone["zone_reason_id"].alias("reason_id"),
        zone[f"zone_restriction_{language}"].alias("restriction"),
        get(zone[f"auth_name_{language}"], 0).alias("authority"),
        parse_number(zone["air_vol_lower_limit"]).alias("lower_limit_m"),
        parse_number(zone["air_vol_upper_limit"]).alias("upper_limit_m"),
        duration_hours(get(zone["auth_intervalbefore"], 0)).alias("notice_hours"),
    )


def build_permit_notices(assets: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return the zone count, longest notice period and contact emails from each asset's latest valid response."""
    attributes_schema = "auth_intervalbefore ARRAY<STRING>, auth_email ARRAY<STRING>"
    entries = transform("results", lambda entry: _parse_entry(entry, attributes_schema))

    def get_distinct_non_null(values: Column) -> Column:
        return array_distinct(array_compact(values))

    def get_attribute_values(attribute: str) -> Column:
        return get_distinct_non_null(
            flatten(array_compact(f"entries.attributes.{attribute}"))
        )

    summaries = evaluate_once(
        parsed_df.filter(isnotnull("results")), "entries", entries
    ).select(
        "asset_id",
        "fetched_at",
        "response_id",
        size(get_distinct_non_null(col("entries.featureId")))
        .cast("long")
        .alias("zones"),
        array_max(
            transform(get_attribute_values("auth_intervalbefore"), duration_hours)
        ).alias("notice_hours"),
        array_join(sort_array(get_attribute_values("auth_email")), ",").alias("emails"),
    )
    latest_df = get_latest_by_key(
        summaries, ["asset_id"], ["fetched_at", "response_id"]
    ).drop("fetched_at")
    return assets.select("asset_id").join(latest_df, "asset_id", "left")


def detect_restriction_changes(parsed_df: DataFrame) -> DataFrame:
    """Find the zones ``added`` or ``lifted`` between an asset's consecutive valid responses.

    All zones in the first response count as added. Ties on fetch time keep the highest ``response_id``.
    """

    def parse_zone(text: Column) -> Column:
        return let(
            _parse_entry(text, "zone_restriction_id STRING, zone_name_en STRING"),
            to_zone_struct,
        )

    def to_zone_struct(entry: Column) -> Column:
        fields = (
            entry["attributes"][name].alias(name)
            for name in ("zone_restriction_id", "zone_name_en")
        )
        return struct(entry["featureId"].try_cast("long").alias("id"), *fields)

    def diff_zones(zones: Column, other_zones: Column, change_type: str) -> Column:
        ids = array_compact(array_except(zones["id"], other_zones["id"]))
        first_entries = transform(
            ids, lambda x: element_at(zones, array_position(zones["id"], x).cast("int"))
        )
        return transform(
            first_entries, lambda entry: entry.withField("change", lit(change_type))
        )

    valid_df = parsed_df.filter(isnotnull("results")).select(
        "asset_id",
        "fetched_at",
        "response_id",
        transform("results", parse_zone).alias("zones"),
    )
    deduplicated_df = materialize(
        get_latest_by_key(valid_df, ["asset_id", "fetched_at"], ["response_id"])
    )
    chunked_df = with_hot_key_chunks(
        deduplicated_df, "asset_id", unix_micros("fetched_at"), "chunk"
    )
    response = struct("fetched_at", "zones")
    curr = col("zones")
    prev = coalesce("previous.zones", array())
    return (
        with_previous_value(
            chunked_df, "asset_id", "fetched_at", col("chunk"), response, "previous"
        )
        .withColumn(
            "zone",
            explode(
                concat(
                    diff_zones(curr, prev, "added"), diff_zones(prev, curr, "lifted")
                )
            ),
        )
        .selectExpr(
            "asset_id",
            "fetched_at",
            "zone.id AS feature_id",
            "zone.change",
            "previous.fetched_at AS previous_at",
            "zone.zone_restriction_id AS restriction_id",
            "zone.zone_name_en AS zone_name",
        )
    )
