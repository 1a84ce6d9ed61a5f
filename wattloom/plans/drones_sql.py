"""DuckDB reference queries for the drone inspection plans."""

from wattloom.plans.common_sql import try_parse_json_object, try_parse_decimal

_POINTS_CTE = f"""
points AS (
    SELECT asset_id, located, if(located, lon, NULL) AS x, if(located, lat, NULL) AS y,
           floor(64 * x)::BIGINT AS cell_x, floor(64 * y)::BIGINT AS cell_y
    FROM (
        SELECT asset_id, {try_parse_decimal("longitude")} AS lon, {try_parse_decimal("latitude")} AS lat,
               coalesce(abs(lon) <= 180 AND abs(lat) <= 90, false) AS located
        FROM grid_assets
    )
),
cells AS (
    SELECT cell_x, cell_y, density FROM map_features WHERE layer = 'population'
    QUALIFY feature_id = max(feature_id) OVER (PARTITION BY cell_x, cell_y)
)"""

_POINTS_IN_ZONES_CTE = f"""{_POINTS_CTE},
zones AS (
    SELECT feature_id, restriction_id, if(ring[1] = ring[-1], ring, list_append(ring, ring[1])) AS closed,
           [point.x FOR point IN ring] AS xs, [point.y FOR point IN ring] AS ys
    FROM map_features
    WHERE layer = 'restriction' AND len(closed) >= 3 AND list_count(xs) = len(ring) AND list_count(ys) = len(ring)
),
edges AS (
    SELECT asset_id, x, y, feature_id, restriction_id, unnest(closed[:-2]) AS a, unnest(closed[2:]) AS b
    FROM points JOIN zones ON x BETWEEN list_min(xs) AND list_max(xs) AND y BETWEEN list_min(ys) AND list_max(ys)
),
contained AS (
    SELECT asset_id, feature_id, restriction_id FROM edges GROUP BY ALL
    HAVING count(*) FILTER ((a.y > y) != (b.y > y) AND x < a.x + (b.x - a.x) * (y - a.y) / (b.y - a.y)) % 2 = 1
        OR bool_or(
            abs((b.x - a.x) * (y - a.y) - (b.y - a.y) * (x - a.x)) <= 1e-12 * sqrt((b.x - a.x) ** 2 + (b.y - a.y) ** 2)
            AND (x - a.x) * (x - b.x) <= 0 AND (y - a.y) * (y - b.y) <= 0
        )
)"""

_RESPONSES_CTE = f"""
replies AS (
    SELECT response_id, asset_id, fetched_at, json_extract(doc, '$.results[*]') AS results
    FROM (SELECT *, {try_parse_json_object("body")} AS doc FROM zone_responses) WHERE json_type(doc, '$.results') = 'ARRAY'
)"""


def _parse_duration_hours(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, 'P\d+D|P(\d+D)?T\d+H') THEN
        24 * coalesce(try_cast(regexp_extract({text}, '(\d+)D', 1) AS INT), 0)
        + coalesce(try_cast(regexp_extract({text}, '(\d+)H', 1) AS INT), 0) END"""


DRONE_PREFLIGHT_REPORT = f"""
WITH {_POINTS_IN_ZONES_CTE}
SELECT asset_id,
       CASE WHEN NOT bool_or(located) THEN 'no_location' WHEN count(feature_id) > 0 THEN 'restricted' ELSE 'clear' END
           AS status,
       count(feature_id) AS zones,
       coalesce(string_agg(DISTINCT restriction_id, ',' ORDER BY restriction_id), '') AS restrictions, density
FROM points LEFT JOIN contained USING (asset_id) LEFT JOIN cells USING (cell_x, cell_y) GROUP BY asset_id, density
"""

ASSET_RESTRICTIONS = f"""
WITH {_POINTS_IN_ZONES_CTE} SELECT asset_id, feature_id, restriction_id, located FROM points LEFT JOIN contained USING (asset_id)
"""

ASSET_POPULATION = f"""
WITH {_POINTS_CTE}
SELECT asset_id, p.cell_x, p.cell_y, max(c.density) FILTER (c.cell_x = p.cell_x AND c.cell_y = p.cell_y) AS density,
       max(c.density) AS max_density_nearby
FROM points p LEFT JOIN cells c
    ON c.cell_x BETWEEN p.cell_x - 1 AND p.cell_x + 1 AND c.cell_y BETWEEN p.cell_y - 1 AND p.cell_y + 1
GROUP BY ALL
"""

ZONE_RESPONSES_FLATTEN = f"""
WITH {_RESPONSES_CTE},
entries AS (
    SELECT *, results[position] -> 'attributes' AS zone
    FROM (SELECT *, unnest(generate_series(least(1, len(results)), len(results)))::INT AS position FROM replies)
)
SELECT response_id, asset_id, position, try_cast(results[position] ->> 'featureId' AS BIGINT) AS feature_id,
       zone ->> 'zone_name_en' AS zone_name, zone ->> 'zone_restriction_id' AS restriction_id,
       zone ->> 'zone_reason_id' AS reason_id, zone ->> 'zone_restriction_en' AS restriction,
       zone ->> '$.auth_name_en[0]' AS authority,
       try_cast(zone ->> 'air_vol_lower_limit' AS DOUBLE) AS lower_limit_m,
       try_cast(zone ->> 'air_vol_upper_limit' AS DOUBLE) AS upper_limit_m,
       {_parse_duration_hours("(zone ->> '$.auth_intervalbefore[0]')")} AS notice_hours
FROM entries
"""

ASSET_PERMIT_NOTICE = f"""
WITH {_RESPONSES_CTE},
latest AS (
    SELECT asset_id, response_id, [entry ->> 'featureId' FOR entry IN results] AS features,
           flatten([entry ->> '$.attributes.auth_intervalbefore[*]' FOR entry IN results]) AS periods,
           flatten([entry ->> '$.attributes.auth_email[*]' FOR entry IN results]) AS addresses
    FROM replies QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY fetched_at DESC, response_id DESC) = 1
),
notices AS (
    SELECT asset_id, response_id, len(list_distinct(features)) AS zones,
           list_max([{_parse_duration_hours("period")} FOR period IN periods]) AS notice_hours,
           coalesce(array_to_string(list_sort(list_distinct(addresses)), ','), '') AS emails
    FROM latest
)
SELECT * FROM (SELECT asset_id FROM grid_assets) LEFT JOIN notices USING (asset_id)
"""

ASSET_RESTRICTION_CHANGES = f"""
WITH {_RESPONSES_CTE},
counted AS (SELECT * FROM replies QUALIFY response_id = max(response_id) OVER (PARTITION BY asset_id, fetched_at)),
steps AS (
    SELECT asset_id, fetched_at, lag(fetched_at) OVER (PARTITION BY asset_id ORDER BY fetched_at) AS previous_at
    FROM counted
),
named AS (
    SELECT asset_id, fetched_at AS seen_at, try_cast(entry ->> 'featureId' AS BIGINT) AS feature_id, entry
    FROM (SELECT *, unnest(results) AS entry, generate_subscripts(results, 1) AS place FROM counted)
    WHERE feature_id IS NOT NULL QUALIFY place = min(place) OVER (PARTITION BY response_id, feature_id)
)
SELECT asset_id, fetched_at, feature_id, if(seen_at = fetched_at, 'added', 'lifted') AS change, previous_at,
       entry ->> '$.attributes.zone_restriction_id' AS restriction_id,
       entry ->> '$.attributes.zone_name_en' AS zone_name
FROM steps JOIN named USING (asset_id) WHERE seen_at IN (fetched_at, previous_at)
QUALIFY count(*) OVER (PARTITION BY asset_id, fetched_at, feature_id) = 1
"""
