import json
import math

import pytest

from tests.support import assert_rows, at, collect_sorted_rows, table
from wattloom.operators import airspace, zone_replies


def points(spark, coordinates):
    assets = [(f"{x} {y}", str(y), str(x), None) for x, y in coordinates]
    return airspace.parse_asset_points(table(spark, "grid_assets", assets))


def make_map_features(spark, rings):
    features = [
        (n, "restriction", "R", ring, None, None, None) for n, ring in enumerate(rings)
    ]
    return table(spark, "map_features", features)


def zones(spark, rings):
    return airspace.get_valid_zones(make_map_features(spark, rings))


def test_spatial_join_matches_interior_and_boundary_points_for_any_zone_size_and_winding_order(
    spark,
):
    radii = [0.125, 1.0, 2.5, 400.0]
    diamonds = [[(r, 0.0), (0.0, r), (-r, 0.0), (0.0, -r)] for r in radii]
    rings = [*diamonds, *([*reversed(ring), ring[-1]] for ring in diamonds)]
    grid_points = [(x / 8, y / 8) for x in range(-24, 25) for y in range(-24, 25)]
    expected = [
        (f"{x} {y}", n, "R")
        for x, y in grid_points
        for n, r in enumerate(radii * 2)
        if abs(x) + abs(y) <= r
    ]
    assert_rows(
        airspace.join_points_to_zones(points(spark, grid_points), zones(spark, rings)),
        expected,
    )


def test_many_vertex_concave_and_self_intersecting_polygons_follow_even_odd_rule(spark):
    circle = [
        (2 * math.cos(n * math.tau / 1500), 2 * math.sin(n * math.tau / 1500))
        for n in range(1500)
    ]
    star = [circle[n * 600 % 1500] for n in range(5)]
    concave = [(-3.0, -1.0), (3.0, -1.0), (3.0, 1.0), (0.0, -0.5), (-3.0, 1.0)]
    matches_df = airspace.join_points_to_zones(
        points(spark, [(0, 0), (1.5, 0), (2.01, 0)]),
        zones(spark, [circle, star, concave]),
    )
    assert collect_sorted_rows(matches_df, "asset_id", "feature_id") == [
        ("0 0", 0),
        *(("1.5 0", n) for n in range(3)),
        ("2.01 0", 2),
    ]


def test_invalid_polygons_and_coordinates_produce_no_matches(spark):
    square = [(-1.0, -1.0), (1.0, -1.0), (1.0, 1.0), (-1.0, 1.0)]
    invalid_rings = [
        None,
        [],
        [(0.0, 0.0)],
        [*square, None],
        [*square, (None, 0.0)],
        [*square, (math.nan, 0.0)],
    ]
    assert airspace.get_invalid_zones(
        make_map_features(spark, [square, *invalid_rings])
    ).count() == len(invalid_rings)
    restrictions_df = airspace.restrictions(
        points(spark, [(0, 0), ("0,5", 0), (0, 91), ("1e0", 0)]),
        zones(spark, invalid_rings),
    )
    assert collect_sorted_rows(restrictions_df, "feature_id", "located") == [
        (None, False)
    ] * 3 + [(None, True)]


def test_population_cell_includes_western_edge_and_uses_latest_density_even_if_null(
    spark,
):
    cell_rows = [(1, -1, 0, 5.0), (2, 0, 0, 99.0), (3, 0, 0, None), (4, 1, 1, 7.0)]
    features = [(n, "population", None, None, *cell) for n, *cell in cell_rows]
    cells_df = airspace.get_population_cells(table(spark, "map_features", features))
    population_df = airspace.population(
        points(spark, [(0, 0), (-0.001, 0), (9, 9)]), cells_df
    ).drop("asset_id")
    assert_rows(
        population_df, [(0, 0, None, 7.0), (-1, 0, 5.0, 5.0), (576, 576, None, None)]
    )


def zone(feature_id, **attributes):
    return {"featureId": feature_id, "attributes": attributes}


def replies(spark, bodies):
    texts = [
        body if isinstance(body, str | None) else json.dumps({"results": body})
        for body in bodies
    ]
    return zone_replies.with_results(
        table(
            spark,
            "zone_responses",
            [(n, "a", at(n), text) for n, text in enumerate(texts)],
        )
    )


def test_responses_are_flattened_in_requested_language_despite_malformed_entries(spark):
    airfield = zone(
        7, zone_name_en="Field", zone_name_fr="Champ", air_vol_lower_limit="9.5"
    )
    entries = [airfield, 3, zone(8, auth_name_fr=1)]
    # The last four response bodies simulate service failures.
    parsed_df = replies(
        spark, [entries, [], None, "<html>", '{"results": {}}', '{"results": []} x']
    )
    flattened_df = zone_replies.flatten_zones(parsed_df, "fr")
    assert_rows(
        flattened_df.select(
            "response_id", "position", "feature_id", "zone_name", "lower_limit_m"
        ),
        [
            (0, 1, 7, "Champ", 9.5),
            (0, 2, None, None, None),
            (0, 3, 8, None, None),
            (1, 0, None, None, None),
        ],
    )
    with pytest.raises(ValueError):
        zone_replies.flatten_zones(parsed_df, "es")


def test_longest_notice_period_comes_from_latest_valid_response(spark):
    periods = ["P5DT12H", "PT36H", "P", "P9DT", "P9W", "P9.5D", "on request", None]
    latest_entries = [
        zone(1, auth_intervalbefore=periods, auth_email=["b", None]),
        zone(1, auth_email=["a", "b"]),
        zone(2),
    ]
    assets_df = table(
        spark, "grid_assets", [(asset_id, None, None, None) for asset_id in "ab"]
    )
    notices_df = zone_replies.build_permit_notices(
        assets_df, replies(spark, [[zone(9)], latest_entries, None])
    )
    assert_rows(notices_df, [("a", 1, 2, 132, "a,b"), ("b", None, None, None, None)])


def test_restriction_changes_are_detected_between_valid_responses_only(spark):
    def make_body(*zone_specs):
        entries = [
            {"featureId": feature_id, "attributes": {"zone_name_en": name}}
            for feature_id, name in zone_specs
        ]
        return json.dumps({"results": entries})

    bodies = [
        (0, make_body((1, "first"), (1, "twice"), (None, "no id"))),
        (1, "<html>"),
        (2, make_body((9, "outranked"))),
        (2, '{"results": [{"featureId": 1}, {"featureId": 2}]}'),
        (3, make_body()),
    ]
    responses_df = table(
        spark,
        "zone_responses",
        [(n, "a", at(second), text) for n, (second, text) in enumerate(bodies)],
    )
    assert_rows(
        zone_replies.detect_restriction_changes(
            zone_replies.with_results(responses_df)
        ).drop("asset_id", "restriction_id"),
        [(at(0), 1, "added", None, "first"), (at(2), 2, "added", at(0), None)]
        + [(at(3), feature_id, "lifted", at(2), None) for feature_id in (1, 2)],
    )
