"""Test radius search and connected components against a brute-force pairwise comparison."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators.proximity import (
    assign_connected_areas,
    find_neighbourhoods,
    to_cartesian_site,
)
from skyledger.reports.neighbours import city_clusters
from skyledger.schemas import CITY_DIMENSION
from tests.support import make_df, tuples


def make_cities_df(spark, coordinates):
    rows = [
        {"city_id": n, "longitude": float(lon), "latitude": float(lat)}
        for n, (lon, lat) in enumerate(coordinates)
    ]
    return make_df(spark, CITY_DIMENSION, rows).withColumn("site", to_cartesian_site())


def compute_haversine_matrix(coordinates: np.ndarray) -> np.ndarray:
    lon, lat = np.radians(coordinates).T
    lon_term = (
        np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(np.clip(np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term, 0, 1))
        )
    )


@pytest.fixture(scope="module")
def places() -> np.ndarray:
    rng = np.random.default_rng(3)
    dense_points = rng.normal([12, 48], 0.2, (250, 2))
    antimeridian_points = rng.normal([180, -17], 0.7, (120, 2))
    polar_points = np.column_stack(
        [rng.uniform(-180, 180, 120), rng.uniform(88.8, 90, 120)]
    )
    points = np.vstack(
        [dense_points, dense_points[:30], antimeridian_points, polar_points]
    )
    return np.column_stack([(points[:, 0] + 180) % 360 - 180, points[:, 1]])


@pytest.mark.parametrize("crowd", [4, 1000])
def test_radius_search_returns_each_neighbour_exactly_once(spark, places, crowd):
    cities_df = make_cities_df(spark, places)
    neighbourhoods = find_neighbourhoods(cities_df, 30, crowd)
    neighbours_df = cities_df.join(neighbourhoods.members, "site").select(
        "patch", F.col("city_id").alias("other")
    )
    pairs_df = (
        cities_df.join(neighbourhoods.reach, "site")
        .join(neighbours_df, "patch")
        .select("city_id", "other")
    )
    assert sorted(tuples(pairs_df)) == sorted(
        map(tuple, np.argwhere(compute_haversine_matrix(places) <= 30).tolist())
    )


@pytest.mark.parametrize("radius_km, crowd", [(20, 4), (3, 1000)])
def test_areas_match_connected_components(spark, places, radius_km, crowd):
    adjacency = compute_haversine_matrix(places) <= radius_km
    labels = np.arange(len(places))
    while (
        (next_labels := np.where(adjacency, labels, len(places)).min(axis=1)) != labels
    ).any():
        labels = next_labels
    area_by_city = dict(
        tuples(
            assign_connected_areas(
                make_cities_df(spark, places), radius_km, crowd
            ).select("city_id", "area")
        )
    )
    min_city_by_area = {
        area: city for city, area in sorted(area_by_city.items(), reverse=True)
    }
    assert [
        min_city_by_area[area_by_city[city]] for city in range(len(places))
    ] == labels.tolist()


def test_city_chain_spanning_all_longitudes_forms_one_cluster(spark):
    longitudes = np.random.default_rng(1).permutation(np.arange(-180, 180, 0.12))
    clusters_df = city_clusters(
        make_cities_df(
            spark, [(lon, 30 * np.sin(np.radians(lon))) for lon in longitudes]
        )
    )
    assert tuples(clusters_df.select("cluster_id", "cluster_size").distinct()) == [
        (0, len(longitudes))
    ]


def test_dense_region_avoids_pairwise_comparison(spark):
    dense_points = np.random.default_rng(2).normal([12, 48], 0.01, (4000, 2))
    assert find_neighbourhoods(
        make_cities_df(spark, dense_points), 50
    ).reach.count() < 100 * len(dense_points)
