"""Exact geospatial radius search and connected components, without an all-pairs comparison.

Locations are converted to *sites*: Earth-centred 3D Cartesian points, in kilometres. The chord
length between two sites increases with their great-circle distance, so a uniform grid of cubic
cells finds neighbours correctly, including at the poles and across the antimeridian.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_aggregate
from skyledger.session import shuffle_partitions
from skyledger.sources.scratch import materialize

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# A cell with more sites than this is split into 4 x 4 x 4 subcells. Subcells use a lower threshold,
# because every site in a dense cluster has to search each subcell that intersects its radius boundary.
_DENSITY_THRESHOLD = 64
_SPLIT_FACTOR = 4
# Cells at this depth are far smaller than a millimetre; sites that still share one are compared directly.
_MAX_DEPTH = 15
# Components are merged in tiles of 2**6 cells per side, then in tiles of 2**6 such tiles, and so on.
_TILE_BITS = 6


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are within their valid ranges."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def to_cartesian_site() -> Column:
    """Convert ``latitude`` and ``longitude`` to an Earth-centred ``(x, y, z)`` struct."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    axis_distance = EARTH_RADIUS_KM * F.cos(latitude)
    return F.struct(
        (axis_distance * F.cos(longitude)).alias("x"),
        (axis_distance * F.sin(longitude)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(latitude)).alias("z"),
    )


def _chord_length(distance_km: float) -> float:
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def _patch_key(depth: int, coords: list[Column]) -> Column:
    return F.struct(
        F.lit(depth).alias("depth"),
        *(coord.cast("double").alias(axis) for axis, coord in zip(AXES, coords)),
    )


def _grid_cell(
    depth: int, root_width: float, offsets: tuple[float, ...] = (0, 0, 0)
) -> Column:
    """Return the key of the cell containing ``site`` at ``depth``; cells at depth 0 are ``root_width`` wide."""
    width = root_width / _SPLIT_FACTOR**depth
    return _patch_key(
        depth,
        [
            F.expr(f"floor(site.{axis} / {width!r}D + {offset!r}D)")
            for axis, offset in zip(AXES, offsets)
        ],
    )


class Neighbourhoods(NamedTuple):
    """Radius search results, expressed as *patches*: single sites or grid cells of sites.

    ``reach`` maps each ``site`` to disjoint ``patch`` keys that together contain exactly the sites
    within the radius, including the site itself. It also has the bounding box of each patch's sites,
    in ``low_x`` to ``high_z``. ``members`` has a ``(site, patch)`` row for each site in a patch.
    """

    reach: DataFrame
    members: DataFrame


def _assign_patches(
    sites_df: DataFrame, depth: int, root_width: float, density_threshold: int
) -> DataFrame:
    """Assign each site its cell (``cube``) at ``depth`` and its ``patch``: a subcell if the cell is dense, else the site."""
    site_cells_df = sites_df.select("site", _grid_cell(depth, root_width).alias("cube"))
    cell_density_df = site_cells_df.groupBy("cube").agg(
        ((F.count("*") > density_threshold) & F.lit(depth < _MAX_DEPTH)).alias(
            "crowded"
        )
    )
    single_site_patch = _patch_key(-1, [F.col(f"site.{axis}") for axis in AXES])
    patch = F.when(F.col("crowded"), _grid_cell(depth + 1, root_width)).otherwise(
        single_site_patch
    )
    return materialize(
        join_aggregate(site_cells_df, cell_density_df, "cube").withColumn(
            "patch", patch
        )
    )


def _compute_patch_distances(
    probes_df: DataFrame, site_patches_df: DataFrame
) -> DataFrame:
    """Join each probe to the patches in its ``cube`` and add min and max squared distances to their bounding boxes."""
    bounding_boxes_df = site_patches_df.groupBy("cube", "patch").agg(
        *(F.min(f"site.{axis}").alias(f"low_{axis}") for axis in AXES),
        *(F.max(f"site.{axis}").alias(f"high_{axis}") for axis in AXES),
    )
    min_sq_distance_sql = " + ".join(
        f"pow(greatest(low_{a} - site.{a}, site.{a} - high_{a}, 0), 2)" for a in AXES
    )
    max_sq_distance_sql = " + ".join(
        f"pow(greatest(site.{a} - low_{a}, high_{a} - site.{a}), 2)" for a in AXES
    )
    candidates_df = probes_df.join(bounding_boxes_df, "cube").drop("cube")
    return candidates_df.withColumns(
        {
            "nearest": F.expr(min_sq_distance_sql),
            "farthest": F.expr(max_sq_distance_sql),
        }
    )


def find_neighbourhoods(
    sites_df: DataFrame, radius_km: float, density_threshold: int = _DENSITY_THRESHOLD
) -> Neighbourhoods:
    """Find the neighbours within ``radius_km`` of each distinct ``site``.

    A dense cell entirely within range counts as one patch, and one entirely out of range is pruned.
    Only cells that intersect the radius boundary are subdivided, so a dense cluster of n sites takes
    about n * sqrt(n) comparisons instead of n * n.
    """
    chord = _chord_length(radius_km)
    root_width = 2 * chord
    site_patches_df = _assign_patches(
        sites_df.select("site").distinct(), 0, root_width, density_threshold
    )
    # A sphere whose diameter equals the cell width intersects only the eight cells around the nearest corner.
    candidate_cells = [
        _grid_cell(0, root_width, offsets)
        for offsets in itertools.product((-0.5, 0.5), repeat=3)
    ]
    probes_df = site_patches_df.select(
        "site", F.explode(F.array_distinct(F.array(*candidate_cells))).alias("cube")
    )

    reach_dfs, member_dfs = [], []
    for depth in itertools.count(1):
        in_range_df = _compute_patch_distances(probes_df, site_patches_df).filter(
            F.col("nearest") <= chord**2
        )
        reach_dfs.append(in_range_df.filter(F.col("farthest") <= chord**2))
        member_dfs.append(site_patches_df.select("site", "patch"))
        dense_df = site_patches_df.filter("crowded")
        if dense_df.isEmpty():
            break
        boundary_df = in_range_df.filter(F.col("farthest") > chord**2).select(
            "site", F.col("patch").alias("cube")
        )
        # Each probe fans out to many patches, so the join needs more partitions than its input size suggests.
        probes_df = materialize(boundary_df).repartition(
            shuffle_partitions(sites_df.sparkSession), "site"
        )
        site_patches_df = _assign_patches(
            dense_df, depth, root_width, density_threshold // _SPLIT_FACTOR + 1
        )
    return Neighbourhoods(
        reduce(DataFrame.union, reach_dfs), reduce(DataFrame.union, member_dfs)
    )


def _find_tile_components(links: pa.Table) -> pa.Table:
    """Label each node in a tile's edge list with the lowest node ID in its connected component."""
    nodes, endpoints = np.unique(
        np.concatenate([links["one"], links["other"]]), return_inverse=True
    )
    src, dst = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return pa.table({"node": nodes, "root": nodes[root]})


class _GridCellEncoder:
    """Encode fixed-width grid cells as IDs by packing their three coordinates into 63 bits."""

    def __init__(self, width: float):
        self.width = width
        self.bits = math.ceil(math.log2(EARTH_RADIUS_KM / width + 1)) + 1
        if len(AXES) * self.bits > 63:
            raise ValueError(f"Cubes of {width} km are too many to number.")

    def at(self, prefix: str) -> Column:
        """Return the ID of the cell containing the point in the ``<prefix><axis>`` columns."""
        origin_offset = 2 ** (self.bits - 1)
        coords = [
            F.floor(F.col(prefix + axis) / self.width) + origin_offset for axis in AXES
        ]
        return sum(F.shiftleft(coord, i * self.bits) for i, coord in enumerate(coords))

    def tile(self, cell_id: Column, tile_bits: int) -> Column:
        """Return the ID of the tile containing the cell, for tiles ``2**tile_bits`` cells wide."""
        axis_mask = max(2**self.bits - 2**tile_bits, 0)
        return cell_id.bitwiseAND(
            sum(axis_mask << (i * self.bits) for i in range(len(AXES)))
        )


def assign_connected_areas(
    locations_df: DataFrame,
    radius_km: float,
    density_threshold: int = _DENSITY_THRESHOLD,
) -> DataFrame:
    """Add each location's connected component ID as ``area``, linking sites within ``radius_km`` of each other.

    All sites in a cell half as wide as the radius are connected, so these cells are the graph's nodes.
    Each task finds the components of one tile; the remaining cross-tile edges are resolved in
    progressively larger tiles. The number of passes and the task size depend only on the radius,
    not on the number of locations or the diameter of the graph.
    """
    encoder = _GridCellEncoder(2 * _chord_length(radius_km) / _SPLIT_FACTOR)
    reach_df = find_neighbourhoods(locations_df, radius_km, density_threshold).reach
    edges_df = reach_df.select(
        encoder.at("site.").alias("one"), encoder.at("low_").alias("other")
    )
    locations_df = locations_df.withColumn("area", encoder.at("site."))
    for tile_bits in range(_TILE_BITS, encoder.bits + _TILE_BITS, _TILE_BITS):
        tiled_edges_df = (
            edges_df.filter("one < other")
            .distinct()
            .withColumn("tile", encoder.tile(F.col("one"), tile_bits))
        )
        roots_df = materialize(
            tiled_edges_df.groupBy("tile").applyInArrow(
                _find_tile_components, "node bigint, root bigint"
            )
        )
        min_roots_df = roots_df.groupBy("node").agg(F.min("root").alias("lowest"))
        # A node on a tile boundary has one root per tile; link those roots so the next pass merges them.
        edges_df = roots_df.join(min_roots_df, "node").selectExpr(
            "lowest AS one", "root AS other"
        )
        locations_df = join_aggregate(
            locations_df, min_roots_df.withColumnRenamed("node", "area"), "area", "left"
        )
        locations_df = locations_df.withColumn(
            "area", F.coalesce("lowest", "area")
        ).drop("lowest")
    return locations_df
