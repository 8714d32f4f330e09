"""Exact geospatial neighbour searches that avoid all-pairs comparisons in dense areas.

Sites are indexed in a grid of cubic cells in Earth-centred coordinates, which needs no special handling of the poles or
the antimeridian. Each query point is first compared with the bounding boxes of nearby cells, and cells that can't
contain its nearest site are pruned. It is joined to a cell's sites only if the cell has at most
``spark.feedworks.cellCapacity`` of them. Denser cells are subdivided, and the search continues in their child cells.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedworks import session
from feedworks.functions.geo import (
    chord_km,
    great_circle_km,
    to_cartesian,
    is_valid_position,
)
from feedworks.operators.lookup import enrich
from feedworks.scratch import pin

_AXES = ("x", "y", "z")

# Each subdivision divides a cell's side length by 2 ** _SUBDIVISION_BITS.
_SUBDIVISION_BITS = 2

# Bounds are padded by this much so floating-point error can't exclude a site. Subdivision also stops at this size.
_TOLERANCE_KM = 1e-8


@dataclass(frozen=True)
class _Grid:
    """Spatial index holding each site's ``cell``, and each cell's bounding box and over-capacity flag."""

    side_km: float
    sites: DataFrame
    cells: DataFrame


def find_nearest_sites(
    queries: DataFrame, id_col: str, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Find the nearest site within ``radius_km`` of each query point. Unmatched query points are omitted.

    Both DataFrames have ``latitude`` and ``longitude``, and rows with invalid coordinates are ignored. ``sites`` has a
    ``site`` column, and ties resolve to its smallest value. Returns ``id_col``, ``site`` and ``distance_km``.
    """
    unique_sites = (
        sites.filter(is_valid_position())
        .groupBy(*_canonical_position())
        .agg(F.min("site").alias("site"))
    )
    grid = _build_grid(
        unique_sites.select("site", _point().alias("site_point")),
        _initial_cell_size_km(radius_km),
    )
    query_points = queries.filter(is_valid_position()).select(
        id_col, _point().alias("point")
    )
    pairs = _find_nearest_candidates(
        _find_candidate_cells(query_points, grid, radius_km), [id_col], grid, radius_km
    )
    nearest = pairs.groupBy(id_col).agg(
        F.min(F.struct("distance_km", "site")).alias("best")
    )
    return nearest.select(id_col, "best.site", "best.distance_km")


def link_within_radius(
    points: DataFrame, radius_km: float
) -> tuple[DataFrame, DataFrame]:
    """Build a connectivity graph of points within ``radius_km`` of each other, without enumerating all such pairs.

    Returns the points with valid coordinates, each assigned a ``node``, and the edges (``src``, ``dst``) between
    nodes. A node is a cell small enough that all its points are within the radius of each other. Two nodes share an
    edge if any point in one is within the radius of any point in the other.
    """
    side_km = _initial_cell_size_km(radius_km)
    points = pin(points.filter(is_valid_position()).withColumn("_point", _point()))
    grid = _build_grid(
        points.select(F.col("_point").alias("site_point")).distinct(), side_km
    )
    queries = grid.sites.select(
        _cell_node_id(F.col("cell")).alias("src"), F.col("site_point").alias("point")
    )
    candidates = _find_candidate_cells(queries, grid, radius_km).withColumn(
        "dst", _cell_node_id(F.col("cell"))
    )
    candidates = pin(candidates.filter(F.col("src") < F.col("dst")))

    guaranteed_edges = pin(
        candidates.filter(F.col("farthest") < chord_km(radius_km))
        .select("src", "dst")
        .distinct()
    )
    unresolved = enrich(
        candidates, guaranteed_edges.withColumn("linked", F.lit(True)), ["src", "dst"]
    ).filter(F.isnull("linked"))
    verified_edges = _find_nearest_candidates(
        unresolved, ["src", "dst", "point"], grid, radius_km
    ).select("src", "dst")
    members = points.withColumn(
        "node", _cell_node_id(_cell_index(F.col("_point"), side_km))
    ).drop("_point")
    return members, guaranteed_edges.unionByName(verified_edges)


def _initial_cell_size_km(radius_km: float) -> float:
    """Return a side length that keeps a cell's diagonal below the radius while its parent spans the search diameter."""
    return chord_km(radius_km) / 2


def _canonical_position() -> list[Column]:
    """Return latitude and longitude, normalised to a single representation at each pole and on the antimeridian."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    canonical = (
        F.when(F.abs(latitude) == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )
    return [latitude, canonical.alias("longitude")]


def _point() -> Column:
    return to_cartesian(*_canonical_position())


def _cell_index(point: Column, side_km: float) -> Column:
    return F.struct(*[F.floor(point[axis] / side_km).alias(axis) for axis in _AXES])


def _cell_node_id(cell: Column) -> Column:
    return F.concat_ws(",", *[cell[axis] for axis in _AXES])


def _build_grid(sites: DataFrame, side_km: float) -> _Grid:
    point = F.col("site_point")
    sites = pin(sites.withColumn("cell", _cell_index(point, side_km)))
    cells = sites.groupBy("cell").agg(
        F.count("*").alias("population"),
        F.struct(*[F.min(point[axis]).alias(axis) for axis in _AXES]).alias("low"),
        F.struct(*[F.max(point[axis]).alias(axis) for axis in _AXES]).alias("high"),
    )
    capacity = session.limit(sites.sparkSession, session.CELL_CAPACITY)
    should_split = (F.col("population") > capacity) & F.lit(side_km > _TOLERANCE_KM)
    parent = F.struct(
        *[
            F.shiftright(F.col("cell")[axis], _SUBDIVISION_BITS).alias(axis)
            for axis in _AXES
        ]
    )
    return _Grid(
        side_km,
        sites,
        pin(
            cells.withColumns({"crowded": should_split, "parent": parent}).drop(
                "population"
            )
        ),
    )


def _find_candidate_cells(
    queries: DataFrame, grid: _Grid, radius_km: float
) -> DataFrame:
    """Join query points to cells within the radius, via the two parent cells per axis that the radius overlaps."""
    search_km = chord_km(radius_km) + _TOLERANCE_KM
    parent_km = grid.side_km * 2**_SUBDIVISION_BITS
    for axis in _AXES:
        centre = F.col("point")[axis]
        parent_range = F.sequence(
            F.floor((centre - search_km) / parent_km),
            F.floor((centre + search_km) / parent_km),
        )
        queries = queries.withColumn(axis, F.explode(parent_range))
    return _join_child_cells(
        queries.withColumn("parent", F.struct(*_AXES)).drop(*_AXES), grid, radius_km
    )


def _join_child_cells(queries: DataFrame, grid: _Grid, radius_km: float) -> DataFrame:
    """Join query points to the child cells of ``parent``, adding bounds on the chord distance to each cell's sites."""
    below = [F.col("low")[axis] - F.col("point")[axis] for axis in _AXES]
    above = [F.col("point")[axis] - F.col("high")[axis] for axis in _AXES]
    bounds = {
        "nearest": _vector_norm(
            [F.greatest(*gaps, F.lit(0.0)) for gaps in zip(below, above)]
        )
        - _TOLERANCE_KM,
        "farthest": _vector_norm([F.least(*gaps) for gaps in zip(below, above)])
        + _TOLERANCE_KM,
    }
    joined = enrich(queries, grid.cells, ["parent"], "inner").withColumns(bounds)
    return joined.filter(F.col("nearest") <= chord_km(radius_km)).drop(
        "parent", "low", "high"
    )


def _vector_norm(vector: Sequence[Column]) -> Column:
    return F.sqrt(sum(component * component for component in vector))


def _find_nearest_candidates(
    candidates: DataFrame, keys: Sequence[str], grid: _Grid, radius_km: float
) -> DataFrame:
    """Return each key's candidate sites within the radius, with ``distance_km``. The nearest is always included."""
    query_columns = list(dict.fromkeys([*keys, "point"]))
    matches = []
    while True:
        upper_bound = F.min("farthest").over(Window.partitionBy(*keys))
        candidates = pin(
            candidates.withColumn("bound", upper_bound).filter(
                F.col("nearest") <= F.col("bound")
            )
        )
        sparse = candidates.filter(~F.col("crowded")).select(*query_columns, "cell")
        matches.append(enrich(sparse, grid.sites, ["cell"], "inner"))
        dense = candidates.filter("crowded").select(
            *query_columns, F.col("cell").alias("parent")
        )
        if dense.isEmpty():
            break
        cells_to_split = pin(dense.select(F.col("parent").alias("cell")).distinct())
        grid = _build_grid(
            enrich(grid.sites, cells_to_split, ["cell"], "inner"),
            grid.side_km / 2**_SUBDIVISION_BITS,
        )
        candidates = _join_child_cells(dense, grid, radius_km)
    pairs = reduce(DataFrame.unionByName, matches)
    distances = pairs.withColumn(
        "distance_km", great_circle_km(F.col("point"), F.col("site_point"))
    )
    return distances.filter(F.col("distance_km") <= radius_km)
