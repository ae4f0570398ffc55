"""Count geographic points within a radius of each point, without a pairwise self-join."""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covercast.operators.joins import join_dimension
from covercast.sources.scratch import materialize

EARTH_RADIUS_KM = 6371.0

_AXES = ("x", "y", "z")
# Each refinement splits a cell into this many parts per axis, down to the minimum cell size.
_SUBDIVISIONS = 4
_MIN_CELL_SIZE = 1e-15


def count_nearby(points: DataFrame, group: str, radius_km: float) -> DataFrame:
    """Count same-group points within ``radius_km`` of each location, including its own points.

    Returns a ``nearby`` count per ``group``, ``latitude`` and ``longitude``.

    Points on the unit sphere are binned into a 3D grid, which avoids special cases at the poles and
    the antimeridian. Cells whose points are all within the radius are counted in full. Only cells
    that cross the search boundary are subdivided and checked again.
    """
    if radius_km < 0:
        raise ValueError(f"reach_km must not be negative, not {radius_km}")
    chord = 2 * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    keys = [group, "latitude", "longitude"]
    locations = materialize(
        points.groupBy(keys).count().withColumns(_unit_vector()), "places"
    )

    cell_size = 2.0 ** math.ceil(math.log2(max(chord, _MIN_CELL_SIZE)))
    adjacent = [
        _grid_cell(group, cell_size, offset) for offset in product((-1, 0, 1), repeat=3)
    ]
    pending = locations.select(
        *keys, *_AXES, F.explode(F.array(adjacent)).alias("cell")
    )
    results = []
    while not results or not pending.isEmpty():
        cells = locations.groupBy(_grid_cell(group, cell_size).alias("cell")).agg(
            F.sum("count").alias("points"),
            F.struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
            F.struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
            F.collect_set(_grid_cell(group, cell_size / _SUBDIVISIONS)).alias("parts"),
        )
        min_dist_sq, max_dist_sq = _squared_distances()
        is_contained = (max_dist_sq <= chord**2) | F.lit(cell_size < _MIN_CELL_SIZE)
        matches = join_dimension(pending, cells, "cell").where(min_dist_sq <= chord**2)
        outputs = [
            F.when(is_contained, F.col("points")),
            F.when(~is_contained, F.col("parts")),
        ]
        classified = matches.select(*keys, *_AXES, *outputs).toDF(
            *keys, *_AXES, "points", "parts"
        )
        results.append(materialize(classified, "cells"))
        pending = results[-1].select(*keys, *_AXES, F.explode("parts").alias("cell"))
        cell_size /= _SUBDIVISIONS
    return (
        reduce(DataFrame.union, results)
        .groupBy(keys)
        .agg(F.sum("points").alias("nearby"))
    )


def _unit_vector() -> dict[str, Column]:
    lat = F.radians("latitude")
    lon = F.radians("longitude")
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def _grid_cell(
    group: str, cell_size: float, offset: tuple[int, ...] = (0, 0, 0)
) -> Column:
    indexes = [
        (F.floor(F.col(axis) / cell_size) + d).alias(axis)
        for axis, d in zip(_AXES, offset)
    ]
    return F.struct(group, *indexes)


def _squared_distances() -> tuple[Column, Column]:
    """Return min and max squared distances from a point to the ``low``/``high`` bounding box."""
    gaps = [
        (F.col("low")[axis] - F.col(axis), F.col(axis) - F.col("high")[axis])
        for axis in _AXES
    ]
    min_dist_sq = sum(F.greatest(*axis_gaps, F.lit(0.0)) ** 2 for axis_gaps in gaps)
    return min_dist_sq, sum(F.least(*axis_gaps) ** 2 for axis_gaps in gaps)
