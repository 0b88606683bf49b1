"""Joins by distance on the sphere, and groups of linked positions.

Directions are unit vectors. Space is cut into cubes, and rows meet when they
share a cube, so nothing special happens at ra 0 or at the poles and no row is
compared with the whole table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.sky import separation
from ..session import checkpoint_dir

AXES = ("x", "y", "z")


def unit_vector(ra: Column, dec: Column) -> dict[str, Column]:
    """The direction of a position in degrees."""
    ra, dec = F.radians(ra), F.radians(dec)
    return {"x": F.cos(dec) * F.cos(ra), "y": F.cos(dec) * F.sin(ra), "z": F.sin(dec)}


def has_position(ra: str, dec: str) -> Column:
    """True for a finite position with a declination from -90 to 90."""
    return F.coalesce((F.abs(ra) < math.inf) & (F.abs(dec) <= 90), F.lit(False))


def in_cube(rows: DataFrame, vector: dict[str, Column], side: float | Column) -> DataFrame:
    """``rows`` with the cube ``_x``, ``_y``, ``_z`` that holds their direction."""
    return rows.withColumns({f"_{a}": F.floor(vector[a] / side) for a in AXES})


def in_near_cubes(rows: DataFrame, vector: dict[str, Column], reach: Column, side: float | Column) -> DataFrame:
    """``rows`` once for each cube that comes within ``reach`` (a length) of their direction along every axis."""
    for a in AXES:
        first, last = F.floor((vector[a] - reach) / side), F.floor((vector[a] + reach) / side)
        rows = rows.withColumn(f"_{a}", F.explode(F.sequence(first, last)))
    return rows


def near_pairs(left: DataFrame, right: DataFrame, degrees: float, on: tuple[str, ...] = ()) -> DataFrame:
    """Rows of both sides at most ``degrees`` apart that agree in the columns ``on``.

    ``left`` has columns ``ra`` and ``dec``, ``right`` has ``near_ra`` and
    ``near_dec``; all are real positions. The smaller side belongs on the
    right: its rows are repeated, about three times on average.
    """
    chord = 2 * math.sin(math.radians(degrees) / 2) * (1 + 1e-9) + 1e-15
    side = 4 * chord
    here = in_cube(left, unit_vector(F.col("ra"), F.col("dec")), side)
    near = in_near_cubes(right, unit_vector(F.col("near_ra"), F.col("near_dec")), F.lit(chord), side)
    cubes = [f"_{a}" for a in AXES]
    met = here.join(near, [*on, *cubes]).drop(*cubes)
    return met.where(separation(F.col("ra"), F.col("dec"), F.col("near_ra"), F.col("near_dec")) <= degrees)


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, group)`` for every node of ``links`` (``a``, ``b``): the smallest node it is linked with, directly or not.

    Links are turned in steps towards smaller neighbours until every node
    points at the smallest of its group: first those to greater neighbours,
    then those to smaller ones. Long chains shrink by a factor in each step.
    The links are checkpointed after each.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        turned = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        smallest = turned.groupBy("a").agg(F.min("b").alias("least"))
        inner = turned.join(smallest, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        settled = inner.union(smallest.select("a", "least")).distinct().checkpoint()
        if settled.count() == links.count() and settled.exceptAll(links).isEmpty():
            return settled.select(F.col("a").alias("node"), F.col("b").alias("group")).union(settled.select("b", "b").distinct())
        links = settled
