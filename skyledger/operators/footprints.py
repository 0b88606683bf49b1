"""Which images show a given place of the sky.

An image's footprint is the area between its four corners, joined by great
circles. Its plane through each edge and the centre of the sphere parts the sky in two;
a place is inside when it lies on the inner side of all four.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir
from .enrich import header_text_of_cards
from .sky_match import AXES, has_position, in_cube, in_near_cubes, unit_vector

CORNERS = (1, 2, 3, 4)
# Corner triples that span less than this are taken to lie on one great circle.
FLAT = 1e-13
# No detector comes near this reach from its centre to a corner (about 30 degrees).
LARGEST_REACH = 0.5


class Footprints(NamedTuple):
    """Images with a valid footprint, and ``(path, reason)`` of the others."""

    images: DataFrame
    left_out: DataFrame


def _dot(a: dict[str, Column], b: dict[str, Column]) -> Column:
    return a["x"] * b["x"] + a["y"] * b["y"] + a["z"] * b["z"]


def _cross(a: dict[str, Column], b: dict[str, Column]) -> dict[str, Column]:
    return {
        "x": a["y"] * b["z"] - a["z"] * b["y"],
        "y": a["z"] * b["x"] - a["x"] * b["z"],
        "z": a["x"] * b["y"] - a["y"] * b["x"],
    }


def _vector(name: str) -> dict[str, Column]:
    return {a: F.col(f"{name}.{a}") for a in AXES}


def _struct(vector: dict[str, Column]) -> Column:
    return F.struct(*[vector[a].alias(a) for a in AXES])


def image_footprints(image_headers: DataFrame) -> Footprints:
    """The inner side of each edge, the centre and the reach of every readable image header.

    Left out are images that lack one of the eight corner values, whose declinations
    leave the sphere, or whose corners form no small convex area.
    """
    cards = F.col("cards")
    readable = image_headers.where(cards.isNotNull() & F.col("read_error").isNull())
    degrees = [f"{k}{i}" for i in CORNERS for k in ("ra", "dec")]
    rows = readable.select(
        "path",
        header_text_of_cards(cards, "EXPNUM").try_cast("bigint").alias("expnum"),
        header_text_of_cards(cards, "CCDNUM").try_cast("smallint").alias("ccdnum"),
        header_text_of_cards(cards, "BAND").alias("band"),
        *[header_text_of_cards(cards, f"{k.upper()}C{i}").try_cast("double").alias(f"{k}{i}") for i in CORNERS for k in ("ra", "dec")],
    )
    known = F.lit(True)
    placed = F.lit(True)
    for name in degrees:
        known &= F.coalesce(F.abs(name) < math.inf, F.lit(False))
    for i in CORNERS:
        placed &= F.abs(f"dec{i}") <= 90
    rows = rows.withColumns({f"corner{i}": _struct(unit_vector(F.col(f"ra{i}"), F.col(f"dec{i}"))) for i in CORNERS})
    rows = rows.withColumns({f"edge{i}": _struct(_cross(_vector(f"corner{i}"), _vector(f"corner{i % 4 + 1}"))) for i in CORNERS})
    # Which side of each edge the other two corners lie on.
    sides = F.array(*[_dot(_vector(f"edge{i}"), _vector(f"corner{(i + k) % 4 + 1}")) for i in CORNERS for k in (1, 2)])
    total = {a: sum(F.col(f"corner{i}.{a}") for i in CORNERS) for a in AXES}
    rows = rows.withColumns({"sides": sides, "total": _struct(total)})
    length = F.sqrt(_dot(_vector("total"), _vector("total")))
    rows = rows.withColumn("centre", _struct({a: F.try_divide(F.col(f"total.{a}"), length) for a in AXES}))
    gaps = [{a: F.col(f"corner{i}.{a}") - F.col(f"centre.{a}") for a in AXES} for i in CORNERS]
    rows = rows.withColumn("reach", F.greatest(*[F.sqrt(_dot(g, g)) for g in gaps]) * (1 + 1e-9))
    convex = (F.array_min("sides") > FLAT) | (F.array_max("sides") < -FLAT)
    reason = (
        F.when(~known, "a corner is missing or no finite number")
        .when(~placed, "a corner's declination is outside -90 to 90")
        .when(~F.coalesce(convex & (F.col("reach") < LARGEST_REACH), F.lit(False)), "the corners form no small convex area")
    )
    checkpoint_dir(image_headers.sparkSession)
    turn = F.signum(F.array_max("sides"))
    rows = rows.select(
        "path", "expnum", "ccdnum", "band", "centre", "reach", reason.alias("reason"),
        *[_struct({a: F.col(f"edge{i}.{a}") * turn for a in AXES}).alias(f"edge{i}") for i in CORNERS],
    ).checkpoint()
    return Footprints(rows.where("reason is null").drop("reason"), rows.where("reason is not null").select("path", "reason"))


def images_of_places(places: DataFrame, images: DataFrame, ra: str, dec: str) -> DataFrame:
    """Every row of ``places`` once for each image that shows it, with the image's columns.

    Images are entered in the cubes of space they touch, of about half their
    own size. Places are looked up in the cubes of each size in use: one or two
    for a camera with equal detectors, and never more than a few dozen.
    """
    images = images.withColumn("_size", F.ceil(F.log2(F.col("reach") / 2)).cast("int"))
    sizes = [r[0] for r in images.select("_size").distinct().collect()]
    side = F.pow(F.lit(2.0), F.col("_size"))
    entered = in_near_cubes(images, _vector("centre"), F.col("reach"), side)
    # Of the cubes in the box around an image, those that its sphere can reach.
    off = {a: (F.col(f"_{a}") + 0.5) * side - F.col(f"centre.{a}") for a in AXES}
    entered = entered.where(F.sqrt(_dot(off, off)) <= F.col("reach") + side * 0.8661).drop("centre", "reach")

    placed = places.where(has_position(ra, dec)).withColumns({f"_at_{a}": v for a, v in unit_vector(F.col(ra), F.col(dec)).items()})
    at = {a: F.col(f"_at_{a}") for a in AXES}
    sized = placed.withColumn("_size", F.explode(F.array(*[F.lit(s) for s in sizes]).cast("array<int>")))
    cubes = [f"_{a}" for a in AXES]
    met = in_cube(sized, at, side).join(entered, ["_size", *cubes])
    for i in CORNERS:
        met = met.where(_dot(_vector(f"edge{i}"), at) >= 0)
    return met.drop("_size", *cubes, *[f"_at_{a}" for a in AXES], *[f"edge{i}" for i in CORNERS])
