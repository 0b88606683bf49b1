"""What repeated visits of the same sky give: unique sources and comparison exposures."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.sky import separation
from ..session import checkpoint_dir
from .photometry import best_depths, science_exposures
from .sky_match import AXES, has_position, linked_groups, near_pairs, unit_vector

SOURCE_BANDS = ("g", "r", "i", "z")


def _linked_cubes(places: DataFrame, degrees: float) -> DataFrame:
    """``(node, group)`` of the cubes that hold places linked by steps of at most ``degrees``.

    ``places`` has ``ra``, ``dec`` and ``cube``, so small that all places in it are
    linked. Every place is compared with one place of each cube nearby, which
    links most cubes that belong together. Only pairs of cubes that are near
    and still apart then have all their places compared.
    """
    firsts = places.groupBy("cube").agg(F.min(F.struct("ra", "dec")).alias("_p")).select("cube", "_p.*").checkpoint()
    near_firsts = firsts.select(F.col("cube").alias("near_cube"), F.col("ra").alias("near_ra"), F.col("dec").alias("near_dec"))
    met = near_pairs(places.select("cube", "ra", "dec"), near_firsts, degrees)
    links = met.select(F.col("cube").alias("a"), F.col("near_cube").alias("b")).where("a <> b").distinct().checkpoint()
    groups = linked_groups(links)

    # Two cubes with linked places lie within three steps: one between the places, less than one inside each cube.
    apart = near_pairs(firsts, near_firsts, 3 * degrees).where("cube < near_cube").select("cube", "near_cube")
    for side in ("cube", "near_cube"):
        of_side = groups.select(F.col("node").alias(side), F.col("group").alias(f"{side}_group"))
        apart = apart.join(of_side, side, "left").withColumn(f"{side}_group", F.coalesce(f"{side}_group", side))
    apart = apart.where("cube_group <> near_cube_group").select("cube", "near_cube")
    others = places.select(F.col("cube").alias("near_cube"), F.col("ra").alias("near_ra"), F.col("dec").alias("near_dec"))
    compared = apart.join(places.select("cube", "ra", "dec"), "cube").join(others, "near_cube")
    close = separation(F.col("ra"), F.col("dec"), F.col("near_ra"), F.col("near_dec")) <= degrees
    more = compared.where(close).select(F.col("cube").alias("a"), F.col("near_cube").alias("b")).distinct().checkpoint()
    return groups if more.isEmpty() else linked_groups(links.union(more))


def merge_detections(detections: DataFrame, arcseconds: float = 1.0) -> DataFrame:
    """One row per source: detections linked by steps of at most ``arcseconds``, whatever their file or band.

    A source is named by its least member (``filename``, then
    ``object_number``). Its position is the mean direction of its members, and its
    magnitudes are the means of the known ``mag_auto`` in each band.
    Detections without a position are left out.

    Detections at exactly the same place are summed up first, so only distinct
    places are compared, however often a place was visited.
    """
    checkpoint_dir(detections.sparkSession)
    sums = {"n": F.count(F.lit(1)), "member": F.min(F.struct("filename", "object_number"))}
    for band in SOURCE_BANDS:
        mag = F.when(F.col("band") == band, F.col("mag_auto"))
        sums |= {f"sum_{band}": F.sum(mag), f"n_{band}": F.count(mag)}
    places = detections.where(has_position("ra", "dec")).groupBy("ra", "dec").agg(*[v.alias(k) for k, v in sums.items()])
    places = places.withColumns(unit_vector(F.col("ra"), F.col("dec")))
    half_step = math.radians(arcseconds / 3600) / 2
    places = places.withColumn("cube", F.struct(*[F.floor(F.col(a) / half_step).alias(a) for a in AXES])).checkpoint()

    groups = _linked_cubes(places, arcseconds / 3600).withColumnRenamed("node", "cube")
    sources = places.join(groups, "cube", "left").groupBy(F.coalesce("group", "cube").alias("group")).agg(
        F.min("member").alias("member"),
        F.sum("n").alias("n_detections"),
        *[F.sum(F.col(a) * F.col("n")).alias(a) for a in AXES],
        *[F.try_divide(F.sum(f"sum_{b}"), F.sum(f"n_{b}")).alias(f"mag_{b}") for b in SOURCE_BANDS],
    )
    ra = F.pmod(F.degrees(F.atan2("y", "x")), F.lit(360.0))
    return sources.select(
        "member.*",
        "n_detections",
        F.when(ra < 360, ra).otherwise(0.0).alias("ra"),
        F.degrees(F.atan2(F.col("z"), F.hypot("x", "y"))).alias("dec"),
        *[f"mag_{b}" for b in SOURCE_BANDS],
    )


def _deepest_so_far(exposures: DataFrame, *keys) -> DataFrame:
    """Exposures that none of the same band, pointing and ``keys`` surpasses up to their own time."""
    so_far = Window.partitionBy("band", "near_ra", "near_dec", *keys).orderBy("near_date")
    return exposures.withColumn("_best", F.max("depth").over(so_far)).where("depth = _best").drop("_best")


def template_exposures(exposures: DataFrame, qa: DataFrame, degrees: float = 1.5) -> DataFrame:
    """For each science exposure the deepest earlier one of its band whose centre is at most ``degrees`` away.

    Depth is effective exposure time, ``t_eff * exptime``; of equally deep ones
    the smallest ``expnum`` counts. Exposures without a time have no
    template and are none; those without a positive ``t_eff`` are none.

    A pointing may have been visited very often. Only exposures deeper than
    all before them at the same pointing can be chosen, so only those are
    joined: first sought within shares of a pointing, then within it.
    """
    science = science_exposures(exposures).select(
        "expnum", "band", "date_obs", F.col("radeg").cast("double").alias("ra"), F.col("decdeg").cast("double").alias("dec"), "exptime"
    )
    deep = science.join(best_depths(qa).where("t_eff > 0"), "expnum").where(F.col("date_obs").isNotNull())
    seconds = F.col("t_eff").cast("double") * F.col("exptime").cast("double")
    deep = deep.select(
        "band",
        F.col("ra").alias("near_ra"),
        F.col("dec").alias("near_dec"),
        F.col("date_obs").alias("near_date"),
        F.struct(seconds.alias("seconds"), (-F.col("expnum")).alias("rank")).alias("depth"),
    )
    deep = _deepest_so_far(_deepest_so_far(deep, F.pmod(F.hash(F.col("depth.rank")), F.lit(64))))
    placed = science.where(has_position("ra", "dec"))
    met = near_pairs(placed, deep.where(has_position("near_ra", "near_dec")), degrees, on=("band",)).where("near_date < date_obs")
    best = met.groupBy("expnum").agg(F.max("depth").alias("_best"))
    return science.join(best, "expnum", "left").select(
        "expnum", "band", (-F.col("_best.rank")).alias("template_expnum"), F.col("_best.seconds").alias("effective_exptime")
    )
