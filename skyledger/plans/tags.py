"""Science-sample selections over the exposure table built from the raw headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import tags
from .archive import SQL_EXPOSURES, Archive


def tag_science_cut(spark: SparkSession, root: str) -> DataFrame:
    """Exposures of the wide science sample."""
    return tags.science_cut(Archive(spark, root).exposure_summary)


def tag_sky_box(spark: SparkSession, root: str) -> DataFrame:
    """Exposures inside the default sky box."""
    return tags.sky_box(Archive(spark, root).exposure_summary)


def tag_quality_cut(spark: SparkSession, root: str) -> DataFrame:
    """Exposures with quality measurements showing usable depth."""
    a = Archive(spark, root)
    return tags.quality_cut(a.exposure_summary, a.qa)


# Reference SQL of the selections (see the note in :mod:`skyledger.plans.archive`).

_SCIENCE = "band IN ('g', 'r', 'i', 'z') AND CAST(CAST(exptime AS FLOAT) AS DOUBLE) >= 30"

TAG_SCIENCE_CUT_SQL = f"""WITH {SQL_EXPOSURES}
SELECT DISTINCT expnum FROM exposures
WHERE {_SCIENCE} AND propid IS NOT NULL AND propid <> '2012B-0001' AND NOT ends_with(propid, '-9999')
  AND abs(CAST(CAST(glat AS FLOAT) AS DOUBLE)) > 10"""

TAG_SKY_BOX_SQL = f"""WITH {SQL_EXPOSURES}
SELECT DISTINCT expnum FROM exposures
WHERE {_SCIENCE} AND propid IS NOT NULL AND NOT ends_with(propid, '-9999')
  AND abs(CAST(CAST(radeg AS FLOAT) AS DOUBLE) - 177.511) < 7
  AND abs(CAST(CAST(decdeg AS FLOAT) AS DOUBLE) + 41.7652) < 5"""

TAG_QUALITY_CUT_SQL = f"""WITH {SQL_EXPOSURES}
SELECT DISTINCT expnum FROM exposures
WHERE {_SCIENCE} AND radeg IS NOT NULL AND decdeg IS NOT NULL
  AND expnum IN (SELECT expnum FROM qa_summary WHERE CAST(t_eff AS DOUBLE) > 0.1)"""
