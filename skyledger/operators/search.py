"""Searches of the archive inventories for raw science exposures.

Searches are plain filters on normalised inventories, so Catalyst pushes them
into the Parquet scans of the snapshots.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Defaults of the archive search: survey start, first filter letters, shortest
# science exposure and the longest plausible one.
SURVEY_START = "2012-11-01"
LEGACY_START = "2017-01-01"
DEFAULT_FILTERS = ("u", "g", "r", "i", "z", "Y")
MIN_EXPTIME = 30.0
MAX_EXPTIME = 10000.0
REMOTE_LIMIT = 500_000
LEGACY_LIMIT = 250_000


def _date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, str) else value.isoformat()).cast("date")


def _starts_with_any(c: Column, prefixes: Iterable[str]) -> Column:
    checks = [c.startswith(p) for p in prefixes]
    return F.coalesce(reduce(lambda a, b: a | b, checks), F.lit(False)) if checks else F.lit(False)


def archive_search(
    remote: DataFrame,
    tstart: str | dt.date = SURVEY_START,
    tstop: str | dt.date | None = None,
    exptime: float = MIN_EXPTIME,
    filters: Iterable[str] = DEFAULT_FILTERS,
    expnum: int | None = None,
    propid: str | None = None,
    release: tuple[str | dt.date | None, str | dt.date | None] = (None, None),
    limit: int | None = None,
) -> DataFrame:
    """Rows of a normalised remote inventory that meet the raw science search.

    Instrument ``decam`` (or unknown), type ``object``, stage ``raw``,
    ``caldat`` in ``[tstart, tstop]``, exposure time in ``[exptime, 10000]``
    and a filter starting with one of ``filters``. ``expnum`` and ``propid``
    narrow the search when given; the release window applies only when both
    ends are given. ``tstop`` defaults to today. Repeated rows stay.
    """
    tstop = tstop or dt.date.today()
    cond = (
        (F.col("instrument").isNull() | (F.col("instrument") == "decam"))
        & (F.col("obs_type") == "object")
        & (F.col("proc_type") == "raw")
        & F.col("caldat").between(_date(tstart), _date(tstop))
        & F.col("exposure").between(F.lit(float(exptime)), F.lit(MAX_EXPTIME))
        & _starts_with_any(F.col("filter"), filters)
    )
    if expnum is not None:
        cond = cond & (F.col("expnum") == F.lit(int(expnum)))
    if propid is not None:
        cond = cond & (F.trim(F.col("proposal")) == F.lit(propid.strip()))
    start, stop = release
    if start is not None and stop is not None:
        cond = cond & F.col("release_date").between(_date(start), _date(stop))
    out = remote.where(cond)
    if limit is not None:
        out = out.orderBy("caldat", "md5sum").limit(limit)
    return out


def legacy_archive_search(
    legacy: DataFrame,
    tstart: str | dt.date = LEGACY_START,
    tstop: str | dt.date | None = None,
    propids: Iterable[str] = (),
    filters: Iterable[str] = DEFAULT_FILTERS,
    exptime: float = MIN_EXPTIME,
    limit: int | None = LEGACY_LIMIT,
) -> DataFrame:
    """The earliest ``limit`` legacy rows (or all), by observation time, that meet the legacy raw search.

    ``legacy`` is a normalised legacy inventory (``expnum``, ``nite`` present).
    Telescope ``ct4m``, instrument ``decam``, stage ``RAW`` and type
    ``object`` compare without case; ``start_date >= tstart``; the release
    date falls in ``[tstart, tstop]`` or the proposal is listed; the filter's
    first character is one of ``filters``; exposure at least ``exptime``; the
    original name is a raw exposure name. ``tstop`` defaults to yesterday.
    """
    tstop = tstop or (dt.date.today() - dt.timedelta(days=1))
    propids = [p for p in propids]
    released = F.col("release_date").between(_date(tstart), _date(tstop))
    listed = F.col("dtpropid").isin(*propids) if propids else F.lit(False)
    cond = (
        (F.lower("telescope") == "ct4m")
        & (F.lower("instrument") == "decam")
        & (F.lower("proctype") == "raw")
        & (F.lower("obstype") == "object")
        & (F.col("start_date") >= _date(tstart))
        & F.coalesce(released | listed, F.lit(False))
        & F.substring("filter", 1, 1).isin(*filters)
        & (F.col("exposure") >= F.lit(float(exptime)))
        & ~F.isnan("exposure")
        & F.col("original_file").rlike(r"DECam_\d+\.fits(\.fz)?$")
        & F.col("expnum").isNotNull()
    )
    found = legacy.where(cond)
    return found if limit is None else found.orderBy("date_obs", "expnum", "archive_file").limit(limit)


def release_summary(search: DataFrame) -> DataFrame:
    """One row over a search: sorted distinct nights, expnum range and row count.

    The distinct nights of a release window are few, so collecting them into
    one array is bounded.
    """
    return search.agg(
        F.array_sort(F.collect_set("nite")).alias("nites"),
        F.min("expnum").alias("min_expnum"),
        F.max("expnum").alias("max_expnum"),
        F.count(F.lit(1)).alias("n_rows"),
    )
