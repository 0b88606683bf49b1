"""Keys encoded in archive file paths, as Spark column expressions.

Raw exposures live at ``<root>/<yyyyMMdd>/[src/]DECam_<expnum:08>.fits[.fz]``.
Processed products live at ``<root>/<chunk>/<expnum>/<name>`` with names such
as ``D<expnum:08>_<band>_<ccd>_r<req>p<att>_<type>.fits[.fz]`` or
``Merg_allZP_D<expnum:08>_r<req>p<att>.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid exposure numbers and the night range outside which a warning is raised.
EXPNUM_MIN = 100_000
EXPNUM_MAX = 100_000_000
NITE_WARN_MIN = 20_120_000
NITE_WARN_MAX = 20_500_000

# Extensions a product file may carry.
PRODUCT_EXTENSIONS = (".fz", ".fits", ".csv", ".psf")

_FITS_NAME = r"^(.*)\.fits(\.fz)?$"
_RAW_NAME = r"^DECam_(\d+)\.fits(\.fz)?$"
_STANDARD_NAME = r"^D(\d{8})_([^_]+)_(\d+)_r(\d+)p(\d+)_([^.]+)\..*$"
_ZEROPOINT_NAME = r"^Merg_allZP_D(\d{8})_r(\d+)p(\d+)\.csv$"


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def parent_dir(path: Column) -> Column:
    """Everything before the last slash."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def strip_fz(name: Column) -> Column:
    return F.regexp_replace(name, r"\.fz$", "")


def _in_range(v: Column, lo: int, hi: int) -> Column:
    return (v >= F.lit(lo)) & (v <= F.lit(hi))


def expnum_from_fits_name(name: Column) -> Column:
    """Exposure number from a ``.fits``/``.fits.fz`` name: its last ``_`` token.

    Null unless the token is all digits and within the valid range.
    """
    stem = F.regexp_extract(name, _FITS_NAME, 1)
    token = F.substring_index(stem, "_", -1)
    value = F.when(name.rlike(_FITS_NAME) & token.rlike(r"^\d+$"), token.try_cast("bigint"))
    return F.when(_in_range(value, EXPNUM_MIN, EXPNUM_MAX), value)


def _night_dir(path: Column) -> Column:
    parts = F.split(path, "/")
    parent = F.try_element_at(parts, F.lit(-2))
    grand = F.try_element_at(parts, F.lit(-3))
    return F.when(parent == "src", grand).otherwise(parent)


def raw_path_columns(path: Column) -> dict[str, Column]:
    """``expnum``, ``nite``, ``error`` and ``warning`` of a raw file path.

    ``nite`` is the parent directory, skipping a ``src`` layer, and must be
    eight digits; the path must contain at least two slashes. A night outside
    the plausible range only warns.
    """
    name = base_name(path)
    is_fits = name.rlike(_FITS_NAME)
    stem = F.regexp_extract(name, _FITS_NAME, 1)
    token = F.substring_index(stem, "_", -1)
    number = F.when(is_fits & token.rlike(r"^\d+$"), token.try_cast("bigint"))
    expnum = F.when(_in_range(number, EXPNUM_MIN, EXPNUM_MAX), number)

    slashes = F.length(path) - F.length(F.regexp_replace(path, "/", ""))
    ndir = _night_dir(path)
    night_ok = (slashes >= 2) & F.coalesce(ndir.rlike(r"^\d{8}$"), F.lit(False))
    nite = F.when(night_ok, ndir.try_cast("int"))

    name_error = (
        F.when(~is_fits, F.lit("not a .fits or .fits.fz name"))
        .when(number.isNull(), F.lit("no numeric exposure id"))
        .when(expnum.isNull(), F.lit("exposure id out of range"))
    )
    night_error = (
        F.when(slashes < 2, F.lit("path too short for a night directory"))
        .when(~night_ok, F.lit("night directory is not 8 digits"))
    )
    error = F.concat_ws("; ", name_error, night_error)
    warning = F.when(
        nite.isNotNull() & ~_in_range(nite, NITE_WARN_MIN, NITE_WARN_MAX),
        F.lit("night outside the valid range"),
    )
    return {
        "expnum": expnum,
        "nite": nite,
        "error": F.when(error != "", error),
        "warning": warning,
    }


def is_raw_exposure_name(name: Column) -> Column:
    """True for ``DECam_<digits>.fits`` or ``DECam_<digits>.fits.fz``."""
    return name.rlike(_RAW_NAME)


def raw_exposure_columns(path: Column) -> dict[str, Column]:
    """Keys of a strictly named raw exposure file, or nulls.

    The name must be ``DECam_<digits>.fits[.fz]`` with a valid exposure number
    and an eight-digit night directory (the parent, skipping ``src``).
    """
    name = base_name(path)
    number = F.regexp_extract(name, _RAW_NAME, 1).try_cast("bigint")
    expnum = F.when(name.rlike(_RAW_NAME) & _in_range(number, EXPNUM_MIN, EXPNUM_MAX), number)
    ndir = _night_dir(path)
    slashes = F.length(path) - F.length(F.regexp_replace(path, "/", ""))
    nite = F.when((slashes >= 2) & ndir.rlike(r"^\d{8}$"), ndir.try_cast("int"))
    in_src = F.coalesce(F.try_element_at(F.split(path, "/"), F.lit(-2)) == "src", F.lit(False))
    return {"expnum": expnum, "nite": nite, "in_src": in_src}


def product_columns(file_path: Column) -> dict[str, Column]:
    """The nine ledger fields of a product file path, plus ``error``.

    ``path`` is the directory and ``filename`` the base name without ``.fz``.
    The band is kept whole, so ``VR`` stays ``VR``.
    """
    name = base_name(file_path)
    ext = F.regexp_extract(name, r"(\.[^.]*)$", 1)
    ext_ok = ext.isin(*PRODUCT_EXTENSIONS)
    is_zp = name.rlike(_ZEROPOINT_NAME)
    is_std = name.rlike(_STANDARD_NAME)
    is_psf = name.endswith(".psf")

    def std(i: int) -> Column:
        return F.regexp_extract(name, _STANDARD_NAME, i)

    def zp(i: int) -> Column:
        return F.regexp_extract(name, _ZEROPOINT_NAME, i)

    ok = ext_ok & (is_zp | is_std)
    expnum = F.when(is_zp, zp(1)).when(is_std, std(1)).try_cast("bigint")
    ccdnum = F.when(is_zp, F.lit(-1)).when(is_std, std(3).try_cast("int"))
    band = F.when(is_std & ~is_zp, std(2))
    reqnum = F.when(is_zp, zp(2)).when(is_std, std(4)).try_cast("int")
    attnum = F.when(is_zp, zp(3)).when(is_std, std(5)).try_cast("int")
    filetype = F.when(is_zp, F.lit("allzp")).when(is_psf, F.lit("psfex")).when(is_std, std(6))
    error = (
        F.when(~ext_ok, F.lit("unknown extension"))
        .when(~(is_zp | is_std), F.lit("name does not follow a product pattern"))
    )
    return {
        "path": parent_dir(file_path),
        "filename": strip_fz(name),
        "expnum": F.when(ok, expnum),
        "ccdnum": F.when(ok, ccdnum).cast("int"),
        "band": F.when(ok, band),
        "reqnum": F.when(ok, reqnum),
        "attnum": F.when(ok, attnum),
        "filetype": F.when(ok, filetype),
        "compression": F.when(name.endswith(".fz"), F.lit(".fz")).otherwise(F.lit("")),
        "error": error,
    }


def product_name_pattern(filetype: str) -> str:
    """Anchored file-name pattern of one product type."""
    patterns = {
        "immask": r"^D\d{8}_.*_immask\.fits\.fz$",
        "fullcat": r"^D\d{8}_.*_fullcat\.fits$",
        "psfex": r"^D\d{8}_.*_sextractorPSFEX\.psf$",
        "allzp": r"^Merg_allZP_D\d{8}_.*\.csv$",
    }
    if filetype not in patterns:
        raise ValueError(f"unknown product type {filetype!r}; expected one of {sorted(patterns)}")
    return patterns[filetype]


def raw_target_path(root: str, nite: Column, expnum: Column) -> Column:
    """``<root>/<nite:08>/DECam_<expnum:08>.fits.fz``, null when a key is null."""
    return F.when(
        nite.isNotNull() & expnum.isNotNull(),
        F.concat(
            F.lit(root.rstrip("/") + "/"),
            F.format_string("%08d", nite.cast("bigint")),
            F.lit("/DECam_"),
            F.format_string("%08d", expnum.cast("bigint")),
            F.lit(".fits.fz"),
        ),
    )
