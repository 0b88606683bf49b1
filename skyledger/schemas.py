"""Declared managed tables: column names, Spark types, string limits and keys.

Each table is a :class:`TableSpec`. ``conform_and_append`` checks batches
against these declarations; the enrich operators produce rows in this shape.
Exposure numbers are ``bigint`` everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

SPARK_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "smallint": T.ShortType(),
    "float": T.FloatType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str, int | None], ...]
    key: tuple[str, ...] = ()
    # Columns whose empty string is a value, not a missing one.
    keep_empty: tuple[str, ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [c[0] for c in self.columns]

    def type_of(self, name: str) -> str:
        return next(t for n, t, _ in self.columns if n == name)

    def length_of(self, name: str) -> int | None:
        return next(n_len for n, _, n_len in self.columns if n == name)

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(n, SPARK_TYPES[t], True) for n, t, _ in self.columns])


EXPOSURE = TableSpec(
    "exposure",
    (
        ("airmass", "float", None),
        ("altitude", "float", None),
        ("band", "string", 5),
        ("camshut", "string", 10),
        ("darktime", "float", None),
        ("date_obs", "timestamp_ntz", None),
        ("decdeg", "float", None),
        ("detsize", "string", 40),
        ("dimmsee", "float", None),
        ("expnum", "bigint", None),
        ("expreq", "float", None),
        ("exptime", "float", None),
        ("field", "string", 30),
        ("filename", "string", 50),
        ("filepath", "string", 80),
        ("filetype", "string", 30),
        ("filter", "string", 40),
        ("filtpos", "string", 40),
        ("glat", "float", None),
        ("glon", "float", None),
        ("ha", "string", 20),
        ("hpix", "bigint", None),
        ("humidity", "float", None),
        ("instrument", "string", 10),
        ("latitude", "float", None),
        ("longitude", "float", None),
        ("mjd_obs", "double", None),
        ("nextend", "int", None),
        ("nite", "int", None),
        ("object", "string", 80),
        ("observatory", "string", 80),
        ("observer", "string", 100),
        ("obstype", "string", 80),
        ("pixscal1", "float", None),
        ("pixscal2", "float", None),
        ("pressure", "float", None),
        ("proctype", "string", 10),
        ("prodtype", "string", 10),
        ("program", "string", 140),
        ("propid", "string", 20),
        ("proposer", "string", 20),
        ("radeg", "float", None),
        ("radesys", "string", 10),
        ("tdecdeg", "float", None),
        ("teldec", "string", 20),
        ("telequin", "float", None),
        ("telescope", "string", 20),
        ("telfocus", "string", 80),
        ("telra", "string", 20),
        ("telstat", "string", 80),
        ("tiling", "float", None),
        ("time_obs", "string", None),
        ("timesys", "string", 10),
        ("tradeg", "float", None),
        ("winddir", "float", None),
        ("windspd", "float", None),
        ("zd", "float", None),
    ),
    key=("expnum",),
)

LEDGER = TableSpec(
    "archive",
    (
        ("expnum", "bigint", None),
        ("ccdnum", "int", None),
        ("band", "string", 5),
        ("attnum", "int", None),
        ("reqnum", "int", None),
        ("path", "string", 256),
        ("filename", "string", 60),
        ("filetype", "string", 30),
        ("compression", "string", 5),
        ("status", "string", 30),
    ),
    key=("filename",),
    keep_empty=("compression",),
)

CATALOG = TableSpec(
    "catalog",
    (
        ("expnum", "bigint", None),
        ("ccdnum", "int", None),
        ("filename", "string", 60),
        ("attnum", "int", None),
        ("reqnum", "int", None),
        ("status", "string", 20),
    ),
)

OBJECTS = TableSpec(
    "objects",
    (
        ("a_image", "float", None),
        ("alphawin_j2000", "double", None),
        ("attnum", "int", None),
        ("b_image", "float", None),
        ("background", "float", None),
        ("band", "string", 5),
        ("ccdnum", "int", None),
        ("chi2_psf", "float", None),
        ("class_star", "float", None),
        ("dec", "double", None),
        ("deltawin_j2000", "double", None),
        ("ellipticity", "float", None),
        ("errawin_world", "float", None),
        ("errbwin_world", "float", None),
        ("errthetawin_j2000", "float", None),
        ("errx2_world", "double", None),
        ("errx2win_world", "float", None),
        ("errxy_world", "double", None),
        ("errxywin_world", "float", None),
        ("erry2_world", "double", None),
        ("erry2win_world", "float", None),
        ("expnum", "bigint", None),
        ("filename", "string", 60),
        ("flags", "int", None),
        ("flags_weight", "int", None),
        ("flux_aper_1", "float", None),
        ("flux_aper_2", "float", None),
        ("flux_aper_3", "float", None),
        ("flux_aper_4", "float", None),
        ("flux_aper_5", "float", None),
        ("flux_aper_6", "float", None),
        ("flux_aper_7", "float", None),
        ("flux_aper_8", "float", None),
        ("flux_aper_9", "float", None),
        ("flux_aper_10", "float", None),
        ("flux_aper_11", "float", None),
        ("flux_aper_12", "float", None),
        ("flux_auto", "float", None),
        ("flux_psf", "float", None),
        ("flux_radius", "float", None),
        ("fluxerr_aper_1", "float", None),
        ("fluxerr_aper_2", "float", None),
        ("fluxerr_aper_3", "float", None),
        ("fluxerr_aper_4", "float", None),
        ("fluxerr_aper_5", "float", None),
        ("fluxerr_aper_6", "float", None),
        ("fluxerr_aper_7", "float", None),
        ("fluxerr_aper_8", "float", None),
        ("fluxerr_aper_9", "float", None),
        ("fluxerr_aper_10", "float", None),
        ("fluxerr_aper_11", "float", None),
        ("fluxerr_aper_12", "float", None),
        ("fluxerr_auto", "float", None),
        ("fluxerr_psf", "float", None),
        ("fwhm_world", "float", None),
        ("fwhmpsf_world", "float", None),
        ("imaflags_iso", "int", None),
        ("isoarea_world", "float", None),
        ("kron_radius", "float", None),
        ("mag_pointsource", "float", None),
        ("mu_max", "float", None),
        ("mu_threshold", "float", None),
        ("nite", "int", None),
        ("niter_psf", "int", None),
        ("object_number", "int", None),
        ("ra", "double", None),
        ("reqnum", "int", None),
        ("spread_model", "float", None),
        ("spreaderr_model", "float", None),
        ("theta_image", "float", None),
        ("threshold", "float", None),
        ("x2_world", "float", None),
        ("x2win_world", "float", None),
        ("x_image", "float", None),
        ("xmax_image", "float", None),
        ("xmin_image", "float", None),
        ("xwin_image", "float", None),
        ("xy_world", "float", None),
        ("xywin_world", "float", None),
        ("y2_world", "float", None),
        ("y2win_world", "float", None),
        ("y_image", "float", None),
        ("ymax_image", "float", None),
        ("ymin_image", "float", None),
        ("ywin_image", "float", None),
    ),
    key=("filename", "object_number"),
)

ZEROPOINT = TableSpec(
    "zeropoint",
    (
        ("filename", "string", 60),
        ("catalogname", "string", 60),
        ("expnum", "bigint", None),
        ("ccdnum", "int", None),
        ("band", "string", 5),
        ("source", "string", 30),
        ("mag_zero", "float", None),
        ("sigma_mag_zero", "float", None),
        ("flag", "int", None),
    ),
)

PROCTAG = TableSpec(
    "proctag",
    (
        ("created_by", "string", 30),
        ("created_date", "timestamp_ntz", None),
        ("expnum", "bigint", None),
        ("tag", "string", 30),
    ),
    key=("expnum", "tag"),
)

IMAGE = TableSpec(
    "image",
    (
        ("airmass", "float", None),
        ("band", "string", 5),
        ("camsym", "string", 1),
        ("ccdname", "string", 40),
        ("ccdnum", "smallint", None),
        ("cd1_1", "double", None),
        ("cd1_2", "double", None),
        ("cd2_1", "double", None),
        ("cd2_2", "double", None),
        ("crossra0", "string", 1),
        ("crpix1", "double", None),
        ("crpix2", "double", None),
        ("crval1", "double", None),
        ("crval2", "double", None),
        ("ctype1", "string", 10),
        ("ctype2", "string", 10),
        ("cunit1", "string", 20),
        ("cunit2", "string", 20),
        ("datasec", "string", 30),
        ("dec_cent", "double", None),
        ("decc1", "double", None),
        ("decc2", "double", None),
        ("decc3", "double", None),
        ("decc4", "double", None),
        ("deccmax", "double", None),
        ("deccmin", "double", None),
        ("detsec", "string", 30),
        ("elliptic", "float", None),
        ("equinox", "float", None),
        ("expnum", "bigint", None),
        ("exptime", "float", None),
        ("filename", "string", 60),
        ("filetype", "string", 30),
        ("fwhm", "float", None),
        ("gaina", "float", None),
        ("gainb", "float", None),
        ("gcount", "smallint", None),
        ("ltm1_1", "float", None),
        ("ltm2_2", "float", None),
        ("ltv1", "float", None),
        ("ltv2", "float", None),
        ("naxis1", "int", None),
        ("naxis2", "int", None),
        ("nite", "int", None),
        ("pv1_0", "double", None),
        ("pv1_1", "double", None),
        ("pv1_2", "double", None),
        ("pv1_3", "double", None),
        ("pv1_4", "double", None),
        ("pv1_5", "double", None),
        ("pv1_6", "double", None),
        ("pv1_7", "double", None),
        ("pv1_8", "double", None),
        ("pv1_9", "double", None),
        ("pv1_10", "double", None),
        ("pv2_0", "double", None),
        ("pv2_1", "double", None),
        ("pv2_2", "double", None),
        ("pv2_3", "double", None),
        ("pv2_4", "double", None),
        ("pv2_5", "double", None),
        ("pv2_6", "double", None),
        ("pv2_7", "double", None),
        ("pv2_8", "double", None),
        ("pv2_9", "double", None),
        ("pv2_10", "double", None),
        ("ra_cent", "double", None),
        ("rac1", "double", None),
        ("rac2", "double", None),
        ("rac3", "double", None),
        ("rac4", "double", None),
        ("racmax", "double", None),
        ("racmin", "double", None),
        ("radesys", "string", 10),
        ("rdnoisea", "float", None),
        ("rdnoiseb", "float", None),
        ("saturata", "float", None),
        ("saturatb", "float", None),
        ("saturate", "float", None),
        ("scampchi", "float", None),
        ("scampflg", "smallint", None),
        ("scampnum", "int", None),
        ("skybrite", "float", None),
        ("skysigma", "float", None),
        ("skyvara", "float", None),
        ("skyvarb", "float", None),
        ("wcsaxes", "smallint", None),
    ),
    key=("filename",),
)

TABLES = {spec.name: spec for spec in (EXPOSURE, LEDGER, CATALOG, OBJECTS, ZEROPOINT, PROCTAG, IMAGE)}
