"""Sky-coordinate arithmetic as Spark column expressions.

* Sexagesimal text to decimal degrees.
* ICRS (equatorial) to Galactic coordinates.
* HEALPix RING pixel of a position and centre of a pixel, after the formulas
  of Gorski et al. (2005, ApJ 622, 759), on 64-bit integers.

All are built-in expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Orientation of the Galactic frame in ICRS, degrees: right ascension and
# declination of the north Galactic pole, and the Galactic longitude of the
# north celestial pole.
NGP_RA = 192.85948
NGP_DEC = 27.12825
NCP_GLON = 122.93192

_SEXAGESIMAL = r"^\s*([+-]?)\s*(\d+(?:\.\d*)?):(\d+(?:\.\d*)?):(\d+(?:\.\d*)?)\s*$"


def sexagesimal_value(text: Column) -> Column:
    """``[+-]a:b:c`` to ``a + b/60 + c/3600``, the sign applying to all fields.

    Unparseable or null text gives null.
    """
    ok = F.coalesce(text.rlike(_SEXAGESIMAL), F.lit(False))

    def part(i: int) -> Column:
        return F.regexp_extract(text, _SEXAGESIMAL, i).try_cast("double")

    magnitude = part(2) + part(3) / F.lit(60.0) + part(4) / F.lit(3600.0)
    sign = F.when(F.regexp_extract(text, _SEXAGESIMAL, 1) == "-", F.lit(-1.0)).otherwise(F.lit(1.0))
    return F.when(ok, sign * magnitude)


def hours_to_degrees(text: Column) -> Column:
    """Right ascension ``hh:mm:ss.ss`` (hours) to decimal degrees."""
    return sexagesimal_value(text) * F.lit(15.0)


def dms_to_degrees(text: Column) -> Column:
    """Declination ``[+-]dd:mm:ss.s`` to decimal degrees."""
    return sexagesimal_value(text)


def galactic(ra_deg: Column, dec_deg: Column) -> tuple[Column, Column]:
    """Galactic longitude in [0, 360) and latitude, degrees. Null in, null out.

    A single-expression form; :func:`with_galactic` stages the same arithmetic
    so that shared terms are computed once per row.
    """
    ra = F.radians(ra_deg)
    dec = F.radians(dec_deg)
    pole_ra = math.radians(NGP_RA)
    pole_dec = math.radians(NGP_DEC)
    dra = ra - F.lit(pole_ra)
    sin_b = F.sin(dec) * F.lit(math.sin(pole_dec)) + F.cos(dec) * F.lit(math.cos(pole_dec)) * F.cos(dra)
    # Clamp only non-null values: least/greatest would turn a null into a bound.
    sin_b = F.when(sin_b.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sin_b)))
    b = F.asin(sin_b)
    y = F.cos(dec) * F.sin(dra)
    x = F.sin(dec) * F.lit(math.cos(pole_dec)) - F.cos(dec) * F.lit(math.sin(pole_dec)) * F.cos(dra)
    lon = F.pmod(F.lit(NCP_GLON) - F.degrees(F.atan2(y, x)), F.lit(360.0))
    return lon, F.degrees(b)


def with_galactic(df: DataFrame, ra: str, dec: str, lon_out: str = "glon", lat_out: str = "glat") -> DataFrame:
    """``df`` with Galactic longitude and latitude of ``(ra, dec)`` added, in staged projections."""
    t = "_gal_"
    df = df.withColumns(
        {
            t + "sd": F.sin(F.radians(F.col(dec))),
            t + "cd": F.cos(F.radians(F.col(dec))),
            t + "dra": F.radians(F.col(ra)) - F.lit(math.radians(NGP_RA)),
        }
    )
    sp, cp = math.sin(math.radians(NGP_DEC)), math.cos(math.radians(NGP_DEC))
    df = df.withColumns({t + "cdra": F.cos(F.col(t + "dra")), t + "sdra": F.sin(F.col(t + "dra"))})
    sin_b = F.col(t + "sd") * F.lit(sp) + F.col(t + "cd") * F.lit(cp) * F.col(t + "cdra")
    df = df.withColumn(t + "sb", sin_b)
    clamped = F.when(F.col(t + "sb").isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(t + "sb"))))
    y = F.col(t + "cd") * F.col(t + "sdra")
    x = F.col(t + "sd") * F.lit(cp) - F.col(t + "cd") * F.lit(sp) * F.col(t + "cdra")
    lon = F.pmod(F.lit(NCP_GLON) - F.degrees(F.atan2(y, x)), F.lit(360.0))
    df = df.withColumns({lon_out: lon, lat_out: F.degrees(F.asin(clamped))})
    return df.drop(*[c for c in df.columns if c.startswith(t)])


def healpix_ring(nside: int, lon_deg: Column, lat_deg: Column) -> Column:
    """RING-scheme HEALPix pixel of (lon, lat) in degrees; -1 for a null position."""
    ns = F.lit(nside).cast("bigint")
    z = F.sin(F.radians(lat_deg))
    za = F.abs(z)
    tt = F.pmod(F.radians(lon_deg), F.lit(2.0 * math.pi)) / F.lit(math.pi / 2.0)

    # Equatorial belt, |z| <= 2/3.
    t1 = F.lit(float(nside)) * (F.lit(0.5) + tt)
    t2 = F.lit(float(nside)) * z * F.lit(0.75)
    jp = F.floor(t1 - t2).cast("bigint")
    jm = F.floor(t1 + t2).cast("bigint")
    ir = ns + 1 + jp - jm
    kshift = F.lit(1) - F.pmod(ir, F.lit(2))
    ip = F.floor((jp + jm - ns + kshift + 1) / F.lit(2)).cast("bigint")
    ip = F.pmod(ip, 4 * ns)
    equatorial = 2 * ns * (ns - 1) + 4 * ns * (ir - 1) + ip

    # Polar caps.
    tp = tt - F.floor(tt)
    tmp = F.lit(float(nside)) * F.sqrt(F.lit(3.0) * (F.lit(1.0) - za))
    pjp = F.floor(tp * tmp).cast("bigint")
    pjm = F.floor((F.lit(1.0) - tp) * tmp).cast("bigint")
    pir = pjp + pjm + 1
    pip = F.pmod(F.floor(tt * pir).cast("bigint"), 4 * pir)
    north = 2 * pir * (pir - 1) + pip
    south = 12 * ns * ns - 2 * pir * (pir + 1) + pip
    polar = F.when(z > 0, north).otherwise(south)

    pix = F.when(za <= F.lit(2.0 / 3.0), equatorial).otherwise(polar)
    return F.when(lon_deg.isNotNull() & lat_deg.isNotNull(), pix).otherwise(F.lit(-1).cast("bigint"))


def with_healpix_ring(df: DataFrame, nside: int, lon: str, lat: str, out: str = "hpix") -> DataFrame:
    """``df`` with the RING pixel of ``(lon, lat)`` (degrees) added as ``out``; -1 for a null position.

    The same formulas as :func:`healpix_ring`, staged over a few projections
    so every intermediate term is computed once per row and the generated code
    stays small.
    """
    t = "_hp_"
    n = float(nside)
    ns = F.lit(nside).cast("bigint")

    def c(name: str) -> Column:
        return F.col(t + name)

    df = df.withColumns(
        {
            t + "z": F.sin(F.radians(F.col(lat))),
            t + "tt": F.pmod(F.radians(F.col(lon)), F.lit(2.0 * math.pi)) / F.lit(math.pi / 2.0),
            t + "ok": F.col(lon).isNotNull() & F.col(lat).isNotNull(),
        }
    )
    df = df.withColumns(
        {
            t + "za": F.abs(c("z")),
            t + "t1": F.lit(n) * (F.lit(0.5) + c("tt")),
            t + "t2": F.lit(n) * c("z") * F.lit(0.75),
            t + "tp": c("tt") - F.floor(c("tt")),
        }
    )
    df = df.withColumns(
        {
            t + "jp": F.floor(c("t1") - c("t2")).cast("bigint"),
            t + "jm": F.floor(c("t1") + c("t2")).cast("bigint"),
            t + "tmp": F.lit(n) * F.sqrt(F.lit(3.0) * (F.lit(1.0) - c("za"))),
        }
    )
    df = df.withColumns(
        {
            t + "ir": ns + 1 + c("jp") - c("jm"),
            t + "pjp": F.floor(c("tp") * c("tmp")).cast("bigint"),
            t + "pjm": F.floor((F.lit(1.0) - c("tp")) * c("tmp")).cast("bigint"),
        }
    )
    df = df.withColumns({t + "ks": F.lit(1) - F.pmod(c("ir"), F.lit(2)), t + "pir": c("pjp") + c("pjm") + 1})
    df = df.withColumns(
        {
            t + "ip": F.pmod(F.floor((c("jp") + c("jm") - ns + c("ks") + 1) / F.lit(2)).cast("bigint"), 4 * ns),
            t + "pip": F.pmod(F.floor(c("tt") * c("pir")).cast("bigint"), 4 * c("pir")),
        }
    )
    equatorial = 2 * ns * (ns - 1) + 4 * ns * (c("ir") - 1) + c("ip")
    north = 2 * c("pir") * (c("pir") - 1) + c("pip")
    south = 12 * ns * ns - 2 * c("pir") * (c("pir") + 1) + c("pip")
    pix = F.when(c("za") <= F.lit(2.0 / 3.0), equatorial).when(c("z") > 0, north).otherwise(south)
    df = df.withColumn(out, F.when(c("ok"), pix).otherwise(F.lit(-1).cast("bigint")))
    return df.drop(*[x for x in df.columns if x.startswith(t)])


def with_healpix_ring_centre(df: DataFrame, nside: int, pix: str, lon_out: str = "lon", lat_out: str = "lat") -> DataFrame:
    """``df`` with the centre (degrees) of RING pixel ``pix`` added, in staged projections."""
    t = "_hc_"
    ns = F.lit(nside).cast("bigint")
    npix = 12 * nside * nside
    ncap = 2 * nside * (nside - 1)

    def c(name: str) -> Column:
        return F.col(t + name)

    df = df.withColumn(t + "p", F.col(pix).cast("bigint"))
    df = df.withColumns(
        {
            t + "nq": 1 + 2 * c("p"),
            t + "sq": 2 * (F.lit(npix) - c("p")) - 1,
            t + "eip": c("p") - F.lit(ncap),
        }
    )
    df = df.withColumns(
        {
            t + "nr0": F.floor(F.sqrt(c("nq").cast("double"))).cast("bigint"),
            t + "sr0": F.floor(F.sqrt(c("sq").cast("double"))).cast("bigint"),
        }
    )

    def fix(r: Column, v: Column) -> Column:
        return F.when((r + 1) * (r + 1) <= v, r + 1).when(r * r > v, r - 1).otherwise(r)

    df = df.withColumns({t + "nr1": fix(c("nr0"), c("nq")), t + "sr1": fix(c("sr0"), c("sq"))})
    df = df.withColumns(
        {
            t + "nring": F.shiftright(1 + c("nr1"), 1),
            t + "sring": F.shiftright(1 + c("sr1"), 1),
            t + "ering": F.floor(c("eip") / (4 * ns)).cast("bigint") + ns,
        }
    )
    n_iphi = c("p") + 1 - 2 * c("nring") * (c("nring") - 1)
    n_z = F.lit(1.0) - c("nring") * c("nring") * F.lit(4.0 / npix)
    n_phi = (n_iphi - F.lit(0.5)) * F.lit(math.pi / 2.0) / c("nring")
    e_iphi = F.pmod(c("eip"), 4 * ns) + 1
    e_fodd = F.when(F.pmod(c("ering") + ns, F.lit(2)) == 1, F.lit(1.0)).otherwise(F.lit(0.5))
    e_z = (2 * ns - c("ering")) * F.lit(2.0 / (3.0 * nside))
    e_phi = (e_iphi - e_fodd) * F.lit(math.pi / 2.0) / ns
    s_ip = F.lit(npix) - c("p")
    s_iphi = 4 * c("sring") + 1 - (s_ip - 2 * c("sring") * (c("sring") - 1))
    s_z = F.lit(-1.0) + c("sring") * c("sring") * F.lit(4.0 / npix)
    s_phi = (s_iphi - F.lit(0.5)) * F.lit(math.pi / 2.0) / c("sring")
    north, equator = c("p") < ncap, c("p") < npix - ncap
    df = df.withColumns(
        {
            t + "z": F.when(north, n_z).when(equator, e_z).otherwise(s_z),
            t + "phi": F.when(north, n_phi).when(equator, e_phi).otherwise(s_phi),
        }
    )
    valid = (c("p") >= 0) & (c("p") < npix)
    lon = F.pmod(F.degrees(c("phi")), F.lit(360.0))
    lat = F.degrees(F.asin(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), c("z")))))
    df = df.withColumns({lon_out: F.when(valid, lon), lat_out: F.when(valid, lat)})
    return df.drop(*[x for x in df.columns if x.startswith(t)])


def separation(ra: Column, dec: Column, ra0: Column, dec0: Column) -> Column:
    """Distance of two positions on the sphere in degrees, exact also for very small ones."""
    half = F.pow(F.sin(F.radians(dec - dec0) / 2), 2)
    half = half + F.cos(F.radians(dec)) * F.cos(F.radians(dec0)) * F.pow(F.sin(F.radians(ra - ra0) / 2), 2)
    return F.degrees(2 * F.asin(F.sqrt(F.least(half, F.lit(1.0)))))


def _spread_bits(value: Column) -> Column:
    """The low 24 bits of a number with a zero between each two."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask))
    return value


def with_healpix_nested(df: DataFrame, order: int, lon: str, lat: str, out: str = "hpix_nested") -> DataFrame:
    """``df`` with the NESTED pixel at ``nside = 2**order``; null without a position.

    The pixel's place in one of twelve base faces has two coordinates. Their
    bits are interleaved, so pixels that are close in number are close on the
    sky: an order to lay out tables by.
    """
    t, nside = "_hn_", 1 << order
    ns = F.lit(nside).cast("bigint")

    def c(name: str) -> Column:
        return F.col(t + name)

    def whole(value: Column) -> Column:
        return F.floor(value).cast("bigint")

    df = df.withColumns({t + "z": F.sin(F.radians(F.col(lat))), t + "tt": F.pmod(F.radians(F.col(lon)), F.lit(2 * math.pi)) / F.lit(math.pi / 2)})
    middle, slope = nside * (0.5 + c("tt")), nside * c("z") * 0.75
    narrow = nside * F.sqrt(3 * (1 - F.abs(c("z"))))
    part = c("tt") - F.floor(c("tt"))
    df = df.withColumns(
        {
            t + "polar": F.abs(c("z")) > F.lit(2.0 / 3.0),
            t + "up": whole(middle - slope),
            t + "down": whole(middle + slope),
            t + "pup": F.least(whole(part * narrow), ns - 1),
            t + "pdown": F.least(whole((1 - part) * narrow), ns - 1),
            t + "quarter": F.least(whole(c("tt")), F.lit(3).cast("bigint")),
        }
    )
    up, down = F.shiftright(c("up"), order), F.shiftright(c("down"), order)
    face = F.when(up == down, F.pmod(up, F.lit(4)) + 4).when(up < down, F.pmod(up, F.lit(4))).otherwise(F.pmod(down, F.lit(4)) + 8)
    inside = F.lit(nside - 1).cast("bigint")
    north = c("z") > 0
    df = df.withColumns(
        {
            t + "face": F.when(~c("polar"), face).when(north, c("quarter")).otherwise(c("quarter") + 8),
            t + "x": F.when(~c("polar"), c("down").bitwiseAND(inside)).when(north, ns - c("pdown") - 1).otherwise(c("pup")),
            t + "y": F.when(~c("polar"), ns - c("up").bitwiseAND(inside) - 1).when(north, ns - c("pup") - 1).otherwise(c("pdown")),
        }
    )
    df = df.withColumn(out, c("face") * (nside * nside) + _spread_bits(c("x")) + 2 * _spread_bits(c("y")))
    return df.drop(*[x for x in df.columns if x.startswith(t)])
