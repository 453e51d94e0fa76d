"""Grid coordinates to latitude and longitude as native Spark expressions.

The inverse transverse Mercator projection follows the series in Snyder,
*Map Projections: A Working Manual* (USGS 1987), sections 8 and 3; the
datum change is the seven-parameter Helmert transform on Earth-centred
cartesian coordinates.  Each stage is a separate ``select`` so that the
generated expressions stay small and every intermediate is computed once.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import is_whole_number


@dataclass(frozen=True)
class TransverseMercator:
    """Ellipsoid and projection constants of one transverse Mercator grid."""

    a: float
    b: float
    scale: float
    lat0_deg: float
    lon0_deg: float
    false_easting: float
    false_northing: float

    @property
    def e2(self) -> float:
        return 1.0 - (self.b * self.b) / (self.a * self.a)


# UTM zone 30 north on WGS84.
UTM30N = TransverseMercator(a=6378137.0, b=6356752.314245, scale=0.9996,
                            lat0_deg=0.0, lon0_deg=-3.0,
                            false_easting=500000.0, false_northing=0.0)

# British National Grid on the Airy 1830 ellipsoid (OSGB36 datum).
NATIONAL_GRID = TransverseMercator(a=6377563.396, b=6356256.909, scale=0.9996012717,
                                   lat0_deg=49.0, lon0_deg=-2.0,
                                   false_easting=400000.0, false_northing=-100000.0)

# WGS84 ellipsoid, the target of the datum shift.
WGS84_A = 6378137.0
WGS84_B = 6356752.314245

# OSGB36 to WGS84 Helmert parameters: translation in metres, scale in ppm,
# rotations in arc-seconds.
OSGB36_TO_WGS84 = {
    "tx": 446.448, "ty": -125.157, "tz": 542.060,
    "s_ppm": -20.4894,
    "rx_sec": 0.1502, "ry_sec": 0.2470, "rz_sec": 0.8421,
}


def _meridian_arc(tm: TransverseMercator, lat_rad: float) -> float:
    e2 = tm.e2
    e4, e6 = e2 * e2, e2 * e2 * e2
    return tm.a * ((1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256) * lat_rad
                   - (3 * e2 / 8 + 3 * e4 / 32 + 45 * e6 / 1024) * math.sin(2 * lat_rad)
                   + (15 * e4 / 256 + 45 * e6 / 1024) * math.sin(4 * lat_rad)
                   - (35 * e6 / 3072) * math.sin(6 * lat_rad))


def inverse_transverse_mercator(df: DataFrame, east: str, north: str, tm: TransverseMercator,
                                lat_out: str = "latitude", lon_out: str = "longitude") -> DataFrame:
    """Add latitude and longitude in degrees for numeric easting and northing columns.

    Every other column of ``df`` is kept; helper columns are dropped.
    Filter rows on the inputs, before calling this: a predicate on the
    outputs would be pushed down through every stage and inlined there.
    """
    e2 = tm.e2
    ep2 = e2 / (1 - e2)
    k0 = tm.scale
    m0 = _meridian_arc(tm, math.radians(tm.lat0_deg))
    mu_div = tm.a * (1 - e2 / 4 - 3 * e2 ** 2 / 64 - 5 * e2 ** 3 / 256)
    e1 = (1 - math.sqrt(1 - e2)) / (1 + math.sqrt(1 - e2))
    c2 = 3 * e1 / 2 - 27 * e1 ** 3 / 32
    c4 = 21 * e1 ** 2 / 16 - 55 * e1 ** 4 / 32
    c6 = 151 * e1 ** 3 / 96
    c8 = 1097 * e1 ** 4 / 512
    lon0 = math.radians(tm.lon0_deg)
    keep = [F.col(f"`{c}`") for c in df.columns]

    mu = (F.lit(m0) + (F.col(north) - F.lit(tm.false_northing)) / F.lit(k0)) / F.lit(mu_div)
    step1 = df.select(*keep, mu.alias("_tm_mu"),
                      (F.col(east) - F.lit(tm.false_easting)).alias("_tm_x"))
    mu = F.col("_tm_mu")
    phi1 = (mu + F.lit(c2) * F.sin(2 * mu) + F.lit(c4) * F.sin(4 * mu)
            + F.lit(c6) * F.sin(6 * mu) + F.lit(c8) * F.sin(8 * mu))
    step2 = step1.select(*keep, "_tm_x", phi1.alias("_tm_phi1"))
    phi1 = F.col("_tm_phi1")
    sin1 = F.sin(phi1)
    step3 = step2.select(
        *keep, "_tm_phi1",
        (F.tan(phi1) * F.tan(phi1)).alias("_tm_t"),
        (F.lit(ep2) * F.cos(phi1) * F.cos(phi1)).alias("_tm_c"),
        (F.lit(tm.a) / F.sqrt(1 - F.lit(e2) * sin1 * sin1)).alias("_tm_n"),
        (F.lit(tm.a * (1 - e2)) / F.pow(1 - F.lit(e2) * sin1 * sin1, 1.5)).alias("_tm_r"),
        F.col("_tm_x").alias("_tm_x"),
    )
    t, c, n, r, phi1 = (F.col("_tm_t"), F.col("_tm_c"), F.col("_tm_n"), F.col("_tm_r"),
                        F.col("_tm_phi1"))
    d = F.col("_tm_x") / (n * F.lit(k0))
    step4 = step3.select(*keep, "_tm_t", "_tm_c", "_tm_n", "_tm_r", "_tm_phi1", d.alias("_tm_d"))
    d = F.col("_tm_d")
    d2 = d * d
    lat = phi1 - (n * F.tan(phi1) / r) * (
        d2 / 2
        - (5 + 3 * t + 10 * c - 4 * c * c - 9 * F.lit(ep2)) * d2 * d2 / 24
        + (61 + 90 * t + 298 * c + 45 * t * t - 252 * F.lit(ep2) - 3 * c * c) * d2 * d2 * d2 / 720)
    lon = F.lit(lon0) + (
        d
        - (1 + 2 * t + c) * d2 * d / 6
        + (5 - 2 * c + 28 * t - 3 * c * c + 8 * F.lit(ep2) + 24 * t * t) * d2 * d2 * d / 120
    ) / F.cos(phi1)
    return step4.select(*keep, F.degrees(lat).alias(lat_out), F.degrees(lon).alias(lon_out))


def helmert_shift(df: DataFrame, lat: str, lon: str, from_a: float, from_b: float,
                  to_a: float, to_b: float, params: dict[str, float]) -> DataFrame:
    """Move latitude and longitude (degrees, height 0) from one datum to another.

    Geodetic to cartesian on the source ellipsoid, the Helmert transform,
    then cartesian back to geodetic on the target ellipsoid with Bowring's
    closed form (sub-millimetre near the surface), so the plan has a fixed,
    shallow depth.
    """
    keep = [F.col(f"`{c}`") for c in df.columns if c not in (lat, lon)]
    e2s = 1 - (from_b * from_b) / (from_a * from_a)
    e2t = 1 - (to_b * to_b) / (to_a * to_a)
    ep2t = (to_a * to_a - to_b * to_b) / (to_b * to_b)
    step0 = df.select(*keep, F.radians(F.col(lat)).alias("_hphi"),
                      F.radians(F.col(lon)).alias("_hlam"))
    phi, lam = F.col("_hphi"), F.col("_hlam")
    step1 = step0.select(
        *keep, "_hphi", "_hlam",
        (F.lit(from_a) / F.sqrt(1 - F.lit(e2s) * F.sin(phi) * F.sin(phi))).alias("_hnu"))
    nu = F.col("_hnu")
    step2 = step1.select(
        *keep,
        (nu * F.cos(phi) * F.cos(lam)).alias("_hx"),
        (nu * F.cos(phi) * F.sin(lam)).alias("_hy"),
        ((1 - F.lit(e2s)) * nu * F.sin(phi)).alias("_hz"),
    )
    sec = math.pi / (180 * 3600)
    s = params["s_ppm"] * 1e-6
    rx, ry, rz = params["rx_sec"] * sec, params["ry_sec"] * sec, params["rz_sec"] * sec
    x, y, z = F.col("_hx"), F.col("_hy"), F.col("_hz")
    step3 = step2.select(
        *keep,
        (F.lit(params["tx"]) + (1 + s) * x - rz * y + ry * z).alias("_hx"),
        (F.lit(params["ty"]) + rz * x + (1 + s) * y - rx * z).alias("_hy"),
        (F.lit(params["tz"]) - ry * x + rx * y + (1 + s) * z).alias("_hz"),
    )
    x, y, z = F.col("_hx"), F.col("_hy"), F.col("_hz")
    step4 = step3.select(*keep, "_hz", F.sqrt(x * x + y * y).alias("_hp"),
                         F.atan2(y, x).alias("_hlam"))
    p, z = F.col("_hp"), F.col("_hz")
    step5 = step4.select(*keep, "_hz", "_hp", "_hlam",
                         F.atan2(z * F.lit(to_a), p * F.lit(to_b)).alias("_htheta"))
    theta = F.col("_htheta")
    phi_t = F.atan2(z + F.lit(ep2t * to_b) * F.pow(F.sin(theta), 3),
                    p - F.lit(e2t * to_a) * F.pow(F.cos(theta), 3))
    return step5.select(*keep, F.degrees(phi_t).alias(lat), F.degrees(F.col("_hlam")).alias(lon))


def utm_to_latlon(df: DataFrame, east: str = "eastings", north: str = "northings") -> DataFrame:
    """Treat whole-number eastings and northings as UTM zone 30 north (WGS84).

    Rows are kept only when 100,000 <= easting < 1,000,000 and
    0 <= northing <= 10,000,000; the filter runs on the inputs, before any
    trigonometry.  Latitude and longitude are returned as floats.
    """
    e, n = F.col(east), F.col(north)
    valid = (df.where(is_whole_number(e) & is_whole_number(n))
             .withColumn("_utm_e", e.cast("bigint")).withColumn("_utm_n", n.cast("bigint"))
             .where((F.col("_utm_e") >= 100000) & (F.col("_utm_e") < 1000000)
                    & (F.col("_utm_n") >= 0) & (F.col("_utm_n") <= 10000000)))
    out = inverse_transverse_mercator(valid, "_utm_e", "_utm_n", UTM30N)
    return (out.drop("_utm_e", "_utm_n")
            .withColumn("latitude", F.col("latitude").cast("float"))
            .withColumn("longitude", F.col("longitude").cast("float")))


def national_grid_to_latlon(df: DataFrame, east: str = "eastings", north: str = "northings",
                            datum_shift: bool = True, max_east: int | None = 700000,
                            max_north: int | None = 1300000) -> DataFrame:
    """British National Grid eastings and northings to latitude and longitude.

    Keeps rows whose coordinates are whole numbers within the grid
    (0..``max_east``, 0..``max_north``; ``None`` lifts that bound).  Gives
    OSGB36 coordinates, shifted to WGS84 unless ``datum_shift`` is false.
    """
    e, n = F.col(east), F.col(north)
    valid = (df.where(is_whole_number(e) & is_whole_number(n))
             .withColumn("_ng_e", e.cast("bigint")).withColumn("_ng_n", n.cast("bigint")))
    if max_east is not None:
        valid = valid.where((F.col("_ng_e") >= 0) & (F.col("_ng_e") <= max_east))
    if max_north is not None:
        valid = valid.where((F.col("_ng_n") >= 0) & (F.col("_ng_n") <= max_north))
    out = inverse_transverse_mercator(valid, "_ng_e", "_ng_n", NATIONAL_GRID)
    if datum_shift:
        out = helmert_shift(out, "latitude", "longitude", NATIONAL_GRID.a, NATIONAL_GRID.b,
                            WGS84_A, WGS84_B, OSGB36_TO_WGS84)
    return out.drop("_ng_e", "_ng_n")
