"""Sources, comparison exposures and clear skies against direct computation (all rows made up)."""

from __future__ import annotations

import datetime as dt
import math
import random

from skyledger.operators import footprints
from skyledger.operators.sky_match import linked_groups
from skyledger.operators.visits import merge_detections, template_exposures


def vector(ra, dec):
    ra, dec = math.radians(ra), math.radians(dec)
    return (math.cos(dec) * math.cos(ra), math.cos(dec) * math.sin(ra), math.sin(dec))


def angle(a, b):
    return math.degrees(2 * math.asin(min(1, math.dist(vector(*a), vector(*b)) / 2)))


def groups_of(n, linked):
    """The least member of the group of each of ``n`` items."""
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            for j in range(i):
                if linked(i, j) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_long_chains_and_stars_become_one_group(spark):
    chain = [(i, i + 1) for i in range(0, 300)]
    star = [(1000, 1000 + i) for i in range(1, 50)]
    found = dict(map(tuple, linked_groups(spark.createDataFrame(chain + star + [(5000, 5000)], "a long, b long")).collect()))
    assert found == {i: 0 for i in range(301)} | {1000 + i: 1000 for i in range(50)}
    assert linked_groups(spark.createDataFrame([], "a long, b long")).collect() == []


def test_detections_merge_across_zero_and_at_the_poles(spark):
    rng = random.Random(3)
    step = 1 / 3600
    places = []
    for ra, dec in [(0.0, 0.0), (120.0, -60.0), (10.0, 90.0), (200.0, -90.0), (359.9999, 45.0)]:
        for _ in range(40):
            d = max(-90.0, min(90.0, dec + rng.uniform(-3, 3) * step))
            wide = 360 if abs(dec) == 90 else 3 * step / math.cos(math.radians(dec))
            places.append(((ra + rng.uniform(-wide, wide)) % 360, d))
    places += places[:5]
    rows = [(f"f{i % 7}", i, "gr"[i % 2], 20.0 + i % 3 if i % 5 else None, *p) for i, p in enumerate(places)]
    odd = [("a", 1, "g", 1.0, math.nan, 0.0), ("a", 2, "g", 1.0, 0.0, 91.0), ("a", 3, "g", 1.0, None, None)]
    df = spark.createDataFrame(rows + odd, "filename string, object_number int, band string, mag_auto double, ra double, dec double")
    root = groups_of(len(rows), lambda i, j: angle(places[i], places[j]) <= step)
    expected = {}
    for source in set(root):
        members = [r for r, of in zip(rows, root) if of == source]
        mags = [r[3] for r in members if r[2] == "g" and r[3] is not None]
        expected[min(r[:2] for r in members)] = (len(members), round(sum(mags) / len(mags), 9) if mags else None)
    got = merge_detections(df).collect()
    assert {(r.filename, r.object_number): (r.n_detections, r.mag_g if r.mag_g is None else round(r.mag_g, 9)) for r in got} == expected
    assert all(0 <= r.ra < 360 and -90 <= r.dec <= 90 and r.mag_z is None for r in got)
    assert merge_detections(df.limit(0)).collect() == []


def test_templates_are_the_deepest_earlier_neighbours(spark):
    rng = random.Random(5)
    pointings = [(0.2, 0.0), (359.5, 0.5), (1.6, 0.0), (50.0, 89.5), (230.0, 89.0), (100.0, -30.0)]
    day = dt.datetime(2020, 1, 1)
    rows = []
    for n in range(300):
        ra, dec = pointings[n % 6]
        date = None if n % 29 == 0 else day + dt.timedelta(days=rng.randrange(40))
        rows.append((n, "gr"[n // 6 % 2], date, ra, dec, float(rng.choice([30, 60, 90])), "object"))
    depths = [(n, rng.choice([0.0, 0.5, 1.0, math.nan, None])) for n in range(0, 280)]
    t_eff = {n: t for n, t in depths if t is not None and t > 0}
    exposures = spark.createDataFrame(rows, "expnum long, band string, date_obs timestamp_ntz, radeg double, decdeg double, exptime double, obstype string")
    expected = {}
    for n, band, date, ra, dec, _, _ in rows:
        earlier = [
            (-t_eff[m] * time, m) for m, other, at, ra2, dec2, time, _ in rows
            if other == band and m in t_eff and date and at and at < date and angle((ra, dec), (ra2, dec2)) <= 1.5
        ]
        expected[n] = (min(earlier)[1], -min(earlier)[0]) if earlier else (None, None)
    got = template_exposures(exposures, spark.createDataFrame(depths, "expnum long, t_eff double"))
    assert {r.expnum: (r.template_expnum, r.effective_exptime) for r in got.collect()} == expected


def test_places_in_footprints_anywhere_on_the_sphere(spark):
    """Small and large footprints across ra 0 and around a pole, and four that are none."""
    def box(ra, dec, half):
        wide = half / math.cos(math.radians(dec))
        return [((ra - wide) % 360, dec - half), ((ra + wide) % 360, dec - half), ((ra + wide) % 360, dec + half), ((ra - wide) % 360, dec + half)]

    shapes = {
        "zero": box(0.0, 0.0, 0.1), "turned": box(0.05, 0.05, 0.1)[::-1], "large": box(359.9, 0.0, 2.0),
        "pole": [(0.0, 89.9), (90.0, 89.9), (180.0, 89.9), (270.0, 89.9)], "south": box(120.0, -60.0, 0.15),
        "crossed": [box(10.0, 0.0, 0.1)[i] for i in (0, 2, 1, 3)], "flat": [(1.0, 0.0), (1.1, 0.0), (1.2, 0.0), (1.3, 0.0)],
        "beyond": [(0.0, 89.9), (1.0, 89.9), (1.0, 90.1), (0.0, 90.1)],
    }
    def cards(corners):
        values = [(f"{k}C{i}", v) for i, c in enumerate(corners, 1) for k, v in zip(("RA", "DEC"), c)]
        return [f"{k:<8}= {v!r:>20}".ljust(80) for k, v in values]

    rows = [(name, cards(corners), None) for name, corners in shapes.items()]
    rows += [("missing", cards(shapes["zero"])[1:], None), ("unread", None, "made-up error")]
    found = footprints.image_footprints(spark.createDataFrame(rows, "path string, cards array<string>, read_error string"))
    assert {r.path for r in found.left_out.collect()} == {"crossed", "flat", "beyond", "missing"}
    assert found.images.count() == 5

    rng = random.Random(7)
    places = [(rng.uniform(-0.3, 0.3) % 360, rng.uniform(-0.3, 0.3)) for _ in range(300)]
    places += [(rng.uniform(0, 360), rng.uniform(89.8, 90)) for _ in range(100)] + [(rng.uniform(119, 121), rng.uniform(-60.3, -59.7)) for _ in range(100)]
    places += [(math.nan, 0.0), (0.0, 91.0), (None, 0.0), (180.0, 0.0), (180.0, -90.0)]

    def inside(place, corners):
        """The sum of the angles under which the edges are seen is a full turn."""
        p = vector(*place)
        seen = []
        for c in corners:
            v = vector(*c)
            along = sum(a * b for a, b in zip(p, v))
            seen.append([a - along * b for a, b in zip(v, p)])
        turn = 0.0
        for u, v in zip(seen, seen[1:] + seen[:1]):
            cross = (u[1] * v[2] - u[2] * v[1], u[2] * v[0] - u[0] * v[2], u[0] * v[1] - u[1] * v[0])
            turn += math.atan2(sum(a * b for a, b in zip(p, cross)), sum(a * b for a, b in zip(u, v)))
        return abs(turn) > math.pi and sum(a * b for a, b in zip(p, vector(*corners[0]))) > 0

    expected = {
        (n, name) for n, place in enumerate(places[:500]) for name in ("zero", "turned", "large", "pole", "south") if inside(place, shapes[name])
    }
    df = spark.createDataFrame([(n, *p) for n, p in enumerate(places)], "n long, at_ra double, at_dec double")
    got = [(r.n, r.path) for r in footprints.images_of_places(df, found.images, "at_ra", "at_dec").collect()]
    assert len(got) == len(set(got)) and set(got) == expected and {name for _, name in got} == {"zero", "turned", "large", "pole", "south"}
    assert footprints.images_of_places(df, found.images.limit(0), "at_ra", "at_dec").collect() == []
