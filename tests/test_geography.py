"""Distance jobs, map tiles, samples, quantiles and delivery overlap, against brute force and on hand-built places."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from citysift.operators import geo
from citysift.plans import audits, geography, quantiles, sampling
from tests.conftest import UTC, duck_rows, line_rows, normalise, write_line_table

ARRIVED = dt.datetime(2025, 4, 1, tzinfo=UTC)


def km(a, b) -> float:
    """Great-circle distance of two (city, latitude, longitude, ...) rows, by the angle between their directions."""
    u, v = ([math.cos(math.radians(p[1])) * f(math.radians(p[2])) for f in (math.cos, math.sin)] + [math.sin(math.radians(p[1]))] for p in (a, b))
    return 6371 * 2 * math.asin(min(1, math.dist(u, v) / 2))


def write_places(spark, folder, places, **files) -> str:
    lines = ["Country,City,AccentCity,Region,Population,Latitude,Longitude"]
    lines += [f"aa,{city},{city},01,{people},{lat},{lon}" for city, lat, lon, people in places]
    write_line_table(spark, str(folder), "city_file_lines", line_rows({"incoming/2025-04-01/a.csv": (ARRIVED, lines)}))
    return str(folder)


@pytest.fixture(scope="module")
def places() -> list[tuple]:
    """Made-up places: around the 180th meridian, at both poles, a crowded town, and scattered ones."""
    draw = random.Random(8)
    found = [("east", 10.0, 179.95, 50), ("west", 10.0, -179.95, 70), ("line", 10.0, 180.0, 5), ("line", 10.0, -180.0, 5)]
    found += [("north", 90.0, 0.0, 9), ("near north", 89.9, 90.0, 8), ("other side", 89.9, -90.0, 7), ("south", -90.0, 20.0, 9)]
    found += [(f"c{i % 50}", round(50 + draw.gauss(0, 0.05), 4), round(8 + draw.gauss(0, 0.08), 4), draw.randint(0, 40)) for i in range(150)]
    found += [(f"s{i}", round(draw.uniform(-90, 90), 3), round(draw.uniform(-180, 180), 3), draw.randint(0, 999)) for i in range(150)]
    return list({p[:3]: p for p in found}.values())


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory, places) -> str:
    return write_places(spark, tmp_path_factory.mktemp("places"), places)


@pytest.mark.parametrize(("radius", "pairs"), [(25, 10_000), (12, 4), (9000, 100), (30_000, 10_000)])
def test_totals_within_reach(spark, tables, places, monkeypatch, radius, pairs):
    monkeypatch.setattr(geo, "PAIRS", pairs)  # few: crowded cubes are halved, and whole ones counted by totals
    got = {tuple(r)[:4]: tuple(r)[4:] for r in geography.population_within_radius(spark, tables, radius).collect()}
    near = {a: [b[3] for b in places if km(a, b) <= radius] for a in places}
    assert got == {a: (len(people), sum(people)) for a, people in near.items()}


def test_nearest_larger_place(spark, tables, places):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in geography.nearest_larger_city(spark, tables).collect()}
    assert set(got) == set(places)
    for a, (city, lat, lon, distance) in got.items():
        larger = {b[:3]: km(a, b) for b in places if b[3] > a[3]}
        if larger:
            assert distance == pytest.approx(min(larger.values()), abs=1e-6)
            assert larger[city, lat, lon] == pytest.approx(distance, abs=1e-6)
        else:
            assert (city, lat, lon, distance) == (None,) * 4


@pytest.mark.parametrize(("link", "pairs"), [(5, 10_000), (8, 4), (1500, 50)])
def test_settlements(spark, tables, places, monkeypatch, link, pairs):
    monkeypatch.setattr(geo, "PAIRS", pairs)
    group = {p: {p} for p in places}
    for a in places:
        for b in places:
            if group[a] is not group[b] and km(a, b) <= link:
                group[a] |= group[b]
                for c in group[b]:
                    group[c] = group[a]
    expected = set()
    for a, members in group.items():
        main = min(members, key=lambda p: (-p[3], *p[:3]))
        expected.add((*a, *main[:3], len(members), sum(p[3] for p in members)))
    assert {tuple(r) for r in geography.settlement_clusters(spark, tables, link).collect()} == expected


def test_crowded_areas_are_grouped_like_others(spark, tables, places, monkeypatch):
    points = geo.locate(spark.createDataFrame([p[:3] for p in places], "city string, latitude double, longitude double"))

    def groups() -> set[frozenset]:
        found: dict[int, set] = {}
        for r in geo.close_groups(points, 6).collect():
            found.setdefault(r["component"], set()).add(r["id"])
        return {frozenset(g) for g in found.values()}

    whole = groups()
    monkeypatch.setattr(geo, "CROWD", 5)
    assert groups() == whole and len(whole) < len(places)


def test_few_places_are_dealt_to_several_cubes(spark):
    draw = random.Random(3)  # spread evenly over the sphere
    rows = [(math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for _ in range(2000)]
    points = geo.with_point(spark.createDataFrame(rows, "latitude double, longitude double"))
    for cubes, reach in ((50, 12.5), (20, 2.5)):
        level = geo.widest_level(cubes)
        dealt = geo.in_reach(points, level, reach)
        assert 2000 <= dealt.count() <= 2000 * 1.05 * (1 + 2 * reach / geo.side_km(level)) ** 3
        assert dealt.select("latitude", "longitude").distinct().count() == 2000


def rounded(rows) -> list[tuple]:
    return sorted((tuple(round(v, 5) if isinstance(v, float) else v for v in r) for r in normalise(rows)), key=repr)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (geography.population_within_radius, geography.POPULATION_WITHIN_RADIUS_SQL),
        (geography.similar_city_names, geography.SIMILAR_CITY_NAMES_SQL),
        (geography.city_map_tiles, geography.CITY_MAP_TILES_SQL),
        (audits.delivery_overlap, audits.DELIVERY_OVERLAP_SQL),
    ],
)
@pytest.mark.parametrize("folder", ["sf0.001", "odd", "made up"])
def test_jobs_equal_their_sql(spark, data_root, tables, job, sql, folder):
    source = tables if folder == "made up" else f"{data_root}/{folder}"
    columns, expected = duck_rows(source, sql)
    got = job(spark, source)
    assert got.columns == columns
    assert rounded(got.collect()) == rounded(expected)


def test_similar_names_by_edits(spark, tmp_path):
    names = ["ab", "a", "", "abc", "acb", "xbc", "Éab", "éab", "zzzz"]
    tables = write_places(spark, tmp_path, [(name, 0.0, 180.0 if i % 2 else -180.0, "n/a") for i, name in enumerate(names)])

    def edits(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        return row[-1]

    for most in (0, 1, 2):
        got = {(r["city"], r["other_city"]): r["edits"] for r in geography.similar_city_names(spark, tables, most).collect()}
        assert got == {(a, b): edits(a, b) for a in names for b in names if a < b and edits(a, b) <= most}


def test_empty_tables(spark, tmp_path):
    tables = write_places(spark, tmp_path, [])
    jobs = [geography.population_within_radius, geography.nearest_larger_city, geography.settlement_clusters]
    jobs += [geography.similar_city_names, geography.city_map_tiles, sampling.weighted_city_sample, audits.delivery_overlap]
    assert [job(spark, tables).count() for job in jobs] == [0] * len(jobs)


def test_sample_has_the_stated_chances(spark, tmp_path):
    people = [1, 2, 3, 4, 5, 5, 10, 1000, 0, -5]
    tables = write_places(spark, tmp_path, [(f"c{i}", i, i, p) for i, p in enumerate(people)])
    drawn: dict[str, int] = {}
    for seed in range(25):
        rows = sampling.weighted_city_sample(spark, tables, 4, seed).collect()
        assert len({r["city"] for r in rows}) == len(rows) == 4
        assert sum(r["population"] / r["inclusion_probability"] for r in rows) == pytest.approx(1030)
        for r in rows:
            assert r["inclusion_probability"] == pytest.approx(min(1, r["population"] / 10))  # 3 draws over 30 people
            drawn[r["city"]] = drawn.get(r["city"], 0) + 1
    assert drawn["c7"] == drawn["c6"] == 25 and drawn.get("c0", 0) < drawn["c4"] < 25
    again = [sorted(map(tuple, sampling.weighted_city_sample(spark, tables, 4, 3).collect())) for _ in range(2)]
    assert again[0] == again[1]
    assert sampling.weighted_city_sample(spark, tables, 50).count() == 8


def test_quantiles_are_kept_current(spark, tmp_path, places):
    draw = random.Random(1)
    files = {
        f"f{i}.csv": (ARRIVED + dt.timedelta(days=i), ["header", *[f"{draw.choice(['AA', 'aa', ''])},c,c,1,{draw.randint(-9, 10**6)},1,1" for _ in range(3000)]])
        for i in range(3)
    }
    lines = spark.createDataFrame(line_rows(files), "line_id bigint, file_name string, byte_offset bigint, value string, arrived_at timestamp")
    store = str(tmp_path / "store")
    for names in (["f0.csv"], ["f0.csv"], ["f1.csv", "f0.csv"], list(files)):
        quantiles.fold_into_quantile_store(lines.where(lines.file_name.isin(names)), store)
    values: dict[str, list[int]] = {}
    for _, texts in files.values():
        for text in texts[1:]:
            values.setdefault(text.split(",")[0].lower(), []).append(int(text.split(",")[4]))
    rows = quantiles.read_quantile_store(spark, store).collect()
    assert len(rows) == 6 * len(values)
    for country, percent, count, value in rows:
        own = values[country]
        assert count == len(own) and value in own
        assert sum(v < value for v in own) <= (percent + 1) / 100 * count
        assert sum(v <= value for v in own) >= (percent - 1) / 100 * count
    with pytest.raises(ValueError):
        quantiles.read_quantile_store(spark, store, [50, 50])
