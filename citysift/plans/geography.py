"""Where cities lie to each other: catchment areas, nearest centres, settlements, near-equal names.

A place is a distinct (city, latitude, longitude), with the coordinates as
numbers.  Distances are great circles on a sphere of radius 6371 km.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citysift.operators.geo import (
    chord_km,
    chord_squared,
    close_groups,
    distance_km,
    in_reach,
    locate,
    middle_cube,
    nearest_greater,
    totals_within,
    widest_level,
    with_point,
)
from citysift.plans.sql_common import CITY_RECORDS_CTE
from citysift.session import stored
from citysift.sources import city_lines
from citysift.sources.lines import city_places

PLACE = ("city", "latitude", "longitude", "population")
#: Lines whose places a task compares by name; their shortened names fit in its memory.
LINES_PER_TASK = 50_000


def _check_positive(name: str, value: float) -> float:
    if isinstance(value, bool) or not isinstance(value, (int, float)) or not value > 0:
        raise ValueError(f"{name} must be greater than 0, got {value!r}")
    return float(value)


def population_within_radius(spark: SparkSession, tables: str, radius_km: float = 25) -> DataFrame:
    """How many places, and people, lie within ``radius_km`` of each place, itself included.

    Compares catchment areas.  Columns: city, latitude, longitude, population,
    n_near, near_population.
    """
    radius_km = _check_positive("radius_km", radius_km)
    places = locate(city_places(city_lines(spark, tables)))
    return places.select("id", *PLACE).join(totals_within(places, radius_km, "population"), "id").drop("id")


def nearest_larger_city(spark: SparkSession, tables: str) -> DataFrame:
    """The closest place with more people, and its distance, to tell local centres from satellites.

    Columns: city, latitude, longitude, population, larger_city, larger_latitude,
    larger_longitude, distance_km; the last four are null for the places with the
    greatest population.
    """
    places = locate(city_places(city_lines(spark, tables)))
    found = nearest_greater(places, "population", ["city", "latitude", "longitude"])
    return places.select("id", *PLACE).join(found, "id", "left").select(
        *PLACE, *[F.col(f"nearest.{c}").alias(f"larger_{c}") for c in PLACE[:3]], "distance_km"
    )


def settlement_clusters(spark: SparkSession, tables: str, link_km: float = 5) -> DataFrame:
    """The settlement of each place: all places that chains of links of at most ``link_km`` connect.

    Counts an agglomeration's people as one.  Columns: city, latitude, longitude,
    population, then the settlement's most populous place (main_city,
    main_latitude, main_longitude; of equals the first by name, then by
    coordinates), n_places and total_population.
    """
    link_km = _check_positive("link_km", link_km)
    places = locate(city_places(city_lines(spark, tables)))
    members = stored(places.select("id", *PLACE).join(close_groups(places, link_km), "id"), "settlements")
    main = F.min(F.struct(-F.col("population"), "city", "latitude", "longitude"))
    settlements = members.groupBy("component").agg(
        main.alias("main"), F.count("*").alias("n_places"), F.sum("population").alias("total_population")
    )
    return members.join(settlements, "component").select(
        *PLACE, *[F.col(f"main.{c}").alias(f"main_{c}") for c in PLACE[:3]], "n_places", "total_population"
    )


def _shortened(name: Column) -> Column:
    """The name without each of its characters in turn; an empty one stays empty."""
    length = F.char_length(name)
    return F.transform(
        F.sequence(F.lit(1), F.greatest(length, F.lit(1))),
        lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, length)),
    )


def similar_city_names(spark: SparkSession, tables: str, max_edits: int = 1, radius_km: float = 25) -> DataFrame:
    """Pairs of places close together whose names differ in at most ``max_edits`` characters.

    Such places are probably one city entered twice.  Columns: city, latitude,
    longitude and other_city, other_latitude, other_longitude (the lesser place
    first), edits and distance_km.  All lines with coordinates count, whatever
    their population.

    Names that differ in k characters become equal when up to k characters are
    left out of each.  Places are dealt to cubes, and matched there by what remains,
    so that only whole places are moved.
    """
    if isinstance(max_edits, bool) or not isinstance(max_edits, int) or max_edits < 0:
        raise ValueError(f"max_edits must be an integer of at least 0, got {max_edits!r}")
    radius_km = _check_positive("radius_km", radius_km)
    chord = chord_km(radius_km)
    level = widest_level(2 * chord)
    lines = city_lines(spark, tables)
    parts = max(spark.sparkContext.defaultParallelism, ceil(lines.count() / LINES_PER_TASK))
    dealt = in_reach(with_point(city_places(lines, any_population=True)), level, chord / 2).select("cube", *PLACE[:3])
    rests = F.array("city")
    for _ in range(max_edits):
        rests = F.array_distinct(F.flatten(F.transform(rests, lambda name: F.array_append(_shortened(name), name))))
    place = F.struct(*PLACE[:3], *"xyz")
    named = with_point(dealt.repartition(parts, "cube")).select("cube", place.alias("place"), F.explode(rests).alias("rest"))
    # The cube is among the keys here and below, so the rows stay where they are.
    groups = named.groupBy("cube", F.xxhash64("rest").alias("rest")).agg(F.collect_list("place").alias("places"))
    pairs = groups.where(F.size("places") > 1).select("cube", "rest", "places", F.explode("places").alias("p"))
    pairs = pairs.select("cube", "rest", "p", F.explode("places").alias("q"))
    pairs = pairs.where((F.col("p") < F.col("q")) & (chord_squared("p", "q") <= chord**2))
    # Two places may share several cubes, and equal names all that remains of them.
    once = (middle_cube("p", "q", level) == F.col("cube")) & (
        (F.col("p.city") != F.col("q.city")) | (F.xxhash64("p.city") == F.col("rest"))
    )
    pairs = pairs.where(once).withColumn("edits", F.levenshtein("p.city", "q.city")).where(F.col("edits") <= max_edits)
    return pairs.drop("rest").distinct().select(
        *[F.col(f"p.{c}").alias(c) for c in PLACE[:3]], *[F.col(f"q.{c}").alias(f"other_{c}") for c in PLACE[:3]],
        "edits", distance_km("p", "q").alias("distance_km"),
    )


def city_map_tiles(spark: SparkSession, tables: str, max_zoom: int = 8) -> DataFrame:
    """A zoomable population map: places, people and the most populous place for each tile with any.

    Zoom z has tiles of 180 / 2^z degrees.  Columns: zoom, x (from 180 degrees west,
    eastwards), y (from the north pole, southwards), n_places, population, label
    (of equally populous places, the first name).  The lines are read for the
    deepest zoom only; every other tile is added up from its four quarters.
    """
    if isinstance(max_zoom, bool) or not isinstance(max_zoom, int) or not 0 <= max_zoom <= 22:
        raise ValueError(f"max_zoom must be an integer from 0 to 22, got {max_zoom!r}")
    side = 180 / 2**max_zoom
    x = F.floor((F.when(F.col("longitude") == 180, -180).otherwise(F.col("longitude")) + 180) / side)
    y = F.least(F.floor((90 - F.col("latitude")) / side), F.lit(2**max_zoom - 1))
    label = F.min(F.struct((-F.col("population")).alias("p"), F.col("city").alias("name")))
    tiles = city_places(city_lines(spark, tables)).groupBy(x.cast("int").alias("x"), y.cast("int").alias("y")).agg(
        F.count("*").alias("n_places"), F.sum("population").alias("population"), label.alias("label")
    )
    deepest = stored(tiles, "map-tiles")
    zooms = F.explode(F.sequence(F.lit(0), F.lit(max_zoom))).alias("zoom")
    up = deepest.select("*", zooms).withColumns({c: F.expr(f"shiftright({c}, {max_zoom} - zoom)") for c in "xy"})
    return up.groupBy("zoom", "x", "y").agg(
        F.sum("n_places").alias("n_places"), F.sum("population").alias("population"), F.min("label")["name"].alias("label")
    )


PLACES_CTE = CITY_RECORDS_CTE + """, coordinates AS (
  SELECT *, regexp_replace(latitude, '\\r$', '') AS la, regexp_replace(longitude, '\\r$', '') AS lo FROM valid_cities
), degrees AS (
  SELECT city, CAST(la AS DOUBLE) AS latitude, CAST(lo AS DOUBLE) AS longitude, population FROM coordinates
  WHERE regexp_full_match(la, '[+-]?[0-9]+([.][0-9]+)?') AND regexp_full_match(lo, '[+-]?[0-9]+([.][0-9]+)?')
), places AS (
  SELECT city, latitude, longitude, greatest(max(population), 0) AS population FROM degrees
  WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 GROUP BY ALL
), distances AS (
  SELECT a.city, a.latitude, a.longitude, a.population, b.city AS city2, b.latitude AS latitude2, b.longitude AS longitude2,
         b.population AS population2,
         2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS km
  FROM places a, places b
)"""

POPULATION_WITHIN_RADIUS_SQL = f"""
WITH {PLACES_CTE}
SELECT city, latitude, longitude, population, count(*) AS n_near, CAST(sum(population2) AS BIGINT) AS near_population
FROM distances WHERE km <= 25 GROUP BY ALL
"""

# The name of the larger place is open where several are equally near, so only the distance is stated.
NEAREST_LARGER_CITY_KM_SQL = f"""
WITH {PLACES_CTE}
SELECT city, latitude, longitude, population, min(km) FILTER (WHERE population2 > population) AS distance_km
FROM distances GROUP BY ALL
"""

CITY_MAP_TILES_SQL = f"""
WITH {PLACES_CTE.split(", distances AS")[0]}, zooms AS (SELECT CAST(range AS INTEGER) AS zoom, 180 / pow(2, range) AS side FROM range(0, 9))
SELECT zoom, CAST(floor((CASE WHEN longitude = 180 THEN 0 ELSE longitude + 180 END) / side) AS INTEGER) AS x,
       CAST(least(floor((90 - latitude) / side), pow(2, zoom) - 1) AS INTEGER) AS y,
       count(*) AS n_places, CAST(sum(population) AS BIGINT) AS population,
       first(city ORDER BY population DESC, city) AS label
FROM places, zooms GROUP BY 1, 2, 3
"""

SIMILAR_CITY_NAMES_SQL = f"""
WITH {PLACES_CTE.replace("FROM valid_cities", "FROM city_records WHERE byte_offset <> 0 AND n_tokens >= 7")}
SELECT city, latitude, longitude, city2 AS other_city, latitude2 AS other_latitude, longitude2 AS other_longitude,
       CAST(levenshtein(city, city2) AS INTEGER) AS edits, km AS distance_km
FROM distances WHERE km <= 25 AND (city, latitude, longitude) < (city2, latitude2, longitude2) AND edits <= 1
"""
