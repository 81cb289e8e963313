"""Distances between places, found without comparing all of them.

Places lie as points on a sphere in three-dimensional space, cut into cubes.
Two places are near each other across the 180th meridian or a pole like anywhere
else, and a place's neighbours are in its own cube or the 26 around it.  Cubes
halve from level to level, so crowded areas can be looked at more closely than
empty ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citysift.operators.graph import connected_components, group_labels
from citysift.session import stored

EARTH_KM = 6371.0
#: Side of the cube at level 0, which holds the sphere, and the level with the smallest cubes (8 metres).
ROOT_KM, FINEST = 16384.0, 21
#: Cubes with at most this many pairs of places between them are compared place by place.
PAIRS = 10_000
#: Cubes with more places than this are halved before their places are compared.
CROWD = 2_000
#: Bits of a cube's number along each axis.
BITS = 21


def side_km(level: int) -> float:
    return ROOT_KM / 2**level


def chord_km(distance_km: float) -> float:
    """The straight line through the sphere between points that far apart on it."""
    return 2 * EARTH_KM * math.sin(min(distance_km / (2 * EARTH_KM), math.pi / 2))


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance (haversine) between the coordinates of two aliased tables."""
    lat1, lon1, lat2, lon2 = (F.radians(F.col(f"{t}.{c}")) for t in (a, b) for c in ("latitude", "longitude"))
    h = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def chord_squared(a: str, b: str) -> Column:
    return reduce(Column.__add__, [F.pow(F.col(f"{a}.{axis}") - F.col(f"{b}.{axis}"), 2) for axis in "xyz"])


def with_point(places: DataFrame) -> DataFrame:
    """Adds to ``places(latitude, longitude, ...)`` the point (x, y, z) in km."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return places.withColumns(
        {"x": EARTH_KM * F.cos(lat) * F.cos(lon), "y": EARTH_KM * F.cos(lat) * F.sin(lon), "z": EARTH_KM * F.sin(lat)}
    )


def locate(places: DataFrame) -> DataFrame:
    """Adds to ``places(latitude, longitude, ...)`` an id and the point (x, y, z) in km, and stores them."""
    return stored(with_point(places).withColumn("id", F.monotonically_increasing_id()), "located-places")


def _packed(x: Column, y: Column, z: Column) -> Column:
    return F.shiftleft(x.cast("bigint"), 2 * BITS) + F.shiftleft(y.cast("bigint"), BITS) + z.cast("bigint")


def _axes(cube: Column | str) -> list[Column]:
    cube = F.col(cube) if isinstance(cube, str) else cube
    return [F.shiftright(cube, shift * BITS).bitwiseAND(2**BITS - 1) for shift in (2, 1, 0)]


def cube(level: int) -> Column:
    """Number of the cube that holds the point (x, y, z)."""
    return _packed(*[F.floor((F.col(axis) + ROOT_KM / 2) / side_km(level)) for axis in "xyz"])


def middle_cube(a: str, b: str, level: int) -> Column:
    """Number of the cube that holds the point half-way between those of two aliased tables."""
    return _packed(*[F.floor(((F.col(f"{a}.{n}") + F.col(f"{b}.{n}")) / 2 + ROOT_KM / 2) / side_km(level)) for n in "xyz"])


def widest_level(km: float) -> int:
    """The level with the smallest cubes that are at least ``km`` wide."""
    return max((n for n in range(FINEST + 1) if side_km(n) >= km), default=0)


def in_reach(points: DataFrame, level: int, km: float) -> DataFrame:
    """The points once for each ``cube`` of the level that is at most ``km`` away along every axis.

    Two points up to twice as far apart meet in the cube that holds the point half-way
    between them.  While ``km`` is small beside the cubes, most points are in one only.
    """
    reach, side = km * (1 + 1e-9) + 1e-6, side_km(level)

    def step(axis: str, shift: float) -> Column:
        at = F.floor((F.col(axis) + (ROOT_KM / 2 + shift)) / side)
        return F.greatest(F.lit(0).cast("bigint"), F.least(F.lit(2**level - 1).cast("bigint"), at))

    found = points
    for n in "xyz":
        found = found.withColumn(f"_{n}", F.explode(F.sequence(step(n, -reach), step(n, reach))))
    centre = F.sqrt(reduce(Column.__add__, [F.pow((F.col(f"_{n}") + 0.5) * side - ROOT_KM / 2, 2) for n in "xyz"]))
    below = EARTH_KM - math.sqrt(max(EARTH_KM**2 - reach**2, 0))  # a straight line between two places runs that deep
    near = found.where(F.abs(centre - EARTH_KM) <= side * 0.8661 + below)  # half a cube's diagonal
    return near.withColumn("cube", _packed(*[F.col(f"_{n}") for n in "xyz"])).drop("_x", "_y", "_z")


def with_neighbours(df: DataFrame, cube_: Column | str, level: int, name: str) -> DataFrame:
    """A row for each cube around ``cube_``, itself included, that the sphere's surface runs through."""
    around = df.withColumn("_step", F.explode(F.sequence(F.lit(0), F.lit(26))))
    offsets = [F.expr(f"cast(_step div {n} % 3 - 1 as bigint)") for n in (9, 3, 1)]
    around = around.withColumns({f"_{n}": axis + offset for n, axis, offset in zip("xyz", _axes(cube_), offsets)})
    centre = F.sqrt(reduce(Column.__add__, [F.pow((F.col(f"_{n}") + 0.5) * side_km(level) - ROOT_KM / 2, 2) for n in "xyz"]))
    inside = reduce(Column.__and__, [F.col(f"_{n}").between(0, 2**level - 1) for n in "xyz"])
    near = around.where(inside & (F.abs(centre - EARTH_KM) <= side_km(level) * 0.8661))  # half a cube's diagonal
    return near.withColumn(name, _packed(*[F.col(f"_{n}") for n in "xyz"])).drop("_step", "_x", "_y", "_z")


def close_cubes(points: DataFrame, km: float) -> tuple[DataFrame, DataFrame]:
    """Pairs of cubes whose places are, or may be, at most ``km`` apart.

    Returns two tables (level, cube, other), in both directions and with each cube
    beside itself.  In the first, all places of one cube are near all of the
    other.  In the second, they have to be compared; there are few of them, or
    the cubes are the smallest.  Crowded cubes are halved until they are in one
    of the two or too far apart.  ``points`` are located places.
    """
    chord = chord_km(km)
    level = widest_level(chord)

    def grid(level: int) -> DataFrame:
        return points.groupBy(cube(level).alias("cube")).agg(F.count("*").alias("n"))

    cubes = grid(level)
    other = cubes.select(F.col("cube").alias("other"), F.col("n").alias("m"))
    # Written first: Spark would put the neighbours' formula into each of the conditions below, too long to be compiled.
    pairs = stored(with_neighbours(cubes, "cube", level, "other").join(other, "other"), "neighbouring-cubes")
    whole, compared = [], []
    while True:
        steps = [F.abs(a - b) for a, b in zip(_axes("cube"), _axes("other"))]
        side = side_km(level)
        least = reduce(Column.__add__, [F.pow(F.greatest(s - 1, F.lit(0)) * side, 2) for s in steps])
        most = reduce(Column.__add__, [F.pow((s + 1) * side, 2) for s in steps])
        few = (F.col("n") * F.col("m") <= PAIRS) | F.lit(level == FINEST)
        kind = F.when(most <= chord**2, "whole").when(few, "compared").otherwise("open")
        found = pairs.where(least <= chord**2 * (1 + 1e-9)).select(F.lit(level).alias("level"), "cube", "other", kind.alias("kind"))
        found = stored(found, "close-cubes")
        whole.append(found.where("kind = 'whole'").drop("kind"))
        compared.append(found.where("kind = 'compared'").drop("kind"))
        crowded = found.where("kind = 'open'")
        if crowded.isEmpty():
            return reduce(DataFrame.unionByName, whole), reduce(DataFrame.unionByName, compared)
        level += 1
        smaller = grid(level).withColumn("parent", _packed(*[F.shiftright(a, 1) for a in _axes("cube")]))
        left = smaller.select(F.col("parent").alias("cube"), F.col("cube").alias("_cube"), "n")
        right = smaller.select(F.col("parent").alias("other"), F.col("cube").alias("_other"), F.col("n").alias("m"))
        pairs = crowded.join(left, "cube").join(right, "other").select(
            F.col("_cube").alias("cube"), F.col("_other").alias("other"), "n", "m"
        )


def in_cubes(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """The points once for each level that occurs in ``pairs``, with level and cube."""
    levels = sorted(r["level"] for r in pairs.select("level").distinct().collect())  # 22 at most
    keys = [F.struct(F.lit(n).alias("level"), cube(n).alias("cube")) for n in levels]
    if not keys:
        return points.withColumns({"level": F.lit(0), "cube": F.lit(0).cast("bigint")}).limit(0)
    return points.withColumn("_key", F.explode(F.array(*keys))).select(*points.columns, "_key.*")


def near_pairs(points: DataFrame, compared: DataFrame, km: float) -> DataFrame:
    """Pairs of aliased points ``a`` and ``b`` of the compared cubes that are at most ``km`` apart."""
    located = in_cubes(points, compared)
    a, b = located.alias("a"), located.withColumnRenamed("cube", "other").alias("b")
    return a.join(compared, ["level", "cube"]).join(b, ["level", "other"]).where(chord_squared("a", "b") <= chord_km(km) ** 2)


def totals_within(points: DataFrame, km: float, value: str) -> DataFrame:
    """For each of the located ``points``: how many lie within ``km``, itself included, and the sum of their ``value``.

    Returns id, n_near and the sum under ``near_`` and the value's name.  A crowded cube
    that lies wholly within reach counts by its totals.
    """
    whole, compared = close_cubes(points, km)
    total = f"near_{value}"
    near = near_pairs(points, compared, km).groupBy(F.col("a.id").alias("id"))
    found = near.agg(F.count("*").alias("n_near"), F.sum(f"b.{value}").alias(total))
    if not whole.isEmpty():
        located = in_cubes(points, whole)
        sums = located.groupBy("level", F.col("cube").alias("other")).agg(F.count("*").alias("n_near"), F.sum(value).alias(total))
        reached = whole.join(sums, ["level", "other"]).groupBy("level", "cube").agg(*[F.sum(c).alias(c) for c in ("n_near", total)])
        found = found.unionByName(located.select("id", "level", "cube").join(reached, ["level", "cube"]).select("id", "n_near", total))
        found = found.groupBy("id").agg(*[F.sum(c).alias(c) for c in ("n_near", total)])
    return found


def _group_within(chord: float):
    """Within each cube: names each point's group, those that links of at most ``chord`` connect, by one of its ids."""

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for members in batch.column("members"):
                node, *axes = (column.to_numpy() for column in members.values.flatten())
                label = np.zeros(len(node), np.int64)
                if len(node) > 1:
                    apart = sum((axis[:, None] - axis) ** 2 for axis in axes)
                    label = group_labels(len(node), *np.nonzero(np.triu(apart <= chord**2, 1)))
                ids.append(node)
                labels.append(node[label])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (ids, labels)], ["id", "label"])

    return group


def _crowd_links(points: DataFrame, km: float) -> DataFrame:
    """Links (a, b) that connect all located points at most ``km`` apart, for crowded areas."""
    whole, compared = close_cubes(points, km)
    links = near_pairs(points, compared.where("cube <= other"), km).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    if not whole.isEmpty():  # all places of two such cubes are linked, so a link from each to one of the other will do
        located = in_cubes(points, whole)
        first = located.groupBy("level", F.col("cube").alias("other")).agg(F.min("id").alias("b"))
        reached = whole.join(first, ["level", "other"]).select("level", "cube", "b")
        links = links.unionByName(located.join(reached, ["level", "cube"]).select(F.col("id").alias("a"), "b"))
    return links


def close_groups(points: DataFrame, km: float) -> DataFrame:
    """Groups of located ``points`` that chains of links of at most ``km`` connect: id, component.

    Groups are found within large cubes first.  Only points on the border of two cubes
    tell which of their groups are one, so that few links are left to follow.
    """
    chord = chord_km(km)
    dealt = in_reach(points.select("id", *"xyz"), widest_level(4 * chord), chord / 2)
    crowded = stored(dealt.groupBy("cube").count().where(F.col("count") > CROWD).select("cube"), "crowded-cubes")
    any_crowded = not crowded.isEmpty()
    calm = dealt.join(crowded, "cube", "left_anti") if any_crowded else dealt
    members = calm.groupBy("cube").agg(F.collect_list(F.struct("id", *"xyz")).alias("members")).select("members")
    labels = members.mapInArrow(_group_within(chord), "id bigint, label bigint")
    if any_crowded:
        inside = stored(dealt.join(crowded, "cube", "left_semi").drop("cube").distinct(), "crowded-places")
        linked = connected_components(_crowd_links(inside, km))
        labels = labels.unionByName(linked.select(F.col("node").alias("id"), F.col("component").alias("label")))
        labels = labels.unionByName(inside.select("id", F.col("id").alias("label")))
    labels = stored(labels.groupBy("id").agg(F.min("label").alias("label"), F.collect_set("label").alias("all")), "near-groups")
    same = labels.where(F.size("all") > 1).select(F.col("label").alias("a"), F.explode("all").alias("b"))
    joined = connected_components(same).withColumnRenamed("node", "label")
    return labels.join(joined, "label", "left").select("id", F.coalesce("component", "label").alias("component"))


def nearest_greater(points: DataFrame, value: str, columns: list[str]) -> DataFrame:
    """For each of the located ``points``: the closest one with a strictly greater ``value``.

    Returns id, distance_km and ``nearest``, a struct of the ``columns`` of that
    point; points of the greatest value have no row.  The search starts among
    small cubes and their surroundings, a quarter of a cube wide, and goes on with
    ever larger ones for those points only that found none so near.  Each of these
    is the greatest around, so they are few, and only greater ones are looked at.
    """
    top = points.agg(F.max(value).alias("top"), F.min(value).alias("least"), F.count("*").alias("n")).first()
    apart = math.sqrt(4 * math.pi * EARTH_KM**2 / max(top["n"], 1))
    level, least = widest_level(4 * apart), top["least"]
    keep = ["id", "latitude", "longitude", "x", "y", "z", value]
    searching = points.where(F.col(value) < F.lit(top["top"])).select(*keep)
    done = []
    while True:
        reach = side_km(level) / 4
        a = searching.withColumn("cube", cube(level)).alias("a")
        b = in_reach(points.where(F.col(value) > F.lit(least)).select("id", *"xyz", value), level, reach).alias("b")
        pairs = a.join(b, (F.col("a.cube") == F.col("b.cube")) & (F.col(f"b.{value}") > F.col(f"a.{value}")), "left")
        # Numbers only, so that Spark aggregates by hash; what else is known of the nearest is joined at the end.
        # With the cube among them, the rows of a point are together already.
        best = pairs.groupBy("a.cube", *[f"a.{c}" for c in keep]).agg(
            F.min(chord_squared("a", "b")).alias("chord"), F.min_by("b.id", chord_squared("a", "b")).alias("nearest")
        )
        best = stored(best.drop("cube"), "nearest-greater")
        near = F.coalesce(F.col("chord") <= reach**2, F.lit(False)) if level else F.lit(True)
        done.append(best.where(near).select("id", "latitude", "longitude", "nearest"))
        searching = best.where(~near).select(*keep)
        least = searching.agg(F.min(value)).first()[0]
        if least is None:
            break
        level = max(0, level - 2)
    a, b = reduce(DataFrame.unionByName, done).alias("a"), points.alias("b")
    return a.join(b, F.col("a.nearest") == F.col("b.id")).select(
        "a.id", distance_km("a", "b").alias("distance_km"), F.struct(*[f"b.{c}" for c in columns]).alias("nearest")
    )
