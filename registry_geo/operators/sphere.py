"""Distance searches on a sphere through cells that are split where points stand close together.

Places are points of the unit sphere in three dimensions, so the poles and the date line
are places like any other. Space is cut into cubes, 64 out of each in the next level.
A search holds, for every query, the cells that can still matter, with the box around the
points in each. Level by level, cells with many points are replaced by the cells inside
them and every cell is dropped that the boxes prove irrelevant. Only the points of the
cells left at the end are compared one by one, so the work for a query doesn't depend on
how many points its group has or how they are spread.

The columns are: ``grp``, points are searched only within their group; ``owner``, whose point
or query it is; ``x``, ``y`` and ``z``; and for queries ``query``, their identity.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_geo.session import fresh_work_dir

RADIUS_M = 6_371_000
AXES = ("x", "y", "z")
SPLIT = 4  # parts of a cell's edge in the next level
LAST_LEVEL = 10  # cells of 12 metres
CELL_POINTS = 32  # a cell with more points is split

Prune = Callable[[DataFrame], DataFrame]


def on_sphere(latitude: str = "LATITUDE", longitude: str = "LONGITUDE") -> list[Column]:
    """The place of a pair of degrees as ``x``, ``y`` and ``z``."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [(F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z")]


def distance_m(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance in metres between two pairs of degrees."""
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    chord = half(lat2, lat1) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon2, lon1)
    return 2 * RADIUS_M * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def cell_at(level: int) -> Column:
    """The number of a place's cube, 21 bits an axis."""
    x, y, z = (F.floor((F.col(c) + 1) / 2 * SPLIT**level) for c in AXES)
    return (x * 2**42 + y * 2**21 + z).cast("long")


def cells_of(placed: DataFrame, splittable: bool) -> DataFrame:
    """Per cell: its points (``n``), the owner of most of them (``top``), and the box around them."""
    corners = [f(c).alias(f"{c}_{end}") for c in AXES for f, end in ((F.min, "lo"), (F.max, "hi"))]
    outer = [f(f"{c}_{end}").alias(f"{c}_{end}") for c in AXES for f, end in ((F.min, "lo"), (F.max, "hi"))]
    by_owner = placed.groupBy("grp", "parent", "cell", "owner").agg(F.count("*").alias("n"), *corners)
    cells = by_owner.groupBy("grp", "parent", "cell").agg(
        F.max(F.struct("n", "owner")).alias("top"), F.sum("n").alias("n"), *outer)
    return cells.withColumn("open", (F.col("n") > CELL_POINTS) & F.lit(splittable))


def seen_from_query() -> dict[str, Column]:
    """Bounds for a query and a cell: the straight distances to its points, and how many belong to others."""
    near = [F.greatest(F.col(f"{c}_lo") - F.col(c), F.col(c) - F.col(f"{c}_hi"), F.lit(0.0)) for c in AXES]
    far = [F.greatest(F.abs(F.col(f"{c}_lo") - F.col(c)), F.abs(F.col(f"{c}_hi") - F.col(c))) for c in AXES]
    length = lambda parts: F.sqrt(reduce(Column.__add__, [p * p for p in parts]))
    rest = F.col("n") - F.col("top.n")
    others = F.when(F.col("top.owner").eqNullSafe(F.col("owner")), rest).otherwise(F.greatest(rest, F.col("top.n")))
    return {"near": length(near), "far": length(far), "others": others}


def search(queries: DataFrame, points: DataFrame, prune: Prune, first_level: int = 0) -> tuple[DataFrame, DataFrame]:
    """The cells left for each query, and the points in these cells.

    ``prune`` gets every query's cells (``near``, ``far``, ``others``, ``open``) after each level and
    drops or closes some. ``first_level`` skips levels whose cells hold most groups whole.
    Both results carry ``grp``, ``level`` and ``cell``. A query whose group has no points gets no
    cell. Each level is a written table, so a lost executor repeats one level at most.
    """
    spark = queries.sparkSession
    path = fresh_work_dir(spark, "sphere")
    held = ["query", "grp", "owner", *AXES]
    front = queries.select(*held, F.lit(0).cast("long").alias("parent"))
    closed, leaves = None, []
    for level in range(first_level, LAST_LEVEL + 1):
        parent = cell_at(level - 1) if level > first_level else F.lit(0).cast("long")
        placed = points.withColumns({"parent": parent, "cell": cell_at(level)})
        found = front.join(cells_of(placed, level < LAST_LEVEL), ["grp", "parent"]).withColumns(seen_from_query()).select(
            *held, F.lit(level).alias("level"), "cell", "near", "far", "others", "open")
        prune(found if closed is None else found.unionByName(closed)).write.parquet(f"{path}/cells-{level}")
        cells = spark.read.parquet(f"{path}/cells-{level}")

        wanted = cells.where(F.col("level") == level).select("grp", "cell", "open").distinct()
        placed.join(wanted, ["grp", "cell"]).withColumn("level", F.lit(level)).write.parquet(f"{path}/points-{level}")
        points = spark.read.parquet(f"{path}/points-{level}")
        leaves.append(points.where("not open").drop("open", "parent"))
        closed, front = cells.where("not open"), cells.where("open").select(*held, F.col("cell").alias("parent"))
        points = points.where("open").drop("open", "parent", "cell", "level")
        if front.isEmpty():
            break
    return closed, reduce(DataFrame.unionByName, leaves)


def nearest(queries: DataFrame, points: DataFrame, count: int) -> DataFrame:
    """For each query the ``count`` closest points of its group that have another owner.

    ``queries`` hold ``query``, ``grp``, ``owner``, ``LATITUDE`` and ``LONGITUDE``; ``points`` the
    same with ``point`` for ``query``, which must be unique and sort with its owner, all of
    an owner's points in one run. Distances are compared in whole metres (``DISTANCE_M``),
    equal ones by ``point``. ``RANK`` counts from 1; fewer points give fewer rows.
    """
    # Of one place only its first points can be among the closest: as many as asked for and, as
    # one owner may be the query's own, as many more, of each owner no more than asked for.
    place = ["grp", "LATITUDE", "LONGITUDE"]
    first = points.withColumn("_n", F.row_number().over(Window.partitionBy(*place, "owner").orderBy("point"))).where(
        F.col("_n") <= count)
    first = first.withColumn("_n", F.row_number().over(Window.partitionBy(*place).orderBy("point"))).where(
        F.col("_n") <= 2 * count).drop("_n")

    by_query = Window.partitionBy("query")
    so_far = by_query.orderBy("far", "level", "cell").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    metre = 2 / RADIUS_M  # distances that round to the same metre stay together

    def prune(cells: DataFrame) -> DataFrame:
        enough = F.when(F.col("_others") >= count, F.col("far"))
        return (cells.where("others > 0").withColumn("_others", F.sum("others").over(so_far))
                .withColumn("_reach", F.min(enough).over(by_query))
                .where(F.col("_reach").isNull() | (F.col("near") <= F.col("_reach") + metre)).drop("_others", "_reach"))

    degrees = ["LATITUDE", "LONGITUDE"]
    cells, near_points = search(
        queries.select("query", "grp", "owner", *on_sphere()),
        first.select("grp", "owner", "point", *[F.col(c).alias(f"_{c}") for c in degrees], *on_sphere()), prune)
    pairs = cells.select("query", "grp", "level", "cell", F.col("owner").alias("_own")).join(
        near_points.drop(*AXES), ["grp", "level", "cell"]).where(~F.col("owner").eqNullSafe(F.col("_own")))
    measured = pairs.join(queries.select("query", *degrees), "query").select(
        "query", "point", F.round(distance_m("LATITUDE", "LONGITUDE", "_LATITUDE", "_LONGITUDE")).cast("long").alias("DISTANCE_M"))
    rank = F.row_number().over(by_query.orderBy("DISTANCE_M", "point"))
    return measured.withColumn("RANK", rank).where(F.col("RANK") <= count)


def without_neighbour(queries: DataFrame, points: DataFrame, metres: float, first_level: int = 0) -> DataFrame:
    """The queries whose group has points, all of them farther than ``metres``.

    ``queries`` hold ``query``, ``grp``, ``LATITUDE`` and ``LONGITUDE``, ``points`` the last three. A
    cell that lies within the distance as a whole settles its queries at once.
    """
    reach = 2 * F.sin(F.lit(min(metres / RADIUS_M, 3.141592653589793) / 2))
    slack = 1e-9  # some millimetres, left to the exact distance

    def prune(cells: DataFrame) -> DataFrame:
        settled = F.max(F.col("far") < reach - slack).over(Window.partitionBy("query"))
        return (cells.where(F.col("near") <= reach + slack).withColumn("_settled", settled)
                .where(~F.col("_settled") | (F.col("far") < reach - slack))
                .withColumn("open", F.col("open") & ~F.col("_settled")).drop("_settled"))

    owner, degrees = F.lit(None).cast("string").alias("owner"), ["LATITUDE", "LONGITUDE"]
    distinct = points.select("grp", *degrees).distinct()
    cells, near_points = search(
        queries.select("query", "grp", owner, *on_sphere()),
        distinct.select("grp", owner, *[F.col(c).alias(f"_{c}") for c in degrees], *on_sphere()), prune, first_level)
    inside = F.col("far") < reach - slack
    compared = cells.where(~inside).select("query", "grp", "level", "cell").join(
        near_points.drop(*AXES, "owner"), ["grp", "level", "cell"]).join(queries.select("query", *degrees), "query")
    close = compared.where(distance_m("LATITUDE", "LONGITUDE", "_LATITUDE", "_LONGITUDE") <= metres)
    found = cells.where(inside).select("query").unionByName(close.select("query")).distinct()
    return queries.join(distinct.select("grp").distinct(), "grp", "left_semi").join(found, "query", "left_anti")
