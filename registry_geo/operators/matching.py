"""Address matching: exact house-number text, then nearest house number.

Both matches happen inside one scope (a state or a municipality) and one
postal code. They run on the distinct addresses of the rows, not on the rows,
so establishments that share an address are matched once; the results are
joined back to the rows afterwards.

The nearest match is an as-of join in both directions with no distance limit.
Spark has no operator for it, so it is composed from windows:

1. Addresses and points are unioned and split into (scope, CEP, bucket)
   partitions, the bucket being ``number div bucket_width``. A window pass
   ascending and one descending find, for each address, the closest point at
   or below and at or above its number inside the bucket.
2. Much smaller windows run over one summary row per bucket (its lowest and
   highest point), ordered by bucket, to bring each bucket the closest point
   of the farther buckets; addresses that found nothing on one side inside
   their bucket take it from there. Summaries are grouped in turn, at most
   ``FAN_OUT`` to a group, and what a group lacks comes from the groups'
   own summaries.

So no window partition grows with a postal code, even one that holds a large
share of all addresses with numbers far apart: every partition spans a fixed
range of numbers. Both windows of a pass share their partitioning, so each
pass costs one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_geo.functions import house_number
from registry_geo.session import stored

# Width of a house-number bucket in the nearest match.
BUCKET_WIDTH = 128
# Summaries in one window partition at most; three levels then cover all 64-bit numbers.
FAN_OUT = 1 << 19
LARGEST_NUMBER = (1 << 63) - 1


def _bucket(width: int) -> Column:
    return F.expr(f"N div {int(width)}")


def _point_struct(n: str, lat: str, lon: str) -> Column:
    return F.struct(F.col(n).alias("N"), F.col(lat).alias("LAT"), F.col(lon).alias("LON"))


def farther_points(buckets: DataFrame, scope: str, largest: int, fan_out: int) -> DataFrame:
    """The closest points outside each bucket: FAR_BELOW and FAR_ABOVE by (scope, CEP, B).

    ``buckets`` has one row per (scope, CEP, B) with its lowest point LO and its
    highest point HI, null where it holds none. No B exceeds ``largest``.
    """
    grouped = buckets.withColumn("P", F.expr(f"B div {int(fan_out)}"))
    # One row per bucket, so the preceding rows are exactly the strictly
    # lower (or, descending, higher) buckets of the group.
    up = (Window.partitionBy(scope, "CEP", "P").orderBy(F.col("B").asc())
          .rowsBetween(Window.unboundedPreceding, -1))
    down = (Window.partitionBy(scope, "CEP", "P").orderBy(F.col("B").desc())
            .rowsBetween(Window.unboundedPreceding, -1))
    below, above = F.last("HI", ignorenulls=True).over(up), F.last("LO", ignorenulls=True).over(down)
    if largest < fan_out:
        return grouped.select(scope, "CEP", "B", below.alias("FAR_BELOW"), above.alias("FAR_ABOVE"))
    inside = grouped.select(scope, "CEP", "B", "P", below.alias("_BELOW"), above.alias("_ABOVE"))
    groups = grouped.groupBy(scope, "CEP", F.col("P").alias("B")).agg(
        F.min_by("LO", F.when(F.col("LO").isNotNull(), F.col("B"))).alias("LO"),
        F.max_by("HI", F.when(F.col("HI").isNotNull(), F.col("B"))).alias("HI"))
    outside = farther_points(groups, scope, largest // fan_out, fan_out).withColumnRenamed("B", "P")
    return inside.join(outside, [scope, "CEP", "P"]).select(
        scope, "CEP", "B", F.coalesce("_BELOW", "FAR_BELOW").alias("FAR_BELOW"),
        F.coalesce("_ABOVE", "FAR_ABOVE").alias("FAR_ABOVE"))


def match_addresses(addresses: DataFrame, points: DataFrame, scope: str,
                    bucket_width: int = BUCKET_WIDTH, fan_out: int = FAN_OUT) -> DataFrame:
    """Exact and nearest point of each address.

    ``addresses``: distinct (scope, CEP, NUMERO) with CEP and a non-empty
    digits-only NUMERO. ``points``: one row per (scope, CEP, NUM_ENDERECO)
    with LATITUDE and LONGITUDE. Returns each address with EXACT_LATITUDE,
    EXACT_LONGITUDE (the point with the same number text), NEAR_LATITUDE,
    NEAR_LONGITUDE and MATCHED_NUMBER (the closest number read as an
    integer; the larger on a tie, the smallest coordinates among points with
    that number).
    """
    w = bucket_width
    addr = addresses.select(
        scope, "CEP", F.col("NUMERO").alias("TXT"),
        house_number("NUMERO").alias("N"),
        F.lit(1).alias("KIND"),
        F.lit(None).cast("double").alias("LAT"), F.lit(None).cast("double").alias("LON"),
    )
    pts = points.select(
        scope, "CEP", F.col("NUM_ENDERECO").alias("TXT"),
        house_number("NUM_ENDERECO").alias("N"),
        F.lit(0).alias("KIND"),
        F.col("LATITUDE").alias("LAT"), F.col("LONGITUDE").alias("LON"),
    )
    # Stored once, since the windows below read it several times, and each would
    # else prepare all addresses and points anew.
    both = stored(addr.unionByName(pts).withColumn("B", _bucket(w)), "addresses")

    is_point = F.col("KIND") == 0
    point = F.when(is_point, _point_struct("N", "LAT", "LON"))
    part = [scope, "CEP", "B"]
    up = (Window.partitionBy(*part)
          .orderBy(F.col("N").asc(), F.col("KIND").asc(), F.col("LAT").desc(), F.col("LON").desc())
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    down = (Window.partitionBy(*part)
            .orderBy(F.col("N").desc(), F.col("KIND").asc(), F.col("LAT").desc(), F.col("LON").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    same_text = Window.partitionBy(*part, "TXT")

    has_n = F.col("N").isNotNull()
    in_bucket = (
        both.withColumns({
            "BELOW": F.when(has_n, F.last(point, ignorenulls=True).over(up)),
            "ABOVE": F.when(has_n, F.last(point, ignorenulls=True).over(down)),
        })
        .withColumn("EXACT", F.max(F.when(is_point, F.struct(F.col("LAT"), F.col("LON")))).over(same_text))
        .where(F.col("KIND") == 1)
        .drop("KIND", "LAT", "LON")
    )

    # Closest points of farther buckets, for addresses missing a side: one
    # summary row per bucket (its lowest and highest point), built from the
    # same deduplicated inputs as the in-bucket pass so neither table is read
    # or deduplicated again.
    buckets = (
        both.where(F.col("N").isNotNull())
        .groupBy(scope, "CEP", "B")
        .agg(
            F.min(point).alias("LO"),
            F.max(F.when(is_point, F.struct(F.col("N").alias("N"), (-F.col("LAT")).alias("LAT"),
                                            (-F.col("LON")).alias("LON")))).alias("_hi"),
        )
        .withColumn("HI", F.when(F.col("_hi").isNotNull(), F.struct(
            F.col("_hi.N").alias("N"), (-F.col("_hi.LAT")).alias("LAT"), (-F.col("_hi.LON")).alias("LON"))))
    )
    farther = farther_points(buckets, scope, LARGEST_NUMBER // w, fan_out)

    joined = in_bucket.join(farther, [scope, "CEP", "B"], "left")
    below = F.coalesce(F.col("BELOW"), F.col("FAR_BELOW"))
    above = F.coalesce(F.col("ABOVE"), F.col("FAR_ABOVE"))
    n = F.col("N")
    pick = (
        F.when(below.isNull(), above)
        .when(above.isNull(), below)
        .when((above.getField("N") - n) <= (n - below.getField("N")), above)
        .otherwise(below)
    )
    return joined.select(
        scope, "CEP", F.col("TXT").alias("NUMERO"),
        F.col("EXACT.LAT").alias("EXACT_LATITUDE"), F.col("EXACT.LON").alias("EXACT_LONGITUDE"),
        pick.getField("LAT").alias("NEAR_LATITUDE"), pick.getField("LON").alias("NEAR_LONGITUDE"),
        pick.getField("N").alias("MATCHED_NUMBER"),
    )


def spread_key(use: Column, key: Column, salt: list[str], buckets: int = 4096) -> Column:
    """Join key that is ``key`` where ``use`` holds, else a never-matching spread value.

    Rows that cannot match would otherwise all carry a null key and land in
    one shuffle partition. Their replacement starts with a control character
    that no normalised key or search text carries and is spread by a hash of
    ``salt`` columns.
    """
    spread = F.concat(F.lit("\u0001"), (F.abs(F.xxhash64(*salt)) % buckets).cast("string"))
    return F.when(use, key.cast("string")).otherwise(spread)


def attach_address_matches(rows: DataFrame, points: DataFrame, scope: str,
                           can_match: Column, salt: list[str]) -> DataFrame:
    """Add EXACT_*, NEAR_* and MATCHED_NUMBER to normalised rows.

    ``points`` is one row per (scope, CEP, NUM_ENDERECO). Only rows where
    ``can_match`` holds and that have a CEP and a non-empty number take part;
    the others get nulls. Every input row comes out once.
    """
    usable = (
        can_match & F.col(scope).isNotNull() & F.col("CEP").isNotNull()
        & F.col("NUMERO").isNotNull() & (F.length("NUMERO") > 0)
    )
    tagged = rows.withColumn("_USE", F.coalesce(usable, F.lit(False)))
    addresses = tagged.where("_USE").select(scope, "CEP", "NUMERO").distinct()
    found = match_addresses(addresses, points, scope).select(
        F.col(scope).cast("string").alias("_MS"), F.col("CEP").alias("_MC"),
        F.col("NUMERO").alias("_MN"),
        "EXACT_LATITUDE", "EXACT_LONGITUDE", "NEAR_LATITUDE", "NEAR_LONGITUDE", "MATCHED_NUMBER",
    )
    use = F.col("_USE")
    out = (
        tagged.withColumns({
            "_JS": F.when(use, F.col(scope).cast("string")),
            "_JC": spread_key(use, F.col("CEP"), salt),
            "_JN": F.when(use, F.col("NUMERO")),
        })
        .join(found, (F.col("_JS") == F.col("_MS")) & (F.col("_JC") == F.col("_MC"))
              & (F.col("_JN") == F.col("_MN")), "left")
    )
    return out.drop("_USE", "_JS", "_JC", "_JN", "_MS", "_MC", "_MN")
