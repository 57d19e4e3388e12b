"""Geocoding while establishment records and address points land.

One streaming query reads both. Each batch stores its records and points, and matches the
addresses it can have changed: those of its records, and known ones in a postal code that
got points. What was found is stored per address and batch, the newest counting, so a better
point that lands later revises every establishment at the address without rewriting it.

Every batch writes partitions named by its number. A batch that stopped half-way is run again
by Spark under the same number and replaces what it had written, so nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from registry_geo.functions import state_key
from registry_geo.operators import cleaning, geocode
from registry_geo.operators.geocode import SCOPE
from registry_geo.operators.matching import match_addresses
from registry_geo.schemas import KEPT_ESTABLISHMENT_COLUMNS, STAGE_NONE
from registry_geo.sinks import write_partitions
from registry_geo.streaming.landing_stream import landed_records

FOUND = ["EXACT_LATITUDE", "EXACT_LONGITUDE", "NEAR_LATITUDE", "NEAR_LONGITUDE"]
POINT = "UF string, CEP long, NUM_ENDERECO string, LATITUDE string, LONGITUDE string"
SCHEMAS = {
    "rows": ", ".join(f"{c} string" for c in ("snapshot", *KEPT_ESTABLISHMENT_COLUMNS)) + ", batch long",
    "points": f"{POINT}, batch long",
    "found": f"{SCOPE} string, CEP string, NUMERO string, {', '.join(f'{c} double' for c in FOUND)}, batch long",
}


def stored(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the state: ``rows``, ``points`` or ``found``; empty before its first batch."""
    try:
        return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], SCHEMAS[name])
        raise


def take_batch(landed: DataFrame, batch: int, folder: str) -> None:
    """Store a batch of records (``record``) and points (``point``) and match the addresses that it concerns."""
    spark, number = landed.sparkSession, F.lit(batch).cast("long").alias("batch")
    records = cleaning.kept_columns(cleaning.active(landed.where("record is not null").select("record.*")), ("snapshot",))
    write_partitions(records.select("*", number), f"{folder}/rows", ["batch"])
    write_partitions(landed.where("point is not null").select("point.*", number), f"{folder}/points", ["batch"])

    # Of a batch that is run again, what it found before doesn't count.
    rows, points = (stored(spark, folder, name) for name in ("rows", "points"))
    address = lambda df: cleaning.normalize_establishments(df).select(state_key("UF").alias(SCOPE), "CEP", "NUMERO")
    new_points = geocode.state_points(points.where(F.col("batch") == batch)).select(SCOPE, "CEP").distinct()
    known = stored(spark, folder, "found").where(F.col("batch") < batch).select(SCOPE, "CEP", "NUMERO")
    concerned = address(rows.where(F.col("batch") == batch)).unionByName(known.join(new_points, [SCOPE, "CEP"], "left_semi"))
    concerned = concerned.where(f"{SCOPE} is not null and CEP is not null and length(NUMERO) > 0").distinct()
    near = geocode.state_points(points).join(concerned.select(SCOPE, "CEP").distinct(), [SCOPE, "CEP"], "left_semi")
    found = match_addresses(concerned, near, SCOPE).select(SCOPE, "CEP", "NUMERO", *FOUND, number)
    write_partitions(found, f"{folder}/found", ["batch"])


def start_geocoding(spark: SparkSession, records_dir: str, points_dir: str, points_schema: StructType, folder: str,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Geocode everything that has landed in the two folders since the last start, then stop.

    ``folder`` holds the query's checkpoint and the stored tables.
    """
    records, points = (landed_records(spark, path, max_files_per_trigger, *schema)
                       for path, schema in ((records_dir, ()), (points_dir, (points_schema,))))
    point = F.struct(*[F.col(c.split()[0]).cast(c.split()[1]).alias(c.split()[0]) for c in POINT.split(", ")])
    both = records.select(F.struct("*").alias("record")).unionByName(points.select(point.alias("point")), allowMissingColumns=True)
    return (both.writeStream.foreachBatch(lambda landed, batch: take_batch(landed, batch, folder))
            .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())


def read_geocoded(spark: SparkSession, folder: str, replies: DataFrame) -> DataFrame:
    """All active establishments stored so far with ``snapshot`` and the best coordinates known for each."""
    newest = F.max(F.struct("batch", *FOUND)).alias("_newest")
    found = stored(spark, folder, "found").groupBy(F.struct(SCOPE, "CEP", "NUMERO").alias("address")).agg(newest)
    rows = cleaning.normalize_establishments(stored(spark, folder, "rows").drop("batch"))
    eligible = geocode.with_state_eligibility(rows, stored(spark, folder, "points"))
    placed = eligible.withColumn("address", F.struct(SCOPE, "CEP", "NUMERO")).join(found, "address", "left").select("*", *[f"_newest.{c}" for c in FOUND])
    return geocode.apply_fallback(
        geocode.match_stage(placed).drop("address", "_newest"), replies, F.col("_ELIGIBLE") & (F.col("MATCH_STAGE") == STAGE_NONE))
