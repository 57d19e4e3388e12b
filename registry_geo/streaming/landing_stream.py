"""Streaming ingest of establishment records as they land.

A Structured Streaming query reads new Parquet files of raw records (tagged
``snapshot``, ``archive`` and ``member``) from a landing folder, keeps active
establishments with the 21 kept columns, and appends them to the staged
table partitioned by snapshot and archive.

Exactly-once across restarts comes from Spark's file source and sink: the
checkpoint records which files each micro-batch read, and the sink's commit
log records which output files each batch committed. A restarted query
resumes after the last committed batch; readers of the staged table through
Spark see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from registry_geo.operators.cleaning import active, kept_columns
from registry_geo.schemas import ESTABLISHMENT_COLUMNS, STAGED_ESTABLISHMENT_SCHEMA

LANDED_SCHEMA = StructType(
    [StructField(c, StringType(), True) for c in ("snapshot", "archive", "member")]
    + [StructField(c, StringType(), True) for c in ESTABLISHMENT_COLUMNS]
)


def landed_records(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                   schema: StructType = LANDED_SCHEMA) -> DataFrame:
    """Streaming frame of the raw records in ``landing_dir``'s Parquet files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def active_staged(records: DataFrame) -> DataFrame:
    """Active establishments with snapshot, archive and the 21 kept columns."""
    return kept_columns(active(records), ("snapshot", "archive"))


def start_landing_ingest(spark: SparkSession, landing_dir: str, staged_dir: str, checkpoint_dir: str,
                         available_now: bool = True, processing_time: str | None = None,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream; ``available_now`` drains what has landed and then stops."""
    out = active_staged(landed_records(spark, landing_dir, max_files_per_trigger))
    writer = (
        out.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("snapshot", "archive")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(staged_dir)


def read_staged_stream_output(spark: SparkSession, staged_dir: str) -> DataFrame:
    """The staged table written by the stream: committed files only, columns in order."""
    df = spark.read.schema(STAGED_ESTABLISHMENT_SCHEMA).parquet(staged_dir)
    return df.select(*STAGED_ESTABLISHMENT_SCHEMA.names)
