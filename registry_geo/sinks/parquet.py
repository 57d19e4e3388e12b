"""Parquet sinks that never take a table away before its successor is complete.

An output folder holds versions of its tables side by side, each in a folder of its own,
and a log of what was published:

    outputs/version-8c1f.../municipio/...
    outputs/version-8c1f.../cnpj_estab/...
    outputs/published/part-....parquet

A run writes a new version and then adds one small file to the log, which replaces all
its tables at once. Readers (``read_output``) follow the last entry, so a run that stops
at any point leaves them the complete earlier tables. Nothing is deleted here;
``superseded_versions`` lists the folders that no reader needs any more.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG = "published"
LOG_SCHEMA = "number long, output string, version string"
ONLY = "table"  # the name of a folder's table where it holds only one


class NothingPublishedError(LookupError):
    """No complete table was ever written to the folder."""


def new_version(folder: str) -> str:
    """A path for the next version of a folder's tables."""
    return f"{folder.rstrip('/')}/version-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path``, where nothing may be yet; without rows it still has its schema.

    With ``partition_by``, rows are first rebalanced on those columns: adaptive
    execution packs small partitions into shared tasks and splits a partition
    that holds a large share of the rows, so the folder gets a few files per
    value instead of one file per value per task, and no task writes a hot
    value alone.
    """
    if not partition_by:
        df.write.parquet(path)
        return
    df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(path)
    if not _readable(df.sparkSession, path):
        # Without rows there is no partition to carry the schema; one empty file does.
        df.sparkSession.createDataFrame([], df.schema).write.mode("append").parquet(path)


def _readable(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` has a file to take its schema from."""
    try:
        spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return False
        raise
    return True


def _log(spark: SparkSession, folder: str) -> DataFrame:
    """All entries of a folder's log; none where nothing was published yet."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{folder.rstrip('/')}/{LOG}")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], LOG_SCHEMA)
        raise


def publish(spark: SparkSession, folder: str, version: str, outputs: list[str]) -> None:
    """Let readers of ``folder`` find these ``outputs`` in ``version`` from now on, all at the same moment.

    Outputs that this version doesn't hold stay where they are. The entries are one file, which
    becomes visible as a whole when the job commits.
    """
    number = (_log(spark, folder).agg(F.max("number")).first()[0] or 0) + 1
    entries = [(number, output, version.rstrip("/").rsplit("/", 1)[-1]) for output in outputs]
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder.rstrip('/')}/{LOG}")


def _current(spark: SparkSession, folder: str) -> DataFrame:
    """The version that holds each output."""
    last = F.max(F.struct("number", "version"))["version"]
    return _log(spark, folder).groupBy("output").agg(last.alias("version"))


def published_outputs(spark: SparkSession, folder: str) -> list[str]:
    """The names of a folder's complete outputs."""
    return sorted(r.output for r in _log(spark, folder).select("output").distinct().collect())


def read_output(spark: SparkSession, folder: str, output: str = ONLY, schema: StructType | None = None) -> DataFrame:
    """The last complete ``output`` of a folder; ``schema`` keeps partition columns from being guessed."""
    found = _current(spark, folder).where(F.col("output") == output).first()
    if found is None:
        raise NothingPublishedError(f"no complete output {output!r} in {folder}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{found.version}/{output}")


def superseded_versions(spark: SparkSession, folder: str) -> list[str]:
    """Tables of ``folder`` that were published once and have been replaced since."""
    entries = _log(spark, folder).select("output", "version").distinct()
    replaced = entries.join(_current(spark, folder), ["output", "version"], "left_anti").orderBy("version", "output")
    return [f"{folder.rstrip('/')}/{r.version}/{r.output}" for r in replaced.collect()]


def write_replacing(df: DataFrame, folder: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the only table of ``folder``, in place of the one that ``read_output`` found there before."""
    version = new_version(folder)
    write_table(df, f"{version}/{ONLY}", partition_by)
    publish(df.sparkSession, folder, version, [ONLY])


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions of ``path`` that ``df`` holds.

    Files land in a hidden staging folder and move into place when the job
    commits, so a stopped write leaves the partition as it was.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
