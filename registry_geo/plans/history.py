"""A history of every establishment's status and address, kept up as months arrive.

A row says in which unbroken run of months an establishment had the same values. When
a month arrives, only the rows that held until the month before can change, so these
are kept apart as the month's ``open`` table; rows that ended are written once, to its
``ended`` table, and not read again by later months.

Months may arrive in any order. An open table holds all values of its month, so a late
month is put in its place by working out the tables after it again from these, never from
the registry. All tables change together, so readers never see a month half placed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_geo.functions import compose_cnpj, digits_only, normalize_cep
from registry_geo.plans.cleaning import _pad
from registry_geo.session import fresh_work_dir, read_table
from registry_geo.sinks.parquet import new_version, publish, published_outputs, read_output, write_table

VALUES = ["SITUACAO_CADASTRAL", "TIPO_LOGRADOURO", "LOGRADOURO", "NUMERO", "BAIRRO", "CEP", "UF", "MUNICIPIO"]


def month_state(rows: DataFrame) -> DataFrame:
    """One row per establishment of a month; of records that differ the smallest counts, null first."""
    cleaned = {"NUMERO": digits_only("NUMERO"), "CEP": normalize_cep("CEP")}
    return (
        rows.select(compose_cnpj("CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV").alias("CNPJ"),
                    F.struct(*[cleaned.get(c, F.col(c)).alias(c) for c in VALUES]).alias("state"))
        .where(F.col("CNPJ").isNotNull())
        .groupBy("CNPJ").agg(F.min("state").alias("state"))
    )


def loaded_months(spark: SparkSession, folder: str) -> list[str]:
    """The months in the history, in order."""
    return [name.removeprefix("open-") for name in published_outputs(spark, folder) if name.startswith("open-")]


def follow(before: DataFrame, previous: str, state: DataFrame, month: str) -> tuple[DataFrame, DataFrame]:
    """The runs of ``previous`` that ended there, and those that hold in ``month``."""
    old, new = before.alias("old"), state.alias("new")
    unchanged = (F.col("old.CNPJ") == F.col("new.CNPJ")) & F.col("old.state").eqNullSafe(F.col("new.state"))
    ended = old.join(new, unchanged, "left_anti").withColumn("valid_to", F.lit(previous))
    still = new.join(old, unchanged, "left").select(
        "new.CNPJ", F.coalesce("old.valid_from", F.lit(month)).alias("valid_from"), "new.state")
    return ended, still


def load_month(spark: SparkSession, rows: DataFrame, month: str, folder: str) -> None:
    """Put the records of ``month`` into the history in ``folder``, in place of earlier ones of that month."""
    loaded = loaded_months(spark, folder)
    version, written = new_version(folder), []
    previous = max((m for m in loaded if m < month), default=None)
    before = read_output(spark, folder, f"open-{previous}") if previous else None
    later = [(m, read_output(spark, folder, f"open-{m}").select("CNPJ", "state")) for m in loaded if m > month]
    for at, state in [(month, month_state(rows)), *later]:
        if before is None:
            tables = {f"open-{at}": state.select("CNPJ", F.lit(at).alias("valid_from"), "state")}
        else:
            ended, still = follow(before, previous, state, at)
            tables = {f"ended-{at}": ended, f"open-{at}": still}
        for name, table in tables.items():
            write_table(table, f"{version}/{name}")
        written += tables
        previous, before = at, spark.read.parquet(f"{version}/open-{at}")
    publish(spark, folder, version, written)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history over all loaded months."""
    last = loaded_months(spark, folder)[-1]
    current = read_output(spark, folder, f"open-{last}").withColumn("valid_to", F.lit(last))
    ended = [read_output(spark, folder, name) for name in published_outputs(spark, folder) if name.startswith("ended-")]
    return reduce(DataFrame.unionByName, ended, current).select(
        "CNPJ", "valid_from", "valid_to", (F.col("valid_to") == last).alias("is_current"), "state.*")


def establishment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every month of the registry in turn; returns the history of all establishments."""
    rows = read_table(spark, tables_dir, "estab_rows")
    months = sorted(r.snapshot for r in rows.select("snapshot").distinct().collect())
    if not months:
        return month_state(rows).select("CNPJ", F.lit("").alias("valid_from"), F.lit("").alias("valid_to"),
                                        F.lit(False).alias("is_current"), "state.*")
    folder = fresh_work_dir(spark, "history")
    for month in months:
        load_month(spark, rows.where(F.col("snapshot") == month), month, folder)
    return read_history(spark, folder)


_VALUES_SQL = ", ".join(VALUES)
ESTABLISHMENT_HISTORY_SQL = f"""
WITH cleaned AS (
  SELECT {_pad('CNPJ_BASICO', 8)} || {_pad('CNPJ_ORDEM', 4)} || {_pad('CNPJ_DV', 2)} AS CNPJ, snapshot,
         SITUACAO_CADASTRAL, TIPO_LOGRADOURO, LOGRADOURO, regexp_replace(NUMERO, '[^0-9]', '', 'g') AS NUMERO, BAIRRO,
         {_pad("regexp_replace(CEP, '[^0-9]', '', 'g')", 8)} AS CEP, UF, MUNICIPIO
  FROM estab_rows),
one AS (
  SELECT * FROM cleaned WHERE CNPJ IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CNPJ, snapshot ORDER BY {", ".join(f"{c} NULLS FIRST" for c in VALUES)}) = 1),
months AS (SELECT snapshot, row_number() OVER (ORDER BY snapshot) AS place
           FROM (SELECT DISTINCT snapshot FROM estab_rows)),
placed AS (
  SELECT one.*, place - row_number() OVER (PARTITION BY CNPJ, {_VALUES_SQL} ORDER BY place) AS run
  FROM one JOIN months USING (snapshot))
SELECT CNPJ, min(snapshot) AS valid_from, max(snapshot) AS valid_to,
       max(snapshot) = (SELECT max(snapshot) FROM estab_rows) AS is_current, {_VALUES_SQL}
FROM placed GROUP BY CNPJ, run, {_VALUES_SQL}
"""
