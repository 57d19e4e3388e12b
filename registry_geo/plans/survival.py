"""How long establishments stay open."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from registry_geo.functions import compose_cnpj
from registry_geo.plans.cleaning import _pad
from registry_geo.session import read_table

CLOSED = "08"
RECORD = ["SITUACAO_CADASTRAL", "DATA_SITUACAO_CADASTRAL", "DATA_INICIO_ATIVIDADES", "CNAE_PRINCIPAL"]


def registry_date(text: str) -> Column:
    """The date of a YYYYMMDD text, null if it is none."""
    return F.when(F.col(text).rlike("^[0-9]{8}$"), F.try_to_timestamp(text, F.lit("yyyyMMdd")).cast("date"))


def survival_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each main activity and year of age, the share of establishments still open after it.

    Establishments that are open count up to the latest month, so young ones don't
    lower the share at ages they haven't reached. Those without a usable date or activity are
    left out. Of differing records of one establishment the smallest counts.
    """
    rows = read_table(spark, tables_dir, "estab_rows")
    latest = rows.agg(F.max("snapshot")).first()[0]
    closed = F.coalesce(F.col("SITUACAO_CADASTRAL") == CLOSED, F.lit(False))
    lives = (
        rows.where(F.col("snapshot") == latest)
        .select(compose_cnpj("CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV").alias("CNPJ"), F.struct(*RECORD).alias("record"))
        .where("CNPJ is not null").groupBy("CNPJ").agg(F.min("record").alias("record")).select("record.*")
        .select("CNAE_PRINCIPAL", closed.alias("closed"), registry_date("DATA_INICIO_ATIVIDADES").alias("opened"),
                F.when(closed, registry_date("DATA_SITUACAO_CADASTRAL")).otherwise(F.lit(f"{latest}-01").cast("date")).alias("ended"))
        .where("CNAE_PRINCIPAL is not null and ended >= opened")
    )
    before_birthday = F.date_format("ended", "MMdd") < F.date_format("opened", "MMdd")
    ages = lives.groupBy("CNAE_PRINCIPAL", (F.year("ended") - F.year("opened") - before_birthday.cast("int")).alias("AGE")).agg(
        F.count("*").alias("reached"), F.count_if("closed").alias("closed"))
    every_age = ages.groupBy("CNAE_PRINCIPAL").agg(F.max("AGE").alias("oldest")).select(
        "CNAE_PRINCIPAL", F.explode(F.sequence(F.lit(0), "oldest")).alias("AGE"))
    by_age = Window.partitionBy("CNAE_PRINCIPAL").orderBy("AGE")
    older = Window.partitionBy("CNAE_PRINCIPAL").orderBy(F.desc("AGE"))
    return (
        every_age.join(ages, ["CNAE_PRINCIPAL", "AGE"], "left")
        .select("CNAE_PRINCIPAL", "AGE", F.sum("reached").over(older).alias("AT_RISK"), F.coalesce("closed", F.lit(0)).alias("CLOSED"))
        .withColumn("SURVIVAL", F.product(1 - F.col("CLOSED") / F.col("AT_RISK")).over(by_age))
    )


_DATE = "CASE WHEN regexp_full_match({0}, '[0-9]{{8}}') THEN CAST(try_strptime({0}, '%Y%m%d') AS DATE) END"
SURVIVAL_BY_ACTIVITY_SQL = f"""
WITH r AS (
  SELECT *, {_pad('CNPJ_BASICO', 8)} || {_pad('CNPJ_ORDEM', 4)} || {_pad('CNPJ_DV', 2)} AS CNPJ
  FROM estab_rows WHERE snapshot = (SELECT max(snapshot) FROM estab_rows)),
e AS (SELECT * FROM r WHERE CNPJ IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY CNPJ ORDER BY {", ".join(f"{c} NULLS FIRST" for c in RECORD)}) = 1),
d AS (SELECT CNAE_PRINCIPAL, coalesce(SITUACAO_CADASTRAL = '08', false) AS closed, {_DATE.format('DATA_INICIO_ATIVIDADES')} AS opened,
             CASE WHEN SITUACAO_CADASTRAL = '08' THEN {_DATE.format('DATA_SITUACAO_CADASTRAL')}
                  ELSE CAST(snapshot || '-01' AS DATE) END AS ended FROM e),
a AS (SELECT CNAE_PRINCIPAL, closed,
             year(ended) - year(opened) - CAST(strftime(ended, '%m%d') < strftime(opened, '%m%d') AS INT) AS age
      FROM d WHERE CNAE_PRINCIPAL IS NOT NULL AND ended >= opened),
g AS (SELECT CNAE_PRINCIPAL, unnest(range(0, max(age) + 1)) AS age FROM a GROUP BY CNAE_PRINCIPAL),
c AS (SELECT g.CNAE_PRINCIPAL, g.age, count(*) AS at_risk, count(*) FILTER (WHERE a.closed AND a.age = g.age) AS closed
      FROM g JOIN a ON a.CNAE_PRINCIPAL = g.CNAE_PRINCIPAL AND a.age >= g.age GROUP BY g.CNAE_PRINCIPAL, g.age)
SELECT CNAE_PRINCIPAL, CAST(age AS INT) AS AGE, at_risk AS AT_RISK, closed AS CLOSED,
       product(1 - closed / at_risk) OVER (PARTITION BY CNAE_PRINCIPAL ORDER BY age) AS SURVIVAL
FROM c
"""
