"""Reports that combine establishments with their companies and economic activities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_geo.functions import compose_cnpj, non_blank, parse_integer, zero_pad
from registry_geo.operators.geocode import ROW_SALT
from registry_geo.operators.matching import spread_key
from registry_geo.plans.cleaning import _pad, latest_active_rows
from registry_geo.plans.geocoding import GEOCODE_CASCADE_SQL, geocode_cascade
from registry_geo.plans.selection import latest_companies
from registry_geo.schemas import COMPANY_COLUMNS
from registry_geo.session import read_table

ADDRESS_COLUMNS = ["CNAE_PRINCIPAL", "CEP", "NUMERO", "UF", "MUNICIPIO", "LATITUDE", "LONGITUDE", "MATCH_STAGE"]
DIRECTORY_COLUMNS = ["CNPJ", "RAZAO_SOCIAL", "NOME_FANTASIA", "NATUREZA_JURIDICA", "PORTE", "CAPITAL_SOCIAL", *ADDRESS_COLUMNS]


def company_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active establishment with its coordinates and its company's name, nature, size and capital.

    Of several different records of one company the smallest counts, so no
    establishment is multiplied; one without a company record keeps nulls.
    """
    record = F.struct(*COMPANY_COLUMNS[1:])
    companies = (
        latest_companies(spark, tables_dir).where(F.col("CNPJ_BASICO").isNotNull())
        .groupBy(zero_pad("CNPJ_BASICO", 8).alias("_root")).agg(F.min(record).alias("_company"))
    )
    root = spread_key(F.col("CNPJ_BASICO").isNotNull(), zero_pad("CNPJ_BASICO", 8), ROW_SALT)
    placed = geocode_cascade(spark, tables_dir)
    return placed.join(companies, root == F.col("_root"), "left").select("*", "_company.*").select(*DIRECTORY_COLUMNS)


COMPANY_DIRECTORY_SQL = f"""
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY root ORDER BY {", ".join(f"{c} NULLS FIRST" for c in COMPANY_COLUMNS[1:])}) AS o
  FROM (SELECT *, {_pad('CNPJ_BASICO', 8)} AS root FROM company_rows
        WHERE snapshot = (SELECT max(snapshot) FROM company_rows)))
SELECT g.CNPJ, c.RAZAO_SOCIAL, g.NOME_FANTASIA, c.NATUREZA_JURIDICA, c.PORTE, c.CAPITAL_SOCIAL,
       {", ".join("g." + c for c in ADDRESS_COLUMNS)}
FROM ({GEOCODE_CASCADE_SQL}) g LEFT JOIN c ON c.o = 1 AND c.root = {_pad('g.CNPJ_BASICO', 8)}
"""


def activity_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active establishments per municipality and economic activity: with it as main one, and with it at all.

    Municipalities are named by the smallest IBGE code of their SIAFI code, null if
    unknown. Repeated records and codes count once.
    """
    codes = read_table(spark, tables_dir, "municipality_map").groupBy(F.col("SIAFI").alias("_siafi")).agg(F.min("IBGE").alias("IBGE"))
    activity = lambda code, main: F.struct(non_blank(code).alias("CNAE"), F.lit(main).alias("main"))
    secondary = F.transform(F.split(F.coalesce("CNAE_SECUNDARIA", F.lit("")), ","), lambda code: activity(code, False))
    activities = F.concat(F.array(activity(F.col("CNAE_PRINCIPAL"), True)), secondary)
    listed = latest_active_rows(spark, tables_dir).select(
        compose_cnpj("CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV").alias("CNPJ"), parse_integer("MUNICIPIO").alias("_siafi"),
        F.inline(activities)).where("CNPJ is not null and CNAE is not null")
    return (
        listed.join(codes, "_siafi", "left")
        .groupBy("IBGE", "CNAE", "CNPJ").agg(F.max("main").alias("main"))
        .groupBy("IBGE", "CNAE").agg(F.count_if("main").alias("main_count"), F.count("*").alias("any_count"))
    )


ACTIVITY_BY_MUNICIPALITY_SQL = f"""
WITH e AS (
  SELECT {_pad('CNPJ_BASICO', 8)} || {_pad('CNPJ_ORDEM', 4)} || {_pad('CNPJ_DV', 2)} AS CNPJ, CNAE_PRINCIPAL, CNAE_SECUNDARIA,
         CASE WHEN regexp_full_match(trim(MUNICIPIO), '[+-]?0*[0-9]{{1,18}}') THEN CAST(trim(MUNICIPIO) AS BIGINT) END AS code
  FROM estab_rows WHERE SITUACAO_CADASTRAL = '02' AND snapshot = (SELECT max(snapshot) FROM estab_rows)),
a AS (SELECT CNPJ, code, trim(CNAE_PRINCIPAL) AS CNAE, true AS main FROM e
      UNION ALL SELECT CNPJ, code, trim(unnest(string_split(CNAE_SECUNDARIA, ','))), false FROM e),
m AS (SELECT SIAFI, min(IBGE) AS IBGE FROM municipality_map GROUP BY SIAFI)
SELECT m.IBGE, a.CNAE, count(DISTINCT CNPJ) FILTER (WHERE main) AS main_count, count(DISTINCT CNPJ) AS any_count
FROM a LEFT JOIN m ON m.SIAFI = a.code
WHERE CNPJ IS NOT NULL AND CNAE <> '' GROUP BY m.IBGE, a.CNAE
"""
