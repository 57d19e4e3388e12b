"""Jobs that compare geocoded establishments by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_geo.functions import parse_integer
from registry_geo.operators import cleaning, sphere
from registry_geo.plans.cleaning import CLEAN_KEY_LIST_SQL, NORMALIZED_POINTS_SQL, clean_key_list
from registry_geo.plans.geocoding import GEOCODE_CASCADE_SQL, geocode_cascade
from registry_geo.session import fresh_work_dir, read_table

COMPETITORS = 5
MISPLACED_M = 10_000
MUNICIPALITY_LEVEL = 4  # cells of 50 km, about the size of a municipality


def _placed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoded establishments with coordinates, written once for the searches over them."""
    path = fresh_work_dir(spark, "placed")
    geocode_cascade(spark, tables_dir).where("LATITUDE is not null and LONGITUDE is not null").select(
        "CNPJ", "CNAE_PRINCIPAL", "UF", "MUNICIPIO", "LATITUDE", "LONGITUDE", "MATCH_STAGE").write.parquet(path)
    return spark.read.parquet(path)


def nearest_competitors(spark: SparkSession, tables_dir: str, count: int = COMPETITORS) -> DataFrame:
    """For each establishment on the key list, the closest ones of other companies with the same main activity.

    Distances are great-circle metres. An establishment with several records counts once, as
    the one with the smallest coordinates.
    """
    record = F.min(F.struct("LATITUDE", "LONGITUDE", "CNAE_PRINCIPAL")).alias("_r")
    places = (
        _placed(spark, tables_dir).where("CNPJ is not null and CNAE_PRINCIPAL is not null")
        .groupBy("CNPJ").agg(record)
        .select(F.col("CNPJ").alias("point"), F.col("_r.CNAE_PRINCIPAL").alias("grp"), F.substring("CNPJ", 1, 8).alias("owner"),
                "_r.LATITUDE", "_r.LONGITUDE")
    )
    listed = places.withColumnRenamed("point", "query").join(
        clean_key_list(spark, tables_dir).withColumnRenamed("CNPJ", "query"), "query", "left_semi")
    return sphere.nearest(listed, places, count).select(
        F.col("query").alias("CNPJ"), "RANK", F.col("point").alias("COMPETITOR_CNPJ"), "DISTANCE_M")


_DISTANCE_SQL = """2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians({b}.LATITUDE - {a}.LATITUDE) / 2), 2)
  + cos(radians({a}.LATITUDE)) * cos(radians({b}.LATITUDE)) * pow(sin(radians({b}.LONGITUDE - {a}.LONGITUDE) / 2), 2))))"""

NEAREST_COMPETITORS_SQL = f"""
WITH e AS (
  SELECT * FROM ({GEOCODE_CASCADE_SQL}) WHERE LATITUDE IS NOT NULL AND CNPJ IS NOT NULL AND CNAE_PRINCIPAL IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CNPJ ORDER BY LATITUDE, LONGITUDE, CNAE_PRINCIPAL) = 1),
d AS (
  SELECT a.CNPJ, b.CNPJ AS COMPETITOR_CNPJ, CAST(round({_DISTANCE_SQL.format(a='a', b='b')}) AS BIGINT) AS DISTANCE_M
  FROM e a JOIN e b ON a.CNAE_PRINCIPAL = b.CNAE_PRINCIPAL AND substr(a.CNPJ, 1, 8) <> substr(b.CNPJ, 1, 8)
  WHERE a.CNPJ IN ({CLEAN_KEY_LIST_SQL}))
SELECT CNPJ, CAST(row_number() OVER (PARTITION BY CNPJ ORDER BY DISTANCE_M, COMPETITOR_CNPJ) AS INTEGER) AS RANK,
       COMPETITOR_CNPJ, DISTANCE_M
FROM d QUALIFY RANK <= 5
"""


def misplaced_coordinates(spark: SparkSession, tables_dir: str, metres: float = MISPLACED_M) -> DataFrame:
    """Geocoded establishments farther than ``metres`` from every known address of their municipality.

    Such coordinates are probably wrong matches. Establishments of an unknown municipality, or of
    one without address points, can't be judged and are left out.
    """
    rows = _placed(spark, tables_dir).withColumn("grp", parse_integer("MUNICIPIO"))
    codes = read_table(spark, tables_dir, "municipality_map").select(F.col("SIAFI").alias("grp"), F.col("IBGE").alias("COD_MUNICIPIO"))
    points = cleaning.normalize_points(read_table(spark, tables_dir, "address_points")).where(
        "LATITUDE is not null and LONGITUDE is not null").join(codes.distinct(), "COD_MUNICIPIO")
    # Establishments at one place are judged once.
    place = ["grp", "LATITUDE", "LONGITUDE"]
    places = rows.where("grp is not null").select(*place).distinct().withColumn("query", F.struct(*place))
    wrong = sphere.without_neighbour(places, points, metres, MUNICIPALITY_LEVEL)
    return rows.join(wrong.select(*place), place, "left_semi").select(
        "CNPJ", "UF", "MUNICIPIO", "LATITUDE", "LONGITUDE", "MATCH_STAGE")


MISPLACED_COORDINATES_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER () AS rid,
         CASE WHEN regexp_full_match(trim(MUNICIPIO), '[+-]?0*[0-9]{{1,18}}') THEN CAST(trim(MUNICIPIO) AS BIGINT) END AS code
  FROM ({GEOCODE_CASCADE_SQL}) WHERE LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL),
p AS (
  SELECT DISTINCT m.SIAFI, n.LATITUDE, n.LONGITUDE
  FROM (SELECT * FROM ({NORMALIZED_POINTS_SQL})) n JOIN municipality_map m ON m.IBGE = n.COD_MUNICIPIO
  WHERE n.LATITUDE IS NOT NULL AND n.LONGITUDE IS NOT NULL),
far AS (
  SELECT r.rid FROM r JOIN p ON p.SIAFI = r.code
  GROUP BY r.rid HAVING min({_DISTANCE_SQL.format(a='r', b='p')}) > 10000)
SELECT CNPJ, UF, MUNICIPIO, LATITUDE, LONGITUDE, MATCH_STAGE FROM r SEMI JOIN far USING (rid)
"""
