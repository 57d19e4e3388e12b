"""Cleaning jobs over a folder of registry tables.

Each job takes a session and the folder holding one ``{table}.parquet`` per
table, and returns a lazy DataFrame. The ``*_SQL`` constants state the same
results in DuckDB SQL over views named after the tables; the tests compare
the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_geo.operators import cleaning as ops
from registry_geo.schemas import KEPT_ESTABLISHMENT_COLUMNS
from registry_geo.session import read_table

_KEPT = ", ".join(KEPT_ESTABLISHMENT_COLUMNS)


def active_establishments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active establishments of every snapshot, projected to the 21 kept columns."""
    rows = read_table(spark, tables_dir, "estab_rows")
    return ops.kept_columns(ops.active(rows), ("snapshot", "archive"))


ACTIVE_ESTABLISHMENTS_SQL = f"""
SELECT snapshot, archive, {_KEPT}
FROM estab_rows WHERE SITUACAO_CADASTRAL = '02'
"""


def latest_active_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active rows of the latest snapshot, 21 kept columns."""
    rows = read_table(spark, tables_dir, "estab_rows")
    return ops.kept_columns(ops.active(ops.latest(rows)))


def normalize_establishments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active latest-snapshot establishments with normalised CEP, NUMERO and CNPJ."""
    return ops.normalize_establishments(latest_active_rows(spark, tables_dir))


def _pad(expr: str, width: int) -> str:
    return f"CASE WHEN length({expr}) >= {width} THEN {expr} ELSE lpad({expr}, {width}, '0') END"


NORMALIZED_ROWS_SQL = f"""
SELECT CNPJ_BASICO, CNPJ_ORDEM, CNPJ_DV, MATRIZ_FILIAL, NOME_FANTASIA, SITUACAO_CADASTRAL,
       DATA_SITUACAO_CADASTRAL, MOTIVO_SITUACAO_CADASTRAL, DATA_INICIO_ATIVIDADES, CNAE_PRINCIPAL,
       CNAE_SECUNDARIA, TIPO_LOGRADOURO, LOGRADOURO,
       regexp_replace(NUMERO, '[^0-9]', '', 'g') AS NUMERO,
       COMPLEMENTO, BAIRRO,
       {_pad("regexp_replace(CEP, '[^0-9]', '', 'g')", 8)} AS CEP,
       UF, MUNICIPIO, DDD1, TELEFONE_1,
       {_pad('CNPJ_BASICO', 8)} || {_pad('CNPJ_ORDEM', 4)} || {_pad('CNPJ_DV', 2)} AS CNPJ,
       CAST(NULL AS DOUBLE) AS LATITUDE, CAST(NULL AS DOUBLE) AS LONGITUDE
FROM estab_rows
WHERE SITUACAO_CADASTRAL = '02' AND snapshot = (SELECT max(snapshot) FROM estab_rows)
"""

NORMALIZE_ESTABLISHMENTS_SQL = NORMALIZED_ROWS_SQL

_DEC = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Normalised coordinate rows, before validity and one-per-address rules.
NORMALIZED_POINTS_SQL = f"""
SELECT UF, COD_MUNICIPIO,
       {_pad('CAST(CEP AS VARCHAR)', 8)} AS CEP,
       regexp_replace(NUM_ENDERECO, '[^0-9]', '', 'g') AS NUM_ENDERECO,
       CASE WHEN regexp_matches(LATITUDE, '{_DEC}') THEN CAST(LATITUDE AS DOUBLE) END AS LATITUDE,
       CASE WHEN regexp_matches(LONGITUDE, '{_DEC}') THEN CAST(LONGITUDE AS DOUBLE) END AS LONGITUDE
FROM address_points
"""

VALID_POINTS_SQL = f"""
SELECT * FROM ({NORMALIZED_POINTS_SQL})
WHERE NUM_ENDERECO IS NOT NULL AND length(NUM_ENDERECO) > 0
  AND LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL
"""


def clean_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid point per state, postal code and house-number text."""
    return ops.clean_coordinates(read_table(spark, tables_dir, "address_points"))


CLEAN_COORDINATES_SQL = f"""
SELECT UF, CEP, NUM_ENDERECO, p.LATITUDE AS LATITUDE, p.LONGITUDE AS LONGITUDE
FROM (SELECT UF, CEP, NUM_ENDERECO, min({{'LATITUDE': LATITUDE, 'LONGITUDE': LONGITUDE}}) AS p
      FROM ({VALID_POINTS_SQL}) GROUP BY UF, CEP, NUM_ENDERECO)
"""


def coordinate_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: coordinate rows kept, and those removed by each cleaning rule."""
    raw = read_table(spark, tables_dir, "address_points").select(
        "UF", "CEP", "NUM_ENDERECO", "LATITUDE", "LONGITUDE")
    norm = ops.normalize_points(raw)
    has_number = F.col("NUM_ENDERECO").isNotNull() & (F.length("NUM_ENDERECO") > 0)
    has_coords = F.col("LATITUDE").isNotNull() & F.col("LONGITUDE").isNotNull()
    counts = norm.groupBy("UF").agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(~has_number | F.col("NUM_ENDERECO").isNull()).alias("no_number"),
        F.count_if(has_number & ~has_coords).alias("bad_coordinate"),
        F.count_if(has_number & has_coords).alias("_valid"),
    )
    kept = ops.one_point_per_address(norm.where(ops.valid_point()), ["UF"]).groupBy("UF").agg(
        F.count(F.lit(1)).alias("kept"))
    return (
        counts.join(kept, "UF", "left")
        .select("UF", "points", "no_number", "bad_coordinate",
                F.coalesce("kept", F.lit(0)).cast("long").alias("kept"),
                (F.col("_valid") - F.coalesce("kept", F.lit(0))).cast("long").alias("repeats"))
    )


COORDINATE_QUALITY_REPORT_SQL = f"""
WITH n AS ({NORMALIZED_POINTS_SQL}),
c AS (
  SELECT UF, count(*) AS points,
         count(*) FILTER (WHERE NUM_ENDERECO IS NULL OR length(NUM_ENDERECO) = 0) AS no_number,
         count(*) FILTER (WHERE length(NUM_ENDERECO) > 0 AND (LATITUDE IS NULL OR LONGITUDE IS NULL)) AS bad_coordinate,
         count(*) FILTER (WHERE length(NUM_ENDERECO) > 0 AND LATITUDE IS NOT NULL AND LONGITUDE IS NOT NULL) AS valid
  FROM n GROUP BY UF),
k AS (SELECT UF, count(*) AS kept FROM ({CLEAN_COORDINATES_SQL}) GROUP BY UF)
SELECT c.UF, c.points, c.no_number, c.bad_coordinate, coalesce(k.kept, 0) AS kept,
       c.valid - coalesce(k.kept, 0) AS repeats
FROM c LEFT JOIN k ON c.UF = k.UF
"""


def coordinate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses whose valid points disagree, with the point kept for them."""
    pts = ops.valid_points(read_table(spark, tables_dir, "address_points").select(
        "UF", "CEP", "NUM_ENDERECO", "LATITUDE", "LONGITUDE"))
    pair = F.struct("LATITUDE", "LONGITUDE")
    return (
        pts.groupBy("UF", "CEP", "NUM_ENDERECO")
        .agg(F.count_distinct(pair).alias("points"), F.count(F.lit(1)).alias("row_count"),
             F.min(pair).alias("_kept"))
        .where(F.col("points") > 1)
        .select("UF", "CEP", "NUM_ENDERECO", "points", "row_count",
                F.col("_kept.LATITUDE").alias("LATITUDE"), F.col("_kept.LONGITUDE").alias("LONGITUDE"))
    )


COORDINATE_CONFLICTS_SQL = f"""
SELECT UF, CEP, NUM_ENDERECO, count(DISTINCT (LATITUDE, LONGITUDE)) AS points, count(*) AS row_count,
       min({{'LATITUDE': LATITUDE, 'LONGITUDE': LONGITUDE}}).LATITUDE AS LATITUDE,
       min({{'LATITUDE': LATITUDE, 'LONGITUDE': LONGITUDE}}).LONGITUDE AS LONGITUDE
FROM ({VALID_POINTS_SQL}) GROUP BY UF, CEP, NUM_ENDERECO
HAVING count(DISTINCT (LATITUDE, LONGITUDE)) > 1
"""


def clean_key_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct 14-digit identifiers on the active sheets of the key-list workbooks."""
    cells = ops.active_sheet_first_column(read_table(spark, tables_dir, "key_cells"))
    return ops.clean_key_list(cells)


CLEAN_KEY_LIST_SQL = """
SELECT DISTINCT regexp_replace(value, '[^0-9]', '', 'g') AS CNPJ
FROM key_cells
WHERE active AND col_no = 1 AND value IS NOT NULL
  AND length(regexp_replace(value, '[^0-9]', '', 'g')) = 14
"""


def key_list_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook: first-column cells accepted as identifiers and rejected."""
    cells = read_table(spark, tables_dir, "key_cells")
    workbooks = cells.select("workbook").distinct()
    key = ops.key_of("value")
    counts = ops.active_sheet_first_column(cells).groupBy("workbook").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(key.isNotNull()).alias("accepted"),
        F.count_if(key.isNull()).alias("rejected"),
        F.count_distinct(key).alias("keys"),
    )
    zero = F.lit(0).cast("long")
    return workbooks.join(counts, "workbook", "left").select(
        "workbook", *[F.coalesce(c, zero).alias(c) for c in ("cells", "accepted", "rejected", "keys")])


KEY_LIST_REJECTS_SQL = """
WITH c AS (
  SELECT workbook, CASE WHEN length(regexp_replace(value, '[^0-9]', '', 'g')) = 14
                        THEN regexp_replace(value, '[^0-9]', '', 'g') END AS k
  FROM key_cells WHERE active AND col_no = 1 AND value IS NOT NULL)
SELECT w.workbook, coalesce(a.cells, 0) AS cells, coalesce(a.accepted, 0) AS accepted,
       coalesce(a.rejected, 0) AS rejected, coalesce(a.keys, 0) AS keys
FROM (SELECT DISTINCT workbook FROM key_cells) w
LEFT JOIN (SELECT workbook, count(*) AS cells, count(k) AS accepted, count(*) - count(k) AS rejected,
                  count(DISTINCT k) AS keys FROM c GROUP BY workbook) a ON a.workbook = w.workbook
"""

__all__ = [
    "active_establishments", "normalize_establishments", "clean_coordinates",
    "coordinate_quality_report", "coordinate_conflicts", "clean_key_list", "key_list_rejects",
]
