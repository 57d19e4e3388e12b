"""Selection and registry-profile jobs over a folder of registry tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_geo.functions import compose_cnpj, digits_only, has_check_digits, is_active, parse_integer, state_key, zero_pad
from registry_geo.operators import cleaning, selection
from registry_geo.plans.cleaning import CLEAN_KEY_LIST_SQL, _pad, latest_active_rows
from registry_geo.schemas import COMPANY_COLUMNS, ESTABLISHMENT_COLUMNS, KEPT_ESTABLISHMENT_COLUMNS
from registry_geo.session import bounded_broadcast, read_table

# Keys of repeated records are broadcast up to this many: 14 characters each, some 100 MB.
MAX_BROADCAST_KEYS = 1_000_000

_KEPT= ", ".join(KEPT_ESTABLISHMENT_COLUMNS)
_LATEST_ACTIVE = ("SITUACAO_CADASTRAL = '02' AND snapshot = (SELECT max(snapshot) FROM estab_rows)")
_INT_MUNICIPIO = ("CASE WHEN regexp_full_match(trim(MUNICIPIO), '[+-]?0*[0-9]{1,18}') "
                  "THEN CAST(trim(MUNICIPIO) AS BIGINT) END")
_CNPJ = f"{_pad('CNPJ_BASICO', 8)} || {_pad('CNPJ_ORDEM', 4)} || {_pad('CNPJ_DV', 2)}"

# States whose municipalities the municipality jobs request by default.
DEFAULT_STATES = ("SP", "MS")


def requested_codes(crosswalk: DataFrame, states: tuple[str, ...] = DEFAULT_STATES) -> DataFrame:
    """IBGE codes of every municipality the crosswalk lists under ``states``."""
    return crosswalk.where(F.col("UF").isin(*states)).select("IBGE").distinct()


def municipality_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict resolution of the requested IBGE codes to SIAFI code, name and state."""
    crosswalk = read_table(spark, tables_dir, "municipality_map")
    return selection.municipality_lookup(crosswalk, requested_codes(crosswalk))


MUNICIPALITY_LOOKUP_SQL = """
WITH req AS (SELECT DISTINCT IBGE FROM municipality_map WHERE UF IN ('SP', 'MS')),
best AS (SELECT IBGE, min({'SIAFI': SIAFI, 'N': MUNICIPIO_NOME, 'U': UF}) AS b
         FROM municipality_map GROUP BY IBGE)
SELECT best.IBGE, b.SIAFI AS SIAFI, b.N AS MUNICIPIO_NOME, b.U AS UF
FROM best JOIN req ON req.IBGE = best.IBGE
"""


def reverse_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(state key, IBGE) of the municipalities active establishments name."""
    rows = latest_active_rows(spark, tables_dir)
    return selection.reverse_lookup(rows, read_table(spark, tables_dir, "municipality_map"))


REVERSE_LOOKUP_SQL = f"""
SELECT DISTINCT upper(trim(e.UF)) AS UF, m.IBGE
FROM (SELECT UF, {_INT_MUNICIPIO} AS code FROM estab_rows WHERE {_LATEST_ACTIVE}) e
JOIN municipality_map m ON m.SIAFI = e.code
WHERE e.UF IS NOT NULL
"""


def select_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active latest-snapshot rows of the requested municipalities, tagged with IBGE."""
    crosswalk = read_table(spark, tables_dir, "municipality_map")
    chosen = selection.municipality_lookup(crosswalk, requested_codes(crosswalk))
    return selection.select_by_municipality(latest_active_rows(spark, tables_dir), chosen)


SELECTED_MUNICIPALITY_ROWS_SQL = f"""
WITH sel AS ({MUNICIPALITY_LOOKUP_SQL})
SELECT {", ".join("e." + c for c in KEPT_ESTABLISHMENT_COLUMNS)}, sel.IBGE
FROM (SELECT *, {_INT_MUNICIPIO} AS code FROM estab_rows WHERE {_LATEST_ACTIVE}) e
JOIN sel ON sel.SIAFI = e.code
"""
SELECT_BY_MUNICIPALITY_SQL = SELECTED_MUNICIPALITY_ROWS_SQL


def select_by_cnpj(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active latest-snapshot rows whose 14-digit CNPJ is on the key list."""
    keys = cleaning.clean_key_list(cleaning.active_sheet_first_column(read_table(spark, tables_dir, "key_cells")))
    return selection.select_by_cnpj(latest_active_rows(spark, tables_dir), keys)


SELECT_BY_CNPJ_SQL = f"""
SELECT {_KEPT} FROM estab_rows
WHERE {_LATEST_ACTIVE} AND {_CNPJ} IN ({CLEAN_KEY_LIST_SQL})
"""


def latest_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company rows of the latest snapshot, 7 columns."""
    return cleaning.latest(read_table(spark, tables_dir, "company_rows")).select(*COMPANY_COLUMNS)


def select_companies_by_root(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-snapshot company rows whose root is the first 8 digits of a listed key."""
    keys = cleaning.clean_key_list(cleaning.active_sheet_first_column(read_table(spark, tables_dir, "key_cells")))
    return selection.select_companies_by_root(latest_companies(spark, tables_dir), keys)


SELECT_COMPANIES_BY_ROOT_SQL = f"""
SELECT {", ".join(COMPANY_COLUMNS)} FROM company_rows
WHERE snapshot = (SELECT max(snapshot) FROM company_rows)
  AND {_pad('CNPJ_BASICO', 8)} IN (SELECT substr(CNPJ, 1, 8) FROM ({CLEAN_KEY_LIST_SQL}))
"""


def crosswalk_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crosswalk codes listed in more than one row, with the SIAFI a lookup picks."""
    m = read_table(spark, tables_dir, "municipality_map")
    by_ibge = (m.groupBy(F.col("IBGE").alias("code")).agg(F.count(F.lit(1)).alias("row_count"),
                                                          F.min("SIAFI").alias("SIAFI_CHOSEN"))
               .where(F.col("row_count") > 1).select(F.lit("IBGE").alias("kind"), "code", "row_count", "SIAFI_CHOSEN"))
    by_siafi = (m.groupBy(F.col("SIAFI").alias("code")).agg(F.count(F.lit(1)).alias("row_count"))
                .where(F.col("row_count") > 1)
                .select(F.lit("SIAFI").alias("kind"), "code", "row_count",
                        F.lit(None).cast("long").alias("SIAFI_CHOSEN")))
    return by_ibge.unionByName(by_siafi)


CROSSWALK_CHECK_SQL = """
SELECT 'IBGE' AS kind, IBGE AS code, count(*) AS row_count, min(SIAFI) AS SIAFI_CHOSEN
FROM municipality_map GROUP BY IBGE HAVING count(*) > 1
UNION ALL
SELECT 'SIAFI', SIAFI, count(*), CAST(NULL AS BIGINT)
FROM municipality_map GROUP BY SIAFI HAVING count(*) > 1
"""


def registry_status(spark: SparkSession, tables_dir: str, keys: DataFrame) -> DataFrame:
    """Each ``CNPJ`` of ``keys`` with its ``status`` in the latest month: active, inactive or absent."""
    carried = cleaning.latest(read_table(spark, tables_dir, "estab_rows")).select(
        compose_cnpj("CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV").alias("CNPJ"),
        F.coalesce(is_active("SITUACAO_CADASTRAL"), F.lit(False)).alias("_active"),
    ).join(keys, "CNPJ", "left_semi").groupBy("CNPJ").agg(F.max("_active").alias("_any_active"))
    active = F.col("_any_active")
    return keys.join(carried, "CNPJ", "left").select(
        "CNPJ", F.when(active, "active").when(active.isNull(), "absent").otherwise("inactive").alias("status"))


def keys_not_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed keys that select no active establishment, and why."""
    keys = cleaning.clean_key_list(cleaning.active_sheet_first_column(read_table(spark, tables_dir, "key_cells")))
    return registry_status(spark, tables_dir, keys).where("status <> 'active'").withColumnRenamed("status", "reason")


KEYS_NOT_FOUND_SQL = f"""
WITH k AS ({CLEAN_KEY_LIST_SQL}),
c AS (SELECT {_CNPJ} AS CNPJ, bool_or(SITUACAO_CADASTRAL IS NOT DISTINCT FROM '02') AS any_active
      FROM estab_rows WHERE snapshot = (SELECT max(snapshot) FROM estab_rows) GROUP BY 1)
SELECT k.CNPJ, CASE WHEN c.CNPJ IS NULL THEN 'absent' ELSE 'inactive' END AS reason
FROM k LEFT JOIN c ON c.CNPJ = k.CNPJ
WHERE NOT coalesce(c.any_active, false)
"""


def key_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells rejected as keys, with the identifier they would be if a spreadsheet had dropped their leading zeros.

    A proposal needs the right check digits. ``status`` says whether the latest month knows it.
    """
    cells = cleaning.active_sheet_first_column(read_table(spark, tables_dir, "key_cells"))
    digits = digits_only("value")
    padded = F.lpad(digits, 14, "0")
    lost_zeros = F.length(digits).between(1, 13) & digits.rlike("[1-9]") & has_check_digits(padded)
    rejected = cells.where(cleaning.key_of().isNull()).select(
        "workbook", "sheet", "row_no", "value", F.when(lost_zeros, padded).alias("CNPJ"))
    known = registry_status(spark, tables_dir, rejected.select("CNPJ").where("CNPJ is not null").distinct())
    return rejected.join(known, "CNPJ", "left").select("workbook", "sheet", "row_no", "value", "CNPJ", "status")


_DIGIT = "CAST(substr(p, {}, 1) AS INTEGER)"
_CHECK = "(CASE WHEN ({0}) % 11 < 2 THEN 0 ELSE 11 - ({0}) % 11 END)"
_SUM = lambda weights: " + ".join(f"{w} * {_DIGIT.format(i)}" for i, w in enumerate(weights, 1))
KEY_REPAIRS_SQL = f"""
WITH r AS (
  SELECT workbook, sheet, row_no, value, regexp_replace(value, '[^0-9]', '', 'g') AS d, lpad(d, 14, '0') AS p
  FROM key_cells WHERE active AND col_no = 1 AND value IS NOT NULL AND length(d) <> 14),
k AS (
  SELECT *, CASE WHEN length(d) BETWEEN 1 AND 13 AND ltrim(d, '0') <> ''
                  AND {_DIGIT.format(13)} = {_CHECK.format(_SUM([5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]))}
                  AND {_DIGIT.format(14)} = {_CHECK.format(_SUM([6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2]))} THEN p END AS CNPJ FROM r),
c AS (SELECT {_CNPJ} AS CNPJ, bool_or(SITUACAO_CADASTRAL IS NOT DISTINCT FROM '02') AS any_active
      FROM estab_rows WHERE snapshot = (SELECT max(snapshot) FROM estab_rows) GROUP BY 1)
SELECT workbook, sheet, row_no, value, k.CNPJ,
       CASE WHEN k.CNPJ IS NULL THEN NULL WHEN any_active THEN 'active' WHEN c.CNPJ IS NULL THEN 'absent' ELSE 'inactive' END AS status
FROM k LEFT JOIN c ON c.CNPJ = k.CNPJ
"""


def repeated_records(rows: DataFrame, key: Column, name: str) -> DataFrame:
    """Values of ``key`` that several rows carry: how many rows, and how many differ.

    Repeated keys are found from the key alone. Only their rows are compared whole,
    and while the keys are few the other rows are never shuffled.
    """
    keyed = rows.select(key.alias("_key"), F.struct(*rows.columns).alias("_record")).where("_key is not null")
    repeated = keyed.groupBy("_key").count().where("count > 1").select("_key")
    return (
        keyed.join(bounded_broadcast(repeated, MAX_BROADCAST_KEYS), "_key", "left_semi")
        .groupBy(F.col("_key").alias(name))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("_record").alias("distinct_rows"))
    )


def duplicate_establishments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Establishment ids carried by more than one record of the latest snapshot."""
    latest = cleaning.latest(read_table(spark, tables_dir, "estab_rows")).select(*ESTABLISHMENT_COLUMNS)
    return repeated_records(latest, compose_cnpj("CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV"), "CNPJ")


DUPLICATE_ESTABLISHMENTS_SQL = f"""
SELECT {_CNPJ} AS CNPJ, count(*) AS row_count,
       count(DISTINCT ({", ".join(ESTABLISHMENT_COLUMNS)})) AS distinct_rows
FROM estab_rows WHERE snapshot = (SELECT max(snapshot) FROM estab_rows) AND {_CNPJ} IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""


def duplicate_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company roots carried by more than one record of the latest snapshot."""
    return repeated_records(latest_companies(spark, tables_dir), zero_pad("CNPJ_BASICO", 8), "CNPJ_BASICO")


DUPLICATE_COMPANIES_SQL = f"""
SELECT {_pad('CNPJ_BASICO', 8)} AS CNPJ_BASICO, count(*) AS row_count,
       count(DISTINCT ({", ".join(COMPANY_COLUMNS)})) AS distinct_rows
FROM company_rows WHERE snapshot = (SELECT max(snapshot) FROM company_rows) AND CNPJ_BASICO IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
"""


def distinct_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """States of active establishments with their municipality and row counts."""
    rows = latest_active_rows(spark, tables_dir)
    return (
        rows.select(state_key("UF").alias("UF"), parse_integer("MUNICIPIO").alias("_code"))
        .where(F.col("UF").isNotNull())
        .groupBy("UF")
        .agg(F.count_distinct("_code").alias("municipalities"), F.count(F.lit(1)).alias("row_count"))
    )


DISTINCT_STATES_SQL = f"""
SELECT upper(trim(UF)) AS UF, count(DISTINCT {_INT_MUNICIPIO}) AS municipalities, count(*) AS row_count
FROM estab_rows WHERE {_LATEST_ACTIVE} AND UF IS NOT NULL GROUP BY 1
"""


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records read and active per archive member of the latest snapshot."""
    latest = cleaning.latest(read_table(spark, tables_dir, "estab_rows"))
    return latest.groupBy("archive", "member").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(is_active("SITUACAO_CADASTRAL")).alias("rows_active"),
    )


ROW_COUNTS_SQL = """
SELECT archive, member, count(*) AS rows_read,
       count(*) FILTER (WHERE SITUACAO_CADASTRAL = '02') AS rows_active
FROM estab_rows WHERE snapshot = (SELECT max(snapshot) FROM estab_rows) GROUP BY archive, member
"""
