"""Geocoding jobs over a folder of registry tables.

Rows are the active establishments of the latest snapshot, normalised. Points
come from ``address_points``, replies from ``geocoder_replies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_geo.functions import parse_integer, state_key
from registry_geo.operators import geocode, selection
from registry_geo.operators.cleaning import clean_coordinates as clean_points
from registry_geo.plans.cleaning import (
    CLEAN_COORDINATES_SQL,
    NORMALIZED_ROWS_SQL,
    VALID_POINTS_SQL,
    _DEC,
    latest_active_rows,
    normalize_establishments,
)
from registry_geo.schemas import KEPT_ESTABLISHMENT_COLUMNS, STAGE_NONE, STAGES
from registry_geo.session import read_table


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "address_points")


def _replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "geocoder_replies")


def geocode_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state key: how many active rows it has and whether it can be geocoded."""
    keyed = geocode.with_state_eligibility(latest_active_rows(spark, tables_dir), _points(spark, tables_dir))
    return keyed.groupBy(F.col(geocode.SCOPE).alias("UF")).agg(
        F.count(F.lit(1)).alias("row_count"), F.max("_ELIGIBLE").alias("eligible"))


_LATEST_ACTIVE = "SITUACAO_CADASTRAL = '02' AND snapshot = (SELECT max(snapshot) FROM estab_rows)"

GEOCODE_ELIGIBILITY_SQL = f"""
SELECT upper(trim(UF)) AS UF, count(*) AS row_count,
       coalesce(upper(trim(UF)) <> 'EX' AND upper(trim(UF)) IN (SELECT UF FROM address_points WHERE UF IS NOT NULL),
                false) AS eligible
FROM estab_rows WHERE {_LATEST_ACTIVE} GROUP BY 1
"""


def _by_state(spark: SparkSession, tables_dir: str, with_replies: bool) -> DataFrame:
    rows = normalize_establishments(spark, tables_dir)
    replies = _replies(spark, tables_dir) if with_replies else None
    return geocode.geocode_by_state_key(rows, _points(spark, tables_dir), replies)


def geocode_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of the point with the same state, postal code and number text."""
    g = geocode.exact_by_state_key(normalize_establishments(spark, tables_dir), _points(spark, tables_dir))
    return g.select("CNPJ", "UF", "CEP", "NUMERO", F.col("EXACT_LATITUDE").alias("LATITUDE"),
                    F.col("EXACT_LONGITUDE").alias("LONGITUDE"))


# --- DuckDB reference: a house number of digits, the largest BIGINT standing for any beyond it.
NUMBER_SQL = "CASE WHEN {0} <> '' THEN coalesce(TRY_CAST({0} AS BIGINT), 9223372036854775807) END"

# --- DuckDB reference: rows with an id, their state key and numeric number.
_ROWS = f"""
SELECT *, row_number() OVER () AS rid, upper(trim(UF)) AS k,
       {NUMBER_SQL.format('NUMERO')} AS n
FROM ({NORMALIZED_ROWS_SQL})
"""


def _exact_sql(rows: str, coords: str) -> str:
    """Per row id: the coordinates of the point with the same scope, CEP and number text."""
    return f"""
SELECT r.rid, c.LATITUDE, c.LONGITUDE FROM ({rows}) r
JOIN ({coords}) c ON c.UF = r.k AND c.CEP = r.CEP AND c.NUM_ENDERECO = r.NUMERO
WHERE r.k <> 'EX'
"""


def _nearest_sql(rows: str, coords: str) -> str:
    """Per row id: brute-force closest numeric house number in the same scope and CEP."""
    return f"""
SELECT rid, cn AS MATCHED_NUMBER, LATITUDE, LONGITUDE FROM (
  SELECT r.rid, c.cn, c.LATITUDE, c.LONGITUDE,
         row_number() OVER (PARTITION BY r.rid
                            ORDER BY abs(c.cn - r.n), c.cn DESC, c.LATITUDE, c.LONGITUDE) AS o
  FROM ({rows}) r
  JOIN (SELECT UF, CEP, {NUMBER_SQL.format('NUM_ENDERECO')} AS cn, LATITUDE, LONGITUDE FROM ({coords})) c
    ON c.UF = r.k AND c.CEP = r.CEP
  WHERE r.n IS NOT NULL AND r.k <> 'EX')
WHERE o = 1
"""


GEOCODE_EXACT_SQL = f"""
WITH r AS ({_ROWS}), x AS ({_exact_sql('SELECT * FROM r', CLEAN_COORDINATES_SQL)})
SELECT r.CNPJ, r.UF, r.CEP, r.NUMERO, x.LATITUDE, x.LONGITUDE
FROM r LEFT JOIN x ON x.rid = r.rid
"""


def geocode_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of the closest house number in the same state and postal code."""
    g = _by_state(spark, tables_dir, with_replies=False)
    return g.select("CNPJ", "UF", "CEP", "NUMERO", F.col("NEAR_LATITUDE").alias("LATITUDE"),
                    F.col("NEAR_LONGITUDE").alias("LONGITUDE"), "MATCHED_NUMBER")


GEOCODE_NEAREST_SQL = f"""
WITH r AS ({_ROWS}), m AS ({_nearest_sql('SELECT * FROM r', CLEAN_COORDINATES_SQL)})
SELECT r.CNPJ, r.UF, r.CEP, r.NUMERO, m.LATITUDE, m.LONGITUDE, m.MATCHED_NUMBER
FROM r LEFT JOIN m ON m.rid = r.rid
"""


def _needs_fallback(g: DataFrame) -> DataFrame:
    """Eligible rows that neither address stage placed."""
    return g.where(F.col("_ELIGIBLE") & F.col("EXACT_LATITUDE").isNull() & F.col("NEAR_LATITUDE").isNull())


def geocode_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct search texts to send for eligible rows that the address stages missed."""
    pending = _needs_fallback(_by_state(spark, tables_dir, with_replies=False))
    texts = pending.select(
        F.explode(F.array(
            F.struct(geocode.address_query().alias("query"), F.lit(True).alias("is_address")),
            F.struct(geocode.name_query().alias("query"), F.lit(False).alias("is_address")),
        )).alias("t")
    ).select("t.*").where(F.col("query").isNotNull())
    return texts.groupBy("query").agg(F.max("is_address").alias("_a")).select(
        "query", F.when(F.col("_a"), F.lit("address")).otherwise(F.lit("name")).alias("kind"))


_ADDRESS_SQL = ("array_to_string(list_filter([trim(TIPO_LOGRADOURO), trim(LOGRADOURO), trim(NUMERO), "
                "trim(BAIRRO), trim(UF), 'Brasil'], lambda x: x IS NOT NULL AND x <> ''), ' ')")
_NAME_SQL = "CASE WHEN trim(NOME_FANTASIA) <> '' THEN trim(NOME_FANTASIA) END"

# Rows that the fallback stage looks up: eligible and left unmatched by the address stages.
_PENDING_SQL = f"""
SELECT r.* FROM ({_ROWS}) r
WHERE r.k <> 'EX' AND r.k IN (SELECT UF FROM address_points WHERE UF IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM ({CLEAN_COORDINATES_SQL}) c
                  WHERE c.UF = r.k AND c.CEP = r.CEP AND r.n IS NOT NULL)
"""

GEOCODE_REQUESTS_SQL = f"""
WITH p AS ({_PENDING_SQL}),
t AS (SELECT {_ADDRESS_SQL} AS query, true AS a FROM p
      UNION ALL SELECT {_NAME_SQL}, false FROM p)
SELECT query, CASE WHEN bool_or(a) THEN 'address' ELSE 'name' END AS kind
FROM t WHERE query IS NOT NULL GROUP BY query
"""


def geocoder_reply_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored reply's first hit, read as coordinates, and the sign test."""
    return geocode.parse_replies(_replies(spark, tables_dir))


_JSON_BODY = "CASE WHEN json_valid(body) THEN body END"
PARSED_REPLIES_SQL = f"""
SELECT query, LATITUDE, LONGITUDE, coalesce(LATITUDE < 0 AND LONGITUDE < 0, false) AS accepted FROM (
  SELECT query,
         CASE WHEN ok THEN lat END AS LATITUDE, CASE WHEN ok THEN lon END AS LONGITUDE FROM (
    SELECT query, lat, lon, coalesce(status = 200 AND lat IS NOT NULL AND lon IS NOT NULL, false) AS ok FROM (
      SELECT query, status,
             CASE WHEN regexp_matches(la, '{_DEC}') THEN CAST(la AS DOUBLE) END AS lat,
             CASE WHEN regexp_matches(lo, '{_DEC}') THEN CAST(lo AS DOUBLE) END AS lon
      FROM (SELECT query, status,
                   CASE WHEN json_type(j) = 'ARRAY' THEN json_extract_string(j, '$[0].lat') END AS la,
                   CASE WHEN json_type(j) = 'ARRAY' THEN json_extract_string(j, '$[0].lon') END AS lo
            FROM (SELECT query, any_value(status) AS status,
                         any_value({_JSON_BODY}) AS j
                  FROM geocoder_replies GROUP BY query)))))
"""
GEOCODER_REPLY_PARSE_SQL = PARSED_REPLIES_SQL


def geocode_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the address stages missed, filled from stored replies: address, then name."""
    g = _needs_fallback(_by_state(spark, tables_dir, with_replies=True))
    return g.select("CNPJ", "UF", "LATITUDE", "LONGITUDE", "MATCH_STAGE", F.col("FB_QUERY").alias("QUERY"))


def _fallback_sql(pending: str) -> str:
    """Per row id of ``pending``: the accepted reply of its address text, else of its name."""
    return f"""
SELECT p.rid, coalesce(a.LATITUDE, nm.LATITUDE) AS LATITUDE, coalesce(a.LONGITUDE, nm.LONGITUDE) AS LONGITUDE,
       CASE WHEN a.query IS NOT NULL THEN a.query ELSE nm.query END AS QUERY
FROM (SELECT *, {_ADDRESS_SQL} AS aq, {_NAME_SQL} AS nq FROM ({pending})) p
LEFT JOIN (SELECT * FROM ({PARSED_REPLIES_SQL}) WHERE accepted) a ON a.query = p.aq
LEFT JOIN (SELECT * FROM ({PARSED_REPLIES_SQL}) WHERE accepted) nm ON nm.query = p.nq AND a.query IS NULL
"""


GEOCODE_FALLBACK_SQL = f"""
WITH p AS ({_PENDING_SQL}), f AS ({_fallback_sql('SELECT * FROM p')})
SELECT p.CNPJ, p.UF, f.LATITUDE, f.LONGITUDE,
       CASE WHEN f.LATITUDE IS NOT NULL THEN 'fallback' ELSE 'none' END AS MATCH_STAGE, f.QUERY
FROM p JOIN f ON f.rid = p.rid
"""


def geocode_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact then nearest match, each state limited to the municipalities its rows name."""
    rows = normalize_establishments(spark, tables_dir)
    pairs = selection.reverse_lookup(rows, read_table(spark, tables_dir, "municipality_map"))
    g = geocode.geocode_by_state_municipalities(rows, _points(spark, tables_dir), pairs)
    return g.select("CNPJ", "UF", "CEP", "NUMERO", "LATITUDE", "LONGITUDE", "MATCH_STAGE")


def _limited_coords_sql(rows: str) -> str:
    """Clean points of each state limited to the municipalities that ``rows`` name."""
    pairs = f"""
SELECT DISTINCT upper(trim(e.UF)) AS UF, m.IBGE
FROM (SELECT UF, CASE WHEN regexp_full_match(trim(MUNICIPIO), '[+-]?0*[0-9]{{1,18}}')
                      THEN CAST(trim(MUNICIPIO) AS BIGINT) END AS code FROM ({rows})) e
JOIN municipality_map m ON m.SIAFI = e.code WHERE e.UF IS NOT NULL
"""
    points = f"""
SELECT a.* FROM address_points a
WHERE a.UF NOT IN (SELECT UF FROM ({pairs}))
   OR EXISTS (SELECT 1 FROM ({pairs}) q WHERE q.UF = a.UF AND q.IBGE = a.COD_MUNICIPIO)
"""
    valid = VALID_POINTS_SQL.replace("FROM address_points", f"FROM ({points})")
    return f"""
SELECT UF, CEP, NUM_ENDERECO, p.LATITUDE AS LATITUDE, p.LONGITUDE AS LONGITUDE
FROM (SELECT UF, CEP, NUM_ENDERECO, min({{'LATITUDE': LATITUDE, 'LONGITUDE': LONGITUDE}}) AS p
      FROM ({valid}) GROUP BY UF, CEP, NUM_ENDERECO)
"""


def _staged_sql(rows: str, coords: str, with_fallback: bool, eligible: str) -> str:
    """Rows of ``rows`` (with rid, k, n) and their stage columns against ``coords``."""
    fb_join = ""
    fb_lat = "NULL"
    fb_lon = "NULL"
    fb_q = "NULL"
    if with_fallback:
        pending = f"""
SELECT r.* FROM ({rows}) r
WHERE ({eligible}) AND r.rid NOT IN (SELECT rid FROM x) AND r.rid NOT IN (SELECT rid FROM m)
"""
        fb_join = f"LEFT JOIN ({_fallback_sql(pending)}) f ON f.rid = r.rid"
        fb_lat, fb_lon, fb_q = "f.LATITUDE", "f.LONGITUDE", "f.QUERY"
    return f"""
WITH x AS ({_exact_sql(f'SELECT * FROM ({rows}) r0 WHERE {eligible.replace("r.", "r0.")}', coords)}),
m AS ({_nearest_sql(f'SELECT * FROM ({rows}) r0 WHERE {eligible.replace("r.", "r0.")}', coords)})
SELECT r.*, x.LATITUDE AS X_LAT, x.LONGITUDE AS X_LON, m.LATITUDE AS M_LAT, m.LONGITUDE AS M_LON,
       {fb_lat} AS F_LAT, {fb_lon} AS F_LON, {fb_q} AS F_Q,
       CASE WHEN x.LATITUDE IS NOT NULL THEN 'exact' WHEN m.LATITUDE IS NOT NULL THEN 'nearest'
            WHEN {fb_lat} IS NOT NULL THEN 'fallback' ELSE 'none' END AS STAGE
FROM ({rows}) r LEFT JOIN x ON x.rid = r.rid LEFT JOIN m ON m.rid = r.rid {fb_join}
"""


_STATE_ELIGIBLE = ("coalesce(r.k <> 'EX' AND r.k IN (SELECT UF FROM address_points WHERE UF IS NOT NULL), false)")

GEOCODE_BY_STATE_SQL = f"""
WITH s AS ({_staged_sql(_ROWS, _limited_coords_sql(NORMALIZED_ROWS_SQL), False, _STATE_ELIGIBLE)})
SELECT CNPJ, UF, CEP, NUMERO, coalesce(X_LAT, M_LAT) AS LATITUDE, coalesce(X_LON, M_LON) AS LONGITUDE,
       STAGE AS MATCH_STAGE FROM s
"""


def geocode_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every active establishment with coordinates from the first stage that placed it."""
    return geocode.enriched(_by_state(spark, tables_dir, with_replies=True))


_KEPT = ", ".join(KEPT_ESTABLISHMENT_COLUMNS)
CASCADE_SQL = f"""
SELECT {_KEPT}, CNPJ, coalesce(X_LAT, M_LAT, F_LAT) AS LATITUDE, coalesce(X_LON, M_LON, F_LON) AS LONGITUDE,
       STAGE AS MATCH_STAGE
FROM ({_staged_sql(_ROWS, CLEAN_COORDINATES_SQL, True, _STATE_ELIGIBLE)})
"""
GEOCODE_CASCADE_SQL = CASCADE_SQL


def nearest_match_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of house-number gaps of rows placed by the nearest stage."""
    g = _by_state(spark, tables_dir, with_replies=False)
    placed = g.where(F.col("EXACT_LATITUDE").isNull() & F.col("NEAR_LATITUDE").isNotNull())
    n = parse_integer("NUMERO")
    return (
        placed.select(F.abs(n - F.col("MATCHED_NUMBER")).alias("gap"), (F.col("MATCHED_NUMBER") > n).alias("_fwd"))
        .groupBy("gap").agg(F.count(F.lit(1)).alias("row_count"), F.count_if("_fwd").alias("forward"))
    )


NEAREST_MATCH_GAPS_SQL = f"""
WITH r AS ({_ROWS}), x AS ({_exact_sql('SELECT * FROM r', CLEAN_COORDINATES_SQL)}),
m AS ({_nearest_sql('SELECT * FROM r', CLEAN_COORDINATES_SQL)})
SELECT abs(r.n - m.MATCHED_NUMBER) AS gap, count(*) AS row_count,
       count(*) FILTER (WHERE m.MATCHED_NUMBER > r.n) AS forward
FROM r JOIN m ON m.rid = r.rid WHERE r.rid NOT IN (SELECT rid FROM x) GROUP BY 1
"""


def coverage_of(stages: DataFrame) -> DataFrame:
    """Cumulative coverage after each stage of a frame with MATCH_STAGE."""
    counts = stages.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col("MATCH_STAGE") == s).alias(s) for s in STAGES],
    )
    rows = []
    for i, s in enumerate(STAGES):
        matched = sum((F.col(t) for t in STAGES[: i + 1]), F.lit(0))
        rows.append(F.struct(F.lit(s).alias("stage"), matched.cast("long").alias("matched"),
                             F.col("total").cast("long").alias("total")))
    out = counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.withColumn(
        "pct", F.coalesce(F.try_divide(F.col("matched") * 100.0, F.col("total")), F.lit(0.0)))


def coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative coordinate coverage after exact, nearest and fallback stages."""
    return coverage_of(geocode_cascade(spark, tables_dir))


COVERAGE_REPORT_SQL = f"""
WITH c AS ({CASCADE_SQL}), t AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE MATCH_STAGE = 'exact') AS e,
         count(*) FILTER (WHERE MATCH_STAGE = 'nearest') AS n,
         count(*) FILTER (WHERE MATCH_STAGE = 'fallback') AS f FROM c)
SELECT 'exact' AS stage, e AS matched, total, CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * e / total END AS pct FROM t
UNION ALL SELECT 'nearest', e + n, total, CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * (e + n) / total END FROM t
UNION ALL SELECT 'fallback', e + n + f, total, CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * (e + n + f) / total END FROM t
"""


def stage_counts(df: DataFrame, key: F.Column, name: str) -> DataFrame:
    """Per key: rows, rows per stage, and the share placed by any stage."""
    out = df.groupBy(key.alias(name)).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("MATCH_STAGE") == "exact").alias("exact"),
        F.count_if(F.col("MATCH_STAGE") == "nearest").alias("nearest"),
        F.count_if(F.col("MATCH_STAGE") == "fallback").alias("fallback"),
        F.count_if(F.col("MATCH_STAGE") == STAGE_NONE).alias("no_match"),
    )
    placed = F.col("exact") + F.col("nearest") + F.col("fallback")
    return out.withColumn("pct", placed * 100.0 / F.col("row_count"))


def coverage_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoding coverage of active establishments per state key, by stage."""
    return stage_counts(geocode_cascade(spark, tables_dir), state_key("UF"), "UF")


COVERAGE_BY_STATE_SQL = f"""
SELECT upper(trim(UF)) AS UF, count(*) AS row_count,
       count(*) FILTER (WHERE MATCH_STAGE = 'exact') AS exact,
       count(*) FILTER (WHERE MATCH_STAGE = 'nearest') AS nearest,
       count(*) FILTER (WHERE MATCH_STAGE = 'fallback') AS fallback,
       count(*) FILTER (WHERE MATCH_STAGE = 'none') AS no_match,
       100.0 * count(*) FILTER (WHERE MATCH_STAGE <> 'none') / count(*) AS pct
FROM ({CASCADE_SQL}) GROUP BY 1
"""


def unmatched_postal_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postal codes where eligible rows stayed without coordinates, and whether points exist there."""
    g = _by_state(spark, tables_dir, with_replies=True)
    left = g.where(F.col("_ELIGIBLE") & (F.col("MATCH_STAGE") == STAGE_NONE) & F.col("CEP").isNotNull())
    counts = left.groupBy(F.col(geocode.SCOPE).alias("UF"), "CEP").agg(F.count(F.lit(1)).alias("row_count"))
    with_points = clean_points(_points(spark, tables_dir)).select("UF", "CEP").distinct().withColumn("_p", F.lit(True))
    return counts.join(with_points, ["UF", "CEP"], "left").select(
        "UF", "CEP", "row_count", F.coalesce("_p", F.lit(False)).alias("with_points"))


UNMATCHED_POSTAL_CODES_SQL = f"""
WITH c AS ({CASCADE_SQL})
SELECT upper(trim(c.UF)) AS UF, c.CEP, count(*) AS row_count,
       coalesce(bool_or(p.CEP IS NOT NULL), false) AS with_points
FROM c LEFT JOIN (SELECT DISTINCT UF, CEP FROM ({CLEAN_COORDINATES_SQL})) p
  ON p.UF = upper(trim(c.UF)) AND p.CEP = c.CEP
WHERE c.MATCH_STAGE = 'none' AND c.CEP IS NOT NULL
  AND upper(trim(c.UF)) <> 'EX' AND upper(trim(c.UF)) IN (SELECT UF FROM address_points WHERE UF IS NOT NULL)
GROUP BY 1, 2
"""

__all__ = [
    "geocode_eligibility", "geocode_exact", "geocode_nearest", "geocode_requests",
    "geocoder_reply_parse", "geocode_fallback", "geocode_by_state", "geocode_cascade",
    "nearest_match_gaps", "coverage_report", "coverage_by_state", "unmatched_postal_codes",
]
