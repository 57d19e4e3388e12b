"""The three registry outputs and the run that produces them together.

* ``municipio``: geocoded active establishments of requested municipalities,
  each municipality matched only against its own points, written as one
  partition per municipality label.
* ``cnpj_estab``: geocoded active establishments named on key lists, each
  state matched against its points limited to the municipalities the listed
  rows name.
* ``cnpj_empresa``: company records whose root is on the key lists.

The pipeline functions take DataFrames and paths; the jobs at the end read
a folder of registry tables.
"""

from __future__ import annotations

import logging
import warnings
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_geo.functions import output_label
from registry_geo.operators import cleaning, geocode, selection
from registry_geo.plans import geocoding as _g
from registry_geo.plans import ingest
from registry_geo.plans.cleaning import CLEAN_KEY_LIST_SQL as _KEYLIST
from registry_geo.plans.cleaning import NORMALIZED_ROWS_SQL as _NORM
from registry_geo.plans.cleaning import VALID_POINTS_SQL as _VALID
from registry_geo.plans.cleaning import latest_active_rows
from registry_geo.plans.selection import MUNICIPALITY_LOOKUP_SQL as _LOOKUP
from registry_geo.plans.snapshots import INGEST_COMPANIES_SQL as _COMPANIES
from registry_geo.plans.geocoding import stage_counts
from registry_geo.plans.selection import requested_codes
from registry_geo.schemas import COMPANY_COLUMNS, KEPT_ESTABLISHMENT_COLUMNS
from registry_geo.session import fresh_work_dir, read_table, stored
from registry_geo.sinks import new_version, publish, write_table
from registry_geo.sources.coordinates import coordinate_states, scan_coordinates
from registry_geo.sources.landing import landing_manifest
from registry_geo.sources.workbooks import scan_workbook_keys

log = logging.getLogger(__name__)

MUNICIPIO = "municipio"
CNPJ_ESTAB = "cnpj_estab"
CNPJ_EMPRESA = "cnpj_empresa"
OUTPUTS = (MUNICIPIO, CNPJ_ESTAB, CNPJ_EMPRESA)


class OutputError(ValueError):
    """An output cannot be produced with the given options or data."""


def resolve_selection(crosswalk: DataFrame, codes: DataFrame | Iterable[int],
                      state: str | None = None) -> DataFrame:
    """Strictly resolved municipalities with their LABEL; ``state`` overrides the crosswalk's."""
    chosen = selection.municipality_lookup(crosswalk, codes)
    if state is not None:
        chosen = chosen.withColumn("UF", F.lit(state.strip().upper()))
    return chosen.withColumn("LABEL", output_label("MUNICIPIO_NOME", "IBGE"))


def check_states_have_points(chosen: DataFrame, address_points: DataFrame) -> None:
    """A municipality whose state has no coordinate row at all is an error."""
    missing = (
        chosen.select("UF").distinct()
        .join(geocode.point_states(address_points), F.col("UF") == F.col("_PS"), "left_anti")
        .orderBy("UF").collect()
    )
    if missing:
        raise OutputError("no coordinates for state(s): " + ", ".join(str(r.UF) for r in missing))


def municipality_output_rows(active_rows: DataFrame, crosswalk: DataFrame, address_points: DataFrame,
                             codes: DataFrame | Iterable[int], replies: DataFrame | None = None,
                             state: str | None = None) -> DataFrame:
    """Geocoded rows of the requested municipalities, with IBGE and LABEL."""
    return geocoded_selection(active_rows, resolve_selection(crosswalk, codes, state), address_points, replies)


def geocoded_selection(active_rows: DataFrame, chosen: DataFrame, address_points: DataFrame,
                       replies: DataFrame | None = None) -> DataFrame:
    """Geocoded rows of an already resolved municipality selection with its LABEL."""
    check_states_have_points(chosen, address_points)
    rows = stored(cleaning.normalize_establishments(selection.select_by_municipality(active_rows, chosen)), "selected")
    geo = geocode.geocode_by_municipality(rows, address_points, chosen, replies)
    labels = F.broadcast(chosen.select(F.col("IBGE").alias("_LI"), "LABEL"))
    return geocode.enriched(geo.join(labels, F.col("IBGE") == F.col("_LI"), "inner"), ("IBGE", "LABEL"))


def selected_before_geocoding(active_rows: DataFrame, crosswalk: DataFrame,
                              codes: DataFrame | Iterable[int], state: str | None = None) -> DataFrame:
    """The municipality selection as it stands before geocoding, with LABEL."""
    return labelled_selection(active_rows, resolve_selection(crosswalk, codes, state))


def labelled_selection(active_rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of an already resolved municipality selection with its LABEL, not geocoded."""
    rows = selection.select_by_municipality(active_rows, chosen)
    labels = F.broadcast(chosen.select(F.col("IBGE").alias("_LI"), "LABEL"))
    return rows.join(labels, F.col("IBGE") == F.col("_LI"), "inner").drop("_LI")


def warn_empty_municipalities(written: DataFrame, chosen: DataFrame) -> list[str]:
    """Warn for requested municipalities that got no rows; returns their labels."""
    empty = [r.LABEL for r in chosen.join(written.select("IBGE").distinct(), "IBGE", "left_anti")
             .select("LABEL").orderBy("LABEL").collect()]
    for label in empty:
        message = f"municipality {label} has no active establishment; no partition written"
        log.warning(message)
        warnings.warn(message, stacklevel=2)
    return empty


def run_municipality_output(spark: SparkSession, active_rows: DataFrame, crosswalk: DataFrame,
                            address_points: DataFrame, codes: DataFrame | Iterable[int], out_dir: str,
                            replies: DataFrame | None = None, state: str | None = None,
                            raw_dir: str | None = None) -> DataFrame:
    """Write the ``municipio`` output to a new folder, one partition per LABEL; returns it read back."""
    chosen = resolve_selection(crosswalk, codes, state)
    if raw_dir is not None:
        write_table(labelled_selection(active_rows, chosen), raw_dir, ["LABEL"])
    out = geocoded_selection(active_rows, chosen, address_points, replies)
    write_table(out, out_dir, ["LABEL"])
    written = spark.read.schema(out.schema).parquet(out_dir).select(*out.columns)
    warn_empty_municipalities(written, chosen)
    return written


def establishment_output_rows(active_rows: DataFrame, keys: DataFrame, crosswalk: DataFrame,
                              address_points: DataFrame, replies: DataFrame | None = None) -> DataFrame:
    """Geocoded active rows whose CNPJ is listed, routed by their own state."""
    rows = stored(cleaning.normalize_establishments(selection.select_by_cnpj(active_rows, keys)), "selected")
    pairs = selection.reverse_lookup(rows, crosswalk)
    geo = geocode.geocode_by_state_municipalities(rows, address_points, pairs, replies)
    return geocode.enriched(geo)


def run_establishment_output(spark: SparkSession, active_rows: DataFrame, keys: DataFrame,
                             crosswalk: DataFrame, address_points: DataFrame, out_dir: str,
                             replies: DataFrame | None = None, raw_dir: str | None = None) -> DataFrame:
    """Write the ``cnpj_estab`` output to a new folder; returns it read back."""
    if raw_dir is not None:
        write_table(selection.select_by_cnpj(active_rows, keys), raw_dir)
    out = establishment_output_rows(active_rows, keys, crosswalk, address_points, replies)
    write_table(out, out_dir)
    return spark.read.schema(out.schema).parquet(out_dir)


def company_output_rows(companies: DataFrame, keys: DataFrame) -> DataFrame:
    """Company rows whose root is listed; the 7 company columns unchanged."""
    return selection.select_companies_by_root(companies.select(*COMPANY_COLUMNS), keys)


def run_company_output(spark: SparkSession, companies: DataFrame, keys: DataFrame, out_dir: str) -> DataFrame:
    """Write the ``cnpj_empresa`` output to a new folder; returns it read back."""
    out = company_output_rows(companies, keys)
    write_table(out, out_dir)
    return spark.read.schema(out.schema).parquet(out_dir)


@dataclass
class RunOptions:
    """Options of a run producing several outputs."""

    outputs: tuple[str, ...] = OUTPUTS
    ibge_codes: DataFrame | Iterable[int] | None = None
    keys: DataFrame | None = None
    state: str | None = None
    month: str | None = None
    with_fallback: bool = True
    write_raw: bool = False

    def validate(self) -> None:
        unknown = [o for o in self.outputs if o not in OUTPUTS]
        if unknown or not self.outputs:
            raise OutputError(f"unknown or no outputs {unknown}; choose from {list(OUTPUTS)}")
        if MUNICIPIO in self.outputs and self.ibge_codes is None:
            raise OutputError("output 'municipio' needs IBGE municipality codes")
        if MUNICIPIO in self.outputs and (
                self.ibge_codes.isEmpty() if isinstance(self.ibge_codes, DataFrame) else not list(self.ibge_codes)):
            raise OutputError("the list of IBGE municipality codes is empty")
        if (CNPJ_ESTAB in self.outputs or CNPJ_EMPRESA in self.outputs) and self.keys is None:
            raise OutputError("key-list outputs need a key list")


def run_outputs(spark: SparkSession, tables: dict[str, DataFrame], options: RunOptions,
                work_dir: str) -> DataFrame:
    """Ingest each needed table type once from parsed records and write the requested outputs.

    ``tables`` holds ``landing_files``, ``estab_rows``, ``company_rows`` and what
    :func:`write_outputs` needs. Returns one row per output: its
    row count and how many rows got coordinates (null for companies).
    """
    rows = {ingest.ESTABLISHMENTS: "estab_rows", ingest.COMPANIES: "company_rows"}

    def convert(kind: str, staged_dir: str, ledger_dir: str) -> ingest.IngestRun:
        month, names = ingest.archives_to_ingest(tables["landing_files"], kind, options.month)
        return ingest.ingest_table(spark, kind, month, names, tables[rows[kind]], staged_dir, ledger_dir)

    written = write_outputs(spark, convert, tables, options, work_dir)
    return reduce(DataFrame.unionByName, [output_summary(name, out) for name, out in written.items()])


def run_landed_outputs(spark: SparkSession, landing_dir: str, coords_dir: str, workbooks: list[str],
                       tables: dict[str, DataFrame], options: RunOptions, work_dir: str) -> dict[str, DataFrame]:
    """Write the requested outputs from landed files; returns each one read back.

    ``landing_dir`` holds a folder of zip archives per month, ``coords_dir`` the
    coordinate files by state, and ``workbooks`` are the key lists. ``tables`` holds
    ``municipality_map`` and ``geocoder_replies``. A state without a coordinate
    file is an error for ``municipio``; rows of ``cnpj_estab`` there stay without
    coordinates.
    """
    if workbooks:
        options = replace(options, keys=cleaning.clean_key_list(scan_workbook_keys(spark, workbooks)))
    options.validate()
    listing = landing_manifest(spark, landing_dir)

    def convert(kind: str, staged_dir: str, ledger_dir: str) -> ingest.IngestRun:
        return ingest.ingest_landed(spark, listing, kind, staged_dir, ledger_dir, options.month)

    points = scan_coordinates(spark, coords_dir, coordinate_states(spark, coords_dir))
    return write_outputs(spark, convert, {**tables, "address_points": points}, options, work_dir)


def write_outputs(spark: SparkSession, convert: Callable[[str, str, str], ingest.IngestRun],
                  tables: dict[str, DataFrame], options: RunOptions, work_dir: str) -> dict[str, DataFrame]:
    """Write the requested outputs of one month and return each one read back.

    ``convert(kind, staged_dir, ledger_dir)`` ingests one table type. ``tables`` holds
    ``municipality_map``, ``address_points`` and ``geocoder_replies``.
    Options are checked before any work. Archives that failed to convert are warned about,
    since their rows are missing.

    Each month has its own outputs, which ``read_output(spark, "{work_dir}/{month}/outputs", name)``
    finds. They are replaced together when all are complete, so a run that stops leaves the
    earlier ones.
    """
    options.validate()
    replies = tables.get("geocoder_replies") if options.with_fallback else None

    def staged(kind: str, name: str) -> tuple[str, DataFrame]:
        run = convert(kind, f"{work_dir}/staged/{name}", f"{work_dir}/ledger/{name}")
        ingest.warn_failed_archives(run)
        return run.month, ingest.read_staged(spark, run.staged_dir, kind).where(F.col("snapshot") == run.month)

    if MUNICIPIO in options.outputs or CNPJ_ESTAB in options.outputs:
        month, rows = staged(ingest.ESTABLISHMENTS, "establishments")
        active_rows = rows.select(*KEPT_ESTABLISHMENT_COLUMNS)
    if CNPJ_EMPRESA in options.outputs:
        month, companies = staged(ingest.COMPANIES, "companies")

    if MUNICIPIO in options.outputs or CNPJ_ESTAB in options.outputs:
        points = cleaning.prepared_points(tables["address_points"])
    folder = f"{work_dir}/{month}/outputs"
    version = new_version(folder)
    raw_dir = {name: f"{version}/{name}_raw" for name in (MUNICIPIO, CNPJ_ESTAB) if options.write_raw and name in options.outputs}
    written = {}
    if MUNICIPIO in options.outputs:
        written[MUNICIPIO] = run_municipality_output(
            spark, active_rows, tables["municipality_map"], points, options.ibge_codes,
            f"{version}/{MUNICIPIO}", replies, options.state, raw_dir.get(MUNICIPIO))
    if CNPJ_ESTAB in options.outputs:
        written[CNPJ_ESTAB] = run_establishment_output(
            spark, active_rows, options.keys, tables["municipality_map"], points,
            f"{version}/{CNPJ_ESTAB}", replies, raw_dir.get(CNPJ_ESTAB))
    if CNPJ_EMPRESA in options.outputs:
        written[CNPJ_EMPRESA] = run_company_output(spark, companies, options.keys, f"{version}/{CNPJ_EMPRESA}")
    publish(spark, folder, version, [*written, *(f"{name}_raw" for name in raw_dir)])
    return written


def output_summary(name: str, out: DataFrame) -> DataFrame:
    """One row: the output's name, its rows, and those with coordinates (null for companies)."""
    matched = F.count_if(F.col("LATITUDE").isNotNull()) if "LATITUDE" in out.columns else F.lit(None).cast("long")
    return out.agg(F.lit(name).alias("output"), F.count(F.lit(1)).alias("row_count"), matched.alias("matched"))


# --- Jobs over a folder of registry tables -------------------------------------------------

def _keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = cleaning.active_sheet_first_column(read_table(spark, tables_dir, "key_cells"))
    return cleaning.clean_key_list(cells)


def municipality_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the geocoded active establishments of every municipality of SP and MS; returns the table read back."""
    crosswalk = read_table(spark, tables_dir, "municipality_map")
    return run_municipality_output(
        spark, latest_active_rows(spark, tables_dir), crosswalk, read_table(spark, tables_dir, "address_points"),
        requested_codes(crosswalk), fresh_work_dir(spark, "municipio"), read_table(spark, tables_dir, "geocoder_replies"))


def geocode_by_municipality_state_override(spark: SparkSession, tables_dir: str, state: str = "MS") -> DataFrame:
    """``municipality_output`` with the points of one named state for every municipality."""
    crosswalk = read_table(spark, tables_dir, "municipality_map")
    return run_municipality_output(
        spark, latest_active_rows(spark, tables_dir), crosswalk, read_table(spark, tables_dir, "address_points"),
        requested_codes(crosswalk), fresh_work_dir(spark, "municipio"), read_table(spark, tables_dir, "geocoder_replies"), state)


def geocoded_municipalities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same rows as ``municipality_output``, not written."""
    crosswalk = read_table(spark, tables_dir, "municipality_map")
    return municipality_output_rows(
        latest_active_rows(spark, tables_dir), crosswalk, read_table(spark, tables_dir, "address_points"),
        requested_codes(crosswalk), read_table(spark, tables_dir, "geocoder_replies"))


def establishment_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the geocoded active establishments named on the key lists; returns the table read back."""
    return run_establishment_output(
        spark, latest_active_rows(spark, tables_dir), _keys(spark, tables_dir),
        read_table(spark, tables_dir, "municipality_map"), read_table(spark, tables_dir, "address_points"),
        fresh_work_dir(spark, "cnpj-estab"), read_table(spark, tables_dir, "geocoder_replies"))


def geocoded_key_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same rows as ``establishment_output``, not written."""
    return establishment_output_rows(
        latest_active_rows(spark, tables_dir), _keys(spark, tables_dir),
        read_table(spark, tables_dir, "municipality_map"), read_table(spark, tables_dir, "address_points"),
        read_table(spark, tables_dir, "geocoder_replies"))


def company_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the latest month's company archives and write the companies on the key lists; returns them read back."""
    listing = read_table(spark, tables_dir, "landing_files")
    month, names = ingest.archives_to_ingest(listing, ingest.COMPANIES)
    work_dir = fresh_work_dir(spark, "cnpj-empresa")
    run = ingest.ingest_table(
        spark, ingest.COMPANIES, month, names, read_table(spark, tables_dir, "company_rows"),
        f"{work_dir}/staged", f"{work_dir}/ledger")
    ingest.warn_failed_archives(run)
    companies = ingest.read_staged(spark, run.staged_dir, ingest.COMPANIES)
    return run_company_output(spark, companies, _keys(spark, tables_dir), f"{work_dir}/output")


def coverage_by_municipality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Geocoding coverage per requested municipality, by stage."""
    return stage_counts(geocoded_municipalities(spark, tables_dir), F.col("IBGE"), "IBGE")


def municipality_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the municipality output per label and report each written partition."""
    crosswalk = read_table(spark, tables_dir, "municipality_map")
    written = run_municipality_output(
        spark, latest_active_rows(spark, tables_dir), crosswalk,
        read_table(spark, tables_dir, "address_points"), requested_codes(crosswalk),
        fresh_work_dir(spark, "municipio"), read_table(spark, tables_dir, "geocoder_replies"))
    return written.groupBy("LABEL", "IBGE").agg(F.count(F.lit(1)).alias("row_count"))


def multi_output_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run producing the municipality, key-list establishment and company outputs."""
    names = ["landing_files", "estab_rows", "company_rows", "municipality_map", "address_points",
             "geocoder_replies"]
    tables = {n: read_table(spark, tables_dir, n) for n in names}
    options = RunOptions(ibge_codes=requested_codes(tables["municipality_map"]), keys=_keys(spark, tables_dir))
    return run_outputs(spark, tables, options, fresh_work_dir(spark, "run"))


def monthly_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the three outputs of every month into one base folder and count their rows.

    Each month has a folder of its own there. The oldest month is run once more at
    the end, which replaces its outputs and leaves the other months' alone.
    """
    estab, companies, crosswalk, points, replies = (read_table(spark, tables_dir, name) for name in (
        "estab_rows", "company_rows", "municipality_map", "address_points", "geocoder_replies"))
    codes, keys, points = requested_codes(crosswalk), _keys(spark, tables_dir), cleaning.prepared_points(points)
    base = fresh_work_dir(spark, "months")
    months = sorted(r.snapshot for r in estab.select("snapshot").distinct().collect())
    written = {}
    for month in [*months, *months[:1]]:
        of_month = F.col("snapshot") == month
        active_rows = cleaning.kept_columns(cleaning.active(estab.where(of_month)))
        folder = f"{base}/{month}/outputs"
        out_dir = new_version(folder)
        written[month] = {
            MUNICIPIO: run_municipality_output(
                spark, active_rows, crosswalk, points, codes, f"{out_dir}/{MUNICIPIO}", replies),
            CNPJ_ESTAB: run_establishment_output(
                spark, active_rows, keys, crosswalk, points, f"{out_dir}/{CNPJ_ESTAB}", replies),
            CNPJ_EMPRESA: run_company_output(spark, companies.where(of_month), keys, f"{out_dir}/{CNPJ_EMPRESA}"),
        }
        publish(spark, folder, out_dir, list(OUTPUTS))
    return reduce(DataFrame.unionByName, [
        output_summary(name, out).select(F.lit(month).alias("month"), "*")
        for month, outs in written.items() for name, out in outs.items()])


# --- DuckDB reference queries --------------------------------------------------------------


_KEPT_SQL = ", ".join(KEPT_ESTABLISHMENT_COLUMNS)
_INT_MUN = ("CASE WHEN regexp_full_match(trim(MUNICIPIO), '[+-]?0*[0-9]{1,18}') "
            "THEN CAST(trim(MUNICIPIO) AS BIGINT) END")
_SEL = f"""
SELECT *, 'ESTAB_' || replace(replace(MUNICIPIO_NOME, ' ', '_'), '/', '-') || '_' || CAST(IBGE AS VARCHAR) AS LABEL
FROM ({_LOOKUP})
"""
_MUN_ROWS = f"""
SELECT n.*, s.IBGE, s.LABEL, row_number() OVER () AS rid, CAST(s.IBGE AS VARCHAR) AS k,
       {_g.NUMBER_SQL.format('n.NUMERO')} AS n
FROM ({_NORM}) n JOIN ({_SEL}) s ON s.SIAFI = {_INT_MUN.replace('MUNICIPIO', 'n.MUNICIPIO')}
"""
_MUN_POINTS = _VALID.replace(
    "FROM address_points",
    f"FROM (SELECT CAST(s.IBGE AS VARCHAR) AS UF, a.COD_MUNICIPIO, a.CEP, a.NUM_ENDERECO, a.LATITUDE, a.LONGITUDE "
    f"FROM address_points a JOIN ({_SEL}) s ON a.UF = s.UF AND a.COD_MUNICIPIO = s.IBGE)")
_MUN_COORDS = f"""
SELECT UF, CEP, NUM_ENDERECO, p.LATITUDE AS LATITUDE, p.LONGITUDE AS LONGITUDE
FROM (SELECT UF, CEP, NUM_ENDERECO, min({{'LATITUDE': LATITUDE, 'LONGITUDE': LONGITUDE}}) AS p
      FROM ({_MUN_POINTS}) GROUP BY UF, CEP, NUM_ENDERECO)
"""
MUNICIPALITY_OUTPUT_SQL = f"""
SELECT {_KEPT_SQL}, CNPJ, coalesce(X_LAT, M_LAT, F_LAT) AS LATITUDE, coalesce(X_LON, M_LON, F_LON) AS LONGITUDE,
       STAGE AS MATCH_STAGE, IBGE, LABEL
FROM ({_g._staged_sql(_MUN_ROWS, _MUN_COORDS, True, 'true')})
"""

GEOCODE_BY_MUNICIPALITY_STATE_OVERRIDE_SQL = MUNICIPALITY_OUTPUT_SQL.replace("a.UF = s.UF", "a.UF = 'MS'")

COVERAGE_BY_MUNICIPALITY_SQL = f"""
SELECT IBGE, count(*) AS row_count,
       count(*) FILTER (WHERE MATCH_STAGE = 'exact') AS exact,
       count(*) FILTER (WHERE MATCH_STAGE = 'nearest') AS nearest,
       count(*) FILTER (WHERE MATCH_STAGE = 'fallback') AS fallback,
       count(*) FILTER (WHERE MATCH_STAGE = 'none') AS no_match,
       100.0 * count(*) FILTER (WHERE MATCH_STAGE <> 'none') / count(*) AS pct
FROM ({MUNICIPALITY_OUTPUT_SQL}) GROUP BY IBGE
"""

MUNICIPALITY_SINK_SQL = f"""
SELECT LABEL, IBGE, count(*) AS row_count FROM ({MUNICIPALITY_OUTPUT_SQL}) GROUP BY LABEL, IBGE
"""


_EST_NORM = f"SELECT * FROM ({_NORM}) WHERE CNPJ IN ({_KEYLIST})"
_EST_ROWS = f"""
SELECT *, row_number() OVER () AS rid, upper(trim(UF)) AS k,
       {_g.NUMBER_SQL.format('NUMERO')} AS n
FROM ({_EST_NORM})
"""
ESTABLISHMENT_OUTPUT_SQL = f"""
SELECT {_KEPT_SQL}, CNPJ, coalesce(X_LAT, M_LAT, F_LAT) AS LATITUDE, coalesce(X_LON, M_LON, F_LON) AS LONGITUDE,
       STAGE AS MATCH_STAGE
FROM ({_g._staged_sql(_EST_ROWS, _g._limited_coords_sql(_EST_NORM), True, _g._STATE_ELIGIBLE)})
"""

COMPANY_OUTPUT_SQL = f"""
SELECT {", ".join(COMPANY_COLUMNS)} FROM ({_COMPANIES})
WHERE CASE WHEN length(CNPJ_BASICO) >= 8 THEN CNPJ_BASICO ELSE lpad(CNPJ_BASICO, 8, '0') END
      IN (SELECT substr(CNPJ, 1, 8) FROM ({_KEYLIST}))
"""

MULTI_OUTPUT_RUN_SQL = f"""
SELECT 'municipio' AS output, count(*) AS row_count, count(LATITUDE) AS matched FROM ({MUNICIPALITY_OUTPUT_SQL})
UNION ALL SELECT 'cnpj_estab', count(*), count(LATITUDE) FROM ({ESTABLISHMENT_OUTPUT_SQL})
UNION ALL SELECT 'cnpj_empresa', count(*), CAST(NULL AS BIGINT) FROM ({COMPANY_OUTPUT_SQL})
"""
