"""Lookups against the municipality crosswalk and selections by code or key."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_geo.functions import cnpj_root, compose_cnpj, parse_integer, state_key, zero_pad
from registry_geo.session import bounded_broadcast

MUNICIPALITY_SCHEMA = "IBGE long, SIAFI long, MUNICIPIO_NOME string, UF string"

# The crosswalk lists every municipality of the country once or twice; it is a
# fixed-size reference table. Joins broadcast it only after a bounded count
# proves it holds at most this many rows; otherwise they stay shuffle joins.
CROSSWALK_MAX_ROWS = 20_000


class SelectionError(ValueError):
    """A requested selection cannot be resolved."""


def crosswalk_by_ibge(crosswalk: DataFrame) -> DataFrame:
    """One row per IBGE code: the smallest SIAFI and that row's name and state."""
    return (
        crosswalk.groupBy("IBGE")
        .agg(F.min(F.struct("SIAFI", "MUNICIPIO_NOME", "UF")).alias("_m"))
        .select("IBGE", "_m.SIAFI", "_m.MUNICIPIO_NOME", "_m.UF")
    )


def _requested_codes(crosswalk: DataFrame, codes: DataFrame | Iterable[int]) -> DataFrame:
    if isinstance(codes, DataFrame):
        return codes.select(F.col("IBGE").cast("long").alias("IBGE")).distinct()
    spark = crosswalk.sparkSession
    values = sorted({int(c) for c in codes})
    return spark.createDataFrame([(v,) for v in values], "IBGE long")


def municipality_lookup(crosswalk: DataFrame, codes: DataFrame | Iterable[int]) -> DataFrame:
    """Resolve IBGE codes to SIAFI code, name and state, strictly.

    An unknown code, or two codes resolving to one SIAFI code, is an error.
    The driver receives the codes found, at most as many as the crosswalk has,
    and the unknown ones, all of which the error names; the result is a local table that later joins broadcast for free.
    """
    requested = _requested_codes(crosswalk, codes)
    by_ibge = bounded_broadcast(crosswalk_by_ibge(crosswalk), CROSSWALK_MAX_ROWS)
    found = (requested.join(by_ibge, "IBGE", "left")
             .select("IBGE", "SIAFI", "MUNICIPIO_NOME", "UF").collect())
    unknown = sorted(r.IBGE for r in found if r.SIAFI is None)
    if unknown:
        raise SelectionError("unknown IBGE municipality code(s): " + ", ".join(map(str, unknown)))
    by_siafi: dict[int, list[int]] = {}
    for r in found:
        by_siafi.setdefault(r.SIAFI, []).append(r.IBGE)
    shared = {s: sorted(c) for s, c in by_siafi.items() if len(c) > 1}
    if shared:
        raise SelectionError(
            "IBGE codes share a SIAFI code: " + "; ".join(f"{s} <- {c}" for s, c in sorted(shared.items())))
    rows = sorted((r.IBGE, r.SIAFI, r.MUNICIPIO_NOME, r.UF) for r in found)
    return crosswalk.sparkSession.createDataFrame(rows, MUNICIPALITY_SCHEMA)


def reverse_lookup(rows: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Distinct (state key, IBGE) of the municipalities that rows name by SIAFI code.

    Rows collapse to distinct (state, code) pairs before anything else, so the
    work after the first aggregation is bounded by the crosswalk's size.
    """
    pairs = (
        rows.select(state_key("UF").alias("UF"), parse_integer("MUNICIPIO").alias("_siafi"))
        .where(F.col("UF").isNotNull() & F.col("_siafi").isNotNull())
        .distinct()
    )
    codes = bounded_broadcast(crosswalk.select(F.col("SIAFI").alias("_siafi"), "IBGE"), CROSSWALK_MAX_ROWS)
    return pairs.join(codes, "_siafi", "inner").select("UF", "IBGE").distinct()


def select_by_municipality(rows: DataFrame, selection: DataFrame) -> DataFrame:
    """Rows whose MUNICIPIO, read as an integer, is the SIAFI code of a selected municipality."""
    sel = F.broadcast(selection.select(F.col("SIAFI").alias("_siafi"), "IBGE"))
    return (
        rows.withColumn("_siafi", parse_integer("MUNICIPIO"))
        .join(sel, "_siafi", "inner")
        .drop("_siafi")
    )


def select_by_cnpj(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows whose composed 14-digit CNPJ is a key; columns and repeats unchanged."""
    k = keys.select(F.col("CNPJ").alias("_key"))
    return rows.join(k, compose_cnpj("CNPJ_BASICO", "CNPJ_ORDEM", "CNPJ_DV") == F.col("_key"), "left_semi")


def select_companies_by_root(companies: DataFrame, keys: DataFrame) -> DataFrame:
    """Company rows whose padded root equals the first 8 digits of a key."""
    roots = keys.select(cnpj_root("CNPJ").alias("_root")).distinct()
    return companies.join(roots, zero_pad("CNPJ_BASICO", 8) == F.col("_root"), "left_semi")
