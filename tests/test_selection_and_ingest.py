"""Selections, strict lookups, ingest restarts and the output run's guards."""

from __future__ import annotations

import zipfile

import pytest
from pyspark.sql import functions as F

from registry_geo.functions import compose_cnpj, is_active, zero_pad
from registry_geo.operators import cleaning, selection
from registry_geo.plans.outputs import OutputError, RunOptions
from registry_geo.schemas import ESTABLISHMENT_COLUMNS, KEPT_ESTABLISHMENT_COLUMNS


def test_status_padding_and_cnpj(spark):
    df = spark.createDataFrame([("02",), ("2",), ("08",), (None,), (" 02",)], "s string")
    assert [r.s for r in df.where(is_active("s")).collect()] == ["02"]
    pads = spark.createDataFrame([("12",), ("123456789",), ("",), (None,)], "v string")
    assert [r.p for r in pads.select(zero_pad("v", 8).alias("p")).collect()] == [
        "00000012", "123456789", "00000000", None]
    parts = spark.createDataFrame([("123", "1", "5"), ("123", None, "5")], "b string, o string, d string")
    assert [r.c for r in parts.select(compose_cnpj("b", "o", "d").alias("c")).collect()] == ["00000123000105", None]


def test_key_list_cells(spark):
    # Made-up workbook cells: a header, a formatted key twice, a number that lost its zero.
    cells = spark.createDataFrame([("CNPJ",), ("00.000.123/0001-05",), ("00.000.123/0001-05",), ("123000105",),
                                   (" 00000123000105 ",)], "value string")
    assert [r.CNPJ for r in cleaning.clean_key_list(cells).collect()] == ["00000123000105"]


@pytest.fixture
def crosswalk(spark):
    # Made-up crosswalk: one IBGE code listed twice, two codes sharing a SIAFI code.
    return spark.createDataFrame([
        (643, 5000643, "SÃO A", "MS"), (7001, 5000643, "SÃO A BIS", "MS"),
        (900, 5000900, "B", "SP"), (901, 5000901, "C", "SP"), (901, 5000902, "D", "SP"),
    ], "SIAFI long, IBGE long, MUNICIPIO_NOME string, UF string")


def test_lookup_picks_smallest_siafi_and_rejects_bad_requests(spark, crosswalk):
    got = [tuple(r) for r in selection.municipality_lookup(crosswalk, [5000643, 5000900]).collect()]
    assert got == [(5000643, 643, "SÃO A", "MS"), (5000900, 900, "B", "SP")]
    with pytest.raises(selection.SelectionError, match="unknown IBGE"):
        selection.municipality_lookup(crosswalk, [1234567])
    with pytest.raises(selection.SelectionError, match="share a SIAFI"):
        selection.municipality_lookup(crosswalk, [5000901, 5000902])


def test_select_by_municipality_compares_integers(spark, crosswalk):
    rows = spark.createDataFrame([("0643", "a"), ("643", "b"), ("64x", "c"), ("0900", "d")],
                                 "MUNICIPIO string, NOME_FANTASIA string")
    chosen = selection.municipality_lookup(crosswalk, [5000643])
    got = sorted((r.NOME_FANTASIA, r.IBGE) for r in selection.select_by_municipality(rows, chosen).collect())
    assert got == [("a", 5000643), ("b", 5000643)]


def test_select_by_cnpj_keeps_repeats_and_schema(spark):
    schema = ", ".join(f"{c} string" for c in KEPT_ESTABLISHMENT_COLUMNS)
    base = {c: None for c in KEPT_ESTABLISHMENT_COLUMNS}
    row = tuple({**base, "CNPJ_BASICO": "123", "CNPJ_ORDEM": "1", "CNPJ_DV": "5"}[c] for c in KEPT_ESTABLISHMENT_COLUMNS)
    rows = spark.createDataFrame([row, row], schema)
    keys = spark.createDataFrame([("00000123000105",)], "CNPJ string")
    assert selection.select_by_cnpj(rows, keys).count() == 2
    none = selection.select_by_cnpj(rows, spark.createDataFrame([("00000000000000",)], "CNPJ string"))
    assert none.count() == 0 and none.columns == KEPT_ESTABLISHMENT_COLUMNS
    companies = spark.createDataFrame([("123", "X"), ("00000123", "Y"), ("999", "Z")], "CNPJ_BASICO string, R string")
    two_keys = spark.createDataFrame([("00000123000105",), ("00000123000288",)], "CNPJ string")
    assert sorted(r.R for r in selection.select_companies_by_root(companies, two_keys).collect()) == ["X", "Y"]


def _raw_rows(spark, archive_rows):
    data = []
    for archive, status, key in archive_rows:
        base = {c: None for c in ESTABLISHMENT_COLUMNS}
        base.update(CNPJ_BASICO=key, CNPJ_ORDEM="1", CNPJ_DV="0", SITUACAO_CADASTRAL=status)
        data.append(("2025-11", archive, *[base[c] for c in ESTABLISHMENT_COLUMNS]))
    schema = "snapshot string, archive string, " + ", ".join(f"{c} string" for c in ESTABLISHMENT_COLUMNS)
    return spark.createDataFrame(data, schema)


def _zip(path, *members):
    """An archive of made-up establishment records: (root, status) by member."""
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for i, records in enumerate(members):
            lines = [";".join([root, "1", "0", "1", "", status]) for root, status in records]
            archive.writestr(f"part{i}.csv", "\n".join(lines))
    return str(path)


def test_run_options_are_checked_before_work():
    with pytest.raises(OutputError, match="needs IBGE"):
        RunOptions(outputs=("municipio",)).validate()
    with pytest.raises(OutputError, match="key list"):
        RunOptions(outputs=("cnpj_empresa",), ibge_codes=[1]).validate()
    with pytest.raises(OutputError, match="unknown"):
        RunOptions(outputs=("socios",)).validate()
