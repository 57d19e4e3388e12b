"""Inputs that several steps of a job read are prepared once."""

from __future__ import annotations

from registry_geo.operators.matching import match_addresses
from registry_geo.plans import outputs
from registry_geo.schemas import KEPT_ESTABLISHMENT_COLUMNS


def counted(df):
    """``df`` and a counter of the rows that were computed of it."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def run(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(run, df.schema), counter


def test_matching_computes_addresses_and_points_once(spark):
    addresses, seen_addresses = counted(spark.createDataFrame([("SP", "01000000", str(n)) for n in (5, 900)], "S string, CEP string, NUMERO string"))
    points, seen_points = counted(spark.createDataFrame(
        [("SP", "01000000", str(n), -23.0, -46.0 - n / 1000) for n in (4, 5, 1000)],
        "S string, CEP string, NUM_ENDERECO string, LATITUDE double, LONGITUDE double"))
    found = {r.NUMERO: r.MATCHED_NUMBER for r in match_addresses(addresses, points, "S").collect()}
    assert found == {"5": 5, "900": 1000}
    assert (seen_addresses.value, seen_points.value) == (2, 3)


def test_an_output_selects_its_establishments_once(spark):
    known = {"CNPJ_BASICO": "12345678", "CNPJ_ORDEM": "0001", "CNPJ_DV": "95", "NUMERO": "5", "CEP": "01000000", "UF": "SP", "MUNICIPIO": "7107"}
    rows = spark.createDataFrame([tuple(known.get(c) for c in KEPT_ESTABLISHMENT_COLUMNS)], ", ".join(f"{c} string" for c in KEPT_ESTABLISHMENT_COLUMNS))
    active_rows, seen = counted(rows)
    points = spark.createDataFrame([("SP", 3550308, 1000000, "5", "-23.5", "-46.6")], "UF string, COD_MUNICIPIO long, CEP long, NUM_ENDERECO string, LATITUDE string, LONGITUDE string")
    crosswalk = spark.createDataFrame([(7107, 3550308, "SAO PAULO", "SP")], "SIAFI long, IBGE long, MUNICIPIO_NOME string, UF string")
    keys = spark.createDataFrame([("12345678000195",)], "CNPJ string")
    out = outputs.establishment_output_rows(active_rows, keys, crosswalk, points).collect()
    assert [(r.LATITUDE, r.MATCH_STAGE) for r in out] == [(-23.5, "exact")]
    assert seen.value == 1
