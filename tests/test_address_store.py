"""Geocoding kept up to date equals geocoding everything again."""

from __future__ import annotations

from registry_geo.functions import has_check_digits

COLUMNS = ["CNPJ", "CEP", "NUMERO", "LATITUDE", "LONGITUDE", "MATCH_STAGE"]


def test_check_digits(spark):
    # Made-up identifiers with right and wrong check digits.
    df = spark.createDataFrame([("11222333000181",), ("11222333000180",), ("00000000000191",), ("11222333000191",)], "c string")
    assert [r.ok for r in df.select(has_check_digits("c").alias("ok")).collect()] == [True, False, True, False]
