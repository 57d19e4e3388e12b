"""Hand-worked cases of the geocoding stages on tiny frames built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from registry_geo.operators import cleaning, geocode
from registry_geo.plans.geocoding import coverage_of
from registry_geo.schemas import KEPT_ESTABLISHMENT_COLUMNS

POINT_COLUMNS = "UF string, COD_MUNICIPIO long, CEP long, NUM_ENDERECO string, LATITUDE string, LONGITUDE string"


def establishments(spark, rows):
    """Active establishment rows from dicts; unspecified columns are null."""
    data = []
    for i, r in enumerate(rows):
        base = {c: None for c in KEPT_ESTABLISHMENT_COLUMNS}
        base.update(CNPJ_BASICO=str(100 + i), CNPJ_ORDEM="1", CNPJ_DV="0", SITUACAO_CADASTRAL="02", UF="MS")
        base.update(r)
        data.append(tuple(base[c] for c in KEPT_ESTABLISHMENT_COLUMNS))
    schema = ", ".join(f"{c} string" for c in KEPT_ESTABLISHMENT_COLUMNS)
    return spark.createDataFrame(data, schema)


@pytest.fixture
def points(spark):
    # Invented points of one postal code; '30' has no latitude, 'SN' no number.
    return spark.createDataFrame([
        ("MS", 5002704, 79002000, "10", "-20.0", "-54.0"),
        ("MS", 5002704, 79002000, "10", "-19.0", "-53.0"),
        ("MS", 5002704, 79002000, "20", "-21.0", "-55.0"),
        ("MS", 5002704, 79002000, "SN", "-22.0", "-56.0"),
        ("MS", 5002704, 79002000, "30", None, "-57.0"),
    ], POINT_COLUMNS)


CASCADE_CASES = [
    ("79002-000", "10", (-20.0, -54.0), "exact"),
    ("79002000", "N. 20", (-21.0, -55.0), "exact"),
    ("79002000", "010", (-20.0, -54.0), "nearest"),
    ("79002000", "1", (-20.0, -54.0), "nearest"),
    ("79002000", "14", (-20.0, -54.0), "nearest"),
    ("79002000", "15", (-21.0, -55.0), "nearest"),
    ("79002000", "30", (-21.0, -55.0), "nearest"),
    ("79002000", "0" * 22 + "12", (-20.0, -54.0), "nearest"),
    ("79002000", "9" * 25, (-21.0, -55.0), "nearest"),
    ("79002000", "10/12", (-21.0, -55.0), "nearest"),
    ("79002000", "S/N", (None, None), "none"),
    ("79002000", None, (None, None), "none"),
    ("79002001", "10", (None, None), "none"),
    (None, "10", (None, None), "none"),
]


def test_cascade_cases(spark, points):
    rows = establishments(spark, [{"CEP": cep, "NUMERO": num, "NOME_FANTASIA": f"case {i}"}
                                  for i, (cep, num, _, _) in enumerate(CASCADE_CASES)])
    out = geocode.geocode_by_state_key(cleaning.normalize_establishments(rows), points)
    got = {r.NOME_FANTASIA: r for r in out.collect()}
    assert len(got) == len(CASCADE_CASES)
    for i, (_, _, (lat, lon), stage) in enumerate(CASCADE_CASES):
        r = got[f"case {i}"]
        assert (r.LATITUDE, r.LONGITUDE, r.MATCH_STAGE) == (lat, lon, stage), CASCADE_CASES[i]


def test_repeated_rows_are_kept(spark, points):
    rows = establishments(spark, [{"CEP": "79002000", "NUMERO": "14"}] * 3)
    out = geocode.geocode_by_state_key(cleaning.normalize_establishments(rows), points)
    assert out.count() == 3
    assert {r.MATCH_STAGE for r in out.collect()} == {"nearest"}


def test_ineligible_rows_keep_cnpj_and_get_none(spark, points):
    rows = establishments(spark, [
        {"UF": None, "CEP": "79002000", "NUMERO": "10"},
        {"UF": "EX", "CEP": "79002000", "NUMERO": "10"},
        {"UF": "AC", "CEP": "79002000", "NUMERO": "10"},
        {"UF": " ms", "CEP": "79002000", "NUMERO": "10"},
    ])
    out = geocode.enriched(geocode.geocode_by_state_key(cleaning.normalize_establishments(rows), points))
    got = sorted((r.UF or "", r.MATCH_STAGE, r.CNPJ is not None) for r in out.collect())
    assert got == [("", "none", True), (" ms", "exact", True), ("AC", "none", True), ("EX", "none", True)]


def replies(spark, rows):
    return spark.createDataFrame(rows, "query string, status int, body string").withColumn(
        "fetched_at", F.current_timestamp())


def test_fallback_prefers_an_accepted_name_reply(spark, points):
    rows = establishments(spark, [
        {"CEP": "79009999", "NUMERO": "5", "LOGRADOURO": "RUA A", "NOME_FANTASIA": " LOJA X "},
        {"CEP": "79009999", "NUMERO": "6", "LOGRADOURO": "RUA B", "NOME_FANTASIA": "  "},
        {"CEP": "79009999", "NUMERO": "7", "LOGRADOURO": "RUA C", "NOME_FANTASIA": "LOJA Y"},
    ])
    # Invented stored replies: one north of the equator, one empty, one malformed.
    stored = replies(spark, [
        ("RUA A 5 MS Brasil", 200, '[{"lat": "2.8", "lon": "-60.7"}]'),
        ("LOJA X", 200, '[{"lat": "-3.0", "lon": "-60.0"}, {"lat": "-9", "lon": "-9"}]'),
        ("RUA B 6 MS Brasil", 200, "[]"),
        ("RUA C 7 MS Brasil", 200, '[{"lat": "-1.0", "lon'),
        ("LOJA Y", 503, '[{"lat": "-1.0", "lon": "-1.0"}]'),
    ])
    out = geocode.geocode_by_state_key(cleaning.normalize_establishments(rows), points, stored)
    got = {r.LOGRADOURO: (r.LATITUDE, r.LONGITUDE, r.MATCH_STAGE, r.FB_QUERY) for r in out.collect()}
    assert got["RUA A"] == (-3.0, -60.0, "fallback", "LOJA X")
    assert got["RUA B"] == (None, None, "none", None)
    assert got["RUA C"] == (None, None, "none", None)


@pytest.mark.parametrize("bound", [None, 0], ids=["broadcast", "shuffle"])
def test_fallback_answers_each_row_of_a_shared_address(spark, points, monkeypatch, bound):
    if bound is not None:
        monkeypatch.setattr(geocode, "MAX_BROADCAST_REPLIES", bound)
    rows = establishments(spark, [
        {"CEP": "79002000", "NUMERO": "10", "LOGRADOURO": "RUA D", "NOME_FANTASIA": "PLACED"},
        {"CEP": "79009999", "NUMERO": "8", "LOGRADOURO": "RUA E", "NOME_FANTASIA": "LOJA Z"},
        {"CEP": "79009999", "NUMERO": "8", "LOGRADOURO": "RUA E", "NOME_FANTASIA": None},
        {"CEP": "79009999", "NUMERO": "8", "LOGRADOURO": "RUA E", "NOME_FANTASIA": None},
        {"CEP": "79009999", "NUMERO": "9", "LOGRADOURO": "RUA F", "NOME_FANTASIA": "LOJA Z"},
        {"CEP": "79009999", "NUMERO": "9", "LOGRADOURO": "RUA F", "NOME_FANTASIA": None},
    ])
    # Invented stored replies: the placed row's address has one too, and must not be used.
    stored = replies(spark, [
        ("RUA D 10 MS Brasil", 200, '[{"lat": "-9.0", "lon": "-9.0"}]'),
        ("RUA E 8 MS Brasil", 200, '[{"lat": "-8.0", "lon": "-48.0"}]'),
        ("LOJA Z", 200, '[{"lat": "-7.0", "lon": "-47.0"}]'),
    ])
    out = geocode.geocode_by_state_key(cleaning.normalize_establishments(rows), points, stored)
    got = sorted((r.LOGRADOURO, r.NOME_FANTASIA or "", r.LATITUDE, r.MATCH_STAGE, r.FB_QUERY or "")
                 for r in out.collect())
    assert got == [
        ("RUA D", "PLACED", -20.0, "exact", ""),
        ("RUA E", "", -8.0, "fallback", "RUA E 8 MS Brasil"),
        ("RUA E", "", -8.0, "fallback", "RUA E 8 MS Brasil"),
        ("RUA E", "LOJA Z", -8.0, "fallback", "RUA E 8 MS Brasil"),
        ("RUA F", "", None, "none", ""),
        ("RUA F", "LOJA Z", -7.0, "fallback", "LOJA Z"),
    ]


def test_reply_parse_reads_only_the_first_hit(spark):
    stored = replies(spark, [
        ("a", 200, '[{"lat": "1.0", "lon": "-1.0"}, {"lat": "-2.0", "lon": "-2.0"}]'),
        ("b", 200, '[{"lat": "-1,5", "lon": "-1.0"}]'),
        ("c", 200, None),
        ("d", 200, '<html><body>busy</body></html>'),
        ("e", 200, '[{"lat": "-4.5", "lon": "-40.25"}]'),
        ("f", 200, "[{'lat': '-4.5', 'lon': '-40.25'}]"),
    ])
    got = {r.query: (r.LATITUDE, r.LONGITUDE, r.accepted) for r in geocode.parse_replies(stored).collect()}
    assert got == {"a": (1.0, -1.0, False), "b": (None, None, False), "c": (None, None, False),
                   "d": (None, None, False), "e": (-4.5, -40.25, True), "f": (None, None, False)}


def test_coverage_of_empty_input(spark):
    empty = spark.createDataFrame([], "MATCH_STAGE string")
    got = [(r.stage, r.matched, r.total, r.pct) for r in coverage_of(empty).collect()]
    assert got == [("exact", 0, 0, 0.0), ("nearest", 0, 0, 0.0), ("fallback", 0, 0, 0.0)]


def test_coordinate_cleaning_rules(spark):
    # Invented points: decimal comma, NaN, empty and missing numbers, repeats.
    pts = spark.createDataFrame([
        ("SP", 1, 1234567, "12B", "-1.5", "-2.5"),
        ("SP", 1, 1234567, "12", "-1.0", "-2.0"),
        ("SP", 1, 1234567, "012", "-3.0", "-2.0"),
        ("SP", 1, 1234567, "SN", "-1.0", "-2.0"),
        ("SP", 1, 1234567, None, "-1.0", "-2.0"),
        ("SP", 1, 1234567, "13", "-1,0", "-2.0"),
        ("SP", 1, 1234567, "14", "NaN", "-2.0"),
        ("SP", 1, 1234567, "15", "", "-2.0"),
        ("SP", 1, None, "16", "-1.0", "-2.0"),
    ], POINT_COLUMNS)
    got = sorted((tuple(r) for r in cleaning.clean_coordinates(pts).collect()), key=str)
    assert got == sorted([("SP", "01234567", "012", -3.0, -2.0), ("SP", "01234567", "12", -1.5, -2.5),
                          ("SP", None, "16", -1.0, -2.0)], key=str)
