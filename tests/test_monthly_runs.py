"""Hand-worked cases: repeated monthly runs, long values, strict replies and empty outputs."""

from __future__ import annotations

import zipfile

import pytest
from pyspark.sql import functions as F

from registry_geo.functions import first_hit, parse_integer, strip
from registry_geo.operators.selection import SelectionError, municipality_lookup
from registry_geo.plans import outputs
from registry_geo.session import read_table
from registry_geo.sinks import read_output, write_replacing


def test_padded_numbers_and_no_break_spaces(spark):
    df = spark.createDataFrame([("0000000000000000000012", " SP  ")], "n string, s string")
    assert tuple(df.select(parse_integer("n"), strip("s")).first()) == (12, "SP")


@pytest.mark.parametrize(("body", "hit"), [
    ('[{"lat":"-1","lon":"-2"}]', True), (' [{"lat":"-1","lon":"-2"}] \n', True), ('{"lat":"-1","lon":"-2"}', False),
    ('[{"lat":"-1","lon":"-2"}] oops', False), ("[]", False), ('[{"lat":"-1","lon":', False),
])
def test_only_a_json_array_is_a_reply(spark, body, hit):
    df = spark.createDataFrame([(body, 200)], "body string, status int").select(first_hit("body", "status").alias("h"))
    assert (df.first().h.LATITUDE is not None) == hit


def test_every_unknown_code_is_named(spark):
    crosswalk = spark.createDataFrame([(1, 10, "A", "SP")], "SIAFI long, IBGE long, MUNICIPIO_NOME string, UF string")
    with pytest.raises(SelectionError) as error:
        municipality_lookup(crosswalk, [10, *range(100, 130)])
    assert all(str(code) in str(error.value) for code in range(100, 130))


def test_an_empty_partitioned_output_keeps_its_schema(spark, tmp_path):
    path = str(tmp_path / "out")
    df = spark.createDataFrame([(1, "a")], "n long, label string")
    write_replacing(df.where("false"), path, ["label"])
    assert sorted(read_output(spark, path).columns) == ["label", "n"]
    write_replacing(df, path, ["label"])
    assert read_output(spark, path).count() == 1


def test_a_second_month_equals_a_fresh_run(spark, small_dir, tmp_path):
    names = ["landing_files", "company_rows"]
    tables = {n: read_table(spark, small_dir, n) for n in names}
    keys = tables["company_rows"].select(F.concat("CNPJ_BASICO", F.lit("000100")).alias("CNPJ")).distinct()
    run = lambda month, to: outputs.run_outputs(
        spark, tables, outputs.RunOptions(("cnpj_empresa",), keys=keys, month=month), str(tmp_path / to)).first().row_count
    first = run("2025-10", "both")
    assert run("2025-11", "both") == run("2025-11", "fresh") and first == run("2025-10", "other")
    assert read_output(spark, str(tmp_path / "both/2025-10/outputs"), "cnpj_empresa").count() == first


def test_an_empty_code_list_is_an_error():
    with pytest.raises(outputs.OutputError):
        outputs.RunOptions(("municipio",), ibge_codes=[]).validate()


def test_every_month_keeps_its_own_outputs(spark, small_dir):
    got = {(r.month, r.output): (r.row_count, r.matched) for r in outputs.monthly_outputs(spark, small_dir).collect()}
    months = {r.snapshot for r in read_table(spark, small_dir, "estab_rows").select("snapshot").distinct().collect()}
    assert set(got) == {(month, output) for month in months for output in outputs.OUTPUTS}
    count = lambda df: tuple(df.agg(F.count("*"), F.count("LATITUDE")).first())
    assert got[max(months), outputs.MUNICIPIO] == count(outputs.geocoded_municipalities(spark, small_dir))
    assert got[max(months), outputs.CNPJ_ESTAB] == count(outputs.geocoded_key_list(spark, small_dir))
