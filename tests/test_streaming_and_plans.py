"""Streaming ingest across a restart, ingest of landed zips, and plan shape checks."""

from __future__ import annotations

import re
import zipfile

from registry_geo.plans import geocoding, outputs
from registry_geo.schemas import ESTABLISHMENT_COLUMNS
from registry_geo.streaming.landing_stream import read_staged_stream_output, start_landing_ingest


def _record(key: str, status: str) -> dict:
    base = {c: None for c in ESTABLISHMENT_COLUMNS}
    base.update(CNPJ_BASICO=key, CNPJ_ORDEM="0001", CNPJ_DV="00", SITUACAO_CADASTRAL=status, UF="SP")
    return base


def _landed(spark, rows):
    schema = "snapshot string, archive string, member string, " + ", ".join(f"{c} string" for c in ESTABLISHMENT_COLUMNS)
    data = [(s, a, "m.csv", *[r[c] for c in ESTABLISHMENT_COLUMNS]) for s, a, r in rows]
    return spark.createDataFrame(data, schema)


def test_stream_resumes_from_its_checkpoint(spark, tmp_path):
    landing, staged, checkpoint = (str(tmp_path / n) for n in ("landing", "staged", "checkpoint"))
    first = [("2025-11", "E0.zip", _record("1", "02")), ("2025-11", "E0.zip", _record("1", "02")),
             ("2025-11", "E0.zip", _record("2", "08"))]
    second = [("2025-10", "E1.zip", _record("3", "02")), ("2025-11", "E1.zip", _record("4", " 02"))]
    _landed(spark, first).write.mode("append").parquet(landing)
    start_landing_ingest(spark, landing, staged, checkpoint, max_files_per_trigger=1).awaitTermination()
    _landed(spark, second).write.mode("append").parquet(landing)
    start_landing_ingest(spark, landing, staged, checkpoint, max_files_per_trigger=1).awaitTermination()
    start_landing_ingest(spark, landing, staged, checkpoint).awaitTermination()
    got = sorted((r.snapshot, r.archive, r.CNPJ_BASICO) for r in read_staged_stream_output(spark, staged).collect())
    assert got == [("2025-10", "E1.zip", "3"), ("2025-11", "E0.zip", "1"), ("2025-11", "E0.zip", "1")]


BAD_OPERATORS = re.compile(r"CartesianProduct|NestedLoopJoin|BatchEvalPython|ArrowEvalPython")


def test_geocoding_plans_have_no_pair_joins_or_python(spark, small_dir, capsys):
    for job in (geocoding.geocode_cascade, geocoding.geocode_by_state, outputs.geocoded_municipalities,
                outputs.geocoded_key_list):
        job(spark, small_dir).explain()
        plan = capsys.readouterr().out
        assert "Exchange" in plan and not BAD_OPERATORS.search(plan), job.__name__


def test_active_filter_reaches_the_scan(spark, small_dir, capsys):
    from registry_geo.plans.cleaning import normalize_establishments

    normalize_establishments(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(SITUACAO_CADASTRAL,02)" in plan
