"""Geocoding on arrival equals geocoding everything at the end, also when a batch is run again."""

from __future__ import annotations

from pyspark.sql import functions as F

from registry_geo.operators import cleaning, geocode
from registry_geo.session import read_table
from registry_geo.streaming import geocode_stream

COLUMNS = ["snapshot", "CNPJ", "CEP", "NUMERO", "LATITUDE", "LONGITUDE", "MATCH_STAGE"]


def test_late_points_revise_and_a_repeated_batch_changes_nothing(spark, small_dir, tmp_path):
    rows, points, replies = (read_table(spark, small_dir, t) for t in ("estab_rows", "address_points", "geocoder_replies"))
    rows = rows.where("snapshot = '2025-11'")
    folder, half = str(tmp_path), F.crc32("CNPJ_BASICO") % 2 == 0
    record, point = F.struct("*").alias("record"), F.struct("UF", "CEP", "NUM_ENDERECO", "LATITUDE", "LONGITUDE").alias("point")
    late = F.length("NUM_ENDERECO") > 2

    def landed(some_rows, some_points):
        return some_rows.select(record).unionByName(some_points.select(point), allowMissingColumns=True)

    def result():
        return geocode_stream.read_geocoded(spark, folder, replies).select(*COLUMNS)

    batches = [landed(rows.where(half), points.where(~late)), landed(rows.where(~half), points.where("false")),
               landed(rows.where("false"), points.where(late))]
    for number, batch in enumerate(batches):
        geocode_stream.take_batch(batch, number, folder)
        if number == 1:
            before = result().collect()
            geocode_stream.take_batch(batch, number, folder)
    active = cleaning.kept_columns(cleaning.active(rows), ("snapshot",))
    # A point without a number is neither early nor late, and of no use.
    full = geocode.geocode_by_state_key(cleaning.normalize_establishments(active), points, replies).select(*COLUMNS)
    found = result()
    assert found.exceptAll(full).isEmpty() and full.exceptAll(found).isEmpty()
    assert len(before) == full.count() and {tuple(r) for r in before} != {tuple(r) for r in found.collect()}
