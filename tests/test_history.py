"""The history of establishments on a few made-up months."""

from __future__ import annotations

import pytest

from registry_geo.plans import history

SCHEMA = "CNPJ_BASICO string, CNPJ_ORDEM string, CNPJ_DV string, " + ", ".join(f"{c} string" for c in history.VALUES)


def month(spark, *records):
    """Records of (root, status, postal code)."""
    return spark.createDataFrame([
        (root, "1", "0", *[{"SITUACAO_CADASTRAL": status, "CEP": cep}.get(c) for c in history.VALUES])
        for root, status, cep in records], SCHEMA)


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1), (1, 2, 0)])
def test_runs_end_on_a_change_or_an_absence_in_any_order_of_loading(spark, tmp_path, order):
    folder, names = str(tmp_path / "history"), ["2025-01", "2025-02", "2025-03"]
    months = [
        month(spark, ("1", "02", "79002-000"), ("2", "02", None), ("3", "02", None), (None, "02", None)),
        month(spark, ("1", "02", "79002000"), ("2", "08", None), ("2", None, None)),
        month(spark, ("1", "02", "79002000"), ("1", "02", "79002000"), ("2", None, None), ("3", "02", None)),
    ]

    def load(at):
        history.load_month(spark, months[at], names[at], folder)

    def runs():
        found = history.read_history(spark, folder).collect()
        return sorted((int(r.CNPJ[:8]), r.valid_from, r.valid_to, r.is_current, r.SITUACAO_CADASTRAL) for r in found)

    for at in order:
        load(at)
    expected = [
        (1, "2025-01", "2025-03", True, "02"),
        (2, "2025-01", "2025-01", False, "02"), (2, "2025-02", "2025-03", True, None),
        (3, "2025-01", "2025-01", False, "02"), (3, "2025-03", "2025-03", True, "02"),
    ]
    assert runs() == expected
    load(1)
    load(2)
    assert runs() == expected
