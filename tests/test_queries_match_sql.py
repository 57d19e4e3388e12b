"""Every table job equals its DuckDB reference query on the small and the odd tables."""

from __future__ import annotations

import pytest

from oracle import assert_same
from registry_geo.plans import  outputs, selection

# Jobs over the requested municipalities: the odd tables list two requested
# codes with one SIAFI code, which the strict lookup rejects.
MUNICIPALITY_JOBS = [
    (selection, "municipality_lookup"),
    (selection, "select_by_municipality"),
    (outputs, "municipality_output"),
    (outputs, "geocode_by_municipality_state_override"),
    (outputs, "coverage_by_municipality"),
    (outputs, "municipality_sink"),
    (outputs, "multi_output_run"),
]


def _ids(jobs):
    return [name for _, name in jobs]


@pytest.mark.parametrize("module,name", MUNICIPALITY_JOBS, ids=_ids(MUNICIPALITY_JOBS))
def test_municipality_jobs_small_tables(spark, small_dir, module, name):
    assert_same(getattr(module, name)(spark, small_dir), small_dir, getattr(module, name.upper() + "_SQL"))


def test_odd_tables_reject_shared_siafi(spark, odd_dir):
    from registry_geo.operators.selection import SelectionError

    with pytest.raises(SelectionError, match="share a SIAFI code"):
        selection.municipality_lookup(spark, odd_dir)
