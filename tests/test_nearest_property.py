"""The windowed nearest-number match equals a brute-force search."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from registry_geo.operators.matching import match_addresses

# Numbers close together, and some so far apart that they meet only in groups of groups of buckets.
numbers = st.integers(min_value=0, max_value=60) | st.sampled_from(
    [3_000, 3_001, 200_000, 5_000_000, 80_000_000, 7 * 10**9, 7 * 10**9 + 1, 10**14, 10**18, 2**63 - 1])
coords = st.sampled_from([-1.0, -2.0, -3.0])
point = st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(["1", "2"]), numbers, coords, coords,
                  st.booleans())
address = st.tuples(st.sampled_from(["A", "B"]), st.sampled_from(["1", "2"]), numbers, st.booleans())


def text(n: int, padded: bool) -> str:
    return ("0" + str(n)) if padded else str(n)


def brute_force(addresses, points):
    """Closest number, larger on a tie, smallest coordinates among equal numbers."""
    out = {}
    for scope, cep, num in addresses:
        n = int(num)
        exact = [(la, lo) for s, c, t, la, lo in points if (s, c, t) == (scope, cep, num)]
        cands = [(int(t), la, lo) for s, c, t, la, lo in points if (s, c) == (scope, cep)]
        near = None
        if cands:
            near = min(cands, key=lambda p: (abs(p[0] - n), -p[0], p[1], p[2]))
        out[(scope, cep, num)] = (min(exact) if exact else None, near)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(point, max_size=25), st.lists(address, min_size=1, max_size=20),
       st.sampled_from([1, 4, 16, 128]), st.sampled_from([1 << 16, 1 << 19]))
def test_matches_brute_force(spark, pts, addrs, width, fan_out):
    # One point per (scope, CEP, number text), as the cleaning step leaves them.
    by_text = {}
    for s, c, n, la, lo, padded in pts:
        key = (s, c, text(n, padded))
        by_text[key] = min(by_text.get(key, (la, lo)), (la, lo))
    point_rows = [(s, c, t, la, lo) for (s, c, t), (la, lo) in by_text.items()]
    address_rows = sorted({(s, c, text(n, padded)) for s, c, n, padded in addrs})
    a = spark.createDataFrame(address_rows, "S string, CEP string, NUMERO string")
    p = spark.createDataFrame(point_rows, "S string, CEP string, NUM_ENDERECO string, LATITUDE double, LONGITUDE double")
    got = {
        (r.S, r.CEP, r.NUMERO): (
            (r.EXACT_LATITUDE, r.EXACT_LONGITUDE) if r.EXACT_LATITUDE is not None else None,
            (r.MATCHED_NUMBER, r.NEAR_LATITUDE, r.NEAR_LONGITUDE) if r.MATCHED_NUMBER is not None else None,
        )
        for r in match_addresses(a, p, "S", bucket_width=width, fan_out=fan_out).collect()
    }
    assert got == brute_force(address_rows, point_rows)
