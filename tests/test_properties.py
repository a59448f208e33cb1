"""Property tests on generated rows: round trips and order independence."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablesmith.operators import reshape, values

ROWS = st.lists(st.tuples(st.integers(-5, 5), st.one_of(st.none(), st.text(max_size=4)),
                          st.one_of(st.none(), st.integers(-10**6, 10**6))),
                min_size=0, max_size=12, unique_by=lambda r: r[0])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_pivot_undoes_unpivot_on_unique_keys(spark, rows):
    df = spark.createDataFrame(rows, "k int, s string, n bigint")
    long = reshape.unpivot_listed(df, ["k"], ["s", "n"])
    back = reshape.pivot_listed(long, values=["s", "n"])
    want = {(k, s, None if n is None else str(n)) for k, s, n in rows}
    assert {tuple(r) for r in back.collect()} == want


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_row_hash_ignores_column_order(spark, rows):
    df = spark.createDataFrame(rows, "k int, s string, n bigint")
    a = {r.k: r.column_values_hash for r in values.hash_row(df).collect()}
    b = {r.k: r.column_values_hash for r in values.hash_row(df.select("n", "k", "s")).collect()}
    assert a == b
