"""Laws of the operators on generated inputs (small frames, few examples: each runs Spark)."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pointscope.operators.outliers import flag_outliers_at
from pointscope.operators.profiles import equal_width_histogram
from pointscope.operators.scaling import min_max_scale, min_max_unscale

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)
points = st.lists(st.tuples(st.integers(0, 3), finite, finite), min_size=1, max_size=60)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    return spark.createDataFrame([(g, float(x), float(y)) for g, x, y in rows], "g int, x double, y double")


@SETTINGS
@given(rows=points)
def test_scaling_lies_in_unit_interval_and_inverts(spark, rows):
    df = _frame(spark, rows)
    s, b = min_max_scale(df, ["x", "y"], suffix="_s")
    got = s.collect()
    assert all(0.0 <= r.x_s <= 1.0 and 0.0 <= r.y_s <= 1.0 for r in got)
    back = min_max_unscale(s.drop("x", "y"), ["x", "y"], b, suffix="_s").collect()
    for r, orig in zip(sorted(back, key=lambda r: (r.g, r.x_s, r.y_s)), sorted(got, key=lambda r: (r.g, r.x_s, r.y_s))):
        for c in ("x", "y"):
            span = b.hi(c) - b.lo(c)
            assert math.isclose(r[c], orig[c], rel_tol=1e-9, abs_tol=1e-9 * span + 1e-12)


@SETTINGS
@given(rows=points)
def test_flags_never_increase_with_the_threshold(spark, rows):
    f = flag_outliers_at(_frame(spark, rows), ["x", "y"], ["g"], [1, 2, 3, 5]).collect()
    for r in f:
        assert r.outlier_1 >= r.outlier_2 >= r.outlier_3 >= r.outlier_5


@SETTINGS
@given(rows=points)
def test_flags_do_not_depend_on_partitioning(spark, rows):
    df = _frame(spark, rows)

    def run(frame):
        out = flag_outliers_at(frame, ["x", "y"], ["g"], [3]).collect()
        return sorted((r.g, r.x, r.y, r.outlier_3, r.d2, r.mean_d2 + 3 * r.std_d2) for r in out)

    a, b = run(df.coalesce(1)), run(df.repartition(7))
    assert [t[:3] for t in a] == [t[:3] for t in b]
    for ra, rb in zip(a, b):
        # Summation order may move d2 or the threshold in the last bits; only a point sitting
        # on its threshold within that rounding may change its flag.
        on_edge = math.isclose(ra[4], ra[5], rel_tol=1e-9, abs_tol=1e-300)
        assert on_edge or ra[3] == rb[3]


@SETTINGS
@given(rows=points, bins=st.integers(1, 12))
def test_histogram_counts_sum_to_rows(spark, rows, bins):
    h = equal_width_histogram(_frame(spark, rows), "x", bins=bins).collect()
    assert len(h) == bins
    assert sum(r["count"] for r in h) == len(rows)
