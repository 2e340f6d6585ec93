"""Property tests on small generated frames: ranking and binning laws."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paddock.functions.columns import equal_width_bin

ROWS = st.lists(
    st.tuples(st.integers(1, 3), st.integers(1, 6), st.sampled_from(["AAA", "BBB", "CCC", "ÉLA", "ZED"]), st.floats(-5, 25, allow_nan=False)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(-30, 30), min_size=2, max_size=60), bins=st.sampled_from([7, 20, 30]))
def test_bins_follow_their_edges(spark, values, bins):
    lo, hi = min(values), max(values)
    if lo == hi:
        return
    w = (hi - lo) / bins
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    out = df.select("x", equal_width_bin("x", F.lit(float(lo)), F.lit(w), bins).alias("b")).collect()
    for r in out:
        b = r["b"]
        assert 1 <= b <= bins
        assert lo + (b - 1) * w <= r["x"]
        assert r["x"] < lo + b * w or (b == bins and r["x"] == hi)
