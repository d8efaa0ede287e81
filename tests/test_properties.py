"""Property tests: distributed operators agree with plain Python on generated inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cropspark.functions import masking
from cropspark.operators.cleaning import most_frequent
from cropspark.operators.ranking import exact_quantiles, sorted_positions
from cropspark.operators.sequence import with_neighbours

FAST = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@FAST
@given(
    values=st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float)), min_size=1, max_size=60),
    parts=st.integers(1, 9),
)
def test_quantiles_equal_numpy(spark, values, parts):
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(parts)
    got = exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"]
    present = [v for v in values if v is not None]
    if not present:
        assert got == [None, None, None]
    else:
        assert np.allclose(got, np.quantile(present, [0.25, 0.5, 0.75]))


@FAST
@given(values=st.lists(st.one_of(st.none(), st.sampled_from(["b", "a", "B", " a", "é", "c"])), min_size=1, max_size=40))
def test_mode_and_positions_equal_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string").repartition(3)
    present = [v for v in values if v is not None]
    mode = most_frequent(df, ["s"])["s"]
    if present:
        counts = pd.Series(present).value_counts()
        assert mode == min(v for v, n in counts.items() if n == counts.max())
    else:
        assert mode is None
    codes = {r.value: r.code for r in sorted_positions(df.where(F.col("s").isNotNull()), ["s"]).collect()}
    assert codes == {v: i for i, v in enumerate(sorted(set(present)))}


def _mask_email_py(s):
    if s is None or "@" not in s:
        return s
    local, _, domain = s.rpartition("@")
    n = len(local)
    if n > 2:
        local = local[0] + "*" * (n - 2) + local[-1]
    elif n >= 1:
        local = local[0] + "*"
    else:
        local = "*"
    return f"{local}@{domain}"


@FAST
@given(texts=st.lists(st.one_of(st.none(), st.text(alphabet="ab@é -.9", max_size=12)), min_size=1, max_size=20))
def test_masking_equals_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        masking.mask_email(F.col("t")), masking.mask_phone(F.col("t")), masking.mask_text(F.col("t"))
    ).collect()
    for t, (email, phone, text) in zip(texts, rows):
        assert email == _mask_email_py(t)
        assert phone == (t if t is None or len(t) <= 4 else "*" * (len(t) - 4) + t[-4:])
        assert text == (t if t is None or len(t) <= 2 else t[0] + "*" * (len(t) - 2) + t[-1])


@FAST
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["x", "y", None]), st.integers(2000, 2003), st.integers(0, 40), st.integers(0, 9)),
        min_size=1,
        max_size=40,
        unique_by=lambda r: (r[0], r[1], r[2]),
    ),
    width=st.sampled_from([1, 3, 16, 1 << 20]),
    fraction=st.sampled_from([0.01, 1.0]),
)
def test_chunked_neighbours_equal_pandas_shift(spark, rows, width, fraction):
    df = spark.createDataFrame([(g, y, i, float(v)) for g, y, i, v in rows], "g string, y int, id long, v double")
    got = {
        (r.g, r.y, r.id): (r._prev1, r._prev2, r._next1)
        for r in with_neighbours(
            df, ["g"], "y", "id", "v", before=2, after=1, chunk_width=width, chunk_rows=width, sample_fraction=fraction
        ).collect()
    }
    pdf = pd.DataFrame(rows, columns=["g", "y", "id", "v"]).astype({"v": float})
    pdf["gk"] = pdf["g"].fillna("\0")
    pdf = pdf.sort_values(["gk", "y", "id"])
    grp = pdf.groupby("gk")["v"]
    pdf["p1"], pdf["p2"], pdf["n1"] = grp.shift(1), grp.shift(2), grp.shift(-1)
    for r in pdf.itertuples():
        want = tuple(None if pd.isna(x) else x for x in (r.p1, r.p2, r.n1))
        assert got[(r.g, r.y, r.id)] == want


@FAST
@given(
    copies=st.integers(1, 30),
    values=st.lists(st.sampled_from([1.0, 2.0, 5.0]), min_size=1, max_size=4),
    width=st.sampled_from([1, 2, 4]),
)
def test_many_copies_of_one_id_are_split_and_exact(spark, copies, values, width):
    # One id repeated many times, with a few distinct values, between two other ids.
    rows = [("x", 2000, 1, 9.0)] + [("x", 2000, 5, v) for v in values for _ in range(copies)] + [("x", 2000, 7, 8.0)]
    df = spark.createDataFrame(rows, "g string, y int, id long, v double").repartition(4)
    out = with_neighbours(
        df, ["g"], "y", "id", "v", before=2, after=1, chunk_width=width, chunk_rows=width, tie_cols=("v",), sample_fraction=1.0
    )
    got = sorted((r.id, r.v, r._prev1, r._prev2, r._next1) for r in out.collect())
    ordered = sorted(rows, key=lambda r: (r[2], r[3]))
    vals = [r[3] for r in ordered]
    want = sorted(
        (r[2], r[3], vals[i - 1] if i >= 1 else None, vals[i - 2] if i >= 2 else None,
         vals[i + 1] if i + 1 < len(vals) else None)
        for i, r in enumerate(ordered)
    )
    assert got == want


@FAST
@given(
    rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(0, 20).map(float))),
                  min_size=1, max_size=60),
)
def test_group_quantiles_equal_numpy(spark, rows):
    from cropspark.operators.ranking import group_quantiles

    df = spark.createDataFrame(rows, "g string, x double").repartition(3)
    got = {r.g: (r.q0, r.q1, r.q2) for r in group_quantiles(df, "g", "x", [0.25, 0.5, 0.9]).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        xs = [x for k, x in rows if k == g and x is not None]
        if xs:
            want[g] = tuple(np.quantile(xs, [0.25, 0.5, 0.9]))
    assert set(got) == set(want)
    for g, qs in want.items():
        assert np.allclose(got[g], qs)
