"""Building blocks: group numbering and open-day arithmetic."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from atelier.operators.open_days import is_open_day, open_day_number, open_days_before
from atelier.operators.sequencing import sequence_within


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    rows=st.dictionaries(
        st.integers(-20000, 20000),
        st.tuples(st.sampled_from([None, 1, 2]), st.integers(0, 3)),
        max_size=60,
    )
)
def test_numbering_equals_row_number(spark, rows):
    data = [(i, g, o) for i, (g, o) in rows.items()] or [(0, 1, 0)]
    df = spark.createDataFrame(data, "id long, grp int, ord int")
    got = {r.id: r.seq for r in sequence_within(df, ["grp"], ["ord"], "id", bucket_bits=3).collect()}
    window = Window.partitionBy("grp").orderBy("ord", "id")
    expected = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(window)).collect()}
    assert got == expected


def test_open_day_arithmetic_matches_the_calendar(spark):
    start = dt.date(1969, 12, 1)
    days = [start + dt.timedelta(days=i) for i in range(800)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(
        "d",
        is_open_day(F.col("d")).alias("open"),
        open_days_before(F.col("d")).alias("before"),
        open_day_number(open_days_before(F.col("d"))).alias("next_open"),
    ).collect()
    opened = [d for d in days if d.isoweekday() not in (5, 6)]
    for r in rows:
        assert r.open == (r.d.isoweekday() not in (5, 6))
        assert r.next_open == min(o for o in opened if o >= r.d) if r.d < opened[-1] else True
    counts = {r.d: r.before for r in rows}
    for a, b in zip(days, days[1:]):
        assert counts[b] - counts[a] == (1 if a.isoweekday() not in (5, 6) else 0)
