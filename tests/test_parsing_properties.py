"""Parsing functions agree with Python's own parsers on generated text."""

import csv
import datetime as dt
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewater.functions import  decimal_text, wall_clock_timestamp

field = st.text(alphabet=st.sampled_from(list('ab ,"x1')), max_size=8)


numbers = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
    st.integers(-10**12, 10**12).map(str),
    st.sampled_from(["n/a", "", "-", "None", "NaN", "Infinity", "1e3", ".5", "5.", "+2", "1,5", "0x10"]),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(numbers, min_size=1, max_size=30))
def test_decimal_text_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(decimal_text(F.col("t"))).collect()]
    for text, value in zip(texts, got):
        words = text.strip().lower()
        if words in ("nan", "infinity", "inf", "-inf", "+inf", "") or not any(c.isdigit() for c in text):
            assert value is None, text
            continue
        try:
            want = float(text)
        except ValueError:
            want = None
        assert value == want, text


moments = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 12, 31))
offsets = st.sampled_from(["", "Z", "-04:00", "+05:30", "-0500"])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(moments, st.sampled_from(["T", " "]), offsets), min_size=1, max_size=30))
def test_wall_clock_keeps_written_time(spark, cases):
    texts = [m.replace(microsecond=0).isoformat(sep=sep) + off for m, sep, off in cases]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(wall_clock_timestamp(F.col("t"))).collect()]
    assert got == [m.replace(microsecond=0) for m, _, _ in cases]
