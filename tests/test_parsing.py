"""Time and date parsing against a plain Python parser on generated texts."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riskloom.functions.parsing import epoch_micros, parse_date_text, parse_time_text

TIME_LAYOUTS = ("%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y/%m/%d %H:%M:%S")
DATE_LAYOUTS = ("%Y-%m-%d", "%Y/%m/%d", "%Y-%m-%d %H:%M:%S")


def _python_parse(text, layouts, width):
    if text is None or len(text) not in width:
        return None
    for layout in layouts:
        try:
            value = dt.datetime.strptime(text, layout)
        except ValueError:
            continue
        if value.strftime(layout.replace("%Y", f"{value.year:04d}")) == text:   # strict: zero-padded, nothing extra
            return value
    return None


def _texts():
    year = st.integers(0, 2100).map(lambda y: f"{y:04d}")
    two = st.integers(0, 61).map(lambda v: f"{v:02d}")
    sep = st.sampled_from(["-", "/", ".", ""])
    mid = st.sampled_from([" ", "T", "  ", ""])
    stamp = st.builds(lambda y, s1, m, s2, d, t, h, mi, se: f"{y}{s1}{m}{s2}{d}{t}{h}:{mi}:{se}",
                      year, sep, two, sep, two, mid, two, two, two)
    day = st.builds(lambda y, s1, m, s2, d: f"{y}{s1}{m}{s2}{d}", year, sep, two, sep, two)
    odd = st.sampled_from(["", "N/A", "1700000000", "yesterday", " 2024-01-05", "2024-01-05 ", "31/12/2023 14:05"])
    return st.lists(st.one_of(stamp, day, odd, st.none()), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=_texts())
def test_parsers_agree_with_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    rows = df.select("s", parse_time_text("s").alias("t"), parse_date_text("s").alias("d")).collect()
    for r in rows:
        assert r.t == _python_parse(r.s, TIME_LAYOUTS, {19}), r.s
        assert r.d == _python_parse(r.s, DATE_LAYOUTS, {10, 19}), r.s


def test_wall_clock_differences_ignore_the_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-03-10 01:30:00", "2024-03-10 03:30:00")], "a string, b string")
        r = df.select((epoch_micros(parse_time_text("b")) - epoch_micros(parse_time_text("a"))).alias("d"),
                      parse_time_text("a").alias("a")).first()
        assert r.d == 2 * 3_600_000_000 and r.a == dt.datetime(2024, 3, 10, 1, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
