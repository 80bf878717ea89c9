from __future__ import annotations

import datetime as dt

from gradewise.sources.export import read_predictions, write_predictions

SCHEMA = "id bigint, note string, x double, at timestamp, prediction double"


def test_export_round_trips_exactly_and_replaces(spark, scratch):
    # Made-up notes exercising spaces, quotes, separators, backslashes, line breaks and accents.
    rows = [
        (1, "  late courier  ", 0.1 + 0.2, dt.datetime(2024, 1, 2, 3, 4, 5, 678901), 5.0),
        (2, 'say "hi", then \\ go', 1e-300, dt.datetime(2026, 12, 31, 23, 59, 59, 1), 6.0),
        (3, "two\nlines; Cuvée", -0.0, None, 7.0),
        (4, "", float("1.7976931348623157e308"), dt.datetime(2025, 6, 1), 8.0),
        (5, None, None, dt.datetime(2025, 6, 1, 0, 0, 0, 500000), 4.0),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = f"{scratch}/export"
    write_predictions(spark.createDataFrame([(9,)], "id bigint"), path)
    write_predictions(df.repartition(3), path)
    back = read_predictions(spark, path, SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    for part in (p for p in __import__("os").listdir(path) if p.endswith(".csv")):
        with open(f"{path}/{part}", encoding="utf-8") as fh:
            first = fh.readline()
        assert first.startswith("id,note,x,at,prediction")


def test_export_round_trips_arbitrary_text(spark, scratch):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up notes: arbitrary text with separators, quotes, line breaks, backslashes and accents.
    alphabet = st.sampled_from(list('ab ,;"\\\n\r\té€'))
    notes = st.lists(st.one_of(st.none(), st.text(alphabet=alphabet, max_size=12)), min_size=1, max_size=8)
    counter = iter(range(10_000))

    @settings(max_examples=20, deadline=None)
    @given(notes)
    def check(values):
        df = spark.createDataFrame([(i, v, float(i), None, 1.0) for i, v in enumerate(values)], SCHEMA)
        path = f"{scratch}/prop-{next(counter)}"
        write_predictions(df, path)
        assert sorted(read_predictions(spark, path, SCHEMA).collect()) == sorted(df.collect())

    check()
