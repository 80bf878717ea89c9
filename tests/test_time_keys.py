from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from gradewise.functions.columns import utc_hour_start, utc_wall_clock


def test_month_and_hour_keys_are_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        df = spark.createDataFrame([(dt.datetime(2025, 1, 31, 23, 30, 5),)], "ts timestamp")
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        row = df.select(F.date_format(utc_wall_clock(spark, "ts"), "yyyy-MM").alias("month"),
                        F.date_format(utc_wall_clock(spark, "ts"), "yyyy-MM-dd HH:mm:ss").alias("wall"),
                        F.unix_seconds(utc_hour_start("ts")).alias("hour")).first()
        assert row.month == "2025-01" and row.wall == "2025-01-31 23:30:05"
        assert row.hour == int(dt.datetime(2025, 1, 31, 23, 0, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
