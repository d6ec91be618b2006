"""Hourly figures against plain Python, for any order, batches and restarts."""

from __future__ import annotations

import datetime as dt

import pytest

from brute import RISK_FIELDS, decode
from headway.streaming.monitor import hourly_alerts, start_alert_monitor


def _expected(rows):
    hours = {}
    for r in rows:
        found = decode(r.payload, RISK_FIELDS)
        if found is not None and None not in found and found[1] > 1:
            hour = r.publish_time.replace(minute=0, second=0, microsecond=0)
            hours.setdefault(hour, []).append((r.message_id, found[0], found[1]))
    return sorted((h, len({m for m, _, _ in x}), len({v for _, v, _ in x}), max(k for _, _, k in x)) for h, x in hours.items())


@pytest.mark.parametrize("files, at_once, order", [(1, 1, "publish_time"), (5, 2, "payload")])
def test_figures_match_plain_python(spark, odd, scratch, files, at_once, order):
    captured = spark.read.parquet(f"{odd}/risk_messages.parquet")
    captured.repartition(files).sortWithinPartitions(order).write.parquet(f"{scratch}/topic")
    topic = spark.readStream.schema(captured.schema).option("maxFilesPerTrigger", at_once).parquet(f"{scratch}/topic")
    run = lambda: start_alert_monitor(topic, f"{scratch}/figures", f"{scratch}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    run()
    # The same messages delivered once more, to a monitor that starts again.
    captured.limit(200).write.mode("append").parquet(f"{scratch}/topic")
    run()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        found = hourly_alerts(spark, f"{scratch}/figures").selectExpr("unix_seconds(hour) as s", "alerts", "vehicles", "max_risk").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    start = dt.datetime(1970, 1, 1)
    utc = captured.selectExpr("message_id", "payload", "to_timestamp_ntz(date_format(publish_time, 'yyyy-MM-dd HH:mm:ss')) as publish_time").collect()
    assert sorted((start + dt.timedelta(seconds=r.s), *r[1:]) for r in found) == _expected(utc)


def test_no_alerts(spark, scratch):
    schema = "message_id long, publish_time timestamp, payload string"
    rows = [(1, dt.datetime(2026, 3, 2), "{bad"), (2, dt.datetime(2026, 3, 2), '{"id":1,"risk":1.0,"average_velocity":2,"min_ttc":2}')]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/topic")
    topic = spark.readStream.schema(schema).parquet(f"{scratch}/topic")
    start_alert_monitor(topic, f"{scratch}/figures", f"{scratch}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    assert hourly_alerts(spark, f"{scratch}/figures").collect() == []
