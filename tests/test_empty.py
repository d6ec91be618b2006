from __future__ import annotations

import os

from headway.operators import ingest, messages, risk, summary
from headway.plans.batch import run_batch
from headway.schemas import SUMMARY_SCHEMA, TRACK_SCHEMA
from headway.sources.tables import read_table
from headway.sources.topics import publish
from headway.streaming.jobs import start_alert_stream, start_risk_stream

ONCE = {"availableNow": True}


def test_empty_inputs_give_empty_results(spark, scratch):
    frames = spark.createDataFrame([], TRACK_SCHEMA)
    assert summary.summarize_vehicles(frames).count() == 0
    assert summary.ttc_quartiles(frames).count() == 0
    assert summary.filter_ttc_outliers(frames).count() == 0
    assert summary.ttc_quartiles_approx(frames).count() == 0
    assert summary.large_vehicle_quartiles(frames).count() == 0
    lines = spark.createDataFrame([], "file string, line_no bigint, line string")
    assert ingest.validate_track_lines(lines).count() == 0
    assert ingest.ingest_counts_by_file(lines).count() == 0
    summaries = spark.createDataFrame([], SUMMARY_SCHEMA)
    assert risk.alerts_from_summaries(summaries).count() == 0
    topic = spark.createDataFrame([], "message_id bigint, publish_time timestamp, payload string")
    counts = messages.risk_stream_drop_counts(topic).collect()[0]
    assert counts.messages == 0 and counts.scored == 0
    assert {r.alerts for r in risk.alert_counts_by_tolerance(messages.decode_risks(topic)).collect()} == {0}


def test_consumer_may_start_before_its_topic_exists(spark, scratch):
    q = start_alert_stream(spark, f"{scratch}/topics/none_yet", f"{scratch}/t/alerts", 1.0, f"{scratch}/ck",
                           trigger=ONCE)
    q.awaitTermination(300)
    assert q.exception() is None
    assert read_table(spark, f"{scratch}/t/alerts").count() == 0


def test_header_only_recording_and_empty_topic(spark, scratch):
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/r1.csv", "w", encoding="utf-8") as f:
        f.write("frame,id,x\n\n")
    summaries = run_batch(spark, f"{scratch}/csv", f"{scratch}/t/tracks", f"{scratch}/t/summaries")
    assert summaries.count() == 0 and read_table(spark, f"{scratch}/t/tracks").count() == 0
    publish(spark.createDataFrame([], "value string"), f"{scratch}/topics/summaries")
    q = start_risk_stream(spark, f"{scratch}/topics/summaries", f"{scratch}/topics/risks", f"{scratch}/ck1",
                          trigger=ONCE)
    q.awaitTermination(300)
    q = start_alert_stream(spark, f"{scratch}/topics/risks", f"{scratch}/t/alerts", 1.0, f"{scratch}/ck2",
                           trigger=ONCE)
    q.awaitTermination(300)
    alerts = read_table(spark, f"{scratch}/t/alerts")
    assert alerts.count() == 0 and alerts.columns == ["id", "risk", "avg_vel", "min_ttc"]
