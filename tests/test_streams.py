from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from headway.operators import messages, risk
from headway.plans.batch import publish_summary_table
from headway.schemas import RISK_COLUMNS
from headway.sources.tables import read_table, write_table
from headway.sources.topics import publish, read_topic
from headway.streaming.jobs import start_alert_stream, start_risk_stream

ONCE = {"availableNow": True}


def _canon(rows):
    return Counter(tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in rows)


def _finish(query):
    query.awaitTermination(300)
    assert not query.isActive
    assert query.exception() is None


def _topic_from(spark, data_dir, table, topic, files=3):
    df = spark.read.parquet(f"{data_dir}/{table}.parquet").select(F.col("payload").alias("value"))
    publish(df.repartition(files), topic)


def test_scoring_stream_equals_batch(spark, sf01, scratch):
    _topic_from(spark, sf01, "summary_messages", f"{scratch}/summaries")
    _finish(start_risk_stream(spark, f"{scratch}/summaries", f"{scratch}/risks", f"{scratch}/ck", trigger=ONCE))
    streamed = messages.decode_risks(read_topic(spark, f"{scratch}/risks"), payload="value", keep=())
    source = spark.read.parquet(f"{sf01}/summary_messages.parquet")
    batch = risk.score_risk(messages.decode_summaries(source, keep=()))
    assert _canon(streamed.select(*RISK_COLUMNS).collect()) == _canon(batch.collect())


def test_restart_adds_nothing_and_bad_messages_do_not_stop(spark, scratch):
    topic = f"{scratch}/summaries"
    # Made-up messages, one of them malformed.
    first = ['{"id":1,"average_velocity":-30.0,"average_acceleration":0.5,"min_ttc":4.0,"max_ttc":9.0}',
             "{bad", '{"id":2,"average_velocity":10,"min_ttc":0,"max_ttc":0}']
    publish(spark.createDataFrame([(v,) for v in first], "value string"), topic)
    ck = f"{scratch}/ck"
    _finish(start_risk_stream(spark, topic, f"{scratch}/risks", ck, trigger=ONCE))
    _finish(start_risk_stream(spark, topic, f"{scratch}/risks", ck, trigger=ONCE))
    assert read_topic(spark, f"{scratch}/risks").count() == 1
    publish(spark.createDataFrame([('{"id":3,"average_velocity":5,"min_ttc":-2.5}',)], "value string"), topic)
    _finish(start_risk_stream(spark, topic, f"{scratch}/risks", ck, trigger=ONCE))
    ids = sorted(r.id for r in messages.decode_risks(read_topic(spark, f"{scratch}/risks"), "value", ()).collect())
    assert ids == [1, 3]


def test_alert_stream_appends_to_existing_table(spark, sf01, scratch):
    _topic_from(spark, sf01, "risk_messages", f"{scratch}/risks")
    table = f"{scratch}/tables/risk_results"
    stored = spark.read.parquet(f"{sf01}/stored_alerts.parquet")
    write_table(stored, table)
    ck = f"{scratch}/ck"
    _finish(start_alert_stream(spark, f"{scratch}/risks", table, 1.0, ck, trigger=ONCE))
    _finish(start_alert_stream(spark, f"{scratch}/risks", table, 1.0, ck, trigger=ONCE))
    source = spark.read.parquet(f"{sf01}/risk_messages.parquet")
    batch = risk.project_alerts(risk.filter_by_risk(messages.decode_risks(source, keep=())))
    expected = _canon(stored.collect()) + _canon(batch.collect())
    assert _canon(read_table(spark, table).collect()) == expected


def test_republishing_doubles_alerts(spark, sf01, scratch):
    stored = f"{sf01}/stored_averages.parquet"
    topic = f"{scratch}/summaries"
    publish_summary_table(spark, stored, topic)
    publish_summary_table(spark, stored, topic)
    _finish(start_risk_stream(spark, topic, f"{scratch}/risks", f"{scratch}/ck1", trigger=ONCE))
    table = f"{scratch}/alerts"
    _finish(start_alert_stream(spark, f"{scratch}/risks", table, 1.0, f"{scratch}/ck2", trigger=ONCE))
    alerts = _canon(read_table(spark, table).collect())
    single = _canon(risk.alerts_from_summaries(spark.read.parquet(stored)).collect())
    assert alerts == Counter({k: 2 * v for k, v in single.items()})


def test_higher_tolerance_only_removes_alerts(spark, sf01, scratch):
    _topic_from(spark, sf01, "risk_messages", f"{scratch}/risks")
    low, high = f"{scratch}/low", f"{scratch}/high"
    _finish(start_alert_stream(spark, f"{scratch}/risks", low, 1.0, f"{scratch}/ck1", trigger=ONCE))
    _finish(start_alert_stream(spark, f"{scratch}/risks", high, 5.0, f"{scratch}/ck2", trigger=ONCE))
    a, b = _canon(read_table(spark, low).collect()), _canon(read_table(spark, high).collect())
    assert not (b - a) and sum(b.values()) < sum(a.values())


def test_streams_report_what_they_did(spark, scratch):
    topic = f"{scratch}/summaries"
    # Made-up messages: one scored, one without a time to collision, one malformed.
    payloads = ['{"id":1,"average_velocity":-30.0,"average_acceleration":0.5,"min_ttc":4.0,"max_ttc":9.0}',
                '{"id":2,"average_velocity":10,"min_ttc":0,"max_ttc":0}', "{bad"]
    publish(spark.createDataFrame([(v,) for v in payloads], "value string"), topic)
    scorer = start_risk_stream(spark, topic, f"{scratch}/risks", f"{scratch}/ck1", trigger=ONCE)
    _finish(scorer)
    seen = [p["observedMetrics"]["scoring"] for p in scorer.recentProgress if p["observedMetrics"]]
    assert sum(m["messages"] for m in seen) == 3
    assert sum(m["unusable"] for m in seen) == 1
    assert sum(m["scored"] for m in seen) == 1
    alerter = start_alert_stream(spark, f"{scratch}/risks", f"{scratch}/alerts", 1.0, f"{scratch}/ck2",
                                 trigger=ONCE)
    _finish(alerter)
    seen = [p["observedMetrics"]["alerting"] for p in alerter.recentProgress if p["observedMetrics"]]
    assert sum(m["alerts"] for m in seen) == 1


def test_catalog_tables_for_batch_and_alerts(spark, sf01, scratch):
    from headway.plans.batch import build_summary_table

    summaries = build_summary_table(spark, f"{sf01}/vehicle_frames.parquet", "vehicle_data_averages_test")
    assert spark.catalog.tableExists("vehicle_data_averages_test")
    assert summaries.count() == spark.read.parquet(f"{sf01}/vehicle_frames.parquet").select("id").distinct().count()
    publish_summary_table(spark, "vehicle_data_averages_test", f"{scratch}/summaries")
    _finish(start_risk_stream(spark, f"{scratch}/summaries", f"{scratch}/risks", f"{scratch}/ck1", trigger=ONCE))
    _finish(start_alert_stream(spark, f"{scratch}/risks", "risk_results_test", 1.0, f"{scratch}/ck2", trigger=ONCE))
    alerts = _canon(spark.table("risk_results_test").collect())
    expected = _canon(risk.alerts_from_summaries(spark.table("vehicle_data_averages_test")).collect())
    assert alerts == expected and sum(alerts.values()) > 0
    spark.sql("DROP TABLE vehicle_data_averages_test")
    spark.sql("DROP TABLE risk_results_test")


def test_a_replayed_batch_is_appended_once(spark, scratch):
    """Spark replays the last batch after a failure before its commit; the sink skips a batch
    whose append already finished."""
    from headway.schemas import ALERT_SCHEMA
    from headway.streaming.appends import AppendOnce

    table = f"{scratch}/alerts"
    sink = AppendOnce(table, f"{scratch}/ck")
    first = spark.createDataFrame([("1", 2.0, 3.0, 4.0)], ALERT_SCHEMA)
    second = spark.createDataFrame([("5", 6.0, 7.0, 8.0), ("5", 6.0, 7.0, 8.0)], ALERT_SCHEMA)
    sink(first, 0)
    sink(first, 0)
    sink(second, 1)
    assert sorted(tuple(r) for r in read_table(spark, table).collect()) == [
        ("1", 2.0, 3.0, 4.0), ("5", 6.0, 7.0, 8.0), ("5", 6.0, 7.0, 8.0)]
