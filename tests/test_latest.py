"""Latest risks against plain Python, for any order, batches and restarts."""

from __future__ import annotations

import pytest

from brute import RISK_FIELDS, decode
from compare import assert_same_rows
from headway.streaming.latest import latest_risks, start_latest_risks


@pytest.mark.parametrize("files, at_once, order", [(1, 1, "publish_time"), (5, 2, "payload")])
def test_newest_message_of_each_vehicle(spark, odd, scratch, files, at_once, order):
    captured = spark.read.parquet(f"{odd}/risk_messages.parquet")
    captured.repartition(files).sortWithinPartitions(order).write.parquet(f"{scratch}/topic")
    topic = spark.readStream.schema(captured.schema).option("maxFilesPerTrigger", at_once).parquet(f"{scratch}/topic")
    run = lambda: start_latest_risks(topic, f"{scratch}/latest", f"{scratch}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    run()
    # Old messages delivered once more, to a job that starts again.
    captured.orderBy("publish_time").limit(200).write.mode("append").parquet(f"{scratch}/topic")
    run()
    usable = []
    for r in captured.selectExpr("message_id", "unix_micros(publish_time) as at", "payload").collect():
        found = decode(r.payload, RISK_FIELDS) if r.payload is not None else None
        if found is not None and None not in found:
            usable.append((found[0], r.message_id, r.at, *found[1:]))
    order = lambda row: (row[2] is not None, row[2] or 0, row[1] or 0)
    newest = {row[0]: row for row in sorted(usable, key=order)}
    rows = latest_risks(spark, f"{scratch}/latest").selectExpr("id", "message_id", "unix_micros(publish_time)", "risk", "average_velocity", "min_ttc").collect()
    assert_same_rows([tuple(r) for r in rows], list(newest.values()))
