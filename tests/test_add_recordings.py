"""New recordings leave the tables as a full rebuild would."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from headway.operators.summary import summarize_vehicles
from headway.plans import batch
from headway.sources.tables import read_table, write_table
from headway.streaming.appends import AppendOnce


def test_equals_a_full_rebuild_also_after_a_failed_run(spark, sf01, scratch, monkeypatch):
    frames = spark.read.parquet(f"{sf01}/vehicle_frames.parquet")
    lines = spark.read.parquet(f"{sf01}/track_lines.parquet")
    tracks, summaries = f"{scratch}/tracks", f"{scratch}/summaries"
    write_table(frames, tracks)
    batch.build_summary_table(spark, tracks, summaries)
    # A mark shows which rows were written again.
    marked = read_table(spark, summaries).withColumn("max_ttc", F.col("max_ttc") + 0.25).collect()
    write_table(spark.createDataFrame(marked, read_table(spark, summaries).schema), summaries)
    files = [r.file for r in lines.select("file").distinct().orderBy("file").collect()]
    for i, some in enumerate((files[:1], files[1:])):
        lines.where(F.col("file").isin(some)).select("line").write.text(f"{scratch}/csv{i}")
    add = lambda i: batch.add_recordings(spark, f"{scratch}/csv{i}", tracks, summaries, f"{scratch}/progress", f"part{i}")
    add(1)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(AppendOnce, "record", stop)
        add(0)
    found = add(0)
    new = batch.tracks_from_lines(lines)
    assert read_table(spark, tracks).count() == frames.count() + new.count()
    whole = summarize_vehicles(frames.unionByName(new)).collect()
    touched = {r.id for r in new.select("id").distinct().collect()}
    assert 1 in touched and any(r.id not in touched for r in whole)
    expected = [(*r[:4], r.max_ttc + (0 if r.id in touched else 0.25)) for r in whole]
    assert_same_rows([tuple(r) for r in found.collect()], expected, 10)
