"""Stops between any two steps of an append leave one copy of every row."""

from __future__ import annotations

import pytest

from headway.sources.tables import read_table, write_table
from headway.streaming.appends import AppendOnce


class Stop(Exception):
    pass


def _stop(*args, **kwargs):
    raise Stop


def _numbers(spark, first, count):
    return spark.range(first, first + count).repartition(3)


def _stop_in_write(sink, monkeypatch):
    monkeypatch.setattr(sink, "stage", _stop)


def _stop_before_publishing(sink, monkeypatch):
    monkeypatch.setattr(sink, "publish", _stop)


def _stop_while_publishing(sink, monkeypatch):
    from headway.streaming import appends

    whole, moved = appends._files, []

    class OneMove:
        def __init__(self, files):
            self.files = files

        def rename(self, source, goal):
            if moved:
                raise Stop
            moved.append(goal)
            return self.files.rename(source, goal)

        def __getattr__(self, name):
            return getattr(self.files, name)

    monkeypatch.setattr(appends, "_files", lambda spark, path: OneMove(whole(spark, path)))


def _stop_before_recording(sink, monkeypatch):
    monkeypatch.setattr(sink, "record", _stop)


@pytest.mark.parametrize("stop", [_stop_in_write, _stop_before_publishing, _stop_while_publishing, _stop_before_recording])
@pytest.mark.parametrize("named", [False, True], ids=["folder", "catalog"])
def test_a_stopped_append_is_completed_once(spark, scratch, stop, named, monkeypatch):
    table = f"appends{stop.__name__}" if named else f"{scratch}/table"
    write_table(_numbers(spark, 1_000, 5), table)
    AppendOnce(table, f"{scratch}/checkpoint")(_numbers(spark, 0, 10), 0)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        sink = AppendOnce(table, f"{scratch}/checkpoint")
        stop(sink, patch)
        sink(_numbers(spark, 10, 10), 1)
    restarted = AppendOnce(table, f"{scratch}/checkpoint")
    for batch in (1, 1, 2):
        restarted(_numbers(spark, 10 * batch, 10), batch)
    assert sorted(r.id for r in read_table(spark, table).collect()) == [*range(30), *range(1_000, 1_005)]


def test_two_streams_append_to_one_table(spark, scratch):
    write_table(_numbers(spark, 0, 0), f"{scratch}/table")
    for stream in ("a", "b"):
        AppendOnce(f"{scratch}/table", f"{scratch}/{stream}")(_numbers(spark, 0, 4), 0)
    assert sorted(r.id for r in read_table(spark, f"{scratch}/table").collect()) == [0, 0, 1, 1, 2, 2, 3, 3]
