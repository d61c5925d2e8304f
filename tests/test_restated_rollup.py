"""A daily rollup kept current by runs that see only the newly arrived messages."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from shroud.operators import restatement
from shroud.operators.envelope import ENVELOPE_SCHEMA, parse_envelope
from shroud.operators.messages import protected_daily_rollup
from shroud.operators.restatement import RestatedRollup


def _message(offset, sent, event, sender, person, value, category="a"):
    """A made-up message; the address is invented for the test."""
    payload = {"timestamp": event, "value": value, "category": category, "person_id": person, "email": "someone@example.com"}
    row = {
        "key": sender and sender.encode(),
        "value": json.dumps(payload).encode(),
        "topic": "t",
        "partition": 0,
        "offset": offset,
        "timestamp": dt.datetime.fromisoformat(f"{sent}T12:00:00+00:00"),
        "timestampType": 0,
    }
    return tuple(row[name] for name in ENVELOPE_SCHEMA.names)


FIRST = [
    _message(1, "2026-03-01", "2026-03-01T01:00:00Z", "s1", 1, 1.5),
    _message(1, "2026-03-01", "2026-03-01T01:00:00Z", "s1", 1, 1.5),
    _message(2, "2026-03-01", "2026-03-01T02:00:00Z", "s1", 2, 2.0),
    _message(3, "2026-03-01", "2026-03-01T02:00:00Z", None, None, None, None),
    _message(4, "2026-03-01", "2026-03-05T02:00:00Z", "s1", 1, 1.0),
]
SECOND = [
    FIRST[0],  # delivered again a day later
    FIRST[4],
    _message(5, "2026-03-02", "2026-03-01T23:00:00Z", "s2", 1, 0.25, " A "),
    _message(6, "2026-03-02", "2026-03-01T23:00:00Z", "s2", None, None, None),
    _message(7, "2026-03-02", "2026-03-02T23:00:00Z", "s1", 1, None),
    _message(8, "2026-03-02", None, "s9", 9, 9.0),
]
D1, D2, D5 = (dt.date(2026, 3, d) for d in (1, 2, 5))
LOG = {
    (D1, D1, "A", False, 2, 1, 2, 350),
    (D1, D1, None, False, 1, 0, 0, None),
    (D1, D5, "A", False, 1, 1, 1, 100),
    (D2, D1, "A", True, 3, 2, 2, 375),
    (D2, D1, None, True, 2, 1, 0, None),
    (D2, D2, "A", False, 1, 1, 1, None),
}


def _rows(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_runs_restate_the_days_of_late_messages_only(spark, scratch):
    rollup = RestatedRollup(spark, scratch)
    first, second = (spark.createDataFrame(rows, ENVELOPE_SCHEMA) for rows in (FIRST, SECOND))
    assert rollup.read().collect() == rollup.log().collect() == []
    rollup.run(first, D1)
    rollup.run(second, D2)
    rollup.run(second, D2)
    rollup.run(first.limit(0), dt.date(2026, 3, 3))
    assert _rows(rollup.log()) == LOG
    assert _rows(rollup.read()) == _rows(protected_daily_rollup(parse_envelope(first.union(second))))


@pytest.mark.parametrize("stop_at", [1, 2, 3, 4, 5])
def test_a_run_stopped_at_any_step_can_be_repeated(spark, scratch, monkeypatch, stop_at):
    rollup = RestatedRollup(spark, scratch)
    rollup.run(spark.createDataFrame(FIRST, ENVELOPE_SCHEMA), D1)
    second, before = spark.createDataFrame(SECOND, ENVELOPE_SCHEMA), _rows(rollup.read())
    write, calls = restatement.write_table, []

    def stopping(*args):
        calls.append(args)
        if len(calls) == stop_at:
            raise InterruptedError
        write(*args)

    with monkeypatch.context() as m:
        m.setattr(restatement, "write_table", stopping)
        m.setattr(rollup.progress, "commit", lambda state: 1 / 0)
        with pytest.raises((InterruptedError, ZeroDivisionError)):
            rollup.run(second, D2)
    assert _rows(rollup.read()) == before
    rollup.run(second, D2)
    assert _rows(rollup.log()) == LOG


def test_no_sender_or_person_is_stored_in_clear(spark, scratch):
    rollup = RestatedRollup(spark, scratch)
    rollup.run(spark.createDataFrame(FIRST, ENVELOPE_SCHEMA), D1)
    assert spark.read.parquet(f"{scratch}/counted").columns == ["topic", "partition", "offset", "run", "sent"]
    digests = spark.read.parquet(f"{scratch}/digests")
    assert {len(r.digest) for r in digests.collect()} == {32}
