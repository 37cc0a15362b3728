"""The status board against a plain search, with messages that arrive late, twice and in several batches."""

import datetime as dt
import json
import os
import random
import tempfile

from transitwx.schemas import RAW_MESSAGE
from transitwx.streaming.status_board import read_board, run_status_board, update_board

START = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
LINES = ["A", "B", None]
STATUSES = ["DELAYS", "GOOD SERVICE", None]


def made_up_messages(seed, n=250):
    """Made-up topic messages over five days, with repeated feed times, broken values and repeated lines."""
    draw, rows = random.Random(seed), []
    for i in range(n):
        status = draw.choices(STATUSES, [12, 3, 1])[0]
        lines = [{"line": draw.choice(LINES), "status": draw.choice([status, status, "DELAYS"]), "raw_text": f" n{i} "} for _ in range(draw.randint(0, 3))]
        time = draw.choice([None, "5", 100]) if draw.random() < 0.05 else 7200 * draw.randint(-6, 50)
        value = json.dumps({"timestamp_unix": time, "lines": lines or None, "oid": str(i)}) if draw.random() > 0.05 else "{bad"
        rows.append((None, value.encode(), "t", i % 2, i, START + dt.timedelta(seconds=draw.randint(0, 50))))
    return rows


def plain_board(messages):
    first = {}
    for _, value, topic, partition, offset, time in sorted(messages, key=lambda m: (m[5], m[2], m[3], m[4])):
        snapshot = {} if value == b"{bad" else json.loads(value)
        if isinstance(snapshot.get("timestamp_unix"), int):
            first.setdefault(snapshot["timestamp_unix"], snapshot["lines"] or [])
    rows = {}
    for time, lines in sorted(first.items()):
        for name in {e["line"] for e in lines}:
            entry = next(e for e in lines if e["line"] == name)
            rows.setdefault(name, []).append((time, entry["status"], entry["raw_text"].strip()))
    out = {}
    for line, times in rows.items():
        as_of, status, text = times[-1]
        since = as_of
        for time, earlier, _ in reversed(times):
            if earlier != status:
                break
            since = time
        out[line] = (as_of, status, None if status == "GOOD SERVICE" else text, since)
    return out


def as_dict(board):
    rows = board.collect()
    assert len({r.line for r in rows}) == len(rows)
    return {r.line: (r.as_of, r.status, r.delay_text, r.since) for r in rows}


def test_a_repeated_batch_changes_nothing(spark):
    root = tempfile.mkdtemp(prefix="board-")
    assert read_board(spark, root).count() == 0
    messages = made_up_messages(7, 60)
    frame = spark.createDataFrame(messages, RAW_MESSAGE)
    update_board(frame.limit(0), 0, root)
    for _ in range(2):
        update_board(frame, 1, root)
        assert as_dict(read_board(spark, root)) == plain_board(messages)
