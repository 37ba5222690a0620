"""The most intervals open at once, against a look at every instant. All intervals are made up for the tests."""

import random
from datetime import date, datetime, timedelta

from sylva.operators.open_requests import peak_open
from sylva.plans import replies

START = datetime(2026, 3, 2)


def peaks(spark, rows):
    table = spark.createDataFrame(rows, "app string, start timestamp, end timestamp")
    found = peak_open(table, "app", "start", "end").collect()
    assert len(found) == len({(r.app, r.day) for r in found})
    return {(r.app, r.day): (r.peak_open, r.peak_at) for r in found}


def test_peaks_match_a_look_at_every_instant(spark):
    draw = random.Random(2)
    # Few different instants, so that intervals often begin and end together, some after midnight or days later.
    instant = lambda: START + timedelta(minutes=draw.randrange(0, 3 * 1440, 7))
    rows = []
    for _ in range(400):
        begin = instant()
        rows.append((draw.choice(["busy", "busy", "busy", None, "calm"]), begin, begin + timedelta(minutes=draw.choice([-5, 0, 7, 14, 700, 3000]))))
    want = {}
    for app in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == app]
        instants = {t for r in own for t in r[1:]} | {START + timedelta(days=d) for d in range(7)}
        for t in sorted(instants):
            n = sum(a <= t < b for _, a, b in own)
            if n > want.get((app, t.date()), (0, None))[0]:
                want[app, t.date()] = (n, t)
    assert peaks(spark, rows) == want


def test_an_interval_over_several_days_counts_on_each(spark):
    rows = [("a", START + timedelta(hours=5), START + timedelta(days=2)), ("b", None, START), ("c", START, None), ("d", START, START)]
    assert peaks(spark, rows) == {("a", date(2026, 3, 2)): (1, START + timedelta(hours=5)), ("a", date(2026, 3, 3)): (1, START + timedelta(days=1))}
    assert peaks(spark, []) == {}


def test_requests_are_open_until_their_last_reply(spark, small_dir):
    found = replies.peak_open_requests(spark, small_dir).collect()
    assert found and all(r.peak_open >= 1 and r.peak_at.date() == r.day for r in found)
