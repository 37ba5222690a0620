"""Runs against a comparison of every period. All texts are made up for the test."""

import hashlib
import random

import pyarrow as pa
import pytest

from sylva.llm import periodic_runs


def plain_runs(words):
    """Every run of a list of words as (start, length, smallest period)."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            if at > start and length >= max(24, 3 * period):
                found.setdefault((start, length), period)
            at = max(at, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(words, runs):
    repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
    return " ".join(w for k, w in enumerate(words) if k not in repeated)


def repetitive(draw):
    """Random words, and stretches that repeat, some of them made of shorter repeats or broken by a stray word."""
    letters = "abcdefghij"[: draw.choice([1, 2, 3, 10])]
    words = []
    for _ in range(draw.randrange(6)):
        unit = draw.choices(letters, k=draw.randrange(1, draw.choice([4, 12, 40, 90])))
        if draw.random() < 0.4:
            unit = unit[:3] * draw.randrange(1, 15) + unit
        words += [unit[k % len(unit)] for k in range(int(len(unit) * draw.choice([0.9, 2.5, 3, 4.3, 7])))]
        if words and draw.random() < 0.3:
            words[draw.randrange(len(words))] = "stray"
    return words


@pytest.mark.parametrize("seed", range(4))
def test_runs_match_a_comparison_of_every_period(seed):
    draw = random.Random(seed)
    texts = [repetitive(draw) for _ in range(150)]
    joined = [draw.choice(["", " \n"]) + "".join(w + draw.choice([" ", "\t", "\r\n"]) for w in t[:-1]) + "".join(t[-1:]) for t in texts]
    runs, collapsed = periodic_runs._collapse(pa.array(joined))
    for words, got, text in zip(texts, runs.to_pylist(), collapsed.to_pylist(), strict=True):
        want = plain_runs(words)
        assert [tuple(r.values()) for r in got] == want
        assert text == plain_collapse(words, want)


def test_reports_of_odd_documents(spark):
    unit = [f"w{k}" for k in range(5000)]
    words = {1: ["a"] * 24, 2: ["a"] * 23, 3: list("abcdefgh") * 3 + list("xy") * 12, 4: unit * 3, 5: ["same"] * 80_000, 6: ["A", "a"] * 12, 7: ["\0", "\1"] * 12, 8: ["\0"] * 12 + ["\1"] * 12}
    rows = [(i, " ".join(w), "mine", 0) for i, w in words.items()] + [(9, None, None, None), (10, "", None, None), (11, " \n", None, None), (1, " ".join(words[1]), "mine", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, period int")
    got = [(r.doc_id, r) for r in periodic_runs.report_runs(docs).collect()]
    assert sorted(i for i, _ in got) == sorted(r[0] for r in rows)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, r in got:
        own = words.get(i, [])
        runs = {4: [(0, 15_000, 5000)], 5: [(0, 80_000, 1)]}.get(i) or plain_runs(own)
        assert r.n_runs == len(runs) and r.runs_sha256 == sha("".join("%d,%d,%d\n" % run for run in runs)), i
        assert r.collapsed_sha256 == sha(plain_collapse(own, runs)), i
        best = {1: (0, 24, 1, 24_000), 3: (24, 24, 2, 12_000), 4: (0, 15_000, 5000, 3000), 5: (0, 80_000, 1, 80_000_000), 6: (0, 24, 2, 12_000), 7: (0, 24, 2, 12_000)}
        assert (r.start, r.length, r.period, r.exponent_milli) == best.get(i, (None,) * 4), i
    assert periodic_runs.report_runs(docs.limit(0)).isEmpty()
    assert periodic_runs.collapse_runs(docs).columns == ["doc_id", "text", "period", "runs", "collapsed"]
