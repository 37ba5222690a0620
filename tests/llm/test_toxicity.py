"""Toxicity of held-out texts. All texts are made up for the test; "vexgrum" and "zorblat" stand for insults."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sylva.llm import toxicity


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    harmless = ["".join(draw.choices("aeionrst", k=draw.randrange(2, 8))) for _ in range(400)]
    out = []
    for k in range(900):
        words = draw.choices(harmless, k=draw.choice([15, 80, 600]))
        if k % 6 == 0:
            for _ in range(3):
                words[draw.randrange(len(words))] = draw.choice(["Vexgrum", "zorblats"])
        out.append((k, " ".join(words), k % 6 == 0))
    return out


def test_toxic_texts_are_found_without_harmless_examples(spark, rows):
    docs = spark.createDataFrame([(i, t, "mine", 9) for i, t, _ in rows], "doc_id long, text string, score string, row int")
    known = spark.createDataFrame([(i, toxic) for i, _, toxic in rows if i < 600], "doc_id long, harmful boolean")
    examples = docs.join(known.where("harmful"), "doc_id").withColumn("toxic", F.lit(True)).drop("harmful").unionByName(docs.where("doc_id < 600").withColumn("toxic", F.lit(False)))
    model = toxicity.fit_toxicity(examples, 1 / 6)
    odd = spark.createDataFrame([(1000, None, None, None), (1001, "", None, None), (None, "abc", None, None), (1002, "nice " * 100_000 + "vexgrum zorblat", None, None)], docs.schema)
    found = toxicity.score_toxicity(docs.unionByName(odd), model, score="score")
    got = {r.doc_id: r.score for r in found.collect()}
    held_out = [(toxic, got[i] >= 0.5) for i, _, toxic in rows if i >= 600]
    assert sum(a == b for a, b in held_out) >= 0.99 * len(held_out)
    assert got[1000] == got[1001] < 0.5 <= got[1002] and 0 <= min(got.values()) <= max(got.values()) <= 1
    assert toxicity.score_toxicity(docs.limit(0), model).isEmpty()


def test_texts_longer_than_a_stretch_hold_the_same_runs(monkeypatch):
    import pyarrow as pa

    texts = pa.array(["some words, and More", None, "", "abc", "abcde", "words at the end"])
    whole = lambda: sorted({(int(r), int(b)) for row, bucket in toxicity.term_buckets(texts) for r, b in zip(row, bucket, strict=True)})
    one = whole()
    assert {r for r, b in one if b >= toxicity.BUCKETS} == {0, 4, 5} and {r for r, _ in one} == {0, 3, 4, 5}
    monkeypatch.setattr(toxicity, "SLICE_BYTES", 7)
    assert whole() == one


def test_one_kind_of_examples_teaches_nothing(spark):
    docs = spark.createDataFrame([(1, "some words", True)], "doc_id long, text string, toxic boolean")
    for examples in (docs, docs.withColumn("toxic", F.lit(False)), docs.limit(0)):
        assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(examples, 0.2)).first().toxicity == pytest.approx(0.2)


def test_risk_on_harmless_texts_does_not_fall_below_zero():
    draw = np.random.default_rng(0)
    # More features than examples: a plain estimate could tell the two samples apart by heart.
    toxic, other = draw.random((20, 400)) < 0.3, draw.random((60, 400)) < 0.3
    toxic[:, 0], other[:, 0] = True, np.arange(60) < 12
    weights, bias = toxicity.fit_non_negative(toxic, other, 0.2, steps=300)
    margin = lambda x: np.logaddexp(0, x @ weights + bias).mean()
    assert margin(other) - 0.2 * margin(toxic) > -0.2  # steps swing around zero; the plain estimate falls without end
