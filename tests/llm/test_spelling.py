"""Spelling variants against a search through all words one edit away. All words are made up for the test."""

import random

import pytest

from sylva.llm import spelling


def plain_variants(counts, least, times):
    words = {w: n for w, n in counts.items() if n >= least}
    letters = {x for w in words for x in w}
    near, form = {}, {}
    for w in words:
        edits = {w[:i] + w[i + 1 :] for i in range(len(w))} | {w[:i] + x + w[i + k :] for i in range(len(w) + 1) for x in letters for k in (0, 1)}
        near[w] = sorted((e for e in edits if e in words and e != w), key=lambda e: (-words[e], e))
        form[w] = near[w][0] if near[w] and words[near[w][0]] >= times * words[w] else None
    out = {}
    for w in words:
        root = w
        while form[root] is not None:
            root = form[root]
        out[w] = (form[w], root, words[w], len(near[w]), words.get(form[w]))
    return out


def variants(spark, counts, **options):
    rows = spelling.spelling_variants(spark.createDataFrame(counts.items(), "word string, n long"), **options).collect()
    assert len(rows) == len({r.word for r in rows})
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


@pytest.mark.parametrize("alphabet", ["ab", "abcé"])
def test_variants_match_a_search_through_all_edits(spark, alphabet):
    draw = random.Random(len(alphabet))
    # Counts of few sizes, so that near words often tie.
    counts = {"".join(draw.choices(alphabet, k=draw.randrange(6))): draw.choice([1, 5, 5, 30, 200, 1100]) for _ in range(400)}
    assert variants(spark, counts) == plain_variants(counts, 5, 5)


def test_forms_are_followed_to_the_last(spark):
    chain = {"a" * (12 - k): 5 * 5**k for k in range(8)}
    got = variants(spark, chain)
    assert {r[1] for r in got.values()} == {"aaaaa"} and got["aaaaa"][:2] == (None, "aaaaa")
    assert got == plain_variants(chain, 5, 5)


def test_long_words_and_a_missing_letter_in_a_row_of_equal_ones(spark):
    long = "xyz" * 20_000
    short = {"balloon": 100, "baloon": 10, "ballon": 7, "bballoon": 100}
    got = variants(spark, short | {long: 50, long[:30_000] + long[30_001:]: 5})
    assert got[long[:30_000] + long[30_001:]] == (long, long, 5, 1, 50)
    assert {w: got[w] for w in short} == plain_variants(short, 5, 5)


def test_words_are_counted_over_whole_texts(spark, monkeypatch):
    rows = [(1, "Straße, straße STRAßE", 3), (1, "Straße, straße STRAßE", 3), (None, "x1ÉCOLES école-ÉCOLES", None), (4, None, 1), (5, "", 1), (6, "longer " * 50_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    # Only A to Z become lower case.
    want = {"straße": 6, "Écoles": 2, "longer": 50_000}
    count = lambda: {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert count() == want
    monkeypatch.setattr(spelling, "HELD", 1)
    assert count() == want
    none = docs.limit(0)
    assert spelling.count_words(none).isEmpty() and spelling.spelling_variants(spelling.count_words(none)).isEmpty()
