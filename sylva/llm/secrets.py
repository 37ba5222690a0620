"""Find secrets in texts: by their form, and by the randomness of long strings.

Everything here is a column expression, so that scans stay in Spark's own engine.
Keys and passwords that follow a known form are found by patterns. Other long strings
go through tests of randomness in the alphabet that they seem to be written in: how
evenly letters occur, how often the upper and lower half of the alphabet alternate,
and whether neighbours correlate. Strings that fail are ordinary words or numbers.
How small a combined p-value counts as failure is set for each class of lengths so
that, among the strings set aside, few are expected to be random.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sylva.llm.scratch import written

#: (kind, pattern, group to measure, least length); in the order used for ties.
FORMS = (
    ("assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}+", 0, 16),
)
RANDOM = "random"
#: Strings that are tested for randomness: this long, with letters and digits, or with so many letters.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}+"
LEAST_LETTERS = 16
#: The alphabet of strings without a digit. Words consist mostly of its first half, the usual letters of European languages.
LETTERS = "etaoinshrdlcumwfgypbvkjxqz"
#: (name, pattern that all its strings match, alphabet in order), the first that fits is taken.
ENCODINGS = (
    ("base16", r"^[0-9A-F]+$|^[0-9a-f]+$", "0123456789abcdef"),
    ("base32", r"^[A-Z2-7]+$", "abcdefghijklmnopqrstuvwxyz234567"),
    ("base36", r"^[0-9A-Z]+$|^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base64", r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
#: Of the strings set aside as ordinary, at most this share is expected to be random.
FALSE_DISCOVERIES = 0.05
#: p-values are compared in steps of a tenth of a power of ten.
STEPS = 10
#: Matches are placed in blocks of this many, since adding one to an array copies the array.
BLOCK = 256


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items."""
    return _bound(items, lambda all_: F.transform(F.sequence(F.lit(0), F.floor(F.size(all_) / BLOCK).cast("int")), lambda k: F.slice(all_, k * BLOCK + 1, F.lit(BLOCK))))


def matches(text: Column, pattern: str) -> Column:
    """All matches from left to right as (start, end, value), in characters from 0, end exclusive.

    Positions are running sums: first over blocks, then within each.
    """
    spots = "array<struct<start:int,end:int,value:string>>"
    # What lies before each match, and the match; the rest of the text comes last, without one.
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    length = lambda part: F.char_length(part["before"]) + F.coalesce(F.char_length(part["value"]), F.lit(0))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["before"])
        end = state["at"] + length(part)
        return F.struct(end.alias("at"), F.array_append(state["spots"], F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))).alias("spots"))

    def placed(blocks: Column) -> Column:
        lengths = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda n, part: n + length(part)))
        starts = F.aggregate(lengths, F.array(F.lit(0)), lambda done, n: F.array_append(done, F.element_at(done, -1) + n))
        within = lambda block, start: F.aggregate(block, F.struct(start.alias("at"), F.array().cast(spots).alias("spots")), step, lambda s: s["spots"])
        return F.flatten(F.zip_with(blocks, F.slice(starts, F.lit(1), F.size(blocks)), within))

    found = F.filter(_bound(_blocks(parts), placed), lambda m: m["value"].isNotNull())
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(spots))


def _outside(found: Column, formed: Column) -> Column:
    """The matches that overlap no formed span; each block of them is compared with the spans in its part of the text."""
    meet = lambda span, start, end: (span["start"] < end) & (start < span["end"])

    def free(block: Column) -> Column:
        near = F.filter(formed, lambda s: meet(s, F.get(block, F.lit(0))["start"], F.element_at(block, -1)["end"]))
        return _bound(near, lambda spans: F.filter(block, lambda m: ~F.exists(spans, lambda s: meet(s, m["start"], m["end"]))))

    return F.flatten(F.transform(F.filter(_blocks(found), lambda block: F.size(block) > 0), free))


def formed_spans(text: Column, forms: Sequence[tuple[str, str, int, int]] = FORMS) -> Column:
    """Spans of known forms as (start, rank, end), ordered; rank is the place of the kind in ``forms``."""

    def spans(rank: int, pattern: str, group: int, least: int) -> Column:
        long = F.filter(matches(text, pattern), lambda m: F.char_length(F.regexp_extract(m["value"], pattern, group)) >= least)
        return F.transform(long, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end")))

    return F.array_sort(F.concat(*(spans(rank, *form[1:]) for rank, form in enumerate(forms))))


def _upper_tail(z: Column) -> Column:
    """The chance that a standard normal value exceeds ``z``, to about seven decimals."""

    def tail(z: Column) -> Column:
        t = 1 / (1 + 0.2316419 * F.abs(z))
        series = F.lit(0.0)
        for factor in (1.330274429, -1.821255978, 1.781477937, -0.356563782, 0.319381530):
            series = (series + factor) * t
        above = series * F.exp(-z * z / 2) / 2.5066282746310002
        return F.when(z >= 0, above).otherwise(1 - above)

    return _bound(z, tail)


def randomness(value: Column) -> Column:
    """The combined p-value of the tests for a string: near 0 for words, anything for random ones.

    Strings without a digit are too short for their alphabet to judge each letter, so the
    evenness of its two halves is tested.
    """
    lettered = ~value.rlike("[0-9]")
    alphabet = F.lit(ENCODINGS[-1][2])
    for _, pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(value.rlike(pattern), F.lit(letters)).otherwise(alphabet)
    alphabet = F.when(lettered, F.lit(LETTERS)).otherwise(alphabet)

    def tests(x: Column) -> Column:
        """x: alphabet, and the string written in it."""
        size, n = F.char_length(x["alphabet"]), F.char_length(x["value"]).cast("double")
        letters = F.split(x["alphabet"], "")
        count = lambda part: n - F.char_length(F.replace(x["value"], part, F.lit("")))
        squares = F.aggregate(letters, F.lit(0.0), lambda a, letter: a + count(letter) * count(letter))
        free = size - 1.0
        chi = size / n * squares - n
        evenness = _upper_tail((F.pow(F.greatest(chi, F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free)))
        # State: place in the alphabet of the last letter, changes of half, and the sums for the correlation.
        start = F.struct(F.lit(-1.0).alias("last"), *(F.lit(0.0).alias(c) for c in ("turns", "high", "sum", "squares", "products")))

        def step(s: Column, letter: Column) -> Column:
            v = F.call_function("locate", letter, x["alphabet"]).cast("double")
            half = (v > size / 2).cast("double")
            seen = s["last"] >= 0
            return F.struct(
                v.alias("last"), (s["turns"] + (seen & ((s["last"] > size / 2).cast("double") != half)).cast("double")).alias("turns"), (s["high"] + half).alias("high"),
                (s["sum"] + v).alias("sum"), (s["squares"] + v * v).alias("squares"), (s["products"] + F.when(seen, s["last"] * v).otherwise(0.0)).alias("products"))

        def combine(s: Column) -> Column:
            high, low = s["high"], n - s["high"]
            expected = 2 * high * low / n + 1
            spread = (expected - 1) * (expected - 2) / (n - 1)
            runs = F.when(spread > 0, 2 * _upper_tail(F.abs(s["turns"] + 1 - expected) / F.sqrt(spread))).otherwise(0.0)
            mean = s["sum"] / n
            variance = s["squares"] / n - mean * mean
            serial = F.when(variance > 0, 2 * _upper_tail(F.abs((s["products"] / (n - 1) - mean * mean) / variance) * F.sqrt(n))).otherwise(0.0)
            halves = 2 * _upper_tail(F.abs(high - low) / F.sqrt(n))
            even = F.when(x["alphabet"] == LETTERS, halves).otherwise(evenness)
            half_sum = -sum(F.log(F.greatest(p, F.lit(1e-100))) for p in (even, runs, serial))
            return _bound(half_sum, lambda h: F.exp(-h) * (1 + h + h * h / 2))

        return F.aggregate(F.split(x["value"], ""), start, step, combine)

    plain = F.when(~lettered & value.rlike("[a-z]") & value.rlike("[A-Z]"), F.translate(value, "_-", "+/")).otherwise(F.lower(F.translate(value, "_-+/", "")))
    return F.get(F.transform(F.array(F.struct(alphabet.alias("alphabet"), plain.alias("value"))), tests), F.lit(0))


def _candidates(text: Column, formed: Column) -> Column:
    """Long strings outside the formed spans, with length class and p-value in steps.

    Strings without a digit have classes of their own, with negative numbers: most of
    them are words, which must not decide what counts as ordinary among the others.
    """
    letters = lambda value: F.char_length(F.regexp_replace(value, "[^A-Za-z]", ""))
    tested = F.filter(matches(text, CANDIDATE), lambda m: F.when(m["value"].rlike("[0-9]"), m["value"].rlike("[A-Za-z]")).otherwise(letters(m["value"]) >= LEAST_LETTERS))
    size = lambda value: F.floor(F.log2(F.char_length(value))).cast("int")
    return F.transform(_outside(tested, formed), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.when(m["value"].rlike("[0-9]"), size(m["value"])).otherwise(-size(m["value"])).alias("size"),
        F.floor(-STEPS * F.log10(F.greatest(randomness(m["value"]), F.lit(1e-100)))).cast("int").alias("step")))


def ordinary_steps(scanned: DataFrame) -> dict[int, int]:
    """For each class of lengths, the step from which a string counts as ordinary.

    This is the rule of Benjamini and Hochberg on the counts of each step; a class where
    nothing fails has no entry.
    """
    # At most a thousand steps for each power of two of lengths, however many strings there are.
    rows = scanned.select(F.explode("candidates").alias("c")).groupBy("c.size", "c.step").count().collect()
    out: dict[int, int] = {}
    for size in {r["size"] for r in rows}:
        own = sorted(((r["step"], r["count"]) for r in rows if r["size"] == size), reverse=True)
        total, failed = sum(n for _, n in own), 0
        for step, n in own:
            failed += n
            if 10 ** (-step / STEPS) <= FALSE_DISCOVERIES * failed / total:
                out[size] = step
    return out


def find_secrets(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with ``formed`` spans (start, rank, end) and ``random`` spans (start, end).

    Null and empty texts have none; repeated rows are scanned as they stand.
    """
    text = F.coalesce(F.col(text), F.lit(""))
    spans = docs.select(F.col(doc_id).alias("doc_id"), text.alias("text"), formed_spans(text).alias("formed"))
    scanned = written(spans.select("doc_id", "formed", _candidates(F.col("text"), F.col("formed")).alias("candidates")), "secret-spans")
    limits = ordinary_steps(scanned)
    limit = F.create_map(*(F.lit(x) for pair in limits.items() for x in pair)) if limits else None
    random = F.filter("candidates", lambda c: F.coalesce(c["step"] < limit[c["size"]], F.lit(True))) if limits else F.col("candidates")
    return scanned.select("doc_id", "formed", F.transform(random, lambda c: F.struct(c["start"], c["end"])).alias("random"))


def described(spans: Column) -> Column:
    """Spans (start, rank, end) as kind:start:end, joined by commas."""
    kinds = F.array(*(F.lit(k) for k, *_ in FORMS), F.lit(RANDOM))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: how many of each form, and where all of them lie."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    random = F.transform("random", lambda s: F.struct(s["start"].alias("start"), F.lit(len(FORMS)).alias("rank"), s["end"].alias("end")))
    ranks = F.transform("formed", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}") for rank, (kind, *_) in enumerate(FORMS)]
    return found.select("doc_id", *counts, F.sha2(described(F.col("formed")), 256).alias("base_sha256"), described(F.array_sort(F.concat("formed", random))).alias("spans"), F.size("random").cast("long").alias("n_random"))
