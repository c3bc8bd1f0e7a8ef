"""Document fingerprints that add up: a homomorphic hash of the multiset of a text's paragraphs.

A fingerprint is an array of 60-bit numbers, each a sum modulo 2**60 over the paragraphs, so
their order does not matter, and a paragraph is added or taken away without reading
the others. The first ``EXACT`` numbers sum hashes of whole paragraphs and decide equality. One more counts
phrases, and the rest hold two 30-bit counters each, of how many phrases have a certain hash bit
set; they tell how much two texts share. Counters are read as deviations from the half that chance
gives. No deviation exceeds the number of phrases, so all are exact for texts of up to 536,870,911 phrases,
however often one repeats, which take at least half a gigabyte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sheetwright.llm.common import text_of

MODULUS_BITS, COUNTER_BITS, EXACT, SEEDS = 60, 30, 4, 2
WRAP = (1 << MODULUS_BITS) - 1
COUNTER = (1 << COUNTER_BITS) - 1
ONES = sum(1 << k for k in range(0, MODULUS_BITS, COUNTER_BITS))
#: While a text is read, six counters of ten bits share a number, for runs of phrases that can't overfill them.
RUN_BITS = 10
RUN = (1 << RUN_BITS) - 1
RUN_ONES = sum(1 << k for k in range(0, MODULUS_BITS, RUN_BITS))
#: Phrases end where a word ends in a vowel other than e or a stop, so an insertion moves no other end.
PHRASE = r"(?<=[aiouyAIOUYáéíóúàèùâêîôûäöü.,;:!?|])\s+|\n"


def _sum(hashes: Column, part) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("bigint"), lambda total, h: (total + part(h)).bitwiseAND(F.lit(WRAP)))


def paragraph_hashes(text: Column) -> Column:
    """Hashes of the paragraphs (lines) of a text; an empty text has one, empty, paragraph."""
    return F.transform(F.split(text, "\n"), lambda p: F.xxhash64(p))


def phrase_hashes(text: Column) -> Column:
    """Hashes of the phrases of a text, none of which spans two paragraphs."""
    return F.transform(F.split(text, PHRASE), lambda p: F.xxhash64(p))


def _bit_counts(hashes: Column) -> Column:
    """How many hashes have each of 60 bits set, two counters to a number."""

    def counted(run: Column) -> Column:
        packed = (_sum(run, lambda h, k=k: F.shiftrightunsigned(h, k).bitwiseAND(F.lit(RUN_ONES))) for k in range(RUN_BITS))
        return F.flatten(F.transform(F.array(*packed), lambda x: F.array(*(pair(x, k) for k in range(0, MODULUS_BITS, 2 * RUN_BITS)))))

    def pair(x: Column, k: int) -> Column:
        low, high = (F.shiftright(x, at).bitwiseAND(F.lit(RUN)) for at in (k, k + RUN_BITS))
        return low + F.shiftleft(high, COUNTER_BITS)

    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(hashes), F.lit(1)), F.lit(RUN)), lambda k: F.slice(hashes, k, RUN))
    none = F.array_repeat(F.lit(0).cast("bigint"), COUNTER_BITS)
    return F.aggregate(runs, none, lambda total, run: add(total, counted(run)))


def fingerprint(paragraphs: Column, phrases: Column) -> Column:
    """The fingerprint of a text from its :func:`paragraph_hashes` and :func:`phrase_hashes`."""
    exact = [_sum(paragraphs, lambda h, k=k: F.xxhash64(h, F.lit(k)).bitwiseAND(F.lit(WRAP))) for k in range(EXACT)]
    counted = [
        _bit_counts(F.transform(phrases, lambda h: F.xxhash64(h, F.lit(seed))) if seed else phrases) for seed in range(SEEDS)
    ]
    return F.concat(F.array(*exact, F.size(phrases).cast("bigint")), *counted)


def add(a: Column, b: Column) -> Column:
    """The fingerprint of all paragraphs of two texts together."""
    return F.zip_with(a, b, lambda x, y: (x + y).bitwiseAND(F.lit(WRAP)))


def remove(a: Column, b: Column) -> Column:
    """The fingerprint of a text without the paragraphs of another that it holds."""
    return F.zip_with(a, b, lambda x, y: (x - y).bitwiseAND(F.lit(WRAP)))


def _counters(packed: Column, phrases: Column, middle: int) -> Column:
    """The deviations in one number, lifted by ``middle`` while packed so that none borrows from the next."""
    packed = (2 * packed.bitwiseAND(F.lit(WRAP)) + middle * ONES - phrases * ONES).bitwiseAND(F.lit(WRAP))
    fields = (F.shiftright(packed, k).bitwiseAND(F.lit(COUNTER)) for k in range(0, MODULUS_BITS, COUNTER_BITS))
    return F.array(*((x - middle).cast("double") for x in fields))


def _deviations(mark: Column) -> Column:
    """For each counter of a fingerprint, the phrases that have its bit less those that don't."""
    middle = 1 << (COUNTER_BITS - 1)
    phrases = F.get(mark, F.lit(EXACT)).bitwiseAND(F.lit(COUNTER))
    return F.flatten(F.transform(F.slice(mark, EXACT + 2, SEEDS * COUNTER_BITS), lambda x: _counters(x, phrases, middle)))


def likeness(a: Column, b: Column) -> Column:
    """About how much two texts share, from 0 to 1, by their fingerprints alone.

    Estimates twice the product of their phrase counts over the sum of their squares, which is
    the shared part of all phrases if none repeats. Equal texts give 1.
    """
    pairs = F.arrays_zip(_deviations(a).alias("x"), _deviations(b).alias("y"))
    sums = F.aggregate(
        pairs,
        F.struct(F.lit(0.0).alias("both"), F.lit(0.0).alias("own")),
        lambda s, p: F.struct(
            (s["both"] + 2 * p["x"] * p["y"]).alias("both"), (s["own"] + p["x"] * p["x"] + p["y"] * p["y"]).alias("own")
        ),
        lambda s: F.when(s["own"] > 0, F.greatest(F.lit(0.0), s["both"] / s["own"])).otherwise(F.lit(0.0)),
    )
    return F.when(a == b, F.lit(1.0)).otherwise(sums)


def with_next(docs: DataFrame, column: str) -> DataFrame:
    """``doc_id``, ``column`` and ``next``: the same column of the row that follows by ``doc_id``.

    The first row follows the last. Rows are dealt to ranges of ids of about equal size, and
    the first row of each range also goes to the range before it, so no task sees the whole
    table. A null id comes first; rows that share an id are ordered by the column's hash.
    """
    spark = docs.sparkSession
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    edges = F.percentile_approx(place, [k / ranges for k in range(1, ranges)], 20 * ranges)
    found = docs.agg(F.min(place).alias("least"), edges.alias("edges")).first()
    starts = sorted({found["least"], *(found["edges"] or ())} - {None})
    if not starts:
        return docs.select("doc_id", column, F.col(column).alias("next"))
    first = F.array(*map(F.lit, starts))
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(starts).bit_length()))))
    # Binary search for the number of ranges that start at or before the id.
    at = F.aggregate(steps, F.lit(0), lambda n, s: F.when(F.get(first, n + s - 1) <= F.col("_place"), n + s).otherwise(n)) - 1
    own = F.struct(F.col("_at").alias("range"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("_at") - 1, F.lit(len(starts))).alias("range"), F.lit(True).alias("guest"))
    dealt = docs.select("doc_id", column, place.alias("_place")).withColumn("_at", at)
    both = F.when(F.get(first, F.col("_at")) == F.col("_place"), F.array(own, before)).otherwise(F.array(own))
    dealt = dealt.withColumn("_to", F.explode(both))
    order = W.partitionBy("_to.range").orderBy("_to.guest", "_place", F.xxhash64(column))
    return dealt.withColumn("next", F.lead(column).over(order)).where("not _to.guest").select("doc_id", column, "next")


def marked(docs: DataFrame) -> DataFrame:
    """``docs`` with ``mark``, the fingerprint of the whole ``text``; a null text counts as empty."""
    hashed = docs.withColumns({"_lines": paragraph_hashes(text_of()), "_phrases": phrase_hashes(text_of())})
    return hashed.withColumn("mark", fingerprint(F.col("_lines"), F.col("_phrases"))).drop("_lines", "_phrases")
