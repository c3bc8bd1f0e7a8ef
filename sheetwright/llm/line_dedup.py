"""Remove lines that an earlier document, or the same one, already has, exactly or within a few edits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwright.llm.common import staged, text_of


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def within_edits(a: Column, b: Column, edits: Column | int) -> Column:
    """Whether two texts, each longer than ``edits`` (at most ``MOST_EDITS``), are at most ``edits`` edits apart.

    What the texts share at either end is left out first, but for the few characters that the band needs.
    """
    edits = F.lit(edits)
    steps = F.array(*(F.lit(1 << k) for k in range(22, -1, -1)))

    def without_start(pair: Column) -> Column:
        """Both texts without their common start, and turned round."""
        same = lambda n, step: F.substring(pair["a"], n + 1, step) == F.substring(pair["b"], n + 1, step)
        shared = F.aggregate(steps, F.lit(0), lambda n, step: F.when(same(n, step), n + step).otherwise(n))
        rest = lambda name, start: F.reverse(F.substring(pair[name], start, F.length(pair[name]))).alias(name)
        return _let(F.greatest(shared - edits, F.lit(1)), lambda start: F.struct(rest("a", start), rest("b", start)))

    pair = F.struct(a.alias("a"), b.alias("b"))
    return _let(_let(_let(pair, without_start), without_start), lambda rest: _in_band(rest["a"], rest["b"], edits))


def _in_band(a: Column, b: Column, edits: Column) -> Column:
    """:func:`within_edits` over whole texts.

    A banded bit-parallel Levenshtein distance. A word of ``2 * edits + 1`` bits slides down the
    diagonal of the edit matrix and holds where neighbouring cells of a column rise or
    fall. The distance is followed along the lower rim of the band, then along the last row.
    """
    width = 2 * edits + 1
    power = lambda n: F.call_function("shiftleft", F.lit(1).cast("bigint"), n)
    full, rim = power(width) - 1, power(width - 1)
    bit = lambda x, mask: (x.bitwiseAND(mask) != 0).cast("int")
    flip = lambda x: x.bitwiseXOR(full)

    def matches(left: Column, char: Column, j: Column) -> Column:
        """One bit for each place in the band where the left text has ``char``, the first place lowest."""
        add = lambda bits, other: F.shiftright(bits, 1).bitwiseOR(F.when(other == char, rim).otherwise(F.lit(0).cast("bigint")))
        return F.aggregate(F.slice(left, j + 1, width), F.lit(0).cast("bigint"), add)

    def column(state: Column, match: Column, size: Column) -> Column:
        up, down, at = state["up"], state["down"], state["at"]
        carried = (match.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseAND(full)

        def step(d0: Column) -> Column:
            return _let(down.bitwiseOR(flip(d0.bitwiseOR(up))), lambda rises: moved(d0, rises))

        def moved(d0: Column, rises: Column) -> Column:
            falls, next_row = d0.bitwiseAND(up), F.shiftright(d0, 1)
            row = power(width - 1 - F.least(F.greatest(at + edits + 1 - size, F.lit(0)), width - 1))
            return F.struct(
                falls.bitwiseOR(flip(next_row.bitwiseOR(rises))).alias("up"),
                next_row.bitwiseAND(rises).alias("down"),
                F.when(at + edits < size, state["apart"] + 1 - bit(d0, rim))
                .otherwise(state["apart"] + bit(rises, row) - bit(falls, row))
                .alias("apart"),
                (at + 1).alias("at"),
            )

        return _let(carried.bitwiseOR(match).bitwiseOR(down), step)

    start = F.struct(
        (full - power(edits) + 1).alias("up"), F.lit(0).cast("bigint").alias("down"), edits.cast("int").alias("apart"), F.lit(0).alias("at")
    )
    size = F.length(a)
    beyond = F.array_repeat(F.lit(""), width)  # so that the band may reach over either end
    padded = F.concat(F.slice(beyond, 1, edits), F.split(a, ""), beyond)
    masks = _let(padded, lambda left: F.transform(F.split(b, ""), lambda char, j: matches(left, char, j)))
    distance = F.aggregate(masks, start, lambda state, match: column(state, match, size), lambda state: state["apart"])
    return (F.abs(size - F.length(b)) <= edits) & (distance <= edits)


#: Letters that ``letter_counts`` counts, common ones of several languages.
LETTERS = "enratios"


def letter_counts(line: Column) -> Column:
    """How often each of eight letters occurs, modulo 256, packed into one number."""
    size = F.length(line)
    counts = (size - F.length(F.replace(line, F.lit(c), F.lit(""))) for c in LETTERS)
    packed = F.lit(0).cast("bigint")
    for k, n in enumerate(counts):
        packed = packed.bitwiseOR(F.shiftleft(n.bitwiseAND(F.lit(255)).cast("bigint"), 8 * k))
    return packed


def letters_allow(a: Column, b: Column, edits: Column | int) -> Column:
    """Whether two :func:`letter_counts` are close enough: each edit changes at most two counts by one."""
    byte = lambda x, k: F.shiftright(x, 8 * k).bitwiseAND(F.lit(255))
    gaps = (F.abs(byte(a, k) - byte(b, k)) for k in range(len(LETTERS)))
    return sum(F.least(gap, 256 - gap) for gap in gaps) <= 2 * edits


#: No line may have more edits than this, which one of 1.6 million characters reaches.
MOST_EDITS = 15


def edits_for(size: Column, edits: int) -> Column:
    """The edits that a line of ``size`` characters may have: ``edits``, and one more from 200 characters on and with each doubling."""
    return F.least(F.length(F.bin(F.floor(size / 100))) - 1 + edits, F.lit(MOST_EDITS))


def numbers_in(line: Column) -> Column:
    """A hash of the numbers of a line in their order. Lines that differ in one say different things, however alike they look."""
    return F.xxhash64(F.trim(F.regexp_replace(line, r"\P{Nd}+", " ")))


def _places(spark: SparkSession, edits: int) -> DataFrame:
    """Where to look for the segments of lines: a table that depends on nothing but ``MOST_EDITS``.

    A line with ``edits`` edits can be near one that is ``shorter`` by some characters and may have ``own`` edits: as many, or one fewer if it
    has less than ``shortest`` characters. Of the ``own + 1`` segments, ``i`` can have ``moved`` by at most ``i`` edits on
    its left, and the rest must make up for the difference in length on its right.
    """
    few = spark.range(1, MOST_EDITS + 1, 1, 1).select(F.col("id").cast("int").alias("edits"))
    shortest = F.when(F.col("edits") > edits, F.expr(f"shiftleft(100, edits - {edits})")).otherwise(0)
    few = few.select("edits", shortest.alias("shortest"), F.explode(F.array(F.col("edits") - 1, F.col("edits"))).alias("own"))
    few = few.select("*", F.explode(F.sequence(F.lit(0), "own")).alias("shorter"))
    few = few.select("*", F.explode(F.sequence(F.lit(0), "own")).alias("i"))
    few = few.select("*", F.explode(F.expr("sequence(greatest(-i, shorter - own + i), least(i, shorter + own - i))")).alias("moved"))
    edge = few.withColumn("kind", 2 * F.col("edits") + 1)  # lines so short that some near ones may have fewer edits
    return few.where("own = edits").withColumn("kind", 2 * F.col("edits")).union(edge)


def _keys_at(lines: DataFrame, places: DataFrame, edits: int) -> DataFrame:
    """One row for each line and place, with ``key``, a hash of the segment, its number and the length of the line it is looked for in.

    In a line of ASCII characters alone, segments are found as bytes, without counting through the line.
    """
    fewer = edits_for(F.col("size") - F.col("edits"), edits) < F.col("edits")
    kinds = lines.withColumn("size", F.length("line")).withColumn("kind", 2 * F.col("edits") + fewer.cast("int"))
    near = kinds.join(F.broadcast(places.drop("edits")), "kind").withColumn("of", F.col("size") - F.col("shorter"))
    near = near.where((F.col("own") == F.col("edits")) == (F.col("of") >= F.col("shortest")))
    start, end = F.expr("int(bigint(of) * i div (own + 1))"), F.expr("int(bigint(of) * (i + 1) div (own + 1))")
    cut = lambda line: F.substring(line, start + F.col("moved") + 1, end - start)
    raw = F.col("line").cast("binary")
    part = F.when(F.octet_length("line") == F.col("size"), cut(raw)).otherwise(cut(F.col("line")).cast("binary"))
    return near.select(*lines.columns, F.xxhash64("i", "of", part).alias("key"))


def segment_keys(lines: DataFrame, edits: int) -> DataFrame:
    """One row with a ``key`` for each of the ``edits + 1`` segments of a line."""
    return _keys_at(lines, _places(lines.sparkSession, edits).where("own = edits and shorter = 0 and moved = 0"), edits)


def probe_keys(lines: DataFrame, edits: int) -> DataFrame:
    """One row with a ``key`` for each segment that an equally long or shorter line within its edits can share with a line."""
    return _keys_at(lines, _places(lines.sparkSession, edits), edits)


def lines_of(docs: DataFrame, least: int) -> DataFrame:
    """The lines of at least ``least`` characters: ``doc_id``, ``pos`` from 0 and trimmed ``line``."""
    lines = docs.select(F.col("doc_id").cast("bigint"), F.posexplode(F.split(text_of(), "\n")).alias("pos", "line"))
    return lines.select("doc_id", "pos", F.trim("line").alias("line")).where(F.length("line") >= least)


def marks_at(places: Column) -> Column:
    """An array that is true at each of the given ascending places, and false before and between them."""
    gap = lambda place, i: place - F.coalesce(F.get(places, i - 1), F.lit(-1)) - 1
    return F.flatten(F.transform(places, lambda p, i: F.concat(F.array_repeat(F.lit(False), gap(p, i)), F.array(F.lit(True)))))


def _meeting(distinct: DataFrame, edits: int) -> DataFrame:
    """The lines that share a segment with another line, once for each such ``key``.

    ``probing`` tells on which side of the join a line stands. Semi-joins give at most one row for each
    key of a line, however many others share it, and look at no more than two of those.
    """
    index = staged(segment_keys(distinct, edits).select("key", "h1"), "index").alias("i")
    probes = probe_keys(distinct, edits).select("key", "h1").alias("p")
    close = (F.col("i.key") == F.col("p.key")) & (F.col("i.h1") != F.col("p.h1"))
    probing = staged(probes.join(index, close, "left_semi"), "probing")
    indexed = index.join(probing.alias("p"), close, "left_semi").select("key", "h1", F.lit(False).alias("probing"))
    return probing.select("key", "h1", F.lit(True).alias("probing")).union(indexed)


def _after_near(lines: DataFrame, others: DataFrame) -> DataFrame:
    """``first`` of each of ``lines`` that comes after one of ``others`` within the edits that the shorter one may have."""
    x, y = (lambda c: F.col(f"x.{c}")), (lambda c: F.col(f"y.{c}"))
    few = F.least(x("edits"), y("edits"))
    near = (
        (x("key") == y("key")) & (x("numbers") == y("numbers")) & (x("probing") == ~y("probing")) & (y("first") < x("first"))
        & (x("probing") | (x("size") < y("size")))  # equally long lines meet twice, and once is enough
        & letters_allow(x("letters"), y("letters"), few)
        & (F.call_function("levenshtein", x("line"), y("line"), few) >= 0)  # compiled, so it spares most pairs the slower next step
        & within_edits(x("line"), y("line"), few)
    )
    return lines.alias("x").join(others.alias("y"), near, "left_semi").select("first").distinct()


def near_lines(distinct: DataFrame, edits: int) -> DataFrame:
    """First places (``first``) of the lines to remove: each comes after a line that stays and is within the edits allowed.

    Lines are taken in the order of their first places, and each stays unless it is near one that already stays. This is worked out for
    all lines at once: those without an earlier near line stay, those near one of them go, and what is left
    is looked at again. Every round settles at least the earliest line of each group, and most groups need one.
    No join gives more than one row for each key of a line, so many variants of one line cost no more than as many other lines.
    """
    meeting = staged(_meeting(distinct, edits), "keys")
    texts = distinct.join(meeting.select("h1").distinct(), "h1", "left_semi")
    line = F.col("line")
    texts = texts.withColumns({"letters": letter_counts(line), "numbers": numbers_in(line), "size": F.length(line)})
    left = staged(meeting.join(texts, "h1"), "meeting")
    removed = left.select("first").where("false")
    while True:
        late = staged(_after_near(left, left), "late")
        if late.isEmpty():
            return removed
        open_ = left.join(late, "first", "left_semi")
        gone = staged(_after_near(open_, left.join(late, "first", "left_anti")), "gone")
        removed = removed.union(gone)
        left = staged(open_.join(gone, "first", "left_anti"), "left")


def _first_places(docs: DataFrame, least: int) -> DataFrame:
    """``_id`` and ``_first``: for each document the ascending places of the lines that no earlier line equals.

    Lines are compared by 128 bits of hashes, so no text is shuffled.
    """
    lines = lines_of(docs, least).select(F.struct("doc_id", "pos").alias("place"), F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
    first = lines.groupBy("h1", "h2").agg(F.min("place").alias("first"))
    return first.groupBy(F.col("first.doc_id").alias("_id")).agg(F.sort_array(F.collect_set("first.pos")).alias("_first"))


def _lines_at(docs: DataFrame, places: DataFrame, edits: int) -> DataFrame:
    """The lines at the places that :func:`_first_places` gives: ``first``, ``line``, its hash ``h1`` and the ``edits`` it may have."""
    own = docs.select(F.col("doc_id").cast("bigint"), text_of().alias("text"))
    own = own.join(places, own["doc_id"].eqNullSafe(places["_id"])).select("doc_id", "text", marks_at(F.col("_first")).alias("marks"))
    lines = own.select("doc_id", "marks", F.posexplode(F.split("text", "\n")).alias("pos", "line")).where(F.get("marks", "pos"))
    lines = lines.select(F.struct("doc_id", "pos").alias("first"), F.trim("line").alias("line"))
    return lines.select("*", F.xxhash64("line").alias("h1"), edits_for(F.length("line"), edits).alias("edits"))


def clean_documents(docs: DataFrame, least: int = 20, edits: int = 1) -> DataFrame:
    """Remove from ``text`` every line that repeats an earlier one, exactly or within a few edits.

    Those are ``edits`` for lines of under 200 characters, and more for longer ones; see :func:`edits_for`.
    Lines with different numbers are never near, and every line removed has one near it that stays.
    Earlier means a smaller document id, or a higher place in the same document. Only
    lines of at least ``least`` characters, without the spaces around them, are compared; shorter ones,
    such as blank lines and brackets, always stay. All rows and other columns stay as they are. A text of
    which every line is a repeat becomes empty, and so does a null text. Rows that share an id are cleaned alike.
    """
    if not 0 < edits < least or edits > MOST_EDITS:
        raise ValueError(f"edits must be from 1 to {MOST_EDITS}, and lines longer than that")
    places = staged(_first_places(docs, least), "places")
    near = near_lines(staged(_lines_at(docs, places, edits), "lines"), edits)
    near = near.groupBy(F.col("first.doc_id").alias("_near_id")).agg(F.collect_set("first.pos").alias("_near"))

    def without_repeats(marks: Column) -> Column:
        stays = lambda part, i: (F.length(F.trim(part)) < least) | F.coalesce(F.get(marks, i), F.lit(False))
        return F.array_join(F.filter(F.split(text_of(), "\n"), stays), "\n")

    kept = F.array_except(F.coalesce(places["_first"], F.array().cast("array<int>")), F.coalesce(near["_near"], F.array().cast("array<int>")))
    text = _let(_let(kept, marks_at), without_repeats)
    joined = docs.join(places, docs["doc_id"].eqNullSafe(places["_id"]), "left")
    joined = joined.join(near, docs["doc_id"].eqNullSafe(near["_near_id"]), "left")
    return joined.select(*(text.alias("text") if c == "text" else docs[c] for c in docs.columns))


def dedup_lines(docs: DataFrame, least: int = 20, edits: int = 1) -> DataFrame:
    """``doc_id``, cleaned ``text`` and ``n_removed`` characters, one row per input row.

    See :func:`clean_documents` for what is removed. Other columns are ignored.
    """
    own = docs.select(F.col("doc_id").cast("bigint"), "text", F.length(text_of()).alias("n_removed"))
    return clean_documents(own, least, edits).withColumn("n_removed", F.col("n_removed") - F.length("text"))
