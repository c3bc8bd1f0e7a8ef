"""SimHash, line dedup, components and fingerprints against brute force."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from sheetwright.llm import line_dedup, multiset_hash, simhash
from sheetwright.llm.components import connected_components


def _slow_simhash(text: str) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = [w for w in lower.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(edges, nodes):
    least = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_components_match_propagation(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(k, k + 1) for k in range(300, 340)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    want = _groups(edges, {x for e in edges for x in e})
    assert found == {n: c for n, c in want.items() if any(n in e and e[0] != e[1] for e in edges)}


def test_simhash_groups_match_all_pairs(spark, odd_docs):
    rng = random.Random(1)
    base = [rng.choice("abcdefgh") * rng.randint(1, 4) for _ in range(60)]
    rows = [(100 + k, " ".join(w if rng.random() > 0.02 else "new" for w in base)) for k in range(60)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    texts = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    marks = {i: _slow_simhash(t) for i, t in texts if i is not None}
    edges = [(a, b) for a in marks for b in marks if a < b and bin(marks[a] ^ marks[b]).count("1") <= 4]
    want = _groups(edges, marks)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(texts)
    for r in found:
        if r["doc_id"] is not None:
            assert r["bits"] & ((1 << 64) - 1) == marks[r["doc_id"]]
            assert r["component_id"] == want[r["doc_id"]]
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {None, *want.values()}


def test_keys_of_fingerprints_are_not_broadcast(spark):
    """There are 35 keys for each fingerprint, which the driver could not hold for a large corpus."""
    nodes = spark.range(3000).select(F.xxhash64("id").alias("bits")).distinct()
    nodes = nodes.union(nodes.select(F.col("bits").bitwiseXOR(F.lit(5)))).distinct()
    pairs = simhash.close_pairs(nodes, distance=4, blocks=7)
    plan = pairs._jdf.queryExecution()
    assert pairs.distinct().count() >= 3000
    assert "SortMergeJoin" in plan.executedPlan().toString() and "Broadcast" not in plan.executedPlan().toString()


def test_edit_filters_and_distance_match_levenshtein(spark):
    rng = random.Random(2)
    rows = []
    for _ in range(600):
        a = "".join(rng.choice("abc é") for _ in range(rng.randint(5, 25)))
        b = list(a)
        for _ in range(rng.randint(0, 4)):
            k = rng.randrange(len(b))
            b[k : k + 1] = rng.choice([[], ["x"], [b[k], "a"]]) if len(b) > 5 else [b[k], "b"]
        rows.append((a, "".join(b)))
    pairs = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "n int, a string, b string")
    a, b = F.col("a"), F.col("b")
    for edits in (1, 2, 3):
        side = lambda name: pairs.select("n", F.col(name).alias("line"), F.lit(edits).alias("edits"))
        met = None
        for x, y in ("ab", "ba"):
            both = line_dedup.segment_keys(side(x), edits).select("n", "key").join(line_dedup.probe_keys(side(y), edits).select("n", "key"), ["n", "key"])
            met = both if met is None else met.union(both)
        found = pairs.join(met.select("n", F.lit(True).alias("met")).distinct(), "n", "left")
        near = F.levenshtein("a", "b") <= edits
        letters = line_dedup.letters_allow(line_dedup.letter_counts(a), line_dedup.letter_counts(b), edits)
        shared = F.coalesce("met", F.lit(False)) & letters
        assert found.where((line_dedup.within_edits(a, b, edits) != near) | (near & ~shared)).count() == 0


def test_lines_go_if_an_earlier_one_is_near(spark, odd_docs):
    rng = random.Random(4)
    pool = ["".join(rng.choice("abcde ") for _ in range(30)).strip().ljust(30, "z") for _ in range(12)]
    near = lambda t: t[:9] + "Q" + t[10:] if rng.random() < 0.4 else t
    rows = [(20 + k, "\n".join(near(rng.choice(pool)) for _ in range(4)) + "\n}") for k in range(25)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id bigint, text string"))
    texts = sorted((r["doc_id"], r["text"] or "") for r in docs.where("doc_id is not null").distinct().collect())
    distance = lambda a, b: sum(x != y for x, y in zip(a, b, strict=True)) if len(a) == len(b) else 9
    seen, want = [], {}
    for doc_id, text in texts:
        lines = []
        for line in text.split("\n"):
            key = line.strip(" ")
            if len(key) < 20:
                lines.append(line)
                continue
            if not any(key == s or distance(key, s) <= 1 for s in seen):
                lines.append(line)
                seen.append(key)
        want[doc_id] = "\n".join(lines)
    found = line_dedup.clean_documents(docs).collect()
    assert len(found) == docs.count()
    assert {r["doc_id"]: r["text"] for r in found if r["doc_id"] is not None} == want


def test_long_lines_may_have_more_edits(spark):
    rng = random.Random(11)
    rows, want = [], set()
    for size, edits in ((60, 1), (199, 1), (200, 2), (202, 2), (399, 2), (435, 3), (900, 4), (20_000, 8)):
        for changed in (edits, edits + 1):
            line = "".join(rng.choice("abcdefgh ") for _ in range(size - 2)).join("xy")
            other = list(line)
            for k in range(changed):
                at = (2 * k + 1) * size // (2 * changed)
                other[at] = other[at] + "Q" if k % 2 else "Z"
            rows += [(len(rows), line), (len(rows) + 1, "".join(other))]
            want |= {len(rows) - 1} if changed == edits else set()
    found = line_dedup.clean_documents(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r["doc_id"] for r in found.where("text = ''").collect()} == want


def test_rows_with_other_numbers_stay(spark):
    rows = [(k, f"| {2015 + k} | net revenue of the group | 10.{k} |") for k in range(5)] + [(9, "| 2016 | net revenue of a group | 10.1 |")]
    rows += [(10, "| 2016 | net revenue of the groups | 10.1 |")]
    found = line_dedup.clean_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).where("text = ''")
    assert [r["doc_id"] for r in found.collect()] == [10]


def test_columns_named_like_the_steps_own_stay(spark):
    line = "a line that is long enough to compare"
    docs = spark.createDataFrame([(1, line, 5, 6, 7), (2, line, 8, 9, 0)], "doc_id bigint, text string, _first int, _near int, _id int")
    assert sorted(map(tuple, line_dedup.clean_documents(docs).collect())) == [(1, line, 5, 6, 7), (2, "", 8, 9, 0)]


def test_many_variants_of_one_line_meet_in_few_rows(spark):
    line = "the quick brown fox jumps over the lazy dog and runs into the deep dark woods"
    variants = sorted({line[:k] + c + line[k + 1 :] for k in range(len(line)) for c in "abcdefghijklmnopqrstuvwxyz"} - {line})
    docs = spark.createDataFrame([(0, line), *enumerate(variants, 1)], "doc_id bigint, text string")
    text = F.col("text")
    lines = docs.select(
        F.xxhash64(text).alias("h1"), text.alias("line"), F.lit(1).alias("edits"),
    )
    assert line_dedup._meeting(lines, 1).count() <= 8 * len(variants)
    assert [r["doc_id"] for r in line_dedup.clean_documents(docs).where("text <> ''").collect()] == [0]


def test_fingerprints_ignore_order_and_can_be_edited(spark):
    rows = [(1, "one line\ntwo words here\nthree"), (2, "three\none line\ntwo words here"), (3, "three\none line"), (4, "two words here")]
    marks = multiset_hash.marked(spark.createDataFrame(rows, "doc_id bigint, text string"))
    by_id = {r["doc_id"]: r["mark"] for r in marks.collect()}
    assert by_id[1] == by_id[2] != by_id[3]
    a, b, c = (marks.where(f"doc_id = {k}").select(F.col("mark").alias(f"m{k}")) for k in (1, 3, 4))
    row = a.join(b).join(c).select(
        multiset_hash.add(F.col("m3"), F.col("m4")).alias("sum"), multiset_hash.remove(F.col("m1"), F.col("m4")).alias("rest")
    ).first()
    assert row["sum"] == by_id[1] and row["rest"] == by_id[3]


def test_long_and_repetitive_texts_stay_alike(spark):
    rng = random.Random(10)
    lines = [" ".join(rng.choice(("red,", "blue,", "one.", "two.", "six;")) + str(rng.randrange(99)) for _ in range(9)) for _ in range(40)]
    texts = ["word. " * 20_000, "\n".join(lines * 100), "\n".join(f"{k}, {k * k}." for k in range(60_000))]
    rows = [(k, t, t[: len(t) * 9 // 10] + "\nanother end") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, edited string")
    marks = multiset_hash.marked(docs).withColumnRenamed("mark", "a").withColumn("text", F.col("edited"))
    near = multiset_hash.marked(marks).select(multiset_hash.likeness(F.col("a"), F.col("mark"))).collect()
    assert all(r[0] > 0.9 for r in near), near


def test_next_rows_go_round_all_documents(spark, odd_docs, no_docs):
    docs = spark.range(0, 3000, 7).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    following = {r["doc_id"]: r["next"] for r in multiset_hash.with_next(docs, "text").collect()}
    ids = list(range(0, 3000, 7))
    assert following == {a: str(b) for a, b in zip(ids, [*ids[1:], 0], strict=True)}
    assert multiset_hash.with_next(odd_docs, "text").count() == odd_docs.count()
    assert multiset_hash.with_next(no_docs, "text").count() == 0


def test_empty_tables(no_docs):
    assert simhash.near_duplicates(no_docs).count() == 0
    assert line_dedup.dedup_lines(no_docs).count() == 0
    assert multiset_hash.marked(no_docs).count() == 0
