"""Near duplicates and repeated passages against brute force, on made-up texts."""

import random
from collections import Counter

from pyspark.sql import functions as F

from lakecandle.llm.near_duplicates import keep_one_per_class, near_duplicate_classes, signatures
from lakecandle.llm.repeated_passages import _neighbours_alike, cut_repeats, repeated_passages


def words(rng, n):
    return [rng.choice("abcdefghijklmnopqäöü") + str(rng.randrange(99)) for _ in range(n)]


def similarity(a, b):
    bags = [Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4)) for w in (a.split(), b.split())]
    return sum((bags[0] & bags[1]).values()) / max(1, sum((bags[0] | bags[1]).values()))


def edited(rng, text, edits):
    changed = text.split()
    for _ in range(edits):
        changed[rng.randrange(len(changed))] = "new" + str(rng.randrange(10**6))
    return " ".join(changed)


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(1)
    base = " ".join(words(rng, 40) * 5)
    others = [edited(rng, base, n) for n in (1, 4, 9)] + [base[: len(base) // 2]]
    slots = signatures([base, *others])
    for text, own in zip(others, slots[1:], strict=True):
        assert abs((slots[0] == own).mean() - similarity(base, text)) < 0.12
    assert (signatures([others[1]])[0] == slots[2]).all()


def test_classes_are_components_of_similar_texts(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        base = " ".join(words(rng, 120))
        texts += [base, base, *(edited(rng, base, n) for n in (1, 2, 3, 6))]
    texts += [None, None, "", "", "two words", "two  words", "two other"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("class_id", F.lit("clash"))
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(texts):
        for j in range(i):
            b = texts[j]
            if a is not None and b is not None and (a == b or a.split() == b.split() != [] or similarity(a, b) >= 0.8):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()}
    assert got == {i: root(i) for i in range(len(texts))}
    kept = keep_one_per_class(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(got.values()))


def test_group_split_into_blocks_stays_one_class(spark):
    rng = random.Random(3)
    base = " ".join(words(rng, 200))
    docs = spark.createDataFrame([(i, edited(rng, base, 1)) for i in range(40)], "doc_id long, text string")
    assert near_duplicate_classes(docs, block_chars=5000).select("class_id").distinct().count() == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_classes(none).count() == repeated_passages(none).count() == cut_repeats(none).count() == 0


def test_cuts_equal_brute_force(spark):
    rng = random.Random(4)
    shared = [words(rng, n) for n in (9, 12, 15, 20, 40)]
    docs = []
    for i in range(50):
        text = words(rng, rng.randrange(40))
        for _ in range(rng.randrange(3)):
            text += rng.choice(shared) + words(rng, rng.randrange(12))
        docs.append((i, " ".join(text)))
    docs += [(50, docs[5][1]), (51, None), (52, ""), (53, "w " * 500), (9000, docs[7][1] + " end")]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("start", F.lit(1))
    for length in (10, 13):
        holders = {}
        for i, text in docs:
            w = (text or "").split()
            for k in range(len(w) - length + 1):
                holders.setdefault(tuple(w[k:k + length]), set()).add(i)
        expected = {}
        for i, text in docs:
            w, cut = (text or "").split(), set()
            for k in range(len(w) - length + 1):
                if min(holders[tuple(w[k:k + length])]) != i:
                    cut.update(range(k, k + length))
            expected[i] = [x for k, x in enumerate(w) if k not in cut]
        got = {r["doc_id"]: (r["text"] or "").split() for r in cut_repeats(frame, min_words=length).collect()}
        assert {i: got.get(i, []) for i in expected} == expected


def test_neighbours_are_compared_across_ranges(spark):
    rng = random.Random(6)
    # One beginning holds a third of all suffixes, most of them from copies of one text.
    rows = [(rng.choice([0, 0, 0, *range(1, 6), *range(100, 400)]), rng.choice([7, 7, 7, 7, rng.randrange(50)]), i) for i in range(900)]
    rows += [(0, 7, i) for i in range(900, 1400)]
    texts = {}
    for key, digest, _ in rows:
        texts.setdefault(key, set()).add(digest)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = [r["key"] for r in _neighbours_alike(spark.createDataFrame(rows, "key long, digest long, id long")).collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(got) == sorted(k for k, found in texts.items() if len(found) > 1)
