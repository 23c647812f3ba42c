"""Merkle manifest, window packing and hard negatives against brute-force versions, on made-up rows."""

import hashlib
import itertools
import os
import random
import struct

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, normalizers

from lakecandle.llm import hard_negatives, merkle_manifest, sequence_packing

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root, and for each node its siblings to the left and right level by level."""
    above, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(above, at, strict=True):
            start = i // 16 * 16
            path.append(("".join(nodes[start:i]), "".join(nodes[i + 1:start + 16])))
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
        at = [i // 16 for i in at]
    return nodes[0], above


def check_manifest(spark, rows: list[tuple]) -> None:
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    docs = docs.withColumns({"node": F.lit("clash"), "arrived": F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))})
    got = sorted(merkle_manifest.merkle_manifest(docs, received={"text": "arrived"}).collect(), key=lambda r: (r["doc_id"], r["leaf"]))
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    names = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        members = sorted(by_source[name], key=lambda r: (r[0], plain_leaf(r)))
        trees[name] = (members, *plain_tree([plain_leaf(r) for r in members]))
    root, over = plain_tree([trees[n][1] for n in names])
    want = []
    for name, last in zip(names, over, strict=True):
        members, subroot, paths = trees[name]
        for row, path in zip(members, paths, strict=True):
            path, text = path + last, row[4]
            node = plain_leaf((*row[:4], text.lower() if text and row[0] % 5 == 0 else text))
            for left, right in path:
                node = sha(left + node + right)
            want.append((row[0], plain_leaf(row), subroot, root, sha("".join(itertools.chain(*path))), node, node == root))
    assert [tuple(r) for r in got] == sorted(want, key=lambda r: r[:2])


def test_manifest_equals_plain_tree(spark, monkeypatch):
    odd = [(1, None, None, None, None), (2, "", "", 0, ""), (3, "é", "de", 5, "Grüße\n"), (3, "é", "de", 5, "Grüße\n"), (7, "a", "en", 1, "X" * 5000)]
    check_manifest(spark, odd[:1])
    check_manifest(spark, odd + [(i, "b", "en", i, f"Text {i}") for i in range(10, 310)] + [(i, f"s{i}", "en", i, "T") for i in range(310, 330)])
    # Small blocks make several blocks, and blocks of blocks, of few rows.
    monkeypatch.setattr(merkle_manifest, "_BLOCK", 16)
    monkeypatch.setattr(merkle_manifest, "_LEVELS", 1)
    check_manifest(spark, odd + [(i, "b", "en", i, f"Text {i}") for i in range(10, 310)] + [(i, f"s{i}", "en", i, "T") for i in range(310, 330)])


def test_manifest_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars int, text string")
    assert merkle_manifest.merkle_manifest(docs).count() == 0


def test_fullest_window_equals_brute_force():
    dice = random.Random(5)
    for _ in range(300):
        capacity = dice.randrange(8, 60)
        first = dice.randrange(1, capacity + 1)
        counts = {dice.randrange(1, capacity): dice.randrange(0, 4) for _ in range(4)}
        best = max(s for picked in itertools.product(*[range(c + 1) for c in counts.values()])
                   if (s := first + sum(n * k for n, k in zip(counts, picked, strict=True))) <= capacity)
        chosen = sequence_packing.fullest(counts, first, capacity)
        assert first + sum(n * k for n, k in chosen.items()) == best
        assert all(k <= counts[n] for n, k in chosen.items())


def test_pieces_give_back_every_document(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, dice = Tokenizer.from_file(path), random.Random(3)
    texts = [None, "", " \n ", "a\x1cb c d\x85e", "İstanbul ΣΑΣ naïve é <|endoftext|>x", "long " * 3000, "z" * 5000, "same", "same"]
    texts += [" ".join(dice.choice(["It's", "word", "Ünï", "42", "日本語", "--"]) for _ in range(dice.randrange(300))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).withColumn("ids", F.lit("clash"))
    got = sequence_packing.pack_documents(docs, path, capacity=256, pool=2000).toPandas()
    for i, rows in got.groupby("doc_id"):
        rows = rows.sort_values("start")
        want = [*plain.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(rows.ids), "<u4").tolist() == want
        assert (rows.doc_tokens == len(want)).all() and rows.start.tolist() == [0, *rows.length.cumsum()[:-1]]
    assert got.doc_id.nunique() == len(texts)
    for _, rows in got.groupby("sequence_id"):
        rows = rows.sort_values("offset")
        assert rows.offset.tolist() == [0, *rows.length.cumsum()[:-1]]
        assert rows.length.sum() <= 256 and rows.length.sum().bit_count() == 1
    assert (got.groupby("sequence_id").length.sum() < 256).sum() <= 3 * 8
    assert sequence_packing.pack_documents(docs.limit(0), path).count() == 0


def test_chunk_ids_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    plain, chunks, dice = Tokenizer.from_str(definition), sequence_packing._chunk_ids(definition), random.Random(8)
    letters = "abcXYZéÄßñİıſŉǅɏʰªºΣ日'’.,*)!?<|>1٣\u0301\x1c \n"
    for _ in range(20_000):
        text = "".join(dice.choices(letters, k=dice.randrange(12)))
        assert np.frombuffer(chunks.of_text(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def plain_negatives(rows: list[tuple]) -> set[tuple]:
    usable = [(i, np.floor(256 * np.array(v, float)), y) for i, v, y in rows
              if i is not None and y is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = set()
    for a, x, label in usable:
        if a % 10:
            continue
        scored = sorted((-int(x @ v), i, y) for i, v, y in usable if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            hard = [(n, i) for n, i, y in scored if y != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
            out |= {(a, positive, rank + 1, i, -p, -n) for rank, (n, i) in enumerate(hard)}
    return out


def test_hard_negatives_equal_brute_force(spark):
    dice = np.random.default_rng(2)
    centres = dice.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + dice.normal(size=6) * 0.15).tolist(), int(dice.integers(4))) for i in range(900)]
    rows += [(i, rows[5][1], i % 3) for i in range(900, 1100)]  # one very common vector
    rows += [(1100, None, 1), (1110, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (1120, [float("nan")] * 6, 1), (1130, [1.0] * 6, None), (1140, [0.0] * 6, 2)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(5)
    mine = hard_negatives.mine_hard_negatives
    want = plain_negatives(rows)
    got = mine(table, F.col("id") % 10 == 0, sample_rows=128, ways=4, tile_rows=50).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert {tuple(r) for r in mine(table.limit(3), F.col("id") % 10 == 3).collect()} == set()
    few = table.where("vec_id < 30")
    assert {tuple(r) for r in mine(few, F.col("id") % 10 == 0).collect()} == plain_negatives(rows[:30])


def test_split_tree_leaves_out_far_leaves():
    dice = np.random.default_rng(4)
    rows = np.floor(np.repeat(dice.normal(size=(16, 5)) * 500, 40, axis=0) + dice.normal(size=(640, 5)) * 5)
    tree = hard_negatives.SplitTree(rows[::4], ways=4, leaf_rows=12)
    leaf = tree.leaf_of(rows)
    for x in np.unique(leaf):
        tree.widen(x, *tree.spans(x, rows[leaf == x]))
    scores = rows[:20] @ rows.T
    low, high = np.percentile(scores, [97, 99], axis=1)[:, :, None]
    reached = tree.reached(rows[:20], low, high)
    inside = (scores >= low) & (scores <= high)
    assert all(reached[i, leaf[j]] for i, j in zip(*np.nonzero(inside), strict=True))
    assert reached.mean() < 0.7


def test_ascii_words_need_no_normalizer():
    tokenizer = Tokenizer(models.BPE(vocab={"a": 0, "b": 1}, merges=[]))
    tokenizer.normalizer = normalizers.Lowercase()
    ids = sequence_packing.ChunkIds(tokenizer)
    ids._normalize = None  # calling it would fail
    assert ids.of_text("aB Ba") == struct.pack("<4I", 0, 1, 1, 0)


def test_accented_words_need_no_normalizer():
    symbols = {c: i for i, c in enumerate("abÃ©")}  # the two bytes of é stand for themselves
    tokenizer = Tokenizer(models.BPE(vocab=symbols, merges=[]))
    tokenizer.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
    ids = sequence_packing.ChunkIds(tokenizer)
    ids._normalize = None  # calling it would fail
    assert ids.of_text("aÉ éb") == struct.pack("<6I", 0, 2, 3, 2, 3, 1)
