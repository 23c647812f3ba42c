"""Byte-pair coding against the tokenizers library, and held-out accuracy of the toxicity model."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakecandle.llm import bpe_encoding, token_counts, toxicity

#: Made-up texts with special tokens, odd white space and letters whose lower case is unusual.
TEXTS = ["", "  ", None, "a<|endoftext|>b <|startoftext|>", "ΣΑΣ İ x\x1cy\x1f 　 z ½² é", "don't I'LL they're 123 \n\n x  ",
         "aaaaaaaaaaaaaaaa hahahahaha =====---- 日本語 한국어 🙂🙂", "word " * 700]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture()
def docs(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")


def test_ids_and_round_trip(docs):
    reference = Tokenizer.from_file(path("word_bpe_49k.json"))
    with open(path("word_bpe_49k.json"), encoding="utf-8") as file:
        codec = bpe_encoding.BytePairCodec(file.read())
    for row in bpe_encoding.encode_documents(docs, path("word_bpe_49k.json")).collect():
        ids = reference.encode(TEXTS[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["ids"] == ids and row["n_tokens"] == len(ids)
        assert codec.decode(ids) == reference.decode(ids, skip_special_tokens=False) == codec.encode(TEXTS[row["doc_id"]] or "")[1]


def test_token_counts_at_limits(docs):
    reference = Tokenizer.from_file(path("byte_bpe_50k.json"))
    for row in token_counts.token_counts(docs, path("byte_bpe_50k.json"), limit=6).collect():
        tokens = reference.encode(TEXTS[row["doc_id"]] or "").tokens
        assert (row["n_tokens"], row["over_limit"]) == (len(tokens), len(tokens) > 6)
        assert row["bytes_within_limit"] == sum(map(len, tokens[:6]))


def test_toxicity_on_held_out_texts(spark):
    # Made-up words stand for insults.
    rng = random.Random(5)
    plain = ["".join(rng.choice("aeioustnrl") for _ in range(rng.randrange(2, 8))) for _ in range(400)]
    rows = []
    for i in range(1200):
        text = [rng.choice(plain) for _ in range(rng.randrange(10, 300))]
        if i % 4 == 0:
            for _ in range(3):
                text.insert(rng.randrange(len(text)), rng.choice(["zorgblat", "wexfump", "kravdop"]) + rng.choice(["", "s", "ish"]))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(-1, None), (-2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", model.score(docs["text"])).collect()}
    test = [(scores[i] >= 0.5) == bool(y) for i, _, y in rows if i % 5 == 0]
    assert sum(test) / len(test) > 0.97 and scores[-1] == scores[-2] < 0.5
    assert toxicity.drop_toxic(docs, model).count() == sum(s < 0.5 for s in scores.values())
    assert toxicity.train(docs, labels.where("toxic = 0")).bias < 0


def test_a_long_text_does_not_stop_the_fit():
    # Text 0 holds 20,000 features of its own; each of the next 19 toxic texts holds a rare one.
    owner = np.concatenate((np.zeros(20_000, int), np.arange(1, 20)))
    feature = np.concatenate((np.arange(20_000), 20_000 + np.arange(19) % 3))
    toxic = (np.arange(400) < 20).astype(int)
    ratio = np.full(20_003, 4.0)
    weight, bias = toxicity._fit(owner, feature, ratio, toxic, penalty=1e-4)
    odds = np.bincount(owner, weights=ratio[feature] * weight[feature], minlength=400) + bias
    assert ((odds > 0) == toxic).all()
