"""Toxicity scores from a linear classifier over character n-grams.

The features of a text are the distinct n-grams of its lower-cased characters, hashed to a fixed
number of buckets. Each is scaled by its naive Bayes log-count ratio (how much more often labelled
toxic texts hold it than clean ones), and a logistic regression on the scaled features gives the
score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecandle.llm.word_arrays import slices
from lakecandle.sources.tables import stage_to

GRAM_SIZES = (4, 6, 8)
BUCKET_BITS = 22
_FACTORS = np.random.default_rng(11).integers(1, 2**31, 16, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def gram_buckets(texts: list[str], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram buckets of each text: number of the text and bucket, in order.

    ``wanted`` flags the buckets of interest; the others are left out early.
    """
    gap = " " * max(GRAM_SIZES)  # no n-gram holds characters of two texts
    joined = gap.join(["", *texts, ""]).lower().encode("utf-32-le", "surrogatepass")
    chars = np.frombuffer(joined, dtype=np.uint32)
    chars = np.where(chars < 33, np.uint32(32), chars)
    # Lower-casing can change a text's length, so texts are found by their lower-cased sizes.
    ends = np.cumsum([len(t.lower()) + len(gap) for t in texts]) + len(gap)
    keys = []
    code = np.zeros(len(chars), np.uint32)
    for n in range(1, max(GRAM_SIZES) + 1):
        code = code[: len(chars) - n + 1] + chars[n - 1:] * _FACTORS[n - 1]
        if n not in GRAM_SIZES:
            continue
        spread = (code ^ (code >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
        bucket = ((spread ^ (spread >> np.uint32(12))) * np.uint32(0x297A2D39)) >> np.uint32(32 - BUCKET_BITS)
        at = np.flatnonzero(wanted[bucket]) if wanted is not None else np.arange(len(bucket))
        owner = np.searchsorted(ends, at, side="right")
        inside = owner < len(texts)
        keys.append((owner[inside] << BUCKET_BITS) | bucket[at[inside]].astype(np.int64))
    found = np.unique(np.concatenate(keys))
    return found >> BUCKET_BITS, found & ((1 << BUCKET_BITS) - 1)


@dataclass
class ToxicityModel:
    """Weights of n-gram buckets, and the log-odds of a text without any weighted n-gram."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, lots: Iterator[list[str]]) -> Iterator[np.ndarray]:
        """Toxicity between 0 and 1 of each text, lot by lot."""
        table = np.zeros(1 << BUCKET_BITS, np.float32)
        table[self.buckets] = self.weights
        wanted = table != 0
        for texts in lots:
            owner, bucket = gram_buckets(texts, wanted)
            total = np.bincount(owner, weights=table[bucket], minlength=len(texts)) + self.bias
            yield 1 / (1 + np.exp(-np.clip(total, -50, 50)))

    def score(self, text: Column) -> Column:
        """Column with the toxicity of ``text``; null counts as empty."""

        @F.pandas_udf("double")
        def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            sizes = []

            def lots() -> Iterator[list[str]]:
                for batch in texts:
                    sizes.append(len(batch))
                    for _, lot in slices(batch.tolist()):
                        yield lot

            ready = np.zeros(0)
            for scores in self.scores(lots()):
                ready = np.concatenate((ready, scores))
                if len(ready) == sizes[-1]:
                    yield pd.Series(ready)
                    ready = np.zeros(0)

        return scored(text)


def _fit(owner: np.ndarray, feature: np.ndarray, ratio: np.ndarray, toxic: np.ndarray,
         penalty: float, tolerance: float = 1e-6) -> tuple[np.ndarray, float]:
    """Logistic regression on ratio-scaled features by Newton's method.

    Runs until the gradient has shrunk to ``tolerance`` times its first size, or until rounding
    hides any further gain. Curvature sets the length of each step, so long texts don't slow it.
    """
    values = ratio[feature].astype(np.float64)
    rows, size = len(toxic), len(ratio)
    ridge = np.append(np.full(size, penalty), 0.0)  # the bias comes last and is free

    def odds_of(weight: np.ndarray) -> np.ndarray:
        return np.bincount(owner, weights=values * weight[feature], minlength=rows) + weight[-1]

    def by_feature(error: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(feature, weights=values * error[owner], minlength=size), error.sum())

    def loss_of(weight: np.ndarray, odds: np.ndarray) -> float:
        return np.logaddexp(0, np.where(toxic == 1, -odds, odds)).mean() + (ridge * weight**2).sum() / 2

    weight = np.zeros(size + 1)
    odds = odds_of(weight)
    loss, first = loss_of(weight, odds), None
    while True:
        chance = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        slope = by_feature((chance - toxic) / rows) + ridge * weight
        steepness = np.linalg.norm(slope)
        first = steepness if first is None else first
        if steepness <= tolerance * first:
            break
        # Conjugate gradients solve for the step, the more exactly the nearer the minimum is.
        curve = chance * (1 - chance) / rows + 1e-12
        step, left = np.zeros(size + 1), -slope
        ahead, square = left, left @ left
        goal = min(0.5, np.sqrt(steepness / first)) * steepness
        for _ in range(size + 1):
            bent = by_feature(curve * odds_of(ahead)) + ridge * ahead
            length = square / (ahead @ bent)
            step, left = step + length * ahead, left - length * bent
            before, square = square, left @ left
            if np.sqrt(square) <= goal:
                break
            ahead = left + square / before * ahead
        part, expected = 1.0, slope @ step
        while True:
            new = weight + part * step
            new_odds = odds_of(new)
            new_loss = loss_of(new, new_odds)
            if new_loss <= loss + 1e-4 * part * expected or part < 1e-12:
                break
            part /= 2
        if not new_loss < loss:
            break
        weight, odds, loss = new, new_odds, new_loss
    return weight[:-1], float(weight[-1])


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", max_per_class: int = 4000, least_deviations: float = 6.0,
          penalty: float = 1e-4) -> ToxicityModel:
    """Fit a model on labelled documents.

    Learns from at most ``max_per_class`` toxic and as many clean labels, chosen by a hash of
    their ids. N-grams whose frequency
    differs between the classes by less than ``least_deviations`` standard deviations are ignored. Rows with a null id or label don't count, and a
    null text counts as empty. Where one class has no labels, every text gets that share as score.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
    seen = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(seen) < 2:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 50.0 if 1 in seen else -50.0)
    order = [F.xxhash64("id"), F.col("id")]
    chosen = [labels.where(F.col("toxic") == y).orderBy(*order).limit(max_per_class) for y in (0, 1)]
    # At most 2 * max_per_class rows of two numbers each.
    sample = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen[0].unionByName(chosen[1])), "id")
    # Many copies of one text would make its every n-gram look telling.
    sample = sample.dropDuplicates(["text"])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch["text"].to_pylist()):
                owner, bucket = gram_buckets(texts)
                offsets = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch["toxic"].slice(first, len(texts)), pa.ListArray.from_arrays(offsets, pa.array(bucket.astype(np.int32)))], ["toxic", "buckets"])

    grams, _ = stage_to(documents.sparkSession, sample.mapInArrow(features, "toxic int, buckets array<int>"))
    texts = {r["toxic"]: r["count"] for r in grams.groupBy("toxic").count().collect()}
    if len(texts) < 2:
        share = seen[1] / (seen[0] + seen[1])
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    bad, clean = F.sum("toxic"), F.count("*") - F.sum("toxic")
    counts = grams.select("toxic", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(bad.alias("bad"), clean.alias("clean"))
    ratio = F.log((F.col("bad") + 0.5) / (texts[1] + 1)) - F.log((F.col("clean") + 0.5) / (texts[0] + 1))
    # An n-gram about as frequent in both classes has a scaled value near 0. Long texts hold
    # thousands of those, whose chance differences would add up, so only clear ones are used.
    share = (F.col("bad") + F.col("clean")) / (texts[0] + texts[1])
    spread = F.sqrt(share * (1 - share) * (1 / texts[0] + 1 / texts[1])) + 1e-12
    clear = (F.abs(ratio) >= 1) & (F.abs(F.col("bad") / texts[1] - F.col("clean") / texts[0]) >= least_deviations * spread)
    telling = counts.where(clear).select("bucket", ratio.alias("ratio")).toArrow()
    ratios = np.zeros(1 << BUCKET_BITS, np.float32)
    ratios[telling["bucket"].to_numpy()] = telling["ratio"].to_numpy()
    wanted = ratios != 0

    def informative(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [np.asarray(b.values)[wanted[np.asarray(b.values)]] for b in batch["buckets"]]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(kept, pa.list_(pa.int32()))], ["toxic", "buckets"])

    rows = grams.mapInArrow(informative, "toxic int, buckets array<int>").toArrow()
    buckets = rows["buckets"].combine_chunks()
    owner = np.repeat(np.arange(len(buckets)), np.diff(np.asarray(buckets.offsets)))
    used, feature = np.unique(np.asarray(buckets.flatten()), return_inverse=True)
    fitted, bias = _fit(owner, feature, ratios[used], rows["toxic"].to_numpy(), penalty)
    return ToxicityModel(used, fitted * ratios[used], bias)


def drop_toxic(documents: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """The documents with a score below ``threshold``, all columns kept."""
    return documents.where(model.score(F.col(text_col)) < threshold)
