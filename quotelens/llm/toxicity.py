"""Toxicity scores from subword embeddings averaged into a linear softmax.

A text is read as passages of some thirty words.  A passage is a bag of
character n-grams; the embeddings of its n-grams are averaged, and a linear
softmax over the average says how likely the passage is toxic.  Embeddings and
softmax are trained together, so a misspelt or inflected form that was never
seen still shares most n-grams, and so their vectors, with the forms that were.
A text is as toxic as its most toxic passage; this keeps one insult in a long
text as visible as in a short one.

Training runs on a bounded sample of labelled rows, scoring on Spark over every
text in full.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelens.llm.word_hashes import slices, text_buffer

NGRAM_SIZES = (3, 4, 5)
BUCKET_BITS = 17
PASSAGE_WORDS = 32
DIMENSIONS = 8
# N-grams of fewer texts say more about these texts than about toxicity.
COMMON_TEXTS = 4
# How strongly the first guess counts, and a passage of a toxic text against a clean one.
FIRST_GUESS = 120.0
TOXIC_WEIGHT = 3.0


@dataclass
class ToxicityModel:
    """``weights[b]``: what an n-gram of bucket ``b`` adds to a passage's logit before averaging.

    The trained form keeps embeddings and softmax apart; as both are linear,
    their product is all that scoring needs.
    """

    weights: np.ndarray
    bias: float


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(buckets, sizes, owners)``: n-gram buckets passage by passage, how many each has, and its text.

    Each text has at least one passage; one without words has no n-grams.
    """
    padded = pc.binary_join_element_wise("", pc.utf8_lower(texts.fill_null("")), "", " ")
    data, offsets = text_buffer(padded)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    word_start = np.zeros(len(data), dtype=bool)
    word_start[1:] = space[:-1] & ~space[1:]
    words = np.concatenate([[0], np.cumsum(word_start)])
    word_in_text = words[1:] - np.repeat(words[offsets[:-1]], np.diff(offsets))
    per_text = (words[offsets[1:]] - words[offsets[:-1]] + PASSAGE_WORDS - 1) // PASSAGE_WORDS
    per_text = np.maximum(per_text, 1)
    first = np.concatenate([[0], np.cumsum(per_text)])
    passage = np.repeat(first[:-1], np.diff(offsets)) + np.maximum(word_in_text - 1, 0) // PASSAGE_WORDS

    spaces = np.concatenate([[0], np.cumsum(space, dtype=np.int32)])
    code = data.astype(np.uint64)
    buckets, owners = [], []
    for size in range(2, max(NGRAM_SIZES) + 1):
        if len(data) < size:
            break
        code = (code[:-1] << np.uint64(8)) | data[size - 1 :]
        if size not in NGRAM_SIZES:
            continue
        # An n-gram may begin or end with the gap beside a word, never span one.
        whole = np.flatnonzero(spaces[size - 1 : len(data)] == spaces[1 : len(data) - size + 2])
        mixed = (code[whole] + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
        buckets.append((mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
        owners.append(passage[whole + 1])
    buckets = np.concatenate(buckets) if buckets else np.zeros(0, dtype=np.int32)
    owners = np.concatenate(owners) if owners else np.zeros(0, dtype=np.int64)
    return buckets, owners, np.repeat(np.arange(len(texts)), per_text)


def passage_logits(model: ToxicityModel, buckets: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    sums = np.bincount(owners, weights=model.weights[buckets], minlength=n)
    return sums / np.maximum(np.bincount(owners, minlength=n), 1) + model.bias


def score_texts(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """For each text, the probability (0 to 1) that its most toxic passage is toxic."""
    scores = np.zeros(len(texts))
    for start, end in slices(texts):
        buckets, owners, text = passages(texts[start:end])
        logits = passage_logits(model, buckets, owners, len(text))
        best = np.full(end - start, -np.inf)
        np.maximum.at(best, text, logits)
        scores[start:end] = 1 / (1 + np.exp(-np.clip(best, -500, 500)))
    return scores


class _Adam:
    def __init__(self, *shapes, rate: float):
        self.rate, self.step = rate, 0
        self.moments = [(np.zeros(s, np.float32), np.zeros(s, np.float32)) for s in shapes]

    def update(self, parameters, gradients) -> None:
        self.step += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
        for value, gradient, (mean, square) in zip(parameters, gradients, self.moments, strict=True):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient * gradient - square)
            value -= rate * mean / (np.sqrt(square) + 1e-8)


def _first_guess(texts: pa.Array, toxic: np.ndarray, batches: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Per bucket, how much likelier its n-grams are in toxic texts, and whether several texts have them."""
    n_buckets = 1 << BUCKET_BITS
    found = np.zeros((2, n_buckets))
    for start, end in batches:
        buckets, owners, text = passages(texts[start:end])
        both = np.unique(text[owners] * n_buckets + buckets)
        for label in (0, 1):
            of = toxic[start:end][both // n_buckets] == label
            found[label] += np.bincount(both[of] % n_buckets, minlength=n_buckets)
    rates = (found + 1) / (np.array([[(~toxic).sum()], [toxic.sum()]]) + 2)
    common = found.sum(0) >= COMMON_TEXTS
    return np.where(common, np.log(rates[1] / rates[0]), 0).astype(np.float32), common


def fit(texts: pa.Array, toxic: np.ndarray, epochs: int = 8, rate: float = 0.005, seed: int = 7) -> ToxicityModel:
    """Train n-gram embeddings and the softmax together on labelled texts.

    Embeddings start from how much likelier their n-grams are in toxic texts.  Every
    passage of a clean text is clean; of a toxic text, the passage that the model finds
    most toxic bears the label.
    """
    random = np.random.default_rng(seed)
    n_buckets = 1 << BUCKET_BITS
    # Averages over hundreds of n-grams are small: the scale lets one word's n-grams decide.
    scale = np.float32(100)
    embeddings = (random.normal(size=(n_buckets, DIMENSIONS)) * 0.01).astype(np.float32)
    softmax = (random.normal(size=(2, DIMENSIONS)) * 0.3).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    adam = _Adam(embeddings.shape, softmax.shape, bias.shape, rate=rate)
    order = random.permutation(len(texts))
    texts, toxic = texts.take(pa.array(order)), np.asarray(toxic)[order].astype(bool)
    if toxic.all() or not toxic.any():
        # One class only, or no rows at all: every text gets the share of toxic labels.
        share = (toxic.sum() + 0.5) / (len(toxic) + 1)
        return ToxicityModel(np.zeros(n_buckets, np.float32), float(np.log(share / (1 - share))))
    batches = list(slices(texts, min(1 << 18, texts.nbytes // 16 + 1)))
    tilt, common = _first_guess(texts, toxic, batches)
    softmax[1] = -softmax[0]
    embeddings += tilt[:, None] * (softmax[1] / (softmax[1] @ softmax[1]) / 2 / scale * FIRST_GUESS)
    bias[:] = 1, -1
    for _ in range(epochs):
        for b in random.permutation(len(batches)):
            start, end = batches[b]
            buckets, owners, text = passages(texts[start:end])
            n, label = len(text), toxic[start:end][text]
            sizes = np.maximum(np.bincount(owners, minlength=n), 1)
            direction = (softmax[1] - softmax[0]) * scale
            logits = np.bincount(owners, weights=(embeddings @ direction)[buckets], minlength=n) / sizes
            logits += bias[1] - bias[0]
            share = np.ones(n)
            best = np.full(end - start, -np.inf)
            np.maximum.at(best, text, logits)
            share[label] = TOXIC_WEIGHT * (logits == best[text])[label]
            error = share * (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - label) / (end - start)
            pull = np.bincount(buckets, weights=(error / sizes)[owners], minlength=n_buckets).astype(np.float32)
            towards = scale * (pull @ embeddings)
            total = np.float32(error.sum())
            adam.update(
                (embeddings, softmax, bias),
                (
                    (pull * common)[:, None] * direction,
                    np.stack([-towards, towards]),
                    np.array([-total, total], dtype=np.float32),
                ),
            )
    weights = embeddings @ ((softmax[1] - softmax[0]) * scale)
    return ToxicityModel(weights.astype(np.float32), float(bias[1] - bias[0]))


def train(
    documents: DataFrame, labels: DataFrame, max_rows: int = 8_000, max_bytes: int = 24_000_000
) -> ToxicityModel:
    """Fit a model on labelled documents, or on an even sample of them when they exceed a bound.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``toxic``; rows
    with another label than 0 or 1 are left out.  A document is in the sample if the
    hash of its ``doc_id`` falls under the share that keeps the expected sample
    within ``max_rows`` rows and ``max_bytes`` bytes of text; the texts in it are
    whole.  Only the texts of the sample are moved, to the one task that trains on
    them; the caller gets the weights alone.
    """
    labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("label"))
    sizes = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes"))
    found = sizes.join(labels, "doc_id").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes")).first()
    share = min(1.0, max_rows / max(found["n"], 1), max_bytes / max(found["bytes"] or 0, 1))
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < max(1, int(share * 1_000_000))
    texts = documents.where(drawn).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sample = texts.join(labels.where(drawn), "doc_id").select(F.lit(0).alias("model"), "doc_id", "text", "label")
    fitted = sample.groupBy("model").applyInArrow(_fit_sample, "weights binary, bias double").first()
    if fitted is None:
        return fit(pa.array([], pa.string()), np.zeros(0))
    return ToxicityModel(np.frombuffer(fitted["weights"], np.float32), fitted["bias"])


def _fit_sample(sample: pa.Table) -> pa.Table:
    """A model as one row; rows are put in order first, so a repeated task gives the same one."""
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending"), ("label", "ascending")])
    model = fit(sample["text"].combine_chunks(), sample["label"].to_numpy())
    return pa.table({"weights": pa.array([model.weights.tobytes()], pa.binary()), "bias": [model.bias]})


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The score of each whole text, 0 to 1; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_texts(model, texts))

    return score(text)
