"""Toxicity scores from a small convolutional text classifier trained with numpy.

A word's embedding is the sum of two hashed ones, of the word and of its first bytes, so that inflected and compound
forms share what is learnt.  Filters over one, two and three words run along the whole text and each reports the mean of
its strongest responses, so a few insults in a long text count as much as in a short one.  Training uses a bounded sample of
labelled rows; scoring runs in Spark tasks over every row.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.batches import map_columns, text_bytes
from encore.llm.benchmark_windows import words_of
from encore.llm.quality_divergence import COMMON_WORDS

BUCKETS = 1 << 15
DIM, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
STRONGEST = 3  # responses pooled for each filter
PREFIX = 6  # bytes of a word's beginning
PADS = max(WIDTHS) + STRONGEST - 1  # empty words after each text, so that no filter reaches into the next one
_LANGS = list(COMMON_WORDS)


def hashed_words(text: bytes) -> np.ndarray:
    """Two bucket numbers for each word of a text: of the word and of its beginning."""
    words = words_of(text)
    whole = np.fromiter(map(crc32, words), np.uint32, len(words))
    begun = np.fromiter((crc32(w[:PREFIX], 1) for w in words), np.uint32, len(words))
    return (np.stack([whole, begun], 1) % BUCKETS).astype(np.int32)


_COMMON = np.zeros((BUCKETS + 1, len(_LANGS)), np.float32)
for _i, _words in enumerate(COMMON_WORDS.values()):
    _COMMON[hashed_words(_words.encode())[:, 0], _i] = 1


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words one after another with padding, and the first and last position at which filters start in each text."""
    pad = np.full((PADS, 2), BUCKETS, np.int32)
    words = np.concatenate([x for t in texts for x in (t, pad)])
    sizes = np.array([len(t) for t in texts])
    first = np.concatenate([[0], np.cumsum(sizes + PADS)[:-1]])
    return words, first, first + np.maximum(sizes, STRONGEST)


@dataclass
class ToxicityModel:
    """Weights of the classifier, and the logit at which each language's texts count as toxic."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    biases: list[np.ndarray]
    dense: np.ndarray
    offset: float
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(len(_LANGS)))

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        words, first, stop = _joined(texts)
        pooled = []
        for width, weights, bias in zip(WIDTHS, self.filters, self.biases):
            parts = weights.reshape(width, DIM, FILTERS)
            responses = np.tile(bias.astype(np.float32), (len(words), 1))
            for i in range(width):  # a word's share of a response is looked up, not computed again
                shares = (self.embeddings @ parts[i]).astype(np.float32)
                responses[: len(words) - i] += shares[words[i:, 0]]
                responses[: len(words) - i] += shares[words[i:, 1]]
            best = [np.partition(responses[a:b], b - a - STRONGEST, axis=0)[-STRONGEST:] for a, b in zip(first, stop)]
            pooled.append(np.maximum(best, 0).mean(1))
        return np.concatenate(pooled, 1) @ self.dense + self.offset

    def scores(self, texts: list[np.ndarray]) -> np.ndarray:
        """Chance of toxicity from 0 to 1; 0.5 is the threshold of the language that a text's common words suggest."""
        apart = np.clip(self.logits(texts) - self.thresholds[languages(texts)], -30, 30)
        return 1 / (1 + np.exp(-apart))


def languages(texts: list[np.ndarray]) -> np.ndarray:
    """The language whose common words are most frequent in each text."""
    return np.array([int(_COMMON[t[:, 0]].sum(0).argmax()) for t in texts])


def _initial(texts: list[np.ndarray], labels: np.ndarray, rng: np.random.Generator) -> ToxicityModel:
    """Small random weights, and one embedding axis that holds each word's log-odds of being in a toxic text."""
    seen = np.ones((2, BUCKETS + 1))
    for text, label in zip(texts, labels):
        seen[int(label), np.unique(text)] += 1
    odds = np.log(seen[1] / (labels.sum() + 2)) - np.log(seen[0] / ((1 - labels).sum() + 2))
    embeddings = rng.normal(0, 0.01, (BUCKETS + 1, DIM))
    embeddings[:, 0] = np.where(seen.sum(0) > 3, odds - np.median(odds), 0) / 4
    embeddings[BUCKETS] = 0
    filters = [rng.normal(0, 0.1, (w * DIM, FILTERS)) for w in WIDTHS]
    for weights in filters:
        weights[0, : FILTERS // 2] += 1
    embeddings, filters = embeddings.astype(np.float32), [f.astype(np.float32) for f in filters]
    return ToxicityModel(embeddings, filters, [np.zeros(FILTERS, np.float32) for _ in WIDTHS], np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), -1.0)


def _gradients(model: ToxicityModel, texts: list[np.ndarray], labels: np.ndarray):
    """Gradients of the mean log loss.  Only the words under each filter's strongest responses receive any."""
    words, first, stop = _joined(texts)
    pooled, places = [], []
    for width, weights, bias in zip(WIDTHS, model.filters, model.biases):
        single = model.embeddings[words[:, 0]] + model.embeddings[words[:, 1]]
        rows = np.concatenate([single[i : len(words) - width + 1 + i] for i in range(width)], 1)
        responses = rows @ weights + bias
        best = np.array([a + responses[a:b].argpartition(b - a - STRONGEST, 0)[-STRONGEST:] for a, b in zip(first, stop)])
        strength = np.take_along_axis(responses[None], best, 1)
        pooled.append(np.maximum(strength, 0).mean(1))
        places.append((best, strength > 0, rows))
    hidden = np.concatenate(pooled, 1)
    error = (1 / (1 + np.exp(-np.clip(hidden @ model.dense + model.offset, -30, 30))) - labels) / len(labels)
    error = error.astype(np.float32)
    back = np.outer(error, model.dense) / STRONGEST
    filters, biases, touched, changes = [], [], [], []
    for k, (width, (best, active, rows)) in enumerate(zip(WIDTHS, places)):
        own = back[:, None, k * FILTERS : (k + 1) * FILTERS] * active
        filters.append(np.einsum("tsf,tsfd->df", own, rows[best]))
        biases.append(own.sum((0, 1)))
        spread = own[..., None] * model.filters[k].T
        for i in range(width):
            for part in (0, 1):
                touched.append(words[best + i, part].ravel())
                changes.append(spread[..., i * DIM : (i + 1) * DIM].reshape(-1, DIM))
    return filters, biases, hidden.T @ error, error.sum(), np.concatenate(touched), np.concatenate(changes)


def _threshold(logits: np.ndarray, labels: np.ndarray) -> float:
    """The middle of the best cut between the labels, by the sum of both error rates."""
    order = np.argsort(logits)
    values, toxic = logits[order], labels[order]
    missed = np.concatenate([[0], np.cumsum(toxic)]) / toxic.sum()
    alarms = 1 - np.concatenate([[0], np.cumsum(1 - toxic)]) / (1 - toxic).sum()
    edges = np.concatenate([[values[0] - 1], values, [values[-1] + 1]])
    cost = missed + alarms
    cuts = np.flatnonzero(cost <= cost.min() + 1e-9)
    widest = cuts[np.argmax(edges[cuts + 1] - edges[cuts])]
    return float((edges[widest] + edges[widest + 1]) / 2)


def train_toxicity(texts: list[np.ndarray], labels: np.ndarray, *, steps: int = 200, batch: int = 48, rate: float = 0.05) -> ToxicityModel:
    """Train on three quarters of the texts, by Adagrad on balanced batches, and set thresholds on the rest.

    A language with fewer than ten texts of either label in that rest shares the threshold of all.  Without texts of
    both labels nothing can be learnt and every text scores the same.
    """
    rng = np.random.default_rng(7)
    labels = np.asarray(labels, np.float64)
    order = rng.permutation(len(texts))
    held, used = order[: len(order) // 4], order[len(order) // 4 :]
    model = _initial([texts[i] for i in used], labels[used], rng)
    toxic, clean = (used[labels[used] == v] for v in (1, 0))
    if not len(toxic) or not len(clean):
        return model
    dense = [*model.filters, *model.biases, model.dense]
    sums, total = [np.full_like(x, 1e-8) for x in dense], 1e-8
    seen = np.full(BUCKETS + 1, 1e-8, np.float32)
    for _ in range(steps):
        chosen = np.concatenate([rng.choice(toxic, batch // 2), rng.choice(clean, batch // 2)])
        filters, biases, top, offset, touched, changes = _gradients(model, [texts[i] for i in chosen], labels[chosen])
        for x, s, g in zip(dense, sums, [*filters, *biases, top]):
            s += g * g
            x -= rate * g / np.sqrt(s)
        total += offset**2
        model.offset -= rate * offset / total**0.5
        own, at = np.unique(touched, return_inverse=True)
        gathered = np.zeros((len(own), DIM), np.float32)
        np.add.at(gathered, at, changes)
        seen[own] += (gathered**2).mean(1)
        model.embeddings[own] -= rate * gathered / np.sqrt(seen[own])[:, None]
        model.embeddings[BUCKETS] = 0
    held = held if 0 < labels[held].sum() < len(held) else order
    logits, langs = np.concatenate([model.logits([texts[i]]) for i in held]), languages([texts[i] for i in held])
    model.thresholds[:] = _threshold(logits, labels[held])
    for lang in range(len(_LANGS)):
        own = langs == lang
        if min(labels[held][own].sum(), (1 - labels[held][own]).sum()) >= 10:
            model.thresholds[lang] = _threshold(logits[own], labels[held][own])
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, *, id_col: str = "doc_id", text_col: str = "text") -> tuple[list[np.ndarray], np.ndarray]:
    """Hashed words and labels of at most ``per_label`` rows of either label, chosen by a hash of the id."""
    rows = labels.select(F.col(id_col).alias("id"), F.col("toxic").cast("int").alias("toxic")).where("id IS NOT NULL AND toxic IN (0, 1)")
    order = F.xxhash64("id")
    chosen = [rows.where(F.col("toxic") == v).orderBy(order, "id").limit(per_label) for v in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
    joined = texts.join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("id", "toxic", "text")

    def work(ids, toxic, texts):
        return {"id": ids, "toxic": toxic, "words": [hashed_words(t).tobytes() for t in texts]}

    found = sorted(map_columns(joined, work, "id long, toxic int, words binary").collect(), key=lambda r: (r.id, bytes(r.words)))
    return [np.frombuffer(r.words, np.int32).reshape(-1, 2) for r in found], np.array([r.toxic for r in found], np.float64)


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) per row.  Null and empty texts get the score of a text without words; repeated rows score alike."""

    def work(ids, texts):
        scores = []
        for at in range(0, len(texts), 64):
            scores += model.scores([hashed_words(t) for t in texts[at : at + 64]]).tolist()
        return {"id": ids, "score": scores}

    return map_columns(docs.select(F.col(id_col).cast("long"), text_bytes(text_col)), work, "id long, score double")
