"""Toxicity scores from subword-bag embeddings.

A word is the average of learned vectors of its character n-grams and of the word itself, so a
misspelling that was never seen shares most of its vector with the known spelling. Words are
averaged over a passage, and a linear softmax turns that into a probability. Embeddings and
softmax are trained jointly in numpy. A document counts as toxic if one passage is, so it is
scored by its worst passage, and training picks that passage anew in every epoch.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from payscope.llm.common import ids_and_texts, read_table

WORD = re.compile(r"\w+")
READ_TEXTS = 500  # held as strings at once while they are scored
KNOWN_WORDS = 1 << 20  # whose weights are kept while texts are scored, in 16 bytes each


def distinct_words(text: str | None) -> list[str]:
    """Lower-cased words by first occurrence. Repeats are left out: a word said often is no more toxic for it."""
    return list(dict.fromkeys(WORD.findall(text.lower()))) if text else []


def subwords(word: str) -> list[str]:
    """The marked word and its character n-grams of 3 to 5."""
    marked = f"<{word}>"
    return [marked, *[marked[i:i + n] for n in (3, 4, 5) for i in range(len(marked) - n + 1)]]


class Remembered(dict):
    """Results of ``make`` by key; forgets all of them when it holds ``most``."""

    def __init__(self, make, most: int = 400_000):
        self.make, self.most = make, most

    def __missing__(self, key):
        value = self.make(key)
        if len(self) >= self.most:
            self.clear()
        self[key] = value
        return value


class ToxicityModel:
    """Linear softmax over averaged subword embeddings, trained with Adagrad."""

    def __init__(self, buckets: int = 1 << 17, dims: int = 8, passage: int = 32, step: int = 8, seed: int = 7):
        self.buckets, self.passage, self.step = buckets, passage, step
        self.random = np.random.default_rng(seed)
        self.vectors = self.random.normal(0, 0.1, (buckets, dims)).astype(np.float32)
        self.softmax = self.random.normal(0, 0.1, (dims, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)
        self.shift = 0.0

    def bucket(self, part: str) -> int:
        return xxhash.xxh3_64_intdigest(part) % self.buckets

    def fit(self, texts: list[str], toxic: list[int], epochs: int = 8, batch: int = 64, rate: float = 0.3) -> "ToxicityModel":
        """Trains on whole documents and their labels; a fifth of them sets the threshold only. Texts without words say nothing and are left out."""
        told = [i for i, text in enumerate(texts) if distinct_words(text)]
        texts, labels = [texts[i] for i in told], np.array([toxic[i] for i in told], np.int64)
        if not 0 < labels.sum() < len(labels):  # one class only: its label is all there is to learn
            self.shift = 20.0 if len(labels) and labels[0] else -20.0
            return self
        number: dict[str, int] = {}
        docs = [np.array([number.setdefault(w, len(number)) for w in distinct_words(t)], np.int32) for t in texts]
        bucket = Remembered(self.bucket).__getitem__
        parts = [np.fromiter(map(bucket, subwords(w)), np.int32) for w in number]
        sizes = np.array([len(p) for p in parts])
        flat, starts = np.concatenate(parts), np.cumsum(sizes) - sizes
        del parts
        usable = np.arange(len(docs))
        self.random.shuffle(usable)
        held, used = usable[:len(usable) // 5], usable[len(usable) // 5:]
        worth = self._odds([docs[i] for i in used], labels[used], len(number))
        sums = [np.zeros_like(p) + 1e-8 for p in (self.vectors, self.softmax, self.bias)]
        for _ in range(epochs):
            chosen = {i: self._worst(docs[i], worth) for i in used}
            self.random.shuffle(used)
            for at in range(0, len(used), batch):
                self._step([chosen[i] for i in used[at:at + batch]], labels[used[at:at + batch]], flat, starts, sizes, sums, rate)
            worth = np.add.reduceat(self._weights()[flat], starts) / sizes
        scores = np.array([self._worst_mean(worth[docs[i]]) for i in held]) + self.bias[1] - self.bias[0]
        self.shift = -self._threshold(scores, labels[held])
        return self

    @staticmethod
    def _odds(docs, labels, words: int) -> np.ndarray:
        """Smoothed log odds of each word's documents: they choose the first passages."""
        seen = np.zeros((2, words))
        for doc, label in zip(docs, labels, strict=True):
            seen[label, np.unique(doc)] += 1
        share = (seen + 1) / (np.bincount(labels, minlength=2)[:, None] + 2)
        return np.log(share[1] / share[0])

    def _passages(self, worth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and mean weights of the text's passages. They overlap, so words that stand close are in one together; the last
        one reaches back to be as long as the others."""
        n, total = len(worth), np.concatenate(([0.0], np.cumsum(worth)))
        starts = np.minimum(np.arange(0, n, self.step), max(0, n - self.passage))
        size = min(n, self.passage)
        return starts, (total[starts + size] - total[starts]) / size

    def _worst(self, doc: np.ndarray, worth: np.ndarray) -> np.ndarray:
        starts, means = self._passages(worth[doc])
        at = starts[np.argmax(means)]
        return doc[at:at + self.passage]

    def _worst_mean(self, worth: np.ndarray) -> float:
        return float(self._passages(worth)[1].max())

    def _weights(self) -> np.ndarray:
        """What each subword adds to the log odds of toxic."""
        return self.vectors @ (self.softmax[:, 1] - self.softmax[:, 0])

    def _step(self, passages, labels, flat, starts, sizes, sums, rate) -> None:
        words = np.concatenate(passages)
        doc = np.repeat(np.arange(len(passages)), [len(p) for p in passages])
        n = sizes[words]
        ends = np.cumsum(n)
        ids = flat[np.arange(ends[-1]) + np.repeat(starts[words] - ends + n, n)]
        share = np.repeat(1 / (n * np.bincount(doc)[doc]), n).astype(np.float32)
        first = np.concatenate(([0], np.flatnonzero(np.diff(np.repeat(doc, n))) + 1))
        hidden = np.add.reduceat(self.vectors[ids] * share[:, None], first)
        logits = hidden @ self.softmax + self.bias
        error = np.exp(logits - logits.max(1, keepdims=True))
        error = error / error.sum(1, keepdims=True) - np.eye(2, dtype=np.float32)[labels]
        error *= (len(labels) / 2 / np.maximum(np.bincount(labels, minlength=2), 1))[labels][:, None] / len(labels)
        back = np.repeat(error @ self.softmax.T, np.diff(np.append(first, len(ids))), axis=0) * share[:, None]
        rows, where = np.unique(ids, return_inverse=True)
        inner = np.stack([np.bincount(where, back[:, k], len(rows)) for k in range(back.shape[1])], axis=1)
        for param, total, grad, at in ((self.vectors, sums[0], inner, rows), (self.softmax, sums[1], hidden.T @ error, slice(None)),
                                       (self.bias, sums[2], error.sum(0), slice(None))):
            total[at] += grad ** 2
            param[at] -= rate * grad / np.sqrt(total[at])

    @staticmethod
    def _threshold(scores: np.ndarray, labels: np.ndarray) -> float:
        """The cut with the fewest wrong labels; in the middle of the gap where several are as good."""
        if not len(scores):
            return 0.0
        order = np.argsort(scores)
        s, y = scores[order], labels[order]
        wrong = np.concatenate(([0], np.cumsum(y))) + np.concatenate((np.cumsum((1 - y)[::-1])[::-1], [0]))
        edges = np.concatenate(([s[0] - 1], (s[1:] + s[:-1]) / 2, [s[-1] + 1]))
        return float(np.median(edges[wrong == wrong.min()]))

    def scorer(self) -> "ToxicityScorer":
        return ToxicityScorer(self)


class ToxicityScorer:
    """Scores texts with a trained model. What words weigh is kept in the task's worker."""

    def __init__(self, model: ToxicityModel):
        self.weights, self.model = model._weights().tolist(), model
        self.offset = float(model.bias[1] - model.bias[0]) + model.shift
        model.vectors = model.vectors[:0]  # scoring needs the weights only
        self._remember()

    def _remember(self) -> None:
        """Room for what words weigh, in flat arrays: a dictionary would take ten times the memory. The lowest bits of a word's hash
        are its place, and a new word takes the place of the one that was there. No hash stands at its own place yet."""
        self.known, self.worth = np.arange(1, KNOWN_WORDS + 1, dtype=np.uint64), np.zeros(KNOWN_WORDS)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("known", "worth")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self._remember()

    def _weight(self, word: str) -> float:
        parts, bucket = subwords(word), self.model.bucket
        return sum([self.weights[bucket(part)] for part in parts]) / len(parts)

    def word_weights(self, words: list[str]) -> np.ndarray:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        places = hashes & np.uint64(KNOWN_WORDS - 1)
        worth, new = self.worth[places], np.flatnonzero(self.known[places] != hashes)
        if len(new):
            worth[new] = [self._weight(words[i]) for i in new.tolist()]
            self.known[places[new]], self.worth[places[new]] = hashes[new], worth[new]
        return worth

    def score(self, text: str | None) -> float:
        """0 to 1; texts without words score 0."""
        words = distinct_words(text)
        if not words:
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(self.model._worst_mean(self.word_weights(words)) + self.offset, -30, 30))))


def train(documents: DataFrame, labels: DataFrame, per_class: int = 2500, longest: int = 1 << 17) -> ToxicityModel:
    """A model learned from at most ``per_class`` labelled documents of either class, chosen by a hash of the id.

    The sample is learned from in the driver, so texts of more than ``longest`` bytes are not in it.
    """
    known = labels.where("doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    no, yes = (known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for toxic in (0, 1))
    chosen = F.broadcast(no.union(yes))  # at most 2 * per_class ids
    short = ids_and_texts(documents).where(F.octet_length("text") <= longest)
    sample = sorted(short.join(chosen, "doc_id").limit(2 * per_class).collect())
    return ToxicityModel().fit([r["text"] for r in sample], [r["toxic"] for r in sample])


def toxicity_score(spark: SparkSession, model: ToxicityModel):
    """A function of a text column that returns each text's score."""
    shared = spark.sparkContext.broadcast(model.scorer())

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        parts = (text.slice(at, READ_TEXTS).to_pylist() for at in range(0, len(text), READ_TEXTS))
        return pa.array([shared.value.score(t) for part in parts for t in part], pa.float64())

    return score


def held_out(doc_id) -> "F.Column":
    """True for the fifth of all documents that training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, learned from the labelled documents that aren't held out. Repeated rows are scored alike; NULL and empty texts get 0."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    score = toxicity_score(spark, train(docs, labels.where(~held_out(labels["doc_id"]))))
    return (docs.select("doc_id", F.coalesce(held_out(docs["doc_id"]), F.lit(False)).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
