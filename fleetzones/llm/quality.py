"""Text quality by a small convolutional network over bytes, written in numpy.

Learned filters, each ``WIDTH`` bytes wide, slide over the whole text in chunks
that overlap by a filter's width.  The strongest response of every filter in any
chunk, and its mean response, are combined into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetzones.llm.labelled import fit_logistic, held_out, prior_shift, sample_by_label, usable_labels
from fleetzones.llm.shingles import word_hashes

WIDTH = 6
FILTERS = 16
#: Bytes in a chunk, without its overlap.
CHUNK = 1 << 15


def repeated(text: bytes | None) -> float:
    """Share of words that repeat the one before."""
    words = word_hashes(text)
    return float((words[1:] == words[:-1]).mean()) if len(words) > 1 else 0.0


class ByteNetwork:
    """Filters as one response per offset and byte, and the output weights."""

    def __init__(self, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.filters = rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.bias = np.zeros(FILTERS, np.float32)
        self.out = np.append(rng.normal(0, 0.3, 2 * FILTERS), 0.0)
        self.prior = 0.0

    def chunks(self, text: bytes | None) -> Iterator[np.ndarray]:
        """The text's bytes in overlapping chunks, padded so that each holds a filter."""
        data = np.frombuffer((text or b"").ljust(WIDTH, b"\0"), np.uint8)
        for at in range(0, max(1, len(data) - WIDTH + 1), CHUNK):
            yield data[at:at + CHUNK + WIDTH - 1]

    def responses(self, chunk: np.ndarray) -> np.ndarray:
        """Rectified response of each filter at each position."""
        n = len(chunk) - WIDTH + 1
        total = self.filters[0].take(chunk[:n], axis=0)
        for i in range(1, WIDTH):
            total += self.filters[i].take(chunk[i:i + n], axis=0)
        total += self.bias
        return np.maximum(total, 0, out=total)

    def pooled(self, text: bytes | None) -> np.ndarray:
        """Greatest and mean response of each filter over all chunks, and the
        share of repeated words."""
        most, total, n = np.zeros(FILTERS), np.zeros(FILTERS), 0
        for chunk in self.chunks(text):
            found = self.responses(chunk)
            most = np.maximum(most, found.max(axis=0))
            total += found.sum(axis=0, dtype=np.float64)
            n += len(found)
        return np.concatenate((most, total / n, [repeated(text)]))

    def score(self, text: bytes | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.pooled(text) @ self.out + self.prior, -30, 30))))

    def fit(self, texts: list[bytes], labels: list[int], rounds: int = 4, rate: float = 0.02, seed: int = 5) -> None:
        """Stochastic gradient steps with per-weight step sizes (Adagrad), then
        the exact best output weights for the filters found."""
        rng = np.random.default_rng(seed)
        seen = [np.full_like(a, 1e-3) for a in (self.filters, self.bias, self.out)]
        self.prior = float(np.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1)))
        again = [repeated(t) for t in texts]
        for _ in range(rounds):
            for i in rng.permutation(len(texts)):
                # one chunk of the text stands for it in a step
                chunks = list(self.chunks(texts[i]))
                chunk = chunks[rng.integers(len(chunks))]
                found = self.responses(chunk)
                at, n = found.argmax(axis=0), len(found)
                top = found[at, np.arange(FILTERS)]
                pooled = np.concatenate((top, found.mean(axis=0), [again[i]]))
                error = 1 / (1 + np.exp(-np.clip(pooled @ self.out + self.prior, -30, 30))) - labels[i]
                if abs(error) < 0.02:
                    continue
                self.prior -= rate * 0.1 * error
                down = error * self.out
                self._step(self.out, error * pooled, seen[2], rate)
                alive = np.flatnonzero(top > 0) if top.any() else np.arange(FILTERS)
                self._step_at(self.bias, alive, down[alive], seen[1], rate)
                # the maximum teaches the bytes where it was found, the mean all bytes
                active, share = (found > 0).T.astype(np.float64), down[FILTERS:2 * FILTERS] / n
                for j in range(WIDTH):
                    grad = np.stack([np.bincount(chunk[j:j + n], a, 256) for a in active], 1) * share
                    grad = grad.astype(np.float32)
                    grad[chunk[at[alive] + j], alive] += down[alive]
                    self._step(self.filters[j], grad, seen[0][j], rate)
        *self.out, self.prior = fit_logistic(np.array([self.pooled(t) for t in texts]), np.array(labels), 0.0003)

    @staticmethod
    def _step(weights: np.ndarray, grad: np.ndarray, seen: np.ndarray, rate: float) -> None:
        seen += grad * grad
        weights -= rate * grad / np.sqrt(seen)

    @staticmethod
    def _step_at(weights: np.ndarray, at: np.ndarray, grad: np.ndarray, seen: np.ndarray, rate: float) -> None:
        seen[at] += grad * grad
        weights[at] -= rate * grad / np.sqrt(seen[at])


def fit_network(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", parts: int = 5, part: int = 0, most: int = 3000,
                longest: int = 20_000) -> ByteNetwork | None:
    """Fit a network on at most ``most`` labelled texts, none of them held out;
    None without labels of both kinds.  Half of them are of either label, as far as there
    are enough.  A text of more than ``longest`` bytes is learnt from four parts of it,
    spread evenly, which have that many bytes together."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    chosen, taken, there = sample_by_label(usable_labels(labels, id_col, label_col, parts, part), most // 2)
    if len(taken) < 2:
        return None
    size = longest // 4
    spread = F.expr("concat(" + ", ".join(
        f"substring(text, cast(1 + {i} * (length(text) - {size}) div 3 as int), {size})" for i in range(4)) + ")")
    text = F.when(F.length("text") > longest, spread).otherwise(F.col("text")).alias("text")
    sample = texts.join(F.broadcast(chosen), "id").select("id", text, "label").toArrow().sort_by("id")  # at most `most` rows
    known = sample["label"].to_pylist()
    if len(set(known)) < 2:
        return None
    network = ByteNetwork()
    network.fit(sample["text"].to_pylist(), known)
    network.prior += prior_shift(taken, there)
    return network


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", parts: int = 5, part: int = 0, threshold: float = 0.3,
                  most: int = 3000) -> DataFrame:
    """Score every whole text for quality, from 0 to 1, by a network fitted on a
    sample of at most ``most`` labelled texts that are not held out.

    Returns per row ``id_col``, ``held_out``, ``score`` and ``predicted``
    (score at least ``threshold``).  Null and empty texts are scored alike, as
    a text that shows nothing.  Without labels of both kinds the score is 0.
    """
    network = fit_network(docs, labels, id_col, text_col, label_col, parts, part, most)

    def run(batches):
        for batch in batches:
            scores = [network.score(t.as_py()) if network else 0.0 for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])

    scored = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
              .mapInArrow(run, "id long, score double"))
    return scored.select(F.col("id").alias(id_col), held_out("id", parts, part).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
