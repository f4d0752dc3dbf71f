"""Text quality from a small convolutional network over bytes, in numpy.

Learned filters slide over all bytes of a document. Their responses are
max-pooled within overlapping chunks that cover the whole document, and the
largest, mean and smallest response of each filter over the chunks are
combined into one probability. So one bad passage shows, and so does a text in
which nothing but the same few words returns.

The network is fitted on the driver, on a bounded sample of labelled rows. It
is a few hundred kilobytes and goes to the tasks with the scoring function.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.words import slices, text_bytes

_HALF = 128  # bytes; a chunk is two halves, and neighbours share one


class ByteNetwork:
    """Filters over windows of ``width`` bytes, pooled by chunk and combined by a logistic unit."""

    def __init__(self, width: int = 6, filters: int = 12, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.width, self.filters = width, filters
        self.table = rng.normal(0, 0.15, (width, 256, filters)).astype(np.float32)
        self.weights = rng.normal(0, 0.1, 3 * filters).astype(np.float32)
        self.bias = np.zeros(1, dtype=np.float32)

    def _pad(self, data: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The texts with a window of zero bytes after each, and where each begins."""
        begin = rows[:-1] + np.arange(len(rows) - 1) * self.width
        padded = np.zeros(len(data) + self.width * len(rows), dtype=np.uint8)
        padded[np.arange(len(data)) + np.repeat(begin - rows[:-1], np.diff(rows))] = data
        return padded, begin

    def _respond(self, padded: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Responses at all places, the places where halves start, and for each half its maxima and document."""
        places = len(padded) - self.width + 1
        response = self.table[0][padded[:places]]
        for k in range(1, self.width):
            response += self.table[k][padded[k : k + places]]
        halves = lengths // _HALF + 1
        doc = np.repeat(np.arange(len(lengths)), halves)
        own = np.arange(len(doc)) - np.repeat(np.cumsum(halves) - halves, halves)
        starts = begin[doc] + own * _HALF
        # the places between a text's last window and the next text belong to no half
        cuts = np.sort(np.concatenate([starts, begin + lengths + 1]))
        pooled = np.maximum.reduceat(response, cuts, axis=0)[np.searchsorted(cuts, starts)]
        return response, starts, pooled, doc

    def _features(self, pooled: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per document the largest, mean and smallest chunk response; the chunks; and where each document's chunks start."""
        first = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
        joins = np.append(doc[1:] == doc[:-1], False)
        chunks = np.tanh(np.where(joins[:, None], np.maximum(pooled, np.roll(pooled, -1, axis=0)), pooled))
        count = np.diff(np.append(first, len(doc)))[:, None]
        return np.hstack([np.maximum.reduceat(chunks, first), np.add.reduceat(chunks, first) / count, np.minimum.reduceat(chunks, first)]), chunks, first

    def score(self, data: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Probabilities of the texts between the offsets in ``rows``."""
        _, _, pooled, doc = self._respond(*self._pad(data, rows), np.diff(rows))
        features, _, _ = self._features(pooled, doc)
        return 1 / (1 + np.exp(-(features @ self.weights + self.bias).astype(np.float64)))

    def _gradients(self, data: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        padded, begin = self._pad(data, rows)
        response, starts, pooled, doc = self._respond(padded, begin, np.diff(rows))
        features, chunks, first = self._features(pooled, doc)
        error = (1 / (1 + np.exp(-(features @ self.weights + self.bias))) - labels).astype(np.float32) / len(labels)
        n, f = len(doc), self.filters
        count = np.diff(np.append(first, n))
        high, mean, low = (self.weights[k * f : (k + 1) * f] for k in range(3))
        of_doc = error[doc][:, None]
        slope = of_doc * mean / count[doc][:, None] + of_doc * ((chunks == features[doc, :f]) * high + (chunks == features[doc, 2 * f :]) * low)
        slope *= 1 - chunks**2
        following = np.append(doc[1:] == doc[:-1], False)[:, None] & (np.roll(pooled, -1, axis=0) > pooled)
        half = np.where(following, 0, slope)
        half[1:] += np.where(following, slope, 0)[:-1]
        table = np.zeros_like(self.table)
        owner = np.searchsorted(starts, np.arange(len(response)), "right") - 1
        place, which = np.nonzero(response == pooled[owner])
        at = np.full((n, f), -1)
        at[owner[place], which] = place
        h, w = np.nonzero((at >= 0) & (half != 0))
        for k in range(self.width):
            np.add.at(table[k], (padded[at[h, w] + k], w), half[h, w])
        return [table, features.T @ error, np.array([error.sum()], dtype=np.float32)]

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 12, least_steps: int = 300, batch: int = 32, rate: float = 0.02, seed: int = 11) -> ByteNetwork:
        """Adam on the logistic loss; the rate falls to zero over the run. Few texts are gone through more often."""
        epochs = max(epochs, -(-least_steps * batch // len(texts)))
        rng = np.random.default_rng(seed)
        parameters = [self.table, self.weights, self.bias]
        first, second = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        steps, step = epochs * -(-len(texts) // batch), 0
        for _ in range(epochs):
            for chosen in np.array_split(rng.permutation(len(texts)), -(-len(texts) // batch)):
                part = [texts[i] for i in chosen]
                rows = np.cumsum([0, *map(len, part)])
                step += 1
                for p, g, m, v in zip(parameters, self._gradients(np.frombuffer(b"".join(part), np.uint8), rows, labels[chosen]), first, second, strict=True):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self


def fit_network(docs: DataFrame, labels: DataFrame, key: str, label: str, usable: Column, text: str = "text", most: int = 3000, most_bytes: int = 1 << 24) -> ByteNetwork:
    """Fit on ``most`` labelled rows at most, chosen by a hash of their key, and on about ``most_bytes`` of text.

    ``usable`` says which rows may be learned from. Rows without a label or
    key are left out. Without any labelled row the network is unfitted.
    """
    known = labels.where(F.col(label).isNotNull() & usable).select(key, F.col(label).alias("label"))
    chosen = known.orderBy(F.xxhash64(key), key).limit(most)
    rows = docs.select(key, F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(chosen), key).select(key, "text", "label")
    total = F.sum(F.octet_length("text"))
    size = rows.agg(total).first()[0] or 0
    share = min(1.0, most_bytes / max(1, size))
    rows = rows.where(F.pmod(F.xxhash64(key, F.lit("size")), F.lit(1 << 20)) <= int(share * (1 << 20))).orderBy(key).collect()
    network = ByteNetwork()
    return network.fit([r.text.encode() for r in rows], np.array([r.label for r in rows], dtype=np.float32)) if rows else network


def _scoring(network: ByteNetwork) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most_bytes=1 << 19):
                scores = network.score(*text_bytes(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(scores)], ["id", "score"])

    return score


def quality_scores(docs: DataFrame, network: ByteNetwork, key: str, text: str = "text") -> DataFrame:
    """Per row: ``key`` and ``score``, the probability of good quality. Null counts as empty, which has a score too."""
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return docs.mapInArrow(_scoring(network), f"id {docs.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", key)


def keep_good(docs: DataFrame, network: ByteNetwork, text: str = "text", least: float = 0.3) -> DataFrame:
    """The rows whose text scores ``least`` or more, with all their columns."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, most_bytes=1 << 19):
                yield part.filter(pa.array(network.score(*text_bytes(part.column(text))) >= least))

    return docs.mapInArrow(keep, docs.schema)


def held_out(key: str) -> Column:
    """Every fifth row, by a checksum of its key, is never learned from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def document_network(spark: SparkSession, docs: DataFrame, root: str) -> ByteNetwork:
    """The quality network as learned from the labelled documents that are not held out."""
    return fit_network(docs, spark.read.parquet(f"{root}/labels.parquet"), "doc_id", "quality", ~held_out("doc_id"))


def document_quality(spark: SparkSession, root: str, least: float = 0.3) -> DataFrame:
    """Quality score of every document, and whether it reaches ``least``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    scores = quality_scores(docs, document_network(spark, docs, root), "doc_id")
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
