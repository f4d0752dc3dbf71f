"""Benchmark passages in a corpus, found through a positional inverted index.

The corpus is indexed once: each segment of a few megabytes of text keeps, for
every term, the sorted positions at which it stands, and is one row of a
stored table. A search takes the benchmark in blocks. For each phrase it goes
through the terms from the rarest in the corpus to the most common, shifts
each term's positions back by the term's place in the phrase, and intersects
them; the positions that remain are exact matches. Where only the rarest terms
of an item stand near their places, the item is a proximity match.

Segments are independent, so nothing is shuffled but the matches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.words import ALPHANUMERIC, hashed_words, slices
from saldo.storage import Workspace, stored

_SEGMENT = "segment string, ids array<{key}>, first binary, terms binary, lists binary, positions binary"


def _indexing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words, first = hashed_words(part.column("text"), ALPHANUMERIC)
            order = np.argsort(words, kind="stable").astype(np.int32)
            terms, lists = np.unique(words[order], return_index=True)
            blobs = [first.astype(np.int32), terms, np.append(lists, len(words)).astype(np.int32), order]
            ids = pa.ListArray.from_arrays(pa.array([0, part.num_rows], pa.int32()), part.column("id"))
            yield pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().hex]), ids, *(pa.array([x.tobytes()], pa.binary()) for x in blobs)],
                ["segment", "ids", "first", "terms", "lists", "positions"],
            )


def text_index(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The positional index of all texts, one row per segment. Store it before searching."""
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return docs.mapInArrow(_indexing, _SEGMENT.format(key=docs.schema["id"].dataType.simpleString()))


class Segment:
    """The postings of one segment, with the lists of the terms a search asks for."""

    def __init__(self, batch: pa.RecordBatch, row: int, wanted: np.ndarray):
        def blob(name: str, kind: type) -> np.ndarray:
            return np.frombuffer(batch.column(name)[row].as_py(), dtype=kind)

        terms, lists = blob("terms", np.uint64), blob("lists", np.int32).astype(np.int64)
        at = np.minimum(np.searchsorted(terms, wanted), max(0, len(terms) - 1))
        found = terms[at] == wanted if len(terms) else np.zeros(len(wanted), bool)
        self.start = np.where(found, lists[at], 0)
        self.count = np.where(found, lists[np.minimum(at + 1, len(lists) - 1)] - lists[at], 0)
        if "positions" in batch.schema.names:
            self.positions, self.first = blob("positions", np.int32), blob("first", np.int32)

    def occurrences(self, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All positions of several terms, with the index of the term in ``term`` that each belongs to."""
        counts = self.count[term]
        own = np.repeat(np.arange(len(term)), counts)
        step = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
        return own, self.positions[self.start[term][own] + step].astype(np.int64)

    def keys(self, used: np.ndarray) -> np.ndarray:
        """Sorted (term, position) keys of the terms in ``used``."""
        own, positions = self.occurrences(used)
        return (used[own] << 32) + positions


def _near(keys: np.ndarray, term: np.ndarray, position: np.ndarray, slop: int) -> np.ndarray:
    """Whether each term stands within ``slop`` words of a position."""
    low = (term << 32) + np.maximum(0, position - slop)
    at = np.searchsorted(keys, low)
    return (at < len(keys)) & (keys[np.minimum(at, len(keys) - 1)] <= (term << 32) + position + slop) if len(keys) else np.zeros(len(term), bool)


class Phrases:
    """Benchmark items as numbered terms, with their windows."""

    def __init__(self, items: list[str | None], texts: list[str | None], window: int):
        words, first = hashed_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.terms, self.words = np.unique(words, return_inverse=True)
        lengths = np.diff(first)
        self.items = items
        self.first, self.lengths = first[:-1], lengths
        sizes = np.minimum(lengths, window)
        counts = np.where(lengths > 0, lengths - sizes + 1, 0)
        self.item = np.repeat(np.arange(len(items)), counts)
        self.begin = first[:-1][self.item] + np.arange(len(self.item)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.size = sizes[self.item]

    def rarest_first(self, begin: np.ndarray, size: np.ndarray, df: np.ndarray, most: int) -> np.ndarray:
        """Offsets of each phrase's terms from the rarest on; -1 where there are fewer."""
        offsets = np.arange(most)
        inside = offsets < size[:, None]
        cost = np.where(inside, df[self.words[np.minimum(begin[:, None] + offsets, len(self.words) - 1)]], np.iinfo(np.int64).max)
        order = np.argsort(cost, axis=1, kind="stable")
        return np.where(np.take_along_axis(inside, order, 1), order, -1)


def _counting(terms: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            for row in range(batch.num_rows):
                total += Segment(batch, row, terms).count
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["term", "held"])

    return count


def _searching(phrases: Phrases, df: np.ndarray, window: int, slop: int, rare: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    exact_order = phrases.rarest_first(phrases.begin, phrases.size, df, window)
    longest = int(phrases.lengths.max(initial=1))
    near_order = phrases.rarest_first(phrases.first, phrases.lengths, df, longest)[:, :rare]

    def matches(segment: Segment, begin: np.ndarray, size: np.ndarray, order: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
        """Phrases and the positions at which they begin."""
        terms = phrases.words[np.maximum(0, begin[:, None] + order)]
        whole = np.flatnonzero(((segment.count[terms] > 0) | (order < 0)).all(axis=1) & (size > 0))
        if not len(whole):
            return whole, whole
        own, at = segment.occurrences(terms[whole, 0])
        phrase = whole[own]
        at = at - order[phrase, 0]
        keys = segment.keys(np.unique(terms[whole, 1:][order[whole, 1:] >= 0]))
        row = np.searchsorted(segment.first, at, "right") - 1
        fits = (at >= 0) & (row >= 0) & (row < len(segment.first) - 1)
        fits &= at + size[phrase] <= segment.first[np.minimum(row + 1, len(segment.first) - 1)] + slop
        phrase, at = phrase[fits], at[fits]
        for k in range(1, order.shape[1]):
            if not len(phrase):
                break
            good = (order[phrase, k] < 0) | _near(keys, terms[phrase, k], at + order[phrase, k], slop)
            phrase, at = phrase[good], at[good]
        return phrase, at

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                segment = Segment(batch, n, phrases.terms)
                first, rows = segment.first, len(segment.first) - 1
                phrase, at = matches(segment, phrases.begin, phrases.size, exact_order, 0)
                edge = np.zeros(first[-1] + 1, dtype=np.int64)
                np.add.at(edge, at, 1)
                np.add.at(edge, at + phrases.size[phrase], -1)
                hit = np.flatnonzero(np.cumsum(edge) > 0)
                doc = np.searchsorted(first, hit, "right") - 1
                hits = np.split((hit - first[doc]).astype(np.int32), np.searchsorted(doc, np.arange(1, rows)))

                def listed(found: np.ndarray, at: np.ndarray, first: np.ndarray = first, rows: int = rows) -> list[list[str]]:
                    out: list[list[str]] = [[] for _ in range(rows)]
                    for d, i in np.unique(np.stack([np.searchsorted(first, at, "right") - 1, found], 1), axis=0) if len(found) else ():
                        out[d].append(phrases.items[i])
                    return out

                exact = listed(phrases.item[phrase], at)
                near = listed(*matches(segment, phrases.first, phrases.lengths, near_order, slop))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([batch.column("segment")[n].as_py()] * rows),
                        pa.array(np.arange(rows)),
                        batch.column("ids")[n].values,
                        pa.array(np.diff(first).astype(np.int64)),
                        pa.array(hits, pa.list_(pa.int32())),
                        pa.array(exact, pa.list_(pa.string())),
                        pa.array(near, pa.list_(pa.string())),
                    ],
                    ["segment", "row", "id", "n_words", "hits", "items", "near_items"],
                )

    return search


def find_passages(
    docs: DataFrame, key: str, items: DataFrame, item_key: str, text: str = "text", window: int = 10, slop: int = 3, rare: int = 4, block: int = 5000
) -> DataFrame:
    """Per row of ``docs``: ``key``, ``n_words``, ``hits``, ``items`` and ``near_items``.

    ``hits`` holds the places of words inside an occurrence of ``window``
    consecutive words of an item (of the whole item where it is shorter),
    ``items`` the distinct keys, as text, of the items with such occurrences.
    ``near_items`` are the items whose ``rare`` rarest terms all stand within
    ``slop`` words of their places, which also finds passages with small edits.
    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z lower-cased. A null or empty text has no words. An item
    without a key can be hit but is not named. The items are searched for in
    blocks of about ``block``.
    """
    with Workspace(docs.sparkSession, "text_index") as work:
        return stored(search(work.stored(text_index(docs, key, text)), items, item_key, window, slop, rare, block), "passages").withColumnRenamed("id", key)


def search(index: DataFrame, items: DataFrame, item_key: str, window: int = 10, slop: int = 3, rare: int = 4, block: int = 5000) -> DataFrame:
    """Search a stored index; see :func:`find_passages`. The key is called ``id``."""
    items = items.select(F.col(item_key).cast("string").alias("item"), F.col("text"))
    blocks = max(1, -(-items.count() // block))
    found = None
    for number in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == number).collect()
        phrases = Phrases([r.item for r in rows], [r.text for r in rows], window)
        df = np.zeros(len(phrases.terms) + 1, dtype=np.int64)
        for r in index.select("terms", "lists").mapInArrow(_counting(phrases.terms), "term long, held long").groupBy("term").sum("held").collect():
            df[r[0]] = r[1]
        schema = f"segment string, row long, id {index.schema['ids'].dataType.elementType.simpleString()}, n_words long, hits array<int>, items array<string>, near_items array<string>"
        part = index.mapInArrow(_searching(phrases, df, window, slop, rare), schema)
        found = part if found is None else found.union(part)

    def merged(name: str) -> F.Column:
        return F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)

    if blocks > 1:
        found = found.groupBy("segment", "row").agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"), merged("hits"), merged("items"), merged("near_items"))
    return found.select("id", "n_words", "hits", F.array_sort(F.array_distinct("items")).alias("items"), "near_items")


def contamination(docs: DataFrame, key: str, items: DataFrame, item_key: str) -> DataFrame:
    """How much of each text stands in a benchmark, with a digest of the items found."""
    return find_passages(docs, key, items, item_key).select(
        key,
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages of ten words in every document."""
    return contamination(spark.read.parquet(f"{root}/documents.parquet"), "doc_id", spark.read.parquet(f"{root}/benchmark.parquet"), "item_id")
