"""The best documents for each item of a query set, ranked by the terms they share.

A document is a vector of impacts, one for each of its terms that any item
asks for, and an item a vector of weights; the score is their product. The
vectors stay in the partitions of their documents, where they are ordered by
length and cut into buckets:

1. The longest vectors of all are searched first. Each item's k-th best score
   among them is a lower bound of what its final results have to reach.
2. A bucket whose longest vector could not reach an item's bound, by the
   inequality of Cauchy and Schwarz, is skipped for that item.
3. Inside a bucket, an item's most frequent terms are set aside as long as
   their largest impacts together stay below the bound. Only documents with
   one of the other terms are looked at, and of these only those that could
   still reach the bound.
4. What survives is scored in whole numbers. The bound rises with the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from saldo.llm.words import ALPHANUMERIC, hashed_words, slices
from saldo.storage import Workspace, stored

_BLOCK = 1 << 22  # characters of items that are searched together
_BUCKET = 1 << 20  # terms of the documents in one bucket
_FIRST = 1 << 13  # longest vectors that give the first bounds, about
_SLACK = 1 + 1e-9  # keeps rounding from making a bound too small


def _blocks(items: DataFrame) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of the items, in blocks of bounded size."""
    ids, texts, size = [], [], 0
    for item, text in items.toLocalIterator():
        ids.append(item)
        texts.append(text)
        size += len(text)
        if size > _BLOCK:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _counting(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: its number of terms, and which of the vocabulary it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(1, len(vocabulary))
        for batch in batches:
            for part in slices(batch):
                words, first = hashed_words(part.column("text"), ALPHANUMERIC)
                place = np.minimum(np.searchsorted(vocabulary, words), size - 1)
                known = vocabulary[place] == words if len(vocabulary) else np.zeros(len(words), bool)
                document = np.repeat(np.arange(part.num_rows), np.diff(first))
                held, times = np.unique(document[known] * size + place[known], return_counts=True)
                ends = pa.array(np.searchsorted(held, np.arange(part.num_rows + 1) * size).astype(np.int32))
                terms, times = pa.array((held % size).astype(np.int32)), pa.array(times.astype(np.int32))
                columns = [part.column("id"), pa.array(np.diff(first)), pa.ListArray.from_arrays(ends, terms), pa.ListArray.from_arrays(ends, times)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "times"])

    return count


def _weighing(documents: int, words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each document's impacts, saturating with a term's frequency and smaller in long documents, and the vector's length."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("times")
            ends, times = lists.offsets.to_numpy().astype(np.int64), lists.flatten().to_numpy().astype(np.int64)
            middle = 100 - 90 + 90 * batch.column("n").to_numpy() * documents // words
            impacts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(middle, np.diff(ends)))
            length = np.sqrt(np.add.reduceat(impacts.astype(float) ** 2, ends[:-1] - ends[0])) if len(times) else np.zeros(batch.num_rows)
            impacts = pa.ListArray.from_arrays(pa.array((ends - ends[0]).astype(np.int32)), pa.array(impacts.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(length), batch.column("terms"), impacts], ["id", "length", "terms", "impacts"])

    return weigh


class _Bucket:
    """Documents of similar length, with the impacts of each term side by side."""

    def __init__(self, batch: pa.RecordBatch, vocabulary: int):
        lists = batch.column("terms")
        terms = lists.flatten().to_numpy()
        order = np.argsort(terms, kind="stable")
        self.ids, self.lengths = batch.column("id"), batch.column("length").to_numpy()
        self.documents = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())[order]
        self.impacts = batch.column("impacts").flatten().to_numpy()[order].astype(np.int64)
        self.begin = np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.most = np.zeros(vocabulary, dtype=np.int64)
        held = np.flatnonzero(np.diff(self.begin))
        self.most[held] = np.maximum.reduceat(self.impacts, self.begin[held]) if len(held) else 0
        by_id = pc.sort_indices(self.ids, null_placement="at_start").to_numpy()
        self.rank = np.empty(len(by_id), dtype=np.int64)
        self.rank[by_id] = np.arange(len(by_id))

    def search(self, terms: np.ndarray, weights: np.ndarray, bound: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``bound`` or more, and their scores."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if np.linalg.norm(weights) * self.lengths.max() * _SLACK < bound:
            return none
        held = self.begin[terms + 1] - self.begin[terms]
        order = np.argsort(-held, kind="stable")[: np.count_nonzero(held)]
        terms, weights = terms[order], weights[order]
        together = np.cumsum(weights * self.most[terms])
        aside = int(np.searchsorted(together, bound))
        if aside == len(terms):
            return none
        scores = np.zeros(len(self.lengths), dtype=np.int64)
        for term, weight in zip(terms[aside:], weights[aside:], strict=True):
            own = slice(self.begin[term], self.begin[term + 1])
            scores[self.documents[own]] += weight * self.impacts[own]
        found = np.flatnonzero(scores)
        if aside:
            rest = np.minimum(together[aside - 1], np.linalg.norm(weights[:aside]) * self.lengths[found] * _SLACK)
            found = found[scores[found] + rest >= bound]
        scores = scores[found]
        for term, weight in zip(terms[:aside], weights[:aside], strict=True):
            own = self.documents[self.begin[term] : self.begin[term + 1]]
            place = np.minimum(np.searchsorted(own, found), len(own) - 1)
            scores += np.where(own[place] == found, weight * self.impacts[self.begin[term] + place], 0)
        reached = scores >= bound
        return found[reached], scores[reached]


def _buckets(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of documents with about ``_BUCKET`` terms each, one document at least."""
    ends = np.cumsum(batch.column("terms").value_lengths().to_numpy())
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + _BUCKET, "right")))
        yield batch.slice(at, end - at)
        at = end


def _searching(queries: list[tuple], vocabulary: int, most: int, bounds: list[int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The task's ``most`` best documents for each item, from vectors that come in falling length."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in queries]
        least = list(bounds)
        kind = pa.null()
        for batch in batches:
            kind = batch.schema.field("id").type
            for bucket in (_Bucket(part, vocabulary) for part in _buckets(batch)):
                for k, (terms, weights) in enumerate(queries):
                    found, scores = bucket.search(terms, weights, least[k])
                    if not len(found):
                        continue
                    order = np.lexsort((bucket.rank[found], -scores))[:most]
                    more = zip(scores[order].tolist(), bucket.ids.take(pa.array(found[order])).to_pylist(), strict=True)
                    best[k] = sorted(best[k] + [(-score, one is not None, one) for score, one in more])[:most]
                    if len(best[k]) == most:
                        least[k] = -best[k][-1][0]
        places = np.repeat(np.arange(len(queries)), list(map(len, best)))
        scores, documents = [-row[0] for rows in best for row in rows], [row[2] for rows in best for row in rows]
        if len(places):
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(scores), pa.array(documents, kind)], ["place", "score", "id"])

    return search


def _ranked(docs: DataFrame, texts: list[str], most: int) -> DataFrame:
    """``place`` in the block, ``rank``, ``id`` and ``score`` of the best documents for a block of items, stored."""
    id_type = docs.schema["id"].dataType.simpleString()
    words, first = hashed_words(pa.array(texts), ALPHANUMERIC)
    vocabulary = np.unique(words)
    queries = [np.searchsorted(vocabulary, np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)]
    with Workspace(docs.sparkSession, "ranked_search") as work:
        counted = work.stored(docs.mapInArrow(_counting(vocabulary), f"id {id_type}, n long, terms array<int>, times array<int>"))
        documents, length = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("held")).toArrow()
        weights = np.zeros(len(vocabulary), dtype=np.int64)
        for term, number in zip(*(held.column(c).to_pylist() for c in ("term", "held")), strict=True):
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * number + 1)))
        queries = [(own[weights[own] > 0], weights[own[weights[own] > 0]]) for own in queries]

        schema = f"id {id_type}, length double, terms array<int>, impacts array<int>"
        vectors = counted.where(F.size("terms") > 0).mapInArrow(_weighing(documents, length), schema)
        vectors = work.stored(vectors.sortWithinPartitions(F.desc("length")))
        order = W.partitionBy("place").orderBy(F.desc("score"), F.asc_nulls_first("id"))

        def best(rows: DataFrame, bounds: list[int]) -> DataFrame:
            found = rows.mapInArrow(_searching(queries, len(vocabulary), most, bounds), f"place long, score long, id {id_type}")
            return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

        bounds = [1] * len(queries)
        share = max(0.0, 1 - _FIRST / max(1, documents))
        long = vectors.agg(F.percentile_approx("length", share)).first()[0] or 0.0
        for place, score in best(vectors.where(F.col("length") >= long), bounds).where(F.col("rank") == most).select("place", "score").collect():
            bounds[place] = score
        return stored(best(vectors, bounds), "ranked_search")


def best_documents(docs: DataFrame, key: str, items: DataFrame, item_key: str, text: str = "text", item_text: str = "text", most: int = 10) -> DataFrame:
    """Per item its ``most`` best documents: ``item_key``, ``rank`` from 1, ``key`` and ``score``.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, with
    A-Z lower-cased. Over the item's distinct terms, the score adds up the
    term's weight, which falls with the number of documents that hold it, times
    its impact in the document, all in whole numbers. Only scores above 0
    count; of equal scores, the smaller key comes first.

    Rows with the same item key are one item with the terms of all of them. An
    item without terms, or whose terms no document holds, has no rows. Null
    texts have no terms. Repeated documents are ranked one by one.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    items = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).groupBy("item").agg(F.array_join(F.collect_set("text"), "\n"))
    spark = docs.sparkSession
    asked = items.schema["item"].dataType.simpleString()
    found = spark.createDataFrame([], f"item {asked}, rank int, id {docs.schema['id'].dataType.simpleString()}, score long")
    for ids, texts in _blocks(items):
        named = spark.createDataFrame(list(enumerate(ids)), f"place long, item {asked}")
        found = found.union(_ranked(docs, texts, most).join(F.broadcast(named), "place").select("item", "rank", "id", "score"))
    return found.select(F.col("item").alias(item_key), "rank", F.col("id").alias(key), "score")


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return best_documents(spark.read.parquet(f"{root}/documents.parquet"), "doc_id", spark.read.parquet(f"{root}/benchmark.parquet"), "item_id")
