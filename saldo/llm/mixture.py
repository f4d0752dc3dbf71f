"""Mixing sources to target weights, in fixed-length blocks.

The texts of a source, in a pseudorandom order, are one long row of words cut
into blocks of equal length. The mixture is written shard by shard: each shard
draws how many of its slots every source gets from a multinomial distribution.
A source's slots, counted over all shards, go through a pseudorandom
permutation of its blocks, anew for each pass over the source, so that no
block comes a second time before all others have come once. Slots and blocks
are then joined by block number.

Draws beyond a source's share are given back, and a last shard holds what other
sources are short of, so each source gets its share to within a block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from saldo.llm.words import scramble
from saldo.storage import stored

_SPACE = "\\x20\\x09-\\x0D"


def targets(sizes: list[int], weights: list[float], total: float, most_passes: float = 2.0) -> list[float]:
    """Share ``total`` by weight; what a source cannot hold in ``most_passes`` passes is shared among the others."""
    found: dict[int, float] = {}
    while True:
        free = [i for i in range(len(sizes)) if i not in found]
        left, weight = total - sum(found.values()), sum(weights[i] for i in free)
        share = {i: left * weights[i] / weight for i in free}
        full = {i: most_passes * sizes[i] for i in free if share[i] > most_passes * sizes[i]}
        if not full:
            return [(found | share)[i] for i in range(len(sizes))]
        found |= full


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where ``index`` goes in a pseudorandom permutation of ``range(size)`` chosen by ``key``.

    A four-round Feistel network over the next even power of two, repeated for
    results outside the range.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    key = scramble(key.astype(np.uint64) + np.uint64(1))
    out, open_ = index.astype(np.uint64), np.arange(len(index))
    while len(open_):
        h, m, k = half[open_], mask[open_], key[open_]
        left, right = out[open_] >> h, out[open_] & m
        for turn in range(4):
            left, right = right, left ^ (scramble(right + k + np.uint64(turn)) & m)
        out[open_] = (left << h) | right
        open_ = open_[out[open_] >= size[open_].astype(np.uint64)]
    return out.astype(np.int64)


def _drawing(share: np.ndarray, slots: int, total: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                drawn = np.random.default_rng([seed, shard]).multinomial(min(slots, total - shard * slots), share)
                source = np.flatnonzero(drawn)
                yield pa.RecordBatch.from_pydict({"shard": pa.array([shard] * len(source), pa.int64()), "s": pa.array(source), "drawn": pa.array(drawn[source])})

    return draw


def _placing(seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn each shard's run of a source's slots into block numbers."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, source, begin, count, blocks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for at in range(begin, begin + count, 1 << 16):
                    slot = np.arange(at, min(at + (1 << 16), begin + count))
                    turn = slot // blocks
                    block = permuted(slot % blocks, np.full(len(slot), blocks), turn * 1_000_003 + source * 7919 + seed)
                    same = pa.array(np.full(len(slot), shard)), pa.array(np.full(len(slot), source))
                    yield pa.RecordBatch.from_arrays([*same, pa.array(slot), pa.array(block), pa.array(turn)], ["shard", "s", "slot", "block", "pass"])

    return place


class Mixture:
    """A mixture of the documents of several sources.

    ``documents`` has one row per input row: ``row``, ``id``, ``s`` (number of
    its source), ``size`` in words, ``start`` in the source's row of words,
    ``source_size`` and ``target``. ``slots`` has the block of every slot.
    """

    def __init__(self, documents: DataFrame, slots: DataFrame, block_words: int):
        self.documents, self.slots, self.block_words = documents, slots, block_words

    def _blocks(self) -> Column:
        last = F.expr(f"(start + size - 1) div {self.block_words}")
        return F.sequence(F.expr(f"start div {self.block_words}"), last)

    def pieces(self) -> DataFrame:
        """Which words of which document every slot holds: ``shard``, ``s``, ``slot``, ``row``, ``id``, ``first_word``, ``words``."""
        cut = self.documents.where("size > 0").select("row", "id", "s", "start", "size", F.explode(self._blocks()).alias("block"))
        return self.slots.join(self._measured(cut), ["s", "block"]).select("shard", "s", "slot", "row", "id", "first_word", "words")

    def _measured(self, cut: DataFrame) -> DataFrame:
        first = F.greatest(F.lit(0), F.col("block") * self.block_words - F.col("start"))
        end = F.least(F.col("size"), (F.col("block") + 1) * self.block_words - F.col("start"))
        return cut.withColumn("first_word", first).withColumn("words", end - first).drop("start", "size")

    def texts(self, docs: DataFrame, key: str, text: str = "text") -> DataFrame:
        """The mixture itself: ``shard``, ``slot``, ``source``, ``doc_id``, ``first_word`` and the piece's ``text``.

        ``docs`` are the rows that were mixed. The pieces of a slot follow each
        other by ``first_word`` and document. A repeated key repeats its pieces.
        White space stays as it was: it goes with the word before it, or with
        the first word, so a document's pieces in order are its whole text.
        """
        texts = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"), "source")
        whole = self.documents.where("size > 0").select("id", "s", "start", "size")
        cut = texts.join(whole, texts.doc_id.eqNullSafe(whole.id)).select(
            "doc_id", "source", "s", "start", "size", F.split("text", f"(?<=[{_SPACE}])(?=[^{_SPACE}])", -1).alias("all_words"), self._blocks().alias("blocks"),
            F.col("text").rlike(f"^[{_SPACE}]").cast("int").alias("indent"),
        )

        def piece(block: Column) -> Column:
            first = F.greatest(F.lit(0), block * self.block_words - F.col("start")).cast("int")
            indent = F.col("indent")  # white space before the first word is an entry of its own
            begin, count = F.when(first > 0, first + indent).otherwise(0), self._length(block) + F.when(first > 0, 0).otherwise(indent)
            return F.struct(block.alias("block"), first.alias("first_word"), F.array_join(F.slice("all_words", begin + 1, count), "").alias("text"))

        cut = cut.select("doc_id", "source", "s", F.explode(F.transform("blocks", piece)).alias("p")).select("doc_id", "source", "s", "p.*")
        return self.slots.join(cut, ["s", "block"]).select("shard", "slot", "source", "doc_id", "first_word", "text")

    def _length(self, block: Column) -> Column:
        first = F.greatest(F.lit(0), block * self.block_words - F.col("start"))
        return (F.least(F.col("size"), (block + 1) * self.block_words - F.col("start")) - first).cast("int")


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), f"[{_SPACE}]+", -1), "")


def mix_sources(
    docs: DataFrame,
    key: str,
    source: str = "source",
    text: str = "text",
    weights: tuple[float, ...] = (3, 1, 2),
    total_share: float = 1.5,
    most_passes: int = 2,
    block_words: int = 64,
    seed: int = 17,
) -> Mixture:
    """Plan a mixture of ``total_share`` times all words.

    Sources, ordered by code point with null last, weigh ``weights`` in turn.
    A source gives ``most_passes`` times its words at most; what it cannot give
    is shared among the others. Words are runs of anything but ASCII white
    space; a null or empty text has none and is never drawn. One row per
    source passes through the driver.
    """
    spark = docs.sparkSession
    sized = stored(
        docs.select(F.col(key).alias("id"), F.col(source).alias("source"), F.size(_words(text)).cast("long").alias("size")).withColumn(
            "row", F.monotonically_increasing_id()
        ),
        "mixture",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).orderBy(F.asc_nulls_last("source")).collect()
    sizes = [r["size"] for r in sources]
    wanted = targets(sizes, [weights[i % len(weights)] for i in range(len(sources))], total_share * sum(sizes), most_passes) if sources else []
    blocks = [-(-n // block_words) for n in sizes]
    quotas = [int(t // n) * b + min(b, round(t % n / block_words)) if n else 0 for t, n, b in zip(wanted, sizes, blocks, strict=True)]

    plan = spark.createDataFrame(
        [(r["source"], i, n, float(t), b, q) for i, (r, n, t, b, q) in enumerate(zip(sources, sizes, wanted, blocks, quotas, strict=True))],
        f"name {docs.schema[source].dataType.simpleString()}, s long, source_size long, target double, blocks long, quota long",
    )
    groups = max(1, math.isqrt(sum(r["rows"] for r in sources)))
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("name"))).withColumn("part", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(groups)))
    before = W.partitionBy("s").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = placed.groupBy("s", "part").agg(F.sum("size").alias("held")).select("s", "part", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    within = W.partitionBy("s", "part").orderBy(F.xxhash64("id"), "id", "size", "row").rowsBetween(W.unboundedPreceding, -1)
    documents = (
        placed.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(parts, ["s", "part"])
        .select("row", "id", "s", "size", (F.col("offset") + F.col("inner")).alias("start"), "source_size", "target")
    )

    total = sum(quotas)
    slots = max(1 << 13, math.isqrt(total))
    share = np.array(quotas, dtype=float) / max(1, total)
    shards = -(-total // slots)
    drawn = spark.range(shards).mapInArrow(_drawing(share, slots, total, seed), "shard long, s long, drawn long")
    so_far = F.coalesce(F.sum("drawn").over(W.partitionBy("s").orderBy("shard").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    runs = drawn.withColumn("begin", so_far).join(plan, "s").withColumn("count", F.least("drawn", F.col("quota") - F.col("begin"))).where("count > 0")
    given = drawn.groupBy("s").agg(F.sum("drawn").alias("begin"))
    missing = plan.join(given, "s", "left").withColumn("begin", F.coalesce("begin", F.lit(0))).where("begin < quota")
    columns = ["shard", "s", "begin", "count", "blocks"]
    runs = runs.select(columns).union(missing.withColumns({"shard": F.lit(shards), "count": F.col("quota") - F.col("begin")}).select(columns))
    return Mixture(documents, runs.mapInArrow(_placing(seed), "shard long, s long, slot long, block long, pass long"), block_words)


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mixture takes, beside its source's size and target."""
    mixture = mix_sources(spark.read.parquet(f"{root}/documents.parquet"), "doc_id")
    taken = mixture.pieces().groupBy("row").agg(F.sum("words").alias("taken"))
    return mixture.documents.join(taken, "row", "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
