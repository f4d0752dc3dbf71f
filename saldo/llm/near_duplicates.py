"""Near-duplicate texts: an exact Jaccard join on word shingles, as components.

Two texts link when their sets of word shingles have a Jaccard similarity of
at least ``percent`` per cent. The join lists no pairs of copies and no pairs
within a group that is already known to hang together, yet no link between
different texts is lost:

1. Texts with equal sets become one node.
2. *Adaptive multi-match prefixes.* A text's prefix is its smallest shingle
   hashes. Texts whose prefixes share ``m`` shingles or more are candidates,
   and the longer the prefix, the larger ``m`` has to be. The first prefix is
   short. A text whose estimated cost, the number of its prefix shingles that
   other texts hold too, stays below ``m`` has no partner and is done. Only
   the others pay for the longest prefix, the whole set, in which all shingles
   that a link needs must be shared.
3. What is left is ordered by rarity. Each text is compared with the leader of
   its family, the text that leads most of its prefix lists.
4. Within a family only the differences from the leader matter: two members
   that are not both linked to it can only link when they differ from it in a
   shared shingle. So a family of thousands of copies that each have an edit of
   their own gives next to no pairs.
5. Texts of different families meet on rare shingles, filtered by position,
   and are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from saldo.llm.words import SPACED, hashed_words, shingles, slices
from saldo.operators.components import connected_components
from saldo.storage import Workspace, stored

#: Matches that the first prefix asks for, in per cent of a text's shingles.
_FIRST_MATCHES = 5


def _share(percent: int, count: str) -> str:
    """SQL for ``percent`` per cent of a count, rounded up."""
    return f"(({percent} * {count} + 99) div 100)"


def _part(percent: int, count: np.ndarray) -> np.ndarray:
    return (percent * count + 99) // 100


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*values, np.zeros(0, np.uint64)]).view(np.int64))


def _set_ids(sets: list[np.ndarray]) -> pa.Array:
    return pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary())


def _text_sets(batch: pa.RecordBatch, width: int) -> list[np.ndarray]:
    words, first = hashed_words(batch.column("text"), SPACED)
    return [shingles(words[a:b], width) for a, b in zip(first[:-1], first[1:], strict=True)]


def _signing(width: int, percent: int, prefixes: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text: the size and id of its shingle set, and its first prefix where asked for."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = _text_sets(part, width)
                sizes = np.array([len(s) for s in sets], dtype=np.int64)
                columns = {"id": part.column("id"), "n": pa.array(sizes), "set_id": _set_ids(sets)}
                if prefixes:
                    length = sizes - _part(percent, sizes) + np.maximum(1, _part(_FIRST_MATCHES, sizes))
                    columns["prefix"] = _lists([s[:k] for s, k in zip(sets, length, strict=True)])
                yield pa.RecordBatch.from_pydict(columns)

    return sign


def _bits(set_ids: Column, size: int) -> Column:
    """A set's place in a bitmap of ``size`` bits."""
    return F.pmod(F.conv(F.hex(F.substring(set_ids, 1, 7)), 16, 10).cast("long"), F.lit(size))


def _bitmap(sets: DataFrame, most_bits: int = 1 << 28) -> np.ndarray:
    """A membership filter of the listed set ids: 32 MB at most, whatever their number.

    Beyond about ``most_bits`` sets it lets more and more others pass, which
    costs time and changes no result.
    """
    size = 1 << 16
    wanted = 16 * sets.count()
    while size < min(wanted, most_bits):
        size *= 2
    chunk = 1 << 16

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, places in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                bits = np.zeros(chunk, dtype=bool)
                bits[places.values.to_numpy()] = True
                yield pa.RecordBatch.from_pydict({"number": [number], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    places = sets.select(_bits(F.col("set_id"), size).alias("bit")).distinct()
    chunks = places.groupBy(F.expr(f"bit div {chunk}").alias("number")).agg(F.collect_list(F.expr(f"bit % {chunk}")).alias("places"))
    packed = dict(map(tuple, chunks.mapInArrow(pack, "number long, bits binary").collect()))
    return np.frombuffer(b"".join(packed.get(k, bytes(chunk // 8)) for k in range(size // chunk)), dtype=np.uint8)


def _expanding(width: int, bitmap: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The whole sets of the texts whose set is marked in the bitmap."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = _text_sets(part, width)
                ids = _set_ids(sets).to_pylist()
                bits = [int.from_bytes(i[:7]) % (8 * len(bitmap)) for i in ids]
                marked = [k for k, b in enumerate(bits) if bitmap[b >> 3] >> (b & 7) & 1]
                yield pa.RecordBatch.from_arrays([pa.array([ids[k] for k in marked], pa.binary()), _lists([sets[k] for k in marked])], ["set_id", "tokens"])

    return expand


def _row_sets(column: pa.ListArray) -> list[np.ndarray]:
    values, ends = column.values.to_numpy(), column.offsets.to_numpy()
    return [values[a:b].view(np.uint64) for a, b in zip(ends[:-1], ends[1:], strict=True)]


def _comparing(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare two sets: whether they link, and the shingles that only one of them has."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, deltas = [], []
            for a, b in zip(_row_sets(batch.column("tokens")), _row_sets(batch.column("other_tokens")), strict=True):
                delta = np.setxor1d(a, b, assume_unique=True)
                both = (len(a) + len(b) - len(delta)) // 2
                linked.append(100 * both >= percent * (both + len(delta)))
                deltas.append(delta if len(delta) <= both else delta[:0])
            close = [len(d) > 0 for d in deltas]
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("other"), batch.column("n"), pa.array(linked), pa.array(close), _lists(deltas)],
                ["node", "other", "n", "linked", "close", "delta"],
            )

    return compare


def _compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Fetch both sets of each pair ``(node, other)`` and compare them."""
    other = sets.select(F.col("node").alias("other"), F.col("tokens").alias("other_tokens"))
    return (
        pairs.join(sets, "node")
        .join(other, "other")
        .select("node", "other", "n", "tokens", "other_tokens")
        .mapInArrow(_comparing(percent), "node long, other long, n long, linked boolean, close boolean, delta array<long>")
    )


def _ranked(tokens: DataFrame, size: str, *within: str) -> DataFrame:
    """Shared tokens only, each with its position in its set when the rarest stand first.

    ``tokens`` has node, token and the set's size. Tokens that no other set
    holds come first in that order and leave the table.
    """
    counts = tokens.groupBy(*within, "token").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    own = W.partitionBy("node")
    return (
        tokens.join(counts, [*within, "token"])
        .withColumn("shared", F.count(F.lit(1)).over(own))
        .withColumn("at", F.col(size) - F.col("shared") + F.row_number().over(own.orderBy("held", "token")) - 1)
    )


def _pairs(rows: DataFrame, on: list[str], columns: list[str], condition: str) -> DataFrame:
    """Distinct pairs of sets that share a row's key and meet the condition on both rows."""
    a = rows.select(*on, *[F.col(c).alias(f"a_{c}") for c in columns])
    b = rows.select(*on, *[F.col(c).alias(f"b_{c}") for c in columns])
    meets = [a[k] == b[k] for k in on]
    joined = a.join(b, [*meets, F.expr(f"a_node < b_node and {condition}")])
    return joined.select(F.col("a_node").alias("node"), F.col("b_node").alias("other")).distinct()


def _set_components(docs: DataFrame, signed: str, width: int, percent: int, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``(set_id, component_id)`` of all texts with words; ``keep`` stores an intermediate table."""
    distinct = keep(
        docs.mapInArrow(_signing(width, percent, True), f"{signed}, prefix array<long>")
        .where("n > 0")
        .groupBy("set_id")
        .agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("prefix").alias("prefix"))
        .withColumn("node", F.monotonically_increasing_id()),
    )

    tokens = distinct.select("node", F.explode("prefix").alias("token"))
    held = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    cost = tokens.join(held, "token", "left_semi").groupBy("node").agg(F.count(F.lit(1)).alias("cost"))
    needed = F.expr(f"greatest(1, {_share(_FIRST_MATCHES, _share(percent, 'n'))})")
    going_on = keep(distinct.select("node", "set_id", "n").join(cost, "node").where(F.col("cost") >= needed).drop("cost"))

    expanded = docs.mapInArrow(_expanding(width, _bitmap(going_on)), "set_id binary, tokens array<long>")
    sets = keep(expanded.groupBy("set_id").agg(F.first("tokens").alias("tokens")).join(going_on, "set_id").select("node", "n", "tokens"))
    ranked = _ranked(sets.select("node", "n", F.explode("tokens").alias("token")), "n")
    rare = keep(
        ranked.where(f"shared >= {_share(percent, 'n')} and at <= n - {_share(percent, 'n')}").select("node", "n", "token", "at", "shared"), 
    )

    led = rare.groupBy("token").agg(F.min(F.struct((F.col("n") - F.col("shared")).alias("own"), "node")).alias("leader"))
    led = keep(led.select("token", F.col("leader.node").alias("other")))
    votes = rare.join(led, "token").groupBy("node", "other").agg(F.count(F.lit(1)).alias("votes"))
    leaders = votes.groupBy("node").agg(F.max(F.struct("votes", "other")).alias("best")).select("node", F.col("best.other").alias("other"))
    leaders = keep(leaders)
    near = keep(_compared(leaders.where("node != other"), sets, percent))

    families = leaders.join(near.where("close").select("node", F.col("other").alias("family")), "node", "left").select(
        "node", F.coalesce("family", "node").alias("family")
    )
    across = _pairs(
        rare.join(families, "node"),
        ["token"],
        ["node", "family", "n", "at"],
        f"a_family != b_family and 100 * least(a_n - a_at, b_n - b_at) >= {percent} * (a_n + b_n - least(a_n - a_at, b_n - b_at))",
    )
    deltas = near.where("close").select("node", F.col("other").alias("family"), "n", "linked", F.size("delta").cast("long").alias("s"), F.explode("delta").alias("token"))
    within = _pairs(
        _ranked(deltas, "s", "family"),
        ["family", "token"],
        ["node", "n", "linked", "s", "at"],
        "not (a_linked and b_linked) and "
        f"{100 + percent} * (a_s + b_s - 2 * least(a_s - a_at, b_s - b_at)) <= {100 - percent} * (a_n + b_n)",
    )
    links = near.where("linked").select("node", "other").union(_compared(across.union(within), sets, percent).where("linked").select("node", "other"))
    found = connected_components(links)

    by_set = distinct.join(found.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left").select(
        "set_id", "id", F.coalesce("component", "node").alias("component")
    )
    smallest = by_set.groupBy("component").agg(F.min("id").alias("component_id"))
    return by_set.join(smallest, "component").select("set_id", "component_id")


def shingle_components(docs: DataFrame, key: str, text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Per row: ``key``, ``n_shingles`` and ``component_id``.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A
    text's set holds its distinct runs of ``width`` words; a text with fewer
    words is one run. ``component_id`` is the smallest key that the row reaches
    by links, its own included. A text without words links with nothing. Every
    input row gives one row, repeated ones too. A row whose key is null has the
    component of equal texts, or null.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = f"id {docs.schema['id'].dataType.simpleString()}, n long, set_id binary"
    with Workspace(docs.sparkSession, "shingles") as work:
        by_set = stored(_set_components(docs, signed, width, percent, work.stored), "shingles")
    return (
        docs.mapInArrow(_signing(width, percent, False), signed)
        .join(by_set, "set_id", "left")
        .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
    )


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are at least 90% alike."""
    return shingle_components(spark.read.parquet(f"{root}/documents.parquet"), "doc_id", width=3, percent=90)
