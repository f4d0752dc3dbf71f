"""Probability of texts under a logistic mix of context predictors.

A text is a stream of lower-cased words, each followed by a space, and an end
mark. Every byte is spelled as a few binary decisions, fewer for common
letters. Hashed contexts (the last one to four bytes, which reach into the words
before, and the word so far) each predict the next decision from counts over
the whole training corpus. The
predictions are combined by weights that a gate selects, the number of contexts
that have been seen, and the weights are refined as the text goes on. The sum
over all decisions is the text's length in bits.

Beside it stands the plain word model with add-one counts. Common words are
looked up in a table that every task holds; its size is bounded. Rare words are
joined with the stored counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.words import SPACED, hashed_words, scramble, slices, text_bytes
from saldo.storage import stored

_SPACE, _END = 32, 10
_CONTEXTS = 5
_SLOTS = 1 << 20
_BLOCK = 1 << 14  # slots of one context that are summed together
_AT_ONCE = 1 << 15  # bytes whose decisions are worked on together: few enough for the processor's cache
_HEAD = 4  # bytes at a word's start whose contexts reach into the words before
_TURN = 16  # words before a text's weights are first refined; later turns grow with what has been read
_LONGEST_TURN = 1 << 13
_RATE, _MOST = 0.02, 0.25  # how far a refinement goes: with the root of the decisions it learns from, up to a limit
#: Weights that a text begins with, from the shortest context to the word so far.
_START = np.array([0.0, 0.2, 0.3, 0.3, 0.3], dtype=np.float32)

#: Bytes from the most common on; the others follow in numeric order.
_COMMON = b" etaonirshdlucmpfgbvywkxjqz.,\n"


def _codes() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decisions that spell each byte: their number, the tree nodes they are taken at, and their outcomes.

    Bytes come in groups of 4, 4, 8, 16 and so on; a byte is spelled by its
    group in unary, then by its place in the group.
    """
    order = [*_COMMON, *(b for b in range(256) if b not in _COMMON)]
    length, nodes, bits = np.zeros(256, np.int64), np.zeros((256, 16), np.int64), np.zeros((256, 16), np.int8)
    for rank, byte in enumerate(order):
        group = max(0, rank.bit_length() - 2)
        width = max(2, group + 1)
        base = 0 if group == 0 else 1 << width
        steps = [(g, int(g < group)) for g in range(min(group, 5) + 1)] + ([(6, 0)] if group == 6 else [])
        place = rank - base
        for k in range(width):
            steps.append((8 + ((group << 7) | (1 << k) | (place >> (width - k))), place >> (width - 1 - k) & 1))
        length[byte] = len(steps)
        nodes[byte, : len(steps)], bits[byte, : len(steps)] = zip(*steps, strict=True)
    return length, nodes, bits


_LENGTH, _NODES, _BITS = _codes()
_NODE_KEYS = _NODES.astype(np.uint32) * np.uint32(0xDE82EF95)


def _ramp(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def stream(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of all texts, where their words and end marks begin, and where each text begins."""
    data, rows = text_bytes(texts)
    lengths = np.diff(rows)
    symbols = np.zeros(len(data) + 2 * len(lengths), dtype=np.uint8)
    symbols[np.arange(len(data)) + np.repeat(2 * np.arange(len(lengths)), lengths)] = SPACED[data]
    letter = symbols != 0
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    ends = rows[1:] + 2 * np.arange(1, len(lengths) + 1) - 1
    symbols[~letter] = _SPACE
    symbols[ends] = _END
    kept[ends] = True
    symbols = symbols[kept]
    after = np.flatnonzero(np.append(True, (symbols[:-1] == _SPACE) | (symbols[:-1] == _END))) if len(symbols) else np.zeros(0, np.int64)
    first = np.append(0, np.flatnonzero(symbols == _END) + 1)
    return symbols, after, first


def _heads(symbols: np.ndarray, starts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The first four bytes of every word, and in the upper half the four before them in its text, the nearest lowest."""
    begin = np.repeat(first[:-1], np.diff(np.searchsorted(starts, first)))
    lengths = np.diff(np.append(starts, len(symbols)))
    heads = np.zeros(len(starts), dtype=np.uint64)
    for k in range(_HEAD):
        inside, before = np.flatnonzero(lengths > k), np.flatnonzero(starts - begin > k)
        heads[inside] |= symbols[starts[inside] + k].astype(np.uint64) << np.uint64(8 * k)
        heads[before] |= symbols[starts[before] - k - 1].astype(np.uint64) << np.uint64(32 + 8 * k)
    return heads


def _spelled_heads(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of some heads, where each begins in them, and the bytes before each."""
    letters = np.stack([(heads >> np.uint64(8 * k)).astype(np.uint8) for k in range(_HEAD)], axis=1)
    lengths = np.count_nonzero(letters, axis=1)
    return letters[letters != 0], np.cumsum(lengths) - lengths, heads >> np.uint64(32)


def decisions(symbols: np.ndarray, starts: np.ndarray, lead: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each decision its symbol, its outcome and the slot that each context has for it.

    ``lead`` has the four bytes before each word. Without it, the decisions
    that need them, those on a word's first four bytes, are left out.
    """
    lengths = np.diff(np.append(starts, len(symbols)))
    place, word = _ramp(lengths), np.repeat(np.arange(len(starts)), lengths)
    context = np.zeros((_CONTEXTS, len(symbols)), dtype=np.uint64)
    past = np.full(len(symbols), 1, dtype=np.uint64)
    for k in range(1, _CONTEXTS):
        before = np.zeros(len(symbols), dtype=np.uint64)
        before[k:] = symbols[:-k]
        if lead is not None:
            early = np.flatnonzero(place < k)
            before[early] = (lead[word[early]] >> (8 * (k - 1 - place[early])).astype(np.uint64)) & np.uint64(255)
        past = past * np.uint64(0x2545F4914F6CDD1D) + before + np.uint64(k)
        context[k - 1] = past
    powers = np.cumprod(np.full(int(place.max(initial=0)) + 2, 0x9E3779B97F4A7C15, dtype=np.uint64))
    total = np.cumsum((symbols.astype(np.uint64) + np.uint64(1)) * powers[place])
    before = np.append(np.uint64(0), total)[:-1]
    context[_CONTEXTS - 1] = before - before[starts][word] + place.astype(np.uint64)
    context = (scramble(context) >> np.uint64(32)).astype(np.uint32)
    counts = _LENGTH[symbols] if lead is not None else np.where(place < _HEAD, 0, _LENGTH[symbols])
    own = np.repeat(np.arange(len(symbols)), counts)
    step = _ramp(counts)
    place = symbols.take(own).astype(np.intp) * 16 + step
    node = _NODE_KEYS.take(place)
    slots = np.empty((_CONTEXTS, len(own)), dtype=np.int64)
    for k in range(_CONTEXTS):
        slots[k] = (context[k].take(own) + node) >> np.uint32(12)
    return own, _BITS.take(place), slots


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word of a slice of texts once: its hash, its spelling with the space or end mark behind it, and its count."""
    for batch in batches:
        for part in slices(batch):
            symbols, starts, _ = stream(part.column("text"))
            words, example, count = np.unique(_hashes(part.column("text")), return_index=True, return_counts=True)
            lengths = np.diff(np.append(starts, len(symbols)))[example]
            spelled = symbols[np.repeat(starts[example], lengths) + _ramp(lengths)]
            ends = np.cumsum(np.append(0, lengths)).astype(np.int32)
            spelled = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(spelled)])
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), spelled, pa.array(count)], ["word", "spelled", "held"])


def _hashes(texts: pa.Array) -> np.ndarray:
    """The hashed words of all texts, with 0 for the end mark of each."""
    words, first = hashed_words(texts, SPACED)
    return np.insert(words, first[1:], 0)


def _words_to_count(batch: pa.RecordBatch) -> Iterator[tuple]:
    for part in slices(batch, "spelled", most_bytes=_AT_ONCE):
        symbols, starts = text_bytes(part.column("spelled"))
        yield symbols, starts[:-1], None, part.column("held").to_numpy()


def _heads_to_count(batch: pa.RecordBatch) -> Iterator[tuple]:
    listed, size = [], 0
    for part in slices(batch):
        listed.append(np.unique(_heads(*stream(part.column("text"))), return_counts=True))
        size += len(listed[-1][0])
        if size > 1 << 20:
            yield from _merged_heads(listed)
            listed, size = [], 0
    if listed:
        yield from _merged_heads(listed)


def _merged_heads(listed: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple]:
    """Each head of several lists once, with its total count."""
    heads, place = np.unique(np.concatenate([heads for heads, _ in listed]), return_inverse=True)
    held = np.bincount(place, weights=np.concatenate([held for _, held in listed]), minlength=len(heads)).astype(np.int64)
    for a in range(0, len(heads), _AT_ONCE // _HEAD):
        yield *_spelled_heads(heads[a : a + _AT_ONCE // _HEAD]), held[a : a + _AT_ONCE // _HEAD]


def _counting(listed: Callable[[pa.RecordBatch], Iterator[tuple]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each slot of each context saw either outcome, over all words or heads of the task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((_CONTEXTS, 2 * _SLOTS), dtype=np.int64)
        for batch in batches:
            for symbols, starts, lead, held in listed(batch):
                own, bits, slots = decisions(symbols, starts, lead)
                weight = np.repeat(held, np.diff(np.append(starts, len(symbols))))[own]
                for k in range(_CONTEXTS):
                    np.add.at(table[k], 2 * slots[k] + bits, weight)
        blocks = table.reshape(-1, 2 * _BLOCK)
        for k in np.flatnonzero(blocks.any(axis=1)):
            yield pa.RecordBatch.from_pydict({"block": pa.array([k], pa.int64()), "counts": pa.array([blocks[k].tobytes()], pa.binary())})

    return count


def _total(group: pa.Table) -> np.ndarray:
    total = np.zeros(2 * _BLOCK, dtype=np.int64)
    for counts in group.column("counts"):
        total += np.frombuffer(counts.as_py(), dtype=np.int64)
    return total


def _summing(group: pa.Table) -> pa.Table:
    return pa.table({"block": group.column("block")[:1], "counts": pa.array([_total(group).tobytes()], pa.binary())})


def _predicting(group: pa.Table) -> pa.Table:
    no, yes = _total(group).reshape(-1, 2).T
    hints = np.clip(np.round(16 * np.log((yes + 0.05) / (no + 0.05))), -127, 127).astype(np.int8)
    return pa.table({"block": group.column("block")[:1], "hints": pa.array([hints.tobytes()], pa.binary())})


def fit_contexts(words: DataFrame, texts: DataFrame) -> np.ndarray:
    """What each context's slots predict, in steps of 1/16 on the logistic scale; 0 where nothing was seen.

    From its fifth byte on, a word's contexts lie within it, so the distinct
    words with their counts (``spelled`` and ``held``) say all that the corpus
    says. The bytes before that are counted over the ``texts`` themselves.
    """
    schema = "block long, counts binary"
    counts = words.select("spelled", "held").mapInArrow(_counting(_words_to_count), schema)
    counts = counts.union(texts.select("text").mapInArrow(_counting(_heads_to_count), schema)).withColumn("part", F.spark_partition_id())
    groups = max(1, math.isqrt(words.rdd.getNumPartitions() + texts.rdd.getNumPartitions()))
    some = counts.groupBy("block", F.pmod("part", F.lit(groups))).applyInArrow(lambda g: _summing(g.select(["block", "counts"])), schema)
    table = np.zeros((_CONTEXTS * _SLOTS // _BLOCK, _BLOCK), dtype=np.int8)
    for block, hints in some.groupBy("block").applyInArrow(_predicting, "block long, hints binary").toLocalIterator():
        table[block] = np.frombuffer(hints, dtype=np.int8)
    return table.reshape(_CONTEXTS, _SLOTS)


def _hints(table: np.ndarray, symbols: np.ndarray, starts: np.ndarray, lead: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """What the contexts say at the ``decisions`` of some words, and the number of decisions of each word.

    A decision is eight bytes: a hint of each context, positive towards the
    true outcome, and the gate, the number of contexts that have been seen.
    """
    ends = np.append(starts, len(symbols))
    found, counts, a = [], [], 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] + _AT_ONCE, "right")) - 1)
        own, true, slots = decisions(symbols[ends[a] : ends[b]], ends[a:b] - ends[a], None if lead is None else lead[a:b])
        hints = np.zeros((len(true), 8), dtype=np.int8)
        towards = 2 * true - 1
        for k in range(_CONTEXTS):
            hint = table[k].take(slots[k])
            hints[:, k] = hint * towards
            hints[:, _CONTEXTS] += hint != 0
        found.append(hints.view(np.int64)[:, 0])
        counts.append(np.diff(np.searchsorted(own, ends[a : b + 1] - ends[a])))
        a = b
    return np.concatenate([*found, np.zeros(0, np.int64)]), np.concatenate([*counts, np.zeros(0, np.int64)])


class Hints:
    """What the contexts say about the words that a task has met lately, so that each is looked up once.

    Two lists are kept, one of heads (a word's first four bytes with those
    before them) and one of the rests of words. Beyond ``most`` decisions both
    start anew; that only costs time.
    """

    def __init__(self, table: np.ndarray, most: int = 3 << 22):
        self._table, self._most = table, most
        self._forget()

    def _forget(self) -> None:
        self.decisions, self._used = np.empty(1 << 20, dtype=np.int64), 0
        self._listed = [(np.zeros(0, dtype=np.uint64), np.zeros((0, 2), dtype=np.int64))] * 2

    def _find(self, which: int, keys: np.ndarray, spell: Callable[[np.ndarray], tuple]) -> np.ndarray:
        """Where the decisions of each of the sorted ``keys`` begin, and their number. ``spell`` gives the bytes of some keys."""
        listed, places = self._listed[which]
        at = np.searchsorted(listed, keys)
        new = np.append(listed, np.uint64(0))[at] != keys
        new |= at == len(listed)
        found, counts = _hints(self._table, *spell(np.flatnonzero(new)))
        begin = self._used + np.cumsum(counts) - counts
        if self._used + len(found) > len(self.decisions):
            self.decisions = np.append(self.decisions[: self._used], np.empty(self._used + 2 * len(found), dtype=np.int64))
        self.decisions[self._used : self._used + len(found)] = found
        self._used += len(found)
        places = np.insert(places, at[new], np.stack([begin, counts], axis=1), axis=0)
        self._listed[which] = np.insert(listed, at[new], keys[new]), places
        return places.take(at + np.cumsum(new) - new, axis=0)

    def of(self, symbols: np.ndarray, starts: np.ndarray, first: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word of a ``stream`` the rows of its head and its rest in the second result: where their decisions begin, and their number."""
        if self._used > self._most:
            self._forget()
        lengths = np.diff(np.append(starts, len(symbols)))
        words, example, word = np.unique(words, return_index=True, return_inverse=True)
        heads, head = np.unique(_heads(symbols, starts, first), return_inverse=True)

        def rests(some: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            some = example[some]
            return symbols[np.repeat(starts[some], lengths[some]) + _ramp(lengths[some])], np.cumsum(lengths[some]) - lengths[some]

        places = [self._find(0, heads, lambda some: _spelled_heads(heads[some])), self._find(1, words, rests)]
        return np.stack([head, len(heads) + word], axis=1), np.concatenate(places)


def bits_per_text(texts: pa.Array, words: np.ndarray, known: Hints) -> np.ndarray:
    """Length of each text in bits under the mixed predictors; ``words`` are its hashed words and end marks.

    What the contexts predict is looked up once for each distinct head and
    rest of a word; only the mixing runs over the texts as they stand. Texts of
    a block take their turns together, each with weights of its own.
    """
    symbols, starts, first = stream(texts)
    parts, places = known.of(symbols, starts, first, words)
    begin, counts = places.T.copy()
    hints = known.decisions
    first = np.searchsorted(starts, first)
    total, a = np.zeros(len(texts)), 0
    while a < len(texts):
        b = max(a + 1, int(np.searchsorted(first, first[a] + _AT_ONCE, "right")) - 1)
        total[a:b] = _mixed(hints, begin, counts, parts[first[a] : first[b]], first[a : b + 1] - first[a])
        a = b
    return total / math.log(2)


def _mixed(hints: np.ndarray, begin: np.ndarray, counts: np.ndarray, parts: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Length in nats of some texts, whose words begin at ``first``; ``parts`` says where each word's hints are."""
    gates = _CONTEXTS + 1
    weights = np.empty((_CONTEXTS, len(first) - 1, gates), dtype=np.float32)
    weights[:] = _START[:, None, None] / 16
    total = np.zeros(len(first) - 1)
    live, done = np.arange(len(first) - 1), 0
    while len(live):
        turn = min(max(_TURN, done // 4), _LONGEST_TURN)
        taken = np.minimum(first[live + 1] - first[live] - done, turn)
        now = parts[np.repeat(first[live] + done, taken) + _ramp(taken)].ravel()
        steps = counts.take(now)
        ends = np.cumsum(steps)
        seen = hints.take(np.repeat(begin.take(now) - ends + steps, steps) + np.arange(ends[-1])).view(np.int8).reshape(-1, 8)
        text_begin = np.append(0, ends)[2 * (np.cumsum(taken) - taken)]
        per_text = np.diff(np.append(text_begin, len(seen)))
        gate = np.ascontiguousarray(seen[:, _CONTEXTS])
        cell = np.repeat(gates * np.arange(len(live)), per_text)
        cell += gate
        seen = np.ascontiguousarray(seen[:, :_CONTEXTS].T).astype(np.float32)
        own = weights[:, live].reshape(_CONTEXTS, -1)
        odds = np.zeros(len(cell), dtype=np.float32)  # against the true outcome
        for k in range(_CONTEXTS):
            odds -= seen[k] * own[k].take(cell)
        odds = np.exp(np.minimum(odds, 80))
        total[live] += np.add.reduceat(np.log(1 + odds), text_begin, dtype=np.float64)

        # Every decision pulls at the weights of its gate. Most have seen all contexts; those are summed text by text.
        partly = np.flatnonzero(gate != _CONTEXTS)
        cell = cell.take(partly)
        learned = np.bincount(cell, minlength=own.shape[1])
        learned[_CONTEXTS::gates] = per_text - learned.reshape(-1, gates).sum(axis=1)
        learned = np.maximum(1, learned)
        rate = np.minimum(_RATE * np.sqrt(learned), _MOST) / learned / 256
        seen *= odds / (1 + odds)
        for k in range(_CONTEXTS):
            pull = np.bincount(cell, weights=seen[k].take(partly), minlength=own.shape[1])
            seen[k, partly] = 0
            pull[_CONTEXTS::gates] = np.add.reduceat(seen[k], text_begin)
            own[k] += rate * pull
        weights[:, live] = own.reshape(_CONTEXTS, -1, gates)
        done += turn
        live = live[first[live + 1] - first[live] > done]
    return total


def _scoring(table: np.ndarray, words: np.ndarray, counts: np.ndarray, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text: tokens, those among the common words, their log10(count + 1), the other words, and the bits."""
    logs = np.log10(counts + 1.0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_hints = Hints(table)
        for batch in batches:
            for part in slices(batch, most_bytes=1 << 21):
                hashes, first = hashed_words(part.column("text"), SPACED)
                bits = bits_per_text(part.column("text"), np.insert(hashes, first[1:], 0), known_hints)
                hashes = hashes.view(np.int64)
                at = np.minimum(np.searchsorted(words, hashes), max(0, len(words) - 1))
                known = words[at] == hashes if len(words) else np.zeros(len(hashes), bool)
                text = np.repeat(np.arange(part.num_rows), np.diff(first))
                rare = np.concatenate([[0], np.cumsum(~known)])[first].astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "id": part.column("id"),
                        "n_tokens": pa.array(np.diff(first) + 1),
                        "n_common": pa.array(np.bincount(text[known], minlength=part.num_rows) + int(end > 0)),
                        "logs": pa.array(np.bincount(text[known], weights=logs[at[known]], minlength=part.num_rows) + math.log10(end + 1)),
                        "rare": pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~known])),
                        "bits": pa.array(bits),
                    }
                )

    return score


def _common_words(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent words and their counts, ``most`` at the very most, sorted by hash."""
    sizes = counts.groupBy(F.floor(F.log2("held") * 4).alias("size")).count().orderBy(F.desc("size")).collect()
    least, listed = 0.0, 0
    for size, number in sizes:
        listed += number
        if listed > most:
            least = (size + 1) / 4
            break
    found = counts.where(F.floor(F.log2("held") * 4) >= int(least * 4)).toArrow()
    words, held = (found.column(c).to_numpy() for c in ("word", "held"))
    order = np.argsort(words)
    return words[order], held[order]


def text_probabilities(docs: DataFrame, key: str, training: Column, text: str = "text", common: int = 1 << 19) -> DataFrame:
    """Per row: ``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    Tokens are the words, runs of anything but ASCII white space with A-Z
    lower-cased, and one end mark per text. The model learns from all rows
    that ``training`` selects. ``base_score`` adds log10((c + 1) / (N + V + 1))
    over the tokens, with the token's count, the number of tokens and the
    number of distinct ones in the training rows. ``score`` is the mixed
    model's log10 probability of the same tokens. Null counts as empty: the
    end mark alone. ``common`` bounds the word table that each task holds.
    """
    docs = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learned = docs.where("training").select("text")
    words = learned.mapInArrow(_count_words, "word long, spelled binary, held long")
    counts = stored(words.groupBy("word", "spelled").agg(F.sum("held").alias("held")), "language_model")
    end = F.coalesce(F.sum(F.when(F.col("word") == 0, F.col("held"))), F.lit(0))
    total, distinct, end = counts.agg(F.coalesce(F.sum("held"), F.lit(0)), F.count(F.lit(1)), end).first()

    schema = f"id {docs.schema['id'].dataType.simpleString()}, n_tokens long, n_common long, logs double, rare array<long>, bits double"
    scored = docs.select("id", "text").mapInArrow(_scoring(fit_contexts(counts, learned), *_common_words(counts, common), end), schema)
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "language_model")
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count(F.lit(1)).alias("times"))
    rare = rare.join(counts, "word").groupBy("row").agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("held") + 1)).alias("rare_logs"))
    return (
        scored.drop("rare")
        .join(rare, "row", "left")
        .select(
            F.col("id").alias(key),
            "n_tokens",
            (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
            (-F.col("bits") * math.log10(2)).alias("score"),
        )
    )


def document_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document; one in seven, by a checksum of its id, is never learned from."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = text_probabilities(docs, "doc_id", ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
