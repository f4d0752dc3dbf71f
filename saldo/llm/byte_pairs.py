"""Byte-pair encoding and decoding of whole texts in constant memory.

Encoding is a streaming transducer. A text is cut into words by the
tokenizer's own pattern, and each word becomes tokens by its merge list. What
comes later in a word can change tokens near its end only, and the merge list
itself tells how near: a token that ends at least ``lookahead`` bytes before
the last byte read is stable. So a word of any length is read piece by piece,
and stable tokens are emitted as it goes on.

Decoding is a state machine from bytes to text. It is fed the tokens' bytes
and keeps no more than an unfinished character.

Both give what the tokenizers library gives for byte-level models.
"""

from __future__ import annotations

import codecs
import functools
import heapq
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from saldo.llm.words import slices

_WINDOW = 1 << 16  # characters that are cut into words together
_PIECE = 1 << 12  # characters of a long word that are read together
_SHORT = 64  # characters of words whose tokens are remembered
_BASIC = "\uffff"  # end of the first plane; Python's search is slow where a class goes on beyond it
_LOOSE = 3  # words at a window's end that the next characters can change


def _alphabet() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary: printable bytes stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


_BYTES = _alphabet()


def _spelled(token: str) -> bytes:
    return bytes(map(_BYTES.__getitem__, token)) if all(c in _BYTES for c in token) else token.encode()


@functools.cache
def _runs(kind: str) -> list[str]:
    """The characters of a Unicode class in unbroken runs, by the tables of the tokenizers library.

    Planes beyond the first four hold no letters, digits or white space.
    """
    characters = "".join(chr(c) for c in range(0x40000) if not 0xD800 <= c < 0xE000)
    return [run for run, _ in Split(Regex(kind + "+"), "removed", invert=True).pre_tokenize_str(characters)]


def _word_pattern(last: str) -> str:
    """How byte-level models cut texts without characters beyond ``last``.

    Words are contractions, letters, digits or other characters, each with a
    space before, and white space.
    """
    letter, digit, space = ("".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in _runs(kind) if run[0] <= last) for kind in (r"\p{L}", r"\p{N}", r"\s"))
    return f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+|[{space}]+(?![^{space}])|[{space}]+"


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """How many bytes before the end of what has been read tokens can still change.

    What follows can move a token's right edge only by a merge across it. That
    merge takes away the token before the edge, which frees the edge on its
    left for a later merge, and so on. ``chain`` is the length of the longest
    such chain that ends with a merge of each left part; ``inner`` is the same
    for the tokens that a longer token begins with.
    """
    chain: dict[bytes, int] = {}
    inner: dict[bytes, int] = {}
    for left, right in merges:
        length = len(left) + max(chain.get(right, 0), inner.get(right, 0))
        chain[left] = max(chain.get(left, 0), length)
        inner[left + right] = max(chain[left], inner.get(left, 0))
    return max(chain.values(), default=0)


class _Remembered(dict):
    """Packed tokens of short words, filled as they come."""

    def __init__(self, encode: Callable[[str], bytes], most: int):
        super().__init__()
        self.encode, self.most = encode, most

    def __missing__(self, word: str) -> bytes:
        tokens = self.encode(word)
        if len(word) <= _SHORT:
            if len(self) >= self.most:
                self.clear()
            self[word] = tokens
        return tokens


class BytePairs:
    """Encoder and decoder of one byte-level model, given as the text of its file.

    ``patterns`` are its word patterns for texts of the first plane and for all.
    """

    def __init__(self, model: str, patterns: tuple[str, str], remembered: int = 400_000):
        model = json.loads(model)
        parts, cut = model["model"], model["pre_tokenizer"] or {}
        plain = not model["normalizer"] and not any(parts.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        added = model["added_tokens"]
        plain &= not any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added)
        if not plain or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut.get("use_regex", True):
            raise ValueError("not a plain byte-level model")
        ids = {_spelled(token): number for token, number in parts["vocab"].items()}
        self.single = [ids.get(bytes([b]), -1) for b in range(256)]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in parts["merges"]]
        merges = [(_spelled(left), _spelled(right)) for left, right in merges]
        known = {bytes([b]) for b in range(256)}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            if left not in known or right not in known or left + right in known:
                raise ValueError("the merge list has to build every token once, from earlier ones")
            known.add(left + right)
            self.merges[ids[left], ids[right]] = rank, ids[left + right]
        self.lookahead = sufficient_lookahead(merges)
        self.spelling = {number: token for token, number in ids.items()} | {t["id"]: _spelled(t["content"]) for t in added}
        self.added = {t["content"]: t["id"] for t in added}
        self.marks = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.basic, self.all = map(re.compile, patterns)
        self.beyond = re.compile(f"[^\0-{_BASIC}]")
        self.known = _Remembered(self._word, remembered)

    def merged(self, data: bytes) -> list[int]:
        """Tokens of some bytes that no token crosses: the earliest merge of the list goes first, the leftmost of equal ones."""
        tokens = [self.single[b] for b in data]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        merges = self.merges
        waiting = [(*merge, k, k + 1) for k, pair in enumerate(zip(tokens, tokens[1:])) if (merge := merges.get(pair))]
        heapq.heapify(waiting)
        while waiting:
            _, token, left, right = heapq.heappop(waiting)
            if after[left] != right or right == len(tokens) or merges.get((tokens[left], tokens[right]), (0, -1))[1] != token:
                continue  # one of the two has been merged since
            tokens[left], tokens[right] = token, -1
            further = after[left] = after[right]
            after[right] = -1
            if further < len(tokens):
                before[further] = left
                if merge := merges.get((token, tokens[further])):
                    heapq.heappush(waiting, (*merge, left, further))
            if (previous := before[left]) >= 0 and (merge := merges.get((tokens[previous], token))):
                heapq.heappush(waiting, (*merge, previous, left))
        return [t for t in tokens if t >= 0]

    def stream(self, pieces: Iterator[bytes]) -> Iterator[list[int]]:
        """Tokens of one word that comes in pieces, each as soon as nothing that follows can change it."""
        rest = b""
        for piece in pieces:
            rest += piece
            tokens = self.merged(rest)
            ends = np.cumsum([len(self.spelling[t]) for t in tokens])
            stable = int(np.searchsorted(ends, len(rest) - self.lookahead, "right"))
            if stable:
                yield tokens[:stable]
                rest = rest[ends[stable - 1] :]
        yield self.merged(rest)

    def _word(self, word: str, begin: int = 0, end: int | None = None) -> bytes:
        end = len(word) if end is None else end
        if end - begin <= _PIECE:
            return array("I", self.merged(word[begin:end].encode())).tobytes()
        pieces = (word[k : min(k + _PIECE, end)].encode() for k in range(begin, end, _PIECE))
        return b"".join(array("I", tokens).tobytes() for tokens in self.stream(pieces))

    def _plain(self, text: str, pattern: re.Pattern, at: int, end: int) -> Iterator[bytes]:
        while at < end:
            until = min(at + _WINDOW, end)
            words = pattern.findall(text, at, until)
            if until < end:
                loose = words[-_LOOSE:]
                del words[-_LOOSE:]
                until -= sum(map(len, loose))
                if not words:  # a word longer than the window
                    until = pattern.match(text, at, end).end()
                    yield self._word(text, at, until)
            yield b"".join(map(self.known.__getitem__, words))
            at = until

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        pattern = self.all if self.beyond.search(text) else self.basic
        found, at = [], 0
        for mark in self.marks.finditer(text):
            found += self._plain(text, pattern, at, mark.start())
            found.append(self.added[mark[0]].to_bytes(4, "little"))
            at = mark.end()
        return b"".join([*found, *self._plain(text, pattern, at, len(text))])

    def decode(self, ids: bytes) -> str:
        """The tokens' text. Bytes that are no UTF-8 become U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        tokens, text = np.frombuffer(ids, dtype="<u4"), []
        for at in range(0, len(tokens), _WINDOW):
            text.append(machine.decode(b"".join(map(self.spelling.__getitem__, tokens[at : at + _WINDOW].tolist()))))
        return "".join([*text, machine.decode(b"", final=True)])


@functools.lru_cache(maxsize=1)
def _opened(model: str, patterns: tuple[str, str]) -> BytePairs:
    """One model per Python worker, kept with the words it remembers."""
    return BytePairs(model, patterns)


def _applying(model_file: str, method: str, source: str, target: str, kind: pa.DataType) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    with open(model_file, encoding="utf-8") as file:
        model = file.read()
    patterns = _word_pattern(_BASIC), _word_pattern("\U0010ffff")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one = getattr(_opened(model, patterns), method)
        for batch in batches:
            for part in slices(batch, source):
                found = pa.array([one(value.as_py()) for value in part.column(source)], kind)
                yield part.append_column(target, found)

    return apply


def encoded(docs: DataFrame, key: str, model_file: str, text: str = "text") -> DataFrame:
    """Per row: ``key``, ``text`` and ``token_ids``, little-endian unsigned 32-bit integers.

    ``model_file`` is a byte-level model of the tokenizers library that the
    driver can read. No special tokens are added; where a text holds one's
    string, it is that token. Null counts as the empty text, which has no
    tokens. Every row gives one row, repeated ones too.
    """
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    encode = _applying(model_file, "encode", "text", "token_ids", pa.binary())
    rows = rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, text string, token_ids binary")
    return rows.select(F.col("id").alias(key), F.col("text").alias(text), "token_ids")


def decoded(tokens: DataFrame, key: str, model_file: str, token_ids: str = "token_ids") -> DataFrame:
    """Per row: ``key``, ``token_ids`` and the ``text`` they stand for. Null counts as no tokens."""
    rows = tokens.select(F.col(key).alias("id"), F.coalesce(F.col(token_ids), F.lit(b"")).alias("token_ids"))
    decode = _applying(model_file, "decode", "token_ids", "text", pa.string())
    rows = rows.mapInArrow(decode, f"id {rows.schema['id'].dataType.simpleString()}, token_ids binary, text string")
    return rows.select(F.col("id").alias(key), F.col("token_ids").alias(token_ids), "text")


def document_round_trips(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them.

    ``tokenizers`` is the folder of tokenizer files, by default the one that
    TOKENIZER_DIR names.
    """
    model_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    back = decoded(encoded(docs, "doc_id", model_file), "doc_id", model_file)
    return back.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
