"""Hashed words of Arrow text columns, for tasks that work on whole batches.

The words of a batch are hashed together with array operations, without a
Python object per word. Two different words share a 64-bit hash with a chance
of about one in 10^19.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93  # odd, so it has an inverse modulo 2**64
_PIECE = 1 << 19


def _letters(separators: list[int]) -> np.ndarray:
    """Byte map that lower-cases A-Z and turns separators into 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[separators] = 0
    return table


#: Words are runs of anything but ASCII white space. A zero byte counts as a letter of its own (255 never occurs in UTF-8).
SPACED = _letters([32, *range(9, 14)])
SPACED[0] = 255
#: Words are runs of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = _letters([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])

_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[0] = 0


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(1, dtype=np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), 2**64))])
    return out[:count]


_UP: dict[str, np.ndarray] = {}


def _tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_UP.get("up", ())) < length:
        size = max(_PIECE, length)
        _UP.update(up=_powers(_BASE, size), down=_powers(pow(_BASE, -1, 2**64), size))
    return _UP["up"], _UP["down"]


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each row's start in them, with the end last. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hashed_words(texts: pa.Array, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each row's first word, with the total last."""
    data, rows = text_bytes(texts)
    hashes, counts, at = [], np.zeros(len(rows), dtype=np.int64), 0
    while at < len(data):
        end = min(len(data), at + _PIECE)
        while end < len(data):  # a piece ends where no word goes on
            row = rows[np.searchsorted(rows, end, "right") - 1]
            gaps = np.flatnonzero(letters[data[max(at, row) : end]] == 0)
            if row > at or len(gaps):
                end = int(max(row, max(at, row) + gaps[-1] + 1 if len(gaps) else 0))
                break
            end = min(len(data), end + _PIECE)
        piece = letters[data[at:end]]
        inside = piece != 0
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        own = rows[np.searchsorted(rows, at) : np.searchsorted(rows, end)] - at
        first[own] = inside[own]
        starts = np.flatnonzero(first)
        if len(starts):
            up, down = _tables(len(piece))
            values = _VALUES[piece]
            values *= up[: len(piece)]
            hashes.append(scramble(np.add.reduceat(values, starts) * down[starts]))
            counts += np.searchsorted(starts, np.clip(rows - at, 0, len(piece)))
        at = end
    return (np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)), counts


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``width`` words; a shorter text is one run, no words give none."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        total = total * _GOLDEN + words[k : k + len(total)]
    return np.unique(scramble(total + np.uint64(width)))


def slices(batch: pa.RecordBatch, column: str = "text", most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most_bytes`` of text each, one row at least."""
    sizes = text_bytes(batch.column(column))[1][1:]
    at = 0
    while at < batch.num_rows:
        done = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, done + most_bytes, "right")))
        yield batch.slice(at, end - at)
        at = end
