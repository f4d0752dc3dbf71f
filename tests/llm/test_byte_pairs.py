"""Byte-pair tokens and decoded texts against the tokenizers library. All texts here are invented."""

from __future__ import annotations

import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from saldo.llm import byte_pairs
from saldo.llm.byte_pairs import BytePairs, decoded, document_round_trips, encoded, sufficient_lookahead
from tests.conftest import data_dir

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

TEXTS = [
    None,
    "",
    " ",
    "   two  spaces   before\n\n\n  and\tafter  \r\n ",
    "it's we'll they've I'm he'd you're 'tis 's 'S",
    "x" * 70_000 + " " + "ab1" * 30_000,
    "-" * 9_000 + "=" * 5_000,
    " " * 200_000 + "end",
    "neighbourhoods " * 9_000,
    "don't " * 30_000,
    "naïve Straße Ωμέγα 数字とかな 한국어 ไทย १२३ ½ Ⅷ 🙂🙃 𝔘𝔫𝔦 𐐷 \U000323af",
    "\x1c\x1d\x1e\x1f\x85\xa0\u2028\u3000\u200b\ufeff\x00",
    "a<|endoftext|>b<|endoftext|><|endoftext|> c <|endoftex",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(MODEL)


@pytest.fixture(scope="module")
def own():
    with open(MODEL, encoding="utf-8") as file:
        return BytePairs(file.read(), (byte_pairs._word_pattern("\uffff"), byte_pairs._word_pattern("\U0010ffff")))


def test_texts_as_the_library_does(spark, library):
    rows = spark.createDataFrame(list(enumerate(TEXTS)) + [(None, "no key"), (3, TEXTS[3])], "text_id int, text string")
    found = decoded(encoded(rows, "text_id", MODEL), "text_id", MODEL).collect()
    assert sorted(repr(r.text_id) for r in found) == sorted(repr(r.text_id) for r in rows.collect())
    for row in found:
        text = "no key" if row.text_id is None else TEXTS[row.text_id] or ""
        assert array("I", row.token_ids).tolist() == library.encode(text, add_special_tokens=False).ids, row.text_id
        assert row.text == text


def test_delivered_documents(spark, library):
    from hashlib import sha256

    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(data_dir("odd/documents.parquet")).collect()}
    found = document_round_trips(spark, data_dir("odd")).collect()
    assert len(found) == spark.read.parquet(data_dir("odd/documents.parquet")).count()
    for row in found:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        assert row[1:] == (len(ids), sha256(array("I", ids).tobytes()).hexdigest(), sha256(text.encode()).hexdigest())


def test_random_tokens_decode_as_the_library_does(own, library):
    """Most of these token lists are no valid text, with characters cut off anywhere."""
    rng = random.Random(3)
    for _ in range(300):
        ids = [rng.choice([rng.randrange(256), rng.randrange(50257)]) for _ in range(rng.randrange(1, 60))]
        assert own.decode(array("I", ids).tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_pieces_give_the_tokens_of_the_whole_word(own):
    rng = random.Random(4)
    alphabets = ["ab", "aeionrst", "-=_*", "0123456789"]
    for _ in range(200):
        word = "".join(rng.choices(rng.choice(alphabets), k=rng.randrange(1, 1500))).encode()
        step = rng.randrange(1, 200)
        pieces = [word[k : k + step] for k in range(0, len(word), step)]
        assert [t for tokens in own.stream(iter(pieces)) for t in tokens] == own.merged(word)


def test_lookahead_of_small_merge_lists():
    """Against all continuations of all short words over two letters."""
    from itertools import product

    def merged(word, merges):
        tokens = [bytes([b]) for b in word]
        for left, right in merges:
            k = 0
            while k < len(tokens) - 1:
                if (tokens[k], tokens[k + 1]) == (left, right):
                    tokens[k : k + 2] = [left + right]
                k += 1
        return tokens

    rng = random.Random(5)
    words = ["".join(w).encode() for n in range(1, 9) for w in product("ab", repeat=n)]
    for _ in range(25):
        tokens, merges = [b"a", b"b"], []
        while len(merges) < 5:
            pair = rng.choice(tokens), rng.choice(tokens)
            if b"".join(pair) not in tokens:
                merges.append(pair)
                tokens.append(b"".join(pair))
        lookahead = sufficient_lookahead(merges)
        found = {w: merged(w, merges) for w in words}
        for word in words:
            for cut in range(1, len(word)):
                end, whole = 0, found[word]
                for k, token in enumerate(found[word[:cut]]):
                    end += len(token)
                    if end <= cut - lookahead:
                        assert whole[k] == token


def test_models_of_another_kind_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        BytePairs(file.read(), (".", "."))
