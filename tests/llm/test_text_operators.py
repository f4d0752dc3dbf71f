"""Text operators against brute-force versions. All texts, addresses and numbers are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from saldo.llm import decontamination, exact_duplicates, language_model, languages, licences, mixture, personal_data, quality, token_counts
from saldo.llm.words import ALPHANUMERIC, SPACED, hashed_words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TEXTS = [
    None, "", "  ", "One two\tthree", "one two  three", "One two three", "Héllo wörld", "a b", "x" * 5000,
    "Released under the MIT License. " * 3, " ".join(f"w{i}" for i in range(3000)), "the quick brown fox jumps over the lazy dog again today",
]


@pytest.fixture()
def docs(spark):
    """Odd texts, with a repeated row, and columns named like those that the operators use inside."""
    rows = [(i, t, "s", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, source string, id long").repartition(3)


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


@pytest.mark.parametrize(("letters", "pattern"), [(SPACED, r"[^\x20\x09-\x0D]+"), (ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")])
def test_hashed_words_follow_the_pattern(letters, pattern):
    texts = [*TEXTS, "ab ab", "long " * 300_000, "ab"]
    hashes, first = hashed_words(pa.array(texts, pa.string()), letters)
    words = [re.findall(pattern, (t or "").translate(LOWER)) for t in texts]
    assert np.diff(first).tolist() == [len(w) for w in words]
    flat = [w for ws in words for w in ws]
    assert len(set(zip(flat, hashes.tolist(), strict=True))) == len(set(flat)) == len(set(hashes.tolist()))


@pytest.mark.parametrize("hash_bits", [64, 1])
def test_exact_duplicates_survive_collisions(spark, docs, scratch, hash_bits):
    got = sorted(map(tuple, exact_duplicates.exact_duplicates(docs, "doc_id", f"{scratch}/index", capacity=2, hash_bits=hash_bits).collect()))
    texts = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in [*enumerate(TEXTS), (3, TEXTS[3])]]
    groups = collections.defaultdict(list)
    for i, t in texts:
        groups[t].append(i)
    expected = [(i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in texts]
    assert got == sorted(expected)


@pytest.mark.parametrize("block", [5000, 1])
def test_passages(spark, docs, block):
    items = [("b", "w7 w8 w9 w10 w11 w12 w13 w14 w15 w16 w17"), ("a", "BROWN fox"), ("c", None), ("d", "not there"), ("b", "w7 w8 w9 w10 w11 w12 w13 w14 w15 w16 w17")]
    found = by_id(decontamination.find_passages(docs, "doc_id", spark.createDataFrame(items, "item string, text string"), "item", block=block))
    assert found[10][0] == 3000 and found[10][1] == list(range(7, 18)) and found[10][2] == ["b"]
    assert found[11][1:3] == ([2, 3], ["a"])
    assert all(found[i][1:3] == ([], []) for i in range(10)) and found[0][0] == 0


def test_token_counts_reuse_the_cache(spark, docs, scratch):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole = sentencepiece.SentencePieceProcessor(model_file=model)
    expected = {i: len(whole.encode(t or "")) for i, t in enumerate(TEXTS)}
    for _ in range(2):
        counts = token_counts.token_counts(docs, "doc_id", model, f"{scratch}/cache")
        assert counts.count() == len(TEXTS) + 1
        assert {i: r[1] for i, r in by_id(counts).items()} == expected
        assert spark.read.parquet(f"{scratch}/cache").count() == len({t or "" for t in TEXTS})


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("mail ann [at] site (dot) example (dot) com now", "ann [at] site (dot) example (dot) com"),
        ("ann at site dot org", "ann at site dot org"),
        ("x jоhn@exаmple.com", "jоhn@exаmple.com"),
        ("plus one two one two five five five oh one two three", "plus one two one two five five five oh one two three"),
        ("look at the dot here, one two three", None),
        ("host 192 dot 168 dot 10 dot 1 is up", "192 dot 168 dot 10 dot 1"),
        ("at one nine two dot one six eight dot one dot one now", "one nine two dot one six eight dot one dot one"),
        ("ann at mail dot it", "ann at mail dot it"),
        ("ann at post dot mail dot nl, please", "ann at post dot mail dot nl"),
        ("ring +44 20 seven nine four six oh nine", "+44 20 seven nine four six oh nine"),
        ("a dot in the sky, version three dot two, 300 dot 1 dot 1 dot 1", None),
    ],
)
def test_disguised_identifiers_are_reported_in_place(text, found):
    spans = [s for kind in personal_data.disguised(text, personal_data.identifiers(text)).values() for s in kind]
    assert [text[a:b] for a, b in spans] == ([found] if found else [])


def test_licences(spark, docs):
    found = by_id(licences.licence_notices(docs, "doc_id"))
    assert [p.label for p in found[9][1]] == ["mit"] * 3 and found[9][3] == 1.0
    assert found[0] == (0, [], [], 0.0) and found[10][0] == 3000


def test_mixture_keeps_targets_and_passes(spark):
    rows = [(i, " ".join(["w"] * (i % 90)), [None, "a", "b", "b", "b"][i % 5]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    mixed = mixture.mix_sources(docs, "doc_id", block_words=16)
    taken = by_id(mixed.pieces().groupBy("id").sum("words"))
    size = {i: len(t.split()) for i, t, _ in rows}
    assert all(n[0] <= 2 * size[i] for i, n in taken.items())
    for source, target in {(r.s, r.target) for r in mixed.documents.collect()}:
        ids = [r.id for r in mixed.documents.where(f"s = {source}").collect()]
        assert abs(sum(taken.get(i, (0,))[0] for i in ids) - target) <= 32
    texts = mixed.texts(docs, "doc_id").collect()
    assert sum(len(r.text.split()) for r in texts) == sum(n[0] for n in taken.values())
    n = np.full(777, 777)
    assert sorted(mixture.permuted(np.arange(777), n, n)) == list(range(777))


def test_mixture_keeps_white_space(spark):
    rows = [(1, "  def f(x):\n\treturn x\n\n\nf(1)  f(2)\r\n"), (2, "one\n\ntwo"), (3, " \n "), (4, "\tx"), (5, None)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    pieces = collections.defaultdict(dict)
    for r in mixture.mix_sources(docs, "doc_id", block_words=2, total_share=2.0).texts(docs, "doc_id").collect():
        pieces[r.doc_id][r.first_word] = r.text
    assert {i: "".join(t for _, t in sorted(p.items())) for i, p in pieces.items()} == {i: t for i, t in rows if t and t.strip()}


def test_word_model_and_mixed_model(spark, docs):
    from pyspark.sql import functions as F

    got = by_id(language_model.text_probabilities(docs, "doc_id", F.col("doc_id") % 2 == 1, common=4))
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), None] for i, t in enumerate(TEXTS)}
    count = collections.Counter(w for i in [*range(1, len(TEXTS), 2), 3] for w in words[i])
    total = sum(count.values())
    for i, tokens in words.items():
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in tokens)
        assert got[i][:3] == (len(tokens), sum(count[w] > 0 for w in tokens), total)
        assert got[i][3] == pytest.approx(base) and -math.inf < got[i][4] < 0


def test_word_order_counts(spark):
    from pyspark.sql import functions as F

    rng = np.random.default_rng(3)
    pairs = ["salt sea", "warm wind", "tall tree", "grey goat", "blue bird"]
    rows = [(i, " ".join(rng.choice(pairs, 40))) for i in range(60)]
    words = rows[0][1].split()
    rows += [(100, " ".join(words)), (101, " ".join(rng.permutation(words)))]
    got = by_id(language_model.text_probabilities(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", F.col("doc_id") < 100))
    assert got[100][3] == pytest.approx(got[101][3])
    assert got[100][4] > 0.8 * got[101][4]


def test_quality_network_learns_and_scores_whole_texts():
    rng = np.random.default_rng(1)
    good = [" ".join(rng.choice(["the", "of", "river", "house", "green"], 80)) for _ in range(80)]
    bad = [g[:300] + " $$$ !!! ### " * 4 + g[300:] for g in good]
    network = quality.ByteNetwork().fit([t.encode() for t in good + bad], np.array([1.0] * 80 + [0.0] * 80, np.float32))
    late = good[0] * 40 + " $$$ !!! ### " * 4
    texts = [good[0], late, ""]
    data = "".join(texts).encode()
    scores = network.score(np.frombuffer(data, np.uint8), np.cumsum([0, *map(len, texts)]))
    assert scores[0] > 0.5 > scores[1] and 0 <= scores[2] <= 1


def test_page_language_uses_markup_and_host_where_text_is_missing(spark):
    labelled = spark.createDataFrame([("the house of the river and the tree", "en"), ("das haus und der fluss und der baum", "de"), (None, "de"), ("x", None)], "text string, lang string")
    names, table = languages.fit_languages(labelled)
    german = '<html lang="de"><p>der baum und das haus und der fluss</p>'
    rows = [(i, "http://a.example.de/x", german) for i in range(9)] + [(9, "http://a.example.de/y", '<html lang="de">'), (10, None, None)]
    rows += [(11, None, f"<!-- {'x ' * 2000} -->\n{german}")]
    rows += [(20 + i, "http://b.example.com/", '<html lang="en">the tree and the house of the river') for i in range(9)]
    found = by_id(languages.page_languages(spark.createDataFrame(rows, "page_id long, url string, html string"), "page_id", names, table))
    assert found[0][0] == found[9][0] == "de" and found[20][0] == "en" and found[10][0] in names
    assert found[11][3] == "de"


def test_empty_tables(spark, scratch):
    from pyspark.sql import functions as F

    none = spark.createDataFrame([], "doc_id long, text string, source string, lang string, url string, html string")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    results = [
        exact_duplicates.exact_duplicates(none, "doc_id", f"{scratch}/index"),
        decontamination.contamination(none, "doc_id", none, "doc_id"),
        token_counts.token_counts(none, "doc_id", model, f"{scratch}/cache"),
        personal_data.personal_data(none, "doc_id"),
        licences.licence_notices(none, "doc_id"),
        mixture.mix_sources(none, "doc_id").pieces(),
        language_model.text_probabilities(none, "doc_id", F.lit(True)),
        quality.quality_scores(none, quality.ByteNetwork(), "doc_id"),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_a_text_costs_the_same_alone_and_among_others():
    table = np.random.default_rng(5).integers(-127, 128, (language_model._CONTEXTS, language_model._SLOTS), dtype=np.int8)
    texts = ["", None, "one", "  Two words ", "é\x00", "long " * 3000, " ".join(map(str, range(2000)))]

    def bits(some, known):
        some = pa.array(some, pa.string())
        return language_model.bits_per_text(some, language_model._hashes(some), known)

    together = bits(texts, language_model.Hints(table))
    remembering, forgetting = language_model.Hints(table), language_model.Hints(table, most=0)
    alone = [bits([t], remembering)[0] for t in texts]
    np.testing.assert_allclose([bits([t], forgetting)[0] for t in texts], alone, rtol=1e-5)
    assert np.allclose(together, alone, rtol=1e-5)
    assert together[0] == together[1] > 0


def test_weights_learn_from_every_decision():
    def second_turn(wrong):
        """Length of a second turn of 16 words, after a first one that was misled at one place."""
        hints = np.zeros((17, 8), dtype=np.int8)
        hints[:, : language_model._CONTEXTS], hints[:, language_model._CONTEXTS] = 16, language_model._CONTEXTS
        hints[wrong, : language_model._CONTEXTS] = -100
        begin, counts = np.array([0, 16, 16]), np.array([16, 1, 0])
        parts = np.array([[0, 2]] + [[2, 2]] * 15 + [[1, 2]] * 16)
        return language_model._mixed(hints.view(np.int64)[:, 0], begin, counts, parts, np.array([0, 32]))[0]

    lengths = [second_turn(wrong) for wrong in range(16)]
    assert np.allclose(lengths, lengths[0], rtol=1e-5)
