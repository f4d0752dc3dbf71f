"""Language and licence operators on inputs that are rare in practice. All texts here are invented."""

from __future__ import annotations

import time

from saldo.llm.languages import fit_languages, page_languages
from saldo.llm.licences import NOTICES, licence_notices


def test_languages_without_labelled_documents(spark):
    pages = spark.createDataFrame([(1, "http://a.example.de/x", '<html lang="de">Hallo'), (2, None, None)], "page_id long, url string, html string")
    for docs in ([], [("some text", None)], [(None, "en")]):
        fitted = fit_languages(spark.createDataFrame(docs, "text string, lang string"))
        found = sorted(page_languages(pages, "page_id", *fitted).collect())
        assert [tuple(r) for r in found] == [(1, None, None, None, "de", "a.example.de"), (2, None, None, None, None, None)]


def test_pages_of_an_empty_table(spark):
    fitted = fit_languages(spark.createDataFrame([("some text here", "en"), ("ein Text hier", "de")], "text string, lang string"))
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert page_languages(none, "page_id", *fitted).collect() == []


def test_a_long_text_of_repeated_notices(spark):
    """Three megabytes of one notice: every one of them is found, in time that grows with the text."""
    label, notice, _ = NOTICES[0]
    times = 3_000_000 // (len(notice) + 1)
    rows = spark.createDataFrame([(1, f"{notice} " * times), (2, f"{notice} x"), (3, f"x {notice} {notice}")], "id long, text string")
    begin = time.monotonic()
    found = {r.id: [(n.label, n.at, n.agreement) for n in r.notices] for r in licence_notices(rows, "id").collect()}
    assert time.monotonic() - begin < 120
    step = len(notice.split())
    assert found[2] == [(label, 0, 1.0)] and found[3] == [(label, 1, 1.0), (label, 1 + step, 1.0)]
    assert found[1] == [(label, k * step, 1.0) for k in range(times)]
