"""Disguised identifiers are found at their places, whole, beside the plain ones. All of them are made up for the test."""

from __future__ import annotations

import pytest

from saldo.llm.personal_data import disguised, identifiers


@pytest.mark.parametrize(
    ("hidden", "kind", "plain"),
    [
        ("jоhn@example.com", "email", ["hn@example.com"]),
        ("ann[@]example[.]com", "email", []),
        ("ann (at) example (dot) com", "email", []),
        ("ann @ example . com", "email", []),
        ("192[.]168[.]1[.]1", "ip", []),
    ],
)
def test_whole_identifier_is_added(hidden, kind, plain):
    text = f"Please write to {hidden}, thanks."
    known = identifiers(text)
    assert [text[a:b] for a, b in known[kind]] == plain
    assert [text[a:b] for a, b in disguised(text, known)[kind]] == [hidden]


@pytest.mark.parametrize("text", ["Meet me @ home. Then we go.", "ann@example.com (.) and more", "a (at) b", "Look at the dot . there", "[.] 1.2.3.4 [.]"])
def test_nothing_is_added(text):
    assert not any(disguised(text, identifiers(text)).values())
