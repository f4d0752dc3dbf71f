"""Licence notices in texts, through a positional index of rare words.

Every notice is a template of words. The index keeps, for each template, its
few rarest words, as counted over the whole corpus, with their places. A text
is looked up by the index words that it holds. Each occurrence proposes where
the template would begin, and places that enough of its words agree on are
kept if the template's key phrase stands where it must. Only DataFrame
functions run here, and nothing but the word counts is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that name a licence, with its label.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices: label, words of the notice, and the phrase in it that must stand word for word.
NOTICES = [
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "free of charge to any person"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    ("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    ("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    ("cc-by-4.0", "licensed under cc by 4 0", "cc by 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "distribute this software for any purpose"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]


def _words(text: str) -> Column:
    """Words of ASCII letters, digits and characters beyond ASCII, with A-Z lower-cased."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+", -1), "")


def _texts(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def _places(words: Column, phrase: list[str]) -> Column:
    """Where the words of a phrase stand one after the other, counted from 0."""

    def here(i: Column) -> Column:
        stands = F.get(words, i) == phrase[0]
        for k, word in enumerate(phrase[1:], 1):
            stands = stands & (F.get(words, i + k) == word)
        return F.coalesce(stands, F.lit(False))

    return F.filter(F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0))), here)


def _where(condition: Column, value: Column, kind: str) -> Column:
    return F.when(condition, value).otherwise(F.array().cast(kind))


def rarest_words(docs: DataFrame, text: str, kept: int) -> tuple[list[str], list[tuple[int, str, int]]]:
    """Index words from the rarest on, and postings (template, word, place) of each template's ``kept`` rarest words."""
    vocabulary = sorted({w for _, notice, _ in NOTICES for w in notice.split()})
    held = docs.select(F.explode(F.array_intersect(_words(text), _texts(vocabulary))).alias("word"))
    count = dict(map(tuple, held.groupBy("word").count().collect()))
    postings = []
    for number, (_, notice, _) in enumerate(NOTICES):
        places = sorted(enumerate(notice.split()), key=lambda p: (count.get(p[1], 0), p[0]))
        postings += [(number, word, place) for place, word in places[:kept]]
    return sorted({p[1] for p in postings}, key=lambda w: (count.get(w, 0), w)), postings


def licence_notices(docs: DataFrame, key: str, text: str = "text", kept: int = 4, agreeing: int = 3) -> DataFrame:
    """Per row: ``key``, ``n_words``, ``phrases``, ``notices`` and ``score``.

    ``phrases`` lists label and place of every phrase that names a licence,
    ``notices`` label, place and ``agreement`` (share of the template's words
    that stand in their places) of every notice found. ``score`` is the best
    agreement, at least 0.5 where a phrase was found, and 0 without either. A
    null or empty text has no words and no licence.
    """
    index_words, postings = rarest_words(docs, text, kept)
    rows = docs.select(F.col(key), _words(text).alias("words"))
    rows = rows.withColumn("known", F.array_intersect(_texts(index_words), "words"))

    words = F.col("words")
    named = F.array_contains(words, "license")

    def naming(phrase: str, label: str) -> Column:
        return F.transform(_places(words, phrase.split()), lambda i: F.struct(F.lit(label).alias("label"), i.alias("at")))

    def proposing(notice: int, word: str, place: int) -> Column:
        begins = F.transform(_places(words, [word]), lambda i: F.struct(F.lit(notice).alias("notice"), (i - place).alias("at")))
        return _where(F.array_contains("known", word), begins, "array<struct<notice: int, at: int>>")

    phrases = F.concat(*[naming(phrase, label) for phrase, label in PHRASES.items()])
    proposed = F.sort_array(F.concat(*[proposing(*posting) for posting in postings]))
    rows = rows.withColumn("phrases", _where(named, phrases, "array<struct<label: string, at: int>>")).withColumn(
        "proposed", _where(F.size("known") >= 2, proposed, "array<struct<notice: int, at: int>>")
    )

    def first_of_enough(c: Column, i: Column) -> Column:
        """Whether a run of equal proposals begins here and is long enough; they are sorted."""
        return (F.get("proposed", i + agreeing - 1) == c) & ~F.coalesce(F.get("proposed", i - 1) == c, F.lit(False))

    agreed = F.filter("proposed", first_of_enough)

    templates = F.array(
        *[
            F.struct(
                F.lit(label).alias("label"),
                _texts(notice.split()).alias("words"),
                _texts(phrase.split()).alias("phrase"),
                F.lit(len(notice[: notice.index(phrase)].split())).alias("phrase_at"),
            )
            for label, notice, phrase in NOTICES
        ]
    )

    def checked(c: Column) -> Column:
        template = F.get(templates, c["notice"])
        inside = F.size(F.filter(F.sequence(F.lit(0), F.size(template["words"]) - 1), lambda k: F.get(words, c["at"] + k) == F.get(template["words"], k)))
        verified = F.slice(words, F.greatest(c["at"] + template["phrase_at"] + 1, F.lit(1)), F.size(template["phrase"])) == template["phrase"]
        return F.struct(template["label"].alias("label"), c["at"].alias("at"), (inside / F.size(template["words"])).alias("agreement"), verified.alias("verified"))

    found = F.filter(F.transform(agreed, checked), lambda n: n["verified"])
    rows = rows.withColumn("notices", _where(F.size("proposed") >= agreeing, found, "array<struct<label: string, at: int, agreement: double, verified: boolean>>"))
    best = F.coalesce(F.array_max(F.transform("notices", lambda n: n["agreement"])), F.lit(0.0))
    return rows.select(
        key,
        F.size("words").cast("long").alias("n_words"),
        "phrases",
        F.transform("notices", lambda n: n.dropFields("verified")).alias("notices"),
        F.greatest(best, F.when(F.size("phrases") > 0, 0.5).otherwise(0.0)).alias("score"),
    )


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    found = licence_notices(spark.read.parquet(f"{root}/documents.parquet"), "doc_id")
    places = F.transform("phrases", lambda p: p["at"].cast("long"))
    named = F.transform("phrases", lambda p: p["label"])

    def listed(labels: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(labels)))

    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        listed(named).alias("base_labels"),
        listed(F.concat(named, F.transform("notices", lambda n: n["label"]))).alias("labels"),
        "score",
    )
