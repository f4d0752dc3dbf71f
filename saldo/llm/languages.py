"""Language of web pages by fusing several kinds of evidence.

The text of a page gives a likelihood for each language, from letter sequences
counted over labelled documents. The page's own markup may declare a language,
and its address has a suffix. How far either can be trusted is learned from all
pages by grouped counts, as is what else its host publishes: a host's counts
are smoothed towards its domain's, those towards the suffix's, and those
towards all pages'. A page never counts as evidence for itself.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm.words import slices, text_bytes
from saldo.storage import stored

_BUCKETS = 1 << 16
_MARKUP = re.compile(r"<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>", re.DOTALL | re.IGNORECASE)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER[[*range(33, 65), *range(91, 97), *range(123, 128), *range(9, 14)]] = 32


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every run of three bytes, and the row that it belongs to."""
    data, rows = text_bytes(texts)
    letters = _LOWER[data]
    if len(letters) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = (letters[:-2] * np.uint64(65536) + letters[1:-1] * np.uint64(256) + letters[2:]) * np.uint64(0x9E3779B97F4A7C15)
    row = np.repeat(np.arange(len(texts)), np.diff(rows))
    inside = row[2:] == row[:-2]
    return (code >> np.uint64(48)).astype(np.int64)[inside], row[2:][inside]


def _counting(names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(names) * _BUCKETS, dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                bucket, row = _sequences(part.column("text"))
                own = np.array([names.index(x) for x in part.column("lang").to_pylist()], dtype=np.int64)
                total += np.bincount(own[row] * _BUCKETS + bucket, minlength=len(total))
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["cell", "held"])

    return count


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], np.ndarray]:
    """Language names, and the log-probability of each letter sequence in each language, over all labelled rows."""
    docs = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    names = sorted(r[0] for r in docs.select("lang").distinct().collect())
    counts = np.full(len(names) * _BUCKETS, 0.5)
    for cell, held in docs.mapInArrow(_counting(names), "cell long, held long").groupBy("cell").sum("held").toLocalIterator():
        counts[cell] += held
    counts = counts.reshape(len(names), _BUCKETS)
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _reading(table: np.ndarray, saturation: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Log-likelihood of each page's visible text in each language.

    Neighbouring sequences depend on each other, so a text never counts for
    more than ``saturation`` independent ones.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                visible = pa.array([html.unescape(_MARKUP.sub(" ", page or "")) for page in part.column("html").to_pylist()], pa.string())
                bucket, row = _sequences(visible)
                total = np.stack([np.bincount(row, weights=t[bucket], minlength=part.num_rows) for t in table], axis=1)
                total /= 1 + np.bincount(row, minlength=part.num_rows)[:, None] / saturation
                ends = pa.array(np.arange(part.num_rows + 1) * len(table), pa.int32())
                columns = [part.column(c) for c in ("id", "host", "domain", "suffix", "declared")]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.ListArray.from_arrays(ends, pa.array(total.ravel())), pa.array(total.argmax(axis=1))],
                    ["id", "host", "domain", "suffix", "declared", "likelihood", "guess"],
                )

    return read


def page_languages(pages: DataFrame, key: str, names: list[str], table: np.ndarray, page: str = "html", url: str = "url", saturation: float = 40.0, weight: float = 2.0) -> DataFrame:
    """Per row: ``key``, ``language``, ``probability``, ``text_language``, ``declared`` and ``host``.

    ``weight`` is the number of pages that each level of smoothing counts for.
    A null page or address gives no evidence of its kind; a page without any
    has the most common language's share. Without ``names``, languages and
    probabilities are null.
    """
    n = len(names)
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    tag = F.regexp_extract(F.coalesce(F.col(page), F.lit("")), r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1)
    parts = pages.select(F.col(key).alias("id"), F.col(page).alias("html"), host.alias("host"), F.lower(tag).alias("declared")).withColumns(
        {"domain": F.substring_index("host", ".", -2), "suffix": F.substring_index("host", ".", -1)}
    )
    declared, host = F.nullif("declared", F.lit("")).alias("declared"), F.nullif("host", F.lit("")).alias("host")
    if not names:
        unknown = [F.lit(None).cast(kind).alias(c) for c, kind in (("language", "string"), ("probability", "double"), ("text_language", "string"))]
        return parts.select(F.col("id").alias(key), *unknown, declared, host)
    schema = f"id {pages.schema[key].dataType.simpleString()}, host string, domain string, suffix string, declared string, likelihood array<double>, guess long"
    read = stored(parts.select("id", "html", "host", "domain", "suffix", "declared").mapInArrow(_reading(table, saturation), schema), "languages")

    def counts(level: str) -> DataFrame:
        votes = F.array(*[F.count(F.when(F.col("guess") == k, 1)) for k in range(n)])
        return stored(read.groupBy(level).agg(votes.alias(f"{level}_votes")), "languages")

    rows = read
    for level in ("host", "domain", "suffix", "declared"):
        rows = rows.join(counts(level), level)
    everything = read.agg(*[F.count(F.when(F.col("guess") == k, 1)) for k in range(n)]).first()
    overall = F.array(*[F.lit((v + 1) / (sum(everything) + n)) for v in everything])

    def smoothed(votes: str, parent: Column) -> Column:
        """Shares of the languages among the other pages of a group, drawn towards the parent's."""
        others = F.transform(votes, lambda v, k: v - (k == F.col("guess")).cast("long"))
        return F.zip_with(others, parent, lambda v, p: (v + weight * p) / (F.aggregate(others, F.lit(0).cast("long"), lambda a, b: a + b) + weight))

    rows = rows.withColumn("prior", smoothed("suffix_votes", overall)).withColumn("prior", smoothed("domain_votes", F.col("prior")))
    rows = rows.withColumn("prior", smoothed("host_votes", F.col("prior"))).withColumn("markup", smoothed("declared_votes", overall))
    fused = F.zip_with(F.zip_with("likelihood", "prior", lambda a, b: a + F.log(b)), F.zip_with("markup", overall, lambda a, b: F.log(a / b)), lambda a, b: a + b)
    rows = rows.withColumn("fused", fused).withColumn("best", F.array_max("fused"))
    labels = F.array(*map(F.lit, names))
    return rows.select(
        F.col("id").alias(key),
        F.get(labels, (F.array_position("fused", F.col("best")) - 1).cast("int")).alias("language"),
        (1 / F.aggregate("fused", F.lit(0.0), lambda a, b: a + F.exp(b - F.col("best")))).alias("probability"),
        F.get(labels, F.col("guess").cast("int")).alias("text_language"),
        declared,
        host,
    )


def web_page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page, with letter sequences learned from the labelled documents."""
    names, table = fit_languages(spark.read.parquet(f"{root}/documents.parquet"))
    return page_languages(spark.read.parquet(f"{root}/pages.parquet"), "page_id", names, table)
