"""Token counts through a digest cache.

Counts are stored under the digest of a text and the digest of the tokenizer,
so a text is encoded once, however often it comes and in whichever delivery.
A run joins its texts' digests to the stored counts, encodes one text of each
digest that is missing, appends those counts and reads all of them back.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.storage import new_run_dir

_CACHE = "digest binary, tokenizer string, n_tokens long"
_SPACE = "▁"
#: A word with the spaces before it, or the spaces at the end.
_CHUNK = re.compile(r" *[^ ]+| +$")


class TokenCounter:
    """Counts a sentencepiece model's tokens without special ones.

    Where no piece of the model goes on beyond a space that follows another
    character, a text's words are encoded independently of each other. Their
    counts are then remembered, up to ``remembered`` of them.
    """

    def __init__(self, model: bytes, remembered: int = 500_000):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        same = self.model.encode("a  b ", out_type=str)
        self.by_word = not any(_SPACE in p.lstrip(_SPACE) for p in pieces) and "".join(same) == f"{_SPACE}a{_SPACE * 2}b{_SPACE}"
        # encoded alone, a single space at the end would be the empty text
        self.last_space = {" ": len(self.model.encode("a ")) - len(self.model.encode("a"))}
        self.counts = dict(self.last_space)
        self.remembered = remembered

    def __call__(self, text: str) -> int:
        if not self.by_word or _SPACE in text or not text:
            return len(self.model.encode(text))
        chunks = _CHUNK.findall(" " + text)
        new = {c for c in chunks if c not in self.counts}
        if new:
            if len(self.counts) + len(new) > self.remembered:
                self.counts = dict(self.last_space)
                new = set(chunks) - {" "}
            new = list(new)
            self.counts.update(zip(new, map(len, self.model.encode([c[1:] for c in new], num_threads=1)), strict=True))
        return sum(map(self.counts.__getitem__, chunks))


def _counting(model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(model)
        for batch in batches:
            counts = [counter(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return count


def token_counts(docs: DataFrame, key: str, model_file: str, cache: str, text: str = "text", limit: int = 4096) -> DataFrame:
    """Per row: ``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``model_file`` is a sentencepiece model that the driver can read. ``cache``
    is a folder on shared storage, created by the first run. Null counts as
    the empty text, which has no tokens. Every row gives one row.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as file:
        model = file.read()
    tokenizer = f"{hashlib.sha256(model).hexdigest()}-{sentencepiece.__version__}"
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    spark.createDataFrame([], _CACHE).write.mode("ignore").parquet(cache)

    def known() -> DataFrame:
        return spark.read.schema(_CACHE).parquet(cache).where(F.col("tokenizer") == tokenizer).select("digest", "n_tokens")

    missing = texts.groupBy("digest").agg(F.min("id").alias("own")).join(known(), "digest", "left_anti")
    missing = missing.withColumnRenamed("digest", "missing")
    encoded = (
        texts.join(missing, F.col("id").eqNullSafe(F.col("own")) & (F.col("digest") == F.col("missing")))
        .select("digest", "text")
        .mapInArrow(_counting(model), "digest binary, n_tokens long")
    )
    encoded.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")).select(
        "digest", F.lit(tokenizer).alias("tokenizer"), "n_tokens"
    ).write.mode("append").parquet(cache)
    rows = texts.select("id", F.octet_length("text").cast("long").alias("n_bytes"), "digest")
    counts = known().dropDuplicates(["digest"])
    return rows.join(counts, "digest").select(F.col("id").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document under a 32,000-piece model, with a cache of its own for this run.

    ``tokenizers`` is the folder of tokenizer files, by default the one that
    TOKENIZER_DIR names.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return token_counts(docs, "doc_id", os.path.join(folder, "piece_bpe_32k.model"), new_run_dir(spark, "token_cache"))
