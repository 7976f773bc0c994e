"""Tokenize, count and decode the texts of a table."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.shared import counter, encoder, map_texts, vocabulary

#: Longest text, in tokens, that one training sequence holds.
SEQUENCE_TOKENS = 2048


def count_tokens(docs: DataFrame, limit: int = SEQUENCE_TOKENS, path: str | None = None) -> DataFrame:
    """Bytes and tokens of each whole text, and whether the tokens exceed `limit`.

    Returns doc_id, n_bytes, n_tokens, over_limit, one row per input row. A null text counts as empty: 0
    bytes and 0 tokens. Null or repeated ids pass through, and other columns are ignored.
    """
    words = vocabulary(docs.sparkSession, path)
    texts = docs.selectExpr("doc_id", "octet_length(coalesce(text, '')) + 0L AS n_bytes", "text")
    counted = map_texts(texts, lambda batch: [counter(words.value).counts(batch)], {"n_tokens": pa.int64()})
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """The token ids of each whole text: doc_id, ids. A null text has no ids."""
    words = vocabulary(docs.sparkSession, path)
    return map_texts(docs.select("doc_id", "text"), lambda batch: [list(encoder(words.value).encode(batch))], {"ids": pa.list_(pa.int32())})


def decode_ids(encoded: DataFrame, path: str | None = None) -> DataFrame:
    """The text that each row's ids stand for: doc_id, text. Null ids give an empty text."""
    words = vocabulary(encoded.sparkSession, path)
    return map_texts(encoded.select("doc_id", "ids"), lambda batch: [[encoder(words.value).decode(ids or []) for ids in batch]], {"text": pa.string()})


def round_trip_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode each whole text, decode the ids again and digest both, to compare two tokenizer builds.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids with one space between) and decoded_sha256,
    one row per input row. A null text counts as empty. Ids and decoded text stay inside the task.
    """
    words = vocabulary(docs.sparkSession, path)

    def sha(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def digests(texts: list[str | None]) -> tuple:
        bpe = encoder(words.value)
        return tuple(zip(*((len(ids := some.tolist()), sha(" ".join(map(str, ids))), sha(bpe.decode(ids))) for some in bpe.encode(texts))))

    return map_texts(docs.select("doc_id", "text"), digests, {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()})
