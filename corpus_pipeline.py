"""From raw documents to packed training sequences, one stage after another.

Each stage takes the documents that the one before it kept. Its result is written to the shared folder and
read again, so a lost executor repeats no more than the current stage.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.jobs import KEPT_QUALITY, table
from barwise.llm.language import UNKNOWN, fit_languages, identify_languages
from barwise.llm.packing import pack_documents
from barwise.llm.quality import fit_quality, score_quality
from barwise.llm.shared import written
from barwise.llm.simhash import near_duplicates

#: Texts whose language is less certain are taken as none of those known.
KEPT_LANGUAGE = 0.5


def boxed(docs: DataFrame) -> DataFrame:
    """All columns but the text in one, so that no new column can clash with them."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("document"), "text")


def unboxed(docs: DataFrame, columns: list[str]) -> list[Column]:
    return [F.col("text") if c == "text" else docs["document"].getField(c).alias(c) for c in columns]


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of poor quality, as the labelled ones show it."""
    weights = fit_quality(docs, table(spark, sf_dir, "labels"))
    scored = score_quality(boxed(docs), weights, keep=True)
    return scored.where(F.col("score") >= KEPT_QUALITY).select(unboxed(scored, docs.columns))


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, or in none of the languages that the tags name, and number those left.

    The number is the first column. It is named `row`, with a line after it for each column that has the name already.
    """
    named = identify_languages(boxed(docs), fit_languages(docs), keep=True)
    row = next(name for n in itertools.count() if (name := "row" + n * "_") not in docs.columns)
    known = named.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= KEPT_LANGUAGE))
    return known.select(F.monotonically_increasing_id().alias(row), *unboxed(named, docs.columns))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id.

    Rows are told apart by their number in the first column, so it doesn't matter if ids are missing or
    repeated. A document without an id is kept if no near copy has one.
    """
    row = docs.columns[0]
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row"))
    groups = near_duplicates(docs.select(order.alias("doc_id"), "text"))
    kept = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias(row))
    return docs.join(kept, row, "left_semi").drop(row)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give the tokens of every document left a place in a training sequence."""
    return pack_documents(docs)


STAGES = [("quality", quality), ("language", language), ("near duplicates", deduplicate), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
