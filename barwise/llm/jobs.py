"""Jobs over the corpus tables: each reads whole tables from a folder and applies one operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.codes import codebook_digest, encode_vectors
from barwise.llm.html import extract_text
from barwise.llm.language import fit_languages, identify_languages
from barwise.llm.matrices import COMPLETE
from barwise.llm.packing import pack_documents
from barwise.llm.quality import fit_quality, score_quality
from barwise.llm.shared import written
from barwise.llm.simhash import near_duplicates
from barwise.llm.topk import top_inner_products
from barwise.llm.vectors import near_duplicate_vectors
from barwise.llm.tokens import count_tokens, round_trip_digests
from barwise.llm.warc import header_field, read_archive, write_archive
from barwise.llm.whitening import fit_whitening, identity_error, whiten
from barwise.sources.store import new_folder

#: Documents that score lower are taken as poor.
KEPT_QUALITY = 0.3


def held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the corpus that models don't learn from; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, to budget a training run and find texts beyond one sequence."""
    return count_tokens(table(spark, folder, "documents"))


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them, to compare tokenizer builds."""
    return round_trip_digests(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in as few full training sequences as can be found."""
    return pack_documents(table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score of every document, learned from the labelled ones that are not held out for tests."""
    docs = table(spark, folder, "documents")
    weights = fit_quality(docs, table(spark, folder, "labels").where(~held_out(5, 0)))
    scored = score_quality(docs.select("doc_id", held_out(5, 0).alias("held_out"), "text"), weights)
    return scored.withColumn("predicted", (F.col("score") >= KEPT_QUALITY).cast("int"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the tagged ones that are not held out for tests."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out(4, 2)))
    return identify_languages(docs.select("doc_id", held_out(4, 2).alias("held_out"), "text"), model)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it belongs to."""
    return near_duplicates(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector, to measure approximate indexes."""
    return top_inner_products(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every vector, its links with nearly equal vectors of its label and the one that is kept for them."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archive back and report each record's payload and the record it repeats."""
    path = new_folder(spark, "archive")
    write_archive(table(spark, folder, "pages"), path)
    number = lambda name: F.regexp_extract(header_field(name), r"<urn:page:(-?\d+)>", 1).try_cast("bigint")
    return read_archive(spark, path).select(
        number("WARC-Record-ID").alias("page_id"), "payload_bytes", "payload_digest",
        header_field("WARC-Type").alias("record_type"), number("WARC-Refers-To").alias("refers_to"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, for use as training documents."""
    return extract_text(table(spark, folder, "pages"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector in eight bytes, with the error of its code and of all vectors with its label."""
    found, codebooks = encode_vectors(table(spark, folder, "embeddings"))
    codes = written(found, "codes")
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return codes.alias("one").join(labels.alias("all"), F.col("one.label").eqNullSafe(F.col("all.label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every vector, one row each, with how much they explain.

    Components are whole numbers, floor(64 * x) + 1000000. `deviation` is exact, and null if it outgrows 64 bits.
    """
    numbers = F.expr("transform(embedding, x -> floor(64 * double(x)) + 1000000)")
    vectors = table(spark, folder, "embeddings").where(COMPLETE).select("vec_id", numbers.alias("embedding"))
    model = fit_whitening(vectors)
    count, total, share = (0, [], []) if model is None else (model.count, model.total.astype(int).tolist(), (model.spread / model.trace).tolist())
    apart = F.zip_with("embedding", F.lit(total).cast("array<bigint>"), lambda x, all_: x * count - all_)
    deviation = F.aggregate(apart, F.lit(0).cast("bigint"), lambda sum_, x: F.try_add(sum_, F.try_multiply(x, x)))
    # Written before it is spread over rows, so that each vector's deviation is worked out once.
    found = written(whiten(vectors.withColumn("deviation", deviation), model).drop("embedding"), "whitened")
    rows = found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(count).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(F.lit(share).cast("array<double>"), "at").alias("explained"), F.lit(identity_error(found)).alias("identity_error"),
    )
