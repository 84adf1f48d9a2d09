"""Ready-made jobs over the text, page and vector tables of a data folder.

Each takes ``(spark, data_dir)`` and works on whole tables, read as
``<data_dir>/<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agroweather.llm import (
    collocations, exact_topk, hard_negatives, language_model, licenses, main_text, mixing, packing, sharding, simhash,
    toxicity, vector_search)
from agroweather.llm.storage import written
from agroweather.llm.vectors import finite
from agroweather.llm.warc import read_archives, write_archives
from agroweather.session import new_output_dir

#: Text bytes of a shard.
SHARD_BYTES = 64 << 20
#: Tokens of the language model's n-grams. Files for 3 would take about twice the space.
MODEL_ORDER = 2
#: Token ids of a training sequence.
SEQUENCE_LENGTH = 4096


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(doc_id: Column | str, one_in: int = 5) -> Column:
    """One row in so many, by a checksum of its id; these teach no model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % one_in == 0, F.lit(False))


def toxicity_network(spark: SparkSession, data_dir: str) -> toxicity.ToxicityNetwork:
    """The network trained on the labelled documents that are not held out."""
    return toxicity.train_on(table(spark, data_dir, "documents"),
                             table(spark, data_dir, "labels").where(~held_out("doc_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, and the decision at one half."""
    network = toxicity_network(spark, data_dir)
    scored = table(spark, data_dir, "documents").select(
        "doc_id", held_out("doc_id").alias("held_out"), toxicity.toxicity("text", network).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents into shards by id, with at most ``SHARD_BYTES`` of text each,
    and report which shard holds each document."""
    held = sharding.write_shards(table(spark, data_dir, "documents"), ["doc_id"], F.octet_length("text"), SHARD_BYTES,
                                 new_output_dir(spark, "shards"))
    return held.select("doc_id", "row_bytes", "shard", "shard_bytes")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near copies it is in."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return vector_search.nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", main_text.extract_main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources at weights 1, 2, 3 takes of each document."""
    mixed = mixing.mix_sources(table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "copies", "source")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, read them back, and report what they hold."""
    path = new_output_dir(spark, "archives")
    write_archives(table(spark, data_dir, "pages"), path, date="2025-01-01T00:00:00Z")
    found = written(read_archives(spark, path).select(
        "record_id", "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest",
        F.col("type").alias("record_type"), "refers_to_record"), "archive-index")
    origins = found.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_record"), F.col("page_id").alias("refers_to"),
        F.col("payload_bytes").alias("origin_bytes"))
    return found.join(origins, "refers_to_record", "left").select(
        "page_id", F.coalesce("payload_bytes", "origin_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        "refers_to")


def tokenizer_model(spark: SparkSession, path: str | None = None) -> str:
    """The JSON text of a tokenizer file, by default of ``$TOKENIZER_DIR/word_bpe_49k.json``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences."""
    packed = packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_model(spark),
                                    length=SEQUENCE_LENGTH)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "sequence_id",
                         "offset")


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector, exactly."""
    rows = table(spark, data_dir, "embeddings").where(finite(F.col("embedding")))
    steps = rows.select("vec_id", exact_topk.whole_steps("embedding").alias("embedding"))
    return exact_topk.exact_top(steps, F.col("vec_id") % 50 == 0, 5)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    found = licenses.scan_licenses(table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["exact"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s["first_word"])).cast("long").alias("first_word"),
        F.array_max(F.transform(base, lambda s: s["first_word"])).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["cover"])), F.lit(0.0)).alias("score"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    found = collocations.frequent_phrases(table(spark, data_dir, "documents").select("lang", "text"))
    return collocations.collocations(found)


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a language model of nine documents in ten finds each document."""
    docs = table(spark, data_dir, "documents").select("doc_id", held_out("doc_id", 10).alias("held_out"), "text")
    model = language_model.learn(docs.where("not held_out"), MODEL_ORDER)
    scored = docs.select("doc_id", "held_out", language_model.text_scores("text", model).alias("found"))
    return scored.select("doc_id", "held_out", "found.n_tokens", "found.n_known",
                         F.lit(model.tokens).cast("long").alias("train_tokens"), "found.base_score", "found.score",
                         F.pow(10.0, -F.col("found.score") / F.col("found.n_tokens")).alias("perplexity"))


def hard_negative_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of other labels that are nearly as close to every hundredth one as its own kind.

    Some labels are moved on by one first, so that the labels don't follow from the vectors.
    """
    rows = table(spark, data_dir, "embeddings").where(finite(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = rows.select("vec_id", exact_topk.whole_steps("embedding").alias("embedding"), label.alias("label"))
    return hard_negatives.hard_negatives(steps, F.col("vec_id") % 100 == 0)
