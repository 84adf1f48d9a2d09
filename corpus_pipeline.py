"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)``. Its result is written as a table and
read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agroweather.llm import mixing, packing, queries, simhash, toxicity
from agroweather.llm.storage import written


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the toxicity network finds clean."""
    network = queries.toxicity_network(spark, data_dir)
    return docs.where(toxicity.toxicity("text", network) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id.

    A null id comes after all others. Rows are told apart by their number, so rows that
    repeat an id lose only copies, never another text.
    """
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row").alias("doc_id")
    groups = simhash.near_duplicates(rows.select(order, "doc.text"))
    copies = written(groups.where("doc_id != component_id").select("doc_id.row"), "near-copies")
    return rows.join(copies, "row", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take as many whole copies of each document as the mix of sources wants.

    All columns stay as they are, whatever their names.
    """
    mixed = mixing.mix_sources(docs.select("doc_id", "text", "source", F.struct("*").alias("doc")))
    return mixed.select(F.explode(F.array_repeat("doc", F.col("copies"))).alias("doc")).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(docs, queries.tokenizer_model(spark), length=queries.SEQUENCE_LENGTH)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents of a data folder; returns the packed pieces."""
    docs = queries.table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
