"""The stages from raw documents to packed sequences, on small rows made up for the tests."""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

import corpus_pipeline
from agroweather.llm.storage import written
from tests.llm.test_text_operators import made_up_text

SCHEMA = "doc_id long, text string, source string, lang string, row string, component_id int"


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(8)
    long, other, third = (made_up_text(rng, 300) for _ in range(3))
    rows = [(5, long), (3, long + " new"), (5, other), (5, other), (None, long), (None, third), (None, third), (9, None),
            (8, ""), (7, made_up_text(rng, 40))]
    docs = written(spark.createDataFrame([(*r, "s", "en", "x", 1) for r in rows], SCHEMA).repartition(3), "test-copies")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(3, long + " new"), (5, other), (None, third), (8, ""), rows[-1]], key=str)
    assert corpus_pipeline.drop_near_copies(spark, docs.limit(0), "").count() == 0


def test_pipeline_packs_clean_documents_once(spark):
    rng = random.Random(9)
    texts = {i: made_up_text(rng, rng.randint(20, 90)) for i in range(400)}
    toxic = {i for i in texts if i % 4 == 0}
    for i in toxic:  # a word made up to stand for an insult
        texts[i] = " ".join(w if n % 6 else "grobnik" for n, w in enumerate(texts[i].split()))
    copies = {1000 + i: texts[i] for i in range(1, 60, 2)}
    folder = tempfile.mkdtemp(prefix="pipeline-")
    spark.createDataFrame([(i, t, "ab"[i % 2], "en", "x", 1) for i, t in (texts | copies).items()], SCHEMA).write.parquet(
        f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i in toxic) for i in texts], "doc_id long, toxic boolean").write.parquet(
        f"{folder}/labels.parquet")
    packed = corpus_pipeline.run(spark, folder)
    taken = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert not taken & set(copies) and len(taken & toxic) <= 0.1 * len(toxic)
    assert len(taken) >= 0.5 * (len(texts) - len(toxic))
    fullest = packed.groupBy("sequence_id").agg(F.sum("length").alias("ids")).agg(F.max("ids")).first()[0]
    assert fullest <= 4096
