"""Text operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from agroweather.llm import licenses, mixing, packing, sharding, simhash, toxicity, warc
from agroweather.llm.components import connected_components
from agroweather.llm.storage import written

WORDS = [a + b for a in ("ra", "mo", "ti", "be", "ku") for b in ("lo", "sen", "pi", "dar", "x")]
SCHEMA = "doc_id long, text string, source string, score string, size string, row string"


def made_up_text(rng: random.Random, n: int) -> str:
    return " ".join(rng.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, empties, a long text, repeated rows and clashing columns."""
    rng = random.Random(3)
    long = made_up_text(rng, 400)
    texts = [made_up_text(rng, rng.randint(1, 90)) for _ in range(60)]
    texts += [long, long, long + " new", long.replace("ralo", "RALO"), None, "", " \t\n", "one", made_up_text(rng, 9000),
              "the MIT License, and the Apache\tLicense", "GNU General Public License cc-by 4.0 CC BY", "émit license"]
    rows = [(i, t, f"s{i % 5}" if i % 11 else None, "x", "y", "z") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, "no id", "s1", None, None, None)]
    return written(spark.createDataFrame(rows, SCHEMA).repartition(3), "test-docs")


def plain_print(text: str | None) -> int:
    words = re.findall(r"[^ \t\n\v\f\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes)) if words else 0


def reach(links: list[tuple[int, int]]) -> dict[int, int]:
    lowest = {n: n for pair in links for n in pair}
    while True:
        new = dict(lowest)
        for a, b in links:
            new[a] = new[b] = min(new[a], new[b])
        if new == lowest:
            return lowest
        lowest = new


def test_components_are_those_of_a_plain_search(spark):
    rng = random.Random(5)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)] + [(500 + i, 501 + i) for i in range(40)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {r.node: r.component for r in found} == reach([x for x in links if x[0] != x[1]])


def test_near_duplicates_match_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    prints = [plain_print(r.text) for r in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i, len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3]
    groups = reach(links)
    first = {g: min((rows[i].doc_id for i in groups if groups[i] == g and rows[i].doc_id is not None), default=None)
             for g in set(groups.values())}
    wanted = [(r.doc_id, f"{prints[i]:016x}", first[groups[i]]) for i, r in enumerate(rows)]
    found = [tuple(r) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_keys_lose_no_pair(spark):
    rng = random.Random(1)
    base = rng.getrandbits(63)
    prints = sorted({base ^ sum(1 << rng.randrange(62) for _ in range(rng.randint(0, 4))) for _ in range(120)})
    table = spark.createDataFrame([(p,) for p in prints], "p long")
    wanted = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3}
    for crowded in (2, 1000):
        assert {tuple(r) for r in simhash.close_pairs(table, "p", crowded=crowded).collect()} == wanted


def test_mix_meets_targets_with_whole_copies(spark):
    rng = random.Random(2)
    rows = [(i, made_up_text(rng, rng.randint(0, 60)), ["a", "b", "c", None][min(3, i % 9)]) for i in range(900)]
    table = written(spark.createDataFrame(rows, "doc_id long, text string, source string"), "test-mix")
    mixed = mixing.mix_sources(table)
    found = mixed.groupBy("source").agg(F.sum("size").alias("size"), F.first("source_size").alias("source_size"),
                                        F.first("target").alias("target"), F.sum(F.expr("size * copies")).alias("taken"),
                                        F.max("copies").alias("copies")).collect()
    total = sum(len((r[1] or "").split()) for r in rows)
    assert sum(r.target for r in found) == pytest.approx(total)
    for r in found:
        assert r["size"] == r.source_size and r.copies <= 3 and abs(r.taken - r.target) <= 20
    again = mixing.mix_sources(written(table.repartition(5), "test-mix"))
    assert sorted(map(str, mixed.collect())) == sorted(map(str, again.collect()))


@pytest.mark.parametrize("seed", range(3))
def test_mix_fills_up_past_long_documents(spark, monkeypatch, seed):
    monkeypatch.setattr(mixing, "TRIED", 100)
    sizes = [400] * 1023 + [400_000]
    rows = [(i, "a " * n, "b") for i, n in enumerate(sizes)] + [(5000, "a " * sum(sizes), "c")]
    table = written(spark.createDataFrame(rows, "doc_id long, text string, source string"), "test-mix")
    mixed = mixing.mix_sources(table, weights=(1, 3), seed=seed).where("source = 'b'").select(
        "size", "target", "copies").collect()
    assert mixed[0].target == sum(sizes) / 2
    assert mixed[0].target - 400 < sum(r["size"] * r.copies for r in mixed) <= mixed[0].target


def test_mix_tries_every_document_in_turn(spark, monkeypatch):
    monkeypatch.setattr(mixing, "TRIED", 20)
    rng = random.Random(4)
    rows = [(i, "a " * int(rng.paretovariate(0.7)), "b") for i in range(1500)] + [(5000, "a " * 9000, "c")]
    table = written(spark.createDataFrame(rows, "doc_id long, text string, source string"), "test-mix")
    mixed = mixing.mix_sources(table).where("source = 'b'").withColumn(
        "u", F.shiftrightunsigned(F.xxhash64(F.lit(7), "doc_id", "source", "text"), 11) / 2.0 ** 53).collect()
    whole, room = divmod(mixed[0].target, mixed[0].source_size)
    share, mean = room / mixed[0].source_size, mixed[0].source_size / len(mixed)

    def rank(r) -> float:
        p = min(0.999, max(0.001, share * (r["size"] / mean) ** 0.5))
        return r.u / (1 - r.u) / (p / (1 - p))

    for r in sorted(mixed, key=rank):
        fits = r["size"] <= room
        assert r.copies == whole + fits
        room -= r["size"] * fits


def test_mix_takes_repeated_rows_one_by_one(spark):
    rows = [(1, "a b c", "b")] * 1000 + [(2, "a " * 3000, "c")]
    table = written(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4), "test-mix")
    found = mixing.mix_sources(table, weights=(1, 3)).where("source = 'b'").groupBy("copies").count().collect()
    assert {r.copies: r["count"] for r in found} == {0: 500, 1: 500}


def test_targets_stop_and_share_the_rest(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1), ("c", 10), (None, 0)], "source string, source_size long")
    found = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": 78.0, "b": 3.0, "c": 30.0, None: 0.0}


def test_mix_of_odd_rows(docs):
    assert mixing.mix_sources(docs).count() == docs.count()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_stay_below_their_limit(spark, docs):
    rows = [(7 if i % 3 else i, 10 + i % 50) for i in range(3000)] + [(None, None), (1, 5000)]
    table = written(spark.createDataFrame(rows, "key long, size long").repartition(4), "test-shards")
    found = sharding.shard_rows(table, ["key"], F.col("size"), 2000).collect()
    assert len(found) == len(rows)
    shards: dict[str, list] = {}
    for r in found:
        shards.setdefault(r.shard, []).append(r)
    for name, members in shards.items():
        assert sum(r.row_bytes for r in members) == members[0].shard_bytes
        assert members[0].shard_bytes <= 2000 or len(members) == 1
        assert not any(other != name and other.startswith(name) for other in shards)
    assert {r.shard for r in sharding.shard_rows(table, ["key"], F.col("size"), 10 ** 9).collect()} == {""}
    assert sharding.shard_rows(docs.limit(0), ["doc_id"], F.lit(1), 10).count() == 0


def test_copies_take_no_place_in_the_training_sample(spark, monkeypatch):
    rows = [(f"{word} text", label) for word in WORDS[:12] for label in [WORDS.index(word) % 2]] * 10
    monkeypatch.setattr(toxicity, "train", lambda texts, labels, seed: sorted(zip(texts, labels.tolist(), strict=True)))
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)] * 2 + [(None, "x"), (900, None)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, y, "x") for i, (_, y) in enumerate(rows)] + [(None, 1, ""), (3000, 1, ""), (1, None, "")],
                                   "doc_id long, toxic int, text string")
    assert toxicity.train_on(docs, labels, most_texts=6) == sorted(set(rows))
    assert len(toxicity.train_on(docs, labels, most_texts=6, most_chars=60)) == 6


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]])
def test_without_labels_of_both_kinds_no_text_is_toxic(spark, docs, labels):
    network = toxicity.train_on(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = docs.select(toxicity.toxicity("text", network).alias("score"))
    assert {r.score for r in scores.collect()} == {0.0}


def test_results_do_not_depend_on_how_spark_splits_a_table(spark, monkeypatch, scratch_dir):
    sizes = itertools.cycle(("2k", "64m", "9k"))

    def written_and_split_anew(df, name):
        spark.conf.set("spark.sql.files.maxPartitionBytes", next(sizes))
        return written(df, name)

    for module in (mixing, sharding, warc):
        monkeypatch.setattr(module, "written", written_and_split_anew)
    try:
        rows = written(spark.createDataFrame([(1, "a b c", "b", "u", "p")] * 1000 + [(2, "a " * 3000, "c", "u", "q")],
                                             "doc_id long, text string, source string, url string, html string")
                       .repartition(25), "test-split")
        mixed = mixing.mix_sources(rows, weights=(1, 3)).where("source = 'b'").groupBy("copies").count().collect()
        assert {r.copies: r["count"] for r in mixed} == {0: 500, 1: 500}
        shards = sharding.shard_rows(rows, ["doc_id"], F.lit(10), 500).groupBy("shard").agg(
            F.sum("row_bytes").alias("held"), F.max("shard_bytes").alias("said")).collect()
        assert all(r.held == r.said <= 500 for r in shards)
        pages = written(spark.range(2000).selectExpr("id as page_id", "'u' as url", "string(id div 2) as html").repartition(25),
                        "test-split")
        warc.write_archives(pages, f"{scratch_dir}/split-archives", date="2025-01-01T00:00:00Z")
        found = warc.read_archives(spark, f"{scratch_dir}/split-archives").collect()
        known = {r.record_id: r.page_id for r in found if r.type == "response"}
        assert len(known) == 1000 and len(found) == 2000
        assert all(known[r.refers_to_record] == r.page_id - 1 for r in found if r.type == "revisit")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_written_shards_hold_every_row(spark, docs, scratch_dir):
    held = sharding.write_shards(docs, ["doc_id"], F.octet_length("text"), 3000, f"{scratch_dir}/shards")
    assert sorted(map(str, held.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    shards = held.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("rows"),
                                       F.max("shard_bytes").alias("shard_bytes")).collect()
    assert len(shards) > 5 and all((r.bytes or 0) == r.shard_bytes for r in shards)
    assert {f"shard=s{r.shard}" for r in shards} == {n for n in os.listdir(f"{scratch_dir}/shards") if "=" in n}
    one = sharding.write_shards(docs, ["doc_id"], F.octet_length("text"), 10 ** 9, f"{scratch_dir}/one-shard")
    assert {r.shard for r in one.collect()} == {""}


def test_license_phrases_match_a_plain_search(docs):
    found = licenses.scan_licenses(docs.select("doc_id", "text", "row")).collect()
    places = {}
    for r in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        hits = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                if words[i:i + len(phrase.split())] == phrase.split()]
        places.setdefault(r.doc_id, []).append((len(words), sorted(hits)))
    got = {}
    for r in found:
        got.setdefault(r.doc_id, []).append((r.n_words, sorted((s.first_word, s.label) for s in r.spans if s.exact)))
    assert got == places and sum(len(h) for v in places.values() for _, h in v) == 5


def test_changed_notice_is_found(spark):
    wording = next(iter(licenses.NOTICES))
    changed = "so: " + wording.replace("free of charge", "free of any charge") + " and more"
    table = spark.createDataFrame([(1, changed), (2, wording[:40])], "doc_id long, text string")
    found = {r.doc_id: [(s.label, s.exact) for s in r.spans] for r in licenses.scan_licenses(table).collect()}
    assert found == {1: [("mit", False)], 2: []}


def test_packing_keeps_every_token(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        packed = packing.pack_documents(docs, file.read(), length=256).collect()
    whole = Tokenizer.from_file(path)
    wanted = sorted((str(r.doc_id), [*whole.encode(r.text or "", add_special_tokens=False).ids, 1])
                    for r in docs.collect())
    found, current = [], []
    for r in packed:
        current = current + list(np.frombuffer(r.token_ids, "<u4")) if r.piece else list(np.frombuffer(r.token_ids, "<u4"))
        if r.piece:
            found.pop()
        found.append((str(r.doc_id), current))
    assert sorted((a, [int(x) for x in b]) for a, b in found) == wanted
    sequences: dict[int, list] = {}
    for r in packed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 256


def test_words_are_learned_once_and_give_the_ids_of_the_whole_text(monkeypatch):
    with open(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json") as file:
        model = file.read()
    texts = ["Rain, rain!! (Don't) stop... now.", "caf\u00e9! CAF\u00c9? \u0130. \u0958, e\u0301; a_b__ x'. 'll' 12%", "", None,
             " \t rain\x0b\x0cNOW.\x1c\u00a0stop\u3000, <|ENDOFTEXT|> <|endoftext|>. ..", "\u00b2. \u00aa! \u00df?? \ud55c, \U0001f600!"]
    whole = packing.WordTokenizer(model).tokenizer
    expected = [np.array(whole.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    words = packing.word_tokenizer(model)
    assert words.ids(pa.array(texts)) == expected
    again = packing.word_tokenizer(model)
    monkeypatch.setattr(again, "_learn", lambda new: new and pytest.fail(f"learned again: {new}"))
    assert again.ids(pa.array(texts)) == expected
    monkeypatch.undo()
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 6)
    for text, ids in [*zip(texts, expected, strict=True)] * 3:
        assert again.ids(pa.array([text], pa.string())) == [ids]


def test_best_fit_takes_the_fullest_that_fits():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n)[0] for n in (6, 7, 3, 4, 9, 8)] == [0, 1, 1, 0, 2, 3]
    assert bins.place(2)[0] == 3 and bins.place(5)[0] == 4 and bins.n_open <= 2


def test_toxicity_learns_words_and_stems_from_labels():
    rng = random.Random(4)
    texts, labels = [], []
    for i in range(240):
        words, toxic = made_up_text(rng, rng.randint(5, 120)).split(), i % 4 == 0
        for _ in range(1 + len(words) // 30 if toxic else 0):  # words made up to stand for insults
            words[rng.randrange(len(words))] = "grobnik" if i % 8 else "wexu" + rng.choice(WORDS)
        texts.append(" ".join(words))
        labels.append(int(toxic))
    network = toxicity.train(texts[:180], np.array(labels[:180]), steps=150)
    scores = network.scores(texts[180:])
    assert ((scores >= 0.5) == np.array(labels[180:])).mean() >= 0.9
    odd = network.scores([None, "", "...", texts[0] + " " + made_up_text(rng, 5000)])
    assert ((odd >= 0) & (odd <= 1)).all() and (odd[:3] < 0.5).all()
