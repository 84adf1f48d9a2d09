"""Phrase mining, the language model and hard negatives against plain versions, on small
rows made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from agroweather.llm import collocations, hard_negatives, language_model, queries
from agroweather.llm.storage import written

WORDS = [a + b for a in ("ra", "mo", "ti") for b in ("lo", "sen", "pi", "dar", "é")]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with common phrases, copies, nulls, empties, odd white space and clashing columns."""
    rng = random.Random(4)

    def text() -> str:
        words = [rng.choice((rng.choice(WORDS), "New York City", "as soon as possible", "of the"))
                 for _ in range(rng.randint(0, 60))]
        return "".join(w + rng.choice((" ", " ", " ", "\t", ", ", ".\n", "  ", " ")) for w in words)

    rows = [(i, text(), rng.choice(("en", "de", None, "und")), "x", 1) for i in range(250)]
    rows += [rows[5]] * 40 + [(None, "of the end of the", "en", None, 2), (901, None, "en", None, 3), (902, "", None, "", 4),
                              (903, "one", "fr", "", 5), (904, " .,\n", "fr", "", 6)]
    return written(spark.createDataFrame(rows, "doc_id long, text string, lang string, n string, size int")
                   .repartition(3), "test-phrases")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def plain_collocations(rows: list, least: int, longest: int, most: int) -> list[tuple]:
    counts, total = defaultdict(Counter), Counter()
    for row in rows:
        lang = "und" if row.lang is None else row.lang
        for piece in re.split(r"[.,;:!?\n\v\f\r]", lower(row.text)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    out = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in candidates.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    inside[p[i:i + m]] = max(inside[p[i:i + m]], a)
        ranked = []
        for p, a in candidates.items():
            cuts = [(2000000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if 100 * inside[p] < 80 * a:
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, total[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, longest", [(30, 4), (5, 3), (2, 5)])
def test_collocations_match_a_plain_count(docs, least, longest):
    found = collocations.collocations(collocations.frequent_phrases(docs, least, longest), most=15)
    assert sorted(map(tuple, found.collect())) == plain_collocations(docs.collect(), least, longest, 15)


def test_phrases_that_no_sample_proposes_are_found_by_further_passes(docs, monkeypatch):
    monkeypatch.setattr(collocations, "SAMPLE_LEAST", 10**6)
    monkeypatch.setattr(collocations, "BYTES_AT_ONCE", 900)
    found = collocations.collocations(collocations.frequent_phrases(docs), most=15)
    assert sorted(map(tuple, found.collect())) == plain_collocations(docs.collect(), 30, 4, 15)


def test_phrases_whose_marks_clash_are_counted_in_one_of_both_passes():
    def marked(*phrases: str) -> collocations.Marks:
        marks = collocations.Marks.for_text(0)
        places = marks.places_of(np.array([collocations.phrase_hash(p, "en") for p in phrases], np.uint64)).tolist()
        for place in places:
            marks.bits[place // 64] |= np.uint64(1 << place % 64).astype(np.int64)
        return marks

    # As if other phrases shared the bits of "a b" and "b c", though the word "a" was not proposed.
    first, second = marked("b", "c", "a b", "b c"), marked("a", "b", "c", "a b", "b c")
    counted = Counter()
    for marks, before, sizes in ((first, None, range(1, 4)), (second, first, range(2, 4))):
        for _, phrases, n in collocations.phrase_counts([b"a b c"], "en", marks, before, sizes):
            counted.update(dict(zip(phrases.to_pylist(), n.tolist(), strict=True)))
    assert counted == dict.fromkeys(("a", "b", "c", "a b", "b c", "a b c"), 1)


@pytest.mark.parametrize("n_words", [3, 1000, 60_000, 1 << 31])
def test_distinct_phrases_whatever_the_number_of_words(n_words):
    columns = list(np.random.default_rng(0).integers(0, 3, (5, 5000)))
    phrases, n = collocations._distinct(columns, n_words)
    found = dict(zip(zip(*(c.tolist() for c in phrases), strict=True), n.tolist(), strict=True))
    assert found == Counter(zip(*(c.tolist() for c in columns), strict=True))


def test_phrases_of_an_empty_table(docs):
    assert collocations.collocations(collocations.frequent_phrases(docs.limit(0))).collect() == []


class PlainModel:
    """Interpolated modified Kneser-Ney by the book, on tuples of words."""

    def __init__(self, texts: list[list[str]], order: int):
        self.order, self.counts = order, {order: Counter()}
        self.seen = Counter(w for t in texts for w in t)
        for t in texts:
            padded = ["<s>"] * (order - 1) + t
            self.counts[order].update(tuple(padded[i:i + order]) for i in range(len(t)))
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(g[1:] for g in self.counts[n + 1])

    def discount(self, n: int, c: int) -> float:
        n1, n2, n3, n4 = (sum(v == k for v in self.counts[n].values()) for k in range(1, 5))
        found = (0.5, 1.0, 1.5)
        if min(n1, n2, n3, n4) > 0:
            y = n1 / (n1 + 2 * n2)
            book = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
            found = book if all(0 <= d <= k for k, d in enumerate(book, 1)) else found
        return found[min(c, 3) - 1] if c else 0.0

    def chance(self, gram: tuple[str, ...]) -> float:
        if not gram:
            return 1 / (len(self.seen) + 1)
        after = {g: c for g, c in self.counts[len(gram)].items() if g[:-1] == gram[:-1]}
        if not after:
            return self.chance(gram[1:])
        total, c = sum(after.values()), after.get(gram, 0)
        left = sum(self.discount(len(gram), x) for x in after.values())
        return (c - self.discount(len(gram), c) + left * self.chance(gram[1:])) / total


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model_matches_the_formulas(docs, order):
    rows = docs.where("doc_id is null or doc_id % 3 = 0 or doc_id > 900").limit(70).collect()
    table = docs.sparkSession.createDataFrame(rows, docs.schema)
    model = language_model.learn(table.where("lang is not null"), order)

    def tokens(text: str | None) -> list[str]:
        return re.findall(r"[^ \t\n\v\f\r]+", lower(text)) + ["</s>"]

    plain = PlainModel([tokens(r.text) for r in rows if r.lang is not None], order)
    n, v = sum(plain.seen.values()), len(plain.seen)
    known = {}
    for row in table.select("text", language_model.text_scores("text", model).alias("s")).collect():
        words, padded = tokens(row.text), ["<s>"] * (order - 1) + tokens(row.text)
        grams = [tuple(padded[i:i + order]) for i in range(len(words))]
        for gram in set(grams) - set(known):
            known[gram] = math.log10(plain.chance(gram))
        assert (row.s.n_tokens, row.s.n_known) == (len(words), sum(w in plain.seen for w in words))
        assert row.s.base_score == pytest.approx(
            sum(math.log10((plain.seen[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words))
        assert row.s.score == pytest.approx(sum(known[g] for g in grams))
    assert (model.tokens, model.words) == (n, v)


def test_language_model_of_nothing_gives_all_tokens_one_chance(docs):
    model = language_model.learn(docs.limit(0), 2)
    row = docs.sparkSession.createDataFrame([("a b",)], "text string").select(
        language_model.text_scores("text", model).alias("s")).first()
    assert (row.s.n_tokens, row.s.n_known, row.s.score) == (3, 0, 0.0)


def test_documents_are_scored_by_a_model_of_the_others(docs, tmp_path):
    docs.where("doc_id is not null").write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.document_probabilities(docs.sparkSession, str(tmp_path)).collect()
    assert len(rows) == docs.count() - 1
    held = [r for r in rows if r.held_out]
    assert {r.doc_id for r in held} == {r.doc_id for r in rows if crc32(b"%d" % r.doc_id) % 10 == 0}
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.perplexity == pytest.approx(10 ** (-r.score / r.n_tokens)) for r in rows)


def test_hilbert_curve_visits_every_cell_in_single_steps():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    place = hard_negatives.hilbert_place(cells, 3)
    path = cells[np.argsort(place)]
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_bounds_hold_all_scores():
    rng = np.random.default_rng(1)
    x, q = rng.integers(-99, 99, (50, 6)), rng.integers(-99, 99, (20, 6))
    least, most = hard_negatives.score_bounds(q, x.min(0)[None], x.max(0)[None])
    assert (least[:, 0] <= (q @ x.T).min(1)).all() and (most[:, 0] >= (q @ x.T).max(1)).all()


def plain_negatives(rows: dict, anchors: list[int], positives: int, negatives: int, percent: int) -> list[tuple]:
    out = []
    for a in anchors:
        vector, label = rows[a]
        scores = sorted(((-sum(x * y for x, y in zip(vector, v)), i, own) for i, (v, own) in rows.items() if i != a))
        for p, i, _ in [s for s in scores if s[2] == label][:positives]:
            fits = [s for s in scores if s[2] != label and -percent * p <= -100 * s[0] <= -100 * p]
            out += [(a, i, rank, j, -p, -s) for rank, (s, j, _) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 120)
    rng = np.random.default_rng(2)
    centres = rng.integers(-90, 90, (6, 10))
    vectors = centres[rng.integers(0, 6, 700)] + rng.integers(-9, 9, (700, 10))
    vectors[200:330] = vectors[200]
    rows = {i: (v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(vectors)}
    odd = [(800, None, 1), (801, [], 1), (802, [1] * 9 + [None], 1), (803, [1, 2], 1), (804, [5] * 10, None),
           (None, [5] * 10, 1), (3, *rows[3])]
    table = spark.createDataFrame([(i, *r) for i, r in rows.items()] + odd, "vec_id long, embedding array<long>, label int")
    extra = table.select("*", F.lit("x").alias("part"), F.lit("y").alias("score"), F.lit(1).alias("block"))
    for step in (20, 350):  # with 350, most parts have no anchor
        found = hard_negatives.hard_negatives(extra, F.col("vec_id") % step == 0, 3, 4, 90)
        assert sorted(map(tuple, found.collect())) == plain_negatives(rows, range(0, 700, step), 3, 4, 90)
    assert hard_negatives.hard_negatives(extra.limit(0), F.lit(True)).collect() == []


def test_blocks_that_no_window_reaches_are_not_read(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(3)
    centres = 100 * np.eye(8, dtype=int)
    vectors = centres[rng.integers(0, 8, 400)] + rng.integers(-2, 2, (400, 8))
    table = spark.createDataFrame([(i, "a", v.tolist()) for i, v in enumerate(vectors)], "id long, label string, vector array<long>")
    blocks = hard_negatives.curve_blocks(table, 400)
    asked = spark.createDataFrame([(0, vectors[0].tolist(), 5000, 20000)], "part int, vector array<long>, low long, high long")
    read = hard_negatives._blocks_to_read(blocks, asked).count()
    assert 0 < read <= blocks.count() / 2
