"""Mining phrases whose words belong together, by a sample, its border and full passes."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agroweather.llm.storage import written

#: One document in so many proposes phrases, which must occur there so often.
SAMPLE_OF, SAMPLE_LEAST = 8, 2
#: The table that marks proposed phrases has a bit for so many characters of text, and at
#: least and at most so many: 128 KiB to 256 MiB.
CHARS_A_BIT, FEWEST_BITS, MOST_BITS = 16, 1 << 20, 1 << 31
#: Bits of that table that one task sets.
PAGE_BITS = 1 << 20
#: Texts are taken in groups of about this many bytes and counted by language.
BYTES_AT_ONCE = 2_000_000
#: Parts that a group's ranking is first made in, so no task holds a whole group.
RANKING_PARTS = 64

#: UTF-8 has no such byte; it stands between the pieces of a text.
_BREAK = b"\xff"
_PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + b"\t.,;:!?\x0b\x0c\r",
                         string.ascii_lowercase.encode() + b" " + b"\n" * 9)
COUNTS = "lang string, phrase string, n long"
_STEP = np.uint64(0x100000001B3)


def word_hashes(words: Iterable[bytes], lang: str) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64)


def phrase_hash(phrase: str, lang: str) -> int:
    """The hash that ``phrase_counts`` works out for a phrase, step by step."""
    total = 0
    for word in word_hashes(phrase.encode().split(b" "), lang).tolist():
        total = (total * int(_STEP) + word) % (1 << 64)
    return total


class Marks:
    """A bit table of phrases. It may hold a few phrases too many, but never one too few."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def for_text(cls, chars: int) -> Marks:
        """An empty table; its size is a power of two."""
        wanted = 1 << (chars // CHARS_A_BIT).bit_length()
        return cls(np.zeros(min(max(wanted, FEWEST_BITS), MOST_BITS) // 64, np.int64))

    @property
    def places_of(self) -> Callable[[np.ndarray], np.ndarray]:
        """Gives the bits that stand for phrases with some hashes."""
        shift = np.uint64(65 - (64 * len(self.bits)).bit_length())
        return lambda hashes: (hashes * np.uint64(0x9E3779B97F4A7C15)) >> shift

    def has(self, marks: np.ndarray) -> np.ndarray:
        return (self.bits[marks >> np.uint64(6)] >> (marks & np.uint64(63)).astype(np.int64)) & 1 > 0

    def with_phrases(self, phrases: DataFrame) -> Marks:
        """Also mark the phrases of a table ``lang, phrase``. Tasks set the bits, a page each."""
        own = self.places_of

        @F.pandas_udf("long")
        def mark(langs: pd.Series, words: pd.Series) -> pd.Series:
            hashes = np.fromiter(map(phrase_hash, words, langs), np.uint64, len(words))
            return pd.Series(own(hashes).astype(np.int64))

        def page(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
            marked = np.zeros(PAGE_BITS, bool)
            marked[group["mark"].to_numpy() % PAGE_BITS] = True
            return pd.DataFrame({"page": [key[0]], "bits": [np.packbits(marked, bitorder="little").tobytes()]})

        pages = phrases.select(mark("lang", "phrase").alias("mark")).withColumn(
            "page", F.expr(f"mark div {PAGE_BITS}")).groupBy("page")
        bits = self.bits.copy()
        for row in pages.applyInPandas(page, "page long, bits binary").toLocalIterator():
            bits[row.page * PAGE_BITS // 64:(row.page + 1) * PAGE_BITS // 64] |= np.frombuffer(row.bits, np.int64)
        return Marks(bits)


def phrase_counts(texts: Iterable[bytes | pa.Buffer], lang: str, proposed: Marks, counted: Marks | None, sizes: range,
                  ) -> Iterator[tuple[int, pa.StringArray, np.ndarray]]:
    """Count the phrases of some texts, by number of words: ``size, phrases, counts``.

    A phrase counts if it is one word or if both the phrase without its last word and the
    one without its first are proposed: these are the proposed phrases and their border.
    With ``counted``, phrases that counted for those marks already are left out. Nobody knows
    yet how frequent the others are, so longer phrases around them count too.
    """
    words = b"\n".join(texts).translate(_PLAIN).replace(b"\n", b" " + _BREAK + b" ").split()
    known = defaultdict(count().__next__)
    known[_BREAK]
    ids = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
    del words
    names, hashes = pa.array(list(known), pa.binary()).view(pa.string()), word_hashes(known, lang)
    # Per place: the hash of the phrase that starts there, whether it counts and did before, and whether
    # phrases around it may count and might before.
    marks_at, counts = hashes[ids], ids > 0
    good = old = None
    before = counts if counted else np.zeros(len(ids), bool)
    for size in range(1, max(sizes) + 1):
        if size > 1:
            marks_at = marks_at[:-1] * _STEP + hashes[ids[size - 1:]]
            counts, before = good[:-1] & good[1:], old[:-1] & old[1:]
        if not counts.any():
            return
        if size in sizes:
            places = np.flatnonzero(counts & ~before)
            if len(places):
                phrases, n = _distinct([ids[places + k] for k in range(size)], len(known))
                yield size, pc.binary_join_element_wise(*(names.take(pa.array(w)) for w in phrases), " "), n
        marks = proposed.places_of(marks_at)
        good = counts & proposed.has(marks)
        old = before
        if counted:
            good |= counts & ~before
            old = before & counted.has(marks)


def _distinct(columns: list[np.ndarray], n_words: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct rows of some columns of word numbers, and how often each occurs.

    A row is packed into one number, which is sorted alone. Where that would not fit
    into 63 bits, the words so far are numbered anew first.
    """
    packed, span, heads = columns[0], n_words, None
    for k, column in enumerate(columns[1:], 1):
        if span * n_words >= 1 << 63:
            heads, packed = _distinct_numbers(packed, columns[:k])
            span = len(heads[0])
        packed, span = packed * n_words + column, span * n_words
    found, n = np.unique(packed, return_counts=True)
    words = []
    while len(words) < len(columns) - (len(heads) if heads else 1):
        found, word = np.divmod(found, n_words)
        words.insert(0, word)
    return ([h[found] for h in heads] if heads else [found]) + words, n


def _distinct_numbers(packed: np.ndarray, columns: list[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Number the distinct values from 0; returns the columns of each number, and each row's number."""
    _, first, numbers = np.unique(packed, return_index=True, return_inverse=True)
    return [c[first] for c in columns], numbers


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, list[pa.Buffer]]]:
    """Groups of about ``BYTES_AT_ONCE`` bytes of text, by language."""
    group, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            group[lang.as_py()].append(text.as_buffer())
            size += text.as_buffer().size
            if size >= BYTES_AT_ONCE:
                yield group
                group, size = defaultdict(list), 0
    if group:
        yield group


def _count(texts: DataFrame, proposed: Marks, sizes: range, counted: Marks | None = None) -> tuple[DataFrame, Broadcast]:
    """Sum the counts of phrases over a table ``lang, text``; the empty phrase stands for all words.

    Also returns the tables of marks that the tasks were sent, to be dropped after use.
    """
    context = texts.sparkSession.sparkContext
    tables = context.broadcast((proposed.bits, None if counted is None else counted.bits))

    def rows(lang: str, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.repeat(lang, len(n)), phrases, pa.array(n, pa.int64())], ["lang", "phrase", "n"])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, seen = (None if bits is None else Marks(bits) for bits in tables.value)
        for group in _by_language(batches):
            for lang, part in group.items():
                for size, phrases, n in phrase_counts(part, lang, marks, seen, sizes):
                    if size == 1:
                        yield rows(lang, pa.array([""]), n.sum(keepdims=True))
                    yield rows(lang, phrases, n)

    size = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    summed = texts.mapInArrow(counts, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return summed.withColumn("size", size), tables


def frequent_phrases(docs: DataFrame, least: int = 30, longest: int = 4, text_column: str = "text",
                     lang_column: str = "lang") -> DataFrame:
    """Count all phrases of up to ``longest`` words that occur at least ``least`` times.

    Returns ``lang, size`` (words), ``phrase`` and ``n``, exactly, single words included; the
    row of size 0 has the number of all words of the language. A-Z are lower-cased. Phrases
    end at punctuation ``. , ; : ! ?`` and line ends; words are separated by blanks and tabs.
    A null language is ``und``; null and empty texts have no words, repeated rows count each
    time, other columns are ignored and an empty table gives an empty result.

    This is Toivonen's way. A sample of the documents proposes phrases, one length after the
    other. A full pass counts these exactly, and with them their border: phrases that
    weren't proposed, though all shorter phrases in them were. Where such a phrase turns
    out to be frequent, longer ones around it may have been missed, and a second full pass
    counts these, whatever their length. So the sample decides how much is counted, but not
    the result.

    Proposed phrases reach the tasks as a bit table of a bounded size. Where phrases share a
    bit, some are counted needlessly.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_column).alias("text")).where("text != ''")
    sample = texts.where(F.pmod(F.xxhash64("text"), F.lit(SAMPLE_OF)) == 0)
    proposed = Marks.for_text(texts.agg(F.sum(F.char_length("text"))).first()[0] or 0)
    for size in range(1, longest):
        phrases, sent = _count(sample, proposed, range(size, size + 1))
        proposed = proposed.with_phrases(phrases.where(f"size > 0 and n >= {SAMPLE_LEAST}"))
        sent.unpersist()
    phrases, sent = _count(texts, proposed, range(1, longest + 1))
    found = written(phrases.where(f"size = 0 or n >= {least}"), "phrase-counts")
    sent.unpersist()
    frequent = proposed.with_phrases(found.where(f"size between 1 and {longest - 1}"))
    if np.array_equal(proposed.bits, frequent.bits):
        return found
    phrases, sent = _count(texts, frequent, range(2, longest + 1), proposed)
    missed = written(phrases.where(f"n >= {least}"), "phrase-counts")
    sent.unpersist()
    return found.union(missed)


def _parts(phrase: str, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, size), " ")


def collocations(phrases: DataFrame, most: int = 2000, inside_percent: int = 80) -> DataFrame:
    """Rank the phrases of each language by how much their words belong together.

    ``phrases`` is a result of :func:`frequent_phrases`. A phrase with count ``a`` is cut
    in two parts with counts ``l`` and ``r``, which gives the score ``2000000 * a / (l + r)``,
    rounded down; its weakest cut counts, of equal ones the first. A phrase goes if a longer
    one around it occurs at least ``inside_percent`` % as often. The ``most`` best phrases of each
    language are returned as ``lang, rank`` (from 1), ``phrase, a, l, r, n, score``; ``n`` is the
    number of all words of the language. Ties go to the more frequent phrase, then by
    code point.
    """
    longer = phrases.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    cuts = longer.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    halves = cuts.withColumn("half", F.explode(F.array(
        F.struct(F.lit(True).alias("first"), _parts("phrase", F.lit(1), F.col("cut")).alias("part")),
        F.struct(F.lit(False).alias("first"), _parts("phrase", F.col("cut") + 1, F.col("size")).alias("part")))))
    counts = phrases.where("size > 0").select("lang", F.col("phrase").alias("part"), F.col("n").alias("f"))
    cut = halves.select("lang", "phrase", "a", "cut", "half.*").join(counts, ["lang", "part"]).groupBy(
        "lang", "phrase", "a", "cut").agg(F.max(F.when(F.col("first"), F.col("f"))).alias("l"),
                                          F.max(F.when(~F.col("first"), F.col("f"))).alias("r"))
    score = F.expr("cast(a as decimal(19,0)) * 2000000 div (cast(l as decimal(19,0)) + r)")
    scored = cut.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("weakest")).select("lang", "phrase", "a", "weakest.*")

    inner = longer.where("size > 2").select("lang", "a", "size", "phrase", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), s -> struct(s, m))))")
    ).alias("at")).select("lang", _parts("phrase", F.col("at.s"), F.col("at.m")).alias("phrase"), "a")
    around = inner.groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("around") < inside_percent * F.col("a"), F.lit(True)))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parted = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS)))
    first = parted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(
        F.col("rank") <= most)
    best = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(
        F.col("rank") <= most)
    words = phrases.where("size = 0").select("lang", "n")
    return best.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
