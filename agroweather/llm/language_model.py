"""Scoring texts with an interpolated modified Kneser-Ney n-gram model.

Spark counts the n-grams and writes them as sorted arrays of hashes to a shared folder.
The tasks that score texts map these files into memory and read what they look up.
"""

from __future__ import annotations

import os
import pickle
import string
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, count
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroweather.llm.storage import written
from agroweather.session import new_output_dir

#: Texts are counted and scored in groups of about this many characters.
CHARS_AT_ONCE = 6_000_000
#: Characters of the corpus whose n-grams one task sums up, about.
CHARS_A_PART = 16_000_000
#: Tokens before the first word and after the last. No word is white space.
START, END = (xxhash.xxh64_intdigest(w) for w in (b"\n", b" "))
#: Added to every word's count in the base score.
ADDED = 0.1
PACKED = "kind string, part int, data binary, totals array<long>"

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
_MIX = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """Where a model lies and the few numbers that hold for all of it.

    ``discounts`` has, per order from 1 up, what n-grams seen once, twice and more often
    lose. ``tokens`` and ``words`` are all and the different tokens learned from,
    ``pairs`` the sum of the counts of order 1.
    """

    folder: str
    order: int
    parts: int
    discounts: tuple[tuple[float, float, float], ...]
    tokens: int
    words: int
    pairs: int
    unseen: float


def mounted_folder(path: str) -> str:
    """The path of a shared folder in the file system of each machine."""
    url = urlparse(path)
    if url.scheme not in ("", "file"):
        raise ValueError(f"models are mapped into memory, so their folder must be mounted on all machines: {path}")
    return unquote(url.path) if url.scheme else path


class Tokens:
    """The tokens of some texts: words and then an end for each text.

    ``known`` are the hashes of the different tokens, ``ids`` their numbers in text order,
    and ``ends`` the place after each text's last token.
    """

    def __init__(self, texts: list[str | None]):
        split = [t.encode().translate(_LOWER).split() if t else [] for t in texts]
        number = defaultdict(count(1).__next__)
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        words = np.fromiter(map(number.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
        self.known = np.fromiter(chain((END,), map(xxhash.xxh64_intdigest, number)), np.uint64, len(number) + 1)
        self.ends = np.cumsum(sizes + 1)
        self.ids = np.insert(words, np.cumsum(sizes), 0)

    def contexts(self, order: int) -> np.ndarray:
        """Per token, hashes of the ``order - 1`` tokens before it, of one less, and so on."""
        starts = np.repeat(self.ends - np.diff(self.ends, prepend=0), np.diff(self.ends, prepend=0))
        at, hashes = np.arange(len(self.ids)), self.known[self.ids]
        out, key = [], np.zeros(len(at), np.uint64)
        for back in range(1, order):
            before = np.where(at - back >= starts, hashes[np.maximum(at - back, 0)], np.uint64(START))
            key = mixed(key, before)
            out.append(key)
        return np.array(out[::-1], np.uint64).reshape(order - 1, len(at))


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash from two; the order counts."""
    x = (a ^ (a >> np.uint64(29))) * _MIX + b
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def grid(parts: int) -> tuple[int, int]:
    """Rows and columns that n-grams are dealt to, by context and by last token.

    So the many continuations of a frequent word are shared by several tasks.
    """
    columns = int(parts ** 0.5)
    return parts // columns, columns


class Grams:
    """Different n-grams with two counts: how often they count for the model, and how
    often they occur. ``contexts`` has a row per length, the longest first."""

    def __init__(self, contexts: np.ndarray, tokens: np.ndarray, counts: np.ndarray, seen: np.ndarray):
        self.contexts, self.tokens, self.counts, self.seen = contexts, tokens, counts, seen

    @classmethod
    def summed(cls, contexts: np.ndarray, tokens: np.ndarray, counts: np.ndarray, seen: np.ndarray) -> Grams:
        order = np.lexsort((tokens, *contexts[:1]))
        tokens, contexts = tokens[order], contexts[:, order]
        new = np.concatenate((np.ones(min(1, len(order)), bool), tokens[1:] != tokens[:-1]))
        if len(contexts):
            new[1:] |= contexts[0, 1:] != contexts[0, :-1]
        first = np.flatnonzero(new)
        if not len(first):
            return cls(contexts, tokens, counts, seen)
        return cls(contexts[:, first], tokens[first], np.add.reduceat(counts[order], first),
                   np.add.reduceat(seen[order], first))

    @classmethod
    def joined(cls, packed: list[bytes]) -> Grams:
        some = [cls.unpacked(p) for p in packed]
        return cls.summed(np.concatenate([g.contexts for g in some], axis=1), *(
            np.concatenate([getattr(g, name) for g in some]) for name in ("tokens", "counts", "seen")))

    def packed(self) -> bytes:
        """All in few bytes: each context and token once, and the pairs as steps between them."""
        _, at, own = np.unique(self.contexts[0], return_index=True, return_inverse=True) if len(self.contexts) else (
            None, np.zeros(1, int), np.zeros(len(self.tokens), int))
        tokens, last = np.unique(self.tokens, return_inverse=True)
        steps = np.diff(own * len(tokens) + last, prepend=0)
        small = [x.astype(np.uint32) if not len(x) or x.max() < 1 << 32 else x for x in (steps, self.counts, self.seen)]
        if np.array_equal(small[1], small[2]):
            small[2] = None
        return zstandard.compress(pickle.dumps((self.contexts[:, at], tokens, *small)), 1)

    @classmethod
    def unpacked(cls, data: bytes) -> Grams:
        contexts, tokens, steps, counts, seen = pickle.loads(zstandard.decompress(data))
        own, last = np.divmod(np.cumsum(steps.astype(np.int64)), max(1, len(tokens)))
        counts = counts.astype(np.int64)
        return cls(contexts[:, own], tokens[last], counts, counts if seen is None else seen.astype(np.int64))

    def dealt(self, parts: int) -> Iterator[dict]:
        """The n-grams by the part that sums them up, as packed rows."""
        rows, columns = grid(parts) if len(self.contexts) else (parts, 1)
        part = part_of(self.contexts[0], rows) * columns + part_of(mixed(self.tokens, self.tokens), columns) if len(
            self.contexts) else part_of(self.tokens, parts)
        order = np.argsort(part, kind="stable")
        for some in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            if len(some):
                mine = Grams(self.contexts[:, some], self.tokens[some], self.counts[some], self.seen[some])
                yield {"kind": "grams", "part": int(part[some[0]]), "data": mine.packed()}


def save(folder: str, name: str, **columns: np.ndarray) -> None:
    """Write arrays side by side. A repeated task replaces its files by equal ones."""
    for column, values in columns.items():
        own = f"{folder}/.{uuid.uuid4().hex}"
        with open(own, "wb") as file:
            np.save(file, values)
        os.replace(own, f"{folder}/{name}-{column}.npy")


def learn(texts: DataFrame, order: int = 2, text_column: str = "text") -> LanguageModel:
    """Count the n-grams of all ``texts`` and write the model to a new shared folder.

    A-Z are lower-cased; tokens are the words between white space and one end a text.
    Null and empty texts have the end alone, repeated rows count each time and other
    columns are ignored. A model of an empty table gives every token the same chance.

    The highest order counts how often an n-gram occurs, lower ones how many different
    tokens come before it. An n-gram is known by 64-bit hashes of its context and last token.
    """
    spark = texts.sparkSession
    text = F.col(text_column)
    chars = texts.agg(F.sum(F.char_length(text))).first()[0] or 0
    parts, folder = max(4, -(-chars // CHARS_A_PART)), mounted_folder(new_output_dir(spark, "language-model"))
    os.makedirs(folder)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch["text"].groupby(batch["text"].str.len().fillna(0).cumsum() // CHARS_AT_ONCE):
                tokens = Tokens(part.tolist())
                one = np.ones(len(tokens.ids), np.int64)
                grams = Grams.summed(tokens.contexts(order), tokens.known[tokens.ids], one, one)
                yield _table(grams.dealt(parts))

    rows, totals = texts.select(text.alias("text")).mapInPandas(counted, PACKED), []
    for n in range(order, 0, -1):
        done = written(rows.groupBy("part").applyInPandas(_part_writer(n, folder, parts), PACKED), f"model-order-{n}")
        written(done.where("kind = 'contexts'").groupBy("part").applyInPandas(_context_writer(n, folder), "part int"),
                f"model-contexts-{n}")
        totals.append([x or 0 for x in done.agg(*(F.sum(F.col("totals")[i]) for i in range(7))).first()])
        rows = done.where("kind = 'grams'")
    discounts = tuple(_discounts(t[:4]) for t in reversed(totals))
    once, twice, _, _, words, pairs, tokens = totals[-1]
    lost = sum(d * n for d, n in zip(discounts[0], (once, twice, words - once - twice), strict=True))
    return LanguageModel(folder, order, parts, discounts, tokens, words, pairs,
                         (lost / pairs if pairs else 1.0) / (words + 1))


def _table(rows: Iterator[dict]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["kind", "part", "data", "totals"]).astype(object).where(lambda x: x.notna(), None)


def _part_writer(n: int, folder: str, parts: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    return lambda key, group: _table(_sum_part(Grams.joined(group["data"].tolist()), n, key[0], folder, parts))


def _context_writer(n: int, folder: str) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    return lambda key, group: _sum_contexts(key[0], group["data"], n, folder)


def _sum_part(grams: Grams, n: int, part: int, folder: str, parts: int) -> Iterator[dict]:
    """Write a part's n-grams; pass on their contexts, shorter n-grams and totals."""
    counts = grams.counts
    if n > 1:
        keys = mixed(grams.contexts[0], grams.tokens)
        order = np.argsort(keys)
        save(folder, f"grams{n}-{part}", keys=keys[order], counts=_narrow(counts[order]))
        starts = np.flatnonzero(np.diff(grams.contexts[0], prepend=grams.contexts[0, :1] + np.uint64(1)))
        sums = np.array([np.add.reduceat(x, starts, dtype=np.int64)
                         for x in (counts, counts == 1, counts == 2, counts > 2)])
        own = grams.contexts[0, starts]
        where = part_of(own, parts)
        for some in np.split(np.argsort(where, kind="stable"), np.cumsum(np.bincount(where, minlength=parts))[:-1]):
            if len(some):
                yield {"kind": "contexts", "part": int(where[some[0]]),
                       "data": zstandard.compress(pickle.dumps((own[some], _narrow(sums[:, some]))), 1)}
        yield from Grams.summed(grams.contexts[1:], grams.tokens, np.ones_like(counts), grams.seen).dealt(parts)
    else:
        save(folder, f"words-{part}", keys=grams.tokens, counts=_narrow(counts), seen=_narrow(grams.seen))
    totals = [*((counts == k).sum() for k in range(1, 5)), len(counts), counts.sum(), grams.seen.sum()]
    yield {"kind": "totals", "part": part, "totals": [int(t) for t in totals]}


def _sum_contexts(part: int, packed: pd.Series, n: int, folder: str) -> pd.DataFrame:
    """Write how often each context occurs and how many different tokens follow it once,
    twice and more often."""
    keys, sums = zip(*(pickle.loads(zstandard.decompress(data)) for data in packed), strict=True)
    keys, sums = np.concatenate(keys), np.concatenate(sums, axis=1).astype(np.int64)
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(np.diff(keys[order], prepend=keys[order][:1] + np.uint64(1)))
    save(folder, f"contexts{n}-{part}", keys=keys[order][starts],
         sums=_narrow(np.add.reduceat(sums[:, order], starts, axis=1).T))
    return pd.DataFrame({"part": [part]})


def _narrow(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.uint32) if not counts.size or counts.max() < 1 << 32 else counts


def _discounts(n: np.ndarray) -> tuple[float, float, float]:
    """What to take off counts of 1, 2 and more, from how many n-grams have counts 1 to 4.

    Where a small corpus lacks one of these, the usual 0.5, 1 and 1.5 are taken.
    """
    n1, n2, n3, n4 = map(float, n)
    if min(n1, n2, n3, n4) > 0:
        y = n1 / (n1 + 2 * n2)
        found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
        if all(0 <= d <= k for k, d in enumerate(found, 1)):
            return found
    return 0.5, 1.0, 1.5


@lru_cache(maxsize=1024)
def _mapped(path: str) -> np.ndarray | None:
    return np.load(path, mmap_mode="r") if os.path.exists(path) else None


class Reader:
    """Looks up n-grams in the mapped files of a model."""

    def __init__(self, model: LanguageModel):
        self.model = model

    def find(self, name: str, part: np.ndarray, keys: np.ndarray, *columns: str) -> list[np.ndarray]:
        """The values of each key; 0 where the model lacks it."""
        found = [None] * len(columns)
        order = np.lexsort((keys, part))
        for some in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            path = f"{self.model.folder}/{name}-{part[some[0]] if len(some) else 0}"
            have = _mapped(f"{path}-keys.npy")
            if have is None or not len(have) or not len(some):
                continue
            at = np.minimum(np.searchsorted(have, keys[some]), len(have) - 1)
            hit = have[at] == keys[some]
            for i, column in enumerate(columns):
                values = _mapped(f"{path}-{column}.npy")
                if found[i] is None:
                    found[i] = np.zeros((len(keys), *values.shape[1:]), np.int64)
                found[i][some[hit]] = values[at[hit]]
        return [np.zeros(len(keys), np.int64) if f is None else f for f in found]

    def scores(self, texts: list[str | None]) -> pd.DataFrame:
        """Per text ``n_tokens, n_known, base_score, score``."""
        model, tokens = self.model, Tokens(texts)
        counts, seen = self.find("words", part_of(tokens.known, model.parts), tokens.known, "counts", "seen")
        base = np.log10((seen + ADDED) / (model.tokens + ADDED * (model.words + 1)))
        chance = _kept(counts, model.discounts[0]) / max(1, model.pairs) + model.unseen
        chance, contexts, words = chance[tokens.ids], tokens.contexts(model.order), tokens.known[tokens.ids]
        rows, columns = grid(model.parts)
        for n in range(2, model.order + 1):
            context, discounts = contexts[model.order - n], model.discounts[n - 1]
            keys, first, back = np.unique(mixed(context, words), return_index=True, return_inverse=True)
            part = part_of(context[first], rows) * columns + part_of(mixed(words[first], words[first]), columns)
            gram = self.find(f"grams{n}", part, keys, "counts")[0][back]
            keys, back = np.unique(context, return_inverse=True)
            sums = self.find(f"contexts{n}", part_of(keys, model.parts), keys, "sums")[0]
            if sums.ndim == 1:
                continue
            total = np.maximum(1, sums[:, 0])
            left = np.where(sums[:, 0] > 0, sums[:, 1:] @ np.array(discounts) / total, 1.0)
            chance = _kept(gram, discounts) / total[back] + left[back] * chance
        starts = tokens.ends - np.diff(tokens.ends, prepend=0)
        return pd.DataFrame({
            "n_tokens": np.diff(tokens.ends, prepend=0), "n_known": np.add.reduceat((seen > 0)[tokens.ids], starts, dtype=int),
            "base_score": np.add.reduceat(base[tokens.ids], starts), "score": np.add.reduceat(np.log10(chance), starts)})


def _kept(counts: np.ndarray, discounts: tuple[float, float, float]) -> np.ndarray:
    """Counts less their discount."""
    return np.maximum(0.0, counts - np.array((0.0, *discounts))[np.minimum(counts, 3)])


def text_scores(text: Column | str, model: LanguageModel) -> Column:
    """Column of structs ``n_tokens, n_known, base_score, score`` for whole texts.

    ``score`` is the log10 of a text's probability, its end included; ``base_score`` is the
    same for single tokens with 0.1 added to each count. ``n_known`` tokens are in the model.
    The perplexity is ``10 ** (-score / n_tokens)``. A null text counts as empty.
    """

    @F.pandas_udf("n_tokens long, n_known long, base_score double, score double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = Reader(model)
        for texts in batches:
            groups = texts.str.len().fillna(0).cumsum() // CHARS_AT_ONCE
            done = [reader.scores(part.tolist()) for _, part in texts.groupby(groups, sort=False)]
            yield pd.concat(done, ignore_index=True) if done else reader.scores([None]).head(0)

    return scored(text)
