"""Toxicity scores from a small recurrent network over words and their characters."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroweather.llm.storage import written

#: Words in a window, and from one window's start to the next.
WINDOW, STRIDE = 32, 24
#: Sizes: recurrent state per direction, attention, inputs from words and from characters.
STATE, ATTEND, WORD_INPUTS, CHAR_INPUTS = 8, 8, 8, 8
WORD_BUCKETS, GRAM_BUCKETS = 1 << 13, 1 << 14
#: Texts are scored in groups of about this many characters, windows in groups of this many.
CHARS_AT_ONCE, WINDOWS_AT_ONCE = 1_000_000, 2048

_SPACED = (string.punctuation + string.digits).encode()
_CLEAN = bytes.maketrans(string.ascii_uppercase.encode() + _SPACED,
                         string.ascii_lowercase.encode() + b" " * len(_SPACED))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Windows:
    """Overlapping windows over whole texts, as numbers of the distinct words.

    ``ids`` is words by windows; 0 stands for no word. ``first`` is the first window
    of each text. Every word is in a window; an empty text has one empty window.
    """

    def __init__(self, texts: list[str | None]):
        split = [text.encode().translate(_CLEAN).split() if text else [] for text in texts]
        known = defaultdict(count(1).__next__)
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        ids = np.fromiter(map(known.__getitem__, chain.from_iterable(split)), np.int32, sizes.sum())
        self.words = list(known)
        ids = np.concatenate((ids, np.zeros(WINDOW, np.int32)))
        begin = np.cumsum(sizes) - sizes
        counts = 1 + -(-np.maximum(0, sizes - WINDOW) // STRIDE)
        self.first = np.cumsum(counts) - counts
        self.text = np.repeat(np.arange(len(texts)), counts)
        place = STRIDE * (np.arange(len(self.text)) - self.first[self.text])
        place = np.minimum(place, np.maximum(0, sizes - WINDOW)[self.text])
        at = place + np.arange(WINDOW)[:, None]
        self.ids = np.where(at < sizes[self.text], ids[np.minimum(at + begin[self.text], len(ids) - 1)], 0)


class WordFeatures:
    """Per distinct word, the bucket of the word and those of its character 4-grams."""

    def __init__(self, words: list[bytes]):
        self.word = np.fromiter(map(crc32, words), np.uint32, len(words)) % WORD_BUCKETS
        text = np.frombuffer(b"^" + b"$^".join(words) + b"$^", np.uint8).astype(np.uint32)
        code = text[:-3] | text[1:-2] << 8 | text[2:-1] << 16 | text[3:] << 24
        size = np.fromiter(map(len, words), np.int64, len(words)) + 2
        self.grams = np.maximum(1, size - 3)
        self.gram = ((code * np.uint32(2654435761)) >> np.uint32(32 - 14))[_runs(np.cumsum(size) - size, self.grams)]

    def some(self, chosen: np.ndarray) -> WordFeatures:
        """The features of the chosen words alone."""
        part = object.__new__(WordFeatures)
        part.word, part.grams = self.word[chosen], self.grams[chosen]
        part.gram = self.gram[_runs((np.cumsum(self.grams) - self.grams)[chosen], part.grams)]
        return part


def _runs(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of several runs, one run after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class ToxicityNetwork:
    """A bidirectional gated recurrent network with attention pooling, in numpy.

    A word's input is a vector of its own and the sum of its character 4-grams'
    vectors. Both directions run side by side as the first axis of the arrays; the
    last axis is the windows.
    """

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)

        def weights(*shape: int, scale: float) -> np.ndarray:
            return (scale * rng.standard_normal(shape)).astype(np.float32)

        inputs = WORD_INPUTS + CHAR_INPUTS
        self.p = {
            "word": weights(WORD_BUCKETS, WORD_INPUTS, scale=0.05),
            "gram": weights(GRAM_BUCKETS, CHAR_INPUTS, scale=0.05),
            "in": weights(inputs, 6 * STATE, scale=inputs ** -0.5), "in_bias": np.zeros(6 * STATE, np.float32),
            "state": weights(2, 3 * STATE, STATE, scale=STATE ** -0.5),
            "attend": weights(ATTEND, 2 * STATE, scale=(2 * STATE) ** -0.5), "focus": weights(ATTEND, scale=0.3),
            "out": weights(2 * STATE, scale=0.3), "out_bias": np.zeros(1, np.float32),
        }
        self.slope, self.shift = 1.0, 0.0

    def gates(self, words: WordFeatures) -> tuple[np.ndarray, np.ndarray]:
        """The inputs of each distinct word and what they add to the gates; row 0 is no word."""
        inputs = np.zeros((len(words.word) + 1, WORD_INPUTS + CHAR_INPUTS), np.float32)
        if len(words.word):
            inputs[1:, :WORD_INPUTS] = self.p["word"][words.word]
            inputs[1:, WORD_INPUTS:] = np.add.reduceat(self.p["gram"][words.gram], np.cumsum(words.grams) - words.grams)
        gates = inputs @ self.p["in"] + self.p["in_bias"]
        gates[0] = 0
        return inputs, gates

    def run(self, gates: np.ndarray, ids: np.ndarray, keep: list | None = None) -> np.ndarray:
        """The logit of each window. ``keep`` gets what learning needs."""
        (steps, n), zr, new_gate = ids.shape, slice(0, 2 * STATE), slice(2 * STATE, 3 * STATE)
        h, states = np.zeros((2, STATE, n), np.float32), np.empty((steps, 2 * STATE, n), np.float32)
        ahead, back = (np.ascontiguousarray(g) for g in np.split(gates, 2, axis=1))
        x = np.empty((2, 3 * STATE, n), np.float32)
        for t in range(steps):
            x[0], x[1] = ahead.take(ids[t], 0).T, back.take(ids[steps - 1 - t], 0).T
            u = self.p["state"] @ h
            both = _sigmoid(x[:, zr] + u[:, zr])
            z, r = both[:, :STATE], both[:, STATE:]
            new = np.tanh(x[:, new_gate] + r * u[:, new_gate])
            if keep is not None:
                keep.append((h, u, z, r, new))
            h = new + z * (h - new)
            states[t, :STATE], states[steps - 1 - t, STATE:] = h
        seen = np.tanh(self.p["attend"] @ states)
        focus = np.where(ids > 0, self.p["focus"] @ seen, np.float32(-30))
        focus = np.exp(focus - focus.max(0))
        focus /= focus.sum(0)
        pooled = np.einsum("tn,thn->hn", focus, states)
        if keep is not None:
            keep.append((states, seen, focus, pooled))
        return self.p["out"] @ pooled + self.p["out_bias"]

    def gradients(self, inputs: np.ndarray, words: WordFeatures, ids: np.ndarray, keep: list,
                  error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of all weights, given the loss's gradient by each window's logit."""
        p, (states, seen, focus, pooled) = self.p, keep[-1]
        g = {"out": pooled @ error, "out_bias": error.sum(keepdims=True)}
        d_pooled = p["out"][:, None] * error
        by_focus = np.einsum("thn,hn->tn", states, d_pooled)
        d_focus = focus * (by_focus - (focus * by_focus).sum(0))
        g["focus"] = np.einsum("tan,tn->a", seen, d_focus)
        d_seen = p["focus"][:, None] * d_focus[:, None] * (1 - seen ** 2)
        g["attend"] = (d_seen @ states.transpose(0, 2, 1)).sum(0)
        d_states = focus[:, None] * d_pooled + p["attend"].T @ d_seen
        (steps, n), new_gate = ids.shape, slice(2 * STATE, 3 * STATE)
        d_h, flow = np.zeros((2, STATE, n), np.float32), np.empty((2, steps, n, 3 * STATE), np.float32)
        g["state"] = np.zeros_like(p["state"])
        for t in reversed(range(steps)):
            h, u, z, r, new = keep[t]
            d_h = d_h + np.stack((d_states[t, :STATE], d_states[steps - 1 - t, STATE:]))
            d_new = d_h * (1 - z) * (1 - new ** 2)
            d_z = d_h * (h - new) * z * (1 - z)
            d_r = d_new * u[:, new_gate] * r * (1 - r)
            d_u = np.concatenate((d_z, d_r, d_new * r), axis=1)
            flow[:, t] = np.concatenate((d_z, d_r, d_new), axis=1).transpose(0, 2, 1)
            g["state"] += d_u @ h.transpose(0, 2, 1)
            d_h = d_h * z + p["state"].transpose(0, 2, 1) @ d_u
        d_gates = np.zeros((len(inputs), 6 * STATE), np.float32)
        for side, order in enumerate((ids, ids[::-1])):
            sort = np.argsort(order, axis=None, kind="stable")
            found, start = np.unique(order.ravel()[sort], return_index=True)
            d_gates[found, 3 * STATE * side:3 * STATE * (side + 1)] = np.add.reduceat(
                flow[side].reshape(-1, 3 * STATE)[sort], start)
        d_gates[0] = 0
        g["in"], g["in_bias"] = inputs.T @ d_gates, d_gates.sum(0)
        d_inputs = (d_gates @ p["in"].T)[1:]
        g["word"], g["gram"] = np.zeros_like(p["word"]), np.zeros_like(p["gram"])
        np.add.at(g["word"], words.word, d_inputs[:, :WORD_INPUTS])
        np.add.at(g["gram"], words.gram, np.repeat(d_inputs[:, WORD_INPUTS:], words.grams, axis=0))
        return g

    def window_logits(self, windows: Windows, words: WordFeatures) -> np.ndarray:
        _, gates = self.gates(words)
        return np.concatenate([self.run(gates, windows.ids[:, at:at + WINDOWS_AT_ONCE])
                               for at in range(0, windows.ids.shape[1], WINDOWS_AT_ONCE)])

    def logits(self, texts: list[str | None]) -> np.ndarray:
        """The highest window logit of each text."""
        windows = Windows(texts)
        return np.maximum.reduceat(self.window_logits(windows, WordFeatures(windows.words)), windows.first)

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return _sigmoid(self.slope * self.logits(texts).astype(float) + self.shift) if texts else np.zeros(0)


def train(texts: list[str | None], labels: np.ndarray, steps: int = 300, batch: int = 256, rate: float = 0.01,
          seed: int = 7) -> ToxicityNetwork:
    """Fit the network to texts with labels 0 and 1; with one label alone, all texts score 0.

    Labels are given for texts, not for windows, and a text is toxic if one window is.
    So the network first learns from any window of a text, and then from the window of
    each text that it scores highest, half of the time beside any other one for the clean
    texts. A fifth of the texts is kept back to fit the slope and shift that turn a
    text's highest logit into a probability.
    """
    network, rng = ToxicityNetwork(seed), np.random.default_rng(seed)
    labels = np.asarray(labels, np.float32)
    if len(np.unique(labels)) < 2:
        network.slope, network.shift = 0.0, -np.inf
        return network
    windows = Windows(texts)
    words = WordFeatures(windows.words)
    counts = np.diff(windows.first, append=len(windows.text))
    back = rng.random(len(texts)) < 0.2
    if any(len(np.unique(labels[part])) < 2 for part in (back, ~back)):
        back[:] = True
    learning = [np.flatnonzero((labels == c) & (~back | back.all())) for c in (0, 1)]
    moments, best = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}, None
    for step in range(1, steps + 1):
        if step > steps // 4 and step % (steps // 6) == 1:
            best = np.lexsort((-network.window_logits(windows, words), windows.text))[windows.first]
        chosen = np.concatenate([rng.choice(t, batch // 2) for t in learning])
        picked, target = windows.first[chosen] + rng.integers(counts[chosen]), labels[chosen]
        if best is not None:
            picked = np.where((target == 1) | (rng.random(batch) < 0.5), best[chosen], picked)
        used, ids = np.unique(np.append(0, windows.ids[:, picked]), return_inverse=True)
        ids, mine, keep = ids[1:].reshape(-1, batch), words.some(used[1:] - 1), []
        inputs, gates = network.gates(mine)
        error = ((_sigmoid(network.run(gates, ids, keep)) - target) / batch).astype(np.float32)
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for name, g in network.gradients(inputs, mine, ids, keep, error).items():
            mean, square = moments[name]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            network.p[name] -= now * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    highest = np.maximum.reduceat(network.window_logits(windows, words), windows.first).astype(float)
    network.slope, network.shift = _calibrated(highest[back], labels[back])
    return network


def _calibrated(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve through the labels, lightly held back."""
    centre, spread = logits.mean(), logits.std() + 1e-6
    x = np.column_stack(((logits - centre) / spread, np.ones(len(logits))))
    w = np.zeros(2)
    for _ in range(50):
        p = _sigmoid(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag([0.1, 1e-3])
        w -= np.linalg.solve(curve, x.T @ (p - labels) + np.array([0.1, 1e-3]) * w)
    slope = max(0.0, w[0]) / spread
    return slope, w[1] - slope * centre


def train_on(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             label_column: str = "toxic", most_texts: int = 1000, most_chars: int = 20_000_000,
             seed: int = 7) -> ToxicityNetwork:
    """Fit the network to the documents that a table of labels names.

    At most ``most_texts`` different texts of each label are used, chosen by a hash of the
    text, and of these only as many as have ``most_chars`` characters together; so the
    training set stays bounded while the tables grow, and copies of a text take no other's
    place. Ids, lengths and hashes alone choose them; then the chosen texts are read. Null ids
    and labels are left out. Without texts of both labels there is nothing to tell apart,
    and the network scores every text 0.
    """
    text = F.col(text_column)
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where(
        "id is not null and label in (0, 1)")
    keyed = docs.select(F.col(id_column).alias("id"), F.xxhash64(text, F.lit(seed)).alias("hash"), text.alias("text"))
    found = written(keyed.select("id", "hash", F.coalesce(F.char_length("text"), F.lit(0)).alias("chars")).join(
        known, "id").groupBy("label", "hash").agg(F.min("id").alias("id"), F.min("chars").alias("chars")), "labelled-texts")
    parts = [found.where(F.col("label") == c).orderBy("hash").limit(most_texts).toPandas() for c in (0, 1)]
    chosen = pd.concat([p[p["chars"].cumsum() <= most_chars // 2] for p in parts])
    texts = keyed.where(F.col("id").isin(chosen["id"].tolist())).join(
        F.broadcast(docs.sparkSession.createDataFrame(chosen[["id", "hash", "label"]], found.select(
            "id", "hash", "label").schema)), ["id", "hash"]).dropDuplicates(["label", "hash"]).toPandas()
    sample = texts.sort_values(["label", "hash"])
    return train(sample["text"].tolist(), sample["label"].to_numpy(), seed=seed)


def toxicity(text: Column | str, network: ToxicityNetwork) -> Column:
    """Column of scores from 0 to 1: how likely a text is toxic.

    All overlapping windows of the whole text are scored, and the highest one counts. A
    null or empty text gets the score of an empty window.
    """

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            groups = texts.str.len().fillna(0).cumsum() // CHARS_AT_ONCE
            yield pd.concat([pd.Series(network.scores(part.tolist())) for _, part in texts.groupby(groups, sort=False)]
                            or [pd.Series(dtype=float)], ignore_index=True)

    return scored(text)
