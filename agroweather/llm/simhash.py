"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agroweather.llm.components import connected_components
from agroweather.llm.storage import written

FINGERPRINT_BITS = 64
HASH_SEED = 42
UPPER, LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
#: Texts are hashed in groups of about this many shingles, which bounds a task's memory.
SHINGLES_AT_ONCE = 500_000
#: Blocks of a fingerprint; a pair within d bits agrees on all but d of them.
BLOCKS = 6
#: Blocks for keys that more than CROWDED fingerprints share.
FINE_BLOCKS = 16
CROWDED = 2000


def fingerprints(texts: list[str | None], shingle_words: int = 3) -> np.ndarray:
    """The SimHash of each text as unsigned 64-bit numbers.

    Words are runs of characters other than ASCII white space, with A-Z lowered;
    shingles are ``shingle_words`` words in a row, counted as often as they occur. A
    text with fewer words is one shingle, and one without words (null too) gets 0.
    """
    lower, digest = bytes.maketrans(UPPER, LOWER), partial(xxhash.xxh64_intdigest, seed=HASH_SEED)
    out = np.zeros(len(texts), np.uint64)
    hashes, starts, rows = array("Q"), [], []
    for row, text in enumerate(texts):
        words = text.encode().translate(lower).split() if text else []
        if words:
            starts.append(len(hashes))
            rows.append(row)
            n = min(shingle_words, len(words))
            hashes.extend(map(digest, map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))))
        if hashes and (len(hashes) >= SHINGLES_AT_ONCE or row == len(texts) - 1):
            out[rows] = _majority_bits(np.frombuffer(hashes, np.uint64), np.array(starts))
            hashes, starts, rows = array("Q"), [], []
    if hashes:
        out[rows] = _majority_bits(np.frombuffer(hashes, np.uint64), np.array(starts))
    return out


def _majority_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per run of hashes, the bits that are set in more than half of it.

    Eight bits are counted at once, one in each byte of a 64-bit sum; a byte holds
    counts up to 255, so runs are added in pieces of that length.
    """
    sizes = np.diff(starts, append=len(hashes))
    pieces = -(-sizes // 255)
    first = np.cumsum(pieces) - pieces
    cuts = np.repeat(starts, pieces) + 255 * (np.arange(pieces.sum()) - np.repeat(first, pieces))
    counts = np.empty((len(starts), 8, 8), np.int64)
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), cuts)
        counts[:, :, bit] = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8), first, axis=0, dtype=np.int64)
    most = (2 * counts > sizes[:, None, None]).astype(np.uint8)
    return np.packbits(most.reshape(-1, 64), axis=1, bitorder="little").view(np.uint64).ravel()


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Column of fingerprints, as signed 64-bit numbers with the same bits."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(fingerprints(texts.tolist(), shingle_words).view(np.int64))

    return simhash(text)


def close_pairs(prints: DataFrame, column: str, max_bits: int = 3, blocks: int = BLOCKS,
                crowded: int = CROWDED) -> DataFrame:
    """Pairs ``low, high`` of different fingerprints at most ``max_bits`` apart.

    Two such fingerprints agree on all but ``max_bits`` of their blocks, so each is
    keyed by every choice of that many blocks fewer, and equal keys are compared. A
    key that more than ``crowded`` fingerprints share would cost the square of its
    size. Its members are keyed anew by finer blocks, which leave so few bits open
    that no key can hold more than ``2 ** (4 * max_bits)`` of them. No pair is lost.
    Nulls are ignored and repeats count once.
    """
    if blocks <= max_bits:
        raise ValueError("a fingerprint needs more blocks than bits may differ")
    distinct = prints.where(F.col(column).isNotNull()).select(F.col(column).alias("print")).distinct()
    keyed = _keyed(distinct, blocks, max_bits)
    shared = keyed.groupBy("choice", "key").agg(F.count("*").alias("members")).where("members > 1")
    keyed = written(keyed.join(shared, ["choice", "key"]), "simhash-keys")
    fine = _keyed(keyed.where(F.col("members") > crowded).select("print").distinct(), FINE_BLOCKS, max_bits)
    pairs = _compared(keyed.where(F.col("members") <= crowded), max_bits)
    return pairs.union(_compared(fine, max_bits)).distinct()


def _keyed(prints: DataFrame, blocks: int, max_bits: int) -> DataFrame:
    edges = [ceil(FINGERPRINT_BITS * i / blocks) for i in range(blocks + 1)]
    parts = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    masks = [sum(kept) for kept in combinations(parts, blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return (prints.select("print", F.posexplode(F.array(*map(F.lit, signed))).alias("choice", "mask"))
            .select("print", "choice", F.col("print").bitwiseAND(F.col("mask")).alias("key")))


def _compared(keyed: DataFrame, max_bits: int) -> DataFrame:
    one = keyed.select("choice", "key", F.col("print").alias("low"))
    other = keyed.select("choice", "key", F.col("print").alias("high"))
    near = F.bit_count(F.col("low").bitwiseXOR(F.col("high"))) <= max_bits
    return one.join(other, ["choice", "key"]).where((F.col("low") < F.col("high")) & near).select("low", "high")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per input row: the id, ``fingerprint`` (16 hexadecimal digits)
    and ``component_id``, the smallest id of its group. Documents without words share
    the fingerprint zero and are linked like any other. Rows with a null id are kept;
    a group in which every id is null has a null ``component_id``. Other columns,
    whatever their names, play no part.

    Equal fingerprints are merged first, so any number of copies costs one entry in
    the search for close pairs.
    """
    marked = written(docs.select(F.col(id_column).alias("id"),
                                 fingerprint(F.col(text_column), shingle_words).alias("print")), "simhash-prints")
    prints = marked.groupBy("print").agg(F.min("id").alias("first_id"))
    groups = connected_components(close_pairs(marked, "print", max_bits), "low", "high")
    rooted = prints.join(groups, prints["print"] == groups["node"], "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("root"))
    rooted = written(rooted, "simhash-groups")
    roots = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (marked.join(rooted.join(roots, "root").select("print", "component_id"), "print")
            .select(F.col("id").alias(id_column), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                    "component_id"))
