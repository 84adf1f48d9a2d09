"""Best-fit packing of tokenised documents into training sequences."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, pairwise
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sequences that a task keeps open at once.
OPEN_SEQUENCES = 1024
#: Words whose ids a process remembers, about; beyond it, those not met for longest are forgotten.
REMEMBERED_WORDS = 400_000
#: Characters that a tokenizer parts from a letter or digit before them.
MARKS = punctuation.encode()
#: New words that the tokenizer gets in one call.
WORDS_AT_ONCE = 500
#: Documents are tokenised in groups of about this many bytes.
BYTES_AT_ONCE = 2_000_000


class OpenSequences:
    """A bounded set of partly filled sequences, found by their free space.

    ``place`` puts a piece into the open sequence that it fills best, or opens one.
    The set of free spaces is a bit set, so the best fit is its lowest set bit from
    the piece's length up. When too many are open, the fullest closes.
    """

    def __init__(self, length: int, most_open: int, first_id: int = 0):
        self.length, self.most_open, self.next_id = length, most_open, first_id
        self.free, self.open, self.n_open = 0, defaultdict(list), 0

    def place(self, size: int) -> tuple[int, int]:
        """The sequence that takes a piece of ``size`` ids, and the place in it."""
        fitting = self.free >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.length, self.next_id
            self.next_id += 1
        if space > size:
            self.open[space - size].append(sequence)
            self.free |= 1 << (space - size)
            self.n_open += 1
            if self.n_open > self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.length - space

    def _take(self, space: int) -> int:
        sequence = self.open[space].pop()
        self.n_open -= 1
        if not self.open[space]:
            self.free ^= 1 << space
        return sequence


class WordTokenizer:
    """Token ids of texts, with the ids of each word worked out once.

    For tokenizers that lower case, drop white space, and part letters from everything
    else before they look for tokens in each part's bytes. Then the ids of a text are
    those of its words in turn, punctuation after a word can be set apart, and a word of
    lower-case letters needs no cleaning or parting, which take most of the time.
    ``model`` is the JSON text of a tokenizer file.
    """

    def __init__(self, model: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer, self.known, self.older = Tokenizer.from_str(model), {}, {}
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)

    def ids(self, texts: pa.Array) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit numbers."""
        texts = pc.fill_null(texts, "")
        split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = split.flatten().dictionary_encode()
        ids = pa.array(self._word_ids(words.dictionary.cast(pa.binary()).to_pylist()), pa.binary())
        coded = pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids.take(words.indices)), b"").to_pylist()
        # These may hold the name of a special token, whose case counts.
        for row in np.flatnonzero(pc.match_substring(texts, "<|").to_numpy(zero_copy_only=False)):
            whole = self.tokenizer.encode(texts[row].as_py(), add_special_tokens=False)
            coded[row] = np.array(whole.ids, "<u4").tobytes()
        return coded

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        if len(self.known) > REMEMBERED_WORDS // 2:
            self.known, self.older = {}, self.known
        found = list(map(self.known.get, words))
        new = [w for w, ids in zip(words, found, strict=True) if ids is None]
        self.known.update((w, self.older[w]) for w in new if w in self.older)
        self._learn([w for w in new if w not in self.older])
        return [self.known[w] if ids is None else ids for w, ids in zip(words, found, strict=True)]

    def _learn(self, words: list[bytes]) -> None:
        stems = [w.rstrip(MARKS) for w in words]
        ended = [(w, s) for w, s in zip(words, stems, strict=True) if len(s) < len(w) and s[-1:].isalnum()]
        parts = {s for _, s in ended} | {w[len(s):] for w, s in ended} | set(words).difference(w for w, _ in ended)
        new = [w for w in parts if w not in self.known]
        texts = [w.decode() for w in new]
        simple = [t.isalpha() and t.islower() and is_normalized("NFC", t) for t in texts]
        for tokenizer, chosen in ((self.plain, simple), (self.tokenizer, [not s for s in simple])):
            keys, values = list(compress(new, chosen)), list(compress(texts, chosen))
            for at in range(0, len(keys), WORDS_AT_ONCE):
                some = keys[at:at + WORDS_AT_ONCE]
                coded = tokenizer.encode(values[at:at + WORDS_AT_ONCE], is_pretokenized=True, add_special_tokens=False)
                ids = np.array(coded.ids, "<u4").tobytes()
                ends = (4 * np.searchsorted(np.array(coded.word_ids), np.arange(len(some) + 1))).tolist()
                self.known.update(zip(some, (ids[a:b] for a, b in pairwise(ends)), strict=True))
        self.known.update((w, self.known[s] + self.known[w[len(s):]]) for w, s in ended)


@lru_cache(maxsize=1)
def word_tokenizer(model: str) -> WordTokenizer:
    """The tokenizer of this process, so that a task knows the words that earlier ones have learned."""
    return WordTokenizer(model)


def pack_documents(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text",
                   length: int = 4096, end_id: int = 1, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """Pack every document into sequences of at most ``length`` token ids.

    ``model`` is the JSON text of a tokenizer file. A document is its ids and then
    ``end_id``. Only documents longer than a sequence are cut, into full sequences and
    a rest. Returns a row per piece: the id, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length``, ``token_ids`` (little-endian unsigned 32-bit
    numbers), ``sequence_id`` and ``offset`` (the piece's place in its sequence).

    Each task packs the documents it reads, one after the other, with a bounded
    number of open sequences, so nothing is shuffled; sequence ids hold the task's
    partition and never clash. A null or empty text is one piece with the end id
    alone, a null id is kept, repeated rows are packed each on their own, and further
    columns are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(shared.value)
        bins = OpenSequences(length, most_open, TaskContext.get().partitionId() << 36)
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy()
            groups = np.cumsum(sizes, dtype=int) // BYTES_AT_ONCE
            starts = np.flatnonzero(np.diff(groups, prepend=-1)).tolist()
            for start, end in pairwise([*starts, len(batch)]):
                part = batch.slice(start, end - start)
                yield _pieces(part.column("id"), tokenizer.ids(part.column("text")), bins, length, end_id)

    schema = (f"id {docs.schema[id_column].dataType.simpleString()}, piece int, start long, length long, "
              "token_ids binary, sequence_id long, offset long")
    named = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return named.mapInArrow(packed, schema).withColumnRenamed("id", id_column)


def _pieces(ids: pa.Array, coded: list[bytes], bins: OpenSequences, length: int, end_id: int) -> pa.RecordBatch:
    end, rows, owners = np.array([end_id], "<u4").tobytes(), [], []
    for row, tokens in enumerate(coded):
        tokens += end
        for piece, at in enumerate(range(0, len(tokens), 4 * length)):
            part = tokens[at:at + 4 * length]
            rows.append((piece, at // 4, len(part) // 4, part, *bins.place(len(part) // 4)))
            owners.append(row)
    types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays([ids.take(pa.array(owners)), *columns],
                                      ["id", "piece", "start", "length", "token_ids", "sequence_id", "offset"])
