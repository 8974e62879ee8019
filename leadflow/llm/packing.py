"""Pack tokenized documents into as few sequences of fixed length as possible.

How well documents share sequences depends only on how many there are of each length.  These
counts, at most one per possible length, are packed first; then every document finds its place
from its length and its number among the documents of that length."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

# Pieces of one length that are numbered in one task, about.
RUN_PIECES = 20_000
# Words whose token ids a worker remembers.
REMEMBERED_WORDS = 1_000_000
# A single mark that ends a word; after a letter or digit it is encoded by itself.
CLOSING_MARK = re.compile(rb"[,.;:!?](?<=[A-Za-z0-9].)(?=\s|$)")


class Encoder:
    """Token ids of texts as packed 32-bit integers.

    Vocabularies that drop white space encode each word, and a mark behind it, by itself.  For
    these, every different word is encoded once and remembered; for others, whole texts are encoded."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        apart = [self._whole([t])[0] for t in ("a", "b", "c", ".")]
        self.by_word = self._whole(["a b \n\t c."])[0] == b"".join(apart)
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.closes = np.array([bool(suffix and t and t.endswith(suffix)) for t in tokens])
        self.known: dict[bytes, bytes] = {}

    def _whole(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, np.uint32).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _apart(self, words: list[str]) -> list[bytes]:
        """Ids of every word.  Words of letters are encoded as one text, which is faster, and cut
        behind the tokens that close a word."""
        letters = [w for w in words if w.isalpha()]
        data, bounds = b"", []
        if letters:
            data = self._whole([" ".join(letters)])[0]
            bounds = (4 * np.flatnonzero(self.closes[np.frombuffer(data, np.uint32)]) + 4).tolist()
        if len(bounds) != len(letters):
            return self._whole(words)
        cut = iter([data[a:b] for a, b in zip([0, *bounds], bounds)])
        others = iter(self._whole([w for w in words if not w.isalpha()]))
        return [next(cut if w.isalpha() else others) for w in words]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        if not self.by_word:
            yield from self._whole(texts)
            return
        for text in texts:
            words = CLOSING_MARK.sub(rb" \g<0>", text.encode()).split()  # at ASCII white space
            new = list(set(words).difference(self.known))
            if new:
                if len(self.known) > REMEMBERED_WORDS:
                    self.known.clear()
                    new = list(set(words))
                self.known.update(zip(new, self._apart([w.decode() for w in new])))
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    return Encoder(path)


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 0, text: str = "text",
                  doc_id: str = "doc_id") -> DataFrame:
    """Token ids of every text and a closing ``end`` id, in pieces of at most ``capacity``:
    doc_id, piece (from 0), start, length and ``token_ids`` (little-endian unsigned 32-bit).

    Only documents longer than ``capacity`` are cut; all their pieces but the last are full.  A null
    or empty text is the ``end`` id alone.  Repeated rows give their pieces repeatedly."""
    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("piece", T.IntegerType()),
                           T.StructField("start", T.LongType()), T.StructField("length", T.IntegerType()),
                           T.StructField("token_ids", T.BinaryType())])
    closing, width = np.array([end], "<u4").tobytes(), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows, numbers, pieces = [], [], []
            for row, ids in enumerate(encode(batch.column(1).fill_null("").to_pylist())):
                ids += closing
                for number, at in enumerate(range(0, len(ids), width)):
                    rows.append(row)
                    numbers.append(number)
                    pieces.append(ids[at:at + width])
            numbers = np.array(numbers, np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers), pa.array(numbers.astype(np.int64) * capacity),
                 pa.array([len(p) // 4 for p in pieces], pa.int32()), pa.array(pieces, pa.binary())], names=schema.names)

    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(run, schema)


class Slots(NamedTuple):
    """Places for ``count`` successive pieces of one length: ``each`` of them in every sequence
    from ``sequence`` on, the first at ``offset``."""
    length: int
    first: int
    count: int
    sequence: int
    offset: int
    each: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Slots]:
    """Pack pieces, given as numbers per length; every length is between 1 and ``capacity``.

    Pieces of over a third of the capacity come first.  At most two of them fit into a sequence, so
    each, from the longest down, is matched with the longest other one that fits beside it.  Then
    smaller pieces, again from the longest down, go where they leave the least space.

    Equal sequences are kept as one run.  Each length splits at most one run and opens at most
    two, so the plan is bounded by the capacity, not by the number of pieces."""
    left, placed = dict(counts), dict.fromkeys(counts, 0)
    slots: list[Slots] = []
    runs: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by free space: first sequence, sequences
    used = 0

    def fill(length: int, sequence: int, sequences: int, free: int, each: int) -> None:
        n = sequences * each
        slots.append(Slots(length, placed[length], n, sequence, capacity - free, each))
        placed[length] += n
        left[length] -= n

    lengths = sorted((n for n in counts if counts[n]), reverse=True)
    large = [n for n in lengths if 3 * n > capacity]
    for length in large:
        for other in [n for n in large if n <= min(length, capacity - length)]:
            pairs = left[length] // 2 if other == length else min(left[length], left[other])
            if pairs:
                fill(length, used, pairs, capacity, 1)
                fill(other, used, pairs, capacity - length, 1)
                runs[capacity - length - other].append((used, pairs))
                used += pairs
        if left[length]:
            runs[capacity - length].append((used, left[length]))
            used += left[length]
            fill(length, used - left[length], left[length], capacity, 1)
    for length in lengths[len(large):]:
        for free in range(length, capacity + 1):
            if not left[length]:
                break
            each, kept = free // length, []
            for sequence, sequences in runs[free]:
                full = min(sequences, left[length] // each)
                if full:
                    fill(length, sequence, full, free, each)
                    runs[free - each * length].append((sequence, full))
                if full < sequences and left[length]:
                    rest = left[length]
                    fill(length, sequence + full, 1, free, rest)
                    runs[free - rest * length].append((sequence + full, 1))
                    full += 1
                if full < sequences:
                    kept.append((sequence + full, sequences - full))
            runs[free] = kept
        each = capacity // length
        for per, sequences in ((each, left[length] // each), (left[length] % each, 1)):
            if per and sequences:
                fill(length, used, sequences, capacity, per)
                runs[capacity - per * length].append((used, sequences))
                used += sequences
    return slots


def place_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, piece, length, ...): sequences are filled
    without gaps from 0 and hold at most ``capacity`` tokens.

    ``pieces`` is read twice, so it should be a stored table.  Repeated rows are pieces of their own.
    Pieces of one length are numbered run by run, so that a length which very many documents share
    never meets in one task."""
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    slots = sorted(plan_sequences(counts, capacity))
    table = np.array(slots or [(0,) * 6], np.int64).T
    # Lengths are below 2**20 and numbers below 2**43, so that both fit into one sort key.
    keys = (table[0] << 43) + table[1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy(np.int64) << 43) + number.to_numpy(), "right") - 1
        beyond = number.to_numpy() - table[1][at]
        return pd.DataFrame({"sequence_id": table[3][at] + beyond // table[5][at],
                             "offset": table[4][at] + beyond % table[5][at] * length.to_numpy(np.int64)})

    run_counts = F.array(*[F.lit(-(-counts.get(n, 0) // RUN_PIECES) or 1) for n in range(capacity + 1)])
    run = ["length", "_run"]
    dealt = pieces.withColumn("_run", F.pmod(F.xxhash64("doc_id", "piece"), F.get(run_counts, F.col("length"))).cast("int"))
    before = Window.partitionBy("length").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    runs = dealt.groupBy(*run).count().select(*run, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    others = [c for c in pieces.columns if c not in ("doc_id", "piece", "length")]
    number = F.row_number().over(Window.partitionBy(*run).orderBy("doc_id", "piece", *others)) - 1
    return (dealt.withColumn("_number", number).join(runs, run)
            .withColumn("_place", place("length", F.col("_before") + F.col("_number")))
            .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def join_sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and ``token_ids`` of all its pieces in order."""
    return (placed.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "token_ids"))).alias("parts"))
            .select("sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, p: F.concat(ids, p["token_ids"])).alias("token_ids")))
