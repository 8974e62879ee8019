"""Byte-pair encoding as a streaming transducer, and the way back from tokens to text.

A text is cut into pieces at white space, letters, digits and other signs; every piece is
encoded from left to right.  For each byte position the encoder keeps the one token that
ends the encoding of the piece up to there.  That token is found among the piece's last
bytes by checking its boundary against the token before it: a boundary stands if no merge
across it would have run before the merges that built the two tokens.

No token is longer than ``lookahead`` bytes, so every encoding of a longer prefix passes
through one of the last ``lookahead`` positions.  As soon as all of them descend from one
earlier boundary, the tokens up to it are final and leave the buffer.  Memory therefore
does not grow with the length of a piece.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Unicode white space, as the splitting rule of byte-level vocabularies defines it.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A word with the space before it, or white space short of the space that joins a word.
CHUNK = re.compile(f" ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
# The published splitting rule of the byte-level vocabularies.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A place where a text can be cut without changing its chunks.
CUT = re.compile(f"(?<=[^{WHITE}]) (?=[^{WHITE}])")
BLOCK_CHARS = 1 << 16
SHORT_PIECE = 32
CACHE_ENTRIES = 200_000


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in character of every byte in byte-level vocabulary files:
    printable Latin-1 characters stand for themselves, the others follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def read_vocabulary(path: str) -> dict:
    """Tokens as bytes, merges as id triples in order, and special tokens of a vocabulary file."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    alphabet, vocab = byte_alphabet(), spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    tokens = {i: bytes(alphabet[c] for c in t) for t, i in vocab.items() if t not in special}
    merges = []
    for m in spec["model"]["merges"]:
        left, right = m.split(" ") if isinstance(m, str) else m
        merges.append((vocab[left], vocab[right], vocab[left + right]))
    return {"tokens": tokens, "merges": merges, "special": special}


class Transducer:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, vocabulary: dict):
        self.bytes_of = dict(vocabulary["tokens"])
        self.special = vocabulary["special"]
        self.id_of = {b: i for i, b in self.bytes_of.items()}
        self.rank, self.parts = {}, {}
        for r, (left, right, whole) in enumerate(vocabulary["merges"]):
            self.rank[left, right] = r
            self.parts.setdefault(whole, (left, right, r))
        self.lookahead = max(map(len, self.id_of))
        self.text_of = self.bytes_of | {i: s.encode() for s, i in self.special.items()}
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.stands: dict[tuple[int, int], bool] = {}
        self.prefixes: dict[bytes, int] = {}
        # Frequent chunks move from the older half of the cache to the newer one before it goes.
        self.chunks: dict[str, tuple[int, ...]] = {}
        self.older_chunks: dict[str, tuple[int, ...]] = {}

    def boundary_stands(self, a: int, b: int) -> bool:
        """Whether the bytes of ``a`` and ``b`` side by side encode to just these tokens."""
        known = self.stands.get((a, b))
        if known is None:
            if len(self.stands) > CACHE_ENTRIES:
                self.stands.clear()
            known = self.stands[a, b] = self._boundary_stands(a, b)
        return known

    def _boundary_stands(self, a: int, b: int) -> bool:
        never = len(self.rank)
        lefts, rights = [(a, never)], [(b, never)]  # tokens that once touched the boundary, and when they merged away
        while (p := self.parts.get(lefts[-1][0])):
            lefts.append((p[1], p[2]))
        while (p := self.parts.get(rights[-1][0])):
            rights.append((p[0], p[2]))
        for x, x_gone in lefts:
            for y, y_gone in rights:
                r = self.rank.get((x, y))
                # Of equal merges the leftmost runs first.
                if r is not None and r < x_gone and r <= y_gone:
                    return False
        return True

    def encode_short(self, piece: bytes) -> list[int]:
        """Tokens of a piece of at most ``SHORT_PIECE`` bytes.  The last token of every
        prefix is remembered, so that pieces with a common beginning share its work."""
        last, id_of = self.prefixes, self.id_of
        n = known = len(piece)
        while known and piece[:known] not in last:
            known -= 1
        for i in range(known + 1, n + 1):
            for start in range(i):
                token = id_of.get(piece[start:i])
                if token is not None and (start == 0 or self.boundary_stands(last[piece[:start]], token)):
                    last[piece[:i]] = token
                    break
        path = []
        while n:
            path.append(token := last[piece[:n]])
            n -= len(self.bytes_of[token])
        if len(last) > 2 * CACHE_ENTRIES:
            last.clear()
        return path[::-1]

    def encode_piece(self, piece: bytes) -> Iterator[int]:
        """Tokens of one piece, each as soon as no later byte can change it."""
        last: dict[int, int] = {0: -1}  # position -> token that ends there
        final, check = 0, 4 * self.lookahead
        for i in range(1, len(piece) + 1):
            for start in range(max(final, i - self.lookahead), i):
                token = self.id_of.get(piece[start:i])
                if token is not None and start in last and (
                        start == 0 or self.boundary_stands(last[start], token)):
                    last[i] = token
                    break
            if i - final >= check:
                common = self._common(last, range(max(final, i - self.lookahead + 1), i + 1))
                if common > final:
                    yield from self._path(last, final, common)
                    last = {p: t for p, t in last.items() if p >= common}
                    final = common
                check = i - final + self.lookahead if i - final >= 4 * self.lookahead else 4 * self.lookahead
        yield from self._path(last, final, len(piece))

    def _common(self, last: dict[int, int], window: Iterable[int]) -> int:
        """The last boundary that the encodings up to all positions of the window share."""
        open_ = {p for p in window if p in last}
        floor = min(last)
        while len(open_) > 1:
            p = max(open_)
            open_.discard(p)
            open_.add(max(floor, p - len(self.bytes_of[last[p]])))
        return open_.pop()

    def _path(self, last: dict[int, int], start: int, end: int) -> list[int]:
        path = []
        while end > start:
            path.append(last[end])
            end -= len(self.bytes_of[last[end]])
        return path[::-1]

    def encode_chunk(self, chunk: str) -> tuple[int, ...]:
        ids = []
        for piece in [chunk] if chunk.isascii() and chunk.lstrip(" ").isalpha() and chunk[:2] != "  " else PIECE.findall(chunk):
            raw = piece.encode()
            ids += self.encode_short(raw) if len(raw) <= SHORT_PIECE else self.encode_piece(raw)
        return tuple(ids)

    def encode(self, text: str) -> array:
        """Token ids of a whole text; the strings of special tokens become those tokens."""
        out = array("I")
        for part in self.split.split(text) if self.split else [text]:
            if part in self.special:
                out.append(self.special[part])
                continue
            for block in blocks(part):
                for chunk in CHUNK.findall(block):
                    ids = self.chunks.get(chunk)
                    if ids is None:
                        ids = self.older_chunks.get(chunk) or self.encode_chunk(chunk)
                        if len(chunk) <= 64:
                            if len(self.chunks) >= CACHE_ENTRIES:
                                self.older_chunks, self.chunks = self.chunks, {}
                            self.chunks[chunk] = ids
                    out.extend(ids)
        return out

    def decode(self, ids: array, step: int = 1 << 14) -> str:
        """Text of token ids; bytes that form no character become U+FFFD.  The decoder's
        state carries a character's first bytes from one run of tokens to the next."""
        state, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        for i in range(0, len(ids), step):
            out.append(state.decode(b"".join(map(self.text_of.__getitem__, ids[i:i + step]))))
        out.append(state.decode(b"", True))
        return "".join(out)


def blocks(text: str) -> Iterator[str]:
    """Consecutive blocks of a text, cut where no chunk is split."""
    start = 0
    while len(text) - start > BLOCK_CHARS and (cut := CUT.search(text, start + BLOCK_CHARS)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


# One transducer per vocabulary and worker process; its caches serve all later tasks.
_transducers: dict[str, Transducer] = {}


def encode_documents(docs: DataFrame, vocabulary_path: str, text: str = "text",
                     ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Add each text's token ids as packed little-endian 32-bit integers in ``ids`` and, if
    ``decoded`` names a column, the text that these ids decode to.

    A null text encodes as an empty one.  Rows stay one to one, repeated rows and other
    columns included; columns already named ``ids`` or ``decoded`` are replaced.  The
    vocabulary (a fixed table of some 50,000 tokens) is read once and broadcast."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_vocabulary(vocabulary_path))
    added = [T.StructField(ids, T.BinaryType())] + ([T.StructField(decoded, T.StringType())] if decoded else [])
    kept = [c for c in docs.columns if c not in {f.name for f in added}]
    source = "_text_to_encode"
    rows = docs.select(*[docs[c] for c in kept], docs[text].alias(source))
    schema = T.StructType([f for f in rows.schema if f.name != source] + added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducers.get(vocabulary_path)
        if transducer is None:
            transducer = _transducers[vocabulary_path] = Transducer(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                encoded = [transducer.encode(t or "") for t in part.column(part.num_columns - 1).to_pylist()]
                columns = part.columns[:-1] + [pa.array([e.tobytes() for e in encoded], pa.binary())]
                if decoded:
                    columns.append(pa.array([transducer.decode(e) for e in encoded], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return rows.mapInArrow(run, schema)
