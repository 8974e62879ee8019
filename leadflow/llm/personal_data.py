"""Find personal data: fixed patterns, and a skip-chain random field for what they miss.

The patterns find e-mail and IP addresses, payment cards and international phone numbers.  A
writer who gives a number once in full often repeats it in part, which no pattern can tell
from other numbers.  So the words with digits or ``@`` of a document form a field: neighbours
are tied, and so are repeated or similar words however far apart.  What the patterns found is
fixed, and loopy message passing carries it along both kinds of ties.  A word joins a span if
its label is near certain and a tie leads to a found one."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_MARKED = re.compile("[0-9@]")
# Whole words that hold a digit or an @; looked for at word starts only, so long words cost once.
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_RUNS = re.compile("[a-z]+|[0-9]+")

# Digits that a span added by the field may have.
ADDED_DIGITS = {"email": (0, 10**9), "ip": (4, 12), "card": (13, 19), "phone": (7, 15)}
CERTAIN = 0.9
# Equal last digits that tie two numbers, and digits of the longest number looked for.
SAME_DIGITS, MOST_DIGITS = 7, 19
FEATURE_BUCKETS = 4096


def luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every pattern match, by kind, then start."""
    if not _MARKED.search(text):
        return []
    out, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            out.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split(".")):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m.group().replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and luhn(digits):
                out.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m.group()) <= 15:
            out.append(("phone", *m.span()))
    return out


@dataclass
class Words:
    """The marked words of one or more texts as one graph."""

    text: list[int] = field(default_factory=list)
    start: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    label: list[int] = field(default_factory=list)
    digits: list[int] = field(default_factory=list)
    features: list[tuple[int, ...]] = field(default_factory=list)
    near: list[tuple[int, int]] = field(default_factory=list)
    skip: list[tuple[int, int]] = field(default_factory=list)


def _bucket(feature: str) -> int:
    value = 5381
    for b in feature.encode():
        value = (value * 33 + b) & 0xFFFFFFFF
    return value % FEATURE_BUCKETS


def same_digits(earlier: list[tuple[str, int]], end: int, run: list[tuple[str, int]]) -> list[tuple[int, int]]:
    """Pairs of words that hold the same digits of two numbers, compared from their ends back to
    the first difference, or to the most digits that a number has."""
    pairs: dict[tuple[int, int], None] = {}
    for back in range(1, min(end, len(run), MOST_DIGITS) + 1):
        (a, old), (b, new) = earlier[end - back], run[-back]
        if a != b:
            break
        if old != new:
            pairs[old, new] = None
    return list(pairs)


def add_words(words: Words, number: int, text: str, spans: list[tuple[str, int, int]]) -> None:
    """Add the marked words of a text, labelled with the pattern spans that they overlap.

    Words next to each other are tied; so is every word to the next one with the same digits
    (four or more, of which the last seven count: a number may return without its prefix) or,
    if it has letters, the same letters and digits: ties grow with the words, not with their
    pairs.  Numbers may also return in other groups of digits.  So digits are read on over
    adjacent words without letters, and where the last seven were read before, words that hold
    the same digits of both numbers are tied."""
    spans = sorted(spans, key=lambda s: s[1])
    last_of: dict[str, int] = {}
    run: list[tuple[str, int]] = []  # digits of adjacent words, each with its word
    read: dict[str, tuple[list[tuple[str, int]], int]] = {}
    s, before = 0, -1
    for m in _TOKEN.finditer(text):
        start, end = m.start(), m.start() + len(m.group().rstrip(".,;:!?\"'"))
        while s < len(spans) and spans[s][2] <= start:
            s += 1
        label = LABELS.index(spans[s][0]) if s < len(spans) and spans[s][1] < end else 0
        core = m.group().lower()
        digits = "".join(c for c in core if c in "0123456789")
        shape = _RUNS.sub(lambda r: "9" if r.group()[0].isdigit() else "a", core)[:12]
        left, right = text[max(0, start - 24):start].split(), text[end:end + 24].split()
        i = len(words.text)
        words.text.append(number)
        words.start.append(start)
        words.end.append(end)
        words.label.append(label)
        words.digits.append(len(digits))
        words.features.append((_bucket("s" + shape), _bucket(f"n{min(len(digits), 20)}"),
                               _bucket("l" + (left[-1].lower() if left else "")), _bucket("r" + (right[0].lower() if right else ""))))
        adjacent = before >= 0 and start - words.end[before] <= 1
        if adjacent:
            words.near.append((before, i))
        before = i
        letters = "".join(c for c in core if c.isalnum())
        ties = len(words.skip)
        for key in ([digits[-7:]] if len(digits) >= 4 else []) + ([letters] if len(letters) >= 6 and letters != digits else []):
            if key in last_of:
                words.skip.append((last_of[key], i))
            last_of[key] = i
        if not adjacent or letters != digits:
            run = []
        if letters == digits:
            run.extend((c, i) for c in digits)
            if len(run) >= SAME_DIGITS:
                key = "".join(c for c, _ in run[-SAME_DIGITS:])
                if key in read:
                    known = set(words.skip[ties:])
                    words.skip.extend(t for t in same_digits(*read[key], run) if t not in known)
                read[key] = (run, len(run))


def repeats_of_found(words: Words) -> set[int]:
    """Words outside pattern spans that ties, or chains of them, link to a word of one."""
    linked: set[int] = set()
    for ties in (words.skip, words.skip[::-1]):
        for x, y in ties:
            for i, j in ((x, y), (y, x)):
                if (words.label[i] or i in linked) and not words.label[j]:
                    linked.add(j)
    return linked


@dataclass
class Field:
    """Log potentials of features, neighbours and distant ties."""

    unary: np.ndarray
    near: np.ndarray
    skip: np.ndarray


def fit_field(docs: DataFrame, text: str = "text") -> Field:
    """Learn the potentials from what the patterns find in all documents.

    Each factor is fitted on its own (piecewise), which needs only counts: how often a feature
    goes with a label, and how often two labels are tied.  Counts are summed in Spark; at most
    ``FEATURE_BUCKETS`` + 10 rows per label reach the driver.  A prior of a hundred agreeing
    ties keeps them meaningful where the data has few.  Repeats that the patterns cannot see
    are left out: counted as ordinary words, they would teach that repeats are ordinary."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            words = Words()
            for t in batch["t"]:
                if t:
                    add_words(words, 0, t, pattern_spans(t))
            unknown = repeats_of_found(words)
            for i, (label, features) in enumerate(zip(words.label, words.features)):
                if i not in unknown:
                    total.update((f, label) for f in features)
            for name, ties in ((-1, words.near), (-2, words.skip)):
                total.update((name * 10 - words.label[a], words.label[b]) for a, b in ties
                             if a not in unknown and b not in unknown)
        yield pd.DataFrame([(k, label, n) for (k, label), n in total.items()], columns=["k", "label", "n"])

    rows = (docs.select(F.col(text).alias("t")).mapInPandas(count, "k int, label int, n long")
            .groupBy("k", "label").agg(F.sum("n").alias("n")).collect())
    n = len(LABELS)
    unary, ties = np.full((FEATURE_BUCKETS, n), 0.5), np.full((2, n, n), 1.0)
    ties += np.eye(n) * 100
    for k, label, times in rows:
        if k >= 0:
            unary[k, label] += times
        else:
            ties[-k // 10 - 1, -k % 10, label] += times
    unary = np.log(unary / unary.sum(axis=1, keepdims=True)) - np.log(unary.sum(axis=0) / unary.sum())
    ties = np.log(ties / ties.sum(axis=(1, 2), keepdims=True))
    ties = ties - np.logaddexp.reduce(ties, axis=2, keepdims=True) - np.logaddexp.reduce(ties, axis=1, keepdims=True)
    # Four features of one word say much the same: together they count as one.
    return Field(np.clip(unary, -4, 4) / 4, np.clip(ties[0], -6, 6), np.clip(ties[1], -6, 6))


def label_odds(words: Words, model: Field, tolerance: float = 1e-3) -> np.ndarray:
    """Probability of each label per word, by loopy message passing over all ties at once.

    Messages are averaged with those before them, and their step shrinks from round to round,
    so that passing settles also where loops disagree."""
    belief = model.unary[np.array(words.features)].sum(axis=1)
    fixed = np.flatnonzero(np.array(words.label))
    belief[fixed] = -12.0
    belief[fixed, np.array(words.label)[fixed]] = 0.0
    near, skip = (np.array(t, dtype=np.int64).reshape(-1, 2) for t in (words.near, words.skip))
    a = np.concatenate([near[:, 0], near[:, 1], skip[:, 0], skip[:, 1]])
    b = np.concatenate([near[:, 1], near[:, 0], skip[:, 1], skip[:, 0]])
    potentials = np.concatenate([np.broadcast_to(p, (k, *p.shape)) for p, k in (
        (model.near, len(near)), (model.near.T, len(near)), (model.skip, len(skip)), (model.skip.T, len(skip)))])
    back = np.concatenate([np.arange(len(near)) + len(near), np.arange(len(near)),
                           2 * len(near) + len(skip) + np.arange(len(skip)), 2 * len(near) + np.arange(len(skip))])
    messages, step = np.zeros((len(a), len(LABELS))), 1.0
    total = belief.copy()
    while len(a) and step > tolerance:
        new = np.logaddexp.reduce((total[a] - messages[back])[:, :, None] + potentials, axis=1)
        new -= new.max(axis=1, keepdims=True)
        change = np.abs(new - messages).max()
        messages += step * (new - messages)
        total = belief.copy()
        np.add.at(total, b, messages)
        if change < tolerance:
            break
        step *= 0.9
    odds = np.exp(total - total.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def field_spans(words: Words, model: Field) -> dict[int, list[tuple[str, int, int]]]:
    """Spans that the field adds, by text number: runs of adjacent words outside pattern spans
    with one near-certain label, of which a distant tie leads to a word of a pattern span."""
    if not words.skip:
        return {}
    odds = label_odds(words, model)
    best, sure = odds.argmax(axis=1), odds.max(axis=1) >= CERTAIN
    tied = set()
    for ties in (words.skip, words.skip[::-1]):  # found labels travel along chains of ties, both ways
        for x, y in ties:
            for i, j in ((x, y), (y, x)):
                if words.label[i] == best[j] != 0 or i in tied and best[i] == best[j]:
                    tied.add(j)
    after = dict(words.near)
    out: dict[int, list[tuple[str, int, int]]] = {}
    i = 0
    while i < len(best):
        run = [i]
        if not words.label[i] and best[i] and sure[i]:
            while (j := after.get(run[-1])) is not None and not words.label[j] and best[j] == best[i] and sure[j]:
                run.append(j)
            kind = LABELS[best[i]]
            low, high = ADDED_DIGITS[kind]
            if tied.intersection(run) and low <= sum(words.digits[k] for k in run) <= high:
                out.setdefault(words.text[i], []).append((kind, words.start[run[0]], words.end[run[-1]]))
        i = run[-1] + 1
    return out


def find_personal_data(docs: DataFrame, model: Field, text: str = "text") -> DataFrame:
    """Add ``base_spans`` (pattern matches) and ``spans`` (these and what the field adds) to
    every row: arrays of (kind, start, end) in code points, end exclusive, by kind, then start.

    A null or empty text has none.  Whole texts are read, however long.  Rows stay one to one
    and independent of each other; columns already named like the added ones are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = "array<struct<kind:string,start:int,end:int>>"

    @F.pandas_udf(f"base_spans {span}, spans {span}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            words, found = Words(), []
            for number, t in enumerate(texts):
                found.append(spans := pattern_spans(t) if t else [])
                if spans:
                    add_words(words, number, t, spans)
            added = field_spans(words, shared.value)
            every = [sorted(f + added[i], key=lambda s: (KINDS.index(s[0]), s[1])) if i in added else f for i, f in enumerate(found)]
            rows = [[[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in column] for column in (found, every)]
            yield pd.DataFrame({"base_spans": pd.Series(rows[0], dtype=object), "spans": pd.Series(rows[1], dtype=object)})

    kept = [c for c in docs.columns if c not in ("base_spans", "spans")]
    return (docs.select(*[docs[c] for c in kept], find(docs[text]).alias("_found"))
            .select(*kept, "_found.base_spans", "_found.spans"))
