"""Periodic runs of words: stretches in which a phrase of a text repeats back to back.

The first phase of grouping suffix sorters gathers suffixes that begin with the same
longest Lyndon word, and so yields the Lyndon array of a text directly,
without a suffix array. Every run holds, under one of the two orders of the
alphabet, Lyndon words as long as its period. These roots are extended to both
sides, as far as words one period apart agree, into the runs.

Only stretches in which every sequence of five words occurs again in the
text can hold a run, so ordinary prose is passed over after one sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
#: How often a phrase stands in a run at least. The search relies on four or more.
MIN_REPEATS = 4
#: Characters of text given back at once.
CHUNK_BYTES = 8_000_000

Run = tuple[int, int, int]


def lyndon_array(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each symbol.

    The first and last symbol are 0, which separates texts and stays unset;
    all others are positive. Groups of suffixes are handled from the greatest
    to the smallest. Each member is taken out and so joined to what stands
    before it. Those before, which now share a longer beginning, move to a new
    group right above their old one, higher the more members they have joined.
    """
    n = len(symbols)
    before, after, lengths = list(range(-1, n - 1)), list(range(1, n + 1)), [0] * n
    group = list(symbols)
    top = max(symbols)
    members: list[list[int]] = [[] for _ in range(top + 1)]
    for place, symbol in enumerate(symbols):
        members[symbol].append(place)
    lower, higher = list(range(-1, top)), list(range(1, top + 2))
    current = top
    while current:
        joined: dict[int, int] = {}
        for place in members[current]:
            if group[place] == current:
                left, right = before[place], after[place]
                lengths[place] = right - place
                after[left], before[right] = right, left
                joined[left] = joined.get(left, 0) + 1
        grown: dict[tuple[int, int], list[int]] = {}
        for place, times in joined.items():
            if group[place]:
                grown.setdefault((times, group[place]), []).append(place)
        for (times, old), places in sorted(grown.items(), reverse=True) if len(grown) > 1 else grown.items():
            new = len(members)
            members.append(places)
            lower.append(old)
            higher.append(higher[old])
            lower[higher[old]] = new
            higher[old] = new
            for place in places:
                group[place] = new
        current = lower[current]
    return lengths


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the common beginning of two arrays, compared in growing steps."""
    first, step, n = 0, 16, min(len(a), len(b))
    while first < n:
        differ = a[first : min(n, first + step)] != b[first : min(n, first + step)]
        if differ.any():
            return first + int(differ.argmax())
        first, step = first + step, step * 4
    return n


def _extended(symbols: np.ndarray, lengths: np.ndarray) -> set[Run]:
    """Runs around Lyndon words that are followed by two more of their length."""
    place = np.arange(len(symbols))
    last = len(symbols) - 1
    repeated = (lengths > 0) & (lengths[np.minimum(place + lengths, last)] == lengths)
    repeated &= lengths[np.minimum(place + 2 * lengths, last)] == lengths
    roots = place[repeated]
    runs = set()
    for period in np.unique(lengths[roots]).tolist():
        starts = roots[lengths[roots] == period]
        k = 0
        while k < len(starts):
            root = int(starts[k])
            end = root + period + _agreeing(symbols[root:], symbols[root + period :])
            start = root - _agreeing(symbols[:root][::-1], symbols[: root + period][::-1])
            if end - start >= max(MIN_WORDS, MIN_REPEATS * period):
                runs.add((start, end - start, period))
            k = max(k + 1, int(np.searchsorted(starts, end - period, side="right")))
    return runs


def _stretches(words: list[bytes]) -> list[tuple[int, int]]:
    """First and last-but-one word of the stretches whose sequences of five words all occur again in the text."""
    if len(words) < MIN_WORDS:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    fives = hashes[:-4].copy()
    for k in range(1, 5):
        fives = fives * np.uint64(0x9E3779B97F4A7C15) + hashes[k : len(fives) + k]
    ordered = np.sort(fives)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return []
    found = np.concatenate([[False], np.isin(fives, again), [False]])
    edges = np.flatnonzero(found[1:] != found[:-1])
    return [(int(a), int(b) + 4) for a, b in edges.reshape(-1, 2)]


def find_runs(words: list[bytes]) -> list[Run]:
    """Start, length and period of every run, by start and then period.

    A run has at least six words and four times its smallest period, and no
    neighbouring word continues it.
    """
    number: dict[bytes, int] = {}
    symbols, origins = [0], [0]
    for first, end in _stretches(words):
        if end - first >= MIN_WORDS:
            symbols += [number.setdefault(word, len(number) + 1) for word in words[first:end]]
            symbols.append(0)
            origins += range(first, end + 1)
    if len(symbols) == 1:
        return []
    # A mark of its own between stretches keeps words on both sides of one from being compared as equal.
    marked = np.array(symbols, np.int64)
    marks = np.flatnonzero(marked == 0)
    marked[marks] = -1 - np.arange(len(marks))
    falling = [symbol and len(number) + 1 - symbol for symbol in symbols]
    runs = set()
    for order in (symbols, falling):
        runs |= _extended(marked, np.array(lyndon_array(order), np.int64))
    return sorted(((origins[start], length, period) for start, length, period in runs), key=lambda run: (run[0], run[2]))


def _collapsed(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by single spaces, with one phrase left of each run."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``runs``, ``strongest`` and ``collapsed``.

    Words are runs without ASCII white space, numbered from 0 and compared
    exactly. ``runs`` lists start, length and period of every run (see
    ``find_runs``); ``strongest`` is the one whose length is the greatest
    multiple of its period, ties going to the smallest start and then period,
    and null without runs. ``collapsed`` is the text without the words that
    any run holds after its first period. A null text has no words and
    collapses to an empty text. Repeated rows are documents of their own, and other
    columns are ignored.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            first, size, rows = 0, 0, []
            for k in range(len(texts)):
                words = (texts[k].as_py() or b"").split()
                runs = find_runs(words)
                collapsed = _collapsed(words, runs)
                # Runs of one text are compared by exact fractions: a / b > c / d if a * d > c * b.
                best = None
                for found in runs:
                    if best is None or found[1] * best[2] > best[1] * found[2]:
                        best = found
                rows.append((runs, best, collapsed))
                size += len(collapsed)
                if size > CHUNK_BYTES or k == len(texts) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [ids.slice(first, len(rows)),
                         pa.array([[dict(zip(run.names, r, strict=True)) for r in runs] for runs, _, _ in rows], pa.list_(run)),
                         pa.array([best and dict(zip(run.names, best, strict=True)) for _, best, _ in rows], run),
                         pa.array([text for _, _, text in rows], pa.binary()).cast(pa.string())],
                        ["id", "runs", "strongest", "collapsed"])
                    first, size, rows = k + 1, 0, []

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    fields = "struct<start: long, length: long, period: long>"
    found = rows.mapInArrow(searched, f"id {rows.schema['id'].dataType.simpleString()}, runs array<{fields}>, "
                                      f"strongest {fields}, collapsed string")
    return found.withColumnRenamed("id", id_col)
