"""Groups of documents that share most of their word shingles.

Two documents link when the Jaccard similarity of their sets of distinct
word shingles reaches a threshold. The join is exact and works in four steps:

1. Shingles are hashed to 64 bits and counted over the whole corpus, in packed
   arrays dealt by hash range. A set of which fewer than the threshold's share
   also occurs elsewhere can link with nothing and drops out here.
2. The remaining sets are listed under the rarest shingles of their prefix.
   Linked sets always share one of these, so lists that meet form the groups
   within which links can exist.
3. Each group gets an index from shingle to sets in order of size. A probe
   skips the blocks of a list whose positions lie outside the set's possible
   sizes. The overlaps of a set with all others are derived from those of a
   highly similar set that is already done, by following only the shingles in
   which the two differ.
4. Links join into components.

Sets that are equal are handled once, however many documents hold them, and
groups of many different sets are compared as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.llm.batches import text_chunks
from cardflow.llm.components import components, paired_blocks, stored

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: Characters of text per hash range: about two million shingles, so that one range fits a task.
RANGE_CHARS = 12_000_000
#: Different sets of a chunk, numbered in 16 bits.
CHUNK_SETS = 65_536
#: Different sets, and shingles in them, that one task compares with each other.
BLOCK_SETS = 1_500
BLOCK_SHINGLES = 3_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64."""
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers, out=powers)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xBF58476D1CE4E5B9)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(32))


def _word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the number of words before each text's end."""
    parts = [text.encode("utf-8", "replace").lower() for text in texts]
    data = np.frombuffer(b" " + b" ".join(parts) + b" ", np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)))
    words = _mixed((sums[ends - 1] - sums[starts - 1]) * _powers(_INVERSE, len(data))[starts])
    return words, np.searchsorted(starts, np.cumsum([len(part) + 1 for part in parts]) + 1)


def shingle_sets(texts: list[str], width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text.

    Words are runs without ASCII white space, compared with A-Z lower-cased.
    A text of fewer than ``width`` words gives its whole sequence as one
    shingle, a text without words an empty array.
    """
    words, ends = _word_hashes(texts)
    runs = words[: max(0, len(words) - width + 1)].copy()
    for k in range(1, width):
        runs = _mixed(runs) * np.uint64(_BASE) + words[k : k + len(runs)]
    runs = _mixed(runs)
    sets, first = [], 0
    for end in ends:
        if end - first >= width:
            found = np.sort(runs[first : end - width + 1])
            sets.append(found[np.concatenate([[True], found[1:] != found[:-1]])])
        elif end > first:
            short = blake2b(words[first:end].tobytes(), digest_size=8).digest()
            sets.append(np.frombuffer(short, np.uint64))
        else:
            sets.append(np.empty(0, np.uint64))
        first = end
    return sets


def _packed(hashes: np.ndarray) -> np.ndarray:
    """The upper 48 bits of hashes, enough to tell the shingles of any two sets apart, in six bytes each."""
    return hashes.view(np.uint8).reshape(-1, 8)[:, 2:]


def _unpacked(data: bytes) -> np.ndarray:
    hashes = np.zeros((len(data) // 6, 8), np.uint8)
    hashes[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return hashes.view(np.uint64).ravel()


def _cut(values: np.ndarray, starts: np.ndarray) -> list[bytes]:
    """Bytes of the stretches of ``values`` that begin at ``starts``."""
    data, at = values.tobytes(), (starts * values[:1].nbytes).tolist()
    return [data[a:b] for a, b in zip(at, [*at[1:], len(data)], strict=True)]


def _digest(found: np.ndarray) -> bytes:
    return blake2b(found.tobytes(), digest_size=16).digest()


def _described(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for chunk in text_chunks(frames):
        sets = shingle_sets(chunk["text"].tolist())
        yield pd.DataFrame({"id": chunk["id"], "n_shingles": [len(s) for s in sets],
                            "digest": [_digest(s) if len(s) else None for s in sets]})


def _dealt(frames: Iterator[pd.DataFrame], ranges: int) -> Iterator[pd.DataFrame]:
    """Per chunk of different sets: their sizes, and for each hash range the hashes that fall in it with the sets that hold them.

    One sort deals the hashes to the ranges, and ranges without hashes have no
    row, so a text costs the same however many ranges there are.
    """
    chunk = TaskContext.get().partitionId() << 32
    width = np.uint64(min(2**64 // ranges + 1, 2**64 - 1))
    for texts in text_chunks(frames):
        found = {_digest(s): s for s in shingle_sets(texts["text"].tolist()) if len(s)}
        for first in range(0, len(found), CHUNK_SETS):
            digests, sets = list(found)[first : first + CHUNK_SETS], list(found.values())[first : first + CHUNK_SETS]
            sizes = np.array([len(s) for s in sets], np.uint32)
            hashes, owners = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)
            place = (hashes // width).astype(np.uint32)
            order = np.argsort(place, kind="stable")
            held, starts = np.unique(place[order], return_index=True)
            rows = [(chunk, -1 - chunk, sizes.tobytes(), b"".join(digests), b"")]
            rows += zip([chunk] * len(held), held.tolist(), _cut(owners[order], starts), _cut(_packed(hashes[order]), starts),
                        [b""] * len(held), strict=True)
            yield pd.DataFrame(rows, columns=["chunk", "range", "owners", "hashes", "uses"])
            chunk += 1


def _shared(frame: pd.DataFrame) -> pd.DataFrame:
    """Keep the hashes of a range that several sets hold, with how many do."""
    if frame["range"].iat[0] < 0:
        return frame
    starts = np.cumsum([0, *(len(x) // 2 for x in frame["owners"])])[:-1]
    hashes = _unpacked(b"".join(frame["hashes"]))
    _, place, uses = np.unique(hashes, return_inverse=True, return_counts=True)
    uses = np.minimum(uses, 65_535)[place].astype(np.uint16)
    kept = uses > 1
    starts = np.concatenate([[0], np.cumsum(kept)])[starts]
    owners = np.frombuffer(b"".join(frame["owners"]), np.uint16)
    found = frame.assign(owners=_cut(owners[kept], starts), hashes=_cut(_packed(hashes[kept]), starts), uses=_cut(uses[kept], starts))
    return found[found["uses"].str.len() > 0]


def _needed(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Fewest shingles that a set of ``size`` shares with any set it links with."""
    return -(-size * percent // 100)


def _survivors(frame: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Sets of a chunk that share enough shingles to link, each shingle list rarest first."""
    about = frame["range"] < 0
    sizes = np.frombuffer(frame.loc[about, "owners"].iat[0], np.uint32).astype(np.int64)
    digests = frame.loc[about, "hashes"].iat[0]
    rest = frame[~about]
    rows = []
    if len(rest):
        owner = np.frombuffer(b"".join(rest["owners"]), np.uint16)
        hashes = _unpacked(b"".join(rest["hashes"]))
        uses = np.frombuffer(b"".join(rest["uses"]), np.uint16)
        found = np.bincount(owner, minlength=len(sizes))
        held = (found >= _needed(sizes, percent))[owner]
        owner, hashes, uses = owner[held], hashes[held], uses[held]
        order = np.lexsort((hashes, uses, owner))
        hashes, ends = hashes[order], np.searchsorted(owner[order], np.arange(len(sizes) + 1))
        rows = [(digests[16 * k : 16 * k + 16], int(sizes[k]), _packed(hashes[ends[k] : ends[k + 1]]).tobytes())
                for k in np.flatnonzero(np.diff(ends))]
    return pd.DataFrame(rows, columns=["digest", "size", "shared"])


def _prefixes(frames: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """The shared shingles among the rarest of each set, one of which any linked set shares."""
    for frame in frames:
        shared = [_unpacked(x).view(np.int64) for x in frame["shared"]]
        size = frame["size"].to_numpy()
        length = size - _needed(size, percent) + 1 - (size - np.array([len(x) for x in shared], np.int64))
        taken = [x[: max(0, n)] for x, n in zip(shared, length, strict=True)]
        yield pd.DataFrame({"shingle": np.concatenate([*taken, np.empty(0, np.int64)]),
                            "digest": np.repeat(frame["digest"].to_numpy(object), [len(x) for x in taken])})


def linked_sets(sizes: np.ndarray, sets: list[np.ndarray], percent: int = MIN_PERCENT) -> np.ndarray:
    """For each set the number of the first set of its component.

    ``sets`` holds arrays of distinct shingles, which may leave out shingles
    that no other set has; ``sizes`` counts those too.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, n = sizes[order].astype(np.int64), len(sets)
    lengths = np.array([len(sets[k]) for k in order])
    _, tokens = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    index = np.sort(tokens * n + np.repeat(np.arange(n), lengths))
    tokens = np.split(tokens, np.cumsum(lengths)[:-1])
    lows = np.searchsorted(sizes, _needed(sizes, percent))
    highs = np.searchsorted(sizes, sizes * 100 // percent, side="right")

    def overlaps(of: np.ndarray, low: int, high: int) -> np.ndarray:
        """Shingles in common with the sets from ``low`` to ``high``; other parts of the lists are skipped."""
        first, last = np.searchsorted(index, of * n + low), np.searchsorted(index, of * n + high)
        length = last - first
        place = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
        return np.bincount(index[place] % n - low, minlength=max(0, high - low))

    label = np.arange(n)
    best, like = np.zeros(n), np.full(n, -1)
    answers: dict[int, np.ndarray] = {}
    for x in range(n):
        low, high = int(lows[x]), int(highs[x])
        y = int(like[x])
        if y >= 0:
            a, b = max(low, int(lows[y])), min(high, int(highs[y]))
            gained = np.setdiff1d(tokens[x], tokens[y], assume_unique=True)
            lost = np.setdiff1d(tokens[y], tokens[x], assume_unique=True)
            middle = (answers[y][a - lows[y] : b - lows[y]] + overlaps(gained, a, b) - overlaps(lost, a, b))
            common = np.concatenate([overlaps(tokens[x], low, a), middle, overlaps(tokens[x], b, high)])
        else:
            common = overlaps(tokens[x], low, high)
        answers[x] = common.astype(np.int32)
        union = sizes[x] + sizes[low:high] - common
        near = np.flatnonzero(100 * common >= percent * union) + low
        met = np.unique(label[np.append(near, x)])
        if len(met) > 1:
            label[np.isin(label, met)] = met[0]
        alike = common / union
        closer = np.flatnonzero(alike > np.maximum(best[low:high], 0.5)) + low
        best[closer], like[closer] = alike[closer - low], x
    found = np.empty(n, np.int64)
    found[order] = order[label]
    return found


def _linked(frame: pd.DataFrame, percent: int) -> pd.DataFrame:
    root = linked_sets(frame["size"].to_numpy(), [_unpacked(x) for x in frame["shared"]], percent)
    digest = frame["digest"].to_numpy(object)
    return pd.DataFrame({"a": digest, "b": digest[root]})[root != np.arange(len(root))]


def similar_sets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents whose shingle sets are similar: ``id_col``, ``n_shingles``, ``component_id``.

    Returns one row per row of ``docs``. ``component_id`` is the smallest id
    reachable over links, the row's own included. Null, empty and blank texts
    have no shingles and link with nothing. Rows that share an id are compared
    by their own texts. A null id stays null and names no component unless
    all ids of its component are null. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    ranges = max(1, -(-chars // RANGE_CHARS))

    rows = texts.mapInPandas(_described, f"id {texts.schema['id'].dataType.simpleString()}, n_shingles long, digest binary")
    packed = "chunk long, range long, owners binary, hashes binary, uses binary"
    sets = stored(
        texts.select("text").mapInPandas(lambda frames: _dealt(frames, ranges), packed)
        .groupBy("range").applyInPandas(_shared, packed)
        .groupBy("chunk").applyInPandas(lambda frame: _survivors(frame, percent), "digest binary, size long, shared binary")
        .dropDuplicates(["digest"]))

    lists = sets.mapInPandas(lambda frames: _prefixes(frames, percent), "shingle long, digest binary")
    heads = lists.groupBy("shingle").agg(F.min("digest").alias("head"))
    groups = components(lists.join(heads, "shingle").select("digest", "head"))
    groups = groups.withColumnRenamed("node", "digest")
    blocks = (sets.select("digest", F.length("shared").alias("bytes")).join(groups, "digest").groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("bytes") / 6 / BLOCK_SHINGLES)).alias("blocks")))
    links = (paired_blocks(sets.join(groups.join(blocks, "component"), "digest"), "blocks", "digest")
             .groupBy("component", "left", "right")
             .applyInPandas(lambda frame: _linked(frame, percent), "a binary, b binary"))

    linked = components(links).withColumnRenamed("node", "digest")
    smallest = (rows.where("digest is not null").groupBy("digest").agg(F.min("id").alias("least"))
                .join(linked, "digest", "left").withColumn("component", F.coalesce("component", "digest")))
    named = smallest.groupBy("component").agg(F.min("least").alias("component_id"))
    named = smallest.join(named, "component").select("digest", "component_id")
    return (rows.join(named, "digest", "left")
            .select(F.col("id").alias(id_col), "n_shingles",
                    F.coalesce("component_id", "id").alias("component_id")))
