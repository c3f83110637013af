"""Allowing and blocking of urls by rules in a sorted digest array.

A rule names a host and the start of a path. Its 64-bit digest is stored in a
sorted array with the rule's full text beside it, in one file that every
executor maps into memory. A url could match a rule for each of its parent
domains and each length of rule path; the digests of all these are looked up
by one vectorised binary search, and the stored texts confirm the matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest, xxh64_intdigest

from cardflow.session import shared_dir

ALLOW, BLOCK = "allow", "block"


@dataclass
class DigestArray:
    """Digests in order, and where in ``texts`` each rule's verdict and text start."""

    digests: np.ndarray
    starts: np.ndarray
    texts: np.ndarray

    def find(self, keys: list[bytes]) -> list[str | None]:
        """The verdict on each key that is a rule, else None."""
        wanted = np.array([xxh64_intdigest(key) for key in keys], np.uint64)
        first, last = np.searchsorted(self.digests, wanted), np.searchsorted(self.digests, wanted, side="right")
        found: list[str | None] = [None] * len(keys)
        for k in np.flatnonzero(first < last):
            for place in range(first[k], last[k]):  # rules whose digests collide lie side by side
                text = self.texts[self.starts[place] : self.starts[place + 1]].tobytes()
                if text[1:] == keys[k]:
                    found[k] = ALLOW if text[:1] == b"a" else BLOCK
        return found


def packed(rules: dict[str, str]) -> bytes:
    """A digest array as file content: number of rules, digests, starts, texts. All numbers have 8 bytes."""
    rows = sorted((xxh64_intdigest(rule.encode()), verdict[:1].encode() + rule.encode()) for rule, verdict in rules.items())
    starts = np.cumsum([0, *(len(text) for _, text in rows)])
    return b"".join([np.uint64(len(rows)).tobytes(), np.array([d for d, _ in rows], np.uint64).tobytes(),
                     starts.astype(np.uint64).tobytes(), *(text for _, text in rows)])


def mapped(path: str) -> DigestArray:
    """The digest array of a file, mapped into memory."""
    data = np.memmap(path, np.uint8, "r")
    n = int(data[:8].view(np.uint64)[0])
    return DigestArray(data[8 : 8 + 8 * n].view(np.uint64), data[8 + 8 * n : 16 + 16 * n].view(np.uint64), data[16 + 16 * n :])


def _shipped(spark: SparkSession, content: bytes) -> str:
    """Store a file in the shared folder and have Spark hand it to every executor; its name there."""
    name = f"url-rules-{xxh64_hexdigest(content)}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/{name}")
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(path):
        out = system.create(path, True)
        out.write(bytearray(content))
        out.close()
    spark.sparkContext.addFile(system.makeQualified(path).toString())
    return name


def _keys(host: str, path: str, lengths: list[int]) -> Iterator[str]:
    """Every rule that would fit: the host or a parent domain, with a start of the path."""
    while host:
        for n in lengths:
            if n <= len(path):
                yield host + path[:n]
        host = host.partition(".")[2]


def judge(pages: DataFrame, rules: dict[str, str], url_col: str = "url", otherwise: str = ALLOW) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` in place of the url.

    ``rules`` maps a host followed by the start of a path, such as
    ``example.org/news/``, to ``allow`` or ``block``. A rule fits its host and
    all subdomains if the url's path starts with the rule's. The longest rule
    that fits decides; without one, ``rule`` is null and the verdict is
    ``otherwise``. The host is what follows the first ``://``, with A-Z
    lower-cased, and the path ends before a query or fragment. Urls that are
    null or lack ``://`` have neither.
    """
    name = _shipped(pages.sparkSession, packed(rules))
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    rest = [c for c in pages.columns if c not in (url_col, "host", "path", "rule", "verdict")]
    part = lambda k: F.coalesce(F.regexp_extract(F.col(url_col), r"^(?s:.*?)://([^/?#]*)([^?#]*)", k), F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    split = pages.select(*rest, F.translate(part(1), upper, upper.lower()).alias("host"), part(2).alias("path"))

    def judged(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = mapped(SparkFiles.get(name))
        for frame in frames:
            keys = [list(_keys(h, p, lengths)) for h, p in zip(frame["host"], frame["path"], strict=True)]
            found = iter(known.find([key.encode("utf-8", "replace") for own in keys for key in own]))
            rule, verdict = [], []
            for own in keys:
                fits = [(key, v) for key, v in zip(own, found, strict=False) if v]
                best = max(fits, key=lambda x: len(x[0]), default=(None, otherwise))
                rule.append(best[0])
                verdict.append(best[1])
            yield frame.assign(rule=rule, verdict=verdict)

    schema = split.select("*", F.lit("").alias("rule"), F.lit("").alias("verdict")).schema
    schema["rule"].nullable = True
    return split.mapInPandas(judged, schema)
