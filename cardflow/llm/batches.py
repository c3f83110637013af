"""Working through Arrow batches in pieces of bounded text size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

CHUNK_CHARS = 4_000_000


def text_chunks(frames: Iterator[pd.DataFrame], column: str = "text",
                max_chars: int = CHUNK_CHARS) -> Iterator[pd.DataFrame]:
    """Cut frames into runs of rows whose ``column`` holds about ``max_chars`` characters.

    A row is never cut, so one longer text makes a chunk of its own. Null
    texts come out as empty ones.
    """
    for frame in frames:
        if frame.empty:
            continue
        frame = frame.assign(**{column: frame[column].fillna("")})
        size = np.cumsum([len(text) + 1 for text in frame[column]])
        cuts = np.flatnonzero(np.diff(size // max_chars)) + 1
        for first, last in zip([0, *cuts], [*cuts, len(frame)], strict=True):
            yield frame.iloc[first:last].reset_index(drop=True)
