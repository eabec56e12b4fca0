"""Cut whole batches of texts into runs of bytes with numpy instead of one string at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after another, and where each text ends. No text may be null."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets[1:] - offsets[0]


def byte_runs(data: np.ndarray, ends: np.ndarray, inside: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Maximal runs of the bytes marked by ``inside``, where each starts, and the text it is in.

    ``data`` and ``ends`` are as :func:`utf8` returns them. No run reaches into
    the next text.
    """
    starts, stops = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    between = ends[(ends > 0) & (ends < len(data))]
    starts[between] = inside[between]
    stops[between - 1] = inside[between - 1]
    first = np.flatnonzero(starts)
    sizes = np.flatnonzero(stops) + 1 - first
    offsets = np.append(0, np.cumsum(sizes)).astype(np.int64)
    runs = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return runs.dictionary_encode(), first, np.searchsorted(ends, first, side="right")
