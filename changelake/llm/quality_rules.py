"""Quality rules for documents: how well a text compresses, beside counts of repeats and symbols.

Repetitive text compresses far better than prose, random strings far worse.  How
far depends on the length, so the limits of the zstandard ratio (compressed to
original bytes) come in bands of length.  Before that, letters of every alphabet become
single bytes, so that a script whose letters take two or three bytes is judged like any other.  Whole documents are judged by their
band; long ones also by fixed chunks, so that a repetitive or random stretch cannot
hide behind good prose.  Hexadecimal digits compress about as well as prose and pass.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.llm.words import window_hashes, word_hashes

#: (bytes from, lowest ratio, highest ratio) at LEVEL.  The limits leave room around prose in several languages, licences
#: and technical text.  Text that mostly repeats itself falls below, random letters and encoded data rise above.
BANDS = (
    (0, 0.30, 1.60), (100, 0.50, 1.02), (200, 0.42, 0.87), (400, 0.34, 0.80), (800, 0.30, 0.74), (1600, 0.27, 0.68),
    (3200, 0.25, 0.63), (6400, 0.23, 0.59), (12800, 0.21, 0.57), (25600, 0.20, 0.55), (102400, 0.17, 0.53),
)
CHUNK_BYTES = 1024
#: A shorter rest belongs to the chunk before: the ratio of a few bytes says nothing.
LEAST_CHUNK = 100
#: A document is rejected when more than this share of its chunks lies outside their band: below fifty, one is enough.
BAD_CHUNKS = 0.02
LEVEL = 3

REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_coded", "n_chunks", "n_bad_chunks")
_MEASURES = pa.struct([(name, pa.int64()) for name in COUNTS] + [("ratio", pa.float64())])
_SCHEMA = f"struct<{','.join(f'{name}:bigint' for name in COUNTS)},ratio:double>"


def repeated_words(text: bytes) -> tuple[int, int]:
    """Words in all, and words inside windows of REPEAT_WINDOW words that occur twice or more."""
    words = word_hashes(text)
    windows = window_hashes(words, REPEAT_WINDOW)
    if len(windows) < 2:
        return len(words), 0
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return len(words), 0
    starts = np.zeros(len(words) + 1, np.int32)
    repeated = np.zeros(len(windows), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    at = np.flatnonzero(repeated)
    starts[at] += 1
    starts[at + REPEAT_WINDOW] -= 1
    return len(words), int((np.cumsum(starts) > 0).sum())


def coded(text: bytes) -> bytes:
    """The text with one byte for each character, or two where a script has thousands of them."""
    if text.isascii():
        return text
    points = np.frombuffer(text.decode(errors="replace").encode("utf-32-le"), np.uint32)
    low = np.where(points < 128, points, points & 127 | 128)
    high = np.where(points >= 0x2E80, points >> 7 & 127 | 128, 0)
    return np.stack([high, low], axis=1).astype(np.uint8)[np.stack([high > 0, np.ones(len(low), bool)], axis=1)].tobytes()


def limits(n_bytes: int) -> tuple[float, float]:
    return next((low, high) for at, low, high in reversed(BANDS) if n_bytes >= at)


def chunks_of(text: bytes) -> list[bytes]:
    """The text in chunks of CHUNK_BYTES, the last one shorter or a little longer."""
    starts = range(0, max(1, len(text) - LEAST_CHUNK + 1), CHUNK_BYTES)
    return [text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])] if text else []


def measure(text: bytes, compressor: zstandard.ZstdCompressor) -> dict:
    def ratio(part: bytes) -> float:
        return len(compressor.compress(part)) / len(part)

    def is_bad(part: bytes) -> bool:
        low, high = limits(len(part))
        return not low <= ratio(part) <= high

    words, repeats = repeated_words(text)
    lines = [line for line in text.split(b"\n") if line.strip()]
    plain = coded(text)
    chunks = chunks_of(plain)
    continued = len(text) - len(text.translate(None, bytes(range(0x80, 0xC0))))
    return {
        "n_words": words,
        "word_chars": len(text.translate(None, SPACES)) - continued,
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeats,
        "n_coded": len(plain),
        "ratio": ratio(plain) if plain else None,
        "n_chunks": len(chunks),
        "n_bad_chunks": sum(map(is_bad, chunks)) if len(chunks) > 1 else 0,
    }


def with_quality(docs: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add the measures of ``text`` as struct column ``into``.

    ``n_words``; ``word_chars``, their code points; ``n_symbols``; ``n_dup_lines``, lines with a word
    that equal an earlier line; ``n_repeat_words``, words in repeated windows of eight; ``n_coded``, bytes
    of the coded text; ``ratio``, its compressed to its original size, null without text; ``n_chunks``, chunks of CHUNK_BYTES
    and the rest, and ``n_bad_chunks``, those outside their band where there are several.  A null text
    counts as empty: all zero.  A column named ``into`` is replaced; rows are kept one for one.
    """
    @F.arrow_udf(_SCHEMA)
    def scan(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        return pa.array([measure(t.as_py() or b"", compressor) for t in texts], _MEASURES)

    return docs.withColumn(into, scan(F.col(text).cast("binary")))


def well_compressed(quality: Column) -> Column:
    """Whether the compression ratios are those of prose: the whole document's in its band, and nearly all chunks'."""
    inside = F.lit(False)
    for (at, low, high), until in zip(BANDS, [b[0] for b in BANDS[1:]] + [2**62]):
        inside = inside | ((quality["n_coded"] >= at) & (quality["n_coded"] < until)
                           & quality["ratio"].between(low, high))
    return F.coalesce(inside & (quality["n_bad_chunks"] <= BAD_CHUNKS * quality["n_chunks"]), F.lit(False))
