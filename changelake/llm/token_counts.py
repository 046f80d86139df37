"""Counting a document's tokens by section.

Encoding sections one by one gives other tokens than the whole document does, because a
tokenizer joins across their borders.  So each document is encoded once.  Byte-level tokens
lie end to end, so their lengths give every token's place; these intervals are then matched
with those of the sections.  A token that crosses a border goes to one section by a stated rule.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How rank files of the byte-pair vocabularies expect text to be cut first.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Larger rank files are refused, as the file goes to every executor.
MOST_RANK_BYTES = 64 << 20
#: White space in longer runs overflows the stack of the pattern's engine and is encoded apart.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
LINES = "\n"

RULES = ("most", "first", "last")


def read_ranks(path: str) -> bytes:
    size = os.path.getsize(path)
    if size > MOST_RANK_BYTES:
        raise ValueError(f"{path} has {size} bytes; at most {MOST_RANK_BYTES} can be sent to the executors")
    with open(path, "rb") as file:
        return file.read()


class Encoder:
    """A byte-pair encoding with the byte length of each of its tokens."""

    def __init__(self, ranks: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("sections", pat_str=SPLIT_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self.lengths = np.zeros(max(tokens.values()) + 1, np.int64)
        self.lengths[list(tokens.values())] = [len(t) for t in tokens]

    def encode(self, text: str) -> np.ndarray:
        """Token numbers of the whole text."""
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last character belongs to the word that follows
            parts += [self.encoding.encode_to_numpy(text[at:run.start()]),
                      np.array(self.encoding._encode_single_piece(text[run.start():end]), np.uint32)]
            at = end
        return np.concatenate([*parts, self.encoding.encode_to_numpy(text[at:])])


def section_ends(text: bytes, separator: bytes) -> np.ndarray:
    """Where sections end: each separator closes one and belongs to it; the last needs none."""
    ends = [m.end() for m in re.finditer(re.escape(separator), text)]
    return np.array(ends if ends and ends[-1] == len(text) else ends + [len(text)], np.int64)


def tokens_by_section(lengths: np.ndarray, ends: np.ndarray, rule: str) -> tuple[np.ndarray, int]:
    """Tokens of every section, and the number of tokens that cross a border.

    ``lengths`` are the tokens' lengths and ``ends`` the sections' ends, both in order and without gaps.
    """
    stops = np.cumsum(lengths)
    first = np.searchsorted(ends, stops - lengths, side="right")
    last = np.searchsorted(ends, stops - 1, side="right")
    crossing = np.flatnonzero(first != last)
    chosen = last if rule == "last" else first
    if rule == "most":
        chosen = first.copy()
        for t in crossing:
            borders = ends[first[t]:last[t]]
            shares = np.diff(np.concatenate(([stops[t] - lengths[t]], borders, [stops[t]])))
            chosen[t] = first[t] + int(np.argmax(shares))
    return np.bincount(chosen, minlength=len(ends)), len(crossing)


def with_token_counts(docs: DataFrame, ranks: bytes, text: str = "text", separator: str = LINES, rule: str = "most",
                      into: str = "tokens") -> DataFrame:
    """Add struct column ``into``: ``total``, ``by_section`` (array) and ``crossing``, for the sections of ``text``.

    Sections end with ``separator``, by default a line break.  A token across a border counts for the
    section with most of its bytes, the earlier of equals (``most``), or for the ``first`` or ``last``
    that it touches.  The sections of a text always add up to its total.  A null or empty text has no
    tokens and no sections.  A column named ``into`` is replaced; rows are kept one for one.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    kind = pa.struct([("total", pa.int64()), ("by_section", pa.list_(pa.int64())), ("crossing", pa.int64())])

    @F.arrow_udf("struct<total:bigint,by_section:array<bigint>,crossing:bigint>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, mark = Encoder(ranks), separator.encode()

        def counted(value: str | None) -> dict:
            if not value:
                return {"total": 0, "by_section": [], "crossing": 0}
            ids = encoder.encode(value)
            sections, crossing = tokens_by_section(encoder.lengths[ids], section_ends(value.encode(), mark), rule)
            return {"total": len(ids), "by_section": sections, "crossing": crossing}

        for texts in batches:
            yield pa.array([counted(t.as_py()) for t in texts], kind)

    return docs.withColumn(into, count(F.col(text)))
