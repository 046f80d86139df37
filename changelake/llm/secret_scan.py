"""Finding secrets in texts: known forms, and runs that look random.

Known forms are assignments to a password-like name, cloud access keys and long
hexadecimal strings.  Everything else is found by its Shannon entropy: a window
slides over each run of an alphabet (hexadecimal, base64), one character in and
one out, and the running character counts give the entropy of every window.
Windows at or above the alphabet's limit join into one span.  Paths, addresses and
long names reach that limit too, but consist of words and short numbers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.spans import SPANS

ASSIGNMENT = re.compile(
    r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
KNOWN_FORMS = ("assign", "access", "hex")
ENTROPY = "entropy"

#: Alphabets with the entropy (bits a character) from which a window of WINDOW characters looks random.
#: Twenty random characters reach about 3.3 bits in hexadecimal and 4.1 in base64; words stay below.
ALPHABETS = ((re.compile(r"[0-9A-Fa-f]{20,}"), 3.0), (re.compile(r"[0-9A-Za-z+/_=-]{20,}"), 3.9))
WINDOW = 20

#: Spans with more than this share of their letters and digits in words are no secrets.  Words between separators need
#: less, as they are told more surely; random strings of 32 characters pass by chance in under 1% of cases.
WORDY_PATH, WORDY_NAME = 0.6, 0.8

#: Random-looking strings that are no secrets: UUIDs, digests and commits named as such, inline images and placeholders.
#: Each is searched from a few characters before the span to its end.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"(?i)(sha1|sha224|sha256|sha384|sha512|md5)[:=-]",
    r"commits?/[0-9a-f]*",
    r"base64,",
    r"(?i)example|placeholder|x{6}",
)
CONTEXT = 12

_WEIGHT = [0.0] + [c * log2(c) for c in range(1, WINDOW + 1)]
_FULL = log2(WINDOW)
_PARTS = re.compile(r"[A-Za-z0-9]+")
_WORDS = re.compile(r"[A-Z]?[a-z]{2,}(?<=...)|[A-Z]{3,}")
_VOWEL = re.compile(r"[aeiouyAEIOUY]")
_CONSONANTS = re.compile(r"[^aeiouyAEIOUY]{5}")


def random_windows(run: str, limit: float) -> Iterator[tuple[int, int]]:
    """Spans of ``run`` covered by windows of WINDOW characters with an entropy of ``limit`` or more."""
    counts: dict[str, int] = {}
    weight, begin, end = 0.0, -1, -1
    for i, c in enumerate(run):
        n = counts.get(c, 0)
        counts[c] = n + 1
        weight += _WEIGHT[n + 1] - _WEIGHT[n] if n < WINDOW else 0.0
        if i >= WINDOW - 1:
            if _FULL - weight / WINDOW >= limit:
                if i - WINDOW + 1 > end:
                    if begin >= 0:
                        yield begin, end
                    begin = i - WINDOW + 1
                end = i + 1
            out = run[i - WINDOW + 1]
            n = counts[out]
            counts[out] = n - 1
            weight += _WEIGHT[n - 1] - _WEIGHT[n]
    if begin >= 0:
        yield begin, end


def _looks_mixed(run: str) -> bool:
    """Letters and digits both occur: no plain word, no plain number."""
    return not run.isalpha() and any(c.isdigit() for c in run) and any(c.isalpha() for c in run)


def word_share(span: str) -> float:
    """Share of the letters and digits of ``span`` in words, and in short numbers and syllables between separators.

    A word has three letters or more in one case (the first may be a capital), a vowel, and no
    five consonants in a row.
    """
    total = wordy = 0
    for part in _PARTS.findall(span):
        total += len(part)
        if part.isdigit() or len(part) < 4:
            wordy += len(part) if len(part) <= 4 and (part.isdigit() or part.isalpha()) else 0
        else:
            wordy += sum(len(w) for w in _WORDS.findall(part) if _VOWEL.search(w) and not _CONSONANTS.search(w))
    return wordy / total if total else 1.0


def free_parts(taken: bytearray, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Stretches of at least WINDOW places between ``start`` and ``end`` that are not taken."""
    while 0 <= start < end:
        stop = taken.find(1, start, end)
        stop = end if stop < 0 else stop
        if stop - start >= WINDOW:
            yield start, stop
        start = taken.find(0, stop, end)


def find_in(text: str, allowed: re.Pattern) -> list[tuple[str, int, int]]:
    known = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    known += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    known += [("hex", *m.span()) for m in LONG_HEX.finditer(text)]
    taken = bytearray(len(text))
    for _, a, b in known:
        taken[a:b] = b"\1" * (b - a)
    added: list[tuple[str, int, int]] = []
    for alphabet, limit in ALPHABETS:
        for run in alphabet.finditer(text):
            if not _looks_mixed(run[0]):
                continue
            for start, end in list(free_parts(taken, *run.span())):
                for a, b in random_windows(text[start:end], limit):
                    a, b = a + start, b + start
                    span = text[a:b]
                    most = WORDY_NAME if span.isalnum() else WORDY_PATH
                    if _looks_mixed(span) and word_share(span) <= most \
                            and not allowed.search(text, max(0, a - CONTEXT), b):
                        added.append((ENTROPY, a, b))
                        taken[a:b] = b"\1" * (b - a)
    order = (*KNOWN_FORMS, ENTROPY)
    return sorted(known + added, key=lambda s: (s[1], order.index(s[0])))


def with_secrets(docs: DataFrame, text: str = "text", into: str = "secrets",
                 allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add the spans of secrets in ``text`` as column ``into``, an array of (kind, start, end).

    Kinds are ``assign``, ``access``, ``hex`` and ``entropy``; the last covers only text outside all
    others, and no pattern of ``allowed`` applies to it.  Spans are ordered by start, then by kind as
    listed.  A null or empty text has none.  A column named ``into`` is replaced; rows, repeated or
    not, are kept one for one.
    """
    pattern = re.compile("|".join(f"(?:{p})" if not p.startswith("(?i)") else f"(?i:{p[4:]})" for p in allowed)
                         or r"(?!)")

    @F.arrow_udf(SPANS)
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in find_in(t.as_py() or "", pattern)]
                         for t in texts], kind)

    return docs.withColumn(into, scan(F.col(text)))
