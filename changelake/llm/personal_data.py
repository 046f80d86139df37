"""Finding personal data in texts: known forms, and identifiers learned from their contexts.

Known forms are e-mail and IP addresses, payment cards and phone numbers.  They also
serve as seeds: the words around them are patterns, and a pattern whose fillings are
mostly known identifiers betrays the unknown ones too ("customer number _ expires").
Patterns and their fillings form a graph that Spark scores in rounds.  A pattern's
confidence is the mean confidence of its distinct fillings.  Seeds count 1.  A filling of
a trusted pattern is found and counts FOUND from then on, so it can betray further
patterns; any other counts DISCOUNT times its best pattern.  Scores only rise, so they settle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changelake.llm.spans import SPANS
from changelake.llm.tables import stored

KNOWN_FORMS = ("email", "ip", "card", "phone")
LEARNED = "context"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
FOUR_NUMBERS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9]){13,}")
PHONE_DIGITS = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

SPACES = " \t\n\v\f\r"
FROM_DIGIT = re.compile(r"[0-9][^\x20\x09-\x0D]*")
AROUND = "\"'`()[]{}<>,.;:!?=#"
WORDS = re.compile(r"[^\W\d_]+")
#: Characters looked at on either side of an identifier for its pattern.
NEIGHBOURHOOD = 60

#: A pattern needs this many different fillings, and this confidence, to find new identifiers.
MIN_FILLINGS = 3
MIN_CONFIDENCE = 0.8
FOUND = 0.95
DISCOUNT = 0.5
#: Scores have settled when none moves by more than this.
SETTLED = 0.01

_FOUND = (f"struct<known:{SPANS},mentions:array<struct<seed:boolean,start:int,end:int,"
          "value:string,patterns:array<string>>>>")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; looks back from each @ so that long words cost no more than their length."""
    end, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > end and text[begin - 1] in LOCAL_PART:
            begin -= 1
        domain = AT_DOMAIN.match(text, at) if begin < at else None
        if domain:
            end = domain.end()
            yield begin, end
        at = text.find("@", max(at + 1, end))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit that payment cards use."""
    double = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    total = sum(map(int, digits[::-2])) + sum(double[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def _small_number(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def known_forms(text: str) -> list[tuple[str, int, int]]:
    found = [("email", a, b) for a, b in emails(text)]
    found += [("ip", *m.span()) for m in FOUR_NUMBERS.finditer(text) if all(map(_small_number, m[0].split(".")))]
    for m in CARD_DIGITS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE_DIGITS.finditer(text)
              if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[1], KNOWN_FORMS.index(s[0])))


def numbered_words(text: str) -> Iterator[tuple[int, int]]:
    """Words that could be identifiers: at least five characters, three of them digits, outer punctuation cut."""
    last = 0
    for m in FROM_DIGIT.finditer(text):
        begin, end = m.span()
        while begin > last and text[begin - 1] not in SPACES:
            begin -= 1
        last = end
        while begin < end and text[begin] in AROUND:
            begin += 1
        while end > begin and text[end - 1] in AROUND:
            end -= 1
        if end - begin >= 5 and sum("0" <= c <= "9" for c in text[begin:end]) >= 3:
            yield begin, end


def patterns_at(text: str, begin: int, end: int) -> list[str]:
    """The two words before the span, and the words on both sides of it, as patterns."""
    before = WORDS.findall(text[max(0, begin - NEIGHBOURHOOD):begin].lower())[-2:]
    after = WORDS.findall(text[end:end + NEIGHBOURHOOD].lower())[:1]
    found = [" ".join(before) + " _"] if len(before) == 2 else []
    return found + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def scan_text(text: str) -> dict:
    known = known_forms(text)
    taken = bytearray(len(text))
    for _, a, b in known:
        taken[a:b] = b"\1" * (b - a)
    mentions = [(True, a, b) for _, a, b in known]
    mentions += [(False, a, b) for a, b in numbered_words(text) if taken.find(1, a, b) < 0]
    return {"known": [{"kind": k, "start": a, "end": b} for k, a, b in known],
            "mentions": [{"seed": s, "start": a, "end": b, "value": text[a:b], "patterns": p}
                         for s, a, b in mentions if (p := patterns_at(text, a, b))]}


def score_patterns(links: DataFrame) -> DataFrame:
    """Confidence of every pattern, from its links to (pattern, value, seed): one row per distinct pair.

    Patterns with fewer than MIN_FILLINGS fillings are left out.  An empty table gives an empty one.
    """
    often = links.groupBy("pattern").count().where(F.col("count") >= MIN_FILLINGS).select("pattern")
    graph = stored(links.join(often, "pattern").withColumn("trust", F.col("seed").cast("double")), "pattern-graph")
    while True:
        patterns = graph.groupBy("pattern").agg(F.avg("trust").alias("confidence"))
        values = (graph.join(patterns, "pattern").groupBy("value")
                  .agg(F.max("confidence").alias("best")))
        scored = stored(graph.join(values, "value").select(
            "pattern", "value", "seed", F.col("trust").alias("before"),
            F.when(F.col("seed"), 1.0).when(F.col("best") >= MIN_CONFIDENCE, FOUND)
            .otherwise(DISCOUNT * F.col("best")).alias("trust")), "pattern-graph")
        moved = scored.agg(F.max(F.abs(F.col("trust") - F.col("before")))).first()[0]
        graph = scored.drop("before")
        if moved is None or moved <= SETTLED:
            return graph.groupBy("pattern").agg(F.avg("trust").alias("confidence"))


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data in ``text``: one row (``key``, ``spans``) for every row of ``docs``.

    Spans are (kind, start, end), ordered by start and then by kind: ``email``, ``ip``, ``card``,
    ``phone`` and ``context``, the last for identifiers found by their patterns, never over another
    span.  A null or empty text has no spans; rows with equal or null keys stay separate rows.
    Patterns are learned from all rows, so a row's ``context`` spans depend on the others.
    """
    @F.arrow_udf(_FOUND)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([scan_text(t.as_py() or "") for t in texts], pa.struct([
            ("known", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))),
            ("mentions", pa.list_(pa.struct([("seed", pa.bool_()), ("start", pa.int32()), ("end", pa.int32()),
                                             ("value", pa.string()), ("patterns", pa.list_(pa.string()))])))]))

    scanned = stored(docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"),
                                 scan(F.col(text)).alias("found")).select("key", "row", "found.*"), "personal-data")
    mentions = scanned.select("row", F.explode("mentions").alias("m")).select(
        "row", "m.seed", "m.start", "m.end", "m.value", F.explode("m.patterns").alias("pattern"))
    links = mentions.groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    trusted = score_patterns(links).where(F.col("confidence") >= MIN_CONFIDENCE).select("pattern")
    learned = (mentions.where(~F.col("seed")).join(trusted, "pattern", "left_semi")
               .groupBy("row").agg(F.collect_set(F.struct(
                   F.lit(LEARNED).alias("kind"), "start", "end")).alias("learned")))

    def in_order(a, b):
        last = [(s["kind"] == LEARNED).cast("int") for s in (a, b)]
        return F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(last[0] - last[1])

    return scanned.drop("mentions").join(learned, "row", "left").select(
        F.col("key").alias(key),
        F.when(F.col("learned").isNull(), F.col("known"))
        .otherwise(F.array_sort(F.concat("known", "learned"), in_order)).alias("spans"))
