"""Predicting the language of texts in two steps: the family, then the language within it.

Languages of one family share most of their letter sequences, so one classifier for
all languages spends its effort on telling families apart.  Here linear support vector
machines first decide between families, and one machine for each pair of languages
then separates close relatives.  On both levels the candidates meet one-versus-one.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Families by ISO 639-1 code; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "fy"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk", "bs"),
    "turkic": ("tr", "az", "kk", "uz", "tk", "ky", "tt"),
    "uralic": ("fi", "et", "hu"),
    "indic": ("hi", "bn", "ur", "mr", "gu", "pa", "ne"),
    "semitic": ("ar", "he", "mt", "am"),
    "baltic": ("lt", "lv"),
    "celtic": ("ga", "cy", "br", "gd"),
}
UNKNOWN = "und"

#: Labelled texts learned from, about so many for each language.
SAMPLE_PER_LANGUAGE = 400
#: The sample is small, and every step of learning waits for all its parts.
SAMPLE_PARTS = 4
FEATURES = 4096
#: Machines fitted at the same time.
AT_ONCE = 8
REGULARISATION = 0.001
#: Learning ends when a step changes the loss by less than this share; that takes some fifty steps.
SETTLED = 0.001
MOST_STEPS = 1_000_000

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
_SPACES = re.compile(rb" +")


def features(text: bytes) -> np.ndarray | None:
    """Hashed counts of letter trigrams, word ends included, scaled to length one; None without a letter."""
    letters = _SPACES.sub(b" ", b" " + text.translate(_LETTERS) + b" ")
    if len(letters) < 3 or letters.isascii() and letters.isspace():
        return None
    if not any(97 <= c <= 122 for c in letters[:64]) and not any(map(str.isalpha, text.decode("utf-8", "replace"))):
        return None
    codes = np.frombuffer(letters, np.uint8).astype(np.uint32)
    trigrams = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
    counts = np.sqrt(np.bincount((trigrams * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES))
    return counts / np.linalg.norm(counts)


@dataclass
class Duel:
    """A linear machine between two names: positive margins speak for the first."""

    first: str
    second: str
    weights: np.ndarray
    offset: float


def winner(duels: list[Duel], names: list[str], x: np.ndarray) -> tuple[str, float]:
    """The name that wins most duels (then by summed margins), and how surely it does, from 0 to 1."""
    if len(names) == 1:
        return names[0], 1.0
    wins, margins = dict.fromkeys(names, 0), dict.fromkeys(names, 0.0)
    closest = dict.fromkeys(names, np.inf)
    for d in duels:
        margin = float(d.weights @ x) + d.offset
        wins[d.first if margin > 0 else d.second] += 1
        for name, m in ((d.first, margin), (d.second, -margin)):
            margins[name] += m
            closest[name] = min(closest[name], m)
    best = max(names, key=lambda n: (wins[n], margins[n], n))
    return best, 1.0 / (1.0 + float(np.exp(-np.clip(2.0 * closest[best], -30, 30))))


@dataclass
class LanguageModel:
    """Languages by family, the duels between families and those between the languages of each."""

    languages: dict[str, list[str]]
    between: list[Duel]
    within: dict[str, list[Duel]]

    def predict(self, text: bytes) -> tuple[str, float]:
        x = features(text) if self.languages else None
        if x is None:
            return UNKNOWN, 0.0
        family, sure = winner(self.between, sorted(self.languages), x)
        language, surer = winner(self.within[family], self.languages[family], x)
        return language, sure * surer


def family_of(language: str) -> str:
    return next((f for f, members in FAMILIES.items() if language in members), language)


def _duels(rows: DataFrame, label: str, names: list[str]) -> list[Duel]:
    """One machine for each pair of ``names``, several fitted at a time: each takes many short jobs."""
    def fit(first: str, second: str) -> Duel:
        pair = rows.where(F.col(label).isin(first, second)).select(
            "features", (F.col(label) == first).cast("double").alias("label"))
        svm = LinearSVC(maxIter=MOST_STEPS, tol=SETTLED, regParam=REGULARISATION, standardization=False).fit(pair)
        return Duel(first, second, svm.coefficients.toArray(), svm.intercept)

    pairs = [partial(fit, *pair) for pair in combinations(names, 2)]
    with ThreadPool(AT_ONCE) as pool:
        return pool.map(lambda run: run(), list(map(inheritable_thread_target(rows.sparkSession), pairs)))


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang",
          per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit the model on about ``per_language`` different texts of each language, drawn by a hash of the text.

    Rows with a null language or without a letter teach nothing; without any rows the model
    answers ``und`` to everything.  Whole texts are used.
    """
    labelled = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("lang is not null")
    different = F.approx_count_distinct(F.xxhash64("text"), 0.02)
    counts = {r["lang"]: r["texts"] for r in labelled.groupBy("lang").agg(different.alias("texts")).collect()}
    if not counts:
        return LanguageModel({}, [], {})
    share = F.create_map(*(F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, per_language / max(1, n)))))
    draw = F.pmod(F.xxhash64("text", F.lit("draw")), F.lit(1_000_000)) / 1_000_000

    @F.arrow_udf("array<double>")
    def vector(texts: pa.Array) -> pa.Array:
        return pa.array([None if x is None else x for x in (features(t.as_py() or b"") for t in texts)],
                        pa.list_(pa.float64()))

    families = F.create_map(*(F.lit(v) for lang in counts for v in (lang, family_of(lang))))
    rows = (labelled.where(draw < share[F.col("lang")]).dropDuplicates(["lang", "text"])
            .select("lang", families[F.col("lang")].alias("family"), vector(F.col("text").cast("binary")).alias("x"))
            .where("x is not null").select("lang", "family", array_to_vector("x").alias("features"))
            .repartition(SAMPLE_PARTS).persist())
    languages: dict[str, list[str]] = {}
    for r in rows.select("family", "lang").distinct().collect():
        languages.setdefault(r["family"], []).append(r["lang"])
    languages = {family: sorted(members) for family, members in languages.items()}
    model = LanguageModel(languages, _duels(rows, "family", sorted(languages)),
                          {family: _duels(rows, "lang", members) for family, members in languages.items()})
    rows.unpersist()
    return model


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """Struct (``lang``, ``score`` from 0 to 1) for each text; ``und`` and 0 if it is null or has no letter."""
    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("lang", "score"), model.predict(t.as_py() or b""))) for t in texts],
                        pa.struct([("lang", pa.string()), ("score", pa.float64())]))

    return predict(text.cast("binary"))


def identified(docs: DataFrame, held_out: Column | None = None, text: str = "text", lang: str = "lang",
               into: str = "language") -> DataFrame:
    """Add the predicted language of ``text`` as struct column ``into`` (``lang``, ``score``).

    The model learns from the rows of ``docs`` that have a language and are not ``held_out``.
    Rows are kept one for one; a column named ``into`` is replaced.
    """
    known = docs if held_out is None else docs.where(~held_out)
    return docs.withColumn(into, predicted_language(learn(known, text, lang), F.col(text)))
