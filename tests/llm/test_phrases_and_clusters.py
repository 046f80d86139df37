"""Collocations and centroid clusters against plain versions of both."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from changelake.llm import centroid_clusters, collocations, jobs


def expected_phrases(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        dropped = {p[i:j] for p, n in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if (i, j) != (0, len(p)) and 100 * n >= 80 * found[p[i:j]]}
        rows = []
        for p, a in frequent.items():
            score, k = min((2_000_000 * a // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            if p not in dropped:
                rows.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize("limits", [{}, {"WORDS_PER_SHARD": 500, "ENTRIES_HELD": 100, "TABLE_BITS": 64}])
def test_phrases_against_counting_everything(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(collocations, name, value)
    generator = random.Random(4)
    vocabulary = ["the", "The", "of", "new", "york", "city", "hall", "é", "日本", "a b", "x-y", "um"]
    rows = []
    for i in range(400):
        words = [generator.choice(vocabulary) for _ in range(generator.randrange(30))]
        words[5:5] = ["new", "york", "city", "hall"] * generator.randrange(3)
        text = "".join(w + generator.choice([" ", " ", " ", "  ", "\t", ", ", "\n", ".", "\r\n"]) for w in words)
        rows.append((generator.choice(["en", "en", None, "und", "fr"]), text, "other"))
    rows += [("en", None, "x"), ("en", "", "x"), (None, " ,.", "x"), ("en", "again and again " * 5000, "x")] + rows[:5]
    df = spark.createDataFrame(rows, "lang string, text string, words string")
    found = [tuple(r) for r in collocations.collocations(df.repartition(3), least=20, top=25).collect()]
    assert sorted(found) == sorted(expected_phrases([r[:2] for r in rows], 20, 25))
    assert collocations.collocations(df.limit(0)).collect() == []


def test_filters_give_back_what_went_in():
    generator = np.random.default_rng(6)
    grams = [generator.integers(1, 50, 5000).astype(np.uint64) for _ in range(3)]
    wanted = Counter(zip(*(g.tolist() for g in grams)))
    mixed, counts = collocations.merged(collocations.scattered(grams), np.full(5000, 200))
    bounds = collocations.shard_bounds(7)
    cuts = np.searchsorted(mixed[0] >> np.uint64(64 - collocations.QUOTIENT_BITS), bounds)
    found = {}
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        data = collocations.packed_filter([g[a:b] for g in mixed], counts[a:b], bounds[i], bounds[i + 1])
        back, numbers = collocations.unpacked_filter(data, 3, bounds[i], bounds[i + 1])
        found |= dict(zip(zip(*(g.tolist() for g in collocations.gathered(back))), numbers.tolist()))
    assert found == {gram: 200 * n for gram, n in wanted.items()}


def test_clusters_against_numpy(spark, tmp_path):
    generator = np.random.default_rng(7)
    vectors = [(i, (generator.normal(i % 5, 0.3, 64)).astype("float32").tolist()) for i in range(300)]
    vectors += [(900, vectors[0][1]), (900, vectors[0][1]), (901, None), (902, []), (903, [0.5] * 63),
                (904, [None] + [0.5] * 63), (905, [float("nan")] * 64), (906, [float("-inf")] + [0.0] * 63)]
    path = str(tmp_path / "embeddings.parquet")
    spark.createDataFrame([(*v, 1) for v in vectors], "vec_id long, embedding array<float>, cluster int").write.parquet(path)
    found = sorted(jobs.cluster_embeddings(spark, str(tmp_path), clusters=12).collect())
    kept = [(i, np.floor(np.array(v, float) * 256).astype(int)) for i, v in vectors[:302]]
    place = lambda row: (hashlib.sha256(f"2:{row[0]}".encode()).hexdigest(), row[1].tolist())
    centroids = np.array([v for _, v in sorted(kept, key=place)[:12]])
    whole = np.array([v for _, v in kept])
    distances = lambda: ((whole[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    for _ in range(5):
        nearest = distances().argmin(axis=1)
        centroids = np.array([whole[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else c
                              for k, c in enumerate(centroids)])
    nearest, least = distances().argmin(axis=1), distances().min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    assert [tuple(r) for r in found] == sorted(
        (i, int(k), int(d), int(least[nearest == k].sum()), int(least.sum()), digest[k])
        for (i, _), k, d in zip(kept, nearest, least))


def test_clusters_of_few_and_of_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.0, 1.0], "a"), (2, [4.0, 1e30], "b")], "id long, v array<double>, cluster string")
    found, centroids = centroid_clusters.clustered(df, F.col("id"), 5, 2, 2, vector="v")
    assert [(r.id, r.cluster, r.distance) for r in found.orderBy("id").collect()] == [(1, 0, 0), (2, 1, 0)]
    assert centroids == [[0, 256], [1024, centroid_clusters.LARGEST]]
    found, centroids = centroid_clusters.clustered(df.limit(0), F.col("id"), 5, 2, 2, vector="v")
    assert found.collect() == [] and centroids == []
