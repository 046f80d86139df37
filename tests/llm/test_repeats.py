"""Removing strings that an earlier document already has."""

import random

import numpy as np
import pytest

from changelake.llm import suffix_dedup
from changelake.session import session_conf


def expected(rows):
    """What is left of each (id, text) by looking at every string of the right length."""
    length, last = suffix_dedup.LENGTH, 2**62
    rows = [(last if i is None else i, (t or "").encode()) for i, t in rows]
    least = {}
    for i, text in rows:
        for k in range(len(text) - length + 1):
            string = text[k:k + length]
            least[string] = min(least.get(string, last), i)
    for i, text in rows:
        gone = [False] * len(text)
        for k in range(len(text) - length + 1):
            if least[text[k:k + length]] < i:
                gone[k:k + length] = [True] * length
        spans = sum(1 for k in range(len(text)) if gone[k] and (not k or not gone[k - 1]))
        yield None if i == last else i, len(text), spans, bytes(b for b, g in zip(text, gone) if not g)


def key(row):
    return row[0] is None, row[0] or 0, row[1:]


def random_texts(seed, n):
    """Made-up texts that share passages of many lengths, some of them in very many texts."""
    generator = random.Random(seed)

    def prose(size):
        return "".join(generator.choice("abcdefgh é\n") for _ in range(size))

    passages = [prose(generator.choice([30, 49, 50, 51, 70, 300])) for _ in range(12)] + ["ab" * 60, "x" * 200]
    texts = []
    for _ in range(n):
        parts = [prose(generator.randrange(120)) for _ in range(generator.randrange(6))]
        parts += generator.sample(passages, generator.randrange(3)) + [passages[0], passages[5]] * generator.randrange(2)
        generator.shuffle(parts)
        texts.append("".join(parts))
    return texts + texts[:4] + ["", "", None, None, "\0" * 120, "\0" * 60, prose(49), prose(50)]


@pytest.mark.parametrize("sizes", [{}, {"BLOCK_BYTES": 3000, "STRIP": 100, "SHARD_BYTES": 700, "SIGNS_PER_PART": 300},
                                   {"BLOCK_BYTES": 1500, "CROWD": 2, "SHARD_BYTES": 5000}])
def test_what_is_left_of_texts_with_shared_passages(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(suffix_dedup, name, value)
    texts = random_texts(len(sizes), 120)
    rows = [(None if i % 31 == 30 else (i * 7) % 101, text) for i, text in enumerate(texts)]
    df = spark.createDataFrame([(i, t, "same") for i, t in rows], "number long, body string, removed string")
    found = suffix_dedup.without_repeats(df.repartition(5), text="body", doc_id="number").collect()
    assert sorted([(r.number, r.n_bytes, len(r.removed), bytes(r.kept)) for r in found], key=key) \
        == sorted(expected(rows), key=key)


def test_a_very_long_text_and_an_empty_table(spark):
    generator = random.Random(8)
    long = "".join(generator.choice("abcdefghijklmnop ") for _ in range(600_000))
    df = spark.createDataFrame([(1, long[300_000:300_100]), (2, long), (3, long)], "doc_id long, text string")
    found = {r.doc_id: r for r in suffix_dedup.without_repeats(df).collect()}
    assert [tuple(s) for s in found[2].removed] == [(300_000, 300_100)]
    assert [tuple(s) for s in found[3].removed] == [(0, 600_000)] and not found[3].kept and not found[1].removed
    assert suffix_dedup.without_repeats(df.limit(0)).collect() == []


def test_texts_are_cut_where_they_lie(spark):
    """What is told to the blocks of text joins them without a shuffle."""
    df = spark.createDataFrame([(i, f"{i} " + "the same long passage in every text " * 3) for i in range(9)],
                               "doc_id long, text string")
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = suffix_dedup.without_repeats(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") and not plan.count("Exchange")


def test_suffix_arrays_and_common_prefixes():
    generator = random.Random(3)
    for trial in range(60):
        text = bytes(generator.randrange(generator.choice([1, 2, 26])) for _ in range(generator.choice([0, 1, 7, 300])))
        text += text[:trial]
        order = suffix_dedup.suffix_order(np.frombuffer(text, np.uint8))
        suffixes = sorted(text[i:] for i in range(len(text)))
        assert [text[i:] for i in order] == suffixes
        shared = [0] + [next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
                        for a, b in zip(suffixes, suffixes[1:])]
        prefixes = suffix_dedup.common_prefixes(np.frombuffer(text, np.uint8), order, suffix_dedup.LENGTH)
        assert prefixes.tolist() == [min(n, suffix_dedup.LENGTH) for n in shared][:len(text)]
