"""Operators over whole corpora: similarity, decontamination, mixing, sharding, archives, languages, the pipeline."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from changelake.llm import (decontamination, jobs, language_id, ngram_join, sharding, source_mix, warc)
from changelake.llm.components import connected_components


def words(generator, n, vocabulary=400):
    return [f"w{generator.randrange(vocabulary)}" for _ in range(n)]


def least_reachable(edges):
    parent = {}

    def top(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {x: top(x) for x in list(parent)}


def test_components_of_random_graphs(spark):
    generator = random.Random(1)
    edges = [(generator.randrange(300), generator.randrange(300)) for _ in range(180)]
    edges += [(i, i + 1) for i in range(1000, 1060)] + [(2000, i) for i in range(1900, 2100)]
    found = connected_components(spark.createDataFrame(edges + edges[:20], "a long, b long")).collect()
    assert {r.node: r.component for r in found} == least_reachable([e for e in edges if e[0] != e[1]])
    assert len(found) == len({r.node for r in found})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_banding_reaches_its_recall():
    bands, rows = ngram_join.banding(0.8, 0.999, 150)
    assert bands * rows <= 150 and 1 - (1 - 0.8 ** rows) ** bands >= 0.999


@pytest.mark.parametrize("block", [512, 7])
def test_links_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    generator = random.Random(2)
    base, other = words(generator, 120), words(generator, 60)
    texts = []
    for _ in range(40):  # one large group of near copies, some of them further apart than others
        copy = list(base)
        for _ in range(generator.randrange(6)):
            copy[generator.randrange(len(copy))] = "new"
        texts.append(" ".join(copy))
    texts += [" ".join(other)] * 12 + [" ".join(other[:-1])] + [" ".join(words(generator, 80)) for _ in range(20)]
    texts += ["short text", "short  text", "short", "", "", None, None, " \n", " ".join(base[:60])]
    df = spark.createDataFrame([(i if i % 17 else None, t, i) for i, t in enumerate(texts)],
                               "doc_id long, text string, n_links long")
    result = ngram_join.with_links(df.withColumnRenamed("n_links", "number"))
    found = {r.number: r for r in result.collect()}
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    links = defaultdict(set)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b) - 1e-9:
                links[i].add(j)
                links[j].add(i)
    assert {n: r.n_links for n, r in found.items()} == {i: len(links[i]) for i in range(len(texts))}
    classes = least_reachable([(i, j) for i in range(len(texts)) for j in links[i] | {i}])
    ids = defaultdict(list)
    for i, top in classes.items():
        if i % 17:
            ids[top].append(i)
    assert {n: r.class_id for n, r in found.items()} == {i: min(ids[top], default=None) for i, top in classes.items()}
    assert Counter(classes[n] for n, r in found.items() if r.first_of_class) == Counter(set(classes.values()))


def test_near_copies_in_a_family_of_half_similar_texts(spark, monkeypatch):
    signatures = ngram_join.signatures

    def in_one_bucket(*args):
        return (found and found | {"buckets": [0]} for found in signatures(*args))

    monkeypatch.setattr(ngram_join, "signatures", in_one_bucket)
    monkeypatch.setattr(ngram_join, "BLOCK", 20)
    generator = random.Random(3)
    pool = [words(generator, 20, 5000) for _ in range(20)]
    texts = [[w for n in sorted(generator.sample(range(20), 10)) for w in pool[n]] for _ in range(60)]
    for text in texts[-20:]:
        copy = list(text)
        for _ in range(3):
            copy[generator.randrange(len(copy))] = "new"
        texts.append(copy)
    sets = [{tuple(t[k:k + 5]) for k in range(len(t) - 4)} for t in texts]
    links = Counter(n for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
                    if len(a & b) >= 0.8 * len(a | b) - 1e-9 for n in (i, j))
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.n_links for r in ngram_join.with_links(df).collect()}
    assert sum(links.values()) >= 30 and found == {i: links[i] for i in range(len(texts))}


def test_edit_distance_to_the_nearest_part():
    generator = random.Random(6)
    for _ in range(200):
        item = "".join(generator.choice("ab ") for _ in range(generator.randint(1, 12)))
        text = "".join(generator.choice("ab ") for _ in range(generator.randint(0, 25)))
        row = [0] * (len(text) + 1)
        for i, c in enumerate(item, 1):
            above, row = row, [i]
            for j, d in enumerate(text, 1):
                row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (c != d)))
        edits, end = decontamination.edit_ends(item, text, False)
        assert (edits, row[end]) == (min(row), edits)


def test_items_are_found_exactly_and_edited(spark):
    generator = random.Random(7)
    items = [(i, " ".join(words(generator, n, 5000))) for i, n in enumerate((12, 16, 25, 40, 90, 300))]
    docs, wanted = [], set()
    for i, item in items:
        for edits in (0, 1, 3):
            changed = item.split(" ")
            for _ in range(edits if len(changed) > 20 else 0):
                changed[generator.randrange(len(changed))] = "other"
            before = " ".join(words(generator, generator.randrange(50), 5000)) + "\n"
            text = before + " ".join(changed) + ". " + " ".join(words(generator, 30, 5000))
            if 5 * sum(a != b for a, b in zip(changed, item.split(" "))) <= decontamination.EDIT_SHARE * len(item):
                wanted.add((len(docs), i))
            docs.append((len(docs), text))
    assert len(wanted) >= 16
    twice = f"{items[1][1]} {items[1][1]}"
    docs += [(100, twice), (101, " ".join(words(generator, 500, 5000))), (102, None), (103, ""), (None, items[2][1])]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items + [(90, None), (91, ""), (92, "not there")], "item_id long, text string")
    found = decontamination.leaked_items(df, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == wanted | {(100, 1), (None, 2)}
    text = dict(docs)
    assert all(text[r.doc_id][r.start:r.end] == dict(items)[r.item_id] for r in found if r.edits == 0)
    assert sum(r.doc_id == 100 for r in found) == 2
    clean = decontamination.without_leaks(df.withColumn("row", F.lit("mine")), bench)
    untouched = {i for i, _ in docs} - {i for i, _ in wanted} - {100, None}
    assert {r.doc_id for r in clean.collect()} == untouched and clean.columns == ["doc_id", "text", "row"]
    assert decontamination.leaked_items(df, bench.limit(0)).count() == 0


def test_items_with_scattered_edits_are_found(spark, sf001):
    """Items of the benchmark with 3, 6 and 9% of their characters changed, each in a text of made-up words."""
    generator = random.Random(17)
    bench = spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text")
    docs = []
    for item in bench.collect():
        for share in (3, 6, 9):
            text = list(item.text)
            for i in generator.sample(range(len(text)), len(text) * share // 100):
                text[i] = generator.choice("abcdefghijklmnopqrstuvwxyz")
            text = f"{' '.join(words(generator, 20))} {''.join(text)} {' '.join(words(generator, 20))}"
            docs.append((1000 * share + len(docs), text, item.item_id, share))
    df = spark.createDataFrame(docs, "doc_id long, text string, planted long, share int")
    found = decontamination.leaked_items(df, bench).select("doc_id", F.col("item_id").alias("planted")).distinct()
    by_share = {r.share: r["count"] for r in df.join(found, ["doc_id", "planted"]).groupBy("share").count().collect()}
    assert min(by_share[share] for share in (3, 6, 9)) >= 0.9 * bench.count() and found.count() <= len(docs)


def test_long_items_are_found_by_any_part(spark):
    """All edits lie in the first words of an item, which leave nothing to find it by."""
    generator = random.Random(23)
    item = " ".join(words(generator, 900, 5000))
    begin = len(" ".join(item.split(" ")[:70]))
    changed = "".join("#" if i < begin and i % 3 and c != " " else c for i, c in enumerate(item))
    assert sum(a != b for a, b in zip(item, changed)) <= decontamination.EDIT_SHARE * len(item)
    before = " ".join(words(generator, 2000, 5000))
    df = spark.createDataFrame([(1, f"{before} {changed} {before}"), (2, before)], "doc_id long, text string")
    bench = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.leaked_items(df, bench).collect()} == {(1, 1)}
    assert [r.doc_id for r in decontamination.without_leaks(df, bench).collect()] == [2]


def test_short_items_are_found_as_whole_words(spark):
    df = spark.createDataFrame([(1, 'He said: "the quick\tfox." And left'), (2, "the quick foxes"), (3, "bathe quick fox"),
                                (4, "x " * 300_000 + "the quick fox"), (5, "The quick fox")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, " the quick fox "), (2, "fox")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.start, r.end) for r in decontamination.leaked_items(df, bench).collect()}
    assert found == {(1, 1, 10, 23), (1, 2, 20, 23), (3, 2, 12, 15), (4, 1, 600_000, 600_013), (4, 2, 600_010, 600_013),
                     (5, 2, 10, 13)}


def test_seats_go_to_the_highest_quotients():
    generator = random.Random(8)
    for _ in range(60):
        targets = [generator.choice([0, generator.randint(1, 5000)]) for _ in range(generator.randint(1, 8))]
        seats, dealt = generator.randint(0, 300), [0] * len(targets)
        for _ in range(seats if any(targets) else 0):
            best = max(range(len(targets)), key=lambda i: (targets[i] / (2 * dealt[i] + 1), -i))
            dealt[best] += 1
        assert source_mix.apportioned([float(t) for t in targets], seats) == dealt


def test_targets_are_capped_and_reshared():
    assert source_mix.capped_targets([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert source_mix.capped_targets([500, 10, 90], [1, 2, 3]) == [300, 30, 270]
    assert source_mix.capped_targets([0, 0], [1, 2]) == [0, 0] and source_mix.capped_targets([], []) == []


def test_mix_comes_near_its_targets(spark):
    generator = random.Random(9)
    rows = [(i, generator.choice(["a", "a", "a", "b", "c", None]), generator.choice([0, 1, 30, 900]), "x")
            for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    shares = source_mix.plan_mix(df)
    mixed = source_mix.mixed(df, shares, F.xxhash64("doc_id")).collect()
    assert len(mixed) == len(rows)
    taken = Counter()
    for r in mixed:
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r["size"] and 0 <= r.copies <= 3
    for share in shares:
        assert len(share.blocks) == source_mix.SHARDS
        assert abs(taken[share.source] - share.target) <= 4 * share.block_words
    again = source_mix.mixed(df.repartition(7), shares, F.xxhash64("doc_id"))
    assert {r.doc_id: r.taken for r in again.collect()} == {r.doc_id: r.taken for r in mixed}
    assert source_mix.plan_mix(df.limit(0)) == []


def test_every_shard_gets_its_quota_of_each_source(spark):
    """The words that a shard takes of a source are its whole number of blocks, whatever the seed."""
    rows = [(i, "abc"[i % 7 % 3], (i * 37) % 50) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    shares = source_mix.plan_mix(df)
    drawn = {}
    for seed in (0, 1):
        mixed = source_mix.mixed(df, shares, F.xxhash64("doc_id"), seed=seed).collect()
        drawn[seed] = {r.doc_id: r.shard_words for r in mixed}
        for share in shares:
            parts = [r for r in mixed if r.source == share.source]
            quotas = [sum(r.shard_words[s] for r in parts) for s in range(source_mix.SHARDS)]
            assert quotas == [n * share.block_words for n in share.blocks]
            assert all(sum(r.shard_words) == r.taken for r in parts)
            rounds = sum(quotas) // share.words
            assert all(rounds * r["size"] <= r.taken <= (rounds + 1) * r["size"] for r in parts)
    assert drawn[0] != drawn[1]


def test_small_sources_reach_their_targets_beside_large_ones(spark):
    rows = [(i, "large", 300_000) for i in range(100)] + [(100 + i, "small", 100) for i in range(10)]
    rows += [(200 + i, "some", 1125) for i in range(7)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    shares = source_mix.plan_mix(df)
    mixed = source_mix.mixed(df, shares, F.xxhash64("doc_id")).collect()
    taken = Counter()
    for r in mixed:
        taken[r.source] += r.taken
    assert {s.source: s.target for s in shares if s.source != "large"} == {"small": 3000, "some": 23625}
    assert all(abs(taken[s.source] - s.target) <= 2 * s.block_words for s in shares)
    assert all(r.copies == 3 for r in mixed if r.source != "large")


def placements(df, tree):
    return {r.doc_id: (r.region, r.rack, r.shard) for r in sharding.placed(df, tree).collect()}


def test_rows_move_only_where_weights_change(spark):
    df = spark.range(4000).withColumnRenamed("id", "doc_id")
    tree = {"r0": {"k0": {0: 1.0, 1: 1.0}, "k1": {2: 2.0}}, "r1": {"k2": {3: 1.0, 4: 3.0}}}
    before = placements(df, tree)
    counts = Counter(p[2] for p in before.values())
    assert all(abs(counts[s] - 500 * w) < 130 for s, w in {0: 1, 1: 1, 2: 2, 3: 1, 4: 3}.items())
    heavier = {**tree, "r1": {"k2": {3: 2.0, 4: 3.0}}}
    for key, place in placements(df, heavier).items():
        assert place == before[key] or place[0] == "r1"  # only into the region that gained weight
    opened = {**tree, "r2": {"k3": {5: 1.0}}}
    assert {p for k, p in placements(df, opened).items() if p != before[k]} == {("r2", "k3", 5)}


def test_slots_have_no_gaps(spark):
    df = spark.createDataFrame([(i % 700 or None, "t" * (i % 5), i) for i in range(2000)], "doc_id long, text string, slot long")
    slots = defaultdict(list)
    for r in sharding.numbered(sharding.placed(df, sharding.even_tree(5))).collect():
        slots[r.shard].append(r.slot)
    assert sum(map(len, slots.values())) == 2000
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_archives_come_back_in_chunks(spark, tmp_path):
    large, shared = "é" * 700_000, "s" * 1000
    pages = [(1, "http://a.example/\r\nX: y", large), (2, None, shared), (3, "u", shared), (4, "u", "tiny"), (5, "u", "tiny"),
             (6, "u", None), (None, "u", shared), (7, "u", "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" * 40)]
    df = spark.createDataFrame(pages, "id long, uri string, html string").withColumn(
        "payload", F.coalesce("html", F.lit("")).cast("binary"))
    records = warc.with_revisits(df, "id").select(
        F.concat(F.lit("urn:n:"), F.col("id").cast("string")).alias("record_id"), "uri", "record_type",
        F.concat(F.lit("urn:n:"), F.col("refers_to").cast("string")).alias("refers_to"), "payload")
    folder = str(tmp_path / "archives")
    chunks = warc.read_archives(warc.write_archives(records, folder), folder).collect()
    by = defaultdict(list)
    for c in sorted(chunks, key=lambda c: c.chunk_no):
        by[c.record_id].append(c)
    for i, _, html in pages[:6] + pages[7:]:
        *_, last = found = by[f"urn:n:{i}"]
        payload = (html or "").encode()
        assert last.is_last and last.digest_so_far == hashlib.sha1(payload).hexdigest() == last.stated_digest
        assert last.bytes_so_far == len(payload)
        if last.record_type == "response":
            assert b"".join(c.data for c in found) == payload
            assert all(len(c.data) <= warc.CHUNK_BYTES for c in found)
    assert len(by["urn:n:1"]) == 2 and by["urn:n:1"][0].uri == "http://a.example/%0D%0AX: y"
    assert {k: c[0].refers_to for k, c in by.items() if c[0].record_type == "revisit"} == {"urn:n:2": "urn:n:3"}
    assert len(by) == len(pages)


def test_a_truncated_archive_fails():
    record = b"".join(warc._record("urn:n:1", "u", "response", None, memoryview(b"x" * 50), "2025-01-01T00:00:00Z"))
    assert base64.b32encode(hashlib.sha1(b"x" * 50).digest()) in record
    with pytest.raises(EOFError):
        list(warc.chunks_of(io.BytesIO(record[:-30])))
    both = gzip.compress(record) + gzip.compress(record)
    assert len(list(warc.chunks_of(io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(both)))))) == 2


def test_languages_of_held_out_documents(spark, sf001):
    found = jobs.identify_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 0.97 * len(found) > 0
    assert all(0 <= r.score <= 1 for r in found)


def test_many_languages_and_one_with_few_texts(spark):
    """Five made-up languages with letters of their own, one of which has 600 copies of only three texts."""
    generator = random.Random(23)
    rows = []
    for k in range(5):
        letters = generator.sample("abcdefghijklmnopqrstuvwxyz", 12)
        texts = [" ".join("".join(generator.choices(letters, k=5)) for _ in range(60)) for _ in range(3 if k == 0 else 60)]
        rows += [(f"x{k}", text) for text in texts * (200 if k == 0 else 1)]
    df = spark.createDataFrame(rows, "lang string, text string")
    found = language_id.identified(df).select("lang", F.col("language.lang").alias("told")).distinct().collect()
    assert {r.told for r in found} == {f"x{k}" for k in range(5)} and all(r.lang == r.told for r in found)


def test_texts_without_letters_have_no_language(spark):
    model = language_id.LanguageModel({"xx": ["xx"]}, [], {"xx": []})
    df = spark.createDataFrame([(t,) for t in (None, "", "12 !?", "…—", "½ ²①", "ab", "字")], "text string")
    assert [r[0].lang for r in df.select(language_id.predicted_language(model, F.col("text"))).collect()] == \
        ["und"] * 5 + ["xx"] * 2
    nothing = language_id.identified(df.withColumn("lang", F.lit(None).cast("string")))
    assert {r.language.lang for r in nothing.collect()} == {"und"}


def test_empty_tables_give_empty_results(spark, odd, tmp_path):
    for table in ("documents", "pages"):
        spark.read.parquet(f"{odd}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    spark.read.parquet(f"{odd}/benchmark.parquet").write.parquet(str(tmp_path / "benchmark.parquet"))
    for job in (jobs.scan_secrets, jobs.scan_personal_data, jobs.rate_quality, jobs.identify_languages,
                jobs.shard_documents, jobs.mix_sources, jobs.join_similar_documents, jobs.archive_pages,
                jobs.find_benchmark_leaks, jobs.count_tokens, corpus_pipeline.run):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__


def test_repeated_and_null_rows_all_come_back(spark, odd, tmp_path):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    blank = docs.limit(40).select(*(F.lit(None).cast(kind).alias(c) for c, kind in docs.dtypes))
    docs.unionByName(docs.limit(60)).unionByName(blank).write.parquet(str(tmp_path / "documents.parquet"))
    expected = docs.count() + 60 + 40
    for job in (jobs.scan_secrets, jobs.scan_personal_data, jobs.rate_quality, jobs.identify_languages,
                jobs.shard_documents, jobs.mix_sources, jobs.join_similar_documents, jobs.count_tokens):
        assert job(spark, str(tmp_path)).count() == expected, job.__name__


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("size", F.lit("mine"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, odd), "test-stage")
        assert docs.columns == columns, name
        assert docs.count() > 100, name
    last = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert last.columns == [*columns, "region", "rack", "shard", "slot"] and last.count() == docs.count()
    assert docs.where("text is null").count() == 0


def test_unlabelled_documents_stay_in_the_corpus(spark):
    texts = ["plain words", "слова", "12 + 3", "", None]
    df = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.with_language(spark, df, "")
    assert {r.doc_id for r in kept.collect()} == {0, 1} and kept.columns == df.columns


def test_documents_carry_the_language_of_their_text(spark, odd):
    """A wrong label gives way to what the text says, and a missing one is filled in."""
    docs = spark.read.parquet(f"{odd}/documents.parquet").where("lang is not null and length(text) > 200")
    lang = F.when(F.col("doc_id") % 10 == 0, F.lit(None)).otherwise(F.col("lang"))
    kept = corpus_pipeline.with_language(spark, docs.withColumn("lang", lang), odd)
    right = kept.join(docs.select("doc_id", F.col("lang").alias("labelled")).distinct(), "doc_id")
    assert right.where("lang is null").count() == 0
    assert right.where("doc_id % 10 = 0 and lang = labelled").count() >= 0.9 * right.where("doc_id % 10 = 0").count() > 0
    english = corpus_pipeline.with_language(spark, docs, odd, languages=("en",))
    assert {r.lang for r in english.select("lang").distinct().collect()} == {"en"}
