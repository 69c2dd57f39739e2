"""Operators that compare documents with each other, against brute force on rows made up for the tests."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from paddock.llm import line_dedup, mixing, simhash, stream_dedup, warc_audit
from paddock.llm.components import connected_components
from paddock.session import fresh_dir

DOCUMENTS = "doc_id BIGINT, text STRING, source STRING"


def _components(nodes, linked):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {n: top(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a BIGINT, b BIGINT"), "a", "b").collect()}
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a BIGINT, b BIGINT"), "a", "b").count() == 0


def test_links_lose_no_pair_within_three_bits(spark):
    draw = random.Random(5)

    def flip(value, n):
        return value ^ sum(1 << b for b in draw.sample(range(64), n))

    centre = draw.getrandbits(64)
    prints = {centre} | {flip(centre, draw.randint(1, 6)) for _ in range(250)}
    for _ in range(150):
        single = draw.getrandbits(64)
        prints |= {single, flip(single, draw.randint(1, 5))}
    nodes = dict(enumerate(sorted(prints)))
    rows = [(n, int(np.uint64(v).astype(np.int64))) for n, v in nodes.items()]
    links = simhash.links(spark.createDataFrame(rows, "node BIGINT, fingerprint BIGINT"))
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    expected = _components(nodes, lambda a, b: (nodes[a] ^ nodes[b]).bit_count() <= 3)
    assert {n: found.get(n, n) for n in nodes} == expected


def test_large_buckets_are_split_without_losing_a_link(spark):
    draw = random.Random(6)
    for segment in range(4):
        # All share the first 24 bits of the ring from this segment on, and half of them have a neighbour three bits away.
        prints = {0xABCDE5 | draw.getrandbits(40) << 24 for _ in range(600)}
        prints |= {v ^ sum(1 << b for b in draw.sample(range(24, 64), 3)) for v in sorted(prints)[::2]}
        turned = [(v << 16 * segment | v >> 64 - 16 * segment) & (1 << 64) - 1 for v in sorted(prints)]
        rows = [(n, int(np.uint64(v).astype(np.int64))) for n, v in enumerate(turned)]
        nodes = spark.createDataFrame(rows, "node BIGINT, fingerprint BIGINT")
        assert simhash.bucketed(nodes, large=100).groupBy("key").count().agg(F.max("count")).first()[0] <= 20
        found = {frozenset(r) for r in simhash.links(nodes, large=100).collect()}
        close = {frozenset((a, b)) for a in range(len(turned)) for b in range(a) if (turned[a] ^ turned[b]).bit_count() <= 3}
        assert len(close) >= 300 and found == close


def test_near_copies_with_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text, "a"), (3, text.upper(), None), (9, text + " end", "a"), (7, None, None), (2, " \n", "b"), (8, "short text", "b"), (8, "short text", "b")]
    found = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect()]
    assert Counter(found) == Counter([(5, 3), (3, 3), (9, 3), (7, 2), (2, 2), (8, 8), (8, 8)])
    assert simhash.near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0


def _without_repeats(texts, enough):
    """Remove every line of a run with enough words that has an earlier copy, looking at all runs."""
    seen, out = set(), []
    for text in texts:
        lines = [(n, line.strip()) for n, line in enumerate(text.split("\n")) if line.split()]
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[a:b])
                if sum(len(line.split()) for line in run) >= enough:
                    gone |= {n for n, _ in lines[a:b]} if run in seen else set()
                    seen.add(run)
        out.append("\n".join(line for n, line in enumerate(text.split("\n")) if n not in gone))
    return out


def test_repeated_lines_against_all_runs(spark):
    draw = random.Random(11)
    pool = [" ".join(draw.choice("abcdefg") for _ in range(draw.choice([1, 2, 3, 6]))) for _ in range(7)]
    texts = ["\n".join(draw.choice([*pool, *pool, "", f"only {i} {n}"]) for n in range(draw.randint(0, 14))) for i in range(25)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], DOCUMENTS), min_words=8)
    assert [r.text for r in found.orderBy("doc_id").collect()] == _without_repeats(texts, 8)
    assert found.columns == ["doc_id", "text", "source", "lines_removed"]


def test_repeated_lines_with_odd_rows(spark):
    run = "one two three four\nfive six seven eight"
    rows = [(1, run, None), (1, run, None), (2, f"{run}\nmore", "a"), (3, None, "a"), (None, run, "b"), (4, "", "b")]
    cut = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, DOCUMENTS), min_words=8)
    found = Counter((r.doc_id, r.text) for r in cut.collect())
    # Nulls come first, so the row without an identifier holds the first copy.
    assert found == Counter([(1, ""), (1, ""), (2, "more"), (3, None), (None, run), (4, "")])
    assert line_dedup.remove_repeated_lines(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_mix_reaches_its_targets(spark):
    draw = random.Random(2)
    rows = [(i, draw.choice(["a", "a", "a", "b", "c", None]), draw.randint(0, 40), draw.choice([1.0, 0.2, None])) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, size BIGINT, weight DOUBLE")
    found = mixing.mix(documents, [3.0, 1.0, 2.0], 1.5).collect()
    assert len(found) == 3000 and found and sorted(found) == sorted(mixing.mix(documents, [3.0, 1.0, 2.0], 1.5).collect())
    by_source = defaultdict(list)
    for r in found:
        by_source[r.source].append(r)
    total = sum(r.size for r in found)
    assert abs(sum(v[0].target for v in by_source.values()) - 1.5 * total) < 1e-3
    for group in by_source.values():
        assert group[0].source_size == sum(r.size for r in group) and group[0].target <= 2 * group[0].source_size + 1e-6
        assert abs(sum(r.size * r.copies for r in group) - group[0].target) <= 40
        assert max(r.copies for r in group) - min(r.copies for r in group) <= 1
    assert mixing.mix(documents.limit(0), [3.0], 1.5).count() == 0


def test_quality_weights_tell_in_the_selection(spark):
    rows = [(i, "a", 10, 1.0 if i % 2 else 0.1) for i in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id BIGINT, source STRING, size BIGINT, weight DOUBLE")
    taken = {r.weight: r.n for r in mixing.mix(documents, [1.0], 0.3).join(documents.select("doc_id", "weight"), "doc_id")
             .groupBy("weight").agg(F.sum("copies").alias("n")).collect()}
    assert taken[1.0] > 3 * taken[0.1]


def _groups(rows):
    found = defaultdict(list)
    for doc_id, text, _ in rows:
        found["".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")].append((-len(text or ""), doc_id))
    return {doc_id: (min(group)[1], len(group)) for group in found.values() for _, doc_id in group}


def test_stream_goes_on_where_it_stopped_and_checks_full_texts(spark):
    first = [(5, "a b", None), (3, "ab", "x"), (9, None, None), (4, "c", None)]
    second = [(1, "a  b", None), (2, " ", "y"), (8, "c", None), (7, "dd", None)]
    third = [(10, "e", None), (11, "fff", None)]
    fourth = [(12, "ggg", None), (13, "f f f", None)]
    for digest in (stream_dedup.sha256_hex, lambda text: F.length(text).cast("string")):
        folder, state = fresh_dir(spark, "documents"), fresh_dir(spark, "state")
        seen = []
        for part in (first, second, third, fourth, []):
            spark.createDataFrame(part, DOCUMENTS).write.mode("append").parquet(folder)
            seen += part
            found = stream_dedup.duplicates(spark, folder, state, digest=digest, files_per_batch=1)
            assert {r.doc_id: (r.keep_id, r.group_size) for r in found.collect()} == _groups(seen)


def test_only_new_files_and_the_kept_texts_that_they_hit_are_compared(spark, monkeypatch):
    folder, state = fresh_dir(spark, "documents"), fresh_dir(spark, "state")
    compared = []
    contents = stream_dedup._contents

    def watched(rows, text, digest):
        compared.append(contents(rows, text, digest))
        return compared[-1]

    spark.createDataFrame([(1, "kept text", None), (2, "kepttext", None), (3, "other", None)], DOCUMENTS).write.parquet(folder)
    stream_dedup.duplicates(spark, folder, state)
    spark.createDataFrame([(4, "ke pttext", None), (5, "new", None)], DOCUMENTS).write.mode("append").parquet(folder)
    monkeypatch.setattr(stream_dedup, "_contents", watched)
    found = stream_dedup.duplicates(spark, folder, state)
    assert {r.doc_id: r.keep_id for r in found.collect()} == {1: 1, 2: 1, 3: 3, 4: 1, 5: 5}
    assert [sorted(r.content for r in c.collect()) for c in compared[-2:]] == [["kepttext", "new"], ["kepttext"]]


def _write_archive(spark, records, name):
    path = fresh_dir(spark, name)
    record = F.concat(F.lit("WARC/1.0\r\nWARC-Record-ID: <"), F.col("id"), F.lit(">\r\n\r\n"), F.col("body"))
    rows = spark.createDataFrame(records, "id STRING, body STRING").coalesce(1).orderBy("id").select(record)
    rows.write.option("lineSep", "\r\n\r\n").text(path)
    return path


def _tree(spark, path):
    """The tree with one file name for both replicas: each folder holds one file."""
    tree = warc_audit.build_tree(spark, path)
    records, *levels = (df.withColumn("file", F.lit("a.warc")) for df in (tree.records, *tree.levels))
    return warc_audit.Tree(records, levels)


def test_audit_finds_damaged_records(spark):
    # Made-up archive of which the copy is deliberately damaged.
    records = [(f"{i:05d}", f"page {i}\r\n\r\n" + "x" * (i % 700)) for i in range(3000)]
    damaged = list(records)
    damaged[17] = ("00017", damaged[17][1].replace("page", "pagE"))
    damaged[2500] = ("02500", damaged[2500][1].replace("x", "y", 1))
    left = _tree(spark, _write_archive(spark, records, "left"))
    assert len(left.levels) >= 2
    found = warc_audit.differences(left, _tree(spark, _write_archive(spark, damaged, "right"))).collect()
    assert {(r.record_id, r.status) for r in found} == {("<00017>", "changed"), ("<02500>", "changed")}
    assert warc_audit.differences(left, _tree(spark, _write_archive(spark, records, "same"))).count() == 0
    shorter = warc_audit.differences(left, _tree(spark, _write_archive(spark, records[:2990], "short"))).collect()
    assert {(r.record_id, r.status) for r in shorter} == {(f"<{i:05d}>", "missing") for i in range(2990, 3000)}


def test_audit_behind_a_missing_record_and_odd_payloads(spark):
    # Made-up archive: bodies that hold a version line of their own, and equal records; the copy lacks a record, has one twice and one longer.
    def record(i, body):
        return f"WARC/1.0\r\nWARC-Record-ID: <{i:05d}>\r\nContent-Length: {len(body)}\r\n\r\n{body}"

    inner = "text\r\n\r\nWARC/1.0\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.0 more"
    records = [record(i, inner if i % 100 == 7 else f"page {i}") for i in range(2000)]
    records[1500:1500] = [record(77777, "same")] * 40
    path = fresh_dir(spark, "warc")
    os.makedirs(path)

    def tree(name, content):
        os.makedirs(f"{path}/{name}")
        with open(f"{path}/{name}/a.warc", "w", newline="") as file:
            file.write("".join(f"{r}\r\n\r\n" for r in content))
        return warc_audit.build_tree(spark, f"{path}/{name}")

    whole = tree("whole", records)
    assert whole.records.count() == 2040 and len(whole.levels) >= 3
    found = {r.start: r.length for r in whole.records.collect()}
    assert found == {sum(len(r) + 4 for r in records[:i]): len(records[i]) for i in range(2040)}
    for name, copy, expected in (
        ("first", records[1:], {("<00000>", "missing")}),
        ("twice", records[:1300] + records[1299:], {("<01299>", "added")}),
        ("fewer", records[:1510] + records[1511:], {("<77777>", "missing")}),
        ("longer", [*records[:107], record(107, f"{inner}!"), *records[108:]], {("<00107>", "changed")}),
        ("none", [], {(f"<{i:05d}>", "missing") for i in range(2000)} | {("<77777>", "missing")}),
    ):
        other = tree(name, copy)
        for a, b, words in ((whole, other, {}), (other, whole, {"missing": "added", "added": "missing"}))[: 1 + (name == "twice")]:
            rows = warc_audit.differences(a, b).collect()
            moved = [r for r in rows if r.status == "moved"]
            assert {(r.record_id, r.status) for r in rows if r.status != "moved"} == {(i, words.get(s, s)) for i, s in expected}, name
            assert len(moved) <= 1 and len(rows) - len(moved) == (2040 if name == "none" else 1), name
