"""The reports over a corpus folder and the stages of the pipeline, on small tables made up for the tests."""

import hashlib
import random
import re
from array import array
from collections import Counter, defaultdict

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm import byte_bpe, corpus_queries
from paddock.session import fresh_dir

TABLES = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}


def _documents():
    """Texts in two made-up languages with nulls, odd signs, copies, near copies, shared passages and one very long text."""
    draw = random.Random(12)
    words = {"aa": ["drum", "lorn", "ost", "fen"], "bb": ["éa", "iou", "uae", "ooi"]}

    def prose(lang, n):
        return " ".join(draw.choice(words[lang]) + draw.choice("xyzkq") for _ in range(n))

    shared = "\n".join(prose("aa", 30) for _ in range(3))
    texts = [(prose(lang, draw.choice([5, 40, 90])), lang) for lang in ["aa", "bb"] * 40]
    texts += [(None, None), ("", "aa"), (" \n\t", None), ("12 # $ %", "bb"), ("naïve 🎉 \x0b tab", None), (f"{shared}\n{prose('aa', 20)}", "aa"), (f"Start\n{shared}", "aa")]
    texts += [texts[0]] * 3 + [(texts[2][0].upper() + "  ", "aa"), ("spam spam spam spam spam " * 9, "aa"), ("word\nword\n\nword " + "x" * 150_000, "aa")]
    return [(i, text, lang, draw.choice([None, "s", "s", "s", "t", "ü"]), draw.choice([None, 7])) for i, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def folders(spark):
    """A small corpus, and one with empty tables."""
    rows = {
        "documents": _documents(),
        "labels": [(i, i % 2, None) for i in range(0, 90, 3)] + [(3, None, 0)],
        "pages": [(1, "https://a.example/x", "<p>One</p>"), (2, None, None), (2, None, None)],
    }
    full, empty = fresh_dir(spark, "corpus"), fresh_dir(spark, "corpus")
    for name, schema in TABLES.items():
        spark.createDataFrame(rows[name], schema).withColumn("extra", F.lit("x")).write.parquet(f"{full}/{name}.parquet")
        spark.createDataFrame([], schema).write.parquet(f"{empty}/{name}.parquet")
    return full, empty


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_every_report_covers_every_row(spark, folders):
    full, empty = folders
    reports = [
        corpus_queries.mixed_sources, corpus_queries.exact_copies, corpus_queries.token_digests, corpus_queries.near_copies,
        corpus_queries.predicted_languages, corpus_queries.quality_verdicts, corpus_queries.documents_without_repeats,
        corpus_queries.secrets_found, corpus_queries.manifest_proofs, corpus_queries.token_link_scores,
    ]
    for report in reports:
        found = report(spark, full)
        assert sorted(r.doc_id for r in found.select("doc_id").collect()) == list(range(len(_documents()))), report.__name__
        assert report(spark, empty).count() == 0, report.__name__
    assert sorted((r.page_id, r.text, r.n_chars) for r in corpus_queries.page_texts(spark, full).collect()) == [(1, "One", 3), (2, "", 0), (2, "", 0)]
    assert corpus_queries.page_texts(spark, empty).count() == 0


def test_languages_of_documents_that_no_classifier_saw(spark, folders):
    found = _by_id(corpus_queries.predicted_languages(spark, folders[0]).withColumn("check", F.crc32(F.col("doc_id").cast("string")) % 4))
    for doc_id, text, lang, *_ in _documents():
        r = found[doc_id]
        assert r.held_out == (r.check == 2) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not re.search(r"[^\W\d_]", text or ""))
        if r.held_out and len(_words(text)) > 30 and doc_id < 80:
            assert r.lang_pred == lang


def test_statistics_and_base_rule(spark, folders):
    found = _by_id(corpus_queries.quality_verdicts(spark, folders[0]))
    for doc_id, text, *_ in _documents():
        words = _words(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = {w for w, n in Counter(windows).items() if n > 1}
        repeated = {i + k for i, w in enumerate(windows) if w in often for k in range(5)}
        lines = [line for line in (text or "").split("\n") if _words(line)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.kept and r.base_failed)


def test_mix_targets(spark, folders):
    found = _by_id(corpus_queries.mixed_sources(spark, folders[0]))
    sizes = defaultdict(int)
    for doc_id, text, _, source, _ in _documents():
        assert found[doc_id].size == len(_words(text)) and found[doc_id].taken <= 2 * found[doc_id].size
        sizes[source] += len(_words(text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, targets, left = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, {}, 1.5 * sum(sizes.values())
    while weights:
        each = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        above = [s for s in each if each[s] > 2 * sizes[s]] or list(each)
        for s in above:
            targets[s] = min(each[s], 2 * sizes[s])
            del weights[s]
            left -= targets[s]
    for r in found.values():
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])


def test_fingerprints_and_groups(spark, folders):
    found = _by_id(corpus_queries.near_copies(spark, folders[0]))
    prints = {}
    for doc_id, text, *_ in _documents():
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert found[doc_id].fingerprint == f"{prints[doc_id]:016x}"
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if group[b] < group[a] and (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a], changed = group[b], True
    assert {i: r.component_id for i, r in found.items()} == group


def _tiktoken():
    ranks = byte_bpe.parse_ranks(byte_bpe.read_rank_file(corpus_queries.rank_file()))
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_token_digests(spark, folders):
    found, expected = _by_id(corpus_queries.token_digests(spark, folders[0])), _tiktoken()
    for doc_id, text, *_ in _documents():
        ids = expected.encode_ordinary(text or "")
        r = found[doc_id]
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(array("I", ids).tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_altered_documents_fail_their_proof(spark, folders):
    found = _by_id(corpus_queries.manifest_proofs(spark, folders[0]).withColumn("check", F.crc32(F.col("doc_id").cast("string")) % 5))
    for doc_id, text, *_ in _documents():
        altered = found[doc_id].check == 0 and re.search("[A-Z]", text or "")
        assert found[doc_id].verified == (not altered)


def test_pipeline_stages_one_by_one(spark, folders):
    full, empty = folders
    docs = spark.read.parquet(f"{full}/documents.parquet").cache()
    original = {r.doc_id: r.text for r in docs.collect()}
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, full).cache()
        assert docs.columns == corpus_pipeline.COLUMNS, name
        kept.append({r.doc_id: r for r in docs.collect()})
    languages, lines, near, mixed = kept
    assert set(original) - set(languages) == {i for i, t in original.items() if not re.search(r"[^\W\d_]", t or "")}
    assert all(r.lang in ("aa", "bb") for r in languages.values())
    # The passage that two documents share stays in the first and leaves the second.
    assert lines[85].text == original[85] and lines[86].text == "Start"
    assert not {87, 88, 89, 90} & set(near) and {0, 2} <= set(near) and set(mixed) <= set(near)
    expected = _tiktoken()
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, full).collect()
    assert len(encoded) == docs.count() >= len(mixed)
    for r in encoded:
        assert list(array("I", r.token_ids)) == expected.encode_ordinary(mixed[r.doc_id].text) and r.n_tokens == len(r.token_ids) // 4
    assert corpus_pipeline.run(spark, empty).count() == 0
