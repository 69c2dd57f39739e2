"""Manifests against a plain recursive tree over rows made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from paddock.llm import merkle_manifest

ROWS = "doc_id BIGINT, source STRING, text STRING, size INT, tree STRING"


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(digests):
    """The root and, for every leaf, the siblings on its way up, level by level."""
    level, members, proofs = digests, [[i] for i in range(len(digests))], [""] * len(digests)
    while len(level) > 1:
        above, held = [], []
        for start in range(0, len(level), 16):
            run = level[start : start + 16]
            for n, leaves in enumerate(members[start : start + 16]):
                for leaf in leaves:
                    proofs[leaf] += "".join(run[:n] + run[n + 1 :])
            above.append(_digest(*run))
            held.append([leaf for leaves in members[start : start + 16] for leaf in leaves])
        level, members = above, held
    return level[0], proofs


def _by_hand(rows):
    groups = defaultdict(list)
    for doc_id, source, text, *_ in rows:
        leaf = _digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, text)))
        groups[source].append(((doc_id is not None, doc_id or 0), leaf, doc_id))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {name: _tree([leaf for _, leaf, _ in sorted(groups[name])]) for name in names}
    root, above = _tree([trees[name][0] for name in names])
    return Counter(
        (doc_id, leaf, trees[name][0], root, proof + above[n])
        for n, name in enumerate(names)
        for (_, leaf, doc_id), proof in zip(sorted(groups[name]), trees[name][1], strict=True)
    )


@pytest.mark.parametrize(("largest", "groups"), [(4400, 3), (700, 20), (1, 300), (16, 1), (17, 1), (1, 1)])
def test_proofs_against_a_plain_tree(spark, largest, groups):
    draw = random.Random(largest)
    names = [None, "", "é", "z", "a"] + [f"s{n}" for n in range(groups)]
    rows = [(i, names[0], f"text {i}", 1, "x") for i in range(largest)]
    rows += [(draw.randint(0, 90) or None, names[n], draw.choice(["a", None, ""]), None, None) for n in range(1, groups) for _ in range(draw.randint(1, 20))]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, ROWS).withColumn("leaf", merkle_manifest.row_digest("doc_id", "source", "text"))
    proofs = merkle_manifest.proofs(merkle_manifest.build(frame, "source", "doc_id", "leaf"))
    found = proofs.select(
        "row.doc_id", "digest", "subroot", "root", merkle_manifest.siblings("proof"), merkle_manifest.folded("digest", "proof"),
        merkle_manifest.folded(F.lit("changed"), "proof"),
    ).collect()
    assert Counter(tuple(r[:5]) for r in found) == _by_hand(rows)
    assert all(r[5] == r.root and (r[6] != r.root) for r in found)


def test_no_rows(spark):
    frame = spark.createDataFrame([], ROWS).withColumn("leaf", merkle_manifest.row_digest("doc_id"))
    assert merkle_manifest.proofs(merkle_manifest.build(frame, "source", "doc_id", "leaf")).count() == 0
