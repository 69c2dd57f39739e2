"""Aligned tokenizers against counting all links of all documents one by one."""

import os
import random
from collections import Counter, defaultdict

import sentencepiece
import tokenizers

from paddock.llm import token_links

ODD_TEXTS = [None, "", " ", "  two  spaces ", "a\nb  c\td", "naïve 中文字 🎉🎉", "x" * 3000, "<|endoftext|> <s> ab", "a▁b c", "tab\x1c end", "nul \0 x"]


def _by_hand(texts):
    """For each text its groups and all its links, from the tokenizer files as their own libraries read them."""
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in printable)}
    found = []
    for text in texts:
        whole = f" {text or ''}".encode()
        a = first.encode(whole.decode(), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        a_bytes = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append(([], [], [], []))
            continue
        ends = [{sum(map(len, parts[: n + 1])) for n in range(len(parts))} for parts in (a_bytes, b_bytes)]
        cuts = sorted(ends[0] & ends[1])
        groups = []
        for start, end in zip([0, *cuts], cuts, strict=False):
            inside = []
            for ids, parts in ((a, a_bytes), (b, b_bytes)):
                at, chosen = 0, []
                for i, part in zip(ids, parts, strict=True):
                    at += len(part)
                    if start < at <= end:
                        chosen.append(i)
                inside.append(chosen)
            groups.append(inside)
        found.append((a, b, groups, [(x, y) for left, right in groups for x in left for y in right]))
    return found


def test_links_and_scores_against_all_links(spark, monkeypatch):
    draw = random.Random(4)
    words = ["the", "tokenizer's", "Straße", "aaaaaaa", "12345", "naïve", "-->", "\n\n", "", "中文", "a.b"]
    texts = ODD_TEXTS + [" ".join(draw.choice(words) for _ in range(draw.randint(1, 30))) for _ in range(60)]
    rows = [(i, t, None, 1) for i, t in enumerate(texts)]
    rows += [rows[-1]] * 600
    folder = os.environ["TOKENIZER_DIR"]
    frame = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, __pair STRING, n_a INT").coalesce(2)
    aligned = token_links.align_texts(frame, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model", ["doc_id"])
    found = defaultdict(list)
    for r in token_links.link_scores(aligned).collect():
        found[r.doc_id].append(r)
    assert sum(map(len, found.values())) == len(rows)
    by_text = dict(zip(texts, _by_hand(texts), strict=True))
    expected = [by_text[r[1]] for r in rows]
    holders = Counter(pair for *_, links in expected for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in holders.items():
        highest[a] = max(highest[a], n)
    for (doc_id, *_), (a, b, groups, links) in zip(rows, expected, strict=True):
        for r in found[doc_id]:
            assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), len(links)), texts[doc_id]
            assert r.groups == ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
            assert r.count_sum == sum(holders[p] for p in links)
            assert r.n_best == sum(holders[p] == highest[p[0]] for p in links)
    counted = {(r.a, r.b): (r.documents, r.links) for r in token_links.pair_counts(aligned).collect()}
    times = Counter(pair for *_, links in expected for pair in links)
    assert counted == {p: (n, times[p]) for p, n in holders.items()}


def test_no_documents(spark):
    folder = os.environ["TOKENIZER_DIR"]
    frame = spark.createDataFrame([], "doc_id BIGINT, text STRING")
    aligned = token_links.align_texts(frame, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model", ["doc_id"])
    assert token_links.link_scores(aligned).collect() == []
