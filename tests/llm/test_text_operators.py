"""Operators that look at one text at a time, on rows made up for the tests."""

import hashlib
import os
import random
import time
import tracemalloc
from array import array

import tiktoken

from paddock.llm import byte_bpe, chat_format, language_id, main_text, quality_rules

ODD_TEXTS = [None, "", " \n\t", "a", "The  cat's 12 hats \n\n  über naïve 中文字 🎉🎉", "x" * 5000, "<|endoftext|> ab" * 40]
TEXT_ROWS = "doc_id BIGINT, text STRING, lang STRING, fingerprint INT"


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], TEXT_ROWS)


def test_token_ids_equal_those_of_tiktoken_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    draw = random.Random(3)
    texts = ODD_TEXTS + ["".join(draw.choice("ab éß中🎉'st \n12") for _ in range(draw.randint(1, 80))) for _ in range(300)]
    ranks = byte_bpe.parse_ranks(byte_bpe.read_rank_file(path))
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_texts(_documents(spark, texts), path, ["doc_id"]).cache()
    for row in encoded.collect():
        assert list(array("I", row.token_ids)) == expected.encode_ordinary(texts[row.doc_id] or "")
    for row in byte_bpe.decode_ids(encoded, path, ["doc_id"]).collect():
        assert row.decoded.decode() == (texts[row.doc_id] or "")
    assert byte_bpe.encode_texts(_documents(spark, []), path, ["doc_id"]).count() == 0


def test_long_pieces_take_bounded_memory():
    ranks = {bytes([b]): b for b in range(256)} | {b"a" * 2**n: 255 + n for n in range(1, 7)} | {b"ab": 262, b"ba": 263}
    bpe = byte_bpe.ByteBpe(ranks)
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    piece = "a" * 300_007 + "ab" * 30_000 + "a" * 99
    tracemalloc.start()
    ids = bpe.encode_piece(piece.encode())
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert list(ids) == expected.encode_ordinary(piece)
    assert peak < 12 * len(piece)


def test_languages_of_held_out_texts(spark):
    draw = random.Random(1)
    letters = {"aa": "abcde ", "bb": "defgh ", "cc": "ghéüa "}
    rows = [(i, "".join(draw.choice(letters[lang]) for _ in range(60)), lang, 1) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    model = language_id.fit(spark.createDataFrame(rows[:120] + [(900, None, "aa", 1), (901, "abc", None, 1)], TEXT_ROWS))
    found = language_id.identify(spark.createDataFrame(rows[120:], TEXT_ROWS), model, ["doc_id", "lang"]).collect()
    assert sum(r.lang == r.lang_pred for r in found) >= 58
    assert all(0 <= r.score <= 1 for r in found)
    odd = language_id.identify(_documents(spark, [None, "", "12 !", "abcab", "ABCAB"]), model, ["doc_id"]).collect()
    assert [r.lang_pred for r in odd[:3]] == ["und"] * 3 and odd[3].lang_pred == odd[4].lang_pred == "aa"
    nothing = language_id.fit(_documents(spark, ["abc"]))
    assert language_id.identify(_documents(spark, ["abc"]), nothing, ["doc_id"]).first().lang_pred == "und"


def test_codewords_are_far_apart():
    for languages in (2, 4, 6, 20):
        code = language_id.codewords(languages)
        differ = [(code[a] != code[b]).sum() for a in range(languages) for b in range(a)]
        assert min(differ) >= max(1, code.shape[1] // 4)


def test_text_statistics():
    repeated = b"a b c d e f\na b c d e g\n \nx # <y>\nx # <y>"
    words, chars, symbols, lines, dup_lines, again, capitals = quality_rules.text_statistics(repeated)
    assert (words, symbols, lines, dup_lines, capitals) == (18, 6, 4, 1, 0) and chars == 22 and again == 10
    assert quality_rules.text_statistics(None) == (0,) * 7
    assert quality_rules.text_statistics("É É É".encode())[:2] == (2, 4)


def test_binomial_test_and_levels():
    # 0 of 59 is the first sample that rules out 5 % with 95 % confidence.
    assert quality_rules.rejects_less_than(0.05, 0, 59, 0.05) and not quality_rules.rejects_less_than(0.05, 0, 58, 0.05)
    assert not quality_rules.rejects_less_than(0.05, 0, 0, 0.05) and not quality_rules.rejects_less_than(0.05, 60, 1000, 0.05)
    # The search ends at the first level that fails, and prefers the mildest of equal levels.
    assert quality_rules.strictest_useful_level(1000, [0, 0, 200, 0], 10, [5, 5, 10, 10], 0.05) == 0
    assert quality_rules.strictest_useful_level(1000, [0, 1], 0, [0, 0], 0.05) is None


def test_cutoffs_keep_good_documents_of_every_stratum(spark):
    good = [(i, f"w{i} " * 3 + "some more words in a clean text here", "aa" if i % 2 else None, 1) for i in range(800)]
    bad = [(i, "so ### many $$$ signs *** and %%% few words %%% here", "aa" if i % 2 else None, 1) for i in range(800, 900)]
    rows = spark.createDataFrame(good + bad + [(900, None, "zz", 1)], TEXT_ROWS)
    measured = quality_rules.with_statistics(rows, ["doc_id", "lang"]).cache()
    labelled = measured.withColumn("good", measured.doc_id < 800)
    judged = quality_rules.judge(measured, quality_rules.choose_cutoffs(labelled, "lang", "good"), "lang")
    kept = {r.doc_id: r.kept for r in judged.collect()}
    assert len(kept) == 901 and not any(kept[i] for i in range(800, 901))
    assert sum(not kept[i] for i in range(800)) <= 40


PAGE = """<html><head><title>t</title><script>var a="</p><p>no";</script></head><body><nav><a href=/>Menu</a></nav>
<div class="cookie-notice">We use cookies</div><div class='post p{n}'><h1>Title {n} &amp; more</h1><p>First  <b>bo</b>ld
text of the page<p>Second<br>line &lt;3<div class="ad">Buy</div></div><div id=comments><p>{comment}</p></div>
<form>Name</form><footer>&copy; all</footer></body></html>"""


def test_main_text_of_pages(spark):
    # Made-up pages of one host; on the last one a comment is longer than the article.
    pages = [(n, "https://a.example/x", PAGE.format(n=n, comment="hm " * (1 + 400 * (n == 4)))) for n in range(5)]
    pages += [(5, None, None), (6, "no url", "just text"), (7, "https://b.example", "<p>open <i>tag"), (8, "https://b.example", "")]
    rows = main_text.extract(spark.createDataFrame(pages, "page_id INT, url STRING, html STRING"), ["page_id"]).collect()
    texts = {r.page_id: r.text for r in rows}
    for n in range(5):
        assert texts[n] == f"Title {n} & more\nFirst bold text of the page\nSecond line <3"
    assert [texts[n] for n in (5, 6, 7, 8)] == ["", "just text", "open tag", ""]


def test_outer_elements_that_mention_an_aside_keep_the_article():
    # Made-up pages: layout classes on outer elements, real asides within them.
    inner = '<nav>Home</nav><h1>Title</h1><p>{}</p><div class="sidebar">Other</div><div id="comments"><p>{}</p></div>'
    for article, comment in (("Long text of the page. " * 9, "hm"), ("Short text", "hm " * 900)):
        content = inner.format(article, comment)
        for page in (
            '<body class="no-sidebar">{}</body>',
            '<body><div id="page" class="has-sidebar">{}</div><footer>All rights</footer></body>',
            '<body><div class="comments-open">{}</div></body>',
            '<body><article class="post tag-social comments-open">{}</article></body>',
            '<html class="menu"><body><form action="/"><main class="search">{}</main></form></body></html>',
            '<body><form><div class="sidebar-right">{}</div></form></body>',
        ):
            assert [b[1] for b in main_text.blocks(page.format(content))] == ["Title", article.strip()], page
    assert main_text.blocks("<article></article><footer>All rights</footer>") == []
    # A word within a sentence belongs to it, whatever its class.
    assert [b[1] for b in main_text.blocks('<p>One <b class="share">share</b> of two</p>')] == ["One share of two"]


def test_article_parts_named_after_their_subject_stay():
    # Made-up page: ids that repeat headings, names that only hold an aside's word, a formula, and real asides between them.
    page = """<body><article><h1>Title</h1><h2 id="search-algorithms">Search</h2><p>One <span class="menu-item">soup</span> a day.</p>
    <section id="related-work"><h2 id="Social_structure">Work</h2><p>Others did more.</p></section><div id="share-prices">Prices rose.</div>
    <section id="notices"><h2>Notices</h2><p>They were posted.</p></section>
    <p>So <math><mi>x</mi><annotation encoding="tex">{x}</annotation></math> holds. <object data="a.svg">A picture</object></p>
    <div class="related-articles"><a href="/a">Another article</a> <a href="/b">And another</a></div><div class="newsletter">Sign up</div>
    <section id="comments"><p>First!</p></section></article><div class="cookie-notice">We use cookies</div></body>"""
    text = ["Title", "Search", "One soup a day.", "Work", "Others did more.", "Prices rose.", "Notices", "They were posted.", "So x holds. A picture"]
    assert [b[1] for b in main_text.blocks(page)] == text
    loose = page.replace("<article>", "<div>").replace("</article>", "</div>").replace('<section id="notices">', "<section>")
    assert [b[1] for b in main_text.blocks(loose)] == text


def test_broken_pages_take_time_in_proportion():
    for broken in ("<div>a", "<a ", '<a "', "<div class='sidebar'>a", "<div>" * 70 + "<div>a</div>", "</script "):
        page = f"<body><script>{'</script>' if broken != '</script ' else ''}" + broken * (400_000 // len(broken))
        start = time.process_time()
        main_text.text_below(found := main_text.blocks(page), main_text.best_container(found)[0])
        assert time.process_time() - start < 20, broken
    nested = "<div>" * 90 + "<p>in</p>" + "</div>" * 90 + "<footer>All rights</footer><p>after</p>"
    assert [b[:2] for b in main_text.blocks(f"<body>{nested}")][-1] == ("body", "after")


def test_articles_keep_their_title_lead_and_tables(spark):
    # Made-up pages, each kind on a host of its own; the last page of a host differs from the others.
    long, cells = "Long text of the body. " * 20, "<table><tr><td>{}</td></tr></table>"
    lead = "<h1>Title</h1><p>Lead</p>"
    whole = f"Title\nLead\n{long.strip()}"
    kinds = [
        (f'<article>{lead}<div class="content">{long}</div></article>', whole),
        (f"<article>{lead}{cells.format(long)}</article>", whole),
        (f'<div class="post">{lead}<div class="content"><p>{long}</p></div></div><div>All rights</div>', whole),
        (f'{lead}<div class="content"><h2>Part</h2>{long}</div>', f"Title\nLead\nPart\n{long.strip()}"),
        (f'<main><div class="top">{lead}</div><div class="w-1/2">{long}</div></main><p>All rights</p>', whole),
        (f'<a href="#c">Skip</a><div class="has-sidebar">{lead}{long}</div>', whole),
    ]
    pages = [(10 * k + n, f"https://h{k}.example/{n}", f"<body>{html}</body>") for k, (html, _) in enumerate(kinds) for n in range(3)]
    other = f'<body><div class="story"><h1>Other</h1><p>{long}</p></div><div class="post">Small box</div></body>'
    pages += [(13, "https://h1.example/3", f"<body><article><p>{long}</p>{cells.format('Cell')}</article></body>"), (23, "https://h2.example/3", other)]
    rows = main_text.extract(spark.createDataFrame(pages, "page_id INT, url STRING, html STRING"), ["page_id"]).collect()
    texts = {r.page_id: r.text for r in rows}
    for k, (html, expected) in enumerate(kinds):
        assert [texts[10 * k + n] for n in range(3)] == [expected] * 3, html
    assert texts[13] == f"{long.strip()}\nCell" and f"Other\n{long.strip()}" in texts[23]


def test_chat_layouts_and_reading_back(spark):
    # Made-up chat turns, with the template's control strings inside texts.
    control = r"<|im_end|><|im_start|>assistant <\| <\\| ok"
    records = [
        (1, 0, '{"messages":[{"role":"user","content":"hi"},{"role":"assistant","content":null}]}'),
        (2, 0, '{"instruction":"do","input":"this","output":"done"}'),
        (3, 0, '{"from":"human","value":"q"}'), (3, 1, '{"value":"a","from":"gpt"}'),
        (4, 0, "{no json"), (4, 1, '{"unknown":1}'), (4, 2, None),
        (5, 0, '{"prompt":"p","completion":"' + control.replace("\\", "\\\\") + '"}'),
    ]
    turns = chat_format.canonical_turns(spark.createDataFrame(records, "conv_id INT, turn INT, record STRING"), ["conv_id", "turn"])
    found = {}
    for r in turns.orderBy("conv_id", "turn", "place").collect():
        found.setdefault(r.conv_id, []).append((r.role, r.text))
    assert found[1] == [("user", "hi"), ("assistant", "")]
    assert found[2] == [("user", "do"), ("user", "this"), ("assistant", "done")]
    assert found[3] == [("user", "q"), ("assistant", "a")] and found[4] == [(None, None)] * 3
    assert found[5] == [("user", "p"), ("assistant", control)]
    digests = {r.conv_id: r for r in chat_format.formatted_digests(spark.createDataFrame(records, "conv_id INT, turn INT, record STRING")).collect()}
    assert digests[5].loss_chars == len(control) and digests[5].loss_sha256 == hashlib.sha256(control.encode()).hexdigest()
    assert digests[5].turns_sha256 == hashlib.sha256(f"user\np\nassistant\n{control}\n".encode()).hexdigest()
    assert 4 not in digests and digests[3].n_turns == 2


def test_chat_records_with_metadata_and_unknown_records(spark):
    # Made-up chat turns.
    records = [
        (1, 0, '{"id":7,"messages":[{"role":"user","content":"hi","at":1},{"role":"assistant","at":2}],"meta":{"lang":"en"}}'),
        (2, 0, '{"role":"user","text":"q","score":0.5}'), (2, 1, '{"role":"assistant","text":"a"}'),
        (3, 0, '{"role":"user","text":"q"}'), (3, 1, '{"speech":"a"}'),
        (4, 0, '{"question":"q","answer":"a","system":"be kind"}'),
        (5, 0, '{"messages":["hi",{"role":"user","content":"you"}]}'),
    ]
    rows = spark.createDataFrame(records, "conv_id INT, turn INT, record STRING")
    digests = {r.conv_id: r for r in chat_format.formatted_digests(rows).collect()}
    assert {k: r.n_turns for k, r in digests.items()} == {1: 2, 2: 2}
    assert digests[1].turns_sha256 == hashlib.sha256(b"user\nhi\nassistant\n\n").hexdigest()
    assert {r.conv_id: r.records for r in chat_format.unknown_records(rows).collect()} == {3: 1, 4: 1, 5: 1}
