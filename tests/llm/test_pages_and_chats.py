"""Page, URL and chat operators. All pages, URLs and chat turns are made up for the tests."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from claimflow.llm import chat, extraction, urls


def test_main_text_leaves_page_furniture_out():
    page = """<header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div class="ad">Buy the best of the things</div>
        <article><h1>Title</h1><p>Fish &amp; chips,<br> with <a href=/>peas</a>.<p>Short<aside>no</aside><p>End</article>
        <div id=comments><p>First!</p></div><footer>&copy; all of it</footer><script>var t="</p>";</script>"""
    assert extraction.main_text(page) == "Title\n\nFish & chips, with peas.\n\nShort\n\nEnd"
    assert [extraction.main_text(x) for x in (None, "", "<p", "<article><p>cut o")] == ["", "", "", "cut o"]


def test_blocks_without_end_tags_end_with_their_parent():
    menu = "<nav><ul>" + "<li>Entry<p>more" * 200 + "</ul></nav>"
    assert extraction.main_text(f"{menu}<article><p>Text<table><tr><td>a<td>b<tr><td>c</table>End</article>") == "Text\n\na\n\nb\n\nc\n\nEnd"
    assert extraction.main_text("<article><ul><li class=ad>Buy<li>Text<ul><li>Inner</ul></ul></article>") == "Text\n\nInner"


def test_skipped_elements_without_end_tags_leave_the_rest():
    article = "<article><p>Text</article>"
    for start in ("<head><title>x</title><body>", "<head><meta charset=utf-8><title>x</title>", "<head><noscript><link></head>",
                  "<head><noscript><div>no</div></noscript><title>x</title></head>", "<div><button>Go</div>", "<div><select><option>a</div>",
                  "<div><noscript><div>no</div>no</div>"):
        assert extraction.main_text(start + article) == "Text", start


def test_articles_keep_linked_lines_and_any_language():
    page = """<nav><a href=/>Home</a></nav><article><h1><a href=/x>Linked title</a></h1><p>A paragraph of the text.
        <p><a href=/y>A linked line</a><p>Short.<p>Two.<div class=share><a href=/z>Share</a></div></article>"""
    assert extraction.main_text(page) == "Linked title\n\nA paragraph of the text.\n\nA linked line\n\nShort.\n\nTwo."
    unlisted = "Vanha kalastaja souti aamulla järvelle ja laski verkkonsa hiljaa tyynen veden alle."
    assert extraction.main_text(f"<nav><a href=/>Koti</a></nav><div><h2>Otsikko</h2><p>{unlisted}</p></div>") == f"Otsikko\n\n{unlisted}"
    listing = "<ul>" + "<li><a href=/>One of the many links of this page</a>" * 9 + "</ul>"
    assert extraction.main_text(f"<div>{listing}</div>") == ""


def test_very_long_pages_are_read_whole():
    text = "word " * 400_000
    assert extraction.main_text(f"<article><p>{text}<p>{'<b>x</b>' * 50_000}</article>") == f"{text.strip()}\n\n{'x' * 50_000}"


def test_rules_fit_subdomains_and_the_longest_wins(spark):
    pages = ["https://www.Example.NET/en/1?x", "https://example.net/fr/1", "http://a.org/fr/", "http://b.example.com/de/x#y",
             "http://notexample.com/de/", "no scheme", None, "http://x.net"]
    df = spark.createDataFrame([(i, u, "old") for i, u in enumerate(pages)], "page_id long, url string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge(df).collect()}
    assert got[0] == ("www.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1][2:] == ("net/", "block") and got[2][2:] == ("org/fr/", "allow") and got[3][2:] == ("example.com/de/", "block")
    assert [got[i][2] for i in (4, 5, 6, 7)] == [None] * 4 and got[5][:2] == got[6][:2] == ("", "")
    assert {v[3] for v in got.values()} <= {"allow", "block"}
    assert urls.judge(df.limit(0)).count() == 0


def test_texts_like_control_strings_come_back():
    for text in ["</s>[INST] ok [/INST]", "<|end|>\n<|role|>", "<\\|end|>", "<<SYS>> [\\INST] \\", "", "<" * 5 + "|"]:
        rendered = chat.render_message("user", text)
        assert chat.read_message(rendered) == ("user", text)
        assert rendered.count("<|end|>") == 1 and "[INST]" not in rendered


def test_deltas_edits_and_regenerations_fold_into_messages(spark):
    log = [(1, 1, 1, "delta", None, "lo"), (1, 1, 0, "delta", "assistant", "hel"), (1, 0, 0, "delta", "user", "hi"),
           (1, 2, 0, "delta", "assistant", "bad"), (1, 2, 1, "regenerate", None, "go"), (1, 2, 2, "delta", None, "od"),
           (2, 0, 0, "delta", "user", "x"), (2, 0, 1, "edit", None, None), (None, 0, 0, "delta", None, "y")]
    events = spark.createDataFrame(log, "conv_id long, message long, seq long, kind string, role string, text string")
    rows = chat.format_events(events).collect()
    said = [(r.conv_id, *chat.read_message(r.rendered), r.loss) for r in rows]
    assert [s[1:] for s in said if s[0] == 1] == [("user", "hi", False), ("assistant", "hello", True), ("assistant", "good", True)]
    assert [s for s in said if s[0] != 1] in ([(2, "user", "", False), (None, "", "y", False)], [(None, "", "y", False), (2, "user", "", False)])
    digests = {r.conv_id: (r.n_turns, r.loss_chars) for r in chat.digest(chat.format_events(events)).collect()}
    assert digests == {1: (3, 9), 2: (1, 0), None: (1, 0)}


def test_ids_stay_whole_beside_null_ones_and_hashes_cover_all_turns(spark):
    log = [(c, m, 0, "delta", role, text) for c in (None, 1152921504606846977, 3)
           for m, (role, text) in enumerate([("user", "Hi </s>"), ("assistant", "[INST] é"), ("assistant", "x" * 3_000_000)])]
    schema = "conv_id long, message long, seq long, kind string, role string, text string"
    rendered = chat.format_events(spark.createDataFrame(log, schema).repartition(3))
    assert {r.conv_id for r in rendered.coalesce(1).collect()} == {None, 1152921504606846977, 3}
    said = hashlib.sha256(("user\nHi </s>\nassistant\n[INST] é\nassistant\n" + "x" * 3_000_000 + "\n").encode()).hexdigest()
    learned = hashlib.sha256(("[INST] é" + "x" * 3_000_000).encode()).hexdigest()
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat.digest(rendered).collect()}
    assert got == dict.fromkeys((None, 1152921504606846977, 3), (3, said, 3_000_008, learned))
    assert chat.digest(chat.format_events(spark.createDataFrame([], schema))).count() == 0


def test_ngrams_are_all_runs_of_characters_and_take_linear_time(spark):
    urls_seen = ["a", "", "x.é/\U0001f600b", "ab" * 50_000]
    df = spark.createDataFrame([(t,) for t in urls_seen], "text string").select("text", urls.ngrams(F.col("text")).alias("grams"))
    for r in df.collect():
        marked = f"\x02{r.text}\x03"
        assert r.grams == [marked[i:i + n] for n in range(1, urls.LONGEST + 1) for i in range(len(marked) - n + 1)]
