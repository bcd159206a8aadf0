"""Chat formatting, licences, page text, archives and URL lists on small made-up rows."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import random
import textwrap

from pyspark.sql import functions as F

from mercato.llm.chat_format import conversation_digests, format_conversations, learned_text, parse
from mercato.llm.html_text import page_texts
from mercato.llm.licenses import RULES, SENTENCES, document_licenses
from mercato.llm.url_lists import host_of, judge_captures
from mercato.llm.warc import LoserTree, archive_pages, whole_records


def test_conversations_read_back_exactly(spark):
    # Made-up turns that hold the template's own control strings and escapes.
    hostile = ["</s>", "<s>[INST] user [/INST] hi</s>", "~!", "~0~1~2", " [/INST] ", "[", "", None, "</s", "~!~1/s>", "漢字 \n</s>\n"]
    rng = random.Random(0)
    rows = [(c, t, rng.choice(["user", "assistant", "system", None, "a [/INST] b"]), rng.choice(hostile)) for c in range(40) for t in range(8)]
    rows += [(99, None, "assistant", "last"), (99, 1, "assistant", "twice"), (99, 1, "assistant", "twice")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = format_conversations(turns).select("conv_id", parse(F.col("formatted")).alias("turns"),
                                              learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    for r in done.collect():
        own = sorted(((t is None, t or 0, role or "", text or "") for c, t, role, text in rows if c == r["conv_id"]))
        assert [tuple(t) for t in r["turns"]] == [x[2:] for x in own]
        assert r["learned"] == "".join(x[3] for x in own if x[2] == "assistant")
    digest = conversation_digests(turns.where("conv_id = 99")).first()
    assert digest["n_turns"] == 3 and digest["loss_sha256"] == hashlib.sha256(b"twicetwicelast").hexdigest()
    assert conversation_digests(turns.limit(0)).collect() == []


def test_licenses(documents):
    wrapped = """# Licensed under the Apache License, Version 2.0 (the "License");
        # you may not use this file except in compliance with the License.
        # You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
    rows = {1: ("Some text\nReleased under the MIT License.\nMore text", ["MIT"]), 2: (wrapped, ["Apache-2.0"]), 3: (None, []), 4: ("", []),
            5: ("We talk about the MIT License. It is short.", []), 6: ("LICENSED UNDER CC BY-NC 4.0!\nAll rights reserved.", ["CC-BY-NC-4.0", "all-rights-reserved"]),
            7: ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.", [])}
    got = {r["doc_id"]: r["licenses"] for r in document_licenses(documents([(k, v[0]) for k, v in rows.items()])).collect()}
    assert got == {k: v[1] for k, v in rows.items()}


def test_every_rule_matches_its_own_sentences(documents):
    texts = [" ".join(SENTENCES[name] for name in rule) for _, rule in RULES]
    notice = """    Foo is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version."""
    rows = [*texts, *(textwrap.fill(t, 60) for t in texts), notice, notice.replace("Foo is free software:", "This program is free software;")]
    got = {r["doc_id"]: r["licenses"] for r in document_licenses(documents(list(enumerate(rows)))).collect()}
    assert got == dict(enumerate([[license_id] for license_id, _ in RULES] * 2 + [["GPL-3.0-or-later"]] * 2))


def test_wrapped_texts_and_single_lines_in_one_document(documents):
    mit = "\n\n".join(textwrap.fill(SENTENCES[name], 60) for name in ("mit_grant", "mit_notice", "mit_as_is"))
    bsd = [SENTENCES[name] for name in ("bsd_conditions", "bsd_source", "bsd_binary", "bsd_endorse")]
    rows = {1: (f"{mit}\n\nDocumentation\nLicensed under CC BY 4.0.", ["MIT", "CC-BY-4.0"]),
            2: (f"Documentation\nLicensed under CC BY 4.0.\nCode\nReleased under CC0 1.0.\n\n{mit}", ["MIT", "CC-BY-4.0", "CC0-1.0"]),
            3: ("\n".join([*bsd[:3], textwrap.fill(bsd[3], 60)]), ["BSD-3-Clause"])}
    got = {r["doc_id"]: r["licenses"] for r in document_licenses(documents([(k, v[0]) for k, v in rows.items()])).collect()}
    assert got == {k: v[1] for k, v in rows.items()}


# Made-up pages: what belongs to the frame says so in a tag, a class or its mere links.
PAGES = {
    "<html><head><title>No</title></head><body class='has-sidebar'><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three"
    "<p>f<b>ou</b>r.</p><aside>Buy!</aside><div class=comments><p>Great article, thank you so much for writing all of this down</p></div>"
    "<script>var a='</p><p>no'</script></article><footer>&copy; us</footer></body></html>": "A & B One two three four.",
    "<div id=main-content><h2>Words of a heading above a story</h2><p>" + "many plain words of a story " * 9 + "</p></div><ul><li><a href=x>One link</a>"
    "<li><a href=y>Two links</a></ul><form>Your name <input></form>": "Words of a heading above a story " + ("many plain words of a story " * 9).strip(),
    "<main><div class='cookie-notice'>We use cookies</div><p title='a > b'>Kept <!-- <p>not</p> -->text</p><header><h3>Kept too</h3></header></main>":
        "Kept text Kept too",
    "<body><div class='site-header'><p>Name of the site</p></div><div id=content><h1>Title</h1><p>A<span>b</span>c.</p><p class=advert>Buy this now</p>"
    "<p>Mid <span class='ad-slot'>ad</span>dle.</p><ol class=commentlist><li><article class=comment><p>First to say so in so many words here</p></article></ol>"
    "<p>End.</p></div><div class=cookieBar>We use cookies on this site to make it work for you</div>": "Title Abc. Mid dle. End.",
    "<main class='with-sidebar'><section class='has-comments story'><p>Short.</p></section></main><section id=related><p>More words to read on</p></section>": "Short.",
    "<body><form id=aspnetForm><nav><a href=/>Home</a></nav><div><article><h1>In a form</h1><p>Short.</p></article></div><div class=footer>Us</div></form></body>":
        "In a form Short.",
    "<form id=form1><div id=content><p>Named so.</p></div></form><form><p>Some words on how to send us your very own questions</p></form>": "Named so.",
    "<form id=form1><div><p>" + "many plain words of a story " * 9 + "</p></div></form><ul><li><a href=x>One link</a><li><a href=y>Two links</a></ul>":
        ("many plain words of a story " * 9).strip(),
    "<article><p>Text.</p><form class=post-form><p>Leave us some words about what you have read here</p></form><p>End.</p></article>": "Text. End.",
    "<article><p>An icon <svg class='i' />here, <math/>and <svg><text>no</text></svg>there.</p><p>Let <math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn>"
    "</mrow><annotation encoding='application/x-tex'>{x=2}</annotation></semantics></math> be.</p></article>": "An icon here, and there. Let x=2 be.",
    "<article><p>Before <svg>it <object>all</p><p>After.</p></article>": "Before it all After.",
    "": "", "<p>": "", "<!-- open": "", "<article>a<article": "a<article"}


def test_main_text(spark):
    pages = spark.createDataFrame([(k, None, h) for k, h in enumerate(PAGES)] + [(None, "u", None)], "page_id long, url string, html string")
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in page_texts(pages).collect()}
    assert got == {k: (t, len(t)) for k, t in enumerate(PAGES.values())} | {None: ("", 0)}


def test_archives_read_back_exactly(spark):
    htmls = ["<p>é</p>", "", None, "WARC/1.1\r\nWARC-Type: response\r\n\r\nx", "a\r\n\r\nWARC/1.1\r\n", "<p>é</p>", "\n", "x" * 300_000, "WARC/1.1\r\n" * 3]
    pages = spark.createDataFrame([(k, f"http://b{k % 3}.example.com/{k}" if k else None, h) for k, h in enumerate(htmls)], "page_id long, url string, html string")
    found = archive_pages(pages.withColumn("digest", F.lit("clash"))).collect()
    assert [(r["url_key"], r["fetched_at"], r["page_id"]) for r in found] == sorted((r["url_key"], r["fetched_at"], r["page_id"]) for r in found)
    contents = [(h or "").encode() for h in htmls]
    expected = {}
    for k, content in enumerate(contents):
        last = max(n for n, c in enumerate(contents) if c == content)
        expected[k] = (len(content), base64.b32encode(hashlib.sha1(content).digest()).decode(), "response" if last == k else "revisit", None if last == k else last)
    assert {r["page_id"]: tuple(r)[1:5] for r in found} == expected
    assert archive_pages(pages.limit(0)).collect() == []


def test_loser_tree_merges_runs():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted((rng.randrange(50),) for _ in range(rng.randrange(12))) for _ in range(k)]
        assert list(LoserTree([iter(r) for r in runs])) == sorted(x for r in runs for x in r)
    assert list(whole_records(iter([b""]))) == []


def test_captures_are_judged_by_the_entries_of_their_time(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    entries = [("example.com", day(10), "block"), ("a.example.com", day(40), "allow"), ("a.example.com", day(90), None), ("EXAMPLE.com", day(200), None),
               (None, day(0), "block"), ("other.org", None, "block"), ("late.net", day(5), "block"), ("late.net", day(5), "allow")]
    captures = [(n, url, None if n is None else day(n)) for n in (9, 10, 39, 40, 89, 90, 199, 200, 700) for url in (
        "http://user@A.example.com:80/x", "https://example.com?q", "http://notexample.com/", "late.net", None, "http://late.net.")]
    captures += [(1, "http://example.com", None), (9, "http://example.com", day(50)), (9, "http://example.com", day(50))]

    def expected(url, at):
        host = {"http://user@A.example.com:80/x": "a.example.com", "https://example.com?q": "example.com", "http://example.com": "example.com",
                "http://notexample.com/": "notexample.com", "http://late.net.": "late.net"}.get(url)
        names = [host, "example.com"] if host == "a.example.com" else [host]
        for name in names if at and host else []:
            held = max(((t, v or "") for d, t, v in entries if d and t and d.lower() == name and t <= at), default=None)
            if held and held[1]:
                return held[1], name
        return None, None

    rows = judge_captures(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                          spark.createDataFrame(entries, "domain string, listed_at timestamp, verdict string")).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(((r[0], r[1], r[2], r[3], r[4]) for r in rows), key=key) == sorted(((p, u, t, *expected(u, t)) for p, u, t in captures), key=key)


def test_hosts(spark):
    urls = {"HTTP://Www.Example.com./a": "www.example.com", "ftp://x.com": None, "": None, "https://x.com#y": "x.com", "http://:80/": None}
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select("url", host_of(F.col("url"))).collect()
    assert dict(map(tuple, rows)) == urls
