"""Page extraction, license rules and the quality classifier."""

from __future__ import annotations

import re
import time
import zlib

import numpy as np
import pytest

from basketlens.llm import licenses, main_text, quality

# All pages and license lines here are made up for the test.
PAGE = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><h1>Site</h1></header><nav><a href=/>Home</a><a>News</a></nav>
<article><h1>Big &amp; small</h1><p>Short.<p class="ad">Buy now<p>It is the <b>first</b> paragraph<br>of a text
that goes on for a while, and it is long enough to be decided&nbsp;alone.</p>
<ul><li>One<li>Two</ul><form>Search <input></form><aside>See also</aside>
<div class="reader-comments"><p>I do not agree with any of this, and the text is far too long for me to read.</p></div>
<p>End<!-- hidden --></article><footer>&copy; Site</footer><script>var x = "<p>no</p>";</script>"""


def test_page_by_hand():
    assert main_text.extract_main_text(PAGE) == (
        "Big & small\nShort.\nIt is the first paragraph of a text that goes on for a while, and it is long "
        "enough to be decided alone.\nOne\nTwo\nEnd")


def test_page_without_article_needs_stop_words():
    prose = "This is the text that we want to have, and it is as long as it has to be for a decision to be made."
    links = "<p>" + "".join(f"<a>topic {i} of the day</a> " for i in range(9)) + "</p>"
    html = f"<div>Login</div>{links}<p>Title</p><p>{prose}</p><p>Brief.</p><p>{prose}</p>{links}<p>Legal</p>"
    assert main_text.extract_main_text(html) == f"{prose}\nBrief.\n{prose}"


@pytest.mark.parametrize("html, text", [
    ("<article><h1>Title</h1><p>Intro.</p><p><a>Read the whole long report of the committee here</a></p><p>End.</p>"
     "</article>", "Title\nIntro.\nRead the whole long report of the committee here\nEnd."),
    ('<article><p class="share-price">Shares rose.</p><p class="social-policy">A new law.</p>'
     '<p class="share-buttons">Tweet</p><p class="commentList">Nice!</p><div id="site_footer">Legal</div></article>',
     "Shares rose.\nA new law."),
    ('<main><div class="story related-articles">More</div><p>Text <a>with</a> <a>links</a></p></main>', "Text with links"),
    ("<article><p>a<p><a>x</a></article><p>short</p><nav>n</nav>", "a\nx")])
def test_everything_in_an_article_but_furniture_is_kept(html, text):
    assert main_text.extract_main_text(html) == text


@pytest.mark.parametrize("part", ["<div></p>", "<!-- ", "<a>", "</b>", "<p>x</div>", "<!--x--><li>"])
def test_broken_pages_of_a_megabyte_take_seconds(part):
    start = time.process_time()
    main_text.extract_main_text("<article>start" + part * (1_000_000 // len(part)))
    assert time.process_time() - start < 20


@pytest.mark.parametrize("html", ["", "<", "&", "<p", "plain", "</p></p>", "<a><a><li>", "<article>", "<p>" * 30000])
def test_broken_pages_do_not_fail(html):
    assert isinstance(main_text.extract_main_text(html), str)


def test_pages_table(spark, data_root):
    rows = main_text.page_texts_at(spark, f"{data_root}/odd").collect()
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{data_root}/odd/pages.parquet").collect()}
    assert len(rows) == len(pages)
    for row in rows:
        assert row["text"] == main_text.extract_main_text(pages[row["page_id"]] or "")
        assert row["n_chars"] == len(row["text"])


def base_by_hand(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    places = [(i, label) for label, phrase in phrases.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(i for i, _ in places), sorted({label for _, label in places})


ODD_TEXTS = ["", "CC-BY-NC cc by nc cc", "under the MIT License, under the mit licensed", "É under\nthe mit license²",
             "Apache License, Version 2.0", "apache license version 20", "x " * 40000 + "cc by nc",
             "cc by nc " * 3000]


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_base_phrases(text):
    found = licenses.license_statements(text)
    words, places, labels = base_by_hand(text)
    assert (found["n_words"], found["n_base"], found["base_labels"]) == (words, len(places), labels)
    assert (found["first_word"], found["last_word"]) == ((places[0], places[-1]) if places else (None, None))
    assert 0 <= found["score"] <= 1


def test_containment_and_priority():
    assert len(licenses.rules()) > 300
    found = licenses.license_statements("SPDX-License-Identifier: GPL-3.0-only\nAll rights reserved")
    assert found["labels"] == ["all-rights-reserved", "gpl-3"] and found["score"] == 1.0
    assert found["statements"][0] == {"label": "gpl-3", "first": 0, "last": 6}
    assert licenses.license_statements("licensed under CC BY-NC-SA 4.0")["labels"] == ["cc-by-nc", "cc-by-nc-sa"]


@pytest.mark.parametrize("text, score", [
    ("SPDX-License-Identifier: GPL-3.0", 1.0), ("This project is released under GPL v3", 0.95),
    ("Use is subject to the GPL v3", 0.95), ("GPL v3 licence", 0.8), ("Licence is GPL v3", 0.7)])
def test_each_statement_counts_on_its_own(text, score):
    found = licenses.license_statements(text)
    assert (found["labels"], found["score"]) == (["gpl-3"], score)


@pytest.mark.parametrize("text, labels", [
    ("Licensed under the GNU GPL version 2 or later.", ["gpl-2"]), ("GNU GPL version 2 or later", ["gpl-2"]),
    ("GPLv3", ["gpl-3"]), ("LGPL-2.1+", ["lgpl-2.1"]), ("Apache License v2.0", ["apache-2"]),
    ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 license", ["cc-by-sa"]),
    ("it under the terms of the GNU General Public License as published by the Free Software Foundation, either "
     "version 3 of the License, or (at your option) any later version.", ["gpl", "gpl-3"]),
    ("This program is MIT licensed.", ["mit"]), ("under the terms of the Artistic License", ["artistic"]),
    ("you may not use this file except in compliance with the License.", ["apache-2"]),
    ("All advertising materials mentioning features or use of this software must say so", ["bsd-4-clause"])])
def test_real_notices(text, labels):
    assert licenses.license_statements(text)["labels"] == labels


@pytest.mark.parametrize("text", [
    "Published by MIT Press in Cambridge", "courses offered by MIT", "MIT licensed the patent to a company",
    "The director took artistic license with the story", "He lost his driving license", "A boost for software makers",
    "The zoo is licensed to keep a python", "Restart apache 2 times", "The isc meeting is open to the public",
    "an open database of birds", "the public domain name system", "Eclipse public viewing at 2", "Perl 5 and GPL players",
    "the expat community in Berlin", "They provided software under pressure", "She is available by phone"])
def test_ordinary_sentences_have_no_license(text):
    assert licenses.license_statements(text)["labels"] == []


@pytest.mark.parametrize("label, keyword, name", [
    (label, keyword, name) for label, keyword, names in licenses.LICENSES for name in names])
def test_each_name_holds_its_keyword(label, keyword, name):
    shortest = re.sub(r"\(\?:[^)]*\)\?", "", name).replace(" ?", " ")
    assert keyword in shortest
    assert label in licenses.license_statements(f"SPDX-License-Identifier: {shortest}")["labels"]


def test_license_table(spark, data_root):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    rows = licenses.licenses_at(spark, f"{data_root}/odd").collect()
    assert len(rows) == len(texts)
    for row in rows:
        words, places, labels = base_by_hand(texts[row["doc_id"]])
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (words, len(places), ",".join(labels))


def test_quality_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = quality.quality_at(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2) for r in rows)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.7) for r in rows)
    unseen = [(r["predicted"], labels[r["doc_id"]]) for r in rows if r["held_out"] and r["doc_id"] in labels]
    good = [p for p, q in unseen if q == 1]
    bad = [p for p, q in unseen if q == 0]
    assert np.mean(good) > 0.99 and np.mean(bad) < 0.05


def test_quality_odd_rows(spark, data_root):
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    odd = spark.createDataFrame([(None, "a text that is fine"), (-1, None), (-1, "")], "doc_id long, text string")
    scored = quality.score_documents(docs.select("doc_id", "text").union(odd), labels)
    rows = scored.where("doc_id IS NULL OR doc_id < 0").collect()
    assert len(rows) == 3 and all(0 <= r["score"] <= 1 for r in rows)
    with pytest.raises(ValueError, match="both classes"):
        quality.score_documents(odd, labels)


def test_empty_tables(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert main_text.extract_pages(spark.createDataFrame([], "page_id long, html string")).count() == 0
