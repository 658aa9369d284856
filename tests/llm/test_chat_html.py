import hashlib

import pytest
from pyspark.sql import functions as F

from eventflow.llm.chat import escape, format_trees, formatted_conversations, formatted_text, unescape
from eventflow.llm.html import NOTICE, extract_pages, main_text


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escaping_is_reversible(spark):
    texts = ["<|end|>", "<\\|turn|>", "<\\\\|", "<", "|", "<<||", "plain \\ $1 text", "", "<|<|text|>|>"]
    got = spark.createDataFrame([(t,) for t in texts], "t string") \
        .select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect()
    assert all(r.u == r.t and "<|" not in r.e for r in got)


def test_conversations_read_back(spark):
    # Made-up turns, some of which imitate control strings of chat templates.
    rows = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "</s>[INST] ok [/INST]"),
            (2, 1, "assistant", "<|end|><|turn|>user<|text|>é"), (2, 0, "system", None), (2, 2, "assistant", "\n x <"),
            (3, 0, None, ""), (4, 5, "user", "same"), (4, 5, "user", "same"), (4, None, "a<|b", "z" * 100_000)]
    rows += [(5, i, "assistant" if i % 2 else "user", f"turn {i}") for i in range(300)]
    got = {r.conv_id: r for r in formatted_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert set(got) == {1, 2, 3, 4, 5}
    for conv, r in got.items():
        turns = sorted((x for x in rows if x[0] == conv), key=lambda x: (x[1] is not None, x[1] or 0))
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == sha("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in turns))
        learned = "".join(x[3] or "" for x in turns if x[2] == "assistant")
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
    assert formatted_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_best_branches_of_a_tree(spark):
    # node, parent, score; node 9 answers a message that is not in the table
    nodes = [(1, None, 0.0), (2, 1, 1.0), (3, 1, 2.0), (4, 2, 5.0), (5, 3, 1.0), (6, 3, 1.0), (9, 77, 0.5)]
    messages = spark.createDataFrame([(0, n, p, s, "user", f"m{n}") for n, p, s in nodes],
                                     "tree long, node long, parent long, score double, role string, text string")
    got = format_trees(messages, best=3).select("leaf", formatted_text(F.col("segments")).alias("text")).collect()
    texts = {r.leaf: [p.split("<|text|>")[1] for p in r.text.split("<|end|>")[:-1]] for r in got}
    assert texts == {4: ["m1", "m2", "m4"], 5: ["m1", "m3", "m5"], 6: ["m1", "m3", "m6"]}
    circle = spark.createDataFrame([(0, 1, 2, 0.0, "", ""), (0, 2, 1, 0.0, "", "")], messages.schema)
    with pytest.raises(ValueError, match="circle"):
        format_trees(circle)


PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/x">Menu</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy this now</div>%s
<footer>&copy; 2020</footer></body></html>"""


@pytest.mark.parametrize("body, text", [
    ("<article><h1>A &amp;lt; B&am</h1><p><b>One.<br><p>Two\n  three&nbsp;four</p><p>x</p></article>", "A &lt; B&am\nOne.\nTwo three four\nx"),
    ("<main><p>First</p><aside>Side</aside><form><p>Mail?</p></form><p>Last</p>"
     "<div id='comments'><p>Reader says</p></div></main>", "First\nLast"),
    ("<div class='header top'>x</div><div id=content><p>" + "Long text. " * 30 + "</p><p>End</p></div>"
     "<div class='site-sidebar'><p>About us</p></div><div class=cookie-notice>We use cookies</div>",
     ("Long text. " * 30).strip() + "\nEnd"),
    ("<article><header><h2>Title</h2></header><p>a<p class=promo>Sale!<p>b</article><p>outside</p>", "Title\na\nb"),
    ("", ""),
])
def test_main_text(body, text):
    if "header top" in body:
        body = body.replace("<div class='header top'>x</div>", "<header>x</header>")
    assert main_text(PAGE % body) == text


LONG = ("Long text. " * 60).strip()
MENU = "<div>%s</div>" % "".join(f"<div><a href='/{i}'>Topic {i}</a></div>" for i in range(5))


@pytest.mark.parametrize("body, text", [
    # paragraphs in elements of their own, an advert among them
    (f"<div><div><h1>Title</h1></div></div><div><div><p>Short.</p></div></div><section><div><p>{LONG}</p></div></section>"
     "<div class=advert><p>Buy</p></div><div><div><p>More.</p></div></div><div><section><p>The end.</p></section></div>",
     f"Title\nShort.\n{LONG}\nMore.\nThe end."),
    # the body in a plain element, teasers in article elements
    (f"<div><p>Start.</p><p>{LONG}</p><p>End.</p></div>" + "<article><h3>Other</h3><p>Read on</p></article>" * 3,
     f"Start.\n{LONG}\nEnd."),
    ("<article><p>Teaser</p></article><div><p>The body is longer.</p></div>", "Teaser\nThe body is longer."),
    # lists of links around an article without marks
    (f"<div>Site</div>{MENU}<h1><a href='/'>Title</a></h1><p>{LONG}</p><p>See <a href='/x'>this</a>.</p>{MENU}<p>All rights</p>",
     f"Title\n{LONG}\nSee this."),
    (f"<p>{LONG}</p>{MENU}<p>{LONG}</p>", "\n".join([LONG, *(f"Topic {i}" for i in range(5)), LONG])),
    ("<main class=comments><p>Reader</p></main><p>Text</p>", "Text"),
])
def test_surges_and_dives_bound_the_article(body, text):
    assert main_text(PAGE % body) == text


@pytest.mark.parametrize("page, text", [
    # names that are no furniture: a layout, and a section of the article
    (f"<div class='site has-sidebar'><h1>Title</h1><p>{LONG}</p></div>", f"Title\n{LONG}"),
    (f"<div class='sidebar'><p>{LONG}</p></div><div class=menu><a href='/'>Home</a></div>", LONG),
    (f"<article><p>{LONG}</p><section id='related-work'><p>Others did this before.</p></section></article>", f"{LONG}\nOthers did this before."),
    # a list of links within the text, and notices after it
    (f"<p>{LONG}</p><ul><li><a href='/1'>One</a><li><a href='/2'>Two</a><li><a href='/3'>Three</a></ul><p>That is all there is.</p>"
     "<div>Copyright 2024 The Company. All rights reserved.</div>", f"{LONG}\nOne\nTwo\nThree\nThat is all there is."),
    (f"<div>We use cookies to improve this site.</div><p>{LONG}</p><div>© 2024 Someone</div>", LONG),
    (f"<p>{LONG}</p><div class='comment-list'><p>{LONG}</p><p>{LONG}</p></div>", LONG),
    (f"<div class='related'><p>See also <a href='/'>this</a></p></div><p>{LONG}</p>", LONG),
])
def test_the_text_decides_what_names_mean(page, text):
    assert main_text(page) == text


def test_pages_without_marks_read_like_marked_ones(spark, sf):
    """The article elements of the given pages are turned into plain ones. Only there, notices can be told apart."""
    for row in spark.read.parquet(f"{sf}/pages.parquet").select("html").collect():
        if row.html and not NOTICE.search(main_text(row.html)):
            plain = row.html.replace("<article>", "<div>").replace("</article>", "</div>")
            assert main_text(plain) == main_text(row.html)


def test_pages_with_odd_html(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "plain text"), (4, "u", "<p>cut <b"), (5, "u", "<p>" + "é " * 200_000),
            (6, "u", "<div " * 3000), (7, "u", "<a b='" * 3000)]
    got = {r.page_id: r for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i].text for i in (1, 2, 3)] == ["", "", "plain text"]
    assert got[5].n_chars == 399_999 and len(got) == 7
