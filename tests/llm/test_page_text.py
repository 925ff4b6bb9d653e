import itertools
import random

import pytest

from tickcast.llm.page_text import extract_main_text, main_text, minimum_cut

PAGE = """<!DOCTYPE html><html><head><title>No</title><script>var t="</p>";</script></head><body class="search">
<header><a href="/">Site</a></header><nav><ul><li><a href="/a">One</a><li><a href="/b">Two</a></ul></nav>
<div class="cookie-notice">We use cookies on this site. You can accept them all here, or read on to learn more.</div>
<article><header><h1>A  title &amp; more</h1></header><p>First&nbsp;paragraph,<br>with a <b>bold</b> word &lt;tag&gt;.<p>Short.
<div class="ad">Buy our things today, they are very good and cheap.</div><p>Last words of the text, before the end</p>
<section id="comments"><p>I liked this article very much, thank you for it.</p></section></article>
<aside>See also other articles that we have written before.</aside><form>Your name <input></form><footer>&copy; us"""


def test_page():
    assert main_text(PAGE) == ("A title & more\nFirst paragraph, with a bold word <tag>.\nShort.\n"
                               "Last words of the text, before the end")


@pytest.mark.parametrize("body", ["<body class='search'>", ""])
def test_head_without_end_tag(body):
    assert main_text(PAGE.replace('</head><body class="search">', body)) == main_text(PAGE)


def test_text_right_after_an_open_head():
    text = "This text follows the title of a page at once, and it is long enough to be read as the text of the page."
    assert main_text(f"<head><meta charset=utf-8><title>No</title>\n<noscript><img src=x></noscript>{text}") == text


@pytest.mark.parametrize("html", [None, "", "   ", "<", "<!-- open", "<script>x", "</p></div>", "<p>"])
def test_without_text(html):
    assert main_text(html) in ("", "<")


def test_page_without_landmarks():
    text = "This page has no article element, but it does have a paragraph that is long enough to be read as text."
    assert main_text(f"<div><a href=x>Home</a></div><div><p>{text}</p><p>{text}</p></div>") == f"{text}\n{text}"


def test_cut_is_minimal():
    rng = random.Random(4)
    for _ in range(200):
        n = rng.randrange(1, 8)
        odds = [rng.uniform(-2, 2) for _ in range(n)]
        between = {p: rng.uniform(0, 2) for p in itertools.combinations(range(n), 2) if rng.random() < 0.6}
        cost = lambda label: (sum(-o if own and o < 0 else o if not own and o > 0 else 0 for o, own in zip(odds, label))
                              + sum(c for (i, j), c in between.items() if label[i] != label[j]))
        best = min(map(cost, itertools.product([False, True], repeat=n)))
        assert cost(minimum_cut(odds, between)) == pytest.approx(best)


def test_column(spark):
    frame = spark.createDataFrame([(1, PAGE), (2, None), (3, "<p>x")], "id long, html string")
    got = dict(frame.select("id", extract_main_text("html")).collect())
    assert got[1] == main_text(PAGE) and got[2] == ""
