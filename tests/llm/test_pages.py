"""Text extraction from pages made up for the tests."""

from __future__ import annotations

import random

import pytest

from reckon.llm import pages


def longest(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_shared_lines_are_a_longest_common_subsequence():
    r = random.Random(1)
    for _ in range(400):
        a, b = ([r.choice("abcdef") for _ in range(r.randint(0, 14))] for _ in range(2))
        found = [a[i] for i in sorted(pages.shared_lines(a, b))]
        rest = iter(b)
        assert len(found) == longest(a, b) and all(x in rest for x in found)


@pytest.mark.parametrize(
    "html, text",
    [
        ("<head><title>t</title></head><nav><li><a>Menu</a></nav><article><h1>A &amp;\n B</h1><p><b>One<br>two.<p>Th<i>r</i>ee&nbsp;</article><footer>f", "A & B\nOne two.\nThree"),
        ('<div class="page has-sidebar"><main><header><h1>H</h1></header><p>x</p><form><p>Name</p></form><aside>a</aside><script>"</p>"</script></main></div>', "H\nx"),
        ('<article><p>x<p class="ad">buy<p>y<div id="comments"><article><p>First!</article></div></article>', "x\ny"),
        ('<header>Site</header><div class="cookie-notice">We use</div><div>Body &lt;b&gt; text<ul><li>1<li>2</ul></div>', "Body <b> text\n1\n2"),
        ("just text", "just text"),
        ("<article></article>", ""),
        ("", ""),
        (None, ""),
    ],
)
def test_marked_parts(html, text):
    assert "\n".join(pages.page_lines(html)[0]) == text


def test_lines_shared_with_the_nearest_page_go(spark):
    def page(own, section):
        return f"<div>Example site</div><div>{section} desk</div><p>{own}</p><div>Call us</div>"

    urls = [f"https://Site.example/{x}/{i}?q" for x in ("news", "sport") for i in range(3)]
    made = [(i, url, page(f"Story number {i} is long enough to stay on its own", url.split("/")[3]), "a") for i, url in enumerate(urls)]
    made += [(10, "http://copies.example/a", page("Same story", "x"), "a"), (11, "http://copies.example/b", page("Same story", "x"), "a")]
    made += [(20, None, "<p>No address</p>", "b"), (21, "not a url", None, "b"), (22, urls[0], "<article>Marked</article>", "c")]
    found = {x.page_id: x for x in pages.extract_text(spark.createDataFrame(made, "page_id long, url string, html string, text string").coalesce(1)).collect()}
    whole = "Example site\nx desk\nSame story\nCall us"
    own = {i: f"Story number {i} is long enough to stay on its own" for i in range(1, 6)}
    assert all(own[i] in found[i].text for i in own)
    assert sum(found[i].text == own[i] for i in own) >= 3  # others may lie alone at the edge of a task
    assert (found[10].text, found[11].text) == (whole, whole)
    assert [found[i].text for i in (20, 21, 22)] == ["No address", "", "Marked"]
    assert all(x.n_chars == len(x.text) for x in found.values())
    assert pages.extract_text(spark.createDataFrame(made[:1], "page_id long, url string, html string, text string").limit(0)).collect() == []
