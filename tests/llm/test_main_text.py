"""Main texts of web pages; all pages are made up for the tests."""

import re
from html import unescape

import pytest

from farebox.llm.main_text import best_path, main_texts, read_page, text_at
from tests.llm.helpers import prose

PAGES = "page_id long, url string, html string, path string"


def text_of(html):
    page = read_page(html)
    path = best_path(page)
    return "" if path is None else text_at(page, path)


@pytest.mark.parametrize(
    "html, text",
    [
        ("<article><h1>A &amp; B</h1><p>one\n two<br>three <b>fo</b>ur</article><div>five", "A & B one two three four"),
        ("<body><nav><p>menu menu menu menu</nav><div class='post-7 x'><p>Some <a href='/q'>words</a> here.<p>More.</div><footer>&copy; me</footer>", "Some words here. More."),
        ('<main><article><header>Top</header><p>Text &lt;b&gt; stays.</p><aside>no</aside><form>no<input></form></article><div class="related">no</div></main>', "Text <b> stays."),
        ('<div id="content"><section><p>First part</p></section><section><p>Second part</p></section></div><div class="comments"><p>I disagree with all of this at length</div>', "First part Second part"),
        ("<article><p>a < b <script>var t='</p>'</script>c<!-- no --><style>p{}</style><p title='a>b'>d</p>&nbsp;<p></p></article>", "a < b c d"),
        ('<body class="has-sidebar"><div class="cookie-notice"><p>We use them a lot</div><article class="story"><ul><li>x<li>y</ul></article>', "x y"),
        ("no tags at all", "no tags at all"),
        ("<p>cut off <b", "cut off"),
        ("</div></p><td>", ""),
        ("", ""),
    ],
)
def test_single_pages(html, text):
    assert text_of(html) == text


def test_the_host_decides(spark):
    """One page's comments outweigh its article; the other pages of its host know better."""
    usual = "<div class='story n%d'><p>%s</div><div class='talk'><p>%s</div>"
    rows = [(i, f"http://A.example/{i}", usual % (i, prose(i, 40), prose(i, 5)), "x") for i in range(6)]
    rows += [(10, "https://a.example?x", usual % (10, "Short story.", prose(1, 60)), None), (11, "http://b.example/", usual % (11, "Short story.", "Long talk, long talk."), None)]
    rows += [(12, None, "<p>no host", None), (13, "http://a.example/", None, None), (14, "http://a.example/", "<main><p>Another layout</main>", None), (14, "http://a.example/", "", None)]
    got = sorted((r["page_id"], r["url"], r["text"], r["n_chars"]) for r in main_texts(spark.createDataFrame(rows, PAGES).repartition(3)).collect())
    texts = {i: " ".join(prose(i, 40).split()) for i in range(6)} | {10: "Short story.", 11: "Long talk, long talk.", 12: "no host", 13: ""}
    assert [g[2] for g in got] == [texts[i] for i in sorted(texts)] + ["", "Another layout"]
    assert all(n == len(t) for _, _, t, n in got)


def test_articles_of_the_sample_pages(spark, sf001):
    """Every sample page has one article, so a plain cut gives the same text."""
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    for row, got in zip(pages.orderBy("page_id").collect(), main_texts(pages).orderBy("page_id").collect(), strict=True):
        article = re.search(r"<article>(.*?)</article>", row["html"], re.DOTALL)[1]
        assert got["text"] == " ".join(unescape(re.sub(r"</?(?:h1|p|br)>", " ", article).replace("<b>", "")).split())


def test_empty_table(spark):
    assert main_texts(spark.createDataFrame([], PAGES)).count() == 0
