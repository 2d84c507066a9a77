"""An article keeps its captions, lists, tables and closing sections, whatever other pages look like."""

from fundscope.llm.main_text import extract_main_text, main_text

LONG = "plain words of a long paragraph " * 20
# A made-up page with elements that none of the pages learned from has.
RICH = f"""<body><nav>Home News</nav><article><h1>Head</h1><p>{LONG}</p><figure><figcaption>Caption</figcaption></figure>
<ul><li>One</li><li>Two</li></ul><table><tr><td>Cell</td></tr></table><section><h2>End</h2><p title='a>b' class=x>Closing.</p></section>
</article><footer>Foot</footer></body>"""
WHOLE = "\n".join(["Head", LONG.strip(), "Caption", "One", "Two", "Cell", "End", "Closing."])


def test_elements_that_other_articles_lack(spark):
    plain = [(str(i), f"<body><nav>Menu</nav><ul><li>Link</li></ul><article><p>{LONG}{i}</p></article><footer>Foot</footer></body>") for i in range(50)]
    pages = spark.createDataFrame([*plain, ("rich", RICH)], "url string, html string")
    found = {r.url: r.text for r in extract_main_text(pages).collect()}
    assert found == {url: f"{LONG}{url}" for url, _ in plain} | {"rich": WHOLE}


def test_signs_inside_attributes_are_no_text():
    assert main_text("<article><p title='a>b' data-x=\"1 > 0\">Text</p><p title=it's>More</p></article>", {}) == "Text\nMore"


def test_quotes_without_an_end_take_no_longer():
    page = "<article><p>Text</p>" + "<p title=\"a>b" * 50_001 + "</article>"
    assert main_text(page, {}).startswith("Text")
