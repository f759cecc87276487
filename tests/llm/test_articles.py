"""Main text of the table's pages, and of small pages made up for the test."""

import re

import pytest

from huddle.llm import articles

LONG = "This is the text of the article, and it is long enough that the rules can tell what it is by the words that are in it, for it has many of them."
MORE = "The second part of the text goes on with what the first has said, so that there is more than one block of it in the page that we have here."
MARKED = f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style><script>var a = "<p>code</p>";</script></head><body class="news comments">
<header><h1>The Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-banner"><p>{LONG}</p></div>
<article><h1>A&nbsp;title &amp; more</h1><p>{LONG}<p><b>Short</b>\n  one<br>here <!-- <p>no</p> --></p><aside>Related</aside><form><p>Sign up</p></form>
<ul><li>An item</li></ul><div id=comments><p>{MORE}</p></div></article><footer>&copy; us</footer></body></html>"""
PLAIN = f"""<body><div><a href=a>News</a> <a href=b>Sport</a> <a href=c>Weather</a></div><h2>A heading</h2><div>{LONG} {MORE}</div><div>A short one.</div>
<div>{MORE} {LONG}</div><div><a href=x>{LONG}</a></div><div>Imprint</div></body>"""


def test_marked_article():
    assert articles.main_text(MARKED) == f"A title & more\n{LONG}\nShort one here\nAn item"


def test_page_without_an_article_element():
    assert articles.main_text(PLAIN) == f"A heading\n{LONG} {MORE}\nA short one.\n{MORE} {LONG}"


@pytest.fixture(scope="module")
def pages(spark, data_dir) -> list[str]:
    return [r["html"] for r in spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").where("html is not null").collect()]


def unmarked(page: str) -> str:
    """The page with its article in a plain div."""
    return re.sub(r"<(/?)article\b", r"<\1div", page)


def long_blocks(text: str) -> list[str]:
    return [line for line in text.split("\n") if len(line) >= articles.SHORT]


def test_long_paragraphs_stay_without_their_article_element(pages):
    for page in pages:
        assert long_blocks(articles.main_text(unmarked(page))) == long_blocks(articles.main_text(page))


def test_neighbours_decide_on_long_blocks_with_few_stop_words():
    names = "Anna Berg, Carl Dahl, Emil Falk, Greta Holm, Ivar Juhl, Karin Lund, Mats Nord, Olga Palm"
    links = f"<div><a href=x>{LONG}</a></div>"
    story = f"<div>{LONG} {MORE}</div>"
    assert articles.main_text(f"<body>{links}<div>{names}</div>{links}{story}<div>{names}</div>{story}</body>") == f"{LONG} {MORE}\n{names}\n{LONG} {MORE}"


def test_story_outside_of_marked_teasers():
    teasers = "<article><h3>Next</h3><p><a href=x>Read on</a></p></article>" * 3
    story = f"<div>{LONG} {MORE}</div><div>{MORE} {LONG}</div>"
    assert articles.main_text(f"<body>{story}<div><a href=y>{LONG}</a></div>{teasers}</body>") == f"{LONG} {MORE}\n{MORE} {LONG}"
    card = f"<article><p>{MORE}</p></article>"
    assert articles.main_text(f"<body>{story}{card}</body>").startswith(f"{LONG} {MORE}\n{MORE} {LONG}")
    assert articles.main_text(f"<body><article>{story}</article><div>{MORE}</div></body>") == f"{LONG} {MORE}\n{MORE} {LONG}"


@pytest.mark.parametrize("wrapper", ['div class="content has-sidebar"', "div class='page with-comments'", 'div class="page sidebar"', "form id=page",
                                     'main><div class="page sidebar"'])
def test_wrappers_around_the_page(pages, wrapper):
    for page in pages[:50]:
        wrapped = page.replace("<body>", f"<body><{wrapper}>")
        assert articles.main_text(wrapped) == articles.main_text(page)


def test_form_around_a_page_without_an_article_element():
    assert articles.main_text(f"<form>{PLAIN}</form>") == articles.main_text(PLAIN)


def test_comments_and_small_forms_stay_out():
    story = f"<article><p>{LONG}</p><p>{MORE}</p></article>"
    comment = f"<article><p>{MORE}</p></article>"
    own = f'<article class="comment-body"><p>{LONG} {MORE} {LONG} {MORE}</p></article>'
    page = f'<main>{story}<div class="comment-list">{comment}{own}{comment}</div><form><p>{LONG}</p></form></main>'
    assert articles.main_text(page) == f"{LONG}\n{MORE}"
    sign_up = "<form><p>Sign up</p></form></article>"
    assert articles.main_text(f'<div class="page sidebar">{story.replace("</article>", sign_up)}</div>') == f"{LONG}\n{MORE}"
    assert articles.main_text(f"<body>{story}<aside>{own}{comment}</aside><div class=cookie-banner>{LONG}</div></body>") == f"{LONG}\n{MORE}"


def test_short_blocks_follow_the_nearest_decided_one():
    story, links = f"<div>{LONG} {MORE}</div>", f"<div><a href=x>{LONG}</a></div>"
    page = f"<body><p>By A. B.</p>{story}<h2>Last</h2><p>It ends.</p><p>Here.</p></body>"
    assert articles.main_text(page) == f"By A. B.\n{LONG} {MORE}\nLast\nIt ends.\nHere."
    page = f"<body>{links}<p>Far</p><p>Middle</p><p>Near</p>{story}<p>Near</p><p>Far</p>{links}<p>End</p></body>"
    assert articles.main_text(page) == f"Middle\nNear\n{LONG} {MORE}\nNear"


def test_broken_and_odd_pages(spark):
    pages = ["", None, "   ", "<", "<p", "<article><p>Open", "a < b", "<script>never closed <p>x</p>", "<article>" + f"<p>{LONG}</p>" * 2000,
             "<div>" * 20_000, "<article><p>&#128512; &bogus; &lt;b&gt; \x00</p></article>"]
    df = spark.createDataFrame([*enumerate(pages), (0, "")], "page_id long, html string").selectExpr("*", "1 as text")
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in articles.extract(df).collect()}
    assert len(found) == len(pages)
    texts = [found[i][0] for i in range(len(pages))]
    assert texts[:5] == [""] * 5
    assert texts[5] == "Open"
    assert texts[7] == texts[9] == ""
    assert texts[8] == "\n".join([LONG] * 2000)
    assert texts[10] == "😀 &bogus; <b> \x00"
    assert all(len(t) == n for t, n in found.values())
    assert articles.extract(df.limit(0)).count() == 0


def test_buttons_and_labels_have_no_text():
    html = f"<article><p>{LONG} <button type='a>b'>Go\n<b>now</b></button> and <label for=x>Name</label>after</p></article>"
    assert articles.main_text(html) == f"{LONG} and after"
