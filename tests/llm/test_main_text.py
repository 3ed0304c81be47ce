"""All HTML pages defined in this module are synthetic."""

import html
import re

from strikebook.llm import queries
from strikebook.llm.main_text import extract_main_text
from tests.frames import make_df, stored, collect_sorted_rows

FIRST_PARAGRAPH = "The river rose in the night, and by morning the lower road, the mill and two barns stood in water."
SECOND_PARAGRAPH = "Nobody was hurt. The council, which meets on Friday, says that the bridge will reopen in a week."
ARTICLE_TEXT = f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"
MENU_HTML = (
    '<ul><li><a href="/">Home</a><li><a href="/news">All the news, every day.</a></ul>'
)
COMMENT_HTML = (
    "<p>I was there, and I must say, it was worse, far worse, than this report makes it out to be!</p>"
    * 9
)

EXPECTED_TEXT_BY_PAGE = {
    None: "",
    "": "",
    f"<nav>{MENU_HTML}</nav><footer>Nothing else.</footer>": "",
    "No markup at all": "No markup at all",
    # There is no semantic markup here, so the ratio heuristics alone must separate content from boilerplate.
    f"<div class=a>{MENU_HTML}</div><div class=b><h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}<ul><li>Mill</ul></div><div>Print": (
        f"Flood\n\n{ARTICLE_TEXT}\n\nMill"
    ),
    f"<div><div class=a><h1>Flood</h1><div class=b><p>{FIRST_PARAGRAPH}<div>Photo</div><p>{SECOND_PARAGRAPH}</div></div><div>Weather": (
        f"Flood\n\n{FIRST_PARAGRAPH}\n\nPhoto\n\n{SECOND_PARAGRAPH}"
    ),
    f"<main><article><section><p>{FIRST_PARAGRAPH}</section><div>End</div></article><section><p>{SECOND_PARAGRAPH}": f"{FIRST_PARAGRAPH}\n\nEnd",
    f"<table><tr><td class=a>{MENU_HTML}<p>Weather</p><td class=b><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</table>": ARTICLE_TEXT,
    f"<body><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><div>Back to top</div><p>{SECOND_PARAGRAPH}": f"Flood\n\n{ARTICLE_TEXT}",
    f'<div class="has-sidebar"><main><p>{FIRST_PARAGRAPH}<div id="readerComments">{COMMENT_HTML}</div></main><aside>{COMMENT_HTML}': FIRST_PARAGRAPH,
    f'<div class="page-with-sidebar hasAds"><div class=a><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div class=sidebar>{COMMENT_HTML}': ARTICLE_TEXT,
    f'<article class="post tag-social category-cookies"><p>{FIRST_PARAGRAPH}<div class="casino-ad no-print">{COMMENT_HTML}': FIRST_PARAGRAPH,
    f'<div class="cookie-notice">{COMMENT_HTML}</div><article><header><h1>Hi</h1></header></article><form>{COMMENT_HTML}': "Hi",
    f'<article><p>{FIRST_PARAGRAPH}<div class="ad">Buy, buy, buy.</div><p hidden>x<p>{SECOND_PARAGRAPH}<footer>Tags</footer>': ARTICLE_TEXT,
    '<title>t</title><script>a="</p><p>b"</script><style>p{}</style><!-- c --><![x]>Seen': "Seen",
    "<p>A &amp;amp; B&#233;&#x1F600; &lt;i&gt;": "A &amp; Bé\U0001f600 <i>",
    '<article><p> A\n\t<b>bo</b>ld<br><a href="x">word</a>, </i><p><b>open<p>1 < 2': "A bold word,\n\nopen\n\n1 < 2",
    "<div>" * 20_000 + FIRST_PARAGRAPH: FIRST_PARAGRAPH,
    "<article>"
    + f"<p>{FIRST_PARAGRAPH}" * 20_000: "\n\n".join([FIRST_PARAGRAPH] * 20_000),
}


def test_extracts_full_article_without_boilerplate(spark):
    actual = collect_sorted_rows(
        extract_main_text(
            make_df(
                spark, "page_id bigint, html string", enumerate(EXPECTED_TEXT_BY_PAGE)
            )
        ).drop("html")
    )
    assert [text for _, text in actual] == list(EXPECTED_TEXT_BY_PAGE.values())


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    schema = "page_id bigint, html string, text int"
    assert (
        collect_sorted_rows(
            extract_main_text(make_df(spark, schema, [(None, "<p>a", 1)] * 2))
        )
        == [(None, "<p>a", "a")] * 2
    )
    assert extract_main_text(make_df(spark, schema, [])).collect() == []


def test_sample_page_text_matches_article_element(spark, sample_dir):
    def extract_article_text(page_html):
        parts = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", " ", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    pages = stored(sample_dir, "pages")
    expected = [
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in pages
    ]
    assert collect_sorted_rows(queries.page_texts(spark, sample_dir)) == sorted(
        expected
    )
