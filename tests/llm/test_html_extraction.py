"""Tests for main-text extraction on synthetic pages with known article content."""

import html
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.page_layouts import PageGenerator
from tests.llm.support import with_conflicting_columns
from tests.support import collect_by_key, create_df, read_rows, get_shared_data_dir
from tripcast.llm import jobs
from tripcast.llm.html_extraction import SCORE_SHARE, extract_main_text
from tripcast.llm.kernels.page_blocks import parse_page
from tripcast.llm.kernels.tag_paths import select_content_blocks

ARTICLE_TEXTS = [
    f"On day {day}, the ferry left late; the crew, tired but cheerful, sang. Nobody minded much."
    for day in range(4)
]
PARAGRAPHS = "".join(f"<p>{text}</p>" for text in ARTICLE_TEXTS)
MENU = "<ul>" + "<li><a href='/'>Timetables and fares</a>" * 8 + "</ul>"
COMMENT_TEXT = "I was there too, and frankly, the singing was the worst part of it."
COMMENTS_HTML = f"<div><b>Reader</b><p>{COMMENT_TEXT * 3}</p></div>" * 9


def extract_content_texts(page):
    return [
        block.text for block in select_content_blocks(*parse_page(page), SCORE_SHARE)
    ]


PAGES = {
    "landmarks": f"""
        <header><h1>Ferry News</h1></header><nav>{MENU}</nav>
        <main><article><header><h1>Late</h1><p>By A. Writer</p></header>{PARAGRAPHS}
        <div class="shareButtons">Tell a friend!</div></article>
        <section id="comments">{f"<article><p>{COMMENT_TEXT * 9}</p></article>" * 9}</section></main>
        <aside><p>{COMMENT_TEXT}</p></aside><form><p>{COMMENT_TEXT}</p></form><footer>{COMMENT_TEXT}</footer>""",
    "nameless boxes": f"""
        <div class=a>{MENU}</div><div class=b>We use cookies.</div><div class=t><h1>Late</h1></div>
        <div class=c>{PARAGRAPHS}<div class=d>Buy now!</div></div>
        <div class=e>{f"<div class=f><b>Reader</b><p>{COMMENT_TEXT}</p></div>" * 3}</div>
        <div class=g><p>All rights reserved.</p></div>""",
    "generated names": f"""
        <div class=c1><p>{COMMENT_TEXT}</p></div>
        <div class="c2 3ad7f"><h2>Late</h2>{PARAGRAPHS.replace("p>", "div>")}</div>
        <div class=c3><div>{COMMENT_TEXT}</div></div>""",
    "more comments than article": f"""
        <div><h1>Late</h1>{PARAGRAPHS}</div><div>{f"<div><p>{COMMENT_TEXT * 3}</p></div>" * 9}</div>""",
    "a layout table": f"""
        <table><tr><td>{MENU}<td><h1>Late</h1>{"<br> <br>".join(ARTICLE_TEXTS)}<td>Buy now!
        <tr><td colspan=3>All rights reserved.</table>""",
    "misleading wrappers": f"""
        <form><div class="layout-sidebar-left"><div class="post tag-cookies"><h1>Late</h1>
        {PARAGRAPHS}</div><div class=sidebar><p>{COMMENT_TEXT}</p></div></div></form>""",
    "things unread": f"""
        <title>Tab</title><style>p{{}}</style><script>a = "</p><p>{COMMENT_TEXT}";</script><h1>Late</h1>
        <!-- <p>{COMMENT_TEXT}</p> -->{PARAGRAPHS}<p hidden>{COMMENT_TEXT}<p style="display: none">{COMMENT_TEXT}""",
    "nameless comments inside the article": f"""
        <article><h1>Late</h1>{PARAGRAPHS}<section><h3>Your say</h3>{COMMENTS_HTML}""",
    "nameless comments inside the main part": f"""
        <main><div class=a><h1>Late</h1>{PARAGRAPHS}</div><div class=b>{COMMENTS_HTML}</div>""",
    "comments as nested articles": f"""
        <article><h1>Late</h1>{PARAGRAPHS}{f"<article><p>{COMMENT_TEXT}</p></article>" * 3}</article>""",
    "comments under their heading": f"""
        <div><h1>Late</h1>{PARAGRAPHS}<h3>2 Comments</h3><ol>{f"<li><p>{COMMENT_TEXT}" * 2}</ol></div>""",
    "teasers as articles": f"""
        <div class=a><h1>Late</h1>{PARAGRAPHS}</div>
        <div class=b>{f"<article><h3><a href=x>More</a></h3><p>{COMMENT_TEXT * 2}</article>" * 6}""",
    "a heading over links": f"""
        <article><h1>Late</h1>{PARAGRAPHS}<div><h3>Other crossings</h3>{MENU}</div></article>""",
    "inline adverts": f"""
        <article><h1>Late<span class=ad> Buy!</span></h1>{PARAGRAPHS}<ins class=adsbygoogle>Buy!""",
    "custom elements": f"""
        <cookie-banner>{COMMENT_TEXT}</cookie-banner><story-body><h1>Late</h1>{PARAGRAPHS}</story-body>
        <site-footer><p>{COMMENT_TEXT}</p></site-footer>""",
    "roles and labels": f"""
        <article><h1>Late</h1>{PARAGRAPHS}<div aria-label=Advertisement><p>{COMMENT_TEXT}</div>
        <div itemprop=comment><p>{COMMENT_TEXT}</div><div role=dialog><p>{COMMENT_TEXT}</div></article>""",
    "a headline deep in a header": f"""
        <article><header><div class=entry-header><h1>Late</h1></div></header>{PARAGRAPHS}""",
    "a lesser headline under the site's name": f"""
        <div id=page><header><h1>Ferry News</h1>{MENU}</header>
        <article><header><h2>Late</h2></header>{PARAGRAPHS}</article></div>""",
    "the site's name as a headline": f"""
        <div class=t><h1><a href=/>Ferry News</a></h1></div><div><h1>Late</h1>{PARAGRAPHS}</div>""",
    "a misleading wrapper without a headline": f"""
        <div class=content-sidebar-wrap><div><h2>Late</h2>{PARAGRAPHS}</div>
        <div class=sidebar>{COMMENT_TEXT}</div></div>""",
    "a misleading name and many comments": f"""
        <article class="post comments-open"><h1>Late</h1>{PARAGRAPHS}</article>
        <div id=comments>{COMMENTS_HTML}</div>""",
    "a count of comments above the body": f"""
        <article><h1>Late</h1><div class=share><h5>3 comments</h5></div><div>{PARAGRAPHS}</div>""",
    "a setting in the body's name": f"""
        <main><h1>Late</h1><div class="text share-enabled">{PARAGRAPHS}</div></main>""",
    "upper case": f"<ARTICLE><H1>Late</H1>{PARAGRAPHS}<DIV CLASS=AD><P>Buy now.</DIV></ARTICLE>",
    "styling that ends in another block": f"<b><article><h1>La</b>te</h1>{PARAGRAPHS}</article>",
    "an unclosed menu": f"<header><nav>{MENU}<main><article><h1>Late</h1>{PARAGRAPHS}</main>",
    "an unclosed bookmark": f"<div><a name=top><h1>Late</h1>{PARAGRAPHS}</div>",
    "a marked and hidden body": f"<body class='ads sidebar' hidden><h1>Late</h1>{PARAGRAPHS}",
}


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_content(name):
    assert extract_content_texts(PAGES[name]) == ["Late", *ARTICLE_TEXTS]


def test_preserves_short_blocks_alongside_paragraphs():
    short_blocks = "<h2>Why</h2><ul><li>Fog<li>Wind</ul><table><tr><td>9<td>10</table><pre>x  = 1</pre>"
    page = f"<div>{MENU}</div><div>{PARAGRAPHS}{short_blocks}<blockquote><p>Oh</blockquote></div>"
    assert extract_content_texts(page) == [
        *ARTICLE_TEXTS,
        "Why",
        "Fog",
        "Wind",
        "9",
        "10",
        "x = 1",
        "Oh",
    ]


@pytest.mark.parametrize(
    ("inserted", "texts"),
    [
        ("<div class=h><h2>Why</h2></div>", ["Why"]),
        ("<h2><a href=#why>Why</a></h2>", ["Why"]),
        ("<div><table><tr><td>9<td>10</table></div>", ["9", "10"]),
        ("<div><pre>x <span class=comment># one</span></pre></div>", ["x # one"]),
        (
            "<section id=social-life><h2>Social life</h2><p>None</section>",
            ["Social life", "None"],
        ),
        (
            "<h2>Comments</h2><p>The captain had none.",
            ["Comments", "The captain had none."],
        ),
        ("<p>It left <time-ago>an hour</time-ago> late.", ["It left an hour late."]),
        (f"<div class=x><p>{COMMENT_TEXT}</p></div>", []),
    ],
)
def test_distinguishes_article_content_from_embedded_boilerplate(inserted, texts):
    page = f"{MENU}<div><h1>Late</h1>{PARAGRAPHS}{inserted}{PARAGRAPHS}</div>"
    assert extract_content_texts(page) == [
        "Late",
        *ARTICLE_TEXTS,
        *texts,
        *ARTICLE_TEXTS,
    ]


@pytest.mark.parametrize(
    "part",
    [
        "<section><p><b>Why</b></p>{}</section>",
        "<section><h2><a href=#why>Why</a></h2>{}</section>",
        "<div><p>Why</p>{}</div>",
    ],
)
def test_sections_with_short_first_line_are_not_classified_as_comments(part):
    page = f"<article><h1>Late</h1>{PARAGRAPHS}<div>{part.format(PARAGRAPHS) * 2}</div></article>"
    assert extract_content_texts(page) == [
        "Late",
        *ARTICLE_TEXTS,
        "Why",
        *ARTICLE_TEXTS,
        "Why",
        *ARTICLE_TEXTS,
    ]


@pytest.mark.parametrize(
    "opening",
    [
        f"<p>{COMMENT_TEXT * 4}<main><article><p>Other.</article><article><p>Travel<h1>Late</h1>",
        "<article><h1>Late</h1><h5>3 comments</h5><div>",
    ],
)
def test_article_body_is_not_classified_as_comments(opening):
    assert (
        extract_content_texts(opening + PARAGRAPHS)[-len(ARTICLE_TEXTS) :]
        == ARTICLE_TEXTS
    )


def test_preserves_short_lead_outside_article_body():
    page = f"{MENU}<div><h1>Late</h1><p>Again.</p><div class=a><p>Alas.</div><div>{PARAGRAPHS}"
    assert extract_content_texts(page) == ["Late", "Again.", "Alas.", *ARTICLE_TEXTS]


@pytest.mark.parametrize("marking", ["landmarks", "names", "nothing"])
def test_random_layouts_meet_exact_match_threshold(marking):
    generators = [PageGenerator(seed, marking) for seed in range(5000, 5500)]
    assert sum(
        extract_content_texts(generator.page()) == generator.article
        for generator in generators
    ) >= 0.98 * len(generators)


def test_decodes_html_entities_and_strips_inline_markup():
    page = "<p> Fish&nbsp;&amp;\n ch<b>ips<br>&#8364;5 <a href=x>&lt;b&gt;</a><p>Next, please."
    assert extract_content_texts(page) == ["Fish & chips €5 <b>", "Next, please."]


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> </a> <li> <td> <tr> <br> <hr> <h1> <article> <svg> </svg> "
            "<script> </script> <![x <!-- --> <? < > &# &#xD800; text, <p/> <nav> </> <x-y> </x-y> "
            "<top-ad> </article> <header> <form> <main> <section> <h3> </h3> Comments".split()
        )
    )
)
def test_malformed_html_produces_trimmed_nonempty_blocks(fragments):
    assert all(
        text == text.strip() != "" for text in extract_content_texts("".join(fragments))
    )


def test_edge_case_rows_each_produce_one_output_row(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>{COMMENT_TEXT}</footer>": "",
        "no markup": "no markup",
        "<div>" * 20_000 + "deep": "deep",
        PARAGRAPHS * 5000: "\n\n".join(ARTICLE_TEXTS * 5000),
    }
    rows = [(None, page) for page in expected] * 2
    pages_df = with_conflicting_columns(
        create_df(spark, rows, "page_id long, html string"), "text"
    )
    extracted_df = extract_main_text(pages_df)
    assert extracted_df.columns == ["page_id", "odd.name", "text"]
    assert Counter(row.text for row in extracted_df.collect()) == Counter(
        [*expected.values()] * 2
    )
    assert not extract_main_text(pages_df.limit(0)).collect()


def test_extracted_text_matches_article_element_of_generated_pages(spark):
    data_dir = get_shared_data_dir("sf0.01")
    extracted = collect_by_key(jobs.page_texts(spark, data_dir), "page_id")
    for page in read_rows(data_dir, "pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1].replace(
            "<br>", " "
        )
        blocks = (
            re.sub("<.*?>", "", fragment) for fragment in re.split("<p>|<h1>", article)
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert extracted[page["page_id"]][1:] == (page["url"], text, len(text))
