import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.html_extraction import extract_page_text

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town, with its mills and sheds, stood in brown water."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said; repairs will take weeks, however, and the old bridge stays closed."
ARTICLE_HTML = f"<h2>Flood</h2><p>{FIRST_PARAGRAPH}</p><p>Oh.</p><ul><li>Boots</li><li>Boats</li></ul><p>{SECOND_PARAGRAPH}</p>"
EXPECTED = f"Flood {FIRST_PARAGRAPH} Oh. Boots Boats {SECOND_PARAGRAPH}"
NAV_LINKS = "".join(
    f'<a href="/{name}">{name}</a> ' for name in ("Home", "World", "Sport", "Weather")
)
COMMENT_BODY = f"<p>{'I said so, years ago, and nobody listened! ' * 20}</p>"
# Synthetic reader comment.
COMMENT_HTML = f"<div><a href=/u/7>reader7</a> <time>3 May</time></div>{COMMENT_BODY}"

LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1></header><nav>{NAV_LINKS}</nav><main><article>{ARTICLE_HTML}<aside>{COMMENT_BODY}</aside>
        </article><section id="comments"><article>{COMMENT_BODY}</article></section></main><footer>{COMMENT_BODY}</footer>""",
    "named": f"""<div class="topMenu">{NAV_LINKS}</div><div id="cookie-bar">{COMMENT_BODY}</div><div class="post has-sidebar">
        {ARTICLE_HTML}<div class="ad2">Buy now, pay later.</div></div><div class="comment-list">{COMMENT_BODY}</div>""",
    "meaningless_names": f"""<div class="c0"><div class="c1">{NAV_LINKS}</div><div class="c2">{ARTICLE_HTML}</div>
        <div class="c3"><p>Nice one.</p><p>Thanks, well put!</p></div><div class="c4">Imprint. Terms.</div></div>""",
    "unnamed_comments": f'<div class="a">{ARTICLE_HTML}</div><div class="b"><h3>Talk</h3>{f"<div>{COMMENT_HTML}</div>" * 9}</div>',
    "listed_comments": f"{ARTICLE_HTML}<section><ol>{f'<li>{COMMENT_HTML}<ol><li>{COMMENT_HTML}</ol>' * 2}</ol></section>",
    "comments_as_articles": f"<article>{ARTICLE_HTML}<section>{f'<article>{COMMENT_HTML}</article>' * 2}</section></article>",
    "no_names": f"<div>{NAV_LINKS}</div>{ARTICLE_HTML}<div>All prices include tax.</div>",
    "only_a_teaser_is_marked": f'<div class="a">{ARTICLE_HTML}</div><div class="b"><article>Next: frost.</article></div>',
    "table": f'<table><tr><td id="l">{NAV_LINKS}<td id="m">{ARTICLE_HTML}<tr><td id="b">Imprint. Terms.</table>',
    "form_around_the_page": f"<form><div>{NAV_LINKS}</div><main>{ARTICLE_HTML}</main></form><form>Your name, please.</form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(
            f"<html><head><title>Daily</title></head><body>{LAYOUTS[layout]}</body></html>"
        )
        == EXPECTED
    )


def test_low_threshold_keeps_more_blocks_without_semantic_names():
    expected = f"{EXPECTED} Nice one. Thanks, well put! Imprint. Terms."
    assert extract_page_text(LAYOUTS["meaningless_names"], threshold=0.01) == expected


@pytest.mark.parametrize(
    ("frame", "box"),
    [
        (
            "<article>{story}<div>{boxes}</div></article>",
            "<div><div>Step</div><p>{text}</p></div>",
        ),
        ("<div>{story}<ol>{boxes}</ol></div>", "<li><h5>Step</h5><p>{text}</p></li>"),
    ],
)
def test_labelled_article_steps_are_not_classified_as_comments(frame, box):
    page = frame.format(story=ARTICLE_HTML, boxes=box.format(text=FIRST_PARAGRAPH) * 3)
    assert extract_page_text(page) == EXPECTED + f" Step {FIRST_PARAGRAPH}" * 3


def test_extracts_posts_as_main_content_when_page_has_no_article():
    page = f'<div id="cookie-bar"><p>{FIRST_PARAGRAPH}</p></div><div>{f"<div>{COMMENT_HTML}</div>" * 3}</div>'
    assert extract_page_text(page).count("nobody listened") == 60


def test_prefers_short_article_over_long_boilerplate():
    assert (
        extract_page_text(
            f"<div id=ad>{COMMENT_BODY}</div><article><h1>Hi</h1></article><footer>{COMMENT_BODY}</footer>"
        )
        == "Hi"
    )


def test_keeps_headline_and_short_sections_with_main_content():
    assert (
        extract_page_text(f"<div><h1>Title</h1><div class=a>{ARTICLE_HTML}</div></div>")
        == f"Title {EXPECTED}"
    )
    assert (
        extract_page_text(
            f"<main><section id=a>{ARTICLE_HTML}</section><section>End.</section></main>"
        )
        == f"{EXPECTED} End."
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = """<p>Fish &amp; chips&#33;\n\t &lt;b&gt; un<i>believ</i>able <a href=x>link</a><br>next<p><b>open
        <p>&amp;lt; <script>var end = "</p>";</script>kept<!-- <p>gone --><span hidden>gone</span>"""
    assert (
        extract_page_text(page)
        == "Fish & chips! <b> unbelievable link next open &lt; kept"
    )


@pytest.mark.parametrize(
    "page",
    [
        "",
        " ",
        "<html>",
        f"<nav>{NAV_LINKS}</nav><article></article><footer>Bye.</footer>",
    ],
)
def test_page_without_main_content_returns_empty_string(page):
    assert extract_page_text(page) == ""


def test_long_deeply_nested_pages_are_not_truncated():
    assert extract_page_text(
        "<div>" * 5000 + f"<p>{FIRST_PARAGRAPH}" * 5000
    ) == " ".join([FIRST_PARAGRAPH] * 5000)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "</",
                "<![",
                "<!--",
                "&#",
                "p",
                "li",
                "td",
                "a ",
                "div",
                "'",
                "=",
                "x.",
            ]
        )
    )
)
def test_malformed_html_never_raises(fragments):
    assert "  " not in extract_page_text("".join(fragments))
