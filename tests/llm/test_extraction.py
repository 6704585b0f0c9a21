import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gateline.llm.extraction import extract_main_text, parse_main_text
from gateline.sources.literals import literal_table
from tests.comparison import sorted_rows

# Synthetic page content.
FIRST_PARAGRAPH = "The mill, built in 1820, stood idle for years. Then, one spring, the river rose again."
SECOND_PARAGRAPH = (
    "Nobody had expected it, least of all the miller. Still, the wheel turned."
)
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
ARTICLE = f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}"


def test_ratios_identify_article_without_semantic_markup():
    page = f"""
        <div class=a><a href=/>Home</a> <a href=/n>News, sport, weather.</a></div>
        <div class=b><p>We use biscuits.</p></div>
        <div class=c><h2>Mill</h2>{BODY}<ul><li>Wheel<li>Race</ul><p>End</div>
        <div class=d><p>Tuesday</p><p>Rain</p><p>Twelve degrees</p></div>
        <div class=e>All rights reserved.</div>"""
    assert parse_main_text(page) == f"Mill\n\n{ARTICLE}\n\nWheel\n\nRace\n\nEnd"


def test_title_distinguishes_article_from_longer_unlabelled_comments():
    article = f"<div class=a><h1>Mill</h1><div class=b>{BODY}</div></div>"
    comment = (
        f"<div class=d><b>Reader</b><p>{SECOND_PARAGRAPH} {FIRST_PARAGRAPH}</p></div>"
    )
    assert (
        parse_main_text(f"<body>{article}<div class=c>{comment * 4}</div>")
        == f"Mill\n\n{ARTICLE}"
    )


@pytest.mark.parametrize(
    "noise",
    [
        f"<nav>{BODY}</nav><header>{BODY}</header><footer>{BODY}</footer><aside>{BODY}</aside>",
        f'<section id="comments"><article>{BODY * 9}</article></section>',
        f"<div class='top ad-slot'>{BODY}</div><div class=cookie_notice>{BODY}</div>",
        f"<form><label>Name</label><textarea>{BODY}</textarea><button>Go</button></form>",
        f'<script>var t="</p>{FIRST_PARAGRAPH}";</script><STYLE>p{{}}</STYLE><!-- {BODY} -->',
        f'<div hidden>{BODY}</div><p style="display: none">{FIRST_PARAGRAPH}</p>',
        f"<ul><li><a href=/1>{FIRST_PARAGRAPH}</a></li><li><a href=/2>{SECOND_PARAGRAPH}</a></li></ul>",
    ],
)
def test_removes_boilerplate_regardless_of_length_or_position(noise):
    page = f"{noise}<article><h1>Mill</h1>{noise}<p>Short.</article>{noise}"
    assert parse_main_text(page) == "Mill\n\nShort."
    assert parse_main_text(noise) == ""


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x1F600;&nbsp;\n c&amp;amp;",
            "a&b <p> é😀 c&amp;",
        ),
        (
            "<p><b>in</b>line<br>next<p>open <i>ends<p>1 < 2",
            "inline next\n\nopen ends\n\n1 < 2",
        ),
        (
            '<p title="a > b">One <a href=x>link</a> stays.</p></b></div>',
            "One link stays.",
        ),
        ("<p>cut <a href='", "cut"),
        ("<head><title>Name</title><body>no blocks", "no blocks"),
        (
            f"<form><div class='sidebar-layout'><main>{BODY}</main></div></form>",
            ARTICLE,
        ),
        (f"<div class='post has-sidebar'>{BODY}</div>", ARTICLE),
        (
            f"<article><header><h1>Mill</h1>By us</header><div>{BODY}</div>",
            f"Mill\n\n{ARTICLE}",
        ),
        (
            f"<div><h2>Mill</h2><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div>",
            f"Mill\n\n{ARTICLE}",
        ),
        (
            f"<div>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}</div>",
            f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
        ),
    ],
)
def test_parses_html_leniently(page, expected):
    assert parse_main_text(page) == expected


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <li> <td> <tr> <a> </a> <b> <div> </div> < > x &".split()
        )
    )
)
@settings(deadline=None, database=None)
def test_malformed_html_yields_trimmed_blocks(tokens):
    assert all(
        block == block.strip()
        for block in parse_main_text("".join(tokens)).split("\n\n")
    )


def test_handles_edge_case_rows(spark):
    pages = [
        None,
        "",
        BODY,
        BODY,
        "<div>" * 30_000 + "deep",
        BODY * 5000,
        "<a b='" * 50_000,
    ]
    rows = [(None, page, i, "x") for i, page in enumerate(pages)]
    pages_df = literal_table(
        spark, rows, "page_id long, html string, place int, text string"
    )
    texts = [
        text for _, text in sorted_rows(extract_main_text(pages_df), "place", "text")
    ]
    assert texts == [
        "",
        "",
        ARTICLE,
        ARTICLE,
        "deep",
        "\n\n".join([ARTICLE] * 5000),
        "",
    ]
    assert extract_main_text(pages_df.filter("false")).collect() == []
