"""Tests for HTML text extraction. Inline pages are synthetic, and some are intentionally malformed."""

import html
import re
import time
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapemill.llm import queries
from tapemill.llm.html_text import extract_text, extract_main_text
from tests.llm.corpora import to_row_counts, read_parquet_rows

PROSE = " ".join(
    [
        "The river rose in the night, and by morning it had covered all of the lower fields."
    ]
    * 3
)
OTHER_PROSE = PROSE.replace("river", "lake")
BOILERPLATE = PROSE.replace("river", "price")
KEYWORDS = " ".join(["cheap flights hotels cruises tickets"] * 8)
LINKS = "<ul><li><a href='/a'>Home</a><li><a href='/b'>All of the news</a></ul>"

FURNITURE = [
    f"<nav>{BOILERPLATE}</nav>",
    f"<aside><article><p>{BOILERPLATE}</p></article></aside>",
    f"<footer><p>{BOILERPLATE}</footer>",
    f"<form><label>{BOILERPLATE}</label><input name=q><button>Go</button></form>",
    f'<div class="cookie-notice"><p>{BOILERPLATE}</p></div>',
    f"<div id=adSlot1>{BOILERPLATE}</div>",
    f"<section id='comments'><h2>Comments</h2><article class=content><p>{BOILERPLATE}</p></article></section>",
    f'<div role="complementary">{BOILERPLATE}</div>',
    f'<p style="display: none">{BOILERPLATE}</p><p hidden>{BOILERPLATE}</p>',
    f'<script>var s = "</p><p>{BOILERPLATE}";</script><style>p > a {{}}</style><!-- <p>{BOILERPLATE}</p> -->',
    LINKS,
]


@pytest.mark.parametrize("furniture", FURNITURE, ids=range(len(FURNITURE)))
@pytest.mark.parametrize("wrapper", ["article", "main", "div class='post-body'", "div"])
def test_removes_boilerplate_at_any_position(wrapper, furniture):
    article = f"<h1>Flood</h1><p>Oh.</p><p>{PROSE}</p>{furniture}<p>Yes.</p><p>{OTHER_PROSE}</p><p>The end.</p>"
    page = f"<header><h1>Site</h1></header>{furniture}<{wrapper}>{article}</{wrapper.split()[0]}>{furniture}"
    assert (
        extract_main_text(page) == f"Flood\nOh.\n{PROSE}\nYes.\n{OTHER_PROSE}\nThe end."
    )


@pytest.mark.parametrize(
    ("before", "after", "stays"),
    [
        (PROSE, OTHER_PROSE, True),
        (PROSE, LINKS, False),
        (KEYWORDS, PROSE, False),
        (LINKS, KEYWORDS, False),
    ],
    ids=["good and good", "good and links", "keywords and good", "links and keywords"],
)
def test_short_blocks_are_classified_by_neighbouring_blocks(before, after, stays):
    text = extract_main_text(
        "".join(
            f"<div><div>{part}</div></div>"
            for part in (before, "Short.", "Also short.", after)
        )
    )
    assert ("Short.\nAlso short." in text) == stays
    assert "cheap" not in text and "Home" not in text


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"<div>{BOILERPLATE}</div><article><p>{KEYWORDS}</p><p>1 | 2</p></article>",
            f"{KEYWORDS}\n1 | 2",
        ),
        (
            "<article><p>a &amp;amp; b&nbsp;&lt;c&gt; &#233;&#xe9; \n d</article>",
            "a &amp; b <c> éé d",
        ),
        (
            "<article><p><b>un</b>broken<br>line<br> <br>next<p><i>open<p>3 < 4",
            "unbroken line\nnext\nopen\n3 < 4",
        ),
        (
            "<ARTICLE><header><h1><a href=/>Title</a></h1></header><P title='a>b'>Text",
            "Title\nText",
        ),
        (
            "<article><p>See <a href=x>this</a> for <span class=comment>more</span>.",
            "See this for more.",
        ),
        (f"<article><p>{PROSE}</p><h3>Read next</h3>{LINKS}</article>", PROSE),
        (
            f"<h1>Flood</h1><div class=entry-content><p>{PROSE}</p></div><div>Imprint</div>",
            f"Flood\n{PROSE}",
        ),
        (
            f"<body class=sidebar><form><div class='has-sidebar'><article><p>{PROSE}",
            PROSE,
        ),
        (
            f"<div><p>{PROSE}<p>{OTHER_PROSE}</div>{LINKS}<article><p>A teaser.</article>",
            f"{PROSE}\n{OTHER_PROSE}",
        ),
        (
            f"<div><h1>Flood</h1><p>{PROSE}<p>{KEYWORDS}</div><div><p>{BOILERPLATE}</div>",
            f"Flood\n{PROSE}\n{KEYWORDS}",
        ),
        (
            f"<h1>Site</h1>{LINKS}<td><div><h1>Flood</h1></div><p>{PROSE}<td>{BOILERPLATE}",
            f"Flood\n{PROSE}",
        ),
        (
            f"<div><h1>Flood</h1><p>By us</div><div><p>{PROSE}</div><div><p>{OTHER_PROSE}</div>",
            f"Flood\n{PROSE}\n{OTHER_PROSE}",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table><ul><li class=ad>x<li>y</ul>",
            "a\nb\nc\ny",
        ),
        ("<article>big &#" + "9" * 5_000 + "; cut <a hre", "big � cut"),
        (f"<title>Only a menu</title>{LINKS}<div>© Someone</div>", ""),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_expected_main_text(page, expected):
    assert extract_main_text(page) == expected


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=content-sidebar-wrap><article>{story}</article><aside>{noise}</aside></div>",
        "<div class='layout right-sidebar'><div class=post>{story}</div><div class=widget>{noise}</div></div>",
        "<article class='post comments-open'>{story}</article><div id=comments>{noise}</div>",
        "<form><div id=content>{story}</div><div id=footer>{noise}</div></form>",
        "<nav>{links}<article>{story}</article><footer>{noise}</footer>",
        "<div class=ad>Buy now<article>{story}</article><footer>{noise}</footer>",
        "<article>{story}<section><h2>3 Comments</h2><article><p>{noise}</article></section></article>",
        "<div>{story}<div><h3>Kommentare (1)</h3><div><b>sam</b><p>{noise}</div></div></div><div>Imprint</div>",
        "<article>{story}</article><div><article><h2>Another story</h2><p>{noise}</article></div>",
        "<div class=post>{story}</div><aside><h1>More</h1><p>{noise}<p>{noise}<p>{noise}<p>{noise}<p>{noise}</aside>",
    ],
)
def test_extracts_exact_article_despite_misleading_markup(layout):
    page = layout.format(
        story=f"<h1>Flood</h1><p>{PROSE}</p><p>{OTHER_PROSE}</p>",
        noise=BOILERPLATE,
        links=LINKS,
    )
    assert (
        extract_main_text(f"<header><h1>Site</h1></header>{LINKS}{page}")
        == f"Flood\n{PROSE}\n{OTHER_PROSE}"
    )


def test_keeps_article_section_titled_comments():
    page = (
        f"<article><h1>Style</h1><p>{PROSE}<h2>Comments</h2><p>{OTHER_PROSE}</article>"
    )
    assert extract_main_text(page) == f"Style\n{PROSE}\nComments\n{OTHER_PROSE}"


def test_site_header_is_not_main_text():
    assert (
        extract_main_text(
            f"<header><h1>Site</h1><p>All of the news</p></header><footer>{BOILERPLATE}</footer>"
        )
        == ""
    )


@given(
    st.lists(
        st.sampled_from([*'<>/=" xp', "!--", "a href", "article", "svg", "li", "&#"])
    )
)
def test_arbitrary_markup_yields_trimmed_lines(parts):
    lines = extract_main_text("<main>" + "".join(parts)).splitlines()
    assert all(line and line == " ".join(line.split()) for line in lines)


@pytest.mark.parametrize(
    "part",
    [
        "<div>",
        "<b>x</i>",
        "<a ",
        '<p a="',
        "<!--",
        "<script>",
        "<p>word</p>",
        "<li>",
        "<nav><h1>x</h1>",
    ],
)
def test_pathological_pages_take_linear_time(part):
    start_time = time.process_time()
    extract_main_text(part * 50_000)
    assert time.process_time() - start_time < 20


def test_extract_text_preserves_edge_case_rows(spark):
    page = "<article>" + "<p>long page</p>" * 20_000
    rows = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", page),
        *[(3, "u", "<main>a")] * 2,
    ]
    pages = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).selectExpr("*", "'junk' AS text")
    long_text = "\n".join(["long page"] * 20_000)
    assert to_row_counts(extract_text(pages)) == {
        (1, "u", ""): 1,
        (2, None, ""): 1,
        (None, "u", long_text): 1,
        (3, "u", "a"): 2,
    }


def test_page_texts_query_matches_article_content(spark, large_data_dir):
    expected = Counter()
    for row in read_parquet_rows(large_data_dir, "pages"):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        expected[row["page_id"], row["url"], text, len(text)] += 1
    assert to_row_counts(queries.page_texts(spark, large_data_dir)) == expected
