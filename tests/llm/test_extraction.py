"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import re
from itertools import product

from tests.comparing import assert_rows, get_physical_plan
from tierflow.llm import queries
from tierflow.llm.extraction import extract_main_text

PAGES_SCHEMA = "page_id long, url string, html string, text string"
PROSE = (
    "It was the first of the days on which the river had been seen to rise, and they were not sure of it. "
    * 3
)
PROSE, OTHER = PROSE.strip(), PROSE.strip().replace("river", "price")
KEYWORDS = "cheap shoes boots sandals trainers slippers heels loafers wellingtons clogs brogues"
LINKS = "<div><a href=/>Home</a> <a href=/a>About</a></div>"

CASES = [
    # Without semantic markup, extraction relies only on the block classification rules.
    (
        f"{LINKS}<div>Log in</div><div><h2>Title</h2><p>{PROSE}<p>Yes.<p>{PROSE}<p>End.</div><div>Imprint</div>{LINKS}",
        ["Title", PROSE, "Yes.", PROSE, "End."],
    ),
    (
        f"<p>{PROSE}</p>{LINKS}<p>Between links</p>{LINKS}<p>{KEYWORDS}</p><p>© The river and the sea</p>",
        [PROSE],
    ),
    (f"<div><p>{PROSE}</p><ul><li>one<li>two</ul></div>{LINKS}", [PROSE, "one", "two"]),
    (
        f"<div><h1>T</h1><p>{PROSE}<p>{KEYWORDS}</div><div><p>{OTHER}</div>",
        ["T", PROSE, KEYWORDS],
    ),
    (
        f"<div><h1>T</h1><p>{PROSE}</div><div><h1>U</h1><p>{OTHER}</div>",
        ["T", PROSE, "U", OTHER],
    ),
    (f"{LINKS}<div><h1>T</h1><p>Brief.</div><div>Imprint</div>", ["T", "Brief."]),
    (f"<p>{PROSE}</p><div>{KEYWORDS}</div><p>{OTHER}</p>", [PROSE, OTHER]),
    # Boilerplate is removed even if it looks like prose.
    (
        f"<header>{OTHER}</header><div id=cookieNotice>{OTHER}</div><p>{PROSE}<aside><article>{OTHER}",
        [PROSE],
    ),
    (
        f"<p>{OTHER}<article><header><h1>T</h1></header><p>{KEYWORDS}<div class=ad>Buy</div><p>Bye.{LINKS}"
        f"<section class=comments><p>{OTHER}</section><form><p>Your name<input></form></article>",
        ["T", KEYWORDS, "Bye."],
    ),
    (
        f"<form><div class='with-sidebar'><main><p>{PROSE}</main><div class=sidebar>{OTHER}</div></div></form>",
        [PROSE],
    ),
    (
        f"<article class='post tag-social has-comments'><h2>T</h2><p>{PROSE}</article>",
        ["T", PROSE],
    ),
    (
        f"<p>{PROSE}<div>We use cookies so that you can have the best of this site, as it is in the policy.",
        [PROSE],
    ),
    # Headings that would normally mark a comment section are article content here.
    (
        f"<article><p>{PROSE}<h2>Comments</h2><p>Kim wrote:<p>{OTHER}",
        [PROSE, "Comments", "Kim wrote:", OTHER],
    ),
    (f"<article><h1>T</h1><h4>Related</h4><div><p>{PROSE}", ["T", "Related", PROSE]),
    # Entity decoding, whitespace and malformed markup.
    (
        "<article><p> a&amp;lt;b &#233;&eacute;\n\t<b>c</i>d<br>e<br> <br>f<script>'</p>x'</script><!-- <p>y -->g",
        ["a&lt;b éé cd e", "fg"],
    ),
    (
        "<article><p>1 < 2<p hidden>no<p style='display: none'>no<p><![odd]>&nbsp;<p>AT&T",
        ["1 < 2", "AT&T"],
    ),
    ("<article><p>cut off <a href='/x", ["cut off"]),
    ("<div>" * 20_000 + PROSE, [PROSE]),
    (f"<p>{PROSE}" * 5000, [PROSE] * 5000),
    (f"<title>Only furniture</title><nav>{LINKS}</nav>", []),
    ("", []),
    (None, []),
]

# Pages are also generated from every combination of layout, body and appendix below, with no CSS class hints.
HEADLINE = "The river rises again"
LAYOUTS = [
    "{menu}<article><h1>{title}</h1>{body}</article>{appendix}",
    "{menu}<article><h1><a href=/t>{title}</a></h1>{body}{appendix}</article><article><h2>More</h2><p>{other}",
    "{menu}<article><h2>{title}</h2>{body}<article><p>{other}</article></article>{appendix}",
    "<header><h1>Site</h1></header><main><header><h1>{title}</h1></header>{body}{appendix}</main>",
    "<div><h1>Site</h1><p>{other}</div>{menu}<div><h1>{title}</h1>{body}</div>{appendix}<div>Imprint</div>",
    "<div><p>{other}</div><div><h2>{title}</h2><div>{body}</div>{appendix}</div>{menu}",
    "<table><tr><td>{menu}<td><h1>{title}</h1>{body}{appendix}<td><p>{other}</table>",
]
BODIES = {
    f"<p>{PROSE}</p><p>Yes.</p>": [PROSE, "Yes."],
    f"<p>{PROSE}</p><table><tr><th>Day<td>3 m</table>": [PROSE, "Day", "3 m"],
    f"<blockquote><p>Oh.</blockquote><p>{PROSE}</p><ul><li>a<ol><li>b</ol></ul>": [
        "Oh.",
        PROSE,
        "a",
        "b",
    ],
    f"<p>{PROSE} <a href=/x>{KEYWORDS}</a></p>": [f"{PROSE} {KEYWORDS}"],
}
APPENDICES = [
    "",
    "<h3>9 Comments</h3>" + f"<div><b>kim</b><p>{OTHER}</p></div>" * 9,
    "<div><h3>Kommentare (9)</h3>" + f"<p>{OTHER}</p>" * 9 + "</div>",
    f"<div><div>kim says:</div><p>{OTHER}</p></div>" * 9,
]


def test_extracts_only_article_text_from_every_layout(frame):
    pages, expected = [], []
    for page_id, (layout, body, appendix) in enumerate(
        product(LAYOUTS, BODIES, APPENDICES)
    ):
        page = layout.format(
            menu=LINKS, title=HEADLINE, body=body, appendix=appendix, other=OTHER
        )
        pages.append((page_id, layout, f"<title>{HEADLINE} | Site</title>{page}", None))
        expected.append((page_id, layout, "\n".join([HEADLINE, *BODIES[body]])))
    assert_rows(extract_main_text(frame(pages, PAGES_SCHEMA)), expected)


def test_extracts_expected_text_without_shuffle(frame):
    actual = extract_main_text(
        frame(
            [(page_id, None, page, "extra") for page_id, (page, _) in enumerate(CASES)],
            PAGES_SCHEMA,
        )
    )
    assert [row.text.splitlines() for row in actual.orderBy("page_id").collect()] == [
        lines for _, lines in CASES
    ]
    assert "Exchange" not in get_physical_plan(actual)


def test_handles_null_ids_duplicates_and_empty_input(frame):
    assert_rows(
        extract_main_text(frame([(None, "u", PROSE, None)] * 2, PAGES_SCHEMA)),
        [(None, "u", PROSE)] * 2,
    )
    assert_rows(extract_main_text(frame([], PAGES_SCHEMA)), [])


def test_extracts_full_articles_from_sample_pages(spark, medium_archive):
    expected = []
    for page in queries.read_table(spark, medium_archive, "pages").collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        lines = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        text = "\n".join(filter(None, lines))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows(queries.main_texts(spark, medium_archive), expected)
