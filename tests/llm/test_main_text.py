"""Tests for main text extraction. The HTML pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import queries
from reelmart.llm.main_text import (
    extract_main_text,
    extract_article_text,
    smooth,
    upper_cluster_mask,
)
from tests.llm.corpus import get_executed_plan, prose, with_conflicting_columns
from tests.support import as_dict, collect_rows

BLOCKS = ["A headline", prose(1, 60), "So.", prose(2, 80), "The end."]
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
STORY = f"<h1>{BLOCKS[0]}</h1>{PARAGRAPHS}"
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 2)}</a>' for n in range(8))
    + "</ul>"
)
READER_COMMENTS = "".join(
    f"<div><b>Reader {n}</b><p>{prose(n, 90)}</p></div>" for n in range(5)
)
NOTICE = f"<p>{prose(7, 25)}</p>"
FORM = f"<form><label>{prose(8, 20)}</label><input><button>Send</button></form>"
HTML_FRAGMENTS = "<p> </p> <div> </div> <td> <li> <form> <h1> <article> <nav> <![ <a </ & > x".split()

LAYOUTS = {
    "semantic": f"""<header>{NOTICE}</header><nav>{LINKS}</nav><main><article>{STORY}
        <aside>{NOTICE}</aside>{FORM}<footer>{NOTICE}</footer></article>
        <section id="comments">{READER_COMMENTS}</section></main><footer>{NOTICE}</footer>""",
    "named": f"""<div class="page has-sidebar"><div class="cookieBanner">{NOTICE}</div>
        <div class="post">{STORY}<div class="ad-slot">{NOTICE}</div></div>
        <div class="user_comments">{READER_COMMENTS}</div><div id="sidebar">{NOTICE}</div></div>""",
    "misnamed wrapper": f'<div class="content-sidebar-wrap"><div>{STORY}</div>{LINKS}</div>',
    "nameless": f"""<div><div>{LINKS}</div><div>{STORY}</div><div>{LINKS}<i>Est. 1999</i></div>
        <div><b>All</b> <i>rights</i> reserved</div></div>""",
    "nameless with prose around": f"""<div>{NOTICE}<a href="#">Fine</a></div><div>{LINKS}</div>
        <div><div>{STORY}</div><div><h3>About</h3>{NOTICE}{LINKS}</div></div><div>{NOTICE}</div>""",
    "nameless comments": f"{LINKS}<div>{STORY}</div><div><h3>5 replies</h3>{READER_COMMENTS}</div>",
    "untitled comments": f"<h1>{BLOCKS[0]}</h1><div>{PARAGRAPHS}</div><div>{READER_COMMENTS}</div>",
    "comments as articles": f"<article>{STORY}</article><article><p>{prose(9, 400)}</p></article>",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<td>{LINKS}<tr><td>Imprint</table>",
    "all in a form": f"<form><div>{LINKS}</div><div>{STORY}</div></form>",
    "headline apart": f"<div>{LINKS}</div><h1>{BLOCKS[0]}</h1><div>{PARAGRAPHS}</div>{LINKS}",
    "headline in a header": f"""<div id="header"><h1>Site</h1></div><div><div class="post-header">
        <h1>{BLOCKS[0]}</h1></div>{PARAGRAPHS}</div>""",
    "in sections": f"""{LINKS}<div><h1>{BLOCKS[0]}</h1>
        {"".join(f"<div><p>{block}</p></div>" for block in BLOCKS[1:])}</div>{LINKS}""",
    "bare": STORY,
    "hidden": f'<div>{STORY}<p hidden>no</p><div style="display: none">{READER_COMMENTS}</div></div>',
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = "<head><title>Site</title><style>p{}</style><script>a = '<p>no</p>'</script></head>"
    assert (
        extract_article_text(f"<html>{head}<body>{LAYOUTS[layout]}").split("\n")
        == BLOCKS
    )


LEAD = prose(10, 65)
BODY = [prose(n, 40) for n in range(100, 180)]
OPENING = f"<h1>{BLOCKS[0]}</h1><div><p>{LEAD}</p></div>"
TOC_ENTRIES = "".join(f'<p><a href="#{n}">{prose(n, 3)}</a></p>' for n in range(3))
TABLE_OF_CONTENTS = f"<div><h2>Contents</h2>{TOC_ENTRIES}</div>"

# Articles split across containers, as (page template, tag that wraps each body paragraph).
SPLIT_LAYOUTS = {
    "sections": (
        f"<main><section>{OPENING}</section><section>%s</section></main>{NOTICE}",
        "div",
    ),
    "bare sections": (f"<section>{OPENING}</section>%s", "section"),
    "wrapped opening": (
        f"{LINKS}<div><div><div>{OPENING}</div></div>%s</div>{NOTICE}",
        "div",
    ),
    "contents": (
        f"<div>{OPENING}{TABLE_OF_CONTENTS}%s<div>{LINKS}</div><div>Imprint</div></div>",
        "div",
    ),
    "contents in the opening": (
        f"<div><div>{OPENING}{TABLE_OF_CONTENTS}</div>%s</div>",
        "div",
    ),
    "comments": (
        f"<div><div>{OPENING}</div>%s<div>{READER_COMMENTS}</div><aside>{NOTICE}",
        "div",
    ),
}


@pytest.mark.parametrize("paragraphs", [1, len(BODY)])
@pytest.mark.parametrize("layout", SPLIT_LAYOUTS)
def test_extracts_full_article_split_across_containers(layout, paragraphs):
    (template, tag), body = SPLIT_LAYOUTS[layout], BODY[:paragraphs]
    body_html = "".join(f"<{tag}><p>{text}</p></{tag}>" for text in body)
    assert extract_article_text(template % body_html).split("\n") == [
        BLOCKS[0],
        LEAD,
        *body,
    ]


def test_preserves_short_list_items_in_article():
    items = [str(n) for n in range(20)]
    list_html = f"<div><ul>{''.join(f'<li>{item}</li>' for item in items)}</ul></div>"
    page = (
        f"<div>{OPENING}{list_html}<div><p>{' '.join(BODY)}</p></div>{list_html}</div>"
    )
    assert extract_article_text(page).split("\n") == [
        BLOCKS[0],
        LEAD,
        *items,
        " ".join(BODY),
        *items,
    ]


def test_long_table_of_contents_does_not_split_article_without_headline():
    page = f"<div><p>{LEAD}<p>{LEAD}</div><div>{LINKS * 20}</div><div><p>{'<p>'.join(BODY)}</div>"
    assert extract_article_text(page).split("\n") == [LEAD, LEAD, *BODY]


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<p> A&amp;B\n <b>bo</b>ld&nbsp;&#x1F3AC;<!-- no --><br>next <a href=x>link</a> too"
    page += "<p>&lt;p&gt;"
    assert extract_article_text(page) == "A&B bold 🎬\nnext link too\n<p>"


def test_smoothing_and_clustering():
    assert smooth(np.full(3, 5.0), sigma=2) == pytest.approx([5, 5, 5])
    assert 0 < smooth(np.array([9.0, 0, 9]), sigma=1)[1] < 9
    assert upper_cluster_mask(np.array([0, 0.5, 4, 5, 3.5])).tolist() == [
        False,
        False,
        True,
        True,
        True,
    ]
    assert upper_cluster_mask(np.array([4, 5, 3.5])).all()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(extract_article_text("".join(fragments)).splitlines())


def test_extracts_sample_articles_without_shuffle(spark, small_dir):
    def get_expected(page: str) -> str:
        content = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", content)
        )
        return "\n".join(filter(None, blocks))

    pages = as_dict(queries.read_table(spark, small_dir, "pages"), "page_id", "html")
    df = queries.extract_page_texts(spark, small_dir)
    assert as_dict(df, "page_id", "text") == {
        n: get_expected(page) for n, page in pages.items()
    }
    assert "Exchange" not in get_executed_plan(df)


def test_handles_edge_case_pages(spark):
    nested_html = "<div>" * 20_000 + "deep"
    long_html = f"<p>{prose(1, 10)}" * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", f"<nav>{LINKS}"),
        *[(4, "u", nested_html)] * 2,
    ]
    schema = "page_id long, url string, html string"
    df = with_conflicting_columns(
        spark.createDataFrame([*rows, (None, "u", long_html)], schema)
    )
    result_df = extract_main_text(df.selectExpr("*", "1 AS text", "2 AS n_chars"))
    lengths = [0, 0, 0, 4, 4, 20_000 * (len(prose(1, 10)) + 1) - 1]
    assert [(len(text), n) for *_, text, n in collect_rows(result_df)] == [
        *zip(lengths, lengths)
    ]
