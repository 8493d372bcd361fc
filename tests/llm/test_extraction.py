"""Test wrapper inference and main-text extraction on synthetic pages."""

import html
import random
import re
from collections import Counter

import pytest

from tarnhouse.llm import extraction, queries
from tarnhouse.llm.corpus import read_table
from tarnhouse.llm.html_tokens import parse
from tarnhouse.llm.main_text import extract_article_text
from tarnhouse.llm.wrappers import Term
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    collect_column_by_key,
    generate_text,
    with_conflicting_columns,
)
from tests.support import row_counts

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"

TEMPLATES = {
    "semantic": """<head><title>{noise}</title></head><header><h1>Site</h1></header>
        <nav>{links}</nav>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad-slot">{noise}</div>
        <form>{noise}</form></article><section id="comments">{replies}</section></main>
        <aside>{noise}</aside><footer>{noise}</footer>""",
    "named": """<div class="page has-sidebar"><div class="top-menu">{links}</div>
        <div class="post post-{no}"><h1>{title}</h1><div class="entry">{body}</div></div>
        <div class="comment-list">{replies}</div><div id="sidebar"><p>{noise}</p></div></div>""",
    "nameless": """<div><ul>{links}</ul></div><div><p>{notice}</p></div>
        <div><h1>{title}</h1>{body}<div>Tell a friend</div><ul>{links}</ul></div>
        <div>{replies}</div><div>Page {no}</div>""",
    "table": """<table><tr><td><ul>{links}</ul><td><h1>{title}</h1>{body}
        <tr><td>{notice}</table>""",
    "wrapped": """<form id="page"><div class="layout sidebar-left">
        <div class="sidebar">{links}</div>
        <div class="story"><h1>{title}</h1>{body}</div></div></form>""",
}


def build_wrapper(*pages: str) -> Term:
    first, *others = (Term.of_page(parse(page)) for page in pages)
    for other in others:
        first.generalise(Term.from_json(other.to_json()))
    return first


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>a</h1><p>x</p>", "<h1>a</h1><p>y</p>"], "<h1>#literal</><p>#slot</>"),
        (["<h1>a</h1><p>x</p>", "<p>x</p>"], "(<h1>#literal</>)?<p>#literal</>"),
        (["<ul><li>a</ul>", "<ul><li>b<li>c</ul>"], "<ul>(<li>#slot</>)+</>"),
        (["<dt>a<dd>b<dt>c<dd>d", ""], "((<dt>#slot</>)?(<dd>#slot</>)?)*"),
    ],
)
def test_mismatches_generalise_to_slots_optionals_and_repeats(pages, expression):
    assert (
        str(build_wrapper(*pages))
        == str(build_wrapper(*pages[::-1]))
        == f"<page>{expression}</>"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p>a &amp;amp; &#x41;&lt;p&gt;\n\t b<b>c</b><br>d", "a &amp; A<p> bc d"),
        (
            '<script>x="</p>"</script><!-- <p>no --><P title="a>b">1 < 2<p>3</i></div>',
            "1 < 2\n3",
        ),
        (
            "<article><h1>T</h1><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>",
            "T\na\nb\nc\nd",
        ),
        ("plain text<script>never ends", "plain text"),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(6),
)
def test_extracts_text_from_malformed_html(page, text):
    assert extract_article_text(parse(page), build_wrapper(page)) == text


def test_extracts_articles_from_all_templates(frame):
    rng, pages, expected = random.Random(1), [], {}
    for host, template in list(TEMPLATES.items()) * 12:
        page_id, title = len(pages), generate_text(rng, 4)
        blocks = [
            generate_text(rng, 2 if page_id < 5 else 40)
            for _ in range(rng.randint(1, 4))
        ]
        page = template.format(
            no=page_id,
            title=title,
            body="".join(f"<p>{block}</p>" for block in blocks),
            noise=generate_text(rng, 30),
            notice="We use cookies to count visits. " * 40,
            links="".join(
                f"<li><a href=x>{generate_text(rng, 9)}</a>" for _ in range(20)
            ),
            replies="".join(
                f"<div><p>{generate_text(rng, 25)}</p></div>"
                for _ in range(page_id % 9)
            ),
        )
        pages.append((page_id, f"https://{host}.example.org/{page_id}", page))
        expected[page_id] = "\n".join([title, *blocks])
    pages_df = frame(pages, PAGES_SCHEMA).repartition(5)
    wrappers = extraction.infer_wrappers(pages_df)
    assert set(collect_column_by_key(wrappers, "n_pages", "host").values()) == {12}
    assert (
        collect_column_by_key(
            extraction.extract_main_text(pages_df, wrappers), "text", "page_id"
        )
        == expected
    )


@pytest.mark.parametrize(("order", "tasks"), [(1, 1), (-1, 1), (1, 5)])
def test_learns_second_template_despite_page_specific_ids_and_classes(
    frame, order, tasks
):
    rng, pages, expected = random.Random(2), [], {}

    def generate_slug() -> str:
        return generate_text(rng, 5).replace(" ", "-")

    for page_id in range(260):
        blocks = [generate_text(rng, size) for size in (4, 30) * 5]
        body = "".join(
            f'<h2 id="{generate_slug()}">{heading}</h2><p>{text}</p>'
            for heading, text in zip(blocks[::2], blocks[1::2])
        )
        old_layout = f'<div class="entry">{body}</div>'
        new_layout = f"""<div class="box {generate_slug()}"><p>{generate_text(rng, 20)}</p></div>
            <div class="box tag-{generate_slug()}">{body}<div id="{generate_slug()}">Tell a friend</div>
            <div id="promo-{generate_slug()}">{generate_text(rng, 9)}</div></div>"""
        pages.append(
            (
                page_id,
                f"https://example.org/{page_id}",
                old_layout if page_id < 120 else new_layout,
            )
        )
        expected[page_id] = "\n".join(blocks)
    assert (
        len(list(build_wrapper(*(page for *_, page in pages[:120])).descendants()))
        > 1000
    )

    pages_df = frame(pages[::order], PAGES_SCHEMA).coalesce(1).repartition(tasks)
    wrappers = extraction.infer_wrappers(pages_df)
    assert (
        collect_column_by_key(
            extraction.extract_main_text(pages_df, wrappers), "text", "page_id"
        )
        == expected
    )
    [(_, n_pages, wrapper)] = wrappers.collect()
    assert n_pages == len(pages)
    assert len(list(Term.from_json(wrapper).descendants())) < 50


def test_aligns_all_pages_of_large_template(frame):
    rng = random.Random(3)
    class_names = [generate_text(rng, 5).replace(" ", "-") for _ in range(600)]
    template = "".join(f'<div class="{name}">Fixed text</div>' for name in class_names)
    texts = {page_id: generate_text(rng, 30) for page_id in range(8)}
    pages = [
        (page_id, "//a", f"<article><p>{text}</p>{template}")
        for page_id, text in texts.items()
    ]
    assert (
        collect_column_by_key(
            extraction.extract_main_text(frame(pages, PAGES_SCHEMA)), "text", "page_id"
        )
        == texts
    )


def test_handles_edge_case_pages(frame):
    long_page = "<p>word 📦</p>" * 30_000
    duplicate_page = "<article><h1>Same</h1><p>text</p></article>"
    pages = [
        (1, None, "<p>no url"),
        (None, "//a", None),
        (2, "junk", ""),
        (3, "//a/b", long_page),
    ]
    pages += [(4, "http://b", duplicate_page)] * 6
    pages_df = with_conflicting_columns(frame(pages, PAGES_SCHEMA), "text", "wrapper")
    result = extraction.extract_main_text(pages_df)
    texts = [(1, "no url"), (None, ""), (2, ""), (3, "\n".join(["word 📦"] * 30_000))]
    texts += [(4, "Same\ntext")] * 6
    expected = Counter((page_id, text, len(text)) for page_id, text in texts)
    assert row_counts(result.select("page_id", "text", "n_chars")) == expected
    assert {*CONFLICTING_COLUMN_NAMES, "wrapper"} < set(result.columns)
    assert extraction.extract_main_text(frame([], PAGES_SCHEMA)).collect() == []


def test_query_returns_article_text_blocks(spark, data_dir):
    expected = {}
    for page in read_table(spark, data_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        expected[page.page_id] = "\n".join(filter(None, blocks))
    assert (
        collect_column_by_key(
            queries.page_main_text(spark, data_dir), "text", "page_id"
        )
        == expected
    )
