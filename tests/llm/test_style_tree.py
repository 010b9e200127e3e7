import html
import re
from collections import Counter

import pytest

from runclock.llm import queries
from runclock.llm.dom import Page
from runclock.llm.style_tree import PruningConfig, extract_main_text
from runclock.sources.tables import create_literal_table
from tests.compare import as_dict
from tests.llm.corpus import prose, make_sentence, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic site templates. Only the last two have markup that distinguishes content from boilerplate.
TEMPLATES = {
    "classes": '<div class="k1">{fixed}</div><div class="k2"><div class="a">{links}</div>'
    '<div class="b"><h1>{title}</h1><p>{one}</p><div class="c">Tell your friends!</div>'
    '<p>{two}</p></div></div><div class="z">Made in {n} seconds</div>',
    "bare": "<div>{fixed}</div><div>{links}</div><div><h1>{title}</h1><p>{one}<p>{two}</div>"
    "<div>All rights reserved</div>",
    "tables": "<table><tr><td>{fixed}<tr><td>{links}<td><h1>{title}</h1>{one}<br>{two}</table>",
    "parts": '<h1>{title}</h1><div class="p"><p>{one}</p></div><div class="q">{fixed}</div>'
    '<div class="p"><p>{two}</p></div>',
    "discussed": '<div class="c1">{fixed}</div><div class="c2 post-{n}"><h1>{title}</h1><p>{one}'
    '<p>{two}</div><div class="c3">{thread}</div>',
    "headed": '<div class="c1"><h1>{title}</h1></div><div class="c2"><p>{one}</div>'
    '<ol><li>{two}</ol><div class="c3">{short}</div>',
    "divs": "<div>{short}</div><div><h1>{title}</h1><div>{one}</div><div>{two}</div></div>",
    "semantic": "<header><h1>Site</h1><nav>{links}</nav></header><main><article><header>"
    '<h1>{title}</h1></header><p>{one}</p><div class="ad-slot">{short}</div><ul><li>{two}</ul>'
    '</article><section id="comments"><article>{other}</article></section></main>'
    "<aside>{other}</aside>",
    "wrapped": '<form><div class="content-sidebar"><div class="post"><h1>{title}</h1><div><p>{one}'
    '</p><p>{two}</p></div></div><div class="sidebar">{short}</div></div>'
    "<button>Go</button></form>",
}


def _generate_site_pages(name: str, count: int) -> list[tuple[str, str, str]]:
    pages = []
    for n in range(count):
        content = {
            "title": make_sentence(n, 4),
            "one": prose(n + 1, 6),
            "two": prose(n + 50, 2),
        }
        links = "".join(
            f'<a href="/{k}">{make_sentence(900 + n + k)}</a> ' for k in range(4)
        )
        boilerplate = {
            "fixed": prose(99, 20),
            "other": prose(n + 200, 15),
            "short": make_sentence(n + 500),
        }
        boilerplate["thread"] = "".join(
            f"<div><p>{prose(300 + 20 * n + k, 2)}</div>" for k in range(12)
        )
        page = TEMPLATES[name].format(n=n, links=links, **content, **boilerplate)
        pages.append(
            (f"https://{name}{count}.example/{n}", page, " ".join(content.values()))
        )
    return pages


def _extract(spark, pages, config=PruningConfig()) -> dict[str, str]:
    rows = [(n, url, page) for n, (url, page, _) in enumerate(pages)]
    return as_dict(
        extract_main_text(create_literal_table(spark, rows, PAGES_SCHEMA), config),
        "url",
        "text",
    )


def test_entropy_removes_boilerplate_without_markup_hints(spark):
    pages = [
        page for name in list(TEMPLATES)[:-2] for page in _generate_site_pages(name, 5)
    ]
    texts = _extract(spark, pages, PruningConfig(use_markup=False))
    assert texts == {url: text for url, _, text in pages}


def test_markup_hints_handle_comments_ads_and_single_page_sites(spark):
    pages = [page for name in TEMPLATES for page in _generate_site_pages(name, 4)]
    pages += _generate_site_pages("semantic", 1) + _generate_site_pages("wrapped", 1)
    assert _extract(spark, pages) == {url: text for url, _, text in pages}


def test_keeps_sibling_content_and_removes_comment_thread(spark):
    def render_blocks(template: str, texts: list[str]) -> str:
        return "".join(map(template.format, texts))

    div_template = '<div class="text"><p>{}</p></div>'
    # Per site: (lead block template, body block template, sentence count of each body block).
    sites = [
        ("<p>{}</p>", "<p>{}</p>", [9]),
        ("<p>{}</p>", "<p>{}</p>", [1]),
        ("<p>{}</p>", "{}", [9]),
        ("<p>{}</p>", "<section><p>{}</p></section>", [2] * 4),
        ("<p>{}</p>", div_template, [15] * 4),
        (div_template, div_template, [2] * 4),
    ]
    pages = []
    for site, (lead_template, body_template, lengths) in enumerate(sites):
        for n in range(4):
            title = make_sentence(n, 4)
            lead = [prose(10 + n, 10), prose(20 + n, 10)]
            body = [prose(100 + 10 * n + k, length) for k, length in enumerate(lengths)]
            comments = render_blocks(
                "<div><p>{}</div>", [prose(300 + 10 * n + k, 2) for k in range(6)]
            )
            page = (
                f'<div class="lead"><h1>{title}</h1>{render_blocks(lead_template, lead)}</div>'
                f'<div class="more">{render_blocks(body_template, body)}</div>'
                f'<div class="c"><h2>{n + 6} voices</h2><div class="d">{comments}</div></div>'
            )
            pages.append(
                (f"https://s{site}.example/{n}", page, " ".join([title, *lead, *body]))
            )
    assert _extract(spark, pages) == {url: text for url, _, text in pages}


def test_extracts_article_text_from_sample_pages(spark, sample_tables):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = queries.read_corpus_table(spark, sample_tables, "pages").collect()
    expected = {
        (page.page_id, page.url, extract_article_text(page.html)) for page in pages
    }
    actual = queries.page_texts(spark, sample_tables).collect()
    assert set(map(tuple, actual)) == {(*row, len(row[2])) for row in expected}


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>un<b>broken</b> &amp;lt; &#233;\n x<BR/>y", ["unbroken &lt; é x", "y"]),
        ('<script>"</p>"</script><a title="a>b" href=x>1 < 2</a><!-- <p>no', ["1 < 2"]),
        ("<b><p>one</b> block</p></p></div>two", ["one block", "two"]),
        ("<title>t</title><style>p{}</style>text<p class='cut", ["text"]),
    ],
)
def test_parses_malformed_html(markup, blocks):
    assert [block.text for block in Page(markup).blocks] == blocks


def test_edge_case_rows(spark):
    long_text = prose(1, 10_000)
    duplicate = (3, "http://copies.example/a", "<div><p>Same text</p></div>")
    rows = [
        (1, None, None),
        (2, "", ""),
        duplicate,
        duplicate,
        (4, "HTTP://me@Copies.example:80", duplicate[2]),
    ]
    rows += [
        (None, "http://[", "bare"),
        (5, "deep.example", f"{'<div>' * 5000}{long_text}"),
    ]
    actual = extract_main_text(
        with_conflicting_columns(create_literal_table(spark, rows, PAGES_SCHEMA))
    )
    assert Counter((row.page_id, row.text) for row in actual.collect()) == Counter(
        [(1, ""), (2, ""), (3, "Same text"), (3, "Same text"), (4, "Same text")]
        + [(None, "bare"), (5, long_text)]
    )


def test_empty_table(spark):
    assert extract_main_text(create_literal_table(spark, [], PAGES_SCHEMA)).isEmpty()
