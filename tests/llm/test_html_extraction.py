"""HTML extraction tests. All pages defined here, including the malformed ones, are synthetic."""

import html
import random
import re

import pytest

from earshot.llm import html_extraction, markup, queries
from earshot.llm.main_text import extract_main_text
from earshot.llm.wrappers import Pattern, induce_wrapper
from tests.llm.made_up import assert_rows, generate_text, read_rows, write_tables

SINGLE_PAGE_CASES = [
    (None, ""),
    ("", ""),
    ("just  text", "just text"),
    (
        "<p>a &amp;lt; b&#33;&nbsp; <b>bo</b>ld<p>1 < 2<br>next",
        "a &lt; b! bold\n1 < 2\nnext",
    ),
    (
        "<title>t</title><script>'</p>'</script><P title='a>b'>x<!-- <p>no -->y</P><style>p",
        "xy",
    ),
    ("<nav><p>menu</nav><article></article><footer>a long footer</footer>", ""),
    (
        "<header><h1>Site</h1></header><div class='has-sidebar'><article><header><h1>Head</h1>By"
        "</header><p>Body text<span hidden>no</span><div class='ad-slot'>Buy</div>"
        "<ul><li>a<li>b</ul><form>Sign up</form></article><aside>Side</aside></div>"
        "<section id='comments'><article><p>Nice</article></section>",
        "Head\nBody text\na\nb",
    ),
    (
        "<div><div class=a><h1>Head</h1></div><div class=b>The story<br><br>goes on and on</div>"
        "<h3>Said</h3><div class=c><p>First!</div></div>",
        "Head\nThe story\ngoes on and on",
    ),
    ("<div class=with-sidebar><p>All there is</p></div>", "All there is"),
    ("<form><h1>In a form</h1><p>stays</p></form>", "In a form\nstays"),
    ("<div>" * 5000 + "deep" + "</i></div>" * 9000, "deep"),
    ("<p>&#" + "9" * 5000 + ";", "\ufffd"),
    ("<article>" + "<h2>a</h2><p>b" * 10_000, "\n".join("ab" * 10_000)),
]


def make_site_without_semantic_markup(n_pages):
    """Yield (html, article) pairs with no semantic tags or classes.

    The boilerplate notice is longer than the first article.
    """
    for n in range(n_pages):
        blocks = [generate_text(f"{n}.{k}", 3 + 20 * n) for k in range(1 + n % 4)]
        menu = "".join(f"<a href=/{k}>{generate_text(k + n, 2)}</a> " for k in range(9))
        teaser = f"<div class=t>{generate_text(f'teaser{n}', 12)}</div>" * (n % 2 == 0)
        body = (
            "".join(f"<p>{block}" for block in blocks) + "<div>Tell your friends</div>"
        )
        notice = f"<div class=z><p>{generate_text('notice', 80)}</div>"
        page = f"<div class=m>{menu}</div>{teaser}<div class=c>{body}</div>{notice}"
        yield page, "\n".join(blocks)


def test_extracts_article_text_from_sample(spark, sample):
    expected = []
    for page_id, url, page in read_rows(sample, "pages", "page_id", "url", "html"):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, sample), expected)


def test_handles_empty_input(spark, tmp_path):
    assert queries.page_texts(spark, write_tables(tmp_path, pages=[])).collect() == []


def test_wrapper_finds_article_missed_by_single_page_extraction():
    site = list(make_site_without_semantic_markup(6))
    wrapper = induce_wrapper(Pattern.of_page(page) for page, _ in site)
    page, text = site[0]
    assert extract_main_text(Pattern.of_page(page), wrapper) == text
    assert extract_main_text(Pattern.of_page(page), None) != text


@pytest.mark.parametrize("order", [1, -1])
def test_mismatches_generalize_to_slots_optionals_and_repetitions(order):
    pages = [
        "<h1>Shop</h1><dl><dt>a<dd>1</dl><p>x",
        "<h1>Shop</h1><div>Sale</div><dl><dt>b<dd>2<dt>c<dd>3</dl><p>y<p>z",
    ]
    wrapper = Pattern.loads(
        induce_wrapper(map(Pattern.of_page, pages[::order])).dumps()
    )
    assert str(wrapper) == (
        "<body><h1>#text</h1>(<div>#text</div>)?<dl>(<dt>#slot</dt><dd>#slot</dd>)+</dl>"
        "(<p>#slot</p>)+</body>"
    )


def test_wrapper_preserves_all_text_of_irregular_pages():
    rng = random.Random(0)
    tags = ["p", "h2", "pre", "div"]
    pages = [[(rng.choice(tags), f"t{n}.{k}") for k in range(30)] for n in range(60)]
    sources = [
        "<article>" + "".join(f"<{tag}>{text}</{tag}>" for tag, text in page)
        for page in pages
    ]
    wrapper = induce_wrapper(map(Pattern.of_page, sources))
    n_chars = sum(len(text) for page in pages for _, text in page)
    assert sum(node.chars for node in wrapper.walk()) == n_chars
    assert not any(node.blocks for node in wrapper.walk())
    for page, source in zip(pages, sources):
        assert extract_main_text(Pattern.of_page(source), wrapper).split() == [
            text for _, text in page
        ]


def test_rare_layout_keeps_template_on_multi_layout_host(frame):
    rare_pages = list(make_site_without_semantic_markup(4))
    sources = [page for page, _ in rare_pages]
    for layout in generate_text("layouts", 40).split():
        for n in range(6):
            divs = "".join(
                f"<div class={name}>{n}</div>"
                for name in generate_text(layout, 30).split()
            )
            sources.append(f"<section class={layout}>{divs}</section>")
    pages_df = frame(
        "pages", [(n, "http://example.org/", page) for n, page in enumerate(sources)]
    )
    wrappers_df = html_extraction.infer_wrappers(pages_df)
    texts_df = html_extraction.extract_text(pages_df, wrappers_df).filter("page_id < 4")
    assert_rows(
        texts_df.select("page_id", "text"), enumerate(text for _, text in rare_pages)
    )
    assert len(list(Pattern.loads(wrappers_df.first().wrapper).walk())) > 2400


def test_wrappers_are_independent_of_partitioning(frame):
    pages_df = frame(
        "pages",
        [
            (0, "http://example.org/", page)
            for page, _ in make_site_without_semantic_markup(20)
        ],
    )
    expected, actual = (
        html_extraction.infer_wrappers(pages_df.repartition(n)).collect()
        for n in (1, 7)
    )
    assert expected == actual and len(expected) == 1


@pytest.mark.parametrize("depth", [5, 70, 5000])
def test_deep_nesting_skips_boilerplate_and_keeps_trailing_text(depth):
    inner = "<nav>Menu</nav><p>Deep</p><div class=comments><p>Nice</div><footer>Legal</footer>"
    nested_html = "<div>" * depth + inner + "</div>" * depth
    page = f"<div><article><h1>Head</h1>{nested_html}<p>After</p></article></div>"
    assert extract_main_text(Pattern.of_page(page), None) == "Head\nDeep\nAfter"


def test_handles_deep_nesting_of_all_semantic_keywords():
    class_names = sorted(markup.SEMANTIC_KEYWORDS) * 20
    nested_html = (
        "".join(f"<div class={name}>" for name in class_names)
        + "Buy"
        + "</div>" * len(class_names)
    )
    page = f"<article><h1>Head</h1>{nested_html}<p>After</p></article>"
    wrapper = Pattern.loads(induce_wrapper(map(Pattern.of_page, [page] * 2)).dumps())
    assert extract_main_text(Pattern.of_page(page), wrapper) == "Head\nAfter"
