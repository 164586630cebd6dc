"""Article extraction tests across page layouts. All sites and user comments are synthetic."""

import random

import pytest

from earshot.llm import queries
from earshot.llm.main_text import extract_main_text
from earshot.llm.wrappers import Pattern, induce_wrapper
from tests.llm.made_up import assert_rows, generate_text, write_tables

LAYOUTS = {
    "semantic tags": (
        "<header><h1>My site</h1><nav>{menu}</nav></header><div class=cookie>{notice}</div><main>"
        "<article>{headline}{body}</article><section class=comments>{comments}</section></main>"
        "<aside>{side}</aside><footer>{line}</footer>"
    ),
    "named boxes": (
        "<div id=top><div class=logo>My site</div>{menu}</div><div id=wrap><div id=content>"
        "{headline}{body}</div><div id=right>{side}</div></div><div id=talk>{comments}</div>"
    ),
    "numbered boxes": (
        "<div class=x1>{menu}</div><div class=x2><p>{notice}</div><div class=x3>{headline}{body}"
        "</div><div class=x4>{side}</div><div class=x5>{comments}</div><div class=x6>{line}</div>"
    ),
    "nameless boxes": (
        "<div>{menu}</div>{sometimes}<div><p>{notice}</div><div>{headline}{body}</div>"
        "<div>{side}</div><div>{comments}</div><div>{line}</div>"
    ),
    "site name as first heading": (
        "<div><h1>My site</h1>{menu}</div><div><h2>{title}</h2>{body}</div><div>{line}</div>"
    ),
    "table": (
        "<table><tr><td colspan=2>My site<tr><td>{menu}<td>{headline}{body}</td><td>{side}</td>"
        "<tr><td>{line}</table>"
    ),
    "no container": "<div>{menu}</div>{headline}{body}<div class=last>{line}</div>",
    "boxes as paragraphs": "<div>{menu}</div><div>{headline}{boxes}</div><div>{side}</div>",
    "split by an advert": (
        "<div class=c>{headline}<div class=part>{first}</div><div class=ad>{line}</div>"
        "<div class=part>{rest}</div></div><div class=s>{side}</div>"
    ),
    "headline before the article": "<main>{headline}<article>{body}</article></main>",
    "headline in a header": (
        "<div class=post><div class=entry-header>{headline}</div><div class=text>{body}</div></div>"
    ),
    "teasers as articles": (
        "<div>{headline}{body}</div><div><article><h2><a href=/>More</a></h2><p>{line}</article>"
    ),
    "comments as articles": "<div>{headline}{body}</div><section>{posts}</section>",
    "comments in the article": "<article>{headline}{body}<section>{comments}</section></article>",
    "comments after the paragraphs": "<div>{menu}</div><div>{headline}{body}{comments}</div>",
    "names in camel case": (
        "<article>{headline}{first}<div class=adBox>{line}</div>{rest}"
        "<div id=userComments>{posts}</div></article>"
    ),
}


def make_site(layout, n_pages):
    """Yield (html, article) pairs for the given layout."""
    rng = random.Random(layout)

    def random_text(min_words, max_words):
        return generate_text(rng.random(), rng.randint(min_words, max_words))

    for n in range(n_pages):
        title, paragraphs = random_text(4, 9), [
            random_text(20, 90) for _ in range(rng.randint(1, 7))
        ]
        comments = [
            f"<b>{random_text(1, 2)}</b><p>{random_text(5, 70)}</p>"
            for _ in range(rng.randint(2, 6))
        ]
        html_paragraphs = [f"<p>{paragraph}</p>" for paragraph in paragraphs]
        page = layout.format(
            title=title,
            headline=f"<h1>{title}</h1>",
            body="".join(html_paragraphs),
            first=html_paragraphs[0],
            rest="".join(html_paragraphs[1:]),
            boxes="".join(f"<div>{paragraph}</div>" for paragraph in paragraphs),
            menu="<ul>"
            + f"<li><a href=/>{random_text(1, 2)}</a>" * rng.randint(3, 8)
            + "</ul>",
            notice=generate_text("notice", 30),
            comments="<h3>Comments</h3>"
            + "".join(f"<div>{comment}</div>" for comment in comments),
            posts="".join(f"<article>{comment}</article>" for comment in comments),
            side=f"<h3>More</h3><p>{random_text(10, 30)}</p>",
            line=random_text(4, 10),
            sometimes=f"<div>{random_text(4, 10)}</div>" * (n % 2),
        )
        yield page, "\n".join([title, *paragraphs])


def extract_main_texts(pages):
    wrapper = induce_wrapper(map(Pattern.of_page, pages))
    return [extract_main_text(Pattern.of_page(page), wrapper) for page in pages]


@pytest.mark.parametrize("n_pages", [1, 2, 30])
@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_articles_from_single_layout_site(name, n_pages):
    pages, articles = zip(*make_site(LAYOUTS[name], n_pages))
    assert extract_main_texts(pages) == list(articles)


def test_extracts_articles_from_single_and_mixed_layout_hosts(spark, tmp_path):
    cases = [
        (f"https://{host}.example.org/", page, article)
        for layout_idx, layout in enumerate(LAYOUTS.values())
        for page, article in make_site(layout, 8)
        for host in (f"site{layout_idx}", "mixed")
    ]
    data_dir = write_tables(
        tmp_path, pages=[(n, *case[:2]) for n, case in enumerate(cases)]
    )
    expected = [(n, url, text, len(text)) for n, (url, _, text) in enumerate(cases)]
    assert_rows(queries.page_texts(spark, data_dir), expected)


def test_removes_static_boilerplate_unless_articles_are_duplicates():
    pages, articles = zip(
        *make_site("<article>{headline}{body}<p class=small>Fine print</article>", 5)
    )
    assert extract_main_texts(pages) == list(articles)
    assert extract_main_texts(pages[:1] * 5) == [f"{articles[0]}\nFine print"] * 5


def test_preserves_duplicate_article_when_surrounding_text_varies():
    article = (
        f"<div><h1>Head</h1><p>{generate_text(1, 40)}<p>{generate_text(2, 40)}</div>"
    )
    pages = [f"{article}<div>{generate_text(n, 10)}</div>" for n in range(5)]
    assert (
        extract_main_texts(pages)
        == [f"Head\n{generate_text(1, 40)}\n{generate_text(2, 40)}"] * 5
    )


def test_only_divs_with_matching_structure_form_a_repetition():
    page = Pattern.of_page("<div><h1>a</h1></div><div><p>b</div><div><p>c</div>")
    assert (
        str(page) == "<body><div><h1>#text</h1></div>(<div><p>#text</p></div>)+</body>"
    )
