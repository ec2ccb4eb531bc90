import html
import re
from itertools import accumulate, combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallymill.llm import queries
from tallymill.llm.html_tokens import tokenize, visible_text
from tallymill.llm.main_text import (
    TokenWeights,
    find_best_region,
    extract_main_text,
    fit_token_weights,
    extract_page_text,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, write_table

PAGE_SCHEMA = "page_id long, html string"


def table_page(seed):
    """Return the HTML and article text of a page with a long prose sidebar and no semantic tags or classes."""
    paragraphs = [
        make_text(f"{seed}/{n}", length)
        for n, length in enumerate((3, 40, 25, 2 + seed % 30))
    ]
    menu = "".join(f"<a href='/{n}'>{make_text(n, 2)}</a> " for n in range(6))
    cells = [
        menu,
        f"<h2>{paragraphs[0]}</h2><p>" + "<p>".join(paragraphs[1:]),
        make_text(-seed, 60),
    ]
    return (
        f"<table><tr><td>{'</td><td>'.join(cells)}</td></tr></table><div>{make_text(0, 12)}</div>",
        " ".join(paragraphs),
    )


def article(page):
    inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())


def strip_semantic_markup(page):
    return re.sub(r"<(/?)(article|nav|footer|div)[^>]*>", r"<\1div>", page)


def brute_force_main_text(page, weights):
    tokens = tokenize(page)
    prefix_sums = [0, *accumulate(weights.scores(tokens))]
    start, end = max(
        combinations(range(len(prefix_sums)), 2),
        key=lambda span: prefix_sums[span[1]] - prefix_sums[span[0]],
    )
    return visible_text(tokens[start:end])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-5, 5), max_size=12))
def test_find_best_region_returns_maximum_subarray(scores):
    max_sum = max(
        sum(scores[start:end])
        for end in range(len(scores) + 1)
        for start in range(end + 1)
    )
    assert sum(scores[find_best_region(scores)]) == max_sum


def test_find_best_region_returns_first_region_on_tie():
    assert find_best_region([2, -9, 2]) == slice(0, 1)


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>one <b>t</b>wo<br>three\n\t four</p><p>five &amp; &#233;&lt;p&gt;</p>",
            "one two three four five & é<p>",
        ),
        (
            "<title>no</title><script>x='</p>'</script><style>p{}</style><!-- <p>no</p> -->yes",
            "yes",
        ),
        (
            "<nav><a>Home</a></nav><article><p>a<div class='ad-slot'><p>buy</p></div>b</article><footer>c",
            "a b",
        ),
        (
            "<header>site</header><article><header><h1>Title</h1></header><p>body</article>stray words",
            "Title body",
        ),
        (
            "<article>story</article><section id=comments><article>a much longer remark</article></section>",
            "story",
        ),
        (
            "<div class='with-sidebar'><p class=notice>no<p>yes<form>no</form><p hidden>no",
            "yes",
        ),
        ("<form><main><p title='a>b'>1 < 2</p></main></form></span></div>", "1 < 2"),
        ("<aside>only furniture</aside>", ""),
        ("cut off <a href='", "cut off"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(10),
)
def test_strips_markup_and_boilerplate(page, expected):
    assert extract_page_text(page, TokenWeights()) == expected


@pytest.mark.parametrize(
    "layout",
    [
        "<form id=page>{menu}{story}{rest}</form>",
        "<div class='layout-sidebar'><form>{menu}<article>{story}</article>{rest}</form></div>",
        "{menu}<div class=ad>never closed<article>{story}</article>{rest}",
        "<header><h1>Site</h1><p>motto</header>{menu}{story}{rest}",
    ],
    ids=["form", "two wrappers", "unclosed advert", "site title"],
)
def test_extracts_article_from_boilerplate_like_wrapper(layout):
    menu = "<nav><a>Home</a> <a>News</a></nav>"
    trailing_html = f"<div id=comments><p>{make_text(2, 20)}</div><footer>end</footer>"
    page = layout.format(
        menu=menu, story=f"<h1>Title</h1><p>{make_text(1, 60)}</p>", rest=trailing_html
    )
    assert extract_page_text(page, TokenWeights()) == f"Title {make_text(1, 60)}"


@pytest.mark.parametrize(
    "layout",
    [
        "<h1>Site</h1><article class='post comments-open'><p>{}<p>{}<p>{}</article>",
        "<form><nav><a>Home</a></nav><h2>{}</h2><p>{}<p>{}</form>",
        "<article><h2 id=social-history>{}</h2><span class=hljs-comment>{}</span><section id=related-work>{}</article>",
        "<p>{}<p>{}<div class=ad data-u=/x/>buy this</div><p>{}</p><div class=acme-promo>and buy this as well</div>",
    ],
    ids=[
        "state in a name",
        "second-level title",
        "topics in names",
        "slash in a value",
    ],
)
def test_boilerplate_like_names_do_not_remove_article_text(layout):
    parts = [make_text(n, 60) for n in range(3)]
    assert extract_page_text(layout.format(*parts), TokenWeights()) == " ".join(parts)


def test_long_comment_section_with_heading_is_boilerplate():
    page = f"<h1>Title</h1><p>{make_text(1, 30)}</p><div id=comments><h1>Replies</h1><p>{make_text(2, 300)}</div>"
    assert extract_page_text(page, TokenWeights()) == f"Title {make_text(1, 30)}"


def test_fitted_weights_handle_layout_where_defaults_fail(spark):
    labelled = [
        *map(table_page, range(1, 30)),
        (table_page(30)[0], None),
        (None, "absent"),
    ]
    weights = fit_token_weights(
        make_documents_df(spark, labelled, "html string, truth string"),
        label_column="truth",
    )
    for page, ground_truth in map(table_page, range(100, 120)):
        assert (
            extract_page_text(page, weights)
            == ground_truth
            != extract_page_text(page, TokenWeights())
        )


def test_handles_edge_case_rows_and_long_pages(spark):
    long_text = make_text(1, 200_000)
    rows = [(1, None), (2, ""), (None, "<p>x"), *[(3, "<article>y</article>")] * 2]
    rows.append((4, "<b><div>" * 20_000 + long_text))
    pages_df = make_documents_df(spark, rows, PAGE_SCHEMA).withColumn(
        "text", lit("replaced")
    )
    result = extract_main_text(pages_df, fit_token_weights(pages_df)).collect()
    expected = [(1, ""), (2, ""), (None, "x"), (3, "y"), (3, "y"), (4, long_text)]
    assert_same_rows([(row.page_id, row.text) for row in result], expected)
    assert_extra_columns_preserved(result)


def test_empty_input_returns_no_rows(spark):
    pages_df = make_documents_df(spark, [], PAGE_SCHEMA)
    assert extract_main_text(pages_df, fit_token_weights(pages_df)).collect() == []


def test_extracts_sample_articles_with_and_without_semantic_markup(spark, small_dir):
    rows = read_sample_rows(small_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, article(page), len(article(page))) for page_id, url, page in rows
    ]
    assert_same_rows(queries.page_texts(spark, small_dir), expected)

    examples = [(strip_semantic_markup(page), article(page)) for *_, page in rows]
    weights = fit_token_weights(
        make_documents_df(spark, examples[::2], "html string, truth string"),
        label_column="truth",
    )
    assert sum(
        extract_page_text(page, weights) == ground_truth
        for page, ground_truth in examples[1::2]
    ) >= 0.98 * len(examples[1::2])


def test_query_generalises_from_semantic_markup_to_stripped_pages(
    spark, small_dir, tmp_path
):
    rows = read_sample_rows(small_dir, "pages", "page_id", "url", "html")
    stripped_rows = [
        (page_id, url, strip_semantic_markup(page)) for page_id, url, page in rows[1::2]
    ]
    write_table(
        tmp_path,
        "pages",
        [*rows[::2], *stripped_rows],
        "page_id long, url string, html string",
    )
    actual = {
        row.page_id: row.text
        for row in queries.page_texts(spark, str(tmp_path)).collect()
    }

    weights = fit_token_weights(
        make_documents_df(
            spark, [(page_id, page) for page_id, _, page in rows[::2]], PAGE_SCHEMA
        )
    )
    assert actual == {
        page_id: brute_force_main_text(page, weights)
        for page_id, _, page in [*rows[::2], *stripped_rows]
    }
    ground_truth = {page_id: article(page) for page_id, _, page in rows}
    n_correct_fitted = sum(
        actual[page_id] == ground_truth[page_id] for page_id, *_ in stripped_rows
    )
    n_correct_default = sum(
        extract_page_text(page, TokenWeights()) == ground_truth[page_id]
        for page_id, _, page in stripped_rows
    )
    assert n_correct_default < 0.98 * len(stripped_rows) <= n_correct_fitted
