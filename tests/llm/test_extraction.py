"""Tests for main-text extraction from HTML. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import to_dicts, generated
from tests.llm.corpus import collect_sorted_by_id, prose, with_conflicting_columns
from tillbook.llm.extraction import aligned_lines, extract_main_text
from tillbook.llm.html_lines import read_lines
from tillbook.sources.tables import read_table


def pages(spark, rows: list[tuple]):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, "page_id long, url string, html string")


def make_unmarked_page(section: str, article: str) -> str:
    """Build a page whose markup does not distinguish boilerplate from content."""
    return f"<div>Home</div><div>{section} desk</div><div>{article}</div><div>Imprint</div>"


@pytest.mark.parametrize("bucket_bytes", [1 << 20, 700])
def test_page_diff_removes_unmarked_boilerplate_regardless_of_bucket_size(
    spark, bucket_bytes
):
    articles = {
        f"{section}/{n}": prose(20, (section, n))
        for section in ("news", "sport")
        for n in range(20)
    }
    rows = [
        (
            f"http{'s' * (len(article) % 2)}://Big.test/{path}?x",
            make_unmarked_page(path.split("/")[0], article),
        )
        for path, article in articles.items()
    ]
    rows.append(("http://lone.example/news/1", make_unmarked_page("news", "Alone")))
    actual = collect_sorted_by_id(
        extract_main_text(pages(spark, rows), bucket_bytes), "page_id"
    )
    assert [row["text"] for row in actual] == [
        *articles.values(),
        "Home news desk Alone Imprint",
    ]
    assert actual[-1]["paired_url"] is None


def test_duplicate_pages_keep_their_content(spark):
    a, b = prose(40, "a"), prose(40, "b")
    rows = [
        ("//h/x1", make_unmarked_page("s", a)),
        ("//h/x2", make_unmarked_page("s", a)),
        ("//h/y", make_unmarked_page("s", b)),
    ]
    actual = collect_sorted_by_id(extract_main_text(pages(spark, rows)), "page_id")
    assert a in actual[0]["text"] and [row["text"] for row in actual[1:]] == [a, b]


def test_removes_marked_boilerplate_and_keeps_shared_article_text(spark):
    def make_page(n: int) -> str:
        return f"""<title>T{n}</title><script>x = "</p>{n}"</script><body class="with-sidebar">
            <header>Top {n}</header><nav><li>Menu {n}</nav><div class="cookie-notice">OK {n}</div>
            <article><header><h1>Title&nbsp;{n}</h1></header><!-- <p>{n} -->
            <p>In  <b>ev</b>ery\n story<br>&lt;too&gt; &#x41;&amp;amp;<p><b>Open {n}
            <div class=ad>Buy {n}</div></p><div>Print this</div><form>Name {n}</form>
            <section id="comments"><p>Reader {n}</section></article><div>Teaser {n}"""

    actual = collect_sorted_by_id(
        extract_main_text(pages(spark, [(f"h/{n}", make_page(n)) for n in (0, 1)])),
        "page_id",
    )
    expected = [f"Title {n} In every story <too> A&amp; Open {n}" for n in (0, 1)]
    assert [row["text"] for row in actual] == expected


@pytest.mark.parametrize(
    "markup",
    [
        "<form id=page><p>Search</p><article><p>Story</p><form>Reply</form></article>Send</form>",
        "<div class=content-sidebar-wrap><main>Story</main><div class=sidebar>More</div></div>",
        "<article class='post comments-open tag-social'><p>Story</p></article>",
        "<article><p>Story</p><article class='comment odd'><p>Reader</p></article></article>",
        "<p>Story</p><article id=comment-17><p>Reader</p></article>",
        "<p>Story</p><div class=sidebar><article><p>Teaser</p></article></div>",
        "<p>Story</p><template><main>Draft</main></template>",
        "<article><p>Story</p><p style='color: red; DISPLAY : none'>Unseen</p></article>",
    ],
)
def test_keeps_wrapped_content_and_excludes_comments_and_boilerplate(markup):
    assert read_lines(markup)[0] == ["Story"]


def test_handles_edge_case_rows(spark):
    deeply_nested = "<div>" * 20_000 + "deep" + "</span>" * 20_000
    html_samples = [None, "", "plain & simple", "<![x <p>a<", deeply_nested, "<p>a\0b"]
    edge_case_df = pages(
        spark, [(url, text) for url in (None, "", "::\0/") for text in html_samples]
    )
    duplicates_df = spark.createDataFrame(
        [(None, "h/a", "<p>twice")] * 2, edge_case_df.schema
    )
    input_df = with_conflicting_columns(
        edge_case_df.union(duplicates_df), "text", "key", "bucket"
    )
    actual = [
        row["text"]
        for row in collect_sorted_by_id(extract_main_text(input_df), "page_id")
    ]
    assert (
        actual == ["", "", "plain & simple", "a<", "deep", "a\0b"] * 3 + ["twice"] * 2
    )
    assert extract_main_text(input_df.limit(0)).isEmpty()


def test_extracts_exact_article_text_from_generated_pages(spark):
    pages_df = read_table(spark, generated("sf0.01"), "pages")
    for row in to_dicts(
        extract_main_text(pages_df).join(pages_df.drop("url"), "page_id")
    ):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        assert row["text"] == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


@given(st.text("abcd", max_size=30), st.text("abce", max_size=30))
def test_alignment_is_a_longest_common_subsequence(lines, other_lines):
    lengths = [0] * (len(other_lines) + 1)
    for line in lines:
        prev_lengths = list(lengths)
        for j, candidate in enumerate(other_lines):
            lengths[j + 1] = (
                prev_lengths[j] + 1
                if line == candidate
                else max(prev_lengths[j + 1], lengths[j])
            )
    aligned = sorted(aligned_lines(lines, other_lines))
    remaining = iter(other_lines)
    assert len(aligned) == lengths[-1] and all(lines[i] in remaining for i in aligned)
