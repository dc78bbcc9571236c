"""Tests for HTML text extraction. All pages, including the malformed ones, are synthetic."""

import random
import re
import time
from html.parser import HTMLParser

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import run_corpus_sql, sort_null_safe
from tests.support import (
    get_query_plan,
    collect_dicts,
    parametrize_query,
    collect_tuples,
)
from txrisk.llm import queries
from txrisk.llm.html_text import UNLIMITED_LAYOUT, LayoutLimits, extract_text, render

LAYOUT_CASES = {
    "inline": (
        "a <b> b</b><i>c</i>\n\t d&nbsp;&nbsp;e &amp; 1 < 2",
        "a bc d  e & 1 < 2",
    ),
    "blocks": (
        "<h1>T</h1>x<div>y</div><p>one<br>two<br><br>three<p>four</p>z",
        "T\n\nx\ny\n\none\ntwo\n\nthree\n\nfour\n\nz",
    ),
    "stray end tags": ("a</p>b</br>c</div>d", "a\n\nb\ncd"),
    "misnested": ("<b hidden>a<p>b</b>c</p><p><i>d<p>e", "c\n\nd\n\ne"),
    "lists": (
        "<ol start=9><li>a<li>b<br>c<ul><li>d<li></ul><li value=3>e</ol>f",
        "9. a\n10. b\n    c\n    - d\n3. e\n\nf",
    ),
    "definitions": ("<dl><dt>term<dd>meaning<dt>next</dl>", "term\n  meaning\nnext"),
    "preformatted": ("x<pre>\n  a  b\n\n  c</pre>", "x\n\n  a  b\n\n  c"),
    "raw text": (
        "<script>'</p><!--'</script><style>p{}</style><!-- <p>no -->a<textarea><b>&lt;</textarea>",
        "a<b><",
    ),
    "attributes": (
        "<a title='>' href=\"x>y\" hidden-not>a</a><P STYLE='Display : NONE !important'>b",
        "a",
    ),
    "visibility": (
        "<div style='visibility:hidden'>a<b style='visibility:visible'>b</b>c</div><template><p>d</template>",
        "b",
    ),
    "closed": (
        "<details><summary>s</summary>a</details><details open>b</details><dialog>c</dialog>",
        "s\nb",
    ),
    "display": (
        "<span style='display:block'>a</span><div style='display:inline'>b</div>c",
        "a\nbc",
    ),
    "drawings": ("<svg><title/><desc>no</desc><text>label</text></svg>", "label"),
    "table": (
        "<table>x<caption>C<tr><th>Name<th>N<tr><td>中文字<td>22<tr><td><td>3</table>",
        "x\n\nC\nName    N\n中文字  22\n        3",
    ),
    "spans": (
        "<table><td rowspan=2>a<td colspan=2>wide one<td>z<tr><td>b<td>c<br>d<td>y",
        "a  wide one  z\n   b  c      y\n      d",
    ),
    "nested tables": (
        "<table><tr><td>a<td><table><tr><td>b<td>c<tr><td>dd<td>e</table><tr hidden><td>f",
        "a  b   c\n   dd  e",
    ),
    "style sheet": (
        "<i class='x off'>no</i>a<i id=k>no</i><U>no</U><i class=OFF>b</i>"
        "<style>@import 'more.css'; .off, /* i, */ #k, U {color: red; DISPLAY: none}</style>",
        "ab",
    ),
    "cascade": (
        "<style>#k{display:inline} .off{display:none} .on{display:inline} u{display:none!important;display:inline}"
        "</style><i class=off id=k>a</i><i class='on off'>b</i><i class=off style='display:inline'>c</i>"
        "<u id=k style='display:inline'>no</u>",
        "abc",
    ),
    "layout by sheet": (
        "<style>b{display:block} .code{white-space:pre} .off{visibility:hidden}</style>"
        "a<b>b</b><i class=code>c  d</i><table><tr class=off><td>no<tr><td>e",
        "a\nb\nc  d\n\ne",
    ),
    "doubtful rules": (
        "<style>body, .tab, .wide {display:none} nav > .tab.open {display:inline} .fade {opacity:0}"
        "@media (min-width: 9em) {.wide {display:inline} u {display:none}}</style>"
        "<style media=print>s {display:none}</style><template><style>q {display:none}</style></template>"
        "<i class='tab open'>a</i><i class=wide>b</i><u>c</u><s>d</s><q>e</q><i class=fade>f</i>",
        "abcdef",
    ),
    "compound selectors": (
        "<style>div.ad, .a.b, p#x {display:none} .ad {display:block}</style>"
        "<DIV class='wide ad'>no</div><i class=ad>a</i><i class=a>b</i><i class='b a'>no</i><i id=x>c</i><p id=x>no",
        "a\nbc",
    ),
    "hidden body": ("<html style='display:none'><body hidden>a", "a"),
    "cut off": ("a<div class='b", "a"),
}


class VisibleTextParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.text, self.hidden = "", False
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.hidden = tag in ("script", "style", "title")

    def handle_endtag(self, tag):
        self.hidden = False

    def handle_data(self, data):
        self.text += "" if self.hidden else "".join(data.split())


@pytest.mark.parametrize("html, text", LAYOUT_CASES.values(), ids=LAYOUT_CASES)
def test_layout(html, text):
    assert render(html)[1] == text


@pytest.mark.parametrize(
    "unclosed", ["<div>", "<font>", "<table><td>", "<table><caption>"]
)
def test_visibility_and_layout_are_correct_under_deep_nesting(unclosed):
    html = "<p hidden>no</p><i style='display:none'>no</i><ol><li>a<li>b</ol><table><td>c<td>d<tr><td>ee<td>f</table>"
    lines = render(unclosed * 5_000 + html)[1].split("\n")
    assert list(filter(None, lines)) == ["1. a", "2. b", "c   d", "ee  f"]


@parametrize_query(queries.page_texts)
def test_query_preserves_visible_characters_in_order(result, data_dir):
    pages = run_corpus_sql("FROM pages ORDER BY page_id", data_dir).to_pylist()
    for row, page in zip(collect_dicts(result, "page_id"), pages, strict=True):
        assert (
            "".join(re.sub(r"(?m)^- ", "", row["text"]).split())
            == VisibleTextParser(page["html"]).text
        )


def test_malformed_html_preserves_all_words():
    rng = random.Random(0)
    tags = "a b p br div h1 li ul ol dd pre table caption tbody tr td th option button svg".split()
    for num_words in [30] * 2000 + [3000] * 10:
        words = [f"w{number}x" for number in range(num_words)]
        html = "".join(
            f"<{rng.choice(['', '', '/'])}{rng.choice(tags)}>{word}" for word in words
        )
        assert sorted(re.findall(r"w\d+x", render(html)[1])) == sorted(words), html


@pytest.mark.parametrize(
    "unit",
    [
        "<div>",
        "<b><div></b>",
        "<table><td>",
        "<ul><li>",
        "<td>",
        "<!--",
        "<a b='",
        "&#1",
    ],
)
def test_deep_nesting_and_repetition_render_within_time_limit(unit):
    start_time = time.process_time()
    assert render("x" + unit * 5_000 + "1" * 5_000)[1].startswith("x")
    assert render("x" + "<b>" * 100 + "<div>" * 40 + (unit + "</b>") * 200)[
        1
    ].startswith("x")
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    "unit",
    ["<ul><li>x", "<blockquote>x", "<table><td>x<br>x<td>", "<td rowspan=99999>x<tr>"],
)
def test_output_size_is_linear_for_deeply_nested_text(unit):
    start_time = time.process_time()
    html = "<table><td>" + unit * 50_000
    text = render(html)[1]
    assert (text.count("x"), text.count("- ")) == (html.count("x"), html.count("<li>"))
    assert (
        len(text) < 50_000 * (1030 if "rowspan" in unit else 90)
        and time.process_time() - start_time < 15
    )


def test_many_misnested_end_tags_render_within_time_limit():
    start_time, depth = time.process_time(), 20_000
    text = render(
        "<b>" * depth + "<div>x" * depth + "</b>y" * depth + "</div>" * depth + "z"
    )[1]
    assert (
        text == "x\n" * (depth - 1) + "x" + "y" * depth + "\nz"
        and time.process_time() - start_time < 10
    )


@pytest.mark.parametrize("blocks, visible", [(8, "b\nc"), (9, "c")])
def test_hidden_inline_element_closes_no_later_than_its_nested_blocks(blocks, visible):
    assert (
        render("<b hidden>" + "<div>" * blocks + "a</b>b" + "</div>" * blocks + "c")[1]
        == visible
    )


def test_layout_limits_are_configurable():
    wide_table = f"<table><td>{'w' * 2000}<td>a<tr><td>b<td>c</table>"
    assert render(wide_table)[1].split("\n")[1] == "b".ljust(82) + "c"
    assert (
        render(wide_table, UNLIMITED_LAYOUT)[1].split("\n")[1] == "b".ljust(2002) + "c"
    )
    assert render("<ul><li>x" * 100, UNLIMITED_LAYOUT)[1].endswith(
        "\n" + " " * 198 + "- x"
    )
    assert (
        render("<ul><li><b></b>x" * 4, LayoutLimits(deepest_indent=2))[1]
        == "- x\n  - x\n  - x\n  - x"
    )
    nested_table = LAYOUT_CASES["nested tables"][0]
    assert render(nested_table, LayoutLimits(nested_tables=0))[1] == "a\n\nb   c\ndd  e"


def test_rowspan_applies_at_high_column_index():
    first_line, second_line = render(
        "<table><td colspan=90>a<td rowspan=2>b<td>c<tr><td colspan=90>d<td>e"
    )[1].split("\n")
    assert (first_line, second_line) == ("a  b  c", "d     e")


@pytest.mark.parametrize(
    "unit",
    ["{", "}", "/*", "a", ",{display:x}", ".a{display:inline}", ".a .a{display:block}"],
)
def test_large_stylesheets_render_within_time_limit(unit):
    start_time = time.process_time()
    assert (
        render(f"<style>{unit * 20_000}</style>" + "<i class=a>x</i>" * 5_000)[1]
        == "x" * 5_000
    )
    assert time.process_time() - start_time < 5


def test_extract_text_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [
        (1, "<title>A &amp;\n b</title>c"),
        (1, "<title>A &amp;\n b</title>c"),
        (None, None),
        (2, ""),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumns(
        {"text": lit(0), "tag": lit(7)}
    )
    extracted_df = extract_text(pages)
    expected = [
        (1, "A & b", "c", 7),
        (1, "A & b", "c", 7),
        (None, None, "", 7),
        (2, None, "", 7),
    ]
    assert sort_null_safe(
        collect_tuples(extracted_df, "page_id", "title", "text", "tag")
    ) == sort_null_safe(expected)
    assert (
        get_query_plan(extracted_df, "simple").count("rendered(") == 1
        and extract_text(pages.limit(0)).count() == 0
    )
