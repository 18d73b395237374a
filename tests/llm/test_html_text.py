"""Tests for HTML text extraction. All markup is synthetic, and much of it is intentionally malformed."""

import random
import re
import time
from html.parser import HTMLParser

import pytest
from hypothesis import given
from hypothesis import strategies as st

from wattbook.llm import queries
from wattbook.llm.html_text import extract_text, render

LAYOUT_CASES = {
    "<h1>Title</h1><p>one\n  two<p>three<br>four<br><br>five": "Title\n\none two\n\nthree\nfour\n\nfive",
    "<div>a</div><div><div> b </div></div>c<hr>d": "a\nb\nc\n\nd",
    "un<b>bro</b>ken <i> and </i> spaced": "unbroken and spaced",
    "<ul><li>a<li>b<ul><li>c<br>d</ul><li>e</ul>f": "* a\n* b\n  * c\n    d\n* e\n\nf",
    "<ol start=9><li>a<li hidden>x<li>b<li value=20>c</ol><ol reversed><li>d<li>e": "9. a\n10. b\n20. c\n\n2. d\n1. e",
    "<dl><dt>term<dd>meaning<dt>next</dl><blockquote>said<p>more": "term\n  meaning\nnext\n\n  said\n\n  more",
    "a<pre>\n  x  <b>y</b>\n\n z\n</pre>b": "a\n\n  x  y\n\n z\n\nb",
    "<table><caption>Load<tr><th>Region<th>MW<tr><td>N<td>1200</table>": "Load\nRegion  MW\nN       1200",
    "<table><td>你好<td>a<tr><td>x<td>b</table>": "你好  a\nx     b",
    "<table><tr><td rowspan=2>aa<td>b<td>c<tr><td colspan=2>wide cell<td>d": "aa  b  c\n    wide cell  d",
    "<table>stray<tr><td>a<br>bbb<td><table><td>1<td>2</table><td>z</table>": "stray\na    1  2  z\nbbb",
    "<table><form><tr><td><td>b<tr><td>a<td>c</form></table>": "   b\na  c",
    "&lt;p&gt; &amp;amp; &copy &#x41;&nbsp;&nbsp;b&shy;c &bogus; 1 < 2": "<p> &amp; © A  bc &bogus; 1 < 2",
    "<b>a<p>b</b>c</p>d</p>e</br>f": "a\n\nbc\n\nd\n\ne\nf",
    "<a title='a > b' href=x'y>link</a> <img alt=picture>end<a href=\"cut": "link end",
}

VISIBILITY_CASES = {
    "<!DOCTYPE html><html><head><title>x</title><meta charset=utf-8>a<body>b</body></html>c": "abc",
    "a<script>if (1 < 2) write('</p><p>x')</SCRIPT>b<style>p{}</style>c<script>x": "abc",
    "a<!-- <p>x -->b<!-->c<?x y?>d<!-- x": "abcd",
    "<p hidden>x<p>a<div style='color:red; DISPLAY : none'>x<p>x</div>b": "a\n\nb",
    "<span style='visibility:hidden'>x<b style='visibility:visible'>a</b>x</span>": "a",
    "<span aria-hidden=true class=hidden>a</span><input type=hidden value=x>b": "ab",
    "<template><td>x</template>a<noscript><p>x</noscript><video>x</video><svg><title/><desc>x</desc></svg>b": "ab",
    "<details><summary>a</summary>x<p>x</details><details open>b</details><dialog>x</dialog>": "a\nb",
    "<p class='k off'>x<p id=ad>x<p class=k>a<style>.off,#ad{display:none} @media print{.k{display:none}}</style>": "a",
    "<b hidden>x<p>x</b>a</p><div style=display:inline>b</div>c": "a\n\nbc",
}

# Each of these pages renders as exactly "a".
STYLESHEET_CASES = [
    '<style>.tab{display:none}.tab.active{display:block}</style><div class="tab active">a</div><div class=tab>x',
    '<style>.a{display:none}.b{display:block}</style><p class="b a">a</p>',
    "<template><style>p{display:none}</style></template><p>a</p>",
    '<noscript><style>.app{display:none}</style>x</noscript><div class="app"><p>a</p></div>',
    "<textarea hidden><style>p{display:none}</style></textarea><style type=text/less>p{display:none}</style><p>a",
    '<style media="screen, print">b{display:none}</style><style media=print>p{display:none}</style><p>a<b>x',
    "<style>b{display:none ! IMPORTANT}#k{display:none}</style><p id=k style=display:block>a<b style=display:inline>x",
    "<style>nav .sub{display:none}</style><nav><div><p class=sub>x</nav><p class=sub>a",
    "<style>p{display:none}@media (width>9px){.m\\:o{display:block}b{display:none}}</style><p>x<p class=m:o><b>a",
    "<style>.k{display:none}p:not(.j,[x=')']){display:block}</style><p class=k>a</p><b class=k>x",
    "<style>p:hover,p::before,p:after{display:none}p,{display:none}p >{display:none}{display:none}</style><p><b>a",
    "<style>#k{display:none}div{p{display:block}}i{content:'}b{display:none}'}/*b{display:none}*/</style><p id=k><b>a",
    "<style>td{display:none}.on body table>tbody>tr>td+td{display:table-cell}</style><html class=on><table><td>x<td>a",
    "<style>body{display:none!important}[aria-hidden='true'],[lang|=de]{display:none}</style>a<b lang=de-CH>x",
    "<style>@media not print{b{visibility:hidden}}@import 'x;y';i{visibility:inherit}</style>a<b>x<i>x",
]


@pytest.mark.parametrize("html", STYLESHEET_CASES)
def test_stylesheets_hide_elements_only_when_rules_definitely_apply(html):
    assert render(html) == "a"


def test_generated_pages_match_reference_css_cascade():
    def matches(selector: list, node: dict) -> bool:
        *prefix, compound = selector
        if not set(compound) <= node["names"] or not prefix:
            return set(compound) <= node["names"]
        candidates = node["ancestors"] if prefix[-1] in " >" else node["siblings"]
        return any(
            matches(prefix[:-1], other)
            for other in (candidates[-1:] if prefix[-1] in ">+" else candidates)
        )

    def generate_declaration() -> tuple:
        declaration = rng.choice(
            ["display:none", "display:block", "visibility:hidden", "visibility:visible"]
        )
        return rng.random() < 0.2, *declaration.split(":")

    def format_declaration(important: bool, name: str, value: str) -> str:
        return f"{name}:{value}{'!important' * important}"

    def generate_subtree(
        ancestors: list, parent_displayed: bool, parent_visibility: str
    ) -> str:
        html, siblings = "", []
        for _ in range(rng.randrange(4 - len(ancestors))):
            tag, element_id, classes = (
                rng.choice(["div", "span"]),
                rng.choice("ij"),
                rng.sample("abc", rng.randrange(3)),
            )
            node = {
                "names": {
                    tag,
                    f"#{element_id}",
                    *(f".{class_name}" for class_name in classes),
                }
            }
            node |= {"ancestors": ancestors, "siblings": list(siblings)}
            inline_style = [generate_declaration()] * (rng.random() < 0.2)
            cascade = [(decl[0], (99,), 0, decl) for decl in inline_style]
            for source_order, (selector, decl) in enumerate(rules):
                selector_types = [
                    part[0] for compound in selector[::2] for part in compound
                ]
                specificity = (
                    selector_types.count("#"),
                    selector_types.count("."),
                    len(selector_types),
                )
                cascade += [(decl[0], specificity, source_order, decl)] * matches(
                    selector, node
                )
            style = {"display": "block", "visibility": parent_visibility} | {
                decl[1]: decl[2] for *_, decl in sorted(cascade)
            }
            is_displayed = parent_displayed and style["display"] != "none"
            marker = f"[{rng.random()}]"
            expected.extend(
                [marker] * (is_displayed and style["visibility"] == "visible")
            )
            attributes = f"id={element_id} class='{' '.join(classes)}' style='{''.join(format_declaration(*decl) for decl in inline_style)}'"
            html += f"<{tag} {attributes}>{marker}{generate_subtree([*ancestors, node], is_displayed, style['visibility'])}</{tag}>"
            siblings.append(node)
        return html

    def generate_compound() -> list[str]:
        return rng.choice([["div"], ["span"], [".a"], [".b"], ["#i"]]) + rng.sample(
            [".a", ".c"], rng.randrange(2)
        )

    rng = random.Random(1)
    for _ in range(1000):
        selectors = (
            [
                generate_compound(),
                rng.choice(" >+~"),
                generate_compound(),
                rng.choice(" >+~"),
                generate_compound(),
            ]
            for _ in range(12)
        )
        rules, expected = [
            (selector[: rng.choice([1, 3, 5])], generate_declaration())
            for selector in selectors
        ], []
        stylesheet = "".join(
            f"{''.join(map(''.join, selector))}{{{format_declaration(*decl)}}}"
            for selector, decl in rules
        )
        assert (
            re.findall(
                r"\[.*?]",
                render(
                    f"{generate_subtree([], True, 'visible')}<style>{stylesheet}</style>"
                ),
            )
            == expected
        )


@given(
    st.lists(
        st.sampled_from(
            [*"{}();:,>[]'\\&*@ p", "display:none", "/*", "@media not ", "\\110000"]
        ),
        max_size=25,
    )
)
def test_malformed_stylesheet_does_not_break_rendering(parts):
    assert render(f"<style>{''.join(parts)}</style>a<p>b").startswith("a")


def find_marker_offsets(marker: str, html: str) -> list[int]:
    return [line.index(marker) for line in render(html).splitlines() if marker in line]


def test_columns_align_with_long_cells_wide_rows_and_distant_rowspans():
    assert find_marker_offsets(
        "|", f"<table><tr><td>{'x' * 100}<td>|<tr><td>y<td>|"
    ) == [102, 102]
    assert find_marker_offsets(
        "|", f"<table><tr>{'<td>12345678' * 50}<td>|<tr>{'<td>y' * 50}<td>|"
    ) == [500, 500]
    assert (
        find_marker_offsets(
            "|",
            f"<table><tr>{'<td>x' * 450}<td rowspan=2>tall<td>|<tr>{'<td>y' * 450}<td>|",
        )
        == [1356] * 2
    )


def test_oversized_cell_wraps_within_its_column():
    html = f"<table><tr><td>{'word ' * 4000}{'x' * 1000}<td>|" + "<tr><td>y<td>|" * 4000
    assert find_marker_offsets("|", html) == [82] * 4001
    assert (render(html).split().count("word"), render(html).count("x")) == (4000, 1000)


@pytest.mark.parametrize(
    ("html", "text"), [*LAYOUT_CASES.items(), *VISIBILITY_CASES.items()]
)
def test_renders_expected_text(html, text):
    assert render(html) == text


TAGS = "p div ul ol li table caption tbody tr td th b a pre br h1 dl dt dd blockquote select option form button".split()


@given(
    st.lists(
        st.sampled_from(
            ["word", *(f"<{tag}>" for tag in TAGS), *(f"</{tag}>" for tag in TAGS)]
        ),
        max_size=60,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(parts):
    html = "".join(f"{part}[{i}]" for i, part in enumerate(parts))
    assert all(render(html).count(f"[{i}]") == 1 for i in range(len(parts)))


@pytest.mark.parametrize(
    "piece",
    ["<div>w", "<ul><li>w", "<table><td>w", "<td rowspan=0>w<tr>", "w</i><b>", "w<"],
)
def test_long_and_deeply_nested_pages_render_all_text_in_linear_time(piece):
    start_time = time.process_time()
    assert render((piece + " ") * 10_000).count("w") == 10_000
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize("depth", [127, 128, 5000])
@pytest.mark.parametrize(
    ("before", "after"),
    [
        ("<div hidden>", "</div><p>"),
        ("<p hidden>", "<p>"),
        ("<b hidden><div>", "</b>"),
        ("<template>", "</template>"),
    ],
)
def test_hidden_element_closes_regardless_of_unclosed_tag_depth(before, after, depth):
    assert render(f"{before}{'<span>' * depth}x{after}article") == "article"


@pytest.mark.parametrize("unclosed", ["<span>", "<div>", "<b><div></b>"])
def test_layout_is_preserved_inside_many_unclosed_tags(unclosed):
    assert {
        html: render(unclosed * 2000 + html) for html in LAYOUT_CASES
    } == LAYOUT_CASES


@pytest.mark.parametrize(
    "inline",
    ["<b>", "<b hidden>", "<b style=visibility:hidden><i style=visibility:visible>"],
)
def test_inline_elements_close_across_many_blocks_in_linear_time(inline):
    start_time = time.process_time()
    assert (
        render(inline * 10_000 + "<div>" * 10_000 + "</b>" * 10_000 + "article")
        == "article"
    )
    assert time.process_time() - start_time < 10


def test_page_texts_contain_exactly_the_visible_characters(spark, tiny):
    class VisibleTextParser(HTMLParser):
        text, hidden = "", False

        def handle_starttag(self, tag, attributes):
            self.hidden = tag in ("script", "style", "title")

        def handle_endtag(self, tag):
            self.hidden = False

        def handle_data(self, data):
            self.text += "" if self.hidden else data

    def normalize_text(text: str) -> str:
        return "".join(text.replace("*", "").split())

    text_by_page_id = {
        row.page_id: row.text for row in queries.page_texts(spark, tiny).collect()
    }
    for page in queries.read_table(spark, tiny, "pages").collect():
        parser = VisibleTextParser()
        parser.feed(page.html)
        parser.close()
        assert normalize_text(text_by_page_id[page.page_id]) == normalize_text(
            parser.text
        )


def test_handles_null_empty_and_duplicate_pages_and_conflicting_column(spark):
    pages = spark.createDataFrame(
        [(html, "old") for html in (None, "", "<p>", "a", "a")],
        "html string, text string",
    )
    assert [row.text for row in extract_text(pages).collect()] == ["", "", "", "a", "a"]
    assert extract_text(pages.limit(0)).collect() == []
