"""Tests for HTML text extraction. All pages, including the malformed ones, are synthetic."""

import pytest

from tests.llm.texts import table
from tricorne.llm.html_extraction import extract_text
from tricorne.llm.kernels.html_layout import render_text

LAYOUT_CASES = {
    "blocks": (
        "<h1>Title</h1><div>a</div><div> b\n  c </div><p>d<br>e<br><br>f",
        "Title\n\na\nb c\n\nd\ne\n\nf",
    ),
    "inline": (
        "un<b>broken</b> <i> word</i>&nbsp;&amp;&#65;&lt;p&gt; 1 < 2",
        "unbroken word &A<p> 1 < 2",
    ),
    "implied paragraph ends": ("<p hidden><b>a<p>b<div>c</div></p>d", "b\n\nc\n\nd"),
    "implied head end": ("<head><title>t</title><meta charset=utf-8><p>shown", "shown"),
    "raw text": (
        '<script>var t="</p><p>x";</script><style>p{}</style><!-- <p>y -->z<![if x]>',
        "z",
    ),
    "attributes": ("<a title='a > b' href=x/>link</a> <img alt=\"c\">end", "link end"),
    "hidden": (
        '<div style="COLOR:red; Display: None"><p>a</div>b<dialog>c</dialog><template><p>d</template>',
        "b",
    ),
    "visibility": (
        '<p style="visibility:hidden">a <b style="visibility:visible">b</b> c',
        "b",
    ),
    "style sheet": (
        "<style>/* i{display:none} */ .ad, p#x {display:none} @media print {i {display:none}} b{display:block}</style>"
        "<div class='wide ad'>a</div><p id=x>b</p><i>c</i><b>d</b><u class=ad style='display:inline'>e</u>",
        "c\nd\ne",
    ),
    "later rule wins": (
        "<style>.on {display:inline} .off {display:none} .shown {display:inline}</style>"
        "<i class='off on'>a</i><i class='shown off'>b</i>",
        "b",
    ),
    "more specific rule wins": (
        "<style>#x {display:inline} i.off {display:none} .on {display:inline}</style>"
        "<i class='off on'>a</i><i id=x class=off>b</i>",
        "b",
    ),
    "important rule wins": (
        "<style>.off {display:none !important} .off, #x {display:inline}</style><i id=x class=off>a</i>"
        "<i class=off style='display:inline'>b</i><i class=off style='display:inline!important'>c</i>",
        "c",
    ),
    "misnested": ("<b hidden><p>a</b></p>b</span></div>c", "bc"),
    "preformatted": ("x<pre>\n a  b\r\n\n  c</pre>y", "x\n\n a  b\n\n  c\n\ny"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li hidden>x<li><p>e</ul>f",
        "- a\n  9. b\n  10. c\n      d\n\n- e\n\nf",
    ),
    "reversed list": ("<ol reversed><li>a<li><li>c</ol>", "3. a\n1. c"),
    "lettered list": (
        "<ol type=a start=26><li>x<li>y<li value=0>z<li>w</ol>",
        "z. x\naa. y\n0. z\na. w",
    ),
    "roman list": (
        "<ol type=I start=4><li>a<li value=1994>b<li value=4000>c</ol>",
        "IV. a\nMCMXCIV. b\n4000. c",
    ),
    "definitions": (
        "<dl><dt>term<dd>sense<dt>next</dl><blockquote>said</blockquote>",
        "term\n  sense\nnext\n\n  said",
    ),
    "table": (
        "<table><caption>Stock<tr><th>Item<th>Count<tr><td>Nut<td align=right>7<tr><td>東京都<td>12</table>after",
        "Stock\nItem    Count\nNut         7\n東京都  12\n\nafter",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td>bbb<td>c<tr><td>d<td>e<tr><td colspan=2>wide cell<td>f</table>",
        "a  bbb     c\n   d       e\nwide cell  f",
    ),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f</table>",
        "a  b   c  f\n   dd  e",
    ),
    "stray table parts": (
        "<td>a</td><table>b<tfoot><td>z<tbody><tr hidden><td>x<tr><td>y</table>",
        "a\n\nb\ny\nz",
    ),
    "drawing": ("<svg><title>t</title><g hidden/><text>label</text></svg>", "label"),
    "unfinished": ("a<p>b<a href='", "a\n\nb"),
    "unfinished script": ("a<script>b<p>c", "a"),
    "long reference": ("&#" + "9" * 5000 + ";", "�"),
}


@pytest.mark.parametrize("case", LAYOUT_CASES)
def test_renders_expected_layout(case):
    html, expected = LAYOUT_CASES[case]
    assert render_text(html) == expected


@pytest.mark.parametrize(
    "opening",
    ["<div>", "<b>", "<ul><li>", "<p><b>", "</i>", "<table><tr><td>x<td>y</table>"],
)
def test_deeply_nested_and_long_pages_preserve_text_with_bounded_output(opening):
    html = f"{opening}word " * 20_000
    text = render_text(html)
    assert text.count("word") == 20_000 and len(text) < 5 * len(html)


def test_one_wide_cell_does_not_pad_every_row():
    text = render_text(
        f"<table><tr><td>{'x' * 10_000}<td>end" + "<tr><td>a<td>b" * 1000
    )
    assert text.startswith("x" * 10_000 + "  end\n") and len(text) < 80_000


def test_extracts_text_for_every_row(spark):
    pages = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (4, "<p>b"),
        (4, "<p>b"),
        (5, "<p>long " * 100_000),
    ]
    schema = "page_id BIGINT, html STRING"
    result_df = extract_text(
        table(spark, pages, schema, clashing=["text", "a.b"])
    ).orderBy("page_id")
    assert result_df.columns == ["page_id", "html", "text", "a.b"]
    assert [row.text for row in result_df.collect()] == [
        "a",
        "",
        "",
        "b",
        "b",
        "\n\n".join(["long"] * 100_000),
    ]
    assert extract_text(table(spark, [], schema)).collect() == []
