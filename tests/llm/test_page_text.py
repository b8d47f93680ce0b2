"""Layout of visible text, on small pages made up for the test."""

from __future__ import annotations

import time

import pytest

from eddy.llm.page_text import page_text, visible_text

CASES = {
    "<p>One<p>Two &amp; <b>bold</b>text": "One\n\nTwo & boldtext",
    "a  \n b<br>c<br><br>d": "a b\nc\n\nd",
    "<ul><li>a<li>b<ol><li>x<li><p>y</p></ol></ul>end": "- a\n- b\n  1. x\n  2. y\n\nend",
    "<table><tr><th>Name<th>N<tr><td>Long name<td>1<tr><td>x<td>22</table>": "Name       N\nLong name  1\nx          22",
    "<table><tr><td>a<table><tr><td>in</table></td><td>b</table>": "a   b\n\nin".replace("a   b\n\nin", "a   b\nin"),
    "<head><title>T</title></head><body>x<script>if(a<b)</script><style>p{}</style>y": "xy",
    "<head><title>T</title><p>Hello": "Hello",
    "<html><head>\n<meta charset=x><title>T</title>\nHello <b>you</b>": "Hello you",
    "<head><noscript><img src=x>no</noscript><head><style>p{}</style><div>a</div></head>b": "a\nb",
    "a<div hidden>b<p>c</div><i style='color:red; display : none'>d</i><i class=hidden>e</i>": "ae",
    '<div title="A hidden gem in town">a</div>': "a",
    "<div style='overflow: hidden !important'>a</div><p style='-webkit-backface-visibility:hidden'>b": "a\n\nb",
    "<i style='background:url(x;display:none)'>a</i><i style='display:none; display:inline'>b</i><i hidden=''>c</i>": "ab",
    "<i style='DISPLAY:/**/none!important;display:inline'>a</i><i data-x=1 HIDDEN>b</i><i style=visibility:collapse>c</i>d": "d",
    "so <math><mi>x</mi><mo>=</mo><mfrac><mn>1</mn><mn>2</mn></mfrac><annotation>x=1/2</annotation></math>.": "so x= 1 2 .",
    "a<svg><title/><defs><text>no</text></defs><desc>no</desc><g>no<text x=1>In<tspan>let</tspan></text><path d='M0'/>"
    "<text>Outlet</text></g></svg>b": "a\nInlet\nOutlet\nb",
    "<svg><foreignObject><p>note</p></foreignObject></svg><svg><g><p>left open": "note\n\nleft open",
    "Colour:<select><option>red<option selected>blue<option>green</select>!": "Colour: blue !",
    "<select> <option disabled>pick<option label=One>1<option>2</select><select multiple><option>a<option hidden>b<option>c</select>d": "One\na\nc\nd",
    "<pre> a\n  b</pre>": " a\n  b",
    '<a title="1 > 2" href=x>link</a> <!-- <p>no --> on': "link on",
    "2 < 3 & 4 > 3": "2 < 3 & 4 > 3",
    "<td>x</td></p></table>y": "xy",
    "<textarea><b>as is</b></textarea>": "<b>as is</b>",
    "text <a href='": "text",
    "": "",
}


@pytest.mark.parametrize("html", CASES)
def test_layout(html):
    assert visible_text(html) == CASES[html]


@pytest.mark.parametrize("part", ["<", "<a '", "<a x='", "<a x='>", "<div>", "<table>", "<table><td>", "<!--", "<li>", "</p>", "<p><b>", "&", "<b style='(", "<b x ", "<svg><g>", "<math><mi>", "<select><option>", "<svg><p>"])
def test_time_follows_length(part):
    began = time.process_time()
    visible_text(part * 30_000)
    visible_text(f"<b style=\"{part.replace('>', '') * 30_000}\" {part.replace('>', '') * 30_000}>")
    assert time.process_time() - began < 10


def test_column(spark):
    rows = spark.createDataFrame([(1, "<p>a"), (2, None), (3, "")], "page_id long, html string")
    assert {r.page_id: r.text for r in rows.select("page_id", page_text("html").alias("text")).collect()} == {1: "a", 2: None, 3: ""}
    assert rows.limit(0).select(page_text("html")).collect() == []
