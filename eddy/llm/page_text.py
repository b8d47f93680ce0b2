"""Visible text of HTML pages, laid out with block spacing, list marks and aligned table cells."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from eddy.llm.words import pieces

TAG = re.compile(r"<!--|<[!?]|<(/?)([a-zA-Z][^\s/>]*)")
TAG_END = re.compile(r""">|=[ \t\n\r\f]*(["'])""")
SPACES = re.compile(r"[ \t\n\r\f]+")
ATTRIBUTE = re.compile(r"""([^ \t\n\r\f/>][^ \t\n\r\f/>=]*)(?:[ \t\n\r\f]*=[ \t\n\r\f]*(?:"([^"]*)"|'([^']*)'|([^ \t\n\r\f>]*)))?""")
STYLE_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.S)
#: One declaration; a semicolon inside quotes or brackets does not end it.
DECLARATION = re.compile(r"""(?:[^;"'(]|"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|\([^)]*(?:\)|\Z))+""")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Any other start tag, and any text, ends an open head.
HEAD = set("head html base basefont bgsound link meta title style script template noscript noframes".split())
#: Elements whose content is no markup, and elements that are never shown.
RAW = set("script style textarea title xmp iframe noembed noframes".split())
UNSEEN = set("head script style title template noscript iframe noembed noframes datalist object audio video".split())
PARTS = set("tr td th thead tbody tfoot caption".split())
#: Blank line around these, line break around those.
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote article section figure hr form fieldset".split())
LINE = set("div li dt dd tr header footer nav main aside address body figcaption details summary legend option caption".split())

#: What the content of an element is, by what surrounds it: a page (""), a drawing, a label in it, or a formula.
CONTENT = {
    ("", "svg"): "drawing", ("drawing", "text"): "label", ("drawing", "foreignobject"): "",
    ("", "math"): "formula", **{("formula", tag): "" for tag in "mi mn mo ms mtext".split()},
}
#: Parts of drawings and formulas that are only described, defined or left blank.
UNDRAWN = set("desc metadata defs symbol clippath mask marker pattern annotation annotation-xml mphantom".split())
#: Formula elements whose parts stand apart, such as the numbers of a fraction.
SPREAD = set("mfrac mroot msub msup msubsup munder mover munderover mmultiscripts mtr mtable".split())
#: These tags of a page end a drawing or formula that was left open.
PAGE_ONLY = set(
    "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 head hr i img li menu meta nobr ol p pre ruby s"
    " small span strong strike sub sup table tt u ul var".split()
)

#: A start tag ends these open elements, unless one of the limits is open further in.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"table"})),
    "tr": ({"tr", "td", "th", "caption"}, {"table"}),
    **dict.fromkeys(("thead", "tbody", "tfoot"), ({"thead", "tbody", "tfoot", "tr", "td", "th", "caption"}, {"table"})),
    **dict.fromkeys(("option", "optgroup"), ({"option"}, {"select"})),
    **dict.fromkeys(("select", "input", "textarea"), ({"select"}, set())),
    "body": ({"head"}, set()),
    **dict.fromkeys((APART | LINE) - {"li", "dt", "dd", "tr", "caption", "body", "option"}, ({"p"}, {"table", "td", "th", "li"})),
}


def attributes_of(source: str) -> dict[str, str]:
    """Attributes of a start tag by lower-case name; of two with one name, the first counts."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


def conceals(attributes: dict[str, str]) -> bool:
    """Whether an element with these attributes is not shown; a declared ``display`` overrides ``hidden``."""
    declared: dict[str, tuple[str, bool]] = {}
    for part in DECLARATION.findall(STYLE_COMMENT.sub("", attributes.get("style", ""))):
        name, _, value = part.lower().partition(":")
        value, urgent, _ = value.partition("!")
        if urgent or not declared.get(name.strip(), ("", False))[1]:
            declared[name.strip()] = value.strip(), bool(urgent)
    display, visibility = (declared.get(name, ("", False))[0] for name in ("display", "visibility"))
    return display == "none" or not display and "hidden" in attributes or visibility in ("hidden", "collapse")


class Flow:
    """Text as it is laid out: runs of white space become one space, breaks wait until more text comes."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.gap, self.space, self.marked = 0, False, False

    def say(self, text: str, exact: bool = False) -> None:
        shown = text if exact else SPACES.sub(" ", text).strip(" ")
        if not shown:
            self.space = self.space or bool(text)
            return
        if self.parts:
            between = "\n" * self.gap or (" " if not exact and (self.space or text[0] in " \t\n\r\f") else "")
            self.parts.append(between)
        self.parts.append(shown)
        self.gap, self.space, self.marked = 0, not exact and text[-1] in " \t\n\r\f", False

    def part(self, lines: int) -> None:
        if not self.marked:  # the text of a list item stays beside its mark
            self.gap, self.space = max(self.gap, lines), False

    def mark(self, text: str) -> None:
        self.part(1)
        self.say(text, exact=True)
        self.space = self.marked = True

    def text(self) -> str:
        return "".join(self.parts)


def aligned(rows: list[list[str]], widest: int = 60) -> str:
    """Table rows with cells of a column below each other; a column of longer texts is not padded."""
    widths: dict[int, int] = {}
    for row in rows:
        for i, cell in enumerate(row):
            widths[i] = max(widths.get(i, 0), *(len(line) for line in cell.split("\n")))
    lines = []
    for row in rows:
        cells = [cell.split("\n") for cell in row]
        for n in range(max(map(len, cells), default=0)):
            shown = [(c[n] if n < len(c) else "").ljust(widths[i] if widths[i] <= widest else 0) for i, c in enumerate(cells)]
            lines.append("  ".join(shown).rstrip())
    return "\n".join(line for line in lines if line)


class Select:
    """A choice: a list box shows all options, a closed one only the chosen option."""

    def __init__(self, attributes: dict[str, str]) -> None:
        size = attributes.get("size", "").strip()
        self.listed = "multiple" in attributes or size.isdecimal() and int(size[:9]) > 1
        self.attributes: dict[str, str] = {}
        self.options: list[str] = []
        self.first = self.chosen = None

    def add(self, text: str, concealed: bool) -> None:
        """The option that ends, with the attributes of its start tag."""
        text = self.attributes.get("label") or text
        if "selected" in self.attributes:
            self.chosen = text
        if self.first is None and "disabled" not in self.attributes:
            self.first = text
        if not concealed:
            self.options.append(text)

    def shown(self) -> list[str]:
        return self.options if self.listed else [self.chosen if self.chosen is not None else self.first or ""]


class Layout:
    """Builds the open part of the element tree tag by tag and lays out what is visible."""

    def __init__(self) -> None:
        self.open: list[tuple[str, bool, str]] = []
        self.count: Counter = Counter()
        self.flows, self.tables, self.lists = [Flow()], [], []
        self.selects: list[Select] = []
        self.hidden = self.exact = 0

    def start(self, tag: str, source: str) -> None:
        if self.open and self.open[-1][0] == "head":
            if tag in ("head", "html"):
                return
            if tag not in HEAD:
                self.leave(len(self.open) - 1)
        around = self.content()
        if around and tag in PAGE_ONLY:
            while self.content():
                self.leave(len(self.open) - 1)
            around = ""
        ends, limits = ((), ()) if around else IMPLIED.get(tag, ((), ()))
        if any(self.count[e] for e in ends):
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in limits:
                    break
                if self.open[i][0] in ends:
                    last = i
                    while last and tag in PARTS and self.open[last - 1][0] in ends:
                        last -= 1
                    self.leave(last)
                    break
        if tag in PARTS and not self.tables:
            return  # a table part outside a table has no effect
        if tag in ("td", "th") and self.tables and not self.tables[-1]:
            self.tables[-1].append([])
        attributes = attributes_of(source) if source else {}
        around = self.content()
        within = CONTENT.get((around, tag), around)
        concealed = tag in UNSEEN or bool(around) and tag in UNDRAWN or bool(attributes) and conceals(attributes)
        if (around or within) and source.endswith("/"):
            return  # only drawings and formulas have elements without an end tag of their own
        flow = self.flows[-1]
        if not self.hidden and not concealed:
            if tag == "br":
                flow.gap, flow.space = min(2, flow.gap + 1), False
            elif within == "label" != around:
                flow.part(1)
            elif around == "formula" and (tag in SPREAD or self.open[-1][0] in SPREAD):
                flow.space = True
            elif (tag in APART or tag in LINE) and not (tag == "option" and self.selects):
                flow.part(2 if tag in APART and not (self.lists and tag in ("ul", "ol")) else 1)
        if tag in VOID:
            return
        self.open.append((tag, concealed, within))
        self.count[tag] += 1
        self.hidden += concealed
        self.exact += tag == "pre"
        if tag == "table":
            self.tables.append([])
        elif tag == "tr":
            self.tables[-1].append([])
        elif tag in ("td", "th"):
            self.flows.append(Flow())
        elif tag == "select":
            self.selects.append(Select(attributes))
            self.flows.append(Flow())  # takes what stands outside the options
        elif tag == "option" and self.selects:
            self.selects[-1].attributes = attributes
            self.flows.append(Flow())
        elif tag in ("ul", "ol"):
            self.lists.append(0 if tag == "ol" else None)
        elif tag == "li" and not self.hidden:
            if self.lists and self.lists[-1] is not None:
                self.lists[-1] += 1
            mark = f"{self.lists[-1]}." if self.lists and self.lists[-1] else "-"
            flow.mark("  " * (len(self.lists) - 1) + mark)

    def content(self) -> str:
        """What the innermost open element holds, see ``CONTENT``."""
        return self.open[-1][2] if self.open else ""

    def end(self, tag: str) -> None:
        if not self.count[tag]:
            return None
        limit = "table" if tag in PARTS else None
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                return self.leave(i)
            if self.open[i][0] == limit or self.open[i][0] in ("td", "th") and tag not in PARTS and tag != "table":
                return None
        return None

    def leave(self, depth: int) -> None:
        """Close the open elements from the innermost to the one at ``depth``."""
        while len(self.open) > depth:
            tag, concealed, within = self.open.pop()
            self.count[tag] -= 1
            self.exact -= tag == "pre"
            if tag in ("td", "th"):
                cell = self.flows.pop().text()
                if not self.hidden:
                    self.tables[-1][-1].append(cell)
            elif tag == "table":
                rows = aligned(self.tables.pop())
                if not self.hidden:
                    self.flows[-1].part(2)
                    self.flows[-1].say(rows, exact=True)
            elif tag in ("ul", "ol"):
                self.lists.pop()
            elif tag == "option" and self.selects:
                self.selects[-1].add(self.flows.pop().text(), concealed)
            elif tag == "select":
                self.flows.pop()
                select = self.selects.pop()
                if not self.hidden:
                    for text in select.shown():
                        if select.listed:
                            self.flows[-1].part(1)
                        self.flows[-1].say(f" {text} ")
                    if select.listed:
                        self.flows[-1].part(1)
            elif within == "label" != self.content() and not self.hidden:
                self.flows[-1].part(1)
            elif within == "formula" and tag in SPREAD and not self.hidden:
                self.flows[-1].space = True
            self.hidden -= concealed
            if not self.hidden and not concealed and (tag in APART or tag in LINE) and not (tag == "option" and self.selects):
                self.flows[-1].marked = False
                self.flows[-1].part(2 if tag in APART and not (self.lists and tag in ("ul", "ol")) else 1)

    def say(self, text: str) -> None:
        if self.open and self.open[-1][0] == "head" and text.strip(" \t\n\r\f"):
            self.leave(len(self.open) - 1)
        if text and not self.hidden and self.content() != "drawing":
            self.flows[-1].say(unescape(text) if "&" in text else text, exact=self.exact > 0)


def tag_end(html: str, at: int, alone: set[str]) -> int:
    """Where the tag around ``at`` ends; a ``>`` inside a quoted value does not count.

    ``alone`` remembers which quotes do not occur again, so that they are looked for once.
    """
    while found := TAG_END.search(html, at):
        at, quote = found.end(), found[1]
        if not quote:
            return at
        if quote not in alone:
            close = html.find(quote, at)
            if close < 0:
                alone.add(quote)
            else:
                at = close + 1
    return len(html)


def visible_text(html: str) -> str:
    """All text of a page that a reader sees. An unfinished comment or tag at the end is not text."""
    page, at, alone = Layout(), 0, set()
    while tag := TAG.search(html, at):
        page.say(html[at : tag.start()])
        name = (tag[2] or "").lower()
        if tag[0] == "<!--":
            close = html.find("-->", tag.end())
            at = close + 3 if close >= 0 else len(html)
            continue
        at = tag_end(html, tag.end(), alone)
        if tag[1]:
            page.end(name)
        elif name:
            page.start(name, html[tag.end() : at - 1])
            if name in RAW and page.open and page.open[-1][0] == name:
                close = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at)
                page.say(html[at : close.start() if close else len(html)])
                at = close.start() if close else len(html)
    page.say(html[at:])
    page.leave(0)
    return page.flows[0].text()


def page_text(html: Column) -> Column:
    """Visible text of each page. Null stays null; unclosed and misplaced tags are mended as browsers do."""

    def run(html: pa.Array) -> pa.Array:
        parts = [
            pa.array([None if h is None else visible_text(h) for h in p.column("html").to_pylist()], pa.string())
            for p in pieces([pa.record_batch([html], ["html"])], "html")
        ]
        return pa.concat_arrays([pa.array([], pa.string()), *parts])

    return F.arrow_udf(run, "string")(html)
