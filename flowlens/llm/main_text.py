"""The main text of web pages, found by the distribution of text over lines.

Markup is stripped so that each block of a page becomes a line. The lengths of the lines are summed over
short windows that slide down the page: the main text begins where the sums surge and ends where they dive
to nothing, and everything between is kept. Links count for nothing, nor do elements that never hold main
text, such as menus, forms, adverts and reader comments; these are left out of the result as well.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlens.functions.workers import ship_module
from flowlens.llm.workers import portions

ship_module(__name__)

WINDOW = 3
SURGE = 100  # characters in a window; less on pages whose fullest window has under five times as many
# HTML elements without an end tag.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# HTML elements that run on within a line of text.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup td th time tt u var wbr".split())
# HTML elements that hold no main text, and those of them that take no room on the page.
ASIDE = set("aside button canvas dialog footer form menu nav object option select".split())
UNSEEN = set("noscript svg template".split())
# An open element of these ends where the next of its kind, or for a paragraph any block, begins.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
# Words of a class, id or role that mark elements without main text, and words that mark the main text.
ASIDE_NAME = re.compile(
    r"(?<![a-z])(ads?|adverts?|advertisements?|adsense|sponsor(ed|s)?|promo(tion)?s?|banners?|cookies?|consent|gdpr|notices?|popup|"
    r"modal|overlay|newsletter|subscri(be|ption)|signup|login|search|share|sharing|social|comments?|commentlist|disqus|respond|"
    r"repl(y|ies)|sidebars?|widgets?|related|recommended|recommendations|menu|nav|navbar|navigation|breadcrumbs?|footer|"
    r"masthead|toolbar|pager|pagination|complementary|contentinfo)(?![a-z])", re.I)
MAIN_NAME = re.compile(r"(?<![a-z])(article|post|entry|story|content|main)(?![a-z])", re.I)
HEADER_NAME = re.compile(r"(?<![a-z])header(?![a-z])", re.I)
# Names such as has-sidebar or no-comments, which tell of other elements.
OTHER_NAME = re.compile(r"\S*(?<![a-z])(has|no|with|without)(?![a-z])\S*", re.I)
NEVER_ASIDE = {"html", "body", "main"}

ATTRIBUTES = r"""(?:[^>"'=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+|["'])*+"""
# What a page consists of; every choice matches where it begins, so broken markup takes no longer than sound markup.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(script|style|title|textarea|iframe|xmp)(?=[\s/>]){ATTRIBUTES}(?:>|\Z).*?(?:</\1(?=[\s/>])[^>]*+(?:>|\Z)|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)"
    r"|(?P<text>[^<]++|<)", re.I | re.S)
ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"']+))?""")


class Lines:
    """The blocks of a page as ``lines``: text, its characters outside links, and how surely it is main text.

    Sureness is 3 in an article, 2 in a main element, 1 where a class or id says so, else 0. An element
    without main text leaves a gap of empty lines, so that no window spans it.
    """

    def __init__(self, page: str):
        self.lines: list[tuple[str, int, int]] = []
        self.open: list[tuple[str, bool, int]] = []  # element, whether it holds no main text, sureness
        self.names: Counter[str] = Counter()
        self.text: list[str] = []
        self.plain = 0
        for token in TOKEN.finditer(page):
            if token["text"]:
                self.add(token["text"])
            elif token["tag"] and token["end"]:
                self.close(token["tag"].lower())
            elif token["tag"]:
                self.begin(token["tag"].lower(), token["attributes"])
        self.end_line()

    def end_line(self) -> None:
        text = " ".join(unescape("".join(self.text)).split())
        if text:
            self.lines.append((text, self.plain, self.open[-1][2] if self.open else 0))
        self.text, self.plain = [], 0

    def pop(self, name: str) -> None:
        """Close the innermost open element of this name and all within it."""
        while self.names[name]:
            closed = self.open.pop()[0]
            self.names[closed] -= 1
            if closed == name:
                break

    def begin(self, tag: str, attributes: str) -> None:
        if tag not in INLINE:
            self.end_line()
            if self.names["p"]:
                self.pop("p")
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        if tag in SIBLINGS and self.open and self.open[-1][0] in SIBLINGS[tag]:
            self.pop(self.open[-1][0])
        if tag in EMPTY:
            return
        aside, sure = self.open[-1][1:] if self.open else (False, 0)
        values = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(attributes)} if attributes else {}
        names = OTHER_NAME.sub("", " ".join(values.get(k, "") for k in ("class", "id", "role", "itemprop")))
        if not aside and tag not in NEVER_ASIDE:
            top = not sure and not MAIN_NAME.search(names) and (tag == "header" or HEADER_NAME.search(names))
            unseen = (tag in UNSEEN or "hidden" in values or values.get("aria-hidden") == "true"
                      or "display:none" in values.get("style", "").replace(" ", ""))
            aside = bool(top or unseen or tag in ASIDE or ASIDE_NAME.search(names))
            if aside and not unseen and tag not in INLINE:
                self.lines += [("", 0, 0)] * WINDOW
        if tag == "article" or "articleBody" in names:
            sure = 3
        elif tag not in ("html", "body"):
            sure = max(sure, 2 if tag == "main" or values.get("role") == "main" else 1 if MAIN_NAME.search(names) else 0)
        self.open.append((tag, aside, sure))
        self.names[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        self.pop(tag)

    def add(self, data: str) -> None:
        if self.open and self.open[-1][1]:
            return
        self.text.append(data)
        if not self.names["a"] or any(self.names[f"h{k}"] for k in range(1, 7)):
            self.plain += len(data.strip())


def main_text(html: str) -> str:
    """The blocks of a page's main text, joined by line feeds; white space within a block is one space."""
    lines = Lines(html).lines
    plain = Counter()
    for _, size, sure in lines:
        plain[sure] += size
    above = {least: sum(size for sure, size in plain.items() if sure >= least) for least in range(4)}
    least = next(k for k in (3, 2, 1, 0) if above[k] and (k > 1 or 2 * above[k] >= above[0]) or not k)
    sizes = [size if sure >= least else 0 for _, size, sure in lines]
    before = [0, *accumulate(sizes)]
    windows = [before[min(k + WINDOW, len(sizes))] - before[k] for k in range(len(sizes))]
    surge = 1 if least > 1 else min(SURGE, max(windows, default=0) / 5)
    kept, inside = [], False
    for (text, _, sure), size, window in zip(lines, sizes, windows):
        inside = window > 0 and (inside or size > 0 and window >= surge)
        if inside and text and sure >= least:
            kept.append(text)
    return "\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the main text of each page; other columns stay.

    A null or empty page, and one without main text, gives an empty text. Rows that repeat are kept.
    """
    others = [c for c in pages.columns if c not in ("html", "text")]
    schema = ", ".join([*(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in others), "text string"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in portions(batches, "html"):
            texts = pa.array([main_text(html) for html in part.column(len(others)).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*part.columns[:len(others)], texts], [*others, "text"])

    return pages.select(*others, F.coalesce("html", F.lit("")).alias("html")).mapInArrow(run, schema)
