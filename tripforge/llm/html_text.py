"""Main text of web pages: all of it but menus, adverts, forms, scripts and the like.

Every block element becomes a line of its own, of any length. Elements that look like a menu
or advert are left out unless they hold most of the text of a page that marks no article. Where
the article is not marked, sliding windows over the lines show where text outside links begins and ends;
the lines between are the article. Pages may be broken in any way: the time to read one grows
with its length alone.
"""

import html
import re
from collections import defaultdict
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that never hold text for readers of the article.
UNREAD = {"nav", "aside", "form", "button", "select", "textarea", "noscript", "template", "iframe", "object",
          "svg", "canvas", "audio", "video", "dialog", "menu", "head", "title"}
# Of these, the ones that can wrap a whole page.
WRAPPERS = {"aside", "dialog", "form", "nav"}
# Elements that belong to the page when they stand outside the article.
FRAME = {"header", "footer"}
# Names in class, id or role that mark what is not the article, also together with words for a place or a part.
HINTS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
         "complementary", "cookie", "cookies", "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
         "notice", "notices", "popup", "promo", "related", "search", "share", "sharing", "sidebar", "social", "sponsor",
         "sponsored", "subscribe", "toolbar", "widget"}
PARTS = {"area", "bar", "block", "bottom", "box", "container", "item", "items", "left", "links", "list", "main", "posts", "right",
         "section", "site", "top", "wrapper"}
INLINE = {"a", "abbr", "acronym", "audio", "b", "bdi", "bdo", "big", "button", "canvas", "cite", "code", "data", "del", "dfn",
          "em", "embed", "font", "i", "iframe", "img", "input", "ins", "kbd", "label", "map", "mark", "noscript", "object",
          "output", "picture", "q", "s", "samp", "script", "select", "small", "source", "span", "strike", "strong", "style",
          "sub", "sup", "svg", "template", "textarea", "time", "tt", "u", "var", "video", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements whose content is no markup.
RAW = {"iframe", "script", "style", "textarea", "title"}
# Elements that end where one of the given ones begins; a paragraph ends at any block.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
            "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}}
TABLE = {"table", "tbody", "td", "tfoot", "th", "thead", "tr"}
CONTAINERS = {"aside", "body", "center", "div", "form", "section", "td"}
WINDOW_LINES = 7

_START = re.compile("<(?=[a-zA-Z/!?])")
_OTHER = r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>"
_NAME = r"<(/?)([a-zA-Z][^\s/>]*+)"
_TAG = re.compile(rf"""{_OTHER}|{_NAME}((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)>""", re.S)     # quotes count after = only
_UNQUOTED_TAG = re.compile(f"{_OTHER}|{_NAME}([^>]*+)>", re.S)
_RAW_ENDS = {name: re.compile(rf"</{name}\b", re.I) for name in RAW}
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_SPACE = re.compile(r"\s+")

READ, DOUBTFUL, NEVER = range(3)


def _mark(name: str, attributes: str, in_article: bool) -> int:
    """Whether an element is read, never read, or only if it holds most of the text."""
    if name in UNREAD:
        return DOUBTFUL if name in WRAPPERS else NEVER
    if name == "footer" or (name in FRAME and not in_article):
        return DOUBTFUL
    if name in {"body", "html", "main"} or not attributes:
        return READ
    hints = HINTS if in_article else HINTS | {"header"}
    names = [set(re.findall("[a-z]+", name)) for groups in _NAMED.findall(attributes) for name in "".join(groups).lower().split()]
    return DOUBTFUL if any(words & hints and words <= hints | PARTS for words in names) else READ


def markup(page: str):
    """The tags and comments of a page: (begin, end, "/" for end tags, name, attributes), comments without a name.

    If a quote in a tag is never closed, quotes mean nothing from there on. A tag that the
    page's end cuts off reaches to the end.
    """
    at, tag, unclosed = 0, _TAG, set()
    while start := _START.search(page, at):
        found = tag.match(page, start.start())
        if not found:
            tag = _UNQUOTED_TAG
            found = tag.match(page, start.start())
        if not found:
            yield start.start(), len(page), "", "", ""
            return
        closing, name, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        at = found.end()
        if name in RAW and not closing and name not in unclosed:
            end = _RAW_ENDS[name].search(page, at)
            if end or name in {"script", "style"}:
                at, name = end.start() if end else len(page), ""
            else:
                unclosed.add(name)
        yield found.start(), at, closing, name, attributes


class Outline:
    """The elements of a page as they nest, and its text in pieces.

    Element 0 is the page; all lists have one entry per element. Missing and misplaced end tags
    are treated as browsers do.
    """

    def __init__(self, page: str):
        self.names, self.parents, self.marks = [""], [0], [READ]
        self.articles = [0]             # the outermost <article> or <main> around each element
        self.sizes = [0]                # characters outside links that stand directly in it
        self.pieces = []                # (element, text, characters outside links); None between lines
        self._open, self._blocks, self._places = [0], [0], defaultdict(list)
        at = 0
        for begin, end, closing, name, attributes in markup(page):
            self._read(page[at:begin])
            at = end
            if name and name not in INLINE:
                self.pieces.append(None)
            if closing:
                self._end(name)
            elif name and name not in VOID:
                self._begin(name, attributes)
        self._read(page[at:])

    def _read(self, text: str) -> None:
        element = self._open[-1]
        if text and self.marks[element] != NEVER:
            size = 0 if self._places["a"] else len(text.strip())
            self.sizes[element] += size
            self.pieces.append((element, text, size))

    def _begin(self, name: str, attributes: str) -> None:
        while name not in INLINE:
            last = self.names[self._open[self._blocks[-1]]]
            if last != "p" and name not in ENDED_BY.get(last, ()):
                break
            self._close(self._blocks[-1])
        if attributes.endswith("/") or (name == "a" and "href" not in attributes.lower()):
            return
        parent = self._open[-1]
        article = self.articles[parent]
        if name not in INLINE:
            self._blocks.append(len(self._open))
        self._places[name].append(len(self._open))
        self._open.append(len(self.names))
        self.articles.append(article or (len(self.names) if name in {"article", "main"} else 0))
        self.marks.append(NEVER if self.marks[parent] == NEVER else _mark(name, attributes, article > 0))
        self.names.append(name)
        self.parents.append(parent)
        self.sizes.append(0)

    def _end(self, name: str) -> None:
        if places := self._places[name]:
            cells = [self._places[cell][-1] for cell in ("td", "th") if self._places[cell]]
            outside = self._blocks[-1] if name in INLINE else max(cells, default=0) if name not in TABLE else 0
            if places[-1] >= outside:
                self._close(places[-1])

    def _close(self, place: int) -> None:
        while len(self._open) > place:
            self._places[self.names[self._open.pop()]].pop()
            if self._blocks[-1] == len(self._open):
                self._blocks.pop()

    def _sums(self, sizes: list[int]) -> list[int]:
        """The size of each element with all that it holds."""
        sums = list(sizes)
        for element in range(len(sums) - 1, 0, -1):
            sums[self.parents[element]] += sums[element]
        return sums

    def article(self) -> tuple[list[bool], bool]:
        """Which elements belong to the article, and whether the page marks it as such."""
        sums, everything = self._sums(self.sizes), range(1, len(self.names))
        for least in (sums[0], sums[0] / 2):        # doubtful elements count only if no marked article has text without them
            read = [True]
            for e in everything:
                read.append(read[self.parents[e]] and (self.marks[e] == READ or (self.marks[e] == DOUBTFUL and sums[e] > least)))
            sizes = [size if is_read else 0 for size, is_read in zip(self.sizes, read, strict=True)]
            marked = sum(size for size, article in zip(sizes, self.articles, strict=True) if article)
            if marked:
                break
        sums = self._sums(sizes)
        if 2 * marked >= sums[0] and any(self.articles):
            return [is_read and article > 0 for is_read, article in zip(read, self.articles, strict=True)], True
        # Most text stands elsewhere: articles beside the innermost container that holds most of it are teasers.
        most = max((e for e in everything if self.names[e] in CONTAINERS and 2 * sums[e] > sums[0]), default=0)
        inside = [most == 0]
        for e in everything:
            inside.append(e == most or inside[self.parents[e]])
        return [is_read and (not article or inside[article]) for is_read, article in zip(read, self.articles, strict=True)], False


def text_span(sizes: list[int], width: int = WINDOW_LINES) -> tuple[int, int]:
    """The lines (first, stop) between the surge and the dive of the text outside links.

    ``sizes`` has such characters by line. They are summed over windows of ``width`` lines
    around each line; the text begins at the first window that has any and ends at the last.
    Without any, all lines count.
    """
    totals, side = [0, *accumulate(sizes)], width // 2
    full = [k for k in range(len(sizes)) if totals[min(k + side + 1, len(sizes))] > totals[max(k - side, 0)]]
    return (full[0], full[-1] + 1) if full else (0, len(sizes))


def main_text(page: str | None) -> str:
    """The article of a page, its blocks joined by newlines; empty if there is none.

    Character references are decoded and white space within a block becomes one space.
    """
    outline = Outline(page or "")
    kept, marked = outline.article()
    lines, sizes, held, size = [], [], [], 0
    for piece in [*outline.pieces, None]:
        if piece is None:
            if line := _SPACE.sub(" ", html.unescape("".join(held))).strip():
                lines.append(line)
                sizes.append(size)
            held, size = [], 0
        elif kept[piece[0]]:
            held.append(piece[1])
            size += piece[2]
    first, stop = (0, len(lines)) if marked else text_span(sizes)
    return "\n".join(lines[first:stop])


def page_texts(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Null and empty pages, and pages without an article, give an empty text.
    """
    @F.pandas_udf("string")
    def extract(page: pd.Series) -> pd.Series:
        return page.map(main_text)

    texts = pages.select("page_id", "url", extract(F.coalesce("html", F.lit(""))).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
