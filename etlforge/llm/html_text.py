"""Main text of web pages by scoring the containers of their paragraphs.

Each paragraph earns points for its length and commas and passes them to its
ancestors, half as many at every level. A container's points are reduced by
the share of its text that stands in links. The best container is the article.
Where the page marks its article, that is kept alone; else its siblings are kept too,
and other parts of the page with real paragraphs, unless they are mostly links.

Navigation, notices, adverts, forms and the like are left out wherever they stand.
Many are told by their class only, and pages name their own layout in the same words
(``has-sidebar``), so what holds the article is never left out for its class.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etlforge.llm.corpus import read_table

# Elements whose text is never shown or belongs to controls.
SKIPPED = frozenset("""script style noscript template svg math iframe object canvas head title button
    select option textarea input label audio video""".split())
# Elements beside an article; a form may also hold the whole page.
BESIDE = frozenset("nav footer aside dialog menu form".split())
# Elements that stand on lines of their own.
BLOCKS = frozenset("""html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th
    caption blockquote pre figure figcaption header hr address details summary fieldset center""".split())
# Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of the same kind ends.
SELF_CLOSING = {"p": BLOCKS - {"html", "body"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
                "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
# Words in class or id of elements around an article.
AROUND = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|newsletter|subscribe|signup|popup|modal|"
                    r"nav\w*|menu|breadcrumbs?|sidebar|footer|masthead|comments?|disqus|replies|related|recommended|share|social|"
                    r"widget|toolbar|pagination|pager)(?:$|[\s_-])", re.I)
# Those of them that never describe what holds an article.
ALWAYS_AROUND = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|cookies?|consent|newsletter|popup|modal|comments?|disqus|replies)(?:$|[\s_-])", re.I)
AROUND_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert".split())
_SPACE = re.compile(r"\s+")
_CLOSERS = frozenset().union(*SELF_CLOSING.values())
# Characters of a text block that is taken for a paragraph wherever it stands.
PARAGRAPH = 80


class Element:
    """``skipped``: its text is left out. ``doubtful``: only its class says so."""
    __slots__ = ("tag", "parent", "parts", "skipped", "doubtful", "points", "score", "length", "linked", "longest")

    def __init__(self, tag: str, parent: Element | None, skipped: bool = False, doubtful: bool = False):
        self.tag, self.parent, self.skipped, self.doubtful = tag, parent, skipped, doubtful
        self.parts: list[Element | str] = []
        self.points = self.score = 0.0
        self.length = self.linked = self.longest = 0


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self._open = Element("html", None)
        self._depth: Counter[str] = Counter()  # open elements by tag
        self._self_closing = 0  # open elements that a start tag can end

    def _enter(self, element: Element) -> None:
        self._open.parts.append(element)
        self._open = element
        self._depth[element.tag] += 1
        self._self_closing += element.tag in SELF_CLOSING

    def _leave(self, element: Element) -> None:
        """Close everything down from this element."""
        while self._open is not element.parent:
            self._depth[self._open.tag] -= 1
            self._self_closing -= self._open.tag in SELF_CLOSING
            self._open = self._open.parent

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._open.parts.append(" ")
        if tag in VOID:
            if tag == "hr":
                self._open.parts.append(Element(tag, self._open, True))
            return
        if tag in ("html", "body"):
            return
        if self._self_closing and tag in _CLOSERS:
            at = self._open
            while at.parent is not None and at.tag not in ("article", "section", "div", "ul", "ol", "table", "dl"):
                if tag in SELF_CLOSING.get(at.tag, ()):
                    self._leave(at)
                    break
                at = at.parent
        about = dict(attrs)
        named = " ".join(about.get(k) or "" for k in ("class", "id"))
        article = tag in ("article", "main")
        certain = (tag in SKIPPED or tag in BESIDE and tag != "form" or "hidden" in about or about.get("role") in AROUND_ROLES
                   or tag == "header" and not (self._depth["article"] or self._depth["main"])
                   or not article and ALWAYS_AROUND.search(named) is not None)
        doubtful = not certain and (tag == "form" or not article and AROUND.search(named) is not None)
        self._enter(Element(tag, self._open, certain or doubtful, doubtful))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self._depth[tag]:
            return
        at = self._open
        while at.tag != tag:
            # An end tag inside a block does not end the block.
            if at.tag in BLOCKS and tag not in BLOCKS and tag not in SKIPPED:
                return
            at = at.parent
        self._leave(at)

    def handle_data(self, data: str) -> None:
        self._open.parts.append(data)


def _blocks(element: Element) -> Iterator[str]:
    """Texts of the element's blocks in page order, with white space as found."""
    line: list[str] = []
    stack = [iter(element.parts)]
    kinds = [True]
    while stack:
        part = next(stack[-1], None)
        if part is None:
            stack.pop()
            if kinds.pop() and line:
                yield "".join(line)
                line = []
        elif isinstance(part, str):
            line.append(part)
        else:
            block = part.tag in BLOCKS
            if block and line:
                yield "".join(line)
                line = []
            if not part.skipped:
                stack.append(iter(part.parts))
                kinds.append(block)


def _in_page_order(root: Element, doubtful: bool) -> list[Element]:
    """The elements that aren't skipped, parents first; with the ``doubtful`` ones if wanted."""
    order = [root]
    for element in order:
        order.extend(p for p in reversed(element.parts) if isinstance(p, Element) and (not p.skipped or doubtful and p.doubtful))
    return order


def _score(order: list[Element]) -> None:
    """Lengths, paragraph points and scores of elements given parents first."""
    inline: dict[int, int] = {}
    for element in order:
        element.score = element.length = element.linked = element.longest = 0
    for element in reversed(order):
        own = "".join([p for p in element.parts if isinstance(p, str)])
        element.length += len(own) - own.count(" ")
        if element.tag == "a":
            element.linked = element.length
        size = len(own.strip()) + inline.pop(id(element), 0)
        element.points = 0.0
        if element.tag not in BLOCKS:
            if element.parent is not None:
                inline[id(element.parent)] = inline.get(id(element.parent), 0) + size
        elif size:
            # A paragraph: a block with text of its own, whatever its tag.
            element.points = (1 + own.count(",") + min(size / 100, 3)) * (1 - element.linked / max(1, element.length))
            element.longest = max(element.longest, size)
        above = element.parent
        if above is None:
            element.score += element.points
        else:
            above.length += element.length
            above.linked += element.linked
            above.longest = max(above.longest, element.longest)
            above.score += element.points + element.score / 2


def _take_back(root: Element) -> None:
    """Keep doubtful elements that hold the article: there is none outside, and they have
    one or nearly all text of the page."""
    order = _in_page_order(root, doubtful=True)
    if not any(e.doubtful for e in order):
        return
    _score(order)
    # Points and marked articles below each element: all, and those outside doubtful ones.
    below = {id(e): [e.points, e.points, *[e.tag in ("article", "main") and e.score > 0] * 2] for e in order}
    for element in reversed(order[1:]):
        mine, above = below[id(element)], below[id(element.parent)]
        for n in (0, 2):
            above[n] += mine[n]
            above[n + 1] += 0 if element.doubtful else mine[n + 1]
    everything, outside, _, articles = below[id(root)]
    open_now = {id(root)}
    for element in order[1:]:
        if id(element.parent) not in open_now:
            continue
        points, free, marked, free_marked = below[id(element)]
        if element.doubtful and not articles and (marked or points >= everything / 2 and points >= 10 * outside):
            element.skipped = element.doubtful = False
            outside, articles = outside + free, articles + free_marked
        if not element.skipped:
            open_now.add(id(element))


def _mostly_links(element: Element) -> bool:
    return element.length == 0 or element.linked > element.length / 4


def _beside(best: Element) -> list[Element]:
    """The best container and all its siblings that are not mostly links, in
    page order. Text and inline elements between blocks are judged together."""
    groups: list[Element] = []
    for part in best.parent.parts:
        if isinstance(part, Element) and (part.tag in BLOCKS or part is best):
            groups.append(part)
            continue
        if not groups or groups[-1].tag != "":
            groups.append(Element("", best.parent))
        line = groups[-1]
        line.parts.append(part)
        if isinstance(part, str):
            line.length += len(part) - part.count(" ")
        elif not part.skipped:
            line.length += part.length
            line.linked += part.linked
    return [e for e in groups if e is best or not e.skipped and not _mostly_links(e)]


def _with_other_parts(best: Element) -> list[Element]:
    """What :func:`_beside` keeps, and parts elsewhere on the page that have paragraphs."""
    before, after, at = [], [], best.parent
    while at.parent is not None:
        if len(at.parent.parts) == 1:  # nothing beside it
            at = at.parent
            continue
        around = [p for p in at.parent.parts if isinstance(p, Element)]
        place = next(n for n, p in enumerate(around) if p is at)
        real = [p is not at and not p.skipped and p.longest >= PARAGRAPH and not _mostly_links(p) for p in around]
        before.extend(p for p, r in zip(around[:place][::-1], real[:place][::-1]) if r)
        after.extend(p for p, r in zip(around[place:], real[place:]) if r)
        at = at.parent
    return before[::-1] + _beside(best) + after


def main_text(html: str | None) -> str:
    """The article of a page: its blocks joined by newlines, white space
    within a block turned into single spaces. Empty if there is none."""
    if not html:
        return ""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    _take_back(builder.root)
    order = _in_page_order(builder.root, doubtful=False)
    _score(order)
    containers = [e for e in order if e.tag in BLOCKS]
    value = {id(e): e.score * (1 - e.linked / max(1, e.length)) for e in containers}
    marked = [e for e in containers if e.tag in ("article", "main") and value[id(e)] > 0]
    best = max(marked or containers, key=lambda e: value[id(e)], default=None)
    if best is None:
        return ""
    if best.parent is None:
        kept = [best]
    elif marked:
        # An article may come in several parts of its kind.
        least = value[id(best)] / 5
        kept = [p for p in best.parent.parts if p is best or isinstance(p, Element) and p.tag == best.tag and not p.skipped
                and value[id(p)] >= least and not _mostly_links(p)]
    else:
        kept = _with_other_parts(best)
    lines = (_SPACE.sub(" ", block).strip() for element in kept for block in _blocks(element))
    return "\n".join(line for line in lines if line)


def extract(pages: DataFrame, html_col: str = "html", out: str = "text") -> DataFrame:
    """All columns of ``pages`` and the main text ``out`` of each. Null and
    empty pages give an empty text. A column already named ``out`` is replaced."""

    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None).astype(object)

    return pages.withColumn(out, texts.asNondeterministic()(F.col(html_col)))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    pages = extract(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
