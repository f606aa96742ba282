"""Main text of web pages by scoring the document tree.

Each paragraph passes points, one for itself, one for each comma and one for every hundred
characters, to the elements around it, fewer the farther they are. An element's points are
discounted by its link density. The element with most points is the main container; its
siblings are kept as well if they hold text of their own rather than links, however short they are. Beside
an article element, which should be complete, they need some weight too.

Forms, and elements whose class or id names a menu, an advert or the like, are dropped before that, unless
the article itself lies in them: wrappers and articles often name their side bars or topics there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from auditlake.llm.texts import slices

# Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul".split()
)
# Blocks that pass their points to the element around them.
PARAGRAPHS = frozenset("blockquote dd dt h1 h2 h3 h4 h5 h6 hgroup li p pre td th".split())
ARTICLES = frozenset({"article", "main"})
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of an article.
NO_TEXT = frozenset(
    "annotation aside audio button canvas datalist dialog footer head iframe label menu nav noframes noscript object "
    "optgroup option script search select style svg template textarea title video".split()
)
# Words of class names and ids that mark menus, adverts, notices, comments and the like.
NO_TEXT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist consent "
    "cookie cookies disclaimer disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination pager popup promo promoted promotion related replies respond share sharing sidebar signup social "
    "sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
# Those of parts that can be longer than the article.
LONG_PART_WORDS = frozenset("comment comments commentlist consent cookie cookies disclaimer disqus gdpr replies respond".split())
NO_TEXT_ROLES = frozenset("alert banner complementary contentinfo dialog menu navigation search".split())
# A start tag on the left ends an open element on the right, up to the nearest element that can hold it.
ENDED_BY = {
    **{tag: ({"p"}, frozenset({"button"})) for tag in BLOCKS - {"html", "body", "li", "dd", "dt", "tr", "td", "th"}},
    "li": ({"li", "p"}, frozenset({"ul", "ol", "menu"})),
    "dd": ({"dd", "dt", "p"}, frozenset({"dl"})),
    "dt": ({"dd", "dt", "p"}, frozenset({"dl"})),
    "tr": ({"tr", "td", "th", "p"}, frozenset({"table"})),
    "td": ({"td", "th", "p"}, frozenset({"tr", "table"})),
    "th": ({"td", "th", "p"}, frozenset({"tr", "table"})),
    "option": ({"option"}, frozenset({"select"})),
}
# Elements nested deeper become siblings, as in browsers.
DEEPEST = 256
MOST_LINKED = 0.5
SIBLING_SHARE = 0.1
# How many times the points of all unmarked text a marked element needs to count as the article.
MARKED_LEAD = 2


class Element:
    """An element with its texts and child elements in page order."""

    __slots__ = ("tag", "parent", "items", "dropped", "marked", "long_part", "in_article", "depth", "points", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, dropped: bool = False, words: frozenset[str] = frozenset()):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        is_marked = tag == "form" or bool(words)
        self.marked: Element | None = self if is_marked else parent and parent.marked  # the nearest marked element around the text
        self.long_part = not words.isdisjoint(LONG_PART_WORDS)
        self.in_article = tag in ARTICLES or parent is not None and parent.in_article
        self.depth = parent.depth + 1 if parent else 0
        self.items: list[str | Element] = []
        self.points, self.chars, self.linked = 0.0, 0, 0

    @property
    def link_density(self) -> float:
        return self.linked / self.chars if self.chars else 0.0

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_density)


def _is_dropped(tag: str, attrs: list[tuple[str, str | None]], within_article: bool) -> bool:
    if tag in ("html", "body", "main"):
        return False
    if tag in NO_TEXT or tag == "header" and not within_article:
        return True
    return any(name == "hidden" or name == "role" and value in NO_TEXT_ROLES for name, value in attrs)


def _marking_words(tag: str, attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    """The words in the element's class and id that speak against its text."""
    if tag in ("html", "body", "main"):
        return frozenset()
    names = (value.lower() for name, value in attrs if name in ("class", "id") and value)
    return NO_TEXT_WORDS.intersection(word for value in names for word in re.split(r"[^a-z]+", value))


class _TreeBuilder(HTMLParser):
    """Builds the tree of a page, however its tags are nested."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None)
        self.opened: Counter[str] = Counter()
        self.marked: list[Element] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.open.items.append(" ")
        if tag in ("html", "body") and self.open is self.root and not attrs or tag in VOID and tag != "hr":
            return
        if tag in ENDED_BY:
            ended, holders = ENDED_BY[tag]
            self._close(ended, holders)
        if tag in BLOCKS and self.open.tag == "head":  # a head that was never closed
            self._close({"head"})
        parent = self.open.parent if self.open.depth >= DEEPEST else self.open
        element = Element(tag, parent, parent.dropped or _is_dropped(tag, attrs, parent.in_article), _marking_words(tag, attrs))
        if element.marked is element and not element.dropped:
            self.marked.append(element)
        parent.items.append(element)
        if tag not in VOID:
            self.open = element
            self.opened[tag] += 1

    def _close(self, tags: Iterable[str], holders: frozenset[str] = frozenset()) -> None:
        """Close the outermost open element of ``tags`` within the nearest of ``holders``, or else the innermost."""
        if not any(self.opened[tag] for tag in tags):
            return
        found, at = None, self.open
        while at.parent is not None and at.tag not in holders and (holders or found is None):
            found = at if at.tag in tags else found
            at = at.parent
        while found is not None and self.open is not found.parent:
            self.opened[self.open.tag] -= 1
            self.open = self.open.parent

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.open.items.append(" ")
        self._close({tag})

    def handle_data(self, data: str) -> None:
        if not self.open.dropped:
            self.open.items.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    if builder.marked:
        _drop_marked(builder.marked, _blocks(builder.root))
    return builder.root


class _Block:
    """A block of text, which runs until the next block element begins or ends."""

    __slots__ = ("element", "parts", "linked")

    def __init__(self, element: Element):
        self.element, self.parts, self.linked = element, [], 0


def _blocks(root: Element) -> list[tuple[Element, str, int]]:
    """The element, text and number of linked characters of each block that has text, in page order."""
    blocks: list[_Block] = [_Block(root)]
    stack: list[tuple[Element, Element, bool, Iterator]] = [(root, root, False, iter(root.items))]
    while stack:
        element, block, linked, items = stack[-1]
        for item in items:
            if isinstance(item, str):
                blocks[-1].parts.append(item)
                blocks[-1].linked += len(item) * linked
            elif not item.dropped:
                is_block = item.tag in BLOCKS
                if is_block:
                    blocks.append(_Block(item))
                stack.append((item, item if is_block else block, linked or item.tag == "a", iter(item.items)))
                break
            elif item.tag in BLOCKS:
                blocks.append(_Block(block))
        else:
            stack.pop()
            if element.tag in BLOCKS and stack:
                blocks.append(_Block(stack[-1][1]))
    texts = ((b.element, " ".join("".join(b.parts).split()), b.linked) for b in blocks)
    return [(element, text, min(linked, len(text))) for element, text, linked in texts if text]


def _points(text: str) -> float:
    return 1 + text.count(",") + len(text) / 100


def _has_title(element: Element, marked: Element) -> bool:
    """Whether the way from ``element`` up to ``marked`` leads through a page title or an article."""
    at = element
    while at is not marked and at.tag != "h1" and at.tag not in ARTICLES:
        at = at.parent
    return at.tag == "h1" or at.tag in ARTICLES


def _within_long_part(element: Element | None) -> bool:
    while element is not None and not element.long_part:
        element = element.parent
    return element is not None


def _drop_marked(marked: list[Element], blocks: list[tuple[Element, str, int]]) -> None:
    """Drop the marked elements, except those around the article.

    Text counts for the nearest marked element around it. If one of them has far more points than all text
    outside marked elements, the article is there. Comments and legal notices can be that long too, so they
    must also hold a title or an article element, and not lie within others.
    """
    points: dict[int, float] = {id(element): 0.0 for element in marked}
    titled: set[int] = set()
    unmarked = 0.0
    for element, text, linked in blocks:
        own = _points(text) * (1 - linked / len(text))
        if element.marked is None:
            unmarked += own
            continue
        points[id(element.marked)] += own
        if element.marked.long_part and _has_title(element, element.marked):
            titled.add(id(element.marked))
    able = [e for e in marked if (not e.long_part or id(e) in titled) and not _within_long_part(e.parent)]
    best = max(able, key=lambda element: points[id(element)], default=None)
    around = set()
    if best is not None and points[id(best)] > MARKED_LEAD * unmarked:
        at: Element | None = best
        while at is not None:
            around.add(id(at))
            at = at.parent
    for element in marked:
        element.dropped = id(element) not in around


def _pass_points(blocks: list[tuple[Element, str, int]]) -> list[Element]:
    """Pass the points of each block to the elements around it; return those elements."""
    scored: dict[int, Element] = {}
    for element, text, linked in blocks:
        points = _points(text)
        distance = 0 if element.tag in PARAGRAPHS else 1
        at: Element | None = element
        while at is not None:
            at.chars += len(text)
            at.linked += linked
            if distance:
                at.points += points / distance
                scored[id(at)] = at
            distance += 1
            at = at.parent
    return list(scored.values())


def main_text(html: str) -> str:
    """The blocks of the page's article, one a line, with white space inside a block as one space."""
    blocks = _blocks(parse(html))
    if not blocks:
        return ""
    best = max(_pass_points(blocks), key=lambda element: element.score)
    at: Element | None = best
    while at is not None and at.tag not in ARTICLES:
        at = at.parent
    best = at or best
    kept = {id(best)}
    for sibling in best.parent.items if best.parent else []:
        if isinstance(sibling, Element) and sibling.chars and sibling.link_density <= MOST_LINKED:
            if best.tag not in ARTICLES or sibling.score >= SIBLING_SHARE * best.score:
                kept.add(id(sibling))
    lines = []
    for element, text, _ in blocks:
        at = element
        while at is not None and id(at) not in kept:
            at = at.parent
        if at is not None:
            lines.append(text)
    return "\n".join(lines)


EXTRACTED = "page_id long, url string, text string, n_chars long"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each page and its length in characters.

    A null or empty page, or one without text, gives an empty text. Repeated rows and null ids or
    addresses are kept as they are; other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(html) if html else "" for html in batch.column("html").to_pylist()]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, EXTRACTED)
