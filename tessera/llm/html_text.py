"""Main text of web pages: flat text blocks, told apart by a decision tree.

A page is cut into blocks of text.  Each block is described by its words and link density, by
those of both its neighbours and, as a hint, by the marked area of the page that it stands in.  A decision
tree trained on a small labelled table says whether it belongs to the article.  A mark such as a class name
never decides alone: one that takes in most of the page's text is a wrapper around the article, whatever it is called.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

from pyspark.sql import DataFrame

from tessera.llm.batches import map_text

#: Elements whose content is never text of the page.
_SILENT = frozenset("script style noscript template head title svg math object iframe canvas audio video button select textarea datalist".split())
#: Those in which other tags mean nothing to the page around them.
_SEALED = frozenset("noscript template svg math object select".split())
#: Elements that may stand in a page's head; any other one, or text, ends it.
_HEAD = frozenset("base basefont bgsound head link meta noscript script style template title".split())
#: Elements that stand within a line of text.
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements, and words in a class, id or role, that mark an area of a page: 1 for the article and -1 for its surroundings.
_AREAS = {**dict.fromkeys("article main".split(), 1), **dict.fromkeys("nav footer header form menu dialog aside".split(), -1)}
_NAMES = {
    **dict.fromkeys("article articlebody main post entry story".split(), 1),
    **dict.fromkeys(
        "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
        "cookie cookies disclaimer disqus footer form gdpr login menu modal nav navbar navigation newsletter notice overlay "
        "pagination popup promo promoted replies reply respond search share sharing sidebar signup social sponsor sponsored "
        "subscribe tags toolbar widget".split(), -1,
    ),
}
#: Words in a class that tell what an element has or lacks, not what it is.
_STATES = frozenset("has with no without open closed free enabled disabled".split())
_WORDS = re.compile(r"[a-z]+").findall

#: Words and link density of a block, of the block before and of the one after; the block's area; and
#: whether the block is part of the main text.
EXAMPLES = [
    # Without marks, long blocks with few links are text, and so are short ones between them.
    (45, 0.0, 50, 0.0, 60, 0.0, 0, True), (120, 0.1, 0, 0.0, 80, 0.0, 0, True), (35, 0.05, 5, 0.0, 40, 0.0, 0, True),
    (22, 0.0, 30, 0.0, 4, 1.0, 0, True), (18, 0.2, 60, 0.0, 45, 0.1, 0, True), (30, 0.0, 2, 1.0, 3, 1.0, 0, True),
    (6, 0.0, 70, 0.0, 65, 0.0, 0, True), (3, 0.0, 40, 0.0, 90, 0.0, 0, True), (8, 0.0, 3, 1.0, 75, 0.0, 0, True),
    (7, 0.0, 0, 0.0, 50, 0.0, 0, True), (11, 0.0, 35, 0.0, 28, 0.0, 0, True), (200, 0.0, 0, 0.0, 0, 0.0, 0, True),
    (10, 0.0, 6, 0.0, 55, 0.0, 0, True), (60, 0.0, 9, 0.0, 12, 0.0, 0, True), (90, 0.0, 70, 0.0, 10, 0.0, 0, True),
    (14, 0.0, 12, 0.0, 40, 0.0, 0, True), (16, 0.0, 40, 0.0, 18, 0.0, 0, True), (24, 0.0, 20, 0.0, 14, 0.0, 0, True),
    (5, 0.0, 25, 0.0, 30, 0.0, 0, True), (20, 0.0, 10, 0.0, 9, 0.0, 0, True), (26, 0.0, 70, 0.0, 11, 0.0, 0, True),
    # Links, and short blocks away from text, are not.
    (1, 1.0, 1, 1.0, 1, 1.0, 0, False), (4, 1.0, 60, 0.0, 3, 1.0, 0, False), (6, 0.8, 2, 1.0, 40, 0.0, 0, False),
    (25, 0.9, 4, 1.0, 5, 1.0, 0, False), (40, 0.8, 30, 0.9, 0, 0.0, 0, False), (5, 0.0, 3, 1.0, 4, 1.0, 0, False),
    (9, 0.0, 80, 0.0, 2, 1.0, 0, False), (7, 0.1, 0, 0.0, 5, 0.9, 0, False), (10, 0.0, 45, 0.0, 0, 0.0, 0, False),
    (4, 0.0, 8, 0.0, 6, 0.0, 0, False), (12, 0.6, 50, 0.0, 55, 0.0, 0, False), (2, 0.0, 0, 0.0, 1, 1.0, 0, False),
    (1, 1.0, 22, 0.0, 0, 0.0, 0, False), (8, 1.0, 40, 0.0, 50, 0.0, 0, False), (2, 1.0, 60, 0.0, 30, 0.0, 0, False),
    (7, 0.0, 1, 1.0, 11, 0.0, 0, False), (12, 0.0, 90, 0.0, 0, 0.0, 0, False), (3, 0.0, 1, 1.0, 9, 0.0, 0, False),
    # In an article short blocks count as text too, and so does a link between texts, but lists of links don't.
    (9, 0.0, 5, 0.0, 60, 0.0, 1, True), (2, 0.0, 50, 0.0, 12, 0.0, 1, True), (1, 0.0, 2, 0.0, 22, 0.0, 1, True),
    (8, 0.0, 1, 1.0, 3, 0.0, 1, True), (5, 0.0, 0, 0.0, 0, 0.0, 1, True), (14, 0.3, 3, 0.0, 2, 1.0, 1, True),
    (70, 0.0, 9, 0.0, 12, 0.0, 1, True), (30, 0.1, 40, 0.0, 0, 0.0, 1, True), (12, 0.0, 90, 0.0, 0, 0.0, 1, True),
    (2, 0.0, 1, 1.0, 21, 0.0, 1, True), (3, 0.0, 4, 1.0, 4, 0.0, 1, True), (6, 0.0, 2, 1.0, 90, 0.0, 1, True), (25, 0.0, 3, 1.0, 5, 1.0, 1, True),
    (7, 1.0, 40, 0.0, 55, 0.0, 1, True), (2, 1.0, 12, 0.0, 8, 0.0, 1, True), (20, 1.0, 60, 0.1, 30, 0.0, 1, True), (4, 0.8, 9, 0.0, 70, 0.2, 1, True),
    (3, 1.0, 4, 1.0, 2, 1.0, 1, False), (9, 0.9, 60, 0.0, 8, 1.0, 1, False), (2, 1.0, 35, 0.0, 3, 1.0, 1, False),
    (3, 1.0, 2, 1.0, 50, 0.0, 1, False), (12, 0.9, 5, 1.0, 40, 0.0, 1, False), (6, 1.0, 7, 0.9, 0, 0.0, 1, False),
    # In marked surroundings nothing does, long notices, comments and advertisements included.
    (60, 0.0, 45, 0.0, 70, 0.0, -1, False), (150, 0.0, 3, 0.0, 90, 0.0, -1, False), (12, 0.0, 90, 0.0, 0, 0.0, -1, False),
    (2, 0.0, 50, 0.0, 40, 0.0, -1, False), (8, 0.0, 1, 1.0, 60, 0.0, -1, False), (1, 1.0, 1, 1.0, 1, 1.0, -1, False),
    (49, 0.0, 0, 0.0, 30, 0.0, -1, False), (5, 1.0, 40, 0.0, 60, 0.0, -1, False), (22, 0.0, 2, 0.0, 1, 0.0, -1, False),
]


def grow_tree(rows: list[tuple]) -> tuple | bool:
    """A decision tree over rows that end in their class: ``(column, most, if not above, if above)`` or a class."""
    yes = sum(r[-1] for r in rows)
    if yes in (0, len(rows)):
        return yes > 0
    cuts = []
    for column in range(len(rows[0]) - 1):
        values = sorted({r[column] for r in rows})
        for low, high in zip(values, values[1:], strict=False):
            most = (low + high) / 2
            sides = [[r[-1] for r in rows if (r[column] > most) == above] for above in (False, True)]
            cuts.append((sum(2 * sum(s) * (len(s) - sum(s)) / len(s) for s in sides), column, most))
    if not cuts:
        return 2 * yes > len(rows)
    _, column, most = min(cuts)
    return column, most, *(grow_tree([r for r in rows if (r[column] > most) == above]) for above in (False, True))


def _decide(tree: tuple | bool, row: tuple) -> bool:
    while not isinstance(tree, bool):
        tree = tree[3] if row[tree[0]] > tree[1] else tree[2]
    return tree


#: A comment, a tag with its attributes, or other markup; what is left open reaches to the end of the page.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)
    | <[!?/][^>]*(?:>|\Z)""",
    re.S | re.X,
)
_NAMED = re.compile(r"""(?:^|[\s"'/])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"']+)""", re.I).findall
#: Elements whose content is not markup.
_RAW = {tag: re.compile(rf"</{tag}(?![^\s/>])", re.I) for tag in ("script", "style", "textarea", "title", "iframe")}


class _Blocks:
    """Collects the text, the share of it in links and the marks around it for each block of a page."""

    def __init__(self, html: str):
        self.blocks: list[tuple[str, float, tuple[int, ...]]] = []
        self._marks: list[int] = []
        self._open: list[tuple[str, tuple[int, ...]]] = []
        self._depth: Counter[str] = Counter()
        self._text: list[str] = []
        self._linked = self._links = self._silent = self._sealed = 0
        at = 0
        while found := _MARKUP.search(html, at):
            self._add(html[at : found.start()])
            at = found.end()
            closing, tag, attrs = found.groups()
            if tag and closing:
                self._end(tag.lower())
            elif tag:
                tag = tag.lower()
                if self._start(tag, attrs, found[0].endswith("/>")) and tag in _RAW:
                    end = _RAW[tag].search(html, at)
                    at = end.start() if end else len(html)
        self._add(html[at:])
        self._end_block()

    def _around(self) -> tuple[int, ...]:
        """Marks of all open elements, from the outermost on."""
        return self._open[-1][1] if self._open else ()

    def _marked(self, tag: str, attrs: str) -> tuple[int, ...]:
        """The marks around a new element and its own."""
        around = self._around()
        if tag in ("html", "body"):  # their classes describe the whole page
            return around
        if tag == "header" and any(self._marks[m] > 0 for m in around):
            return around  # an article's header holds its title
        names = [_WORDS(name) for value in _NAMED(attrs) for name in value.lower().split()]
        if tag == "article":  # later words of its classes may list topics; a comment may be an article of its own
            names = [words[:1] for words in names]
        kinds = {_NAMES[w] for words in names if _STATES.isdisjoint(words) for w in words if w in _NAMES} | {_AREAS.get(tag, 0)} - {0}
        for kind in sorted(kinds):
            self._marks.append(kind)
            around += (len(self._marks) - 1,)
        return around

    def areas(self) -> list[int]:
        """For each block 1 in an article, -1 in its surroundings and 0 where no mark tells."""
        words: Counter[int] = Counter()
        inside: dict[int, tuple[int, ...]] = {}
        for text, links, marks in self.blocks:
            for i, mark in enumerate(marks):
                inside[mark] = marks[:i]
            words.update(dict.fromkeys((-1, *marks), len(text.split()) * (1 - links)))

        def beside(mark: int) -> bool:
            """Surroundings hold less than half of the text around them, or lie next to an article."""
            articles = [m for m in inside if self._marks[m] > 0 and m != mark]
            around = [m for m in inside[mark] if self._marks[m] > 0] or [-1]
            return 2 * words[mark] < words[around[-1]] or any(
                10 * words[m] > words[mark] for m in articles if mark not in inside[m] and m not in inside[mark])

        apart = {mark for mark in inside if self._marks[mark] < 0 and beside(mark)}
        return [-1 if apart.intersection(marks) else int(any(self._marks[m] > 0 for m in marks)) for _, _, marks in self.blocks]

    def _end_block(self, marks: tuple[int, ...] | None = None) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((text, min(1.0, self._linked / len(text)), self._around() if marks is None else marks))
        self._text, self._linked = [], 0

    def _close(self) -> str:
        """Close the innermost open element."""
        tag, _ = self._open.pop()
        self._depth[tag] -= 1
        self._silent -= tag in _SILENT
        self._sealed -= tag in _SEALED
        return tag

    def _start(self, tag: str, attrs: str, slashed: bool) -> bool:
        """Open an element and tell whether it has content; a slash ends only drawings, formulas and their parts."""
        if tag == "body":  # ends what was left open before it
            while self._silent:
                self._close()
        elif self._open and self._open[-1][0] == "head" and tag not in _HEAD:
            self._close()
        if tag == "br" and not self._silent:
            self._text.append(" ")
        if tag in _VOID or slashed and (tag in ("svg", "math") or self._depth["svg"] or self._depth["math"]):
            return False
        if tag == "a" and not self._silent:
            self._links = 1  # links don't nest
        silent = tag in _SILENT
        if silent or tag not in _INLINE and not self._sealed:
            if not silent and not self._silent:
                self._end_block()
            if tag in ("p", "button", "select") and self._open and self._open[-1][0] == tag:  # nor do these
                self._close()
            self._open.append((tag, self._around() if silent or self._silent else self._marked(tag, attrs)))
            self._depth[tag] += 1
            self._silent += silent
            self._sealed += tag in _SEALED
        return True

    def _end(self, tag: str) -> None:
        silent = tag in _SILENT
        if tag == "a":
            self._links = 0
        elif silent or tag not in _INLINE and not self._sealed:
            marks = self._around()
            if self._depth[tag]:  # what is open inside ends with it
                while self._close() != tag:
                    pass
            if not silent and not self._silent:
                self._end_block(marks)

    def _add(self, text: str) -> None:
        if self._open and self._open[-1][0] == "head" and text.strip():
            self._close()
        if text and not self._silent:
            text = unescape(text)
            self._text.append(text)
            if self._links:
                self._linked += len(text.strip())


def main_text(html: str, tree: tuple | bool) -> str:
    """Blocks of the article, in page order, with an empty line between them."""
    page = _Blocks(html)
    sizes = [(0, 0.0), *((len(text.split()), links) for text, links, _ in page.blocks), (0, 0.0)]
    return "\n\n".join(
        text
        for i, ((text, _, _), area) in enumerate(zip(page.blocks, page.areas(), strict=True))
        if _decide(tree, (*sizes[i + 1], *sizes[i], *sizes[i + 2], area))
    )


def extract_main_text(
    df: DataFrame, key: str = "page_id", html: str = "html", url: str = "url", examples: list[tuple] = EXAMPLES
) -> DataFrame:
    """Main text of every page: the key, the url, ``text`` and ``n_chars``, one row per row of ``df``.

    Character references are decoded, white space in a block becomes one space and blocks are joined
    by an empty line.  A null or empty page, or one without an article, has an empty text.
    """
    tree = grow_tree(examples)

    def make():
        def run(pages):
            texts = [main_text((page or b"").decode("utf-8", "replace"), tree) for page in pages]
            return texts, list(map(len, texts))

        return run

    return map_text(df, html, {key: key, url: url}, make, "text string, n_chars bigint")
