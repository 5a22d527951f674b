"""Main text of web pages: site templates are found by what recurs across a host's pages."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import add_columns, map_batches, settled

#: Elements that never hold article text.
NOISE = frozenset("script style noscript template svg math canvas iframe object embed audio video head title nav header footer aside form "
                  "button select textarea input label dialog menu".split())
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that sit inside a line of text; every other element begins a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr img".split())
#: Elements that hold prose; inside the article they stay even where other pages repeat them.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dd dt td th figcaption article main section".split())
#: Words in class, id or role that mark an element beside the article.
MARKED = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|comments?|respond|disqus|replies|sidebar|"
                    r"menu|nav|navbar|navigation|breadcrumbs?|footer|header|masthead|newsletter|subscribe|signup|login|share|sharing|social|related|"
                    r"recommended|popup|modal|widget|skip-link|search|complementary|contentinfo)(?:$|[\s_-])", re.I)
#: Class names that tell how a page is laid out, such as has-sidebar or comments-open; they mark nothing.
LAYOUT = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[-_]\S+|\S+[-_](?:open|closed|enabled|disabled))(?!\S)", re.I)
#: Marked elements that never wrap the page's own article, though they may hold articles or much text.
BESIDE = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|gdpr|comments?|respond|disqus|replies|related|recommended)(?:$|[\s_-])", re.I)
#: A start tag ends an open element of the second group, up to the nearest element that can hold both.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_RAW = {tag: re.compile(rf"</{tag}\b", re.I) for tag in ("script", "style", "title", "textarea", "noscript", "iframe")}
#: A comment, declaration or tag; one that the page's end cuts off counts too.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^"'>]++|"[^"]*+"|'[^']*+')*+|[^>]*+)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_HOLDERS = frozenset("ul ol dl table article section main div body".split())


#: What may stand in a page's head; anything else ends it, with or without its end tag.
_IN_HEAD = frozenset("title meta link base script style noscript template".split())


class Element:
    """One element: its text pieces and children in page order."""

    __slots__ = ("tag", "noise", "wrapper", "parts", "parent", "size", "value")

    def __init__(self, tag: str, parent: Element | None = None, noise: bool = False, wrapper: bool = False):
        # A possible wrapper is noise by its tag, class, id or role alone, unless the article turns out to be in it.
        self.tag, self.parent, self.noise, self.wrapper, self.parts = tag, parent, noise, wrapper, []

    @property
    def children(self) -> list[Element]:
        return [part for part in self.parts if isinstance(part, Element)]


class Page:
    """Element tree of a page; repairs missing end tags and keeps the text of cut-off pages.

    ``elements`` lists all elements in page order, parents first.  Walking that
    list forwards or backwards replaces recursion, so a page may be nested as
    deeply as it likes.
    """

    def __init__(self, html: str):
        self.root = Element("html")
        self.elements = [self.root]
        self.open = [self.root]
        self.held = Counter()
        at = 0
        while found := _MARKUP.search(html, at):
            if found.start() > at:
                self._text(html[at : found.start()])
            at = found.end()
            tag = (found["tag"] or "").lower()
            if found["end"]:
                self._end(tag, stop=frozenset() if tag not in INLINE and tag != "p" else _HOLDERS)
            elif tag:
                self._start(tag, found["rest"])
                if tag in _RAW:
                    # What looks like markup in a script is none; only its own end tag ends it.
                    close = _RAW[tag].search(html, at)
                    at = close.start() if close else len(html)
        self._text(html[at:])
        self._measure()
        if any(element.wrapper for element in self.elements):
            self._keep_wrappers()
            self._measure()

    def _text(self, text: str) -> None:
        if text:
            if self.open[-1].tag == "head" and not text.isspace():
                self._end("head", stop=frozenset())
            self.open[-1].parts.append(unescape(text) if "&" in text else text)

    def _start(self, tag: str, rest: str) -> None:
        if tag not in _IN_HEAD and self.held["head"] and tag != "head":
            self._end("head", stop=frozenset())
        if tag in ("html", "body"):
            return
        if tag not in INLINE and tag not in VOID:
            self._end("p", stop=_HOLDERS)
        for closed in _CLOSES.get(tag, ()):
            self._end(closed, stop=_HOLDERS)
        # Some frameworks put the whole page into one form.
        noise, wrapper = tag in NOISE, tag == "form"
        if (not noise or wrapper) and rest and "=" in rest or "hidden" in rest:
            marks = {name.lower(): unescape(a or b or c) for name, a, b, c in _ATTRIBUTE.findall(rest)}
            hidden = "hidden" in marks or marks.get("aria-hidden") == "true"
            names = [LAYOUT.sub(" ", marks[name]) for name in ("class", "id", "role") if name in marks] if tag not in ("article", "main") else []
            marked = any(map(MARKED.search, names))
            wrapper = (marked or wrapper) and not hidden and not any(map(BESIDE.search, names))
            noise = noise or hidden or marked
        element = Element(tag, self.open[-1], noise, wrapper)
        self.open[-1].parts.append(element)
        self.elements.append(element)
        if tag not in VOID:
            self.open.append(element)
            self.held[tag] += 1

    def _end(self, tag: str, stop: frozenset) -> None:
        if not self.held[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                self.held.subtract(element.tag for element in self.open[i:])
                del self.open[i:]
                return
            if self.open[i].tag in stop:
                return

    def _measure(self) -> None:
        """Set every element's ``size``: its characters of text without white space and without noise."""
        for element in reversed(self.elements):
            element.size = 0 if element.noise and not element.wrapper else sum(len("".join(part.split())) if isinstance(part, str) else part.size for part in element.parts)

    def _keep_wrappers(self) -> None:
        """Unmark elements around the longest article or main element, and those with most of the page's text."""
        for tag in ("article", "main"):
            longest = max((e for e in self.elements if e.tag == tag), key=lambda e: e.size, default=None)
            while longest is not None and longest.size:
                longest.noise = longest.noise and not longest.wrapper
                longest = longest.parent
        for element in self.elements:
            if element.wrapper and 2 * element.size > self.root.size:
                element.noise = False
            element.wrapper = False

    def articles(self) -> list[Element]:
        """The outermost article elements; without any, the main elements; without those, the whole page."""
        for tag in ("article", "main"):
            found, outside = [], {None}
            for element in self.elements:
                if element.parent in outside and not element.noise:
                    if element.tag == tag:
                        found.append(element)
                    else:
                        outside.add(element)
            if found:
                return found
        return [self.root]


def subtrees(page: Page) -> list[tuple[Element, int]]:
    """Each block element that may belong to a site template, with the hash of its tags and text."""
    for element in reversed(page.elements):
        state = xxhash.xxh3_64(element.tag)
        for part in element.parts:
            state.update(part if isinstance(part, str) else part.value.to_bytes(8, "little"))
        element.value = state.intdigest()
    found, inside = [], set()
    for element in page.elements[1:]:
        if element.tag in ("article", "main") or element.parent in inside:
            inside.add(element)
        if not element.noise and element.tag not in INLINE and element.tag not in VOID and not (element in inside and element.tag in PROSE):
            found.append((element, element.value - (1 << 63)))
    return found


def _remove_templates(page: Page, template: frozenset[int] | set[int]) -> None:
    """Mark the page's template subtrees as noise, but for those that belong to its article.

    An article that several pages publish recurs like a template.  What holds most
    of an article element therefore stays, and so does prose that is nearly all
    of a page.  A short recurring line between two passages of the page's own
    stays as well: templates surround an article, or hold links.
    """
    recurring = {element for element, value in subtrees(page) if value in template}
    linked = {}
    for element in reversed(page.elements):
        linked[element] = element.size if element.tag == "a" else sum(linked[child] for child in element.children)
    for article in page.articles():
        removable = sum(e.size for e in recurring if e.parent not in recurring) if article is page.root else 0
        for element in list(recurring):
            whole = 2 * element.size > article.size and (article is not page.root or 10 * removable > 9 * article.size and 3 * linked[element] < element.size)
            if whole and (article is page.root or _within(element, article)):
                recurring.discard(element)
    for parent in {element.parent for element in recurring}:
        shown = [child for child in parent.children if child.size]
        for before, child, after in zip(shown, shown[1:], shown[2:]):
            plain = not linked[child] and all(c.tag in INLINE or c.tag in VOID for c in child.children)
            if plain and child in recurring and not {before, after} & recurring:
                recurring.discard(child)
    for element in recurring:
        element.noise = True


def _within(element: Element | None, outer: Element) -> bool:
    while element is not None and element is not outer:
        element = element.parent
    return element is outer


def text_of(page: Page, template: frozenset[int] | set[int]) -> str:
    """Text blocks in page order without noise and without the subtrees in ``template``."""
    if template:
        _remove_templates(page, template)
    blocks, line = [], []

    def end_block() -> None:
        if words := " ".join("".join(line).split()):
            blocks.append(words)
        line.clear()

    for article in page.articles():
        walk = [(article, iter(() if article.noise else article.parts))]
        while walk:
            element, parts = walk[-1]
            part = next(parts, None)
            if part is None:
                walk.pop()
            elif isinstance(part, str):
                line.append(part)
                continue
            else:
                element = part
                walk.append((part, iter(() if part.noise else part.parts)))
            # A block begins and ends a line.
            if element.tag not in INLINE:
                end_block()
    return " ".join(blocks)


def main_text(pages: DataFrame, min_pages: int = 5) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) with ``text``, the article of each page, in place of ``html``.

    An element subtree is part of a host's template if its tags and text recur
    on at least ``min_pages`` different pages of that host, however many it
    has; it is deleted from every page of the host where it isn't the article itself.  Copies of a whole page count
    as one page, and prose inside an article element is never a template.
    Elements that can't hold the article (navigation, forms, scripts, comments,
    adverts and others) go on every page.  White space within a block becomes
    one space and blocks are joined by one space.  Null or empty html gives an
    empty text; a null url is a host of its own.
    """
    host = F.lower(F.coalesce(F.regexp_extract("url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    # A page's key covers its host, so copies on one host share their templates and others don't.
    host, html = F.xxhash64(host), F.coalesce("html", F.lit(""))
    keyed = pages.select(F.struct("*").alias("row"), host.alias("host"), F.xxhash64(host, html).alias("page"), html.alias("html"))

    def hashed(batch: pa.RecordBatch) -> dict:
        found = []
        for host, page, html in zip(*[batch.column(c).to_pylist() for c in ("host", "page", "html")]):
            found += [(host, value, page) for value in {value for _, value in subtrees(Page(html))}]
        return dict(zip(("host", "subtree", "page"), zip(*found))) if found else {"host": [], "subtree": [], "page": []}

    # Stored, since both sides of the join below need them.
    seen = settled(map_batches(keyed.select("host", "page", "html"), hashed, "host long, subtree long, page long").distinct())
    recurring = seen.groupBy("host", "subtree").agg(F.count("*").alias("pages")).where(F.col("pages") >= min_pages).drop("pages")
    # Each page gets only those of its own subtrees that recur, so no list grows with the host.
    templates = seen.join(recurring, ["host", "subtree"]).groupBy("page").agg(F.collect_list("subtree").alias("template"))

    def extracted(batch: pa.RecordBatch) -> dict:
        return {"text": [text_of(Page(html), set(template or ())) for html, template in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())]}

    kept = [c for c in pages.columns if c.lower() not in ("html", "text")]
    joined = keyed.select(F.struct(*[F.col("row").getField(c).alias(c) for c in kept]).alias("row"), "page", "html").join(templates, "page", "left")
    return add_columns(joined.drop("page"), extracted, "text string").select("row.*", "text")
