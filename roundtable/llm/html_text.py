"""Main text of web pages by composite text density.

The page becomes a tree.  Every node gets its composite text density, the characters per tag
adjusted for the share of link text.  The node whose children have the largest density sum
holds the article; the smallest density on its path up to the body is the threshold that
further parts of the article beside that path have to reach.  Elements whose tag, role or
class says that they are not part of an article (menus, adverts, forms, comments, ...) are
taken out first.  A form, or an element with such a class, that holds most of the page's text
is a wrapper around the page and stays.  Headings are never judged by their names.  Ids inside an
article often repeat its headings (``social-history``), so there they count only for elements whose
text is mostly links.
"""

from __future__ import annotations

import bisect
import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_RAW = {name: re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I)
        for name in ("script", "style", "title", "textarea", "noscript", "iframe", "xmp", "template")}
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_BLOCK = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section
    summary table tbody td tfoot th thead tr ul""".split())
_CONTAINER = frozenset("article blockquote body center details div fieldset figure form main section td".split())
_HEADING = frozenset("h1 h2 h3 h4 h5 h6".split())
# A start tag closes an open element of the first set unless one of the second set lies between.
_CLOSES = {name: ({"p"}, {"button", "td", "th", "caption", "table"}) for name in _BLOCK - {"caption", "td", "th", "tr"}}
_CLOSES |= {"li": ({"li", "p"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd", "p"}, {"dl"}),
            "dd": ({"dt", "dd", "p"}, {"dl"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
            "tr": ({"tr", "td", "th"}, {"table"}), "option": ({"option"}, {"select"})}
_APART = frozenset("nav footer aside button select dialog menu svg canvas object video audio".split())
_ROLES = frozenset("navigation banner contentinfo complementary search alert alertdialog dialog menu".split())
_MARKS = frozenset("""ad ads adv advert adverts advertisement adsense sponsor sponsored promo promotion sidebar comment
    comments disqus discussion replies reply respond cookie cookies consent gdpr notice notices popup modal overlay
    newsletter subscribe subscription paywall share sharing social related recommended breadcrumb breadcrumbs menu nav
    navbar navigation navigations footer masthead toolbar widget widgets pagination pager login signup skip banner
    banners""".split())
# Visitors may write more than the article has, so these go however long they are.
_VISITORS = frozenset("comment comments disqus discussion replies".split())
_VISITOR_IDS = frozenset("comments disqus disqus_thread".split())  # also inside an article
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(text)}


def _named(names: str, whole: bool) -> int:
    """2 if ``names`` hold one of visitors' comments, 1 for another part beside the article, else 0."""
    found = names.lower().split()
    if not _VISITORS.isdisjoint(found):
        return 2
    return int(not _MARKS.isdisjoint(found if whole else [part for x in found for part in re.split(r"[^a-z]+", x)]))


def _apart(name: str, attributes: dict[str, str], within: bool) -> tuple[int, bool]:
    """How surely an element is no part of an article: 3 by its tag, 2 as visitors' comments,
    1 by its other names or as a form, else 0; and whether its id says so inside an article."""
    if name in _APART or "hidden" in attributes or attributes.get("aria-hidden") == "true" \
            or attributes.get("role", "").lower() in _ROLES or _HIDDEN.search(attributes.get("style", "")):
        return 3, False
    if name == "main" or name in _HEADING:
        return 0, False
    by_class = _named(attributes.get("class", ""), name == "article")
    by_id = _named(attributes.get("id", ""), name == "article")
    if name == "form" or attributes.get("role", "").lower() == "form":
        by_class = max(by_class, 1)
    if not within or attributes.get("id", "").lower() in _VISITOR_IDS:
        return max(by_class, by_id), False
    return by_class, by_id > 0


class _Open:
    """The elements open at a place of the page, with the depths at which each tag is open."""

    def __init__(self):
        self.nodes, self.names = [0], ["body"]
        self.depths: dict[str, list[int]] = {}
        self.blocks: list[int] = []

    def push(self, node: int, name: str) -> None:
        self.depths.setdefault(name, []).append(len(self.nodes))
        if name in _BLOCK:
            self.blocks.append(len(self.nodes))
        self.nodes.append(node)
        self.names.append(name)

    def cut(self, depth: int) -> None:
        while len(self.nodes) > depth:
            self.nodes.pop()
            name = self.names.pop()
            self.depths[name].pop()
            if name in _BLOCK:
                self.blocks.pop()

    def deepest(self, name: str) -> int:
        return self.depths[name][-1] if self.depths.get(name) else 0

    def end(self, name: str) -> None:
        """Close the last ``name``; an inline end tag does not close the block around it."""
        depth = self.deepest(name)
        if depth and (name in _BLOCK or not self.blocks or self.blocks[-1] < depth):
            self.cut(depth)

    def make_room(self, name: str) -> None:
        """Close what a start tag ``name`` ends without an end tag."""
        closed, limits = _CLOSES.get(name, ((), ()))
        limit = max(map(self.deepest, limits), default=0)
        for tag in closed:
            depths = self.depths.get(tag, [])
            first = bisect.bisect_right(depths, limit)
            if first < len(depths):
                self.cut(depths[first])


def main_text(page: str) -> str:
    """The article of one page; its blocks are joined by an empty line."""
    tags, parents, apart, links, anchored, article = ["body"], [-1], [0], [0], [False], [False]
    pieces: list[tuple[int, int, str]] = []  # node, block, text
    stack, block, at = _Open(), 0, 0

    def add(text: str) -> None:
        if text and not text.isspace():
            pieces.append((stack.nodes[-1], block, html.unescape(text)))
        elif text and pieces:
            pieces.append((stack.nodes[-1], block, " "))

    last = page.rfind(">")  # no tag ends behind it
    while at <= last and (m := _TOKEN.search(page, at)):
        add(page[at:m.start()])
        at = m.end()
        name = (m[2] or m[5] or "").lower()
        if not name or name in ("html", "body", "head"):
            continue
        if m[1] or m[4]:
            stack.end(name)
            block += name in _BLOCK
            continue
        if name in _RAW:
            end = _RAW[name].search(page, at)
            at = end.end() if end else len(page)
            continue
        stack.make_room(name)
        block += name in _BLOCK
        if name in _VOID:
            add(" ")
            continue
        up = stack.nodes[-1]
        attributes = _attributes(m[3] or m[6] or "") if (m[3] or m[6]) else {}
        level, by_id = _apart(name, attributes, article[up])
        tags.append(name)
        parents.append(up)
        apart.append(level)
        anchored.append(by_id)
        article.append(article[up] or name in ("article", "main"))
        links.append(int(name == "a" or links[up] == 1))
        stack.push(len(tags) - 1, name)
    add(page[at:].partition("<!--")[0])

    n = len(tags)
    holds = [False] * n  # an article or the page's main part lies inside
    for i in range(n - 1, 0, -1):
        holds[parents[i]] |= holds[i] or tags[i] in ("article", "main")
    elsewhere = holds[0]  # then no other element can be the wrapper
    size, linked = [0] * n, [0] * n
    for i, _, text in pieces:
        size[i] += len(text.strip())
        linked[i] += len(text.strip()) * links[i]
    for i in range(n - 1, 0, -1):
        size[parents[i]] += size[i]
        linked[parents[i]] += linked[i]
        if anchored[i] and 2 * linked[i] > size[i]:
            apart[i] = max(apart[i], 1)
    sure = [False] * n
    for i in range(1, n):
        sure[i] = sure[parents[i]] or apart[i] == 3 or (apart[i] == 2 and not holds[i])
    plain = [0] * n  # text that is neither a link nor surely apart
    for i, _, text in pieces:
        plain[i] += len(text.strip()) * (not links[i] and not sure[i])
    for i in range(n - 1, 0, -1):
        plain[parents[i]] += plain[i]
    gone, form = [False] * n, [False] * n
    for i in range(1, n):
        up = parents[i]
        form[i] = form[up] or tags[i] == "form"
        gone[i] = (gone[up] or sure[i] or (form[i] and tags[i] == "label")
                   or (apart[i] == 1 and not holds[i] and (2 * plain[i] <= plain[0] or elsewhere)))
        # The header of a page goes; of an article's own header the headings stay.
        if tags[i] == "header" and not article[i] and not holds[i]:
            gone[i] = True
    headed = [False] * n
    for i in range(1, n):
        headed[i] = (headed[parents[i]] or (tags[i] == "header" and article[i])) and tags[i] not in _HEADING

    chars, linked, count, anchors = [0] * n, [0] * n, [1] * n, [0] * n
    own = [0] * n
    for i, _, text in pieces:
        size = len(text.strip())
        chars[i] += size
        own[i] += size
        linked[i] += size * links[i]
    for i in range(n - 1, 0, -1):
        anchors[i] += tags[i] == "a"
        for total in (chars, linked, count, anchors):
            total[parents[i]] += total[i]
    share = linked[0] / max(1, chars[0])

    def density(c: int, t: int, lc: int, lt: int) -> float:
        if not c:
            return 0.0
        base = math.log(math.log(c * lc / max(1, c - lc) + share * c + math.e) + 1)
        return c / t * math.log(max(1.0, c * t / (max(1, lc) * max(1, lt))) + 1) / base

    dense = [0.0 if gone[i] else density(chars[i], count[i], linked[i], anchors[i]) for i in range(n)]
    # Text straight inside a node counts like a child of its own.
    sums = [0.0 if gone[i] else density(own[i], 1, 0, 0) * (not links[i]) for i in range(n)]
    for i in range(1, n):
        if tags[i] in _BLOCK:
            sums[parents[i]] += dense[i]
    best = max((i for i in range(n) if tags[i] in _CONTAINER), key=lambda i: (sums[i] if not gone[i] else -1.0, -i))
    # An article element, or the only main element, around the best node is the whole article.
    path = [best]
    while path[-1]:
        path.append(parents[path[-1]])
    whole = next((i for name in ("article", "main") for i in reversed(path) if tags[i] == name), None)
    threshold = min(dense[i] for i in path)
    chosen = {best if whole is None else whole}
    if whole is not None and tags[whole] == "article":
        # An article may be marked up in several elements side by side; lists of links are not part of it.
        chosen |= {i for i in range(1, n) if tags[i] == "article" and parents[i] == parents[whole] and not gone[i]
                   and 2 * linked[i] <= chars[i]}
    if whole is None:
        on_path = set(path)
        for i in range(1, n):
            if parents[i] in on_path and i not in on_path and parents[i] != best and not gone[i] and (
                    dense[i] >= threshold or (tags[i] in _HEADING and i < best)):
                chosen.add(i)

    inside = [False] * n
    for i in range(n):
        inside[i] = i in chosen or (i > 0 and inside[parents[i]])
    blocks: dict[int, list[str]] = {}
    for i, where, text in pieces:
        if inside[i] and not gone[i] and not headed[i]:
            blocks.setdefault(where, []).append(text)
    lines = (" ".join("".join(x).split()) for x in blocks.values())
    return "\n\n".join(x for x in lines if x)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add ``text_col``, the main text of each page, in place of ``html_col``.

    All other columns stay, except one already named ``text_col``, which is replaced.  A page
    that is NULL, empty or without article text gives an empty string.  Every page is read
    whole; character references are decoded and white space inside a block becomes one space.
    """
    kept = [c for c in pages.columns if c not in (html_col, text_col)]
    source = pages.select(*kept, F.col(html_col).alias("_html"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py() or "") for page in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*kept, text_col])

    schema = source.drop("_html").schema.add(text_col, "string")
    return source.mapInArrow(run, schema)
