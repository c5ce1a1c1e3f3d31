"""Main text of web pages by tree scoring.

Each block of text gives its parent points for its length and commas, and half of them to the
grandparent; the container with the most points, discounted by its share of linked text, holds the
article.  Siblings that score well too, and whatever stands between them, are kept with it.  Parts
that are never article text (menus, page headers and footers, side columns, notices, adverts,
forms, scripts, reader comments) are left out before scoring, by element, role or class.  A part
that holds the page's article is a wrapper, whatever it is called, and stays.

Defined results: a null or empty page, and one without text, gives an empty text; broken markup is
read as browsers do in the common cases (unclosed elements, stray end tags, cut-off pages), in time
proportional to its length; pictures and possible line breaks inside a word add nothing to the text;
repeated pages each get their row; columns other than those named are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s "
             "samp small span strike strong sub sup time tt u var wbr".split())
NEVER_TEXT = set("button canvas iframe noscript object script select style svg template textarea "
                 "title".split())
ASIDE = set("aside dialog footer form head menu nav".split())
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar "
            "navigation search toolbar".split())
NAMES = set("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
            "consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar "
            "navigation newsletter notice popup promo promoted related respond share sharing "
            "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
COMMENTS = {"comment", "comments", "disqus", "respond"}
#: Words that say nothing of their own in a class name: "site-footer" is a footer, "has-sidebar" and
#: "share-price" are neither a side column nor share buttons.
PLAIN = set("area bar block blog body bottom box button buttons center col column container content "
            "default entry form global icons inner item items left links list main outer page panel "
            "post posts primary right secondary section site slot text top unit wrap wrapper x"
            .split())
ARTICLE = {"article", "main"}
#: An element of the key ends where one of these begins.
ENDS_AT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"},
           "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
#: Such an end is not looked for beyond these.
SCOPES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"table"},
          "th": {"table"}}
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Node:
    __slots__ = ("tag", "parent", "children", "left_out", "points", "length", "linked", "aside",
                 "unlinked", "article", "has_main", "in_article")

    def __init__(self, tag: str, parent: Node | None, left_out: bool = False):
        self.tag, self.parent, self.left_out = tag, parent, left_out
        self.children: list[Node | str] = []
        self.points = 0.0
        self.length = self.linked = 0
        self.aside: str | None = None  # what it seems to be, if not article text
        self.unlinked = self.article = 0  # characters outside links; those of the longest article
        self.has_main, self.in_article = tag == "main", False


def _aside(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> str | None:
    """"comments" or "other" for an element that seems to be no article text."""
    if tag in ASIDE or tag == "header" and not in_article:
        return "other"
    if tag in ARTICLE:
        return None
    found = None
    for name, value in attrs:
        if name == "hidden" or name == "aria-hidden" and value == "true":
            found = found or "other"
        if name == "role" and value in ROLES:
            found = found or "other"
        if name in ("class", "id") and value:
            for one in value.split():
                words = {x.lower() for x in _NAME.findall(one)}
                names = words & NAMES - ({"header"} if in_article else set())
                if names and words <= NAMES | PLAIN:
                    found = "comments" if names & COMMENTS else found or "other"
        if name == "style" and value and "display:none" in value.replace(" ", "").lower():
            found = found or "other"
    return found


class TreeBuilder(HTMLParser):
    """The element tree of a page; elements that never hold article text keep no text."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.nodes = [self.root]
        self.open: Counter[str] = Counter()  # spares the walk up when there is nothing to close

    def _close(self, tags: set[str], scope: set[str]) -> None:
        if not any(self.open[tag] for tag in tags):
            return
        node = self.at
        while node.parent is not None and node.tag not in scope:
            if node.tag in tags:
                while self.at is not node.parent:
                    self.open[self.at.tag] -= 1
                    self.at = self.at.parent
                return
            node = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body"):
            return
        if tag in VOID:
            self.at.children.append(" " if tag == "br" else Node(tag, self.at))
            return
        if tag not in INLINE:
            self._close({"p"}, {"table", "td", "th", "button", "object"})
        for open_tag, enders in ENDS_AT.items():
            if tag in enders:
                self._close({open_tag}, SCOPES.get(open_tag, set()))
        in_article = self.at.in_article or self.at.tag in ARTICLE
        child = Node(tag, self.at, self.at.left_out or tag in NEVER_TEXT)
        child.aside, child.in_article = _aside(tag, attrs, in_article), in_article
        self.nodes.append(child)
        self.open[tag] += 1
        self.at.children.append(child)
        self.at = child

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in ("html", "body"):
            self._close({tag}, {"table"} if tag not in ("table", *ARTICLE) else set())

    def handle_data(self, data):
        if not self.at.left_out:
            self.at.children.append(data)

    def leave_out_asides(self) -> None:
        """Leave out what seems to be no article text, unless it holds the article.

        That is a main element, the longest article if it isn't just a teaser, or else most of the
        text outside links.  A long footer beside a short article holds neither, and reader comments
        never count.
        """
        for node in reversed(self.nodes):  # what is inside an element comes after it
            node.unlinked += sum(len(x.strip()) for x in node.children if isinstance(x, str))
            if node.tag == "a":
                node.unlinked = 0
            if node.tag == "article":
                node.article = max(node.article, node.unlinked)
            if node.parent is not None and (node.aside != "comments" or node.has_main):
                node.parent.unlinked += node.unlinked
                node.parent.article = max(node.parent.article, node.article)
                node.parent.has_main |= node.has_main
        page = self.root
        for node in self.nodes:
            if node.aside is None or node.has_main:
                continue
            longest = node.article == page.article
            most = node.unlinked > page.unlinked / 2
            holds_article = (longest and page.article > page.unlinked / 4
                             or most and (node.in_article or longest and not page.has_main))
            node.left_out |= node.aside == "comments" or not holds_article


def _blocks(node: Node) -> list[tuple[Node, str, int]]:
    """(element, text, linked characters) of the blocks below a node, in page order."""
    out: list[tuple[Node, str, int]] = []
    pieces: list[str] = []
    linked = 0

    def end(owner: Node) -> None:
        nonlocal linked
        text = " ".join("".join(pieces).split())
        if text:
            out.append((owner, text, linked))
        pieces.clear()
        linked = 0

    # a work list in place of recursion, as broken pages nest without bound
    work: list[tuple[Node | str, Node, bool, bool]] = [(node, node, False, False)]
    while work:
        item, owner, in_link, ends = work.pop()
        if ends:
            end(owner)
        elif isinstance(item, str):
            pieces.append(item)
            linked += len(item) * in_link
        elif not item.left_out:
            block = item.tag not in INLINE
            if block:
                end(owner)
                work.append((item, item, False, True))
                owner = item
            in_link = in_link or item.tag == "a"
            work.extend((child, owner, in_link, False) for child in reversed(item.children))
    return out


def _score(tree: TreeBuilder) -> Node | None:
    """Give every container its points; returns the best."""
    seen: dict[int, Node] = {}
    for owner, text, linked in _blocks(tree.root):
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (
            1 - min(1.0, linked / len(text)))
        container = owner if owner.parent is None or owner.tag in ("div", "td", *ARTICLE) \
            else owner.parent
        container.length += len(text)
        container.linked += min(linked, len(text))
        for node, share in ((container, 1.0), (container.parent, 0.5)):
            if node is not None:
                node.points += points * share
                seen[id(node)] = node
    for node in reversed(tree.nodes[1:]):  # what is inside an element comes after it
        node.parent.length += node.length
        node.parent.linked += node.linked
    return max(seen.values(), default=None,
               key=lambda n: n.points * (1 - n.linked / max(1, n.length)))


def _kept(best: Node) -> list[Node]:
    """The article's elements: the best container with the siblings that belong to it."""
    node = best
    while node is not None:  # an article element says itself where the article ends
        if node.tag in ARTICLE:
            return [node]
        node = node.parent
    if best.parent is None:
        return [best]
    around = [x for x in best.parent.children if isinstance(x, Node) and not x.left_out]
    good = [i for i, x in enumerate(around) if x is best or x.points >= 0.2 * best.points
            and x.linked < 0.5 * max(1, x.length)]
    first = good[0]
    while first and re.fullmatch("h[1-6]", around[first - 1].tag):
        first -= 1
    return around[first:good[-1] + 1]


def main_text(html: str | None) -> str:
    """The article's blocks, one a line, white space inside a block as one space."""
    if not html:
        return ""
    tree = TreeBuilder()
    tree.feed(html)
    tree.close()
    tree.leave_out_asides()
    best = _score(tree)
    return "\n".join(text for node in (_kept(best) if best else []) for _, text, _ in _blocks(node))


def extract_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page."""
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(x.as_py()) for x in part["html"]]
                yield pa.RecordBatch.from_arrays(
                    [part["page_id"], part["url"], pa.array(texts, pa.string()),
                     pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select("page_id", "url", "html")
    kinds = dict(rows.dtypes)
    return rows.mapInArrow(extract, f"page_id {kinds['page_id']}, url {kinds['url']}, "
                                    "text string, n_chars long")
