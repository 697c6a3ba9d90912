"""Main text of web pages by composite text density.

Every node of the page's tree gets a density: its characters per tag, scaled
down the more of them are link text.  The node whose children have the largest
sum of densities holds the article.  The lowest density on the path from the
body to that node is the threshold for taking in what stands beside the path.

Elements that never belong to the article (menus, footers, forms, adverts,
notices, comments, ...) are recognised by tag, role, class and id and left out
of the counts and of the text.  Such marks also stand on wrappers of the whole page
(a form, a class like "with-sidebar"), so an element that holds most of the page's
text stays, and its density decides.  Headings, words in a line and code never go for their
name, and inside an article a name that may be a topic ("related-work") counts only for lists of links.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.common import limit_batches, read

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attrs>(?:[^'\">]|\"[^\"]*\"|'[^']*')*)>"
    r"|<(?P<end2>/?)(?P<tag2>[a-zA-Z][^\s/>]*)(?P<attrs2>[^>]*)>"
    r"|<[!?/][^>]*>|<[a-zA-Z!?/][^>]*\Z"
    r"|(?P<text>[^<]+|<)",
    re.S,
)
#: The same for the rest of a page in which a quote is never closed: a tag ends at the next ">".
UNQUOTED = re.compile(TOKEN.pattern.replace(r"(?:[^'\">]|\"[^\"]*\"|'[^']*')*", "[^>]*"), re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)\s*(?:=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup and never shown as text of the page.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
BLOCKS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
#: Start tags that end an open element of the listed kinds, and the elements such a search does not leave.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BARRIERS = frozenset("html body table ul ol dl select article section main aside nav footer header form blockquote button".split())
ENDS_PARAGRAPH = BLOCKS - {"br", "td", "th", "tr", "tbody", "thead", "tfoot", "caption", "option", "optgroup", "body", "html", "button"}

#: Never part of an article.
LEFT_OUT = frozenset("aside button dialog footer form head menu nav noscript object search select svg template canvas audio video".split())
LEFT_OUT_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
#: Parts of class names and ids that mark an element as something other than the article.
LEFT_OUT_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising adsense banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus "
    "footer gdpr masthead menu modal nav navbar navigation newsletter notice notices notification pager pagination popup promo promotion recommended related "
    "replies respond share sharing sidebar skyscraper social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Words that only say where or how something is shown.  With others beside it, as in "advertising-history", a mark may name a topic.
LAYOUT_NAMES = frozenset(
    "area article bar block bottom box btn button buttons center col column container content entry form global group header icon icons inner item items js layout left link links list main "
    "module outer page panel post posts region right row section signup site slot story text title top unit wp wrap wrapper".split()
)
#: Elements inside a line of text or holding code; their names say nothing about the article.
NEVER_BY_NAME = frozenset("h1 h2 h3 h4 h5 h6 a abbr b bdi bdo cite code data del dfn em i ins kbd mark pre q s samp small span strong sub sup time tt u var".split())
#: Elements that are left out unless they hold most of the text; the others of LEFT_OUT never hold the article.
WRAPPERS = frozenset("aside form header".split())
#: Names that say what an element holds when they begin its class or id. It then stays only if hardly any text is elsewhere.
TELLING_NAMES = frozenset("comment comments consent cookie cookies discussion disqus gdpr replies respond".split())
MOST, NEARLY_ALL = 0.5, 0.9
#: In place of a share: the element is left out only if most of its text is links.
IF_LINKS = -1.0
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 p".split())
CORE = frozenset(["article", "main"])
SURROUNDINGS = CORE | {"form", "pre"}


class Node:
    """An element with the counts of its subtree."""

    __slots__ = ("tag", "parent", "depth", "barrier", "inside", "children", "out", "share", "first", "last", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None, first: int):
        self.tag, self.parent, self.first, self.last = tag, parent, first, first
        self.depth = parent.depth + 1 if parent else 0
        #: Depth of the nearest element that a search for open elements does not leave.
        self.barrier = self.depth if parent is None or tag in BARRIERS else parent.barrier
        #: Which of the elements that matter to what is in them stand around or at this one.
        self.inside: frozenset[str] = parent.inside if parent else frozenset()
        if tag in SURROUNDINGS:
            self.inside = self.inside | {tag}
        self.children: list[Node] = []
        self.out = False
        #: The share of the page's text above which the element stays although it is marked.
        self.share = 1.0
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 1
        self.density = 0.0


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(text)} if text.strip(" /") else {}


def _left_out(tag: str, attributes: dict[str, str], inside: frozenset[str]) -> float | None:
    """None for an element that counts, else the share of the page's text above which it stays nevertheless."""
    inside_core = not CORE.isdisjoint(inside)
    if tag in LEFT_OUT - WRAPPERS or ("form" in inside and tag in ("label", "legend")):
        return 1.0
    if "hidden" in attributes or re.search(r"display\s*:\s*none", attributes.get("style", "")):
        return None if tag in ("html", "body", "main") else 1.0
    marked = tag in LEFT_OUT or (tag == "header" and not inside_core)
    if not attributes or tag in ("html", "body", "main"):
        return MOST if marked else None
    if tag in NEVER_BY_NAME or "pre" in inside:
        return None
    given = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    names = {p.lower() for p in NAME_PART.findall(given)}
    if inside_core and not marked and names & LEFT_OUT_NAMES and attributes.get("role", "").lower() not in LEFT_OUT_ROLES:
        plain = any({p.lower() for p in NAME_PART.findall(name)} <= LEFT_OUT_NAMES | LAYOUT_NAMES for name in given.split() if LEFT_OUT_NAMES & {p.lower() for p in NAME_PART.findall(name)})
        if not plain:
            return IF_LINKS
    if names & TELLING_NAMES and any(m[0].lower() in TELLING_NAMES for m in map(NAME_PART.match, given.split()) if m):
        return NEARLY_ALL
    marked = marked or attributes.get("role", "").lower() in LEFT_OUT_ROLES or bool(names & LEFT_OUT_NAMES) or ("header" in names and not inside_core)
    return MOST if marked else None


def parse(page: str) -> tuple[Node, list[str]]:
    """The page's tree and its pieces of text; each node knows which pieces are its own.

    Reads what browsers accept: missing end tags, stray end tags, unquoted
    attributes, pages cut off anywhere.
    """
    root = Node("body", None, 0)
    stack, pieces, at, token = [root], [], 0, TOKEN
    # Depths of the open elements of each kind, so that no search walks through the stack.
    opened: dict[str, list[int]] = defaultdict(list)
    while match := token.match(page, at):
        at = match.end()
        if text := match["text"]:
            pieces.append(html.unescape(text))
            continue
        if match["tag2"]:
            token = UNQUOTED
        tag = (match["tag"] or match["tag2"] or "").lower()
        if not tag:
            continue
        if tag in BLOCKS:
            pieces.append("\n")
        if match["end"] or match["end2"]:
            if opened[tag]:
                _close(stack, opened, opened[tag][-1], len(pieces))
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in ENDS_PARAGRAPH:
            _close_open(stack, opened, {"p"}, len(pieces))
        if tag in ENDS:
            _close_open(stack, opened, ENDS[tag], len(pieces))
        if tag in ("html", "body"):
            continue
        if stack[-1].tag == "head" and tag not in VOID:
            _close(stack, opened, len(stack) - 1, len(pieces))
        parent = stack[-1]
        node = Node(tag, parent, len(pieces))
        share = _left_out(tag, _attributes(match["attrs"] or match["attrs2"] or ""), parent.inside)
        if share is not None:
            node.out, node.share = True, share
        parent.children.append(node)
        if tag not in VOID:
            opened[tag].append(len(stack))
            stack.append(node)
    _close(stack, opened, 0, len(pieces))
    return root, pieces


def _close(stack: list[Node], opened: dict[str, list[int]], depth: int, place: int) -> None:
    while len(stack) > max(1, depth):
        node = stack.pop()
        opened[node.tag].pop()
        node.last = place
    if depth == 0:
        stack[0].last = place


def _close_open(stack: list[Node], opened: dict[str, list[int]], tags: set[str], place: int) -> None:
    """Close the innermost open element of the given kinds unless a barrier stands in it."""
    depth = max((opened[t][-1] for t in tags if opened[t]), default=0)
    if depth and stack[-1].barrier <= depth:
        _close(stack, opened, depth, place)


def _in_order(root: Node) -> list[Node]:
    """All nodes that count, parents before children."""
    out, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        out.append(node)
        waiting.extend(c for c in node.children if not c.out)
    return out


def _keep_wrapped_articles(root: Node) -> None:
    """An element around the article stays, whatever its class says."""
    waiting, seen = [root], set()
    while waiting:
        node = waiting.pop()
        if node.tag in CORE and not node.out:
            above = node.parent
            while above and above not in seen:
                seen.add(above)
                if above.tag in ("div", "section", "td", "table", "tr", "tbody", "span", "center"):
                    above.out = False
                above = above.parent
        waiting.extend(node.children)


def _keep_wrapped_text(root: Node, pieces: list[str]) -> None:
    """A marked element that holds most of the page's text outside links stays, unless an article stands elsewhere."""
    sizes, cores, marked, waiting = [len(p.strip()) for p in pieces], [], [], [(root, False)]
    with_links = [0, *accumulate(sizes)]
    while waiting:
        node, inside = waiting.pop()
        if node.tag == "a" or (node.out and node.share == 1.0):
            sizes[node.first : node.last] = [0] * (node.last - node.first)
            continue
        if node.out:
            marked.append(node)
        elif node.tag in CORE and not inside:
            cores.append(node)
        waiting.extend((c, inside or node.out or node.tag in CORE) for c in node.children)
    total = [0, *accumulate(sizes)]
    text = lambda n: total[n.last] - total[n.first]
    # No article stands in another one here, so their places rise together.
    cores = sorted((c for c in cores if text(c)), key=lambda n: n.first)
    begins, ends = [c.first for c in cores], [c.last for c in cores]
    for node in marked:
        if node.share == IF_LINKS:
            node.out = 2 * text(node) < with_links[node.last] - with_links[node.first]
        elif text(node) > node.share * total[-1]:
            node.out = bisect_right(ends, node.first) > 0 or bisect_left(begins, node.last) < len(cores)


def main_text(page: str | None) -> str:
    """The article's text: character references decoded, white space single, blocks in page order."""
    if not page:
        return ""
    root, pieces = parse(page)
    _keep_wrapped_articles(root)
    _keep_wrapped_text(root, pieces)
    nodes = _in_order(root)
    _measure(nodes, pieces)
    best = max(nodes, key=lambda n: sum(c.density for c in n.children if not c.out))
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    # All of the nearest <article> or <main> is taken, and what stands beside the path up to the outermost one, or to the body.
    cores = [k for k, n in enumerate(path) if n.tag in CORE]
    first, last = (cores[0], cores[-1]) if cores else (0, len(path) - 1)
    threshold = min(n.density for n in path)
    on_path = set(path)
    beside = [c for n in path[first + 1 : last + 1] for c in n.children if not c.out and c not in on_path]
    # Inside <main> or <article>, its header and further articles count however short they are.
    taken = HEADINGS | {"article", "header", "hgroup"} if cores else HEADINGS
    chosen = [path[first]] + [c for c in beside if (c.density >= threshold or c.tag in taken) and 2 * c.link_chars <= c.chars]
    if not cores and (best is root or not root.children):
        chosen = [root]
    kept = "".join(["".join([*_texts(n, pieces), "\n"]) for n in sorted(chosen, key=lambda n: n.first)])
    return " ".join(kept.split())


def _texts(node: Node, pieces: list[str]) -> Iterator[str]:
    """The node's pieces of text without those of elements left out."""
    at, gaps, waiting = node.first, [], [node]
    while waiting:
        for child in waiting.pop().children:
            if child.out:
                gaps.append((child.first, child.last))
            else:
                waiting.append(child)
    for first, last in sorted(gaps):
        yield from pieces[at:first]
        at = max(at, last)
    yield from pieces[at : node.last]


def _measure(nodes: list[Node], pieces: list[str]) -> None:
    """Fill in each node's counts, children first, and then the densities."""
    sizes = [len(p.strip()) for p in pieces]
    total = [0]
    for size in sizes:
        total.append(total[-1] + size)
    for node in reversed(nodes):
        inside = [c for c in node.children if not c.out]
        node.chars = total[node.last] - total[node.first] - sum(total[c.last] - total[c.first] - (0 if c.out else c.chars) for c in node.children)
        node.tags = 1 + sum(c.tags for c in inside)
        node.link_tags = sum(c.link_tags for c in inside) + (node.tag == "a")
        node.link_chars = node.chars if node.tag == "a" else sum(c.link_chars for c in inside)
    body = nodes[0]
    body_links = body.link_chars / max(1, body.chars)
    for node in nodes:
        if node.chars:
            links, plain = max(1, node.link_chars), max(1, node.chars - node.link_chars)
            base = math.log(node.chars / plain * node.link_chars + body_links * node.chars + math.e)
            ratio = node.chars / links * node.tags / max(1, node.link_tags)
            node.density = node.chars / node.tags * math.log(max(ratio, 1.0) + 1e-9) / math.log(base + 1.0)


def extract_main_text(pages: DataFrame, html_column: str = "html", columns: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The given columns and ``text``, one row per page, repeated rows included.

    Null and empty pages, and pages without an article, give an empty text.
    Other columns are ignored, so their names cannot clash.
    """
    limit_batches(pages.sparkSession)
    source = pages.select(*[F.col(c) for c in columns], F.col(html_column).alias("_html"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h) for h in batch.column("_html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in columns], texts], names=[*columns, "text"])

    kinds = ", ".join(f"`{c}` {source.schema[c].dataType.simpleString()}" for c in columns)
    return source.mapInArrow(extract, f"{kinds}, text string")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    return extract_main_text(read(spark, base, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
