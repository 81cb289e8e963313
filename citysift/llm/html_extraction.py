"""Main text of web pages by a minimum cut between content and boilerplate.

A page is a row of text blocks.  A classifier turns each block's place in the
page, class names, links and length into a cost of either label; edges between
neighbouring and sibling blocks make it costly to label them differently.  The
minimum cut of this graph is the labelling of least total cost.
"""

from __future__ import annotations

import html
import re
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from citysift.llm.words import text_slices

_BEGIN = re.compile(r"<(?:!--|(/?)([a-z][^\s/>]*+)|[!?/])", re.IGNORECASE)
#: The rest of a tag.  Quotes count after an equals sign only; no part of the pattern is tried twice.
_REST = re.compile(r"((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)>")
#: Elements without blocks, which end at their end tag whatever stands between.
_SKIPPED = {
    name: re.compile(rf"</{name}\s*+>", re.IGNORECASE)
    for name in "script style noscript template textarea select svg math iframe object title".split()
}
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_HIDDEN = re.compile(r"\bhidden\b(?!\s*=\s*[\"']?until)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.IGNORECASE)
_PART = re.compile(r"[a-z]+|[A-Z][a-z]*")

#: Elements that hold blocks and are closed by their end tags.
CONTAINERS = frozenset(
    "html body main article section div nav aside header footer form fieldset table thead tbody tfoot ul ol dl menu"
    " blockquote figure details dialog center head".split()
)
#: Other elements that begin a new block.
BREAKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre hr caption figcaption summary legend address option".split())

#: Evidence for boilerplate (above 0) or content (below 0) from an enclosing element.
ELEMENT_COSTS = {
    "nav": 9.0, "footer": 9.0, "aside": 9.0, "form": 9.0, "menu": 9.0, "dialog": 9.0, "head": 9.0,
    "header": 7.0, "article": -4.0, "main": -2.0,
}
#: The same from a word in the class, id or role of an enclosing element.
NAME_COSTS = dict.fromkeys(
    "ad ads advert advertisement adverts advertising sponsored sponsor promo promotion banner cookie cookies consent"
    " gdpr notice alert popup modal overlay newsletter subscribe signup login sidebar side rail widget menu nav"
    " navbar navigation breadcrumb breadcrumbs pagination pager footer comment comments disqus replies respond"
    " share sharing social related recommended recommendations tags toolbar search copyright complementary"
    " contentinfo masthead topbar".split(),
    9.0,
) | {"header": 7.0, "article": -3.0, "content": -1.5, "main": -1.5, "post": -1.5, "entry": -1.5, "story": -1.5, "body": -0.5}

#: A class or id of these words alone names content; other names beside it, as in "content has-sidebar", tell of the layout.
CONTENT_NAMES = frozenset("article content main post entry story".split())
#: Blocks that hold others, with the elements whose start ends them; any new block ends other BREAKS.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th", "tr"), "th": ("td", "th", "tr")}

#: Words of names like has-sidebar, which tell how a page is laid out and not what the element is.
LAYOUT_WORDS = frozenset("has with no without layout".split())

NEIGHBOURS, SIBLINGS, STRANGERS = 0.8, 0.8, 0.2


def find_tags(page: str) -> Iterator[tuple[int, int, bool, str, str]]:
    """Start, end, whether it is an end tag, name and attributes of each tag; comments and the like have no name.

    Scripts and other elements without blocks are one tag with all they hold.
    What is cut off inside a tag belongs to it, up to the end of the page.
    """
    at = 0
    while begin := _BEGIN.search(page, at):
        name, rest = (begin[2] or "").lower(), None
        if begin[0] == "<!--":
            at = page.find("-->", begin.end()) + 3
            at = at if at > 2 else len(page)
        elif name:
            rest = _REST.match(page, begin.end())
            at = rest.end() if rest else len(page)
            if name in _SKIPPED and not begin[1]:
                end = _SKIPPED[name].search(page, at)
                at, name = end.end() if end else len(page), ""
        else:
            at = page.find(">", begin.end()) + 1 or len(page)
        yield begin.start(), at, bool(begin[1]), name, rest[1] if rest else ""


def name_cost(attributes: str) -> float:
    """Evidence from the class, id and role of an element."""
    names = [[w.lower() for w in _PART.findall(n)] for m in _NAMES.findall(attributes) for n in "".join(m).split()]
    names = [n for n in names if LAYOUT_WORDS.isdisjoint(n)]
    if any(n and CONTENT_NAMES.issuperset(n) for n in names):
        names = [n for n in names if len(n) == 1 or CONTENT_NAMES.issuperset(n)]
    return max((NAME_COSTS[w] for n in names for w in n if w in NAME_COSTS), key=abs, default=0.0)


def page_blocks(page: str) -> list[tuple[str, float, int]]:
    """(text, cost, container) of each block with text, in page order; a positive cost speaks for boilerplate."""
    blocks: list[tuple[str, float, int]] = []
    parts: list[str] = []
    linked = 0
    in_link = False
    # Of each open container: element, cost, number, the part of the cost that boilerplate names have,
    # and the open blocks with such names in it.
    containers: list[list] = [["", 0.0, 0, 0.0, []]]
    seen_main = False
    opened = done = 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, cost, container, named, inner = containers[-1]
            cost += named + sum(c for _, c in inner)
            share = min(1.0, linked / len(text))
            cost += 2.5 * share - 0.5 - min(len(text), 200) / 200
            blocks.append((text, cost, container))
        parts.clear()
        linked = 0

    for start, end, closing, name, attributes in find_tags(page):
        if start > done:
            text = page[done:start]
            parts.append(text)
            linked += len(text) if in_link else 0
        done = end
        if name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        elif name in BREAKS or name in CONTAINERS:
            close_block()
            inner = containers[-1][4]
            if closing:
                at = next((i for i, (x, _) in enumerate(inner) if x == name), len(inner))
            else:
                at = next((i for i, (x, _) in enumerate(inner) if name in ENDED_BY.get(x, (name,))), len(inner))
            del inner[at:]
            if name in CONTAINERS and not closing:
                if name == "main" and not seen_main:
                    # What holds the page's main element is no boilerplate, whatever its name says.
                    seen_main = True
                    for container in containers:
                        container[3] = 0.0
                cost = containers[-1][1] + ELEMENT_COSTS.get(name, 0.0)
                named = containers[-1][3] + sum(c for _, c in inner)
                if attributes:
                    own = name_cost(attributes) if name not in ("html", "body") else 0.0
                    cost, named = cost + min(own, 0.0), named + max(own, 0.0)
                    if _HIDDEN.search(attributes):
                        cost += 9.0
                opened += 1
                containers.append([name, cost, opened, named, []])
            elif name in BREAKS and not closing:
                # A heading or cell named header is one of the content, so only clear names count.
                if name != "hr" and attributes and (own := name_cost(attributes)) > NAME_COSTS["header"]:
                    inner.append((name, own))
            elif name in CONTAINERS:
                at = next((i for i in range(len(containers) - 1, 0, -1) if containers[i][0] == name), None)
                if at:
                    del containers[at:]
    parts.append(page[done:])
    close_block()
    return blocks


def minimum_cut(costs: list[float], edges: dict[tuple[int, int], float]) -> list[bool]:
    """Labels (True: boilerplate) of least total cost.

    Labelling node i as content costs ``costs[i]`` if positive, as boilerplate
    ``-costs[i]`` if negative; an edge costs its weight if its ends differ.
    A node whose own cost outweighs all its edges has its label in every minimum
    cut, so such nodes are settled first; maximum flow decides the rest.
    """
    near: list[dict[int, float]] = [{} for _ in costs]
    for (a, b), weight in edges.items():
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + weight
    costs = list(costs)
    label: list[bool | None] = [None] * len(costs)
    open_nodes = deque(range(len(costs)))
    while open_nodes:
        i = open_nodes.popleft()
        if label[i] is None and abs(costs[i]) > sum(w for j, w in near[i].items() if label[j] is None):
            label[i] = costs[i] > 0
            for j, weight in near[i].items():
                if label[j] is None:
                    costs[j] += weight if label[i] else -weight
                    open_nodes.append(j)
    rest = [i for i, x in enumerate(label) if x is None]
    if rest:
        source, sink = -1, -2
        room: dict[int, dict[int, float]] = {i: {j: w for j, w in near[i].items() if label[j] is None} for i in rest}
        room[source], room[sink] = {}, {}
        for i in rest:
            a, b = (source, i) if costs[i] > 0 else (i, sink)
            room[a][b] = abs(costs[i])
            room[b].setdefault(a, 0.0)
        while True:
            # Levels by distance from the source, then all flow that moves from level to level.
            came, queue = {source: 0}, deque([source])
            while queue:
                a = queue.popleft()
                for b, free in room[a].items():
                    if free > 1e-12 and b not in came:
                        came[b] = came[a] + 1
                        queue.append(b)
            if sink not in came:
                break
            ahead = {a: iter([b for b in room[a] if came.get(b) == level + 1]) for a, level in came.items()}
            path = [source]
            while path:
                a = path[-1]
                if a == sink:
                    steps = list(zip(path, path[1:]))
                    flow = min(room[a][b] for a, b in steps)
                    for a, b in steps:
                        room[a][b] -= flow
                        room[b][a] = room[b].get(a, 0.0) + flow
                    full = next(i for i, (a, b) in enumerate(steps) if room[a][b] <= 1e-12)
                    del path[full + 1 :]
                    continue
                b = next((b for b in ahead[a] if room[a][b] > 1e-12), None)
                if b is None:
                    path.pop()
                else:
                    path.append(b)
        for i in rest:
            label[i] = i in came
    return [bool(x) for x in label]


def main_text(page: str) -> str:
    """The content blocks of a page, one per line; character references are decoded and white space is single."""
    blocks = page_blocks(page)
    edges: dict[tuple[int, int], float] = {}
    latest: dict[int, int] = {}
    for i, (_, _, container) in enumerate(blocks):
        if i:
            edges[i - 1, i] = NEIGHBOURS if blocks[i - 1][2] == container else STRANGERS
        before = latest.get(container)
        if before is not None and before < i - 1:  # siblings with another container between them
            edges[before, i] = SIBLINGS
        latest[container] = i
    drop = minimum_cut([cost for _, cost, _ in blocks], edges)
    return "\n".join(text for (text, _, _), boilerplate in zip(blocks, drop) if not boilerplate)


def extract_text(pages: DataFrame) -> DataFrame:
    """Adds text and n_chars (its code points) to ``pages`` from ``html``, in place of columns so named.

    Pages are read whole.  A null page is an empty one; a page without content
    has an empty text.  Every row is kept.
    """
    pages = pages.drop("text", "n_chars")
    names = [*pages.columns, "text", "n_chars"]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "html")):
            texts = [main_text(page.as_py() or "") for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())], names
            )

    kinds = ", ".join(f"`{n}` {t}" for n, t in pages.dtypes)
    return pages.mapInArrow(extract, f"{kinds}, text string, n_chars bigint")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of all pages."""
    pages = spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).drop("html")
