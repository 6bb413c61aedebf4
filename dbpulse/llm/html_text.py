"""Main text of web pages by minimum cut.

A page is a row of text blocks.  Each block has a cost for calling it content
and one for calling it boilerplate; blocks that follow each other or share a
parent element pay when they are labelled differently.  The cheapest labelling
of a page is the minimum cut between a source (content) and a sink
(boilerplate), found by maximum flow.
"""

from __future__ import annotations

import html
import re
from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dbpulse.session import ship_package

#: A quote opens a value only after an equals sign; what never ends runs to the end of the page, so no text is read twice.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:"[^"]*"|'[^']*')?)*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.S)
#: Elements whose content is no markup: only their own end tag ends them.
RAW = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.I) for tag in ("script", "style", "textarea", "title", "iframe")}
#: Elements whose content is no text of the page.
HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "textarea", "select", "iframe", "object", "math"}
#: Elements that only mark up words inside a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An opening tag ends an open element of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}

#: Classifier: evidence of an enclosing element, positive for content.
ELEMENT_EVIDENCE = {"article": 4.0, "main": 3.0, "nav": -12.0, "footer": -12.0, "aside": -12.0, "menu": -12.0,
                    "header": -6.0, "button": -12.0, "dialog": -12.0}
BOILERPLATE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|sidebar|side|footer|masthead|topbar|"
    r"cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|"
    r"comments?|replies|disqus|respond|pagination|pager|legal|copyright|widget|toolbar|search)(?:$|[\s_-])", re.I)
CONTENT_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story|main|body|text)(?:$|[\s_-])", re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: What follows these in a name tells of a page's layout or topics, not of the element.
ABOUT_OTHERS = re.compile(r"(?:^|\s)(?:has|no|not|with|without|tag|category|topic|is|layout|theme)[_-]\S*", re.I)
#: What makes an element with a boilerplate name count against a block, unless it wraps the whole page.
SUSPECT = 12.0

#: Cost of cutting between neighbours, by what they share.
SAME_PARENT, SAME_SECTION, ELSEWHERE = 3.0, 1.0, 0.2


def _evidence(tag: str, attributes: str) -> tuple[float, bool]:
    """Evidence of an element, and whether its name makes it a suspect."""
    score = ELEMENT_EVIDENCE.get(tag, 0.0)
    if "=" in attributes and tag not in ("html", "body"):
        names = ABOUT_OTHERS.sub(" ", " ".join(a or b or c for a, b, c in NAMED.findall(attributes)))
        if BOILERPLATE_NAMES.search(names):
            return score, True
        if CONTENT_NAMES.search(names):
            score += 2.0
    return score, tag == "form"


def _tags(page: str) -> Iterator[re.Match]:
    """Tags, comments and declarations of a page, without what looks like them in scripts and other raw text."""
    at, unclosed = 0, set()
    while hit := TOKEN.search(page, at):
        yield hit
        at = hit.end()
        if hit[2] and not hit[1] and not hit[3].endswith("/") and (tag := hit[2].lower()) in RAW.keys() - unclosed:
            if end := RAW[tag].search(page, at):
                at = end.start()
            else:
                unclosed.add(tag)


def text_blocks(page: str) -> list[tuple[str, float, int, int, int]]:
    """(text, evidence, parent, grandparent, linked characters) of each block, in page order.

    White space inside a block is one blank; parents are running numbers of
    block-level elements.  Missing end tags are allowed.  The head needs no care:
    what may stand in it is hidden or empty by itself, and anything else begins
    the body.  An element that a boilerplate name speaks against is taken for a
    mere wrapper if it holds most of the page's text and an article or main
    heading, or is a form.  A hidden element without an end tag hides nothing.
    """
    blocks, parts, linked = [], [], 0
    stack = [("", 0.0, 0)]  # tag, evidence so far, number of the innermost suspect around
    chain, numbers, hidden, link_depth, at = [0], 0, "", 0, 0
    around, outer, wrappers, lasting = [], {}, set(), {tag: page.lower().rfind(f"</{tag}") for tag in HIDDEN - RAW.keys()}

    def close() -> None:
        nonlocal linked
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            blocks.append((text, stack[-1][1], chain[-1], chain[-2] if len(chain) > 1 else 0, linked))
            around.append(stack[-1][2])
        parts.clear()
        linked = 0

    def pop() -> None:
        nonlocal link_depth
        tag = stack.pop()[0]
        if tag == "a":
            link_depth -= 1
        elif tag not in INLINE:
            chain.pop()

    for hit in _tags(page):
        if not hidden and hit.start() > at:
            parts.append(piece := page[at:hit.start()])
            linked += len(piece) if link_depth else 0
        at = hit.end()
        if hit[2] is None:
            continue
        tag, closing = hit[2].lower(), bool(hit[1])
        if hidden:
            if closing and tag == hidden or hidden == "title" and tag == "body":
                hidden = ""
            if closing or hidden:
                continue
        if tag in INLINE:
            if tag not in VOID and tag == "a":
                if not closing:
                    stack.append(("a", *stack[-1][1:]))
                    link_depth += 1
                elif stack[-1][0] == "a":
                    pop()
            continue
        if tag == "br":
            parts.append(" ")
            continue
        close()
        if tag in VOID or tag == "head":
            continue
        if closing:
            if any(tag == name for name, _, _ in stack[1:]):
                while stack[-1][0] != tag:
                    pop()
                pop()
            continue
        if tag in HIDDEN:
            hidden = "" if hit[3].endswith("/") or lasting.get(tag, at) < at else tag
            continue
        while stack[-1][0] in ("p", "a") or stack[-1][0] in ENDS.get(tag, ()):
            pop()
        numbers += 1
        evidence, suspect = _evidence(tag, hit[3])
        if tag in ("article", "main", "h1"):
            wrappers.add(stack[-1][2])
        elif tag == "form":
            wrappers.add(numbers)
        if suspect:
            outer[numbers] = stack[-1][2]
        stack.append((tag, stack[-1][1] + evidence, numbers if suspect else stack[-1][2]))
        # A paragraph or heading is a block itself: its parent is what it shares with its neighbours.
        chain.append(chain[-1] if tag == "p" or re.fullmatch("h[1-6]|li|blockquote|pre", tag) else numbers)
    if not hidden:
        parts.append(page[at:])
        close()
    against = _against(blocks, around, outer, wrappers)
    return [(text, evidence - against[suspect], *rest) for (text, evidence, *rest), suspect in zip(blocks, around, strict=True)]


def _against(blocks: list[tuple], around: list[int], outer: dict[int, int], wrappers: set[int]) -> dict[int, float]:
    """What each suspect and those around it say against a block; ``outer`` has the next one around each, outermost first."""
    said = Counter()
    for (text, _, _, _, linked), suspect in zip(blocks, around, strict=True):
        said[suspect] += len(text) - linked
    half = said.total() / 2
    for inner, suspect in reversed(outer.items()):
        said[suspect] += said[inner]
        if inner in wrappers:
            wrappers.add(suspect)
    against = {0: 0.0}
    for inner, suspect in outer.items():
        against[inner] = against[suspect] + (0.0 if inner in wrappers and said[inner] > half else SUSPECT)
    return against


def costs(text: str, evidence: float, linked: int) -> tuple[float, float]:
    """(cost of calling the block boilerplate, cost of calling it content)."""
    words = text.count(" ") + 1
    score = evidence + min(words, 40) / 10 - 1.0 - 4.0 * min(1.0, linked / len(text))
    if text[-1] in ".!?:;\"'”»…":
        score += 0.5
    return (score, 0.0) if score > 0 else (0.0, -score)


def minimum_cut(gains: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Which nodes stay with the source: positive gains are capacities from it, negative ones to the sink.

    ``edges`` have the same capacity both ways.  Shortest augmenting paths,
    searched in levels.
    """
    source, sink = len(gains), len(gains) + 1
    to, room, links = [], [], [[] for _ in range(sink + 1)]

    def join(a: int, b: int, there: float, back: float) -> None:
        links[a].append(len(to))
        links[b].append(len(to) + 1)
        to.extend((b, a))
        room.extend((there, back))

    for i, gain in enumerate(gains):
        join(source, i, gain, 0.0) if gain > 0 else join(i, sink, -gain, 0.0)
    for a, b, weight in edges:
        join(a, b, weight, weight)
    while True:
        level = [-1] * (sink + 1)
        level[source], queue = 0, deque([source])
        while queue:
            a = queue.popleft()
            for e in links[a]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[a] + 1
                    queue.append(to[e])
        if level[sink] < 0:
            return [level[i] >= 0 for i in range(source)]
        following, path, a = [0] * (sink + 1), [], source
        while True:
            if a == sink:
                least = min(room[e] for e in path)
                for e in path:
                    room[e] -= least
                    room[e ^ 1] += least
                full = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                a = to[path[full] ^ 1]
                del path[full:]
            elif following[a] < len(links[a]):
                e = links[a][following[a]]
                if room[e] > 1e-9 and level[to[e]] == level[a] + 1:
                    path.append(e)
                    a = to[e]
                else:
                    following[a] += 1
            elif path:
                a = to[path.pop() ^ 1]
                following[a] += 1
            else:
                break


def main_text(page: str | None) -> str:
    """The content blocks of a page, joined by an empty line; empty for null, empty and all-boilerplate pages."""
    blocks = text_blocks(page) if page else []
    if not blocks:
        return ""
    gains, edges, last_of = [], [], {}
    for i, (text, evidence, parent, above, linked) in enumerate(blocks):
        keep, drop = costs(text, evidence, linked)
        gains.append(keep - drop)
        if i:
            before = blocks[i - 1]
            edges.append((i - 1, i, SAME_PARENT if parent == before[2] else SAME_SECTION if parent == before[3]
                          or above == before[2] or above == before[3] else ELSEWHERE))
        if (sibling := last_of.get(parent, i - 1)) != i - 1:
            edges.append((sibling, i, SAME_PARENT))
        last_of[parent] = i
    kept = minimum_cut(gains, edges)
    return "\n\n".join(block[0] for block, stays in zip(blocks, kept, strict=True) if stays)


def extracted_text(page: Column) -> Column:
    """Main text of an HTML column; never null."""
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return F.arrow_udf(extract, StringType())(page)


def page_texts(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text (empty if none) and n_chars, its length in code points."""
    ship_package(pages.sparkSession)
    return (pages.select("page_id", "url", extracted_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("bigint")))
