"""Main text of web pages by minimum cut.

A page becomes a row of text blocks. A linear classifier over a block's
surroundings and wording gives the cost of calling it content or boilerplate:
the capacities between the block and the two terminals. Neighbouring blocks and
blocks of one container are joined by edges that cost something when they get
different labels. A minimum cut is the cheapest labelling of the whole page.

Defined cases: null and empty pages and pages without text give an empty text.
Markup that is never closed is read as far as it goes. Repeated rows each get a
row. Extra columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections import deque
from dataclasses import dataclass
from functools import lru_cache
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from ticketlens.llm.texts import map_slices
from ticketlens.sources.tables import read_table

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
                    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>|<[!?/][^>]*>", re.S)
ATTRIBUTES = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
#: Attributes that name an element.
NAMING = {"class", "id", "role", "itemprop"}
#: Elements whose content is no text of the page.
SKIPPED = {"script", "style", "noscript", "template", "title", "textarea", "iframe", "svg", "select", "object"}
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Blocks that open no surroundings of their own; their names count for their own text.
PLAIN = set("p h1 h2 h3 h4 h5 h6 hr br caption legend".split())
#: Items and cells: what they hold has their surroundings and, unless their names speak against them, stays in
#: the container of their list or table.
#: Each ends the open ones listed with it, as their end tags may be left out.
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
         "tr": {"tr", "td", "th"}}
#: What an enclosing element says for content (above 0) or boilerplate.
TAG_EVIDENCE = {"article": 6.0, "main": 4.0, "nav": -14.0, "footer": -14.0, "aside": -14.0, "form": -14.0,
                "header": -14.0, "menu": -14.0, "button": -14.0, "dialog": -14.0, "head": -14.0}
CONTENT_NAMES = set("article articlebody content entry main post story body text".split())
ADVERT_NAMES = set("ad ads advert adverts advertisement advertising sponsor sponsored promo".split())
COMMENT_NAMES = set("comment comments respond replies reply disqus".split())
OTHER_NAMES = ADVERT_NAMES | COMMENT_NAMES | set(
    "banner sidebar menu nav navbar navigation breadcrumb breadcrumbs footer masthead cookies gdpr popup modal overlay "
    "newsletter subscribe signup login related recommended recommendations widget pagination pager copyright disclaimer "
    "complementary contentinfo dialog toolbar".split())
#: Words that name boilerplate only if the rest of the name tells of no topic: share-buttons, but not share-price.
TOPIC_NAMES = set("header cookie consent notice notices alert promotion subscription share sharing social legal search tags".split())
#: Words that tell of an element's form or place.
FORM_WORDS = set("bar box block button buttons link links icon icons list item items wrapper wrap container section area panel "
                 "region inner outer top bottom left right page site global column row group message count form".split())
#: Boilerplate words that count inside longer ones too: commentlist, leftsidebar.
OTHER_PARTS = re.compile(r"comment(?!ar)|advert|sidebar|navigation|navbar|breadcrumb|footer|masthead|newsletter|disqus|sponsor|"
                         r"cookie(?:bar|banner|notice|consent)")
#: Words after which a name tells of the layout, not of what the element holds: no-sidebar, has-ads.
LAYOUT_WORDS = set("no not has with without layout".split())
NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: What each name adds; together they stay within these bounds, so that the blocks' wording can outweigh them.
CONTENT_NAME, OTHER_NAME = 3.0, -4.0
#: Wording: a start value, then per doubling of words, for a sentence's end, and for text that is all links.
START, PER_DOUBLING, SENTENCE, LINKS = -1.5, 0.5, 1.0, -4.0
#: Costs of different labels for neighbours in the page and for neighbours in one container.
NEIGHBOURS, SIBLINGS = 0.5, 1.5


@dataclass
class Block:
    text: str
    container: int
    evidence: float


def _name_words(name: str) -> set[str]:
    return set(takewhile(lambda w: w not in LAYOUT_WORDS, (w.lower() for w in NAME_WORDS.findall(name))))


@lru_cache(1 << 14)
def _name_evidence(name: str, in_content: bool) -> float:
    """What one class or id says: for boilerplate if its words do, else for content."""
    words = _name_words(name)
    topics = words & TOPIC_NAMES - ({"header"} if in_content else set())  # an article has a header of its own
    if words & OTHER_NAMES or any(map(OTHER_PARTS.search, words)) or topics and words <= TOPIC_NAMES | FORM_WORDS | CONTENT_NAMES:
        return OTHER_NAME
    return CONTENT_NAME if words & CONTENT_NAMES else 0.0


def _names(attributes: str) -> set[str]:
    """The words that an element's naming attributes list."""
    return {n for key, value in ATTRIBUTES.findall(attributes) if key.lower() in NAMING for n in value.strip("\"'").split()}


def _names_evidence(attributes: str, within: float) -> float:
    """An element's names for content and for boilerplate, weighed against each other."""
    return max(OTHER_NAME, min(CONTENT_NAME, sum(_name_evidence(n, within > 0) for n in _names(attributes))))


def _is_named(attributes: str, kind: set[str]) -> bool:
    """Whether a name says that the element is of a kind and tells of no topic besides."""
    found = map(_name_words, _names(attributes)) if attributes else ()
    return any(words & kind and words <= kind | FORM_WORDS | CONTENT_NAMES for words in found)


def _named(names: float, within: float) -> float:
    """Evidence under names: boilerplate ends the content around it, and content names do not undo boilerplate."""
    return min(within, 0.0) + names if names < 0 else within + names * (within >= 0)


def _surroundings(tag: str, attributes: str, within: float) -> float:
    """Evidence of an element and what encloses it."""
    value = TAG_EVIDENCE.get(tag, 0.0)
    if tag == "header" and within > 0:
        value = 0.0  # the heading of an article
    names = _names_evidence(attributes, within) if attributes else 0.0
    if tag == "article" and _is_named(attributes, COMMENT_NAMES):
        return _named(OTHER_NAME, within)
    if tag in ("body", "html", "article", "main"):
        # Their names often list topics and settings; only amid boilerplate they tell a comment from an article.
        return within if names < 0 and within < 0 else within + value + max(names, 0.0)
    return _named(names, within) + value


def _holds_the_page(page: str, start: int) -> bool:
    """Whether the form that opens before ``start`` holds most of the page's text."""
    end = page.lower().find("</form", start)
    inside = page[start:end if end >= 0 else len(page)]
    return 2 * len(inside) > len(page) and 2 * len(MARKUP.sub("", inside)) > len(MARKUP.sub("", page))


def read_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, with their container and evidence."""
    blocks: list[Block] = []
    open_elements = [("", 0, 0.0)]
    parts: list[str] = []
    linked = in_link = containers = at = 0
    own_names = 0.0
    adverts: list[list] = []  # open inline adverts: tag, depth, and what was there before them

    def close() -> None:
        nonlocal linked
        adverts.clear()
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, container, evidence = open_elements[-1]
            if own_names < 0:
                container = -1 - len(blocks)  # an advert among paragraphs is none of them
            words = text.count(" ") + 1
            value = _named(own_names, evidence) + START + PER_DOUBLING * min(words.bit_length(), 8)
            value += SENTENCE * (text[-1] in ".!?:;\"'”»…") + LINKS * min(1.0, linked / len(text))
            blocks.append(Block(text, container, value))
        parts.clear()
        linked = 0

    while found := MARKUP.search(page, at):
        if found.start() > at:
            parts.append(page[at:found.start()])
            linked += (found.start() - at) * (in_link > 0)
        at = found.end()
        tag = (found[2] or found[5] or "").lower()
        closing = found[1] or found[4]
        if not tag:
            continue
        if tag in SKIPPED and not closing:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag in INLINE:
            if tag == "a":
                in_link = 0 if closing else 1
            elif tag == "br":
                parts.append(" ")
            if adverts and adverts[-1][0] == tag:
                adverts[-1][1] += -1 if closing else 1
                if not adverts[-1][1]:
                    _, _, before, linked = adverts.pop()
                    del parts[before:]
            elif not closing and tag not in VOID and found[3] and _is_named(found[3], ADVERT_NAMES):
                adverts.append([tag, 1, len(parts), linked])
        else:
            close()
            in_link = 0
            if tag in VOID and tag not in PLAIN:
                continue
            attributes = "" if closing else found[3] or found[6] or ""
            own_names = _names_evidence(attributes, open_elements[-1][2]) if attributes and tag in PLAIN else 0.0
            if tag in PLAIN:
                continue
            if tag == "form" and not closing and _holds_the_page(page, at):
                tag = "div"
            if not closing:
                while open_elements[-1][0] in ITEMS.get(tag, ()):
                    open_elements.pop()
                _, container, within = open_elements[-1]
                value = _surroundings(tag, attributes, within)
                if tag not in ITEMS or value < within:
                    containers += 1
                    container = containers
                open_elements.append((tag, container, value))
            elif any(tag == name for name, _, _ in open_elements):
                while open_elements.pop()[0] != tag:
                    pass
    parts.append(page[at:])
    close()
    return blocks


def minimum_cut(values: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The cheapest labelling: true costs ``-value`` where it is below 0, false costs it where above.

    Each edge costs its weight when its ends differ. Nodes whose own value
    outweighs all their edges are settled first, which changes no minimum; the
    maximum flow runs over the rest.
    """
    values = list(values)
    near: list[dict[int, float]] = [{} for _ in values]
    for a, b, weight in edges:
        near[a][b] = near[b][a] = near[a].get(b, 0.0) + weight
    label: list[bool | None] = [None] * len(values)
    waiting = deque(range(len(values)))
    while waiting:
        i = waiting.popleft()
        if label[i] is None and abs(values[i]) >= sum(near[i].values()):
            label[i] = values[i] >= 0
            for j, weight in near[i].items():
                values[j] += weight if label[i] else -weight
                del near[j][i]
                waiting.append(j)
            near[i] = {}
    rest = [i for i, x in enumerate(label) if x is None]
    if rest:
        kept = _reachable_after_flow(values, near, rest)
        for i in rest:
            label[i] = i in kept
    return label


def _reachable_after_flow(values: list[float], near: list[dict[int, float]], rest: list[int]) -> set[int]:
    """Nodes on the source's side once the flow is at its maximum (shortest paths by levels)."""
    source, sink = -1, -2
    room = {i: dict(near[i]) for i in rest} | {source: {}, sink: {}}
    for i in rest:
        room[source][i], room[i][source] = max(values[i], 0.0), 0.0
        room[i][sink], room[sink][i] = max(-values[i], 0.0), 0.0
    while True:
        level, line = {source: 0}, deque([source])
        while line:
            a = line.popleft()
            for b, free in room[a].items():
                if free > 1e-9 and b not in level:
                    level[b] = level[a] + 1
                    line.append(b)
        if sink not in level:
            return set(level)
        ways = {a: iter(list(room[a])) for a in level}
        path = [source]
        while path:
            a = path[-1]
            if a == sink:
                steps = list(zip(path, path[1:]))
                flow = min(room[x][y] for x, y in steps)
                for x, y in steps:
                    room[x][y] -= flow
                    room[y][x] += flow
                path = path[:next(i for i, (x, y) in enumerate(steps) if room[x][y] <= 1e-9) + 1]
                ways[path[-1]] = iter(list(room[path[-1]]))
                continue
            for b in ways[a]:
                if room[a][b] > 1e-9 and level.get(b) == level[a] + 1:
                    path.append(b)
                    break
            else:
                level[a] = -1
                path.pop()


def main_text(page: str | None) -> str:
    """The content blocks of a page, one a line."""
    blocks = read_blocks(page or "")
    edges, last = [], {}
    for i, block in enumerate(blocks):
        if i:
            edges.append((i - 1, i, NEIGHBOURS))
        if block.container in last:
            edges.append((last[block.container], i, SIBLINGS))
        last[block.container] = i
    return "\n".join(b.text for b, keep in zip(blocks, minimum_cut([b.evidence for b in blocks], edges)) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page."""
    def run(ids, urls, sources):
        texts = [main_text(s) for s in sources]
        return {"page_id": ids, "url": urls, "text": texts, "n_chars": [len(t) for t in texts]}

    return map_slices(pages.select("page_id", "url", "html"), run,
                      "page_id long, url string, text string, n_chars long")


def main_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
