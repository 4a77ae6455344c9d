"""Main text of web pages by minimum-cut labelling.

A page is read into blocks: runs of text between block-level tags. Each block
is a node of a small graph. A classifier's costs of calling it boilerplate or
content are its capacities to the two terminals. Neighbouring blocks, and blocks
under the same parent element, are tied by edges whose capacity falls with their
distance in the document tree. The minimum cut, found by maximum flow, is the
cheapest labelling; the blocks on the content side are the main text.
"""

from __future__ import annotations

import re
from collections import defaultdict, deque
from dataclasses import dataclass, field
from html import unescape

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.common import map_batches

#: Comments, declarations, elements whose content is never text, and tags with quoted attributes. An unclosed tag ends at the
#: next "<", so that broken pages are still read in one pass.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|object|textarea|select|title)\b(?>[^<>\"']|\"[^\"]*+\"|'[^']*+')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?>[^<>\"']|\"[^\"]*+\"|'[^']*+')*+)>", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
NAMING = frozenset({"class", "id", "role", "aria-label"})
NOT_DISPLAYED = re.compile(r"(?:^|;)\s*display\s*:\s*none", re.I)

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An open element that a following tag ends.
CLOSES = {"p": frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                         "nav ol p pre section table ul".split()),
          "li": frozenset({"li"}), "dt": frozenset({"dt", "dd"}), "dd": frozenset({"dt", "dd"}),
          "tr": frozenset({"tr"}), "td": frozenset({"td", "th", "tr"}), "th": frozenset({"td", "th", "tr"})}

#: Evidence that an element gives everything inside it: positive for content, where it adds up. A negative value is
#: an upper bound for all that the element holds.
TAG_EVIDENCE = {"nav": -9.0, "footer": -9.0, "aside": -9.0, "form": -9.0, "header": -5.0, "menu": -9.0, "button": -9.0,
                "dialog": -9.0, "article": 5.0, "main": 4.0}
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs byline comment comments consent cookie cookies "
    "disqus footer header login masthead menu modal nav navbar navigation newsletter notice notices overlay pager "
    "pagination popup promo promoted promotion recommended related respond replies reply share sharing sidebar signup "
    "social sponsor sponsored subscribe subscription toolbar widget".split())
CONTENT_NAMES = frozenset("article body content entry main post story text".split())
#: Parts of a compound name that leave its meaning as it is, as in "comment-list" or "site-footer".
NEUTRAL_NAMES = frozenset(
    "area bar block bottom box button buttons container form global google icons inner item items left links list main "
    "media outer page posts primary reader right secondary section site slot title top unit user wrap wrapper".split())
NAME_EVIDENCE = {True: -9.0, False: 3.0}
NEXT_TIE, PARENT_TIE = 1.0, 0.5


@dataclass
class Element:
    tag: str
    evidence: float
    depth: int
    parent: Element | None = None
    #: Nothing but a form around it speaks against it; some pages are one large form.
    only_form: bool = False
    #: For an inline element that is kept apart: the block that goes on behind it, and open elements of its kind inside.
    around: Block | None = None
    nested: int = 0
    #: It is such an inline element or stands in one.
    in_inline: bool = False


@dataclass
class Block:
    element: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())


def _is_boilerplate(name: str, in_content: bool) -> bool:
    """Whether a whole name says boilerplate: "sidebar" and "post-comments" do, "no-sidebar" and "content-with-sidebar" don't."""
    parts = [n for n in re.split(r"[^a-z]+", name) if n]
    telling = [n for n in parts if n in BOILERPLATE_NAMES or n not in NEUTRAL_NAMES]
    if len(telling) > 1 and telling[0] in ("article", "entry", "post"):
        telling = telling[1:]
        in_content = True
    if not telling or telling[0] not in BOILERPLATE_NAMES or in_content and telling[0] == "header":
        return False  # an article's own heading
    return all(n in BOILERPLATE_NAMES or n in CONTENT_NAMES for n in telling)


def _evidence(tag: str, attributes: str, inside: Element) -> float:
    found = TAG_EVIDENCE.get(tag, 0.0)
    if tag == "header" and inside.evidence > 0:
        found = 0.0  # an article's own heading
    if attributes and tag not in ("html", "body"):
        names: set[str] = set()
        for m in ATTRIBUTE.finditer(attributes):
            key, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
            if (key == "hidden" or key == "aria-hidden" and value.strip() == "true"
                    or key == "style" and NOT_DISPLAYED.search(value)):
                return NAME_EVIDENCE[True]
            if key in NAMING:
                names.update(value.split())
        if any(_is_boilerplate(name, inside.evidence > 0) for name in names):
            return NAME_EVIDENCE[True]
        if found >= 0 and any(part in CONTENT_NAMES for name in names for part in re.split(r"[^a-z]+", name)):
            found += NAME_EVIDENCE[False]
    return found


def _opened(tag: str, attributes: str, inside: Element) -> Element:
    """A new element; what stands in boilerplate stays boilerplate, except the page's main part."""
    found = _evidence(tag, attributes, inside)
    only_form = inside.only_form
    if found < 0:
        only_form = (inside.evidence >= 0 or only_form) and tag == "form" and not _evidence("", attributes, inside) < 0
        evidence = min(inside.evidence, found)
    elif inside.evidence >= 0:
        evidence = inside.evidence + found
    elif tag == "main" or tag == "article" and only_form:
        evidence, only_form = found, False
    else:
        evidence = inside.evidence
    return Element(tag, evidence, inside.depth + 1, inside, only_form, in_inline=inside.in_inline)


def read_blocks(html: str) -> list[Block]:
    """The page's non-empty text blocks in order, each with the element that holds it."""
    top = element = Element("", 0.0, 0)
    open_elements: defaultdict[str, list[Element]] = defaultdict(list)
    block, in_link, at = Block(top), 0, 0
    blocks = [block]

    def add(text: str) -> None:
        if text:
            block.parts.append(text)
            if in_link:
                block.linked += len(text)

    def start(holder: Element) -> Block:
        blocks.append(Block(holder))
        return blocks[-1]

    def enclosing(tag: str) -> Element:
        """The innermost open element of this kind, or ``top``."""
        return open_elements[tag][-1] if open_elements[tag] else top

    def opened(tag: str, attributes: str) -> Element:
        open_elements[tag].append(_opened(tag, attributes, element))
        return open_elements[tag][-1]

    def closed(outer: Element) -> Element:
        """``outer``, once everything inside it is closed."""
        inner = element
        while inner is not outer:
            open_elements[inner.tag].pop()
            inner = inner.parent
        return outer

    for token in TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        closing = bool(token[2])
        if tag == "br":
            add(" ")
        elif tag == "a":
            in_link = 0 if closing else 1
        elif tag in INLINE:
            if tag in VOID:
                continue
            same = enclosing(tag) if element.in_inline else top
            if closing:
                if same.nested:
                    same.nested -= 1
                elif same is not top:  # the text around it goes on
                    element, block = closed(same.parent), same.around
            elif token[4] and _evidence(tag, token[4], element) < 0:
                element = opened(tag, token[4])
                element.around, element.in_inline = block, True
                block = start(element)
            elif same is not top:
                same.nested += 1
        elif closing:
            match = enclosing(tag)
            if match is not top:
                element = closed(match.parent)
                block = start(element)
        else:
            while True:
                holder = element
                while holder.tag in INLINE:
                    holder = holder.parent
                if tag not in CLOSES.get(holder.tag, ()):
                    break
                element = closed(holder.parent)
            if tag not in VOID:
                element = opened(tag, token[4])
            block = start(element)
    add(html[at:])
    return [b for b in blocks if any(part and not part.isspace() for part in b.parts)]


def content_evidence(block: Block, text: str) -> float:
    """The classifier: log odds that a block is content, from where it stands and how it reads."""
    length = len(text)
    linked = min(1.0, block.linked / max(1, length))
    reading = min(2.0, length / 100) + (0.5 if text[-1:] in ".!?:;\"'" else 0.0) - 4.0 * linked + 0.1
    return block.element.evidence + reading


def _tree_distance(a: Element, b: Element) -> int:
    steps = 0
    while a is not b:
        if a.depth >= b.depth:
            a = a.parent
        else:
            b = b.parent
        steps += 1
    return steps


def minimum_cut(gains: list[float], ties: dict[tuple[int, int], float]) -> list[bool]:
    """Whether each node is on the source side of the minimum cut.

    A node with a positive gain has that capacity from the source, one with a
    negative gain to the sink. ``ties`` has the capacity between two nodes, the
    same both ways.
    """
    room: list[dict[int, float]] = [{} for _ in gains]
    for (a, b), capacity in ties.items():
        room[a][b] = room[a].get(b, 0.0) + capacity
        room[b][a] = room[b].get(a, 0.0) + capacity
    left = list(gains)
    content: set[int] = set()  # what a source reaches that no longer reaches the sink; no later path leads through it
    for source in range(len(gains)):
        while left[source] > 1e-9 and source not in content:
            came, queue, end = {source: source}, deque([source]), None
            while queue and end is None:
                node = queue.popleft()
                for other, capacity in room[node].items():
                    if capacity > 1e-9 and other not in came and other not in content:
                        came[other] = node
                        if left[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end is None:
                content.update(came)
                break
            path = [end]
            while path[-1] != source:
                path.append(came[path[-1]])
            flow = min(left[source], -left[end], *(room[b][a] for a, b in zip(path, path[1:])))
            left[source] -= flow
            left[end] += flow
            for a, b in zip(path, path[1:]):
                room[b][a] -= flow
                room[a][b] += flow
    return [i in content for i in range(len(gains))]  # an undecided rest is not content


def extract(html: str | None) -> str:
    """The page's main text: content blocks joined by an empty line."""
    read = [(block, text) for block in read_blocks(html or "") if (text := block.text())]
    gains = [content_evidence(block, text) for block, text in read]
    linked = [min(1.0, block.linked / len(text)) for block, text in read]
    ties: defaultdict[tuple[int, int], float] = defaultdict(float)
    last_under: dict[int, int] = {}

    def tie(a: int, b: int, capacity: float) -> None:
        """Blocks hold together less the more their shares of link text differ."""
        ties[a, b] += capacity * (1.0 - abs(linked[a] - linked[b]))

    for i, (block, _) in enumerate(read):
        if i:
            tie(i - 1, i, NEXT_TIE / (1 + _tree_distance(read[i - 1][0].element, block.element)))
        parent = id(block.element.parent or block.element)
        if parent in last_under:
            tie(last_under[parent], i, PARENT_TIE)
        last_under[parent] = i
    return "\n\n".join(text for (_, text), content in zip(read, minimum_cut(gains, ties)) if content)


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page.

    Returns ``page_id, url, text, n_chars``, one row per input row (null and
    repeated ids included). A null, empty or text-free page has an empty text.
    Very long pages are read whole, in time about proportional to their length.
    Unclosed and misnested tags are read as browsers do for paragraphs, list
    items and table cells. Other columns are not read.
    """
    def per_batch(ids, urls, pages_html):
        texts = [extract(h) for h in pages_html]
        return {"page_id": ids, "url": urls, "text": texts, "n_chars": [len(t) for t in texts]}

    return map_batches(pages.select(F.col(id_col), F.col(url_col), F.col(html_col)), per_batch,
                       "page_id long,url string,text string,n_chars long")
