"""Main text of web pages by minimum-cut labelling.

A page is cut into blocks of text.  A linear classifier turns a block's words,
links, punctuation and surroundings into a cost for calling it boilerplate and
a cost for calling it content; neighbouring blocks, and blocks close together
in the document tree, pay for having different labels.  The labelling with the
least total cost is a minimum cut: classifier costs are the capacities to the
two terminals, smoothness costs the capacities between blocks.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from parline.llm.storage import in_slices

# Elements whose text is never shown as text of the page.
HIDDEN = frozenset("script style noscript template head title svg iframe object canvas audio video select textarea button option datalist".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr img".split())
# Elements that hold the article, and those that hold what stands around it.
CONTENT_TAGS = frozenset({"article", "main"})
AROUND_TAGS = frozenset({"nav", "footer", "aside", "form", "menu", "dialog"})
AROUND_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
# Words of class and id names that hint at surroundings, and those that may stand beside them without changing
# that: "related-posts" does, "related-work" and "has-sidebar" don't.
AROUND_WORDS = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notice|popup|modal|newsletter|subscri\w*|signup|login|nav\w*|menu\w*"
    r"|breadcrumbs?|footer|header|masthead|side|sidebar|widget|related|recommend\w*|share|sharing|social|comments?|disqus|replies|respond"
)
NEUTRAL_WORDS = re.compile(
    r"|\w*\d\w*|the|to|in|by|and|up|site|page|global|main|top|bottom|left|right|inner|outer|area|bar|block|box|container|section|wrap(?:per)?|content|body|list|items?"
    r"|row|col(?:umn)?|group|panel|card|slot|unit|links?|icons?|buttons?|btn|form|feed|posts?|articles?|stories|story|news|reading|more|text|title|thread|reply"
)
# A paragraph, item or heading ends where another block element begins.
CLOSED_BY_BLOCK = frozenset({"p", "h1", "h2", "h3", "h4", "h5", "h6"})

# Classifier: content evidence minus boilerplate evidence.
OUTSIDE = -0.5  # of the elements for content, on a page that has one
UNMARKED = 0.3  # on a page without one, where any text may be the article's
IN_CONTENT = 4.0
IN_SURROUNDINGS = -20.0
NAMED_AROUND = -3.0  # by class or id only, which the text and its neighbours can outweigh
PER_WORD, MOST_WORDS = 0.05, 40
PER_LINK_SHARE = -3.0
SENTENCE_END = 0.5
HEADING = 0.5
# Smoothness: cost of a label change between neighbours, and between blocks of one parent.
ADJACENT = 0.3
SAME_PARENT = 0.5


def hints_at_surroundings(names: str) -> bool:
    """Whether one of the class and id names stands for surroundings, with nothing in it that says otherwise."""
    for name in names.split():
        around = [bool(AROUND_WORDS.fullmatch(word)) for word in re.split(r"[-_:]+", name)]
        if any(around) and all(known or NEUTRAL_WORDS.fullmatch(word) for word, known in zip(re.split(r"[-_:]+", name), around, strict=True)):
            return True
    return False


@dataclass
class Block:
    """One run of text without a block element inside."""

    parent: int
    score: float
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    named: int = 0  # the innermost element around it whose name hints at surroundings

    def text(self) -> str:
        return " ".join("".join(self.pieces).split())


class BlockParser(HTMLParser):
    """Collects the text blocks of a page and what surrounds them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        # Open elements: name, number, content evidence, hidden, in a link, innermost one named like surroundings, depth of the innermost block.
        self.open: list[tuple[str, int, float, bool, bool, int, int]] = [("", 0, 0.0, False, False, 0, 0)]
        self.n_open: Counter[str] = Counter()
        self.around = [0]  # for each element named like surroundings, the next one outside it; 0 is none
        self.count = 0
        self.blocks: list[Block] = []
        self.current: Block | None = None
        self.marked = False  # some text is in an element for content

    def _pop_to(self, depth: int) -> None:
        if any(name not in INLINE for name, *_ in self.open[depth:]):
            self.current = None
        self.n_open.subtract(name for name, *_ in self.open[depth:])
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and self.current:
            self.current.pieces.append("\n")
        if tag not in INLINE:
            self.current = None if tag != "br" else self.current
            block = self.open[-1][-1]
            if tag != "br" and self.open[block][0] in CLOSED_BY_BLOCK:  # an open paragraph ends here, with the markup inside it
                self._pop_to(block)
        if tag in VOID:
            return
        _, _, evidence, hidden, linked, named, block = self.open[-1]
        if evidence > IN_SURROUNDINGS:
            given = {k: (v or "").lower() for k, v in attrs if k in ("class", "id", "role", "hidden", "style", "aria-hidden")}
            holds_content = tag in CONTENT_TAGS or given.get("role") in ("main", "article")
            hint = tag not in ("body", "html") and hints_at_surroundings(f"{given.get('class', '')} {given.get('id', '')}")
            if tag in AROUND_TAGS or (tag == "header" and evidence <= 0) or given.get("role") in AROUND_ROLES:
                evidence = IN_SURROUNDINGS
            elif holds_content and not (named and hint):  # a comment among comments may be an article element, too
                evidence, named = IN_CONTENT, 0
            elif hint:
                self.around.append(named)
                evidence, named = 0.0, len(self.around) - 1
            hidden = hidden or "hidden" in given or given.get("aria-hidden") == "true" or "display:none" in given.get("style", "").replace(" ", "")
        self.count += 1
        self.n_open[tag] += 1
        self.open.append((tag, self.count, evidence, hidden or tag in HIDDEN, linked or tag == "a", named, block if tag in INLINE else len(self.open)))

    def handle_endtag(self, tag: str) -> None:
        if not self.n_open[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth][0] == tag:
                self._pop_to(depth)
                return

    def handle_data(self, data: str) -> None:
        _, _, evidence, hidden, linked, named, block = self.open[-1]
        if hidden:
            return
        if self.current is None:
            if data.isspace():
                return
            heading = self.open[block][0] in CLOSED_BY_BLOCK and self.open[block][0] != "p"
            self.current = Block(self.open[max(block - 1, 0)][1], evidence + HEADING * heading, named=named)
            self.marked = self.marked or evidence == IN_CONTENT
            self.blocks.append(self.current)
        self.current.pieces.append(data)
        if linked:
            self.current.linked += len(data.split())


def name_costs(parser: BlockParser, sizes: list[int]) -> list[float]:
    """What each element named like surroundings adds to the score of its blocks; ``sizes`` are the blocks' words.

    On a page without an element for content, the name of a wrapper around most
    of the text (such as ``has-sidebar``) says little, and counts for less the
    more it holds."""
    if parser.marked:
        return [0.0] + [NAMED_AROUND] * (len(parser.around) - 1)
    words = [0] * len(parser.around)
    for block, n in zip(parser.blocks, sizes, strict=True):
        if block.score > IN_SURROUNDINGS / 2:
            words[block.named] += n
    total = max(sum(words), 1)
    for i in range(len(words) - 1, 0, -1):
        if parser.around[i]:
            words[parser.around[i]] += words[i]
    return [0.0] + [NAMED_AROUND * (1 - n / total) for n in words[1:]]


def least_cut(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """The source side of a minimum cut: true for content.

    A positive score is the capacity from the source, a negative one that to
    the sink.  Flow is sent along shortest paths; what a search without success
    has reached stays on the source side for good and is not searched again."""
    left: list[dict[int, float]] = [{} for _ in scores]
    for a, b, capacity in edges:
        left[a][b] = left[a].get(b, 0.0) + capacity
        left[b][a] = left[b].get(a, 0.0) + capacity
    spare = list(scores)
    content = [False] * len(scores)
    for start in range(len(scores)):
        while spare[start] > 1e-9 and not content[start]:
            came_from, queue, end = {start: start}, deque([start]), -1
            while queue and end < 0:
                node = queue.popleft()
                for other, capacity in left[node].items():
                    if capacity > 1e-9 and other not in came_from and not content[other]:
                        came_from[other] = node
                        if spare[other] < -1e-9:
                            end = other
                            break
                        queue.append(other)
            if end < 0:
                for node in came_from:
                    content[node] = True
                break
            path = [end]
            while path[-1] != start:
                path.append(came_from[path[-1]])
            steps = list(zip(path[1:], path, strict=False))
            flow = min(spare[start], -spare[end], *(left[a][b] for a, b in steps))
            for a, b in steps:
                left[a][b] -= flow
                left[b][a] = left[b].get(a, 0.0) + flow
            spare[start] -= flow
            spare[end] += flow
    return content


def main_text(html: str | None) -> str:
    """The article of a page as one line: its blocks in page order, joined by a blank.

    Empty for a null or empty page and for one without content.  A tag that the
    page's end cuts off is not text."""
    parser = BlockParser()
    parser.feed(re.sub(r"<[!/?a-zA-Z][^<>]*\Z", "", html or ""))
    parser.close()
    texts = [block.text() for block in parser.blocks]
    sizes = [text.count(" ") + 1 for text in texts]
    named = name_costs(parser, sizes)
    scores = []
    for block, text, n in zip(parser.blocks, texts, sizes, strict=True):
        ends = text.endswith((".", "!", "?", "…", ":", "。", '"', "”", "»"))
        bias = UNMARKED if not parser.marked else OUTSIDE if block.score < IN_CONTENT else 0.0
        scores.append(block.score + bias + named[block.named] + PER_WORD * min(n, MOST_WORDS) + PER_LINK_SHARE * block.linked / n + SENTENCE_END * ends)
    # What the markup itself sets apart, such as a menu, does not pull on the blocks beside it.
    edges, last, before = [], {}, None
    for i, block in enumerate(parser.blocks):
        if block.score > IN_SURROUNDINGS / 2:
            edges += [(before, i, ADJACENT)] if before is not None and before == i - 1 else []
            edges += [(last[block.parent], i, SAME_PARENT)] if block.parent in last else []
            last[block.parent] = before = i
    return " ".join(text for text, keep in zip(texts, least_cut(scores, edges), strict=True) if keep and text)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` of every page; repeated rows each get a row."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts = [main_text(html.as_py()) for html in batch.column("html")]
            columns = [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
