"""Main text of web pages by a tree-structured graphical model.

The elements of a page that can hold blocks of text form a tree. Each is either content or not. What
is known of an element (its tag, the words of its class, id and role, how much text it has and how
much of it is linked) speaks for one or the other, and so does the state of its parent. Messages
passed up and down the tree (sum-product) give each element's probability of being content given the
whole page. The weights are learned from labelled pages by maximum likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.common import pieces
from aerolake.llm.labelled_pages import labelled_pages

_BLOCKS = frozenset(
    "html body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption table thead tbody tfoot tr td th "
    "caption header footer nav aside form fieldset address details summary hr center".split()
)
_HIDDEN = "script|style|noscript|template|head|title|textarea|select|button|svg|iframe|object"
#: What an opening tag ends, if it is open: these elements' end tags may be left out.
_ENDS = {tag: {"p"} for tag in _BLOCKS - {"html", "body", "tr", "td", "th", "thead", "tbody", "tfoot", "li", "dt", "dd"}} | {
    "li": {"p", "li"}, "dt": {"p", "dt", "dd"}, "dd": {"p", "dt", "dd"}, "td": {"p", "td", "th"}, "th": {"p", "td", "th"}, "tr": {"p", "td", "th", "tr"},
}
#: An opening tag looks for elements to end only up to one of these.
_SCOPES = frozenset("html body table ul ol dl article section div main aside nav header footer form blockquote td th".split())

_MARKUP = re.compile(
    rf"<!--(?:.*?-->|.*)|<(?P<hidden>{_HIDDEN})\b[^>]*+>(?:.*?</(?P=hidden)\s*+>|.*)|<[!?][^>]*+>?|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:\"[^\"]*+\"|'[^']*+'|[^'\">])*+)>|</?[a-z][^>]*+>?",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_LABEL = re.compile(r'\bmain="([01])"')


@dataclass
class Node:
    """An element that can hold blocks of text."""

    tag: str
    parent: int
    names: list[str] = field(default_factory=list)
    label: int = 0
    letters: int = 0
    linked: int = 0


def parse(html: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The elements of a page, parents first, and its blocks of text with their elements.

    White space in a block is one space. Broken markup is read as far as it can be: end tags that are
    missing or belong to nothing do no harm, and an unclosed comment or script hides the rest.
    """
    nodes, blocks, run = [Node("page", -1)], [], []
    at, linked, place = 0, False, 0

    def end_block() -> None:
        text = " ".join(unescape("".join(run)).split())
        if text:
            blocks.append((at, text))
        run.clear()

    def add(text: str) -> None:
        run.append(text)
        n = len(text.strip())
        nodes[at].letters += n
        nodes[at].linked += n if linked else 0

    for match in _MARKUP.finditer(html):
        add(html[place : match.start()])
        place = match.end()
        tag = (match["tag"] or "").lower()
        if tag == "a":
            linked = not match["end"]
        elif tag == "br":
            run.append(" ")
        elif tag in _BLOCKS:
            end_block()
            if match["end"]:
                up = at
                while up > 0 and nodes[up].tag != tag:
                    up = nodes[up].parent
                at = nodes[up].parent if up > 0 else at
            else:
                up = at
                while up > 0 and (nodes[up].tag in _ENDS.get(tag, ()) or nodes[up].tag not in _SCOPES):
                    if nodes[up].tag in _ENDS.get(tag, ()):
                        at = nodes[up].parent
                    up = nodes[up].parent
                if nodes[up].tag in _ENDS.get(tag, ()) and up > 0:
                    at = nodes[up].parent
                names = re.findall(r"[a-z]+", " ".join(a or b or c for a, b, c in _NAMED.findall(match["attributes"])).lower())
                label = _LABEL.search(match["attributes"])
                nodes.append(Node(tag, at, names, int(label[1]) if label else nodes[at].label))
                if tag != "hr":
                    at = len(nodes) - 1
    add(html[place:])
    end_block()
    return nodes, blocks


def _features(nodes: list[Node]) -> list[list[str]]:
    """What speaks for or against each element by itself."""
    letters, linked = [n.letters for n in nodes], [n.linked for n in nodes]  # with those below
    for i in range(len(nodes) - 1, 0, -1):
        letters[nodes[i].parent] += letters[i]
        linked[nodes[i].parent] += linked[i]
    return [
        ["any", f"tag {node.tag}", f"letters {min(4, int(math.log2(node.letters + 1)) // 2)}", f"links {4 * linked[i] // max(1, letters[i])}", *{f"name {n[:5]}" for n in node.names}]
        for i, node in enumerate(nodes)
    ]


class ContentModel:
    """Weights of the features, and of each pair of a parent's and a child's state."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.pairs = [[0.0, 0.0], [0.0, 0.0]]

    def marginals(self, nodes: list[Node], features: list[list[str]]) -> tuple[list[float], list[list[list[float]]]]:
        """Each element's probability of being content, and those of its and its parent's states together."""
        own = [math.exp(max(-30.0, min(30.0, sum(self.weights.get(f, 0.0) for f in known)))) for known in features]
        (a, b), (c, d) = [[math.exp(w) for w in row] for row in self.pairs]
        below = [[1.0, x] for x in own]  # potential of an element and all below it, by its state
        upward = [[1.0, 1.0] for _ in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            no, yes = below[i]
            message = [a * no + b * yes, c * no + d * yes]
            total = message[0] + message[1]
            upward[i] = [m / total for m in message]
            parent = below[nodes[i].parent]
            parent[0] *= upward[i][0]
            parent[1] *= upward[i][1]
            total = parent[0] + parent[1]
            parent[0], parent[1] = parent[0] / total, parent[1] / total
        whole, pairs = [[0.0, 0.0] for _ in nodes], [[[0.0, 0.0], [0.0, 0.0]] for _ in nodes]
        total = sum(below[0])
        whole[0] = [x / total for x in below[0]]
        for i in range(1, len(nodes)):
            parent = whole[nodes[i].parent]
            rest = [parent[s] / max(upward[i][s], 1e-300) for s in (0, 1)]
            joint = [[rest[0] * a * below[i][0], rest[0] * b * below[i][1]], [rest[1] * c * below[i][0], rest[1] * d * below[i][1]]]
            total = sum(map(sum, joint))
            pairs[i] = [[x / total for x in row] for row in joint]
            whole[i] = [pairs[i][0][0] + pairs[i][1][0], pairs[i][0][1] + pairs[i][1][1]]
        return [w[1] for w in whole], pairs

    def learn(self, pages: list[str], rounds: int = 150, rate: float = 0.1, shrink: float = 0.002) -> ContentModel:
        """Raise the likelihood of the labels of ``pages`` by gradient steps."""
        parsed = [(nodes, _features(nodes)) for nodes, _ in map(parse, pages)]
        for _ in range(rounds):
            for nodes, features in parsed:
                found, pairs = self.marginals(nodes, features)
                for i, node in enumerate(nodes):
                    for name in features[i]:
                        old = self.weights.get(name, 0.0)
                        self.weights[name] = old + rate * (node.label - found[i] - shrink * old)
                    if i:
                        for s in (0, 1):
                            for t in (0, 1):
                                seen = nodes[node.parent].label == s and node.label == t
                                self.pairs[s][t] += rate * (seen - pairs[i][s][t] - shrink * self.pairs[s][t])
        return self

    def extract(self, html: str | None) -> str:
        """The blocks of a page that are more likely content than not, with an empty line between them."""
        nodes, blocks = parse(html or "")
        if not blocks:
            return ""
        found, _ = self.marginals(nodes, _features(nodes))
        return "\n\n".join(text for i, text in blocks if found[i] > 0.5)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_name: str = "text", length_name: str = "n_chars", labelled: list[str] | None = None) -> DataFrame:
    """Add the main text of every page and its length in code points; all rows and columns stay.

    A NULL or empty page, and one without main text, has an empty text. Existing columns with the new
    names are replaced. ``labelled`` are the pages to learn from, marked as in
    :mod:`aerolake.llm.labelled_pages`, which are the default.
    """
    model = ContentModel().learn(labelled or labelled_pages())
    kept = [pages[f"`{name}`"] for name in pages.columns if name not in (text_name, length_name) or name == html_col]
    source = pages.select(*kept)
    names = source.columns
    schema = source.withColumns({text_name: F.lit(""), length_name: F.lit(0).cast("long")}).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, html_col):
            texts = [model.extract(html) for html in batch.column(html_col).to_pylist()]
            columns = dict(zip(names, batch.columns)) | {text_name: pa.array(texts, pa.string()), length_name: pa.array(map(len, texts), pa.int64())}
            yield pa.RecordBatch.from_arrays([columns[n] for n in schema.names], schema.names)

    return source.mapInArrow(extract, schema)
