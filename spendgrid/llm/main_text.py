"""The main text of web pages, picked by a conditional random field over text blocks.

A page's leaf blocks form a chain in page order.  Each is described by the
elements it lies in and by its text; a linear-chain conditional random field,
trained on labelled pages, weighs these together with whether the blocks next to
it belong to the article.  Viterbi decoding picks the best labelling of a page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from spendgrid.llm.labelled_pages import labelled_pages
from spendgrid.llm.sharing import share

# Quoted values may hold ">" but not "<", so an unclosed quote ends at the next tag.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+)>|</?[a-zA-Z!?][^>]*+>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PIECES = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose content is no text of the page.
_SKIPPED = frozenset("script style template noscript title textarea iframe svg select object".split())
#: Those of them that reach to the end of the page if they are never closed.
_SWALLOWING = frozenset("script style title textarea".split())
#: Elements that begin and end a block of text.
_BLOCKS = frozenset("""html body address article aside blockquote button center dd details dialog div dl dt fieldset figcaption figure footer form
 h1 h2 h3 h4 h5 h6 header hr label legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that end an open one of the same group before they begin.
_CLOSED_BY_NEXT = {"li": "li", "dd": "dd dt", "dt": "dd dt", "td": "td th", "th": "td th", "tr": "tr"}
_BOUNDARY = frozenset("ul ol dl table".split())
_VOID = frozenset(["hr"])


@dataclass(slots=True)
class Block:
    """A run of text without block elements in it, and the features of the elements around it."""

    around: tuple[str, ...]
    text: str
    linked: int
    article: bool


def page_blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, references decoded and white space collapsed."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...], bool]] = [("", (), False)]
    parts: list[str] = []
    link, linked, at = False, 0, 0
    never_closed: set[str] = set()

    def close_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append(Block(stack[-1][1], text, linked, stack[-1][2]))
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) * link

    while found := _TAG.search(page, at):
        add(page[at:found.start()])
        at = found.end()
        if found[2] is None:
            continue
        tag, closing = found[2].lower(), found[1]
        if tag in _SKIPPED:
            if not closing and not found[3].endswith("/") and tag not in never_closed:
                end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(page, at)
                if end:
                    at = end.end()
                elif tag in _SWALLOWING:
                    at = len(page)
                else:
                    never_closed.add(tag)
        elif tag == "a":
            link = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag in _BLOCKS:
            close_block()
            names = [s[0] for s in stack]
            if closing:
                if tag in names:
                    del stack[len(names) - 1 - names[::-1].index(tag):]
                continue
            if names[-1] == "p":
                stack.pop()
            elif tag in _CLOSED_BY_NEXT:
                same = _CLOSED_BY_NEXT[tag].split()
                for i in range(len(names) - 1, 0, -1):
                    if names[i] in same:
                        del stack[i:]
                        break
                    if names[i] in _BOUNDARY:
                        break
            if tag in _VOID:
                continue
            _, around, article = stack[-1]
            own = [tag, f"{next((s[0] for s in reversed(stack) if s[0] not in ('div', 'section')), '')}>{tag}"]
            if found[3] and tag not in ("html", "body"):
                for value in _NAMES.finditer(found[3]):
                    own += {"." + p.lower() for p in _PIECES.findall(value[1] or value[2] or value[3] or "")}
                article = (article or "data-article" in found[3]) and "data-other" not in found[3]
            stack.append((tag, around + tuple(f for f in own if f not in around), article))
    add(page[at:])
    close_block()
    return blocks


def text_features(block: Block) -> tuple[str, ...]:
    words = block.text.count(" ") + 1
    return (f"words {min(words.bit_length(), 6)}", f"links {min(4, 4 * block.linked // len(block.text))}",
            "ends" if block.text[-1] in ".?!:\"'" else "open", "rights" if "©" in block.text else "")


@dataclass
class ChainField:
    """A conditional random field with the labels 0 (other) and 1 (article)."""

    weights: dict[str, float] = field(default_factory=dict)
    #: Score of a label after another, and at row 2 of the first label.
    steps: np.ndarray = field(default_factory=lambda: np.zeros((3, 2)))
    known: dict[tuple[str, ...], float] = field(default_factory=dict)

    def scores(self, blocks: list[Block]) -> list[float]:
        """How much the features of each block speak for the article."""
        out = []
        for b in blocks:
            around = self.known.get(b.around)
            if around is None:
                if len(self.known) > 50_000:
                    self.known.clear()
                around = self.known[b.around] = sum(self.weights.get(f, 0.0) for f in b.around)
            out.append(around + sum(self.weights.get(f, 0.0) for f in text_features(b)))
        return out

    def decode(self, blocks: list[Block]) -> list[int]:
        """The labels that are most probable together."""
        if not blocks:
            return []
        (s00, s01), (s10, s11), (a, b) = self.steps.tolist()
        scores, back = self.scores(blocks), []
        b += scores[0]
        for score in scores[1:]:
            back.append((int(b + s10 > a + s00), int(b + s11 > a + s01)))
            a, b = max(a + s00, b + s10), max(a + s01, b + s11) + score
        labels = [int(b > a)]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]

    def _expected(self, scores: list[float]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of label 1 for each block, and expected counts of steps, by the forward-backward sums."""
        n = len(scores)
        own = np.column_stack([np.zeros(n), scores])
        forward, backward = np.zeros((n, 2)), np.zeros((n, 2))
        forward[0] = self.steps[2] + own[0]
        for i in range(1, n):
            forward[i] = np.logaddexp(*(forward[i - 1][:, None] + self.steps[:2])) + own[i]
        for i in range(n - 2, -1, -1):
            backward[i] = np.logaddexp(*(self.steps[:2] + own[i + 1] + backward[i + 1]).T)
        total = np.logaddexp(*forward[-1])
        counts = np.zeros((3, 2))
        counts[2] = np.exp(forward[0] + backward[0] - total)
        if n > 1:
            counts[:2] = np.exp(forward[:-1, :, None] + self.steps[:2] + (own + backward)[1:, None, :] - total).sum(0)
        return np.exp(forward[:, 1] + backward[:, 1] - total), counts


def train(pages: list[str], passes: int = 6, rate: float = 0.3) -> ChainField:
    """Fit a field to labelled pages by stochastic gradient steps on their likelihood."""
    model, squares, step_squares = ChainField(), {}, np.full((3, 2), 1e-6)
    parsed = [b for b in map(page_blocks, pages) if b]
    for _ in range(passes):
        for blocks in parsed:
            model.known.clear()
            chance, expected = model._expected(model.scores(blocks))
            seen = np.zeros((3, 2))
            labels = [int(b.article) for b in blocks]
            seen[2, labels[0]] = 1
            np.add.at(seen, (labels[:-1], labels[1:]), 1)
            slopes: dict[str, float] = {}
            for b, p in zip(blocks, chance.tolist()):
                for f in (*b.around, *text_features(b)):
                    slopes[f] = slopes.get(f, 0.0) + b.article - p
            for f, g in slopes.items():
                g -= 1e-3 * model.weights.get(f, 0.0)
                squares[f] = squares.get(f, 1e-6) + g * g
                model.weights[f] = model.weights.get(f, 0.0) + rate * g / squares[f] ** 0.5
            step_squares += (seen - expected) ** 2
            model.steps += rate * (seen - expected) / np.sqrt(step_squares)
    model.known.clear()
    return model


def article_text(page: str | None, model: ChainField) -> str:
    blocks = page_blocks(page or "")
    return "\n".join(b.text for b, label in zip(blocks, model.decode(blocks)) if label)


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text", model: ChainField | None = None) -> DataFrame:
    """``pages`` with the article's text in ``text_col``: its blocks in page order, one a line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and comments are left out.
    Character references are decoded and white space in a block is one space.  Whole pages are read, however
    long, and all rows and columns stay; an existing ``text_col`` is replaced.  A null or empty page, and one
    without an article, has the text "".  The model is trained on the library's labelled pages unless given.
    """
    shared = share(pages.sparkSession, model or train(labelled_pages()))
    names = [c for c in pages.columns if c != text_col or c == html_col]
    schema = T.StructType([pages.schema[c] for c in names if c != text_col] + [T.StructField(text_col, T.StringType())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared()
        for batch in batches:
            texts = [article_text(page.as_py(), model) for page in batch.column(names.index(html_col))]
            kept = [c for c, name in zip(batch.columns, names) if name != text_col]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(texts, pa.string())], names=schema.names)

    return pages.select(*names).mapInArrow(work, schema)
