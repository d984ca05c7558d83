"""Main text of web pages: a recurrent labeller over the page's text blocks.

A page becomes the sequence of its text blocks.  Each block is a vector of its
tag path, its hashed words and its shape.  A bidirectional LSTM in numpy reads
the whole sequence both ways and decides for every block whether it belongs to
the article.  It learns from pages whose markup names their parts, with those
names exchanged for others of the same meaning, so that it knows more layouts
than the sample shows.
"""

from __future__ import annotations

import html
import math
import re
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escrutinio.llm.rows import map_partitions
from escrutinio.llm.sampling import bounded_sample

PATH_SIZE, WORD_SIZE, HIDDEN = 96, 16, 24
INPUT = PATH_SIZE + WORD_SIZE + 5
BATCH = 64
# Share of the training pages whose article has no telling name.
UNNAMED = 0.4

# Elements that don't end a block of text.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong"
    " sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Names of tags, classes and ids that say what a part of a page is.
ARTICLE_NAMES = ("article", "main", "content", "post", "entry", "story", "article-body", "post-content", "entry-content")
OTHER_NAMES = (
    "nav", "header", "footer", "aside", "form", "menu", "navbar", "breadcrumb", "sidebar", "widget", "related", "ad",
    "ads", "advert", "advertisement", "banner", "promo", "sponsored", "cookie", "cookies", "consent", "notice", "alert",
    "popup", "newsletter", "subscribe", "signup", "search", "login", "share", "social", "comment", "comments",
    "comment-list", "replies", "reply", "discussion", "copyright", "pagination", "tags",
)

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|noscript)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    # These may be empty elements, closed in their own tag.
    r"|<(?P<part>template|svg|select|button)(?=[\s/>])(?:\"[^\"]*\"|'[^']*'|[^'\">])*(?:(?<=/)>|>.*?(?:</(?P=part)\s*>|\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:\"[^\"]*\"|'[^']*'|[^'\">])*)>"
    r"|<[!?][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.I | re.S,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)


@dataclass
class Block:
    """A run of text without a block-level tag inside."""

    path: tuple[str, ...]
    text: str
    linked: int


def read_blocks(page: str) -> list[Block]:
    """Text blocks in page order, with character references decoded and white space joined."""
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = 0

    def close():
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            names = (name for tag, own in stack if tag not in INLINE for name in (tag, *own))
            blocks.append(Block(tuple(names), text, linked))
        parts.clear()
        linked = 0

    for token in _TOKEN.finditer(page):
        if text := token["text"]:
            parts.append(text)
            linked += len(text) * any(tag == "a" for tag, _ in stack[-4:])
        elif tag := token["tag"]:
            tag = tag.lower()
            if tag in INLINE:
                if tag in ("br", "img"):
                    parts.append(" ")
            else:
                close()
            if token["end"]:
                if any(open_tag == tag for open_tag, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
            elif tag not in VOID and not token["attributes"].endswith("/"):
                # A new paragraph or list item ends an open one.
                if tag not in INLINE:
                    for at in range(len(stack) - 1, -1, -1):
                        if stack[at][0] == "p" or stack[at][0] == tag == "li":
                            del stack[at:]
                            break
                        if stack[at][0] not in INLINE:
                            break
                names = " ".join(a or b or c for a, b, c in _NAMES.findall(token["attributes"]))
                stack.append((tag, tuple(names.lower().split())))
    close()
    return blocks


def named_part(path: tuple[str, ...]) -> int | None:
    """1 where the markup says article, 0 where it says another part, None where it says nothing."""
    inside = [name for name in path if name in ARTICLE_NAMES]
    others = [name for name in path if name in OTHER_NAMES and not (name == "header" and inside)]
    return 0 if others else 1 if inside else None


@lru_cache(maxsize=100_000)
def _vector(name: str, size: int) -> np.ndarray:
    """A fixed random direction for a name or a word's bucket."""
    seed = xxhash.xxh3_64_intdigest(name)
    return np.random.default_rng(seed).standard_normal(size).astype(np.float32) / math.sqrt(size) * 2


@lru_cache(maxsize=100_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    total = np.zeros(PATH_SIZE, np.float32)
    for name in dict.fromkeys(path):
        total += _vector(name, PATH_SIZE)
    return total


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """One row per block: tag path, mean word vector, and the block's shape."""
    rows = np.zeros((len(blocks), INPUT), np.float32)
    for at, block in enumerate(blocks):
        words = block.text.lower().split()
        hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) & np.uint64(0x3FF)
        rows[at, :PATH_SIZE] = _path_vector(block.path)
        rows[at, PATH_SIZE:-5] = _word_table()[hashed.astype(np.int64)].mean(axis=0)
        rows[at, -5:] = (
            math.log1p(len(words)) / 5,
            block.linked / max(1, len(block.text)),
            block.text[-1] in ".!?",
            at / len(blocks),
            1,
        )
    return rows


@lru_cache(maxsize=1)
def _word_table() -> np.ndarray:
    return np.random.default_rng(17).standard_normal((1024, WORD_SIZE)).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Labeller:
    """A bidirectional LSTM with one output per step."""

    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, seed: int = 23) -> Labeller:
        random = np.random.default_rng(seed)
        draw = lambda *shape: (random.standard_normal(shape) / math.sqrt(shape[0])).astype(np.float32)
        weights = {"out": draw(2 * HIDDEN, 1), "bias": np.zeros(1, np.float32)}
        for way in ("ahead", "back"):
            weights |= {f"{way}_in": draw(INPUT, 4 * HIDDEN), f"{way}_own": draw(HIDDEN, 4 * HIDDEN)}
        return cls(weights)

    def read(self, way: str, inputs: np.ndarray, mask: np.ndarray):
        """Hidden states of one direction, and what its training needs; arrays are (step, page, value)."""
        steps, pages, _ = inputs.shape
        gates = inputs @ self.weights[f"{way}_in"]
        hidden, cell = np.zeros((2, pages, HIDDEN), np.float32)
        states, memory = np.zeros((steps, pages, HIDDEN), np.float32), []
        for t in range(steps):
            z = gates[t] + hidden @ self.weights[f"{way}_own"]
            take, keep, show = np.split(_sigmoid(z[:, : 3 * HIDDEN]), 3, axis=1)
            new = np.tanh(z[:, 3 * HIDDEN :])
            before = hidden, cell
            cell = (keep * cell + take * new) * mask[t]
            hidden = show * np.tanh(cell) * mask[t]
            states[t] = hidden
            memory.append((take, keep, show, new, *before, cell))
        return states, memory

    def odds(self, inputs: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Log-odds of every block of a batch of pages."""
        ahead, _ = self.read("ahead", inputs, mask)
        back, _ = self.read("back", inputs[::-1], mask[::-1])
        return (np.concatenate([ahead, back[::-1]], axis=2) @ self.weights["out"] + self.weights["bias"])[..., 0]

    def gradients(self, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray, counted: np.ndarray) -> dict:
        """Gradients of the mean log loss over the counted blocks."""
        ahead, ahead_memory = self.read("ahead", inputs, mask)
        back, back_memory = self.read("back", inputs[::-1], mask[::-1])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        error = _sigmoid((states @ self.weights["out"] + self.weights["bias"])[..., 0]) - labels
        error = (error * counted / max(1, counted.sum()))[..., None].astype(np.float32)
        found = {"out": np.einsum("tbh,tbo->ho", states, error), "bias": error.sum(axis=(0, 1))}
        to_states = error @ self.weights["out"].T
        found |= self._back("ahead", inputs, mask, ahead_memory, to_states[..., :HIDDEN])
        found |= self._back("back", inputs[::-1], mask[::-1], back_memory, to_states[::-1, :, HIDDEN:])
        return found

    def _back(self, way: str, inputs, mask, memory, to_states) -> dict:
        own = self.weights[f"{way}_own"]
        to_gates = np.zeros((*inputs.shape[:2], 4 * HIDDEN), np.float32)
        to_own = np.zeros_like(own)
        to_hidden, to_cell = np.zeros((2, inputs.shape[1], HIDDEN), np.float32)
        for t in range(len(inputs) - 1, -1, -1):
            take, keep, show, new, hidden, cell, after = memory[t]
            to_hidden = (to_hidden + to_states[t]) * mask[t]
            shown = np.tanh(after)
            to_cell = (to_cell + to_hidden * show * (1 - shown**2)) * mask[t]
            to_gates[t] = np.concatenate(
                [
                    to_cell * new * take * (1 - take),
                    to_cell * cell * keep * (1 - keep),
                    to_hidden * shown * show * (1 - show),
                    to_cell * take * (1 - new**2),
                ],
                axis=1,
            )
            to_own += hidden.T @ to_gates[t]
            to_hidden, to_cell = to_gates[t] @ own.T, to_cell * keep
        return {f"{way}_in": np.einsum("tbi,tbg->ig", inputs, to_gates, optimize=True), f"{way}_own": to_own}


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages of different length as one (step, page, value) array, and which steps are real."""
    steps = max(map(len, pages))
    inputs = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32)
    mask = np.zeros((steps, len(pages), 1), np.float32)
    for at, page in enumerate(pages):
        inputs[: len(page), at], mask[: len(page), at] = page, 1
    return inputs, mask


def other_layout(blocks: list[Block], random: np.random.Generator) -> tuple[list[Block], list[int | None]]:
    """The same page with parts renamed, some moved into the article, and readers' comments added.

    Some pages lose the names of their article, and other parts lose theirs now
    and then, so that text, links and neighbours must decide.
    """
    labels = [named_part(block.path) for block in blocks]
    unnamed_article = random.random() < UNNAMED
    swap: dict[str, str] = {}

    def rename(name: str) -> str:
        names = ARTICLE_NAMES if name in ARTICLE_NAMES else OTHER_NAMES if name in OTHER_NAMES else None
        if names and name not in swap:
            hidden = unnamed_article if names is ARTICLE_NAMES else random.random() < UNNAMED / 4
            swap[name] = "div" if hidden else str(random.choice(names)) if random.random() < 0.8 else name
        return swap.get(name, name)

    renamed = [Block(tuple(map(rename, block.path)), block.text, block.linked) for block in blocks]
    article = [at for at, label in enumerate(labels) if label == 1]
    for _ in range(int(random.integers(0, 6)) if article else 0):
        name = str(random.choice(OTHER_NAMES))
        inside = random.random() < 0.5
        outer = renamed[article[-1]].path if inside else ("html", "body")
        wrapper = ((), ("div",), ("section",))[int(random.integers(0, 3))]
        at = int(random.choice(article)) + 1 if inside else int(random.choice([article[0], article[-1] + 1]))
        added = [
            Block((*outer, *wrapper, name, str(random.choice(["p", "li", "div", "h2"]))), blocks[int(i)].text, 0)
            for i in random.choice(len(blocks), int(random.integers(1, 5)))
        ]
        renamed[at:at], labels[at:at] = added, [0] * len(added)
        article = [i for i, label in enumerate(labels) if label == 1]
    return renamed, labels


def train_labeller(pages: list[str], epochs: int = 16, rate: float = 0.01, longest: int = 200) -> Labeller:
    """Adam on the sampled pages, each epoch in new layouts; blocks without a named part don't count.

    Of pages with more than ``longest`` blocks, a random stretch of that many is used.
    """
    model, random = Labeller.fresh(), np.random.default_rng(29)
    parsed = [blocks for page in pages if (blocks := read_blocks(page))]
    first = {name: np.zeros_like(w) for name, w in model.weights.items()}
    second = {name: np.zeros_like(w) for name, w in model.weights.items()}
    step = 0
    for epoch in range(epochs):
        order = random.permutation(len(parsed))
        for at in range(0, len(order), 32):
            vectors, labels = [], []
            for i in order[at : at + 32]:
                blocks, known = other_layout(parsed[i], random)
                begin = int(random.integers(0, max(1, len(blocks) - longest)))
                vectors.append(block_vectors(blocks)[begin : begin + longest])
                labels.append(np.array([[-1 if k is None else k] for k in known[begin : begin + longest]], np.float32))
            inputs, mask = _padded(vectors)
            truth = _padded(labels)[0][..., 0]
            counted = mask[..., 0] * (truth >= 0)
            step += 1
            for name, slope in model.gradients(inputs, mask, truth, counted).items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope**2
                move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                model.weights[name] -= (rate * (1 - epoch / epochs) * move).astype(np.float32)
    return model


def extract_main_text(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    sample_size: int = 600,
) -> DataFrame:
    """One row per page: the blocks that the labeller takes for its article, one per line.

    At most ``sample_size`` pages train the labeller.  A null or empty page, and
    one without article text, gives an empty text.  Where no page of the sample
    names its parts, the untrained labeller's answer means nothing, so all
    blocks are kept.  Other columns are ignored.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), F.col(html_column).alias("html"))
    sample = [row.html for row in bounded_sample(rows.where("html <> '' AND id IS NOT NULL"), "id", sample_size).collect()]
    sample.sort()
    known = any(named_part(block.path) is not None for page in sample for block in read_blocks(page))
    model = spark.sparkContext.broadcast(train_labeller(sample) if known else None)

    def start():
        labeller = model.value

        def label(waiting):
            """Pages of similar length are read together."""
            waiting.sort(key=lambda page: len(page[2]))
            for at in range(0, len(waiting), BATCH):
                batch = waiting[at : at + BATCH]
                filled = [block_vectors(blocks) for *_, blocks in batch if blocks]
                odds = iter(labeller.odds(*_padded(filled)).T if labeller and filled else ())
                for page_id, url, blocks in batch:
                    chosen = next(odds) > 0 if labeller and blocks else [True] * len(blocks)
                    text = "\n".join(block.text for block, good in zip(blocks, chosen) if good)
                    yield page_id, url, text, len(text)

        def run(rows):
            waiting, size = [], 0
            for page_id, url, page in rows:
                waiting.append((page_id, url, read_blocks(page or "")))
                size += len(page or "")
                if len(waiting) >= 8 * BATCH or size > 1 << 23:
                    yield from label(waiting)
                    waiting, size = [], 0
            yield from label(waiting)

        return run

    return map_partitions(rows, {id_column: "bigint", "url": "string", "text": "string", "n_chars": "bigint"}, start)
