"""Main text of web pages with a recurrent block labeller.

A page is a sequence of blocks: the text between two block-level tags, with the
path of open elements around it. A bidirectional LSTM reads the whole sequence, so
each block is judged by its path, its words and everything before and after it.

The labeller is trained on a bounded sample of the pages themselves. Pages whose
markup names their article give the texts of both kinds; these are also dealt into
other page layouts, so that containers that the sample lacks are known too.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pages of the corpus that the labeller learns from, and how many consecutive blocks of one it sees at a time.
SAMPLE_PAGES = 300
BLOCKS_TOGETHER = 60
PATH_SIZE, WORD_SIZE, HIDDEN = 256, 32, 16
STEPS, BATCH = 500, 24
PAGES_TOGETHER = 128

# Elements whose text is never shown.
UNSEEN = ("script", "style", "template", "noscript", "textarea", "iframe", "svg", "select")
# Elements that don't begin a new block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

# Layouts for training: path elements of articles, and of everything else on a page.
ARTICLES = ("article", "main", "main article", "div.content", "div.post", "div.entry-content", "section.article-body", "div.story", "article div.text", "div#main div.article")
OTHERS = (
    "nav", "nav ul li", "header", "header div.logo", "div.header", "footer", "div.footer", "aside", "aside div.widget", "div.sidebar", "div#sidebar ul li", "div.menu", "ul.menu li", "form", "form div",
    "div.ad", "div.ads", "div.advert", "div.advertisement", "div.sponsored", "div.banner", "div.promo", "div.cookie-notice", "div.notice", "div.cookie", "div.consent", "div.popup", "div.newsletter", "div.subscribe",
    "section.comments", "div.comments div.comment", "ol.comment-list li", "div#comments", "div.comment", "div.related", "div.share", "div.social", "div.breadcrumb", "div.pagination", "div.login", "div.copyright",
)
PARTS = ("h1", "h2", "p", "p", "p", "p", "li", "blockquote", "td", "div")

# Quotes hold a value only right behind an equals sign; elsewhere they are ordinary characters.
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({'|'.join(UNSEEN)})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>=]|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>", re.S | re.I
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_WORD = re.compile(r"[a-z]+")


def blocks(html: str) -> list[tuple[tuple[str, ...], str]]:
    """The blocks of a page in order: names on their path, and their text."""
    out: list[tuple[tuple[str, ...], str]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            out.append((tuple(name for _, names in stack for name in names), text))

    at = 0
    for m in _TOKEN.finditer(html):
        parts.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        close()
        if m[2]:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == tag:
                    del stack[i:]
                    break
        elif tag not in VOID:
            if tag in ("p", "li", "td", "tr", "option", "dt", "dd") and stack and stack[-1][0] == tag:
                stack.pop()  # these end where the next one begins
            elif stack and stack[-1][0] == "p":
                stack.pop()  # a paragraph holds no other block
            names = [w for value in _NAMES.findall(m[4] or "") for w in _WORD.findall(value.lower())]
            stack.append((tag, (f"<{tag}>", *names)))
    parts.append(html[at:])
    close()
    return out


@lru_cache(maxsize=20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    vector = np.zeros(PATH_SIZE, dtype=np.float32)
    for name in path:
        vector[crc32(name.encode()) % PATH_SIZE] = 1
    return vector


def _features(page: list[tuple[tuple[str, ...], str]]) -> np.ndarray:
    out = np.zeros((len(page), PATH_SIZE + WORD_SIZE + 1), dtype=np.float32)
    for i, (path, text) in enumerate(page):
        words = text.encode().split()
        out[i, :PATH_SIZE] = _path_vector(path)
        out[i, PATH_SIZE:-1] = np.bincount([crc32(w) % WORD_SIZE for w in words], minlength=WORD_SIZE) / len(words)
        out[i, -1] = np.log1p(len(words)) / 5
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM that gives each block its chance to be main text."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        size = PATH_SIZE + WORD_SIZE + 1
        self.weights = {}
        for d in ("forward", "backward"):
            self.weights[f"{d}_in"] = rng.normal(0, 0.1, (size, 4 * HIDDEN)).astype(np.float32)
            self.weights[f"{d}_state"] = rng.normal(0, 0.1, (HIDDEN, 4 * HIDDEN)).astype(np.float32)
            self.weights[f"{d}_bias"] = np.repeat(np.float32([0, 1, 0, 0]), HIDDEN)
        self.weights["out"] = rng.normal(0, 0.1, 2 * HIDDEN).astype(np.float32)
        self.weights["out_bias"] = np.zeros(1, dtype=np.float32)

    def _run(self, x: np.ndarray, direction: str) -> tuple[np.ndarray, list]:
        """States after each step of x (steps, pages, features), and what training needs of them."""
        inputs = x @ self.weights[f"{direction}_in"] + self.weights[f"{direction}_bias"]
        state = cell = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
        states, saved = np.zeros((*x.shape[:2], HIDDEN), dtype=np.float32), []
        for t in range(len(x)):
            gates = inputs[t] + state @ self.weights[f"{direction}_state"]
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            before, cell_before = state, cell
            cell = f * cell + i * g
            state = o * np.tanh(cell)
            states[t] = state
            saved.append((i, f, o, g, cell, cell_before, before))
        return states, saved

    @staticmethod
    def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pages side by side, the order that reverses each of them, and which steps are real."""
        lengths = np.array([len(p) for p in pages])
        x = np.zeros((lengths.max(), len(pages), pages[0].shape[1]), dtype=np.float32)
        for k, p in enumerate(pages):
            x[: len(p), k] = p
        steps = np.arange(lengths.max())[:, None]
        return x, np.where(steps < lengths, lengths - 1 - steps, steps), steps < lengths

    def chances(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, the chance of every block to be main text."""
        x, turned, _ = self._pad(pages)
        column = np.arange(len(pages))
        ahead = self._run(x, "forward")[0]
        back = self._run(x[turned, column], "backward")[0][turned, column]
        score = _sigmoid(np.concatenate([ahead, back], axis=2) @ self.weights["out"] + self.weights["out_bias"])
        return [score[: len(p), k] for k, p in enumerate(pages)]

    def gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Gradient of the mean cross-entropy, by propagation back through every step."""
        x, turned, real = self._pad(pages)
        column = np.arange(len(pages))
        wanted = np.zeros(real.shape, dtype=np.float32)
        for k, y in enumerate(labels):
            wanted[: len(y), k] = y
        runs = {"forward": (x, *self._run(x, "forward"))}
        reverse = x[turned, column]
        runs["backward"] = (reverse, *self._run(reverse, "backward"))
        states = np.concatenate([runs["forward"][1], runs["backward"][1][turned, column]], axis=2)
        error = (_sigmoid(states @ self.weights["out"] + self.weights["out_bias"]) - wanted) * real / real.sum()
        grads = {"out": np.einsum("tbh,tb->h", states, error), "out_bias": error.sum(keepdims=True)[0]}
        for d, (inputs, _, saved) in runs.items():
            part = slice(0, HIDDEN) if d == "forward" else slice(HIDDEN, None)
            own = (error if d == "forward" else error[turned, column])[..., None] * self.weights["out"][part]
            recurrent = self.weights[f"{d}_state"]
            grads[f"{d}_state"] = np.zeros_like(recurrent)
            to_gates = np.zeros((*inputs.shape[:2], 4 * HIDDEN), dtype=np.float32)
            d_state = d_cell = np.zeros((inputs.shape[1], HIDDEN), dtype=np.float32)
            for t in range(len(inputs) - 1, -1, -1):
                i, f, o, g, cell, cell_before, before = saved[t]
                d_state = d_state + own[t]
                bent = np.tanh(cell)
                d_cell = d_cell + d_state * o * (1 - bent**2)
                to_gates[t] = np.concatenate([d_cell * g * i * (1 - i), d_cell * cell_before * f * (1 - f), d_state * bent * o * (1 - o), d_cell * i * (1 - g**2)], axis=1)
                grads[f"{d}_state"] += before.T @ to_gates[t]
                d_state, d_cell = to_gates[t] @ recurrent.T, d_cell * f
            flat = to_gates.reshape(-1, 4 * HIDDEN)
            grads[f"{d}_in"], grads[f"{d}_bias"] = inputs.reshape(-1, inputs.shape[2]).T @ flat, flat.sum(axis=0)
        return grads

    def fit(self, examples: Iterator[tuple[list[np.ndarray], list[np.ndarray]]], rate: float = 0.01) -> None:
        """Adam steps, one for each batch of examples."""
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step, (pages, labels) in enumerate(examples, 1):
            for k, grad in self.gradients(pages, labels).items():
                mean[k] = 0.9 * mean[k] + 0.1 * grad
                square[k] = 0.99 * square[k] + 0.01 * grad**2
                self.weights[k] = (self.weights[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)


def _names(layout: str) -> tuple[str, ...]:
    """The path names of a layout like ``aside div.widget``."""
    return tuple(name for element in layout.split() for name in (f"<{re.split('[.#]', element)[0]}>", *re.split("[.#-]", element)[1:]))


_OTHER_NAMES = frozenset(_names(layout)[-1] for layout in OTHERS if " " not in layout)


def _is_article(path: tuple[str, ...]) -> bool:
    return ("<article>" in path or "<main>" in path) and not _OTHER_NAMES.intersection(path)


def _examples(pages: list[list[tuple[tuple[str, ...], str]]], rng: random.Random) -> Iterator[tuple[list[np.ndarray], list[np.ndarray]]]:
    """Batches of labelled pages: half as they are, half with their texts in other layouts.

    Of a long page each draw takes a run of blocks from anywhere in it.
    """
    pages = [p for p in pages if any(_is_article(path) for path, _ in p)]
    shown = [t for p in pages for path, t in p if _is_article(path)] or ["An article has sentences, and they go on for a while.", "A title"]
    other = [t for p in pages for path, t in p if not _is_article(path)] or ["Menu", "All rights reserved."]
    body = ("<html>", "<body>")

    def noise(inside: tuple[str, ...] = ()) -> list:
        layout = _names(rng.choice(OTHERS))
        return [((*body, *inside, *layout, *rng.choice([(), ("<p>",), ("<div>",)])), rng.choice(other if rng.random() < 0.6 else shown), 0) for _ in range(rng.randint(1, 4))]

    def made() -> list:
        article = _names(rng.choice(ARTICLES))
        page = [(("<html>", "<head>", "<title>"), rng.choice(shown), 0)]
        for _ in range(rng.randint(0, 4)):
            page += noise()
        for k in range(rng.randint(1, 12)):
            page.append(((*body, *article, "<h1>" if k == 0 else f"<{rng.choice(PARTS)}>"), rng.choice(shown), 1))
            if rng.random() < 0.1:
                page += noise(article)
        for _ in range(rng.randint(0, 4)):
            page += noise()
        return page

    for _ in range(STEPS):
        batch = []
        for _ in range(BATCH):
            if pages and rng.random() < 0.5:
                page = rng.choice(pages)
                start = rng.randint(0, max(0, len(page) - BLOCKS_TOGETHER))
                batch.append([(path, text, int(_is_article(path))) for path, text in page[start : start + BLOCKS_TOGETHER]])
            else:
                batch.append(made())
        yield [_features([(path, text) for path, text, _ in p]) for p in batch], [np.array([y for *_, y in p], dtype=np.float32) for p in batch]


def train(pages: DataFrame, sample: int = SAMPLE_PAGES) -> Labeller:
    """A labeller trained on at most ``sample`` whole pages, chosen evenly by a hash of page_id and url."""
    keyed = pages.where("html IS NOT NULL").withColumn("sample_key", F.xxhash64("page_id", "url"))
    # The keys are chosen first, so that only the chosen pages leave their tasks.
    keys = [r.sample_key for r in keyed.select("sample_key").distinct().orderBy("sample_key").limit(sample).collect()]
    chosen = keyed.where(F.col("sample_key").isin(keys)).groupBy("sample_key").agg(F.min("html").alias("html"))
    labeller = Labeller()
    labeller.fit(_examples([blocks(r.html) for r in chosen.orderBy("sample_key").collect()], random.Random(1)))
    return labeller


def extract(pages: DataFrame, labeller: Labeller) -> DataFrame:
    """(page_id, url, text): the main text of every page, its blocks joined by line breaks.

    ``pages`` needs page_id, url and html; other columns are ignored. Character
    references are decoded and white space within a block becomes one space. A null
    or empty page, or one without main text, has an empty text; repeated rows stay.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1024):
                batch = whole.slice(start, 1024)
                found = [blocks(html or "") for html in batch.column(2).to_pylist()]
                texts = [""] * len(found)
                order = sorted((i for i in range(len(found)) if found[i]), key=lambda i: len(found[i]))
                while order:  # pages of like length together
                    together = order[-max(1, min(PAGES_TOGETHER, 50_000 // len(found[order[-1]]))) :]
                    del order[-len(together) :]
                    for i, chance in zip(together, shared.value.chances([_features(found[i]) for i in together])):
                        texts[i] = "\n".join(text for (_, text), c in zip(found[i], chance) if c > 0.5)
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInArrow(label, "page_id long, url string, text string")
