"""Extract the main text of web pages with a recurrent block labeller.

A page becomes the sequence of its text blocks. Each block is described by
hashes of the tags and class names it lies in, the tags closed since the block
before, hashes of its words, and a few counts. A bidirectional LSTM reads the whole sequence in both directions and
labels every block as main text or not, so a block is judged by what stands
before and after it as well. The network is small and runs in numpy; it is
trained on laid-out pages that :func:`made_up_pages` composes, in which the place of the
article is known.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from functools import cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebook.llm.staging import map_slices

#: Elements that stand inside a line of text; any other tag ends a block.
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag, and those whose content is never text of the page.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = {"script", "style", "template", "noscript", "iframe", "object", "svg", "math", "canvas"}
#: Elements that close an open one of the same kind when they begin, unless one of these lies between.
LISTS, TABLES = {"ul", "ol", "menu"}, {"table"}
SIBLINGS = {"li": LISTS, "dt": {"dl"}, "dd": {"dl"}, "tr": TABLES, "td": TABLES, "th": TABLES, "option": {"select"}, "p": None}
PATHS, WORDS, COUNTS = 128, 24, 6
INPUT, HIDDEN = PATHS + WORDS + COUNTS, 16


class Blocks(HTMLParser):
    """Collects ``(path, text, linked)`` for each text block; ``linked`` is the share of text in links."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[tuple[str, ...], str, float]] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.counts: Counter[str] = Counter()
        self.closed: set[str] = set()
        self.text: list[str] = []
        self.linked = self.unseen = 0
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            path = tuple(name for tag, names in self.open if tag not in INLINE for name in names)
            self.blocks.append((path + tuple(sorted(self.closed)), text, min(self.linked / len(text), 1.0)))
            self.closed = set()
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        if tag in SIBLINGS and self.counts[tag] and self._ends_sibling(tag):
            self.handle_endtag(tag)
        described = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role", "itemprop"))
        self.open.append((tag, (tag, *("." + w for w in re.findall(r"[a-z]+", described.lower())))))
        self.counts[tag] += 1
        self.unseen += tag in UNSEEN

    def _ends_sibling(self, tag: str) -> bool:
        """Whether an open element of this kind ends here; a paragraph does if only inline elements follow it."""
        between = SIBLINGS[tag]
        for t, _ in reversed(self.open):
            if t == tag:
                return True
            if t not in INLINE if between is None else t in between:
                return False
        return False

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        if not self.counts[tag]:
            return
        ended = ""
        while ended != tag:
            ended, _ = self.open.pop()
            self.counts[ended] -= 1
            self.unseen -= ended in UNSEEN
            if ended not in INLINE:
                self.closed.add("/" + ended)

    def handle_data(self, data):
        if not self.unseen:
            self.text.append(data)
            if self.counts["a"]:
                self.linked += len(data.strip())


@cache
def _place(name: str, size: int) -> int:
    return crc32(name.encode()) % size


def features(blocks: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    """One row of numbers per block."""
    out = np.zeros((len(blocks), INPUT), np.float32)
    for row, (path, text, linked) in zip(out, blocks):
        for name in path:
            row[_place(name, PATHS)] = 1
        words = text.split()
        for word in words:
            row[PATHS + crc32(word.lower().encode()) % WORDS] += 1 / len(words)
        depth = sum(not name.startswith("/") for name in path)
        stops = sum(text.count(c) for c in ".!?")
        row[-COUNTS:] = np.log1p(len(words)) / 4, linked, min(stops, 5) / 5, text[-1] in ".!?", depth / 10, 1
    return out


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Labeller:
    """A bidirectional LSTM with one output per block. Sequences are padded; ``mask`` marks real blocks."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        size = INPUT + HIDDEN
        self.weights = [rng.normal(0, size**-0.5, (size, 4 * HIDDEN)) for _ in range(2)] + [rng.normal(0, 0.2, 2 * HIDDEN), np.zeros(1)]
        for w in self.weights[:2]:
            w[INPUT - 1, HIDDEN : 2 * HIDDEN] += 1  # remember by default

    def _run(self, x, mask, w, keep):
        n, steps, _ = x.shape
        h, c, out, kept = np.zeros((n, HIDDEN)), np.zeros((n, HIDDEN)), np.zeros((n, steps, HIDDEN)), []
        given = x @ w[:INPUT]
        for t in range(steps):
            z = given[:, t] + h @ w[INPUT:]
            i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g, m = np.tanh(z[:, 3 * HIDDEN :]), mask[:, t, None]
            new = f * c + i * g
            s = np.tanh(new)
            if keep:
                kept.append((h, c, i, f, o, g, s))
            h, c = m * o * s, m * new
            out[:, t] = h
        return out, kept

    def _both(self, x, mask, keep=False):
        ahead, kept = self._run(x, mask, self.weights[0], keep)
        back, kept_back = self._run(x[:, ::-1], mask[:, ::-1], self.weights[1], keep)
        return np.concatenate([ahead, back[:, ::-1]], 2), (kept, kept_back)

    def chances(self, x, mask):
        return _sigmoid(self._both(x, mask)[0] @ self.weights[2] + self.weights[3])

    def gradients(self, x, mask, wanted):
        """Gradients of the mean cross-entropy by backpropagation through time."""
        h, kept = self._both(x, mask, True)
        off = (_sigmoid(h @ self.weights[2] + self.weights[3]) - wanted) * mask / mask.sum()
        out = [None, None, np.einsum("nt,nth->h", off, h), off.sum(keepdims=True).reshape(1)]
        sides = off[..., None] * self.weights[2]
        for d, (side, xs, ms) in enumerate(((sides[..., :HIDDEN], x, mask), (sides[:, ::-1, HIDDEN:], x[:, ::-1], mask[:, ::-1]))):
            w, total = self.weights[d], np.zeros_like(self.weights[d])
            dh, dc = np.zeros((len(x), HIDDEN)), np.zeros((len(x), HIDDEN))
            for t in range(x.shape[1] - 1, -1, -1):
                before, c, i, f, o, g, s = kept[d][t]
                m = ms[:, t, None]
                dh = (dh + side[:, t]) * m
                dnew = dc * m + dh * o * (1 - s**2)
                dz = np.concatenate([dnew * g * i * (1 - i), dnew * c * f * (1 - f), dh * s * o * (1 - o), dnew * i * (1 - g**2)], 1)
                total[:INPUT] += xs[:, t].T @ dz
                total[INPUT:] += before.T @ dz
                dh, dc = dz @ w[INPUT:].T, dnew * f
            out[d] = total
        return out


def padded(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(sequences), max(map(len, sequences)), INPUT))
    mask = np.zeros(x.shape[:2])
    for i, rows in enumerate(sequences):
        x[i, : len(rows)], mask[i, : len(rows)] = rows, 1
    return x, mask


#: Ways in which sites mark up what is not the article, by kind, and the article itself.
ASIDES = {
    "menu": ["<nav>{}</nav>", '<div class="menu">{}</div>', '<ul class="nav navbar">{}</ul>', '<div id="navigation">{}</div>', '<div class="breadcrumb">{}</div>'],
    "header": ["<header>{}</header>", '<div class="header">{}</div>', '<div id="masthead"><h1>{}</h1></div>', '<div class="site-header top"><p>{}</p></div>'],
    "notice": ['<div class="cookie notice">{}</div>', '<div id="consent-banner"><p>{}</p></div>', '<section class="alert"><p>{}</p></section>', '<div role="dialog">{}</div>'],
    "advert": ['<div class="ad">{}</div>', '<div class="ads sponsored"><p>{}</p></div>', '<aside class="advert promo">{}</aside>', '<div id="banner-ad">{}</div>'],
    "sidebar": ["<aside>{}</aside>", '<div class="sidebar"><h3>{}</h3><p>{}</p></div>', '<div id="related"><ul><li>{}</li><li>{}</li></ul></div>', '<div class="widget share social">{}</div>'],
    "form": ["<form>{}<input><button>{}</button></form>", '<form class="search"><label>{}</label><select><option>{}</option></select></form>', '<div class="newsletter subscribe"><form><p>{}</p></form></div>'],
    "comments": ['<section class="comments"><h2>{}</h2><div class="comment"><p>{}</p></div><div class="comment"><p>{}</p></div></section>', '<div id="comments"><ol><li><p>{}</p></li><li><p>{}</p></li></ol></div>', '<div class="discussion replies"><article class="comment"><p>{}</p></article></div>'],
    "footer": ["<footer>{}</footer>", '<div class="footer">{}</div>', '<div id="footer"><p>{}</p><ul><li>{}</li></ul></div>', '<footer class="site-footer bottom"><p>{}</p></footer>'],
}
ARTICLES = ["<article>{}</article>", "<main>{}</main>", '<main><article class="post">{}</article></main>', '<div class="content">{}</div>', '<div id="main"><div class="article entry">{}</div></div>', '<section class="story body">{}</section>', "<div>{}</div>"]
#: Pages laid out with tables: what stands before the article, beside it on either side, and after it.
TABLE_LAYOUTS = [
    "<table><tr><td colspan=2>{before}</td></tr><tr><td>{left}</td><td>{body}</td></tr><tr><td colspan=2>{after}</td></tr></table>",
    '<table width="100%"><tr><td>{before}</td></tr></table><table><tr><td>{left}</td><td>{body}</td><td>{right}</td></tr></table><table><tr><td>{after}</td></tr></table>',
    "<center><table><tbody><tr><td>{before}<td>{left}<tr><td>{body}<td>{right}<tr><td>{after}</table></center>",
]
MARK = "qqmain"


def made_up_pages(count: int, seed: int = 3) -> list[tuple[list, list[int]]]:
    """Blocks and labels of pages composed of random words in common layouts."""
    rng, pages = random.Random(seed), []
    syllables = "an be ci do er fa gu hi in jo ka le mo nu or pe qui ra so te un vi wa xe yo zu".split()
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))

    def prose(n: int) -> str:
        words = [word() for _ in range(n)]
        return " ".join(w + rng.choice([".", ",", "", "", "", "", ""]) for w in words).capitalize() + rng.choice([".", ".", ".", ""])

    def piece() -> str:
        """A part of an article."""
        text, form = MARK + prose(rng.choice([1, 4, 10, 40, 90])), rng.random()
        if form < 0.5:
            return f"<p>{text}</p>"
        if form < 0.6:
            return f'<p>{text} <a href="/">{prose(rng.randint(1, 3))}</a> {prose(rng.choice([3, 20]))}</p>'
        if form < 0.68:
            return f"<p><b>{text}<br>"
        if form < 0.78:
            return rng.choice(["<h2>{}</h2>", "<h3>{}</h3>", "<h4>{}</h4>"]).format(text)
        if form < 0.85:
            return f"<ul><li>{text}</li><li>{MARK}{prose(5)}</li></ul>"
        if form < 0.9:
            return rng.choice(["<blockquote>{}</blockquote>", "<pre>{}</pre>", "<figure><img><figcaption>{}</figcaption></figure>", "<div>{}</div>"]).format(text)
        cell = lambda tag: f"<{tag}>{MARK}{rng.choice([word(), str(rng.randint(1, 9999)), prose(3)])}</{tag}>"
        columns = rng.randint(2, 4)
        rows = ["<tr>" + "".join(cell("td" if n else "th") for _ in range(columns)) + "</tr>" for n in range(rng.randint(2, 6))]
        return f"<table>{''.join(rows)}</table>"

    def bare(kind: str) -> str:
        """What is not the article, without telling names, as in table cells."""
        if kind == "links":
            links = [f'<a href="/">{prose(rng.randint(1, 4))}</a>' for _ in range(rng.randint(2, 9))]
            return rng.choice([" | ", "<br>", " "]).join(links) if rng.random() < 0.6 else "".join(f"<p>{a}</p>" for a in links)
        return rng.choice(["<b>{}</b>", "<font size=1>{}</font>", "<h1>{}</h1>", "{}", "<img>{}"]).format(prose(rng.randint(1, 9)))

    def aside(kind: str) -> str:
        form = rng.choice(ASIDES[kind])
        links = kind == "menu" or rng.random() < 0.3
        fill = lambda: "".join(f'<li><a href="/">{word()}</a></li>' for _ in range(rng.randint(2, 9))) if links else prose(rng.choice([2, 6, 12, 30]))
        return form.format(*[fill() for _ in range(form.count("{}"))])

    for _ in range(count):
        parts = []
        for _ in range(rng.randint(1, 12)):
            parts.append(piece())
            if rng.random() < 0.06:
                parts.append(aside(rng.choice(["advert", "notice", "form"])))
        title = MARK + prose(rng.randint(2, 9))
        body = rng.choice(ARTICLES).format(f"<h1>{title}</h1>" * (rng.random() < 0.8) + "".join(parts))
        before = [aside(k) for k in ("menu", "header", "notice", "advert", "sidebar", "form") if rng.random() < 0.4]
        after = [aside(k) for k in ("sidebar", "comments", "advert", "form", "notice", "menu") if rng.random() < 0.3] + [aside("footer")] * (rng.random() < 0.8)
        rng.shuffle(before)
        page = "".join([*before, body, *after])
        if rng.random() < 0.25:
            inner = f"<h1>{title}</h1>" * (rng.random() < 0.8) + "".join(parts)
            some = lambda *kinds: "".join(bare(k) for k in kinds if rng.random() < 0.8)
            cells = {"before": some("words", "links"), "left": some("links"), "right": some("links", "words"), "after": some("links", "words")}
            page = rng.choice(TABLE_LAYOUTS).format(body=inner, **cells)
        html = f"<html><head><title>{prose(5)}</title></head><body>{page}</body></html>"
        blocks = Blocks(html).blocks
        labels = [int(MARK in text.lower()) for _, text, _ in blocks]
        pages.append(([(path, re.sub(MARK, "", text, flags=re.I) or "x", linked) for path, text, linked in blocks], labels))
    return pages


def train(pages: int = 1500, rounds: int = 12) -> Labeller:
    """Fit the labeller on made-up pages by Adam steps."""
    made = sorted(made_up_pages(pages), key=lambda p: len(p[0]))
    batches = []
    for i in range(0, len(made), 50):
        x, mask = padded([features(blocks) for blocks, _ in made[i : i + 50]])
        wanted = np.zeros(mask.shape)
        for row, (_, labels) in zip(wanted, made[i : i + 50]):
            row[: len(labels)] = labels
        batches.append((x, mask, wanted))
    labeller, rng = Labeller(), np.random.default_rng(1)
    first, second, n = [0.0] * 4, [0.0] * 4, 0
    for r in range(rounds):
        for k in rng.permutation(len(batches)):
            n += 1
            for j, g in enumerate(labeller.gradients(*batches[k])):
                first[j], second[j] = 0.9 * first[j] + 0.1 * g, 0.99 * second[j] + 0.01 * g**2
                labeller.weights[j] -= 0.02 * (1 - r / rounds) * (first[j] / (1 - 0.9**n)) / (np.sqrt(second[j] / (1 - 0.99**n)) + 1e-8)
    return labeller


def main_texts(htmls: list[str], labeller: Labeller) -> list[str]:
    """The main text of each page: its blocks in order, joined by single spaces."""
    pages = [Blocks(html).blocks for html in htmls]
    texts = [""] * len(pages)
    order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
    while order:
        # Pages of like length share a batch of bounded size.
        batch = [order.pop()]
        while order and (len(batch) + 1) * len(pages[batch[0]]) <= 8_000:
            batch.append(order.pop())
        chances = labeller.chances(*padded([features(pages[i]) for i in batch]))
        for i, row in zip(batch, chances):
            texts[i] = " ".join(text for (_, text, _), p in zip(pages[i], row) if p > 0.5)
    return texts


def extract(pages: DataFrame, labeller: Labeller | None = None) -> DataFrame:
    """``page_id, url, text``: the main text of every page, empty if there is none.

    ``pages`` has ``page_id``, ``url`` and ``html``. Null html counts as empty,
    and every row is returned, repeated ones too.
    """
    shared = pages.sparkSession.sparkContext.broadcast(labeller or train())

    def of_slice():
        def extracted(part: pa.RecordBatch) -> pa.RecordBatch:
            texts = main_texts(part.column("html").to_pylist(), shared.value)
            return pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

        return extracted

    html = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    return map_slices(html, "html", of_slice, "page_id long, url string, text string")
