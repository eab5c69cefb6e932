"""The main text of web pages: every text block is labelled by a small recurrent network.

A page becomes a sequence of blocks, each with its path of tags and class names
and its words.  A bidirectional LSTM in numpy reads the sequence, so a block is
judged by the whole page around it, and the blocks it labels as main text are
joined.

The network is trained where the job starts, in half a minute, on page layouts
invented by :func:`_layout`, with a fixed seed; no table takes part.
"""

from __future__ import annotations

import re
import zlib
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.sources.tables import table_path

PATH_SLOTS, WORD_SLOTS, HIDDEN = 512, 32, 16

INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub "
             "sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TAGS = set("head script style noscript template title textarea select button svg iframe object".split())
# Elements whose end tag may be missing, and what ends them: the start of one of these.
CLOSED_BY = {"p": set("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
                      "h6 header hr main menu nav ol p pre section table ul li td th tr".split()),
             "li": {"li"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "dt": {"dt", "dd"},
             "dd": {"dt", "dd"}, "option": {"option"}, "head": {"body"}}
# What may stand in a head.  Anything else ends it, since both </head> and <body> may be missing.
IN_HEAD = set("base basefont bgsound head html link meta noframes noscript script style template title".split())


class _Blocks(HTMLParser):
    """Collects ``(path, text, characters in links)`` for each stretch of text between block-level tags."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, list[str]]] = []
        self.found: list[tuple[list[str], str, int]] = []
        self.text: list[str] = []
        self.linked = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            path = [w for tag, words in self.open if tag not in INLINE for w in words]
            self.found.append((path, text, self.linked))
        self.text, self.linked = [], 0

    def _close(self, at: int) -> None:
        if any(tag not in INLINE for tag, _ in self.open[at:]):
            self._end_block()
        del self.open[at:]

    def _end_head(self) -> None:
        if self.open and self.open[-1][0] == "head":
            self._close(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        for at in range(len(self.open) - 1, -1, -1):
            if tag in CLOSED_BY.get(self.open[at][0], ()):
                self._close(at)
                break
            if self.open[at][0] in ("table", "ul", "ol", "dl", "div", "article", "section"):
                break
        if tag not in INLINE:
            self._end_block()
        if tag not in VOID:
            named = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
            self.open.append((tag, [tag, *("." + w for w in re.findall("[a-z]+", named))]))

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                return

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        tags = {tag for tag, _ in self.open}
        if not tags & HIDDEN_TAGS:
            self.text.append(data)
            self.linked += len(data) if "a" in tags else 0


def page_blocks(html: str | None) -> list[tuple[list[str], str, int]]:
    """The blocks of a page; broken or cut-off markup is read as far as it goes."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser._end_block()
    return parser.found


@lru_cache(maxsize=10_000)
def _slot(name: str) -> int:
    return zlib.crc32(name.encode()) % PATH_SLOTS


def _vectors(blocks: list[tuple[list[str], str, int]]) -> np.ndarray:
    """One row per block: which path names and which words occur, how long it is, how much of it is links."""
    out = np.zeros((len(blocks), PATH_SLOTS + WORD_SLOTS + 2), np.float32)
    for row, (path, text, linked) in zip(out, blocks):
        row[[_slot(w) for w in path]] = 1
        words = [zlib.crc32(w) % WORD_SLOTS for w in text.lower().encode().split()]
        row[PATH_SLOTS:-2] = np.bincount(words, minlength=WORD_SLOTS) * (0.3 / max(1, len(words)))
        row[-2:] = min(np.log1p(len(text)) / 8, 1), linked / len(text)
    return out


# Invented layouts: names that mark main text and names that mark what surrounds it, as web authors choose them.
MAIN = ("article", "main", "main article", "div .content", "div .post .content", "div .article .body", "div .entry",
        "section .story", "div .main", "div .text", "article .post", "div .page .article", "td .content", "section article")
AROUND = ("nav", "header nav", "footer", "aside", "form", "div .ad", "div .ads", "div .advert", "div .banner", "div .sidebar",
          "div .menu", "header", "header .site", "div .footer", "div .header", "div .cookie .notice", "div .notice",
          "div .comments", "section .comments", "div .comment", "div .related", "div .share", "div .newsletter", "div .promo",
          "div .breadcrumb", "div .popup", "div .navigation", "div .sponsored", "div .widget", "div .reader .comments",
          "aside .sidebar", "ul .menu", "div .consent", "div .login", "div .social", "section .related")


def _layout(rng: np.random.Generator) -> list[tuple[tuple[list[str], str, int], int]]:
    """An invented page: blocks with random words, and 1 for those in the main part."""

    def block(place: str, leaf: str, words: int, links: float, label: int):
        marks = ["", "", "", ".", "!!", "%%%", "&&&", "|"]
        text = " ".join(f"{rng.integers(9**6):x}{marks[rng.integers(len(marks))]}" for _ in range(words))
        return (["html", "body", *wrap, *place.split(), *leaf.split()], text, int(len(text) * links)), label

    wrap = [[], ["div"], ["div", ".wrapper"], ["div", ".container", "div"]][rng.integers(4)]
    main, out = MAIN[rng.integers(len(MAIN))], []
    around = [AROUND[i] for i in rng.permutation(len(AROUND))[:rng.integers(2, 7)]]
    before = rng.integers(len(around) + 1)

    def part(place: str) -> None:
        leaf = ["ul li", "p", "", "h3", "div p"][rng.integers(5)]
        for _ in range(rng.integers(1, 7)):
            out.append(block(place, leaf, int(rng.integers(1, 40 if rng.random() < 0.5 else 6)), float(rng.random() < 0.5), 0))

    for place in around[:before]:
        part(place)
    out.append(block(main, ["h1", "header h1", "h2"][rng.integers(3)], int(rng.integers(1, 12)), 0, 1))
    for _ in range(rng.integers(1, 15)):
        if rng.random() < 0.06:
            part(f"{main} {AROUND[rng.integers(5, len(AROUND))]}")
        leaf = ["p", "p", "p", "", "ul li", "h2", "blockquote p", "div p", "table tr td", "pre", "figure figcaption"]
        out.append(block(main, leaf[rng.integers(len(leaf))], int(rng.integers(1, 120 if rng.random() < 0.7 else 4)),
                         float(rng.random() < 0.1), 1))
    for place in around[before:]:
        part(place)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


class BlockLabeller:
    """A bidirectional LSTM with one output per block; weights are ``inputs, recurrent, bias`` per direction."""

    def __init__(self, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        size = PATH_SLOTS + WORD_SLOTS + 2
        draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        self.weights = [w for _ in range(2) for w in (draw(size, 4 * HIDDEN), draw(HIDDEN, 4 * HIDDEN), draw(4 * HIDDEN))]
        self.weights += [draw(2 * HIDDEN), draw(1)]

    @staticmethod
    def _backwards(lengths: np.ndarray, steps: int) -> np.ndarray:
        """For each page, its block positions in reverse, with the padding left at the end."""
        t = np.arange(steps)[:, None]
        return np.where(t < lengths, lengths - 1 - t, t)

    def _forward(self, x: np.ndarray, lengths: np.ndarray):
        """``logits, trace`` for blocks ``x`` of shape (steps, pages, features)."""
        pages, turn = np.arange(x.shape[1]), self._backwards(lengths, len(x))
        outputs, trace = [], []
        for d in range(2):
            inputs, recurrent, bias = self.weights[3 * d:3 * d + 3]
            seen = x if d == 0 else x[turn, pages]
            drive = seen @ inputs + bias
            h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
            steps = []
            for z in drive:
                z = z + h @ recurrent
                gates, new = _sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
                i, f, o = np.split(gates, 3, axis=1)
                last = (h, c)
                c = f * c + i * new
                h = o * np.tanh(c)
                steps.append((i, f, o, new, c, *last))
            states = np.stack([s[2] * np.tanh(s[4]) for s in steps])
            outputs.append(states if d == 0 else states[turn, pages])
            trace.append((seen, steps))
        both = np.concatenate(outputs, axis=2)
        return both @ self.weights[6] + self.weights[7], (both, trace, turn, pages)

    def _gradients(self, x: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        logits, (both, trace, turn, pages) = self._forward(x, lengths)
        inside = np.arange(len(x))[:, None] < lengths
        error = ((_sigmoid(logits) - labels) * inside / inside.sum()).astype(np.float32)
        grads: list[np.ndarray] = []
        for d, (seen, steps) in enumerate(trace):
            recurrent = self.weights[3 * d + 1]
            into = error[:, :, None] * self.weights[6][d * HIDDEN:(d + 1) * HIDDEN]
            into = into if d == 0 else into[turn, pages]
            dz_all, dh, dc, dr = [], 0, 0, np.zeros_like(recurrent)
            for t in range(len(steps) - 1, -1, -1):
                i, f, o, new, c, h_last, c_last = steps[t]
                dh = dh + into[t]
                squashed = np.tanh(c)
                dc = dc + dh * o * (1 - squashed**2)
                dz = np.concatenate([dc * new * i * (1 - i), dc * c_last * f * (1 - f), dh * squashed * o * (1 - o),
                                     dc * i * (1 - new**2)], axis=1)
                dr += h_last.T @ dz
                dh, dc = dz @ recurrent.T, dc * f
                dz_all.append(dz)
            dz = np.stack(dz_all[::-1])
            grads += [np.tensordot(seen, dz, ((0, 1), (0, 1))), dr, dz.sum((0, 1))]
        return grads + [np.tensordot(error, both, ((0, 1), (0, 1))), error.sum(keepdims=True)[0]]

    def fit(self, pages: int = 4000, batch: int = 32, seed: int = 1) -> BlockLabeller:
        """Train on that many invented pages, by Adam with a falling step."""
        rng = np.random.default_rng(seed)
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        rounds = pages // batch
        for n in range(1, rounds + 1):
            made = [_layout(rng) for _ in range(batch)]
            x, lengths = _padded([_vectors([b for b, _ in page]) for page in made])
            labels = np.zeros(x.shape[:2], np.float32)
            for p, page in enumerate(made):
                labels[:len(page), p] = [label for _, label in page]
            for w, g, m, s in zip(self.weights, self._gradients(x, lengths, labels), mean, square):
                m += 0.1 * (g.reshape(w.shape) - m)
                s += 0.01 * (g.reshape(w.shape)**2 - s)
                w -= 0.02 * (1 - 0.9 * n / rounds) * (m / (1 - 0.9**n)) / (np.sqrt(s / (1 - 0.99**n)) + 1e-8)
        return self

    def main_text(self, htmls: list[str | None]) -> list[str]:
        """The main text of each page: its main blocks joined by single spaces."""
        pages = [page_blocks(h) for h in htmls]
        out = [""] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            most = max(1, 20_000 // len(pages[order[0]]) // 4)  # pages of like length, in bounded memory
            now, order = order[:min(64, most)], order[min(64, most):]
            x, lengths = _padded([_vectors(pages[i]) for i in now])
            logits, _ = self._forward(x, lengths)
            for p, i in enumerate(now):
                out[i] = " ".join(text for (_, text, _), odds in zip(pages[i], logits[:, p]) if odds > 0)
        return out


def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.array([len(r) for r in rows])
    x = np.zeros((lengths.max(), len(rows), rows[0].shape[1]), np.float32)
    for p, r in enumerate(rows):
        x[:len(r), p] = r
    return x, lengths


@lru_cache(maxsize=1)
def trained_labeller() -> BlockLabeller:
    """The network, trained once per process."""
    return BlockLabeller().fit()


def main_text(html: Column | str) -> Column:
    """The main text of a page: article text without menus, notices, adverts, forms, comments and markup.

    Character references are decoded and white space inside a block becomes one
    space.  A null or empty page, or one without main text, gives an empty text.
    """
    labeller = trained_labeller()

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        texts = [t for lo in range(0, len(pages), 256) for t in labeller.main_text(pages.iloc[lo:lo + 256].tolist())]
        return pd.Series(texts, index=pages.index, dtype=object)

    return extract(F.coalesce(F.col(html) if isinstance(html, str) else html, F.lit("")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per web page: its main text and that text's length."""
    pages = spark.read.parquet(table_path(data_dir, "pages")).select("page_id", "url", "html")
    return pages.select("page_id", "url", main_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("long"))
