"""A small bidirectional LSTM that tells main text from the rest of a page.

It reads the sequence of a page's leaf blocks, each as hashed tag path, hashed words
and a few measures, so every block is judged by what stands before and after it.  It
is trained on pages made up here, whose layout and wording vary at random.
"""

from __future__ import annotations

import random
import zlib
from functools import lru_cache

import numpy as np

from geotrace.llm.page_blocks import PATH_SIZE, Block, blocks

WORD_SIZE, HIDDEN = 48, 24
SIZE = PATH_SIZE + WORD_SIZE + 5


def features(page: list[Block]) -> np.ndarray:
    """One row per block."""
    x = np.zeros((len(page), SIZE), dtype=np.float32)
    for k, block in enumerate(page):
        row = x[k]
        row[:PATH_SIZE] = np.unpackbits(np.frombuffer(block.path.to_bytes(PATH_SIZE // 8, "little"), np.uint8), bitorder="little")
        words = block.text.lower().split()
        hashed = [zlib.crc32(word.strip(".,:;!?()").encode()) % WORD_SIZE for word in words]
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] = np.bincount(hashed, minlength=WORD_SIZE) / np.sqrt(len(words))
        n = len(block.text)
        row[-5:] = (
            np.log1p(len(words)) / 5, min(1.0, block.linked / max(1, n)), block.text[-1] in ".!?:\"'»”",
            sum(map(block.text.count, ".,;")) / max(1, len(words)), k / len(page),
        )
    return x


class Labeller:
    """Forward and backward LSTM over padded sequences, one output per block."""

    def __init__(self, seed: int = 7):
        r = np.random.default_rng(seed)
        size = SIZE + HIDDEN + 1
        self.weights = {way: (r.normal(size=(size, 4 * HIDDEN)) / np.sqrt(size)).astype(np.float32) for way in ("ahead", "back")}
        for way in ("ahead", "back"):
            self.weights[way][-1, HIDDEN : 2 * HIDDEN] = 1  # remember by default
        self.weights["out"] = (r.normal(size=2 * HIDDEN + 1) / 7).astype(np.float32)

    @staticmethod
    def _sigmoid(x: np.ndarray) -> np.ndarray:
        return 0.5 * (np.tanh(0.5 * x) + 1)

    def _run(self, x: np.ndarray, there: np.ndarray, w: np.ndarray, steps: range) -> tuple[np.ndarray, list]:
        n, length, _ = x.shape
        h, c = np.zeros((2, n, HIDDEN), np.float32)
        states, tape = np.zeros((n, length, HIDDEN), np.float32), []
        given = x @ w[:SIZE] + w[-1]
        for t in steps:
            z = given[:, t] + h @ w[SIZE:-1]
            i, f, o = (self._sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN]) for k in range(3))
            g, m = np.tanh(z[:, 3 * HIDDEN :]), there[:, t, None]
            new_c = f * c + i * g
            tanh_c = np.tanh(new_c)
            tape.append((t, h, c, i, f, o, g, tanh_c, m))
            h, c = m * (o * tanh_c), m * new_c
            states[:, t] = h
        return states, tape

    def _both(self, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list, list]:
        ahead, tape_a = self._run(x, there, self.weights["ahead"], range(x.shape[1]))
        back, tape_b = self._run(x, there, self.weights["back"], range(x.shape[1] - 1, -1, -1))
        return np.concatenate([ahead, back, np.ones((*x.shape[:2], 1), np.float32)], axis=2), tape_a, tape_b

    def chances(self, x: np.ndarray, there: np.ndarray) -> np.ndarray:
        """How likely each block is main text."""
        return self._sigmoid(self._both(x, there)[0] @ self.weights["out"])

    def _back(self, x: np.ndarray, tape: list, w: np.ndarray, d_states: np.ndarray) -> np.ndarray:
        grad = np.zeros_like(w)
        dh, dc = np.zeros((2, x.shape[0], HIDDEN), np.float32)
        for t, h, c, i, f, o, g, tanh_c, m in reversed(tape):
            dh = (dh + d_states[:, t]) * m
            dcell = dh * o * (1 - tanh_c**2) + dc * m
            dz = np.concatenate([dcell * g * i * (1 - i), dcell * c * f * (1 - f), dh * tanh_c * o * (1 - o), dcell * i * (1 - g**2)], axis=1)
            grad[:SIZE] += x[:, t].T @ dz
            grad[SIZE:-1] += h.T @ dz
            grad[-1] += dz.sum(axis=0)
            dh, dc = dz @ w[SIZE:-1].T, dcell * f
        return grad

    def gradients(self, x: np.ndarray, there: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean cross-entropy over the blocks that are there."""
        states, tape_a, tape_b = self._both(x, there)
        error = ((self._sigmoid(states @ self.weights["out"]) - y) * there / there.sum()).astype(np.float32)
        d_states = error[:, :, None] * self.weights["out"][:-1]
        return {
            "out": np.einsum("ntk,nt->k", states, error),
            "ahead": self._back(x, tape_a, self.weights["ahead"], d_states[:, :, :HIDDEN]),
            "back": self._back(x, tape_b, self.weights["back"], d_states[:, :, HIDDEN:]),
        }


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((len(pages), max(map(len, pages)), SIZE), np.float32)
    there = np.zeros(x.shape[:2], np.float32)
    for k, page in enumerate(pages):
        x[k, : len(page)], there[k, : len(page)] = page, 1
    return x, there


def label(labeller: Labeller, pages: list[list[Block]], most_cells: int = 1 << 14) -> list[list[bool]]:
    """Which blocks of each page are main text.  Pages of like length run together."""
    out: list[list[bool]] = [[] for _ in pages]
    order = sorted((k for k in range(len(pages)) if pages[k]), key=lambda k: len(pages[k]))
    while order:
        n = max(1, min(len(order), most_cells // len(pages[order[-1]])))
        now, order = order[-n:], order[:-n]
        chances = labeller.chances(*padded([features(pages[k]) for k in now]))
        for k, row in zip(now, chances):
            out[k] = (row[: len(pages[k])] > 0.5).tolist()
    return out


# Wording and names for made-up pages: what boilerplate says and is called on the web.
PHRASES = {
    "nav": "home|about us|contact|news|products|menu|login|search|accueil|startseite|inicio|blog|archive|next|previous",
    "footer": "© 2021 all rights reserved|copyright|privacy policy|terms of use|impressum|mentions légales|aviso legal|© example",
    "notice": "we use cookies to improve this site|accept all cookies|diese seite verwendet cookies|your browser is outdated|subscribe to continue",
    "form": "your e-mail|subscribe|sign up for our newsletter|send|name|search this site|submit|password",
    "comments": "reply|3 comments|leave a comment|says|posted by|report|antworten|répondre",
    "ad": "advertisement|sponsored|buy now|special offer|anzeige|publicité|save 20% today",
    "aside": "related articles|most read|popular posts|tags|see also|follow us|share|recent posts",
}
NAMES = {
    "nav": "nav|menu|navbar|breadcrumb|breadcrumbs|topbar|navigation|toc|pagination",
    "header": "header|masthead|banner|branding|top|site-header|logo",
    "footer": "footer|site-footer|bottom|copyright|legal|colophon",
    "notice": "cookie|cookie-notice|consent|notice|alert|popup|modal|gdpr|message|banner",
    "form": "newsletter|search-form|subscribe|signup|login|form|contact-form",
    "comments": "comments|comment-list|discussion|responses|disqus|replies|comment|reader-comments",
    "ad": "ad|ads|advert|advertisement|sponsored|promo|ad-slot|adsbygoogle|sponsor",
    "aside": "sidebar|related|widget|share|social|aside|recommended|tags|popular|author-box",
    "main": "content|post|entry|entry-content|article|article-body|story|main|post-content|text|page-content|body",
}
TAGS = {
    "nav": ["nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "div"], "notice": ["div", "section"], "form": ["form", "form", "div"],
    "comments": ["section", "div", "ol"], "ad": ["div", "aside", "ins"], "aside": ["aside", "div", "section"],
}


MARK = "\ue000"  # stands in front of main text in made-up pages only


def made_up_page(r: random.Random) -> str:
    """A page whose main text is marked by MARK in front of each block."""
    syllables = ["".join(r.choice(s) for s in ("bcdfglmnprstvz", "aeiouéü", ["", "n", "s", "r", "tion"])) for _ in range(40)]
    common = ["".join(r.choices(syllables, k=r.choice((1, 1, 2)))) for _ in range(12)]

    def prose(low: int, high: int) -> str:
        words = [r.choice(common) if r.random() < 0.4 else "".join(r.choices(syllables, k=r.randint(1, 3))) for _ in range(r.randint(low, high))]
        for k in range(len(words)):
            if r.random() < 0.12:
                words[k] += r.choice(",.,.;")
        return " ".join(words).capitalize() + r.choice([".", ".", ".", "", "!"])

    def named(kind: str, inner: str) -> str:
        tag = r.choice(TAGS[kind])
        bare = tag in ("nav", "header", "footer", "form") or kind == tag
        name = "" if bare and r.random() < 0.6 else f' {r.choice(["class", "class", "id"])}="{r.choice(NAMES[kind].split("|"))}"'
        return f"<{tag}{name}>{inner}</{tag}>"

    def boilerplate(kind: str) -> str:
        said = PHRASES.get(kind, PHRASES["nav"]).split("|")
        bits = [r.choice(said) if r.random() < 0.5 else prose(1, 4 if kind in ("nav", "form") else 30) for _ in range(r.randint(1, 6))]
        if kind == "nav" or kind in ("aside", "footer") and r.random() < 0.5:
            links = [f'<a href="/{b[:5]}">{b}</a>' for b in bits]
            return named(kind, f"<ul><li>{'</li><li>'.join(links)}</li></ul>" if r.random() < 0.7 else " ".join(links))
        if kind == "form":
            return named(kind, "".join(f"<label>{b}</label><input name=x>" for b in bits[:3]) + "<button>ok</button>")
        around = r.choice(["p", "div", "li", "h3", None])
        return named(kind, "".join(f"<{around}>{b}</{around}>" for b in bits) if around else " ".join(bits))

    def main() -> str:
        out = [f"<h1>{MARK}{prose(2, 12)}</h1>"] * (r.random() < 0.8)
        for _ in range(r.choice((1, 1, 2, 3, 5, 9, 15))):
            kind = r.random()
            text = prose(1, 6) if r.random() < 0.15 else prose(8, 90)
            if kind < 0.75:
                inner = f"<b>{text}" if r.random() < 0.15 else text
                out.append(f"<p>{MARK}{inner}" + ("</p>" if r.random() < 0.8 else "<br>"))
            elif kind < 0.82:
                out.append(f"<h2>{MARK}{prose(1, 8)}</h2>")
            elif kind < 0.9:
                out.append("<ul>" + "".join(f"<li>{MARK}{prose(2, 15)}</li>" for _ in range(r.randint(2, 5))) + "</ul>")
            elif kind < 0.95:
                out.append(f"<blockquote>{MARK}{text}</blockquote>")
            else:
                out.append(f"<table><tr><td>{MARK}{prose(1, 5)}</td><td>{MARK}{prose(1, 5)}</td></tr></table>")
            if r.random() < 0.08:
                out.append(boilerplate(r.choice(["ad", "aside", "form", "notice"])))
        if r.random() < 0.2:
            out.append(boilerplate(r.choice(["comments", "aside", "form"])))
        tag = r.choice(["article", "article", "main", "div"])
        name = f' class="{r.choice(NAMES["main"].split("|"))}"' if tag == "div" or r.random() < 0.3 else ""
        return f"<{tag}{name}>{''.join(out)}</{tag}>"

    before = [boilerplate(k) for k in r.sample(["nav", "header", "notice", "ad", "aside", "form"], r.randint(0, 4))]
    after = [boilerplate(k) for k in r.sample(["comments", "aside", "ad", "form", "footer", "notice", "nav"], r.randint(0, 4))]
    body = "".join([*before, main(), *after])
    return f"<html><body>{f'<div class=wrapper>{body}</div>' if r.random() < 0.4 else body}</body></html>"


def examples(n: int, seed: int) -> list[tuple[list[Block], np.ndarray]]:
    """Made-up pages as blocks without their marks, and which blocks had one."""
    r, out = random.Random(seed), []
    for _ in range(n):
        page = blocks(made_up_page(r))
        y = np.array([MARK in b.text for b in page], np.float32)
        out.append(([b._replace(text=b.text.replace(MARK, "") or "-") for b in page], y))
    return out


@lru_cache(maxsize=1)
def trained(n_pages: int = 2000, rounds: int = 8, batch: int = 50, seed: int = 1) -> Labeller:
    """The labeller after ``rounds`` passes of Adam over ``n_pages`` made-up pages."""
    labeller = Labeller()
    pages = [(features(page), y) for page, y in examples(n_pages, seed)]
    moments = {k: np.zeros((2, *w.shape), np.float32) for k, w in labeller.weights.items()}
    order, step = random.Random(seed), 0
    for epoch in range(rounds):
        order.shuffle(pages)
        for at in range(0, len(pages), batch):
            now = pages[at : at + batch]
            x, there = padded([p for p, _ in now])
            y = np.zeros_like(there)
            for k, (_, truth) in enumerate(now):
                y[k, : len(truth)] = truth
            step += 1
            for k, grad in labeller.gradients(x, there, y).items():
                m, v = moments[k]
                m += 0.1 * (grad - m)
                v += 0.001 * (grad**2 - v)
                pace = 0.01 * (1 - epoch / rounds)
                labeller.weights[k] -= pace * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return labeller
