"""A linear-chain conditional random field that tags tokens as part of a secret.

Tags are outside, begin and inside.  A token can be secret if it is one of the next few
after a word such as "password", whatever it looks like, if it mixes letters and digits
over twelve or more characters, or if it ends a block of such tokens.  Every other token
is outside for certain, which cuts the chain there.  So each run of such tokens is decoded
by itself, with its neighbouring words as features, and the result equals decoding the
whole text.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable
from functools import lru_cache

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
LONG = re.compile(r"[A-Za-z0-9_+/.~-]{12,}=*")
WORD = re.compile(r"[A-Za-z]+|[:=\"'`>(]")

CUES = frozenset(
    "password passwd pwd secret token key apikey api auth authorization bearer credential credentials private access signing "
    "aws client webhook jwt session passphrase salt".split()
)
CUE = re.compile(f"(?<![A-Za-z])(?:{'|'.join(sorted(CUES, key=len, reverse=True))})(?![A-Za-z])", re.I)
# A token behind a cue on the same line, without a full stop at its end.
BEHIND = re.compile(r"""[ \t:=>"'`(_-]{0,6}((?:[A-Za-z0-9_+/~@!#$%^&*-]|[.?](?=[A-Za-z0-9_+/~@!#$%^&*-]))+=*)""")
REACH = 3
# What may follow a line of a long secret.
REST = re.compile(r"\s{1,4}([A-Za-z0-9+/]+=*)(?=\s|$)")
HARMLESS = frozenset(
    "commit sha sha1 md5 checksum hash digest uuid guid id version build revision etag order invoice isbn phone tel tracking "
    "serial http https www url href file path img src ref page doc ticket model".split()
)

FEATURES = [
    "always", "cue_next", "cue_near", "harmless_next", "harmless_near", "assigned", "quoted", "hex", "upper_and_lower", "plus_or_slash",
    "dotted", "dashed", "only_digits_end", "under_20", "over_31", "over_63", "many_kinds", "few_kinds", "digit_rich", "in_code", "after_secret_line",
    "under_12", "under_6", "plain_word", "number", "letters_only", "many_parts", "signs", "letters_and_digits", "said", "after_long_token",
]


def may_be_secret(token: str) -> bool:
    return any(c.isdigit() for c in token) and any(c.isalpha() for c in token)


def runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of tokens (start, end) that may be secret, with nothing but white space between."""
    tokens = []
    for cue in CUE.finditer(text):
        at = cue.end()
        for _ in range(REACH):
            m = BEHIND.match(text, at)
            if not m:
                break
            tokens.append((m.start(1), -m.end(1)))
            at = m.end()
    for m in LONG.finditer(text):
        if may_be_secret(m[0]):
            tokens.append((m.start(), -m.end()))
            rest = len(m[0]) >= 40 and REST.match(text, m.end())
            if rest:
                tokens.append((rest.start(1), -rest.end(1)))
    found: list[list[tuple[int, int]]] = []
    reached = 0
    for start, end in sorted(tokens):
        if start < reached:
            continue
        if found and start - reached <= 4 and not text[reached:start].strip():
            found[-1].append((start, -end))
        else:
            found.append([(start, -end)])
        reached = -end
    return found


def describe(text: str, token: tuple[int, int], in_code: bool) -> list[int]:
    """Positions in ``FEATURES`` of what holds for a token: its shape, the words
    around it, and what kind of file it is in."""
    start, end = token
    word = text[start:end]
    before = [w.lower() for w in WORD.findall(text[max(0, start - 60) : start])]
    words = [w for w in before if w.isalpha()]
    near = set(words[-4:])
    kinds = len(set(word)) / min(len(word), 32)
    digits = sum(map(str.isdigit, word)) / len(word)
    letters = word.replace("-", "").replace("_", "").isalpha()
    last = text[max(0, start - 45) : start].rstrip()
    holds = (
        True, bool(words) and words[-1] in CUES, bool(near & CUES), bool(words) and words[-1] in HARMLESS, bool(near & HARMLESS),
        any(w in ":=" for w in before[-2:]), bool(before) and before[-1] in "\"'`", bool(re.fullmatch("[0-9a-f]+|[0-9A-F]+", word)),
        word.lower() != word != word.upper(), "+" in word or "/" in word, "." in word, "-" in word,
        word.rstrip(string.digits).isalpha(), len(word) < 20, len(word) > 31, len(word) > 63, kinds > 0.55, kinds < 0.3, digits > 0.2,
        in_code, "private key" in " ".join(words[-3:]),
        len(word) < 12, len(word) < 6, len(word) < 16 and bool(re.fullmatch("[A-Za-z]?[a-z]*|[A-Z]+", word)), not any(map(str.isalpha, word)), letters,
        word.count("-") > 2, any(c in "@!#$%^&*" for c in word), digits > 0 and any(map(str.isalpha, word)), bool(words) and words[-1] in ("is", "was"),
        len(last) > 40 and " " not in last[-40:],
    )
    return [k for k, yes in enumerate(holds) if yes]


def looks_like_code(text: str) -> bool:
    return sum(map(text.count, "={};")) * 50 > len(text)


class Tagger:
    """Weights of features for each tag, and of tags that follow each other."""

    def __init__(self) -> None:
        self.own = np.zeros((len(FEATURES), 3))
        self.next = np.zeros((3, 3))

    # A run starts after an outside token, so it can't start inside a secret, and
    # inside must follow begin or inside.
    FORBIDDEN = np.array([[0, 0, -1e9], [0, 0, 0], [0, 0, 0]])

    def decode(self, run: list[list[int]]) -> list[int]:
        """The best tags of a run (Viterbi)."""
        follow = self.next + self.FORBIDDEN
        best, back = follow[OUTSIDE] + self.own[run[0]].sum(axis=0), []
        for token in run[1:]:
            paths = best[:, None] + follow
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + self.own[token].sum(axis=0)
        tags = [int((best + self.next[:, OUTSIDE]).argmax())]
        for step in reversed(back):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]

    def slope(self, x: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the log-likelihood of runs of one length: ``x`` holds their
        features (run, token, feature), ``tags`` the truth."""
        n, length, _ = x.shape
        follow, own = self.next + self.FORBIDDEN, x @ self.own
        ahead, back = np.zeros((2, length, n, 3))
        ahead[0] = follow[OUTSIDE] + own[:, 0]
        for t in range(1, length):
            ahead[t] = np.logaddexp.reduce(ahead[t - 1][:, :, None] + follow, axis=1) + own[:, t]
        back[-1] = self.next[:, OUTSIDE]
        for t in range(length - 2, -1, -1):
            back[t] = np.logaddexp.reduce(follow + (own[:, t + 1] + back[t + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead[-1] + back[-1], axis=1)
        truth = np.eye(3)[tags]
        chance = np.exp(ahead + back - total[:, None]).transpose(1, 0, 2)
        own_slope = np.einsum("ntf,ntk->fk", x, truth - chance)
        next_slope = np.zeros((3, 3))
        next_slope[OUTSIDE] += (truth[:, 0] - chance[:, 0]).sum(axis=0)
        next_slope[:, OUTSIDE] += (truth[:, -1] - chance[:, -1]).sum(axis=0)
        for t in range(1, length):
            both = np.exp(ahead[t - 1][:, :, None] + follow + (own[:, t] + back[t])[:, None, :] - total[:, None, None])
            next_slope += np.einsum("na,nb->ab", truth[:, t - 1], truth[:, t]) - both.sum(axis=0)
        return own_slope, next_slope


def line_with_cue(r: random.Random, fill: Callable[[], str]) -> tuple[str, list[tuple[int, int]]]:
    """An invented line with a cue, then a secret of any form or harmless words."""
    small, word = string.ascii_lowercase, lambda low, high: "".join(r.choices(string.ascii_lowercase, k=r.randint(low, high)))
    start = f"{fill()} {r.choice(sorted(CUES))}"
    if r.random() < 0.5:
        harmless = [
            word(2, 15), word(2, 15), word(2, 15).title(), word(2, 6).upper(), str(r.randint(0, 2030)), f"{word(2, 9)}-{word(2, 9)}", f"v{r.randint(1, 9)}",
            f"{r.randint(1, 28)}/{r.randint(1, 12)}", f"{word(2, 8)}/{word(2, 8)}", f"{word(2, 8)}_{word(2, 8)}", f"{word(2, 8)}.{word(2, 4)}",
        ]
        return f"{start}{r.choice([' ', ' ', ' ', ' is ', ': ', ' = ', '-'])}{r.choice(harmless)} {fill()}", []
    value = r.choice([
        word(4, 8) + str(r.randint(0, 999)) + r.choice(["", r.choice(small)]), "".join(r.choices(small + string.digits, k=r.randint(7, 11))) + "7k",
        word(3, 7).title() + r.choice("@!#$%&*") + str(r.randint(0, 9999)) + r.choice(["", "!"]), "-".join(word(3, 8) for _ in range(r.randint(4, 6))),
        word(18, 40), "".join(r.choices(string.ascii_letters, k=r.randint(12, 40))),
    ])
    start += r.choice([" is ", " is ", " ", ": ", " = ", "="]) + r.choice(["", "", '"', "'"])
    return f"{start}{value} {fill()}", [(len(start), len(start) + len(value))]


def made_up_line(r: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """A line of invented text and where its invented secrets are.  None is real."""
    hexes, mixed = "0123456789abcdef", string.ascii_letters + string.digits
    fill = lambda: " ".join("".join(r.choices(string.ascii_lowercase, k=r.randint(2, 9))) for _ in range(r.randint(0, 6)))
    value = "".join(r.choices(r.choice([hexes, mixed, mixed, mixed + "+/"]), k=r.choice([16, 20, 24, 32, 40, 40, 64])))
    if not may_be_secret(value):
        value += "a1"
    kind = r.random()
    if kind < 0.3:
        return line_with_cue(r, fill)
    kind = (kind - 0.3) / 0.7
    if kind < 0.45:
        cue = r.choice(sorted(CUES)) if r.random() < 0.6 else r.choice(["api", "client", "access", "my", "db"]) + r.choice("_- ") + r.choice(["key", "secret", "token"])
        start = f"{fill()} {cue.upper() if r.random() < 0.2 else cue}{r.choice([' = ', '=', ': ', ' ', ' is ', ' => '])}{r.choice(['', chr(34), chr(39)])}"
        return f"{start}{value} {fill()}", [(len(start), len(start) + len(value))]
    if kind < 0.5:
        start = f"{fill()} begin rsa private key ----- "
        lines = ["".join(r.choices(mixed + "+/", k=62)) + "a1" for _ in range(r.randint(2, 4))] + ["".join(r.choices(mixed, k=r.randint(2, 50)))]
        return f"{start}{chr(10).join(lines)} ----- end", [(len(start), len(start) + len("\n".join(lines)))]
    if kind < 0.8:
        cue = r.choice(sorted(HARMLESS))
        value = r.choice([value, "-".join(value[k : k + 4] for k in range(0, 16, 4)) + "-a1", f"v{r.randint(1, 99)}.{r.randint(1, 99)}.release", f"img/{value[:6]}/photo{r.randint(1, 99)}.jpg"])
        return f"{fill()} {cue}{r.choice([' ', ': ', '=', ' # '])}{value} {fill()}", []
    plain = "".join(r.choices(string.ascii_lowercase, k=r.randint(9, 16))) + str(r.randint(1, 2030))
    return f"{fill()} {r.choice([plain, plain, value])} {fill()}", []


def examples(n: int, seed: int) -> list[tuple[list[list[int]], list[int]]]:
    r, out = random.Random(seed), []
    for _ in range(n):
        text, secrets = made_up_line(r)
        for run in runs(text):
            tags = []
            for m in run:
                inside = next((s for s in secrets if s[0] <= m[0] < s[1]), None)
                tags.append(OUTSIDE if inside is None else BEGIN if m[0] == inside[0] else INSIDE)
            out.append(([describe(text, m, looks_like_code(text)) for m in run], tags))
    return out


@lru_cache(maxsize=1)
def trained(n_lines: int = 4000, rounds: int = 300, seed: int = 3) -> Tagger:
    """The tagger fitted to made-up lines by gradient ascent."""
    tagger, lengths = Tagger(), {}
    for run, tags in examples(n_lines, seed):
        lengths.setdefault(len(run), []).append((run, tags))
    batches = []
    for length, group in lengths.items():
        x = np.zeros((len(group), length, len(FEATURES)))
        for k, (run, _) in enumerate(group):
            for t, token in enumerate(run):
                x[k, t, token] = 1
        batches.append((x, np.array([tags for _, tags in group])))
    n = sum(len(x) for x, _ in batches)
    for _ in range(rounds):
        slopes = [tagger.slope(x, tags) for x, tags in batches]
        tagger.own += 2.0 * (sum(s for s, _ in slopes) / n - 0.001 * tagger.own)
        tagger.next += 2.0 * (sum(s for _, s in slopes) / n - 0.001 * tagger.next)
    return tagger


def secrets(text: str, tagger: Tagger) -> list[tuple[int, int]]:
    """Start and end of every secret the tagger finds."""
    found: list[tuple[int, int]] = []
    in_code = looks_like_code(text)
    for run in runs(text):
        for m, tag in zip(run, tagger.decode([describe(text, m, in_code) for m in run])):
            if tag == BEGIN:
                found.append(m)
            elif tag == INSIDE:
                found[-1] = (found[-1][0], m[1])
    return found
