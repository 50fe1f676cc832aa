"""Personal data in texts: fixed patterns, and a skip-chain model that finds more of the same.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers. Other tokens
with a digit or an ``@`` may be personal data too, such as a phone number repeated without
its country code. A conditional random field labels those tokens. Its links are between
neighbours in the text and between distant tokens that are the same or similar, so that all
mentions of one thing tend to get one label. Loopy message passing finds the labels of all
texts of a batch together; labels of pattern matches are fixed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.sampling import bounded_sample

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
# Bounds of the sample that the model is fitted on: texts, and characters of all together.
FIT_TEXTS = 4000
FIT_CHARS = 8_000_000
FIT_STEPS = 300
RIDGE = 1e-3
MAX_ROUNDS = 30
# A token is reported if its label is at least this likely.
CERTAIN = 0.9

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Possessive repeats and the look-behind keep the patterns linear; they match what the plain ones do.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORTH_A_LOOK = re.compile(r"[0-9@]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
_NOT_DIGITS = re.compile(r"[^0-9]+")
_EDGES = ".,;:!?()[]{}<>\"'|#*$%&"

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            found.append(("email", start, end))
        at = text.find("@", max(at + 1, end))
    return found


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) by kind, then start: the leftmost matches of each kind that pass its check."""
    if not _WORTH_A_LOOK.search(text):
        return []
    found = _emails(text)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_NOT_DIGITS.sub("", m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


def _shape(token: str, digits: str) -> list[float]:
    n = len(digits)
    return [
        1.0,
        float("@" in token),
        float("." in token),
        float(token.count(".") == 3 and n == len(token) - 3),
        float("+" in token),
        float("-" in token or "(" in token),
        float(any(c.isalpha() for c in token)),
        float(n < 7),
        float(7 <= n <= 15),
        float(16 <= n <= 19),
        float(16 <= n <= 19 and _luhn(digits)),
        float(n > 19),
    ]


def _keys(token: str, digits: str) -> set[str]:
    """Tokens that share a key are mentions of the same thing."""
    keys = {token.lower()}
    if "@" in token:
        keys.add(token.lower().partition("@")[0])
    if len(digits) >= 7:
        keys.add("#" + digits[-7:])
    return keys


@dataclass
class TokenGraph:
    """Tokens of many texts: ``fixed`` is the label of pattern matches and -1 elsewhere."""

    spans: list[tuple[int, int, int]]
    shapes: np.ndarray
    fixed: np.ndarray
    near: np.ndarray
    alike: np.ndarray


def token_graph(texts: Sequence[str], patterns: Sequence[list[Span]]) -> TokenGraph:
    """Pattern matches and other tokens with a digit or ``@``, linked within each text.

    A token is linked to the next one, and to the next one that shares a key with it; links
    grow with the number of tokens, not of pairs.
    """
    spans, shapes, fixed, near, alike = [], [], [], [], set()
    for row, (text, known) in enumerate(zip(texts, patterns, strict=True)):
        if not _WORTH_A_LOOK.search(text):
            continue
        nodes = [(start, end, LABELS.index(kind)) for kind, start, end in known]
        covered = sorted((start, end) for start, end, _ in nodes)
        k = reach = 0
        for m in _TOKEN.finditer(text):
            start, end = m.span()
            start += len(m[0]) - len(m[0].lstrip(_EDGES))
            end = start + len(text[start:end].rstrip(_EDGES))
            while k < len(covered) and covered[k][0] < end:
                reach = max(reach, covered[k][1])
                k += 1
            if start < end and reach <= start:
                nodes.append((start, end, -1))
        last: dict[str, int] = {}
        for place, (start, end, label) in enumerate(sorted(nodes)):
            token, node = text[start:end], len(spans)
            digits = _NOT_DIGITS.sub("", token)
            if place:
                near.append((node - 1, node))
            for key in _keys(token, digits):
                if key in last:
                    alike.add((last[key], node))
                last[key] = node
            spans.append((row, start, end))
            shapes.append(_shape(token, digits))
            fixed.append(label)
    width = len(_shape("", ""))
    return TokenGraph(
        spans,
        np.array(shapes, float).reshape(-1, width),
        np.array(fixed, int),
        np.array(near, int).reshape(-1, 2),
        np.array(sorted(alike), int).reshape(-1, 2),
    )


@dataclass
class SkipChainModel:
    """Log potentials: of a token's shape for each label, and of the labels of linked tokens."""

    shape: np.ndarray
    near: np.ndarray
    alike: np.ndarray

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """The probability of each label for each token, by loopy message passing."""
        own = graph.shapes @ self.shape
        known = graph.fixed >= 0
        own[known] = -50.0
        own[known, graph.fixed[known]] = 0.0
        links = np.concatenate([graph.near, graph.alike])
        source, target = np.concatenate([links, links[:, ::-1]]).T
        kinds = np.repeat([0, 1], [len(graph.near), len(graph.alike)])
        potential = np.exp(np.stack([self.near, self.alike]))[np.tile(kinds, 2)]
        back = (np.arange(len(source)) + len(links)) % max(1, len(source))
        messages = np.zeros((len(source), len(LABELS)))
        for _ in range(MAX_ROUNDS):
            belief = own.copy()
            np.add.at(belief, target, messages)
            if not len(source):
                break
            out = belief[source] - messages[back]
            out = np.exp(out - out.max(axis=1, keepdims=True))
            new = np.log(np.einsum("ea,eab->eb", out, potential) + 1e-30)
            new -= new.max(axis=1, keepdims=True)
            change = np.abs(new - messages).max()
            messages = (new + messages) / 2
            if change < 1e-3:
                break
        p = np.exp(belief - belief.max(axis=1, keepdims=True))
        return p / p.sum(axis=1, keepdims=True)

    def spans(self, texts: Sequence[str]) -> list[tuple[list[Span], list[Span]]]:
        """For each text its pattern spans, and all spans with those that the model adds."""
        patterns = [pattern_spans(t) for t in texts]
        graph = token_graph(texts, patterns)
        every = [list(p) for p in patterns]
        if len(graph.spans):
            p = self.marginals(graph)
            best = p.argmax(axis=1)
            more = (graph.fixed < 0) & (best > 0) & (p.max(axis=1) >= CERTAIN)
            for node in np.flatnonzero(more):
                row, start, end = graph.spans[node]
                every[row].append((LABELS[best[node]], start, end))
        return [(a, sorted(b, key=lambda s: (KINDS.index(s[0]), *s[1:]))) for a, b in zip(patterns, every, strict=True)]


def fit(texts: Sequence[str]) -> SkipChainModel:
    """Potentials of the highest pseudo-likelihood, with pattern matches as the known labels.

    Every token is also seen once without its shape, so that the model learns what the
    labels of linked tokens say by themselves.
    """
    graph = token_graph(texts, [pattern_spans(t) for t in texts])
    n, width, labels = len(graph.fixed), graph.shapes.shape[1], np.eye(len(LABELS))
    if not n:
        return SkipChainModel(np.zeros((width, len(LABELS))), np.zeros((len(LABELS),) * 2), np.zeros((len(LABELS),) * 2))
    y = labels[np.maximum(graph.fixed, 0)]
    around = []
    for links in (graph.near, graph.alike):
        seen = np.zeros((n, len(LABELS)))
        np.add.at(seen, links[:, 0], y[links[:, 1]])
        np.add.at(seen, links[:, 1], y[links[:, 0]])
        around.append(seen)
    x = np.hstack([graph.shapes, *around])
    hidden = x.copy()
    hidden[:, 1:width] = 0
    x, y = np.vstack([x, hidden]), np.vstack([y, y])
    weights, pace = np.zeros((x.shape[1], len(LABELS))), 2.0 / np.square(x).sum(axis=1).max()
    speed = np.zeros_like(weights)
    for _ in range(FIT_STEPS):  # gradient steps with momentum
        z = x @ weights
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        speed = 0.9 * speed - pace * (x.T @ (p - y) / len(x) + RIDGE * weights)
        weights += speed
    near, alike = (w + w.T for w in (weights[width : width + len(LABELS)] / 2, weights[width + len(LABELS) :] / 2))
    return SkipChainModel(weights[:width], near, alike)


def fit_on_sample(documents: DataFrame, key: str = "doc_id", text: str = "text") -> SkipChainModel:
    """A model fitted on a bounded sample of about FIT_TEXTS texts.

    If these would have more than FIT_CHARS characters, there are fewer, and passages stand for
    the longest.
    """
    usable = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.lit(0).alias("all"))
    sample = bounded_sample(usable.where("text != ''"), "all", "key", FIT_TEXTS, FIT_CHARS).toPandas().sort_values(["key", "text"])
    return fit(sample["text"].tolist())


_SPANS = "array<struct<kind: string, start: int, end: int>>"


def find_personal_data(documents: DataFrame, model: SkipChainModel, text: str = "text", name: str = "found") -> DataFrame:
    """``documents`` with a struct column ``name`` of two arrays: ``patterns`` and ``spans``.

    Both hold (kind, start, end) in code points, by kind and then start; ``spans`` also has
    what the model adds. Whole texts are read; NULL counts as empty.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(f"patterns {_SPANS}, spans {_SPANS}")
    def find(texts: pd.Series) -> pd.DataFrame:
        as_rows = lambda spans: [{"kind": k, "start": a, "end": b} for k, a, b in spans]
        found = shared.value.spans(texts.fillna("").tolist())
        return pd.DataFrame({"patterns": [as_rows(a) for a, _ in found], "spans": [as_rows(b) for _, b in found]})

    return documents.withColumn(name, find(F.col(text)))


def redact(text: str | None, spans: Sequence[tuple[str, int, int]]) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlaps count once."""
    if not text or not len(spans):
        return text
    parts, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_documents(documents: DataFrame, model: SkipChainModel, text: str = "text") -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by ``<EMAIL>``, ``<PHONE>`` and so on."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        found = shared.value.spans(texts.fillna("").tolist())
        return pd.Series([redact(t, spans) for t, (_, spans) in zip(texts, found, strict=True)], dtype=object)

    return documents.withColumn(text, clean(F.col(text)))
