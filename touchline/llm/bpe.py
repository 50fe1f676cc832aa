"""Byte-level BPE: propose tokens greedily, check them all at once, merge only where that fails.

A piece of text is first cut into the longest vocabulary entries from left to right. Such a
cut is what the merge rules give exactly if every two neighbouring tokens are compatible:
no merge across their border could have come before the merges that built them. That test
runs on all neighbours of a block of new pieces together. Only pieces that fail it go
through the merges one by one.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of byte-level BPE tokenizers with English contractions.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Pieces are gathered until a block has this many characters; a cache this many pieces.
BLOCK_CHARS = 1_000_000
CACHE_PIECES = 300_000
# Pieces up to this many bytes are merged together.
SHORT_BYTES = 64
NO_MERGE = 1 << 40


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairEncoder:
    """Encodes and decodes with the vocabulary, merges and special tokens of a tokenizer file."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)
        letters = _byte_letters()
        vocabulary, merges = model["model"]["vocab"], model["model"]["merges"]
        to_bytes = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.ids = {to_bytes(t): i for t, i in vocabulary.items() if t not in self.special}
        size = max([*self.ids.values(), *self.special.values()]) + 1
        self.tokens = [b""] * size
        for token, i in [*self.ids.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.tokens[i] = token
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        # When the token is made: the rank of its merge, and -1 for single bytes.
        self.made = np.full(size, -1)
        self.ranks: dict[tuple[int, int], tuple[int, int]] = {}
        for merge in merges:
            a, b = (to_bytes(t) for t in (merge if isinstance(merge, list) else merge.split(" ")))
            pair, whole = (self.ids[a], self.ids[b]), self.ids[a + b]
            rank = len(self.ranks)
            if pair not in self.ranks:
                self.ranks[pair] = (rank, whole)
            if self.made[whole] < 0:
                self.left[whole], self.right[whole], self.made[whole] = *pair, rank
        keys = np.array([a * size + b for a, b in self.ranks] or [-1])
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = np.array([r for r, _ in self.ranks.values()] or [0])[order]
        self.merged = np.array([whole for _, whole in sorted(self.ranks.values())] or [0])
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)])
        # Only entries that the merges make out of their own bytes can be proposed.
        whole = np.flatnonzero(self.made >= 0)
        sound = np.ones(size, bool)
        sound[whole] = self._compatible(self.left[whole], self.right[whole], self.made[whole])
        for token in whole[np.argsort(self.made[whole])]:
            sound[token] &= sound[self.left[token]] & sound[self.right[token]]
        self.usable = {t: i for t, i in self.ids.items() if sound[i] and (self.made[i] >= 0 or len(t) == 1)}
        self.longest: dict[bytes, int] = {}
        for token in self.usable:
            self.longest[token[:2]] = max(self.longest.get(token[:2], 1), len(token))
        self.cut = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        # No piece of ordinary text equals a special token, because those are cut out first.
        self.special_ids = {t: i.to_bytes(4, "little") for t, i in self.special.items()}
        self.known: dict[str, bytes] = dict(self.special_ids)
        # What stands after a space, up to the next one; None if it can't be taken alone.
        self.words: dict[str, bytes | None] = {}

    def _propose(self, piece: bytes) -> list[int]:
        """The longest vocabulary entries from left to right."""
        ids, longest, out, at, end = self.usable, self.longest, [], 0, len(piece)
        while at < end:
            stop = min(end, at + longest.get(piece[at : at + 2], 1))
            while (token := ids.get(piece[at:stop])) is None:
                stop -= 1
            out.append(token)
            at = stop
        return out

    def _compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | None = None) -> np.ndarray:
        """Whether the merges leave a border between each a[i] and b[i] that follow each other.

        With ``until``, whether they leave it before the merge of that rank.

        Time runs backwards: at each step the later made of the two tokens at the border is
        taken apart. A merge of the two would have happened if its rank came before that of
        the merge that used one of them up; of equal ranks the left one comes first.
        """
        good = np.ones(len(a), bool)
        todo, x, y = np.arange(len(a)), a.copy(), b.copy()
        until = np.full(len(a), NO_MERGE) if until is None else until
        while len(todo):
            joined = self._pair_rank(x, y) < until
            good[todo[joined]] = False
            made_x, made_y = self.made[x], self.made[y]
            more = ~joined & (np.maximum(made_x, made_y) >= 0)
            todo, x, y, made_x, made_y = (v[more] for v in (todo, x, y, made_x, made_y))
            first = made_x > made_y
            until = np.where(first, made_x, made_y + 1)
            x, y = np.where(first, self.right[x], x), np.where(first, y, self.left[y])
        return good

    def _pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The rank of the merge of each a[i] and b[i], or NO_MERGE."""
        keys = a * len(self.tokens) + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_MERGE)

    def _merge_together(self, pieces: list[bytes]) -> list[np.ndarray]:
        """The exact merges of many short pieces: one merge in each of them at every step."""
        done: list[np.ndarray] = [np.zeros(0, int)] * len(pieces)
        tokens = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        ranks = np.append(self._pair_rank(tokens[:-1], tokens[1:]), NO_MERGE)
        ranks[:-1][owner[1:] != owner[:-1]] = NO_MERGE
        while len(tokens):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(owner)))
            # The lowest rank of each piece, and of equal ranks the leftmost.
            best = np.minimum.reduceat(ranks * SHORT_BYTES + np.arange(len(ranks)) - np.repeat(starts, sizes), starts)
            over = best >= NO_MERGE * SHORT_BYTES
            for k in np.flatnonzero(over):
                done[owner[starts[k]]] = tokens[starts[k] : starts[k] + sizes[k]]
            at = (starts + best % SHORT_BYTES)[~over]
            tokens[at] = self.merged[best[~over] // SHORT_BYTES]
            keep = np.repeat(~over, sizes)
            keep[at + 1] = False
            ranks[at] = ranks[at + 1]
            at = (np.cumsum(keep) - 1)[at]
            tokens, owner, ranks = tokens[keep], owner[keep], ranks[keep]
            for left in (at - 1, at):
                left = left[(left >= 0) & (left + 1 < len(tokens))]
                left = left[owner[left] == owner[left + 1]]
                ranks[left] = self._pair_rank(tokens[left], tokens[left + 1])
        return done

    def _merge(self, piece: bytes) -> list[int]:
        """The exact merges of a long piece, lowest rank first and left to right."""
        tokens = [self.ids[piece[k : k + 1]] for k in range(len(piece))]
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        waiting: list[tuple[int, int, int, int]] = []

        def offer(k: int) -> None:
            if k >= 0 and (n := after[k]) < len(tokens) and (found := self.ranks.get((tokens[k], tokens[n]))):
                heapq.heappush(waiting, (found[0], k, tokens[k], tokens[n]))

        for k in range(len(tokens)):
            offer(k)
        while waiting:
            _, k, a, b = heapq.heappop(waiting)
            if tokens[k] != a or (n := after[k]) >= len(tokens) or tokens[n] != b:
                continue
            tokens[k], tokens[n], after[k] = self.ranks[a, b][1], -1, after[n]
            if after[k] < len(tokens):
                before[after[k]] = k
            offer(before[k])
            offer(k)
        return [t for t in tokens if t >= 0]

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces that are not in the cache."""
        raw = [p.encode("utf-8", "surrogatepass") for p in pieces]
        proposed = [self._propose(p) for p in raw]
        flat = np.array([t for ids in proposed for t in ids])
        owner = np.repeat(np.arange(len(raw)), [len(ids) for ids in proposed])
        wrong = np.zeros(len(raw), bool)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        wrong[owner[inside[~self._compatible(flat[inside], flat[inside + 1])]]] = True
        short = [k for k in np.flatnonzero(wrong) if len(raw[k]) <= SHORT_BYTES]
        for k, ids in zip(short, self._merge_together([raw[k] for k in short]), strict=True):
            proposed[k] = ids
            wrong[k] = False
        for k in np.flatnonzero(wrong):
            proposed[k] = self._merge(raw[k])
        for piece, ids in zip(pieces, proposed, strict=True):
            self.known[piece] = np.array(ids, "<u4").tobytes()

    def _split(self, text: str) -> list[str]:
        """The pieces of a text. A special token is one piece, whatever surrounds it."""
        pieces, at = [], 0
        for found in self.cut.finditer(text):
            pieces += [*PIECES.findall(text[at : found.start()]), found[0]]
            at = found.end()
        return pieces + PIECES.findall(text[at:])

    def _encode_exactly(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, piece by piece."""
        special = self.cut and self.cut.search("".join(texts))
        split = [self._split(text) if special else PIECES.findall(text) for text in texts]
        if len(self.known) > CACHE_PIECES:
            self.known = dict(self.special_ids)
        if new := set().union(*split).difference(self.known):
            self._learn(list(new))
        known = self.known.__getitem__
        return [b"".join(map(known, pieces)) for pieces in split]

    def encode_block(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers.

        A space that follows something else and precedes a visible character always starts a
        piece, so what stands between single spaces is encoded once and remembered. Texts with
        longer runs of white space are split into pieces as a whole.
        """
        split = [text.split(" ") for text in texts]
        if len(self.words) > CACHE_PIECES:
            self.words = {}
        if new := set().union(*split).difference(self.words):
            plain = [w for w in new if w and not w[0].isspace()]
            self.words |= dict.fromkeys(new) | dict(zip(plain, self._encode_exactly([" " + w for w in plain]), strict=True))
        known = self.words.__getitem__
        firsts = self._encode_exactly([words[0] for words in split])
        ids = [list(map(known, words[1:])) for words in split]
        whole = [k for k, found in enumerate(ids) if None in found]
        out = [b"" if None in found else first + b"".join(found) for first, found in zip(firsts, ids, strict=True)]
        for k, found in zip(whole, self._encode_exactly([texts[k] for k in whole]), strict=True):
            out[k] = found
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """As ``encode_block`` for any number of texts; NULL counts as empty."""
        out: list[bytes] = []
        for block in _blocks(texts):
            out += self.encode_block(block)
        return out

    def decode(self, ids: bytes) -> str:
        """The text of token ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        tokens = self.tokens.__getitem__
        return b"".join(map(tokens, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _blocks(texts: list[str | None]) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


@cache
def _encoder(definition: str) -> BytePairEncoder:
    return BytePairEncoder(definition)


def encode(documents: DataFrame, tokenizer_file: str, text: str = "text", name: str = "token_ids") -> DataFrame:
    """``documents`` and the token ids of each whole text, as packed little-endian uint32.

    ``tokenizer_file`` is a byte-level BPE definition that the Spark driver can read. Special
    tokens in a text get their own ids and none are added. A NULL text counts as empty.
    """
    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series(_encoder(definition.value).encode(texts.tolist()), dtype=object)

    # Spark repeats a deterministic function for every later use of its result.
    return documents.withColumn(name, ids.asNondeterministic()(F.col(text)))


def decode(encoded: DataFrame, tokenizer_file: str, ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``encoded`` and the text that its packed token ids stand for."""
    definition = encoded.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    @F.pandas_udf("string")
    def texts(packed: pd.Series) -> pd.Series:
        return packed.map(_encoder(definition.value).decode)

    return encoded.withColumn(name, texts(F.col(ids)))


def round_trip(documents: DataFrame, tokenizer_file: str, text: str = "text", name: str = "tokens") -> DataFrame:
    """``documents`` with a struct column ``name``: ``token_ids`` as ``encode`` gives them, and ``decoded``.

    Both steps share one Python process and one copy of the vocabulary in each task.
    """
    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    @F.pandas_udf("token_ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        encoder = _encoder(definition.value)
        ids = encoder.encode(texts.tolist())
        return pd.DataFrame({"token_ids": pd.Series(ids, dtype=object), "decoded": pd.Series(map(encoder.decode, ids), dtype=object)})

    return documents.withColumn(name, both.asNondeterministic()(F.col(text)))
