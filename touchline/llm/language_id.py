"""Language identification with character language models.

One interpolated Kneser-Ney model per language predicts each letter from the ones before
it. The n-grams of a few languages share one sorted array of hashes per length, with a column
of log probabilities for each language, so a whole batch of texts is scored by binary
search. More languages take more such tables, so memory grows with their number and not
with its square. A text belongs to the language with the lowest cross-entropy per character. It is
rejected if that is nearer to what the language's letters give in random order than to what
its known texts give.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.sampling import bounded_sample

UNKNOWN = "und"
ORDER = 4
DISCOUNT = 0.75
# Bounds of the sample that the models are fitted on: texts per language, and characters of
# the whole sample, which are shared among all languages.
TEXTS_PER_LANGUAGE = 1000
FIT_CHARS = 16_000_000
LANGUAGES_PER_TABLE = 8
# Texts are counted and scored in blocks of about this many characters.
BLOCK_CHARS = 1_000_000
SPACE = 32
MIX = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)], dtype=bool)


def _normalised(text: str | None) -> np.ndarray:
    """Code points of the lower-case letters, every run of other characters as one space."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.where(_letters()[codes], codes, np.uint32(SPACE))
    blank = codes == SPACE
    return codes[~(blank & np.concatenate(([True], blank[:-1])))]


def _joined(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one array, each after ORDER - 1 spaces, and where each starts."""
    lead = np.full(ORDER - 1, SPACE, np.uint32)
    sizes = np.array([len(t) + ORDER - 1 for t in texts])
    return np.concatenate([part for t in texts for part in (lead, t)]), np.cumsum(sizes) - sizes


def _gram_hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For n from 0 to ORDER: the hash of the n characters that end at each position."""
    out = [np.zeros(len(codes), np.uint64)]
    letters = (codes.astype(np.uint64) + np.uint64(1)) * MIX
    letters ^= letters >> np.uint64(29)
    weight = np.uint64(1)
    for n in range(ORDER):
        shifted = np.concatenate([np.zeros(n, np.uint64), letters[: len(letters) - n]]) if n else letters
        with np.errstate(over="ignore"):
            out.append(out[-1] + shifted * weight)
            weight = weight * MIX
    return out


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


@dataclass
class GramTable:
    """``grams[n]`` are the sorted hashes of seen n-grams; ``log_p[n]`` has a column per language.

    ``contexts[n]`` and ``log_back[n]`` are the same for what precedes the last letter of
    an n-gram: the logarithm of the weight left for shorter n-grams.
    """

    grams: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_back: list[np.ndarray]

    def cross_entropy(self, hashes: list[np.ndarray], starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        total = np.zeros((len(hashes[0]), self.log_p[0].shape[1]), np.float32)
        left = np.arange(len(total))
        for n in range(ORDER, 0, -1):
            at, seen = _find(self.grams[n], hashes[n][left])
            total[left[seen]] += self.log_p[n][at[seen]]
            left = left[~seen]
            before = hashes[n - 1][np.maximum(left - 1, 0)]
            at, seen = _find(self.contexts[n], before)
            total[left[seen]] += self.log_back[n][at[seen]]
        total[left] += self.log_p[0][0]
        for lead in range(ORDER - 1):
            total[starts + lead] = 0
        return -np.add.reduceat(total, starts, axis=0, dtype=np.float64) / sizes[:, None]


def _cross_entropy(tables: list[GramTable], texts: list[np.ndarray]) -> np.ndarray:
    """Nats per character of each text (rows) under each language of the tables (columns)."""
    codes, starts = _joined(texts)
    hashes, sizes = _gram_hashes(codes), np.array([max(1, len(t)) for t in texts])
    return np.hstack([t.cross_entropy(hashes, starts, sizes) for t in tables])


@dataclass
class LanguageModels:
    """The tables hold the languages in their order, LANGUAGES_PER_TABLE in each.

    ``limit`` is the highest accepted cross-entropy of a long text, and ``spread`` what a text
    of one letter may have beyond it; it shrinks with the root of the length.
    """

    languages: list[str]
    tables: list[GramTable]
    limit: np.ndarray
    spread: np.ndarray

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """lang_pred, score and accepted for each text."""
        parts, block, size = [], [], 0
        for text in texts:
            block.append(_normalised(text))
            size += len(block[-1])
            if size >= BLOCK_CHARS:
                parts.append(self._predict_block(block))
                block, size = [], 0
        if block:
            parts.append(self._predict_block(block))
        if not parts:
            return pd.DataFrame({"lang_pred": pd.Series(dtype=str), "score": pd.Series(dtype=float), "accepted": pd.Series(dtype=bool)})
        return pd.concat(parts, ignore_index=True)

    def _predict_block(self, texts: list[np.ndarray]) -> pd.DataFrame:
        letters = np.array([(t != SPACE).sum() for t in texts])
        known = (letters > 0) & bool(self.languages)
        if not known.any():
            return pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0, "accepted": False})
        entropy = _cross_entropy(self.tables, texts)
        best = entropy.argmin(axis=1)
        lowest = entropy[np.arange(len(texts)), best]
        # The posterior, with the evidence of at most 100 characters.
        weight = np.minimum(letters, 100)[:, None]
        score = 1 / np.exp(-(entropy - lowest[:, None]) * weight).sum(axis=1)
        accepted = lowest <= self.limit[best] + self.spread[best] / np.sqrt(np.maximum(letters, 1))
        names = np.array(self.languages, dtype=object)[best]
        names[~known] = UNKNOWN
        return pd.DataFrame({"lang_pred": names, "score": np.where(known, score, 0.0), "accepted": known & accepted})


def _gram_table(seen: list[list[np.ndarray]], characters: int) -> GramTable:
    """The n-grams of some languages, given the texts of each."""
    width = len(seen)
    # Distinct n-grams of each language: hash, hash without its last and without its first letter, count.
    found: list[list[tuple]] = [[] for _ in range(ORDER + 1)]
    for texts in seen:
        parts: list[list[tuple]] = [[] for _ in range(ORDER + 1)]
        block_of = np.cumsum([len(t) for t in texts]) // BLOCK_CHARS
        for block in np.unique(block_of):
            codes, starts = _joined([t for t, own in zip(texts, block_of, strict=True) if own == block])
            lead = np.zeros(len(codes), bool)
            for k in range(ORDER - 1):
                lead[starts + k] = True
            hashes = _gram_hashes(codes)
            for size in range(1, ORDER + 1):
                ends = np.flatnonzero(~lead)
                grams, at, counts = np.unique(hashes[size][ends], return_index=True, return_counts=True)
                ends = ends[at]
                parts[size].append((grams, hashes[size - 1][ends - 1], hashes[size - 1][ends], counts))
        for size in range(1, ORDER + 1):
            grams, before, shorter, counts = (np.concatenate(column) for column in zip(*parts[size], strict=True))
            grams, first, group = np.unique(grams, return_index=True, return_inverse=True)
            found[size].append((grams, before[first], shorter[first], np.bincount(group, counts, len(grams))))
    grams, log_p = [np.zeros(1, np.uint64)], [np.full((1, width), -np.log(characters), np.float32)]
    contexts, log_back = [np.zeros(0, np.uint64)], [np.zeros((0, width), np.float32)]
    for size in range(1, ORDER + 1):
        hashes, first = np.unique(np.concatenate([f[0] for f in found[size]]), return_index=True)
        before = np.concatenate([f[1] for f in found[size]])[first]
        shorter = np.concatenate([f[2] for f in found[size]])[first]
        counts = np.zeros((len(hashes), width))
        for k, (own, _, _, times) in enumerate(found[size]):
            if size == ORDER:
                counts[np.searchsorted(hashes, own), k] = times
            else:  # in how many different letters' company the n-gram is seen
                longer = found[size + 1][k]
                np.add.at(counts[:, k], np.searchsorted(hashes, longer[2]), 1)
        context, group = np.unique(before, return_inverse=True)
        total, kinds = np.zeros((len(context), width)), np.zeros((len(context), width))
        np.add.at(total, group, counts)
        np.add.at(kinds, group, counts > 0)
        back = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        lower = np.exp(log_p[-1][_find(grams[-1], shorter)[0]])
        p = np.maximum(counts - DISCOUNT, 0) / np.maximum(total, 1)[group] + back[group] * lower
        grams.append(hashes)
        log_p.append(np.log(p).astype(np.float32))
        contexts.append(context)
        log_back.append(np.log(back).astype(np.float32))
    return GramTable(grams, log_p, contexts, log_back)


def fit(texts: list[str], languages: list[str]) -> LanguageModels:
    """Models of the given texts. A tenth of each language's texts sets its rejection limit."""
    by_name: dict[str, list[np.ndarray]] = {n: [] for n in sorted(set(languages))}
    for text, name in zip(texts, languages, strict=True):
        by_name[name].append(_normalised(text))
    held = [t[::10] if len(t) >= 20 else t for t in by_name.values()]
    seen = [[t for k, t in enumerate(own) if k % 10] if len(own) >= 20 else own for own in by_name.values()]
    characters = max([2, *(len(np.unique(np.concatenate(own))) for own in seen)]) + 1
    models = LanguageModels(list(by_name), [], np.zeros(len(held)), np.full(len(held), np.inf))
    for first in range(0, len(held), LANGUAGES_PER_TABLE):
        table = _gram_table(seen[first : first + LANGUAGES_PER_TABLE], characters)
        models.tables.append(table)
        for k, own in enumerate(held[first : first + LANGUAGES_PER_TABLE]):
            known = [t for t in own if len(t)]
            if known:
                mixed = [np.random.default_rng(0).permutation(t) for t in known]
                right, wrong = (_cross_entropy([table], part)[:, k] for part in (known, mixed))
                middle = np.median(right)
                models.limit[first + k] = (middle + max(middle, np.median(wrong))) / 2
                models.spread[first + k] = max(1.0, ((right - middle) * np.sqrt([len(t) for t in known])).max())
    return models


def fit_on_sample(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModels:
    """Models fitted on a bounded sample of the rows that have a text and a language.

    Every language that occurs is learned, however long its texts are. The sample has about
    TEXTS_PER_LANGUAGE texts of each, or fewer and passages of the longest if all would have
    over FIT_CHARS characters.
    """
    usable = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    usable = usable.where("lang IS NOT NULL AND text != ''")
    sample = bounded_sample(usable, "lang", "key", TEXTS_PER_LANGUAGE, FIT_CHARS).toPandas().sort_values(["key", "text"])
    return fit(sample["text"].tolist(), sample["lang"].tolist())


def identify(documents: DataFrame, models: LanguageModels, text: str = "text", name: str = "language") -> DataFrame:
    """``documents`` with a struct column ``name``: lang_pred, score (0 to 1) and accepted.

    A NULL text or one without a letter gets ``und``, score 0 and is not accepted, as does
    every text if no model could be fitted. Whole texts are read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    return documents.withColumn(name, predict(F.col(text)))
