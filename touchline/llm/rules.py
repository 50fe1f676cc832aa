"""Rules that reject texts no model should learn from.

Some rules count: too few words, or too many words in passages that the text repeats. The
others compress. Repetitive text compresses far better than prose, and encoded or random text
far worse. How well prose compresses depends on its length, so each length has its own band of
allowed ratios. The whole text is judged, and each chunk of CHUNK bytes too, so that a long
text can't hide pages of junk among good ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 10
# Words in a row that make a passage, and the largest share of words in repeated ones, in percent.
PASSAGE_WORDS = 5
MAX_REPEATED_PERCENT = 20
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"

LEVEL = 3
# (texts below so many bytes, smallest and largest ratio of compressed to plain bytes). Prose of
# European languages lies well inside; base64 is above the upper limits, a repeated sentence
# below the lower ones. Under 512 bytes, prose and random letters look alike.
BANDS = [
    (256, 0.35, np.inf),
    (512, 0.30, np.inf),
    (1024, 0.28, 0.84),
    (4096, 0.22, 0.74),
    (16384, 0.16, 0.70),
    (np.inf, 0.12, 0.68),
]
CHUNK = 4096
# A text is rejected if more than this share of its chunks is out of band.
MAX_BAD_CHUNKS = 0.2

# Texts of about so many bytes are counted together.
BLOCK_BYTES = 4_000_000


def out_of_band(plain: int, compressed: int) -> bool:
    """Whether a text of ``plain`` bytes compresses too well or too badly for its length."""
    _, low, high = next(band for band in BANDS if plain < band[0])
    return not low <= compressed / plain <= high


def compression_verdict(raw: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, int, bool]:
    """The ratio of the whole text, its chunks out of band, and whether the text passes.

    Only whole chunks are judged, in texts of at least two. An empty text has the ratio 1 and passes.
    """
    if not raw:
        return 1.0, 0, True
    size = len(compressor.compress(raw))
    chunks = len(raw) // CHUNK if len(raw) >= 2 * CHUNK else 0
    parts = (raw[k * CHUNK : (k + 1) * CHUNK] for k in range(chunks))
    bad = sum(out_of_band(CHUNK, len(compressor.compress(part))) for part in parts)
    return size / len(raw), bad, not out_of_band(len(raw), size) and bad <= MAX_BAD_CHUNKS * chunks


def repeated_words(texts: Sequence[list[bytes]]) -> np.ndarray:
    """For each list of words, how many stand in a passage of PASSAGE_WORDS that the list repeats."""
    sizes = np.array([len(words) for words in texts], np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    if len(text) < PASSAGE_WORDS:
        return np.zeros(len(texts), np.int64)
    word, known = pd.factorize(np.array([w for words in texts for w in words], dtype=object))
    # Numbers for passages of one word more each time; equal numbers mean equal passages.
    passage = word
    for n in range(1, PASSAGE_WORDS):
        passage = pd.factorize(passage[:-1] * len(known) + word[n:])[0]
    inside = np.flatnonzero(text[: len(passage)] == text[PASSAGE_WORDS - 1 :])
    key = text[inside] * len(text) + passage[inside]
    again = inside[pd.Series(key).duplicated(keep=False).to_numpy()]
    change = np.zeros(len(text) + 1, np.int64)
    np.add.at(change, again, 1)
    np.add.at(change, again + PASSAGE_WORDS, -1)
    return np.bincount(text[np.cumsum(change[:-1]) > 0], minlength=len(texts))


def repeated_lines(raw: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in raw.split(b"\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def _blocks(texts: pd.Series) -> Iterator[list[bytes]]:
    block, size = [], 0
    for text in texts:
        block.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(block[-1])
        if size >= BLOCK_BYTES:
            yield block
            block, size = [], 0
    yield block


def measure(texts: pd.Series) -> pd.DataFrame:
    """The counts and the compression verdict of each text; None counts as empty."""
    compressor, out = zstandard.ZstdCompressor(level=LEVEL), []
    for block in _blocks(texts):
        # Splitting bytes takes exactly the six ASCII spaces.
        words = [raw.split() for raw in block]
        for raw, own, repeated in zip(block, words, repeated_words(words).tolist(), strict=True):
            # Bytes that don't continue a character.
            chars = int(np.count_nonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80))
            spaces = len(raw) - len(raw.translate(None, SPACES))
            symbols = len(raw) - len(raw.translate(None, SYMBOLS))
            out.append((len(own), chars - spaces, symbols, repeated_lines(raw), repeated, *compression_verdict(raw, compressor)))
    return pd.DataFrame(out, columns=[name for name, _ in _FIELDS])


_FIELDS = [
    ("n_words", "long"),
    ("word_chars", "long"),
    ("n_symbols", "long"),
    ("n_dup_lines", "long"),
    ("n_repeat_words", "long"),
    ("ratio", "double"),
    ("bad_chunks", "long"),
    ("in_band", "boolean"),
]


def apply_rules(documents: DataFrame, text: str = "text", name: str = "rules") -> DataFrame:
    """``documents`` with a struct column ``name``: what was measured, ``base_failed`` and ``kept``.

    Words are what ASCII white space separates. ``n_dup_lines`` counts lines with a word that
    equal an earlier line, ``n_repeat_words`` words in passages that occur twice or more in the
    text. ``base_failed`` marks texts with too few words or too many repeated ones; ``kept``
    also needs a compression ratio within the band. NULL counts as an empty text and fails.
    """
    found = F.pandas_udf(measure, ", ".join(f"{column} {kind}" for column, kind in _FIELDS))(F.col(text))
    failed = (F.col("_m.n_words") < MIN_WORDS) | (100 * F.col("_m.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("_m.n_words"))
    columns = [F.col(f"_m.{column}") for column, _ in _FIELDS]
    rules = F.struct(*columns, failed.alias("base_failed"), (~failed & F.col("_m.in_band")).alias("kept"))
    return documents.select(F.struct("*").alias("_row"), found.alias("_m")).select("_row.*", rules.alias(name))
