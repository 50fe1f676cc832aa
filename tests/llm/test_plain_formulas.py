"""Letter models and fingerprints against their definitions, written out plainly."""

from __future__ import annotations

import math
import random
from collections import Counter

import xxhash

from touchline.llm import language_id, simhash
from touchline.llm.language_id import DISCOUNT, ORDER


def _kneser_ney(texts: list[str], characters: int):
    """The probability of a letter after those before it, from counts of whole strings."""
    lead = " " * (ORDER - 1)
    ends = [(lead + t, k) for t in texts for k in range(ORDER, len(lead + t) + 1)]
    counts = {ORDER: Counter(t[k - ORDER : k] for t, k in ends)}
    for n in range(ORDER - 1, 0, -1):  # in how many different letters' company a shorter string is seen
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])

    def probability(gram: str) -> float:
        if not gram:
            return 1 / characters
        seen = {g: c for g, c in counts[len(gram)].items() if g[:-1] == gram[:-1]}
        if not seen:
            return probability(gram[1:])
        total = sum(seen.values())
        return max(seen.get(gram, 0) - DISCOUNT, 0) / total + DISCOUNT * len(seen) / total * probability(gram[1:])

    return probability


def test_letter_models_equal_the_formula():
    rng = random.Random(5)
    draw = lambda letters: "".join(rng.choices(letters + " ", k=rng.randint(5, 60)))
    # Fewer than 20 texts of a language, so that none is held back to set its limit.
    seen = {"aa": [draw("abc") for _ in range(12)], "bb": [draw("bcdé") for _ in range(15)]}
    plain = lambda t: "".join(map(chr, language_id._normalised(t)))
    models = language_id.fit([t for own in seen.values() for t in own], [lang for lang, own in seen.items() for _ in own])
    characters = max(len(set("".join(map(plain, own)))) for own in seen.values()) + 1
    tests = [draw("abcdé") for _ in range(20)] + ["x", "ab"]
    entropy = language_id._cross_entropy(models.tables, [language_id._normalised(t) for t in tests])
    for column, own in enumerate(seen.values()):
        probability = _kneser_ney([plain(t) for t in own], characters)
        for row, text in enumerate(map(plain, tests)):
            padded = " " * (ORDER - 1) + text
            logs = [math.log(probability(padded[k - ORDER : k])) for k in range(ORDER, len(padded) + 1)]
            assert math.isclose(entropy[row, column], -sum(logs) / max(1, len(text)), rel_tol=1e-4)


def test_fingerprints_equal_the_definition():
    rng = random.Random(6)
    words = ["Aa", "b", "É", "x y", "z" * 40]
    texts = ["".join(w + rng.choice([" ", "\n", "\t ", "\x0b"]) for w in rng.choices(words, k=rng.randint(0, 12))) for _ in range(300)]
    for text in texts:
        lower = "".join(c.lower() if c.isascii() else c for c in text)
        own = [w for w in lower.replace("\n", " ").replace("\t", " ").replace("\x0b", " ").split(" ") if w]
        shingles = [" ".join(own[k : k + 3]) for k in range(max(1, len(own) - 2))] if own else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 3) == expected
