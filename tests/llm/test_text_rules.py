"""The quality rules against a plain count, and what the compression bands reject."""

import base64
import random
import re

import pandas as pd
import pytest

from touchline.llm import rules


def _plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    repeated = {k + i for k, w in enumerate(windows) if windows.count(w) > 1 for i in range(5)}
    lines = text.split("\n")
    doubled = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:k] for k, line in enumerate(lines))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), doubled, len(repeated), failed


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 9))) for _ in range(200)] + ["é|è", "a b", "日本", "#", "x\x1cy"]
    made = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(60)]
    made += ["\n".join(rng.choices(made[:9], k=4)) for _ in range(20)]
    return [*made, "one two three four five one two three four five", "a " * 14, "a\t\n\n \r\nb\na", "", None, " \n \n", made[0], "w " * 50000]


def test_counts_equal_a_plain_version(spark, texts, monkeypatch):
    monkeypatch.setattr(rules, "BLOCK_BYTES", 3000)
    texts = texts[:-1]
    rows = spark.createDataFrame(list(enumerate(texts)), "rules long, text string")  # the name is taken
    got = rules.apply_rules(rows, name="found").collect()
    assert len(got) == len(texts)
    for r in got:
        f = r.found
        assert (f.n_words, f.word_chars, f.n_symbols, f.n_dup_lines, f.n_repeat_words, f.base_failed) == _plain(texts[r.rules])
        assert not (f.kept and f.base_failed)
    assert rules.apply_rules(rows.limit(0)).count() == 0


def test_bands_keep_prose_and_reject_junk(spark):
    rng = random.Random(8)
    letters, weights = "etaoinshrdlucmfwypvbgk", [12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3, 3, 2, 2, 2, 2, 2, 1, 1, 1, 1]
    words = ["".join(rng.choices(letters, weights, k=rng.choice([2, 3, 4, 5, 7, 9]))) for _ in range(3000)]
    often = [1 / (k + 1) for k in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, often, k=n))
    encoded = lambda n: " ".join(base64.b64encode(rng.randbytes(45)).decode() for _ in range(n))
    good = [prose(n) for n in (12, 60, 300, 2000, 20000)]
    # Runs of one phrase whose passages differ by a counter, so that only compression tells.
    bad = [" ".join(f"buy{k} now" for k in range(n)) for n in (400, 9000)] + [encoded(n) for n in (20, 90, 2000)]
    bad += [prose(1000) + " " + encoded(400)]  # a third of the chunks
    rows = spark.createDataFrame([(t,) for t in good + bad], "text string")
    got = [r.rules for r in rules.apply_rules(rows).collect()]
    assert [r.kept for r in got] == [True] * len(good) + [False] * len(bad), [(r.ratio, r.bad_chunks) for r in got]
    assert not any(r.base_failed for r in got)


def test_a_very_long_text(texts):
    found = rules.measure(pd.Series(texts[-1:]))
    assert found["n_repeat_words"][0] == 50000 and not found["in_band"][0]
