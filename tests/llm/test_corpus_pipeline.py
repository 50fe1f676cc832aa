"""The corpus pipeline: each stage with odd rows, and all of them in a row."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
# Columns that stages also use as names of their own.
EXTRA = "row string, key string, fingerprint string, found string, language string, digest string, kept string"
STAGES = dict(corpus_pipeline.STAGES)


def _texts():
    rng = random.Random(1)
    kinds = {"aa": ["the", "shel", "thon", "ing", "ra"], "bb": ["ñon", "quer", "osa", "ciu", "ti"]}
    text = lambda lang: " ".join("".join(rng.choices(kinds[lang], k=2)) for _ in range(80))
    return [(lang, text(lang)) for lang in ["aa", "bb"] * 60]


@pytest.fixture(scope="module")
def documents(spark):
    texts = _texts()
    rows = [(k, text, lang) for k, (lang, text) in enumerate(texts)]
    rows += [(200, texts[0][1].upper(), "aa"), (201, texts[1][1], None), (202, texts[2][1] + " zed", "aa"), rows[5], rows[5]]
    # Personal data made up for the test.
    rows += [(300, texts[7][1] + " write to ann@mail.example or call +1 (988) 555-2485 " + texts[9][1], "bb")]
    rows += [(400, None, "aa"), (401, "", None), (None, texts[11][1] + " quer osa", "bb"), (402, " \n", "bb"), (403, texts[13][1] * 200, "bb")]
    rows = [(i, t, lang, None, None if t is None else len(t), *"abcdefg") for i, t, lang in rows]
    return spark.createDataFrame(rows, f"{SCHEMA}, {EXTRA}").cache()


@pytest.mark.parametrize("name", STAGES)
def test_an_empty_table_stays_empty(spark, documents, name):
    assert STAGES[name](spark, documents.limit(0), "").count() == 0


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_a_stage_returns_rows_with_the_given_columns(spark, documents, name):
    left = STAGES[name](spark, documents, "")
    assert left.schema.names == documents.columns and [f.dataType for f in left.schema] == [f.dataType for f in documents.schema]
    got, given = Counter(map(tuple, left.collect())), Counter(map(tuple, documents.collect()))
    if name != "personal data":
        assert not got - given
    else:
        changed = got - given
        assert got.total() == given.total() and [r[0] for r in changed] == [300]
        (row,) = changed
        assert "<EMAIL>" in row[1] and "<PHONE>" in row[1] and "ann@" not in row[1] and row[4] == len(row[1])


def test_languages_keep_clean_documents(spark, documents):
    left = {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, documents, "").collect()}
    assert left >= {*range(120), 200, 201, 300, 403} and not left & {400, 401, 402}


def test_one_of_each_group_of_copies_stays(spark, documents):
    exact = corpus_pipeline.drop_exact_copies(spark, documents, "")
    texts = [(r.text or "").lower() for r in exact.collect()]
    assert len(texts) == len(set(texts)) == len({(r.text or "").lower() for r in documents.collect()})
    assert {200, 201} <= {r.doc_id for r in exact.collect()} and exact.where("doc_id IN (0, 1)").count() == 0


def test_the_whole_pipeline(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    parts = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.offsets, [*r.offsets[1:], len(r.tokens)], strict=True):
            parts.setdefault(doc, []).append((start, bytes(r.tokens[a:b])))
    texts = {doc: b"".join(raw for _, raw in sorted(own)).decode() for doc, own in parts.items()}
    given = {r.doc_id: r.text for r in documents.collect()}
    assert "<EMAIL>" in texts.pop(300)
    assert all(texts[doc] == given[doc] for doc in texts)
    assert not {0, 1, 400, 401, 402} & set(texts) and {200, 201, 403, *range(6, 120)} - set(texts) <= {7, 9, 11, 13}
