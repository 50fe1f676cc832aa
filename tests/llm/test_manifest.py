"""The manifest against a hash tree built level by level, and witnesses of changed rows."""

import hashlib
import random

import pytest

from touchline.llm import manifest

H = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    """All levels of the tree above ``nodes``, by the plain rule."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([H(*below[k : k + 2]) for k in range(0, len(below), 2)])
    return levels


def _siblings(levels, place):
    found = []
    for level in levels[:-1]:
        found += level[place ^ 1 : (place ^ 1) + 1]
        place //= 2
    return found


@pytest.mark.parametrize("levels", [12, 2])  # the second cuts the trees into many small blocks
def test_equals_a_tree_built_level_by_level(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    rng = random.Random(1)
    rows = [(k, rng.choice(["en", "en", "en", "é", "a=", None]), rng.choice([None, "", "text", "ü"])) for k in range(150)]
    rows += [(7, "en", "again"), (7, "en", "again"), (None, "en", "x"), (1, "alone", None), (2, "", "y")]
    rng.shuffle(rows)
    schema = "doc_id long, root string, text string"  # a clashing name
    table = spark.createDataFrame(rows, schema).withColumnRenamed("root", "lang").withColumn("sides", manifest.F.lit(1))
    table = table.withColumn("leaf", manifest.row_digest(table["doc_id"], table["text"]))
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for doc, lang, text in rows:
        trees.setdefault(lang, []).append((doc is not None, doc or 0, H(part(doc), part(text))))
    trees = {lang: _levels([leaf for *_, leaf in sorted(trees[lang])]) for lang in trees}
    names = sorted(trees, key=lambda v: (v is not None, (v or "").encode()))
    top = _levels([trees[lang][-1][0] for lang in names])
    expected = []
    for place, lang in enumerate(names):
        for k, leaf in enumerate(trees[lang][0]):
            witness = _siblings(trees[lang], k) + _siblings(top, place)
            expected.append((lang or "", leaf, trees[lang][-1][0], top[-1][0], "".join(witness)))
    got = manifest.with_witnesses(table, "leaf", "doc_id", "lang")
    got = got.withColumn("folded", manifest.folded_root("leaf", "sides", "siblings")).collect()
    found = [(r.lang or "", *(bytes(v).hex() for v in (r.leaf, r.subroot, r.root, r.siblings))) for r in got]
    assert sorted(found) == sorted(expected)
    assert all(r.folded == r.root for r in got)
    r = next(r for r in got if r.siblings)
    assert manifest.fold(hashlib.sha256(b"changed").digest(), r.sides, bytes(r.siblings)) != bytes(r.root)


def test_a_single_row_and_none(spark):
    table = spark.createDataFrame([(1, "en", b"1" * 32)], "id long, lang string, digest binary")
    only = manifest.with_witnesses(table, "digest", "id", "lang").first()
    assert only.root == only.subroot == only.digest and only.sides == "" and only.siblings == b""
    assert manifest.with_witnesses(table.limit(0), "digest", "id", "lang").count() == 0
