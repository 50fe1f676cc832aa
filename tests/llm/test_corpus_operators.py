"""The corpus operators against brute force, on small tables with odd rows."""

import gzip
import hashlib
import io
import os
import random
import re
import string

import numpy as np
import pytest

from touchline.llm import bpe, exact_dedup, jobs, language_id, nearest, packing, passages, pii, quality, sampling, simhash, warc

SCHEMA = "doc_id long, text string, row string, text_sha256 string"


@pytest.fixture(scope="module")
def words():
    rng = random.Random(4)
    return ["".join(rng.choices("etaoinshr", k=rng.randint(1, 9))) for _ in range(300)]


@pytest.fixture(scope="module")
def texts(words):
    rng = random.Random(5)
    base = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(80)]
    near = [t.replace(t.split()[0], "Zed", 1) for t in base[:20]]
    shared = "the same passage of well over fifty bytes stands in many of these texts. "
    return [*base, *base[:15], *(t.upper() for t in base[:5]), *near, *(t[:40] + shared + t[40:] for t in base[20:50]),
            None, None, "", " \n", "é" * 60, "é" * 60, "x" * 200, "long " * 30000]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Ids in another order than the rows, one id twice, no id twice, and columns with clashing names."""
    ids = [(7 * k) % len(texts) for k in range(len(texts))]
    ids[3], ids[9], ids[12] = ids[2], None, None
    rows = [(i, t, "r", "s") for i, t in zip(ids, texts, strict=True)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA).cache()


def _empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text):
    return (text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def test_exact_copies(spark, documents):
    rows = documents.collect()
    got = exact_dedup.mark_copies(documents).collect()
    groups = {}
    for r in rows:
        groups.setdefault(hashlib.sha256(_lower(r.text).encode()).hexdigest(), []).append(r.doc_id)
    assert len(got) == len(rows)
    for r in got:
        group = groups[r.text_sha256]
        assert r.group_size == len(group)
        assert r.keep_id == max((i for i in group if i is not None), default=None)
    assert sum(r.kept for r in got) == len(groups)
    kept = exact_dedup.drop_copies(documents)
    assert kept.columns == documents.columns and kept.count() == len(groups)
    assert exact_dedup.drop_copies(_empty(spark)).count() == 0


def test_a_full_filter_loses_no_copy(documents):
    keyed = documents.select(exact_dedup.text_key(documents["text"]).alias("k"))
    marked = keyed.withColumn("s", exact_dedup.possibly_repeated(keyed, "k", max_slots=64))
    repeated = keyed.groupBy("k").count().where("count > 1").select("k")
    assert marked.join(repeated, "k").where("NOT s").count() == 0


def test_close_pairs_are_all_found():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 2**63, 400, dtype=np.uint64)
    x = np.unique(np.concatenate([x, x ^ (np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64)), x[:50] ^ np.uint64(7)]))
    y = np.unique(np.concatenate([x[::3] ^ np.uint64(2**40 + 1), rng.integers(0, 2**63, 100, dtype=np.uint64)]))
    apart = lambda a, b: np.bitwise_count(a[:, None] ^ b[None, :])
    for k in (0, 2, 3):
        pairs = {(int(a), int(b)) for i, j in simhash.close_pairs(x, None, k) for a, b in zip(i, j, strict=True)}
        assert pairs == {tuple(p) for p in np.argwhere(np.triu(apart(x, x) <= k, 1)).tolist()}
        pairs = {(int(a), int(b)) for i, j in simhash.close_pairs(x, y, k) for a, b in zip(i, j, strict=True)}
        assert pairs == {tuple(p) for p in np.argwhere(apart(x, y) <= k).tolist()}


def test_near_copies(spark, documents, monkeypatch):
    monkeypatch.setattr(simhash, "NODE_SIZE", 4)  # several blocks in a trie node
    prints = simhash.with_fingerprints(documents.selectExpr("doc_id id", "text"), 3)
    got = simhash.near_duplicates(prints, 2).collect()
    ids = [(r.id, r.fingerprint & (2**64 - 1)) for r in got]
    label = {f: f for _, f in ids}
    for _ in label:
        for a in label:
            for b in label:
                if (a ^ b).bit_count() <= 2:
                    label[a] = label[b] = min(label[a], label[b])
    smallest = {}
    for i, f in ids:
        smallest[label[f]] = min((v for v in (smallest.get(label[f]), i) if v is not None), default=None)
    assert all(r.component_id == smallest[label[r.fingerprint & (2**64 - 1)]] for r in got)
    assert simhash.fingerprint(None, 3) == simhash.fingerprint(" \n", 3) == 0
    kept = simhash.drop_near_copies(documents)
    assert kept.columns == documents.columns and kept.count() == len(set(label.values()))
    assert simhash.drop_near_copies(_empty(spark)).count() == 0


def test_repeated_passages(spark, documents, monkeypatch):
    expected, first = {}, {}
    rows = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    for i, raw in rows:
        for k in range(len(raw) - 49 if i is not None else 0):
            first[raw[k : k + 50]] = min(i, first.get(raw[k : k + 50], i))
    for i, raw in rows:
        gone = bytearray(len(raw))
        for k in range(len(raw) - 49 if i is not None else 0):
            if first[raw[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        runs = len(re.findall(b"\1+", bytes(gone)))
        expected.setdefault(i, []).append((len(raw), sum(gone), runs, bytes(c for c, g in zip(raw, gone, strict=True) if not g)))
    for hot in (5000, 3):  # the second deals most passages out window by window
        monkeypatch.setattr(passages, "HOT_ANCHOR", hot)
        got = {}
        for r in passages.remove_repeated_passages(documents).collect():
            got.setdefault(r.doc_id, []).append((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)))
        assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}
    assert passages.remove_repeated_passages(_empty(spark)).count() == 0


def test_merged_transforms_of_many_shards():
    rng = random.Random(2)
    strings = ["".join(rng.choices("ab", k=rng.randint(50, 90))).encode() for _ in range(60)]
    strings += [s[5:60] + b"\0c" for s in strings if len(s) > 60]
    owners = np.array(rng.sample(range(1000), len(strings)))
    first = {}
    for s, owner in zip(strings, owners.tolist(), strict=True):
        for k in range(len(s) - 49):
            first[s[k : k + 50]] = min(owner, first.get(s[k : k + 50], owner))
    for size in (100, 10**6):
        found = passages.earliest_owners(strings, owners, size)
        assert [f.tolist() for f in found] == [[first[s[k : k + 50]] for k in range(len(s) - 49)] for s in strings]


def test_tokens_equal_the_tokenizers_library(spark, documents):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = Tokenizer.from_file(path)
    odd = ["a  b   c\n \nd", "<|endoftext|> x<|endoftext|>", "it's 12٣ ½ naïve😀  x", "\x1c\x85 \t", "z" * 300, " "]
    rows = [(k, t) for k, t in enumerate([*odd, *(r.text for r in documents.collect())])]
    texts = spark.createDataFrame([*rows, (-1, None)], "doc_id long, text string")
    encoded = bpe.encode(texts, path)
    for r in bpe.decode(encoded, path).collect():
        ids = known.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == (r.text or "")
    both = bpe.round_trip(texts, path).select("doc_id", "text", "tokens.*")
    by_id = lambda rows: sorted(map(tuple, rows.collect()), key=lambda r: r[0])
    assert by_id(both) == by_id(bpe.decode(encoded, path))


def test_languages_and_rejection(spark):
    rng = random.Random(3)
    kinds = {"aa": ["the", "shel", "thon", "ing"], "bb": ["ñon", "quer", "osa", "ciu"]}
    text = lambda lang: " ".join("".join(rng.choices(kinds[lang], k=2)) for _ in range(60))
    rows = [(k, text(lang), lang) for k, lang in enumerate(["aa", "bb"] * 100)]
    models = language_id.fit_on_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    noise = " ".join("".join(rng.choices("qzxwvkjyp", k=6)) for _ in range(60))
    tests = spark.createDataFrame([(text("aa"),), (text("bb").upper(),), (noise,), ("12 - 3",), (None,), ("",)], "text string")
    got = [r.language for r in language_id.identify(tests, models).collect()]
    assert [g.lang_pred for g in got[:2]] == ["aa", "bb"] and all(g.accepted for g in got[:2])
    assert not got[2].accepted
    assert [(g.lang_pred, g.score, g.accepted) for g in got[3:]] == [("und", 0.0, False)] * 3
    nothing = language_id.fit_on_sample(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert language_id.identify(tests, nothing).where("language.lang_pred = 'und'").count() == 6


def test_every_language_is_learned(spark):
    rng = random.Random(11)
    kinds = {f"l{k:02d}": ["".join(rng.choices(string.ascii_lowercase, k=3)) for _ in range(6)] for k in range(70)}
    text = lambda lang: " ".join("".join(rng.choices(kinds[lang], k=2)) for _ in range(60))
    rows = [(k, text(lang), lang) for k, lang in enumerate(list(kinds) * 20)]
    models = language_id.fit_on_sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert models.languages == list(kinds)
    found = models.predict([text(lang) for lang in kinds])
    assert found["lang_pred"].tolist() == list(kinds) and found["accepted"].all()


def test_a_language_of_long_texts_is_learned(spark, monkeypatch):
    rng = random.Random(12)
    kinds = {"aa": ["the", "shel", "thon", "ing"], "bb": ["ñon", "quer", "osa", "ciu"]}
    text = lambda lang: " ".join("".join(rng.choices(kinds[lang], k=2)) for _ in range(4000 if lang == "bb" else 60))
    rows = spark.createDataFrame([(k, text(lang), lang) for k, lang in enumerate(["aa", "bb"] * 40)], "doc_id long, text string, lang string")
    for chars in (language_id.FIT_CHARS, 200_000):  # the second leaves room for passages only
        monkeypatch.setattr(language_id, "FIT_CHARS", chars)
        found = language_id.fit_on_sample(rows).predict([text("aa"), text("bb")])
        assert found["lang_pred"].tolist() == ["aa", "bb"] and found["accepted"].all()
    passages_only = sampling.bounded_sample(rows, "lang", "doc_id", 1000, 200_000).selectExpr("sum(char_length(text))", "count(*)").first()
    assert passages_only[0] <= 200_000 and passages_only[1] == 80


def test_a_group_of_any_size_is_sampled(spark):
    rows = spark.range(6_000_000).selectExpr("id key", "if(id < 20, 'small', 'large') kind", "'x' text")
    sizes = {r["kind"]: r["count"] for r in sampling.bounded_sample(rows, "kind", "key", 5).groupBy("kind").count().collect()}
    assert 0 < sizes["large"] <= 10 and 0 < sizes["small"] <= 10


def test_quality_ranks_held_out_texts(spark, words):
    rng = random.Random(6)
    good = lambda: " ".join(rng.choices(words, k=80)) + "."
    bad = lambda: rng.choice([" ".join(rng.choices(words, k=40)).upper().replace(" ", "!! "), "spam " * 50, " | ".join(rng.choices(words, k=40))])
    rows = [(k, good() if k % 4 else bad(), int(k % 4 > 0)) for k in range(400)]
    ranker = quality.fit_on_sample(quality.with_features(spark.createDataFrame(rows, "doc_id long, text string, quality int")))
    held = [(good(), 1) for _ in range(50)] + [(bad(), 0) for _ in range(50)]
    scored = quality.with_features(spark.createDataFrame([*held, (None, 2), ("", 2)], "text string, label int"))
    scored = scored.withColumn("score", ranker.score(scored["features"])).collect()
    assert all((r.score >= quality.CUT) == r.label for r in scored[:100])
    assert all(0 <= r.score <= 1 for r in scored)


def test_quality_threshold_covers_all_labelled_texts(spark, words, monkeypatch):
    monkeypatch.setattr(quality, "TEXTS_PER_LABEL", 50)
    rng = random.Random(13)
    rows = []
    for k in range(2000):
        loud = rng.random()
        text = " ".join(w.upper() if rng.random() < loud else w for w in rng.choices(words, k=80))
        rows.append((k, text, int(loud + rng.gauss(0, 0.3) < 0.6)))
    labelled = quality.with_features(spark.createDataFrame(rows, "doc_id long, text string, quality int")).cache()
    scored = labelled.withColumn("score", quality.fit_on_sample(labelled).score(labelled["features"]))
    assert scored.where(scored["score"] < quality.CUT).count() == sum(label == 0 for *_, label in rows)


def test_pairwise_fit_finds_the_lowest_loss():
    rng = np.random.default_rng(3)
    labels = (rng.random(500) < 0.6).astype(int)
    rows = rng.normal(size=(500, len(quality.features("")))) + 0.4 * labels[:, None] * np.arange(10) / 10
    ranker = quality.fit(rows, labels)
    x = (rows - ranker.centre) / ranker.scale
    gap = (x[labels == 1][:, None] - x[labels == 0][None]).reshape(-1, x.shape[1])  # every pair
    weights = np.zeros(x.shape[1])
    for _ in range(1500):
        weights += gap.T @ (1 / (1 + np.exp(gap @ weights))) / len(gap) - quality.RIDGE * weights
    assert np.abs(ranker.weights - weights).max() < 0.05 * np.abs(weights).max()


def test_long_texts_alone_are_enough_to_learn_from(spark, words, monkeypatch):
    rng = random.Random(21)
    filler = lambda n: " ".join(rng.choices(words, k=n))
    good = [filler(12_000) + "." for _ in range(12)]
    bad = [filler(12_000).upper() for _ in range(12)]
    labelled = quality.with_features(spark.createDataFrame([(t, int(t in good)) for t in good + bad], "text string, quality int"))
    ranker = quality.fit_on_sample(labelled)
    scored = labelled.withColumn("score", ranker.score(labelled["features"])).collect()
    assert all((r.score >= quality.CUT) == r.quality for r in scored)
    # Phone numbers are made up for the test.
    monkeypatch.setattr(pii, "FIT_CHARS", 1_000_000)
    calls = lambda k: " ".join(f"call +1 (988) 555-{k:02d}{n:02d}, yes +1 (988) 555-{k:02d}{n:02d}, see item {n} {filler(30)}" for n in range(60))
    long_texts = spark.createDataFrame([(k, calls(k) + filler(9_000)) for k in range(40)], "doc_id long, text string")
    assert long_texts.selectExpr("min(char_length(text))").first()[0] > 50_000
    model = pii.fit_on_sample(long_texts)
    assert ("phone", 28, 40) in model.spans(["call +1 (988) 555-2485, yes 988-555-2485"])[0][1]


def test_personal_data(spark):
    # Addresses, numbers and names are made up for the test.
    plain = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(7)
    parts = [*"a@.1 2-+()_%5é0", "255", "@b.c", "1.2.3", "4111 1111 1111 1111"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 30)))
        found = pii.pattern_spans(text)
        for kind, pattern in plain.items():
            spans = [m.span() for m in re.finditer(pattern, text)]
            if kind == "ip":
                spans = [s for s in spans if all(int(p) <= 255 for p in text[slice(*s)].split("."))]
            if kind == "phone":
                spans = [s for s in spans if 8 <= sum(c.isdigit() for c in text[slice(*s)]) <= 15]
            assert [s[1:] for s in found if s[0] == kind] == spans
    assert ("card", 3, 22) in pii.pattern_spans("no 4111 1111 1111 1111.")
    assert not pii.pattern_spans("no 4111 1111 1111 1112.")
    many = [f"call +1 (988) 555-{k:04d}, yes +1 (988) 555-{k:04d}, or write u{k}@mail.example or see item {k}" for k in range(300)]
    model = pii.fit(many)
    rows = spark.createDataFrame([("call +1 (988) 555-2485, item 12",), (None,), ("",)], "text string")
    assert [r.text for r in pii.redact_documents(rows, model).collect()] == ["call <PHONE>, item 12", None, ""]
    # A mention elsewhere in the text makes the same label likelier.
    phone = []
    for text in ("call +1 (988) 555-2485 or not, then 555-2485", "call +1 (988) 555-1111 or not, then 555-2485"):
        graph = pii.token_graph([text], [pii.pattern_spans(text)])
        phone.append(model.marginals(graph)[-1, pii.LABELS.index("phone")])
    assert phone[0] > 0.99 > phone[1]


@pytest.mark.parametrize("token_bytes", [1, 4])
def test_packed_sequences_hold_all_documents(spark, token_bytes):
    rng = random.Random(8)
    held = [(k, rng.randbytes(token_bytes * rng.choice([0, 1, 7, 100, 500, 2500]))) for k in range(400)]
    held += [(500, None), (None, b"\1" * 40), (2**60 + 1, b"\2" * 8)]
    documents = spark.createDataFrame(held, "tokens long, text binary")  # the name is taken
    rows = packing.pack_documents(documents, "text", "tokens", token_bytes, capacities=(256, 1024)).collect()
    parts, total = {}, 0
    for r in rows:
        length = len(r.tokens) // token_bytes
        assert length <= r.capacity and (r.capacity == 256 or length > 256)
        assert r.offsets[0] == 0 and r.offsets == sorted(set(r.offsets))
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.offsets, [*r.offsets[1:], length], strict=True):
            parts.setdefault(doc, []).append((start, bytes(r.tokens[a * token_bytes : b * token_bytes])))
        total += r.capacity
    assert len({r.sequence_id for r in rows}) == len(rows)
    assert {doc: b"".join(raw for _, raw in sorted(own)) for doc, own in parts.items()} == {doc: bytes(raw) for doc, raw in held if raw}
    assert total < 1.05 * sum(len(raw or b"") // token_bytes for _, raw in held)
    assert packing.pack_documents(documents.limit(0), "text", "tokens").count() == 0


def test_largest_inner_products(spark):
    rng = np.random.default_rng(9)
    vectors = np.round(rng.normal(size=(400, 8)), 2)
    vectors[50:90] = vectors[50]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None] + [0.0] * 6), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (3, rows[3][1])]
    table = nearest.usable_vectors(spark.createDataFrame(rows + odd, "id long, v array<double>"), "id", "v", 1024)
    got = nearest.largest_inner_products(table, "id % 20 = 0", 10).collect()
    whole = np.floor(1024 * vectors).astype(int)
    expected = []
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        expected += [(q, k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert sorted(map(tuple, got)) == expected
    assert nearest.largest_inner_products(table.limit(0), "true").count() == 0


def test_no_neighbour_is_ruled_out_when_lengths_differ(spark):
    rng = np.random.default_rng(10)
    x = rng.normal(size=(6000, 32))
    x *= (1024 * rng.choice([1.0, 0.3], 6000) / np.sqrt(np.square(x).sum(axis=1)))[:, None]
    whole = np.floor(x).astype(int)
    # One partition, so that later candidates are held against what the earlier ones gave.
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(whole)], "id long, vector array<long>").coalesce(1)
    got = nearest.largest_inner_products(table, "id % 60 = 0", 10).collect()
    expected = set()
    for q in range(0, 6000, 60):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(6000), -scores)) if i != q][:10]
        expected |= {(q, k + 1, i, scores[i]) for k, i in enumerate(best)}
    lost = expected - set(map(tuple, got))
    assert not lost, f"{len(lost)} of {len(expected)} rows are missing"


def test_many_query_blocks_leave_one_small_plan(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERY_BLOCK", 5)
    rng = np.random.default_rng(14)
    whole = rng.integers(-1000, 1000, (60, 4))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(whole)], "id long, vector array<long>")
    found = nearest.largest_inner_products(table, "id < 30", 3)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" not in plan and "mapInPandas" not in plan
    expected = []
    for q in range(30):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(60), -scores)) if i != q][:3]
        expected += [(q, k + 1, i, scores[i]) for k, i in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == expected


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", "<p>é</p>"), (2, "http://b/", "x" * 50000), (3, None, "<p>é</p>"), (4, "http://c/", None), (5, "u\r\nX: y", "")]
    path = f"file://{tmp_path}/archives"
    warc.write_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = {r.record_id: r for r in spark.read.format("warc").load(path).collect()}
    assert len(rows) == 5
    for page, _, html in pages:
        r, raw = rows[f"<urn:page:{page}>"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(raw), warc.payload_digest(raw))
        assert r.record_type == ("revisit" if page in (3, 5) else "response")
        assert r.refers_to == {3: "<urn:page:1>", 5: "<urn:page:4>"}.get(page)
        assert r.payload == (None if page in (3, 5) else raw)
    only = spark.read.format("warc").schema("record_id string, record_type string").load(path).where("record_type = 'revisit'")
    assert only.count() == 2


def test_a_damaged_payload_shows(spark, tmp_path, monkeypatch):
    def write_damaged(pages, path):
        # Deliberately corrupted for the test: the payload is not the one that the headers describe.
        headers = {"WARC-Record-ID": "<urn:page:1>", "WARC-Type": "response", "WARC-Payload-Digest": "sha1:" + warc.payload_digest(b"whole")}
        folder = path.removeprefix("file://")
        os.makedirs(folder)
        with open(f"{folder}/a.warc.gz", "wb") as out:
            out.write(warc.pack_record(headers, b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nwhale"))
        warc.register(spark)

    monkeypatch.setattr(warc, "write_pages", write_damaged)
    spark.createDataFrame([(1, "u", "whole")], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    (row,) = jobs.archived_pages(spark, str(tmp_path)).collect()
    assert (row.page_id, row.payload_bytes, row.payload_digest) == (1, 5, warc.payload_digest(b"whale"))


def _archives_of_other_tools(folder):
    """The same records plain, as ordinary gzip members, and as one gzip member."""
    record = lambda headers, body: "\r\n".join(["WARC/1.0", *headers, f"Content-Length: {len(body)}", "", ""]).encode() + body + b"\r\n\r\n"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    records = [record(["WARC-Type: warcinfo", "Content-Type: application/warc-fields"], b"software: made up\r\n")]
    for k in range(30):
        kind = "request" if k % 3 == 0 else "response"
        records.append(record([f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{k}>", "Content-Type: application/http"], http + b"page %d " % k * k))
    files = {"plain.warc": b"".join(records), "members.warc.gz": b"".join(map(gzip.compress, records)), "whole.warc.gz": gzip.compress(b"".join(records))}
    for name, raw in files.items():
        (folder / name).write_bytes(raw)
    return files


def test_archives_of_other_tools(spark, tmp_path):
    _archives_of_other_tools(tmp_path)
    warc.register(spark)
    rows = lambda: spark.read.format("warc").load(f"file://{tmp_path}")
    got = [(r.record_id, r.payload_bytes, bytes(r.payload)) for r in rows().where("record_type = 'response'").collect()]
    expected = [(f"<urn:{k}>", len(b"page %d " % k * k), b"page %d " % k * k) for k in range(30) if k % 3]
    assert sorted(got) == sorted(3 * expected)
    assert bytes(rows().where("record_type = 'warcinfo'").first().payload) == b"software: made up\r\n"
    assert rows().select("record_id").count() == 93


def test_a_cut_off_archive_is_an_error(tmp_path):
    whole = _archives_of_other_tools(tmp_path)
    own = warc.pack_record({"WARC-Type": "response", "Content-Type": "application/http"}, b"HTTP/1.1 200 OK\r\n\r\n" + b"x" * 5000)
    for raw in [*whole.values(), own]:
        for cut in (70, len(raw) // 2, len(raw) - 9):  # deliberately cut off for the test
            for with_payload in (True, False):
                with pytest.raises(ValueError, match="a.warc"):
                    list(warc.read_records(io.BytesIO(raw[:cut]), [], with_payload, "a.warc"))
