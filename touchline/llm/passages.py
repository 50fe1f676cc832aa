"""Passages that repeat across documents, found by merging Burrows-Wheeler transforms.

A byte is removed if it lies in a string of WINDOW bytes that also starts in a document with
a smaller id. The work is dealt out by content. In every window the gram with the lowest
hash is its anchor, so equal windows have equal anchors, and consecutive windows with one
anchor form a segment. Only segments whose anchor occurs in several documents go further.
Distinct segments of one anchor meet in one task. There, shards of segments get a
Burrows-Wheeler transform each. The transforms are merged by refining their interleaving one
letter at a time, which never sorts the suffixes of different shards against each other.
After WINDOW refinements the borders that have appeared enclose exactly the suffixes that
share a prefix of WINDOW bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.exact_dedup import has_slot, slot_bits
from touchline.operators.skew import join_group_facts
from touchline.session import materialize

WINDOW = 50
GRAM = 24
SPAN = WINDOW - GRAM + 1
# Stands for the anchor when a segment is moved, since those it is compared with have the same
# one. The byte never occurs in UTF-8. A window then has SPAN letters. A task that compares the
# segments of several anchors adds each anchor's number in so many digits.
ANCHOR = b"\xfe"
DIGITS = 4
BLOCK_BYTES = 400_000
SHARD_BYTES = 500_000
# Bits of the filter of texts that lose something (8 MB).
ROW_SLOTS = 1 << 26
# Bits of the filter of repeated anchors (64 MB). A corpus with many more anchors than that
# fills it and sends more segments to be compared; the result stays exact.
MAX_FILTER_SLOTS = 1 << 29
GROUP_SEGMENTS = 20_000
# Anchors that occur in more texts than this are dealt out window by window, so that no task
# gets a large group. The filter of these anchors has so many bits (8 MB); what else falls into
# it is dealt out in the same way, which costs time but changes no result.
HOT_ANCHOR = 50_000
HOT_SLOTS = 1 << 26
NO_DOCUMENT = np.iinfo(np.int64).max


def segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The segments of all windows: text number, start in the text, windows, anchor's start, anchor's hash."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    letters = np.frombuffer(b"".join(texts), np.uint8)
    if len(letters) < WINDOW:
        return tuple(np.zeros((5, 0), np.int64))
    # Hashes of 1, 2, 4, 8 and 16 letters from shorter ones, then of 24.
    hashed, power = {1: letters.astype(np.uint32) + np.uint32(1)}, {1: 0x9E3779B1}
    for n in (1, 2, 4, 8):
        h = hashed[n]
        hashed[2 * n] = h[:-n] * np.uint32(power[n]) + h[n:]
        power[2 * n] = power[n] ** 2 % 2**32
    count = len(letters) - GRAM + 1
    grams = hashed[16][:count] * np.uint32(power[8]) + hashed[8][16 : 16 + count]
    grams ^= grams >> np.uint32(15)
    grams *= np.uint32(0x2C1B3C6D)
    grams ^= grams >> np.uint32(12)
    lowest = (grams.astype(np.uint64) << np.uint64(32)) | np.arange(count, dtype=np.uint64)
    for n in (1, 2, 4, 8):
        lowest = np.minimum(lowest[:-n], lowest[n:])
    lowest = np.minimum(lowest[: 16 - SPAN], lowest[SPAN - 16 :])
    anchors = (lowest & np.uint64(0xFFFFFFFF)).astype(np.int64)
    long_enough = sizes >= WINDOW
    change = np.zeros(len(letters) + 1, np.int8)
    change[starts[long_enough]] += 1
    np.add.at(change, ends[long_enough] - WINDOW + 1, -1)
    at = np.flatnonzero(np.cumsum(change[: len(anchors)], dtype=np.int8))
    if not len(at):
        return tuple(np.zeros((5, 0), np.int64))
    first = np.flatnonzero(np.concatenate(([True], (np.diff(anchors[at]) != 0) | (np.diff(at) != 1))))
    windows = np.diff(np.append(first, len(at)))
    begin = at[first]
    text = np.searchsorted(ends, begin, side="right")
    anchor = anchors[begin]
    return text, begin - starts[text], windows, anchor - starts[text], grams[anchor].astype(np.int64)


def _transform(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array and Burrows-Wheeler transform of strings that end in 0; letters count from 1.

    The strings are parts of UTF-8 texts, which never hold the byte 255.
    """
    letters = np.frombuffer(b"\0".join(strings) + b"\0", np.uint8) + np.uint8(1)
    ends = np.cumsum([len(s) + 1 for s in strings]) - 1
    letters[ends] = 0
    # Every end sorts as a letter of its own.
    rank, length, n = letters.astype(np.int64) + len(ends), 1, len(letters)
    rank[ends] = np.arange(len(ends))
    values = int(rank.max()) + 1
    while True:
        # Each round joins as many ranks as a number can hold, and so sorts by longer prefixes.
        key, size, width = rank, values, 1
        while size * values < 1 << 62:
            further = np.zeros(n, np.int64)
            further[: max(0, n - width * length)] = rank[width * length :]
            key, size, width = key * values + further, size * values, width + 1
        order = np.argsort(key)
        new = np.concatenate(([0], np.cumsum(np.diff(key[order]) != 0)))
        rank = np.empty(n, np.int64)
        rank[order] = new
        values = int(new[-1]) + 1
        if values == n:
            return order, letters[order - 1]
        length *= width


def earliest_owners(
    strings: list[bytes], owners: np.ndarray, shard_bytes: int = SHARD_BYTES, window: int = WINDOW
) -> list[np.ndarray]:
    """For each window of each string, the smallest owner of a string that has this window."""
    shards, size = [[]], 0
    for s in strings:
        if size > shard_bytes:
            shards.append([])
            size = 0
        shards[-1].append(s)
        size += len(s)
    parts = [_transform(s) for s in shards]
    lengths = np.array([len(order) for order, _ in parts])
    letters = np.concatenate([t for _, t in parts])
    places = np.concatenate([order + before for (order, _), before in zip(parts, np.cumsum(lengths) - lengths, strict=True)])
    of_shard = np.repeat(np.arange(len(parts), dtype=np.uint16), lengths)
    ends = np.repeat(np.arange(len(parts), dtype=np.uint16), [len(s) for s in shards])
    # The interleaving says from which shard each suffix comes; group numbers equal prefixes.
    interleaving, group, order = of_shard, np.zeros(len(letters), np.int32), None
    for _ in range(window):
        if order is None:
            merged = np.empty_like(letters)
            merged[np.argsort(interleaving, kind="stable")] = letters
            order = np.argsort(merged, kind="stable")
            merged = merged[order]
            new_letter = merged[1:] != merged[:-1]
        before, refined = group[order], interleaving[order]
        before[: len(ends)] = 0
        refined[: len(ends)] = ends
        border = new_letter | (before[1:] != before[:-1])
        finer = np.concatenate((np.zeros(1, np.int32), np.cumsum(border, dtype=np.int32)))
        settled = np.array_equal(refined, interleaving)
        if settled and np.array_equal(finer, group):
            break
        # The order of the letters depends on the interleaving alone.
        interleaving, group, order = refined, finer, order if settled else None
    suffixes = np.empty_like(places)
    suffixes[np.argsort(interleaving, kind="stable")] = places
    sizes = np.array([len(s) + 1 for s in strings])
    starts = np.cumsum(sizes) - sizes
    owner, left = np.repeat(owners, sizes), np.repeat(starts + sizes - 1, sizes) - np.arange(sizes.sum())
    owner[left < window] = NO_DOCUMENT
    borders = np.flatnonzero(np.concatenate(([True], np.diff(group) != 0)))
    earliest = np.empty_like(owner)
    earliest[suffixes] = np.minimum.reduceat(owner[suffixes], borders)[group]
    return [earliest[a : a + max(0, n - window)] for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)]


def _earliest_runs(anchors: np.ndarray, content: list[bytes], first_doc: np.ndarray, repeated: np.ndarray) -> pd.DataFrame:
    """Runs of windows of distinct segments, with the first document that has them.

    Columns: k (the segment), from, to, earliest. An anchor with a single distinct segment
    needs no comparison. Segments of one document whose windows nobody has earlier are left out.
    """
    alone = ~pd.Series(anchors).duplicated(keep=False).to_numpy()
    out = [(k, 0, len(content[k]) - SPAN + 1, first_doc[k]) for k in np.flatnonzero(alone & repeated)]
    others = np.flatnonzero(~alone)
    if len(others):
        number = pd.factorize(anchors[others])[0].tolist()
        # Digits below 255, which stands for nothing in a transform.
        named = [ANCHOR + bytes(n // 255**d % 255 for d in range(DIGITS)) for n in range(max(number) + 1)]
        strings = [content[k].replace(ANCHOR, named[n]) for k, n in zip(others.tolist(), number, strict=True)]
        found = earliest_owners(strings, first_doc[others], window=SPAN + DIGITS)
        for k, earliest in zip(others.tolist(), found, strict=True):
            if repeated[k] or (earliest < first_doc[k]).any():
                cuts = np.concatenate(([0], np.flatnonzero(np.diff(earliest)) + 1, [len(earliest)])).tolist()
                out += [(k, a, b, earliest[a]) for a, b in zip(cuts, cuts[1:], strict=False)]
    return pd.DataFrame(out, columns=["k", "from", "to", "earliest"], dtype=np.int64)


def _compare_rows(rows: pd.DataFrame) -> pd.DataFrame:
    """Byte ranges to remove, from all segments of a group of anchors."""
    code, content = pd.factorize(rows["content"])
    first = np.full(len(content), NO_DOCUMENT)
    np.minimum.at(first, code, rows["doc_id"].to_numpy())
    anchors = np.zeros(len(content), np.int64)
    anchors[code] = rows["anchor"].to_numpy()
    runs = _earliest_runs(anchors, list(content), first, np.bincount(code, minlength=len(content)) > 1)
    found = rows[["doc_id", "text_hash", "starts"]].assign(k=code).merge(runs, on="k")
    found = found[found["earliest"] < found["doc_id"]].explode("starts")
    start = found["starts"].to_numpy(np.int64)
    a, b = start + found["from"], start + found["to"] + WINDOW - 1
    return pd.DataFrame({"doc_id": found["doc_id"], "text_hash": found["text_hash"], "a": a, "b": b})


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows of about BLOCK_BYTES of text, and their texts as UTF-8."""
    for batch in batches:
        raw = batch.column("text").cast(pa.binary())
        ends = np.cumsum(pc.binary_length(raw).to_numpy(zero_copy_only=False))
        first = 0
        while first < len(batch):
            before = ends[first - 1] if first else 0
            count = int(np.searchsorted(ends, before + BLOCK_BYTES)) + 1 - first
            yield batch.slice(first, count), raw.slice(first, count).to_pylist()
            first += count


def _anchor_slots(batches: Iterator[pa.RecordBatch], slots: int) -> Iterator[pa.RecordBatch]:
    for _, texts in _blocks(batches):
        text, *_, grams = segments(texts)
        yield pa.record_batch({"slot": np.unique(text << 32 | grams & (slots - 1)) & 0xFFFFFFFF})


def _repeated_segments(batches: Iterator[pa.RecordBatch], filters: tuple[np.ndarray, np.ndarray], slots: int, want_hot: bool) -> Iterator[pa.RecordBatch]:
    """Segments whose anchor may occur elsewhere: either those of hot anchors or the others.

    Those of hot anchors come window by window, each as its own anchor. A segment that a text
    repeats comes once, with all its starts.
    """
    bits, hot = filters
    for block, texts in _blocks(batches):
        text, start, windows, anchor, grams = segments(texts)
        slot = grams & (slots - 1)
        keep = has_slot(bits, slot) & (has_slot(hot, slot & (HOT_SLOTS - 1)) == want_hot)
        text, start, windows, anchor = (v[keep] for v in (text, start, windows, anchor))
        if want_hot:
            again = np.repeat(np.arange(len(text)), windows)
            step = np.arange(len(again)) - np.repeat(np.cumsum(windows) - windows, windows)
            text, start, windows = text[again], start[again] + step, 1
        ends = start + windows + WINDOW - 1
        known: dict[tuple[int, bytes], int] = {}
        places = zip(text.tolist(), start.tolist(), ends.tolist(), strict=True)
        group = np.array([known.setdefault((t, texts[t][a:b]), len(known)) for t, a, b in places], np.int64)
        first = np.unique(group, return_index=True)[1]
        grams = content = [c for _, c in known]
        if not want_hot:
            cuts = (anchor - start)[first].tolist()
            grams = [c[k : k + GRAM] for c, k in zip(content, cuts, strict=True)]
            content = [c[:k] + ANCHOR + c[k + GRAM :] for c, k in zip(content, cuts, strict=True)]
        borders = np.concatenate(([0], np.cumsum(np.bincount(group, minlength=len(known))))).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": block.column("doc_id").take(pa.array(text[first])),
                "text_hash": block.column("text_hash").take(pa.array(text[first])),
                "starts": pa.ListArray.from_arrays(borders, start[np.argsort(group, kind="stable")].astype(np.int32)),
                "anchor": np.array([xxhash.xxh64_intdigest(g) for g in grams], np.uint64).view(np.int64),
                "content": pa.array(content, pa.binary()),
            }
        )


def _hot_ranges(found: DataFrame) -> DataFrame:
    """Byte ranges to remove because of very frequent anchors, from single windows.

    Equal windows are counted before they meet, and the first document of each is joined back.
    """
    windows = found.groupBy("content").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n_rows")).where("n_rows > 1")
    digest = F.substring(F.unhex(F.sha2("content", 256)), 1, 16).alias("window")
    windows = materialize(windows.select(digest, "first_doc", "n_rows"), "hot-windows")
    placed = found.select("doc_id", "text_hash", "starts", digest)
    losing = join_group_facts(placed, windows, "window", "n_rows").where("first_doc < doc_id")
    losing = losing.select("doc_id", "text_hash", F.explode("starts").alias("a"))
    return losing.select("doc_id", "text_hash", F.col("a").cast("long"), (F.col("a") + WINDOW).cast("long").alias("b"))


def cut_ranges(raw: bytes, ranges: list[tuple[int, int]]) -> tuple[int, int, bytes]:
    """Bytes removed, maximal runs removed, and what is left."""
    kept, at, removed, spans, last = [], 0, 0, 0, -1
    for a, b in sorted(ranges):
        spans += a > last
        last = max(last, b)
        if b > at:
            kept.append(raw[at : max(a, at)])
            removed += b - max(a, at)
            at = b
    return removed, spans, b"".join(kept) + raw[at:]


def _row_filter(rows: DataFrame) -> Column:
    """A test on (doc_id, text_hash): true for all of ``rows`` and for few others."""
    slot = F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(ROW_SLOTS))
    bits = rows.sparkSession.sparkContext.broadcast(slot_bits(rows.select(slot.alias("slot")), ROW_SLOTS))
    hit = F.pandas_udf(lambda slot: pd.Series(has_slot(bits.value, slot.to_numpy())), "boolean")
    return hit(slot)


def _split_copies(usable: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The texts that no earlier document has in full, and (doc_id, text_hash, n_bytes) of the others.

    A copy loses everything, and its first document stands for it in all comparisons. Only
    texts that may be copies are moved to find out.
    """
    digest = F.substring(F.unhex(F.sha2("text", 256)), 1, 16).alias("digest")
    keyed = materialize(usable.select("doc_id", "text_hash", F.octet_length("text").cast("long").alias("n_bytes"), digest), "text-digests")
    groups = keyed.groupBy("digest").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n")).where("n > 1")
    copies = join_group_facts(keyed, materialize(groups, "equal-texts"), "digest", "n").where("doc_id > first_doc")
    copies = materialize(copies.select("doc_id", "text_hash", "n_bytes"), "copies")
    marked = usable.withColumn("copy", _row_filter(copies))
    others = marked.where("copy").join(copies.select("doc_id", "text_hash"), ["doc_id", "text_hash"], "left_anti")
    return marked.where("NOT copy").unionByName(materialize(others, "no-copies")).drop("copy"), copies


def remove_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and ``kept``, the bytes that stay.

    Texts are UTF-8 bytes, and NULL counts as empty. Strings are judged on the input. Rows
    with the same id are no earlier than each other; a row without an id loses nothing and
    makes no other row lose anything. ``key`` must be an integer column.
    """
    spark = documents.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.xxhash64(content).alias("text_hash"), content.alias("text"))
    comparable = (F.octet_length("text") >= WINDOW) & F.col("doc_id").isNotNull()
    usable, copies = _split_copies(rows.where(comparable))
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = min(MAX_FILTER_SLOTS, 1 << max(10, int(size).bit_length()))
    hits = usable.select("text").mapInArrow(lambda b: _anchor_slots(b, slots), "slot long").groupBy("slot").count()
    hits = materialize(hits.where("count > 1"), "repeated-anchors")
    total = hits.agg(F.sum("count")).first()[0] or 0
    hot = slot_bits(hits.where(F.col("count") > HOT_ANCHOR).select((F.col("slot") % HOT_SLOTS).alias("slot")), HOT_SLOTS)
    filters = spark.sparkContext.broadcast((slot_bits(hits, slots), hot))
    groups = max(1, total // GROUP_SEGMENTS)
    columns = "doc_id long, text_hash long, starts array<int>, anchor long, content binary"
    plain, frequent = (
        usable.mapInArrow(lambda b, h=want_hot: _repeated_segments(b, filters.value, slots, h), columns)
        for want_hot in (False, True)
    )
    ranges = plain.groupBy(F.pmod("anchor", F.lit(groups))).applyInPandas(
        _compare_rows, "doc_id long, text_hash long, a long, b long"
    )
    if hot.any():
        ranges = ranges.union(_hot_ranges(frequent))
    ranges = materialize(
        ranges.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct("a", "b")).alias("ranges")), "removed-ranges"
    )

    @F.pandas_udf("n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, removed: pd.Series) -> pd.DataFrame:
        out = [
            cut_ranges(t.encode("utf-8", "surrogatepass"), [] if r is None else [(x["a"], x["b"]) for x in r])
            for t, r in zip(texts, removed, strict=True)
        ]
        return pd.DataFrame(out, columns=["n_removed", "n_spans", "kept"])

    # Only texts that may lose something are moved to their ranges.
    marked = rows.where(~comparable).unionByName(usable).withColumn("touched", _row_filter(ranges))
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    none = F.lit(0).cast("long")
    whole = marked.where("NOT touched").select(
        "doc_id", n_bytes, none.alias("n_removed"), none.alias("n_spans"), F.encode("text", "UTF-8").alias("kept")
    )
    parted = marked.where("touched").join(ranges, ["doc_id", "text_hash"], "left")
    parted = parted.select("doc_id", n_bytes, cut("text", "ranges").alias("cut"))
    gone = copies.select("doc_id", "n_bytes", F.col("n_bytes").alias("n_removed"), F.lit(1).cast("long").alias("n_spans"), F.lit(b"").alias("kept"))
    return whole.unionByName(parted.select("doc_id", "n_bytes", "cut.*")).unionByName(gone)
