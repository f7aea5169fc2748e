"""SimHash near-duplicates by Golay-code fuzzy hashing.

A text's fingerprint has 64 bits; two texts are linked when their fingerprints differ
in at most four, and linked texts form groups. Comparing all pairs is impossible, so
each fingerprint is cut into three segments that are decoded to nearby codewords of the
Golay code (see :mod:`geohousing.llm.golay`). Four errors over three segments leave

* two segments with at most one error each: one fingerprint's nearby indices of the
  first hold the other's own index, and the reverse holds for the second; or
* errors (0, 2, 2): one segment is equal, and the next one's nearby indices meet.

Keys are built for both cases, so every link shares a key and none is missed. What
shares a key is compared bit by bit. Equal fingerprints are merged first, and of the
links inside one key only a spanning forest is kept, so that thousands of near copies
give as many links and not all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geohousing.llm.batches import in_small_batches
from geohousing.llm.golay import codeword_index, nearby_indices
from geohousing.operators.graph import connected_components
from geohousing.session import checkpoint_dir

SEED = 42
MAX_BITS = 4
#: lowest bit and width of the three segments
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: groups of one key up to this size are compared by shifting, all at once
SHIFTED = 32
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of the shingles of a text, 0 if it has no words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words)) - 1
    spans = zip(starts[: len(starts) - k].tolist(), ends[k:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
    columns = hashes.view(np.uint8).reshape(-1, 8)
    ones = np.concatenate([np.bincount(columns[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 4) -> DataFrame:
    """(``id_col``, ``fingerprint`` long) of every row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            prints = np.fromiter((simhash(t, shingle_words) for t in rows["text"]), np.uint64, len(rows))
            yield pd.DataFrame({"id": rows["id"], "fingerprint": prints.view(np.int64)})

    kind = docs.schema[id_col].dataType.simpleString()
    return (in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col))


def fingerprint_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of distinct fingerprints (uint64), as (row number, key)."""
    parts = [((prints >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    own = [codeword_index(p) for p in parts]
    near = [nearby_indices(p, width) for p, (_, width) in zip(parts, SEGMENTS)]
    found = []
    for i in range(3):
        j = (i + 1) % 3
        both = (i << 24) + (near[i] << 12) + own[j][:, None]
        mirrored = (i << 24) + (own[i][:, None] << 12) + near[j]
        equal = (1 << 60) + (i << 36) + (parts[i][:, None] << 12) + near[j]
        repeated = near[j] == own[j][:, None]
        for keys, left_out in ((both, near[i] < 0), (mirrored, (near[j] < 0) | repeated), (equal, near[j] < 0)):
            row, column = np.nonzero(~left_out)
            found.append((row, keys[row, column]))
    return np.concatenate([r for r, _ in found]), np.concatenate([k for _, k in found])


def _forest(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links (one, many) that connect whatever chains of close fingerprints connect."""
    rest = prints
    while len(rest) > 1:
        waiting, rest = [rest[:1]], rest[1:]
        while waiting and len(rest):
            found = waiting.pop()
            for one in found:
                close = np.bitwise_count(rest ^ one) <= max_bits
                if close.any():
                    yield one, rest[close]
                    waiting.append(rest[close])
                    rest = rest[~close]


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> pd.DataFrame:
    """Links between the fingerprints of each key; ``keys`` are sorted."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    one, other = [], []
    for start, size in zip(starts[sizes > SHIFTED], sizes[sizes > SHIFTED]):
        for a, near in _forest(prints[start:start + size], max_bits):
            one.append(np.full(len(near), a))
            other.append(near)
    small = np.repeat((sizes > 1) & (sizes <= SHIFTED), sizes)
    k, p = keys[small], prints[small]
    linked = np.zeros(len(p), dtype=bool)
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for shift in range(1, min(SHIFTED, len(k))):
        at = np.flatnonzero(k[shift:] == k[:-shift])
        if not len(at):
            break
        at = at[np.bitwise_count(p[at] ^ p[at + shift]) <= max_bits]
        a.append(at)
        b.append(at + shift)
        linked[at] = linked[at + shift] = True
    a, b = np.concatenate(a), np.concatenate(b)
    root = np.arange(len(p)) if linked.any() else None
    kept = []
    for i, (x, y) in enumerate(zip(a.tolist(), b.tolist())):
        while root[x] != x:
            root[x] = x = root[root[x]]
        while root[y] != y:
            root[y] = y = root[root[y]]
        if x != y:
            root[max(x, y)] = min(x, y)
            kept.append(i)
    one.append(p[a[kept]] if kept else p[:0])
    other.append(p[b[kept]] if kept else p[:0])
    return pd.DataFrame({"a": np.concatenate(one).view(np.int64), "b": np.concatenate(other).view(np.int64)})


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) between distinct values of column ``fingerprint``: not all
    pairs within ``max_bits`` (4 at most), but enough to connect what they connect."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"the keys find up to {MAX_BITS} differing bits")

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            values = rows["fingerprint"].to_numpy(np.int64)
            row, keys = fingerprint_keys(values.view(np.uint64))
            yield pd.DataFrame({"key": keys, "fingerprint": values[row]})

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for rows in batches:
            keys = np.concatenate([keys, rows["key"].to_numpy(np.int64)])
            values = np.concatenate([values, rows["fingerprint"].to_numpy(np.int64).view(np.uint64)])
            whole = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # the last key may go on
            if whole:
                yield _links(keys[:whole], values[:whole], max_bits)
                keys, values = keys[whole:], values[whole:]
        if len(keys):
            yield _links(keys, values, max_bits)

    return (prints.select("fingerprint").distinct().mapInPandas(keyed, "key long, fingerprint long")
            .repartition("key").sortWithinPartitions("key")
            .mapInPandas(compared, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """Near-duplicate group of every document.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; shingles are
    ``shingle_words`` words, repeats included (a shorter text is one shingle). Null and
    wordless texts have fingerprint 0 and are linked like any other. Returns one row per
    input row: ``id_col``, ``fingerprint`` (16 hex digits), ``component_id``, the smallest
    id reachable over links (null only if no row of the group has an id).
    """
    checkpoint_dir(docs.sparkSession)
    prints = with_fingerprint(docs, id_col, text_col, shingle_words).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    groups = connected_components(fingerprint_links(prints, max_bits), "a", "b")
    named = firsts.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("label", "fingerprint").alias("label"))
    lowest = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = named.join(lowest, "label").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near duplicates: of each group the row with the smallest
    ``doc_id`` stays, once if rows repeat that id (then the one with the first text).
    Rows without an id stay as they are."""
    groups = near_duplicate_groups(docs, shingle_words=shingle_words, max_bits=max_bits)
    keep = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(keep, "doc_id", "left_semi")
    repeated = kept.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_anti")
    first = (kept.join(repeated, "doc_id", "left_semi").groupBy("doc_id")
             .agg(F.min(F.struct("text", *[c for c in docs.columns if c not in ("doc_id", "text")])).alias("row"))
             .select("doc_id", "row.*").select(docs.columns))
    return once.select(docs.columns).unionByName(first).unionByName(docs.where("doc_id IS NULL"))
