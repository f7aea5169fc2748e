"""Benchmark passages inside documents, found by the q-gram lemma.

A window of ``m`` characters that occurs with at most ``k`` edits shares at least
``m - q + 1 - k * q`` of its q-grams with the place where it occurs, all of them on
diagonals (document position less item position) at most ``k`` apart. Windows begin at every
character of an item. The q-grams that an item shares with a document are sorted by place
within overlapping bands of diagonals, which shows at once all windows that reach the bound,
and these are verified by banded alignment.

Benchmark items are taken in blocks of bounded size, each compared with all documents in
one pass, so neither side has to fit in memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geohousing.llm.batches import in_small_batches

Q = 12
WINDOW = 100
EDIT_SHARE = 0.06
#: items with fewer characters must occur unedited and as whole words, to tell a copy from chance
EDITED_CHARS = 40
BLOCK_CHARS = 1_000_000
#: characters of documents that are compared at once
PART_CHARS = 2_000_000
#: windows that are aligned at once
ALIGNED = 20_000
_BASE = 0x9E3779B1
_FILTER_SHIFT = 10


def normal_text(text: str | None) -> str:
    """Lower case with single spaces, the form in which texts are compared."""
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def qgram_hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hash (32 bits) of the ``Q`` characters from each position on."""
    if len(codes) < Q:
        return codes[:0]
    one, two, four = (np.uint32(pow(_BASE, n, 1 << 32)) for n in (1, 2, 4))
    pairs = codes[:-1] * one + codes[1:]
    fours = pairs[:-2] * two + pairs[2:]
    eights = fours[:-4] * four + fours[4:]
    return eights[:-4] * four + fours[8:]


def _numbers_by_text(items: list[tuple[int, str]]) -> dict[str, list[int]]:
    numbers: dict[str, list[int]] = {}
    for n, (_, text) in enumerate(items):
        numbers.setdefault(text, []).append(n)
    return numbers


class PassageIndex:
    """The q-grams of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = [item_id for item_id, _ in items]
        numbers = {item_id: n for n, item_id in enumerate(self.items)}
        self.same_id = np.array([numbers[item_id] for item_id in self.items])
        texts = [_codes(text) for _, text in items]
        self.sizes = np.array([len(t) for t in texts], dtype=np.int64)
        self.lengths = np.minimum(self.sizes, WINDOW)  # of the windows
        self.edits = np.where(self.sizes < EDITED_CHARS, 0, self.lengths * EDIT_SHARE).astype(np.int64)
        self.least = self.lengths - Q + 1 - self.edits * Q
        self.codes = np.concatenate([*texts, np.zeros(WINDOW, np.uint32)])
        self.firsts = np.cumsum(self.sizes) - self.sizes
        hashes = [qgram_hashes(t) for t in texts]
        grams, order = np.unique(np.concatenate(hashes), return_inverse=True)
        by_gram = np.argsort(order, kind="stable")
        self.grams, self.starts = grams, np.searchsorted(order[by_gram], np.arange(len(grams) + 1))
        self.item = np.repeat(np.arange(len(texts)), [len(h) for h in hashes])[by_gram]
        self.place = np.concatenate([np.arange(len(h)) for h in hashes])[by_gram]
        self.short = ahocorasick.Automaton()  # items without a q-gram
        for text, numbers in _numbers_by_text(items).items():
            if len(text) < Q:
                self.short.add_word(text, numbers)
        self.short.make_automaton()
        self.filter = np.zeros(1 << (32 - _FILTER_SHIFT), dtype=bool)
        self.filter[grams >> _FILTER_SHIFT] = True

    def search(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Items of which a window is found in ``codes``, where each window ends, and its edits."""
        hashes = qgram_hashes(codes)
        at = np.flatnonzero(self.filter[hashes >> _FILTER_SHIFT])
        gram = np.minimum(np.searchsorted(self.grams, hashes[at]), len(self.grams) - 1)
        known = self.grams[gram] == hashes[at]
        at, gram = at[known], gram[known]
        many = self.starts[gram + 1] - self.starts[gram]
        posting = np.arange(many.sum()) + np.repeat(self.starts[gram] - np.cumsum(many) + many, many)
        place, longest = self.place[posting], int(self.sizes.max())
        width = int(self.edits.max()) + 1  # bands are two widths wide and overlap by one
        bands = (self.item[posting] << 40) + (np.repeat(at, many) - place + longest) // width
        bands, place = np.concatenate([bands, bands - 1]), np.concatenate([place, place])
        order = np.lexsort((place, bands))
        item, low, high, band = self._windows(bands[order], place[order])
        many = high - low + 1
        found = [(item[:0], item[:0], item[:0])]
        cuts = np.searchsorted(np.cumsum(many), np.arange(0, many.sum() + ALIGNED, ALIGNED))
        for a, b in zip(cuts, [*cuts[1:], len(many)]):
            n = many[a:b]
            first = np.arange(n.sum()) + np.repeat(low[a:b] - np.cumsum(n) + n, n)
            part = np.repeat(item[a:b], n)
            start = np.repeat(band[a:b] * width - longest, n) + first
            edits, end = self._align(codes, part, first, start, 2 * width)
            good = edits <= self.edits[part]
            found.append((part[good], end[good], edits[good]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def short_items(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like ``search``, for items shorter than a q-gram; they are found as they are."""
        found = [(n, end + 1, 0) for end, numbers in (self.short.iter(text) if len(self.short) else ()) for n in numbers]
        return tuple(np.array(found, np.int64).reshape(-1, 3).T)

    def _windows(self, bands: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
        """Items, first and last places and bands of the windows that hold enough of the shared
        q-grams, which are given by band and place; no window is listed twice for a band."""
        item = bands >> 40
        last = np.arange(len(bands)) + self.least[item] - 1
        inside = last < len(bands)
        last = np.minimum(last, len(bands) - 1)
        reach = self.lengths[item] - Q
        inside &= (bands[last] == bands) & (place[last] - place <= reach)
        item, bands = item[inside], bands[inside]
        low = np.maximum(place[last[inside]] - reach[inside], 0)
        high = np.minimum(place[inside], self.sizes[item] - self.lengths[item])
        if len(bands):
            again = np.concatenate([[False], bands[1:] == bands[:-1]])
            low = np.where(again, np.maximum(low, np.roll(high, 1) + 1), low)
        some = low <= high
        return item[some], low[some], high[some], bands[some] & ((1 << 40) - 1)

    def _align(self, codes: np.ndarray, item: np.ndarray, first: np.ndarray, start: np.ndarray,
               width: int) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits that turn each window (the one from ``first`` on in its item) into a piece of
        ``codes`` that begins among the ``width`` positions from ``start`` on, and where that piece ends."""
        margin = int(self.edits.max())
        across = np.arange(-margin, width + margin, dtype=np.int32)
        cost = np.zeros((len(item), len(across)), dtype=np.int32)
        edge = np.zeros(3 * WINDOW, np.uint32)
        near = np.clip(start + 2 * WINDOW, 0, len(codes) + 2 * WINDOW)
        padded = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge[:2 * WINDOW], codes, edge]), len(across))
        result, ends = np.full(len(item), WINDOW), np.zeros(len(item), np.int64)
        lengths, window = self.lengths[item], self.firsts[item] + first
        for row in range(WINDOW):
            step = cost + (padded[near + row - margin] != self.codes[window + row][:, None])
            step[:, :-1] = np.minimum(step[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(step - across, axis=1) + across
            done = lengths == row + 1
            if done.any():
                best = cost[done].argmin(axis=1)
                result[done] = cost[done, best]
                ends[done] = start[done] + across[best] + row + 1
        return result, ends


def _word_spans(text: str) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Where each word begins in the normal text, and its span in the text itself."""
    spans = [m.span() for m in re.finditer(r"[^\s\x1c-\x1f]+", text)]
    sizes = [len(text[a:b].lower()) + 1 for a, b in spans]
    return np.cumsum([0, *sizes[:-1]]), spans


def _whole_words(text: str, start: int, end: int) -> bool:
    """Whether no word goes on across the ends of a span."""
    return not any(0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum() for at in (start, end))


def _passages(index: PassageIndex, ids: list, texts: list[str | None]) -> Iterator[tuple]:
    """Rows (document, item, start, end, edits) of some documents."""
    normal = [normal_text(t) for t in texts]
    firsts = np.cumsum([0, *(len(t) + 1 for t in normal[:-1])])
    joined = "\0".join(normal)
    item, end, edits = (np.concatenate(both) for both in zip(index.search(_codes(joined)), index.short_items(joined)))
    if not len(item):
        return
    doc = np.searchsorted(firsts, end - 1, side="right") - 1
    start, end, item_id = np.maximum(end - firsts[doc] - index.lengths[item], 0), end - firsts[doc], index.same_id[item]
    whole = index.sizes[item] >= EDITED_CHARS
    for n in np.flatnonzero(~whole):
        whole[n] = _whole_words(normal[doc[n]], int(start[n]), int(end[n]))
    if not whole.any():
        return
    doc, item_id, start, end, edits = (x[whole] for x in (doc, item_id, start, end, edits))
    order = np.lexsort((end, item_id, doc))
    doc, item_id, start, end, edits = (x[order] for x in (doc, item_id, start, end, edits))
    apart = (doc[1:] != doc[:-1]) | (item_id[1:] != item_id[:-1]) | (start[1:] > end[:-1])
    first = np.concatenate([[0], np.flatnonzero(apart) + 1])  # windows that touch are one passage
    before = None
    for d, i, a, e, n in zip(doc[first].tolist(), item_id[first].tolist(), np.minimum.reduceat(start, first).tolist(),
                             np.maximum.reduceat(end, first).tolist(), np.maximum.reduceat(edits, first).tolist()):
        if d != before:
            before, (places, spans) = d, _word_spans(texts[d])
        a, e = np.searchsorted(places, [a, e - 1], side="right") - 1
        yield ids[d], index.items[i], spans[a][0], spans[e][1], n


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    A passage is an item of 40 to 100 characters, or 100 characters or more of a longer
    one, with up to 6 % of its characters edited, or an unedited item of up to 39 characters
    in whole words; case and white space don't matter.
    Returns one row per passage: ``doc_id``, ``item_id``, ``start_char`` and ``end_char``
    (whole words of the document's text), ``edits`` in the most edited window. Null and
    empty texts hold and match nothing.
    """
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").distinct()
    kinds = [x.schema[c].dataType.simpleString() for x, c in ((docs, "doc_id"), (items, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, start_char int, end_char int, edits int"
    found = [_search_block(docs, block, schema) for block in _blocks(items)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for row in items.toLocalIterator():
        text = normal_text(row.text)
        if text:
            block.append((row.item_id, text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def _search_block(docs: DataFrame, block: list[tuple[int, str]], schema: str) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(PassageIndex(block))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in schema.split(", ")]
        for rows in batches:
            out, ids, texts = [], rows["doc_id"].tolist(), rows["text"].tolist()
            part = (rows["text"].str.len().fillna(0).cumsum() // PART_CHARS).to_numpy()
            for n in np.unique(part):
                a, b = np.searchsorted(part, [n, n + 1])
                out += _passages(index.value, ids[a:b], texts[a:b])
            yield pd.DataFrame(out, columns=columns)

    return in_small_batches(docs).where("text IS NOT NULL").select("doc_id", "text").mapInPandas(run, schema)


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of the benchmark, whatever else they hold. Items of a single
    word aren't passages: any text may hold them. Rows without an id are compared by their text."""
    passages = benchmark.where(F.col("text").rlike(r"\S\s+\S"))
    leaked = benchmark_passages(docs.select(F.xxhash64("text").alias("doc_id"), "text"), passages)
    return docs.join(leaked.select("doc_id").distinct().withColumnRenamed("doc_id", "_text_hash"),
                     F.xxhash64("text") == F.col("_text_hash"), "left_anti")
