"""Text fingerprints from prefix polynomial hashes.

The hash of every prefix of a text, modulo a prime, gives the hash of any span by one
subtraction: spans are compared without reading them, and the longest common extension of
two places is found by binary search. A fingerprint holds the hash of the whole text and
the smallest hashes of its 32-character spans, so equal texts have equal fingerprints and
the share of common smallest hashes estimates how many spans two texts have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geohousing.llm.batches import in_small_batches

PRIME = np.uint64(2**31 - 1)
BASES = (1_000_003, 998_244_353 % (2**31 - 1))
SPAN = 32
KEPT = 64


class _Powers:
    """Powers of a base and of its inverse, grown as longer texts come."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, int(PRIME))
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        while len(self.up) < n:
            size = len(self.up)
            self.up = np.append(self.up, self.up * np.uint64(pow(self.base, size, int(PRIME))) % PRIME)
            self.down = np.append(self.down, self.down * np.uint64(pow(self.inverse, size, int(PRIME))) % PRIME)
        return self.up[:n], self.down[:n]


_POWERS = [_Powers(b) for b in BASES]


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, for numbers below 2**62."""
    x = (x & PRIME) + (x >> np.uint64(31))
    x = (x & PRIME) + (x >> np.uint64(31))
    return np.where(x >= PRIME, x - PRIME, x)


class PrefixHashes:
    """Hashes of all prefixes of one text, for each of ``bases`` (two make equal hashes of
    different spans practically impossible)."""

    def __init__(self, text: str, bases: int = 2):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
        self.length, self.prefixes = len(codes), []
        for powers in _POWERS[:bases]:
            up, _ = powers.upto(len(codes))
            sums = np.cumsum(_reduced(codes * up))
            self.prefixes.append(np.append(np.uint64(0), _reduced(sums)))

    def spans(self, size: int, which: int = 0) -> np.ndarray:
        """Hashes of all spans of ``size`` characters, by where they start."""
        sums = self.prefixes[which]
        _, down = _POWERS[which].upto(self.length + 1)
        return _reduced(_reduced(sums[size:] + PRIME - sums[:len(sums) - size]) * down[:len(sums) - size])

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """Hash of one span; equal spans have equal hashes, in this text and in others."""
        return tuple(int((int(s[end]) - int(s[start])) * int(p.upto(start + 1)[1][start]) % int(PRIME))
                     for s, p in zip(self.prefixes, _POWERS))

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters from ``start`` on equal those of ``other`` from ``other_start`` on."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            size = (low + high + 1) // 2
            if self.span(start, start + size) == other.span(other_start, other_start + size):
                low = size
            else:
                high = size - 1
        return low


def fingerprint(text: str | None) -> str:
    return fingerprint_of(PrefixHashes(text or ""))


def fingerprint_of(hashes: PrefixHashes) -> str:
    """Whole-text hash (16 hex digits) and the up to 64 smallest span hashes (8 digits each).
    Shorter texts than a span are one span; null and empty texts have none."""
    whole = "".join(f"{h:08x}" for h in hashes.span(0, hashes.length))
    if not hashes.length:
        return whole
    spans = hashes.spans(min(SPAN, hashes.length)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    few = np.unique(np.partition(spans, 4 * KEPT)[:4 * KEPT]) if len(spans) > 4 * KEPT else np.unique(spans)
    if len(few) < KEPT < len(spans):
        few = np.unique(spans)
    return whole + few[:KEPT].astype(">u4").tobytes().hex()


def likeness(one: str, other: str) -> float:
    """Estimated share (0 to 1) of spans that two fingerprints' texts have in common."""
    if one == other:
        return 1.0
    a, b = ({f[i:i + 8] for i in range(16, len(f), 8)} for f in (one, other))
    smallest = sorted(a | b)[:KEPT]
    return sum(h in a and h in b for h in smallest) / len(smallest)


def compared_texts(rows: DataFrame, id_col: str, text: str, others: list[str]) -> DataFrame:
    """``id_col``, ``n_chars``, ``fingerprint`` of column ``text``, and for each column of
    ``others`` its fingerprint (``<name>_fingerprint``), likeness (``near_<name>``) and the number of
    characters that both begin with (``<name>_same_start``)."""
    columns = [c for n in others for c in (f"{n}_fingerprint", f"near_{n}", f"{n}_same_start")]

    def compared(texts: tuple[str | None, ...]) -> Iterator:
        own = PrefixHashes(texts[0] or "")
        mine = fingerprint_of(own)
        yield from (own.length, mine)
        for other in texts[1:]:
            hashes = PrefixHashes(other or "")
            theirs = fingerprint_of(hashes)
            yield from (theirs, likeness(mine, theirs), own.common_extension(0, hashes, 0))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            rows = [tuple(compared(texts)) for texts in zip(*(part[c] for c in (text, *others)))]
            found = pd.DataFrame(rows, columns=["n_chars", "fingerprint", *columns])
            found.insert(0, id_col, part[id_col].to_numpy())
            yield found

    kind = rows.schema[id_col].dataType.simpleString()
    more = "".join(f", {n}_fingerprint string, near_{n} double, {n}_same_start long" for n in others)
    return in_small_batches(rows).select(F.col(id_col), text, *others).mapInPandas(run, f"{id_col} {kind}, n_chars long, fingerprint string{more}")
