"""Secrets in texts: known forms, and novel strings in sensitive places.

Known forms (assignments to secret names, cloud access keys, long hexadecimal strings) are
found by pattern. Other long strings near a sensitive word are judged by how much new
information they carry: zstandard compresses the string with a dictionary made of the
surrounding text and of common identifiers. Names, paths and repeated strings cost it
few bytes, keys and passwords nearly all of theirs, and only the latter are reported. A key
broken into lines is near a sensitive word as a whole if one of its lines is.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geohousing.llm.batches import in_small_batches

#: kinds in the order in which spans of equal start are listed
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
CHARACTERS = f"{string.ascii_letters}{string.digits}+/_=-"
#: what stands between two strings of which one directly follows the other
GAP = re.compile(r"\W*")
#: the last line of a key block, if it is too short for a candidate
SHORT_END = re.compile(r"[^A-Za-z0-9+/_=-]+([A-Za-z0-9+/_=-]{1,15})(?=[^A-Za-z0-9+/_=-]+-----END)")
SENSITIVE_WORDS = (
    "access api apikey auth authentication authorization bearer cert certificate cookie credential jwt key login passphrase passwd "
    "password private pwd salt secret session signature token").split()


def _as_words(words: list[str]) -> re.Pattern:
    """Finds ``words`` (or their plurals) as whole words and as parts of names like apiKey, api_key and API_KEY."""
    lower, upper = "|".join(words), "|".join(words).upper()
    return re.compile(rf"(?<![A-Za-z])(?:{lower})s?(?![a-z])|(?<![A-Z])(?:(?:{'|'.join(map(str.title, words))})s?(?![a-z])|(?:{upper})S?(?![A-Z]))")


SENSITIVE = _as_words(SENSITIVE_WORDS)
#: words that names in code are made of; they begin every dictionary
IDENTIFIERS = (
    "access account address admin api app application array async auth base bearer bool buffer build byte cache call char "
    "class client cloud code config connect const content context convert cookie count create credential data database "
    "date debug decode default define delete device directory document domain download encode endpoint environment error "
    "event example export false field file filter float format function generate get global group handler hash header host "
    "http https id image import index info input insert int integer interface item json key label length level library "
    "line link list load local log login main manager map max message method min mode model module name network new node "
    "null number object option order output package page param parent parse password path pattern port position post "
    "prefix print private process project property protocol public query queue read record region register release remove "
    "request reset resource response result return role root row rule run schema script search secret select send server "
    "service session set size sort source start state static status stop storage store stream string struct style system "
    "table tag target task template test text thread time timestamp title token total true type undefined update upload "
    "uri url use user utf8 value variable version view void web width window write xml yaml "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789")
SHORTEST, SURROUNDING = 16, 1000
#: longer strings are measured in parts, as their own characters would teach the compressor their alphabet
PART = 128
#: strings that have so many characters in a row in common tell something about each other
SHARED = 8
#: new bytes for each character, from which on a string counts as novel
NOVELTY = 0.8


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    names = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=19, dict_data=names)


def new_bytes(candidate: str, surroundings: str) -> int:
    """Bytes that the parts of ``candidate`` add when each is compressed after the surroundings, with
    the known identifiers as dictionary."""
    before = f"{IDENTIFIERS} {surroundings} ".encode("utf-8", "surrogatepass")
    known, parts = len(_compressor().compress(before)), -(-len(candidate) // PART)
    cuts = [len(candidate) * n // parts for n in range(parts + 1)]
    return sum(len(_compressor().compress(before + candidate[a:b].encode())) - known for a, b in zip(cuts, cuts[1:]))


def _surroundings(text: str, a: int, b: int) -> str:
    """The text around a string, without its copies, as a key stays secret however often it
    occurs, and without the long strings that have nothing in common with it: other lines of a
    key would only teach the compressor the alphabet of keys."""
    candidate = text[a:b]
    pieces = {candidate[i:i + SHARED] for i in range(len(candidate) - SHARED + 1)}

    def telling(m: re.Match) -> str:
        return m[0] if any(m[0][i:i + SHARED] in pieces for i in range(len(m[0]) - SHARED + 1)) else " "

    before, after = text[max(a - SURROUNDING, 0):a], text[b:b + SURROUNDING]
    if a > SURROUNDING:
        before = before.lstrip(CHARACTERS)  # may be the rest of a long string
    if b + SURROUNDING < len(text):
        after = after.rstrip(CHARACTERS)
    around = f"{before} {after}"
    # the same key may follow another name or path, as in key=... and token=...
    for part in sorted({candidate, *candidate.split("="), *re.split(r"[+/_=-]", candidate)}, key=len, reverse=True):
        if len(part) >= SHORTEST:
            around = around.replace(part, " ")
    return CANDIDATE.sub(telling, around)


def _in_sensitive_places(text: str) -> list[tuple[int, int]]:
    """Spans of the candidates near a sensitive word, and of those that directly follow or precede
    such a candidate."""
    spans = [m.span() for m in CANDIDATE.finditer(text)]
    near = [bool(SENSITIVE.search(text, max(a - SURROUNDING, 0), a) or SENSITIVE.search(text, b, b + SURROUNDING)) for a, b in spans]
    joined = [bool(GAP.fullmatch(text, b, a)) for (_, b), (a, _) in zip(spans, spans[1:])]
    for i, together in enumerate(joined):
        near[i + 1] |= together and near[i]
    for i in reversed(range(len(joined))):
        near[i] |= joined[i] and near[i + 1]
    return [s for s, sensitive in zip(spans, near) if sensitive]


def secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, by start, then kind; end is exclusive."""
    if not text:
        return []
    found = []
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = list(found)
    for a, b in _in_sensitive_places(text):
        if any(start < b and a < end for _, start, end in known):
            continue
        if new_bytes(text[a:b], _surroundings(text, a, b)) >= NOVELTY * (b - a):
            found.append(("novel", a, b))
            if end := SHORT_END.match(text, b):
                found.append(("novel", *end.span(1)))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``spans``) of every row: an array of (kind, start, end) in code points,
    empty for null, empty and clean texts."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            spans = [[{"kind": k, "start": a, "end": b} for k, a, b in secret_spans(t)] for t in rows["text"]]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "spans": spans})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs).select("doc_id", "text").mapInPandas(
        run, f"doc_id {kind}, spans array<struct<kind: string, start: int, end: int>>")


def redact(text: str | None, mark: str = "[{}]") -> str | None:
    """The text with each secret (overlapping ones together) replaced by its kind's mark."""
    out, end = [], 0
    for kind, a, b in secret_spans(text):
        if a >= end:
            out += [text[end:a], mark.format(kind)]
        end = max(end, b)
    return "".join([*out, text[end:]]) if out else text


def without_secrets(docs: DataFrame) -> DataFrame:
    """All documents, their secrets replaced by marks; ``n_chars`` follows the text."""
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(redact, na_action="ignore")

    clean = F.pandas_udf(run, "string")
    columns = {"text": clean("text")}
    out = in_small_batches(docs).withColumns(columns)
    if "n_chars" in docs.columns:
        changed = F.length("text") != F.length("_before")
        out = docs.withColumn("_before", F.col("text")).withColumns(columns).withColumn(
            "n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select(docs.columns)


def secret_digests(docs: DataFrame) -> DataFrame:
    """Number of secrets of each known form in every row, a digest of their places, and all
    places as text (kind:start:end, comma-joined)."""
    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)))

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s.kind != "novel")
    return find_secrets(docs).select("doc_id", *map(count, KINDS[:3]), F.sha2(joined(known), 256).alias("base_sha256"),
                                     joined(F.col("spans")).alias("spans"))
