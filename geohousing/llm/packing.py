"""Packing of documents into token sequences of fixed capacity.

Each document is tokenized once; the lengths of its pieces are counted over all rows,
the counts (no more than ``capacity`` numbers) give a plan on Spark's driver, and the plan
is looked up in parallel. See :mod:`geohousing.llm.packing_plan` for the method.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geohousing.llm.batches import in_small_batches
from geohousing.llm.packing_plan import PackingPlan
from geohousing.llm.word_tokens import word_tokens
from geohousing.session import checkpoint_dir

CAPACITY = 2048
END = (0).to_bytes(4, "little")


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer_path: str | None = None) -> DataFrame:
    """The pieces of every document: its ids and a final id 0, cut only where a document is
    longer than ``capacity``. ``task`` and ``nth`` number the pieces of each length."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, task, seen = word_tokens(tokenizer_path), TaskContext.get().partitionId(), Counter()
        for rows in batches:
            out = []
            for doc_id, ids in zip(rows["id"], tokens.encode(rows["text"])):
                ids += END
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start:start + 4 * capacity]
                    length = len(part) // 4
                    out.append((doc_id, piece, start // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]).astype(
                {"doc_id": rows["id"].dtype})
        tokens.forget()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return in_small_batches(docs).select(F.col("doc_id").alias("id"), "text").mapInPandas(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, nth long")


def pack(docs: DataFrame, capacity: int = CAPACITY, tokenizer_path: str | None = None) -> DataFrame:
    """Place of every piece in a sequence.

    Returns (``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset``). A null or empty text is one piece with the final id alone; repeated rows
    and rows without an id are packed like any other.
    """
    checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, capacity, tokenizer_path).checkpoint()
    counts = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    plan = PackingPlan({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            sequence, offset = shared.value.look_up(rows["length"].to_numpy(), rows.pop("rank").to_numpy())
            yield rows.assign(sequence_id=sequence, offset=offset)

    placed = ["doc_id", "piece", "start", "length", "ids_crc32"]
    schema = ", ".join(f"{c} {pieces.schema[c].dataType.simpleString()}" for c in placed)
    return (pieces.join(firsts, ["length", "task"]).select(*placed, (F.col("first") + F.col("nth")).alias("rank"))
            .mapInPandas(run, f"{schema}, sequence_id long, offset long"))
