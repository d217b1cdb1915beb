"""Store the token ids of a corpus as entropy-coded blocks, and read them back in parallel.

A store is a folder with two Parquet tables.  ``frequencies`` holds how often each id
occurs in the whole corpus.  ``blocks`` holds the ids of all documents in ascending
order of their ids or of a given column, some 520,000 to a block, coded as :mod:`ringback.llm.rans` says,
with the place of the block in the corpus, its documents and a checksum.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringback.llm import rans
from ringback.llm import text as T
from ringback.llm.pieces import PieceTokenizer
from ringback.session import ensure_checkpoint_dir, new_work_dir

BLOCK_TOKENS = 1 << 19
RAW = "part int, block int, start long, doc_ids array<long>, sizes array<long>, n_tokens long, ids binary, used array<long>, uses array<long>"
CODED = "part int, block int, start long, n_tokens long, doc_ids array<long>, sizes array<long>, words binary, states binary, places binary, crc32 long"
_tokenizers: dict[str, PieceTokenizer] = {}


def _batch(rows: list[dict], ddl: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [f.split(" ") for f in ddl.split(", ")]
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in fields]))


def _tokenize(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _tokenizers:  # kept while this worker lives, with the pieces it has met
            _tokenizers[path] = PieceTokenizer(path)
        tokenizer = _tokenizers[path]
        part, block, start, docs, sizes, held = TaskContext.get().partitionId(), 0, 0, [], [], []
        counts = np.zeros(max(len(tokenizer.id_bytes), end_id + 1), np.int64)

        def packed(**more) -> pa.RecordBatch:
            ids = np.concatenate(held)
            packed_ids = ids.astype("<u4" if ids.max() >> 16 else "<u2").tobytes()
            return _batch([{"part": part, "block": block, "start": start, "doc_ids": docs, "sizes": sizes, "n_tokens": len(ids), "ids": packed_ids} | more], RAW)

        for batch in batches:
            names, column = batch["doc_id"].to_pylist(), batch["text"]
            for a, b in T.slices(column):
                ids, offsets = tokenizer.encode(column.slice(a, b - a))
                ids, offsets = np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
                counts += np.bincount(ids, minlength=len(counts))
                while a < b:
                    if sum(map(len, held)) >= BLOCK_TOKENS:
                        yield packed()
                        block, start, docs, sizes, held = block + 1, start + sum(map(len, held)), [], [], []
                    i = len(offsets) - 1 - (b - a)
                    room = BLOCK_TOKENS - sum(map(len, held))
                    upto = min(len(offsets) - 1, max(i + 1, int(np.searchsorted(offsets, offsets[i] + room))))
                    held.append(ids[offsets[i] : offsets[upto]])
                    docs += names[a : a + upto - i]
                    sizes += np.diff(offsets[i : upto + 1]).tolist()
                    a += upto - i
        if held:  # the last block of a task also says how often the task met each id
            used = np.flatnonzero(counts)
            yield packed(used=used.tolist(), uses=counts[used].tolist())

    return run


def _ids(row: dict) -> np.ndarray:
    return np.frombuffer(row["ids"], "<u2" if len(row["ids"]) == 2 * row["n_tokens"] else "<u4")


def _encode(counts, begins):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.Frequencies.of(counts.value)
        for batch in batches:
            for row in batch.to_pylist():
                ids = _ids(row)
                words, states, places = rans.encode(ids, table)
                coded = {"words": words.astype("<u4").tobytes(), "states": states.astype("<u8").tobytes(), "places": places.astype("<i8").tobytes()}
                yield _batch([row | coded | {"start": row["start"] + begins.value[row["part"]], "crc32": zlib.crc32(ids.astype("<u4").tobytes())}], CODED)

    return run


def _decode(counts, digests: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.Frequencies.of(counts.value)
        for batch in batches:
            for row in batch.to_pylist():
                states = np.frombuffer(row["states"], "<u8").reshape(-1, rans.LANES)
                ids = rans.decode(row["n_tokens"], np.frombuffer(row["words"], "<u4"), states, np.frombuffer(row["places"], "<i8"), table)
                if zlib.crc32(ids.astype("<u4").tobytes()) != row["crc32"]:
                    raise ValueError(f"block {row['part']}/{row['block']} does not match its checksum")
                sizes = np.array(row["sizes"], np.int64)
                offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
                if digests:
                    raw = memoryview(ids.astype("<u4").tobytes())
                    last = pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + offsets[:-1], pa.int64()), pa.array(sizes, pa.int64()), last]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32" if digests else "ids"])

    return run


def _frequencies(spark: SparkSession, path: str):
    rows = spark.read.parquet(f"{path}/frequencies").toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"]] = rows["n"]
    return spark.sparkContext.broadcast(counts)


def write_tokens(docs: DataFrame, tokenizer_path: str, out: str, end_id: int = 0, order: str | None = None) -> None:
    """Tokenise whole texts of ``docs`` (doc_id, text) into a new store at ``out``.

    Each document ends with ``end_id``; a null or empty text is that id alone.  Documents go by
    ascending id, a null id first, and rows with equal ids by text; if ``order`` names a column, they go by that first.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    raw = new_work_dir(spark, "tokens")
    columns, keys = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text")], ["doc_id", "text"]
    if order is not None:
        columns, keys = [*columns, F.col(order).alias("_order")], ["_order", *keys]
    ordered = docs.select(*columns).repartitionByRange(keys[0]).sortWithinPartitions(*keys).select("doc_id", "text")
    ordered.mapInArrow(_tokenize(tokenizer_path, end_id), RAW).write.option("compression", "zstd").parquet(raw)
    blocks = spark.read.schema(RAW).parquet(raw)
    counts = blocks.select(F.explode(F.arrays_zip("used", "uses")).alias("c")).groupBy(F.col("c.used").alias("id")).agg(F.sum("c.uses").alias("n"))
    counts.coalesce(1).write.parquet(f"{out}/frequencies")
    # One number for each task that tokenised: where its first block begins in the corpus.
    sizes = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).toPandas().sort_values("part")
    begins = dict(zip(sizes["part"].tolist(), (sizes["n"].cumsum() - sizes["n"]).tolist()))
    encode = _encode(_frequencies(spark, out), spark.sparkContext.broadcast(begins))
    blocks.drop("used", "uses").mapInArrow(encode, CODED).write.option("compression", "uncompressed").parquet(f"{out}/blocks")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of a store; fails if a block does not match its checksum."""
    blocks = spark.read.schema(CODED).parquet(f"{path}/blocks")
    return blocks.mapInArrow(_decode(_frequencies(spark, path), digests=False), "doc_id long, start long, n_tokens long, ids array<int>")


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of a store, the CRC-32 taken over little-endian 32-bit ids."""
    blocks = spark.read.schema(CODED).parquet(f"{path}/blocks")
    return blocks.mapInArrow(_decode(_frequencies(spark, path), digests=True), "doc_id long, start long, n_tokens long, ids_crc32 long")
