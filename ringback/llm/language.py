"""Tell the language of texts with error-correcting output codes.

Every language gets a codeword of bits.  One binary classifier for each bit adds up
the log-odds of the text's character n-grams between the languages with that bit and
those without.  A text goes to the codeword with the least loss over all bits, each
bit weighted by how well it separates the training documents, so a few wrong bits do
not change the answer.  Texts whose two best codewords are close are flagged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringback.llm import text as T
from ringback.session import ensure_checkpoint_dir

BUCKETS = 1 << 16
SHARPNESS = 10.0
AMBIGUOUS = 0.8
LOWER = np.arange(256, dtype=np.uint32)
LOWER[0x41:0x5B] += 32


def codewords(n: int) -> np.ndarray:
    """A row of +1/-1 for each of ``n`` languages: every way to split up to 5, random even splits beyond."""
    if n <= 5:
        bits = np.array([[(mask >> i) & 1 for mask in range(1, 2 ** max(n - 1, 0))] for i in range(n)]).reshape(n, -1)
    else:
        rng, width = np.random.default_rng(7), int(12 * np.log2(n))
        bits = np.array([rng.permutation(n) % 2 for _ in range(width)]).T
    return bits * 2 - 1


def trigrams(texts: T.Texts) -> np.ndarray:
    """Bucket of each byte with the two before it, lower-cased; a text begins after two spaces."""
    data, starts = LOWER[texts.data], texts.offsets[:-1][np.diff(texts.offsets) > 0]
    one, two = np.roll(data, 1), np.roll(data, 2)
    one[starts] = two[starts] = 32
    second = starts[(starts + 1 < len(data))] + 1
    two[second] = 32
    return ((data | one << 8 | two << 16) * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        column, langs = batch["text"], np.array(batch["lang"].to_pylist(), object)
        for a, b in T.slices(column):
            texts = T.texts_of(column.slice(a, b - a))
            grams, owner = trigrams(texts), np.repeat(langs[a:b], np.diff(texts.offsets))
            for lang in set(langs[a:b]):
                counts[lang] = counts.get(lang, 0) + np.bincount(grams[owner == lang], minlength=BUCKETS)
    for lang, found in counts.items():
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(found[used], pa.int64())], ["lang", "bucket", "n"])


def bit_weights(counts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Log-odds of every bucket for each bit, from n-gram counts of the languages (one a row)."""
    rates = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    with_bit, without = (codes > 0).astype(float), (codes < 0).astype(float)
    odds = np.log(with_bit.T @ rates / with_bit.sum(0)[:, None]) - np.log(without.T @ rates / without.sum(0)[:, None])
    return odds.astype(np.float32)


def _margins(weights):
    @F.arrow_udf("array<double>")
    def margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bits = weights.value
        for column in batches:
            out = np.zeros((len(column), len(bits)))
            for a, b in T.slices(column):
                texts = T.texts_of(column.slice(a, b - a))
                sizes, grams = np.diff(texts.offsets), trigrams(texts)
                some = np.flatnonzero(sizes)
                for j in range(len(bits) if len(some) else 0):
                    out[a + some, j] = np.add.reduceat(bits[j][grams], texts.offsets[some], dtype=np.float64) / sizes[some]
            yield pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * len(bits), pa.int32()), pa.array(out.ravel()))

    return margins


def _decoded(langs: list[str], codes: np.ndarray, trust: list[float]) -> Column:
    """Candidates (loss, order, lang), best first; each bit's logistic loss counts by its trust."""
    candidates = []
    for i, lang in enumerate(langs):
        loss = F.lit(0.0)
        for j, bit in enumerate(codes[i]):
            loss = loss + trust[j] * F.log1p(F.exp(-float(bit) * SHARPNESS * F.col("margins")[j]))
        candidates.append(F.struct(loss.alias("loss"), F.lit(i).alias("place"), F.lit(lang).alias("lang")))
    return F.array_sort(F.array(*candidates))


def detect_language(docs: DataFrame, folds: int = 3, held_out_fold: int = 1) -> DataFrame:
    """``(doc_id, held_out, lang_pred, score, ambiguous)`` for every row of ``docs``.

    Learns from text and ``lang`` of documents with a ``lang`` whose id, as text, does not have the
    CRC-32 remainder ``held_out_fold`` by ``folds``.  ``score`` is the share of the best language among
    all, from 0 to 1, and ``ambiguous`` marks scores under 0.8.  A text that is null or has no letter
    gets ``und`` with score 0, as does every text when nothing could be learned.  A null id is held out.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == held_out_fold, F.lit(True))
    train = docs.where(~held_out & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counted = train.select("text", "lang").mapInArrow(_count, "lang string, bucket int, n long")
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    totals = table.groupby("lang")["n"].sum()
    langs = sorted(totals.index, key=lambda x: (-totals[x], x))
    if not langs:
        return docs.select("doc_id", held_out.alias("held_out"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    counts, codes = np.zeros((len(langs), BUCKETS)), codewords(len(langs))
    counts[[langs.index(x) for x in table["lang"]], table["bucket"]] = table["n"]
    weights = spark.sparkContext.broadcast(bit_weights(counts, codes))
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    known = docs.select("doc_id", "lang", held_out.alias("held_out"), readable.alias("readable"), _margins(weights)("text").alias("margins")).checkpoint()
    trust = [1.0] * codes.shape[1]
    if trust:
        sign = F.create_map(*[F.lit(x) for i, lang in enumerate(langs) for x in (lang, codes[i].tolist())])
        right = [F.avg((F.col("margins")[j] * F.col("sign")[j] > 0).cast("double")) for j in range(len(trust))]
        rows = known.where(~F.col("held_out") & F.col("readable")).withColumn("sign", sign[F.col("lang")])
        trust = [max(0.0, 2 * (x if x is not None else 1.0) - 1) for x in rows.agg(*right).first()]
    best = known.withColumn("ranked", _decoded(langs, codes, trust))
    share = 1 / F.aggregate("ranked", F.lit(0.0), lambda s, x: s + F.exp(F.col("ranked")[0]["loss"] - x["loss"]))
    return best.select(
        "doc_id",
        "held_out",
        F.when(F.col("readable"), F.col("ranked")[0]["lang"]).otherwise("und").alias("lang_pred"),
        F.when(F.col("readable"), share).otherwise(0.0).alias("score"),
    ).withColumn("ambiguous", F.col("score") < AMBIGUOUS)
