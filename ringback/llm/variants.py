"""Group spelling variants: words one edit apart, each led to the far more frequent form it stands for.

One inserted, deleted or replaced letter moves a word's letter counts by a squared distance of
at most two, and its length by at most one.  So words lie in cells by how many letters of a few
fixed groups they have; only equal and neighbouring cells can hold words one edit apart.  For two
blocks of such words one matrix product gives all squared distances between their letter counts,
and the few pairs at most two apart are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from ringback.llm import text as T
from ringback.session import ensure_checkpoint_dir

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Letters are told apart by these groups and the rest when words are dealt to cells.
GROUPS = ("ea", "iou", "nst", "rlhd")
BLOCK_LETTERS = 1 << 14
DIMENSIONS = 64
CHECKED_AT_ONCE = 1 << 20

PAIR = StructType([StructField("i", IntegerType()), StructField("j", IntegerType())])


def letter_runs(docs: DataFrame, min_letters: int = 1) -> DataFrame:
    """``(doc_id, word)``: every maximal run of letters A-Z, a-z and U+00C0 to U+00FF that is long enough, A-Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-z\\u00C0-\\u00FF]{{{min_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", F.translate("word", CAPITALS, CAPITALS.lower()).alias("word"))


def _steps() -> list[list[int]]:
    """Changes of a cell by one edit, each pair of cells from one side only; the first is no change."""
    k = len(GROUPS) + 1
    unit = np.eye(k, dtype=int)
    replaced = [unit[i] - unit[j] for i in range(k) for j in range(i)]
    return [s.tolist() for s in [np.zeros(k, int), *replaced, *unit]]


def letter_blocks(words: DataFrame) -> DataFrame:
    """``(cell, part, words, counts)``: the words (word, n) of each cell in blocks of bounded size."""
    inside = [(F.length("word") - F.length(F.translate("word", g, ""))).cast("int") for g in GROUPS]
    rest = F.length("word") - sum(inside[1:], inside[0])
    dealt = words.select("word", "n", F.array(*inside, rest).alias("cell"))
    sizes = dealt.groupBy("cell").agg(F.sum(F.greatest(F.length("word"), F.lit(16))).alias("size"))
    part = F.pmod(F.xxhash64("word"), F.ceil(F.col("size") / BLOCK_LETTERS).cast("long"))
    blocks = dealt.join(sizes, "cell").groupBy("cell", part.alias("part")).agg(F.collect_list(F.struct("word", "n")).alias("entries"))
    return blocks.select("cell", "part", F.col("entries.word").alias("words"), F.col("entries.n").alias("counts"))


def _letters(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, first, sizes): code points of all words, and where each row's begin and how many words it has."""
    texts = T.texts_of(column.flatten())
    codes = np.frombuffer(texts.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    starts = np.r_[0, np.cumsum((texts.data & 0xC0) != 0x80)][texts.offsets]
    sizes = np.diff(column.offsets.to_numpy())
    return codes, starts[np.r_[0, np.cumsum(sizes)]], sizes


def _letter_counts(words: np.ndarray) -> np.ndarray:
    n, length = words.shape
    at = np.arange(n)[:, None] * DIMENSIONS + words % DIMENSIONS
    # Single precision is exact as long as squared counts stay far below 2**24.
    return np.bincount(at.ravel(), minlength=n * DIMENSIONS).reshape(n, DIMENSIONS).astype(np.float32 if length < 1000 else np.float64)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words (rows of code points) of the same length, or ``b`` one longer, differ by exactly one edit."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    ahead = np.logical_and.accumulate(a == b[:, :-1], 1).sum(1)
    behind = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], 1).sum(1)
    return ahead + behind >= a.shape[1]


def near_words(a: np.ndarray, b: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j) of all words of two blocks that are one edit apart; within one block i < j."""
    x, y = _letter_counts(a), _letter_counts(b)
    apart = (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T)
    i, j = np.nonzero(apart <= 2)
    if same:
        i, j = i[i < j], j[i < j]
    step = max(1, CHECKED_AT_ONCE // b.shape[1])
    near = [one_edit_apart(a[i[s : s + step]], b[j[s : s + step]]) for s in range(0, len(i), step)]
    near = np.concatenate([np.zeros(0, bool), *near])
    return i[near], j[near]


@F.arrow_udf(ArrayType(PAIR))
def near_places(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Places of the near words of two blocks, the second's words as long or one longer."""
    for left, right, same in batches:
        a, first_a, n_a = _letters(left)
        b, first_b, n_b = _letters(right)
        found = []
        for r, s in enumerate(same.to_pylist()):
            x, y = a[first_a[r] : first_a[r + 1]].reshape(n_a[r], -1), b[first_b[r] : first_b[r + 1]].reshape(n_b[r], -1)
            found.append(near_words(x, y, s))
        offsets = np.r_[0, np.cumsum([len(i) for i, _ in found])]
        flat = [np.concatenate([np.zeros(0, np.int64), *side]).astype(np.int32) for side in zip(*found)] or [np.zeros(0, np.int32)] * 2
        yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays([pa.array(f) for f in flat], ["i", "j"]))


def near_pairs(words: DataFrame) -> DataFrame:
    """``(word, n, other, other_n)``: for every word (word, n), each distinct, all others one edit away."""
    blocks = letter_blocks(words).checkpoint()
    steps = F.array(*[F.array(*map(F.lit, s)) for s in _steps()])
    left = blocks.select(F.struct("cell", "part").alias("home"), F.col("words").alias("a"), F.col("counts").alias("a_n"), F.explode(steps).alias("step"))
    left = left.withColumn("cell", F.zip_with("home.cell", "step", lambda x, y: x + y)).drop("step")
    right = blocks.select("cell", "part", F.col("words").alias("b"), F.col("counts").alias("b_n"))
    # Two blocks of one cell meet once.
    met = left.join(right, "cell").where((F.col("home.cell") != F.col("cell")) | (F.col("home.part") <= F.col("part")))
    same = F.col("home") == F.struct("cell", "part")
    found = met.select("a", "a_n", "b", "b_n", F.explode(near_places("a", "b", same)).alias("at"))
    one, two = F.struct(F.get("a", "at.i").alias("word"), F.get("a_n", "at.i").alias("n")), F.struct(F.get("b", "at.j").alias("word"), F.get("b_n", "at.j").alias("n"))
    return found.select(F.explode(F.array(F.struct(one.alias("x"), two.alias("y")), F.struct(two.alias("x"), one.alias("y")))).alias("p")).select(
        "p.x.word", "p.x.n", F.col("p.y.word").alias("other"), F.col("p.y.n").alias("other_n")
    )


def follow_forms(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last form that each word of ``forms`` (word, form) leads to; forms must not go in circles.

    Every round doubles how far a word has come, so a chain of any length takes few.
    """
    now = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = now.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        now = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return now


def group_variants(words: DataFrame, min_letters: int = 6, min_count: int = 5, factor: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every different word of ``words`` (word), one row for each occurrence.

    Words of fewer letters or occurrences take no part, nor do nulls.  ``form`` is the most frequent word one
    edit away (ties: the first in code-point order) if it occurs ``factor`` times as often, else null; ``root``
    is where the forms of forms end.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(words.sparkSession)
    if factor < 2:
        raise ValueError("factor must be 2 or more, so that forms cannot lead in circles")
    known = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count).checkpoint()
    best = F.min(F.struct((-F.col("other_n")).alias("least"), F.col("other").alias("form")))
    near = near_pairs(known).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.least") >= factor * F.col("n")
    near = near.select("word", "n_near", F.when(leads, F.col("best.form")).alias("form"), F.when(leads, -F.col("best.least")).alias("form_n")).checkpoint()
    roots = follow_forms(near.where("form is not null"))
    return (
        known.join(near, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast(LongType())).alias("n_near"), "form_n")
    )
