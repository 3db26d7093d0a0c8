"""Groups of spelling variants: words that one inserted, deleted or replaced letter turns into each other.

One such edit moves a word's vector of letter counts by at most two (in L1 distance). So k-d trees over
these vectors, one per word length, find the few words worth comparing letter by letter. The upper
part of each tree, built from a sample, deals all words into cells. Each task then grows the tree of its
cell, and every word visits the cells and leaves whose box lies near enough.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm import bytewords
from riskframe.session import cut_lineage

#: Dimensions of a letter-count vector: a to z, and six shared by all letters beyond ASCII.
DIMENSIONS = 32
_DIMENSION = np.array([c - 97 if 97 <= c < 123 else 26 + c % 6 for c in range(256)])
REACH = 2


class Split(NamedTuple):
    """An inner node: counts of letter ``dimension`` up to ``most`` go to ``low``."""

    dimension: int
    most: int
    low: object
    high: object


def letter_counts(words: np.ndarray) -> np.ndarray:
    """One vector for each row of a matrix of Latin-1 codes."""
    rows = np.arange(len(words))[:, None] * DIMENSIONS
    return np.bincount((rows + _DIMENSION[words]).reshape(-1), minlength=len(words) * DIMENSIONS).reshape(-1, DIMENSIONS)


def grow_tree(vectors: np.ndarray, rows: np.ndarray, leaf_rows: int, leaves: list[np.ndarray]) -> Split | int:
    """A k-d tree with at most ``leaf_rows`` rows a leaf, unless vectors are equal; leaves are numbers into ``leaves``."""
    if len(rows) > leaf_rows:
        own = vectors[rows]
        shares = np.stack([(own <= most).mean(axis=0) for most in range(int(own.max()))])
        most, dimension = np.unravel_index(np.abs(shares - 0.5).argmin(), shares.shape)
        if 0 < shares[most, dimension] < 1:
            low = own[:, dimension] <= most
            return Split(int(dimension), int(most), grow_tree(vectors, rows[low], leaf_rows, leaves),
                         grow_tree(vectors, rows[~low], leaf_rows, leaves))
    leaves.append(rows)
    return len(leaves) - 1


def near_leaves(tree: Split | int, vectors: np.ndarray, reach: int = REACH) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf, with the rows of ``vectors`` whose L1 distance to its box is at most ``reach``."""
    box = np.zeros((2, DIMENSIONS), np.int64)
    box[1] = np.iinfo(np.int64).max // 2
    todo = [(tree, np.arange(len(vectors)), np.zeros(len(vectors), np.int64), box)]
    while todo:
        node, rows, far, box = todo.pop()
        if not len(rows):
            continue
        if not isinstance(node, Split):
            yield node, rows
            continue
        at = vectors[rows, node.dimension]
        low, high = box[:, node.dimension]
        before = np.maximum(np.maximum(low - at, at - high), 0)
        for child, sides in ((node.low, (low, min(high, node.most))), (node.high, (max(low, node.most + 1), high))):
            now = far - before + np.maximum(np.maximum(sides[0] - at, at - sides[1]), 0)
            near = now <= reach
            smaller = box.copy()
            smaller[:, node.dimension] = sides
            todo.append((child, rows[near], now[near], smaller))


def _signature(vectors: np.ndarray) -> np.ndarray:
    """Two bits a letter; the differing bits of two words are at most their distance."""
    bits = np.array([0, 1, 3], np.uint64)[np.minimum(vectors, 2)]
    return np.bitwise_or.reduce(bits << np.arange(0, 2 * DIMENSIONS, 2, dtype=np.uint64), axis=1)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of two matrices of letters differ by exactly one edit; they are as long, or one of them by one longer."""
    if a.shape[1] == b.shape[1]:
        return np.count_nonzero(a != b, axis=1) == 1
    if a.shape[1] < b.shape[1]:
        a, b = b, a
    same_left = np.cumsum(a[:, :-1] != b, axis=1) == 0  # up to the letter that b lacks
    same_right = a[:, 1:] == b
    return (same_left | same_right).all(axis=1)


def _near_words(points: np.ndarray, queries: np.ndarray, leaf_rows: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows (query, point) that are one edit apart."""
    vectors, asked = letter_counts(points), letter_counts(queries)
    leaves: list[np.ndarray] = []
    tree = grow_tree(vectors, np.arange(len(points)), leaf_rows, leaves)
    marks, asked_marks = _signature(vectors), _signature(asked)
    found = [np.zeros((2, 0), np.int64)]
    for leaf, rows in near_leaves(tree, asked):
        own = leaves[leaf]
        for a in range(0, len(rows), max(1, (1 << 21) // len(own))):
            some = rows[a:a + max(1, (1 << 21) // len(own))]
            q, p = divmod(np.flatnonzero(np.bitwise_count(asked_marks[some][:, None] ^ marks[own]) <= REACH), len(own))
            for b in range(0, len(q), 1 << 16):
                pair = np.stack([some[q[b:b + (1 << 16)]], own[p[b:b + (1 << 16)]]])
                found.append(pair[:, _one_edit(queries[pair[0]], points[pair[1]])])
    return tuple(np.concatenate(found, axis=1))


def _letters(words: list[bytes], length: int) -> np.ndarray:
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), length)


def _search_cell(table: pa.Table) -> pa.Table:
    """For each word that visits a cell, how many of the cell's own words are near it, and the most frequent of them."""
    length = table["length"][0].as_py()
    words = [w.encode("latin-1") for w in table["word"].to_pylist()]
    own, n = table["own"].to_numpy(), table["n"].to_numpy()
    points = sorted(np.flatnonzero(own).tolist(), key=lambda k: (-n[k], words[k]))  # best first
    sizes = np.array([len(w) for w in words])
    near, best = np.zeros(len(words), np.int64), np.full(len(words), len(points))
    for size in (length - 1, length, length + 1):
        asked = np.flatnonzero(sizes == size)
        if len(asked) and points:
            q, p = _near_words(_letters([words[k] for k in points], length), _letters([words[k] for k in asked], size))
            near[asked] = np.bincount(q, minlength=len(asked))
            first = np.full(len(asked), len(points))
            np.minimum.at(first, q, p)
            best[asked] = first
    some = np.flatnonzero(near)
    form = np.array(points, np.int64)[best[some]]
    return pa.table({"word": table["word"].take(pa.array(some)), "n_near": near[some], "form_n": n[form],
                     "form": table["word"].take(pa.array(form))})


def _cells(trees: dict[int, Split | int]):
    """Tasks that send each word to its own cell, and to those of its length and the next ones that may hold a near word."""
    def run(batches):
        for batch in batches:
            text = batch.column("word")
            words = [w.encode("latin-1") for w in text.to_pylist()]
            sizes = np.array([len(w) for w in words], np.int64)
            for size in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == size)
                vectors = letter_counts(_letters([words[k] for k in rows], size))
                for length in (size - 1, size, size + 1):
                    own = np.full(len(rows), -1)
                    if length == size:
                        for cell, some in near_leaves(trees.get(length, 0), vectors, 0):
                            own[some] = cell
                    for cell, some in near_leaves(trees.get(length, 0), vectors):
                        taken = pa.array(rows[some])
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(some), length)), pa.array(np.full(len(some), cell)), text.take(taken),
                             batch.column("n").take(taken), pa.array(own[some] == cell)], ["length", "cell", "word", "n", "own"])
    return run


def near_spellings(vocabulary: DataFrame, cell_words: int = 20_000, sample_words: int = 100_000) -> DataFrame:
    """For each ``word`` (with frequency ``n``) with near words: ``n_near``, how many, and ``form``, the most frequent, with ``form_n``.

    Words hold Latin-1 characters only, and each occurs once. Ties go to the first in code-point order.
    At most ``sample_words`` of them, chosen by hash, shape the cells; all are searched.
    """
    total = vocabulary.count()
    sample = [r[0].encode("latin-1") for r in vocabulary.select("word").orderBy(F.xxhash64("word"), "word").limit(sample_words).collect()]
    leaf_rows = max(1, cell_words * len(sample) // max(1, total))
    trees = {}
    for length in {len(w) for w in sample}:
        vectors = letter_counts(_letters([w for w in sample if len(w) == length], length))
        trees[length] = grow_tree(vectors, np.arange(len(vectors)), leaf_rows, [])
    dealt = vocabulary.select("word", "n").mapInArrow(_cells(trees), "length long, cell long, word string, n long, own boolean")
    found = dealt.groupBy("length", "cell").applyInArrow(_search_cell, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("b"))
            .select("word", "n_near", F.col("b.form").alias("form"), (-F.col("b.less")).alias("form_n")))


def last_forms(links: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` to the end of each chain; returns ``word`` and ``root``. Chains have no rings."""
    ends = cut_lineage(links.select("word", F.col("form").alias("root")))
    while True:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = cut_lineage(ends.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_on")))
        ends = moved.drop("_on")
        if moved.filter("_on").isEmpty():
            return ends


def group_variants(vocabulary: DataFrame, times: int = 2) -> DataFrame:
    """Each word with the usual spelling that it is a variant of.

    A word's ``form`` is its most frequent near word, if that is at least ``times`` as frequent; else null.
    ``root`` is where following forms ends, the word itself if it has none.
    """
    vocabulary = cut_lineage(vocabulary.select("word", "n"))
    near = near_spellings(vocabulary)
    placed = cut_lineage(vocabulary.join(near, "word", "left")
                         .withColumn("_is", F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False)))
                         .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                 F.when(F.col("_is"), F.col("form")).alias("form"), F.when(F.col("_is"), F.col("form_n")).alias("form_n")))
    roots = last_forms(placed.filter("form IS NOT NULL"))
    return placed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


_LETTER = bytewords.among([*range(65, 91), *range(97, 123)])


def letter_runs(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of ASCII letters and characters from U+00C0 to U+00FF in texts end to end."""
    inside = _LETTER[data] | (data == 0xC3)  # the latter are this byte and one more
    inside[1:] |= data[:-1] == 0xC3
    return bytewords.spans(inside, at)


def _count_words(least_letters: int):
    def run(batches):
        for batch in bytewords.slices(batches, most=1 << 20):
            data, at = bytewords.utf8(batch.column("text"))
            data = bytewords.fold(data)
            starts, ends = letter_runs(data, at)
            _, example, n = np.unique(bytewords.run_hashes(data, starts, ends), return_index=True, return_counts=True)
            starts, ends = starts[example], ends[example]
            accents = np.concatenate([[0], np.cumsum(data == 0xC3)])
            enough = ends - starts - (accents[ends] - accents[starts]) >= least_letters
            yield pa.RecordBatch.from_arrays([bytewords.strings(data, starts[enough], (ends - starts)[enough]), pa.array(n[enough])], ["word", "n"])
    return run


def vocabulary(docs: DataFrame, least_letters: int = 5, least_n: int = 3) -> DataFrame:
    """``word`` and ``n`` of all letter runs (A-Z folded) that are long and frequent enough. Null texts are empty."""
    words = docs.select("text").mapInArrow(_count_words(least_letters), "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_n)
