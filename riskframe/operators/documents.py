"""Page, box and word tables of statement documents.

Spatial matches never compare every pair of boxes on a page. Alignment uses a
band join on each edge (bucketed by the tolerance), overlap and containment use
a grid join (boxes are listed in the grid cells they cover), so the candidate
pairs are only those that can match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EDGES = ("x0", "y0", "x1", "y1")


def rotate_box(box: Column, rotation: Column, width: Column, height: Column) -> Column:
    """Map a box onto a page rotated by 90, 180 or 270 degrees; other rotations leave it unchanged."""
    x0, y0, x1, y1 = box["x0"], box["y0"], box["x1"], box["y1"]

    def mk(a, b, c, d):
        return F.struct(a.alias("x0"), b.alias("y0"), c.alias("x1"), d.alias("y1"))

    return (F.when(rotation == 90, mk(width - y1, x0, width - y0, x1))
            .when(rotation == 180, mk(width - x1, height - y1, width - x0, height - y0))
            .when(rotation == 270, mk(y0, height - x1, y1, height - x0))
            .otherwise(mk(x0, y0, x1, y1)))


def aligned_pairs(labels: DataFrame, rects: DataFrame, keys: Sequence[str], tol: float = 10.0) -> DataFrame:
    """Pairs (same keys) where any one edge of the label and the rectangle differ by at most ``tol``.

    Inputs carry ``keys``, ``seq`` and a ``box`` struct. Each rectangle edge is
    placed in the bucket ``floor(value / tol)``; each label edge probes its own
    bucket and both neighbours, so the equi-join finds every aligned pair and no
    others survive the exact filter. Output: keys, label_seq, rect_seq, both boxes.
    """
    def edges(df: DataFrame, probe: bool) -> DataFrame:
        e = F.explode(F.array(*[F.struct(F.lit(n).alias("edge"), df["box"][n].alias("v")) for n in EDGES]))
        out = df.select(*keys, "seq", "box", e.alias("_e")).select(*keys, "seq", "box", "_e.edge", "_e.v")
        b = F.floor(F.col("v") / F.lit(tol))
        if probe:
            return out.select("*", F.explode(F.array(b - 1, b, b + 1)).alias("bucket"))
        return out.withColumn("bucket", b)

    lab = edges(labels, True).select(*keys, F.col("seq").alias("label_seq"), F.col("box").alias("label_box"),
                                     "edge", "bucket", F.col("v").alias("_lv"))
    rec = edges(rects, False).select(*[F.col(k).alias(f"_r_{k}") for k in keys], F.col("seq").alias("rect_seq"),
                                     F.col("box").alias("rect_box"), F.col("edge").alias("_redge"),
                                     F.col("bucket").alias("_rb"), F.col("v").alias("_rv"))
    cond = [F.col(k) == F.col(f"_r_{k}") for k in keys] + [F.col("edge") == F.col("_redge"),
                                                           F.col("bucket") == F.col("_rb")]
    hits = lab.join(rec, cond).filter(F.abs(F.col("_lv") - F.col("_rv")) <= F.lit(tol))
    return hits.select(*keys, "label_seq", "rect_seq", "label_box", "rect_box").dropDuplicates(
        [*keys, "label_seq", "rect_seq"])


def grid_cells(box: Column, cell: float) -> Column:
    """All grid cells (as ``cx * 2^20 + cy``) that a box touches."""
    cx = F.sequence(F.floor(box["x0"] / cell).cast("long"), F.floor(box["x1"] / cell).cast("long"))
    cy = F.sequence(F.floor(box["y0"] / cell).cast("long"), F.floor(box["y1"] / cell).cast("long"))
    return F.flatten(F.transform(cx, lambda x: F.transform(cy, lambda y: x * F.lit(1 << 20) + y)))


def overlapping_pairs(a: DataFrame, b: DataFrame, keys: Sequence[str], cell: float = 64.0) -> DataFrame:
    """Pairs of boxes (same keys) whose intersection has positive area, found through shared grid cells.

    Inputs carry ``keys``, ``seq`` and ``box``; output keys, ``a_seq`` and ``b_seq``.
    """
    left = a.select(*keys, F.col("seq").alias("a_seq"), F.col("box").alias("a_box"),
                    F.explode(grid_cells(F.col("box"), cell)).alias("_cell"))
    right = b.select(*[F.col(k).alias(f"_b_{k}") for k in keys], F.col("seq").alias("b_seq"),
                     F.col("box").alias("b_box"), F.explode(grid_cells(F.col("box"), cell)).alias("_bcell"))
    cond = [F.col(k) == F.col(f"_b_{k}") for k in keys] + [F.col("_cell") == F.col("_bcell")]
    pa, pb = F.col("a_box"), F.col("b_box")
    overlap = ((F.least(pa["x1"], pb["x1"]) > F.greatest(pa["x0"], pb["x0"]))
               & (F.least(pa["y1"], pb["y1"]) > F.greatest(pa["y0"], pb["y0"])))
    return left.join(right, cond).filter(overlap).select(*keys, "a_seq", "b_seq").distinct()


def words_inside(rects: DataFrame, words: DataFrame, keys: Sequence[str], cell: float = 64.0) -> DataFrame:
    """Words whose box lies wholly within a rectangle (edges included), same keys.

    A contained word's top-left corner lies in one of the rectangle's cells, so
    each word is listed once and each rectangle in the cells it covers.
    """
    r = rects.select(*keys, F.col("seq").alias("rect_seq"), F.col("box").alias("rect_box"),
                     F.explode(grid_cells(F.col("box"), cell)).alias("_cell"))
    wb = F.col("box")
    w = words.select(*[F.col(k).alias(f"_w_{k}") for k in keys], "word_no", "word", "source",
                     F.col("box").alias("word_box"),
                     (F.floor(wb["x0"] / cell).cast("long") * F.lit(1 << 20)
                      + F.floor(wb["y0"] / cell).cast("long")).alias("_wcell"))
    cond = [F.col(k) == F.col(f"_w_{k}") for k in keys] + [F.col("_cell") == F.col("_wcell")]
    rb, bx = F.col("rect_box"), F.col("word_box")
    inside = ((bx["x0"] >= rb["x0"]) & (bx["y0"] >= rb["y0"]) & (bx["x1"] <= rb["x1"]) & (bx["y1"] <= rb["y1"]))
    return r.join(w, cond).filter(inside).select(*keys, "rect_seq", "word_no", "word", "source")


def join_words(words: Column) -> Column:
    """Join an array of struct(word_no, word) by single spaces in word_no order."""
    return F.array_join(F.transform(F.array_sort(words), lambda s: s["word"]), " ")


def tokens(text: Column) -> Column:
    """Whitespace-separated pieces of a text (no empty pieces)."""
    stripped = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.filter(F.split(stripped, r"\s+"), lambda t: t != F.lit(""))
