"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

The model is fitted online with FTRL-proximal: every coordinate has its own learning rate and an
L1 threshold, so that most weights stay exactly zero. What remains is a short list of (slot,
weight) pairs, bounded by the number of slots, which every scoring task gets as a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import bytewords
from riskframe.tables import read_table

#: Words at these offsets form a feature: single words, pairs, and pairs that skip one word.
PATTERNS = ((0,), (0, 1), (0, 2))
#: Beginnings of words, in bytes, that count as words too, so that a model learns families of words.
STEMS = (4, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """Non-zero weights by slot, and the intercept."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float
    bits: int


def _features(texts: pa.Array, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each pattern and stem length, the slots of all documents end to end and each one's document."""
    found = bytewords.words(texts, bytewords.NOT_ALPHANUMERIC, STEMS)
    doc = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
    for hashes, offsets in [*((found.hashes, p) for p in PATTERNS), *((h, (0,)) for h in found.stems.values())]:
        slots = (bytewords.ngrams(hashes, offsets) >> np.uint64(64 - bits)).astype(np.int64)
        last = offsets[-1]
        whole = doc[:len(slots)] == doc[last:last + len(slots)]
        yield slots[whole], doc[:len(slots)][whole]


def _distinct_slots(bits: int):
    def run(batches):
        for batch in bytewords.slices(batches):
            slots, docs = map(np.concatenate, zip(*_features(batch.column("text"), bits)))
            keys = np.unique((docs << bits) | slots)
            cuts = np.searchsorted(keys >> bits, np.arange(batch.num_rows + 1))
            values = (keys & ((1 << bits) - 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.ListArray.from_arrays(cuts.astype(np.int32), values)],
                ["doc_id", "label", "slots"])
    return run


def _ftrl(bits: int, alpha: float, beta: float, l1: float, l2: float, epochs: int, least: int):
    """A task that fits the model on all rows it gets and returns its non-zero weights; slot -1 is the intercept."""
    def run(frames):
        frames = [f for f in frames if len(f)]
        if not frames:
            return
        rows = pd.concat(frames, ignore_index=True)
        rows = rows.sort_values("doc_id", kind="stable")
        size = 1 << bits
        z, n = np.zeros(size + 1), np.zeros(size + 1)
        common = np.bincount(np.concatenate(rows["slots"].to_list()), minlength=size) >= least
        examples = [(np.append(s[common[s]], size), y) for s, y in zip(rows["slots"], rows["label"])]
        order = np.random.default_rng(7)

        def weight(zs, ns):
            return np.where(np.abs(zs) <= l1, 0.0, (np.sign(zs) * l1 - zs) / ((beta + np.sqrt(ns)) / alpha + l2))

        for _ in range(epochs):
            for k in order.permutation(len(examples)):
                at, y = examples[k]
                zs, ns = z[at], n[at]
                w = weight(zs, ns)
                g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - y
                z[at] = zs + g - (np.sqrt(ns + g * g) - np.sqrt(ns)) / alpha * w
                n[at] = ns + g * g
        w = weight(z, n)
        kept = np.flatnonzero(w)
        yield pd.DataFrame({"slot": np.where(kept == size, -1, kept), "weight": w[kept]})
    return run


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = 20_000, bits: int = 20,
        alpha: float = 1.0, beta: float = 1.0, l1: float = 5.0, l2: float = 0.1, epochs: int = 4,
        least: int = 5) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Features in fewer than ``least`` of them are left out, so that rare word pairs aren't learnt by heart.
    ``labels`` has ``doc_id`` and a 0/1 column; rows where either is null take no part, and of
    repeated ids the higher label counts. Without labelled documents every score is one half.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("double").alias("label")).dropna()
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    slots = rows.mapInArrow(_distinct_slots(bits), "doc_id long, label double, slots array<int>")
    found = (slots.repartition(1).mapInPandas(_ftrl(bits, alpha, beta, l1, l2, epochs, least), "slot long, weight double")
             .toPandas())
    own = found["slot"] < 0
    return ToxicityModel(found["slot"][~own].to_numpy(), found["weight"][~own].to_numpy(),
                         float(found["weight"][own].sum()), bits)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; null and empty texts get the intercept's score."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        m = shared.value
        table = np.zeros(1 << m.bits)
        table[m.slots] = m.weights
        for batch in bytewords.slices(batches):
            slots, documents = [], []
            for s, d in _features(batch.column("text"), m.bits):
                used = np.flatnonzero(table[s])
                slots.append(s[used])
                documents.append(d[used])
            keys = np.unique((np.concatenate(documents) << m.bits) | np.concatenate(slots))  # presence, not counts
            total = m.intercept + np.bincount(keys >> m.bits, table[keys & ((1 << m.bits) - 1)], batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of all documents, by a checksum of the id, whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def fit_on_folder(docs: DataFrame, data_dir: str) -> ToxicityModel:
    labels = read_table(docs.sparkSession, data_dir, "labels", ["doc_id", "toxic"])
    return fit(docs, labels.filter(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity score and decision for every document; a third of the labels is held out for evaluation."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return (score(docs, fit_on_folder(docs, data_dir))
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
