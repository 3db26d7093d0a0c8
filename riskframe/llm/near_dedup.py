"""Near-duplicate documents by MinHash bands, odd sketches and a final count of shared shingles.

Documents with the same set of word shingles are one class from the start. MinHash bands propose
pairs of classes; an odd sketch, the parity bitmap of a document's MinHash samples, estimates their
similarity from the population count of an XOR; what may reach the threshold is confirmed on the
full sets. Within a band only the smallest member is compared with all others first. Wherever a band
then still holds separate components, their members are compared across, so that no link is lost; odd
sketches of the full sets, which never overstate a difference, keep that to pairs that do link.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import bytewords
from riskframe.llm.components import connected_components
from riskframe.llm.joins import join_spread
from riskframe.session import cut_lineage
from riskframe.tables import read_table

BANDS, ROWS, SKETCH_BITS = 32, 4, 512
SAMPLES = BANDS * ROWS


def _shingle_sets(batch: pa.RecordBatch, words: int):
    """The sorted distinct shingle hashes of each document; short ones have their whole sequence."""
    found = bytewords.words(batch.column("text"), bytewords.WHITE_SPACE)
    shingles = bytewords.ngrams(found.hashes, tuple(range(words)))
    for a, b in zip(found.bounds.tolist(), found.bounds[1:].tolist()):
        if b - a >= words:
            s = np.sort(shingles[a:b - words + 1])
            yield s[np.append(True, s[1:] != s[:-1])]
        else:
            yield bytewords.ngrams(found.hashes[a:b], tuple(range(b - a))) if b > a else shingles[:0]


def _lists(x: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.reshape(-1))


def _sign(words: int):
    """Tasks that return each document's set size, set fingerprint, band hashes and odd sketch."""
    def run(batches):
        rng = np.random.default_rng(20)
        factor = rng.integers(0, 1 << 32, (SAMPLES, 1), np.uint32) | np.uint32(1)
        shift = rng.integers(0, 1 << 32, (SAMPLES, 1), np.uint32)
        numbers = np.arange(SAMPLES, dtype=np.uint64)
        for batch in bytewords.slices(batches):
            size, key = np.zeros(batch.num_rows, np.int64), np.zeros((batch.num_rows, 2), np.uint64)
            lowest = np.zeros((batch.num_rows, SAMPLES), np.uint32)
            for d, s in enumerate(_shingle_sets(batch, words)):
                size[d] = len(s)
                key[d] = s.sum(dtype=np.uint64), bytewords.mix(s).sum(dtype=np.uint64)
                low = (s >> np.uint64(32)).astype(np.uint32)
                for a in range(0, len(low), 8192):
                    part = (factor * low[a:a + 8192] + shift).min(axis=1)
                    lowest[d] = np.minimum(lowest[d], part) if a else part
            samples = bytewords.mix(lowest.astype(np.uint64) | numbers << np.uint64(32))
            bands = samples.reshape(-1, BANDS, ROWS)
            band = np.zeros(bands.shape[:2], np.uint64)
            for r in range(ROWS):
                band = bytewords.mix(band * np.uint64(3) + bands[:, :, r])
            sketch = np.stack([_parity(s) for s in samples]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), pa.array(key[:, 0].view(np.int64)), pa.array(key[:, 1].view(np.int64)),
                 _lists(band.view(np.int64)), _lists(sketch)], ["doc_id", "n_shingles", "key1", "key2", "bands", "sketch"])
    return run


def _parity(values: np.ndarray) -> np.ndarray:
    """The odd sketch of a set: one bit per bin, on where an odd number of values fall."""
    return np.packbits(np.bincount((values % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS).astype(np.uint8) & 1)


def _sets(words: int):
    """Tasks that return each document's shingle hashes and their odd sketch."""
    def run(batches):
        for batch in bytewords.slices(batches):
            sets = list(_shingle_sets(batch, words))
            bounds = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(bounds, np.concatenate(sets).view(np.int64)),
                 _lists(np.stack([_parity(s) for s in sets]).view(np.int64))], ["doc_id", "shingles", "parity"])
    return run


def sketch_limit(similarity: float, deviations: float = 5.0) -> float:
    """The largest XOR population count that pairs at this similarity reach, but for a chance under one in a million."""
    differing = 2 * SAMPLES * (1 - similarity)
    even = (1 - 2 / SKETCH_BITS) ** differing
    spread = math.sqrt(4 * SAMPLES * similarity * (1 - similarity) * even ** 2 + differing ** 2 / SKETCH_BITS)
    return SKETCH_BITS * (1 - even) / 2 + deviations * spread


def _xor_count(a: str, b: str) -> Column:
    return sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(SKETCH_BITS // 64)), F.lit(0))


def _similar(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) that the sketches don't rule out."""
    one = sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sketch_a"))
    two = sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sketch_b"))
    return cut_lineage(pairs.join(one, "a").join(two, "b")
                       .filter(_xor_count("sketch_a", "sketch_b") <= sketch_limit(percent / 100)).select("a", "b"))


def _shingles(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    return cut_lineage(docs.join(ids.distinct(), "doc_id", "left_semi").mapInArrow(_sets(words), "doc_id long, shingles array<long>, parity array<long>"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs whose sets share at least ``percent`` of their union."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return cut_lineage(both.filter(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b"))


def _mixed(members: DataFrame, components: DataFrame) -> DataFrame:
    """The members of bands that hold several components, with their ``component``."""
    placed = (members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("component", F.coalesce("component", "doc_id")))
    bands = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return cut_lineage(placed.join(bands.select("band"), "band", "left_semi"))


def _links_left(members: DataFrame, links: DataFrame, firsts: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The links between members of a band that the given links leave in separate components."""
    mixed = _mixed(members, connected_components(links))
    sets = _shingles(docs, mixed.select("doc_id"), words)
    facts = sets.select("doc_id", F.size("shingles").alias("n"), "parity").join(firsts.select("doc_id", "bands"), "doc_id")
    one = cut_lineage(mixed.join(facts, "doc_id"))
    two = one.toDF(*("band" if c == "band" else f"{c}_b" for c in one.columns))
    # bins of odd count are at most as many as the shingles that only one of the two has
    near = (100 + percent) * _xor_count("parity", "parity_b") <= (100 - percent) * (F.col("n") + F.col("n_b"))
    first = F.array_min(F.array_intersect("bands", "bands_b")) == F.col("band")  # else each shared band makes a row
    pairs = (one.join(two, "band").filter((F.col("component") < F.col("component_b")) & near & first)
             .select(F.col("doc_id").alias("a"), F.col("doc_id_b").alias("b")))
    return _confirmed(cut_lineage(pairs), sets, percent)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Words are split at ASCII white space with A-Z folded; a document's set holds its distinct runs
    of ``words`` words, or its whole sequence if that is shorter. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to. Documents without words, null and empty
    ones too, stay alone.
    """
    texts = docs.select("doc_id", "text")
    signed = cut_lineage(texts.mapInArrow(_sign(words), "doc_id long, n_shingles long, key1 long, key2 long, "
                                                        "bands array<long>, sketch array<long>"))
    filled = signed.filter("n_shingles > 0")
    classes = cut_lineage(filled.groupBy("key1", "key2", "n_shingles").agg(F.min("doc_id").alias("first_id")))
    firsts = filled.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1").drop("n")
    members = cut_lineage(banded.join(shared, "band"))
    pairs = members.filter("doc_id <> first_id").select(F.col("first_id").alias("a"), F.col("doc_id").alias("b")).distinct()
    near = _similar(pairs, firsts, percent)
    sets = _shingles(texts, near.select(F.explode(F.array("a", "b")).alias("doc_id")), words)
    links = _confirmed(near, sets, percent)
    more = _links_left(members.drop("first_id"), links, firsts, texts, words, percent)
    found = connected_components(links.unionAll(more))

    placed = join_spread(classes, found.withColumnRenamed("node", "first_id"), ["first_id"], "key1", 1)
    placed = placed.select("key1", "key2", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    joined = join_spread(signed.select("doc_id", "key1", "key2", "n_shingles"), placed, ["key1", "key2", "n_shingles"], "doc_id")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each near-duplicate component, with all its columns."""
    kept = near_duplicates(docs, words, percent).filter("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, on runs of three words at a similarity of 0.85."""
    found = near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]), 3, 85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
