"""Remove repeated passages: every byte inside a long string that also starts earlier in the corpus.

The order of all suffixes is induced from a sample of them. Samples are taken where the text itself
says so (the smallest hash in a sliding window), so that equal passages are sampled alike and every
string of the wanted length has a sample inside. Spark deals and sorts the samples on disk. Each task
sorts its samples' suffixes, notes the common prefix of neighbours, and then induces the order of the
suffixes to their left one byte at a time: a suffix ranks by its first byte and the rank of the next.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import bytewords
from riskframe.llm.joins import join_spread
from riskframe.operators.ranking import global_order
from riskframe.session import cut_lineage
from riskframe.tables import read_table

#: Bytes hashed at a sample; a sample repeats only where this many bytes do.
SEED = 32


def _sliding(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` over values[i:i + width] for each i that has as many values."""
    done = 1
    while 2 * done <= width:
        values = best(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return best(values[:len(values) - rest], values[rest:]) if rest else values


def sample_positions(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Samples of texts end to end: place, hash and text. Every string of ``length`` bytes in a text has one."""
    width = length - SEED + 1
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = bytewords.window_hashes(data, SEED)
    order = (hashes >> np.uint64(32)).astype(np.uint32)
    lowest = np.pad(_sliding(order, width, np.minimum), width - 1)
    # a place is a sample if it is the lowest of any window that it is in
    places = np.flatnonzero(order == _sliding(lowest, width, np.maximum))
    text = np.searchsorted(at, places, side="right") - 1
    whole = places + SEED <= at[text + 1]
    return places[whole], hashes[places[whole]], text[whole]


def _samples(length: int):
    def run(batches):
        for batch in bytewords.slices(batches, most=1 << 18):
            data, at = bytewords.utf8(batch.column("text"))
            places, hashes, text = sample_positions(data, at, length)
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ids[text]), pa.array(places - at[text])],
                                             ["seed", "doc_id", "at"])
    return run


def _repeated(batches):
    """Of the rows dealt by seed, those whose seed occurs more than once."""
    rows = [b for b in batches if b.num_rows]
    if rows:
        table = pa.Table.from_batches(rows)
        seeds = table["seed"].to_numpy()
        order = np.argsort(seeds)
        same = np.diff(seeds[order]) == 0
        often = np.zeros(len(seeds), bool)
        often[order[1:][same]] = often[order[:-1][same]] = True
        yield from table.select(["doc_id", "at"]).filter(pa.array(often)).to_batches()


def _contexts(length: int):
    """Tasks that cut out the bytes around each sample: all strings of ``length`` that hold it."""
    left = length - SEED

    def run(batches):
        for batch in bytewords.slices(b.filter(b.column("places").is_valid()) for b in batches):
            data, at = bytewords.utf8(batch.column("text"))
            lists = batch.column("places")
            text = pc.list_parent_indices(lists).to_numpy()
            places = pc.list_flatten(lists).to_numpy()
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            seeds = bytewords.window_hashes(data, SEED)[places + at[text]] if len(places) else np.zeros(0, np.uint64)
            padded = np.concatenate([np.zeros(left, np.uint8), data, np.zeros(length, np.uint8)])
            around = np.lib.stride_tricks.sliding_window_view(padded, left + length)
            for a in range(0, len(places), 20_000):
                part = slice(a, a + 20_000)
                cut = around[places[part] + at[text[part]]]
                offsets = np.arange(len(cut) + 1, dtype=np.int32) * (left + length)
                context = pa.Array.from_buffers(pa.binary(), len(cut), [None, pa.py_buffer(offsets), pa.py_buffer(cut.tobytes())])
                size = np.diff(at)[text[part]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds[part].view(np.int64)), pa.array(ids[text[part]]), pa.array(places[part]), pa.array(size), context],
                    ["seed", "doc_id", "at", "size", "context"])
    return run


def induce_repeats(context: np.ndarray, before: np.ndarray, after: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For samples in corpus order, the smallest and largest reach to the left of strings that occurred earlier.

    ``context`` has ``length - SEED`` bytes left of each sample and ``length`` from it on, of which the
    text has ``before`` and ``after``. A reach of ``length`` and -1 means that there is no such string.
    """
    n, left = len(context), length - SEED
    low, high = np.full(n, length), np.full(n, -1)
    right = np.ascontiguousarray(context[:, left:])
    order = np.argsort(right.view(f"S{length}").reshape(-1), kind="stable")
    ordered = right[order]
    differ = ordered[1:] != ordered[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
    rank, live = np.zeros(n, np.int64), np.arange(n)  # of the bytes between the string's start and the sample
    for reach in range(left + 1):
        suffix = np.zeros(n, np.int64)
        suffix[order[1:]] = np.cumsum(common < length - reach)
        if reach:
            live = live[before[live] >= reach]
            _, rank[live] = np.unique(rank[live] << 8 | context[live, left - reach], return_inverse=True)
        fits = live[after[live] >= length - reach]
        key = rank[fits] * n + suffix[fits]
        by = np.argsort(key, kind="stable")
        again = fits[by[1:][np.diff(key[by]) == 0]]
        low[again] = np.minimum(low[again], reach)
        high[again] = reach
    return low, high


def _repeats(length: int):
    def run(batches):
        rows = [b for b in batches if b.num_rows]
        if not rows:
            return
        table = pa.Table.from_batches(rows).sort_by([("doc_id", "ascending"), ("at", "ascending")])
        rows.clear()  # the contexts are large
        doc, at, size = (table[c].to_numpy() for c in ("doc_id", "at", "size"))
        context = bytewords.binary_bytes(table["context"]).reshape(len(doc), -1)
        low, high = induce_repeats(context, at, size - at, length)
        found = high >= 0
        yield pa.RecordBatch.from_arrays([pa.array(doc[found]), pa.array((at - high)[found]), pa.array((at - low + length)[found])],
                                         ["doc_id", "start", "end"])
    return run


def _cut_out(length: int):
    def run(batches):
        for batch in bytewords.slices(batches):
            rows = []
            for doc_id, text, spans, copy in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans", "is_copy"))):
                data = np.frombuffer((text or "").encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                if copy and len(data) >= length:
                    change[0] = 1
                for span in spans or ():
                    change[span["start"]] += 1
                    change[span["end"]] -= 1
                gone = np.cumsum(change[:-1]) > 0
                starts = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].any())
                rows.append((doc_id, len(data), int(gone.sum()), starts, data[~gone].tobytes()))
            doc_id, n_bytes, removed, n_spans, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, (n_bytes, removed, n_spans)), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Every text without the bytes that are part of a string of ``length`` bytes that also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or further up in the same one. Strings are judged
    on the input. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``, the
    remaining UTF-8 bytes. Null texts are empty; shorter texts than ``length`` stay whole. Of equal
    texts only the first is searched, as the others can't hold anything new. Rows equal in id and text
    count once; different texts of one id follow each other by their digest.
    """
    texts = docs.select("doc_id", "text")
    if texts.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return _remove_repeats(texts, length)
    numbered = cut_lineage(global_order(texts.distinct(), [F.col("doc_id").asc(), F.sha2("text", 256).asc()], position="_row"))
    found = _remove_repeats(numbered.select(F.col("_row").alias("doc_id"), "text"), length)
    ids = numbered.select("_row", F.col("doc_id").alias("_id"))
    return found.join(ids, found["doc_id"] == ids["_row"]).select(F.col("_id").alias("doc_id"), *found.columns[1:])


def _remove_repeats(texts: DataFrame, length: int) -> DataFrame:
    digests = texts.filter(F.octet_length("text") >= length).select("doc_id", F.xxhash64("doc_id").alias("_h"), F.sha2("text", 256).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
    copies = cut_lineage(join_spread(digests, firsts, ["digest"], "_h").filter("doc_id > first_id").select("doc_id").distinct())

    samples = texts.mapInArrow(_samples(length), "seed long, doc_id long, at long")
    often = samples.repartition("seed").mapInArrow(_repeated, "doc_id long, at long")
    places = often.join(copies, "doc_id", "left_anti").groupBy("doc_id").agg(F.array_sort(F.collect_set("at")).alias("places"))
    # both joins keep all texts, so that Spark shuffles them once
    around = texts.join(places, "doc_id", "left").mapInArrow(_contexts(length), "seed long, doc_id long, at long, size long, context binary")
    found = around.repartition("seed").mapInArrow(_repeats(length), "doc_id long, start long, end long")
    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    marks = spans.withColumn("is_copy", F.lit(False)).unionByName(copies.withColumn("is_copy", F.lit(True)), allowMissingColumns=True)
    return texts.join(marks, "doc_id", "left").mapInArrow(
        _cut_out(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred earlier."""
    found = remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
