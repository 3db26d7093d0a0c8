"""Exact deduplication through cuckoo-filter indexes over text digests.

Digests are dealt over tasks, and each task keeps an index of the live ones: a cuckoo filter of
short fingerprints finds candidates, and the full digests stored beside them, in the same
buckets, confirm every hit. A newer copy deletes the older one's entry and takes its place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.tables import read_table

PLACES = 4


class CuckooIndex:
    """Live digests with a value each; full buckets make the index grow from its stored keys."""

    def __init__(self, buckets: int = 1024, most_moves: int = 64):
        self._most_moves = most_moves
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._prints = [0] * (buckets * PLACES)  # 0: free
        self._entries: list[tuple[bytes, object] | None] = [None] * (buckets * PLACES)

    def _home(self, key: bytes) -> tuple[int, int]:
        return int.from_bytes(key[:2], "little") | 1 << 16, int.from_bytes(key[2:10], "little") & self._mask

    def _other(self, mark: int, bucket: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & self._mask

    def _find(self, key: bytes) -> int:
        mark, bucket = self._home(key)
        for b in (bucket, self._other(mark, bucket)):
            for at in range(b * PLACES, b * PLACES + PLACES):
                if self._prints[at] == mark and self._entries[at][0] == key:
                    return at
        return -1

    def get(self, key: bytes):
        at = self._find(key)
        return None if at < 0 else self._entries[at][1]

    def delete(self, key: bytes) -> bool:
        at = self._find(key)
        if at >= 0:
            self._prints[at], self._entries[at] = 0, None
        return at >= 0

    def insert(self, key: bytes, value) -> None:
        """Add a key that isn't in the index."""
        entry = (key, value)
        mark, bucket = self._home(key)
        for moves in range(self._most_moves):
            for b in (bucket, self._other(mark, bucket)):
                for at in range(b * PLACES, b * PLACES + PLACES):
                    if not self._prints[at]:
                        self._prints[at], self._entries[at] = mark, entry
                        return
            at = self._other(mark, bucket) * PLACES + moves % PLACES  # both are full: move another entry on
            bucket = at // PLACES
            mark, self._prints[at] = self._prints[at], mark
            entry, self._entries[at] = self._entries[at], entry
        live = [entry, *filter(None, self._entries)]
        self._clear((self._mask + 1) * 2)
        for e in live:
            self.insert(*e)


def _index_partition(batches):
    """Rows (digest, part, newest, rows) to the same digests with the newest id and the row count of all parts."""
    index, seen = CuckooIndex(), []
    for batch in batches:
        seen.append(batch.select(["digest", "part"]))
        for key, newest, rows in zip(*(batch.column(c).to_pylist() for c in ("digest", "newest", "rows"))):
            live = index.get(key)
            if live:
                index.delete(key)
                newest, rows = max(newest, live[0]), rows + live[1]
            index.insert(key, (newest, rows))
    for batch in seen:
        found = np.array([index.get(k) for k in batch.column("digest").to_pylist()], np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found[:, 0]), pa.array(found[:, 1])],
                                         ["digest", "part", "keep_id", "group_size"])


def _text_sha256() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)


def find_copies(docs: DataFrame, parts: int = 64) -> DataFrame:
    """For every document, the one to keep among those with the same text, and how many there are.

    Texts are equal when all their UTF-8 bytes are; null counts as empty. The largest ``doc_id``
    stays. Returns ``doc_id``, ``keep_id``, ``group_size`` and ``text_sha256`` (lower-case hex) for
    each row. Copies are first counted within ``parts`` random parts of each group, so that a text
    that fills a large share of the table is a few rows to the index and many tasks to the join.
    """
    digests = docs.select("doc_id", _text_sha256().alias("text_sha256"),
                          F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int").alias("part"))
    digests = digests.withColumn("digest", F.unhex("text_sha256"))
    counted = digests.groupBy("digest", "part").agg(F.max("doc_id").alias("newest"), F.count("*").alias("rows"))
    kept = counted.repartition("digest").mapInArrow(
        _index_partition, "digest binary, part int, keep_id long, group_size long")
    return digests.join(kept, ["digest", "part"]).select("doc_id", "keep_id", "group_size", "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each text, all columns kept; different texts stay even where they share an id."""
    kept = (find_copies(docs).filter(F.col("doc_id") == F.col("keep_id"))
            .select("doc_id", F.col("text_sha256").alias("_digest")).distinct())
    first = Window.partitionBy("doc_id", "_digest").orderBy("text")
    return (docs.withColumn("_digest", _text_sha256()).join(kept, ["doc_id", "_digest"], "left_semi")
            .withColumn("_copy", F.row_number().over(first)).filter("_copy = 1").select(docs.columns))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact-copy group of every document, and whether it is the one that stays."""
    found = find_copies(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")
