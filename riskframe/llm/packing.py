"""Pack tokenized documents into sequences of a fixed length, with a bounded number open at a time.

Each task keeps a few open windows and puts every document into the one that it fills best. When
none has room, the fullest is topped up with the beginning of the document and leaves. What is open
at the end of the tasks is merged in a second, small pass.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from riskframe.llm import bytewords
from riskframe.session import cut_lineage
from riskframe.tables import read_table

WIDTH = 4  # bytes of a token id
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
COLUMNS = [c.split()[0] for c in PIECES.split(", ")]


#: ASCII signs, but for the apostrophe, which may begin a contraction.
_SIGNS = bytewords.among(b for b in range(33, 127) if not chr(b).isalnum() and b != 39)
_WHITE = bytewords.among(bytewords.WHITE_SPACE)
_LETTER = bytewords.among(range(97, 123))
_SECOND = bytewords.among(b for b in range(0x80, 0xC0) if b not in (0x97, 0xB7))


def word_pieces(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of runs without white space, cut before signs that follow a small Latin-1 letter."""
    letter = _LETTER[data]
    letter[1:] |= (data[:-1] == 0xC3) & _SECOND[data[1:]]
    cut = _SIGNS[data]
    cut[1:] &= letter[:-1]
    return bytewords.spans(~_WHITE[data], at, cut)


class WordTokenizer:
    """Token ids of whole texts through a cache of their words, in arrays.

    Tokenizers that fold case, drop white space and never join what it separates give a text the ids of
    its words, one after the other. For all others, whole texts are encoded. Words are known by 64-bit
    hashes. A full cache keeps the half that was used most.
    """

    def __init__(self, path: str, most_words: int = 1_000_000):
        self._tokenizer, self._most = Tokenizer.from_file(path), most_words
        self._keys, self._uses = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # sorted hashes of known words
        self._from, self._size = np.zeros(0, np.int64), np.zeros(0, np.int64)  # where each one's ids are
        self._pool = np.zeros(0, "<u4")
        config = json.loads(self._tokenizer.to_str())
        suffix, splits = config["model"].get("end_of_word_suffix"), self._tokenizer.pre_tokenizer
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [t.content.lower().encode() for t in added]
        self.by_word = bool(
            suffix and splits and [p for p, _ in splits.pre_tokenize_str("a b. c, d")] == ["a", "b", ".", "c", ",", "d"]
            and '"Lowercase"' in json.dumps(config["normalizer"]) and not any(t.lstrip or t.rstrip or t.single_word for t in added))
        if self.by_word:
            vocabulary = self._tokenizer.get_vocab()
            self._ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            self._plain = Tokenizer.from_file(path)  # for words of small letters, which need no normalizing
            self._plain.normalizer = normalizers.Sequence([])

    def _encode(self, texts: list[str], tokenizer: Tokenizer | None = None) -> list[np.ndarray]:
        found = (tokenizer or self._tokenizer).encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4") for e in found]

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words end to end, and how many each has."""
        simple = np.array([w.isalpha() and w.islower() and max(w) < "\u0100" for w in words], bool)
        sizes, parts, order = np.zeros(len(words), np.int64), [], []
        groups = [g for g in np.split(np.flatnonzero(simple), range(500, int(simple.sum()), 500)) if len(g)]
        rest = [np.flatnonzero(~simple)]
        # a text of as many word ends as words has one for each of them
        for group, ids in zip(groups, self._encode([" ".join([words[k] for k in g]) for g in groups], self._plain)):
            cuts = np.flatnonzero(self._ends[ids]) + 1
            if len(cuts) == len(group):
                sizes[group] = np.diff(cuts, prepend=0)
                parts.append(ids)
                order.append(group)
            else:
                rest.append(group)
        rest = np.concatenate(rest)
        single = self._encode([words[k] for k in rest])
        sizes[rest] = [len(i) for i in single]
        order = np.concatenate([*order, rest])
        return bytewords.gather(np.concatenate([*parts, *single, np.zeros(0, "<u4")]),
                         (np.cumsum(sizes[order]) - sizes[order])[np.argsort(order)], sizes), sizes

    def _add(self, keys: np.ndarray, words: list[str]) -> None:
        ids, sizes = self._learn(words)
        at = np.searchsorted(self._keys, keys)
        self._from = np.insert(self._from, at, len(self._pool) + np.cumsum(sizes) - sizes)
        self._size, self._uses = np.insert(self._size, at, sizes), np.insert(self._uses, at, 0)
        self._keys = np.insert(self._keys, at, keys)
        self._pool = np.concatenate([self._pool, ids])

    def _make_room(self) -> None:
        kept = np.sort(np.argsort(-self._uses, kind="stable")[:self._most // 2])
        self._pool = bytewords.gather(self._pool, self._from[kept], self._size[kept])
        self._keys, self._size, self._uses = self._keys[kept], self._size[kept], self._uses[kept] // 2
        self._from = np.cumsum(self._size) - self._size

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian 32-bit values; null texts have none."""
        data, at = bytewords.utf8(texts)
        raw = data.tobytes()
        small = raw.lower()  # of ASCII letters only
        if not self.by_word or any(t in small for t in self._added):
            return [i.tobytes() for i in self._encode(pc.fill_null(texts, "").to_pylist())]
        if len(self._keys) > self._most:
            self._make_room()
        if b"\xCC" in raw or b"\xCD" in raw:  # combining marks: some form one character with a small letter only
            small = raw
        data = np.frombuffer(small, np.uint8)
        starts, ends = word_pieces(data, at)
        keys, which = np.unique(bytewords.run_hashes(data, starts, ends), return_inverse=True)
        new = ~np.isin(keys, self._keys, assume_unique=True)
        example = np.zeros(len(keys), np.int64)
        example[which] = np.arange(len(which))
        some = example[new]
        self._add(keys[new], [small[a:b].decode() for a, b in zip(starts[some].tolist(), ends[some].tolist())])
        place = np.searchsorted(self._keys, keys)
        self._uses[place] += 1
        size = self._size[place][which]
        ids = bytewords.gather(self._pool, self._from[place][which], size).tobytes()
        cuts = (WIDTH * np.concatenate([[0], np.cumsum(size)])[np.searchsorted(starts, at)]).tolist()
        return [ids[a:b] for a, b in zip(cuts, cuts[1:])]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process, so that its cache lasts."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


class WindowPacker:
    """Open windows of pieces (document, start, ids, tokens of the document)."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.open: list[tuple[int, list]] = []

    def add(self, doc_id: int, start: int, ids: bytes, doc_tokens: int) -> Iterator[list]:
        """Place one piece; yields the windows that this completes, all of them full."""
        while ids:
            length = len(ids) // WIDTH
            room = [self.capacity - used for used, _ in self.open]
            fitting = [(r, k) for k, r in enumerate(room) if r >= length]
            if fitting:
                k = min(fitting)[1]
            elif length < self.capacity and len(self.open) < self.most_open:
                k = len(self.open)
                self.open.append((0, []))
            elif length >= self.capacity:
                yield [(doc_id, start, ids[:self.capacity * WIDTH], doc_tokens)]
                start, ids = start + self.capacity, ids[self.capacity * WIDTH:]
                continue
            else:
                k = room.index(min(room))  # the fullest takes what it has room for
            used, pieces = self.open[k]
            part = ids[:(self.capacity - used) * WIDTH]
            pieces.append((doc_id, start, part, doc_tokens))
            self.open[k] = (used + len(part) // WIDTH, pieces)
            start, ids = start + len(part) // WIDTH, ids[len(part):]
            if self.open[k][0] == self.capacity:
                yield self.open.pop(k)[1]


def merge_leftovers(pieces: Iterator[tuple], capacity: int) -> Iterator[list]:
    """Join pieces to full sequences, and the rest to sequences whose lengths are powers of two."""
    left = list(pieces)
    total = sum(len(p[2]) for p in left) // WIDTH
    at = 0
    while total:
        want = room = min(capacity, 1 << total.bit_length() - 1)
        out = []
        while room:
            doc_id, start, ids, doc_tokens = left[at]
            out.append((doc_id, start, ids[:room * WIDTH], doc_tokens))
            taken = min(room, len(ids) // WIDTH)
            room -= taken
            left[at] = (doc_id, start + taken, ids[taken * WIDTH:], doc_tokens)
            at += not left[at][2]
        total -= want
        yield out


def _rows(sequences: Iterator[list], first: int) -> list[tuple]:
    rows = []
    for sequence_id, pieces in enumerate(sequences, first):
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            rows.append((doc_id, start, len(ids) // WIDTH, ids, doc_tokens, sequence_id, offset))
            offset += len(ids) // WIDTH
    return rows


def _batch(rows: list[tuple], part: int | None = None) -> pa.RecordBatch:
    """Rows of pieces; ``part`` is the task whose leftovers they are, null for those in their final place."""
    columns = [pa.array(values, pa.binary() if name == "ids" else pa.int64())
               for name, values in zip(COLUMNS, list(zip(*rows)) or [()] * len(COLUMNS))]
    return pa.RecordBatch.from_arrays([*columns, pa.array([part] * len(rows), pa.int32())], [*COLUMNS, "part"])


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, most_open: int = 16) -> DataFrame:
    """Pack all documents; returns one row per piece of a document.

    ``tokenizer`` names a file for the ``tokenizers`` library; relative paths are taken from the folder
    in TOKENIZER_DIR on each machine. Every document ends with ``end_id``, null and empty ones too, which
    are that one token. A piece has its place in the document (``start``, ``length``, of ``doc_tokens``),
    its token ids (``ids``, little-endian 32-bit values) and its place in a sequence: the ids of a
    sequence's pieces, by ``offset``, are the sequence. None needs padding: all are ``capacity`` long,
    or a smaller power of two where leftovers were merged.
    """
    def run(batches):
        words = word_tokenizer(os.path.join(os.environ.get("TOKENIZER_DIR", ""), tokenizer))
        packer = WindowPacker(capacity, most_open)
        part = TaskContext.get().partitionId()
        end, number = end_id.to_bytes(WIDTH, "little"), part << 32
        for batch in bytewords.slices(batches):
            full = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), words.encode(batch.column("text"))):
                ids += end
                full += packer.add(doc_id, 0, ids, len(ids) // WIDTH)
            yield _batch(_rows(full, number))
            number += len(full)
        left = [p for _, pieces in packer.open for p in pieces]
        yield _batch([(d, s, len(i) // WIDTH, i, n, 0, 0) for d, s, i, n in left], part)

    def merge(table: pa.Table) -> pa.Table:
        table = table.sort_by([("part", "ascending"), ("doc_id", "ascending"), ("start", "ascending"), ("ids", "ascending")])
        pieces = zip(*(table.column(c).to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens")))
        rows = _rows(merge_leftovers(pieces, capacity), 1 << 62 | pc.min(table["part"]).as_py() << 32)
        return pa.Table.from_batches([_batch(rows).select(COLUMNS)])

    packed = cut_lineage(docs.select("doc_id", "text").mapInArrow(run, PIECES + ", part int"))
    merged = (packed.filter("part IS NOT NULL").withColumn("_group", F.floor(F.col("part") / 8))
              .groupBy("_group").applyInArrow(merge, PIECES))
    return packed.filter("part IS NULL").select(COLUMNS).unionAll(merged)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in sequences of 2048 tokens, with the checksum of each piece's ids."""
    pieces = pack(read_table(spark, data_dir, "documents", ["doc_id", "text"]), "word_bpe_49k.json")
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
