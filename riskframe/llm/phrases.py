"""Phrases whose words stand together more often than they stand apart, mined per language.

The corpus is cut into shards, which are mined completely for phrases that reach their share of the
wanted support. A phrase that is frequent overall is so in at least one shard, so the union of the
shards' phrases misses none. Then all of these candidates are counted exactly over the whole corpus.
Longer phrases are looked for only where every pair of neighbouring words is a candidate.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm import bytewords
from riskframe.llm.keyfilter import key_filter, may_hold
from riskframe.session import cut_lineage
from riskframe.tables import read_table

#: Punctuation and line breaks, which phrases don't cross; spaces and tabs only separate words.
BREAKS = b".,;:!?\n\x0b\x0c\r"
_BREAKS = bytewords.among(BREAKS)
_WORD = ~bytewords.among(BREAKS + b" \t")


class _Phrases:
    """The phrases of a batch of texts: one word each, or runs of words between breaks."""

    def __init__(self, batch: pa.RecordBatch):
        data, at = bytewords.utf8(batch.column("text"))
        self.data = bytewords.fold(data)
        self.starts, self.ends = bytewords.spans(_WORD[self.data], at)
        doc = np.searchsorted(at, self.starts, side="right") - 1
        self.piece = np.cumsum(_BREAKS[self.data], dtype=np.int32)[self.starts] + doc  # grows with breaks and with texts
        langs = batch.column("lang").dictionary_encode()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[doc]
        names, cuts = bytewords.utf8(self.langs)
        self.salt = bytewords.run_hashes(names, cuts[:-1], cuts[1:])[self.lang]
        self.hashes = bytewords.run_hashes(self.data, self.starts, self.ends)

    def keys(self, size: int) -> np.ndarray:
        """For each word, the key of the phrase that starts there; 0 where a break or the end comes first."""
        found = np.zeros(len(self.hashes), np.uint64)
        keys = bytewords.mix(bytewords.ngrams(self.hashes, tuple(range(size))) ^ self.salt[:max(0, len(found) - size + 1)])
        whole = self.piece[:len(keys)] == self.piece[size - 1:][:len(keys)]
        found[:len(keys)] = np.where(whole, np.maximum(keys, np.uint64(1)), 0)
        return found

    def texts(self, first: np.ndarray, size: np.ndarray) -> pa.Array:
        """The phrases' words with one space between them."""
        spaced = np.concatenate([self.data, [0x20]]).astype(np.uint8)
        length = self.ends - self.starts + 1
        place = np.cumsum(length) - length
        joined = bytewords.gather(spaced, self.starts, length)
        joined[place + length - 1] = 0x20
        last = first + size - 1
        return bytewords.strings(joined, place[first], place[last] + length[last] - 1 - place[first])


def _frequent(found: _Phrases, longest: int, pairs: np.ndarray, longer: np.ndarray | None) -> dict[int, np.ndarray]:
    """Keys by size of the phrases that may be frequent, as far as the filters of shorter ones and of their own size tell."""
    keys = found.keys(2)
    may = (keys > 0) & may_hold(pairs, keys)
    out = {2: np.where(may, keys, 0)}
    for size in range(3, longest + 1):
        keys, all_pairs = found.keys(size), may.copy()
        for k in range(1, size - 1):
            all_pairs[:-k] &= may[k:]
        if longer is not None:
            all_pairs &= may_hold(longer, keys)
        out[size] = np.where(all_pairs, keys, 0)
    return out


def _candidates(texts: DataFrame, longest: int, support: int, shards: int, pairs: np.ndarray | None = None) -> np.ndarray:
    """A filter of the phrases that reach their share of the support in a shard: pairs, or longer ones of known pairs.

    A shard is every ``shards``-th partition. Phrases go by 64-bit keys; where two share one, it is the more frequent.
    Left out are phrases that miss the support even if every other shard holds as many as fall just short of its share.
    """
    known = texts.sparkSession.sparkContext.broadcast(pairs)

    def run(batches):
        shard = TaskContext.get().partitionId() % shards
        for batch in bytewords.slices(batches, most=4 << 20):
            found = _Phrases(batch)
            keys = [found.keys(2)] if known.value is None else list(_frequent(found, longest, known.value, None).values())[1:]
            keys = np.concatenate(keys)
            keys, n = np.unique(keys[keys > 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), shard, np.int32)), pa.array(keys.view(np.int64)), pa.array(n)],
                                             ["shard", "key", "n"])

    mined = texts.mapInArrow(run, "shard int, key long, n long").groupBy("shard", "key").agg(F.sum("n").alias("n"))
    elsewhere = (shards - F.count("*")) * ((support - 1) // shards)
    return key_filter(mined.filter(F.col("n") * shards >= support).groupBy("key").agg((F.sum("n") + elsewhere).alias("most")).filter(F.col("most") >= support))


def _count(longest: int, filters):
    """Tasks that count all words, and the phrases that may be frequent, by their text; the empty phrase stands for any word."""
    def run(batches):
        pairs, longer = filters.value
        for batch in bytewords.slices(batches, most=4 << 20):
            found = _Phrases(batch)
            keys = {1: found.keys(1), **_frequent(found, longest, pairs, longer)}
            size = np.repeat(list(keys), len(found.hashes))
            keys = np.concatenate(list(keys.values()))
            held = np.flatnonzero(keys)
            _, example, n = np.unique(keys[held], return_index=True, return_counts=True)
            example = held[example]
            word, size = example % max(1, len(found.hashes)), size[example]
            total = np.bincount(found.lang, minlength=len(found.langs))
            lang = pc.take(found.langs, pa.array(np.concatenate([found.lang[word], np.arange(len(total))])))
            text = pa.concat_arrays([found.texts(word, size), pa.array([""] * len(total))])
            yield pa.RecordBatch.from_arrays(
                [lang.cast(pa.string()), text, pa.array(np.concatenate([size, 0 * total]).astype(np.int32)), pa.array(np.concatenate([n, total]))],
                ["lang", "phrase", "words", "n"])
    return run


def count_phrases(docs: DataFrame, longest: int = 4, support: int = 30, shards: int = 8) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``n`` of all phrases of up to ``longest`` words that occur ``support`` times in a language.

    A row with the empty phrase and 0 words has the number of all words. A-Z is folded; null texts are
    empty, and documents without a language count as ``und``. All occurrences count, also within a
    document and where they overlap.
    """
    texts = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    pairs = _candidates(texts, longest, support, shards)
    longer = _candidates(texts, longest, support, shards, pairs)
    filters = docs.sparkSession.sparkContext.broadcast((pairs, longer))
    counted = texts.mapInArrow(_count(longest, filters), "lang string, phrase string, words int, n long")
    return cut_lineage(counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).filter((F.col("n") >= support) | (F.col("words") == 0)))


def collocations(docs: DataFrame, longest: int = 4, support: int = 30, inside_percent: int = 80, most: int = 2000) -> DataFrame:
    """The ``most`` phrases per language that hold together best.

    A phrase of frequency a is cut in two where that gives the lowest score, a / (l + r) in units of
    1 / 2,000,000, for the frequencies l and r of its parts. Phrases that stand inside a longer one at least
    ``inside_percent`` % of the time are left out. Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words
    of the language) and ``score``. Ties go to the more frequent phrase, then to the first in byte order.
    """
    counts = count_phrases(docs, longest, support)
    phrases = counts.filter("words > 1").withColumnRenamed("n", "a")
    cut = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    for side, part in (("l", F.expr("substring_index(phrase, ' ', cut)")), ("r", F.expr("substring_index(phrase, ' ', cut - words)"))):
        freq = counts.select("lang", F.col("phrase").alias("_part"), F.col("n").alias(side))
        cut = cut.withColumn("_part", part).join(freq, ["lang", "_part"]).drop("_part")
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    scored = (cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("s"))
              .select("lang", "phrase", "a", "s.l", "s.r", "s.score"))

    word = F.split("phrase", " ")
    inner = F.expr("flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), "
                   "at -> array_join(slice(_words, at, size), ' '))))")
    longer = (phrases.filter("words > 2").withColumn("_words", word).select("lang", "a", F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("_longer")))
    apart = scored.join(longer, ["lang", "phrase"], "left").filter(
        F.col("_longer").isNull() | (100 * F.col("_longer") < inside_percent * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    top = apart.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)
    total = counts.filter("words = 0").select("lang", "n")
    return top.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the corpus."""
    return collocations(read_table(spark, data_dir, "documents", ["text", "lang"]))
