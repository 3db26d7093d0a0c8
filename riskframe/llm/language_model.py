"""Log-probabilities of whole texts under a word model, read off a weighted backoff automaton.

Each word that was seen before others is a state. Its arcs lead to the words that followed it often
enough, at a discounted probability; for all others a failure arc, at the cost of the state's backoff
weight, leads to the empty state, which knows every word. A text is one walk from left to right.

The model grows with the corpus, so no task holds it whole. Texts are dealt into blocks. A block names
the states and arcs that its texts could use, Spark joins them to the counts, and each block walks its
own part of the automaton.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import bytewords
from riskframe.llm.keyfilter import key_filter, may_hold
from riskframe.session import new_scratch_dir
from riskframe.tables import read_table

_WORD = ~bytewords.among(bytewords.WHITE_SPACE)
#: Keys of the ends of texts: END is a token, START is only the state before the first one.
END, START = np.uint64(0x9D2C5680), np.uint64(0xEFC60000)
ARC = np.uint64(1)  # the last bit tells arcs from states


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """State keys of all texts' tokens end to end, those of the tokens before them, and where each text starts."""
    data, at = bytewords.utf8(batch.column("text"))
    data = bytewords.fold(data)
    starts, ends = bytewords.spans(_WORD[data], at)
    words = bytewords.run_hashes(data, starts, ends) & ~ARC
    bounds = np.searchsorted(starts, at)
    tokens = np.insert(words, bounds[1:], END)
    bounds = bounds + np.arange(len(bounds))
    before = np.concatenate([[START], tokens[:-1]])[:len(tokens)]
    before[bounds[:-1]] = START
    return tokens, before, bounds


def _arcs(tokens: np.ndarray, before: np.ndarray) -> np.ndarray:
    return bytewords.mix(before * np.uint64(0xD6E8FEB86659FD93) + tokens) | ARC


def _count_states(batches):
    for batch in bytewords.slices(batches, most=2 << 20):
        tokens, _, bounds = _tokens(batch)
        keys, n = np.unique(np.append(tokens, np.full(len(bounds) - 1, START)), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])


def _count_arcs(frequent):
    """Tasks that count the arcs between states that are frequent themselves; all others are rarer than asked for."""
    def run(batches):
        for batch in bytewords.slices(batches, most=2 << 20):
            tokens, before, _ = _tokens(batch)
            both = may_hold(frequent.value, tokens) & may_hold(frequent.value, before)
            keys, n = np.unique(_arcs(tokens[both], before[both]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])
    return run


def _merged(held: list[np.ndarray]) -> np.ndarray:
    """Columns of key and state end to end, each key once."""
    both = np.concatenate(held, axis=1)
    return both[:, np.unique(both[0], return_index=True)[1]]


def _wanted(shared):
    """Tasks that name each block's states, and the arcs that the filter doesn't rule out, with the state they leave."""
    def run(table: pa.Table) -> pa.Table:
        merged, held = np.zeros((2, 0), np.uint64), []
        for batch in bytewords.slices(table.to_batches(), most=2 << 20):
            tokens, before, _ = _tokens(batch)
            arcs = _arcs(tokens, before)
            known = may_hold(shared.value, arcs)
            arcs, first = np.unique(arcs[known], return_index=True)
            states = np.unique(np.append(tokens, START))
            held += [np.stack([arcs, before[known][first]]), np.stack([states, states])]
            if sum(h.shape[1] for h in held) > merged.shape[1] + 1_000_000:
                merged, held = _merged([merged, *held]), []
        keys, states = _merged([merged, *held])
        block = np.full(len(keys), table["block"][0].as_py(), np.int32)
        return pa.table({"block": block, "key": keys.view(np.int64), "state": states.view(np.int64)})
    return run


def _walk(total: int, distinct: int, discount: float):
    """Tasks that score a block's texts on its part of the automaton."""
    def run(texts: pa.Table, model: pa.Table) -> pa.Table:
        keys = model["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        keys, n, kept = keys[order], model["n"].to_numpy()[order], model["kept"].to_numpy()[order]

        def found(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            place = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
            return place, keys[place] == wanted if len(keys) else np.zeros(len(wanted), bool)

        rows = []
        for batch in bytewords.slices(texts.to_batches(), most=2 << 20):
            tokens, before, bounds = _tokens(batch)
            place, known = found(tokens)
            seen = np.where(known, n[place], 0) if len(keys) else np.zeros(len(tokens))
            base = np.log10((seen + 0.5) / (total + 0.5 * (distinct + 1)))
            state, left = found(before)
            arc, direct = found(_arcs(tokens, before))
            if len(keys):
                # the failure arc adds the empty state's probability, also to that of an own arc
                times = np.maximum(n[state], 1)
                back = np.where(left, 1 - kept[state] / times, 1.0) * 10 ** base
                score = np.log10(back + np.where(direct, (n[arc] - discount) / times, 0.0))
            else:
                score = base
            sums = [np.add.reduceat(np.append(x, 0.0), bounds[:-1]) for x in (seen > 0, base, score)]
            rows.append(pa.table({"doc_id": batch.column("doc_id"), "n_tokens": np.diff(bounds), "n_known": sums[0].astype(np.int64),
                                  "base_score": sums[1], "score": sums[2]}))
        return pa.concat_tables(rows)
    return run


def score_texts(docs: DataFrame, training: Column, least: int = 8, discount: float = 0.75, block_bytes: int = 40 << 20) -> DataFrame:
    """The log10 probability of every whole text, by a model of the documents where ``training`` holds.

    Tokens are the words between ASCII white space, A-Z folded, and one end. The base model gives a token
    seen c times (c + 0.5) / (N + 0.5 (V + 1)), for N tokens of V kinds. The full one looks at the token
    before too: pairs seen at least ``least`` times keep their share less ``discount``, and what that leaves goes to
    the base model. Returns ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` (N),
    ``base_score`` and ``score``. Null and empty texts are one end. Tokens and pairs go by 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", training.alias("_training"))
    learnt = texts.filter("_training").select("text")
    path = new_scratch_dir(spark, "language-model")  # tables take less room than checkpoints
    learnt.mapInArrow(_count_states, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).write.parquet(f"{path}/states")
    states = spark.read.parquet(f"{path}/states")
    total, distinct = states.filter(F.col("key") != F.lit(int(START))).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = spark.sparkContext.broadcast(key_filter(states.filter(F.col("n") >= least)))
    (learnt.mapInArrow(_count_arcs(frequent), "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
     .filter(F.col("n") >= least).write.parquet(f"{path}/arcs"))
    arcs = spark.read.parquet(f"{path}/arcs")
    shared = spark.sparkContext.broadcast(key_filter(arcs))

    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // block_bytes))
    dealt = texts.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")).repartition(blocks, "block")
    wanted = (dealt.groupBy("block").applyInArrow(_wanted(shared), "block int, key long, state long")
              .filter("key IS NOT NULL AND state IS NOT NULL").join(states.unionAll(arcs), "key"))
    # Both uses of the wanted rows ask for all columns, so that Spark makes and shuffles them once: here the
    # block, and in the join below the state, which equals the key wherever there is a match.
    once = wanted.groupBy("state", "key").agg(F.max("n").alias("n"), F.min("block").alias("block")).filter("block >= 0")
    is_arc = F.col("key").bitwiseAND(int(ARC)) == 1
    kept = once.groupBy(F.col("state").alias("_state")).agg(F.sum(F.when(is_arc, F.col("n") - discount).otherwise(0)).alias("kept"))
    model = (wanted.join(kept, (wanted["key"] == kept["_state"]) & (wanted["state"] >= kept["_state"]), "left")
             .select("block", "key", "n", F.coalesce("kept", F.lit(0.0)).alias("kept")))
    scored = dealt.groupBy("block").cogroup(model.groupBy("block")).applyInArrow(
        _walk(total, distinct, discount), "doc_id long, n_tokens long, n_known long, base_score double, score double")
    return scored.withColumn("train_tokens", F.lit(total).cast("long"))


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents, by a checksum of the id, that the model isn't learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 1


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is under a model of four fifths of them."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return score_texts(docs, ~held_out()).select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens",
                                                 "base_score", "score")
