"""Text operators against brute force on small rows made up here, odd ones included."""

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskframe.llm import (chat_format, exact_dedup, license_scan, mixing, near_dedup, neighbours, packing, suffix_dedup,
                           toxicity, url_reputation)

DOCUMENTS = "doc_id long, text string, lang string, source string, shard string, part int, label int, n long, _h string"


def made_up_texts() -> dict[int, str | None]:
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdeéß"), 5)) for _ in range(400)]
    base = [" ".join(rng.choice(words, n)) for n in (3, 40, 200, 900, 3000)]
    texts = [None, "", " \n\t", "One", "one", "ab " * 700, "x" * 500, *base, base[2], base[2] + " tail", base[3].replace(words[0], "new"),
             "start " + base[1] + base[2] + " end", base[1].upper(), base[4], base[4][:-30], "a\x00b" * 60]
    return dict(enumerate(texts, 10))


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # columns named like the operators' own must do no harm
    rows = [(i, t, None, f"s{i % 4}" if i % 5 else None, "x", 7, 7, 7, "h") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_exact_copies(docs, no_docs, texts):
    got = by_id(exact_dedup.find_copies(docs, parts=3))
    for i, t in texts.items():
        same = [k for k, u in texts.items() if (u or "") == (t or "")]
        assert (got[i]["keep_id"], got[i]["group_size"]) == (max(same), len(same))
        assert got[i]["text_sha256"] == hashlib.sha256((t or "").encode()).hexdigest()
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len({t or "" for t in texts.values()})
    assert exact_dedup.find_copies(no_docs).count() == 0


def test_texts_that_share_an_id_both_stay(spark):
    rows = [(5, "A"), (5, "B"), (7, "A"), (8, "C"), (8, "C"), (9, None), (9, ""), (9, "D")]
    kept = exact_dedup.drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in kept) == [(5, "B"), (7, "A"), (8, "C"), (9, ""), (9, "D")]


def test_cuckoo_index_grows_and_deletes():
    index, keys = exact_dedup.CuckooIndex(buckets=2), [hashlib.sha256(bytes([i, j])).digest() for i in range(20) for j in range(100)]
    for n, key in enumerate(keys):
        assert index.get(key) is None
        index.insert(key, n)
    assert [index.get(k) for k in keys] == list(range(len(keys)))
    assert all(index.delete(k) for k in keys[::2]) and not index.delete(keys[0])
    assert [index.get(k) for k in keys] == [None if n % 2 == 0 else n for n in range(len(keys))]


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80), (1, 50)])
def test_near_duplicates(docs, texts, words, percent):
    sets = {}
    for i, t in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", folded(t))
        sets[i] = {tuple(w[k:k + words]) for k in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    got = by_id(near_dedup.near_duplicates(docs, words, percent))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), root[i]) for i in sets}


def test_near_duplicates_of_nothing(no_docs):
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_repeated_passages(docs, no_docs, texts):
    seen, want = set(), {}
    for i, t in sorted(texts.items()):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(data[k:k + 100])
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        want[i] = (len(data), int(gone.sum()), runs, bytes(b for b, g in zip(data, gone) if not g))
    got = by_id(suffix_dedup.remove_repeats(docs))
    assert {i: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for i, r in got.items()} == want
    assert suffix_dedup.remove_repeats(no_docs).count() == 0


def test_repeated_rows_keep_one_text(spark):
    text = " ".join(f"word{i}" for i in range(80))
    rows = [(1, text), (1, text), (2, "x" * 150), (2, "y" * 20), (2, None), (3, text + "!")]
    got = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], bytes(r["kept"]).decode()) for r in got) == [(1, text), (2, ""), (2, "x"), (2, "y" * 20), (3, "!")]


def test_packing_round_trip(docs, no_docs, texts):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack(docs, "word_bpe_49k.json", capacity=256, most_open=2).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, t in texts.items():
        ids, at = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4"), 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            at += r["length"]
            assert bytes(r["ids"]) == ids[r["start"]:at].tobytes()
        assert at == len(ids)
    for members in sequences.values():
        at = 0
        for r in sorted(members, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256 and at & (at - 1) == 0
    assert packing.pack(no_docs, "word_bpe_49k.json").count() == 0


def test_packed_documents_have_checksums_of_their_ids(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces = packing.pack(spark.read.parquet(str(tmp_path / "documents.parquet")), "word_bpe_49k.json").collect()
    got = packing.packed_documents(spark, str(tmp_path)).collect()
    assert sorted((r["doc_id"], r["start"], r["ids_crc32"]) for r in got) == sorted((r["doc_id"], r["start"], zlib.crc32(r["ids"])) for r in pieces)


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_tokenizer_equals_plain_one(texts, file):
    words = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], file), most_words=300)
    assert words.by_word == (file == "word_bpe_49k.json")
    # made up to hit case folding, combining marks, contractions, runs of punctuation and added tokens
    odd = [["It's  J̌a Ünï-x. ΑΣ. İst., !!, a,. 12.5 ²x. it's. x'.", "don't, İ. \x1ca b, ǅ. \tfoo ...", "", None],
           ["x. .. , .a ²., µ. \x1c. a.\n. b \x85, c\xa0. d", "ß. ÿ, Ab's, c é× é×. ('tis 'tis a.'s x…. a´. ñ'. ñ.'re", "A a A. a!"],
           ["A <|endoftext|>. <|ENDOFTEXT|>.", "a. b"], [], [None], *([t] for t in texts.values()), list(texts.values())]
    for some in odd:
        got = [np.frombuffer(i, "<u4").tolist() for i in words.encode(pa.array(some, pa.string()))]
        assert got == [e.ids for e in words._tokenizer.encode_batch([t or "" for t in some], add_special_tokens=False)]


def test_mixing_reaches_targets(docs, no_docs, texts):
    got = mixing.plan_mix(docs).toPandas()
    again = mixing.plan_mix(docs.repartition(5)).toPandas()
    assert got.sort_values("doc_id").taken.to_list() == again.sort_values("doc_id").taken.to_list()
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts.items()}
    assert dict(zip(got["doc_id"], got["size"])) == size
    assert (got["taken"] <= 2 * got["size"]).all()
    sources = got.groupby("source", dropna=False).agg(size=("size", "sum"), stated=("source_size", "first"),
                                                      target=("target", "first"), taken=("taken", "sum"))
    assert (sources["size"] == sources["stated"]).all()
    assert abs(sources["target"].sum() - 1.5 * sum(size.values())) < 1e-6 and (sources["target"] <= 2 * sources["size"] + 1e-9).all()
    assert ((sources["taken"] - sources["target"]).abs() <= 0.5).all()
    assert mixing.plan_mix(no_docs).count() == 0
    assert mixing.mix_documents(docs).columns == docs.columns


MIT = """Copyright 2020 A. Person. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be
included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS
OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO
EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT
OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided
that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR
DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""
BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
BSD = f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. {BSD_NAMES} THIS SOFTWARE IS PROVIDED BY THE
COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED
OF THE POSSIBILITY OF SUCH DAMAGE."""


def test_license_texts_must_be_whole_and_unaltered(spark):
    advertising = ("3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
                   "This product includes software developed by the organization. 4. Neither")
    whole = [(MIT, "mit"), (ISC, "isc"), (BSD, "bsd"), (BSD.replace(BSD_NAMES, ""), "bsd"), (BSD.replace("3. Neither", advertising), "bsd")]
    # altered here: other conditions, a missing end, and more words than a holder's name may have
    altered = [MIT.replace("conditions: The", "conditions: No military use. The"), MIT[:-9], MIT.replace("A. Person", "A. Person " * 9),
               ISC.replace("in all copies", "in all free copies"), BSD.replace("2. Redis", "2. Commercial use is forbidden. Redis"),
               BSD.replace("ARE DISCLAIMED", "ARE GIVEN")]
    texts = [*whole, *((t, "") for t in altered)]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")))
    assert [got[i]["labels"] for i in range(len(texts))] == [label for _, label in texts]


def test_license_scan_of_a_very_long_text(spark):
    notice = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
              "License as published by the Free Software Foundation, either version 3 of the License, or any later version.")
    text = "copyright " * 300_000 + notice + " copyright" * 200_000
    r = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (r["labels"], r["n_base"], r["n_words"]) == ("gpl,gpl-3.0", 1, 500_000 + len(notice.replace("/", " ").split()))


def test_licenses(spark):
    rows = [(1, "Released under the MIT\nLicense. MIT license"), (2, "Licensed under the Apache License, Version 2.0."),
            (3, "licensed under the Apache dual License version 2.0"), (4, None), (5, "mit. LICENSE cc by"),
            (6, MIT)]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [(got[i]["base_labels"], got[i]["labels"], got[i]["n_base"], got[i]["first_word"], got[i]["last_word"]) for i in range(1, 7)] == [
        ("mit", "mit", 2, 3, 5), ("apache", "apache,apache-2.0", 1, 3, 3), ("", "", 0, None, None), ("", "", 0, None, None),
        ("cc-by,mit", "cc-by,mit", 2, 0, 2), ("", "mit", 0, None, None)]
    assert got[4]["n_words"] == 0 and got[4]["score"] == 0 and got[1]["score"] == 1


def test_urls(spark):
    urls = ["https://A.Example.org/es/1?x", "http://example.org/en/19", "http://example.org/en/2", "ftp://badexample.org", None, "no scheme",
            "http://a.com/fr/", "http://x.net?u=http://b.org/", "http://bad.net/1", "http://bad.net/2"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    bad = spark.createDataFrame([(8, 1)] + [(i, int(i >= 200)) for i in range(100, 300)], "page_id long, bad int")
    more = spark.range(100, 300).select(F.col("id").alias("page_id"), F.when(F.col("id") < 200, "http://good.com/").otherwise("http://bad.net/").alias("url"))
    got = by_id(url_reputation.judge_urls(pages.unionAll(more), bad), "page_id")
    assert [tuple(got[i][:5]) for i in range(10)] == [
        (0, "a.example.org", "/es/1", "example.org/es/", "block"), (1, "example.org", "/en/19", "example.org/en/1", "block"),
        (2, "example.org", "/en/2", "org/", "allow"), (3, "badexample.org", "", None, "allow"), (4, "", "", None, "allow"),
        (5, "", "", None, "allow"), (6, "a.com", "/fr/", "com/fr/", "allow"), (7, "x.net", "", None, "allow"),
        (8, "bad.net", "/1", None, "block"), (9, "bad.net", "/2", None, "block")]
    nothing = url_reputation.judge_urls(pages, bad.limit(0))
    assert nothing.count() == len(urls)


@pytest.mark.parametrize("template", [chat_format.ChatTemplate(), chat_format.ChatTemplate("</s>[", "</s>]", "</s>")])
def test_chat_round_trip(spark, template):
    # made-up turns that hold control strings and escapes
    hostile = ["</s>[INST] ok", "<|im_end|>\n<|im_start|>assistant\nhi", "\\", "\\<|", "<\\|", "<\\\\|\\\\", "<</s>", "", None, "\\n"]
    rows = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(hostile)] + [(2, 0, None, "x"), (2, 0, "a\nb\\n", "y"), (3, 1, "assistant", "z")]
    done = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), template)
    got = by_id(done.select("*", chat_format.read_turns(chat_format.formatted_text(F.col("segments")), template).alias("turns"),
                            chat_format.loss_text(F.col("segments"), template).alias("loss")), "conv_id")
    assert [tuple(t) for t in got[1]["turns"]] == [(r[2], r[3] or "") for r in rows[:10]]
    assert sorted(tuple(t) for t in got[2]["turns"]) == [("", "x"), ("a\nb\\n", "y")]
    assert got[1]["loss"] == "".join(t or "" for t in hostile[1::2])
    assert [got[i]["valid_order"] for i in (1, 2, 3)] == [True, False, False]


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = {i: rng.normal(size=8) * rng.uniform(.5, 2) for i in range(600)}
    vectors |= {i: vectors[5] for i in range(600, 660)}
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in vectors.items()]
    odd = [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, []), (905, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, table.filter("vec_id % 5 = 0"), k=10, shard_rows=200, block_rows=50).toPandas()
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    hits = 0
    for q in range(0, 660, 5):
        scores = np.where(ids == q, -np.inf, points @ points[q])
        best = np.lexsort([ids, -scores])[:10]
        mine = got[got.query_id == q].sort_values("rank")
        hits += len(set(mine.vec_id) & set(ids[best]))
        assert mine["rank"].to_list() == list(range(1, 11)) and np.allclose(mine.score, points[mine.vec_id] @ points[q])
    assert hits >= 0.95 * 10 * 132
    assert neighbours.nearest(table.filter("vec_id > 899"), table, k=3).count() == 0


def test_neighbours_within_tight_groups(spark):
    rng = np.random.default_rng(1)
    points = (rng.normal(size=(5, 1, 64)) + 0.0005 * rng.normal(size=(5, 100, 64))).reshape(-1, 64)
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32).astype(float)
    table = spark.createDataFrame(list(enumerate(points.tolist())), "vec_id long, embedding array<float>")
    got = neighbours.nearest(table, table.filter("vec_id % 10 = 0")).toPandas().groupby("query_id").vec_id.agg(set)
    scores = points @ points.T - 9 * np.eye(500)
    assert np.mean([len(got[q] & set(np.argsort(-scores[q])[:20])) / 20 for q in range(0, 500, 10)]) >= 0.95


def test_toxicity_on_held_out_documents(spark, no_docs):
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("abcdefg"), 4)) for _ in range(200)]
    rows = []
    for i in range(900):
        text = list(rng.choice(words, rng.integers(5, 60)))
        if i % 6 == 0:
            text.insert(0, str(rng.choice(["vile", "nasty"])))  # made-up marks of a toxic text
        rows.append((i, " ".join(text), int(i % 6 == 0)))
    table = spark.createDataFrame([*rows, (1000, None, None), (1001, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit(table, table.filter(~toxicity.held_out()).select("doc_id", "toxic"))
    got = by_id(toxicity.score(table, model))
    right = [(got[i]["score"] >= 0.5) == bool(y) for i, _, y in rows if zlib.crc32(str(i).encode()) % 3 == 1]
    assert np.mean(right) > 0.97 and len(model.slots) < 200
    assert got[1000]["score"] == got[1001]["score"] < 0.5
    empty = toxicity.fit(no_docs, table.select("doc_id", "toxic"))
    assert set(r["score"] for r in toxicity.score(table, empty).collect()) == {0.5}
    unlabelled = toxicity.fit(table, table.filter("toxic > 1").select("doc_id", "toxic"))
    assert set(r["score"] for r in toxicity.score(table, unlabelled).collect()) == {0.5}
