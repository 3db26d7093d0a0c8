"""Phrases, spelling variants and language-model scores against brute force on small texts made up here."""

import itertools
import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest

from riskframe.llm import bytewords, language_model, phrases, spelling

WORDS = ["the", "of", "time", "new", "york", "Fläche", "groß", "été", "day"]


def folded(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    texts = ["".join(w + str(rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"])) for w in rng.choice(WORDS, rng.integers(1, 60)))
             for _ in range(120)]
    texts += [None, "", " \t", "...", "new york " * 3000, "New  York", "x\x00y x\x00y", texts[0], texts[0]]
    langs = ["en", "EN", None, "und", ""]
    return [(i, t, langs[i % 5], 1, 7, "a") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    # columns named like the operators' own must do no harm
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n int, key int, word string").repartition(5)


def test_words_of_long_batches_take_little_memory():
    data = np.random.default_rng(5).integers(97, 123, 4 << 20).astype(np.uint8)
    starts = np.arange(0, len(data) - 6, 7)
    starts, ends = np.append(starts, len(data)), np.append(starts + 6, len(data))
    ends[10] += 300_000  # one run longer than what is hashed at a time
    tracemalloc.start()
    hashes, joined = bytewords.run_hashes(data, starts, ends), bytewords.gather(data, starts, ends - starts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * len(data)
    for i in (0, 10, 11, 300_000, len(starts) - 2, len(starts) - 1):
        assert hashes[i] == bytewords.run_hashes(data[starts[i]:ends[i]], np.array([0]), np.array([ends[i] - starts[i]]))[0]
    assert joined.tobytes() == b"".join(data[a:b].tobytes() for a, b in zip(starts, ends))


@pytest.mark.parametrize("support,longest,most", [(5, 4, 2000), (12, 3, 7)])
def test_collocations(docs, rows, support, longest, most):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            for k in range(1, longest + 1):
                f[lang].update(" ".join(words[i:i + k]) for i in range(len(words) - k + 1))
    want = []
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if " " in p and a >= support}
        found = []
        for p, a in frequent.items():
            w = p.split(" ")
            if any(f" {p} " in f" {q} " and q != p and 100 * b >= 80 * a for q, b in frequent.items()):
                continue
            score, _, left, right = min((2000000 * a // (x + y), k, x, y) for k in range(1, len(w))
                                        for x, y in [(counts[" ".join(w[:k])], counts[" ".join(w[k:])])])
            found.append((-score, -a, p.encode(), left, right))
        want += [(lang, rank, p.decode(), -a, x, y, n[lang], -s) for rank, (s, a, p, x, y) in enumerate(sorted(found)[:most], 1)]
    got = phrases.collocations(docs, longest, support, most=most).collect()
    assert sorted(tuple(r) for r in got) == sorted(want) and want
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_phrases_frequent_in_one_shard_alone_are_no_candidates(spark):
    texts = spark.createDataFrame([("red fox. " * 4, "en"), ("blue sky. " * 30, "en")], "text string, lang string")
    held = phrases._candidates(texts, longest=2, support=30, shards=8)
    assert np.unpackbits(held.view(np.uint8)).sum() == 1
    assert phrases.may_hold(held, phrases._Phrases(texts.filter("text like 'blue%'").toArrow().to_batches()[0]).keys(2)[:1]).all()


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def test_spelling_variants(spark):
    rng = np.random.default_rng(6)
    words = {"".join(rng.choice(list("abcdé"), rng.integers(1, 8))) for _ in range(1500)} | {"x" * 300, "x" * 301, "x" * 299 + "y", "ÿÀ÷×"}
    n = {w: int(2 ** rng.integers(0, 12)) for w in words}
    want, form = {}, {}
    by_size = defaultdict(list)
    for w in words:
        by_size[len(w)].append(w)
    for w in words:
        some = [v for v in itertools.chain(*(by_size[len(w) + k] for k in (-1, 0, 1))) if v != w and near(v, w)]
        best = min(some, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 2 * n[w] else None
        want[w] = (form[w], n[w], len(some), n.get(form[w]))
    table = spark.createDataFrame(list(n.items()), "word string, n long").repartition(3)
    got = {r["word"]: r for r in spelling.group_variants(table).collect()}
    assert {w: (r["form"], r["n"], r["n_near"], r["form_n"]) for w, r in got.items()} == want
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        assert got[w]["root"] == root
    # many small cells must find the same
    small = {r["word"]: (r["n_near"], r["form_n"]) for r in spelling.near_spellings(table, cell_words=40, sample_words=500).collect()}
    assert {w: k for w, (k, _) in small.items()} == {w: v[2] for w, v in want.items() if v[2]}
    assert spelling.group_variants(table.limit(0)).count() == 0


def test_vocabulary(spark, docs, rows):
    count = Counter(w for _, t, *_ in rows for w in re.findall("[A-Za-zÀ-ÿ]+", folded(t)) if len(w) >= 4)
    got = {r["word"]: r["n"] for r in spelling.vocabulary(docs, 4, 2).collect()}
    assert got == {w: k for w, k in count.items() if k >= 2}


@pytest.mark.parametrize("block_bytes", [1 << 24, 2000])
def test_language_model(spark, docs, rows, block_bytes):
    texts = {i: [*re.findall(r"[^\x20\x09-\x0D]+", folded(t)), None] for i, t, *_ in rows}
    training = [t for i, t in texts.items() if i % 3]
    one, two = Counter(w for t in training for w in t), Counter(p for t in training for p in zip(["<", *t], t))
    first = Counter(h for t in training for h in ["<", *t[:-1]])
    total, least, discount = sum(one.values()), 2, 0.75
    kept = Counter()
    for (h, _), c in two.items():
        kept[h] += (c - discount) if c >= least else 0
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, docs["doc_id"] % 3 != 0, least, block_bytes=block_bytes).collect()}
    assert len(got) == len(rows)
    for i, t in texts.items():
        base = [(one[w] + 0.5) / (total + 0.5 * (len(one) + 1)) for w in t]
        full = [(1 - kept[h] / first[h] if first[h] else 1) * b + (max(0, two[h, w] - discount) / first[h] if two[h, w] >= least else 0)
                for h, w, b in zip(["<", *t], t, base)]
        r = got[i]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(t), sum(one[w] > 0 for w in t), total)
        assert math.isclose(r["base_score"], sum(map(math.log10, base)), abs_tol=1e-9, rel_tol=1e-9)
        assert math.isclose(r["score"], sum(map(math.log10, full)), abs_tol=1e-9, rel_tol=1e-9)
    untrained = language_model.score_texts(docs, docs["doc_id"] < 0).collect()
    assert all(r["score"] == r["base_score"] and r["n_known"] == 0 for r in untrained) and len(untrained) == len(rows)
    assert language_model.score_texts(docs.limit(0), docs["doc_id"] > 0).count() == 0
