"""The text-corpus operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from shoplens.llm import (
    count_filter,
    decontamination,
    language_model,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    repeats,
    similar_vectors,
    toxicity,
    url_filter,
)


def _text(rng, n, letters="abcdefgh"):
    return " ".join(rng.choice(letters) + str(rng.randrange(99)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: nulls, blanks, repeated rows, shared passages, near copies."""
    rng = random.Random(5)
    a, b, c = _text(rng, 60), _text(rng, 49), _text(rng, 50)
    near = a.split()
    rows = [(5, a), (1, f"{a} {c}"), (1, f"{a} {c}"), (None, f"{_text(rng, 9)} {a}"), (3, None), (4, "")]
    rows += [(6, b), (7, b.upper()), (8, f"x\t{c} \n{a} {c}"), (9, "x " * 200), (2, "x " * 120), (None, None)]
    rows += [(20 + i, " ".join([*near[:i], "new", *near[i + 1 :]])) for i in (3, 30, 55)]
    return rows + [(30, "a b"), (31, "A  b"), (32, "é É\x0bz"), (33, "long " * 20000)]


def _frame(spark, rows, schema="doc_id long, text string"):

    return spark.createDataFrame(rows, schema)


def _words(text):
    return (text or "").encode().split()


def test_repeats_match_brute_force(spark, texts):
    last, first = 2**63 - 1, {}
    for i, text in texts:
        w = _words(text)
        for at in range(len(w) - 49):
            key = tuple(w[at : at + 50])
            first[key] = min(first.get(key, last), last if i is None else i)
    expected = Counter()
    for i, text in texts:
        w, gone = _words(text), set()
        for at in range(len(w) - 49):
            if first[tuple(w[at : at + 50])] < (last if i is None else i):
                gone.update(range(at, at + 50))
        expected[(i, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())] += 1
    got = repeats.remove_repeats(_frame(spark, texts)).select("doc_id", "n_words", "n_removed", "kept")
    assert Counter(map(tuple, got.collect())) == expected


def _set(text, length):
    w = (text or "").encode().lower().split()
    return frozenset(tuple(w[i : i + length]) for i in range(len(w) - length + 1)) or frozenset([tuple(w)] if w else [])


def _components(n, linked):
    root = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    return root


@pytest.mark.parametrize("most_bits", [1 << 29, 1 << 10])
def test_near_duplicates_match_brute_force(spark, texts, monkeypatch, most_bits):
    monkeypatch.setattr(count_filter, "MOST_BITS", most_bits)
    sets = [_set(t, 4) for _, t in texts]
    root = _components(
        len(texts), lambda i, j: sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])
    )
    names = defaultdict(list)
    for (i, _), r in zip(texts, root):
        names[r] += [i] if i is not None else []
    expected = Counter((i, len(s), min(names[r], default=None)) for (i, _), s, r in zip(texts, sets, root))
    got = near_duplicates.near_duplicates(_frame(spark, texts), length=4, percent=85)
    assert Counter(map(tuple, got.select("doc_id", "n_shingles", "component_id").collect())) == expected


def test_one_row_stays_of_each_group(spark):
    rng = random.Random(8)
    a, b, c = (_text(rng, 60) for _ in range(3))
    rows = [(1, a), (1, a), (1, f"{a} new"), (2, a), (None, a), (None, b), (None, b), (None, f"{b} new"), (3, c), (4, ""), (4, ""), (5, "")]
    kept = corpus_pipeline.keep_one_of_each_group(spark, _frame(spark, rows * 2), "").collect()
    assert Counter(r.doc_id for r in kept) == Counter([1, None, 3, 4, 5])


def test_decontamination_matches_brute_force(spark):
    shared = "Aa b c d e f g h i j k l m n o p"
    docs = [(1, shared), (None, f"{shared} x {shared}"), (3, None), (4, ""), (5, "q Zz-TOP r"), (6, "É b"), (1, shared)]
    items = [(1, shared), (2, "zz top"), (3, None), (4, "..."), (5, "é b"), (6, "c d e f g h i j k l m n o")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for i, text in items:
        w = split(text)
        size = min(13, len(w))
        for at in range(len(w) - size + 1 if w else 0):
            windows[tuple(w[at : at + size])].add(str(i))
    expected = Counter()
    for i, text in docs:
        w, hit, found = split(text), set(), set()
        for window, owners in windows.items():
            for at in range(len(w) - len(window) + 1):
                if tuple(w[at : at + len(window)]) == window:
                    hit.update(range(at, at + len(window)))
                    found |= owners
        expected[(i, len(w), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(w))] += 1
    marked = decontamination.mark_contamination(_frame(spark, docs), _frame(spark, items, "item_id long, text string"))
    got = marked.select("doc_id", "n_words", "n_hit", "items", "contaminated").collect()
    assert Counter((r[0], r[1], r[2], tuple(r[3]), r[4]) for r in got) == expected


def test_personal_data_spans_and_masks(spark):
    # Invented addresses and numbers.
    rows = [
        (1, "a@b.co_x@y.com,z", "email:0:6,email:6:14", "<email><email>,z"),
        (2, "1.2.3.4 999.1.1.1", "ip:0:7", "<ip> 999.1.1.1"),
        (3, "😀 +1 (555) 123-4567", "phone:2:19", "😀 <phone>"),
        (4, "4111 1111-1111 1111", "card:0:19", "<card>"),
        (5, "4111 1111-1111 1112", "", "4111 1111-1111 1112"),
        (6, "DE89 3704 0044 0532 0130 00", "iban:0:27", "<iban>"),
        (7, "", "", ""),
        (8, None, "", None),
        (9, "5" * 100000, "", "5" * 100000),
    ]
    docs = _frame(spark, [r[:2] for r in rows])
    found = personal_data.find_personal_data(docs).withColumn("text", personal_data.redact(docs["text"])).collect()
    name = lambda spans: ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)
    assert sorted((r.doc_id, name(r.spans), r.text) for r in found if r.text) == [(r[0], r[2], r[3]) for r in rows if r[3]]


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "b", "c", None]), "w " * rng.randrange(9)) for i in range(4000)] + [(None, "a", None)]
    docs = _frame(spark, rows, "doc_id long, source string, text string")
    got = mixing.mix_sources(docs).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, mixing.mix_sources(docs.repartition(7)).collect()))
    taken, target = Counter(), {}
    for r in got:
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)
    assert mixing.target_words({"a": 10, "b": 100, None: 100}, (3, 1, 2), 1.5, 2) == {"a": 20, "b": 295 / 3, None: 590 / 3}


def test_language_model_counts_exactly(spark, texts, monkeypatch):
    monkeypatch.setattr(language_model, "TABLE_ROWS", 8)
    end, counts = b" ", Counter()
    kept = lambda i: i is None or zlib.crc32(str(i).encode()) % 5 != 1
    tokens = lambda t: [*(t or "").encode().lower().split(), end]
    for i, text in texts:
        counts.update(tokens(text) if kept(i) else [])
    n, v = sum(counts.values()), len(counts)
    chance = lambda t: sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens(t))
    expected = sorted((len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)), n, round(chance(t), 3)) for _, t in texts)
    docs = _frame(spark, texts)
    scored = language_model.score_texts(docs, _frame(spark, [r for r in texts if kept(r[0])])).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3)) for r in scored) == expected


def test_language_model_keeps_all_counts_in_small_parts(spark, texts, monkeypatch):
    monkeypatch.setattr(language_model, "TABLE_ROWS", 8)
    docs = _frame(spark, texts)
    scores = lambda: sorted((r.n_tokens, r.score) for r in language_model.score_texts(docs, docs).collect())
    whole = scores()
    monkeypatch.setattr(count_filter, "MOST_BITS", 1 << 15)
    assert np.array(scores()) == pytest.approx(np.array(whole), abs=0.5)


@pytest.mark.parametrize("part_rows", [2000, 9])
def test_similar_vectors_match_brute_force(spark, monkeypatch, part_rows):
    monkeypatch.setattr(similar_vectors, "PART_ROWS", part_rows)
    rng = np.random.default_rng(1)
    base = rng.normal(size=8)
    rows = [(i, (base + rng.normal(size=8) * 0.1).tolist(), 1) for i in range(40)]
    rows += [(100 + i, rng.normal(size=8).tolist(), i % 2) for i in range(20)]
    rows += [(200, None, 1), (201, [0.0] * 8, 1), (202, [math.nan, 1.0], 1), (203, [2.0, 4.0], None), (204, [1.0, None], 1)]
    rows += [(205, [1.0, 2.0], 1), (206, [2.0, 4.0], 1), (207, [2.0, 4.0], 0), (208, [], 1), (None, rows[3][1], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    points = [tuple(r) for r in frame.collect()]
    good = lambda v: v[2] is not None and v[1] and None not in v[1] and np.isfinite(v[1]).all() and any(v[1])
    cosine = lambda x, y: np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y)

    def linked(i, j):
        x, y = points[i], points[j]
        return good(x) and good(y) and x[2] == y[2] and len(x[1]) == len(y[1]) and cosine(x[1], y[1]) >= 0.93

    root, names = _components(len(points), linked), defaultdict(list)
    for p, r in zip(points, root):
        names[r] += [p[0]] if p[0] is not None else []
    links = [sum(i != j and bool(linked(i, j)) for j in range(len(points))) for i in range(len(points))]
    expected = Counter((p[0], n, min(names[r])) for p, n, r in zip(points, links, root))
    got = similar_vectors.similar_vectors(frame).select("vec_id", "n_links", "component_id").collect()
    assert Counter(map(tuple, got)) == expected


def test_url_rules_and_parts(spark):
    rows = [(1, "http://A.Example.NET/en/x?q"), (2, "x"), (None, None), (3, "http://b.net/"), (4, "ftp://q.org/fr/#")]
    got = {r.page_id: tuple(r)[2:] for r in url_filter.judge_urls(_frame(spark, rows, "page_id long, url string")).select(
        "page_id", "url", "host", "path", "rule", "verdict").collect()}
    assert got == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("", "", None, "allow"), None: ("", "", None, "allow"),
        3: ("b.net", "/", "net/", "block"), 4: ("q.org", "/fr/", "org/fr/", "allow"),
    }


@pytest.mark.parametrize("part_rows", [1 << 18, 30000])
def test_url_ratios_use_the_longest_known_context(spark, monkeypatch, part_rows):
    monkeypatch.setattr(url_filter, "PART_ROWS", part_rows)
    rng = random.Random(3)
    # Invented URLs of random characters: more contexts than 65,536.
    urls = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(40)) for _ in range(1500)]
    trained, judged = [(u, i % 2 == 0) for i, u in enumerate(urls[:1000])], urls[900:]
    counts, totals, known = defaultdict(lambda: [0, 0]), defaultdict(lambda: [0, 0]), {}
    grams = lambda u: (((("",) * 4 + tuple(u))[i + 4 - k : i + 5]) for i in range(len(u)) for k in range(5))
    for url, accepted in trained:
        for gram in grams(url):
            counts[gram][not accepted] += 1
            totals[gram[:-1]][not accepted] += 1
    for gram in sorted(counts, key=len):
        shorter = known.get(gram[1:], (1 / 256, 1 / 256))
        known[gram] = [(n + 2 * p) / (t + 2) for n, t, p in zip(counts[gram], totals[gram[:-1]], shorter)]
    expected = {}
    for url in judged:
        longest = [next((known[g] for g in reversed(five) if g in known), (1, 1)) for five in zip(*[grams(url)] * 5)]
        expected[url] = np.mean([math.log(p / q) for p, q in longest])
    model = url_filter.train(_frame(spark, trained, "url string, accepted boolean"))
    got = url_filter.mean_ratios(_frame(spark, [(u,) for u in judged], "url string"), model)
    assert dict(map(tuple, got.collect())) == pytest.approx(expected)


@pytest.mark.parametrize("job,label,least", [(quality.document_quality, "quality", 0.97), (toxicity.document_toxicity, "toxic", 0.9)])
def test_classifiers_on_held_out_documents(spark, mid_dir, job, label, least):
    labels = spark.read.parquet(os.path.join(mid_dir, "labels.parquet"))
    scored = job(spark, mid_dir).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r[label] for r in scored]) >= least


def test_empty_tables(spark):
    docs = _frame(spark, [], "doc_id long, text string, source string")
    assert repeats.remove_repeats(docs).count() == 0
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert mixing.mix_sources(docs).count() == 0
    assert language_model.score_texts(docs, docs).count() == 0
    assert decontamination.mark_contamination(docs, _frame(spark, [], "item_id long, text string")).count() == 0
    assert url_filter.judge_urls(_frame(spark, [], "page_id long, url string")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert similar_vectors.similar_vectors(vectors).count() == 0


def test_pipeline_keeps_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    mixed = corpus_pipeline.run(spark, small_dir)
    assert mixed.columns == [*docs.columns, "copy"]
    assert mixed.select("doc_id").distinct().count() > 0.5 * docs.count()


#: Names of helper columns inside the operators, and of columns that they add.
_CLASHING = (
    "offset s z p _part _place starts _cut _key _group _name _id _version _found _text component node set size "
    "Target copies copy version word window items runs score more known base rare label_id gram _verdict _judged"
).split()


@pytest.mark.parametrize(
    "operator",
    [
        mixing.mix_sources,
        mixing.copies_in_mix,
        repeats.remove_repeats,
        near_duplicates.near_duplicates,
        near_duplicates.one_of_each_group,
        lambda docs: decontamination.mark_contamination(docs, docs.select(docs.doc_id.alias("item_id"), "text")),
        lambda docs: language_model.score_texts(docs, docs),
        lambda docs: url_filter.judge_urls(docs.withColumnRenamed("text", "url")),
        lambda docs: similar_vectors.similar_vectors(
            docs.selectExpr("doc_id as vec_id", "array(1.0D, length(text)) as embedding", "1 as label", *_CLASHING)
        ),
    ],
)
def test_other_columns_are_carried(spark, operator):
    rows = [(1, "a", "one two  three"), (2, None, None), (2, "b", ""), (None, "a", "one two  three four")]
    plain = _frame(spark, rows, "doc_id long, source string, text string")
    docs = plain.selectExpr("*", *(f"concat('{c}', doc_id) as {c}" for c in _CLASHING))
    got = operator(docs)
    names = [c.lower() for c in got.columns]
    assert len(set(names)) == len(names) and {c.lower() for c in _CLASHING} <= set(names)
    kept = [c for c in ("offset", "z", "_key", "window") if c in got.columns]
    owner = "vec_id" if "vec_id" in got.columns else "doc_id"
    found = got.collect()
    assert found and len(kept) == 4
    assert all(r[c] == (None if r[owner] is None else f"{c}{r[owner]}") for r in found for c in kept)


def test_pipeline_stages_carry_columns(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    docs = docs.selectExpr("*", "doc_id as score", "doc_id as n_hit", "doc_id as size", "'x' as copy")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, small_dir)
        assert kept.columns == docs.columns, name
        assert kept.where("score <> doc_id or n_hit <> doc_id or size <> doc_id").count() == 0


@pytest.mark.parametrize("common", [0.0, 0.5, 0.7])
def test_vector_index_keeps_pivots_and_pairs_when_vectors_have_a_common_part(spark, common):
    rng = np.random.default_rng(4)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    n, size = 3000, 48
    a = np.sqrt(common) * unit(rng.normal(size=size)) + np.sqrt(1 - common) * unit(rng.normal(size=(n, size)))
    a = unit(a)
    turn = rng.normal(size=a.shape)
    turn = unit(turn - (turn * a).sum(1, keepdims=True) * a)
    b = 0.94 * a + np.sqrt(1 - 0.94**2) * turn
    index = similar_vectors.fit_index(a[:2048], 256, 0.93)
    assert len(index.pivots) > 100
    rows = [(i, v.tolist(), 1) for i, v in enumerate(np.concatenate([a, b]))]
    found = similar_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    every = np.concatenate([a, b])
    linked = (every @ every.T >= 0.93).sum() - len(every)
    total = sum(r.n_links for r in found.select("n_links").collect())
    assert 0.93 * linked <= total <= linked


def test_vector_index_of_one_dense_group_misses_nothing():
    rng = np.random.default_rng(4)
    points = np.ones(32) + 0.15 * rng.normal(size=(500, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    lists = similar_vectors.fit_index(points, 64, 0.93).lists_of(points)
    near = np.argwhere(np.triu(points @ points.T >= 0.93, 1))[:3000]
    assert np.mean([np.isin(lists[i], lists[j]).any() for i, j in near]) >= 0.95
