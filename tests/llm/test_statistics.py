"""Phrases, quality rules and whitening against plain versions, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from meteolake.llm import phrases, quality, whitening


def plain_collocations(rows, frequency, top):
    """Counts every run of words in dictionaries."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[i : i + k]) for k in range(1, 6) for i in range(len(found) - k + 1))
    result = []
    for lang, count in counts.items():
        known = {p: a for p, a in count.items() if len(p) > 1 and a >= frequency}
        inside = {p[i : i + k] for p, a in known.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= count[p[i : i + k]]}
        scored = []
        for p in known.keys() - inside:
            score, k = min((1000 * count[p] * words[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -count[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        result += [(lang, k, p.decode(), -a, left, right, words[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


def test_phrases_as_by_plain_counting(spark):
    rng = random.Random(2)
    words = ["New", "york", "the", "of", "é", "Straße", "is", "big\x00", "a", "city"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ". ", "\n"]) for _ in range(rng.randint(0, 60)))) for _ in range(300)]
    rows += [("en", "one two three four five six. " * 30), ("en", None), ("en", ""), ("fr", "  .\n"), ("en", "x" * 100_000)] + [("de", "same row again")] * 12
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(1)).withColumn("n", F.lit("x"))
    for top in (2000, 5):
        found = phrases.collocations(docs, frequency=12, top=top)
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 12, top)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(1)
    values = np.r_[rng.integers(0, 1 << 32, 400_000), np.repeat(rng.integers(0, 1 << 32, 50), 60)].astype(np.uint32)
    rng.shuffle(values)
    summary = phrases.Summary(len(values), 60)
    for part in np.array_split(values, 40):
        summary.add(*phrases.counted(part))
    keys, counts = phrases.counted(values)
    found = summary.frequent()
    assert summary.lost and set(keys[counts >= 60]) <= set(found) and len(summary.keys) <= summary.capacity < len(keys)


def test_quality_of_unseen_texts(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(400)]

    def text(good):
        line = [rng.choice(words) for _ in range(rng.randint(20, 80))]
        if good:
            return " ".join(line).capitalize() + ".\nA short end."
        return rng.choice([" | ".join(line), " ".join(line[:3] * 20), "!! ".join(line).upper()])

    rows = [(k, text(k % 4), int(k % 4 > 0)) for k in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None), (902, "word " * 200_000, None), (599, rows[599][1], 1)], "id long, body string, letters int")
    model = quality.fit(docs, docs.where("id < 400"), "id", "body", "letters")
    found = quality.score(docs, model, "id", "body")
    scores = {r["id"]: r["score"] for r in found.collect()}
    assert np.mean([(scores[k] >= 0.5) == bool(label) for k, _, label in rows[400:]]) > 0.97
    assert 0 < len(model.rules) < 60 and found.columns == ["id", "score"] and found.count() == 604
    assert scores[900] == scores[901] and all(0 <= s <= 1 for s in scores.values()) and scores[902] < 0.5
    assert quality.score(docs.limit(0), model, "id", "body").count() == 0
    assert quality.fit(docs, docs.limit(0), "id", "body", "letters") == quality.Model(0.0, ())


def test_leading_eigenvectors():
    rng = np.random.default_rng(4)
    spread = [np.diag(1.5 ** np.arange(12.0)), np.diag([5.0] * 3 + [1.0] * 9), np.diag([7.0] + [0.0] * 11), np.zeros((12, 12)), np.eye(12)]
    for values in spread:
        turn, _ = np.linalg.qr(rng.standard_normal((12, 12)))
        covariance = turn @ values @ turn.T
        covariance = (covariance + covariance.T) / 2
        found, vectors = whitening.leading_eigenvectors(covariance, 4)
        assert np.allclose(found, np.sort(np.diag(values))[::-1][:4], atol=1e-12 * values.max(initial=0) + 1e-300)
        assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-12)
        assert np.allclose(covariance @ vectors, vectors * found, atol=1e-12 * values.max())


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((300, 10)) @ rng.standard_normal((10, 10)) + 3).astype("f4")
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(300, vectors[0].tolist()), (301, [0.0] * 10)]
    odd = [(400, None), (401, [float("nan")] * 10), (402, [None, *[1.0] * 9]), (403, [1.0, 2.0]), (404, [])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>").withColumn("component", F.lit("x"))
    found = whitening.whiten(table).toPandas()
    x = np.floor(np.array([v for _, v in rows]) * 1024).astype(int) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 8 * 302 and set(found.vec_id) == set(range(302)) and set(found.n) == {302}
    wide = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    wanted = ((x - x.mean(axis=0)) @ axes / np.sqrt(values))[:, ::-1][:, :8]
    assert np.allclose(np.abs(wide), np.abs(wanted), atol=1e-8) and found.identity_error.max() < 1e-10
    assert np.allclose(found.explained[:8], (values / values.sum())[::-1][:8])
    exact = {k: sum((302 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for k, row in enumerate(x)}
    assert all(exact[i] == a == int(b) for i, a, b in zip(found.vec_id, found.deviation, found.deviation_exact))


def test_whitening_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0])], "vec_id long, embedding array<double>")
    found = {(r["vec_id"], r["component"]): r["whitened"] for r in whitening.whiten(table).collect()}
    assert abs(found[1, 1]) == abs(found[2, 1]) == 1 and found[1, 2] is None and len(found) == 4
    assert [r["whitened"] for r in whitening.whiten(table.limit(1)).collect()] == [None, None]
    assert whitening.whiten(table.limit(0)).count() == 0


def test_squared_distances_of_any_size():
    for scale in (10, 1 << 30, 1 << 50):
        rows = np.random.default_rng(6).integers(-scale, scale, (20, 7))
        sums = rows.sum(axis=0)
        assert whitening.squared_distance(rows, 20, sums) == [sum((20 * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in rows]
