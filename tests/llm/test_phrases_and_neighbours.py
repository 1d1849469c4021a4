"""Phrases, centroid clusters and nearest neighbours against brute force."""

from __future__ import annotations

import collections
import hashlib
import re

import numpy as np

from quotelens.llm import neighbour_graph
from quotelens.llm import phrases as phrase_module
from quotelens.llm.centroid_clusters import cluster_vectors
from quotelens.llm.neighbour_graph import nearest_neighbours
from quotelens.llm.phrases import collocations

VECTORS = "vec_id long, embedding array<double>, score string"


def strongest_phrases(rows, least, longest, top):
    counts, n = collections.defaultdict(collections.Counter), collections.Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inner = {
            p[i : i + size]
            for p, a in found.items()
            for size in range(2, len(p))
            for i in range(len(p) - size + 1)
            if 100 * a >= 50 * count[p[i : i + size]]
        }
        ranked = []
        for p, a in found.items():
            score, k = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            if p not in inner:
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], start=1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def test_phrases_match_brute_force(spark, monkeypatch):
    # Small groups, so that common pairs of words are spread over several.
    monkeypatch.setattr(phrase_module, "SUBTREE_PATHS", 50)
    rng = np.random.default_rng(5)
    vocabulary = ["a", "B", "cé", "ünd", "x-y", "the", "of", " ", "word"]
    chances = np.array([6, 1, 1, 1, 1, 8, 8, 1, 2]) / 29
    joints = [" ", " ", " ", "\t ", ", ", ".", "\n"]
    texts = ["".join(w + joints[rng.integers(7)] for w in rng.choice(vocabulary, rng.integers(0, 60), p=chances)) for _ in range(150)]
    rows = [(text, [None, "en", "fr"][i % 3]) for i, text in enumerate(texts)]
    rows += [(None, "en"), ("", None), ("\t \n", "de"), ("the of a " * 4000, "en")] + [rows[1]] * 30
    documents = spark.createDataFrame([(*row, "x") for row in rows], "text string, lang string, words string").repartition(5)
    for longest, top in ((2, 2000), (3, 7), (4, 2000)):
        found = collocations(documents, least=5, longest=longest, top=top)
        assert sorted(map(tuple, found.collect())) == strongest_phrases(rows, 5, longest, top)
    assert collocations(documents.limit(0)).collect() == []


def test_clusters_match_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=3).round(2).tolist()) for i in range(300)] + [(400 + i, [0.5, -0.25, 9000.0]) for i in range(3)]
    odd = [(900, None), (901, [1.0]), (902, [1.0, None, 2.0]), (903, [float("nan")] * 3), (904, [1e300, 0.0, 0.0])]
    table = spark.createDataFrame([(*row, "x") for row in rows + odd], VECTORS).repartition(4)
    found = cluster_vectors(table, k=9, rounds=3, dimensions=3).collect()

    ids, values = [row[0] for row in rows], np.floor(256 * np.array([row[1] for row in rows])).astype(np.int64)
    centres = values[sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:9]]
    for step in range(4):
        distances = ((values[:, None] - centres) ** 2).sum(2)
        nearest = distances.argmin(1)
        if step < 3:
            centres = np.array([values[nearest == k].sum(0) // (nearest == k).sum() if (nearest == k).any() else c for k, c in enumerate(centres)])
    want = [
        (i, k, d[k], distances[nearest == k, k].sum(), distances.min(1).sum(), centres[k].tolist())
        for i, k, d in zip(ids, nearest, distances, strict=True)
    ]
    assert sorted(map(tuple, found)) == want
    assert cluster_vectors(table.limit(0)).collect() == []
    assert len(cluster_vectors(table.where("vec_id < 2"), dimensions=3).select("cluster").distinct().collect()) == 2


def test_nearest_neighbours_are_found(spark, monkeypatch):
    # Several blocks, as in a large table.
    monkeypatch.setattr(neighbour_graph, "BLOCK_VECTORS", 400)
    monkeypatch.setattr(neighbour_graph, "QUERY_BLOCK", 40)
    rng = np.random.default_rng(6)
    rows = rng.normal(size=(1200, 12)) * rng.uniform(0.5, 2, size=(1200, 1))
    rows[1000:] = rows[0] * 1.5
    odd = [(5000, None), (5001, [0.0] * 12), (5002, [float("nan")] * 12), (5003, [1.0, 2.0]), (5004, [2.0, 1.0]), (5005, [])]
    table = spark.createDataFrame([(i, row.tolist(), "x") for i, row in enumerate(rows)] + [(*row, "x") for row in odd], VECTORS)
    outside = spark.createDataFrame([(-1, rng.normal(size=12).tolist())], "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 10 = 0 OR vec_id > 5000").select("vec_id", "embedding").unionByName(outside)
    found = nearest_neighbours(table, queries, k=20).toPandas().sort_values(["query_id", "rank"])

    asked = {row.vec_id: row.embedding for row in queries.collect()}
    hits = []
    for query in [*range(0, 1200, 10), -1]:
        scores = rows @ np.array(asked[query])
        own = found[found.query_id == query]
        assert own["rank"].tolist() == list(range(1, 21)) and query not in own.vec_id.values
        assert np.allclose(scores[own.vec_id], own.score, rtol=1e-12)
        best = [i for i in np.lexsort((np.arange(1200), -scores.round(9))) if i != query][:20]
        hits.append(len(set(best) & set(own.vec_id)) / 20)
    assert np.mean(hits) > 0.95
    # Copies of one vector are taken by their ids.
    assert found[found.query_id == 1100].vec_id.tolist() == list(range(1000, 1020))
    assert found[found.query_id > 5000][["query_id", "vec_id", "score"]].values.tolist() == [[5003, 5004, 4.0], [5004, 5003, 4.0]]
    assert nearest_neighbours(table.limit(0), queries).collect() == []


def test_vectors_move_to_their_blocks_once(spark, monkeypatch):
    monkeypatch.setattr(neighbour_graph, "BLOCK_VECTORS", 40)
    rng = np.random.default_rng(8)
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(rng.normal(size=(900, 8)))], "vec_id long, embedding array<double>")
    spark.sparkContext.setJobGroup("neighbours", "nearest neighbours")
    try:
        assert nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=5).count() == 45 * 5
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # One job a shuffle; none for the steps by which the graphs grow or are searched.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("neighbours")) <= 8


def test_a_graph_of_several_parts_finds_near_vectors(monkeypatch):
    monkeypatch.setattr(neighbour_graph, "START_VECTORS", 200)
    points = neighbour_graph._points(np.random.default_rng(9).normal(size=(1500, 12)))
    graph = neighbour_graph.neighbour_graph(points)
    alike = points @ points.T
    np.fill_diagonal(alike, -np.inf)
    nearest = np.argsort(-alike, axis=1)[:, :10]
    assert np.mean([len(set(row) & set(best)) / 10 for row, best in zip(graph, nearest, strict=True)]) > 0.95
