"""Vector operators against plain versions that compare everything with everything."""

import hashlib
import math

import numpy as np
import pytest

from levyaudit.llm import queries
from levyaudit.llm.centroid_clusters import cluster_vectors, compare_all, reassign
from levyaudit.llm.vector_codes import compress_vectors, hilbert_keys, shortlists
from levyaudit.llm.vector_search import nearest_by_product
from levyaudit.llm.vectors import squared_distances

SCHEMA = "id long, vector array<float>, label int, cluster string, score string, code string, row int"
BAD = [
    (900, None), (901, []), (902, [1.0] * 7), (903, [None] + [1.0] * 7), (904, [math.nan] + [1.0] * 7), (905, [math.inf] + [1.0] * 7),
]


def frame(spark, rows):
    """With other columns that operators use as names of their own."""
    return spark.createDataFrame([(i, v, None if i is None else i % 3, "x", "y", "z", 1) for i, v in rows], SCHEMA)


def some_vectors(n, seed=0, width=8, groups=5):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, width))
    points = (centres[rng.integers(0, groups, n)] + rng.normal(scale=0.4, size=(n, width))).astype(np.float32)
    return [(i, p.tolist()) for i, p in enumerate(points)]


def plain_clusters(rows, k, rounds, scale):
    points = {i: np.floor(np.array(v, dtype=np.float64) * scale).astype(int) for i, v in rows}
    order = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centroids = [points[i].tolist() for i in order[:k]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p.tolist(), c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for i, _ in rows:
            members[nearest(points[i])[1]].append(points[i])
        centroids = [[int(x) for x in np.sum(m, axis=0) // len(m)] if m else c for m, c in zip(members, centroids)]
    return sorted((i, nearest(points[i])[1], nearest(points[i])[0]) for i, _ in rows), centroids


def test_clusters_equal_a_plain_version(spark):
    rows = some_vectors(300)
    rows += [(1000 + n, rows[7][1]) for n in range(60)] + [rows[3]]
    found, centroids = cluster_vectors(frame(spark, rows + BAD), k=6, rounds=5, scale=64)
    expected, expected_centroids = plain_clusters(rows, 6, 5, 64)
    assert sorted(map(tuple, found.collect())) == expected
    assert centroids.tolist() == expected_centroids


def test_clusters_of_few_or_no_vectors(spark):
    found, centroids = cluster_vectors(frame(spark, some_vectors(3)), k=6, rounds=2, scale=64)
    assert (found.count(), len(centroids)) == (3, 3)
    found, centroids = cluster_vectors(frame(spark, BAD[:2]), k=6, rounds=2, scale=64)
    assert (found.collect(), len(centroids), found.columns) == ([], 0, ["id", "cluster", "distance"])


def test_bounds_spare_comparisons_and_never_err():
    rng = np.random.default_rng(4)
    centres = rng.integers(-900, 900, (12, 6))
    points = centres[rng.integers(0, 12, 2000)] + rng.integers(-60, 60, (2000, 6))
    history, compared = centres[None], []
    cluster, distance, rival = compare_all(points, centres)
    state = {"cluster": cluster, "distance": distance, "rival": rival, "measured": np.zeros(2000, int), "compared": np.zeros(2000, int)}
    for _ in range(8):  # centroids that wander and come back
        history = np.concatenate([history, (centres + rng.integers(-80, 80, centres.shape))[None]])
        compared.append(reassign(points, state, history))
        assert (state["cluster"] == squared_distances(points, history[-1]).argmin(axis=1)).all()
    assert sum(compared) < 2000


def test_far_values_are_refused():
    with pytest.raises(ValueError, match="too large"):
        squared_distances(np.full((1, 64), 1 << 40), np.zeros((1, 64)))


def test_hilbert_curve_visits_neighbours():
    cells = np.array([(x, y, z) for x in range(16) for y in range(16) for z in range(16)])
    order = np.argsort(np.array([int.from_bytes(k, "big") for k in hilbert_keys(cells)]))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_shortlists_hold_every_nearest_entry():
    rng = np.random.default_rng(5)
    entries = rng.integers(-50, 50, (40, 4))
    for _ in range(50):
        points = rng.integers(-50, 50, 4) + rng.integers(0, 12, (30, 4))
        near = shortlists(points.min(axis=0)[None], points.max(axis=0)[None], entries)[0]
        distances = squared_distances(points, entries)
        assert near[np.flatnonzero((distances == distances.min(axis=1)[:, None]).any(axis=0))].all()
        assert near.sum() < 40


def plain_codes(rows, parts, entries, rounds, scale):
    points = np.array([np.floor(np.array(v, dtype=np.float64) * scale) for _, v in rows]).astype(int)
    width, first = points.shape[1] // parts, np.argsort([i for i, _ in rows], kind="stable")[:entries]
    codes, errors, books = [], 0, []
    for p in range(parts):
        part = points[:, p * width : (p + 1) * width]
        book = part[first].copy()
        for turn in range(rounds + 1):
            distances = ((part[:, None] - book) ** 2).sum(axis=2)
            label = distances.argmin(axis=1)
            if turn < rounds:
                for n in np.unique(label):
                    book[n] = part[label == n].sum(axis=0) // (label == n).sum()
        codes.append(label)
        errors = errors + distances.min(axis=1)
        books.append(book.tolist())
    return sorted((i, c, e) for (i, _), c, e in zip(rows, np.stack(codes, axis=1).tolist(), errors.tolist())), books


def test_codes_equal_a_plain_version(spark):
    rows = some_vectors(400, seed=1)
    rows += [(2000 + n, rows[7][1]) for n in range(150)] + [rows[390]]
    found, books = compress_vectors(frame(spark, rows + BAD), parts=4, entries=16, rounds=3, scale=100)
    expected, expected_books = plain_codes(rows, 4, 16, 3, 100)
    assert sorted((r.id, r.code, r.error) for r in found.collect()) == expected
    assert books.tolist() == expected_books
    assert {"label", "cluster", "row"} <= set(found.columns)


def test_codes_of_no_vectors(spark):
    found, books = compress_vectors(frame(spark, BAD[:2]))
    assert (found.collect(), books.size) == ([], 0)


def plain_search(queries, rows, k):
    ids, points = np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=np.float32).astype(np.float64)
    out = {}
    for i, q in queries:
        scores = (points * np.array(q, dtype=np.float32)).sum(axis=1)
        best = [n for n in np.lexsort((ids, -scores)) if ids[n] != i][:k]
        out[i] = [(int(ids[n]), scores[n]) for n in best]
    return out


def test_search_finds_nearly_all_and_ranks_exactly(spark):
    rows = some_vectors(3000, seed=2, width=16)
    asked = rows[::20]
    found = {}
    for r in nearest_by_product(frame(spark, asked), frame(spark, rows + [rows[5]]), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    expected = plain_search(asked, rows, 10)
    exact = {i: dict(plain_search([(i, q)], rows, len(rows))[i]) for i, q in asked[:5]}
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in best}) / 10 for q, best in expected.items()]) >= 0.9
    for q, best in found.items():
        assert best == sorted(best, key=lambda x: (-x[1], x[0])) and len({i for i, _ in best}) == 10
        assert q not in exact or all(math.isclose(exact[q][i], s, rel_tol=1e-12) for i, s in best)


def test_search_among_copies_takes_the_lowest_ids(spark):
    rows = [(n, [1.0] * 8) for n in range(1, 200)] + [(500, [0.0] * 8), (501, [0.5] * 8)]
    found = nearest_by_product(frame(spark, rows[:1]), frame(spark, rows + [rows[3]] * 30 + BAD[2:]), k=5).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.id, r.score) for r in found] == [(1, n, n + 1, 8.0) for n in range(1, 6)]
    assert nearest_by_product(frame(spark, rows[:1]), frame(spark, BAD[:2]), k=5).collect() == []
    few = nearest_by_product(frame(spark, rows[-1:]), frame(spark, rows[:2] + rows[-2:]), k=5).collect()
    assert {r.id for r in few} == {1, 2}


def test_search_recall_on_embeddings(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    table = queries.read(spark, folder, "embeddings").toPandas()
    rows = list(zip(table.vec_id, table.embedding))
    expected = plain_search([r for r in rows if r[0] % 20 == 0], rows, 20)
    found = queries.similar_vectors(spark, folder).toPandas().groupby("query_id").vec_id.apply(set)
    assert np.mean([len(found[q] & {i for i, _ in best}) / 20 for q, best in expected.items()]) >= 0.9
