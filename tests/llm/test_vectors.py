"""Operators on vectors against brute-force versions, on vectors made up for the tests."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from embudo.llm import clusters, near_vectors, queries, whitening

ODD = [(901, None), (902, []), (903, [math.nan] * 64), (904, [1.0] * 63 + [None]), (905, [math.inf] + [1.0] * 63)]
SCHEMA = "vec_id long, embedding array<double>, cluster string, steps int"  # with clashing names


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", 1) for i, v in rows], SCHEMA)


def sound(rows):
    kept = [(i, v) for i, v in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    return [i for i, _ in kept], np.array([v for _, v in kept], float)


def near(rng, base, cosine):
    """A vector of any length with the given cosine to ``base``."""
    away = rng.normal(size=len(base))
    away -= away @ base / (base @ base) * base
    return (cosine * base / np.linalg.norm(base) + math.sqrt(1 - cosine ** 2) * away / np.linalg.norm(away)) * rng.uniform(0.5, 3)


def test_clusters_match_plain_k_means(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=64) / 8) for i in range(300)]
    rows += [(300, rows[0][1]), (301, [0.0] * 64), (0, rows[0][1]), *ODD, (906, [1.0] * 63)]
    ids, x = sound(rows)
    x = np.floor(64 * x).astype(int)
    lot = [hashlib.sha256(f"1:{i}".encode()).hexdigest() for i in ids]
    centroids = x[sorted(range(len(ids)), key=lambda k: lot[k])[:16]]
    for last in (False, False, False, True):
        away = ((x[:, None] - centroids) ** 2).sum(axis=2)
        nearest = away.argmin(axis=1)
        for c in set(nearest) if not last else ():
            centroids[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    inertia = {c: int(away.min(axis=1)[nearest == c].sum()) for c in set(nearest)}
    expected = sorted((i, c, d, inertia[c], sum(inertia.values()), centroids[c].tolist()) for i, c, d in zip(ids, nearest.tolist(), away.min(axis=1).tolist()))
    assert sorted(tuple(r) for r in clusters.cluster(table(spark, rows)).collect()) == expected


def test_few_or_no_vectors_make_few_or_no_clusters(spark):
    assert clusters.cluster(table(spark, ODD)).count() == 0
    one = clusters.cluster(table(spark, [(None, [1e300] * 64), (7, [0.5] * 64)])).collect()
    assert sorted((r.vec_id or 0, r.cluster, r.distance) for r in one) == [(0, 1, 0), (7, 0, 0)]


def test_whitening_matches_the_covariance_matrix(spark):
    rng = np.random.default_rng(6)
    mixed = rng.normal(size=(64, 64)) / 30
    rows = [(i, rng.normal(size=64) @ mixed + 0.3) for i in range(200)]
    rows += [(200, rows[3][1]), (3, rows[3][1]), *ODD, (906, [0.5] * 63)]
    ids, x = sound(rows)
    x = np.floor(256 * x).astype(int)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fitted.T, bias=True))
    got = whitening.whiten(table(spark, rows)).collect()
    assert len(got) == 4 * len(ids) and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    for c in range(1, 5):
        part = sorted((r.vec_id, r.whitened, int(r.deviation), r.explained) for r in got if r.component == c)
        plain = (x - sums / n) @ vectors[:, -c] / math.sqrt(values[-c])
        sign = math.copysign(1, plain[np.argsort(ids, kind="stable")[0]] * part[0][1])
        expected = sorted(zip(ids, (sign * plain).tolist(), ((n * x - sums) ** 2).sum(axis=1).tolist()))
        assert [(i, d) for i, _, d, _ in part] == [(i, d) for i, _, d in expected]
        assert [w for _, w, _, _ in part] == pytest.approx([w for _, w, _ in expected])
        assert part[0][3] == pytest.approx(values[-c] / values.sum())


def test_whitening_without_variance_has_no_rows(spark):
    assert whitening.whiten(table(spark, ODD[:1])).count() == 0
    assert whitening.whiten(table(spark, [(1, [1.0] * 64), (2, [1.0] * 64)])).count() == 0
    line = whitening.whiten(table(spark, [(i, [float(i), 0.0]) for i in range(5)])).collect()
    assert {r.component for r in line} == {1} and {r.explained for r in line} == {1.0}


def test_lattice_points_are_the_nearest():
    rng = np.random.default_rng(7)
    points = rng.normal(size=(500, 8)) * 3
    found = near_vectors.decode(points)
    double = np.rint(2 * found).astype(int)
    assert ((double % 2 == 0).all(axis=1) | (double % 2 == 1).all(axis=1)).all() and (double.sum(axis=1) % 4 == 0).all()
    around = ((points[:, None] - found[:, None] - near_vectors.STEPS) ** 2).sum(axis=2).min(axis=1)
    assert len(near_vectors.STEPS) == 240 and (((points - found) ** 2).sum(axis=1) <= around + 1e-9).all()


def brute_force(rows):
    """(links, smallest id of the group) per id."""
    ids, x = sound(rows)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    label = np.array(ids)
    for _ in ids:
        label = np.where(linked, label, 10**9).min(axis=1)
    return {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, linked.sum(axis=1), label)}


@pytest.mark.parametrize("block", [2048, 16])
def test_near_vectors_find_links_and_groups(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)  # small blocks split the groups as large tables do
    rng = np.random.default_rng(8)
    rows, bases = [(i, rng.normal(size=64)) for i in range(400)], rng.normal(size=(4, 64))
    rows += [(1000 + i, near(rng, bases[0], 0.995)) for i in range(60)]  # close copies
    rows += [(2000 + i, near(rng, bases[1], rng.uniform(0.93, 0.99))) for i in range(60)]  # a loose group
    chain = [bases[2]]
    for i in range(8):
        chain.append(near(rng, chain[-1], 0.93))
    rows += [(3000 + i, v) for i, v in enumerate(chain)] + [(4000 + i, bases[3]) for i in range(5)] + [(50, 2 * bases[3])]
    odd = [*ODD, (906, [0.0] * 64)]
    expected = brute_force(rows) | {i: (0, i) for i, _ in odd}
    got = near_vectors.group(table(spark, rows + odd)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == expected and len(got) == len(rows) + len(odd)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)


def test_most_pairs_at_the_threshold_share_a_cell():
    rng = np.random.default_rng(9)
    one = rng.normal(size=(2000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    for cosine, share in ((0.9, 0.97), (0.95, 0.998)):
        other = np.array([near(rng, v, cosine) for v in one])
        a, b = near_vectors.cells_of(one), near_vectors.cells_of(other / np.linalg.norm(other, axis=1, keepdims=True))
        assert np.mean([len(np.intersect1d(x, y)) > 0 for x, y in zip(a, b)]) >= share


def test_rows_without_id_and_empty_tables_of_vectors(spark):
    got = near_vectors.group(table(spark, [(None, [1.0] * 64), (None, [1.0] * 64), (5, [1.0] * 63 + [1.1]), (None, None)])).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in got) == [(0, 0, 0, True), (0, 2, 5, False), (0, 2, 5, False), (5, 2, 5, True)]
    assert near_vectors.group(table(spark, ODD[:1]).limit(0)).count() == 0


def test_result_columns_of_the_vector_queries(spark, tmp_path):
    table(spark, [(i, np.eye(64)[i % 64]) for i in range(70)]).select("vec_id", "embedding").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.clustered_embeddings(spark, str(tmp_path))
    assert found.dtypes == [("vec_id", "bigint"), ("cluster", "int"), ("distance", "bigint"), ("cluster_inertia", "bigint"),
                            ("inertia", "bigint"), ("centroid_sha256", "string")]
    alone = clusters.cluster(table(spark, [(1, [-1.0] + [0.5] * 63)])).select(F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).first()[0]
    assert alone == hashlib.sha256(",".join(["-64"] + ["32"] * 63).encode()).hexdigest()
    assert dict(queries.whitened_embeddings(spark, str(tmp_path)).dtypes)["deviation"] == "bigint"
    assert queries.near_duplicate_embeddings(spark, str(tmp_path)).where("n_links = 1").count() == 12
