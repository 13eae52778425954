from collections import Counter

import numpy as np
import pytest

from hoptrace.llm import vectors
from hoptrace.llm.vectors import group_near_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id string, grp string, n string"


def plain_groups(rows: list[tuple], least: float) -> Counter:
    """Links and groups from all pairs."""
    def usable(r):
        return None not in r[:3] and len(r[1]) > 0 and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])

    n = len(rows)
    near = np.zeros((n, n), bool)
    for i in range(n):
        for j in range(i):
            if usable(rows[i]) and usable(rows[j]) and rows[i][2] == rows[j][2] and len(rows[i][1]) == len(rows[j][1]):
                x, y = np.array(rows[i][1], float), np.array(rows[j][1], float)
                near[i, j] = near[j, i] = x @ y / np.sqrt((x @ x) * (y @ y)) >= least
    reach = near | np.eye(n, dtype=bool)
    for _ in range(8):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    return Counter((r[0], int(near[i].sum()), None if r[0] is None else min(rows[j][0] for j in np.flatnonzero(reach[i]))) for i, r in enumerate(rows))


@pytest.mark.parametrize("block", [2000, 20])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    draw = np.random.default_rng(5)

    def near(centre, cosine):
        other = draw.normal(size=len(centre))
        other -= (other @ centre) / (centre @ centre) * centre
        return cosine * centre / np.linalg.norm(centre) + (1 - cosine**2) ** 0.5 * other / np.linalg.norm(other)

    found = [draw.normal(size=24) for _ in range(60)]
    found += [near(found[k % 6], draw.uniform(0.95, 1)) for k in range(150)] + [found[0]] * 40 + [found[1] * 3]
    values = [np.float32(v).tolist() for v in found] + [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, found[0][:5].tolist()]
    rows = [(i, v, [1, 2, None][0 if i % 9 else i % 3], "", "", "") for i, v in enumerate(values)]
    rows += [rows[3], (None, rows[3][1], 1, "", "", "")]
    got = Counter(tuple(r) for r in group_near_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect())
    assert got == plain_groups(rows, 0.98)


def test_no_vectors_give_no_rows(spark):
    assert group_near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pairs_at_the_threshold_meet_in_a_bucket():
    draw = np.random.default_rng(7)
    a, b = draw.normal(size=(2, 3000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b = 0.98 * a + (1 - 0.98**2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    for hashes in (1, 3):
        x, y = vectors.bucket_keys(a, hashes), vectors.bucket_keys(b, hashes)
        assert all(np.intersect1d(p, q).size for p, q in zip(x, y, strict=True))
