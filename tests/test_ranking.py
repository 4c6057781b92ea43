import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillwise.operators import ranking


def _tiles(spark, values, buckets=5):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, x double")
    out, _ = ranking.with_tiles(df, "x", ["id"], buckets, "t")
    return [r.t for r in out.orderBy("id").collect()]


def test_tile_sizes_larger_first(spark):
    assert _tiles(spark, [1, 2, 3, 4, 5, 6, 7]) == [1, 1, 2, 2, 3, 4, 5]
    assert _tiles(spark, [1, 2, 3]) == [1, 2, 3]
    # ties are broken by id
    assert _tiles(spark, [5.0] * 5) == [1, 2, 3, 4, 5]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=60))
def test_positions_equal_a_plain_window(spark, values):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(values)], "id long, x double")
    got, n = ranking.ordered_prefix(df, ["x", "id"], out="pos", num_partitions=4)
    assert n == len(values)
    expected = pd.DataFrame({"id": range(len(values)), "x": values}).sort_values(["x", "id"]).reset_index(drop=True)
    mine = {r.id: r.pos for r in got.collect()}
    assert [mine[i] for i in expected["id"]] == list(range(len(values)))


def test_average_ranks_match_pandas(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 20, 300).astype(float)
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)], "id long, x double")
    got = {r.id: r.rk for r in ranking.with_average_rank(df, "x", "rk").collect()}
    expected = pd.Series(vals).rank(method="average")
    assert all(abs(got[i] - expected[i]) < 1e-9 for i in range(len(vals)))


def test_group_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 4, 500), rng.normal(size=500).round(2))]
    rows += [(9, 1.0)]  # a group of one
    df = spark.createDataFrame(rows, "g long, v double")
    got = {r.g: (r.q1, r.med) for r in ranking.group_quantiles(df, ["g"], "v", [0.25, 0.5], ["q1", "med"]).collect()}
    frame = pd.DataFrame(rows, columns=["g", "v"])
    for g, part in frame.groupby("g"):
        q1, med = np.percentile(part.v, [25, 50])
        assert abs(got[g][0] - q1) < 1e-9 and abs(got[g][1] - med) < 1e-9
    assert ranking.quantiles(df.where(F.col("g") == 9), "v", [0.5]) == [1.0]


def _ntile(n: int, buckets: int) -> list[int]:
    """Tiles of positions 0..n-1 as SQL ntile numbers them: sizes differ by one, larger first."""
    q, r = divmod(n, buckets)
    sizes = [q + 1 if b < r else q for b in range(buckets)]
    return [b + 1 for b, size in enumerate(sizes) for _ in range(size)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 5)), min_size=1, max_size=80))
def test_group_tiles_equal_ntile_per_group(spark, rows):
    data = [(i, g, float(v)) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g int, x double")
    got = {r.id: r.t for r in ranking.with_group_tiles(df, ["g"], "x", ["id"], 5, "t").collect()}
    frame = pd.DataFrame(data, columns=["id", "g", "x"])
    for _, part in frame.groupby("g"):
        ordered = part.sort_values(["x", "id"])["id"].tolist()
        assert [got[i] for i in ordered] == _ntile(len(ordered), 5)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 4), st.floats(0, 3).map(lambda v: round(v, 1))), min_size=1, max_size=60))
def test_many_tiles_equal_one_sort_per_measure(spark, rows):
    data = [(i, g, a, b) for i, (g, a, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, g int, a long, b double")
    got = ranking.with_many_tiles(df, {"ta": "a", "tb": "b"}, ["id"], ["id"], 5, groups=["g"])
    tiles = {r.id: (r.ta, r.tb) for r in got.collect()}
    assert len(tiles) == len(data)
    frame = pd.DataFrame(data, columns=["id", "g", "a", "b"])
    for _, part in frame.groupby("g"):
        for pos, measure in enumerate(["a", "b"]):
            ordered = part.sort_values([measure, "id"])["id"].tolist()
            assert [tiles[i][pos] for i in ordered] == _ntile(len(ordered), 5)
