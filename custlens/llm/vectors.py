"""Near-duplicate vectors by an exact metric range join.

On unit vectors a cosine of at least ``c`` is a distance of at most
``sqrt(2 - 2c)``. Every vector belongs to the cell of its nearest pivot. By the
triangle inequality, a vector can only have a partner in another cell if it
lies close enough to that cell's border. In many dimensions nearly every vector
lies close to many borders, so what visits other cells is a short code of it: the
coordinates in a subspace, and the length of what is outside. Codes are never
further apart than their vectors, so no link is lost. Only visitors whose code
comes near one of a cell's vectors follow in full, and each cell then finds all
its links on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlens.llm.components import connected_components
from custlens.llm.storage import materialize

#: Vectors that there is one pivot for, vectors of a block that one task
#: compares with another block, and the most pivots, which every task holds.
CELL_VECTORS, BLOCK_VECTORS, MOST_PIVOTS = 8_192, 4_096, 4_096

#: Visiting codes that one task compares with a block of vectors, and the least
#: number of coordinates of a code; vectors of many dimensions keep a third.
BLOCK_CODES, LEAST_COORDINATES = 16_384, 16

#: 32-bit products within this of the limit are computed again in 64 bits.
ROUNDING = 1e-4


def _units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors in double precision, only of those that can have links."""
    for batch in batches:
        ids, units = [], []
        for vec_id, values in zip(batch.column(0).to_pylist(), batch.column(1)):
            raw = values.values.to_numpy(zero_copy_only=False).astype(np.float64) if values.is_valid else np.empty(0)
            largest = np.abs(raw).max(initial=0.0)  # NaN if a component is null or NaN
            if 0 < largest < np.inf:
                ids.append(vec_id)
                units.append(raw / largest / np.linalg.norm(raw / largest))
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array([len(u) for u in units], pa.int32()),
             pa.array([u.tobytes() for u in units], pa.binary())], ["vec_id", "dims", "unit"])


def _matrix(vectors: list[bytes], kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype=kind).reshape(len(vectors), -1)


def subspace(dims: int) -> np.ndarray:
    """Orthonormal columns that codes are measured along, the same ones in every task."""
    kept = min(dims, max(LEAST_COORDINATES, dims // 3))
    return np.linalg.qr(np.random.default_rng(dims).normal(size=(dims, kept)))[0]


def short_codes(units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Codes of unit vectors. They have length 1 as well, and the cosine of two
    codes is at least that of their vectors."""
    inside = units @ axes
    outside = np.sqrt(np.maximum(1 - np.einsum("ij,ij->i", inside, inside), 0))
    return np.column_stack([inside, outside]).astype(np.float32)


def _cells(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, radius: float) -> Iterator[pa.RecordBatch]:
    """Each vector's code, its own cell, and the cells before it that it is in
    reach of: of two cells, the first one finds the links between them."""
    gaps = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 1e-18))
    axes = subspace(pivots.shape[1])
    for batch in batches:
        if not batch.num_rows:
            continue
        units = _matrix(batch.column("unit").to_pylist())
        cosines = units @ pivots.T
        home = cosines.argmax(axis=1)
        # The distance to the plane between two pivots i and j is (d_j^2 - d_i^2) / (2 |ij|).
        border = (cosines.max(axis=1)[:, None] - cosines) / gaps[home]
        reached = (border <= radius + 1e-9) & (np.arange(len(pivots)) < home[:, None])
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"), batch.column("unit"), pa.array([c.tobytes() for c in short_codes(units, axes)], pa.binary()),
             pa.array(home, pa.int32()), pa.array([np.flatnonzero(r) for r in reached], pa.list_(pa.int32()))],
            ["vec_id", "unit", "code", "home", "visited"])


def _near_visitors(key: tuple, group: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """The visitors whose code comes near that of any vector of the block."""
    cell, block, _ = key
    homes, visitors = group[~group["visits"]], group[group["visits"]]
    near = np.zeros(len(visitors), dtype=bool)
    if len(homes) and len(visitors):
        a, b = _matrix(homes["code"].tolist(), np.float32), _matrix(visitors["code"].tolist(), np.float32)
        for at in range(0, len(b), 1_024):
            near[at:at + 1_024] = (b[at:at + 1_024] @ a.T).max(axis=1) >= cosine - ROUNDING
    return pd.DataFrame({"row": visitors["row"][near], "cell": cell, "block": block})


def spanning_links(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Few of the links (a, b), given in both directions, that connect the same nodes."""
    links = pd.DataFrame({"a": a, "b": b, "group_a": a, "group_b": b})
    chosen = [links[["a", "b"]].head(0)]
    while len(links):
        nearest = links.loc[links.groupby("group_a")["group_b"].idxmin()]
        chosen.append(nearest[["a", "b"]])
        into = pd.Series(np.minimum(nearest["group_a"], nearest["group_b"]).to_numpy(), index=nearest["group_a"])
        links = links.assign(group_a=links["group_a"].map(into), group_b=links["group_b"].map(into))
        links = links[links["group_a"] != links["group_b"]]
    return pd.concat(chosen)


def _compare(key: tuple, group: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Compare the two blocks of a group, or its one block with itself.

    Returns each vector's number of links, and links that connect them."""
    _, low, high = key
    left, right = group[group["block"] == low], group[group["block"] == high]
    ids_a, ids_b = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
    found_a, found_b = [ids_a[:0]], [ids_b[:0]]
    if len(left) and len(right):
        a, b = _matrix(left["unit"].tolist()), _matrix(right["unit"].tolist())
        b32 = b.astype(np.float32)
        for at in range(0, len(a), 512):
            products = a[at:at + 512].astype(np.float32) @ b32.T
            i, j = np.nonzero(products >= cosine - ROUNDING)
            linked = products[i, j] >= cosine + ROUNDING
            close = np.flatnonzero(~linked)
            linked[close] = np.einsum("ij,ij->i", a[at + i[close]], b[j[close]]) >= cosine
            if low == high:
                linked &= at + i != j
            found_a.append(ids_a[at + i[linked]])
            found_b.append(ids_b[j[linked]])
    one, other = np.concatenate(found_a), np.concatenate(found_b)
    if low != high:
        one, other = np.concatenate([one, other]), np.concatenate([other, one])
    counted, counts = np.unique(one, return_counts=True)
    different = one != other
    links = spanning_links(one[different], other[different])
    return pd.concat([pd.DataFrame({"vec_id": counted, "partner": None, "n_links": counts}),
                      pd.DataFrame({"vec_id": links["a"], "partner": links["b"], "n_links": 0})]).astype({"partner": "Int64"})


def _join_cells(units: DataFrame, cosine: float) -> DataFrame:
    """Counts and links of vectors that have the same number of dimensions."""
    wanted = min(MOST_PIVOTS, -(-units.count() // CELL_VECTORS))
    drawn = units.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).collect()  # at most MOST_PIVOTS
    pivots = np.unique(_matrix([bytes(r.unit) for r in drawn]), axis=0)
    cells = materialize(units.select("vec_id", "unit").mapInArrow(
        partial(_cells, pivots=pivots, radius=(2 - 2 * cosine) ** 0.5),
        "vec_id long, unit binary, code binary, home int, visited array<int>")
        .withColumn("row", F.monotonically_increasing_id()), "vector-cells")

    # A cell's vectors form its blocks 0 to own-1, and its visitors' codes as many parts as they need.
    visits = cells.select("row", "code", F.explode("visited").alias("cell"))
    counts = cells.groupBy(F.col("home").alias("cell")).agg(F.count("*").alias("homes")).join(
        visits.groupBy("cell").agg(F.count("*").alias("visits")), "cell", "left")
    sizes = materialize(counts.selectExpr(
        "cell", f"int(ceil(homes / {BLOCK_VECTORS})) as own", f"int(ceil(coalesce(visits, 0) / {BLOCK_CODES})) as parts"), "cell-sizes")
    homes = cells.withColumnRenamed("home", "cell").join(sizes, "cell").withColumn("block", F.expr("int(pmod(xxhash64(row), own))"))

    codes = homes.where("parts > 0").select("cell", "block", F.explode(F.expr("sequence(0, parts - 1)")).alias("part"), F.lit(False).alias("visits"), "row", "code")
    visiting = visits.join(sizes, "cell").select(
        "cell", F.explode(F.expr("sequence(0, own - 1)")).alias("block"), F.expr("int(pmod(xxhash64(row), parts))").alias("part"), F.lit(True).alias("visits"), "row", "code")
    near = materialize(codes.unionByName(visiting).groupBy("cell", "block", "part").applyInPandas(
        lambda key, group: _near_visitors(key, group, cosine), "row long, cell int, block int"), "near-visitors")

    # Each block meets the cell's blocks, itself included, and then its near visitors in blocks of their own.
    guests = near.groupBy("cell", "block").agg(F.expr(f"int(ceil(count(*) / {BLOCK_VECTORS}))").alias("guests"))
    hosts = (homes.join(guests, ["cell", "block"], "left")
             .withColumn("met", F.explode(F.expr("sequence(0, own + coalesce(guests, 0) - 1)")))
             .select("cell", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"), "block", "vec_id", "unit"))
    high = F.expr("int(own + pmod(xxhash64(row), guests))")
    arrived = (near.join(guests, ["cell", "block"]).join(sizes, "cell").withColumn("high", high)
               .join(cells.select("row", "vec_id", "unit"), "row")
               .select("cell", F.col("block").alias("low"), "high", F.col("high").alias("block"), "vec_id", "unit"))
    return hosts.unionByName(arrived).groupBy("cell", "low", "high").applyInPandas(
        lambda key, group: _compare(key, group, cosine), "vec_id long, partner long, n_links long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Find all pairs of vectors whose cosine is at least ``cosine``.

    Reads ``vec_id`` (an integer) and ``embedding``; other columns are ignored.
    Vectors that are null, empty, zero or have null or non-finite components
    are linked with nothing, nor are vectors of different lengths.

    Returns per input row: vec_id, n_links (vectors directly linked),
    component_id (the smallest vec_id reachable over links) and kept (whether
    vec_id is that one). Rows that repeat a vec_id are counted as links of
    each other and all get their sum. Rows without vec_id have no links, a
    null component_id and are kept. An empty table gives no rows.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    units = materialize(rows.where("vec_id is not null").mapInArrow(_units, "vec_id long, dims int, unit binary"), "unit-vectors")
    lengths = [r.dims for r in units.select("dims").distinct().collect()]
    found = vectors.sparkSession.createDataFrame([], "vec_id long, partner long, n_links long")
    for dims in lengths:
        found = found.union(_join_cells(units.where(F.col("dims") == dims), cosine))
    found = materialize(found, "vector-links")
    counts = found.where("partner is null").groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.where("partner is not null").select(F.col("vec_id").alias("a"), F.col("partner").alias("b")))
    component = F.coalesce("component", "vec_id")
    return (rows.select("vec_id").join(counts, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    component.eqNullSafe(F.col("vec_id")).alias("kept")))
