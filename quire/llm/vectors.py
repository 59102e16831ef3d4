"""Near-duplicate vectors, found by products of 8-bit copies with a proven error bound.

Vectors of one label are compared block by block. Each unit vector is rounded to 8-bit
integers under a scale of its own, and the length of what rounding took away is kept. For two
vectors u and v with errors d and e the rounded product is off by at most |d| + |e| + |d| |e|.
So a pair whose rounded product lies further below the threshold than that can't be linked, and
only the other pairs are computed again in double precision.

A block of a label meets each other block once, in a group of bounded size, so one label may hold
most of all vectors. A group gives one row for each linked vector: how many it is linked
with there, and the first vector that links lead to. Pairs are never written.

The comparisons of a label grow with the square of its vectors; its links don't.

Defined cases: a vector whose label is null, or which is null, zero or holds a null or non-finite
component, links with nothing; so do vectors of different lengths. Every row is a vector of its
own: repeated rows link with each other, and a group's id is the smallest one in it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.llm.staging import staged

#: Numbers in a block of vectors; a group holds two blocks.
BLOCK = 1 << 21
STRIP = 1024


def _units(column: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have a direction, and these as rows of length one."""
    flat = pa.concat_arrays([chunk.flatten() for chunk in column.chunks]) if column.num_chunks else pa.array([], pa.float64())
    rows = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), size)
    usable = np.isfinite(rows).all(axis=1) & rows.any(axis=1)
    rows = rows[usable]
    rows /= np.abs(rows).max(axis=1, keepdims=True, initial=0)
    rows /= np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
    return usable, rows


def _rounded(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit copies, their scales, and a bound of the error's share in a product."""
    scale = 127 / np.abs(units).max(axis=1, initial=0)
    codes = np.rint(units * scale[:, None]).astype(np.int8)
    lost = units - codes / scale[:, None]
    error = np.sqrt(np.einsum("ij,ij->i", lost, lost))
    return codes, scale, error + error * error / 2  # |d| |e| is at most half the sum of the squares


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges the trees of linked rows; each row's root is the smallest row of its tree."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        root[a] = b
        while (root != root[root]).any():
            root[:] = root[root]


def linked_in_group(units: np.ndarray, border: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row and its root: rows before ``border`` against those behind it, or all if it is 0."""
    codes, scale, error = _rounded(units)
    # Sums of 8-bit products are whole numbers, which floating point holds exactly below 2**24.
    kind = np.float32 if 127 * 127 * units.shape[1] < 1 << 24 else np.float64
    links, root = np.zeros(len(units), np.int64), np.arange(len(units))
    lower = (least - 1e-6 - error) * scale  # the slack covers rounding of the bound itself
    taken = error * scale
    for i in range(0, border or len(units), STRIP):
        own = slice(i, min(i + STRIP, border or len(units)))
        left = codes[own].astype(kind)
        for j in range(border or i, len(units), STRIP):
            other = slice(j, j + STRIP)
            product = left @ codes[other].astype(kind).T
            possible = product >= np.outer(lower[own], scale[other]) - np.outer(scale[own], taken[other])
            if not possible.any():
                continue
            a, b = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
            a_at, b_at = np.nonzero(possible[np.ix_(a, b)] & (units[i + a] @ units[j + b].T >= least))
            a, b = i + a[a_at], j + b[b_at]
            if i == j:
                a, b = a[a < b], b[a < b]
            links += np.bincount(a, minlength=len(units)) + np.bincount(b, minlength=len(units))
            _join(root, a, b)
    return links, root


def link_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept for every vector; links have a cosine of ``least`` or more."""
    own = staged(vectors.select("vec_id", "label", "embedding", F.monotonically_increasing_id().alias("row")), "vectors")
    size = F.size("embedding")
    usable = own.where("label IS NOT NULL AND embedding IS NOT NULL").where(size > 0).withColumn("size", size)
    # Only labels of more than a block are sent to all tasks: one row for each BLOCK numbers at most.
    large = usable.groupBy("label", "size").count().withColumn("n_blocks", F.ceil(F.col("count") * F.col("size") / BLOCK).cast("int"))
    dealt = (usable.join(F.broadcast(large.where("n_blocks > 1").drop("count")), ["label", "size"], "left").fillna(1, "n_blocks")
             .withColumn("block", F.pmod(F.xxhash64("row"), "n_blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))))

    def compare(group: pa.Table) -> pa.Table:
        low, high = group.column("low")[0].as_py(), group.column("high")[0].as_py()
        group = group.sort_by("block")
        kept, units = _units(group.column("embedding"), group.column("size")[0].as_py())
        rows = group.column("row").to_numpy()[kept]
        border = 0 if low == high else int(np.count_nonzero(group.column("block").to_numpy()[kept] == low))
        if low != high and border in (0, len(rows)):  # nothing usable on one side
            rows, units, border = rows[:0], units[:0], 0
        links, root = linked_in_group(units, border, least)
        linked = links > 0
        return pa.table({"row": rows[linked], "root": rows[root[linked]], "links": links[linked]})

    groups = dealt.select("label", "size", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "row", "embedding")
    found = staged(groups.groupBy("label", "size", "low", "high").applyInArrow(compare, "row long, root long, links long"), "vector-links")
    counts = found.groupBy("row").agg(F.sum("links").alias("n_links"))
    roots = connected_components(found.select(F.col("row").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "row")
    grouped = own.select("row", "vec_id").join(counts, "row", "left").join(roots, "row", "left").withColumn("root", F.coalesce("root", "row"))
    first = grouped.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    return grouped.join(first, "root").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
