"""Single linkage over centroids, as a minimum spanning tree.

Merging the two closest groups until ``n`` remain, where the distance between groups is the
smallest squared distance between their member centroids, gives the same groups as removing
the ``n - 1`` heaviest edges of the centroids' minimum spanning tree (Gower and Ross, 1969).
With edges ordered by ``(d2, a, b)`` the tree is unique and Kruskal's order of its edges is
the merge order, ties going to the pair of smallest ids.

The tree is found by spanning-forest filtering (Lattanzi, Moseley, Suri and Vassilvitskii,
2011): the ``m(m-1)/2`` edges are hashed into buckets of bounded size, each bucket keeps only
its minimum spanning forest (at most ``m - 1`` edges), and the survivors are merged and
filtered again until one bucket remains. An edge dropped from a bucket is the heaviest on a
cycle there, so it is not in the tree. The tree's edges are then merged in order, part by part
(:func:`merge_parts`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from pointscope.functions.numeric import squared_distance
from pointscope.runtime import broadcast_row_limit, checkpoint_dir, join_summary

EDGE_SCHEMA = StructType(
    [StructField("a", LongType(), False), StructField("b", LongType(), False), StructField("d2", DoubleType())]
)

#: Most edges one task filters at a time.
DEFAULT_BUCKET_EDGES = 2_000_000


def centroid_distances(centroids: DataFrame, id_col: str, cols: Sequence[str]) -> DataFrame:
    """Every unordered pair ``a < b`` of centroid ids with the squared distance ``d2``.

    A self-join on ``a < b``; the right side is broadcast after its row count is checked.
    The output is quadratic in the number of centroids, which is why linkage runs on
    centroids and never on raw points.
    """
    c = centroids.select(F.col(id_col).cast("long").alias("__id"), *cols)
    rows = c.count()
    left = c.select(F.col("__id").alias("a"), *[F.col(x).alias(f"l_{x}") for x in cols])
    right = c.select(F.col("__id").alias("b"), *[F.col(x).alias(f"r_{x}") for x in cols])
    if rows <= broadcast_row_limit(centroids.sparkSession):
        right = F.broadcast(right)
    pairs = left.join(right, F.col("a") < F.col("b"))
    return pairs.select("a", "b", squared_distance([f"l_{x}" for x in cols], [f"r_{x}" for x in cols]).alias("d2"))


def _kruskal_closure():
    """A self-contained function (numpy/pandas only) that keeps a bucket's spanning forest."""

    def forest(pdf):
        import pandas as pd

        pdf = pdf.sort_values(["d2", "a", "b"], kind="mergesort")
        parent: dict = {}

        def find(v):
            root = v
            while parent.get(root, root) != root:
                root = parent[root]
            while parent.get(v, v) != root:
                parent[v], v = root, parent[v]
            return root

        keep = []
        for a, b in zip(pdf["a"].tolist(), pdf["b"].tolist()):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
                keep.append(True)
            else:
                keep.append(False)
        return pdf[pd.Series(keep, index=pdf.index, dtype=bool)][["a", "b", "d2"]]

    return forest


def minimum_spanning_forest(edges: DataFrame, bucket_edges: int = DEFAULT_BUCKET_EDGES) -> DataFrame:
    """Minimum spanning forest of an edge list ``(a, b, d2)`` under the order ``(d2, a, b)``."""
    forest = _kruskal_closure()
    current = edges.select(F.col("a").cast("long"), F.col("b").cast("long"), F.col("d2").cast("double"))
    count = current.count()
    while True:
        buckets = max(1, -(-count // bucket_edges))
        keyed = current.withColumn("__bucket", F.pmod(F.xxhash64("a", "b"), F.lit(buckets)))
        kept = keyed.groupBy("__bucket").applyInPandas(lambda pdf: forest(pdf.drop(columns="__bucket")), EDGE_SCHEMA)
        if buckets == 1:
            return kept
        kept = kept.checkpoint()
        new_count = kept.count()
        if new_count > count // 2:
            bucket_edges *= 2  # small buckets hold few cycles; larger ones drop more edges
        current, count = kept, new_count


#: Merges worked out in one task; later ones start from the groups that those left.
MERGES_AT_ONCE = 1_000_000

MERGE_SCHEMA = "step long, low long, high long, d2 double, size long"


def _merge_closure(first_step: int):
    """A self-contained function that joins groups along tree edges, in their order."""

    def merge(pdf):
        import pandas as pd

        pdf = pdf.sort_values(["d2", "a", "b"], kind="mergesort")
        root: dict = {}
        size = dict(zip(pdf["group_a"], pdf["size_a"])) | dict(zip(pdf["group_b"], pdf["size_b"]))

        def find(v):
            top = v
            while root.get(top, top) != top:
                top = root[top]
            while root.get(v, v) != top:
                root[v], v = top, root[v]
            return top

        rows = []
        for step, (a, b, d2) in enumerate(zip(pdf["group_a"], pdf["group_b"], pdf["d2"]), first_step):
            low, high = sorted((find(a), find(b)))
            root[high] = low
            size[low] += size[high]
            rows.append((step, low, high, d2, size[low]))
        return pd.DataFrame(rows, columns=["step", "low", "high", "d2", "size"])

    return merge


def _resolve_closure(cuts: Sequence[tuple[int, int]]):
    """A self-contained function that follows merges, for each ``(n, last step)``, to the group that a
    merged group ended in."""

    def resolve(pdf):
        import pandas as pd

        rows = []
        for n, last in cuts:
            joined = pdf[pdf["step"] <= last].sort_values("step", ascending=False)
            end: dict = {}
            for low, high, size in zip(joined["low"], joined["high"], joined["size"]):
                end[high] = end.get(low, (low, size))  # later merges come first, so ``low`` is settled
                end.setdefault(low, (low, size))
            rows += [(n, group, *found) for group, found in end.items()]
        return pd.DataFrame(rows, columns=["n", "old", "new", "new_size"])

    return resolve


def _resolved(merges: DataFrame, cuts: Sequence[tuple[int, int]]) -> DataFrame:
    return merges.groupBy().applyInPandas(_resolve_closure(list(cuts)), "n int, old long, new long, new_size long")


def merge_parts(tree: DataFrame, at_once: int = MERGES_AT_ONCE) -> list[DataFrame]:
    """The merge order of a tree or forest in consecutive parts of about ``at_once`` merges.

    The edges are range-partitioned in merging order. A part needs only its own edges: their ends
    already carry the groups, and their sizes, that the earlier parts left. So no task holds the
    whole tree.
    """
    checkpoint_dir(tree.sparkSession)
    edges = tree.select("d2", "a", "b", F.col("a").alias("group_a"), F.col("b").alias("group_b"), F.lit(1).alias("size_a"), F.lit(1).alias("size_b"))
    edges = edges.checkpoint()
    parts = max(1, -(-edges.count() // at_once))
    if parts > 1:
        edges = edges.repartitionByRange(parts, "d2", "a", "b").withColumn("part", F.spark_partition_id()).checkpoint()
    else:
        edges = edges.withColumn("part", F.lit(0))
    found, step = [], 1
    for part in range(parts):
        mine = edges.where(F.col("part") == part)
        merges = mine.groupBy().applyInPandas(_merge_closure(step), MERGE_SCHEMA).checkpoint()
        found.append(merges)
        if part + 1 < parts:
            count = merges.count()
            step += count
            ends = _resolved(merges, [(0, step)])
            edges = edges.where(F.col("part") > part)
            for end in ("a", "b"):
                moved = ends.select(F.col("old").alias(f"group_{end}"), "new", "new_size")
                edges = join_summary(edges, moved, [f"group_{end}"], how="left", rows=2 * count)
                values = {f"group_{end}": F.coalesce("new", f"group_{end}"), f"size_{end}": F.coalesce("new_size", f"size_{end}")}
                edges = edges.withColumns(values).drop("new", "new_size")
            edges = edges.checkpoint()
    return found


def merge_sequence(tree: DataFrame, at_once: int = MERGES_AT_ONCE) -> DataFrame:
    """The full merge order: ``step``, ``low`` < ``high`` (smallest ids of the two groups), ``d2`` and
    ``size`` after merging; one row per edge of the tree."""
    every = reduce(DataFrame.unionByName, merge_parts(tree, at_once))
    return every.withColumn("step", F.col("step").cast("int"))


def cut_groups(tree: DataFrame, vertices: DataFrame, id_col: str, ns: Sequence[int], at_once: int = MERGES_AT_ONCE) -> DataFrame:
    """Group labels for each ``n`` in ``ns``: ``(id, n, group_id)``, with ``min(n, m)`` groups
    numbered 0, 1, ... by their smallest id."""
    if any(n < 1 for n in ns):
        raise ValueError("the number of groups must be at least 1")
    ids = vertices.select(F.col(id_col).cast("long").alias("id"))
    cuts = [(n, ids.count() - n) for n in sorted(set(ns))]  # merges that leave n groups
    placed = ids.select("id", F.col("id").alias("root"), F.explode(F.array(*[F.lit(n) for n, _ in cuts])).alias("n"))
    for merges in merge_parts(tree, at_once):
        ends = _resolved(merges, cuts).select("n", F.col("old").alias("root"), "new")
        placed = join_summary(placed, ends, ["n", "root"], how="left").withColumn("root", F.coalesce("new", "root")).drop("new")
    numbered = Window.partitionBy("n").orderBy("root")  # over one row per group
    names = placed.where("id = root").select("n", "root", (F.row_number().over(numbered) - 1).alias("group_id"))
    return join_summary(placed, names, ["n", "root"], rows=sum(ns)).select("id", "n", "group_id")


def single_link(centroids: DataFrame, id_col: str, cols: Sequence[str], n: int) -> DataFrame:
    """Single-linkage groups of centroids: ``(id_col, group_id)`` with ``min(n, m)`` groups."""
    tree = minimum_spanning_forest(centroid_distances(centroids, id_col, cols))
    groups = cut_groups(tree, centroids.select(id_col), id_col, [n])
    return groups.select(F.col("id").alias(id_col), "group_id")


def relabel_clusters(df: DataFrame, mapping: DataFrame, key: str, rows: int | None = None) -> DataFrame:
    """Give every row its key's group through a size-checked broadcast join; a row whose key
    has no group (such as a null key) gets a null group."""
    return join_summary(df, mapping, [key], how="left", rows=rows)
