"""DBSCAN (Ester et al., 1996) on a few standardised columns, as Spark joins.

Definitions: neighbours of a row are the rows within Euclidean distance eps,
itself included; a row is core with at least ``min_samples`` neighbours;
clusters are connected components of core rows linked when neighbours; a
non-core row within eps of a core row joins the lowest-numbered such cluster,
otherwise it is noise (-1).

Grid: cells of side eps / sqrt(d), so any two rows of one cell are
neighbours.  Everything is decided from cell counts where possible and point
pairs are enumerated only where counts cannot decide:

1. A cell holding at least ``min_samples`` rows is *dense*: all its rows are
   core and mutually linked, so the cell is one graph node.
2. Rows of sparse cells count neighbours per neighbouring cell: cells lying
   entirely within eps of the row add their count; cells entirely beyond eps
   add nothing; only partially covered cells are enumerated, and only for
   rows whose whole-cell count has not already reached ``min_samples``.
3. Links: a dense cell is linked to a neighbouring dense cell when one of its
   rows sees that cell entirely within eps (no pairs).  Core rows of sparse
   cells enumerate their candidate partners (their number is bounded by the
   sparse cells).  Point pairs between two dense cells are enumerated only for
   partially covered cell pairs that the cheap links left in different
   components.
4. Components are found by min-label propagation over the node graph,
   each round checkpointed (the node table is small); clusters are numbered by their smallest
   (row_id, columns...) core row.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custsight.operators.components import connected_components
from custsight.operators.ranking import positions
from custsight.workspace import materialize, shared_dir

DEFAULT_COLUMNS = ("Income", "Expenses", "TotalNumPurchases")
#: As many coordinates of _BITS bits as one cell number holds.
MAX_COLUMNS = 3
_BITS = 20
_OFFSET = 1 << (_BITS - 1)


def _cell_id(cells: list[Column]) -> Column:
    """Pack up to three integer cell coordinates into one positive long."""
    packed = F.lit(0).cast("long")
    for c in cells:
        packed = F.shiftleft(packed, _BITS) + (c.cast("long") + F.lit(_OFFSET))
    return packed


def _standardized(clean: DataFrame, cols) -> DataFrame:
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.avg(c).alias(f"_m{i}"), F.stddev_pop(c).alias(f"_s{i}"),
                 (F.min(c) == F.max(c)).alias(f"_k{i}")]
    stats = clean.agg(*aggs)
    xs = [F.when(F.col(f"_k{i}"), F.lit(0.0)).otherwise(
        F.coalesce(F.try_divide(F.col(c).cast("double") - F.col(f"_m{i}"), F.col(f"_s{i}")),
                   F.lit(0.0))).alias(f"x{i}") for i, c in enumerate(cols)]
    return clean.crossJoin(F.broadcast(stats)).select(*clean.columns, *xs)


def _box_dist(prefix_q: str, dims: int, side: float, cell_prefix: str):
    """(min, max) squared distance from point x* to the cell box c*."""
    dmin, dmax = [], []
    for i in range(dims):
        x = F.col(f"{prefix_q}x{i}")
        lo = F.col(f"{cell_prefix}c{i}").cast("double") * side
        hi = lo + side
        below = F.greatest(lo - x, x - hi, F.lit(0.0))
        far = F.greatest(F.abs(x - lo), F.abs(x - hi))
        dmin.append(below * below)
        dmax.append(far * far)
    return reduce(lambda a, b: a + b, dmin), reduce(lambda a, b: a + b, dmax)


def _sq_dist(a: str, b: str, dims: int) -> Column:
    return reduce(lambda u, v: u + v, [(F.col(f"{a}x{i}") - F.col(f"{b}x{i}")) ** 2
                                       for i in range(dims)])


def _neighbour_cells(q: DataFrame, dims: int, reach: int) -> DataFrame:
    """Rows of q expanded with every neighbouring cell coordinate n_c*."""
    out = q
    for i in range(dims):
        out = out.withColumn(f"o{i}", F.explode(F.sequence(F.lit(-reach), F.lit(reach))))
    for i in range(dims):
        out = out.withColumn(f"n_c{i}", F.col(f"c{i}") + F.col(f"o{i}")).drop(f"o{i}")
    return out.withColumn("n_cell", _cell_id([F.col(f"n_c{i}") for i in range(dims)]))


def _components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, comp) for every node; a node without links is its own component."""
    linked = connected_components(edges)
    return nodes.join(linked, "node", "left").select(
        "node", F.coalesce("component", "node").alias("comp")).checkpoint()


def dbscan(clean: DataFrame, eps: float = 0.5, min_samples: int = 5,
           cols=DEFAULT_COLUMNS) -> DataFrame:
    """Clean rows plus ``Cluster`` (0, 1, ... or -1 for noise), by one to three columns."""
    if not 1 <= len(cols) <= MAX_COLUMNS:
        raise ValueError(f"DBSCAN takes 1 to {MAX_COLUMNS} columns, not {len(cols)}")
    spark = clean.sparkSession
    shared_dir(spark)
    dims = len(cols)
    side = eps / math.sqrt(dims)
    reach = int(math.ceil(math.sqrt(dims)))
    eps2 = eps * eps * (1 + 1e-12)

    pts = _standardized(clean, cols).withColumn("pid", F.monotonically_increasing_id())
    for i in range(dims):
        pts = pts.withColumn(f"c{i}", F.floor(F.col(f"x{i}") / side).cast("long"))
    pts = pts.withColumn("cell", _cell_id([F.col(f"c{i}") for i in range(dims)]))
    pts = materialize(pts, "dbscan-points")
    xcols = [f"x{i}" for i in range(dims)]
    ccols = [f"c{i}" for i in range(dims)]
    slim = pts.select("pid", "cell", *ccols, *xcols)

    cells = materialize(slim.groupBy("cell", *ccols).agg(F.count(F.lit(1)).alias("n")), "dbscan-cells")
    dense = cells.select("cell", (F.col("n") >= min_samples).alias("dense"))
    slim = slim.join(dense, "cell")

    # --- core flags of rows in sparse cells -------------------------------------------
    q = slim.where(~F.col("dense")).select("pid", "cell", *ccols, *xcols)
    cand = _neighbour_cells(q, dims, reach).join(
        cells.select(F.col("cell").alias("n_cell"), F.col("n").alias("n_n")), "n_cell")
    dmin, dmax = _box_dist("", dims, side, "n_")
    cand = cand.withColumn("dmin", dmin).withColumn("dmax", dmax).where(F.col("dmin") <= eps2)
    cand = materialize(cand.select("pid", "cell", "n_cell", *xcols, "n_n", "dmin", "dmax"),
                       "dbscan-candidates")
    full = cand.where(F.col("dmax") <= eps2).groupBy("pid").agg(F.sum("n_n").alias("full_n"))
    partial = cand.where(F.col("dmax") > eps2).join(full, "pid", "left") \
        .where(F.coalesce("full_n", F.lit(0)) < min_samples)
    others = slim.select(F.col("pid").alias("p_pid"), F.col("cell").alias("n_cell"),
                         *[F.col(x).alias(f"p_{x}") for x in xcols])
    part_n = (partial.join(others, "n_cell").where(_sq_dist("", "p_", dims) <= eps2)
              .groupBy("pid").agg(F.count(F.lit(1)).alias("part_n")))
    counts = q.select("pid").join(full, "pid", "left").join(part_n, "pid", "left").select(
        "pid", ((F.coalesce("full_n", F.lit(0)) + F.coalesce("part_n", F.lit(0))) >= min_samples)
        .alias("sparse_core"))
    flags = materialize(slim.join(counts, "pid", "left").select(
        "pid", "cell", *ccols, *xcols, "dense",
        (F.col("dense") | F.coalesce("sparse_core", F.lit(False))).alias("core")), "dbscan-flags")

    core = flags.where("core")
    # Graph nodes: a dense cell is one node (negative id); a sparse core row is its own node.
    node = F.when(F.col("dense"), -F.col("cell") - 1).otherwise(F.col("pid"))
    core = core.withColumn("node", node)
    nodes = core.select("node").distinct()

    # --- cheap dense-dense links: a member row sees the other cell entirely within eps ----
    # Pairs of cells are found first, so that rows meet only dense neighbours that exist.
    full_cells = cells.where(F.col("n") >= min_samples).select("cell", *ccols)
    near = (_neighbour_cells(full_cells, dims, reach).where(F.col("n_cell") != F.col("cell"))
            .join(full_cells.select(F.col("cell").alias("n_cell")), "n_cell")
            .select("cell", "n_cell", *[f"n_{c}" for c in ccols]))
    dcand = core.where("dense").select("cell", *xcols).join(near, "cell")
    dmin2, dmax2 = _box_dist("", dims, side, "n_")
    dcand = dcand.withColumn("dmin", dmin2).withColumn("dmax", dmax2).where(F.col("dmin") <= eps2)
    dcand = materialize(dcand.groupBy("cell", "n_cell").agg(F.min("dmax").alias("dmax")), "dbscan-dense-pairs")
    cheap = dcand.where(F.col("dmax") <= eps2).select(
        (-F.col("cell") - 1).alias("a"), (-F.col("n_cell") - 1).alias("b"))

    # --- links of sparse core rows: enumerate partners among core rows ---------------
    sq_core = core.where(~F.col("dense"))
    scand = _neighbour_cells(sq_core.select("pid", "cell", *ccols, *xcols), dims, reach)
    dmin3, _ = _box_dist("", dims, side, "n_")
    scand = scand.where(dmin3 <= eps2)
    partners = core.select(F.col("pid").alias("p_pid"), F.col("cell").alias("n_cell"),
                           F.col("node").alias("p_node"), *[F.col(x).alias(f"p_{x}") for x in xcols])
    sparse_links = (scand.join(partners, "n_cell").where(_sq_dist("", "p_", dims) <= eps2)
                    .select(F.col("pid").alias("a"), F.col("p_node").alias("b")).distinct())
    edges = materialize(cheap.unionByName(sparse_links), "dbscan-edges")
    comps = _components(nodes, edges)

    # --- dense pairs still in different components: enumerate only those -------------
    pending = (dcand.where(F.col("dmax") > eps2).select("cell", "n_cell")
               .join(comps.select((-F.col("node") - 1).alias("cell"), F.col("comp").alias("ca")), "cell")
               .join(comps.select((-F.col("node") - 1).alias("n_cell"), F.col("comp").alias("cb")),
                     "n_cell")
               .where(F.col("ca") != F.col("cb")).select("cell", "n_cell"))
    left = core.where("dense").select("cell", *xcols)
    right = core.where("dense").select(F.col("cell").alias("n_cell"),
                                      *[F.col(x).alias(f"p_{x}") for x in xcols])
    late = (pending.join(left, "cell").join(right, "n_cell")
            .where(_sq_dist("", "p_", dims) <= eps2)
            .select((-F.col("cell") - 1).alias("a"), (-F.col("n_cell") - 1).alias("b")).distinct())
    late = materialize(late, "dbscan-late-edges")
    if late.limit(1).count():
        comps = _components(nodes, edges.unionByName(late))

    # --- cluster numbers: by the smallest (row_id, columns...) core row ---------------
    members = materialize(core.select("pid", "node").join(comps, "node")
                          .join(pts.select("pid", "row_id", *cols), "pid"), "dbscan-members")
    key = F.struct("row_id", *cols)
    firsts = members.groupBy("comp").agg(F.min(key).alias("k")).select(
        "comp", *[F.col(f"k.{c}").alias(f"_k{i}") for i, c in enumerate(["row_id", *cols])])
    numbered = positions(firsts, [F.col(f"_k{i}") for i in range(len(cols) + 1)], out="_n") \
        .select("comp", (F.col("_n") - 1).cast("int").alias("cluster"))
    core_label = members.join(numbered, "comp").select("pid", "cluster")

    # --- border rows: lowest cluster among core rows within eps ------------------------
    noncore = flags.where(~F.col("core")).select("pid", "cell", *ccols, *xcols)
    bcand = _neighbour_cells(noncore, dims, reach)
    dmin4, _ = _box_dist("", dims, side, "n_")
    bcand = bcand.where(dmin4 <= eps2)
    labeled_core = (core.select(F.col("pid").alias("p_pid"), F.col("cell").alias("n_cell"),
                                *[F.col(x).alias(f"p_{x}") for x in xcols])
                    .join(core_label.withColumnRenamed("pid", "p_pid"), "p_pid"))
    border = (bcand.join(labeled_core, "n_cell").where(_sq_dist("", "p_", dims) <= eps2)
              .groupBy("pid").agg(F.min("cluster").alias("cluster")))
    labels = core_label.unionByName(border)
    out = pts.join(labels, "pid", "left").select(
        *clean.columns, F.coalesce("cluster", F.lit(-1)).cast("int").alias("Cluster"))
    return out
