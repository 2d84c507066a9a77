"""Connected components over holdings data: securities that denote the same bond, and
funds linked by a large overlap of holdings.

Components are found on DataFrames by minimum propagation with pointer jumping (each
vertex takes the smallest root among itself, its neighbours and its root's root), so the
number of rounds grows with the logarithm of a component's depth. The smallest wanted
label of each component is then one grouped aggregate. Each round is written to the
shared working folder, which cuts the lineage so a lost executor re-reads one round
instead of recomputing them all.

Groups that would otherwise link every member to every other (all securities sharing a
name) are linked through one hub vertex per group, so the edge count grows with the
members, never with their pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundscope.operators.exposure import fund_overlap
from fundscope.session import materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def connected_components(vids: DataFrame, edges: DataFrame) -> DataFrame:
    """``vid, root`` for every vertex: ``root`` is the smallest vertex id of its component.

    Minimum propagation with pointer jumping: in each round an edge offers the root at one
    end to the vertex at the other end and to that vertex's root, and every vertex also takes
    its root's root. Offering to the root joins whole trees at once, so the rounds grow with
    the logarithm of a chain's length, however its vertices are numbered. Roots only ever
    fall, so the loop ends by itself. Each round is written to the working folder.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both.filter(F.col("src") != F.col("dst")).distinct(), "graph-edges")
    every = vids.select("vid").unionByName(both.select(F.col("src").alias("vid"))).distinct()
    roots = materialize(every.withColumn("root", F.col("vid")), "graph-roots")
    while True:
        own = roots.select(F.col("vid").alias("dst"), F.col("root").alias("_own"))
        near = both.join(roots.withColumnRenamed("vid", "src"), "src").groupBy("dst").agg(F.min("root").alias("_offer"))
        near = near.join(own, "dst").filter(F.col("_offer") < F.col("_own"))
        offered = near.select(F.explode(F.array("dst", "_own")).alias("vid"), "_offer").groupBy("vid").agg(F.min("_offer").alias("_offer"))
        jumped = roots.select(F.col("vid").alias("root"), F.col("root").alias("_jump"))
        updated = materialize(
            roots.join(offered, "vid", "left")
            .join(jumped, "root", "left")
            .select("vid", F.least("root", "_offer", "_jump").alias("_new"), "root")
            .select("vid", F.col("_new").alias("root"), (F.col("_new") != F.col("root")).alias("_changed")),
            "graph-roots",
        )
        roots = updated.drop("_changed")
        if updated.filter("_changed").limit(1).count() == 0:
            return roots


def min_label_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest label in its connected component.

    ``vertices``: ``vid, label`` (``label`` may be NULL for vertices that only connect,
    such as hubs). ``edges``: ``src, dst``, read as undirected; their ends need not be
    listed in ``vertices``. Returns ``vid, label``.
    """
    roots = connected_components(vertices, edges)
    labelled = roots.join(vertices.select("vid", "label"), "vid", "left")
    smallest = labelled.groupBy("root").agg(F.min("label").alias("label"))
    return roots.join(smallest, "root").select("vid", "label")


def _norm_name(c):
    """Name with surrounding white space removed and ASCII letters upper-cased."""
    return F.translate(F.regexp_replace(c, r"^\s+|\s+$", ""), _LOWER, _UPPER)


def _real(c: str):
    """A filled value that is not the '-' placeholder."""
    return F.col(c).isNotNull() & (F.col(c) != "-")


def security_identity(h: DataFrame) -> DataFrame:
    """Link security keys ``(ticker, name)`` that denote the same bond.

    Two keys are linked when their names agree after trimming and upper-casing ASCII
    letters, or when they share a real ticker (not NULL, not '-') and some row of each has
    the same real maturity text. Links are followed transitively. One row per key with a
    non-null name: ``component_name``, the smallest normalised name in its component by
    code point, and ``component_size``, its number of keys.
    """
    named = h.filter(F.col("name").isNotNull())
    nodes = named.select("ticker", "name").distinct().withColumn("norm", _norm_name(F.col("name")))
    node_vid = F.struct(F.lit("n").alias("k"), F.col("ticker").alias("a"), F.col("name").alias("b"))
    name_hub = F.struct(F.lit("h").alias("k"), F.col("norm").alias("a"), F.lit(None).cast("string").alias("b"))
    maturity_links = (
        named.filter(_real("ticker") & _real("maturity"))
        .select("ticker", "name", "maturity")
        .distinct()
        .select(
            node_vid.alias("src"),
            F.struct(F.lit("t").alias("k"), F.col("ticker").alias("a"), F.col("maturity").alias("b")).alias("dst"),
        )
    )
    edges = nodes.select(node_vid.alias("src"), name_hub.alias("dst")).unionByName(maturity_links)
    vertices = nodes.select(node_vid.alias("vid"), F.col("norm").alias("label"))
    labels = min_label_components(vertices, edges)
    members = labels.filter(F.col("vid.k") == "n").select(
        F.col("vid.a").alias("ticker"), F.col("vid.b").alias("name"), F.col("label").alias("component_name")
    )
    sizes = members.groupBy("component_name").agg(F.count(F.lit(1)).alias("component_size"))
    return members.join(sizes, "component_name").select("ticker", "name", "component_name", "component_size")


def _fund_vid(code):
    return F.struct(F.col("date_of_pull"), code.alias("etf_code"))


def fund_clusters(h: DataFrame, min_overlap: float = 20.0) -> DataFrame:
    """On each date, funds linked (transitively) by an overlap weight of at least
    ``min_overlap``: each fund's cluster is the smallest code in its component, and
    ``cluster_size`` counts the component's funds."""
    funds = h.select("date_of_pull", "etf_code").distinct()
    links = fund_overlap(h).filter(F.col("overlap_weight") >= min_overlap)
    edges = links.select(_fund_vid(F.col("fund_a")).alias("src"), _fund_vid(F.col("fund_b")).alias("dst"))
    labels = min_label_components(funds.select(_fund_vid(F.col("etf_code")).alias("vid"), F.col("etf_code").alias("label")), edges)
    out = labels.select(
        F.col("vid.date_of_pull").alias("date_of_pull"), F.col("vid.etf_code").alias("etf_code"), F.col("label").alias("cluster")
    )
    sizes = out.groupBy("date_of_pull", "cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return out.join(sizes, ["date_of_pull", "cluster"]).select("date_of_pull", "etf_code", "cluster", "cluster_size")
