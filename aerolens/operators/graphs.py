"""Route graph analytics: connected city networks and a city importance score.

Cities are nodes and valid trips are links.  Trips are first reduced to one
row per distinct city pair (with its trip count), so the iterative parts run
on the route graph, not on the trips.  Each iteration is a join and an
aggregation; the state is checkpointed to the shared checkpoint folder
every iteration (components) or every few (scores), which keeps plans short
and lets a lost executor recompute from the last checkpoint instead of from
the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolens.storage import cut_lineage

# Links of the route graph that one task handles at each scoring step.
LINKS_PER_PARTITION = 200_000


def city_nodes(trips: DataFrame) -> DataFrame:
    """Every non-NULL origin and destination."""
    return (trips.select(F.explode(F.array("origin", "destination")).alias("city"))
            .where(F.col("city").isNotNull()).distinct())


def route_weights(trips: DataFrame) -> DataFrame:
    """Directed links ``src -> dst`` weighted by their number of trips."""
    return (trips.where(F.col("origin").isNotNull() & F.col("destination").isNotNull())
            .groupBy(F.col("origin").alias("src"), F.col("destination").alias("dst"))
            .agg(F.count(F.lit(1)).alias("w")))


def route_graph(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes and weighted links of the route graph from one pass over trips.

    Trips are counted per (origin, destination) once and stored; nodes and
    links are both read from that small table.
    """
    pairs = cut_lineage(trips.groupBy("origin", "destination")
                        .agg(F.count(F.lit(1)).alias("w")))
    nodes = city_nodes(pairs)
    links = (pairs.where(F.col("origin").isNotNull()
                         & F.col("destination").isNotNull())
             .select(F.col("origin").alias("src"), F.col("destination").alias("dst"),
                     "w"))
    return nodes, links


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its connected component.

    Min-label propagation over undirected links, plus a pointer-jumping step
    (a node takes the label of its label) that shortens long chains.  Ends
    when no label changes.  Returns ``city, component, component_size``.
    """
    both = (links.select(F.col("src").alias("a"), F.col("dst").alias("b"))
            .union(links.select(F.col("dst").alias("a"), F.col("src").alias("b")))
            .where(F.col("a") != F.col("b")).distinct())
    both = cut_lineage(both)
    labels = cut_lineage(nodes.select("city", F.col("city").alias("label")))
    while True:
        from_neighbours = (both.join(labels.withColumnRenamed("city", "b"), "b")
                           .groupBy(F.col("a").alias("city"))
                           .agg(F.min("label").alias("nlabel")))
        step = cut_lineage(
            labels.join(from_neighbours, "city", "left")
            .select("city", F.least("label", F.coalesce("nlabel", "label"))
                    .alias("label")))
        jumped = cut_lineage(
            step.alias("s")
            .join(step.alias("t"), F.col("s.label") == F.col("t.city"), "left")
            .select(F.col("s.city").alias("city"),
                    F.least(F.col("s.label"),
                            F.coalesce(F.col("t.label"), F.col("s.label")))
                     .alias("label")))
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "city")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy(F.col("label").alias("component")) \
                  .agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, F.col("label") == F.col("component"))
            .select("city", "component", "component_size"))


def random_surfer_scores(nodes: DataFrame, weights: DataFrame,
                         damping: float = 0.85, tolerance: float = 1e-10,
                         steps_per_checkpoint: int = 5) -> DataFrame:
    """Random-surfer (PageRank) score of each node over weighted links.

    ``s(c) = (1-d)/N + d * (sum_a s(a) w(a,c) / out(a) + sum_dangling s/N)``:
    a surfer follows a link in proportion to its weight, and from a node
    with no outgoing links jumps to any node.  Scores sum to 1.

    Because a dangling node's mass is spread like the random jump, the
    scores are proportional to the solution of ``x = (1-d)/N + d * S^T x``
    where ``S`` simply drops the dangling rows (Langville and Meyer, "Deeper
    Inside PageRank").  Iterating that system needs no global sum per step,
    so ``steps_per_checkpoint`` steps are chained in one plan (each a join
    and an aggregation on the route graph) before the vector is
    checkpointed and compared with the previous one.  A step is a join of
    the link table with the score vector, co-partitioned on the city, and
    one aggregation.  The result is ``x`` divided by its sum.
    """
    n_nodes = nodes.select(F.count(F.lit(1))).first()[0]
    if n_nodes == 0:
        return nodes.select("city", F.lit(0.0).alias("score"))
    out = weights.groupBy("src").agg(F.sum("w").alias("out"))
    parts = -(-weights.count() // LINKS_PER_PARTITION) or 1
    # Links stay hash-partitioned by source and scores by city, so joining
    # them needs no shuffle; each step shuffles only its aggregation.
    probs = cut_lineage(
        weights.join(out, "src")
        .select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
        .repartition(parts, "src"))
    cities = cut_lineage(nodes.select("city").repartition(parts, "city"))
    jump = (1.0 - damping) / n_nodes
    x = cut_lineage(cities.select("city", F.lit(1.0 / n_nodes).alias("x")))
    base = cities.select("city", F.lit(jump).alias("part"))
    # Every step shrinks the distance to the solution by the damping factor,
    # so the loop ends.
    while True:
        previous = x
        for _ in range(steps_per_checkpoint):
            # A shuffle-hash join on the co-partitioned city key: a broadcast
            # would collect the score vector to the driver at every step.
            flows = (probs.join(x.withColumnRenamed("city", "src").hint("shuffle_hash"),
                                "src")
                     .select(F.col("dst").alias("city"),
                             (F.lit(damping) * F.col("x") * F.col("p")).alias("part")))
            x = (base.unionByName(flows).repartition(parts, "city").groupBy("city")
                 .agg(F.sum("part").alias("x")))
        x = cut_lineage(x)
        delta = (x.join(previous.select("city", F.col("x").alias("old")), "city")
                 .select(F.sum(F.abs(F.col("x") - F.col("old")))).first()[0])
        if delta is not None and delta < tolerance:
            break
    total = x.select(F.sum("x")).scalar()
    return x.select("city", (F.col("x") / total).alias("score"))


def fewest_legs(starts: DataFrame, links: DataFrame) -> DataFrame:
    """The fewest flights from each start to every city it reaches.

    ``starts`` has ``origin``, ``links`` the directed routes ``src`` and
    ``dst``.  Returns ``origin``, ``city``, ``legs`` and ``via``, the city before the
    last leg (the first in order if several do; NULL for the start itself).

    Each step flies one leg on from the cities reached last and keeps what is
    new, so every pair of start and city is handled once.
    """
    reached = cut_lineage(starts.select("origin", F.col("origin").alias("city"), F.lit(0).alias("legs"),
                                        F.lit(None).cast("string").alias("via")).distinct())
    latest, legs = reached, 0
    while not latest.isEmpty():
        legs += 1
        onward = (latest.select("origin", F.col("city").alias("src")).join(links.select("src", "dst"), "src")
                  .groupBy("origin", F.col("dst").alias("city")).agg(F.lit(legs).alias("legs"), F.min("src").alias("via")))
        latest = cut_lineage(onward.join(reached, ["origin", "city"], "left_anti"))
        reached = reached.union(latest)
    return reached
