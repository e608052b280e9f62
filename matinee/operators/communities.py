"""Community detection in bipartite graphs by modularity maximisation.

Modularity is the fraction of edges within communities minus the fraction expected by chance. It needs
neither a community count nor a threshold, and it prevents a hub from pulling all nodes into one community.
With one side fixed, each node on the other side can be assigned its best community independently (Barber,
"Modularity and community detection in bipartite networks", 2007). That alone leaves many small
communities, so they are also merged between passes (Liu and Murata, 2010).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    try_divide,
)

from matinee.operators.graph import symmetrise_edges
from matinee.operators.ranking import first_per_key
from matinee.operators.reshape import union_by_name
from matinee.operators.sizing import (
    maybe_repartition,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from matinee.operators.skew import HotKeys, lookup_join
from matinee.sources.scratch import materialise

log = logging.getLogger(__name__)

NEIGHBOURS_PER_ROW = 4096


def detect_bipartite_communities(
    edges: DataFrame, min_gain: float = 0.005
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes' ``community`` assignments for each of the two columns of distinct ``edges``.

    Iteration stops once a pass improves modularity, which is at most 1, by less than ``min_gain``.
    """
    left, right = edges.columns
    graph = _BipartiteGraph(materialise(edges, "edges"))
    initial_labels = graph.degrees[right].withColumn("community", col(right))
    best_labels, best_modularity = None, float("-inf")
    while True:
        left_labels = graph.choose(left, initial_labels)
        right_labels = graph.choose(right, left_labels)
        modularity = (
            right_labels.agg(try_divide(F.sum("gain"), lit(graph.size))).first()[0]
            or 0.0
        )
        log.info("Modularity %.4f.", modularity)
        if modularity > best_modularity:
            best_labels = left_labels.select(left, "community"), right_labels.select(
                right, "community"
            )
        if modularity < best_modularity + min_gain:
            return best_labels
        initial_labels = graph.merge(left_labels, right_labels)
        best_modularity = modularity


class _BipartiteGraph:
    """Bipartite graph with the assignment and merge steps of modularity maximisation.

    A side's label DataFrame has that side's node column first, followed by ``degree`` and ``community``.
    """

    def __init__(self, edges: DataFrame) -> None:
        self.edges, self.size = edges, edges.count()
        degree = count("*").cast("double").alias("degree")
        self.degrees = {
            side: materialise(edges.groupBy(side).agg(degree), "nodes")
            for side in edges.columns
        }
        self.hot = {side: HotKeys(edges, side) for side in edges.columns}
        self.tasks = estimate_num_partitions(edges, growth=2) or get_shuffle_partitions(
            edges.sparkSession
        )
        self.neighbours = {side: self._listed(side) for side in edges.columns}

    def _listed(self, side: str) -> DataFrame:
        """Build adjacency lists (``neighbours``) in bounded chunks, so that joins shuffle few rows."""
        (other_side,) = (name for name in self.edges.columns if name != side)
        grouped = self._gathered(self.edges, side, other_side).groupBy(side, "piece")
        chunk_starts = explode(sequence(lit(1), size("all"), lit(NEIGHBOURS_PER_ROW)))
        chunks = grouped.agg(collect_list(other_side).alias("all")).withColumn(
            "start", chunk_starts
        )
        neighbours = F.slice("all", col("start"), NEIGHBOURS_PER_ROW).alias(
            "neighbours"
        )
        return materialise(chunks.select(side, neighbours), "neighbours")

    def _gathered(self, df: DataFrame, side: str, salt_by: str) -> DataFrame:
        """Partition by node and salt (``piece``). Hot keys are salted with a hash of ``salt_by``."""
        salt = pmod(F.hash(salt_by), "_pieces").cast("int").alias("piece")
        salted = self.hot[side].with_pieces(df).select(*df.columns, salt)
        return maybe_repartition(salted, self.tasks, side, "piece")

    def _sent_to(self, side: str, nodes: DataFrame) -> DataFrame:
        """Send the attributes of ``nodes`` along each edge, partitioned by the receiving node on ``side``."""
        sender_col, *attribute_cols = nodes.columns
        adjacency = maybe_repartition(
            self.neighbours[sender_col], self.tasks, sender_col
        ).join(nodes.hint("shuffle_hash"), sender_col)
        return self._gathered(
            adjacency.select(explode("neighbours").alias(side), *attribute_cols),
            side,
            "community",
        )

    def _with_nodes(self, salted: DataFrame, nodes: DataFrame) -> DataFrame:
        """Join salted, already partitioned rows to their nodes without reshuffling them."""
        side = nodes.columns[0]
        salts = sequence(lit(0), col("_pieces").cast("int") - 1)
        replicated = (
            self.hot[side]
            .with_pieces(nodes)
            .withColumn("piece", explode(salts))
            .drop("_pieces")
        )
        return salted.join(replicated.hint("shuffle_hash"), [side, "piece"])

    def choose(self, side: str, fixed_labels: DataFrame) -> DataFrame:
        """Assign each node on ``side`` to the community with the highest gain (actual minus expected edges)."""
        volumes = fixed_labels.groupBy("community").agg(F.sum("degree").alias("volume"))
        messages = lookup_join(fixed_labels, volumes, "community").select(
            fixed_labels.columns[0], *volumes.columns
        )
        edge_counts = (
            self._sent_to(side, messages)
            .groupBy(side, "piece", *volumes.columns)
            .count()
        )
        gain = col("count") - col("degree") * col("volume") / self.size
        candidates = self._with_nodes(edge_counts, self.degrees[side]).select(
            side, "degree", "community", gain.alias("gain")
        )
        return materialise(
            first_per_key(candidates, [side], [desc("gain"), "community"]), "choices"
        )

    def merge(self, left_labels: DataFrame, right_labels: DataFrame) -> DataFrame:
        """Merge each community into its highest-gain neighbour if that one is larger; return the right-side labels."""
        volumes = (
            union_by_name(
                [
                    left_labels.withColumnRenamed("degree", "left"),
                    right_labels.withColumnRenamed("degree", "right"),
                ]
            )
            .fillna(0, ["left", "right"])
            .groupBy("community")
            .agg(
                struct(
                    F.sum("left").alias("left"), F.sum("right").alias("right")
                ).alias("volume")
            )
        )
        volumes = materialise(volumes, "volumes")
        side = right_labels.columns[0]
        messages = self._sent_to(
            side, left_labels.select(left_labels.columns[0], "community")
        )
        labelled_edges = self._with_nodes(
            messages, right_labels.select(side, col("community").alias("target"))
        )
        cross_edges = labelled_edges.filter(col("community") != col("target")).select(
            least("community", "target").alias("source"),
            greatest("community", "target").alias("target"),
        )
        edge_counts = cross_edges.groupBy("source", "target").count()
        community_edges = materialise(symmetrise_edges(edge_counts, "count"), "ties")
        with_volumes = lookup_join(
            community_edges, volumes.toDF("source", "own"), "source"
        )
        with_volumes = lookup_join(
            with_volumes,
            volumes.toDF("target", "other"),
            "target",
            skew=community_edges,
        )

        source_vol = col("own")
        target_vol = col("other")
        expected = (
            source_vol["left"] * target_vol["right"]
            + source_vol["right"] * target_vol["left"]
        ) / self.size
        candidates = with_volumes.withColumn("gain", col("count") - expected).filter(
            col("gain") > 0
        )
        volume_diff = (
            target_vol["left"]
            + target_vol["right"]
            - source_vol["left"]
            - source_vol["right"]
        )
        merges = (
            first_per_key(candidates, ["source"], [desc("gain"), "target"])
            .filter(
                (volume_diff > 0)
                | ((volume_diff == 0) & (col("target") < col("source")))
            )
            .select(col("source").alias("community"), "target")
        )
        with_targets = lookup_join(
            right_labels, materialise(merges, "moves"), "community", "left"
        )
        community = coalesce("target", "community").alias("community")
        return materialise(
            with_targets.select(right_labels.columns[0], "degree", community), "merged"
        )
