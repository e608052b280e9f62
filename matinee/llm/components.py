"""Cluster near-duplicate pairs into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matinee.llm.steps import saved
from matinee.operators.graph import connected_components
from matinee.operators.skew import lookup_join

EDGE_SCHEMA = "source long, target long"


def label_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge, with the smallest node in its component as ``component_id``."""
    members = connected_components(edges)
    component_ids = saved(
        members.groupBy("component").agg(F.min("node").alias("component_id")),
        "smallest",
    )
    return lookup_join(members, component_ids, "component").select(
        "node", "component_id"
    )
