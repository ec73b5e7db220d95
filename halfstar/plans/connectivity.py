"""Jobs that measure the connectivity of the bipartite user-movie rating graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators.graph import connected_components, compute_k_core
from halfstar.operators.relational import filter_finite_rows
from halfstar.plans.inputs import Inputs


def min_support_core(
    spark: SparkSession, data_dir: str, min_links: int = 20
) -> DataFrame:
    """Compute the k-core by iteratively removing users and movies with fewer than ``min_links`` edges."""
    return compute_k_core(Inputs(spark, data_dir).ratings, min_links)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the rating graph. Effects are not comparable across components."""
    return connected_components(filter_finite_rows(Inputs(spark, data_dir).ratings))
