"""Customer records that belong to one person.

Two records are linked when they share a non-null tax number (cpf), or when
both names are present and equal after normalisation and the city is the
same. Clusters are the connected components of these links.

Every record of a link key points at the key's smallest record, so a key
shared by many records gives one edge each, never all pairs of them. The
component search contracts long chains in few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saldo.functions.text import normalise_name
from saldo.operators.components import connected_components
from saldo.storage import stored


def identity_links(customers: DataFrame) -> DataFrame:
    """``(customer_id, link_key)`` pairs: one per tax number and one per normalised name and city."""
    by_cpf = customers.where(F.col("cpf").isNotNull()).select(
        "customer_id", F.concat(F.lit("cpf:"), F.col("cpf").cast("string")).alias("link_key")
    )
    named = customers.where(
        F.col("first_name").isNotNull() & F.col("last_name").isNotNull() & F.col("customer_city").isNotNull()
    )
    by_name = named.select(
        "customer_id",
        F.concat_ws(
            "\u0001",
            F.lit("name"),
            normalise_name("first_name"),
            normalise_name("last_name"),
            F.col("customer_city").cast("string"),
        ).alias("link_key"),
    )
    return by_cpf.unionByName(by_name)


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Per customer row: ``cluster_id`` (smallest customer_id of its cluster) and ``cluster_size``."""
    links = stored(identity_links(customers), "identity")
    first = stored(links.groupBy("link_key").agg(F.min("customer_id").alias("first_id")), "identity")
    edges = links.join(first, "link_key").where("customer_id != first_id").select("customer_id", "first_id")
    clusters = connected_components(edges).withColumnsRenamed({"node": "customer_id", "component": "found"})
    labels = customers.join(clusters, "customer_id", "left").select(
        "customer_id", F.coalesce("found", "customer_id").alias("cluster_id")
    )
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("customer_id", "cluster_id", F.col("cluster_size").cast("bigint"))
