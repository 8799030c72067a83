"""Identity clusters beyond the single-hop links of the daily attribution job.

Devices, accounts and e-mail addresses (or persons and traveler e-mails)
become graph nodes; every observed link is an edge; clusters are connected
components. Node keys carry their type so equal texts of different kinds
never merge by accident.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideway.operators.components import label_components
from tideway.sources.tables import read_source


def _key(kind: str, col: str):
    return F.concat(F.lit(kind + "|"), F.col(col))


def identity_graph(pages: DataFrame, tracks: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of devices, accounts and e-mails with their typed keys."""
    events = pages.select("anonymous_id", "user_id").unionByName(tracks.select("anonymous_id", "user_id"))
    leads = tracks.where((F.col("event") == "generate_lead") & F.col("user_email").isNotNull()).select(
        "anonymous_id", "user_email"
    )
    accounts = users.select("_id", "email")
    device_account = events.where(F.col("user_id").isNotNull()).select(
        _key("device", "anonymous_id").alias("src"), _key("account", "user_id").alias("dst")
    )
    device_email = leads.select(_key("device", "anonymous_id").alias("src"), _key("email", "user_email").alias("dst"))
    account_email = accounts.where(F.col("email").isNotNull()).select(
        _key("account", "_id").alias("src"), _key("email", "email").alias("dst")
    )
    edges = device_account.unionByName(device_email).unionByName(account_email).distinct()
    def typed(df: DataFrame, kind: str, col: str) -> DataFrame:
        return df.where(F.col(col).isNotNull()).select(F.lit(kind).alias("node_type"), F.col(col).alias("text"))

    nodes = (
        typed(events, "device", "anonymous_id")
        .unionByName(typed(events, "account", "user_id"))
        .unionByName(typed(accounts, "account", "_id"))
        .unionByName(typed(accounts, "email", "email"))
        .unionByName(typed(leads, "email", "user_email"))
        .distinct()
        .withColumn("node", F.concat(F.col("node_type"), F.lit("|"), F.col("text")))
    )
    return nodes, edges


def identity_clusters(pages: DataFrame, tracks: DataFrame, users: DataFrame) -> DataFrame:
    """One row per node: its type, text and cluster (least node text of its component)."""
    nodes, edges = identity_graph(pages, tracks, users)
    labelled = label_components(nodes.select("node"), edges).join(nodes, "node")
    cluster = labelled.groupBy("root").agg(F.min("text").alias("cluster"))
    return labelled.join(cluster, "root").select("node_type", F.col("text").alias("node"), "cluster")


def person_groups(links: DataFrame) -> DataFrame:
    """Persons merged through shared traveler e-mails: group id (least person id) and size."""
    edges = links.where(F.col("traveler_email").isNotNull()).select(
        _key("person", "dlink_pid").alias("src"), _key("email", "traveler_email").alias("dst")
    ).distinct()
    persons = links.select("dlink_pid").distinct().withColumn("node", _key("person", "dlink_pid"))
    labelled = label_components(persons.select("node"), edges).join(persons, "node")
    groups = labelled.groupBy("root").agg(F.min("dlink_pid").alias("group_id"), F.count(F.lit(1)).alias("members"))
    return labelled.join(groups, "root").select("dlink_pid", "group_id", "members")


# ---- jobs over a landing folder -------------------------------------------------------------


def identity_components(spark, sf_dir: str) -> DataFrame:
    """Transitive identity clusters of devices, accounts and e-mails."""
    return identity_clusters(read_source(spark, sf_dir, "page_views"), read_source(spark, sf_dir, "track_events"),
                             read_source(spark, sf_dir, "app_users"))


def person_components(spark, sf_dir: str) -> DataFrame:
    """Household-level persons merged through shared e-mails."""
    return person_groups(read_source(spark, sf_dir, "person_links"))
