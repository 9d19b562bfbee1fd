"""Identity clusters: depositing users linked by a shared phone number or e-mail address.

Connected components by iterative minimum-label propagation over the bipartite graph of
users and identifiers. Each round is two partially aggregated group-bys (per identifier,
then per user), so an identifier shared by very many users is combined map-side; labels
are checkpointed to the shared checkpoint folder every round to cut the lineage, and the
loop ends when a round changes no label (rounds grow with the graph's diameter, not its
size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.text import trim_key


def identity_edges(t: DataFrame, u: DataFrame) -> DataFrame:
    """(user_id, identifier) links: trimmed non-empty phones (exact) and trimmed non-empty
    e-mails (case-insensitive), from the users embedded in each user's transactions."""
    rows = t.select("ta_id", "user_id").where(F.col("user_id").isNotNull()).join(
        u.select("ta_id", "phone_number", "email"), "ta_id"
    )
    phone = trim_key(F.col("phone_number"))
    email = F.lower(trim_key(F.col("email")))
    phones = rows.where(phone != "").select("user_id", F.concat(F.lit("phone:"), phone).alias("ident"))
    emails = rows.where(email != "").select("user_id", F.concat(F.lit("email:"), email).alias("ident"))
    return phones.unionByName(emails).distinct()


def identity_clusters(t: DataFrame, u: DataFrame) -> DataFrame:
    """One row per depositing user: ``cluster_id`` (least user id of its component, binary
    order) and ``size`` (users in the component)."""
    edges = identity_edges(t, u).checkpoint()
    labels = (
        t.where(F.col("user_id").isNotNull())
        .select("user_id")
        .distinct()
        .withColumn("label", F.col("user_id"))
        .checkpoint()
    )
    while True:
        per_ident = edges.join(labels, "user_id").groupBy("ident").agg(F.min("label").alias("ident_label"))
        per_user = edges.join(per_ident, "ident").groupBy("user_id").agg(F.min("ident_label").alias("reached"))
        updated = (
            labels.join(per_user, "user_id", "left")
            .select(
                "user_id",
                F.least(F.col("label"), F.coalesce(F.col("reached"), F.col("label"))).alias("label"),
                (F.col("reached") < F.col("label")).alias("_moved"),
            )
            .checkpoint()
        )
        moved = updated.where(F.col("_moved")).limit(1).count()
        labels = updated.drop("_moved")
        if moved == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("user_id", F.col("label").alias("cluster_id"), "size")
