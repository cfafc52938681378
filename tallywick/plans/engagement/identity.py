"""Identity resolution for logins that belong to the same person or team."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.text import ascii_lower
from tallywick.operators.graphs import connected_components, link_by_shared_key
from tallywick.operators.joins import lookup
from tallywick.sources.scratch import materialize
from tallywick.sources.tables import read_table

_MIN_PHONE_DIGITS = 7


def member_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group members linked by a shared email address or phone number, directly or transitively.

    `group_id` is the group's smallest member id. An unlinked member forms a singleton group.
    """
    members = read_table(spark, sf_dir, "members")
    edges = link_by_shared_key(
        materialize(_valid_contacts(members)), "member_id", "contact"
    )
    non_root_members = connected_components(edges).toDF("member_id", "group_id")
    group_sizes = non_root_members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    linked_members = lookup(non_root_members, group_sizes, ["group_id"]).unionByName(
        group_sizes.withColumn("member_id", F.col("group_id"))
    )
    return members.join(linked_members, "member_id", "left").select(
        "member_id",
        F.coalesce("group_id", "member_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )


def _valid_contacts(members: DataFrame) -> DataFrame:
    """Return each member's valid email address and phone number, normalized.

    Only emails contain an `@`, so the two contact types cannot collide.
    """
    email = ascii_lower(F.trim("email"))
    phone_digits = F.regexp_replace("phone", "[^0-9]+", "")
    contacts = F.array(
        F.when(F.col("email").contains("@"), email),
        F.when(F.length(phone_digits) >= _MIN_PHONE_DIGITS, phone_digits),
    )
    return members.select("member_id", F.explode(contacts).alias("contact")).dropna()
