"""Entity resolution: identify customer accounts that belong to the same person."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.components import component_roots
from salesmart.operators.joins import lookup


def _link_by_email(customers: DataFrame) -> DataFrame:
    """Link each account to the lowest id that ever used the same email: n edges for n accounts."""
    address = F.translate(F.trim("email"), ascii_uppercase, ascii_lowercase).alias(
        "address"
    )
    emails = customers.filter(F.col("email").contains("@")).select(
        "customer_id", address
    )
    id_ranges = emails.groupBy("address").agg(
        F.min("customer_id").alias("first_id"), F.max("customer_id").alias("last_id")
    )
    shared = id_ranges.filter("first_id < last_id")
    return lookup(emails, shared, "address", sampled=emails).select(
        "customer_id", "first_id"
    )


def group_accounts(customers: DataFrame) -> DataFrame:
    """Return each account with the lowest id and size of its connected component by shared email.

    Superseded rows are included. Emails are trimmed and compared ignoring ASCII case.
    """
    roots = component_roots(_link_by_email(customers)).toDF("customer_id", "group_id")
    sizes = roots.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    members = lookup(roots, sizes, "group_id", sampled=roots)
    grouped = members.unionByName(sizes.withColumn("customer_id", F.col("group_id")))
    accounts = (
        customers.select("customer_id").distinct().join(grouped, "customer_id", "left")
    )
    return accounts.selectExpr(
        "customer_id",
        "nvl(group_id, customer_id) as group_id",
        "nvl(group_size, 1) as group_size",
    )
