"""Identity resolution: cluster customer IDs that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, lit

from claimhouse.functions.contact import normalize_email, phone_digits
from claimhouse.operators.dedup import top_n_per_key
from claimhouse.operators.graph import connected_components
from claimhouse.session import materialize

# An email or phone shared by more customers than this is treated as a placeholder and excluded from matching.
MAX_CUSTOMERS_PER_CONTACT = 5


def _build_shared_contact_edges(
    contacts_df: DataFrame, max_customers: int
) -> DataFrame:
    """Build an edge from each customer to the lowest customer ID with the same email or phone.

    One customer over the limit identifies a placeholder, so at most `max_customers + 1` are shuffled per contact.
    """
    contact_columns = ["kind", "contact"]
    unpivoted_df = contacts_df.unpivot(
        "customer_id", ["email", "phone"], *contact_columns
    ).where(col("contact").isNotNull())
    contact_window = Window.partitionBy(*contact_columns)
    return (
        top_n_per_key(
            unpivoted_df,
            contact_columns,
            [asc("customer_id")],
            max_customers + 1,
            "place",
        )
        .withColumns(
            {
                "first_holder": F.min("customer_id").over(contact_window),
                "holders": F.max("place").over(contact_window),
            }
        )
        .where(col("holders") <= max_customers)
        .select("customer_id", "first_holder")
    )


def find_identity_clusters(
    customers_df: DataFrame, max_customers: int = MAX_CUSTOMERS_PER_CONTACT
) -> DataFrame:
    """Cluster customers by shared emails and phones, returning each with its cluster's lowest ID and size."""
    email = normalize_email("email").alias("email")
    phone = phone_digits("phone").alias("phone")
    contacts_df = materialize(
        customers_df.select("customer_id", email, phone), "contacts"
    )
    clusters_df = connected_components(
        _build_shared_contact_edges(contacts_df, max_customers)
    )
    return contacts_df.join(
        clusters_df.withColumnRenamed("node", "customer_id"), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("component", "customer_id").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
