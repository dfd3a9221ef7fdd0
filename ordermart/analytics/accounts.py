"""Entity resolution for likely duplicate customers that deduplication by id cannot detect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.text import lower_case
from ordermart.operators.graphs import connected_components
from ordermart.operators.joins import left_join_lookup
from ordermart.schemas import RAW_PROFILES
from ordermart.sources.inputs import read_input
from ordermart.sources.storage import snapshot


def link_accounts(raw_profiles: DataFrame) -> DataFrame:
    """Transitively group customer ids that share an email in any profile version.

    Emails are trimmed and lowercased for comparison, and must have text on both sides of an `@`.
    Each group is identified by its smallest id; an unlinked id forms its own group.
    """
    customer_emails = snapshot(
        raw_profiles.filter("customer_id IS NOT NULL")
        .withColumn("email", lower_case("trim(email)"))
        .selectExpr("customer_id", "IF(email RLIKE '(?s).@.', email, NULL) AS email")
        .distinct()
    )
    # Link each id to the smallest id sharing its email (the owner) to avoid all-pairs edges.
    email_owners = customer_emails.groupBy("email").agg(
        F.expr("min(customer_id) AS owner")
    )
    edges = snapshot(
        left_join_lookup(customer_emails, email_owners, "email").drop("email")
    )
    components = connected_components(
        edges.selectExpr("customer_id AS a", "owner AS b")
    )

    accounts = snapshot(
        edges.groupBy("customer_id")
        .agg(F.expr("count_if(customer_id = owner) AS owned_emails"))
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
    )
    group_stats = accounts.groupBy("component").agg(
        F.expr("count(*) AS members"), F.expr("sum(owned_emails) AS emails")
    )
    return left_join_lookup(accounts, group_stats, "component").selectExpr(
        "customer_id",
        "nvl(component, customer_id) AS group_id",
        "nvl(members, 1) AS group_size",
        "nvl(emails, owned_emails) AS n_emails",
    )


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run `link_accounts` on all raw profiles."""
    return link_accounts(read_input(spark, data_dir, RAW_PROFILES))
