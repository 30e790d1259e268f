"""Graph analytics on accounts and merchants: fraud rings, linked accounts and risk propagation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif, struct

from tillwatch.analytics import measures
from tillwatch.functions.predicates import all_not_null, is_fraud, is_payment
from tillwatch.functions.times import date_of
from tillwatch.operators.components import connected_groups
from tillwatch.operators.skew import find_hot_keys, salted_join
from tillwatch.schema import TOTAL_AMOUNT_TYPE
from tillwatch.scratch import materialize
from tillwatch.session import setting

_ITERATIONS_PER_PLAN = 5
# If every score partition is below this size, AQE uses a shuffled hash join and avoids sorting the edges.
_HASH_JOIN_LIMIT = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"


def fraud_rings(transactions: DataFrame) -> DataFrame:
    """Find fraud rings: connected components of accounts linked by frauds with the same merchant, city and date."""
    frauds = transactions.filter(
        is_payment()
        & is_fraud()
        & all_not_null("account_number", "merchant", "location", "timestamp")
    )
    link_key = struct("merchant", "location", date_of("timestamp").alias("event_date"))
    return (
        _account_groups(frauds, link_key)
        .filter(col("group_size") > 1)
        .select(
            "account_number",
            col("group_id").alias("ring_id"),
            col("group_size").alias("ring_size"),
            col("group_amount").alias("ring_fraud_amount"),
        )
    )


def linked_accounts(transactions: DataFrame) -> DataFrame:
    """Assign each account to a customer group: a connected component of accounts linked by shared holder names."""
    payments = transactions.filter(is_payment() & all_not_null("account_number"))
    return _account_groups(payments, nullif("user_name", lit("")))


def propagate_risk(
    transactions: DataFrame, iterations: int = 10, prior_weight: float = 0.5
) -> DataFrame:
    """Propagate fraud risk over the account-merchant graph, including to nodes with no fraud of their own.

    Account scores start at the account's fraud rate. Each iteration scores merchants as the payment-weighted mean
    of their accounts' scores, then blends each account's fraud rate with the same mean of its merchants' scores.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    edges = materialize(
        transactions.filter(is_payment() & all_not_null("account_number", "merchant"))
        .groupBy("account_number", "merchant")
        .agg(measures.txn_count(), measures.fraud_count())
    )
    hot_accounts, hot_merchants = find_hot_keys(edges, ["account_number"], ["merchant"])
    prior_score = F.sum("fraud_count") / F.sum("txn_count")
    neighbour_mean = F.sum(col("txn_count") * col("risk_score")) / F.sum("txn_count")
    blended_score = prior_weight * prior_score + (1 - prior_weight) * neighbour_mean

    account_scores = edges.groupBy("account_number").agg(
        prior_score.alias("risk_score")
    )
    for iteration in range(1, iterations + 1):
        account_contribs = hot_accounts.join(edges, account_scores, salt_by="merchant")
        merchant_scores = account_contribs.groupBy("merchant").agg(
            neighbour_mean.alias("risk_score")
        )
        # Iterations within one plan reuse the two edge shuffles, so truncate the lineage only periodically.
        if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
            with setting(edges.sparkSession, _HASH_JOIN_LIMIT, "64m"):
                merchant_scores = materialize(merchant_scores)
        merchant_contribs = hot_merchants.join(
            edges, merchant_scores, salt_by="account_number"
        )
        account_scores = merchant_contribs.groupBy("account_number").agg(
            blended_score.alias("risk_score")
        )

    nodes = account_scores.select(lit("account"), "*").union(
        merchant_scores.select(lit("merchant"), "*")
    )
    return nodes.toDF("kind", "node", "risk_score")


def _account_groups(payments: DataFrame, link_key: Column) -> DataFrame:
    """Return each account with its connected component's ID, size, total amount and fraud count.

    Accounts are connected by shared non-null ``link_key`` values. The ID is the component's minimum account number.
    """
    memberships = payments.select(
        col("account_number").alias("member"), link_key.alias("link")
    ).filter(all_not_null("link"))
    components = connected_groups(memberships).withColumnRenamed(
        "member", "account_number"
    )
    accounts = materialize(
        payments.groupBy("account_number")
        .agg(measures.total_amount(), measures.fraud_count())
        .join(components, "account_number", "left")
        .withColumn("group", coalesce("group", "account_number"))
    )
    totals = accounts.groupBy("group").agg(
        F.min("account_number").alias("group_id"),
        count("*").alias("group_size"),
        F.sum("total_amount").cast(TOTAL_AMOUNT_TYPE).alias("group_amount"),
        F.sum("fraud_count").alias("group_frauds"),
    )
    return salted_join(
        accounts.select("account_number", "group"),
        totals,
        ["group"],
        salt_by="account_number",
    ).drop("group")
