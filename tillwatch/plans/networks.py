"""Graph queries over the relationships between accounts and merchants."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import networks
from tillwatch.plans.shared_sql import FRAUD_COUNT, PAYMENTS
from tillwatch.sources.dataset import load


def _build_account_groups_sql(linked_payments_sql: str) -> str:
    """Build SQL for the connected components of accounts whose payments share a ``link``, by transitive closure."""
    return f"""
        WITH RECURSIVE taken AS ({linked_payments_sql}),
        members AS (SELECT DISTINCT account_number, link FROM taken),
        pairs AS (SELECT a.account_number AS a, b.account_number AS b FROM members a JOIN members b USING (link)),
        reach(account_number, other) AS (
            SELECT account_number, account_number FROM members
            UNION
            SELECT account_number, b FROM reach JOIN pairs ON other = a
        )
        SELECT account_number, group_id, count(*) OVER w AS group_size,
               (sum(amount) OVER w)::DECIMAL(22,2) AS group_amount, (sum(frauds) OVER w)::BIGINT AS group_frauds
        FROM (SELECT account_number, sum(amount) AS amount, {FRAUD_COUNT} AS frauds FROM taken GROUP BY ALL)
        JOIN (SELECT account_number, min(other) AS group_id FROM reach GROUP BY ALL) USING (account_number)
        WINDOW w AS (PARTITION BY group_id)
    """


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts linked by fraudulent payments with the same merchant, city and date."""
    return networks.fraud_rings(load(spark, data_dir, "raw_transactions"))


_FRAUD_LINKS = f"""
    SELECT *, row(merchant, location, timestamp::DATE) AS link FROM {PAYMENTS}
    WHERE is_fraud = 1 AND account_number IS NOT NULL AND merchant IS NOT NULL AND location IS NOT NULL
      AND timestamp IS NOT NULL
"""
FRAUD_RINGS_SQL = f"""
    SELECT account_number, group_id AS ring_id, group_size AS ring_size, group_amount AS ring_fraud_amount
    FROM ({_build_account_groups_sql(_FRAUD_LINKS)}) WHERE group_size > 1
"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each account to a customer group based on shared account holder names."""
    return networks.linked_accounts(load(spark, data_dir, "raw_transactions"))


LINKED_ACCOUNTS_SQL = _build_account_groups_sql(
    f"SELECT *, nullif(user_name, '') AS link FROM {PAYMENTS} WHERE account_number IS NOT NULL"
)


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account and merchant by propagating fraud risk through the payment graph."""
    return networks.propagate_risk(load(spark, data_dir, "raw_transactions"))


_PROPAGATION_STEPS = ", ".join(f"""
    merchants_{step} AS MATERIALIZED (
        SELECT merchant, avg(score) AS score FROM taken JOIN accounts_{step - 1} USING (account_number) GROUP BY ALL
    ), accounts_{step} AS MATERIALIZED (
        SELECT account_number, ({FRAUD_COUNT} / count(*) + avg(score)) / 2 AS score
        FROM taken JOIN merchants_{step} USING (merchant) GROUP BY ALL
    )""" for step in range(1, 11))
RISK_PROPAGATION_SQL = f"""
    WITH taken AS MATERIALIZED (SELECT * FROM {PAYMENTS} WHERE account_number IS NOT NULL AND merchant IS NOT NULL),
    accounts_0 AS (SELECT account_number, {FRAUD_COUNT} / count(*) AS score FROM taken GROUP BY ALL),
    {_PROPAGATION_STEPS}
    SELECT 'account' AS kind, account_number AS node, score AS risk_score FROM accounts_10
    UNION ALL
    SELECT 'merchant', merchant, score FROM merchants_10
"""
