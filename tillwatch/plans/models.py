"""Queries for fraud model feature engineering, training, evaluation and scoring."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs.review import publish_review_queue
from tillwatch.ml import (
    anomalies,
    calibration,
    evaluation,
    explanations,
    features,
    segments,
    training,
    validation,
)
from tillwatch.ml.model import FraudModel
from tillwatch.ml.splits import with_split
from tillwatch.plans.shared_sql import FRAUD_COUNT, PAYMENTS
from tillwatch.plans.workspace import QueryWorkspace
from tillwatch.scratch import new_scratch_path
from tillwatch.sources.csv_files import CsvFiles
from tillwatch.sources.dataset import load

_SCORE_COLUMNS = ("fraud_probability", "prediction")


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each file row as its amount and one-hot transaction type indicators, and save the feature names."""
    file_rows_df = load(spark, data_dir, "file_transactions")
    indicator_names = features.get_type_indicator_names(file_rows_df)
    features.save_feature_names(
        spark, ["amount", *indicator_names], new_scratch_path(spark, "features")
    )
    return features.encode(file_rows_df, indicator_names)


ENCODE_FEATURES_SQL = """
    WITH encoded AS (
        SELECT *, (SELECT coalesce(list_sort(list_distinct(list(transaction_type)))[2:], []) FROM file_transactions)
                  AS types
        FROM file_transactions
    )
    SELECT row_id, amount::DOUBLE AS amount,
           coalesce(array_to_string([if(name = transaction_type, '1', '0') FOR name IN types], ''), '') AS indicators,
           if(list_contains(types, transaction_type), 'transaction_type_' || transaction_type, NULL)
               AS active_indicator,
           is_fraud AS label
    FROM encoded
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each file row with a transaction id to a deterministic 80/20 train/test split."""
    return with_split(
        load(spark, data_dir, "file_transactions").select("row_id", "transaction_id")
    )


TRAIN_TEST_SPLIT_SQL = """
    SELECT row_id, transaction_id, if(md5('42:' || transaction_id) < '3333', 'test', 'train') AS split
    FROM file_transactions WHERE transaction_id IS NOT NULL
"""


def risk_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classification report for the high-risk amount rule used as a fraud predictor."""
    return evaluation.amount_rule_report(load(spark, data_dir, "raw_transactions"))


RISK_RULE_REPORT_SQL = f"""
    WITH scored AS (SELECT is_fraud, (amount > 5000)::INTEGER AS guess FROM {PAYMENTS} WHERE is_fraud IN (0, 1)),
    shares AS (
        SELECT class,
               (SELECT coalesce(avg((is_fraud = guess)::INTEGER), 0) FROM scored WHERE guess = class) AS p,
               (SELECT coalesce(avg((is_fraud = guess)::INTEGER), 0) FROM scored WHERE is_fraud = class) AS r,
               (SELECT count(*) FROM scored WHERE is_fraud = class) AS n
        FROM (VALUES (0), (1)) labels(class)
    ),
    classes AS (SELECT *, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f, n / greatest(sum(n) OVER (), 1) AS w FROM shares)
    SELECT class::VARCHAR AS label, p AS precision, r AS recall, f AS f1, n AS support FROM classes
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes
    UNION ALL SELECT 'weighted avg', sum(p * w), sum(r * w), sum(f * w), sum(n)::BIGINT FROM classes
    UNION ALL SELECT 'accuracy', a, a, a, n
              FROM (SELECT coalesce(avg((is_fraud = guess)::INTEGER), 0) AS a, count(*) AS n FROM scored)
"""


def amount_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flagged and detected fraud counts, precision, recall and false positive rate per amount threshold."""
    return evaluation.threshold_curve(load(spark, data_dir, "raw_transactions"))


AMOUNT_THRESHOLD_CURVE_SQL = f"""
    SELECT amount AS threshold, (sum(n) OVER w)::BIGINT AS flagged, (sum(frauds) OVER w)::BIGINT AS caught,
           (sum(amount * frauds) OVER w)::DECIMAL(22,2) AS caught_amount, caught / flagged AS precision,
           caught / greatest(sum(frauds) OVER (), 1) AS recall,
           (flagged - caught) / greatest(sum(n - frauds) OVER (), 1) AS false_positive_rate
    FROM (SELECT amount, count(*) AS n, {FRAUD_COUNT} AS frauds FROM {PAYMENTS} WHERE is_fraud IN (0, 1) GROUP BY amount)
    WINDOW w AS (ORDER BY amount DESC)
"""


def amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly drift (population stability index) of staged amounts against the training files."""
    baseline_df = load(spark, data_dir, "file_transactions")
    staged_df = load(spark, data_dir, "raw_transactions")
    return evaluation.amount_drift(baseline_df, staged_df)


AMOUNT_DRIFT_SQL = f"""
    WITH baseline AS (SELECT amount FROM file_transactions WHERE amount > 0),
    sorted AS (SELECT list(amount ORDER BY amount) AS amounts, count(*) AS n FROM baseline),
    deciles AS (SELECT [amounts[(k * n + 9) // 10] FOR k IN range(1, 10)] AS edges, n FROM sorted),
    live AS (
        SELECT date_trunc('week', timestamp)::DATE AS week_start, amount FROM {PAYMENTS} WHERE timestamp IS NOT NULL
    ),
    cells AS (SELECT week_start, count(*) AS txn_count, unnest(range(10)) AS bin FROM live GROUP BY week_start),
    shares AS (
        SELECT week_start, txn_count,
               ((SELECT count(*) FROM live l WHERE l.week_start = cells.week_start
                   AND len([e FOR e IN edges IF e < amount]) = bin) + 0.5::DOUBLE) / (txn_count + 5) AS w,
               ((SELECT count(*) FROM baseline
                 WHERE len([e FOR e IN edges IF e < amount]) = bin) + 0.5::DOUBLE) / (nullif(n, 0) + 5) AS b
        FROM cells, deciles
    )
    SELECT week_start, txn_count, sum((w - b) * ln(w / b)) AS drift_index FROM shares GROUP BY ALL
"""


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the amount model on the raw CSV files, save it and return its held-out classification report."""
    records_df = CsvFiles.from_lines(load(spark, data_dir, "csv_lines")).records()
    return evaluation.classification_report(
        training.train_on_amount(records_df, new_scratch_path(spark, "model"))
    )


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the amount model on the files, save and reload it, and score every staged transaction."""
    workspace = QueryWorkspace(spark, data_dir, "scoring")
    FraudModel.fit(load(spark, data_dir, "file_transactions")).save(
        spark, workspace.path("model")
    )
    training.score_table(
        load(spark, data_dir, "raw_transactions"),
        workspace.path("model"),
        workspace.table("scores"),
    )
    return workspace.table("scores").read()


def train_with_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on amount and transaction type, and return its held-out predictions."""
    scored_df = training.train_on_types(
        load(spark, data_dir, "file_transactions"), new_scratch_path(spark, "model")
    )
    return scored_df.select(
        "row_id", "amount", "transaction_type", "is_fraud", *_SCORE_COLUMNS
    )


def train_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-out predictions of a model on amount, account history and merchant risk."""
    scored_df = training.train_on_history(
        load(spark, data_dir, "raw_transactions"), new_scratch_path(spark, "model")
    )
    return scored_df.select("transaction_id", "is_fraud", *_SCORE_COLUMNS)


def cross_validate_fraud_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fraud class weights of 1, 5 and 20 with three-fold cross-validation and identify the best."""
    return validation.cross_validate_weights(load(spark, data_dir, "raw_transactions"))


def weekly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each week with a model trained only on data ingested before that week."""
    return validation.weekly_backtest(load(spark, data_dir, "raw_transactions"))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out payments with the weighted model's raw score and calibrated fraud probability."""
    staged_df = load(spark, data_dir, "raw_transactions")
    scored_df = calibration.train_calibrated(
        staged_df, new_scratch_path(spark, "model")
    )
    return scored_df.select(
        "transaction_id", "is_fraud", "raw_score", "fraud_probability"
    )


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account with its spending features, assigned to one of eight segments."""
    return segments.segment_accounts(load(spark, data_dir, "raw_transactions"))


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all payments by how anomalous they are for their account, merchant, location and time."""
    return anomalies.compute_anomaly_scores(load(spark, data_dir, "raw_transactions"))


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the files and return per-feature score contributions for each staged transaction it flags."""
    model_path = new_scratch_path(spark, "model")
    training.train_on_context(load(spark, data_dir, "file_transactions"), model_path)
    return explanations.explain_flagged(
        load(spark, data_dir, "raw_transactions"), model_path
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ranked queue of masked account-days flagged by the detectors or by a model trained on the files."""
    workspace = QueryWorkspace(spark, data_dir, "review")
    training.train_on_context(
        load(spark, data_dir, "file_transactions"), workspace.path("model")
    )
    publish_review_queue(
        load(spark, data_dir, "raw_transactions"),
        workspace.path("model"),
        workspace.table("cases"),
    )
    return workspace.table("cases").read()
