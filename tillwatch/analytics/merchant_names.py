"""Merchant entity resolution for fraud reports. Payments are aggregated by spelling before names are resolved."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    call_function,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    flatten,
    least,
    left,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from tillwatch.analytics import measures
from tillwatch.functions.numbers import most_frequent, ratio
from tillwatch.functions.predicates import all_not_null, is_payment
from tillwatch.functions.text import plain_words, spelling_key
from tillwatch.operators.skew import bounded_sample, find_hot_keys, salted_join
from tillwatch.schema import TOTAL_AMOUNT_TYPE
from tillwatch.scratch import materialize
from tillwatch.session import get_parallelism

# Below this length, a one-character difference is more likely a different business than a typo.
_MIN_TYPO_LENGTH = 8
# A single-word prefix, such as "Cafe", would match too many unrelated businesses.
_MIN_STEM_WORDS = 2


def risk_by_normalized_name(transactions: DataFrame) -> DataFrame:
    """Aggregate fraud metrics by merchant name, normalizing case, whitespace and Unicode form."""
    return _build_risk_report(
        _aggregate_by_spelling(transactions).withColumn(
            "merchant_key", spelling_key("merchant")
        ),
        "merchant_key",
    )


def risk_by_business(transactions: DataFrame, dominance: int = 5) -> DataFrame:
    """Aggregate fraud metrics by resolved business; see ``resolve_businesses``."""
    return _build_risk_report(
        resolve_businesses(transactions, dominance), "business_key"
    )


def resolve_businesses(transactions: DataFrame, dominance: int = 5) -> DataFrame:
    """Return each merchant spelling with its totals and resolved ``business_key``.

    Spellings are first normalized with ``plain_words``. Each name is then merged into the highest-volume name that
    it is a typo of or starts with, provided that name has at least ``dominance`` times as many payments. This keeps
    similarly named businesses of comparable volume separate and prevents a rare variant from linking them.
    """
    if dominance < 2:
        raise ValueError("dominance must be at least 2")
    spellings = materialize(
        _aggregate_by_spelling(transactions).withColumn("name", plain_words("merchant"))
    )
    names = materialize(
        spellings.filter(all_not_null("name"))
        .groupBy("name")
        .agg(F.sum("txn_count").alias("txn_count"))
    )
    roots = _resolve_roots(materialize(_find_parents(names, dominance)))
    resolved = salted_join(spellings, roots, ["name"], "left", salt_by="merchant")
    return resolved.withColumn("business_key", coalesce("parent", "name")).drop(
        "name", "parent"
    )


def _aggregate_by_spelling(transactions: DataFrame) -> DataFrame:
    return (
        transactions.filter(is_payment())
        .groupBy("merchant")
        .agg(
            measures.txn_count(),
            measures.total_amount(),
            measures.fraud_count(),
            measures.labelled_count(),
        )
    )


def _build_risk_report(spellings: DataFrame, key: str) -> DataFrame:
    return spellings.groupBy(key).agg(
        most_frequent("merchant", "txn_count").alias("display_name"),
        count("merchant").alias("spellings"),
        F.sum("txn_count").alias("txn_count"),
        F.sum("total_amount").cast(TOTAL_AMOUNT_TYPE).alias("total_amount"),
        F.sum("fraud_count").alias("fraud_count"),
        ratio(F.sum("fraud_count"), F.sum("labelled_count")).alias("fraud_rate"),
    )


def _find_parents(names: DataFrame, dominance: int) -> DataFrame:
    """Map each name variant to the parent name it is merged into."""
    sorted_names = names.orderBy(desc("txn_count"), "name")
    ranked = materialize(sorted_names.withColumn("rank", monotonically_increasing_id()))
    edges = materialize(_find_parent_ranks(ranked, dominance))
    parents = ranked.select(
        col("rank").alias("parent_rank"), col("name").alias("parent")
    )
    return (
        salted_join(edges, parents, ["parent_rank"], salt_by="rank")
        .join(ranked, "rank")
        .select("name", "parent")
    )


def _find_parent_ranks(names: DataFrame, dominance: int) -> DataFrame:
    """Map each variant's ``rank`` to the ``parent_rank`` of the name it is merged into.

    Names are joined on hashed signatures (blocking keys) to avoid pairwise comparison. Only the highest-volume name
    for a signature can be a parent, so the parent side of the join has one row per signature. Signature rows store
    the name's rank because storing its text would take space quadratic in the name's length.
    """
    name, length = col("name"), F.length("name")
    name_features = names.withColumns(
        {"digits": regexp_replace(name, r"\D", ""), "words": size(split(name, " "))}
    )
    parent_candidates = name_features.filter(col("txn_count") >= dominance)
    max_length, max_words = parent_candidates.agg(F.max(length), F.max("words")).first()
    parent_signatures = array_append(
        _typo_signatures(length >= _MIN_TYPO_LENGTH), xxhash64(name)
    )
    # Skip signatures of text that is too long to match any candidate parent.
    probe_signatures = concat(
        _typo_signatures(length.between(_MIN_TYPO_LENGTH, (max_length or 0) + 1)),
        _prefix_signatures(least(col("words") - 1, lit(max_words or 0))),
    )

    # Each name explodes into dozens of signatures, so partitioning by input size would produce too few tasks.
    num_partitions = get_parallelism(names.sparkSession)
    parent_index = parent_candidates.repartition(num_partitions).withColumn(
        "signature", explode(parent_signatures)
    )
    top_parents = parent_index.groupBy("signature").agg(
        F.min("rank").alias("parent_rank"), F.max("txn_count").alias("most")
    )
    probe_columns = ["rank", "txn_count", explode(probe_signatures).alias("signature")]
    (hot_signatures,) = find_hot_keys(
        bounded_sample(name_features).select(*probe_columns), ["signature"]
    )
    probes = name_features.repartition(num_partitions).select(*probe_columns)
    # Hint a sort-merge join: Spark estimates both sides at their pre-explode size and would otherwise broadcast one.
    return (
        hot_signatures.join(probes, top_parents.hint("merge"), salt_by="rank")
        .filter(col("most") >= dominance * col("txn_count"))
        .groupBy("rank")
        .agg(F.min("parent_rank").alias("parent_rank"))
    )


def _typo_signatures(is_eligible: Column) -> Column:
    """Return hashes shared by names that differ by one insertion, deletion, substitution or adjacent transposition.

    Each signature hashes the text before and after the edit position. It also includes the name's digits, because
    names with different numbers are different payees.
    """
    name = col("name")

    def build_signatures_at(index: Column) -> Column:
        prefix = left(name, index)
        sorted_pair = sort_array(
            array(substring(name, index + 1, 1), substring(name, index + 2, 1))
        )
        return array(
            xxhash64("digits", prefix, substr(name, index + 1)),
            xxhash64("digits", prefix, substr(name, index + 2)),
            xxhash64("digits", prefix, sorted_pair, substr(name, index + 3)),
        )

    return when(
        is_eligible,
        flatten(transform(sequence(lit(0), F.length(name)), build_signatures_at)),
    ).otherwise(array())


def _prefix_signatures(max_words: Column) -> Column:
    """Return a hash of each name prefix from ``_MIN_STEM_WORDS`` to ``max_words`` words long."""
    prefix_hashes = transform(
        sequence(lit(_MIN_STEM_WORDS), max_words),
        lambda word_count: xxhash64(
            call_function("substring_index", col("name"), lit(" "), word_count)
        ),
    )
    return when(max_words >= _MIN_STEM_WORDS, prefix_hashes).otherwise(array())


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each name to its root by pointer jumping. Chains are short, as payment counts grow geometrically."""
    while True:
        grandparents = parents.select(
            col("name").alias("parent"), col("parent").alias("grandparent")
        )
        joined = salted_join(parents, grandparents, ["parent"], "left", salt_by="name")
        if joined.filter(all_not_null("grandparent")).isEmpty():
            return parents
        parents = materialize(
            joined.select("name", coalesce("grandparent", "parent").alias("parent"))
        )
