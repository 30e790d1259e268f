"""Mask PII embedded in merchant text, which column-level masking doesn't cover.

The text is tokenized and joined to the known account numbers and names, so those lists can be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    transform,
    unhex,
    when,
)

from tillwatch.functions.masks import account_token, name_token
from tillwatch.functions.predicates import all_not_null
from tillwatch.operators.skew import salted_join
from tillwatch.scratch import materialize

_ACCOUNT_CHARACTERS = "A-Za-z0-9"
_NAME_CHARACTERS = r"\p{L}\p{M}\p{N}"


def mask_accounts_in_text(transactions_df: DataFrame) -> DataFrame:
    """Return transactions whose merchant text contains any known account number as a whole word, with matches masked.

    A word is a maximal run of ASCII letters and digits. Words shorter than the shortest account number can't match
    and are dropped before the shuffle.
    """
    accounts_df = transactions_df.filter(col("account_number") != "").select(
        col("account_number").alias("word")
    )
    min_length = accounts_df.agg(F.min(F.length("word"))).first()[0] or 1
    word_pattern = f"[{_ACCOUNT_CHARACTERS}]{{{min_length},}}"
    texts_df = transactions_df.filter(col("merchant").rlike(word_pattern)).select(
        "transaction_id", "merchant"
    )
    words_df = texts_df.select(
        "transaction_id",
        explode(array_distinct(_extract_matches("merchant", word_pattern))).alias(
            "word"
        ),
    )
    leaks_df = (
        salted_join(
            words_df,
            accounts_df.distinct(),
            ["word"],
            "left_semi",
            salt_by="transaction_id",
        )
        .groupBy("transaction_id")
        .agg(collect_set("word").alias("leaked"))
    )
    tokens = _tokenize("merchant", _ACCOUNT_CHARACTERS)

    def is_leaked(token: Column) -> Column:
        return array_contains("leaked", token)

    masked_tokens = transform(
        tokens,
        lambda token: when(is_leaked(token), account_token(token)).otherwise(token),
    )
    return texts_df.join(leaks_df, "transaction_id").select(
        "transaction_id",
        size(F.filter(tokens, is_leaked)).alias("leak_count"),
        array_join(masked_tokens, "").alias("masked_merchant"),
    )


def mask_names_in_text(transactions_df: DataFrame) -> DataFrame:
    """Return transactions whose merchant text contains any account holder's full name, with matches masked.

    A name must match exactly and not be part of a longer word. Each match is replaced with the row's ``name_token``;
    overlapping matches share one replacement.
    """
    names_df = transactions_df.filter(col("user_name").rlike(r"\p{L}")).select(
        col("user_name").alias("phrase")
    )
    ngram_lengths = names_df.agg(
        collect_set(size(_tokenize("phrase", _NAME_CHARACTERS)))
    ).first()[0]
    texts_df = transactions_df.filter(all_not_null("merchant")).select(
        "transaction_id", "merchant"
    )
    # Key n-grams by a hash of the source text, because copying the text to each one would be quadratic in its length.
    text_id = unhex(sha2("merchant", 256)).alias("text_id")
    tokens = _tokenize("merchant", _NAME_CHARACTERS)
    start = col("start")
    length = col("length")
    ngrams_df = materialize(
        texts_df.select("merchant")
        .distinct()
        .select(text_id, tokens.alias("pieces"))
        .withColumn("length", explode(lit(ngram_lengths).cast("array<int>")))
        .filter(length <= size("pieces"))
        .withColumn("start", explode(sequence(lit(0), size("pieces") - length)))
        .select(
            "text_id",
            start,
            length,
            array_join(F.slice("pieces", start + 1, length), "").alias("phrase"),
        )
    )
    leaks_df = (
        salted_join(
            ngrams_df, names_df.distinct(), ["phrase"], "left_semi", salt_by="text_id"
        )
        .groupBy("text_id")
        .agg(flatten(collect_list(sequence(start, start + length - 1))).alias("hidden"))
    )

    def is_masked(index: Column) -> Column:
        return array_contains("hidden", index)

    def mask_token(token: Column, index: Column) -> Column:
        return when(~is_masked(index), token).when(
            ~is_masked(index - 1), name_token("transaction_id")
        )

    return salted_join(
        texts_df.select("*", text_id), leaks_df, ["text_id"], salt_by="transaction_id"
    ).select(
        "transaction_id",
        size(
            F.filter(array_distinct("hidden"), lambda index: ~is_masked(index - 1))
        ).alias("leak_count"),
        array_join(transform(tokens, mask_token), "").alias("masked_merchant"),
    )


def _extract_matches(column: str, pattern: str) -> Column:
    return regexp_extract_all(column, lit(pattern), 0)


def _tokenize(column: str, word_characters: str) -> Column:
    """Split text into words and single-character separators. Concatenating the tokens restores the text."""
    return _extract_matches(column, f"[{word_characters}]+|[^{word_characters}]")
