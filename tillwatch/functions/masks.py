"""Token expressions for masking personal data (PII).

This is pseudonymisation, not anonymisation: the account hash is unsalted so that tokens match across files, and both
tokens are short enough to collide. Masking is not idempotent, so apply it only once.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, sha2, substring, upper

from tillwatch.functions.text import change_case_invariant

# Token formats: a prefix and the number of characters that follow it.
ACCOUNT_PREFIX = "ACC_"
ACCOUNT_DIGITS = 12
NAME_PREFIX = "USER_"
NAME_CHARACTERS = 8


def account_token(account: Column | str) -> Column:
    """Return ``ACC_`` plus the leading hex digits of the account's SHA-256. Input is not trimmed; nulls propagate."""
    return concat(
        lit(ACCOUNT_PREFIX), upper(substring(sha2(account, 256), 1, ACCOUNT_DIGITS))
    )


def name_token(transaction_id: Column | str) -> Column:
    """Return ``USER_`` plus the uppercased prefix of the transaction id. The name itself is never read."""
    return concat(
        lit(NAME_PREFIX),
        change_case_invariant(upper, substring(transaction_id, 1, NAME_CHARACTERS)),
    )
