"""Detect credentials in text using only Spark expressions, without a shuffle.

Regex patterns detect secrets with a known format. Other secrets are detected by entropy: a window slides over each
long token, and its Shannon entropy is compared with the threshold for the character class.
"""

import math
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    exists,
    get,
    length,
    lit,
    position,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillwatch.llm.arrays import let, prefix_sums
from tillwatch.llm.corpus import null_to_empty


class Pattern(NamedTuple):
    """A regex rule for one kind of secret. A match counts only if ``group`` has at least ``min_length`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """An entropy rule that flags a run of ``alphabet`` if any ``window`` reaches ``min_entropy`` bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


PATTERNS = (
    Pattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Pattern("access", r"AKIA[A-Z0-9]{16,}"),
    Pattern("hex", r"[0-9a-f]{24,}"),
)

# Ordered from the smallest alphabet to the largest. 90% of random windows reach the threshold of their class.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Known high-entropy false positives: UUIDs, placeholders, alphabets, and words, numbers or paths in which no letter
# is adjacent to a digit.
ALLOW_LIST = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"(?i)example|placeholder|changeme|redacted",
    r"(?i)abcdefgh|0123456789",
    r"^(?!.*([A-Za-z][0-9]|[0-9][A-Za-z]))",
)


def find_secrets(
    text: Column | str = "text",
    patterns: Sequence[Pattern] = PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return the secrets in the full text as an array of (``kind``, ``start``, ``end``) spans.

    Offsets are zero-based code points, and ``end`` is exclusive. Spans are sorted by start, then by rule order.
    Each pattern yields its leftmost non-overlapping matches. A high-entropy token yields one span, for the first
    class that flags it, unless it matches ``allow_list`` or a pattern has the same span. The allow-list never
    suppresses a pattern match. Null or empty text yields an empty array.
    """
    text = null_to_empty(text)
    kinds = lit([rule.kind for rule in (*patterns, *char_classes)])
    span_arrays = [
        _find_pattern_spans(text, pattern, rule_index)
        for rule_index, pattern in enumerate(patterns)
    ]
    if char_classes:
        span_arrays.append(
            _find_entropy_spans(
                text, char_classes, allow_list, first_rule=len(patterns)
            )
        )

    def deduplicate_entropy_spans(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            previous = get(spans, index - 1)
            same_offsets = previous["start"].eqNullSafe(span["start"]) & previous[
                "end"
            ].eqNullSafe(span["end"])
            return (span["rule"] < len(patterns)) | ~same_offsets

        return F.filter(spans, should_keep)

    def label_span(span: Column) -> Column:
        return struct(
            kinds[span["rule"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        )

    return transform(
        let(sort_array(concat(*span_arrays)), deduplicate_entropy_spans), label_span
    )


def has_high_entropy_window(run: Column, char_class: CharacterClass) -> Column:
    """Check whether any window of ``run``, a string over the class's alphabet, reaches the entropy threshold.

    The entropy is log2(window) - sum(c * log2(c)) / window over the symbol counts c. Each step removes one symbol and
    adds one, so only two counts and two terms of the sum change. The window is initialized with padding symbol 0.
    """
    window = char_class.window
    terms = lit([count * math.log2(max(count, 1)) for count in range(window + 1)])
    max_total = window * (math.log2(window) - char_class.min_entropy) + 1e-9

    def make_state(counts: Column, total: Column, found: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), found.alias("found")
        )

    def scan_windows(symbols: Column) -> Column:
        def slide_window(acc: Column, index: Column) -> Column:
            incoming = symbols[index]
            outgoing = coalesce(get(symbols, index - window), lit(0))
            out_count = acc["counts"][outgoing]
            in_count = acc["counts"][incoming] - (incoming == outgoing).cast("int")
            total = (
                acc["total"]
                + terms[out_count - 1]
                - terms[out_count]
                + terms[in_count + 1]
                - terms[in_count]
            )
            counts = transform(
                acc["counts"],
                lambda count, symbol: count
                + (symbol == incoming).cast("int")
                - (symbol == outgoing).cast("int"),
            )
            next_state = make_state(
                counts, total, (index >= window - 1) & (total <= max_total)
            )
            return when(acc["found"], acc).otherwise(next_state)

        initial_state = make_state(
            lit([window] + [0] * len(char_class.alphabet)), terms[window], lit(False)
        )
        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, slide_window
        )["found"]

    return let(
        transform(
            split(run, ""), lambda char: position(char, lit(char_class.alphabet))
        ),
        scan_windows,
    )


def _find_pattern_spans(text: Column, pattern: Pattern, rule_index: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], pattern.regex, pattern.group))
            >= pattern.min_length
        )

    return transform(
        F.filter(_find_matches(text, pattern.regex), meets_min_length),
        lambda match: _match_to_span(match, lit(rule_index)),
    )


def _find_entropy_spans(
    text: Column,
    char_classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    first_rule: int,
) -> Column:
    def has_high_entropy(token: Column, char_class: CharacterClass) -> Column:
        runs = regexp_extract_all(
            token, lit(_build_run_regex(char_class.alphabet, char_class.window)), 0
        )
        return exists(runs, lambda run: has_high_entropy_window(run, char_class))

    def classify_match(match: Column) -> Column:
        token = match["value"]
        is_allowed = coalesce(
            *[when(token.rlike(regex), True) for regex in allow_list], lit(False)
        )
        rule_indices = [
            when(has_high_entropy(token, c), index)
            for index, c in enumerate(char_classes, first_rule)
        ]
        return _match_to_span(match, when(~is_allowed, coalesce(*rule_indices)))

    token_regex = _build_run_regex(
        "".join(c.alphabet for c in char_classes), min(c.window for c in char_classes)
    )
    return F.filter(
        transform(_find_matches(text, token_regex), classify_match),
        lambda span: span["rule"].isNotNull(),
    )


def _build_run_regex(alphabet: str, min_length: int) -> str:
    return f"[{re.escape(''.join(sorted(set(alphabet))))}]{{{min_length},}}"


def _find_matches(text: Column, regex: str) -> Column:
    """Return the ``value`` and ``end`` offset of every match.

    Spark doesn't expose match offsets, so they are computed as prefix sums of the match and gap lengths.
    """

    def add_end_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, regex), 1, size(values))
        ends = prefix_sums(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        matches = zip_with(
            values,
            ends,
            lambda value, end: struct(value.alias("value"), end.alias("end")),
        )
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(regex), 0), add_end_offsets)


def _match_to_span(match: Column, rule_index: Column) -> Column:
    start = match["end"] - length(match["value"])
    return struct(
        start.alias("start"), rule_index.alias("rule"), match["end"].alias("end")
    )
