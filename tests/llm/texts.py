"""Helpers for building small test corpora. All text is synthetic."""

import random
import string
from collections.abc import Callable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_COLUMNS = (
    "doc",
    "row",
    "label",
    "draw",
    "score",
    "member",
    "group",
    "first",
    "earliest",
    "fingerprint",
    "line",
    "removed",
    "start",
    "bytes",
    "anchor",
    "marks",
    "matches",
    "item_id",
    "words",
    "token_ids",
    "shard",
    "_salt",
    "with.dot",
)


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate a single line of random words."""
    letters = string.ascii_lowercase + "éß"
    return (
        " ".join(
            "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
        )
        + "."
    )


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str = "abé😀"
) -> str:
    """Apply random character insertions, deletions and substitutions to the text."""
    for _ in range(n_edits):
        position, (n_deleted, n_inserted) = rng.randint(0, len(text)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        text = (
            text[:position]
            + rng.choice(alphabet) * n_inserted
            + text[position + n_deleted :]
        )
    return text


def edge_case_documents() -> list[Document]:
    """Return documents covering nulls, blanks, a very long text, duplicate rows and ids, and unusual characters."""
    rng = random.Random(0)
    duplicate_text = random_text(rng, 30)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\n "),
        (9004, "\n".join(random_text(rng, 100) for _ in range(250))),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, random_text(rng, 25)),
        (9006, random_text(rng, 26)),
        (None, random_text(rng, 27)),
        (None, None),
        (-9007, "Ünï\x00CODE 😀 İI x\x0bY\x1cz "),
        (2**63 - 1, "one"),
    ]


def create_corpus_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Create a multi-partition DataFrame of documents, with extra columns that could collide with internal names."""
    docs = spark.createDataFrame(list(documents), "doc_id bigint, text string")
    return docs.select("*", *[lit("extra").alias(name) for name in CLASHING_COLUMNS])


def load_sample_documents(data_dir: str) -> list[Document]:
    """Read ``(doc_id, text)`` pairs from the ``documents`` table in the data directory."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sort_distinct_documents(documents: Iterable[Document]) -> list[Document]:
    """Deduplicate the documents and sort them by id, nulls last."""
    return sorted(
        dict.fromkeys(documents),
        key=lambda document: (document[0] is None, document[0] or 0),
    )


def brute_force_component_roots[T](
    nodes: list[T], has_edge: Callable[[T, T], bool]
) -> dict[T, T]:
    """Map each node to the first node of its connected component, using an all-pairs comparison."""
    roots = {}
    for root in nodes:
        stack = [root] if roots.setdefault(root, root) == root else []
        while stack:
            node = stack.pop()
            neighbors = [
                candidate
                for candidate in nodes
                if candidate not in roots and has_edge(node, candidate)
            ]
            roots.update(dict.fromkeys(neighbors, root))
            stack += neighbors
    return roots


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs have the same rows, ignoring order."""
    assert sorted(map(tuple, actual), key=repr) == sorted(
        map(tuple, expected), key=repr
    )
