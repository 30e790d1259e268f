"""Connected components using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tillwatch.operators.skew import HotKeys, find_hot_keys
from tillwatch.scratch import leaves_only_result, materialize_counted

# Target partition size, so that fewer files are written as the graph shrinks.
_ROWS_PER_TASK = 1_000_000


@leaves_only_result
def connected_groups(memberships: DataFrame) -> DataFrame:
    """Find the connected components of (``member``, ``link``) pairs and return (``member``, ``group``) rows.

    Members are connected if they share a link; isolated members are omitted. ``group`` is an arbitrary member of the
    component. Member pairs are never generated, so a link with a million members costs a million rows. Each iteration
    merges neighbours and shrinks the graph by a constant factor, so a chain of n members takes about log n iterations.
    """
    edges_df, edge_count = materialize_counted(
        memberships.select("member", "link").distinct()
    )
    contractions = []
    for iteration in count():
        num_partitions = max(
            edge_count // _ROWS_PER_TASK,
            memberships.sparkSession.sparkContext.defaultParallelism,
        )
        hot_links, hot_members = find_hot_keys(
            edges_df, ["link"], ["member"], row_count=edge_count
        )
        # Using each seed for two iterations collapses any star graph; reseeding keeps chains shrinking.
        mapping_df, mapping_count = materialize_counted(
            _choose_representatives(edges_df, hot_links, iteration // 2).coalesce(
                num_partitions
            )
        )
        if not mapping_count:
            break
        contractions.append((mapping_df, mapping_count))
        contracted_df = hot_members.join(edges_df, mapping_df, salt_by="link").select(
            col("group").alias("member"), "link"
        )
        edges_df, edge_count = materialize_counted(
            contracted_df.distinct().coalesce(num_partitions)
        )

    components_df = contractions.pop()[0] if contractions else mapping_df
    for mapping_df, mapping_count in reversed(contractions):
        (hot_groups,) = find_hot_keys(mapping_df, ["group"], row_count=mapping_count)
        roots_df = components_df.select(
            col("member").alias("group"), col("group").alias("final")
        )
        resolved_df = hot_groups.join(mapping_df, roots_df, "left", salt_by="member")
        components_df = resolved_df.select(
            "member", coalesce("final", "group").alias("group")
        )
    return components_df


def _choose_representatives(
    memberships: DataFrame, hot_links: HotKeys, seed: int
) -> DataFrame:
    """Map each non-isolated member to the member with the lowest hash among itself and its neighbours."""
    ranked_member = struct(xxhash64(lit(seed), "member").alias("rank"), "member")
    shared_links_df = (
        memberships.groupBy("link")
        .agg(F.min(ranked_member).alias("best"), F.count("*").alias("members"))
        .filter(col("members") > 1)
    )
    candidates_df = hot_links.join(memberships, shared_links_df, salt_by="member")
    return candidates_df.groupBy("member").agg(F.min("best")["member"].alias("group"))
