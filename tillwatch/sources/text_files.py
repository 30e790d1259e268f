"""Read text files as numbered lines, splitting large files across tasks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    shiftrightunsigned,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
)

from tillwatch import files
from tillwatch.operators.ordered import with_running_aggregates
from tillwatch.scratch import materialize


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lines, including blank ones, as ``file_id``, ``part``, ``line_no``, ``is_first`` and ``line_text``.

    ``<path>/N.csv`` and the part files in ``<path>/file_id=N`` get the id N. Any other file's id is a hash of its path.
    Lines are numbered from 1 across a file's parts, in name order; ``is_first`` marks the first line of each part.
    Lines are split on line feeds, so a preceding carriage return remains in ``line_text``.
    """
    file_path = col("_metadata.file_path")
    # Sort by path length first so that part 100000 follows part 99999.
    block = struct(
        length(file_path).alias("length"), file_path, "_metadata.file_block_start"
    ).alias("block")
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    # Each block is read sequentially by a single task, so its row ids are consecutive.
    lines = materialize(
        text_df.select(block, monotonically_increasing_id().alias("row"), "value")
    )

    block_stats = lines.groupBy("block").agg(
        count("*").alias("size"), F.min("row").alias("first_row")
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    is_part_start = col("block.file_block_start") == 0
    file_id = _derive_file_id(col("block.file_path"), files.absolute_path(spark, path))
    blocks = block_stats.withColumn("file_id", file_id).withColumns(
        {
            "earlier": F.sum("size").over(file_window) - col("size"),
            "part": count_if(is_part_start).over(file_window),
        }
    )
    offset_in_block = col("row") - col("first_row")
    return lines.join(materialize(blocks), "block").select(
        "file_id",
        "part",
        (col("earlier") + offset_in_block + 1).alias("line_no"),
        (is_part_start & (offset_in_block == 0)).alias("is_first"),
        col("value").alias("line_text"),
    )


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines spanned by a double-quoted value into one record, keeping the first line number."""
    line_quote_count = regexp_count("line_text", lit('"'))
    partition_keys = ["file_id", "part"]
    order_by = ["line_no"]
    quote_counts = materialize(
        with_running_aggregates(
            lines.withColumn("quotes", line_quote_count),
            partition_keys,
            order_by,
            ["quotes"],
        )
    )
    starts_in_quotes = (col("quotes") - line_quote_count) % 2 == 1
    ends_in_quotes = col("quotes") % 2 == 1

    fragments = quote_counts.filter(starts_in_quotes | ends_in_quotes).withColumn(
        "opening", when(~starts_in_quotes, col("line_no"))
    )
    merged_text = array_join(
        sort_array(collect_list(struct("line_no", "line_text")))["line_text"], "\n"
    )
    merged_df = (
        with_running_aggregates(
            fragments, partition_keys, order_by, [], maxima=["opening"]
        )
        .groupBy(*partition_keys, "opening")
        .agg(bool_or("is_first").alias("is_first"), merged_text.alias("line_text"))
        .withColumnRenamed("opening", "line_no")
    )
    return (
        quote_counts.filter(~starts_in_quotes & ~ends_in_quotes)
        .drop("quotes")
        .unionByName(merged_df)
    )


def _derive_file_id(file_path: Column, base_dir: str) -> Column:
    relative_path = substring_index(file_path, f"{base_dir}/", -1)
    id_from_partition = regexp_extract(
        relative_path, r"\Afile_id=(-?\d+)/[^/]+\z", 1
    ).try_cast("bigint")
    id_from_filename = regexp_extract(
        relative_path, r"\A(-?\d+)\.csv(\.\w+)?\z", 1
    ).try_cast("bigint")
    return coalesce(
        id_from_partition, id_from_filename, shiftrightunsigned(xxhash64(file_path), 1)
    )
