"""Validate and parse delivered CSV files in line-aligned blocks.

Lines end in LF or CRLF. Header lines are skipped regardless of their content, and empty lines are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.csv_text import CsvFormat, parse_field

DELIVERY_KEY = ["file_path", "delivery_id"]
LINES_PER_BLOCK = 20_000

_HASH_COLUMNS = ("hash_high", "hash_low")


def split_into_blocks(
    deliveries: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Split each file into blocks of lines and repartition them so that large files are parsed in parallel.

    Replaces `csv_text` with `block` and `lines_before`. Every file produces at least one block.
    """
    split_text = F.regexp_extract_all(
        "csv_text", F.lit(rf"(?:[^\n]*+\n|[^\n]++){{1,{lines_per_block}}}+"), 0
    )
    blocks = F.when(F.octet_length("csv_text") > lines_per_block, split_text).otherwise(
        F.array("csv_text")
    )
    return (
        deliveries.select("*", F.posexplode_outer(blocks).alias("at", "block"))
        .withColumn("lines_before", F.col("at") * lines_per_block)
        .drop("csv_text", "at")
        .repartition(*DELIVERY_KEY, "lines_before")
    )


def parse_lines(blocks: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Parse each line once, producing the columns needed for both file validation and the typed table.

    `is_data` is false for headers and empty lines. Each data line is either flagged `is_bad` or has typed fields.
    """
    line = F.col("raw_line")
    validated = _explode_lines(_with_block_hash(blocks), csv_format).withColumn(
        "is_bad", line.isNotNull() & ~csv_format.fits(line)
    )
    fields = validated.withColumn(
        "parts", F.when(~F.col("is_bad"), csv_format.split(line))
    ).selectExpr(
        *DELIVERY_KEY,
        "arrived_at",
        *(f"IF(opens_block, {name}, 0) AS {name}" for name in _HASH_COLUMNS),
        "raw_line IS NOT NULL AS is_data",
        "is_bad",
        *(f"parts[{i}] AS {name}" for i, name in enumerate(csv_format.columns)),
    )
    return fields.withColumns(
        {
            name: parse_field(name, sql_type)
            for name, sql_type in csv_format.columns.items()
        }
    )


def compute_file_stats(parsed_lines: DataFrame) -> DataFrame:
    """Return `data_lines`, `bad_lines` and `content_hash` per delivery. Path and hash together identify a file."""
    return parsed_lines.groupBy(*DELIVERY_KEY, "arrived_at").agg(
        _content_hash(),
        F.count_if("is_data").alias("data_lines"),
        F.count_if("is_bad").alias("bad_lines"),
    )


def select_valid_rows(parsed_lines: DataFrame) -> DataFrame:
    """Return the typed fields and delivery key of each valid data line."""
    return parsed_lines.filter("is_data AND NOT is_bad").drop(
        "arrived_at", "is_data", "is_bad", *_HASH_COLUMNS
    )


def hash_files(blocks: DataFrame) -> DataFrame:
    """Return the `content_hash` of each delivery, without parsing it."""
    return _with_block_hash(blocks).groupBy(*DELIVERY_KEY).agg(_content_hash())


def deduplicate_deliveries(file_hashes: DataFrame) -> DataFrame:
    """Return the lowest `delivery_id` for each file path and content hash."""
    return file_hashes.groupBy("file_path", "content_hash").agg(
        F.min("delivery_id").alias("delivery_id")
    )


def bad_lines(blocks: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Return each line that does not match the schema, with its 1-based `line_no` and the `reason`."""
    line = F.col("raw_line")
    invalid_lines = (
        _explode_lines(blocks, csv_format)
        .filter(~csv_format.fits(line))
        .drop("opens_block")
    )
    return invalid_lines.withColumns(
        {"reason": csv_format.first_fault(line), "raw_line": F.make_valid_utf8(line)}
    )


def _with_block_hash(blocks: DataFrame) -> DataFrame:
    """Add 120 bits of the SHA-256 of each block and its line offset, as two integers that can be XORed in any order."""
    hashed = blocks.withColumn(
        "digest", F.sha2(F.concat_ws(":", "lines_before", "block"), 256)
    )
    hash_parts = {
        name: F.conv(F.substring("digest", 1 + 15 * i, 15), 16, 10)
        for i, name in enumerate(_HASH_COLUMNS)
    }
    return hashed.withColumns(
        {name: digits.cast("bigint") for name, digits in hash_parts.items()}
    ).drop("digest")


def _content_hash() -> Column:
    return F.format_string("%015x%015x", *map(F.bit_xor, _HASH_COLUMNS)).alias(
        "content_hash"
    )


def _explode_lines(blocks: DataFrame, csv_format: CsvFormat) -> DataFrame:
    """Return one row per line. Headers and empty lines get a null `raw_line`, so files without data still appear."""
    # Splitting would silently repair invalid UTF-8. A round trip through Latin-1 preserves the original bytes.
    flagged = blocks.withColumn("is_utf8", F.is_valid_utf8("block"))
    text_sql = "IF(is_utf8, block, decode(binary(block), 'ISO-8859-1'))"
    raw_line_sql = "IF(is_utf8, line, string(encode(line, 'ISO-8859-1')))"
    return flagged.selectExpr(
        "*",
        rf"posexplode(split(replace({text_sql}, '\r\n', '\n'), '\n')) AS (at, line)",
    ).selectExpr(
        "* EXCEPT (block, is_utf8, lines_before, at, line)",
        "at = 0 AS opens_block",
        "lines_before + at + 1 AS line_no",
        f"IF(line_no > {csv_format.header_lines} AND line != '', {raw_line_sql}, NULL) AS raw_line",
    )
