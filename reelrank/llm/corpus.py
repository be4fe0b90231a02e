"""Corpus table readers and the document and word definitions shared by all operators.

A documents DataFrame has `doc_id` and `text` columns. All operators handle edge cases the same way:

* Null text is treated as empty. Text is never truncated, regardless of length.
* Documents are ordered by id, nulls last. Rows with the same id but different text are distinct
  documents, ordered by a hash of their text.
* Rows with the same id and text are duplicates of one document. Each gets the same result.
* Additional columns are ignored or passed through unchanged, regardless of their names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are delimited by ASCII space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# Composite key of two non-null numeric columns that identifies and orders documents.
KEY_COLUMNS = ("doc_rank", "variant")

_MAX_RANK = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `pages` table: `page_id`, `url` and `html`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def document_id() -> Column:
    """Return `doc_id` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return `text` with nulls replaced by an empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def select_keyed_text(documents: DataFrame, *columns: Column) -> DataFrame:
    """Select `KEY_COLUMNS` and non-null `text` for every row, followed by `columns`."""
    return documents.select(
        F.coalesce(document_id(), F.lit(_MAX_RANK)).alias("doc_rank"),
        F.xxhash64(text_or_empty(), F.col("doc_id").isNull()).alias("variant"),
        text_or_empty().alias("text"),
        *columns,
    )


def pack_fields() -> Column:
    """Pack all columns, with `text` emptied, into a `fields` struct to avoid name collisions."""
    return F.struct("*").withField("text", F.lit("")).alias("fields")


def unpack_fields(df: DataFrame, **overrides: Column) -> DataFrame:
    """Restore the columns packed by `pack_fields`, using the current `text` and any `overrides`."""
    row = F.col("fields")
    for name, value in {"text": F.col("text"), **overrides}.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace in `text` to a single space and trim both ends."""
    return F.trim(
        F.regexp_replace(text, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    )
