"""Queries that run the operators on the stored tables, given a session and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import bpe, de_bruijn, quality, suffix_array
from reelrank.llm.bpe_model import BpeModel
from reelrank.llm.corpus import (
    document_id,
    select_keyed_text,
    read_documents,
    read_pages,
    normalise_whitespace,
)
from reelrank.llm.jaccard_join import similarity_classes
from reelrank.llm.licences import scan_licences
from reelrank.llm.packing import split_into_pieces, pack_pieces
from reelrank.llm.passages import remove_spans
from reelrank.llm.suffix_tree import fit_suffix_tree
from reelrank.llm.warc import read_warc, resolve_revisits, write_warc
from reelrank.scratch import new_scratch_path

FOLDS, HELD_OUT_FOLD = 7, 2

# DuckDB reference SQL for the expected output of two of the queries.
WARC_ROUND_TRIP_SQL = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes,
        sha256(coalesce(html, '')) AS payload_digest,
        CASE WHEN payload_bytes >= 100
            THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
    replace(coalesce(url, 'about:blank'), ' ', '%20') AS url
FROM payloads
"""
SUBSTRING_DEDUP_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), runs AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS run, count(*) OVER ahead AS size FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word,
        size = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1 AS repeats
    FROM runs
), kept AS (
    SELECT doc_id, place, word FROM judged
    QUALIFY NOT bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING)
), remains AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM kept GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN remains USING (doc_id)
"""


def run_suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on six of seven folds and score every document.

    Documents with a null id have no fold, so they are never held out.
    """
    documents = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    tree = fit_suffix_tree(documents.filter(~is_held_out))
    return tree.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with a corpus lexicon, decode it, and hash the ids and decoded text."""
    documents = read_documents(spark, data_dir)
    model = BpeModel.load()
    lexicon = bpe.compile_lexicon(documents, model)
    return bpe.round_trip(documents, model, lexicon).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences and return each piece's position."""
    pieces = split_into_pieces(
        bpe.encode(read_documents(spark, data_dir), BpeModel.load())
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def run_warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, read them back and summarise each record."""
    warc_dir = output_dir or new_scratch_path(spark, "warc")
    write_warc(read_pages(spark, data_dir), warc_dir)
    return resolve_revisits(
        read_warc(spark, warc_dir),
        payload_bytes=F.length("payload").cast("long"),
        payload_digest=F.sha2("payload", 256),
    ).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def run_licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences declared in each document."""
    return scan_licences(read_documents(spark, data_dir))


def run_suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 50 words, keeping the first occurrence."""
    documents = read_documents(spark, data_dir)
    deduped = remove_spans(
        select_keyed_text(documents, document_id()),
        suffix_array.repeated_spans(documents),
    )
    return deduped.select("doc_id", "n_words", "n_removed", "removed_spans", "text")


def run_quality_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each document's quality metrics, failure bitmask and standard policy result."""
    ledger = quality.write_ledger(read_documents(spark, data_dir), output_dir)
    return quality.apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failures",
        "rejected_by",
        "policy_version",
    )


def run_quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of removing or adding each quality rule."""
    return quality.compute_ablations(
        quality.write_ledger(read_documents(spark, data_dir))
    )


def run_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    clusters = similarity_classes(read_documents(spark, data_dir))
    return clusters.select("doc_id", "class_id", "n_links")


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of earlier 20-word windows; return word counts and the kept text's hash."""
    documents = read_documents(spark, data_dir)
    deduped = remove_spans(
        select_keyed_text(documents, document_id()), de_bruijn.repeated_spans(documents)
    )
    kept_sha256 = F.sha2(normalise_whitespace(F.col("text")), 256).alias("kept_sha256")
    return deduped.select("doc_id", "n_words", "n_removed", kept_sha256)
