"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the document schema. See `reelrank.llm.corpus` for how null text and null
or duplicate ids are handled. Empty input produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import bpe, suffix_array
from reelrank.llm.batches import limit_batch_size
from reelrank.llm.bpe_model import BpeModel
from reelrank.llm.corpus import (
    select_keyed_text,
    pack_fields,
    read_documents,
    unpack_fields,
)
from reelrank.llm.jaccard_join import drop_near_duplicates
from reelrank.llm.packing import split_into_pieces, pack_pieces
from reelrank.llm.passages import remove_spans
from reelrank.llm.quality import filter_documents
from reelrank.scratch import LoopState


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty texts."""
    return filter_documents(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near-duplicates and duplicate rows, keeping the first of each."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each long passage and drop documents emptied by this."""
    deduped_df = remove_spans(
        select_keyed_text(docs, pack_fields()), suffix_array.repeated_spans(docs)
    )
    remaining_df = deduped_df.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    )
    overrides = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unpack_fields(remaining_df, **overrides)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split the documents, then pack the pieces and their token ids into sequences."""
    with limit_batch_size(spark):
        return pack_pieces(split_into_pieces(bpe.encode(docs, BpeModel.load())))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("jaccard_join", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing intermediate results to Parquet."""
    docs = read_documents(spark, sf_dir)
    checkpoint = LoopState("corpus")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = checkpoint.save(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
