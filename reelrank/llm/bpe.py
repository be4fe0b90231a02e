"""Byte-pair encoding (BPE) with a precomputed lexicon of the corpus's most frequent words.

Spark counts words across the corpus. The most frequent are tokenized once and compiled into a
`transducer`, a file in shared storage that all workers on a machine share through memory mapping.
Words missing from it go through BPE merging at encoding time, so token ids never depend on the
lexicon.

Each row's token ids are packed into one binary value of little-endian unsigned 32-bit integers.
"""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import LocalFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelrank.llm.batches import (
    Batches,
    chunk_slices,
    from_binary,
    interleave,
    map_chunks,
    expand_lists,
    to_binary,
    to_lists,
)
from reelrank.llm.bpe_model import MAX_STEPPED_BYTES, BpeModel
from reelrank.llm.corpus import document_id, text_or_empty
from reelrank.llm.transducer import Transducer, compile_transducer
from reelrank.scratch import Workspace, new_scratch_path
from reelrank.storage import hadoop_path, resolve_arrow_filesystem, qualified_uri

TOKEN_ID = np.dtype("<u4")

# Each distinct word is processed once per chunk, so larger chunks reduce repeated work.
_CHUNK_BYTES = 4 << 20

_WORD_COUNTS_SCHEMA = pa.schema({"word": pa.string(), "count": pa.int64()})
_ENCODED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_tokens": pa.int64(), "token_ids": pa.binary()}
)


def word_counts(documents: DataFrame, model: BpeModel) -> DataFrame:
    """Return each normalized `word` in the corpus with its `count`."""
    counts_df = map_chunks(
        _select_texts(documents),
        partial(_count, model),
        _WORD_COUNTS_SCHEMA,
        _CHUNK_BYTES,
    )
    return counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def compile_lexicon(
    documents: DataFrame,
    model: BpeModel,
    path: str | None = None,
    max_words: int = 50_000,
) -> str:
    """Compile the `max_words` most frequent words into a new file at `path` and return its URI.

    If `path` is omitted, the lexicon is a temporary file that lasts until the application ends.
    """
    spark = documents.sparkSession
    counts_df = word_counts(documents, model).filter(
        F.octet_length("word") <= MAX_STEPPED_BYTES
    )
    with Workspace(spark) as workspace:
        words = _get_top_words(workspace.store(counts_df, "word-counts"), max_words)
    entries = zip(
        words.cast(pa.binary()).to_pylist(), to_lists(*model.merge(words)).to_pylist()
    )

    path = path or f"{new_scratch_path(spark, 'lexicon')}/words.fst"
    fs, output_path = hadoop_path(spark, path)
    sink = fs.create(output_path, False)
    try:
        sink.write(compile_transducer(dict(entries)))
    finally:
        sink.close()
    return qualified_uri(spark, path)


def encode(
    documents: DataFrame, model: BpeModel, lexicon: str | None = None
) -> DataFrame:
    """Tokenize every row, regardless of its id, and return `doc_id`, `n_tokens` and `token_ids`.

    Null or empty text produces no tokens, and invalid UTF-8 is replaced with U+FFFD. Special tokens
    already in the text are recognized, but none are added.
    """
    return map_chunks(
        _select_texts(documents),
        partial(_encode, model, lexicon),
        _ENCODED_SCHEMA,
        _CHUNK_BYTES,
    )


def decode(encoded_df: DataFrame, model: BpeModel) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, replacing any existing column of that name.

    Tokens, including special tokens, are joined with spaces. Null `token_ids` decode to empty text.
    """
    encoded_df = encoded_df.drop("decoded")
    tokens = model.tokens

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            token_ids = batch["token_ids"].fill_null(b"")
            for row_slice in chunk_slices(token_ids):
                yield batch[row_slice].append_column(
                    "decoded", _decode(tokens, token_ids[row_slice])
                )

    return encoded_df.mapInArrow(
        decode_batches, StructType([*encoded_df.schema]).add("decoded", "string")
    )


def round_trip(
    documents: DataFrame, model: BpeModel, lexicon: str | None = None
) -> DataFrame:
    """Encode and then decode the documents, using one Python worker per task instead of two."""

    def encode_and_decode(chunk: pa.RecordBatch) -> dict:
        encoded = _encode(model, lexicon, chunk)
        return {**encoded, "decoded": _decode(model.tokens, encoded["token_ids"])}

    schema = _ENCODED_SCHEMA.append(pa.field("decoded", pa.string()))
    return map_chunks(_select_texts(documents), encode_and_decode, schema, _CHUNK_BYTES)


def open_lexicon(uri: str) -> Transducer:
    """Memory-map a lexicon, or read it into memory if it is not on the local filesystem."""
    fs, path = resolve_arrow_filesystem(uri)
    opener = pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
    with opener(path) as source:
        return Transducer(source.read_buffer())


def _get_top_words(counts_df: DataFrame, n: int) -> pa.Array:
    """Return the top `n` words, prefiltering by count so each partition need not send `n` rows."""
    histogram = (
        counts_df.groupBy("count").agg(F.count("*")).orderBy(F.desc("count")).take(n)
    )
    running_totals = accumulate(n_words for _, n_words in histogram)
    min_count = next(
        (count for (count, _), total in zip(histogram, running_totals) if total >= n), 0
    )
    frequent_df = counts_df.filter(F.col("count") >= min_count).orderBy(
        F.desc("count"), "word"
    )
    return frequent_df.limit(n).toArrow()["word"].combine_chunks()


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        document_id(), F.make_valid_utf8(text_or_empty()).alias("text")
    )


def _count(model: BpeModel, chunk: pa.RecordBatch) -> dict:
    words, (word_indices, _) = model.split(chunk["text"])
    return {"word": words, "count": np.bincount(word_indices)}


def _encode(model: BpeModel, lexicon: str | None, chunk: pa.RecordBatch) -> dict:
    words, word_indices_by_text = model.split(chunk["text"])
    if lexicon:
        in_lexicon, cached_ids = open_lexicon(lexicon).look_up(words)
        ids, bounds = interleave(
            in_lexicon, cached_ids, model.merge(words.filter(~in_lexicon))
        )
    else:
        ids, bounds = model.merge(words)
    ids, bounds = expand_lists(word_indices_by_text, (ids.astype(TOKEN_ID), bounds))
    return {
        "doc_id": chunk["doc_id"],
        "n_tokens": np.diff(bounds),
        "token_ids": to_binary(ids, bounds),
    }


def _decode(tokens: pa.Array, token_ids: pa.Array) -> pa.Array:
    ids, bounds = from_binary(token_ids, TOKEN_ID)
    return pc.binary_join(to_lists(tokens.take(ids), bounds), " ")
