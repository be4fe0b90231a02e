"""Count and look up word n-grams of increasing order without creating a Spark row per token.

The corpus is stored in blocks of bounded size. For each position, a block records the node ID of
the n-gram that ends there. An (n+1)-gram is identified by two such nodes: its `context` (all but
the last word) and its `suffix` (all but the first). A unigram has `ROOT` as its context and its
word hash as its suffix.

N-grams are hash-partitioned into shards, and the shard count scales with the corpus. Each block
pre-aggregates its n-grams before the shuffle, so frequent phrases do not become hot keys.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reelrank.llm.batches import (
    Batches,
    lengths_to_bounds,
    chunk_slices,
    from_binary,
    list_sums,
    map_batches,
    map_chunks,
    ranges,
    run_bounds,
    to_binary,
    to_lists,
)
from reelrank.llm.corpus import document_id, text_or_empty
from reelrank.llm.words import Words, combine
from reelrank.scratch import LoopState, Workspace
from reelrank.session import preferring

ROOT = -1

# Sentinel values used in place of word hashes for the start and end markers of each text.
TEXT_START, TEXT_END = 1, 2

_BLOCK_BYTES = 4 << 20
_POSITIONS_PER_SHARD = 1_000_000
_SHARDS_PER_FILE = 16
_MIN_DEFLATED_RECORDS = 64
_NO_NODE = 0

# Spark and Parquet buffer hundreds or thousands of rows at a time. Each block is a multi-megabyte
# row, so with the defaults a task would hold several copies of all its blocks in memory.
_BLOCK_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": 2,
    "spark.sql.execution.arrow.maxBytesPerBatch": _BLOCK_BYTES,
    "parquet.block.size": _BLOCK_BYTES,
    "parquet.page.size.row.check.min": 1,
    # Otherwise the writer retains each row group's min and max values until the file is closed.
    "parquet.column.statistics.enabled": "false",
}
_TEXT_BATCH_CONF = _BLOCK_BATCH_CONF | {"spark.sql.parquet.columnarReaderBatchSize": 64}

_NGRAM_DTYPE = np.dtype([("context", "i8"), ("suffix", "i8"), ("count", "i4")])
_RESPONSE_FIELDS = {
    "place": "i4",
    "node": "i8",
    "extends": "?",
    "count": "i8",
    "weight": "f8",
}

_BLOCKS_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "doc_id": pa.list_(pa.int64()),
        "n_positions": pa.list_(pa.int64()),
        "sums": pa.list_(pa.list_(pa.float64())),
        "codes": pa.binary(),
        "nodes": pa.binary(),
        "extends": pa.binary(),
    }
)
_MESSAGES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["block", "shard", "first", "size"], pa.int64()),
        "content": pa.binary(),
    }
)
_NODES_SCHEMA = pa.schema(
    dict.fromkeys(["shard", "node", "context", "suffix", "count"], pa.int64())
)
_MESSAGES_WITH_NODES_SCHEMA = _MESSAGES_SCHEMA.append(
    pa.field("ngrams", pa.list_(pa.struct(_NODES_SCHEMA)))
)


class Walk:
    """A corpus materialised as `blocks`, tracking the current-order n-gram at each position.

    Each block has the list columns `doc_id` and `n_positions` (each text's word count plus its two
    boundary markers). ASCII letters are lowercased.
    """

    def __init__(self, documents: DataFrame, n_shards: int | None = None):
        texts = documents.select(document_id(), text_or_empty().alias("text"))
        blocks = map_chunks(texts, _build_initial_block, _BLOCKS_SCHEMA, _BLOCK_BYTES)
        blocks = blocks.withColumn("block", F.monotonically_increasing_id())
        self._spark = documents.sparkSession
        self._state = LoopState("blocks")
        with preferring(self._spark, _TEXT_BATCH_CONF):
            self.blocks = self._state.save(blocks)
        default_shards = self._enough_shards()
        parallelism = self._spark.sparkContext.defaultParallelism
        self.n_shards = n_shards or default_shards
        self._n_files = parallelism * ceil(
            default_shards / (parallelism * _SHARDS_PER_FILE)
        )

    def __enter__(self) -> "Walk":
        return self

    def __exit__(self, *exc_info) -> None:
        self._state.discard(self._spark)

    def count_ahead(self, min_count: int, workspace: Workspace) -> DataFrame:
        """Count next-order n-grams and return those that occur at least `min_count` times.

        The result is materialised in `workspace` and has the columns `shard`, `node` (an ID unique
        within the order), `context`, `suffix` and `count`.
        """

        def count_shard(requests: pa.Table) -> pa.Table:
            return _ShardCounts(requests).ngrams(min_count)

        ngrams = (
            self._questions()
            .groupBy("shard")
            .applyInArrow(count_shard, from_arrow_schema(_NODES_SCHEMA))
        )
        return self._store(ngrams, workspace, "ngrams")

    def count_and_step(
        self,
        min_count: int,
        min_to_advance: int,
        min_to_extend: int,
        workspace: Workspace,
    ) -> DataFrame:
        """Combine `count_ahead` and `step` in one pass, with each shard responding after counting.

        Positions advance to n-grams that occur at least `min_to_advance` times. N-grams that occur
        at least `min_to_extend` times can serve as the context of longer ones.
        """

        def count_shard(requests: pa.Table) -> pa.Table:
            counts = _ShardCounts(requests)
            return _attach_ngrams(
                counts.ngrams(min_count), counts.replies(min_to_advance, min_to_extend)
            )

        by_shard = self._questions().groupBy("shard")
        counted = by_shard.applyInArrow(
            count_shard, from_arrow_schema(_MESSAGES_WITH_NODES_SCHEMA)
        )
        counted = self._store(counted, workspace, "ngrams")
        self._follow(counted.drop("ngrams"), _response_dtype(), lambda matches: [])
        return counted.select(F.inline("ngrams"))

    def step(
        self,
        ngrams: DataFrame,
        value_columns: Sequence[str] = (),
        compute_terms: Callable[[np.ndarray], list[np.ndarray]] = lambda matches: [],
    ) -> None:
        """Advance each position to its next-order n-gram if that n-gram is in `ngrams`.

        `ngrams` is the output of `count_ahead` plus an `extends` flag marking valid contexts for
        longer n-grams. `compute_terms` derives numeric terms from the `value_columns` (`count`
        and/or `weight`) of the matches. Each term is summed per document, and the resulting lists
        are appended to each block's `sums`.
        """
        response_dtype = _response_dtype(*value_columns)

        def look_up(requests: pa.Table, lookup_table: pa.Table) -> pa.Table:
            return _look_up_ngrams(requests, lookup_table, response_dtype)

        grouped_ngrams = ngrams.select(
            "shard", "context", "suffix", *response_dtype.names[1:]
        ).groupBy("shard")
        by_shard = self._questions().groupBy("shard").cogroup(grouped_ngrams)
        responses = by_shard.applyInArrow(look_up, from_arrow_schema(_MESSAGES_SCHEMA))
        with Workspace(self._spark) as workspace:
            self._follow(
                self._store(responses, workspace, "replies"),
                response_dtype,
                compute_terms,
            )

    def _follow(
        self, responses: DataFrame, response_dtype: np.dtype, compute_terms: Callable
    ) -> None:
        n_shards = self.n_shards

        def advance(block_rows: pa.Table, messages: pa.Table) -> pa.Table:
            return _advance_block(
                _Block.read(block_rows, 0),
                _deserialise_messages(messages, response_dtype)[0],
                n_shards,
                compute_terms,
            )

        by_block = self.blocks.groupBy("block").cogroup(responses.groupBy("block"))
        advanced = by_block.applyInArrow(advance, from_arrow_schema(_BLOCKS_SCHEMA))
        with preferring(self._spark, _BLOCK_BATCH_CONF):
            self.blocks = self._state.save(self._in_few_files(advanced))

    def _store(self, df: DataFrame, workspace: Workspace, label: str) -> DataFrame:
        with preferring(self._spark, _BLOCK_BATCH_CONF):
            return workspace.store(self._in_few_files(df), label)

    def _in_few_files(self, df: DataFrame) -> DataFrame:
        """Coalesce to reduce the output file count. Each task still sorts one partition at a time.

        Every file allocates its own write buffers. On a mounted disk, Hadoop without its native
        library also forks the executor several times per file to set permissions.
        """
        return df.coalesce(self._n_files)

    def _questions(self) -> DataFrame:
        return map_batches(
            self.blocks, partial(_build_requests, self.n_shards), _MESSAGES_SCHEMA
        )

    def _enough_shards(self) -> int:
        """Return a shard count high enough to keep shards small and use all cores."""
        lengths = self.blocks.select(F.explode("n_positions").alias("n"))
        n_positions = lengths.agg(F.zeroifnull(F.sum("n"))).first()[0]
        return max(
            n_positions // _POSITIONS_PER_SHARD,
            self._spark.sparkContext.defaultParallelism,
        )


@dataclass
class _Block:
    """A dictionary-encoded corpus block in which position `i` has node ID `nodes[codes[i]]`.

    `extends` is empty before the first step.
    """

    block: int
    doc_id: list[int | None]
    n_positions: list[int]
    sums: list[list[float]]
    codes: np.ndarray
    nodes: np.ndarray
    extends: np.ndarray

    _PACKED = {"codes": np.int32, "nodes": np.int64, "extends": np.bool_}

    @classmethod
    def read(cls, rows: pa.Table | pa.RecordBatch, index: int) -> "_Block":
        values = {field.name: rows[field.name][index].as_py() for field in fields(cls)}
        arrays = {
            name: _inflate(values[name], dtype) for name, dtype in cls._PACKED.items()
        }
        return cls(**values | arrays)

    def columns(self) -> dict[str, list]:
        values = vars(self)
        compressed = {
            name: _deflate(values[name].astype(dtype))
            for name, dtype in self._PACKED.items()
        }
        return {name: [value] for name, value in (values | compressed).items()}

    def ahead(self, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct next-order n-grams and their shard IDs, sorted by shard."""
        pairs = np.sort(self._pairs()[1])
        bounds = run_bounds(pairs)
        contexts, suffixes, shards = self._named(pairs[bounds[:-1]], n_shards)
        order = np.argsort(shards, kind="stable")
        ngrams = np.empty(len(shards), _NGRAM_DTYPE)
        for name, column in zip(
            _NGRAM_DTYPE.names, (contexts, suffixes, np.diff(bounds))
        ):
            ngrams[name] = column.take(order)
        return ngrams, shards.take(order)

    def codes_ahead(self, indices: np.ndarray, n_shards: int) -> np.ndarray:
        """Return each position's next code, numbering the `ahead` n-grams at `indices` from 1."""
        positions, pairs = self._pairs()
        pairs, positions = _sort_by_key(pairs, positions)
        bounds = run_bounds(pairs)
        order = np.argsort(self._named(pairs[bounds[:-1]], n_shards)[2], kind="stable")
        ngram_codes = np.full(len(order), _NO_NODE, np.int32)
        codes = np.full_like(self.codes, _NO_NODE)
        ngram_codes[order.take(indices)] = np.arange(1, len(indices) + 1)
        codes[positions] = np.repeat(ngram_codes, np.diff(bounds))
        return codes

    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and bit-packed code pair of each next-order n-gram."""
        if not len(self.extends):
            return np.arange(len(self.codes)), self.codes
        has_context = np.roll(self.extends.take(self.codes), 1)
        has_context[lengths_to_bounds(self.n_positions)[:-1]] = False
        positions = np.flatnonzero(has_context & (self.codes != _NO_NODE))
        pairs = self.codes.take(positions - 1).astype(np.int64)
        pairs <<= len(self.nodes).bit_length()
        pairs |= self.codes.take(positions)
        return positions, pairs

    def _named(self, pairs: np.ndarray, n_shards: int) -> tuple[np.ndarray, ...]:
        """Resolve bit-packed code pairs to their contexts, suffixes and shard IDs."""
        bits = len(self.nodes).bit_length()
        contexts = self.nodes.take(pairs >> bits)
        suffixes = self.nodes.take(pairs & ~(-1 << bits))
        shards = (_keys(contexts, suffixes) % n_shards).astype(
            np.min_scalar_type(n_shards)
        )
        return contexts, suffixes, shards


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key. Packing each pair into one int64 is several times faster."""
    bits = int(positions.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], positions[order]
    packed = keys.astype(np.int64)
    packed <<= bits
    packed |= positions
    packed.sort()
    return packed >> bits, packed & ~(-1 << bits)


def _build_initial_block(chunk: pa.RecordBatch) -> dict:
    symbols, n_positions = [], []
    for rows in chunk_slices(chunk["text"]):
        words = Words(pc.ascii_lower(chunk["text"][rows]))
        bounds = lengths_to_bounds(words.counts() + 2)
        tokens = np.full(bounds[-1], TEXT_END)
        tokens[bounds[:-1]] = TEXT_START
        tokens[ranges(bounds[:-1] + 1, words.counts())] = words.hashes().view(np.int64)
        symbols.append(tokens)
        n_positions += np.diff(bounds).tolist()
    encoded = pa.array(np.concatenate(symbols)).dictionary_encode()
    codes = encoded.indices.to_numpy() + 1
    nodes = np.append(ROOT, encoded.dictionary)
    doc_ids = chunk["doc_id"].to_pylist()
    return _Block(
        0, doc_ids, n_positions, [], codes, nodes, np.zeros(0, bool)
    ).columns()


def _build_requests(n_shards: int, batches: Batches) -> Batches:
    for block in (
        _Block.read(batch, row) for batch in batches for row in range(len(batch))
    ):
        ngrams, shards = block.ahead(n_shards)
        bounds = run_bounds(shards)
        starts = bounds[:-1]
        header = [
            np.full_like(starts, block.block),
            shards[starts].astype(np.int64),
            starts,
        ]
        yield pa.record_batch(
            [*header, *_serialise_messages(ngrams, bounds)], schema=_MESSAGES_SCHEMA
        )


class _ShardCounts:
    """Aggregated counts and node IDs for the distinct n-grams in one shard's `requests`."""

    def __init__(self, requests: pa.Table):
        self._parcels = requests
        self._shard = requests["shard"][0].as_py()
        self._grams, _ = _deserialise_messages(requests, _NGRAM_DTYPE)
        keys = _keys(self._grams["context"], self._grams["suffix"])
        keys, self._numbers = np.unique(keys, return_inverse=True)
        self._counts = np.zeros(len(keys), np.int64)
        self._nodes = np.empty(len(keys), np.int64)
        np.add.at(self._counts, self._numbers, self._grams["count"].astype(np.int64))

        # Assign small IDs to frequent n-grams for better compression.
        self._ranking = np.argsort(-self._counts, kind="stable")
        self._nodes[self._ranking] = np.arange(len(keys)) << 32 | self._shard

    def ngrams(self, min_count: int) -> pa.Table:
        """Return the n-grams that occur at least `min_count` times."""
        frequent = self._ranking[: np.count_nonzero(self._counts >= min_count)]
        source_rows = np.empty(len(self._counts), np.int64)
        source_rows[self._numbers] = np.arange(len(self._grams))
        shard = np.full(len(frequent), self._shard)
        ngrams = self._grams.take(source_rows[frequent])
        columns = [
            shard,
            self._nodes[frequent],
            ngrams["context"],
            ngrams["suffix"],
            self._counts[frequent],
        ]
        return pa.table(columns, schema=_NODES_SCHEMA)

    def replies(self, min_count: int, min_to_extend: int) -> pa.Table:
        """Build each block's response for its n-grams that occur at least `min_count` times."""
        matched_indices = np.flatnonzero(
            (self._counts >= min_count).take(self._numbers)
        )
        key_indices = self._numbers.take(matched_indices)
        matches = np.empty(len(matched_indices), _response_dtype())
        matches["node"] = self._nodes.take(key_indices)
        matches["extends"] = (self._counts >= min_to_extend).take(key_indices)
        return _build_responses(self._parcels, matched_indices, matches)


def _attach_ngrams(ngrams: pa.Table, responses: pa.Table) -> pa.Table:
    """Distribute `ngrams` evenly across the rows of `responses` to avoid oversized rows."""
    bounds = np.arange(len(responses) + 1) * len(ngrams) // len(responses)
    columns = [column.combine_chunks() for column in ngrams.columns]
    ngram_lists = to_lists(
        pa.StructArray.from_arrays(columns, fields=_NODES_SCHEMA), bounds
    )
    return pa.table(
        [*responses.columns, ngram_lists], schema=_MESSAGES_WITH_NODES_SCHEMA
    )


def _look_up_ngrams(
    requests: pa.Table, lookup_table: pa.Table, response_dtype: np.dtype
) -> pa.Table:
    ngrams, _ = _deserialise_messages(requests, _NGRAM_DTYPE)
    keys = _keys(lookup_table["context"].to_numpy(), lookup_table["suffix"].to_numpy())
    rows = pc.index_in(
        pa.array(_keys(ngrams["context"], ngrams["suffix"])), pa.array(keys)
    )
    matched_indices = np.flatnonzero(rows.is_valid())
    rows = rows.drop_null().to_numpy()
    matches = np.empty(len(matched_indices), response_dtype)
    for name in response_dtype.names[1:]:
        matches[name] = lookup_table[name].to_numpy()[rows]
    return _build_responses(requests, matched_indices, matches)


def _build_responses(
    requests: pa.Table, matched_indices: np.ndarray, matches: np.ndarray
) -> pa.Table:
    """Build one response per request, with the `matches` for its n-grams in `matched_indices`."""
    sizes = requests["size"].to_numpy()
    matches["place"] = ranges(requests["first"].to_numpy(), sizes)[matched_indices]
    header = requests.select(["block", "shard", "first"]).columns
    bounds = np.searchsorted(matched_indices, lengths_to_bounds(sizes))
    return pa.table(
        [*header, *_serialise_messages(matches, bounds)], schema=_MESSAGES_SCHEMA
    )


def _response_dtype(*value_columns: str) -> np.dtype:
    names = ["place", "node", "extends", *value_columns]
    return np.dtype([(name, _RESPONSE_FIELDS[name]) for name in names])


def _advance_block(
    block: _Block, matches: np.ndarray, n_shards: int, compute_terms: Callable
) -> pa.Table:
    matches = matches.take(_sort_by_key(matches["node"], np.arange(len(matches)))[1])
    block.codes = block.codes_ahead(matches["place"], n_shards)
    block.nodes = np.append(ROOT, matches["node"])
    block.extends = np.append(False, matches["extends"])
    for term_values in compute_terms(matches):
        by_position = np.append(0.0, term_values).take(block.codes)
        block.sums.append(
            list_sums(by_position, lengths_to_bounds(block.n_positions), float).tolist()
        )
    return pa.table(block.columns(), _BLOCKS_SCHEMA)


def _serialise_messages(
    records: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Serialise `records` into the `size` and `content` message columns.

    Small messages, the common case in a large corpus, are left uncompressed.
    """
    sizes = np.diff(bounds)
    is_large = sizes >= _MIN_DEFLATED_RECORDS
    compressed = [
        _deflate(records[bounds[i] : bounds[i + 1]]) for i in np.flatnonzero(is_large)
    ]
    uncompressed = to_binary(records, bounds)
    return sizes, pc.replace_with_mask(
        uncompressed, is_large, pa.array(compressed, pa.binary())
    )


def _deserialise_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    sizes = messages["size"].to_numpy()
    content = messages["content"].combine_chunks()
    bounds = lengths_to_bounds(sizes)
    is_small = sizes < _MIN_DEFLATED_RECORDS
    records = np.empty(bounds[-1], dtype)
    uncompressed, _ = from_binary(content.filter(is_small), dtype)
    records[ranges(bounds[:-1][is_small], sizes[is_small])] = uncompressed
    for i in np.flatnonzero(~is_small):
        records[bounds[i] : bounds[i + 1]] = _inflate(content[i].as_py(), dtype)
    return records, bounds


def _keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    return combine(contexts.view(np.uint64), suffixes.view(np.uint64))


def _deflate(values: np.ndarray) -> bytes:
    """Compress with Zstandard after a byte shuffle, which helps small integers compress well."""
    planes = values.view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(planes.ravel(), 1)


def _inflate(content: bytes, dtype: np.dtype) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(zstandard.decompress(content), np.uint8).reshape(width, -1)
    # For rows this short, copying one byte plane at a time is several times faster than transposing.
    records = np.empty(planes.shape[::-1], np.uint8)
    for byte, plane in enumerate(planes):
        records[:, byte] = plane
    return records.ravel().view(dtype)
