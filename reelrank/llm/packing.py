"""Best-fit packing of encoded documents into fixed-capacity training sequences.

Only documents longer than a sequence are split. Spark computes a histogram of piece lengths, and
`packing_plan` turns it into slots for the whole corpus. Spark then numbers the pieces within each
length and joins them to their slots. The pieces are never collected onto a single machine.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.bpe import TOKEN_ID
from reelrank.llm.packing_plan import Bins, plan_bins
from reelrank.scratch import materialize

CAPACITY = 2048

_SLOT_COLUMNS = (
    "length",
    "first_turn",
    "end_turn",
    "per_bin",
    "first_sequence",
    "first_offset",
)
_PIECES_PER_LANE = 2_000


def split_into_pieces(
    encoded: DataFrame, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Append `eos_id` to each row's `token_ids` and split into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and `token_ids`. Null or empty `token_ids` produce
    one piece containing only `eos_id`. Each row is split independently, regardless of its `doc_id`.
    """
    width = TOKEN_ID.itemsize
    eos_bytes = np.array(eos_id, TOKEN_ID).tobytes()
    with_eos = F.concat(F.coalesce("token_ids", F.lit(b"")), F.lit(eos_bytes))
    byte_starts = F.sequence(F.lit(1), F.length("closed"), F.lit(capacity * width))
    pieces = F.transform(
        byte_starts, lambda start: F.substring("closed", start, capacity * width)
    )
    return (
        encoded.select("doc_id", with_eos.alias("closed"))
        .select("doc_id", F.posexplode_outer(pieces).alias("piece", "token_ids"))
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("long") * capacity).alias("start"),
            (F.length("token_ids") / width).cast("long").alias("length"),
            "token_ids",
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    n_groups: int = 128,
    small_shares: Sequence[float] = (1 / 8, 1 / 4, 1 / 3),
) -> DataFrame:
    """Assign each piece a `sequence_id` and `offset`, filling sequences contiguously from 0.

    Raises `ValueError` unless every `length` is between 1 and `capacity`. Large lengths are rounded
    up within `n_groups` groups. Each fraction of the capacity in `small_shares` is tried as the
    threshold between small and large pieces, and the plan with the fewest sequences is used. Every
    row gets its own slot, including duplicate rows and rows with nulls in other columns.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        "length",
        F.monotonically_increasing_id().alias("serial"),
    )
    pieces = materialize(pieces, "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    # The plan size is bounded by the capacity, regardless of the number of pieces.
    plans = (plan_bins(histogram, capacity, n_groups, share) for share in small_shares)
    rows = list(
        _iter_slots(min(plans, key=lambda plan: sum(bins.count for bins in plan)))
    )
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    slots = F.broadcast(spark.createDataFrame(pa.table(list(columns), _SLOT_COLUMNS)))

    slot_index = F.col("turn") - F.col("first_turn")
    return (
        _number_pieces_by_length(pieces, histogram, capacity)
        .join(slots, "length")
        .filter((slot_index >= 0) & (F.col("turn") < F.col("end_turn")))
        .select(
            "row.*",
            (F.col("first_sequence") + F.floor(slot_index / F.col("per_bin"))).alias(
                "sequence_id"
            ),
            (
                F.col("first_offset") + slot_index % F.col("per_bin") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate `token_ids` per `sequence_id` and collect the start `offsets` of the pieces."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["token_ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias("token_ids"),
        pieces["offset"].alias("offsets"),
    )


def _number_pieces_by_length(
    pieces: DataFrame, histogram: dict[int, int], capacity: int
) -> DataFrame:
    """Return each piece as `row`, with a zero-based index (`turn`) within its `length`.

    To avoid skew, frequent lengths (especially the full capacity) are salted into buckets (`lane`)
    that are numbered separately.
    """
    n_buckets = [
        1 + histogram.get(length, 0) // _PIECES_PER_LANE
        for length in range(capacity + 1)
    ]
    n_buckets = F.from_json(F.lit(str(n_buckets)), "array<long>")[
        F.col("length").cast("int")
    ]
    salted = pieces.withColumn("lane", F.pmod(F.xxhash64("serial"), n_buckets))
    bucket_window = Window.partitionBy("length").orderBy("lane")
    preceding_buckets = bucket_window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select(
            "length",
            "lane",
            F.zeroifnull(F.sum("count").over(preceding_buckets)).alias("lane_start"),
        )
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("serial")
    )
    return salted.join(bucket_offsets, ["length", "lane"]).select(
        "row", "length", (F.col("lane_start") + row_number - 1).alias("turn")
    )


def _iter_slots(plan: list[Bins]) -> Iterator[tuple[int, ...]]:
    """Yield `_SLOT_COLUMNS` rows that map each length's piece indices to sequences and offsets."""
    next_index, first_sequence = Counter(), 0
    for bins in plan:
        offset = 0
        for length, per_bin in Counter(bins.lengths).items():
            first_index = next_index[length]
            next_index[length] += per_bin * bins.count
            yield length, first_index, next_index[
                length
            ], per_bin, first_sequence, offset
            offset += per_bin * length
        first_sequence += bins.count
