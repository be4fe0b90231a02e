"""Split a stored log into time-ordered batches for incremental processing."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BATCH_COUNT = 3
ROWS_PER_BATCH = 1_000_000_000

# Number of evenly spaced timestamp quantiles used as candidate batch boundaries.
_QUANTILES = 360


def split_by_time(
    df: DataFrame, time_col: str, batch_count: int = DEFAULT_BATCH_COUNT
) -> dict[str, DataFrame]:
    """Split `df` into consecutive `time_col` ranges with similar row counts, oldest first.

    Targets `batch_count` batches, or more if each would exceed `ROWS_PER_BATCH` rows. Rows with
    a null timestamp are excluded. Batch names include the time bounds and the total row count, so
    they are stable across reruns but do not collide with applied batches once the log has grown.
    """
    micros = F.unix_micros(time_col)
    probabilities = F.expr(
        f"array({', '.join(str(n / _QUANTILES) for n in range(_QUANTILES))})"
    )
    n_rows, min_time, max_time, quantiles = df.agg(
        F.count(time_col),
        F.min(micros),
        F.max(micros),
        F.percentile_approx(micros, probabilities, 1000),
    ).first()
    if not n_rows:
        return {}
    n_batches = max(batch_count, math.ceil(n_rows / ROWS_PER_BATCH))
    boundaries = {quantiles[i * _QUANTILES // n_batches] for i in range(1, n_batches)}
    batches, start = {}, min_time
    for end in sorted({*boundaries, max_time}):
        in_range = F.col(time_col).between(
            *(F.timestamp_micros(F.lit(bound)) for bound in (start, end))
        )
        batches[f"{start}_{end}_of_{n_rows}"] = df.filter(in_range)
        start = end + 1
    return batches
