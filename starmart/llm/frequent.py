"""Select a bounded number of the most frequent rows of a counts table. Models broadcast these and join the rest."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_most_frequent(counts: DataFrame, max_rows: int) -> Column:
    """Return whether `count` meets the lowest power-of-two cutoff that keeps at most `max_rows` rows.

    This avoids sorting the table.
    """
    log2_bucket = F.floor(F.log2("count"))
    cumulative_rows = 0
    for bucket, n_rows in sorted(
        counts.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        if (cumulative_rows := cumulative_rows + n_rows) > max_rows:
            return log2_bucket > bucket
    return F.lit(True)
