"""Customer country history as a type 2 slowly changing dimension, for point-in-time queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.rows import filter_no_pushdown
from starmart.operators.timelines import collapse_consecutive_values
from starmart.quality.gate import get_accepted_lines
from starmart.schemas import GUEST_CUSTOMER_ID
from starmart.storage.scratch import scratch_table


def build_country_history(export_df: DataFrame) -> DataFrame:
    """Build one version for each run of a registered customer's consecutive lines with the same country.

    Late-arriving lines are ordered by their transaction date.
    """
    lines_df = get_accepted_lines(export_df).select(
        "customer_id", "country", "transaction_date", "row_idx"
    )
    with scratch_table(
        filter_no_pushdown(lines_df, F.col("customer_id") != GUEST_CUSTOMER_ID)
    ) as registered_df:
        return collapse_consecutive_values(
            registered_df, "customer_id", "country", "transaction_date", "row_idx"
        )
