"""Rate-limit requests by enforcing a minimum delay between requests to the same host.

Request ``n`` starts at the later of its requested time and the previous start plus the delay ``d``.
Unrolling the recurrence gives ``n * d`` plus the maximum of ``requested_at(k) - k * d`` over ``k <= n``.
This running maximum can be computed slice by slice, so a busy host is spread across many tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from tillslip.functions import utc
from tillslip.operators.ordering import two_phase_window

DEFAULT_DELAY = timedelta(seconds=3)


def schedule_requests(
    requests: DataFrame, delay: timedelta = DEFAULT_DELAY
) -> DataFrame:
    """Add ``slot``, ``planned_at`` and ``wait_seconds`` to each request, dropping those without a ``host``."""
    delay_micros = utc.to_micros(delay)
    slot = F.col("slot")
    base_time = F.col("lead")
    slot_offset = F.col("slots")

    def schedule_slice(slice_df: DataFrame, window: WindowSpec) -> DataFrame:
        numbered = slice_df.withColumn(
            "slot", F.row_number().over(window).cast("bigint")
        )
        return numbered.withColumn(
            "lead",
            F.max(F.unix_micros("requested_at") - slot * delay_micros).over(window),
        )

    def add_carry_over(slice_ends: DataFrame, preceding: WindowSpec) -> DataFrame:
        with_offsets = slice_ends.withColumn(
            "slots", F.coalesce(F.sum(slot).over(preceding), F.lit(0))
        )
        carry_over = F.struct(
            slot_offset,
            F.max(base_time - slot_offset * delay_micros).over(preceding).alias("lead"),
        )
        return with_offsets.withColumn("before", F.when(slot_offset > 0, carry_over))

    valid_requests = requests.dropna(subset="host")
    queued = two_phase_window(
        valid_requests,
        ["host", "run_date"],
        ["requested_at", "request_id"],
        schedule_slice,
        add_carry_over,
    )
    preceding_slots = F.coalesce("before.slots", F.lit(0))
    planned_at = F.timestamp_micros(
        slot * delay_micros
        + F.greatest(base_time, F.col("before.lead") + preceding_slots * delay_micros)
    )
    return queued.select(
        *requests.columns,
        (preceding_slots + slot).alias("slot"),
        planned_at.alias("planned_at"),
        (utc.elapsed_micros("requested_at", planned_at) / utc.MICROS_PER_SECOND).alias(
            "wait_seconds"
        ),
    )
