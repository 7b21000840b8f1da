"""Pack history from the audit log, mainly assignments to and removals from production work.

The log is skewed: a single pack, to which loose boards are booked, can account for much of it.
This module therefore avoids standard windows partitioned by pack.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    expr,
    lit,
    lower,
    max_by,
    min_by,
    trim,
    when,
)

from packyard.operators.joins import join_aggregates
from packyard.operators.ordered import add_next_row, add_row_numbers_and_sort
from packyard.operators.shaping import top_row_per_key

# English and Estonian keywords that identify descriptions of production work.
WORK_KEYWORDS = ("work", "töö")

ASSIGNMENT = "assignment"
REMOVAL = "removal"
CONSUMPTION = "consumption"

# Regex patterns for the English and Estonian scanner messages of each event type.
EVENT_PATTERNS = {
    ASSIGNMENT: "(added to work|lisatud töösse) [0-9]{1,9}",
    REMOVAL: "(removed from work|eemaldatud tööst) [0-9]{1,9}",
    CONSUMPTION: "(consumed|ära kasutatud)",
}


def build_pack_history(log: DataFrame) -> DataFrame:
    """Return each pack's log entries, sorted and numbered from 1 in the order received."""
    entries = log.filter("product_id IS NOT NULL")
    return add_row_numbers_and_sort(
        entries, ["product_id"], ["id"], "entry_number"
    ).select("id", "product_id", "entry_number", "description", "user_id", "wr_created")


def parse_work_events(log: DataFrame, *event_types: str) -> DataFrame:
    """Filter the log to the given event types and parse `event` and `work_number` from each entry.

    The description must fully match a known pattern, ignoring case and surrounding spaces.
    """
    normalized_description = lower(trim("description"))

    def matches_any(*types: str) -> Column:
        return normalized_description.rlike(
            rf"\A(?:{'|'.join(EVENT_PATTERNS[t] for t in types)})\z"
        )

    event = coalesce(
        *(when(matches_any(t), t) for t in event_types[:-1]), lit(event_types[-1])
    )
    work_number = expr(
        "try_cast(substring_index(trim(description), ' ', -1) AS bigint)"
    )
    return log.filter(
        expr("product_id IS NOT NULL") & matches_any(*event_types)
    ).withColumns({"event": event, "work_number": work_number})


def find_repeated_assignments(log: DataFrame) -> DataFrame:
    """Packs added to work more than once. With `distinct_works` 1, it may just be a resend."""
    return (
        parse_work_events(log, ASSIGNMENT)
        .groupBy("product_id")
        .agg(
            count("*").alias("assignments"),
            count_distinct("work_number").alias("distinct_works"),
            min_by("work_number", "id").alias("first_work_number"),
            max_by("work_number", "id").alias("last_work_number"),
        )
        .filter("assignments > 1")
    )


def filter_assigned_packs(packs: DataFrame, log: DataFrame) -> DataFrame:
    """Keep `packs` whose latest assignment or removal, by timestamp then id, is an assignment."""
    events = parse_work_events(log, ASSIGNMENT, REMOVAL)
    latest_events = top_row_per_key(
        events, ["product_id"], ["wr_created", "id", "event", "work_number"]
    )
    assignments = latest_events.filter(f"event = '{ASSIGNMENT}'").selectExpr(
        "product_id", "id AS log_id", "work_number", "wr_created AS assigned_at"
    )
    return join_aggregates(
        packs.select("product_id"), assignments, "product_id", "inner"
    )


def build_work_intervals(log: DataFrame) -> DataFrame:
    """Build one interval per assignment, closed by the pack's next event of any type, if any.

    Entries without a timestamp cannot be ordered and are dropped. Resent entries are deduplicated,
    keeping the lowest id.
    """
    events = (
        parse_work_events(
            log.filter("wr_created IS NOT NULL"), ASSIGNMENT, REMOVAL, CONSUMPTION
        )
        .groupBy(
            "product_id", "wr_created", "user_id", "description", "event", "work_number"
        )
        .agg(F.min("id").alias("id"))
    )
    return (
        add_next_row(events, ["product_id"], ["wr_created", "id", "event"], "following")
        .filter(f"event = '{ASSIGNMENT}'")
        .selectExpr(
            "id AS log_id",
            "product_id",
            "work_number",
            "wr_created AS valid_from",
            "following.wr_created AS valid_to",
            "following.event AS ended_by",
        )
    )
