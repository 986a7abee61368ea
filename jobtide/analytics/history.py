"""Offer lifecycle tracking across daily snapshots.

A *register* has one row per offer: ``feed``, ``fingerprint``, ``offer_id`` and the sorted ``days``
on which it was collected. It stores no offer text, and ``days`` is bounded by the number of run
dates. ``feed_run_dates`` lists each feed's run dates, since an offer's status is unknown on days
without a run.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.operators import agency, board
from jobtide.operators.days import with_day_sequence
from jobtide.operators.joins import broadcast_calendar
from jobtide.operators.stacking import union_feeds


def extract_observations(agency_lines: DataFrame, board_lines: DataFrame) -> DataFrame:
    """Extract the columns needed to build the register from both feeds' raw lines."""
    columns = ("fingerprint", F.col("line_id").alias("offer_id"), "run_date")
    return union_feeds(
        agency.add_fingerprint(agency_lines).select(*columns),
        board.filter_offer_lines(board_lines).select(*columns),
    )


def register(observations: DataFrame) -> DataFrame:
    """Aggregate observations into a register with one row per feed and fingerprint."""
    return observations.groupBy("feed", "fingerprint").agg(
        F.min("offer_id").alias("offer_id"),
        F.sort_array(F.collect_set("run_date")).alias("days"),
    )


def merge_registers(registers: DataFrame) -> DataFrame:
    """Merge the rows of several registers into one register.

    The merge is order-independent and idempotent because it only takes a minimum and a set union.
    """
    return register(registers.withColumn("run_date", F.explode("days")))


def offer_history(offer_register: DataFrame, feed_run_dates: DataFrame) -> DataFrame:
    """Return each offer's first-seen and last-seen dates and whether it is still online."""
    latest_runs = feed_run_dates.groupBy("feed").agg(
        F.max("run_date").alias("last_run")
    )
    return offer_register.join(broadcast_calendar(latest_runs), "feed").select(
        "feed",
        "offer_id",
        F.array_min("days").alias("first_seen"),
        F.array_max("days").alias("last_seen"),
        F.size("days").alias("days_seen"),
        (F.array_max("days") == F.col("last_run")).alias("is_online"),
    )


def snapshot_changes(offer_register: DataFrame, feed_run_dates: DataFrame) -> DataFrame:
    """Count new, retained, returned and withdrawn offers relative to each feed's previous run."""
    observations = offer_register.select(
        "feed", "days", F.posexplode("days").alias("visit_no", "run_date")
    )
    previous_seen_date = F.get("days", F.col("visit_no") - 1)
    transition_counts = observations.groupBy(
        "feed", "run_date", previous_seen_date.alias("last_visit")
    ).count()
    feed_window = Window.partitionBy("feed").orderBy("run_date")
    runs = feed_run_dates.withColumn("last_run", F.lag("run_date").over(feed_window))
    totals = (
        runs.join(transition_counts, ["feed", "run_date"], "left")
        .groupBy("feed", "run_date")
        .agg(
            F.expr("sum(count) AS online_offers"),
            F.expr("sum(count) FILTER (WHERE last_visit IS NULL) AS new_offers"),
            F.expr("sum(count) FILTER (WHERE last_visit = last_run) AS kept_offers"),
            F.expr(
                "sum(count) FILTER (WHERE last_visit < last_run) AS returned_offers"
            ),
        )
        .fillna(0)
    )
    withdrawn_count = F.lag("online_offers", default=0).over(feed_window) - F.col(
        "kept_offers"
    )
    return totals.withColumn("withdrawn_offers", withdrawn_count)


def build_online_intervals(
    offer_register: DataFrame, feed_run_dates: DataFrame
) -> DataFrame:
    """Build each offer's contiguous online intervals.

    ``valid_to`` is exclusive: it is the first run date on which the offer was absent.
    """
    observations = offer_register.select(
        "feed", "offer_id", F.posexplode("days").alias("visit_no", "run_date")
    )
    # Gaps and islands: the cumulative count of missed runs is constant within an interval.
    missed_runs = (F.col("day_no") - F.col("visit_no")).alias("missed")
    return (
        observations.join(
            broadcast_calendar(with_day_sequence(feed_run_dates, "feed")),
            ["feed", "run_date"],
        )
        .groupBy("feed", "offer_id", missed_runs)
        .agg(
            F.min("run_date").alias("valid_from"),
            F.max_by("next_date", "run_date").alias("valid_to"),
            F.count("*").cast("int").alias("days_seen"),
        )
        .drop("missed")
    )


def estimate_survival(agency_lines: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of agency offers by contract type, in days online.

    Offers present in the first run are excluded because their prior time online is unknown.
    """
    lifetimes = (
        agency.deduplicate_offers(agency_lines, "type_contrat")
        .dropna(subset="type_contrat")
        .groupBy("type_contrat", "first_seen", F.col("last_seen").alias("run_date"))
        .count()
        .filter(F.col("first_seen") > agency_lines.agg(F.min("run_date")).scalar())
        .join(broadcast_calendar(with_day_sequence(agency_lines)), "run_date")
    )
    duration = F.datediff(F.ifnull("next_date", "run_date"), "first_seen")
    duration_counts = lifetimes.groupBy(
        "type_contrat", duration.alias("duration_days")
    ).agg(
        F.expr("sum(count) AS ended"),
        F.expr("sum(count) FILTER (WHERE next_date IS NOT NULL) AS withdrawn"),
    )
    contract_window = Window.partitionBy("type_contrat")
    at_risk = F.sum("ended").over(contract_window.orderBy(F.desc("duration_days")))
    conditional_survival = 1 - F.col("withdrawn") / F.col("at_risk")
    return (
        duration_counts.select(
            "type_contrat", "duration_days", at_risk.alias("at_risk"), "withdrawn"
        )
        .dropna(subset="withdrawn")
        .withColumn(
            "share_online",
            F.product(conditional_survival).over(
                contract_window.orderBy("duration_days")
            ),
        )
    )
