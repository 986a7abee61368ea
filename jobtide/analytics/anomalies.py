"""Detect implausible salaries, such as a monthly amount reported as yearly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.salary import parse_yearly_amounts
from jobtide.operators import agency, board
from jobtide.operators.joins import join_lookup
from jobtide.operators.quantiles import exact_quantiles
from jobtide.operators.stacking import union_feeds
from jobtide.session import materialize

ANOMALY_FACTOR = 4


def salary_anomalies(
    agency_lines: DataFrame, board_lines: DataFrame, factor: float = ANOMALY_FACTOR
) -> DataFrame:
    """Return offers with an ``inverted`` salary range or a ``low`` or ``high`` outlier.

    Outliers are below ``usual_pay / factor`` or above ``usual_pay * factor``. ``usual_pay`` is the
    exact median of the range midpoints in the offer's ``segment``: the occupation family for agency
    offers, the sector for board offers.
    """
    amounts = parse_yearly_amounts("salaire")
    salary_min = F.col("salaire_min")
    salary_max = F.col("salaire_max")
    agency_offers = agency.deduplicate_offers(
        agency_lines, "rome_code", "salaire"
    ).select(
        "offer_id",
        F.substring("rome_code", 1, 1).alias("segment"),
        amounts["annuel_min"].alias("salaire_min"),
        amounts["annuel_max"].alias("salaire_max"),
    )
    board_offers = board.distinct_offers(
        board_lines, "secteur", salary_min, salary_max
    ).select(
        "offer_id",
        F.col("secteur").alias("segment"),
        salary_min.cast("double"),
        salary_max.cast("double"),
    )
    derived_columns = {
        "pay": F.coalesce((salary_min + salary_max) / 2, salary_min, salary_max),
        # A null segment yields just the feed name, which cannot collide with another segment's key.
        "peers": F.concat_ws(":", "feed", "segment"),
    }
    offers = materialize(union_feeds(agency_offers, board_offers))
    with_salary = offers.withColumns(derived_columns).filter(F.isnotnull("pay"))
    segment_medians = exact_quantiles(with_salary, "peers", "pay", {"usual_pay": 0.5})
    median_salary = F.col("usual_pay")
    reasons = F.concat_ws(
        ",",
        F.when(salary_min > salary_max, "inverted"),
        F.when(F.least(salary_min, salary_max) < median_salary / factor, "low"),
        F.when(F.greatest(salary_min, salary_max) > median_salary * factor, "high"),
    )
    with_median = join_lookup(
        with_salary,
        materialize(segment_medians.select("peers", "usual_pay")),
        ["peers"],
    )
    return with_median.select(
        *offers.columns, median_salary, reasons.alias("reasons")
    ).filter("reasons != ''")
