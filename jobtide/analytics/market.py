"""Demand, pay and employer analytics that complement the daily rankings."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.evaluation import pushdown_barrier
from jobtide.functions.salary import parse_yearly_amounts, yearly_pay
from jobtide.operators import agency, board
from jobtide.operators.days import daily_counts
from jobtide.operators.dimensions import with_department
from jobtide.operators.joins import join_lookup
from jobtide.operators.quantiles import exact_quantiles
from jobtide.operators.ranking import count_offers, top_by_offer_count
from jobtide.operators.skew import spread
from jobtide.operators.stacking import union_feeds
from jobtide.session import materialize

# Default job titles and skills to track.
WATCH_LIST = (
    "data engineer",
    "ingénieur data",
    "python",
    "sql",
    "télétravail",
    "anglais",
    "permis b",
    "alternance",
)


def occupation_trend(loaded_offers: DataFrame, run_dates: Column) -> DataFrame:
    """Compute each occupation's daily count, 7-day moving average, week-on-week change and rank."""
    date_window = Window.partitionBy("code_rome").orderBy(F.unix_date("run_date"))
    count = F.col("nombre_offres")
    return daily_counts(loaded_offers, "code_rome", run_dates).withColumns(
        {
            "week_mean": F.avg(count).over(date_window.rangeBetween(-6, 0)),
            "week_change": count - F.max(count).over(date_window.rangeBetween(-7, -7)),
            "rang": F.rank().over(Window.partitionBy("run_date").orderBy(count.desc())),
        }
    )


def salary_amounts(offers: DataFrame) -> DataFrame:
    """Parse the pay period and yearly range from each agency offer's ``salaire``."""
    amounts = parse_yearly_amounts("salaire")
    return offers.withColumns(amounts).select("offer_id", *amounts)


def salary_by_occupation(offers: DataFrame) -> DataFrame:
    """Compute exact yearly pay quartiles and count the offers that state pay, per occupation."""
    with_pay = offers.dropna(subset="rome_code").withColumn(
        "pay", yearly_pay("salaire")
    )
    quartiles = {"pay_q1": 0.25, "pay_median": 0.5, "pay_q3": 0.75}
    by_occupation = exact_quantiles(with_pay, "rome_code", "pay", quartiles)
    return by_occupation.withColumnsRenamed(
        {"rows": "nombre_offres", "known": "with_pay"}
    )


def local_pay_level(offers: DataFrame, communes: DataFrame) -> DataFrame:
    """Compute exact quartiles of pay relative to the occupation's national median, per department.

    Dividing by that median controls for each department's occupation mix. Only offers with an
    occupation and positive, finite pay are included.
    """
    pay = F.col("pay")
    with_pay = offers.select(
        "rome_code",
        F.col("lieu_travail").alias("code_commune"),
        pushdown_barrier(yearly_pay("salaire")).alias("pay"),
    )
    valid = materialize(
        with_pay.filter(F.isnotnull("rome_code") & (pay > 0) & (pay < math.inf))
    )
    medians = exact_quantiles(valid, "rome_code", "pay", {"usual": 0.5})
    joined = join_lookup(
        valid, materialize(medians.select("rome_code", "usual")), ["rome_code"]
    )
    pay_ratios = with_department(joined, communes).withColumn(
        "level", pay / F.col("usual")
    )
    quartiles = {"level_q1": 0.25, "level_median": 0.5, "level_q3": 0.75}
    by_department = exact_quantiles(pay_ratios, "code_departement", "level", quartiles)
    return by_department.drop("rows").withColumnRenamed("known", "with_pay")


def employer_concentration(offers: DataFrame, communes: DataFrame) -> DataFrame:
    """Compute the top employer's share and Herfindahl index by department and occupation family."""
    valid = offers.dropna(subset="rome_code").filter(
        agency.employer_or_null().isNotNull()
    )
    enriched = with_department(
        valid.withColumnRenamed("lieu_travail", "code_commune"), communes
    )
    employers = enriched.groupBy(
        "code_departement", _family("rome_code"), "entreprise"
    ).count()
    total = F.sum("count")
    return employers.groupBy("code_departement", "famille").agg(
        total.alias("nombre_offres"),
        F.count("*").alias("employers"),
        (F.max("count") / total).alias("top_share"),
        (F.sum(F.pow("count", 2)) / F.pow(total, 2)).alias("concentration"),
    )


def occupation_specialisation(offers: DataFrame, communes: DataFrame) -> DataFrame:
    """Compute each occupation's location quotient: departmental over national share of offers."""
    valid = offers.dropna(subset="rome_code").withColumnRenamed(
        "lieu_travail", "code_commune"
    )
    counts = materialize(
        count_offers(with_department(valid, communes), "code_departement", "rome_code")
    )
    total = F.sum("nombre_offres")
    local_share = F.col("nombre_offres") / total.over(
        Window.partitionBy("code_departement")
    )
    national_share = (
        total.over(Window.partitionBy("rome_code")) / counts.agg(total).scalar()
    )
    return counts.withColumns(
        {"local_share": local_share, "specialisation": local_share / national_share}
    )


def top_employers(
    loaded_offers: DataFrame, communes: DataFrame, top: int = 10
) -> DataFrame:
    """Return the top employers per day and department, with their distinct commune counts."""
    partition_cols = ["run_date", "code_departement"]
    with_employer = loaded_offers.filter(F.col("nom_entreprise") != agency.NO_EMPLOYER)
    employers = (
        with_department(with_employer, communes)
        .groupBy(*partition_cols, "nom_entreprise")
        .agg(
            F.count("*").alias("nombre_offres"),
            F.count_distinct("code_commune").alias("communes"),
        )
    )
    ranked = top_by_offer_count(employers, partition_cols, "nom_entreprise", top)
    return ranked.select(
        *partition_cols, "rang", "nom_entreprise", "nombre_offres", "communes"
    )


def demand_cube(loaded_offers: DataFrame, communes: DataFrame) -> DataFrame:
    """Count daily offers and employers by department, family and contract type, with all subtotals.

    ``subtotal`` is a bitmask of the rolled-up dimensions: 4 for department, 2 for family and 1 for
    contract type.
    """
    attributes = ["code_departement", "famille", "code_contrat"]
    employer = F.nullif("nom_entreprise", F.lit(agency.NO_EMPLOYER)).alias("employer")
    counts = (
        join_lookup(
            loaded_offers,
            communes.select("code_commune", "code_departement"),
            ["code_commune"],
        )
        .groupBy(
            "run_date",
            "code_departement",
            _family("code_rome"),
            "code_contrat",
            employer,
        )
        .count()
    )
    subsets = [
        ["run_date", *cols]
        for size in range(4)
        for cols in combinations(attributes, size)
    ]
    groups = spread(counts, *counts.columns).groupingSets(
        subsets, "run_date", *attributes
    )
    cube = groups.agg(
        F.grouping_id().cast("int").alias("subtotal"),
        F.sum("count").alias("nombre_offres"),
        F.count_distinct("employer").alias("employers"),
    )
    return cube.select(
        "run_date", "subtotal", *attributes, "nombre_offres", "employers"
    )


def keyword_demand(
    agency_lines: DataFrame, board_lines: DataFrame, terms: Sequence[str] = WATCH_LIST
) -> DataFrame:
    """Count the cleaned offers that mention each term, per feed and day.

    Terms are matched map-side, so only boolean flags are shuffled rather than the full text.
    """
    terms = list(dict.fromkeys(terms))
    flagged = union_feeds(
        agency.clean(agency_lines, _mention_flags("intitule", terms)),
        board.clean(board_lines, _mention_flags("titre", terms)),
    )
    flag_counts = flagged.groupBy(
        "feed", "run_date", "in_title", "in_description"
    ).count()
    per_term = flag_counts.select(
        "*", F.posexplode(F.lit(terms)).alias("term_no", "term")
    )
    totals = per_term.groupBy("feed", "run_date", "term").agg(
        F.expr(
            "sum(if(in_title[term_no] OR in_description[term_no], count, 0)) AS nombre_offres"
        ),
        F.expr("sum(if(in_title[term_no], count, 0)) AS in_title"),
        F.expr("sum(count) AS all_offers"),
    )
    share = F.col("nombre_offres") / F.col("all_offers")
    return totals.withColumn("offer_share", share).drop("all_offers")


def _mention_flags(title_col: str, terms: Sequence[str]) -> list[Column]:
    def match_terms(text_col: str) -> Column:
        lowered = F.lower(text_col)
        return F.array(*(lowered.contains(term.lower()) for term in terms))

    return [
        match_terms(title_col).alias("in_title"),
        match_terms("description").alias("in_description"),
    ]


def _family(occupation_col: str) -> Column:
    return F.substring(occupation_col, 1, 1).alias("famille")
