"""Map both feeds to a unified schema and match the vacancies advertised in both."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.evaluation import pushdown_barrier
from jobtide.functions.parsing import parse_iso_date
from jobtide.functions.places import postal_area
from jobtide.functions.salary import parse_yearly_amounts
from jobtide.functions.text import normalize_text
from jobtide.operators import agency, board, postcodes
from jobtide.operators.joins import join_lookup
from jobtide.operators.skew import join_many_to_many
from jobtide.operators.stacking import union_feeds
from jobtide.schemas import UNIFIED_OFFER
from jobtide.session import materialize

MAX_DAYS_APART = 3


def with_agency_common_columns(offers: DataFrame, communes: DataFrame) -> DataFrame:
    """Add the unified schema's columns to agency offers whose missing values are not yet filled."""
    amounts = parse_yearly_amounts("salaire")
    standardized = offers.withColumns(
        {
            "titre": F.col("intitule"),
            "code_commune": agency.commune_or_null(),
            "date_creation": parse_iso_date("date_creation"),
            "salaire_min": amounts["annuel_min"],
            "salaire_max": amounts["annuel_max"],
        }
    )
    commune_postcodes = communes.select("code_commune", "code_postal")
    return join_lookup(standardized, commune_postcodes, ["code_commune"], "left")


def with_board_common_columns(
    offers: DataFrame, postcode_directory: DataFrame
) -> DataFrame:
    """Add the unified schema's columns to recoded board offers."""
    return postcodes.join_lowest_postcode(
        offers, postcodes.build_tolerant_lookup(postcode_directory)
    ).withColumns(
        {
            "type_contrat": board.contract_type_or_null(),
            "salaire_min": F.col("salaire_min").cast("double"),
            "salaire_max": F.col("salaire_max").cast("double"),
        }
    )


def unified_offers(
    agency_lines: DataFrame,
    board_lines: DataFrame,
    communes: DataFrame,
    postcode_directory: DataFrame,
) -> DataFrame:
    """Union all distinct offers in the unified schema, without deduplicating across feeds."""
    output_columns = list(UNIFIED_OFFER)[1:]
    shared_columns = ("entreprise", "date_creation")
    agency_offers = agency.deduplicate_offers(
        agency_lines,
        *shared_columns,
        "intitule",
        "type_contrat",
        "lieu_travail",
        "salaire",
    )
    board_offers = board.distinct_offers(
        board_lines,
        *shared_columns,
        "titre",
        "contract_type",
        "lieu",
        "salaire_min",
        "salaire_max",
    )
    return union_feeds(
        with_agency_common_columns(agency_offers, communes).select(output_columns),
        with_board_common_columns(board_offers, postcode_directory).select(
            output_columns
        ),
    )


def with_vacancy_key(offers: DataFrame) -> DataFrame:
    """Add a ``vacancy`` key built from title, employer and postal area to unified offers.

    The key is null if any component is missing.
    """
    area = postal_area(F.col("code_postal"))
    separator = F.lit(" ")
    vacancy_key = F.concat(
        normalize_text("titre"),
        separator,
        normalize_text("entreprise"),
        separator,
        area,
    )
    return offers.withColumn("vacancy", pushdown_barrier(vacancy_key))


def match_offers(keyed_offers: DataFrame, max_days: int = MAX_DAYS_APART) -> DataFrame:
    """Match agency and board offers with the same vacancy key, created at most ``max_days`` apart.

    ``date_creation`` is the agency date; ``days_apart`` is the board date minus the agency date.
    """
    offers = materialize(
        keyed_offers.select("feed", "vacancy", "date_creation", "offer_id").dropna()
    )
    return pairs(offers, ["vacancy"], ["offer_id"], max_days)


def pairs(
    offers: DataFrame, join_keys: list[str], output_columns: list[str], max_days: int
) -> DataFrame:
    """Match materialized offers as in ``match_offers``, using arbitrary join keys.

    Each of ``output_columns`` appears once per feed, prefixed with the feed name. The date is part
    of the join key, which avoids generating pairs that would then be filtered out.
    """

    def select_feed(feed: str) -> DataFrame:
        prefixed_columns = (
            F.col(name).alias(f"{feed}_{name}") for name in output_columns
        )
        return offers.filter(F.col("feed") == feed).select(
            *join_keys, "date_creation", *prefixed_columns
        )

    board_offers = (
        select_feed("board")
        .withColumn(
            "days_apart", F.explode(F.sequence(F.lit(-max_days), F.lit(max_days)))
        )
        .withColumn("date_creation", F.date_sub("date_creation", "days_apart"))
    )
    return join_many_to_many(
        select_feed("agency"), board_offers, [*join_keys, "date_creation"]
    ).drop(*join_keys)


def coverage_by_area(
    keyed_offers: DataFrame, max_days: int = MAX_DAYS_APART
) -> DataFrame:
    """Count each feed's offers per postal area, with a total that excludes matched board offers.

    Matches are detected from daily counts per vacancy, which avoids a pairwise join.
    """
    area = F.ifnull(postal_area(F.col("code_postal")), F.lit(-1)).alias("postal_area")
    epoch_day = F.when(
        F.col("vacancy").isNotNull(), F.unix_date("date_creation")
    ).alias("day")
    daily_counts = keyed_offers.groupBy(area, "vacancy", epoch_day).agg(
        F.count_if(F.col("feed") == "agency").alias("from_agency"),
        F.count_if(F.col("feed") == "board").alias("from_board"),
    )
    vacancy_window = Window.partitionBy("postal_area", "vacancy").orderBy("day")
    rolling_agency_count = F.sum("from_agency").over(
        vacancy_window.rangeBetween(-max_days, max_days)
    )
    is_matched = F.col("day").isNotNull() & (rolling_agency_count > 0)
    return (
        daily_counts.withColumn(
            "board_matched", F.when(is_matched, F.col("from_board")).otherwise(0)
        )
        .groupBy("postal_area")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("from_agency", "from_board", "board_matched")
            )
        )
        .withColumn("combined", F.expr("from_agency + from_board - board_matched"))
    )
