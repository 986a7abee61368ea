"""Near-duplicate detection for agency offers and employer names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import fingerprint, normalize_text
from jobtide.operators import agency
from jobtide.operators.components import build_group_edges, with_component
from jobtide.operators.skew import with_group_totals
from jobtide.operators.spelling import build_one_edit_edges
from jobtide.session import materialize


def repost_groups(lines: DataFrame) -> DataFrame:
    """Assign each offer to a repost group using connected components.

    Offers are linked if they share an employer, a commune, and either a title or a description.
    """
    offers = materialize(
        agency.deduplicate_offers(
            lines,
            _vacancy_key("intitule").alias("by_title"),
            _vacancy_key("description").alias("by_text"),
        )
    )
    vacancy_keys = offers.unpivot(
        "offer_id", ["by_title", "by_text"], "kind", "vacancy"
    ).dropna()
    edges = build_group_edges(vacancy_keys, ["kind", "vacancy"], "offer_id")
    groups = with_group_totals(
        with_component(offers, "offer_id", edges, "group_id"),
        ["group_id"],
        "offer_id",
        group_size=F.count("*"),
        group_first_seen=F.min("first_seen"),
        group_last_seen=F.max("last_seen"),
    )
    return groups.select(
        "offer_id", "group_id", "group_size", "group_first_seen", "group_last_seen"
    )


def employer_name_groups(lines: DataFrame, min_length: int = 8) -> DataFrame:
    """Map each employer name to its canonical name, the most frequent spelling in its group.

    Names are grouped if they differ only in case and punctuation, or if their normalized forms have
    at least ``min_length`` characters, are one edit apart and appear in the same commune.
    """
    offers = agency.deduplicate_offers(
        lines,
        agency.employer_or_null().alias("entreprise"),
        agency.commune_or_null().alias("commune"),
    )
    # Fall back to the raw name if it has no letters or digits; no normalized name can equal it.
    workplaces = (
        offers.dropna(subset="entreprise")
        .groupBy("entreprise", "commune")
        .agg(F.count("*").alias("offers"), F.min("offer_id").alias("offer_id"))
        .withColumn("letters", normalize_text("entreprise"))
        .withColumn("form", F.ifnull("letters", "entreprise"))
    )
    workplaces = materialize(
        with_group_totals(
            materialize(workplaces), ["form"], "offer_id", form_id=F.min("offer_id")
        )
    )
    fuzzy_candidates = workplaces.filter(
        F.char_length("letters") >= min_length
    ).dropna()
    normalized_names = fuzzy_candidates.select("form", "form_id", "commune").distinct()
    edges = build_one_edit_edges(normalized_names, "form", "form_id", within="commune")
    name_counts = workplaces.groupBy("entreprise", "form_id").agg(
        F.sum("offers").alias("offers")
    )
    groups = with_group_totals(
        with_component(name_counts, "form_id", edges, "group_id"),
        ["group_id"],
        "entreprise",
        main_name=F.min_by("entreprise", F.struct(-F.col("offers"), "entreprise")),
        group_names=F.count("*"),
        group_offers=F.sum("offers"),
    )
    return groups.select("entreprise", "main_name", "group_names", "group_offers")


def _vacancy_key(text_col: str) -> Column:
    """Return a fingerprint of employer, commune and ``text_col``, or null if any is missing."""
    employer = agency.employer_or_null()
    commune = agency.commune_or_null()
    is_complete = employer.isNotNull() & commune.isNotNull() & F.isnotnull(text_col)
    return F.when(is_complete, fingerprint(employer, commune, text_col))
