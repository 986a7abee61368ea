"""Tests for models on held-out offers, and for themes and basins on known synthetic clusters."""

import math
from random import Random

import pandas as pd
import pytest

from jobtide.analytics.basins import recruiting_basins
from jobtide.models import themes
from jobtide.queries.inputs import Archive
from jobtide.queries.statements import build_statement
from tests.comparing import run_sql
from tests.rows import make_agency_line, create_df, table, values


def labels(
    archive: str, query_name: str, label_expr: str
) -> tuple[pd.Series, pd.Series]:
    """Return the labels of the training offers and of the scored offers, indexed by offer ID."""
    sql = f"SELECT offer_id, {label_expr} AS label FROM ({build_statement(query_name)}) ORDER BY offer_id"
    all_labels = run_sql(archive, sql).to_pandas().set_index("offer_id")["label"]
    is_train = all_labels.notna() & (all_labels.index % 5 != 0)
    return all_labels[is_train], all_labels[~is_train]


def to_pandas_by_offer(df) -> pd.DataFrame:
    pandas_df = df.toArrow().to_pandas().set_index("offer_id").sort_index()
    return pandas_df.rename(columns=lambda name: name.partition("_")[0])


def test_themes_align_with_occupation_families(spark, archives):
    archive = Archive(spark, archives["realistic"])
    result = themes.offer_themes(archive.agency_lines, archive.board_lines).where(
        "feed = 'agency'"
    )
    families = pd.concat(
        labels(archive.folder, "agency_distinct_offers", "left(rome_code, 1)")
    )
    contingency = pd.crosstab(to_pandas_by_offer(result)["theme"], families)
    assert len(contingency) <= 30
    assert contingency.max(axis=1).sum() / contingency.to_numpy().sum() >= 0.85


def test_basins_cluster_by_local_not_national_employers(spark):
    rng = Random(1)
    true_basins = [
        [f"{prefix}{i}" for i in range(5)] for prefix in ("0100", "0110", "0200")
    ]
    codes = [code for basin in true_basins for code in basin]
    postings = [
        *(
            (f"Local {basin[0]} {i}", code)
            for basin in true_basins
            for i in range(30)
            for code in rng.sample(basin, 3)
        ),
        *((f"National {i}", code) for i in range(3) for code in codes),
        *(("NoName", code) for code in [*codes, "01999", "00000", "unlisted"]),
    ]
    lines = (
        make_agency_line(entreprise=name, lieu_travail=code) for name, code in postings
    )
    extra_codes = ["01999", "00000", "03001", "03002"]
    commune_rows = [
        (code, int(code), f"Ville {code}", code[:2]) for code in [*codes, *extra_codes]
    ]
    commune_rows.append(("01998", 999, "Sans département", None))
    communes = create_df(
        spark, "code_commune code_postal libelle code_departement", commune_rows
    )
    result = recruiting_basins(
        table(spark, "agency_offers", *lines), communes
    ).toPandas()
    basins = result.groupby("basin_id")["code_commune"].agg(sorted)
    assert sorted(basins) == [
        true_basins[0] + ["01998"],
        true_basins[1] + ["01999"],
        true_basins[2],
        ["03001", "03002"],
    ]
    assert result["placed_by"].value_counts().to_dict() == {
        "employers": 15,
        "postcode": 2,
        "department": 2,
    }
