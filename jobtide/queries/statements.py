"""Reference implementations of the queries in plain DuckDB SQL over the archive tables.

The statements are in ``sql/``. They favour obvious correctness over speed, and the tests check the
Spark results against them. A ``-- uses: a, b`` line declares a statement's dependencies.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)

# Statements derived by replacing one input: (base statement, original input, replacement input).
_VARIANTS = {
    "agency_daily_run": ("agency_load", "agency_lines", "agency_extract"),
    "agency_top_communes_keywords": (
        "agency_top_communes",
        "agency_lines",
        "data_engineer_lines",
    ),
    "agency_load_on_time": ("agency_load", "agency_offers", "agency_lines_on_time"),
    "board_load_on_time": ("board_load", "board_offers", "board_lines_on_time"),
    "board_daily_run": ("board_load", "board_lines", "board_extract"),
    "dimensions_csv_export": ("dimensions_build", "list_entries", "newest_entries"),
}


def build_statement(name: str, **overrides: str) -> str:
    """Build a standalone query with dependencies as CTEs. ``overrides`` replaces SQL by name."""
    ctes = dict(overrides)

    def add_cte(cte_name: str) -> None:
        if cte_name in ctes:
            return
        if cte_name in _VARIANTS:
            base, original_input, replacement_input = _VARIANTS[cte_name]
            ctes[cte_name] = build_statement(
                base, **{original_input: build_statement(replacement_input)}
            )
            return
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependencies in _USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
