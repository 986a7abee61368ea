"""Tests for URL rules and their propagation to aliases. All pages and URLs are synthetic."""

import re
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from jobtide.llm import queries, urls
from jobtide.llm.url_filter import classify_pages, build_rule_table
from tests.comparing import assert_same_rows
from tests.llm.corpus import table, collect_tuples

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def make_canonical_html(href: str) -> str:
    return f'<head><link rel="canonical" href="{href}"></head>'


def apply_column_function(spark, function, values: list) -> list:
    df = spark.createDataFrame([(value,) for value in values], "value string").coalesce(
        1
    )
    return [result for (result,) in collect_tuples(df.select(function(F.col("value"))))]


def test_longest_matching_rule_takes_precedence(spark, capsys):
    cases = [
        (
            "https://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/x", "example.net", "/EN/x", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://other.net?to=http://example.com/de/", "other.net", "", None, "allow"),
        (
            "http://É.example.com/de/#/x",
            "É.example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("http://example.com/deutsch", "example.com", "/deutsch", None, "allow"),
        ("http://magnet/", "magnet", "/", None, "allow"),
        ("http://tie.test/x", "tie.test", "/x", "tie.test/", "allow"),
        ("example.net/x", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    edge_case_rules = [
        ("block", "tie.test", "/"),
        ("allow", "TIE.test", "/"),
        ("?", "magnet", "/"),
        ("block", None, ""),
    ]
    pages_df = table(spark, PAGE_SCHEMA, [(None, url, None) for url, *_ in cases])
    classified_df = classify_pages(
        pages_df, build_rule_table(spark, [*queries.URL_RULES, *edge_case_rules])
    )
    assert Counter(
        collect_tuples(classified_df, "host", "path", "rule", "verdict")
    ) == Counter(case[1:] for case in cases)
    classified_df.explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(spark):
    pages = [
        (
            1,
            "http://mirror.test/a",
            "<p>text</p>" * 100_000 + make_canonical_html("http://uncrawled.net/a"),
        ),
        (
            2,
            "http://old.test/a",
            '<meta http-equiv="refresh" content="0; url=//mirror.test/a">',
        ),
        (3, "https://www.old.test:443/a/?utm_source=x#top", None),
        (4, "http://example.org/fr/a", make_canonical_html("http://mirror.test/a")),
        (5, "http://hop.test/0", ""),
        (6, "http://example.com/de/a", make_canonical_html("http://target.test/a")),
        (7, "http://target.test/a", make_canonical_html("/a")),
        (8, "http://old.test/a?page=2", make_canonical_html("http://example.net/en/a")),
        (9, "http://circle.test/1", make_canonical_html("2")),
        (10, "http://circle.test/2", make_canonical_html("1")),
        (11, None, make_canonical_html("http://uncrawled.net/a")),
        *(
            (100 + i, f"http://copy.test/{i}", make_canonical_html("//old.test/a"))
            for i in range(300)
        ),
    ]
    hops = [
        (f"http://hop.test/{hop}", f"http://hop.test/{hop + 1}") for hop in range(5)
    ]
    redirects_df = spark.createDataFrame(
        [*hops, (hops[-1][1], "http://example.com/de/b"), (None, "x")]
    )
    classified_df = classify_pages(
        table(spark, PAGE_SCHEMA, pages),
        build_rule_table(spark, queries.URL_RULES),
        redirects_df,
    )
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(classified_df, "page_id", "verdict", "blocked_by")
    }
    assert actual == (
        dict.fromkeys([1, 2, 3, *range(100, 400)], ("block", "net/"))
        | dict.fromkeys([5, 6, 7], ("block", "example.com/de/"))
        | dict.fromkeys([4, 8, 9, 10, 11], ("allow", None))
    )


def test_extracts_canonical_and_refresh_targets_from_html_variants(spark):
    cases = {
        "<LINK HREF='/a?x=1&amp;y=2' REL='Canonical'/>": ["/a?x=1&y=2"],
        "<link rel=canonical href=/b>": ["/b"],
        '<link\nrel = "alternate canonical" data-href="no" href=" /c ">': ["/c"],
        """<meta content="5;URL='/d'" http-equiv=Refresh>""": ["/d"],
        '<meta http-equiv="refresh" content="30">': [],
        '<link rel="stylesheet" href="canonical.css"><link rel="canonicals" href="/e">': [],
        f"<!-- {make_canonical_html('/f')} --><script>'{make_canonical_html('/g')}'</script>{make_canonical_html('/h')}": [
            "/h"
        ],
        None: [],
    }
    assert apply_column_function(
        spark, urls.extract_declared_targets, list(cases)
    ) == list(cases.values())


def test_resolves_references_against_base_url(spark):
    cases = {
        "http://b.test/x": "http://b.test/x",
        "//b.test/x": "https://b.test/x",
        "/x?y#z": "https://a.test/x?y#z",
        "./x/": "https://a.test/one/two/x/",
        "../../../x": "https://a.test/x",
        "?y": "https://a.test/one/two/page?y",
        "#z": "https://a.test/one/two/page?q",
    }
    base_url = F.lit("https://a.test/one/two/page?q")
    resolved = apply_column_function(
        spark, lambda value: urls.resolve_url(value, base_url), list(cases)
    )
    assert resolved == list(cases.values())


def test_empty_pages_and_rules(spark):
    assert (
        collect_tuples(
            classify_pages(table(spark, PAGE_SCHEMA, []), build_rule_table(spark, []))
        )
        == []
    )


def test_sample_page_verdicts_match_reference_sql(spark, archives):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS FROM '{archives['realistic']}/pages.parquet'"
        )
        expected = connection.sql(queries.URL_RULES_SQL).to_arrow_table()
    classified_df = queries.url_verdicts(spark, archives["realistic"])
    assert_same_rows(classified_df.select(expected.column_names).toArrow(), expected)
