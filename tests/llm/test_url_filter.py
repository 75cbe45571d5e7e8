import random

import pyarrow as pa
from pyspark.sql.functions import lit

from gridtide.llm.queries import URL_RULES
from gridtide.llm.url_filter import UrlRule, filter_urls, fit_url_model, label_by_rules
from tests.llm.corpus import sort_rows, table, words
from tests.support import get_physical_plan

LABELLED_SCHEMA = {"url": pa.string(), "blocked": pa.bool_()}


def urls(spark, url_list):
    return table(spark, [(url,) for url in url_list], {"url": pa.string()})


def test_longest_matching_rule_takes_precedence(spark):
    long_path = "/de/" + "x" * 200_000
    cases = {
        "https://A.Example.ORG/es/1?x=/y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/19#top": (
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "ftp://com/de/a://b": ("com", "/de/a://b", "com/de/", "block"),
        f"http://a.com{long_path}": ("a.com", long_path, "com/de/", "block"),
        "http://tie.net/\n": ("tie.net", "/\n", "net/", "block"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://ÉX.org:80/": ("Éx.org:80", "/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [*URL_RULES, UrlRule("allow", "net", "/"), UrlRule("block", "net", "/")]
    pages_df = urls(spark, [*cases] * 2).withColumns(
        dict.fromkeys(["host", "verdict"], lit(0))
    )
    result_df = filter_urls(
        pages_df, rules, fit_url_model(table(spark, [], LABELLED_SCHEMA))
    )
    actual = result_df.select("url", "host", "path", "rule", "verdict").collect()
    assert sort_rows(actual) == sort_rows(
        [(url, *expected) for url, expected in cases.items()] * 2
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Exchange" not in get_physical_plan(result_df)


def test_model_generalizes_to_unseen_hosts(spark):
    rng = random.Random(0)

    def generate_example(blocked):
        name, page = words(rng, 2)
        host, segment = rng.choice(
            [("casino", "a"), ("b", "pills")] if blocked else [("wiki", "a")]
        )
        return f"https://{name}{host}.example/{segment}/{page}", blocked

    examples = [generate_example(i % 3 == 0) for i in range(400)]
    model = fit_url_model(
        table(spark, [*examples[:200], (None, True), ("x", None)], LABELLED_SCHEMA), 150
    )
    predictions = filter_urls(
        table(spark, examples[200:], LABELLED_SCHEMA), [], model
    ).collect()
    assert all((row.verdict == "block") == row.blocked for row in predictions)


def test_overlong_paths_are_scored_but_excluded_from_training(spark):
    valid_rows = [
        ("http://a.net/wiki", False),
        ("http://a.net/pills?" + "q" * 9000, True),
    ]
    overlong_row = ("http://a.net/" + "x" * 600 + "/pills" * 5000, False)
    model = fit_url_model(table(spark, [*valid_rows, overlong_row], LABELLED_SCHEMA))
    assert (
        model.weights
        == fit_url_model(table(spark, valid_rows, LABELLED_SCHEMA)).weights
    ).all()
    assert (
        filter_urls(table(spark, [overlong_row], LABELLED_SCHEMA), [], model)
        .first()
        .verdict
        == "block"
    )


def test_labels_only_urls_that_match_a_rule(spark):
    pages_df = urls(
        spark, ["http://a.com/de/", "http://a.com/fr/", "http://a.com/en/", None]
    )
    labelled_df = label_by_rules(pages_df, URL_RULES)
    assert dict(labelled_df.collect()) == {
        "http://a.com/de/": True,
        "http://a.com/fr/": False,
    }
    assert (
        filter_urls(urls(spark, []), URL_RULES, fit_url_model(labelled_df)).collect()
        == []
    )
