from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallywick.llm.jobs import URL_RULES
from tallywick.llm.url_filter import Rule, classify_urls
from tests.comparison import row_multiset, physical_plan
from tests.llm.corpora import with_conflicting_columns


def run_url_filter(spark, rows, rules=()):
    pages_df = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    return classify_urls(with_conflicting_columns(pages_df), F.col("bad"), rules)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    deep_path = "/a" * 20_000
    # All URLs are synthetic test data.
    cases = {
        "http://A.Example.NET/en/X?q=/": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net#/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://kinet/": ("kinet", "/", None, "allow"),
        "://example.com/de/\n://org": (
            "example.com",
            "/de/\n://org",
            "example.com/de/",
            "block",
        ),
        "ftp://É.org/fr/": ("É.org", "/fr/", "org/fr/", "allow"),
        f"http://org{deep_path}": ("org", deep_path, None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = run_url_filter(
        spark, [(None, url, None) for url in cases] * 2, URL_RULES
    )
    assert row_multiset(
        classified_df.select("host", "path", "rule", "verdict")
    ) == Counter([*cases.values()] * 2)
    assert "Python" not in physical_plan(classified_df)


@pytest.mark.usefixtures("either_scale")
def test_aggregates_labels_across_similar_paths_to_block_template(spark):
    rows = []
    for language in ("en", "de", "fr"):
        for n in range(8):
            rows.append(
                (f"http://news.example/{language}/print/{n}", True if n < 3 else None)
            )
            rows.append((f"http://news.example/{language}/story/{n}", False))
            rows.append((f"http://other.example/{language}/print/{n}", None))
    rows += [(f"http://shop.example/tag/{name}", True) for name in "abcdefgh"]
    rows += [("http://tiny.example/1", True)]
    rules = [Rule("allow", "shop.example", "/tag/a")]
    classified_df = run_url_filter(
        spark, [(n, *row) for n, row in enumerate(rows)], rules
    )
    assert row_multiset(
        classified_df.where("verdict = 'block'").select("host", "template")
    ) == {
        ("news.example", "/??/print/#"): 24,
        ("shop.example", "/tag/?"): 7,
    }
    global_bad_rate = 18 / 42
    single_label_row = classified_df.where("host = 'tiny.example'").first()
    assert single_label_row.purity == pytest.approx((1 + 2 * global_bad_rate) / 3)


def test_distinguishes_templates_at_any_path_depth(spark):
    path_prefixes = {"deep.example": "/a/b/c/d/e", "deeper.example": "/x" * 500}
    # All URLs are synthetic test data.
    rows = [
        (None, f"http://{host}{prefix}/{slug}/{kind}", kind == "print")
        for host, prefix in path_prefixes.items()
        for slug in "ghijklmn"
        for kind in ("print", "story")
    ]
    rows.append((None, f"http://lone.example{'/x' * 9}", None))
    assert row_multiset(
        run_url_filter(spark, rows).select("host", "template", "verdict")
    ) == {
        (host, f"{prefix}/?/{kind}", verdict): 8
        for host, prefix in path_prefixes.items()
        for kind, verdict in (("print", "block"), ("story", "allow"))
    } | {
        ("lone.example", "/?" * 9, "allow"): 1
    }


def test_handles_empty_input(spark):
    assert run_url_filter(spark, []).isEmpty()
