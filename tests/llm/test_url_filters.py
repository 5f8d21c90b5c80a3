"""Test URL filtering against brute-force matching of every URL with every rule. All URLs are synthetic."""

import random

from tests.llm.texts import sort_rows, uses_python_worker, with_conflicting_columns
from tests.support import collect_sorted
from wardcast.llm import url_filters
from wardcast.llm.queries import URL_RULES


def run_url_filter(spark, pages, rules=URL_RULES, **options):
    pages = with_conflicting_columns(
        spark.createDataFrame(list(pages), "page_id bigint, url string")
    )
    rules = spark.createDataFrame(rules, "host string, path string, verdict string")
    return url_filters.classify_urls(pages, rules, **options)


def test_classifies_edge_case_urls(spark):
    long_path = "/en/" + "a/" * 50_000
    cases = {
        "http://WWW.Example.COM/en/1?x=/fr/": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        "https://m.example.com/en/#top": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?a=/en/": ("example.com", "", None, "allow"),
        "x://É.net/es/a\nb://com/": ("É.net", "/es/a\nb://com/", "net/es/", "block"),
        "://net/fr": ("net", "/fr", None, "allow"),
        "a://example.com"
        + long_path: ("example.com", long_path, "example.com/en/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(page_id, url) for url in cases for page_id in (1, 1, None)]
    result_df = run_url_filter(spark, pages)
    assert collect_sorted(result_df) == sort_rows(
        (*page, *cases[page[1]]) for page in pages
    )
    assert not uses_python_worker(result_df)


def test_matches_brute_force_despite_hash_prefix_collisions(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(url_filters, "PREFIX_BYTES", 1)
    rng = random.Random(3)

    def random_url_parts():
        path = "/" + "".join(rng.choices("ab/", k=rng.randrange(5)))
        return ".".join(rng.choices("pqrst", k=rng.randint(1, 3))), path

    rules = [(*random_url_parts(), rng.choice(["allow", "block"])) for _ in range(400)]
    urls = [random_url_parts() for _ in range(600)] + [random_url_parts()] * 300

    def brute_force_classify(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        _, verdict, rule = max(
            ((len(h + p), verdict, h + p) for h, p, verdict in matching_rules),
            default=(0, "block", None),
        )
        return rule, verdict

    pages = [
        (page_id, f"http://{host}{path}") for page_id, (host, path) in enumerate(urls)
    ]
    result_df = run_url_filter(spark, pages, rules, default="block")
    assert collect_sorted(result_df, "page_id", "rule", "verdict") == [
        (page_id, *brute_force_classify(*url)) for page_id, url in enumerate(urls)
    ]


def test_handles_null_rule_fields_and_empty_input(spark):
    rules = [("A.org", None, "block"), (None, "/", "block"), ("b.org", "/", None)]
    pages = [(1, "http://a.org"), (2, "http://b.org/")]
    assert collect_sorted(
        run_url_filter(spark, pages, rules), "page_id", "verdict"
    ) == [(1, "block"), (2, "allow")]
    assert (
        collect_sorted(run_url_filter(spark, pages, []), "rule", "verdict")
        == [(None, "allow")] * 2
    )
    assert run_url_filter(spark, []).count() == 0
