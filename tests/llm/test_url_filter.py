"""URL filter tests. All hostnames are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm import corpora
from tests.support import collect_multiset, get_sample_folder, table
from tillroll.llm import queries
from tillroll.llm.url_filter import filter_allowed_pages, apply_url_rules

RULE_SCHEMA = "host string, path string, verdict string"


def pages(spark, urls):
    return table(spark, [(url,) for url in urls], "url string")


def brute_force_verdict(url, rules):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if (not domain or f".{host}".endswith(f".{domain}")) and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("block", None))
    return url, host, path, rule, verdict


@pytest.mark.parametrize("shard_bytes", [10**8, 40_000])
def test_verdicts_match_brute_force_with_single_or_multiple_shards(spark, shard_bytes):
    rng = random.Random(1)

    def make_host(labels):
        return ".".join(rng.choices(labels, k=rng.randint(1, 3)))

    def make_path():
        return "".join(rng.choices(["/", "/a", "/ab", "/A"], k=rng.randint(0, 3)))

    verdicts = rng.choices(["allow", "block"], k=80)
    rules = [(make_host(["a", "b"]), make_path(), verdict) for verdict in verdicts] + [
        ("", "/ab/", "allow")
    ]
    suffixes = ["", "?to=http://a/a", "#/a"]
    urls = [
        f"x://{make_host(['a', 'B', 'ab', 'É', ''])}{make_path()}{rng.choice(suffixes)}"
        for _ in range(900)
    ]
    urls += [
        None,
        "",
        "a/a",
        "://",
        "http://a\n/a",
        "http://" + "a." * 9000 + "a" + "/a" * 9000,
    ]
    edge_case_rules = [(None, "/", "allow"), ("a", "/", None), *rules[:5]]
    raw_rules = [
        (domain.upper(), prefix or None, verdict) for domain, prefix, verdict in rules
    ]
    verdicts_df = apply_url_rules(
        pages(spark, urls).withColumn("Verdict", F.lit(1)),
        table(spark, raw_rules + edge_case_rules, RULE_SCHEMA),
        default="block",
        shard_bytes=shard_bytes,
    )
    assert collect_multiset(verdicts_df) == Counter(
        brute_force_verdict(url, rules) for url in urls
    )


def test_ports_and_userinfo_do_not_bypass_filter(spark):
    allowed = ["http://www.example.net/en/1", "http://example.net@example.org/", None]
    blocked = [
        "http://example.net:80/de/",
        "http://me@example.net./",
        "http://badexample.net/en/",
    ]
    pages_df = pages(spark, allowed + blocked).withColumns(
        {"host": F.lit(1), "found": F.lit(2)}
    )
    allowed_df = filter_allowed_pages(
        pages_df, table(spark, queries.URL_RULES, RULE_SCHEMA)
    )
    assert collect_multiset(allowed_df) == {(url, 1, 2): 1 for url in allowed}


def test_handles_empty_pages_and_empty_rules(spark):
    assert apply_url_rules(
        pages(spark, []), table(spark, queries.URL_RULES, RULE_SCHEMA)
    ).isEmpty()
    verdicts_df = apply_url_rules(
        pages(spark, ["x://a/b"]), table(spark, [], RULE_SCHEMA)
    )
    assert collect_multiset(verdicts_df) == {("x://a/b", "a", "/b", None, "allow"): 1}


def test_sample_matches_sql_without_shuffle(spark):
    result_df = queries.url_verdicts(spark, get_sample_folder("sf0.01"))
    assert "Exchange" not in corpora.get_executed_plan(result_df)
    corpora.assert_matches_sql(
        result_df, queries.URL_VERDICTS_SQL, get_sample_folder("sf0.01")
    )
