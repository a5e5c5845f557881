import random
import re
from collections import Counter
from itertools import combinations

import pytest

from faresift.llm import queries, urls
from faresift.llm.urls import RULES_SCHEMA, MiningConfig, classify_urls, mine_rules
from faresift.operators import joins
from faresift.runtime import create_small_dataframe
from faresift.sources.folders import Folder
from tests.llm.corpus import with_conflicting_columns
from tests.tables import read

LABELLED_URL_SCHEMA = "url string, unwanted boolean"


def generate_labelled_urls(count: int, seed: int) -> list[tuple[str, bool]]:
    """Generate URLs with casinos and free downloads labelled unwanted, plus 3% label noise.

    Neither "free" nor "download" is enough to predict the label on its own.
    """
    rng, rows = random.Random(seed), []
    for _ in range(count):
        host = rng.choice(["casino", "free", "free", "news", "shop", "wiki"])
        path = rng.choice(["download", "story", "about"])
        unwanted = host == "casino" or (host, path) == ("free", "download")
        url = f"https://{host}.test/{path}/{rng.randrange(10**6)}"
        rows.append((url, unwanted != (rng.random() < 0.03)))
    return rows


def tokens(url: str) -> list[str]:
    host, path = url.removeprefix("https://").split("/", 1)
    components = (("host", host), ("path", path))
    return sorted(
        {
            f"{kind}:{word}"
            for kind, part in components
            for word in re.findall(r"\w+", part)
        }
    )


def mine_reference_rules(rows: list[tuple[str, bool]], max_tokens: int) -> list[tuple]:
    totals, support = Counter(), Counter()
    for url, unwanted in rows:
        for itemset in (
            itemset
            for n in range(max_tokens)
            for itemset in combinations(tokens(url), n + 1)
        ):
            totals[itemset] += 1
            support[itemset] += unwanted
    candidates = {
        itemset: n / totals[itemset]
        for itemset, n in support.items()
        if n >= 10 and n / totals[itemset] >= 0.8
    }
    return [
        (list(itemset), support[itemset], confidence)
        for itemset, confidence in candidates.items()
        if not any(
            set(other) < set(itemset) and candidates[other] >= confidence
            for other in candidates
        )
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_rules_match_brute_force_and_classify_held_out_urls(
    spark, monkeypatch, as_if_large, broadcast_rows
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(urls, "BROADCAST_RULES", broadcast_rows)
    rows = generate_labelled_urls(900, 0)
    expected = mine_reference_rules(rows, 4)
    labelled = create_small_dataframe(
        spark, [*rows, (None, True), (rows[0][0], None)], LABELLED_URL_SCHEMA
    )
    rules = mine_rules(with_conflicting_columns(labelled))
    assert sorted(rules.select("tokens", "support", "confidence").collect()) == sorted(
        expected
    )
    classified = classify_urls(
        create_small_dataframe(
            spark, generate_labelled_urls(300, 1), LABELLED_URL_SCHEMA
        ),
        rules,
    ).toPandas()
    assert ((classified.verdict == "block") == classified.unwanted).mean() > 0.94


def test_mining_finds_all_rules_in_long_urls(spark):
    rng, rows = random.Random(0), []
    for _ in range(400):
        path = rng.sample("abcdefghijkl", rng.choice((1, 2, 6, 10)))
        host = rng.choice(("casino", "news", "shop", "wiki"))
        unwanted = host == "casino" or {"a", "b", "c"} <= set(path)
        rows.append(
            (f"https://{host}/{'/'.join(path)}", unwanted != (rng.random() < 0.05))
        )
    expected = sorted(mine_reference_rules(rows, 3))
    assert ["path:a", "path:b", "path:c"] in [rule for rule, *_ in expected]
    rules = mine_rules(
        create_small_dataframe(spark, rows, LABELLED_URL_SCHEMA),
        MiningConfig(max_tokens=3),
    )
    assert sorted(rules.select("tokens", "support", "confidence").collect()) == expected


def test_duplicated_long_url_yields_only_single_token_rules(spark):
    url = "https://x.test/" + "/".join(map(str, range(300)))
    rules = mine_rules(
        create_small_dataframe(spark, [(url, True)] * 50, LABELLED_URL_SCHEMA)
    )
    assert sorted(row.tokens for row in rules.collect()) == [
        [token] for token in tokens(url)
    ]


def test_site_rules_on_edge_case_urls(spark):
    expected = {
        "HTTP://A.Example.ORG/es/X?q=/": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        "x://example.org/en/12#/es/": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "http://casino.org/\n": ("casino.org", "/\n", "org/", "allow"),
        "http://casino.org?/": ("casino.org", "", None, "block"),
        "http://\u00c9.com:80/de/": ("\u00c9.com:80", "/de/", None, "allow"),
        "a?b://com/de/://c": ("com", "/de/://c", "com/de/", "block"),
        "://" + "a" * 100_000: ("a" * 100_000, "", None, "allow"),
        **dict.fromkeys(["casino.com/de/", "", None], ("", "", None, "allow")),
    }
    pages = with_conflicting_columns(
        create_small_dataframe(spark, zip([*expected] * 2), "url string")
    )
    mined_rules = create_small_dataframe(
        spark, [(["host:casino"], "host:casino", 10, 1.0)], RULES_SCHEMA
    )
    classified = classify_urls(pages, mined_rules, queries.SITE_RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified
    } == expected
    assert [row.best for row in classified] == ["theirs"] * 2 * len(expected)


def test_sample_pages_follow_site_rules(spark, medium):
    classified = (
        queries.url_verdicts(spark, medium).toPandas().merge(read(medium, "pages"))
    )
    blocked = classified.url.str.contains(r"example\.org/(?:es/|en/1)|\.com/de/")
    assert len(classified) == 250
    assert ((classified.verdict == "block") == blocked)[classified.rule.notna()].all()
    assert (
        classified.rule.notna()
        == classified.url.str.contains(r"\.org/|\.com/(?:de|fr)/")
    ).all()


def test_blocks_hosts_with_spam_associated_tokens(spark, tmp_path):
    hosts = ["lucky-casino"] * 30 + ["lucky-star"] + ["news"] * 60
    pages = [
        (page_id, f"http://{host}.test/{page_id}") for page_id, host in enumerate(hosts)
    ]
    labels = [(doc_id, 1, 0) for doc_id in range(31, 80)]
    tables = {
        "pages.parquet": create_small_dataframe(
            spark, pages, "page_id bigint, url string"
        ),
        "labels.parquet": create_small_dataframe(
            spark, labels, "doc_id bigint, quality int, toxic int"
        ),
    }
    Folder(spark, tmp_path).fill(tables)
    verdicts = [
        row.verdict for row in sorted(queries.url_verdicts(spark, tmp_path).collect())
    ]
    assert verdicts == ["block"] * 31 + ["allow"] * 60


def test_empty_tables(spark):
    empty_df = create_small_dataframe(spark, [], LABELLED_URL_SCHEMA)
    assert classify_urls(empty_df, mine_rules(empty_df)).collect() == []
