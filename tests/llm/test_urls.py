import random
import re
from collections import defaultdict
from itertools import chain, combinations

import pytest

from fleetring.llm.plans import URL_LIST_RULES
from fleetring.llm.urls import RULE_SCHEMA, filter_urls, mine_block_rules
from fleetring.sources.tables import create_empty_table

# All URLs and labels are synthetic test data.
LABELLED_URLS_SCHEMA = "url string, unwanted boolean"
URL_LIST_CASES = [
    (
        "https://WWW.Example.ORG/es/1?x=/y#z",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("a://com/de/b://org/", "com", "/de/b://org/", "com/de/", "block"),
    ("://É.com:80/de/\n", "É.com:80", "/de/\n", None, "allow"),
    (
        "http://a.com/fr/" + "x/" * 50_000,
        "a.com",
        "/fr/" + "x/" * 50_000,
        "com/fr/",
        "allow",
    ),
    ("example.com/de/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def generate_labelled_url(rng):
    host = rng.choice(["news", "shop", "casino", "wiki"])
    folder = rng.choice(["free", "help", "info"])
    url = f"https://{host}.example.net/{folder}/{rng.randrange(10**9)}"
    return url, host == "casino" or (host, folder) == ("shop", "free")


def tokens(url):
    parts = zip(("host", "path"), re.search("://([^/]*)(.*)", url).groups())
    return sorted(
        {f"{name}:{word}" for name, part in parts for word in re.findall(r"\w+", part)}
    )


def test_longest_matching_list_rule_takes_precedence(spark, table):
    urls_df = table([case[:1] for case in URL_LIST_CASES], "url string")
    verdict_rows = filter_urls(
        urls_df, create_empty_table(spark, RULE_SCHEMA), URL_LIST_RULES
    ).collect()
    assert sorted((row[:5] for row in verdict_rows), key=repr) == sorted(
        URL_LIST_CASES, key=repr
    )


def test_mined_rules_match_brute_force_and_classify_unseen_urls(table):
    rng = random.Random(3)
    train_rows = [
        (url, unwanted != (rng.random() < 0.03))
        for url, unwanted in (generate_labelled_url(rng) for _ in range(600))
    ]
    rules_df = mine_block_rules(
        table(
            train_rows + train_rows[:50] + [(None, True), ("http://a.b/", None)],
            LABELLED_URLS_SCHEMA,
        )
    )

    labels_by_itemset = {}
    for url, unwanted in train_rows:
        for itemset in (
            itemset
            for size in range(1, 6)
            for itemset in combinations(tokens(url), size)
        ):
            labels_by_itemset.setdefault(itemset, []).append(unwanted)
    strong_rules = {
        rule: sum(labels) / len(labels)
        for rule, labels in labels_by_itemset.items()
        if sum(labels) >= max(12, 0.8 * len(labels))
    }
    minimal_rules = {
        rule: strong_rules[rule]
        for rule in strong_rules
        if not strong_rules.keys() & set(combinations(rule, len(rule) - 1))
    }
    assert {
        tuple(row.tokens): row.confidence for row in rules_df.collect()
    } == pytest.approx(minimal_rules)
    assert minimal_rules.keys() == {("host:casino",), ("host:shop", "path:free")}

    test_rows = [generate_labelled_url(rng) for _ in range(200)] + [
        ("http://casino.org/", False)
    ]
    for row in filter_urls(
        table(test_rows, LABELLED_URLS_SCHEMA), rules_df, URL_LIST_RULES
    ).collect():
        assert row.verdict == ("block" if row.unwanted else "allow")


def test_mines_long_urls_with_many_common_tokens_in_bounded_time(table):
    shared_path = "/".join(f"part{i}" for i in range(300))
    train_rows = [(f"http://spam.test/{shared_path}/{i}", True) for i in range(20)] + [
        ("http://fine.example/", False)
    ]
    rules = mine_block_rules(table(train_rows, LABELLED_URLS_SCHEMA)).collect()
    assert rules and all(len(row.tokens) == 1 and row.confidence == 1 for row in rules)


def test_empty_training_set_produces_no_rules(table):
    assert mine_block_rules(table([], LABELLED_URLS_SCHEMA)).collect() == []


def mine_rules_brute_force(labelled_paths, min_count, max_tokens):
    inverted_index = defaultdict(set)
    for i, (path, _) in enumerate(labelled_paths):
        for word in path:
            inverted_index[f"path:{word}"].add(i)
    rules = {}
    for itemset in chain.from_iterable(
        combinations(sorted(inverted_index), size + 1) for size in range(max_tokens)
    ):
        labels = [
            labelled_paths[i][1]
            for i in set.intersection(*map(inverted_index.get, itemset))
        ]
        if sum(labels) >= min_count and sum(labels) / len(labels) >= 0.8:
            if not any(set(rule) < set(itemset) for rule in rules):
                rules[itemset] = sum(labels) / len(labels)
    return rules


def test_mined_rules_match_brute_force_for_long_urls(table):
    rng = random.Random(21)
    words = [f"w{i:02}" for i in range(30)]
    paths = [rng.sample(words, rng.randint(4, 22)) for _ in range(400)]
    ground_truth_rules = [{"w00"}, {"w05", "w29"}, {"w01", "w14", "w27"}]
    labelled_paths = [
        (path, any(rule <= set(path) for rule in ground_truth_rules)) for path in paths
    ]
    rows = [
        ("file:///" + "/".join(path), unwanted) for path, unwanted in labelled_paths
    ]
    mined_rules = mine_block_rules(
        table(rows, LABELLED_URLS_SCHEMA), min_count=12
    ).collect()
    expected = mine_rules_brute_force(labelled_paths, min_count=12, max_tokens=3)
    assert {len(itemset) for itemset in expected} == {1, 2, 3}
    assert (
        len(mined_rules) == len(expected)
        and {tuple(rule.tokens): rule.confidence for rule in mined_rules} == expected
    )


def test_finds_rule_when_all_urls_share_long_path_prefix(table):
    shared_path = "/".join(f"step{i}" for i in range(2000))
    rows = [
        (f"https://example.org/{shared_path}/a{i % 2}/b{i % 3}/{i}", i % 6 == 0)
        for i in range(90)
    ]
    mined_rules = mine_block_rules(table(rows, LABELLED_URLS_SCHEMA)).collect()
    assert [rule.tokens for rule in mined_rules] == [["path:a0", "path:b0"]]
