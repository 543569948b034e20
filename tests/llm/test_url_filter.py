"""Tests for URL rules, lexical features and boosted trees. All URLs and labels are synthetic."""

import random

import pytest

from tests.llm.samples import (
    assert_extra_columns_unchanged,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_built_ins_only, collect_tuples
from tillwise.llm.url_filter import (
    Rule,
    SuffixStatistics,
    lexical_features,
    train_url_model,
    with_host_and_path,
)
from tillwise.session import create_small_dataframe

LABELLED_SCHEMA = "url string, blocked boolean"


def make_urls_df(spark, urls):
    return create_small_dataframe(spark, [(url,) for url in urls], "url string")


def example(seed):
    """Generate a labelled URL, blocking .invalid and numeric hosts with 3+ query parameters."""
    rng = random.Random(seed)
    is_numeric = rng.random() < 0.4
    num_params = rng.randrange(6)
    domain = str(rng.getrandbits(30)) if is_numeric else random_text(seed, 1)
    suffix = rng.choice(["example", "example", "invalid", "test"])
    query = "&".join(f"{key}=x" for key in random_text(-seed, num_params).split())
    path = random_text(seed + 1, rng.randrange(4)).replace(" ", "/")
    blocked = suffix == "invalid" or (is_numeric and num_params > 2)
    return f"https://{domain}.{suffix}/{path}?{query}", blocked


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(example, range(1_500)), (None, False), ("http://a.test/", None)]
    with assert_built_ins_only(spark):
        return train_url_model(
            with_conflicting_columns(
                create_small_dataframe(spark, rows, LABELLED_SCHEMA), "host"
            ),
            trees=5,
        )


@pytest.fixture(scope="module")
def untrained(spark):
    return train_url_model(create_small_dataframe(spark, [], LABELLED_SCHEMA))


def test_parses_host_and_path(spark):
    cases = {
        "HTTP://WWW.Éa.COM:80/En/x?q=/y#z": ("www.Éa.com:80", "/En/x"),
        "a://b?c://d/e": ("b", ""),
        "x?y://h\n/p\n#f": ("h\n", "/p\n"),
        ":///only": ("", "/only"),
        "example.com/en/": ("", ""),
        None: ("", ""),
    }
    assert collect_tuples(
        with_host_and_path(make_urls_df(spark, cases)), "host", "path"
    ) == list(cases.values())


def test_lexical_features_match_hand_computed_values(spark):
    suffix_stats = SuffixStatistics({"test": (20, 20), "example": (60, 0)})
    parsed_df = with_host_and_path(
        make_urls_df(spark, ["http://a-1.test/b/c.html?x=1&y=2#z", "aabc", None])
    )
    full, short, missing = (
        row[0] for row in parsed_df.select(lexical_features(suffix_stats)).collect()
    )
    assert (full.length, full.path_depth, full.parameters, full.extension_length) == (
        34,
        2,
        2,
        4,
    )
    assert (full.digit_ratio, full.host_hyphens, full.suffix_block_rate) == (9, 1, 159)
    assert (short.entropy, short.suffix_block_rate) == (30, 64)
    assert missing.length == missing.entropy == missing.digit_ratio == 0


def test_longest_matching_rule_takes_precedence(spark, untrained):
    rules = [
        Rule("allow", "test"),
        Rule("block", "shop.test", "/en/"),
        Rule("allow", "www.shop.test", "/en/"),
        Rule("allow", "tie.test"),
        Rule("block", "tie.test"),
    ]
    cases = {
        "http://m.SHOP.test/en/1": ("shop.test/en/", "block"),
        "http://a.www.shop.test/en/": ("www.shop.test/en/", "allow"),
        "http://workshop.test/en/": ("test/", "allow"),
        "http://shop.test/EN/": ("test/", "allow"),
        "http://tie.test/": ("tie.test/", "block"),
        "http://shop.test": (None, "allow"),
    }
    classified_df = untrained.judge(make_urls_df(spark, cases), rules)
    assert collect_tuples(classified_df, "rule", "verdict") == list(cases.values())


def test_trees_learn_feature_interaction_and_rules_override_predictions(spark, model):
    held_out_df = create_small_dataframe(
        spark, list(map(example, range(5_000, 5_600))), LABELLED_SCHEMA
    )
    with assert_built_ins_only(spark):
        assert (
            model.judge(held_out_df).filter("blocked = (verdict = 'block')").count()
            >= 590
        )
    allowed_df = model.judge(
        held_out_df.filter("url LIKE '%.invalid/%'"), [Rule("allow", "invalid")]
    )
    assert collect_tuples(
        allowed_df.selectExpr("p_block > 0.5", "verdict").distinct()
    ) == [(True, "allow")]


def test_handles_edge_case_rows_long_urls_and_conflicting_columns(spark, model):
    long_url = "http://" + "é.a" * 200_000 + "/b" * 200_000
    urls = [None, None, "", "://", "http://it's.\\'/", long_url]
    classified = model.judge(
        with_conflicting_columns(make_urls_df(spark, urls), "host", "rule", "p_block")
    ).collect()
    assert len(classified) == len(urls) and all(
        0 < row.p_block < 1 for row in classified
    )
    assert_extra_columns_unchanged(classified)
    assert model.judge(make_urls_df(spark, [])).count() == 0
