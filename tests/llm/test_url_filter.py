import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import count

from tests.comparing import assert_same_rows, create_dataframe, collect_rows
from tests.llm.corpora import random_text
from tillstar.llm.queries import URL_RULES, url_verdicts
from tillstar.llm.url_filter import UrlClassifier, classify_urls

BLOCK_ALL = UrlClassifier(None, 1.0)


def generate_labelled_urls(seeds: range) -> list[tuple[str, bool]]:
    """Generate synthetic (url, blocked) pairs. One in five is blocked and has a spam keyword in its host or path."""
    templates = [
        "{}casino.test/{}",
        "{}.test/{}",
        "www.{}.test/news/{}",
        "{}library.test/{}",
        "blog.{}.test/{}.html",
    ]
    templates += ["{}.test/buy-pills/{}", *templates[1:]]
    return [
        (
            "https://" + templates[seed % 10].format(*random_text(seed, 2).split()),
            seed % 5 == 0,
        )
        for seed in seeds
    ]


def run_url_filter(
    spark, urls: list, classifier: UrlClassifier, rules=None
) -> list[tuple]:
    pages_df = create_dataframe(spark, [(url,) for url in urls], "url string")
    return collect_rows(classify_urls(pages_df, classifier, rules).drop("block_score"))


def test_classifier_generalizes_to_unseen_hosts(spark):
    training_df = create_dataframe(
        spark,
        [*generate_labelled_urls(range(200)), (None, True), ("x", None)],
        "url string, blocked boolean",
    )
    holdout = generate_labelled_urls(range(1000, 1500))
    pages_df = create_dataframe(
        spark,
        [(page_id, url) for page_id, (url, _) in enumerate(holdout)],
        "page_id long, url string",
    )
    verdicts = collect_rows(
        url_verdicts(pages_df, training_df).select("page_id", "verdict", "block_score")
    )
    assert (
        sum(
            (verdict == "block") == holdout[page_id][1]
            for page_id, verdict, _ in verdicts
        )
        >= 495
    )
    assert all(0 <= score <= 1 for *_, score in verdicts)


def test_scoring_works_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), count("*")).collect()
    classifier = UrlClassifier.train(
        create_dataframe(
            spark, generate_labelled_urls(range(50)), "url string, blocked boolean"
        )
    )
    assert (
        run_url_filter(spark, ["https://newcasino.test/"], classifier)[0][4] == "block"
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://Example.ORG/es/1?x=/y",
            "example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://a.b.example.org/en/123#top",
            "a.b.example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("ftp://com/fr/a://b", "com", "/fr/a://b", "com/fr/", "allow"),
        ("http://example.org?next=/es/", "example.org", "", None, "block"),
        ("http://ÉCOLE.org:80/", "École.org:80", "/", None, "block"),
    ]
    assert_same_rows(
        run_url_filter(spark, [row[0] for row in expected], BLOCK_ALL, URL_RULES),
        expected,
    )


def test_block_rule_takes_precedence_on_equal_length(spark):
    rules = {"a.test/": "allow", "test/ab": "block"}
    assert run_url_filter(
        spark, ["http://a.test/abc"], UrlClassifier(None, 0.0), rules
    )[0][3:] == ("test/ab", "block")


def test_scores_null_malformed_and_long_urls(spark):
    classifier = UrlClassifier.train(
        create_dataframe(
            spark, generate_labelled_urls(range(50)), "url string, blocked boolean"
        ),
        30,
    )
    long_url = "http://a.test/" + "😀/\n" * 50_000
    results = run_url_filter(
        spark,
        [None, None, "", "example.org/es/", "://", long_url],
        classifier,
        URL_RULES,
    )
    assert [row[1:4] for row in results[:5]] == [("", "", None)] * 5 and len(
        {row[4] for row in results[:5]}
    ) == 1
    assert results[5][2] == long_url.removeprefix("http://a.test")


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([False], "allow"), ([True, True], "block")]
)
def test_empty_or_single_class_training_set_gives_constant_verdict(
    spark, labels, verdict
):
    training_df = create_dataframe(
        spark,
        [("http://a.test/", label) for label in labels],
        "url string, blocked boolean",
    )
    assert (
        run_url_filter(spark, ["http://b.test/"], UrlClassifier.train(training_df))[0][
            4
        ]
        == verdict
    )


def test_rejects_malformed_rule(spark):
    with pytest.raises(ValueError, match="no-slash"):
        run_url_filter(spark, [], BLOCK_ALL, {"no-slash": "allow"})
