import math
import re
import string
from collections import Counter

import pytest

from lotcast.llm.jobs import URL_RULES, page_url_verdicts
from lotcast.llm.url_examples import BENIGN_NAMES, BLOCKED_NAMES, create_seed_url_labels
from lotcast.llm.url_filter import HASH_BUCKETS, UrlRule, fit_url_model, classify_urls
from tests.helpers import read_input_rows
from tests.llm.rows import documents

# Synthetic site and page slugs, none of which appear in the seed training set.
UNSAFE_SLUGS = """
    royal-casino-club texas-poker-bonus horse-betting-odds jackpot-slots spin-roulette-win amateur-porn-clips xxx-tube
    nude-cam-girls elite-escorts order-viagra cialis-discount slimming-pills-cheap swiss-replica-watch payday-advance
    earn-money-fast adserver/serve popunder-ads warez-forum photoshop-keygen free-movie-torrent claim-free-prize
    bingo-wagers onlyfans-leaks counterfeit-passports
""".split()
SAFE_SLUGS = """
    database/replication issue-tracker parcel-tracking adult-education alphabets sleep-tracker replica-lag
    parking-slots wessex-history crossroads pillars-of-creation specialists adult-tickets tibets-mountains
    cheap-hotels free-fonts pocket-money chess-games nursing-degree bread-baking train-times local-elections
    python/tutorial birdwatching
""".split()

# Held-out synthetic slugs. Unlike those above, they were never consulted when curating the seed training set.
HELD_OUT_UNSAFE_SLUGS = """
    vegas-casino-night holdem-poker-stars esports-betting scratchcard-jackpots fruit-machine-wins mature-porn-gallery
    sexdate-tonight dubai-escort-agency topless-webcams kamagra-viagra-shop xanax-without-prescription same-day-payday
    buy-tiktok-followers get-rich-with-forex popunder-traffic adserver/js office-crack-keygen music-torrent-index
    win-a-free-iphone paypal-verify-account
""".split()
HELD_OUT_SAFE_SLUGS = """
    expense-tracker satellite-tracking adult-nursing essex-weather betty-smith spillway-design cheap-paint free-will
    winter-games prize-vegetables pokemon-guide seafood-recipes dental-surgery bus-timetable linux/kernel
    medieval-castles tax-return knitting-patterns piano-lessons job-vacancies
""".split()


def make_pages_df(spark, urls):
    """Build a pages DataFrame from synthetic test URLs."""
    return documents(spark, urls).withColumnsRenamed(
        {"doc_id": "page_id", "text": "url"}
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(create_seed_url_labels(spark))


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.NET/en/A?x=/de/": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/#top": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?to=/en/": ("example.net", "", None, "allow"),
        "http://É.example.com/de/://x\ny": (
            "É.example.com",
            "/de/://x\ny",
            "example.com/de/",
            "block",
        ),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified = classify_urls(make_pages_df(spark, cases), None, URL_RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in classified
    } == cases


def test_rule_ties_prefer_longer_host_then_block(spark):
    rules = [
        UrlRule("allow", "a.test", "/"),
        UrlRule("block", "test", "/ab"),
        UrlRule("allow", "test", "/ab"),
    ]
    classified_df = classify_urls(
        make_pages_df(spark, ["http://a.test/ab", "http://b.test/ab"]), None, rules
    )
    assert [row.verdict for row in classified_df.collect()] == ["allow", "block"]


def get_blocked_urls(spark, model, slugs):
    """Classify each slug as both a URL path and a host, and return the blocked URLs."""
    assert set(
        " ".join([*BLOCKED_NAMES.values(), *BENIGN_NAMES.values()]).split()
    ).isdisjoint(slugs)
    urls = [f"https://portal.example/{slug}" for slug in slugs]
    urls += [f"http://www.{slug.replace('/', '-')}.test/" for slug in slugs]
    return [
        row.url
        for row in classify_urls(make_pages_df(spark, urls), model)
        .filter("verdict = 'block'")
        .collect()
    ]


def test_precision_and_recall_on_validation_slugs(spark, model):
    true_positives = get_blocked_urls(spark, model, UNSAFE_SLUGS)
    false_positives = get_blocked_urls(spark, model, SAFE_SLUGS)
    assert len(true_positives) >= 0.85 * 2 * len(UNSAFE_SLUGS) and len(
        true_positives
    ) >= 0.9 * len(true_positives + false_positives)
    assert not get_blocked_urls(spark, model, SAFE_SLUGS[:5])


def test_precision_and_recall_on_held_out_slugs(spark, model):
    true_positives = get_blocked_urls(spark, model, HELD_OUT_UNSAFE_SLUGS)
    false_positives = get_blocked_urls(spark, model, HELD_OUT_SAFE_SLUGS)
    assert len(true_positives) >= 0.75 * 2 * len(HELD_OUT_UNSAFE_SLUGS) and len(
        true_positives
    ) >= 0.8 * len(true_positives + false_positives)


def test_probabilities_match_host_and_path_ngram_reference(spark, model, tiny_dir):
    classified = classify_urls(
        spark.read.parquet(f"{tiny_dir}/pages.parquet").drop("html"), model
    ).collect()
    ngrams = [
        (row.page_id, f"{part}_letters", list(text[start : start + size]))
        for row in classified
        for part in ("host", "path")
        for text in [
            re.sub(f"[{re.escape(string.punctuation)}]+", ".", f".{row[part].lower()}.")
        ]
        for size in (3, 4, 5)
        for start in range(max(len(text) - size + 1, 1))
    ]
    ngrams_df = spark.createDataFrame(
        ngrams, "page_id BIGINT, part STRING, gram ARRAY<STRING>"
    )
    page_buckets = (
        ngrams_df.selectExpr("page_id", f"pmod(hash(hash(part, gram)), {HASH_BUCKETS})")
        .distinct()
        .collect()
    )
    weights = model.coefficients.toArray()
    scores = Counter()
    for page_id, bucket in page_buckets:
        scores[page_id] += weights[bucket]
    expected = [
        1 / (1 + math.exp(-model.intercept - scores[row.page_id])) for row in classified
    ]
    assert [row.block_probability for row in classified] == pytest.approx(expected)


def test_rule_overrides_model_and_edge_case_rows_are_classified(spark, model):
    unsafe_urls = [
        "http://poker-casino.example.org/fr/",
        "http://poker-casino.example.org/it/",
    ]
    edge_cases = [
        (None, None),
        (7, ""),
        (7, ""),
        (8, "http://library.example/" + "a/" * 50_000),
    ]
    classified = classify_urls(
        make_pages_df(spark, unsafe_urls + edge_cases), model, URL_RULES
    ).collect()
    assert [row.verdict for row in classified] == [
        "allow",
        "block",
        "allow",
        "allow",
        "allow",
        "allow",
    ]
    assert {(row.features, row.label, row.row) for row in classified} == {
        ("extra",) * 3
    }
    assert classify_urls(make_pages_df(spark, []), model, URL_RULES).collect() == []


@pytest.mark.parametrize(
    "rows", [[], [("http://a.test/", True), (None, False), ("http://b.test/", None)]]
)
def test_fit_returns_none_without_both_classes(spark, rows):
    assert (
        fit_url_model(spark.createDataFrame(rows, "url STRING, blocked BOOLEAN"))
        is None
    )


def test_job_classifies_every_page(spark, tiny_dir):
    verdicts = page_url_verdicts(spark, tiny_dir).collect()
    assert sorted(row.page_id for row in verdicts) == sorted(
        page["page_id"] for page in read_input_rows(tiny_dir, "pages")
    )
    assert {row.verdict for row in verdicts} == {"allow", "block"}
