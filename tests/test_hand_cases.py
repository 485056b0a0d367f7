"""Hand-sized cases for the corpus, coverage, tone, actor and graph rules.

All rows below are made up for the tests: hosts use .example, names are invented.
"""

import datetime as dt

import pytest

from presswatch.operators import actors, corpus, coverage, geo, graph, tone
from presswatch.topic import ENVIRONMENT

GKG_COLS = "record_id string, published_at string, source string, doc_url string, themes string, " \
           "persons string, organizations string, locations string, tone_raw string"
T = "20150301101500"


@pytest.fixture(scope="module")
def gkg(spark):
    rows = [
        ("r1", T, "a.example", "u1", "ENV_OIL;TAX;", "ann lee;bo kim", "acme", None, "-2.0,1,3"),
        ("r2", T, "b.example", "u2", "A;B;C;D;ENVIRONMENT;", "ann lee;ann lee", "acme", None, "4.0,5,1"),
        ("r3", T, "a.example", "u3", "A;B;C;D;E;ENV_OIL;", "bo kim", "acme", None, "1.0,2,1"),
        ("r4", T, "a.example", "u4", "WB_12_X;ENV_OIL;", None, None, None, None),
        ("r5", T, "c.example", "u5", "NATURAL_DISASTER_FLOOD;", None, "acme", None, "bad"),
        ("r6", T, "a.example", "u1", "ENV_COAL;ENV_OIL;", "ann lee;bo kim", None, None, "-5.0,0,5"),
        ("r7", T, "b.example", "u7", "TAX;", "bo kim", "acme", None, "0.0,1,1"),
        ("r7", T, "b.example", "u7", "TAX;", "bo kim", "acme", None, "0.0,1,1"),
    ]
    return spark.createDataFrame(rows, GKG_COLS)


@pytest.fixture(scope="module")
def mentions(spark):
    pairs = [(1, "u1", "a.example"), (2, "u1", "a.example"), (2, "u2", "b.example"), (2, "u3", "a.example"),
             (1, "u7", "b.example"), (3, "u2", "b.example"), (4, "u5", "c.example"), (9, "u1", "a.example")]
    rows = [(e, T, T, s, u) for e, u, s in pairs] + [(1, T, T, "a.example", "u1")]
    return spark.createDataFrame(rows, "event_id bigint, event_time string, mention_time string, source string, "
                                       "doc_url string")


@pytest.fixture(scope="module")
def events(spark):
    rows = [(1, "FR", "FR"), (2, "FR", "GM"), (3, None, None), (4, "IT", None), (4, "IT", None)]
    return spark.createDataFrame(rows, "event_id bigint, actor1_geo_country string, actor2_geo_country string")


@pytest.fixture(scope="module")
def domains(spark):
    return spark.createDataFrame([("a.example", "FR", "France"), ("b.example", "GM", "Germany"),
                                  ("b.example", "GM", "Germany")], "domain string, fips string, country string")


def ids(df):
    return sorted(r["record_id"] for r in df.collect())


def test_corpus_nesting(gkg):
    assert ids(corpus.broad_topic_docs(gkg, ENVIRONMENT)) == ["r1", "r2", "r3", "r4", "r5", "r6"]
    assert ids(corpus.leading_topic_docs(gkg, ENVIRONMENT)) == ["r1", "r2", "r5", "r6"]
    scores = {r["record_id"]: (r["topic_themes"], r["lead_themes"])
              for r in corpus.theme_scores(gkg, ENVIRONMENT).collect()}
    assert scores == {"r1": (1, 2), "r2": (1, 5), "r6": (2, 2)}


def test_funnel_counts(gkg):
    row = corpus.corpus_funnel(gkg, ENVIRONMENT).first()
    assert (row["records"], row["broad"], row["leading"], row["strict"]) == (7, 6, 4, 3)


def test_actor_country_coverage(gkg, mentions, events):
    urls = corpus.strict_urls(corpus.strict_corpus(gkg, ENVIRONMENT))
    got = {r["fips"]: (r["total_mentions"], r["topic_mentions"])
           for r in coverage.coverage_by_actor_country(mentions, events, urls).collect()}
    assert got == {"FR": (5, 3), "GM": (3, 2), "IT": (1, 0), None: (2, 1)}


def test_publisher_coverage(gkg, mentions, domains):
    urls = corpus.strict_urls(corpus.strict_corpus(gkg, ENVIRONMENT))
    got = {r["fips"]: (r["total_mentions"], r["topic_mentions"])
           for r in coverage.coverage_by_publisher_country(mentions, domains, urls).collect()}
    assert got == {"FR": (4, 3), "GM": (3, 2), None: (1, 0)}


def test_tone(gkg, mentions, events):
    rows = tone.mention_tone(mentions, corpus.strict_corpus(gkg, ENVIRONMENT))
    summed = tone.summed_tone(mentions, corpus.strict_corpus(gkg, ENVIRONMENT))
    assert tone.daily_median_tone(rows).first()["median_tone"] == -2.0
    got = {r["fips"]: r["mean_tone"] for r in tone.tone_by_actor_country(summed, events).collect()}
    assert got == pytest.approx({"FR": -2.0, "GM": -1.0, None: 4.0})


def test_person_counts_keep_repeats(gkg):
    got = {r["actor"]: r["n"] for r in actors.actor_counts(corpus.strict_corpus(gkg, ENVIRONMENT), ("person",)).collect()}
    assert got == {"ann lee": 4, "bo kim": 2}


def test_edges_skip_records_missing_a_list(gkg):
    strict = corpus.strict_corpus(gkg, ENVIRONMENT)
    chosen = graph.chosen_keys(strict, 25)
    persons, orgs = graph.key_lists(chosen)
    edges = graph.cooccurrence_edges(graph.basket_items(strict, persons, orgs))
    got = {(r["src"], r["dst"]): r["weight"] for r in edges.collect()}
    assert got == {("acme", "ann_lee"): 3, ("acme", "bo_kim"): 1, ("ann_lee", "bo_kim"): 1}


def test_daily_rank_keeps_ties(spark):
    day = dt.date(2015, 3, 1)
    counts = spark.createDataFrame([("person", day, a, n) for a, n in [("a", 5), ("b", 3), ("c", 3), ("d", 1)]],
                                   "kind string, day date, actor string, n bigint")
    assert actors.daily_top_actors(counts, 2).count() == 3


def test_trim_quantile(spark):
    rows = spark.createDataFrame([("F", dt.date(2015, 3, d), v) for d, v in [(1, 1), (2, 2), (3, 10), (4, 100)]],
                                 "fips string, day date, total_mentions bigint")
    assert geo.interpolated_quantile(rows, "total_mentions", 0.05) == pytest.approx(1.15)
    assert geo.trim_low_volume(rows, 0.05).count() == 3
    flat = spark.createDataFrame([("F", dt.date(2015, 3, d), 7) for d in range(1, 5)],
                                 "fips string, day date, total_mentions bigint")
    assert geo.trim_low_volume(flat, 0.05).count() == 0


def test_tone_peak_labels(spark):
    daily = spark.createDataFrame([(dt.date(2015, 3, i + 1), v) for i, v in enumerate([-4.0, -3.5, -1.0, -0.5, 0.0])],
                                  "day date, mean_tone double")
    got = {r["mean_tone"]: r["label"] for r in tone.tone_peaks(daily).collect()}
    assert got == {-4.0: "negative", -0.5: "positive"}


def test_crosswalk_rules(spark):
    countries = spark.createDataFrame(
        [("Namibia ", "NA", "NAM", "Africa"), ("Myanmar", "bm", "MMR", "Asia"), ("Nowhere", "ZZ", "ZZZ", None)],
        "country string, iso2 string, iso3 string, region string")
    codes = spark.createDataFrame(
        [("WA", "NA", "Namibia"), ("BM", "BM", "Burma"), ("BM", "BM", "Burma"), ("XB", "BM", "Burma, other"),
         ("OC", "-", "Ocean"), ("ZZ", "ZZ", "Nowhere"), ("ZZ", "AA", "Twice")],
        "fips string, iso2 string, name string")
    cw = {r["fips"]: (r["iso2"], r["country"], r["region"]) for r in geo.country_crosswalk(countries, codes).collect()}
    assert cw == {"WA": ("NA", "Namibia", "Africa"), "BM": ("BM", "Myanmar", "Asia"),
                  "XB": ("BM", "Myanmar", "Asia"), "ZZ": ("ZZ", "Nowhere", None)}
