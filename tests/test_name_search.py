"""Names are found exactly where a plain substring search finds them."""

import random

from presswatch.operators.name_search import event_actors_in_articles


def test_counts_equal_a_plain_search(spark):
    rng = random.Random(5)

    def word(longest):  # made-up names of few letters, so that many lie within others
        return "".join(rng.choices("aAbé -;", weights=[5, 1, 4, 1, 1, 1, 1], k=rng.randint(0, longest)))

    events = [(i % 150, word(5), rng.choice([None, word(4)])) for i in range(200)]
    records = [(f"r{i}", rng.choice([None, f"u{i % 20}"]), rng.choice([None, word(30)]), word(30)) for i in range(60)]
    mentions = [(rng.randrange(160), rng.choice([None, f"u{rng.randrange(25)}"])) for _ in range(200)]
    got = event_actors_in_articles(
        spark.createDataFrame(events, "event_id long, actor1_name string, actor2_name string"),
        spark.createDataFrame(mentions + mentions[:50], "event_id long, doc_url string"),
        spark.createDataFrame(records, "record_id string, doc_url string, persons string, organizations string")).collect()
    expected = set()
    for name in {n.lower() for _, *names in events for n in names if n}:
        its = {event for event, *names in events if name in [n.lower() for n in names if n]}
        urls = {url for event, url in mentions if event in its and url}
        found = [url for _, url, *texts in records if any(name in text.lower() for text in texts if text)]
        expected.add((name, len(its), len(found), sum(url in urls for url in found)))
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
