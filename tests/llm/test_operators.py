"""Each operator against a plain version of itself, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from presswatch.llm import (common, language, mixing, packing, personal, quality, repeats, shingles, toxicity, vectors,
                            wrapper)

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def odd_texts() -> list[str | None]:
    """Invented texts: nulls, blanks, copies, near copies, repeats within, signs, other scripts, and one long text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("aeioustrnl", k=rng.randint(2, 7))) for _ in range(400)]
    texts: list[str | None] = [None, "", " \n\t ", "one", "Two words", "ä漢字 😀 z", "a" * 350]
    base = [" ".join(rng.choices(words, k=rng.randint(60, 160))) for _ in range(12)]
    texts += base + base[:3] + [base[0].replace(" ", "\n", 3), base[1] + " tail", "head " + base[1]]
    changed = base[2].split()
    changed[40] = "other"
    texts += [" ".join(changed), base[3][:300] + base[4][100:420] + base[5], " ".join(base[6].split()[:7] * 30),
              "line one\nline two\nline one\n\n" + base[7], " ".join(base) * 8]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "en" if i % 5 else None, f"s{i % 4}" if i % 7 else None, len(text or ""))
            for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(20)], "doc_id long, quality int, toxic int")


def components(ids, links) -> dict:
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


def test_connected(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(i, i + 1) for i in range(100, 130)]
    got = {r.id: r.component_id for r in common.connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = components({i for e in edges for i in e}, edges)
    assert all(got.get(i, i) == low for i, low in want.items())


def test_blocks_bring_all_pairs_together(spark):
    rows = spark.range(50).selectExpr("id", "7 as k", "50L as members_in_key")
    groups: dict = {}
    for r in common.in_blocks(rows, "id", 12).collect():
        groups.setdefault((r.left, r.right), set()).add(r.id)
    assert all(any({a, b} <= group for group in groups.values()) for a in range(50) for b in range(a))


def test_mix_meets_targets(docs, nothing):
    rows = mixing.mix(docs).select("doc.source", "doc.text", "size", "source_size", "target", "taken").collect()
    assert len(rows) == docs.count() and mixing.mix(nothing).count() == 0
    sizes, taken = Counter(), Counter()
    for r in rows:
        assert r["size"] == len(WORD.findall(r.text or "")) and r.taken <= 3 * r["size"]
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
    targets = {r.source: r.target for r in rows}
    assert math.isclose(sum(targets.values()), sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 3 and targets[s] <= 3 * sizes[s] + 1e-6 for s in sizes)
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), (5, 2, 1, 5, 2)))
    free = {round(targets[s] / weights[s], 6) for s in sizes if targets[s] < 3 * sizes[s] - 1e-6}
    assert len(free) == 1
    assert mixing.mixed_texts(docs).columns == docs.columns


def test_a_source_without_words_keeps_its_turn(spark):
    rows = [(1, None, "a"), (2, " ", "a")] + [(i, " ".join(["w"] * 10), "bcd"[i % 3]) for i in range(3, 33)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc.source: (r.source_size, round(r.target, 6)) for r in found} == {
        "a": (0, 0.0), "b": (100, 75.0), "c": (100, 37.5), "d": (100, 187.5)}
    assert all(r.taken == 0 for r in found if r.doc.source == "a")


PAGE = ("<html><head><title>t</title><style>p{}</style><script>var a='</p>';</script></head><body>{menu}"
        "<div class=\"ad\">Buy {n}</div>{body}<footer>&copy; us</footer>")


def page(n: int, body: str, menu: str = "<nav><a href='/x'>Home</a></nav>") -> str:
    return PAGE.replace("{n}", str(n)).replace("{body}", body).replace("{menu}", menu)


@pytest.mark.parametrize("name", ["comments", "reader-comments", "user-comments", "comment-thread", "related-articles",
                                  "newsletter-signup", "main-menu", "cookie-consent"])
def test_notices_within_an_article_go(name):
    long = "No! " * (200 if "comment" in name else 5)
    assert wrapper.main_text(f"<body><article><p>{'The story. ' * 20}</p><div class='{name}'>{long}</div></article>") == (
        "The story. " * 20).strip()


def test_comments_longer_than_the_story_go():
    page = "<div><p>A short story.</p></div><section id=comments><article class=comment>" + "I disagree. " * 90 + "</article></section>"
    assert wrapper.main_text(page) == "A short story."


def test_deep_and_unended_pages(spark):
    items = "<ul>" + "".join(f"<li>Item {i}" for i in range(1500)) + "</ul>"
    nested = "<div>" * 1100 + "Inside" + "</div>" * 1100
    rows = [(i, f"http://deep.example/{i}", f"<body>{items}{nested}<p>Story {i}</p>") for i in range(6)]
    found = wrapper.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in found} == {f"Story {i}" for i in range(6)}


def test_pages(spark):
    article = "<article><h1>Head &amp; more</h1><p><b>First\n  part.<br><p>Sec<i>ond</i></p><div id=comments>No!</div></article>"
    marked = [(i, f"http://a.example/{i}", page(i, article)) for i in range(6)]  # equal articles are no template
    plain = [(10 + i, f"http://b.example/{i}", page(i, f"<div>Always the same</div><div id=x><p>Text {i}</p></div>", "")) for i in range(6)]
    odd = [(20, None, page(1, article)), (21, "http://a.example/", None), (22, "no url", ""), (23, "http://c.example", "<p>a<p>b &am"),
           (20, None, page(1, article))]
    pages = spark.createDataFrame(marked + plain + odd, "page_id long, url string, html string")
    got = [(r.page_id, r.text) for r in wrapper.extract(pages).select("page.page_id", "text").collect()]
    whole = "Head & more First part. Second"
    want = ([(i, whole) for i in range(6)] + [(10 + i, f"Text {i}") for i in range(6)]
            + [(20, whole), (20, whole), (21, ""), (22, ""), (23, "a b &am")])
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("html", [
    "<body class='has-sidebar'><div>{}</div>", "<body class='home sidebar'><div>{}</div>",
    "<div class='no-sidebar'>{}</div>", "<article class='post category-social'><p>{}</p></article>",
    "<main id=social><p>{}</p></main>", "<div class=widget><p>{}</p></div><div class=widget>Other</div>"])
def test_class_words_never_hide_the_main_text(html):
    story = "What the page is about. " * 10
    assert wrapper.main_text(html.format(story) + "<div class='site-footer'>Us</div><div id=comments-2>No!</div>") == story.strip()


def texts_of_host(spark, bodies: list[str]) -> list[str]:
    rows = [(i, f"http://a.example/{i}", f"<html><body class='page-{i}'>{body}</body></html>") for i, body in enumerate(bodies)]
    found = wrapper.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page.page_id").select("text").collect()]


def test_template_among_like_siblings(spark):
    bodies = [f"<div>Home News Sport</div><div>Story {i}</div><div><p>More of {i}</p><p>Write to us</p></div><div>All rights reserved</div>"
              for i in range(6)]
    assert texts_of_host(spark, bodies) == [f"Story {i} More of {i}" for i in range(6)]


def test_template_within_articles(spark):
    bodies = [f"<article class='post-{i}'><h1>Head {i}</h1><p>Story {i}</p><p>Get our letter</p></article>" for i in range(6)]
    assert texts_of_host(spark, bodies) == [f"Head {i} Story {i}" for i in range(6)]


def test_near_copies_of_an_article_stay_whole(spark):
    bodies = [f"<article><h1>Head</h1><p>First part</p><p>Second part</p><p>Part {i}</p></article>" for i in range(6)]
    assert texts_of_host(spark, bodies) == [f"Head First part Second part Part {i}" for i in range(6)]


def test_story_above_marked_teasers():
    story = "What the page is about. " * 10
    text = wrapper.main_text(f"<div>{story}</div><article class=card>Next</article><article class=card>Last</article>")
    assert text.startswith(story.strip())


def test_short_notice_beside_shorter_article():
    assert wrapper.main_text("<div class=ad>Buy one, get another one</div><article><p>Brief.</p></article>") == "Brief."


def test_language(spark, nothing):
    rng = random.Random(2)
    parts = {"xa": ["ka", "to", "mi", "ru"], "xb": ["schl", "ung", "ei", "ver"]}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(rng.randint(3, 40))), lang, None, 0)
            for i in range(200) for lang in [("xa", "xb")[i % 2]]]
    rows += [(900, None, "xa", None, 0), (901, "12 .", "xa", None, 0), (902, "", None, None, 0)]
    data = spark.createDataFrame(rows, DOCS)
    found = language.detect_language(data, data.where("doc_id < 100")).select("doc.*", "lang_pred", "score").collect()
    held_out = [r for r in found if 100 <= r.doc_id < 900]
    assert sum(r.lang_pred == r.lang for r in held_out) >= 0.97 * len(held_out)
    assert all((r.lang_pred, r.score) == ("und", 0.0) for r in found if r.doc_id >= 900)
    assert {r.lang_pred for r in language.detect_language(data, nothing).collect()} == {"und"}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_personal_data(spark, nothing):
    # Invented addresses and numbers.
    texts = ["Mail a.b+c@x.example.com or a@b@c.d, not x@y.", "1.2.3.4 1.2.3.999 1.2.3.4.5 0001.2.3.4 300.1.1.1",
             "card 4111 1111 1111 1111 and 4111-1111-1111-1112; 12345", "+1 (555) 010-9999 +1-2 ++44 20 7946 0958.",
             "😀 é@x.y z@x.y", "password = hunter2000 token: abcdefgh", "ftp://me:pw1@host.example/x", None, "", "@" * 50, "1" * 3000]
    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub("[ -]", "", m)) <= 19 and luhn(d)),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    rows = spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in enumerate(texts)], DOCS)
    for r in personal.personal_data(rows).select("doc.text", "found.*").collect():
        spans = sorted((m.start(), k, m.end()) for k, (rule, test) in enumerate(rules)
                       for m in re.finditer(rule, r.text or "") if test(m[0]))
        names = [f"{personal.KINDS[k]}:{a}:{b}" for a, k, b in spans]
        assert r.base_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest(), r.text
        assert set(names) <= set(r.spans.split(",")) | {""}
    clean = {r.doc_id: r for r in personal.without_personal_data(rows).collect()}
    assert clean[5].text == "password = <account> token: abcdefgh" and clean[5].n_chars == len(clean[5].text)
    assert clean[7].text is None and clean[10].text == "1" * 3000
    assert personal.without_personal_data(nothing).count() == 0


@pytest.mark.parametrize("text, masked", [
    # Invented numbers, and the sample IBANs that banks print.
    ("Account number: 12345678.", "Account number: <account>."),
    ("account no. 12345678", "account no. <account>"),
    ("my account number is 12345678", "my account number is <account>"),
    ("account_id=12345678", "account_id=<account>"),
    ("IBAN: DE89 3704 0044 0532 0130 00, thanks", "IBAN: <account>, thanks"),
    ("Pay to GB29 NWBK 6016 1331 9268 19 TODAY", "Pay to <account> TODAY"),
    ("IBAN DE89370400440532013000", "IBAN <account>"),
    ("Part DE88 3704 0044 0532 0130 00", "Part DE88 3704 0044 0532 0130 00"),
    ("no account is complete without 12345678", "no account is complete without 12345678")])
def test_account_numbers(text, masked):
    assert personal.mask(text, personal.find_spans(text, personal.build_automaton())) == masked


def test_quality_measures(docs):
    for text in odd_texts():
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        places = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert quality.measure(text or "")[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                                   len(lines) - len(set(lines)), len(places))


def test_quality_cutoffs():
    assert math.isclose(quality.binomial_tail(1, 10, 0.2), 0.8 ** 10 + 10 * 0.2 * 0.8 ** 9)
    counts = {0: 900, 3: 95, 40: 5}
    cutoff = quality.choose_cutoff(counts, risk=0.02, error=0.05)
    assert cutoff == 0.04  # rejects the five texts; one step lower would reject a tenth
    assert quality.choose_cutoff({0: 20}, risk=0.01, error=0.05) is None  # too few texts to vouch for anything


def test_quality_verdicts(docs, nothing, labels):
    rows = quality.judge(docs, labels).collect()
    assert len(rows) == docs.count() and all(not (r.kept and r.base_failed) for r in rows)
    assert quality.judge(nothing, labels).count() == 0


@pytest.mark.parametrize("text", ["a" + " " * 150_000 + "b", "a.\n" + "\n" * 120_000, "\u2003" * 50_000 + "1 x", "x" + " \n" * 40_000 + " "])
def test_long_white_space_has_the_same_ids(text):
    folder = os.environ["TOKENIZER_DIR"]
    encoding = packing.tiktoken.Encoding("test", pat_str=packing.SPLIT, mergeable_ranks=packing.read_ranks(folder),
                                         special_tokens=packing.END_OF_TEXT)
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    assert packing.token_ids(encoding, text).tolist() == whole


def test_five_million_characters_pack(spark):
    rows = [(i, f"start{sign * 5_000_000}end") for i, sign in enumerate([" ", "\n", "a"])]
    pieces = packing.pack(spark.createDataFrame(rows, "doc_id long, text string"), os.environ["TOKENIZER_DIR"])
    sizes = {r.doc_id: (r.tokens, r.given) for r in pieces.groupBy("doc_id").agg(
        packing.F.max("doc_tokens").alias("tokens"), packing.F.sum("length").alias("given")).collect()}
    assert len(sizes) == 3 and all(tokens == given > 1_000_000 for tokens, given in sizes.values())


def test_packing(docs, nothing):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    extra = docs.sparkSession.createDataFrame([(99, "a<|endoftext|>b", None, None, 0)], DOCS)
    ids = {r.doc_id: np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0], "<u4")
           for r in docs.union(extra).collect()}
    pieces = packing.pack(docs.union(extra), folder, window=128, open_windows=3).collect()
    place, end = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == place.get(p.doc_id, 0) and p.doc_tokens == len(ids[p.doc_id])
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes())
        place[p.doc_id] = p.start + p.length
    assert place == {i: len(own) for i, own in ids.items()}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == end.get(p.sequence_id, 0)
        end[p.sequence_id] = p.offset + p.length
    assert max(end.values()) <= 128 and sum(n < 128 for n in end.values()) <= 4
    assert packing.pack(nothing, folder).count() == 0


def test_packing_keeps_windows_that_repacking_would_add_to(spark):
    tokens = [400, 310, 310, 400, 310, 310]  # by falling length these need three windows, as they come two
    rows = [(i, " ".join("a" * (n - 1)), None, None, 0) for i, n in enumerate(tokens)]
    pieces = packing.pack(spark.createDataFrame(rows, DOCS).coalesce(1), os.environ["TOKENIZER_DIR"]).collect()
    assert sorted((p.doc_id, p.start, p.length) for p in pieces) == [(i, 0, n) for i, n in enumerate(tokens)]
    ends: dict = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert list(ends.values()) == [1020, 1020]


def test_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.standard_normal((40, 16))
    near = base[:10] + 0.03 * rng.standard_normal((10, 16))
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(np.vstack([base, near, base[:6], 2 * base[:2]]))]
    rows += [(200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1), (203, rows[0][1], None), (204, [None] * 16, 0),
             (205, [1.0], 0), (206, [], 0)]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    fine = {i: np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) for i, v, _ in rows if i < 200}
    links = [(a, b) for a in fine for b in fine if a != b and a % 2 == b % 2 and fine[a] @ fine[b] >= 0.98]
    counts, low = Counter(a for a, _ in links), components(got, links)
    assert links and len(got) == len(rows)
    assert all((r.n_links, r.component_id, r.kept) == (counts[i], low[i], low[i] == i) for i, r in got.items())


def test_toxicity(spark, nothing, labels):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(["red", "blue", "tree", "house", "walk"], k=30) + ["nastyword"] * (i % 4 == 0) + ["spamspam"] * (i % 3 == 0)),
             "en", None, 0) for i in range(240)] + [(900, None, None, None, 0), (901, "", None, None, 0)]
    data = spark.createDataFrame(rows, DOCS)
    known = spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(120)], "doc_id long, quality int, toxic int")
    categories = {"junk": "quality = 0", "toxic": "toxic = 1"}
    for r in toxicity.score_toxicity(data, known, categories).select("doc.doc_id", "junk", "toxic").collect():
        assert (r.toxic > 0.5) == (r.doc_id % 4 == 0 and r.doc_id < 900) and (r.junk > 0.5) == (r.doc_id % 3 == 0 and r.doc_id < 900)
    assert toxicity.score_toxicity(nothing, labels, categories).count() == 0


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80), (1, 50)])
def test_similar_texts(docs, nothing, n, percent):
    sets = {}
    for r in docs.collect():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        width = min(n, len(words))
        sets[r.doc_id] = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    low = components(sets, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingles.similar_texts(docs, n, percent).collect()}
    assert links and got == {i: (len(sets[i]), low[i]) for i in sets}
    assert {r.doc_id for r in shingles.first_of_each(docs, n, percent).collect()} == {i for i in sets if low[i] == i}
    assert shingles.similar_texts(nothing, n, percent).count() == 0


def test_count_tree_finds_all_near_points():
    rng = np.random.default_rng(6)
    sets = [np.unique(rng.integers(0, 5000, rng.integers(5, 80))) for _ in range(700)]
    sets += [np.unique(np.r_[s[2:], 9000]) for s in sets[:60]]
    found = shingles.join_by_sets(np.arange(len(sets)), sets, 80)
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
    low = components(range(len(sets)), links)
    assert links and dict(found) == {i: k for i, k in low.items() if i != k}


def test_few_unlike_texts_are_compared():
    rng = np.random.default_rng(9)
    sets = [np.unique(rng.integers(0, 2 ** 60, 1000)) for _ in range(30)]
    compared = []
    linked = shingles.join_alike(np.arange(30), [shingles.fine_point(s) for s in sets], np.array([len(s) for s in sets]), 80,
                                 lambda i, j: compared.append((i, j)) or 0)
    assert not linked and len(compared) < 30


def test_words_have_one_code_wherever_they_stand():
    text = " Ab\tcd\x00 \n" * 12_000 + "aB é\x1f CD\x00"
    codes, lengths = shingles.word_codes(text)
    words = [word.lower() for word in WORD.findall(text)]
    assert lengths.tolist() == [len(word.encode()) for word in words]
    assert len(set(zip(words, codes.tolist()))) == len(set(words)) == len(set(codes.tolist())) == 3
    assert [shingles.word_codes(word)[0][0] for word in words[-3:]] == codes[-3:].tolist()


def without_repeats(texts: dict[int, str]) -> dict[int, tuple]:
    seen, out = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        covered = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            if (string := data[start:start + 100]) in seen:
                covered[start:start + 100] = True
            seen.add(string)
        spans = int((np.diff(np.r_[0, covered.astype(int)]) == 1).sum())
        rest = np.frombuffer(data, np.uint8)[~covered].tobytes()
        out[i] = (len(data), int(covered.sum()), spans, hashlib.sha256(rest).hexdigest())
    return out


@pytest.mark.parametrize("most_together", [20_000, 2])
def test_repeated_passages(docs, nothing, monkeypatch, most_together):
    monkeypatch.setattr(repeats, "MOST_TOGETHER", most_together)
    passage = " ".join(f"w{i * 7919}" for i in range(40))  # shared by many texts that differ around it
    rows = [(100 + i, f"{i * 31337} " * 9 + passage + f" {i * 101}" * 9, None, None, 0) for i in range(12)]
    data = docs.union(docs.sparkSession.createDataFrame(rows, DOCS))
    got = {r.doc_id: tuple(r)[1:] for r in repeats.repeated_passages(data).collect()}
    assert got == without_repeats({r.doc_id: r.text for r in data.collect()})
    assert repeats.repeated_passages(nothing).count() == 0


def test_multikey_sort():
    words = np.random.default_rng(8).integers(0, 3, (500, 6)).astype(np.uint64)
    assert (words[repeats.multikey_sort(words)] == words[np.lexsort(words.T[::-1])]).all()
