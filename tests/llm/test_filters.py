import random
import re

import pytest
from corpus import documents, odd_texts, sentence

from tidewatch.llm import decontamination, secret_scan, toxicity, url_filter

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def slow_hits(text, items):
    words, hit, found = WORDS.findall(lowered(text)), set(), set()
    for item, passage in items:
        own = WORDS.findall(lowered(passage))
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at:at + size] == own[i:i + size]:
                    hit.update(range(at, at + size))
                    found.add(item)
    return len(words), sorted(hit), sorted(str(i) for i in found)


@pytest.mark.parametrize("pass_bytes", [1 << 20, 300])
def test_contamination_matches_a_direct_search(spark, pass_bytes):
    passage, other = sentence(70, 40), sentence(71, 20)
    items = [(1, passage), (20, other), (3, "One"), (4, "line TWO"), (5, None), (6, ""), (7, passage), (8, "a a a")]
    texts = [*odd_texts(), sentence(8, 30) + " " + passage.upper() + ". " + other, " ".join(passage.split()[5:18]),
             " ".join(passage.split()[5:17]), "a " * 40, passage + " " + passage]
    found = decontamination.contamination(documents(spark, texts), spark.createDataFrame(items, "item_id int, text string"),
                                          pass_bytes=pass_bytes).collect()
    assert len(found) == len(texts)
    for r in found:
        n, hit, names = slow_hits(texts[r.doc.doc_id], items)
        assert (r.n_words, r.hits, r["items"], r.contaminated) == (n, hit, names, bool(hit) and 20 * len(hit) >= n)


def test_a_rule_may_need_four_tokens(spark):
    # Made-up URLs: only the four path words together are blocked.
    words = ["win", "big", "cash", "now"]
    sets = [[w for k, w in enumerate(words) if i >> k & 1] for i in range(16)]
    labelled = [(f"http://a.example.edu/{'/'.join(s)}", len(s) == 4) for s in sets for _ in range(30)]
    pages = [(i, f"http://b.example.edu/{'/'.join(s)}") for i, s in enumerate(sets)]
    rows = url_filter.judge_urls(spark.createDataFrame(pages, "page_id int, url string"),
                                 spark.createDataFrame(labelled, "url string, blocked boolean")).collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == {15}


def test_masked_insults_count_whatever_masks_them():
    rate = [toxicity.features(f"what an {w} this is", toxicity.Lexicon())[7] for w in ("idiot", "id1ot", "id#ot", "id*ot")]
    assert rate[0] == 0 and rate[1] == rate[2] == rate[3] > 0


def test_listed_url_rules(spark):
    urls = {"http://a.example.net/en/1": ("example.net/en/", "allow"), "http://a.example.net/de/1": ("net/", "block"),
            "https://Example.COM/de/?x": ("example.com/de/", "block"), "https://myexample.com/de/": (None, "allow"),
            "x://b.org/fr/1#y": ("org/fr/", "allow"), "x://b.org/fr": (None, "allow"), "nothing": (None, "allow"),
            None: (None, "allow"), "http://net/": ("net/", "block"), "http://xnet/": (None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    rows = url_filter.judge_urls(pages, spark.createDataFrame([], "url string, blocked boolean")).collect()
    assert {list(urls)[r.page_id]: (r.rule, r.verdict) for r in rows} == urls


def test_learned_url_rules_need_all_their_tokens(spark):
    labelled = [(f"http://{h}.example.edu/{p}/{i}", h == "bets" and p == "win") for i in range(30)
                for h in ("bets", "news") for p in ("win", "read")]
    pages = [(1, "http://bets.example.edu/win/999"), (2, "http://bets.example.edu/read/1"), (3, "http://news.example.edu/win/5")]
    rows = url_filter.judge_urls(spark.createDataFrame(pages, "page_id int, url string"),
                                 spark.createDataFrame(labelled, "url string, blocked boolean")).collect()
    assert {r.page_id: r.verdict for r in rows} == {1: "block", 2: "allow", 3: "allow"}


def test_secret_scan_finds_places_and_drops_harmless_strings(spark):
    # All keys and checksums here are made up for the test.
    keys = [f"{i * 7919 + 11:010x}{i * 104729 + 5:010x}" for i in range(1, 120)]
    findings = [(k, 'the token = "', '" of', 1) for k in keys] + [(k, "see commit ", " of", 0) for k in keys] + [
        (None, "a", "b", 1)]
    model = secret_scan.train(spark.createDataFrame(findings, "candidate string, before string, after string, label int"))
    key = "9f8e7d6c5b4a39281706"
    texts = [f'a \u00e9 token = "{key}" and token = "{key[::-1]}".', f"see commit {key} now", None, "", key]
    rows = secret_scan.scan(documents(spark, texts), model).collect()
    assert {(r.doc_id, r.candidate) for r in rows} >= {(0, key), (0, key[::-1])} and all(r.doc_id != 1 for r in rows)
    assert all(texts[r.doc_id][r.start:r.start + r.length] == r.candidate for r in rows)


def test_secret_scan_judges_strings_without_digits(spark):
    # All keys here are made up for the test; the harmless strings are ordinary long words.
    pick = random.Random(3)
    keys = ["".join(pick.choices("BCDFGHJKLMNPQRSTVWXZbcdfghjklmnpqrstvwxz", k=20)) for _ in range(101)]
    words = ["internationalization", "Verantwortungsbewusstsein", "counterrevolutionaries", "responsabilidades-comunes"]
    findings = [(k, 'the token = "', '" of', 1) for k in keys[1:]] + [(w, "with ", " of", 0) for w in words * 25]
    model = secret_scan.train(spark.createDataFrame(findings, "candidate string, before string, after string, label int"))
    texts = [f'a token = "{keys[0]}" here', "with telecommunications of"]
    assert [(r.doc_id, r.candidate) for r in secret_scan.scan(documents(spark, texts), model).collect()] == [(0, keys[0])]
