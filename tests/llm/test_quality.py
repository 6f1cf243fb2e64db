import re
from collections import Counter

import numpy as np
from corpus import documents, odd_texts, sentence

from tidewatch.llm import quality_classifier, toxicity
from tidewatch.llm.quality_rules import quality_rules


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    repeated = len({j for i, w in enumerate(windows) if often[w] > 1 for j in (i, i + 1, i + 2)})
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            repeated, failed)


def test_base_counts_match_a_direct_count(spark):
    texts = [*odd_texts(), "a b c a b c x a b c a b", "x " * 500, "a | b # c\n" * 30, "w\u00a0x y"]
    rows = quality_rules(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row[1:7]) == counts(texts[row.doc_id]), texts[row.doc_id]
        assert not (row.base_failed and row.kept)


def test_texts_unlike_their_language_are_dropped(spark):
    plain = [sentence(s, 200) + " the of and to a in" for s in range(60)]
    junk = " ".join(w + "%%%" for w in sentence(99, 200).split())
    kept = {r.doc_id: r.kept for r in quality_rules(documents(spark, [*plain, junk])).collect()}
    assert not kept.pop(60) and all(kept.values())


def test_empty_tables(spark):
    none = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert quality_rules(none).count() == 0
    some = documents(spark, [None, "", "text"])
    for module in (quality_classifier, toxicity):
        model = module.train(none, labels)
        assert module.score(none, model).count() == 0
        assert all(0 <= r.score <= 1 for r in module.score(some, model).collect())


def test_neighbours_vote_on_held_out_texts(spark):
    good = [sentence(s, 120) for s in range(60)]
    bad = [" | ".join(sentence(s + 500, 60).split()) for s in range(60)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)] + [(None, 1), (3, None)], "doc_id long, label int")
    rows = quality_classifier.score(docs, quality_classifier.train(docs, labels)).collect()
    assert all((r.score >= 0.3) == (r.doc_id < 60) for r in rows)
    assert quality_classifier.score(docs, quality_classifier.train(docs, labels)).columns.count("score") == 1


def test_toxicity_learns_inflected_words(spark):
    # Invented insults with changing endings; the texts are made up for the test.
    def text(i):
        return sentence(i, 60) + (f" you grumbo{'abcdefgh'[i % 8]}x are a zorkle{'mnop'[i % 4]} now" if i % 3 == 0 else "")

    docs = documents(spark, [text(i) for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(400)], "doc_id long, label int")
    rows = toxicity.score(docs, toxicity.train(docs, labels)).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 == 0) for r in rows]) > 0.97


def test_isotonic_calibration_is_monotone_and_keeps_means():
    score, label = np.array([0.1, 0.2, 0.3, 0.4, 0.5, 0.5]), np.array([0, 1, 0, 1, 1, 1])
    ends, chance = toxicity.isotonic(score, label)
    assert (np.diff(chance) >= 0).all() and np.interp(0.25, ends, chance) == 0.5 and np.interp(9, ends, chance) == 1
