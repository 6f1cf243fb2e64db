import random

from corpus import documents, odd_texts

from tidewatch.llm.repeated_runs import collapse_runs, periodic_runs


def slow_runs(words, least=12):
    """Every period tried at every place."""
    found = []
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            part = words[i:j + q]
            if j > i and len(part) >= max(least, 2 * q) and not any(part[r:] == part[:-r] for r in range(1, q)):
                found.append((i, len(part), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeating(pick: random.Random) -> list[bytes]:
    """Made-up words from a small vocabulary, some stretches of which repeat."""
    words = [b"%d" % pick.randrange(pick.choice([1, 2, 5])) for _ in range(pick.randrange(1, 150))]
    for _ in range(pick.randrange(4)):
        first = pick.randrange(len(words))
        period = pick.randrange(1, len(words) - first + 1)
        for i in range(first, pick.randrange(first, len(words) + 1)):
            words[i] = words[first + (i - first) % period]
    return words


def test_runs_match_a_direct_search():
    pick = random.Random(7)
    nested = [([b"a", b"b"] * k + [b"a"]) * 5 for k in range(2, 40, 5)]
    for words in [[], [b"a"] * 11, [b"a"] * 12, *nested, *[repeating(pick) for _ in range(800)]]:
        assert periodic_runs(words) == slow_runs(words), words


def test_long_texts_of_few_words_take_few_steps():
    assert periodic_runs([b"a"] * 300_000) == [(0, 300_000, 1)]
    assert len(periodic_runs(([b"0"] * 40 + [b"1"]) * 5000)) == 5001


def test_collapsed_texts(spark):
    texts = [*odd_texts(), "x " + "la " * 30 + "end", "so it goes on " * 9 + "so it", "a b c\x1cd " * 12, "la " * 11]
    docs = documents(spark, texts + texts[-4:], ids=[*range(len(texts)), 1, 1, 1, None])
    rows = collapse_runs(docs).collect()
    assert len(rows) == len(texts) + 4 and rows[0].doc.asDict().keys() == set(docs.columns)
    for r in rows:
        words = (r.doc.text or "").encode().split()
        runs = slow_runs(words) if len(words) < 500 else []
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.n_words == len(words) and [tuple(x) for x in r.runs] == runs
        assert r.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
    assert {r.collapsed for r in rows if r.doc.doc_id == len(texts) - 4} == {"x la end"}
    assert collapse_runs(docs.limit(0)).count() == 0
