import random

import numpy as np
import pytest
from corpus import documents, odd_texts, sentence

from tidewatch.llm.repeated_passages import common_strings, without_repeated_passages


def slow_removal(rows, length):
    """Every string looked up in a table of the smallest document that holds it."""
    low = -2 ** 63
    rows = [(low if i is None else i, (t or "").encode()) for i, t in rows]
    first: dict[bytes, int] = {}
    for doc, text in sorted(rows):
        for i in range(len(text) - length + 1):
            first.setdefault(text[i:i + length], doc)
    for doc, text in rows:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if first[text[i:i + length]] < doc:
                gone[i:i + length] = [True] * length
        yield bytes(b for b, g in zip(text, gone) if not g), sum(g and not p for g, p in zip(gone, [False, *gone]))


def made_up_texts():
    pick = random.Random(5)
    base = [sentence(s, 60) for s in range(6)] + ["é" * 60, "ab" * 200, "\x00" * 120, "la " * 90]
    texts = odd_texts()
    for _ in range(120):
        parts = []
        for _ in range(pick.randrange(1, 5)):
            t = pick.choice(base)
            a = pick.randrange(len(t))
            parts.append(t[a:a + pick.randrange(300)])
        texts.append(pick.choice(["", " ", "x"]).join(parts))
    return texts


@pytest.mark.parametrize("length", [16, 50])
def test_removal_matches_a_direct_search(spark, length):
    texts = made_up_texts()
    ids = [None, *range(len(texts) - 1)]
    random.Random(1).shuffle(ids)
    ids[5] = ids[6] = ids[40]
    found = {(r.doc.doc_id, r.doc.text): r for r in without_repeated_passages(documents(spark, texts, ids), length).collect()}
    for i, t, (kept, spans) in zip(ids, texts, slow_removal(list(zip(ids, texts)), length)):
        r = found[i, t]
        assert (bytes(r.kept), len(r.removed)) == (kept, spans), (i, t)
        assert sum(s.length for s in r.removed) == len((t or "").encode()) - len(kept)


def test_one_passage_in_most_documents(spark):
    texts = [f"{i} {sentence(900 + i, 4)} {sentence(1, 30)} {i * 7}" for i in range(400)]
    rows = without_repeated_passages(documents(spark, texts).repartition(7)).collect()
    expected = dict(zip(texts, slow_removal(list(enumerate(texts)), 50)))
    assert all(bytes(r.kept) == expected[r.doc.text][0] for r in rows) and len(rows) == 400
    assert without_repeated_passages(documents(spark, texts).limit(0)).count() == 0


def test_intervals_end_where_strings_differ():
    text = (sentence(3, 40) + sentence(3, 30) + "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaa").encode()
    order, parted = common_strings(text, 20)
    strings = [(text + bytes(100))[i:i + 20] for i in order.tolist()]
    assert strings == sorted(strings)
    assert np.array_equal(parted, [True] + [a != b for a, b in zip(strings, strings[1:])])
