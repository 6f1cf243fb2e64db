"""Small made-up corpora for the tests, with nulls, empty texts, repeated rows and extra columns."""

import random

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, score int, shard int"


def sentence(seed: int, words: int, vocabulary: int = 400) -> str:
    pick = random.Random(seed)
    return " ".join(f"{pick.choice('bcdfgmnprst')}{pick.choice('aeiou')}w{pick.randrange(vocabulary)}"
                    for _ in range(words))


def documents(spark, texts, ids=None, sources=("a", "b", None)):
    """Rows whose extra columns carry names that the operators use for their own."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, "en", sources[n % len(sources)], None if t is None else len(t), 1, 2, 3)
            for n, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def odd_texts():
    long = sentence(1, 3000)
    return [None, "", "  \n\t", "one", "Two words", long, long, long + " end", sentence(2, 80), sentence(3, 80).upper(),
            "\u00c9t\u00e9 \u03a3 \u0130 \u00df a\u0301\nline two\nline two\r\n", *[sentence(s, 60) for s in range(10, 40)]]
