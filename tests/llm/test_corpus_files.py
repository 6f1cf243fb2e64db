import os
import zlib

import numpy as np
import pytest
from corpus import documents, odd_texts, sentence
from tokenizers import Tokenizer

from tidewatch.llm import mixing, sharding, token_store
from tidewatch.session import run_dir


def slow_targets(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > most * sizes[s]}
        target.update({s: most * sizes[s] if s in over else weight[s] * level for s in over or free})
        left -= sum(most * sizes[s] for s in over)
        free = free - over if over else set()
    return target


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 10, None: 700, "c": 5}, {"a": 7}, {"x": 0, "y": 40}])
def test_targets_match_repeated_resharing(spark, sizes):
    rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    expected = slow_targets(sizes, (3, 1, 2), 1.5, 2.0)
    assert {r.source: pytest.approx(r.target) for r in rows} == expected


def test_mix_takes_each_budget_exactly_and_repeats_itself(spark):
    texts = [*odd_texts(), *odd_texts()]
    docs = documents(spark, texts, ids=[i % 60 for i in range(len(texts))])
    mixed = mixing.mix(docs)
    rows = mixed.collect()
    assert len(rows) == len(texts)
    for source in {r.doc.source for r in rows}:
        own = [r for r in rows if r.doc.source == source]
        assert sum(r.taken for r in own) == round(own[0].target) and own[0].source_size == sum(r.size for r in own)
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    again = mixing.mix(docs.repartition(7)).collect()
    assert sorted((r.doc.doc_id, r.size, r.taken) for r in rows) == sorted((r.doc.doc_id, r.size, r.taken) for r in again)
    written = mixing.mixed_documents(mixed)
    assert written.columns == docs.columns
    assert sum(len(r.text.split()) for r in written.collect()) == sum(r.taken for r in rows)
    assert mixing.mix(documents(spark, [])).count() == 0


def test_shards_hold_every_row_once_without_gaps(spark):
    texts = [*odd_texts(), *["same"] * 50]
    docs = documents(spark, texts, ids=[7] * 20 + [None] * 5 + list(range(len(texts) - 25)))
    path = run_dir(spark, "test-shards")
    sharding.write_shards(docs, path, shards=5, bucket_bytes=4000)
    rows = sharding.read_shards(spark, path, docs).collect()
    assert sorted(map(str, (tuple(r.doc) for r in rows))) == sorted(map(str, map(tuple, docs.collect())))
    for shard in range(5):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len({r.shard for r in rows if r.doc.doc_id == 7}) == 1


def test_one_more_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(2000).select(sharding.shard_of("id", 8).alias("old"), sharding.shard_of("id", 9).alias("new")).collect()
    assert all(r.new in (r.old, 8) for r in rows)
    assert 120 < sum(r.new == 8 for r in rows) < 340 and all(170 < sum(r.old == s for r in rows) < 330 for s in range(8))


def test_token_files_hold_the_ids_of_whole_texts(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*odd_texts(), "it's <|endoftext|> don't 12 a-b\x1fc", "\u03a3\u0391\u03a3 \u0130x", sentence(5, 5000)]
    ids = [None, 5, 5, *range(10, 7 + len(texts))]
    path = run_dir(spark, "test-tokens")
    token_store.write_tokens(documents(spark, texts, ids).repartition(5), path, tokenizer)
    stored = token_store.read_tokens(spark, path)
    encoder, start = Tokenizer.from_file(tokenizer), 0
    expected = {(i, tuple(encoder.encode(t or "", add_special_tokens=False).ids) + (1,)) for i, t in zip(ids, texts)}
    rows = sorted(stored.collect(), key=lambda r: r.start)
    assert {(r.doc_id, tuple(r.ids)) for r in rows} == expected and len(rows) == len(texts)
    assert [r.doc_id for r in rows] == sorted((i for i in ids), key=lambda i: -1 if i is None else i)
    sums = {r.start: r.ids_crc32 for r in token_store.token_checksums(stored).collect()}
    for r in rows:
        assert r.start == start and r.n_tokens == len(r.ids)
        assert sums[r.start] == zlib.crc32(b"".join(i.to_bytes(4, "little") for i in r.ids))
        start += r.n_tokens


def test_control_characters_keep_their_ids():
    # Made-up texts: every ASCII character inside a word and alone, and no special token's string.
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [text for c in map(chr, range(128)) for text in (f"a{c}b", f"one {c} Two", c, f"End{c}", f"\u00e9{c}. X{c}{c},")]
    texts += ["\u0130.", "a\u0301.", "J\u030c,", "\u03a3\u03a3. \u03c3\u0345;", "\u2126.", "don't. it's, 's.", "<\u0338.", "\u0149!?", "ABC1. a1."]
    ids, ends = token_store.WordEncoder(path, 1).encode(texts)
    own = Tokenizer.from_file(path)
    assert [ids[a:b].tolist() for a, b in zip([0, *ends], ends)] == [
        [*own.encode(t, add_special_tokens=False).ids, 1] for t in texts]


def test_spellings_of_a_word_are_encoded_once():
    # Made-up texts, one of them with a special token's string in capitals.
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Word, word WORD. wOrd! word.", "word,word", "<|ENDOFTEXT|> word"]
    encoder, plain = token_store.WordEncoder(path, 1), Tokenizer.from_file(path)
    encoder.encode(texts[:1])
    assert len(encoder.place) <= 6  # the end of a text, nothing, the word and three marks
    ids, ends = encoder.encode(texts)
    expected = [[*plain.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == expected
