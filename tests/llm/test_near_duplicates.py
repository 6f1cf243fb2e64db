import xxhash
from corpus import documents, odd_texts, sentence
from pyspark.sql import functions as F

from tidewatch.llm import quality_classifier, simhash, toxicity
from tidewatch.llm.components import components
from tidewatch.llm.simhash import fingerprint, near_duplicates, near_pairs, without_near_duplicates


def slow_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_equals_bit_by_bit_majority():
    for text in odd_texts():
        assert fingerprint(None if text is None else text.encode()) == slow_fingerprint(text)


def test_near_pairs_finds_every_pair_up_to_three_bits(spark):
    base = 0x0123456789ABCDEF
    values = [base] + [base ^ (1 << a) ^ (1 << b) ^ (1 << c) for a in range(0, 64, 7) for b in range(3, 64, 11)
                       for c in range(5, 64, 13)]
    signed = sorted({v - (1 << 64) if v >= 1 << 63 else v for v in values})
    found = {tuple(r) for r in near_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()}
    mask = (1 << 64) - 1
    assert found == {(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) & mask).bit_count() <= 3}


def test_search_keys_are_never_gathered_in_one_place(spark, scratch):
    spark.range(5000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{scratch}/fingerprints")
    pairs = near_pairs(spark.read.parquet(f"{scratch}/fingerprints"))
    pairs.collect()
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_search_keys_are_shuffled_once(spark, scratch):
    spark.range(500).withColumnRenamed("id", "fingerprint").write.parquet(f"{scratch}/fingerprints")
    pairs = near_pairs(spark.read.parquet(f"{scratch}/fingerprints"))
    pairs.collect()
    assert "ReusedExchange" in pairs._jdf.queryExecution().executedPlan().toString()


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (200, 300)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 1 for i in range(2, 41)}, **{i: 100 for i in range(101, 160)}, 300: 200}


def test_groups_match_brute_force_and_keep_every_row(spark):
    near = sentence(50, 2000).split()
    texts = odd_texts() + [" ".join(near), " ".join(near[:-1] + ["other"]), " ".join(near[1:])]
    ids = [None if i == 8 else i for i in range(len(texts))]
    rows = near_duplicates(documents(spark, texts, ids)).collect()
    prints = [slow_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    names = {g: min((i for i, x in zip(ids, group) if x == g and i is not None), default=None) for g in group}
    expected = [(i, f"{p:016x}", names[g]) for i, p, g in zip(ids, prints, group)]
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, expected))
    kept = without_near_duplicates(documents(spark, texts, ids))
    assert kept.count() == len(set(group)) and kept.columns == documents(spark, []).columns


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_columns_of_any_name_come_through(spark):
    docs = documents(spark, odd_texts()).withColumnsRenamed({"size": "_id", "score": "_hash", "shard": "_text"})
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r["_id"] for r in kept.collect()} == {1}
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id int, label int")
    for module in (quality_classifier, toxicity):
        scored = module.score(docs, module.train(docs, labels))
        assert scored.columns == [*docs.columns, "score"] and {r["_text"] for r in scored.collect()} == {3}
