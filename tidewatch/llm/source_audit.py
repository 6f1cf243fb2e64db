"""Compare the wording of a corpus's sources, language by language, in exact arithmetic.

A term's share in a group is ``1 + floor(10^9 (count + 5) / (N + 5 V))`` with N the group's
count of all V kept terms, so a term that a source never uses has a share too. The distance
of two sources is the sum of the shares' differences over all kept terms. Most terms are
missing from most sources. The sum therefore starts from two sources without any terms, is
corrected for the terms that one of them has, and then for the terms that both have.

The last correction uses a frequent-pattern tree. The row of a term lists its nonzero shares
in the order of the sources; equal rows count as one with a multiplicity, and rows that begin
alike share a path. Each node then meets each of its ancestors once, for all rows below it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.batches import per_batch
from tidewatch.session import stored

LEAST_DOCUMENTS = 30
TOP_TERMS = 50

#: ASCII letters (in lower case) and every byte beyond ASCII belong to terms.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys and each value's sum for them, in exact integers."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
    return keys[first], *(np.add.reduceat(v[order], first) for v in values)


def term_counts(docs: DataFrame) -> DataFrame:
    """How often each source uses each term, and in how many rows: lang, source, term, uses, docs.

    Counts are partial, one row for each batch of texts that holds the term.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [t.translate(TERM_BYTES) for t in batch.column("text").cast(pa.binary()).to_pylist()]
        lists = pc.ascii_split_whitespace(pa.array(texts, pa.binary()).cast(pa.string()))
        coded = lists.flatten().dictionary_encode()
        ids, terms = coded.indices.to_numpy().astype(np.int64), coded.dictionary
        row = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
        named = np.flatnonzero(pc.not_equal(terms, "").to_numpy(zero_copy_only=False))
        real = np.isin(ids, named) if len(named) < len(terms) else np.ones(len(ids), bool)
        pairs, uses = np.unique(row[real] * len(terms) + ids[real], return_counts=True)
        group = pa.StructArray.from_arrays([batch.column("lang"), batch.column("source")], ["lang", "source"])
        names = {}
        codes = np.array([names.setdefault((g["lang"], g["source"]), len(names)) for g in group.to_pylist()], np.int64)
        size = max(1, len(terms))
        if len(pairs):
            keys, uses, found = _sums(codes[pairs // size] * size + pairs % size, uses, np.ones(len(pairs), np.int64))
        else:
            keys = uses = found = np.zeros(0, np.int64)
        lang, source = (pa.array([n[i] for n in names], pa.string()).take(pa.array(keys // size)) for i in (0, 1))
        return pa.RecordBatch.from_arrays([lang, source, terms.take(pa.array(keys % size)), pa.array(uses, pa.int64()),
                                           pa.array(found)], ["lang", "source", "term", "uses", "docs"])

    return docs.select("lang", "source", "text").mapInArrow(
        per_batch(run), "lang string, source string, term string, uses long, docs long")


def tree_corrections(rows: DataFrame) -> DataFrame:
    """What each pair of sources gains from the terms that both use: lang, a, b, value.

    ``rows`` has lang, path (source, share and unused, the source's share of a term without
    uses, in the order of the sources) and times. Neighbouring rows of a sorted batch form
    the tree; a node is a place where a row leaves the path of the row before it.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        lists = batch.column("path")
        starts, items = lists.offsets.to_numpy(), lists.values
        starts, sizes = starts[:-1], np.diff(starts)
        coded = items.field("source").dictionary_encode()
        names, source = coded.dictionary, coded.indices.to_numpy().astype(np.int64)
        share, unused = (items.field(c).to_numpy() for c in ("share", "unused"))
        langs = batch.column("lang").dictionary_encode()
        lang = langs.indices.to_numpy().astype(np.int64)
        total = np.concatenate([[0], np.cumsum(batch.column("times").to_numpy())])
        alike = np.concatenate([[False], lang[1:] == lang[:-1]])
        keys, values = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for depth in range(int(sizes.max(initial=0))):
            deep = np.flatnonzero(alike & (sizes > depth) & (np.roll(sizes, 1) > depth))
            here, above = starts[deep] + depth, starts[deep - 1] + depth
            same = np.zeros(len(sizes), bool)
            same[deep] = (source[here] == source[above]) & (share[here] == share[above])
            alike &= same
            edges = np.append(np.flatnonzero(~alike), len(sizes))
            times = total[edges[1:]] - total[edges[:-1]]
            node = sizes[edges[:-1]] > depth
            row, times = edges[:-1][node], times[node, None]
            if not depth or not len(row):
                continue
            up = starts[row][:, None] + np.arange(depth)
            own = (starts[row] + depth)[:, None]
            gain = (abs(share[up] - share[own]) - abs(share[up] - unused[own]) - abs(unused[up] - share[own])
                    + abs(unused[up] - unused[own])) * times
            pair = (lang[row][:, None] * len(names) + source[up]) * len(names) + source[own]
            found = _sums(pair.ravel(), gain.ravel())
            keys.append(found[0])
            values.append(found[1])
        key, value = np.concatenate(keys), np.concatenate(values)
        a, b = (names.take(pa.array(k)) for k in (key // len(names) % len(names), key % len(names))) if len(key) else (
            names.slice(0, 0), names.slice(0, 0))
        lang_of = langs.dictionary.take(pa.array(key // max(1, len(names)) ** 2))
        return pa.RecordBatch.from_arrays([lang_of, a, b, pa.array(value)], ["lang", "a", "b", "value"])

    return rows.select("lang", "path", "times").mapInArrow(per_batch(run, "path"), "lang string, a string, b string, value long")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The share of a term with ``count`` uses; null in a language without kept terms."""
    over, under = (c.cast("decimal(20,0)") for c in (count + 5, F.nullif(total + 5 * terms, F.lit(0))))
    return F.call_function("div", over * F.lit(1_000_000_000), under) + 1


def source_divergence(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far each source's wording is from each other source's, and the terms it favours.

    ``docs`` has text, lang and source; nulls count as ''. A language keeps the terms that at
    least ``least`` of its rows hold. Returns lang, source, part, item, value and rank: part
    'pair' has a row for every other source of the language, the farthest first; part 'term'
    has the ``top`` terms whose share exceeds the language's most. Ties go to the item that
    comes first in UTF-8. Sources without terms take part; in a language without kept terms
    all distances are 0. Repeated rows count each time.
    """
    clean = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = (term_counts(clean).repartition("lang", "term").groupBy("lang", "term", "source")
               .agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")))
    listed = counted.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("uses").alias("all_uses"), F.collect_list(F.struct("source", "uses")).alias("by"))
    kept = stored(listed.where(F.col("docs") >= least).drop("docs"), "kept-terms")
    uses = kept.select("lang", "term", "all_uses", F.inline("by"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all_uses").alias("lang_total"))
    totals = uses.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = clean.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = stored(groups.na.fill(0).select(
        "*", _share(F.lit(0), F.col("total"), F.col("terms")).alias("unused")), "source-groups")

    shares = stored(uses.join(groups, ["lang", "source"]).select(
        "lang", "term", "source", "unused", _share(F.col("uses"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("all_uses"), F.col("lang_total"), F.col("terms")).alias("lang_share")), "term-shares")

    other = groups.select("lang", F.col("source").alias("item"), F.col("unused").alias("item_unused"))
    apart = F.abs(F.col("unused") - F.col("item_unused"))
    both = [F.least("source", "item").alias("a"), F.greatest("source", "item").alias("b")]
    none = groups.join(other, "lang").where("source < item").select("lang", *both, (F.col("terms") * apart).alias("value"))
    once = shares.groupBy("lang", "source", "unused", "share").agg(F.count("*").alias("times"))
    one = once.join(other, "lang").where("source <> item").groupBy("lang", *both).agg(
        F.sum(F.col("times") * (F.abs(F.col("share") - F.col("item_unused")) - apart)).alias("value"))
    rows = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "share", "unused"))).alias("path"))
    begins = [F.get("path", F.lit(i)) for i in (0, 1)]
    tree = rows.groupBy("lang", "path").agg(F.count("*").alias("times")).repartitionByRange("lang", *begins, F.xxhash64("path"))
    two = tree_corrections(tree.sortWithinPartitions("lang", "path"))
    pairs = none.unionByName(one).unionByName(two).groupBy("lang", "a", "b").agg(
        F.coalesce(F.sum("value"), F.lit(0)).alias("value"))
    pairs = pairs.select("lang", F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")),
                                                  F.struct(F.col("b").alias("source"), F.col("a").alias("item")))), "value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    favoured = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"),
                                                         (F.col("share") - F.col("lang_share")).alias("value"))
    parts = [pairs.withColumn("rank", F.row_number().over(order)).withColumn("part", F.lit("pair")),
             favoured.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).withColumn("part", F.lit("term"))]
    return parts[0].unionByName(parts[1]).select("lang", "source", "part", "item", "value", "rank")


#: The result of source_divergence for documents, term by term for every pair of sources.
SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (
  SELECT row_number() OVER () AS r, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
), w AS (
  SELECT r, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM d
), k AS (
  SELECT lang, term, count(*) AS c FROM w GROUP BY ALL HAVING count(DISTINCT r) >= 30
), l AS (SELECT lang, count(*) AS v, sum(c) AS n FROM k GROUP BY lang),
c AS (SELECT lang, source, term, count(*) AS c FROM w SEMI JOIN k USING (lang, term) GROUP BY ALL),
g AS (
  SELECT g.lang, g.source, coalesce(sum(c), 0) AS n FROM (SELECT DISTINCT lang, source FROM d) g
  LEFT JOIN c USING (lang, source) GROUP BY ALL
), p AS (
  SELECT g.lang, g.source, k.term, coalesce(c.c, 0) AS c,
    1 + 1000000000 * (coalesce(c.c, 0) + 5)::HUGEINT // (g.n + 5 * v)::HUGEINT AS p,
    1 + 1000000000 * (k.c + 5)::HUGEINT // (l.n + 5 * v)::HUGEINT AS q
  FROM g JOIN k USING (lang) JOIN l USING (lang) LEFT JOIN c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term
), s AS (
  SELECT x.lang, x.source, y.source AS item, sum(abs(x.p - y.p)) AS value
  FROM p x JOIN p y ON x.lang = y.lang AND x.term = y.term AND x.source <> y.source GROUP BY ALL
), a AS (
  SELECT x.lang, x.source, 'pair' AS part, y.source AS item, coalesce(value, 0) AS value
  FROM g x JOIN g y ON x.lang = y.lang AND x.source <> y.source
  LEFT JOIN s ON s.lang = x.lang AND s.source = x.source AND s.item = y.source
  UNION ALL SELECT lang, source, 'term', term, p - q FROM p WHERE c > 0 AND p > q
), o AS (
  SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, encode(item)) AS rank FROM a
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INTEGER) AS rank
FROM o WHERE part = 'pair' OR rank <= 50
"""
