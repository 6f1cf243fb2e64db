"""Allow or block URLs: listed host and path rules first, then rules learned from labels.

The learned part mines token combinations of labelled URLs with FP-growth. Combinations that
point to blocked pages often enough and surely enough become rules. An inverted index from
tokens to rules finds the rules whose tokens a URL holds all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LABEL = "label:block"
#: Parts that the pages of one token set are spread over when its verdict is joined.
SPREAD = 32
MIN_SUPPORT, MIN_ROWS, MIN_CONFIDENCE = 0.002, 20, 0.8

#: (rule, verdict); the part before the first slash is the host, the rest the path's start.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def host_of(url: str | Column) -> Column:
    """Text after the first ``://`` up to a slash, question mark or hash, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: str | Column) -> Column:
    """Text after the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: str, path: str, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest listed rule that fits, as struct (rule, verdict), or null.

    A rule fits its host and all subdomains if the path starts with the rule's path.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, start = rule.partition("/")
        fits = ((F.col(host) == name) | F.col(host).endswith("." + name)) & F.col(path).startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def tokens_of(host: str, path: str) -> Column:
    """Distinct tokens of a URL, in order: host labels, path words (numbers become one token)."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.transform(F.split(F.regexp_replace(F.lower(path), "[0-9]+", "0"), "[^\\p{L}\\p{N}-]+"),
                        lambda x: F.concat(F.lit("path:"), x))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, words), lambda x: ~x.endswith(":"))))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_rows: int = MIN_ROWS,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that point to blocked pages, as (rule_id, tokens, confidence).

    ``labelled`` has tokens (array) and blocked (boolean). A rule needs ``min_support`` of
    all labelled URLs and ``min_rows`` of them, and ``min_confidence`` of the URLs with its
    tokens must be blocked.
    """
    baskets = labelled.select(F.when(F.col("blocked"), F.array_append("tokens", F.lit(LABEL)))
                              .otherwise(F.col("tokens")).alias("items"))
    rows = baskets.count()
    empty = labelled.sparkSession.createDataFrame([], "rule_id long, tokens array<string>, confidence double")
    if not rows:
        return empty
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, max(min_support, min_rows / rows)),
                     minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where((F.col("consequent")[0] == LABEL))
    return rules.select(F.xxhash64(F.array_sort("antecedent")).alias("rule_id"),
                        F.col("antecedent").alias("tokens"), "confidence")


def learned_blocks(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The ``token_sets`` (distinct arrays ``tokens``) that hold all tokens of some rule.

    The inverted index lists each rule under every token it has; a rule matches where as
    many of its tokens turn up as it has.
    """
    index = rules.select("rule_id", F.size("tokens").alias("needed"), F.explode("tokens").alias("token"))
    return (token_sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
            .groupBy("tokens", "rule_id", "needed").count().where(F.col("count") == F.col("needed"))
            .select("tokens").distinct())


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Verdict on every url of ``pages`` (page_id, url).

    ``labelled`` has url and blocked. Returns page_id, host, path, rule (the listed rule
    that decides, else null) and verdict: the rule's, or else block where a learned rule
    matches, or else allow. A null url or one without ``://`` has an empty host and path and
    is allowed. Equal token sets are judged once, however many pages share them, and the
    pages of a common one are spread over several tasks to get its verdict.
    """
    def parsed(df: DataFrame, *keep: str) -> DataFrame:
        rows = df.select(*keep, host_of("url").alias("host"), path_of("url").alias("path"))
        return rows.withColumn("tokens", tokens_of("host", "path"))

    learned = mine_rules(parsed(labelled.where(F.col("blocked").isNotNull()), "blocked"))
    rows = parsed(pages, "page_id", "url").withColumn("listed", listed_rule("host", "path", rules))
    blocked = learned_blocks(rows.where("listed is null").select("tokens").distinct(), learned)
    verdicts = blocked.select("tokens", F.lit("block").alias("learned"),
                              F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    judged = rows.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD))).join(verdicts, ["tokens", "part"], "left")
    return judged.select("page_id", "host", "path", F.col("listed.rule").alias("rule"),
                         F.coalesce("listed.verdict", "learned", F.lit("allow")).alias("verdict"))
