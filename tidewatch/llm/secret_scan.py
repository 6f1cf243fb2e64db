"""Find secrets in documents: a pattern proposes candidates, a random forest drops false alarms.

Candidates are long runs of characters that keys and tokens are made of. The forest judges
them by their length, how often the kind of character changes, how much of them ordinary
words cover, whether they are part of a path or address, and the words around them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of at least 16 key characters that no such character precedes.
CANDIDATE = "(?<![A-Za-z0-9+/=_-])[A-Za-z0-9+/=_-]{16,}+"
BEFORE, AFTER = 40, 8

#: Words that name a secret, and words that name harmless long strings.
SECRET_WORDS = "api|auth|bearer|credential|key|pass|passwd|password|private|pwd|secret|token"
HARMLESS_WORDS = "blob|checksum|commit|digest|etag|hash|id|md5|order|revision|sha1|sha256|uuid|version"

#: Frequent letter groups of ordinary words; random strings hold few of them.
COMMON_PARTS = "ing|tion|ent|the|and|ver|con|pro|ter|est|all|com|str|ung|sch|ein|eur|ado|cion|ment"

FEATURES = ("length", "digit_share", "upper_share", "transitions", "dictionary", "in_path", "assigned",
            "secret_word", "harmless_word")


def find_candidates(docs: DataFrame) -> DataFrame:
    """Every candidate of every whole text: doc_id, start (from 0), candidate, before, after.

    The texts between the candidates give each one's neighbourhood, and with their lengths
    its place. Null and empty texts have no candidates.
    """
    rows = (docs.select("doc_id", "text", F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("found"))
            .where(F.size("found") > 0).withColumn("between", F.split("text", CANDIDATE)))
    gaps = F.zip_with("between", F.concat(F.array(F.lit("")), "found"), lambda gap, last: F.length(last) + F.length(gap))
    starts = F.aggregate(gaps, F.array(F.lit(0)), lambda a, n: F.array_append(a, F.element_at(a, -1) + n))
    rows = rows.select("doc_id", "between", starts.alias("starts"), F.posexplode("found").alias("place", "candidate"))
    before, after = F.get("between", F.col("place")), F.get("between", F.col("place") + 1)
    return rows.select("doc_id", F.get("starts", F.col("place") + 1).alias("start"), "candidate",
                       F.right(before, F.lit(BEFORE)).alias("before"), F.left(after, F.lit(AFTER)).alias("after"))


def with_features(findings: DataFrame) -> DataFrame:
    """``findings`` (candidate, before, after) with the forest's inputs as columns."""
    text, size = F.col("candidate"), F.length("candidate")

    def share(pattern: str) -> Column:
        return (size - F.length(F.regexp_replace(F.lower(text), pattern, ""))) / size

    def has(column: str, pattern: str) -> Column:
        return F.coalesce(F.col(column).rlike(pattern), F.lit(False)).cast("double")

    changes = F.regexp_count(text, F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])|[A-Z](?=[a-z])"))
    return findings.withColumns({
        "length": size.cast("double"), "digit_share": share("[0-9]+"),
        "upper_share": (size - F.length(F.regexp_replace(text, "[A-Z]+", ""))) / size,
        "transitions": changes / size, "dictionary": share(COMMON_PARTS),
        "in_path": F.greatest(has("before", "[/.@#]$"), has("after", "^[/.@]"), has("candidate", "/.*/")),
        "assigned": has("before", "[=:]\\s*[\"']?$"),
        "secret_word": has("before", f"(?i)({SECRET_WORDS})[^A-Za-z]*$"),
        "harmless_word": has("before", f"(?i)({HARMLESS_WORDS})[^A-Za-z]*$")})


def train(findings: DataFrame, trees: int = 30, depth: int = 6, seed: int = 42) -> PipelineModel:
    """Fit the forest on labelled findings: candidate, before, after, label (1: a secret)."""
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, seed=seed)
    rows = with_features(findings.where("candidate is not null and label is not null")
                         .withColumn("label", F.col("label").cast("double")))
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(rows)


def scan(docs: DataFrame, model: PipelineModel, threshold: float = 0.5) -> DataFrame:
    """The secrets in ``docs`` (doc_id, text): doc_id, start, length, candidate, score.

    One row per occurrence whose score, the forest's probability, reaches ``threshold``.
    """
    judged = model.transform(with_features(find_candidates(docs)))
    return (judged.withColumn("score", vector_to_array("probability")[1]).where(F.col("score") >= threshold)
            .select("doc_id", "start", F.col("length").cast("int").alias("length"), "candidate", "score"))
