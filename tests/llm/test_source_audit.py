import os
import random

import duckdb
import pytest
from corpus import odd_texts

from tidewatch.llm import jobs
from tidewatch.llm.source_audit import SOURCE_DIVERGENCE_SQL, source_divergence


def reference(documents, least=30, top=50):
    """The stated sums, term by term; ``documents`` is a DuckDB relation's SQL or a pandas frame."""
    con = duckdb.connect()
    if isinstance(documents, str):
        con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{documents}')")
    else:
        con.register("documents", documents)
    return sorted(con.execute(SOURCE_DIVERGENCE_SQL.replace(">= 30", f">= {least}").replace("<= 50", f"<= {top}")).fetchall())


@pytest.mark.parametrize("seed,least", [(1, 2), (2, 1), (3, 9)])
def test_divergence_of_made_up_sources(spark, seed, least):
    pick = random.Random(seed)
    rows = [(t, "en", "odd") for t in odd_texts()] + [(None, None, None), ("", "xx", "a"), ("12 - 3", "xx", "b"), ("BÄr bär", None, "")]
    for _ in range(300):
        words = [pick.choice("abcdefgh") * pick.randrange(1, 4) for _ in range(pick.randrange(30))]
        rows.append((" ".join(words), pick.choice(["en", "fr", None]), pick.choice(["s", "t", "ü", "\U0001F600", "￮", None, "S"])))
    docs = spark.createDataFrame([(i % 50, *r, 1, 2) for i, r in enumerate(rows)],
                                 "doc_id int, text string, lang string, source string, value int, rank int")
    got = sorted(map(tuple, source_divergence(docs, least, 5).collect()))
    assert got == reference(docs.toPandas(), least, 5)


def test_divergence_of_stored_and_of_no_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert sorted(map(tuple, jobs.source_wording(spark, tables).collect())) == reference(f"{tables}/documents.parquet")
    assert source_divergence(docs.limit(0)).count() == 0
