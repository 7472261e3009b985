"""Stages that drop or repeat whole rows keep their columns and count equal rows
right. All texts are made up for the tests."""

from collections import Counter

from pyspark.sql import functions as F

from fiscal_lens.llm.mixing import mixed_documents
from fiscal_lens.llm.near_duplicates import without_near_duplicates
from fiscal_lens.llm.text import repeated_rows, row_key
from fiscal_lens.session import materialize

TEXT = "one two three four five six seven eight nine ten"
SCHEMA = "doc_id long, text string, source string, key string, row int, n int"
ROWS = [
    (1, TEXT, "a", "x", 1, None),
    (1, TEXT, "a", "x", 1, None),  # an equal row
    (1, "another text with quite different words in it", "a", None, 2, 3),  # the id again
    (2, TEXT, "b", "y", None, 4),  # an equal text
    (None, None, "b", "z", 5, 5),
    (None, "b", None, "z", 5, 5),  # the same values, nulls elsewhere
    (3, "", None, None, None, None),
]


def _docs(spark):
    return materialize(spark.createDataFrame(ROWS, SCHEMA))


def test_rows_come_as_often_as_wanted(spark):
    docs = _docs(spark)
    copies = docs.select(row_key(docs).alias("key"), "doc_id").groupBy("key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max(F.coalesce("doc_id", F.lit(0))).alias("n")
    )
    assert copies.count() == 6
    got = Counter(tuple(r) for r in repeated_rows(docs, materialize(copies)).collect())
    assert got == {ROWS[0]: 1, ROWS[2]: 1, ROWS[3]: 2, ROWS[6]: 3}


def test_one_document_of_each_group_stays(spark):
    docs = _docs(spark)
    got = without_near_duplicates(docs)
    assert got.schema == docs.schema
    assert Counter(tuple(r) for r in got.collect()) == Counter([ROWS[0], *ROWS[2:3], *ROWS[4:]])
    assert without_near_duplicates(materialize(docs.limit(0))).count() == 0


def test_the_mix_repeats_whole_rows(spark):
    docs = _docs(spark)
    got = mixed_documents(docs)
    assert got.schema == docs.schema
    found = Counter(tuple(r) for r in got.collect())
    assert found and set(found) <= set(ROWS)
    assert all(n <= 3 * ROWS.count(row) for row, n in found.items())
    assert not any(row in found for row in (ROWS[4], ROWS[6]))  # no words, nothing to take
    assert mixed_documents(materialize(docs.limit(0))).count() == 0
