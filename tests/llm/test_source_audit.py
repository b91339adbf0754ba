"""The source audit against the same question in SQL."""

import pytest

from shelfwise.llm.source_audit import source_audit, source_divergence
from shelfwise.llm.source_audit_sql import SOURCE_AUDIT_SQL
from tests.oracle import assert_same_rows, check_against_sql


def test_audit_equals_sql(spark, folder):
    check_against_sql(source_audit(spark, folder), SOURCE_AUDIT_SQL, folder)


@pytest.fixture(scope="module")
def made(spark):
    """Documents made up for the test: a hot text, nulls, groups without terms, a language without kept ones."""
    rows = [("Äpfel and And pears-42 \x00", "en", s) for s in ["a"] * 9 + ["b", None]]
    rows += [(None, "en", "empty"), ("", "en", "empty"), ("rare word", "en", "b"), ("ĀĂ and", "en", "c")]
    rows += [("unique", "de", s) for s in "ab"] + [("and " * 5000, None, "a")] * 12 + [("and or", None, "é")]
    return spark.createDataFrame([(*r, "clash") for r in rows],
                                 "text string, lang string, source string, term string")


def test_odd_rows_equal_sql(spark, made, tmp_path):
    made.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    (part,) = (tmp_path / "documents.parquet").glob("*.parquet")
    import duckdb
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{part}'")
    found = source_divergence(made.repartition(5))
    assert_same_rows(found.toPandas(), con.execute(SOURCE_AUDIT_SQL).df())


def test_empty_table_gives_no_rows(made):
    assert source_divergence(made.limit(0)).count() == 0
