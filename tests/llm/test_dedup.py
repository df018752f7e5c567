"""Exact and line deduplication against reference SQL and small hand-worked tables."""

from __future__ import annotations

import duckdb
import pytest

from basketlens.llm import exact_dedup, line_dedup


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", [
    (exact_dedup.exact_duplicates_at, exact_dedup.EXACT_DUPLICATES_SQL),
    (line_dedup.repeated_lines_dropped_at, line_dedup.REPEATED_LINES_DROPPED_SQL)])
def test_matches_reference_sql(spark, data_root, which, query, sql):
    folder = f"{data_root}/{which}"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    assert sorted(map(tuple, query(spark, folder).collect())) == sorted(con.execute(sql).fetchall())


def test_exact_groups_by_hand(spark):
    docs = spark.createDataFrame(
        [(5, "a  b"), (2, "a\tb"), (7, "a c"), (8, None), (9, ""), (None, "a b"), (2, "a\tb"), (4, "A b"),
         (10, "\n"), (11, "  ")], "doc_id long, text string").selectExpr("*", "1 AS keep_id", "2 AS count")
    rows = {(r["doc_id"], r["keep_id"], r["group_size"], r["kept"])
            for r in exact_dedup.duplicate_groups(docs).collect()}
    assert rows == {(5, 2, 4, False), (2, 2, 4, True), (None, 2, 4, False), (7, 7, 1, True), (4, 4, 1, True),
                    (8, 8, 2, True), (9, 8, 2, False), (10, 10, 2, True), (11, 10, 2, False)}
    left = exact_dedup.drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [2, 4, 7, 8, 10]


def test_lines_by_hand(spark):
    docs = spark.createDataFrame(
        [(1, "Menu\nalpha\n\n menu "), (2, "menu\t\nbeta"), (3, "MENU"), (4, "É\né"), (5, None), (None, "x\nmenu"),
         (1, "Menu\nalpha\n\n menu ")], "doc_id long, text string").selectExpr("*", "0 AS positions", "0 AS hash")
    got = line_dedup.drop_repeated_lines(docs, min_documents=4)
    assert got.columns == docs.columns + ["n_lines", "n_dropped", "kept_text"]
    rows = sorted((r["doc_id"] or 0, r["n_lines"], r["n_dropped"], r["kept_text"]) for r in got.collect())
    assert rows == [(0, 2, 1, "x"), (1, 4, 2, "alpha\n"), (1, 4, 2, "alpha\n"), (2, 2, 1, "beta"),
                    (3, 1, 1, ""), (4, 2, 0, "É\né"), (5, 1, 0, "")]


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
