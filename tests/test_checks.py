"""Each planted violation of a warehouse rule is found, and clean tables give no rows."""

from ledgerline.operators import checks
from ledgerline.sources.jdbc import same_rows


def _tables(spark, company_rows, fact_rows):
    company = spark.createDataFrame(company_rows, "ticker string, ticker_id int")
    year = spark.createDataFrame([(1, "2012-01"), (2, "2012-02")], "month_year_id int, month_year string")
    fact = spark.createDataFrame(fact_rows, "index long, ticker_id int, month_year_id int")
    empty = fact.limit(0)
    return {"company": company, "year": year, "financials": fact, "esg_scores": empty, "stockprices": empty,
            "glassdoor_reviews": empty}


def test_clean_tables_pass(spark):
    tables = _tables(spark, [("AAA", 1), ("BBB", 2)], [(1, 1, 1), (2, 2, 2)])
    for found in checks.warehouse_checks(tables).values():
        assert found.count() == 0


def test_planted_violations_are_found(spark):
    # Made-up rows for the test: a repeated and a null company key, an orphan company reference,
    # an unknown month and a missing month reference.
    tables = _tables(spark, [("AAA", 1), ("AAB", 1), ("CCC", None)],
                     [(1, 1, 1), (2, 9, 2), (3, 1, 7), (4, 1, None)])
    found = checks.warehouse_checks(tables)
    keys = {(r.table, r.key_value, r.occurrences) for r in found["keys"].collect()}
    assert keys == {("company", "1", 2), ("company", None, 1)}
    refs = {(r.table, r.column, r.row_index, r.value) for r in found["references"].collect()}
    assert refs == {("financials", "ticker_id", 2, 9), ("financials", "month_year_id", 3, 7)}
    nulls = {(r.table, r.column, r.null_rows) for r in found["nulls"].collect()}
    assert nulls == {("company", "ticker_id", 1), ("financials", "month_year_id", 1)}


def test_same_rows_is_a_multiset_comparison(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(2, "x"), (1, None), (1, None)], "k int, v string")
    c = spark.createDataFrame([(2, "x"), (1, None)], "k int, v string")
    assert same_rows(a, b) and not same_rows(a, c)
