"""The dimensions, facts and reports agree with independent DuckDB statements of their rules."""

import pytest

from ledgerline.plans import dimensions, facts, reports
from ledgerline.sources import fetches
from tests.helpers import assert_same_rows

CASES = [
    (fetches.current_fetches_job, fetches.CURRENT_FETCHES_SQL),
    (dimensions.build_company, dimensions.BUILD_COMPANY_SQL),
    (facts.build_stockprices, facts.BUILD_STOCKPRICES_SQL),
    (facts.build_esg_scores, facts.BUILD_ESG_SCORES_SQL),
    (facts.build_financials, facts.BUILD_FINANCIALS_SQL),
    (facts.build_reviews, facts.BUILD_REVIEWS_SQL),
    (facts.rejected_fact_rows, facts.REJECTED_FACT_ROWS_SQL),
    (reports.rating_ranking, reports.RATING_RANKING_SQL),
    (reports.price_ranking, reports.PRICE_RANKING_SQL),
    (reports.esg_ranking, reports.ESG_RANKING_SQL),
    (reports.headquarters_ranking, reports.HEADQUARTERS_RANKING_SQL),
    (reports.daily_movers, reports.DAILY_MOVERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same_rows(job(spark, root), root, sql)
