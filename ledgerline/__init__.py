"""ledgerline: a Spark-native daily ETL for company and market data.

Landed inputs (index constituents, listing pages, price / ESG / statement feed
fetches with their fetch log, review-service responses and review pages) are
turned into a checked star schema (company, year, financials, esg_scores,
stockprices, glassdoor_reviews), ranked reports and market analytics.

Everything is expressed as DataFrame plans so Catalyst can prune columns,
push filters into the Parquet scans and pick join strategies; Python runs
inside tasks only where HTML has to be parsed.
"""

__version__ = "0.1.0"
