"""Subscription-revenue analytics on Spark.

The package turns a ledger of signed subscription changes, daily exchange
rates and a product catalog into monthly recurring revenue (MRR) reports.
Every job is a function from DataFrames to a lazy DataFrame, built from
built-in Spark expressions so Catalyst plans the whole thing.

Subpackages:

- ``sources``: declared schemas, table readers and writers, report files,
  resumable ingestion.
- ``functions``: column expressions for calendars, money and rate parsing.
- ``operators``: reusable DataFrame operators (bucketed balances, currency
  conversion, catalog labels, ranking, reconciliation, ledger checks).
- ``plans``: the revenue jobs themselves, one function per report.
- ``streaming``: Structured Streaming and incremental jobs over landed files.
"""

from revmetrics.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
