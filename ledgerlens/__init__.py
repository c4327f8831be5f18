"""ledgerlens: business analytics on Spark DataFrames.

Three star-schema domains are covered:

* P&L: a bank's daily postings against a monthly budget (income statement,
  variance, year-to-date and prior-period measures, report roll-ups).
* Membership: a gym's member sheet (churn, retention, risk scoring, revenue).
* Warehouse: SaaS subscriptions and monthly snapshots, a general ledger and
  supply-chain order lines and stock (dashboard queries and their re-aggregations).

Every operator is a plain function from DataFrames to a DataFrame built from
Spark's own expressions, so Catalyst plans it and it runs unchanged on a laptop
or a cluster.  ``*_job(spark, root)`` functions read the tables from a folder
and run one report end to end.
"""

__version__ = "0.1.0"
