"""saldo: retail-bank ledger analytics on Spark.

Loads raw bank extracts (geography, calendar, customers, accounts and three
legacy movement tables), merges the movements into one ledger, audits the
data, and computes balance, daily, customer and ranking reports with
drill-downs. Every operator is a function from Spark DataFrames to a lazy
Spark DataFrame, planned by Catalyst and run by Spark.
"""

__version__ = "0.1.0"
