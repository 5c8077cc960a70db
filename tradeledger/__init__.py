"""Rebuild investor portfolios from stock exchange records on Spark.

Trades, an opening holdings snapshot and daily prices go in; cleaned trades,
signed trade legs, corporate-action adjusted daily and monthly positions,
ownership statistics and data-quality reports come out. Every job is a lazy
DataFrame built from built-in Spark functions.
"""

__version__ = "0.1.0"
