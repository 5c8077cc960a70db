"""Writing the data-quality tables next to the batch outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeledger.operators import holdings as hold
from tradeledger.operators import quality as qa
from tradeledger.plans.ledger import FIRST_TRADING_DATE, Ledger
from tradeledger.sources.sinks import write_sorted, write_table

AUDIT_TABLES = [
    "holding_bucket_totals", "holding_bucket_quarantine", "trade_quarantine", "rows_per_file",
    "settlement_mismatch_report", "late_trade_rows", "duplicate_ticket_report", "ordered_ledger_export",
]


def write_audit_tables(spark: SparkSession, inputs_root: str, output_root: str) -> DataFrame:
    """Write every audit table under ``output_root``; return ``table, n_rows``.

    The rows set aside by the quarantines stay in the batch: the audits report
    them, they do not filter them.
    """
    ledger = Ledger(spark, inputs_root)
    ledger.inputs.check_all()
    merged = ledger.merged_trades
    out = output_root.rstrip("/")
    tables = {
        "holding_bucket_totals": ledger.holding_totals,
        "holding_bucket_quarantine": hold.holding_quarantine(ledger.inputs.holding_snapshot),
        "trade_quarantine": qa.trade_quarantine(merged, FIRST_TRADING_DATE),
        "rows_per_file": qa.rows_per_file(merged),
        "settlement_mismatch_report": qa.settlement_mismatch_report(merged),
        "late_trade_rows": qa.late_trade_rows(merged),
        "duplicate_ticket_report": qa.duplicate_ticket_report(merged),
    }
    for name, df in tables.items():
        write_table(df, f"{out}/{name}")
    write_sorted(ledger.legs, f"{out}/ordered_ledger_export",
                 [F.asc_nulls_first("date"), F.asc_nulls_first("accountId")])
    rows = [(name, spark.read.parquet(f"{out}/{name}").count()) for name in AUDIT_TABLES]
    return spark.createDataFrame(rows, "table string, n_rows bigint")
