"""Command line: run the batch jobs against a folder of input tables.

    python -m tradeledger rebuild  INPUTS OUTPUT     # every output table
    python -m tradeledger audits   INPUTS OUTPUT     # quarantines and file audits
    python -m tradeledger load     INPUTS STATE      # add new trade files to a stored table
    python -m tradeledger versions INPUTS STATE      # upsert new trade files by ticket
    python -m tradeledger job NAME INPUTS OUTPUT     # one named job, written as Parquet
    python -m tradeledger jobs                       # list the named jobs

Run it with ``spark-submit`` (or plain ``python`` for a local session); the
session's own settings apply, with the recommended adaptive-execution
settings added.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def job_names() -> list[str]:
    from tradeledger.plans import queries
    return sorted(name for name, fn in inspect.getmembers(queries, inspect.isfunction)
                  if fn.__module__ == queries.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tradeledger", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("rebuild", "audits", "load", "versions"):
        p = sub.add_parser(name)
        p.add_argument("inputs")
        p.add_argument("output")
    p = sub.add_parser("job")
    p.add_argument("name")
    p.add_argument("inputs")
    p.add_argument("output")
    sub.add_parser("jobs")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(job_names()))
        return 0

    from tradeledger.session import apply_recommended_conf, shuffle_partitions_for
    spark = SparkSession.builder.appName(f"tradeledger-{args.command}").getOrCreate()
    apply_recommended_conf(spark)
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(spark, args.inputs)))
    if args.command == "rebuild":
        from tradeledger.plans.rebuild import rebuild_portfolios
        rebuild_portfolios(spark, args.inputs, args.output).show(truncate=False)
    elif args.command == "audits":
        from tradeledger.plans.audits import write_audit_tables
        write_audit_tables(spark, args.inputs, args.output).show(truncate=False)
    elif args.command == "load":
        from tradeledger.plans.incremental import TradeFileLoader
        from tradeledger.plans.ledger import Ledger
        ledger = Ledger(spark, args.inputs)
        TradeFileLoader(spark, args.output, ledger.rules).load(ledger.merged_trades).show(truncate=False)
    elif args.command == "versions":
        from tradeledger.plans.ledger import Ledger
        from tradeledger.plans.versions import store_trade_files
        store_trade_files(Ledger(spark, args.inputs).merged_trades, args.output)
    else:
        if args.name not in job_names():
            parser.error(f"unknown job {args.name}; see `python -m tradeledger jobs`")
        from tradeledger.plans import queries
        from tradeledger.sources.sinks import write_table
        write_table(getattr(queries, args.name)(spark, args.inputs), args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
