"""Command line: ``python -m levyaudit <command> --input <dataset folder> ...``.

Commands:
  list                      names of the reports and jobs
  report NAME               run one report; print it or write it as Parquet
  load | validate | run-all | export | upsert
                            the dataset jobs, writing under --output
"""

from __future__ import annotations

import argparse
import sys

from levyaudit import queries
from levyaudit.plans import jobs
from levyaudit.session import build_session

JOBS = {
    "load": jobs.load_audit_dataset,
    "validate": jobs.validate_audit_dataset,
    "run-all": jobs.run_all_reports,
    "export": jobs.export_bi_datasets,
    "upsert": jobs.upsert_invoice_versions,
}


def _reports() -> list[str]:
    skip = {"AuditTables", "DataFrame", "SparkSession", "load_conformed", "read_table"}
    return sorted(n for n in dir(queries) if not n.startswith("_") and n not in skip and callable(getattr(queries, n)))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="levyaudit", description="Sales and use tax audit reports on Spark.")
    parser.add_argument("command", choices=["list", "report", *JOBS])
    parser.add_argument("name", nargs="?", help="report name for the report command")
    parser.add_argument("--input", help="dataset folder holding <table>.parquet")
    parser.add_argument("--output", help="output folder (Parquet for report, job output otherwise)")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints (spark.checkpoint.dir)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no --output is given")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(_reports()))
        return 0
    if not args.input:
        parser.error("--input is required")
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(args.master, **conf)
    if args.command == "report":
        if args.name not in _reports():
            parser.error(f"unknown report {args.name!r}; see the list command")
        df = getattr(queries, args.name)(spark, args.input)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
        return 0
    JOBS[args.command](spark, args.input, args.output).show(100, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
