"""Run one named query from the command line.

    python -m tarmac QUERY TABLES_DIR [--out PATH] [--show N]
    spark-submit --py-files tarmac.zip tarmac/__main__.py QUERY TABLES_DIR --out PATH

TABLES_DIR holds the tables as ``<name>.parquet``.  With ``--out`` the result
is written there as Parquet (replacing earlier output); otherwise its first
rows are printed.  ``--list`` prints the query names.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tarmac.plans import queries
from tarmac.session import apply_recommended_conf


def query_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(queries).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == queries.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tarmac", description="Run a named tarmac query.")
    parser.add_argument("query", nargs="?", help="query name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder with <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="print the query names and exit")
    args = parser.parse_args(argv)

    names = query_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.query not in names or not args.tables_dir:
        parser.error(f"give a query ({', '.join(names)}) and a tables folder")

    spark = SparkSession.builder.appName(f"tarmac {args.query}").getOrCreate()
    apply_recommended_conf(spark)
    result = getattr(queries, args.query)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
