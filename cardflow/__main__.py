"""Run one job by name: ``python -m cardflow JOB TABLES_DIR [--out PATH] [--show N]``.

Without ``--out`` the first rows are printed; with it the full result is
written as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from cardflow.plans import analytics, archive, customers, live, records, serving, streams, transactions
from cardflow.session import CLUSTER_SETTINGS, build_session

MODULES = [transactions, serving, archive, records, analytics, customers, streams, live]


def jobs() -> dict:
    """Every public function of the plan modules taking (spark, tables_dir) and returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and list(sig.parameters)[:2] == ["spark", "tables_dir"] \
                    and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main() -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="cardflow", description=__doc__)
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", default=None,
                        help="Spark master; default: the launcher's, or local[*]")
    parser.add_argument("--cluster", action="store_true", help="apply the cluster settings")
    args = parser.parse_args()
    spark = build_session(args.master, settings=CLUSTER_SETTINGS if args.cluster else None)
    result = available[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
