"""Command line: list the reports, or run one over a folder of warehouse tables.

    python -m growthlens list
    python -m growthlens run email_experiment_readout --tables /data/warehouse --show 20
    python -m growthlens run inputs_by_period --tables /data/warehouse --out /data/reports/inputs_by_period
    python -m growthlens run arm_balance --tables /data/warehouse --show 2 --set EMAIL_START="2025-05-01 00:00:00"
"""

from __future__ import annotations

import argparse
import ast

from growthlens.plans import params
from growthlens.plans.catalog import reports
from growthlens.session import build_session


def set_parameters(settings: list[str]) -> None:
    """Give business parameters (``NAME=value``, see ``growthlens.plans.params``) other values for this run."""
    for setting in settings:
        name, _, text = setting.partition("=")
        if not name.isupper() or not hasattr(params, name):
            raise ValueError(f"unknown parameter: {name}")
        setattr(params, name, text if isinstance(getattr(params, name), str) else ast.literal_eval(text))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="growthlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports")
    run = sub.add_parser("run", help="run one report")
    run.add_argument("report")
    run.add_argument("--tables", required=True, help="folder with one Parquet dataset per table")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                     help="another value for a business parameter, such as an experiment id or a date")
    args = parser.parse_args(argv)
    catalog = reports()
    if args.command == "list":
        for name, fn in catalog.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return
    set_parameters(args.set)
    spark = build_session(master=args.master)
    df = catalog[args.report](spark, args.tables)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
