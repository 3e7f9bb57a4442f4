"""Command line: list the ready-made jobs or run one and write its result.

    python -m tidemark list
    python -m tidemark run JOB BASE_DIR OUT_DIR [--format parquet] [--master local[8]]

``BASE_DIR`` holds the tables (``page_views.parquet``, ...); the result is
written to ``OUT_DIR`` with Spark's writer, from the executors.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys

import tidemark.plans


def jobs() -> dict:
    """Every plan function taking ``(spark, base_dir)``, by name."""
    found = {}
    for info in pkgutil.iter_modules(tidemark.plans.__path__):
        module = importlib.import_module(f"tidemark.plans.{info.name}")
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                if list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                    found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidemark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("base_dir")
    run.add_argument("out_dir")
    run.add_argument("--format", default="parquet")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name, fn in table.items():
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job}; see 'python -m tidemark list'", file=sys.stderr)
        return 2
    from tidemark.session import build_session

    spark = build_session(f"tidemark-{args.job}", master=args.master)
    table[args.job](spark, args.base_dir).write.mode("overwrite").format(args.format).save(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
