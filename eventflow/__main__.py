"""Command line: run one query over a table folder and write its result.

    python -m eventflow events.abandoned_checkouts /data/clickstream /out/abandoned --format parquet
    python -m eventflow journeys.funnel_conversion /data/clickstream /out/funnel --param unit=user_id

The first argument names a query in ``eventflow.plans`` as ``module.function``.
``--param name=value`` passes keyword parameters (numbers are converted).
"""

from __future__ import annotations

import argparse
import importlib

from eventflow.session import build_session


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m eventflow", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="module.function in eventflow.plans, e.g. events.abandoned_checkouts")
    parser.add_argument("folder", help="folder holding the input tables (<name>.parquet)")
    parser.add_argument("output", help="where to write the result (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--param", action="append", default=[], help="keyword parameter as name=value")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    args = parser.parse_args(argv)

    module_name, function_name = args.query.rsplit(".", 1)
    query = getattr(importlib.import_module(f"eventflow.plans.{module_name}"), function_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(master=args.master)
    result = query(spark, args.folder, **{k: _value(v) for k, v in params.items()})
    result.write.mode("errorifexists").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
