"""Run one salon job from the command line.

    python -m atelier JOB TABLE_FOLDER [--as-of 2026-06-16T10:00] [--wanted 2026-07-15]
                      [--price 3500] [--bride 2] [--until 2026-12-31] [--away 1]
                      [--folder PATH] [--output PATH] [--show 20]

With ``--output`` the result is written as Parquet to a new location;
otherwise its first rows are printed. Under ``spark-submit`` the session comes
from the submit options; run alone, Spark starts in local mode.
"""

from __future__ import annotations

import argparse
import dataclasses
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from atelier import jobs
from atelier.plans.settings import SNAPSHOT_RUN, DailyRun


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m atelier", description="Run one salon job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding brides.parquet, dresses.parquet, ...")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat, help="the moment the run reports on")
    parser.add_argument("--wanted", type=dt.date.fromisoformat, help="wanted date of the dress search")
    parser.add_argument("--price", type=int, help="requested price of the dress search")
    parser.add_argument("--bride", type=int, help="id of the bride to book")
    parser.add_argument("--until", type=dt.date.fromisoformat, help="day before which calendars are opened")
    parser.add_argument("--away", type=int, help="id of the seamstress whose open jobs are handed over")
    parser.add_argument("--folder", help="where a stream, backfill or booking keeps its tables; streams and backfills continue there")
    parser.add_argument("--output", help="write the result as Parquet to this new location")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    run: DailyRun = SNAPSHOT_RUN
    changes = {"as_of": args.as_of, "wanted_date": args.wanted, "price": args.price, "bride_id": args.bride, "calendar_until": args.until, "away_seamstress_id": args.away}
    run = dataclasses.replace(run, **{k: v for k, v in changes.items() if v is not None})

    spark = SparkSession.builder.appName(f"atelier-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    known = inspect.signature(fn).parameters
    given = {"run": run, "folder": args.folder, "out": args.folder}
    if args.folder and not {"folder", "out"} & set(known):
        parser.error(f"{args.job} keeps no tables")
    result = fn(spark, args.tables, **{name: value for name, value in given.items() if name in known})
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
