"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files clickscope.zip clickscope/__main__.py hot_items.hot_items /data/logs /data/out/trending
    python -m clickscope visitors.hourly_distinct_users /data/logs /data/out/visitors --conf spark.sql.shuffle.partitions=400
    python -m clickscope jobs.stream_hot_items /data/incoming /data/out/trending --param root=/shared/jobs/trending

The job is named as ``<module>.<function>`` of ``clickscope.plans`` or
``clickscope.streaming``; ``--param name=value`` passes keyword arguments
(integers are converted), and ``--conf key=value`` sets session options.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from clickscope.session import RECOMMENDED_CONF, build_session

PACKAGES = ("clickscope.plans", "clickscope.streaming")


def resolve(name: str):
    """The job function for ``<module>.<function>``."""
    module_name, _, function_name = name.rpartition(".")
    if not module_name:
        raise SystemExit(f"name the job as <module>.<function>, not {name!r}")
    for package in PACKAGES:
        try:
            module = importlib.import_module(f"{package}.{module_name}")
        except ModuleNotFoundError:
            continue
        if hasattr(module, function_name):
            return getattr(module, function_name)
    raise SystemExit(f"no job {name!r} in {', '.join(PACKAGES)}")


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="clickscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function>, e.g. hot_items.hot_items")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    parser.add_argument("--param", action="append", default=[], help="keyword argument name=value")
    parser.add_argument("--conf", action="append", default=[], help="session option key=value")
    parser.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)

    job = resolve(args.job)
    params = dict(p.split("=", 1) for p in args.param)
    conf = dict(c.split("=", 1) for c in args.conf)
    if args.master:
        spark = build_session(args.master, app_name=f"clickscope {args.job}", extra_conf=conf)
    else:
        spark = _submitted_session(conf)
    result = job(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    result.write.mode("errorifexists").parquet(args.output)


def _submitted_session(conf: dict):
    """The session of a spark-submit launch, with the recommended settings added."""
    builder = SparkSession.builder
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


if __name__ == "__main__":
    main()
