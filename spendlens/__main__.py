"""Run one job from the command line.

    python -m spendlens list
    python -m spendlens run JOB TABLES_DIR [--out PATH] [--show N]
    python -m spendlens stream TABLES_DIR OUT_DIR [--bootstrap-servers HOSTS]
                               [--interval "5 seconds" | --available-now]

``stream`` runs the three running reports (category metrics, city spend,
top customers) on the transaction topic until stopped; the topic is the
``message_log`` table of TABLES_DIR, or a Kafka cluster.  Each report keeps
its checkpoint and result under OUT_DIR and resumes from it.

The session comes from the environment (``spark-submit`` settings, or local
mode when run with plain ``python``).  ``--out`` writes the result as parquet;
otherwise the first rows are shown.  Job outputs and streaming checkpoints go
under ``spark.checkpoint.dir``, which must name a folder shared by the cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from spendlens.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="spendlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("tables_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    stream = sub.add_parser("stream", help="run the three running reports until stopped")
    stream.add_argument("tables_dir")
    stream.add_argument("out_dir")
    stream.add_argument("--bootstrap-servers")
    stream.add_argument("--interval", default="5 seconds")
    stream.add_argument("--available-now", action="store_true")
    stream.add_argument("--max-offsets-per-trigger", type=int)
    args = parser.parse_args(argv)
    if args.command == "stream":
        run_stream(args)
        return
    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = SparkSession.builder.appName(f"spendlens-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


def run_stream(args) -> None:
    from spendlens.plans.replay import report_status, run_streaming_reports
    from spendlens.sources.topics import TopicLog
    from spendlens.streaming.runner import Trigger

    spark = SparkSession.builder.appName("spendlens-streaming-reports").getOrCreate()
    if args.bootstrap_servers:
        options = {"maxOffsetsPerTrigger": str(args.max_offsets_per_trigger)} if args.max_offsets_per_trigger else {}
        log = TopicLog(bootstrap_servers=args.bootstrap_servers, options=options)
    else:
        log = TopicLog.table(args.tables_dir)
    customers = jobs.customer_dimension(spark, args.tables_dir)
    trigger = Trigger(available_now=args.available_now, interval=args.interval)
    results = run_streaming_reports(spark, log, customers, args.out_dir, trigger)
    report_status(spark, results).show(truncate=False)


if __name__ == "__main__":
    main()
