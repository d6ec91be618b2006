"""Command-line entry points, for ``spark-submit`` or ``python -m headway``.

  batch         CSV recordings -> track table and per-vehicle summary table (both replaced)
  publish       summary table -> one JSON message per row on the summary topic
  risk-stream   summary topic -> risk topic (runs until stopped, or once with --once)
  alert-stream  risk topic -> alerts above a tolerance appended to the alert table

Tables are paths (Parquet) or catalog names; topics are folders, or Kafka topics with
``--topic-format kafka`` and ``--topic-option key=value`` options.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from headway.plans.batch import publish_summary_table, run_batch
from headway.streaming.jobs import start_alert_stream, start_risk_stream


def _options(pairs: list[str]) -> dict[str, str]:
    return dict(p.split("=", 1) for p in pairs)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="headway", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)

    b = sub.add_parser("batch", help="ingest CSV recordings and summarise vehicles")
    b.add_argument("--input", required=True, help="CSV file, folder or glob")
    b.add_argument("--output-table", required=True, help="track table")
    b.add_argument("--output-table2", required=True, help="per-vehicle summary table")
    b.add_argument("--fence-multiplier", type=float, default=1.5)
    b.add_argument("--key", action="append", choices=["file", "id"], default=None,
                   help="vehicle key column; repeat as --key file --key id to keep recordings apart")

    p = sub.add_parser("publish", help="publish the summary table to the summary topic")
    p.add_argument("--table", required=True)
    p.add_argument("--topic", required=True)

    for name, helptext in (("risk-stream", "score summaries"), ("alert-stream", "append alerts")):
        s = sub.add_parser(name, help=helptext)
        s.add_argument("--input-topic", required=True)
        s.add_argument("--checkpoint", required=True, help="folder for this query's progress")
        s.add_argument("--once", action="store_true", help="process what is available, then stop")
        s.add_argument("--trigger-seconds", type=float, default=None,
                       help="start a micro-batch at this interval (default: as soon as the last ends)")
        if name == "risk-stream":
            s.add_argument("--output-topic", required=True)
            s.add_argument("--output-option", action="append", default=[],
                           help="key=value option for the output topic's writer")
        else:
            s.add_argument("--output-table", required=True)
            s.add_argument("--risk-tolerance", type=float, required=True)

    for s in (p, *[sub.choices[n] for n in ("risk-stream", "alert-stream")]):
        s.add_argument("--topic-format", default="parquet")
        s.add_argument("--topic-option", action="append", default=[])

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"headway-{args.command}").getOrCreate()

    if args.command == "batch":
        run_batch(spark, args.input, args.output_table, args.output_table2, args.fence_multiplier,
                  tuple(args.key or ["id"]))
        return 0
    if args.command == "publish":
        publish_summary_table(spark, args.table, args.topic, args.topic_format, _options(args.topic_option))
        return 0
    if args.once:
        trigger = {"availableNow": True}
    elif args.trigger_seconds:
        trigger = {"processingTime": f"{args.trigger_seconds} seconds"}
    else:
        trigger = None
    options = _options(args.topic_option)
    if args.command == "risk-stream":
        query = start_risk_stream(spark, args.input_topic, args.output_topic, args.checkpoint, trigger,
                                  args.topic_format, options, sink_options=_options(args.output_option))
    else:
        query = start_alert_stream(spark, args.input_topic, args.output_table, args.risk_tolerance,
                                   args.checkpoint, trigger, args.topic_format, options)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
