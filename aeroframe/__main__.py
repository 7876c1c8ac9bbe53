"""Command-line jobs: ``python -m aeroframe <command> --tables <folder> ...``.

On a cluster, ship the package with ``spark-submit --py-files aeroframe.zip``
and submit this file as the application.

Commands:

* ``train`` - train on the history, save the bundle, print the class report.
* ``serve`` - score the request records continuously into the keyed store
  (processing-time trigger; stops only when the query is stopped). With
  ``--model`` it loads what ``train --model`` saved and reads no history.
* ``compact`` - fold the finished batches of a store that ``serve`` fills into
  its buckets, while it goes on; lists replaced folders of stopped processes.
* ``run <job>`` - run any table job and write its result as Parquet.
"""

from __future__ import annotations

import argparse
import time

from pyspark.sql import SparkSession

from aeroframe.plans import history_jobs, model_jobs, request_jobs, service_jobs, store_jobs, upkeep_jobs
from aeroframe.plans.model import DelayModel
from aeroframe.plans.model_jobs import history_model
from aeroframe.session import new_work_dir, use_utc
from aeroframe.sources import messages
from aeroframe.sources.sinks import upsert_to_cassandra
from aeroframe.streaming import jobs as stream_jobs
from aeroframe.streaming.scoring import ScoringPaths, response_store, start_scoring

JOB_MODULES = [history_jobs, model_jobs, request_jobs, store_jobs, service_jobs, upkeep_jobs, stream_jobs]


def find_job(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="aeroframe", description="Flight-delay analytics and prediction on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    train = sub.add_parser("train", help="train on the history, save the bundle, print the class report")
    train.add_argument("--tables", required=True)
    train.add_argument("--model", help="folder to save the model in (default: one under the shared folder)")
    serve = sub.add_parser("serve", help="score request records continuously into the keyed store")
    source = serve.add_mutually_exclusive_group(required=True)
    source.add_argument("--model", help="folder of a saved model")
    source.add_argument("--tables", help="folder with flight_history to train a model on first")
    arriving = serve.add_mutually_exclusive_group(required=True)
    arriving.add_argument("--records", help="folder the request records arrive in")
    arriving.add_argument("--kafka", help="bootstrap servers of the request topic (needs the Kafka connector)")
    serve.add_argument("--topic", default="flight_delay_requests", help="request topic, with --kafka")
    serve.add_argument("--max-offsets-per-trigger", type=int, help="records per micro-batch, with --kafka")
    serve.add_argument("--cassandra", metavar="KEYSPACE.TABLE", help="table that also gets the responses (needs the Cassandra connector)")
    serve.add_argument("--state", help="folder for checkpoint and store (default: new under the shared folder)")
    serve.add_argument("--trigger", default="10 seconds", help="micro-batch interval")
    serve.add_argument("--preview", type=int, default=0, help="rows of each micro-batch to print")
    serve.add_argument("--max-files-per-trigger", type=int, help="record files per micro-batch")
    compact = sub.add_parser("compact", help="compact the store of a serving process while it goes on")
    compact.add_argument("--state", required=True, help="folder given to serve")
    compact.add_argument("--every", type=int, metavar="SECONDS", help="go on compacting at this interval (default: once)")
    run = sub.add_parser("run", help="run one table job and write its result as Parquet")
    run.add_argument("job", help="job name, e.g. airline_profile or prediction_lookup")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"aeroframe-{args.command}").getOrCreate()
    use_utc(spark)
    if args.command == "train":
        model_jobs.train_delay_model(spark, args.tables, args.model).show()
        model = history_model(spark, args.tables)
        print("Nulls per column:", model.meta["nulls"])
        print("Model saved in", model.meta["path"])
    elif args.command == "serve":
        model = DelayModel.load(args.model) if args.model else history_model(spark, args.tables)
        paths = ScoringPaths(args.state or new_work_dir(spark, "service"))
        if args.kafka:
            records = messages.kafka_record_stream(spark, args.kafka, args.topic, args.max_offsets_per_trigger)
        else:
            records = messages.record_stream(spark, args.records, args.max_files_per_trigger)
        deliver = (lambda rows: upsert_to_cassandra(rows, *args.cassandra.split(".", 1))) if args.cassandra else None
        query = start_scoring(records, model, paths, available_now=False, processing_time=args.trigger,
                              preview_rows=args.preview, deliver=deliver)
        print(f"scoring into {paths.store} (checkpoint {paths.checkpoint})")
        query.awaitTermination()
    elif args.command == "compact":
        responses = response_store(spark, ScoringPaths(args.state))
        while True:
            version = responses.compact(spark)
            print(f"version {version.number} covers batches up to {version.last}; left by other processes:", responses.remove_replaced(spark))
            if not args.every:
                break
            time.sleep(args.every)
    else:
        find_job(args.job)(spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
