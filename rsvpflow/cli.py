"""Command line: run a named job over a folder of tables, or start the live application.

    python -m rsvpflow.cli list
    python -m rsvpflow.cli run response_counts --tables /data/rsvp --out /data/out/response_counts
    python -m rsvpflow.cli app --servers broker:9092 --topic rsvps --root hdfs:///rsvp
"""

from __future__ import annotations

import argparse
import inspect
import json
from pathlib import Path

from rsvpflow.plans import analytics, changelog, streams, topic
from rsvpflow.sinks import append_batch_jdbc, append_documents

MODULES = [topic, changelog, streams, analytics]


def jobs() -> dict:
    """Every public ``(spark, folder)`` job of the plans modules, by name."""
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "folder"]:
                    found[name] = fn
    return found


def store_writers(args: argparse.Namespace) -> dict:
    """Writers for the stores that the options name; without them the application keeps Parquet tables."""
    found = {}
    if args.documents:
        found["archive_writer"] = lambda batch, batch_id: append_documents(
            batch, batch_id, args.documents, args.database, args.collection)
    if args.jdbc_url:
        properties = json.loads(Path(args.jdbc_properties).read_text()) if args.jdbc_properties else {}
        found["changelog_writer"] = lambda batch, batch_id: append_batch_jdbc(
            batch, batch_id, args.jdbc_url, args.jdbc_table, properties)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rsvpflow")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding rsvp_messages.parquet and the other tables")
    run.add_argument("--out", help="write the result as Parquet here instead of printing it")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    app = sub.add_parser("app", help="run the streaming application against Kafka")
    app.add_argument("--servers", required=True)
    app.add_argument("--topic", required=True)
    app.add_argument("--root", required=True, help="shared folder for archive, changelog and checkpoints")
    app.add_argument("--starting", default="latest")
    app.add_argument("--share-counts", action="store_true",
                     help="feed the changelog and the console from one count query")
    app.add_argument("--documents", help="document store for the archive: a MongoDB address or a folder for JSON documents")
    app.add_argument("--database")
    app.add_argument("--collection")
    app.add_argument("--jdbc-url", help="SQL database for the changelog")
    app.add_argument("--jdbc-table", default="response_counts")
    app.add_argument("--jdbc-properties", help="JSON file with user, password and driver")
    app.add_argument("--master")
    args = parser.parse_args(argv)

    if args.cmd == "list":
        for name in sorted(jobs()):
            print(name)
        return

    from rsvpflow.session import build_session

    spark = build_session(master=args.master)
    if args.cmd == "run":
        result = jobs()[args.job](spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
        return

    from rsvpflow.sources import kafka_stream
    from rsvpflow.streaming.app import AppPaths, run_app

    root = args.root.rstrip("/")
    paths = AppPaths(f"{root}/archive", f"{root}/changelog", f"{root}/checkpoints")
    run_app(lambda: kafka_stream(spark, args.servers, args.topic, args.starting), paths,
            share_counts=args.share_counts, **store_writers(args))


if __name__ == "__main__":
    main()
