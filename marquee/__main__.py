"""Command line: ``python -m marquee train|serve|compact ...``.

``train`` fits the feature stages on a catalog, tunes the kid-safe regression and saves
both. ``serve`` runs the scoring stream until stopped. ``compact`` stores a keyed
table's live rows as a base snapshot so later reads skip older writes. Paths may be on any file system
Spark can reach; artifacts and checkpoints belong in a shared folder.
"""

from __future__ import annotations

import argparse
import json

from marquee.session import build_session


def _train(args: argparse.Namespace) -> None:
    from marquee.plans.artifacts import fit_and_save

    spark = build_session(args.master, app_name="marquee-train")
    saved, tuned = fit_and_save(spark, args.data_dir, args.out, replace=args.replace)
    print(json.dumps({"stages": saved.stages_path, "model": saved.model_path,
                      "validation_rmse": tuned.rmse, "best": tuned.best}))


def _serve(args: argparse.Namespace) -> None:
    from marquee.streaming.service import serve

    spark = build_session(args.master, app_name="marquee-serve")
    serve(spark, requests_folder=args.requests, catalog_path=args.catalog,
          stages_path=args.stages, model_path=args.model, table_path=args.table,
          work_folder=args.work, trigger=args.trigger, fresh_catalog=args.fresh_catalog,
          max_files_per_trigger=args.max_files_per_trigger, compact_every=args.compact_every)


def _compact(args: argparse.Namespace) -> None:
    from marquee.operators.keyed import KeyedTable

    spark = build_session(args.master, app_name="marquee-compact")
    table = KeyedTable(spark, args.table, key=args.key, ddl=args.ddl)
    table.compact(args.through)
    print(json.dumps({"table": args.table, "base": table.latest_base()}))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee")
    parser.add_argument("--master", help="Spark master; by default that of the submit command")
    commands = parser.add_subparsers(dest="command", required=True)

    train = commands.add_parser("train", help="fit feature stages and tune the regression")
    train.add_argument("--data-dir", required=True, help="folder holding show_catalog.parquet")
    train.add_argument("--out", required=True, help="folder for the saved stages and model")
    train.add_argument("--replace", action="store_true",
                       help="replace stages and model saved earlier in --out")
    train.set_defaults(run=_train)

    serve = commands.add_parser("serve", help="score request files as they land")
    serve.add_argument("--requests", required=True, help="landing folder of request files")
    serve.add_argument("--catalog", required=True, help="catalog table (Parquet)")
    serve.add_argument("--stages", required=True)
    serve.add_argument("--model", required=True)
    serve.add_argument("--table", required=True, help="keyed score table")
    serve.add_argument("--work", required=True, help="folder for the checkpoint and scores")
    serve.add_argument("--trigger", default="2 seconds")
    serve.add_argument("--fresh-catalog", action="store_true")
    serve.add_argument("--max-files-per-trigger", type=int, default=None)
    serve.add_argument("--compact-every", type=int, default=500,
                       help="compact the keyed table after this many micro-batches")
    serve.set_defaults(run=_serve)

    compact = commands.add_parser("compact", help="store a keyed table's live rows as a base")
    compact.add_argument("--table", required=True)
    compact.add_argument("--through", type=int, required=True,
                         help="the base covers writes up to this write id")
    compact.add_argument("--key", default="show_id")
    compact.add_argument("--ddl", default="show_id BIGINT, category STRING, rating STRING, "
                                          "prediction DOUBLE")
    compact.set_defaults(run=_compact)

    args = parser.parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main()
