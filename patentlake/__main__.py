"""Command line: ``python -m patentlake <command> ...``.

Commands:

* ``ingest --archives DIR --stage DIR`` - parse ``<name>.tsv.zip`` archives into staged
  Parquet tables (``<stage>/<name>.parquet``).
* ``build --sources DIR --out DIR [--outputs a,b,...] [--resume] [--quarantine]`` - build
  and write the preprocessed outputs as TSV, print the manifest.
* ``deliver --delivery DIR --stage DIR --out DIR`` - stage zipped tables and plain class lookups,
  then write all outputs.
* ``refresh --sources DIR --out DIR`` - bring written outputs up to date, print what changed.
* ``query NAME --sources DIR --out DIR`` - run one analytics job and write it as Parquet.

The Spark session comes from ``spark-submit`` (or a local default when run directly).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    return SparkSession.builder.appName("patentlake").getOrCreate()


def _ingest(args) -> None:
    from patentlake.sources.archives import ingest_archives

    for name in ingest_archives(_session(), args.archives, args.stage):
        print(f"staged {name}")


def _build(args) -> None:
    from patentlake.plans.build import build_outputs

    spark = _session()
    names = [n for n in (args.outputs or "").split(",") if n] or None
    manifest = build_outputs(
        spark, args.sources, args.out, names, resume=args.resume, quarantine=args.quarantine
    )
    for row in manifest.collect():
        print(f"{row.output}\t{row.rows}")


def _deliver(args) -> None:
    from patentlake.plans.deliveries import build_from_delivery

    for row in build_from_delivery(_session(), args.delivery, args.out, args.stage).collect():
        print(f"{row.output}\t{row.rows}\t{row.filled}")


def _refresh(args) -> None:
    from patentlake.plans.deliveries import refresh_outputs

    for row in refresh_outputs(_session(), args.sources, args.out).collect():
        print(f"{row.output}\t{row.rows}\t+{row.added}\t-{row.removed}")


def _query(args) -> None:
    import importlib

    modules = ["analytics", "networks", "impact", "recommendations", "class_graphs", "quality", "graphs", "approximate", "names", "outputs"]
    for module_name in modules:
        module = importlib.import_module(f"patentlake.plans.{module_name}")
        job = getattr(module, args.name, None)
        if callable(job):
            break
    else:
        raise SystemExit(f"unknown query {args.name!r}")
    spark = _session()
    job(spark, args.sources).write.mode("overwrite").parquet(args.out)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="patentlake")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("ingest", help="stage zipped TSV archives as Parquet")
    p.add_argument("--archives", required=True)
    p.add_argument("--stage", required=True)
    p.set_defaults(run=_ingest)
    p = sub.add_parser("build", help="build and write preprocessed outputs")
    p.add_argument("--sources", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--outputs", default="")
    p.add_argument("--resume", action="store_true")
    p.add_argument("--quarantine", action="store_true")
    p.set_defaults(run=_build)
    p = sub.add_parser("deliver", help="stage a delivery and build all outputs from it")
    for option in ("--delivery", "--stage", "--out"):
        p.add_argument(option, required=True)
    p.set_defaults(run=_deliver)
    p = sub.add_parser("refresh", help="bring written outputs up to date with newer sources")
    for option in ("--sources", "--out"):
        p.add_argument(option, required=True)
    p.set_defaults(run=_refresh)
    p = sub.add_parser("query", help="run one analytics job into Parquet")
    p.add_argument("name")
    p.add_argument("--sources", required=True)
    p.add_argument("--out", required=True)
    p.set_defaults(run=_query)
    args = parser.parse_args(argv)
    args.run(args)


if __name__ == "__main__":
    main(sys.argv[1:])
