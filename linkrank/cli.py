"""Run one job from the command line and write its result as Parquet.

    python -m linkrank weighted_path /data/wiki/tables /data/wiki/out/hops
    python -m linkrank rank_graph /data/wiki/tables /data/wiki/out/ranks --files /data/wiki/text
    python -m linkrank load_dump_files /data/wiki/dumps /data/wiki/graph
    spark-submit --py-files linkrank.zip linkrank/cli.py pagerank /data/tables /data/out/ranks

The session comes from the environment (``spark-submit`` settings, or
``--master`` for a local run).  Jobs that load files write all they make,
their report included, to the output folder; other jobs that write files put
them under ``--files``, or in a new shared folder without it.  On a cluster ``spark.checkpoint.dir`` must
name a shared folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from linkrank.plans import approx, dumps, edits, files, main_wiki, staged, views
from linkrank.session import build_session

MODULES = (main_wiki, staged, dumps, files, views, edits, approx)
INPUTS = ("tables_dir", "files_dir")


def jobs() -> dict:
    """Every public job of the plan modules that takes a session and a folder."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            names = list(signature.parameters)
            if (names[:1] == ["spark"] and names[1:2] and names[1] in INPUTS
                    and signature.return_annotation in ("DataFrame", DataFrame)):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("input", help="folder holding <table>.parquet inputs, or the files to load")
    parser.add_argument("output", help="folder for the result (replaced)")
    parser.add_argument("--files", default=None, help="folder for the files that a job writes besides")
    parser.add_argument("--master", default=None, help="e.g. local[8]; default: from spark-submit")
    parser.add_argument("--partitions", type=int, default=None, help="spark.sql.shuffle.partitions")
    args = parser.parse_args(argv)
    job = jobs()[args.job]
    accepted = inspect.signature(job).parameters
    if args.files and ("files_dir" in accepted or "out_dir" not in accepted):
        parser.error(f"{args.job} takes no --files")
    spark = build_session(args.master, app_name=f"linkrank-{args.job}",
                          shuffle_partitions=args.partitions)
    if "files_dir" in accepted:
        job(spark, args.input, args.output)
        return
    result = job(spark, args.input, **({"out_dir": args.files} if args.files else {}))
    result.write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
