"""Run, check or explain a job file from the command line.

    python -m etlforge run job.json         # replace the target
    python -m etlforge check job.json       # field checks only, no Spark work
    python -m etlforge explain job.json     # print the physical plan

On a cluster: ``spark-submit --py-files etlforge.zip etlforge/__main__.py
run job.json``.

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and other settings are whatever ``spark-submit`` or the environment
provides.  Credentials written as ``${NAME}`` are read from the environment;
nothing printed includes a credential value.
"""

from __future__ import annotations

import argparse
import json
import sys

from etlforge.plans import job as jb
from etlforge.sources.endpoints import redact


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="etlforge", description=__doc__.split("\n")[0])
    parser.add_argument("command", choices=("run", "check", "explain"))
    parser.add_argument("job", help="path of a job JSON file, or - for standard input")
    args = parser.parse_args(argv)
    text = sys.stdin.read() if args.job == "-" else open(args.job, encoding="utf-8").read()
    try:
        spec = jb.check(text, need_target=args.command != "explain")
    except jb.JobError as exc:
        print(f"invalid job: {exc}", file=sys.stderr)
        return 2
    if args.command == "check":
        print(json.dumps({"valid": True, "source": redact(spec["source"]),
                          "steps": len(spec.get("transforms") or [])}))
        return 0
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName("etlforge job").getOrCreate()
    if args.command == "explain":
        jb.build(spark, spec).explain(mode="formatted")
        return 0
    written = jb.run(spark, spec)
    print(json.dumps({"target": redact(spec["target"]), "columns": written.columns}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
