"""Run a JSON spec from the command line.

    python -m tablesmith.plans.cli --spec steps.json --input reads=/data/plate_reads.parquet \
        --table lab_sites=/data/lab_sites.parquet --output /out/result --format parquet

The first ``--input`` is the table the spec starts from; further ``--table``
entries are available to steps by name. Each input is read by its own extension
(``.parquet``, ``.csv`` with a header, ``.json`` as JSON lines; the last two also compressed, as in
``.csv.gz``), by a format before its path (``reads=csv:/data/reads``), or else by ``--read-format``.
The result overwrites ``--output`` (Parquet, CSV with a header, or JSON lines).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from ..sources import files
from .pipeline import load_spec, run_spec


FORMATS = ("parquet", "csv", "json")
COMPRESSIONS = ("gz", "bz2", "zst", "snappy", "lz4", "deflate")


def _read(spark: SparkSession, path: str, fmt: str | None) -> DataFrame:
    prefix, _, rest = path.partition(":")
    if prefix in FORMATS:
        kind, path = prefix, rest
    else:
        endings = [e for e in path.rstrip("/").rsplit("/", 1)[-1].lower().split(".") if e not in COMPRESSIONS]
        kind = endings[-1] if endings and endings[-1] in FORMATS else fmt
    return files.scan_format(spark, path, kind or "parquet")


def _named(item: str) -> tuple[str, str]:
    name, sep, path = item.partition("=")
    if not sep:
        raise argparse.ArgumentTypeError(f"expected NAME=PATH, got {item!r}")
    return name, path


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run a JSON spec of table-preparation steps.")
    parser.add_argument("--spec", required=True, help="JSON file holding the list of steps")
    parser.add_argument("--input", required=True, type=_named, help="NAME=PATH of the table the spec starts from")
    parser.add_argument("--table", action="append", default=[], type=_named,
                        help="NAME=PATH of a further table steps may name (repeatable)")
    parser.add_argument("--output", required=True, help="folder the result overwrites")
    parser.add_argument("--format", default="parquet", choices=FORMATS)
    parser.add_argument("--read-format", default=None, choices=FORMATS,
                        help="format of inputs that neither their name nor a prefix tells")
    parser.add_argument("--report-errors", action="store_true",
                        help="write the error table instead of failing when a step fails")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tablesmith-spec").getOrCreate()
    spec = load_spec(args.spec)
    start_name, start_path = args.input
    tables = {name: _read(spark, path, args.read_format) for name, path in args.table}
    start = _read(spark, start_path, args.read_format)
    tables.setdefault(start_name, start)
    result = run_spec(start, spec, tables=tables, on_error="report" if args.report_errors else "raise")
    if args.format == "csv":
        files.sink_csv(result, args.output)
    elif args.format == "json":
        result.write.mode("overwrite").json(args.output)
    else:
        files.sink_parquet(result, args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
