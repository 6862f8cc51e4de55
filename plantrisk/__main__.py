"""Command line: ``python -m plantrisk <job> ...`` (or through spark-submit on a cluster).

Jobs:
  export   RAW RELEASE_ROOT            build and write the five CSV outputs
  as-of    RAW RELEASES_ROOT [CUTOFF]  rebuild the release as it stood at CUTOFF
  changes  OLD_RELEASE NEW_RELEASE OUT compare two releases, write change sets
  update   OLD_RELEASE CHANGES OUT     apply change sets to a release, write the new release
  ingest   SOURCE LAKE_ROOT            land the raw tables under declared schemas
  validate RAW QUARANTINE_ROOT         count rule violations, quarantine offending rows
"""

from __future__ import annotations

import argparse
import sys

from plantrisk.plans import releases as R
from plantrisk.session import build_session
from plantrisk.sources.raw import RawTables


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="plantrisk", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = p.add_subparsers(dest="job", required=True)
    e = sub.add_parser("export")
    e.add_argument("raw")
    e.add_argument("release_root")
    a = sub.add_parser("as-of")
    a.add_argument("raw")
    a.add_argument("releases_root")
    a.add_argument("cutoff", nargs="?", default=R.DEFAULT_AS_OF)
    c = sub.add_parser("changes")
    c.add_argument("old_release")
    c.add_argument("new_release")
    c.add_argument("out", nargs="?", default=None)
    u = sub.add_parser("update")
    u.add_argument("old_release")
    u.add_argument("changes")
    u.add_argument("out")
    i = sub.add_parser("ingest")
    i.add_argument("source")
    i.add_argument("lake_root")
    v = sub.add_parser("validate")
    v.add_argument("raw")
    v.add_argument("quarantine_root")
    args = p.parse_args(argv)

    spark = build_session(args.master)
    if args.job == "export":
        out = R.export_release(spark, RawTables.load(spark, args.raw), args.release_root)
    elif args.job == "as-of":
        out = R.export_release_as_of(spark, RawTables.load(spark, args.raw), args.releases_root, args.cutoff)
    elif args.job == "changes":
        out = R.release_changes(spark, args.old_release, args.new_release, args.out)
    elif args.job == "update":
        out = R.update_release(spark, args.old_release, args.changes, args.out)
    elif args.job == "ingest":
        out = R.ingest_raw_tables(spark, args.source, args.lake_root)
    else:
        out = R.validate_raw_tables(spark, RawTables.load(spark, args.raw), args.quarantine_root)
    out.show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
