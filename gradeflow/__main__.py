"""Command line for the gradeflow jobs.

Run with ``python -m gradeflow <command> ...`` on a machine with a Spark
installation, or ship the package to a cluster and start this module with
``spark-submit``. Every command reads the stored tables of ``--tables`` (a
folder of ``<name>.parquet`` tables) and writes to the locations it is given:

* ``grade``      grade every cohort run; write result sheets, result counts and
                 toppers per cohort run and append the SGPA history.
* ``ledger``     fold the graded results into the ledger, restamp CGPA and write
                 the new snapshot (never over the input ledger).
* ``difficulty`` train, save and evaluate the word classifier, rank every
                 syllabus and append the summaries under a run id.
* ``admit``      judge the upload manifest, log each batch and file accepted uploads.
* ``refresh``    regrade incrementally from card files arriving in a folder.
* ``query``      write the result of one named query as a Parquet table.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from gradeflow.operators import grading
from gradeflow.plans import jobs, named_queries
from gradeflow.session import build_session
from gradeflow.sources.tables import Tables, table_path
from gradeflow.streaming import refresh


def _queries() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(named_queries, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == named_queries.__name__
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gradeflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("--master", help="Spark master; left to the launcher when omitted")
    commands = parser.add_subparsers(dest="command", required=True)

    grade = commands.add_parser("grade", help="grade every cohort run and write its reports")
    grade.add_argument("--tables", required=True)
    grade.add_argument("--reports", required=True, help="root of the result_sheet, result_counts and toppers tables")
    grade.add_argument("--history", required=True, help="SGPA history table, partitioned by run")

    ledger = commands.add_parser("ledger", help="merge graded results into a new ledger snapshot")
    ledger.add_argument("--tables", required=True)
    ledger.add_argument("--snapshot", required=True, help="new location for the merged ledger")
    ledger.add_argument("--upto", type=int, default=8, help="last semester covered by the CGPA")

    difficulty = commands.add_parser("difficulty", help="train the classifier and rank syllabus subjects")
    difficulty.add_argument("--tables", required=True)
    difficulty.add_argument("--model", required=True, help="where the fitted pipeline is saved")
    difficulty.add_argument("--history", required=True, help="difficulty history table, partitioned by run")
    difficulty.add_argument("--run-id", type=int, required=True)

    admit = commands.add_parser("admit", help="judge the upload manifest")
    admit.add_argument("--tables", required=True)
    admit.add_argument("--log", required=True, help="decision log, partitioned by upload batch")
    admit.add_argument("--admitted", required=True, help="accepted uploads, partitioned by cohort and run")

    stream = commands.add_parser("refresh", help="regrade as card files arrive")
    stream.add_argument("--tables", required=True, help="folder holding the subjects table")
    stream.add_argument("--cards", required=True, help="folder that card files (Parquet) arrive in")
    stream.add_argument("--state", required=True, help="root of the accumulated cards and results")
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--continuous", action="store_true", help="keep running; by default drain and stop")

    query = commands.add_parser("query", help="write one named query's result as Parquet")
    query.add_argument("name", choices=sorted(_queries()))
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(f"gradeflow-{args.command}", master=args.master)
    tables = Tables(spark, args.tables)
    if args.command == "grade":
        out = jobs.grade_and_report(spark, tables.marks, tables.subjects, args.reports, args.history)
        print(f"graded {out.sheet.count()} students")
    elif args.command == "ledger":
        results = grading.grade_cohorts(tables.marks, tables.subjects)
        jobs.refresh_ledger(
            tables.ledger, results, args.snapshot, upto=args.upto, source_paths=[table_path(args.tables, "ledger")]
        )
    elif args.command == "difficulty":
        out = jobs.run_syllabus_difficulty(tables.terms, tables.syllabi, args.model, args.history, args.run_id)
        print(f"hold-out accuracy {out.accuracy:.4f}")
    elif args.command == "admit":
        jobs.admit_and_log(tables.uploads, args.log, args.admitted)
    elif args.command == "refresh":
        query = refresh.start_refresh(
            spark, args.cards, tables.subjects, args.state, args.checkpoint, available_now=not args.continuous
        )
        query.awaitTermination()
    elif args.command == "query":
        _queries()[args.name](spark, args.tables).write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
