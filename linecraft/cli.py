"""Command line: run one job over a folder of landed tables.

    python -m linecraft JOB INPUT_FOLDER [--output PATH]

Reports with printable lines (``top_words_report``, ``raw_word_count_report``)
print those lines; other jobs print their rows with tabs between the values.  With ``--output`` the jobs
that export (both parsers, text reports, numbered lines, the inverted index, the
weekly merge) write there, and the others write their result as Parquet; nothing is printed then.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from linecraft.plans import text_jobs, weblog_jobs, weekly_jobs
from linecraft.session import job_session
from linecraft.streaming import text_streams, weblog_streams, weekly_streams

_MODULES = [weblog_jobs, text_jobs, weekly_jobs, weblog_streams, text_streams, weekly_streams]


def jobs() -> dict:
    """Every public job of the form (spark, folder, ...) -> DataFrame, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = inspect.signature(fn).parameters
            required = [p for p, v in params.items() if v.default is inspect.Parameter.empty]
            if required in (["spark", "folder"], ["spark", "path"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="linecraft", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("input_folder", help="folder holding <table>.parquet files (or text files for number_text_files)")
    parser.add_argument("--output", help="where exporting jobs write (must not exist)")
    args = parser.parse_args(argv)

    spark = job_session(f"linecraft-{args.job}")
    fn = available[args.job]
    takes_output = "output" in inspect.signature(fn).parameters or "table" in inspect.signature(fn).parameters
    if args.output and takes_output:
        key = "output" if "output" in inspect.signature(fn).parameters else "table"
        result = fn(spark, args.input_folder, **{key: args.output})
    else:
        result = fn(spark, args.input_folder)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
    if not args.output:
        # One partition at a time, so that a long result does not fill the memory.
        shown = result.select("rendered") if "rendered" in result.columns else result
        for row in shown.toLocalIterator():
            print(*row, sep="\t")
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
