"""Command line for the file-to-file jobs: the job's name, then its paths.

``python -m tallyframe.launch cited_by "/data/cite/*.txt" /out/cited-by``, or the
same arguments after this file in ``spark-submit``. A job that fails, for
example because its output folder exists, ends with an error.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyframe.plans import citations, counts, names, text
from tallyframe.session import RECOMMENDED_CONF

JOBS = {
    name.removeprefix("run_"): job
    for module in (citations, counts, names, text)
    for name, job in vars(module).items() if name.startswith("run_")
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job; each of its paths is an argument, in the order of the function."""
    parser = argparse.ArgumentParser(prog="tallyframe.launch", description="Run a job on files.")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        command = jobs.add_parser(name, help=inspect.getdoc(job).splitlines()[0])
        for path in list(inspect.signature(job).parameters)[1:]:
            command.add_argument(path)
    paths = vars(parser.parse_args(arguments))
    job = JOBS[paths.pop("job")]
    builder = SparkSession.builder.appName("tallyframe")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in (job(builder.getOrCreate(), **paths) or {}).items():
        print(f"{key}\t{value}")


if __name__ == "__main__":
    main()
