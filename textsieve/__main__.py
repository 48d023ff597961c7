"""Command line: classify the sections of a folder of plain-text books.

    python -m textsieve <input glob> <output folder> <number of output files> <block length>

Reads every file matching the glob whole, keeps books of 17,500 to 300,000
words, cuts them into header, novel and footer, trains on about 70% of the
books and writes the confusion report for the other 30% into the output
folder.  Document ids are the file names without '.txt'.
"""

from __future__ import annotations

import sys

from textsieve.plans import job
from textsieve.plans import pipeline as pl
from textsieve.session import build_session
from textsieve.sources import text_files


def main(argv: list[str]) -> int:
    try:
        args = job.parse_job_arguments(argv)
    except job.JobArgumentError as err:
        print(err, file=sys.stderr)
        return 1
    # A trailing --local runs on this machine; otherwise the submitting cluster's session is used.
    spark = build_session(master="local[*]") if "--local" in argv[4:] else _cluster_session()
    files = text_files.read_corpus_glob(spark, args.input_glob)
    folder = args.input_glob.rsplit("/", 1)[0] + "/" if "/" in args.input_glob else ""
    prefix = text_files.qualified(spark, folder) if folder else ""
    params = pl.DEFAULT.with_(path_prefix=prefix)
    job.run_section_classifier(spark, files, argv, params, filter_by_glob=False).show()
    return 0


def _cluster_session():
    from pyspark.sql import SparkSession
    return SparkSession.builder.appName("textsieve").getOrCreate()


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
