"""The whole classifier job, from archive files to a written confusion report.

``run_section_classifier`` is what a scheduler calls with the job's four
command-line arguments: input glob, output folder, number of output files
and block length.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.operators import evaluate as ev
from textsieve.operators import segmentation as seg_ops
from textsieve.plans import pipeline as pl
from textsieve.plans.classifier import DEFAULT_N, confusion_report_lines
from textsieve.session import stored, work_dir
from textsieve.sources import fs, tables, text_files

USAGE = "usage: <input glob> <output folder> <number of output files> <block length>"
# Table of the books that could not be cut (doc_id, reason), in the output folder.
REJECTS = "_rejected_books"
_INT = re.compile(r"[+-]?[0-9]+")


class JobArgumentError(ValueError):
    """The job's command line is not usable; ``code`` names the first problem."""

    def __init__(self, code: str, message: str):
        super().__init__(message)
        self.code = code


@dataclass(frozen=True)
class JobArgs:
    input_glob: str
    output_dir: str
    num_output_files: int
    ngram_length: int


def parse_int32(text: str | None) -> int | None:
    """An optional sign and ASCII digits within the 32-bit range, else None."""
    if text is None or not _INT.fullmatch(text):
        return None
    value = int(text)
    return value if -2**31 <= value < 2**31 else None


def parse_job_arguments(args: list[str]) -> JobArgs:
    """Check the command line the way the job's launcher does; extra arguments are ignored."""
    if len(args) < 4:
        raise JobArgumentError("usage", USAGE)
    files, n = parse_int32(args[2]), parse_int32(args[3])
    if files is None or files < 1:
        raise JobArgumentError("bad_num_output_files", "the number of output files must be a positive integer")
    if n is None or n < 1:
        raise JobArgumentError("bad_ngram_length", "the block length must be a positive integer")
    return JobArgs(args[0], args[1], files, n)


def run_section_classifier(spark: SparkSession, files: DataFrame, args: list[str],
                           params: pl.ClassifierParams = pl.DEFAULT, filter_by_glob: bool = True) -> DataFrame:
    """Run the whole job and write its report; returns the confusion cells.

    ``files`` is the archive as (path, text, modified_at, arrived_at) rows;
    only current versions whose path matches the input glob are used (unless
    ``filter_by_glob`` is False because ``files`` was read with it).  Every
    book is cut once, into a table in the run's work folder.  Books that could
    not be cut are listed with the reason in ``REJECTS`` in the output folder;
    readers of the report skip that table.  An output folder that exists is
    refused before any work.
    """
    job = parse_job_arguments(args)
    if fs.exists(spark, job.output_dir):
        raise FileExistsError(f"the output folder exists: {job.output_dir}")
    p = params.with_(input_glob=job.input_glob if filter_by_glob else None)
    books = stored(seg_ops.sections_and_rejects(pl.annotated(pl.books(pl.current(files, p), p), p)), "section_classifier_books")
    secs = seg_ops.only_sections(books)
    model = pl.model(secs, p)
    preds = pl.predictions(secs, model, job.ngram_length, p)
    counted = ev.confusion_counts(preds).withColumn("n", F.lit(job.ngram_length))
    cells = stored(ev.zero_filled(counted, [job.ngram_length], p.classes), "section_classifier_cells")
    lines = ev.confusion_report_lines(ev.confusion_matrix(cells, p.classes), job.ngram_length, p.classes)
    text_files.write_lines(lines, job.output_dir, job.num_output_files)
    seg_ops.only_rejects(books).write.parquet(f"{job.output_dir}/{REJECTS}")
    return cells


def classify_corpus_sections(spark: SparkSession, data_dir: str, n: int = DEFAULT_N,
                             num_output_files: int = 1) -> DataFrame:
    """The whole job over every archive file, report written to a fresh folder."""
    out = os.path.join(work_dir(spark, "classify_corpus_sections"), "report")
    args = ["*", out, str(num_output_files), str(n)]
    return run_section_classifier(spark, tables.corpus_files(spark, data_dir), args)


def write_confusion_report(spark: SparkSession, data_dir: str, n: int = DEFAULT_N,
                           num_output_files: int = 2) -> DataFrame:
    """Write the report lines into at most ``num_output_files`` files and read them back."""
    out = os.path.join(work_dir(spark, "write_confusion_report"), "report")
    text_files.write_lines(confusion_report_lines(spark, data_dir, n), out, num_output_files)
    return text_files.read_lines(spark, out)
