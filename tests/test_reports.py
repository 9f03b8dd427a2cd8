"""Reports write one result set per question, equal to the question run
directly over the delivered tables."""

from __future__ import annotations

import os
from threading import Barrier

from custlens import jobs
from custlens.plans.reports import run_report
from custlens.session import job_dir

from .conftest import data_root
from .oracle import rows_of


def test_allocation_and_ledger_reports(spark):
    base = os.path.join(data_root(), "odd")
    for report, name, questions in ((jobs.allocation_report, "allocation_report",
                                     jobs.ALLOCATION_QUESTIONS),
                                    (jobs.ledger_report, "ledger_report", jobs.LEDGER_QUESTIONS)):
        summary = {r["question"]: r["row_count"] for r in report(spark, base).collect()}
        assert set(summary) == set(questions)
        out = job_dir(spark, name, base)
        for q, fn in questions.items():
            written = spark.read.parquet(f"{out}/{q}")
            assert summary[q] == written.count()
            assert rows_of(written) == rows_of(fn(spark, base))


def test_questions_of_a_report_run_at_the_same_time(spark, tmp_path):
    both = Barrier(2, timeout=60)

    def question(session, folder):
        both.wait()
        return session.range(3)

    found = run_report(spark, "", str(tmp_path), {"one": question, "other": question})
    assert rows_of(found) == [("one", 3), ("other", 3)]
