"""Test that the fallback join gives the same output when intermediate results are too large to broadcast."""

from functools import partial

from tests.support import assert_rows_equal, sample_data_dir
from tickloom.llm import queries, tables
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.plans.passes import run_concurrently


def one_of_each_group(spark, folder):
    return drop_near_duplicates(tables.read_corpus_table(spark, folder, "documents"))


def test_results_are_independent_of_broadcast_threshold(spark, monkeypatch):
    jobs = [
        queries.license_report,
        queries.url_verdicts,
        queries.quality_selection,
        queries.token_checksums,
    ]

    def collect_rows(job):
        return job(spark, sample_data_dir("sf0.001")).collect()

    def run_jobs():
        return run_concurrently(
            spark, *(partial(collect_rows, job) for job in [*jobs, one_of_each_group])
        )

    broadcast_results = run_jobs()
    monkeypatch.setattr(tables, "MOST_BROADCAST_BYTES", 0)
    for actual, expected in zip(run_jobs(), broadcast_results):
        assert_rows_equal(actual, expected)
