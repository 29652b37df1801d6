"""Tests for the command-line interface and retries after mid-task failures."""

from random import Random

import pytest
from pyspark import TaskContext

from feedmetrics.llm.__main__ import main
from feedmetrics.llm.exact_dedup import group_copies
from feedmetrics.llm.line_dedup import remove_repeated_lines
from feedmetrics.llm.near_dedup import group_near_copies
from feedmetrics.llm.packing import pack_documents
from feedmetrics.llm.secret_scan import redact_secrets
from feedmetrics.llm.token_counts import count_tokens
from feedmetrics.session import overridden
from feedmetrics.sources.tables import table_path
from tests.llm.support import (
    collect_by_id,
    make_documents,
    random_text,
    replace_random_words,
)
from tests.support import sorted_rows


def test_job_runs_from_command_line(spark, tmp_path):
    make_documents(spark, ["two words", None]).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    main(["token_trees", str(tmp_path), f"{tmp_path}/out"])
    assert collect_by_id(spark.read.parquet(f"{tmp_path}/out"), "n_tokens") == {
        0: 2,
        1: 0,
    }


@pytest.mark.parametrize(
    "operator",
    [
        group_copies,
        group_near_copies,
        remove_repeated_lines,
        redact_secrets,
        count_tokens,
        pack_documents,
    ],
)
def test_task_retries_do_not_change_results(spark, tmp_path, operator):
    failure_marker = tmp_path / "failed"

    def fail_once(batches):
        for i, batch in enumerate(batches):
            if i == 1 and TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise RuntimeError("the executor is lost")
            yield batch

    # The credential is fake test data.
    rng = Random(1)
    originals = [f"{random_text(rng, 80)}\ntoken=made-up-123" for _ in range(9)]
    texts = [replace_random_words(rng, rng.choice(originals), i % 2) for i in range(90)]
    docs = make_documents(spark, texts)
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        rows_after_retry = sorted_rows(
            operator(docs.mapInArrow(fail_once, docs.schema))
        )
    assert failure_marker.exists()
    assert rows_after_retry == sorted_rows(operator(docs))
