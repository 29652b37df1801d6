from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedmetrics.llm.tables import read_corpus_table
from feedmetrics.sources.tables import table_path
from tests.llm.support import collect_by_id

TEXTS = {doc_id: Random(doc_id).randbytes(5000).hex() for doc_id in range(1000)}


def round_trip_documents(spark, base_dir, row_group_size):
    table = pa.table(
        {"doc_id": [*TEXTS], "text": [*TEXTS.values()], "_metadata": [*TEXTS]}
    )
    pq.write_table(table, table_path(str(base_dir), "documents"), row_group_size)
    return read_corpus_table(spark, str(base_dir), "documents")


def test_single_large_row_group_is_repartitioned(spark, tmp_path):
    if spark.sparkContext.defaultParallelism < 3:
        pytest.skip("one task keeps half of the cores busy")
    docs = round_trip_documents(spark, tmp_path, len(TEXTS))
    assert docs.select(F.spark_partition_id()).distinct().count() >= 3
    assert collect_by_id(docs, "text") == TEXTS


def test_table_with_many_row_groups_is_read_in_place(spark, tmp_path):
    docs = round_trip_documents(spark, tmp_path, 20)
    assert len(docs.inputFiles()) == 1
    assert collect_by_id(docs, "text") == TEXTS
