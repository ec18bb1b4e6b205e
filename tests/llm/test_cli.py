"""Tests for the command-line interface of the corpus jobs."""

import pytest
from pyspark.errors import AnalysisException

from airside.llm import cli
from tests.support import collect_rows


def test_job_writes_output_and_fails_if_path_exists(spark, tmp_path):
    # Synthetic conversation turns.
    turns_df = spark.sql(
        "VALUES (1, 1, 'assistant', 'Hello'), (1, 0, 'user', 'Hi') AS turns (conv_id, turn, role, text)"
    )
    turns_df.write.parquet(f"{tmp_path}/conversations.parquet")
    argv = ["chat_records", str(tmp_path), f"{tmp_path}/records"]
    cli.main(argv, spark)
    output_rows = collect_rows(spark.read.parquet(f"{tmp_path}/records"))
    assert output_rows == [
        (1, 0, "<s>[INST]Hi[/INST][REPLY]Hello</s>", [{"start": 25, "end": 30}])
    ]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        cli.main(argv, spark)
