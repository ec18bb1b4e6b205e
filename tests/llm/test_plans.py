"""Tests for the operators' physical plans and task serialization."""

import subprocess
import sys

from pyspark import cloudpickle

from airside.llm import (
    ball_tree,
    chat,
    jobs,
    multi_index,
    packing,
    personal_data,
    random_indexing,
    simhash,
    tokenizing,
)
from tests.support import settings


def executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_pii_report_uses_one_scan_and_no_shuffle(spark, small_dir, capsys):
    plan = executed_plan(jobs.personal_data_report(spark, small_dir), capsys)
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
    assert "struct<doc_id:bigint,text:string>" in plan


def test_passage_dedup_shuffles_text_once(spark, small_dir, capsys):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(jobs.dedup_passages(spark, small_dir), capsys)
    assert plan.count("struct<doc_id:bigint,text:string>") == 1


def test_mixed_documents_are_not_shuffled(spark, small_dir, capsys):
    mixed_df = jobs.build_default_mix(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    ).documents()
    assert "partitioning" not in executed_plan(mixed_df, capsys)


def test_task_code_unpickles_without_package_installed():
    task_code = [
        ball_tree.BallTree,
        multi_index.Codebooks,
        personal_data.PiiScanner,
        random_indexing.WordVectors,
    ]
    task_code += [
        tokenizing.WordEncoder,
        chat.render,
        packing.fill_windows,
        simhash.fingerprint,
    ]
    script = "import pickle, sys; sys.modules['airside'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task_code),
        check=True,
        timeout=60,
    )
