"""Check that operators recover from lost executor state and that DataFrame-only operators run no Python on executors."""

import re

import pytest

from siftline.llm import frames, queries
from tests.helpers import assert_same_rows, collect_sorted_rows


def test_result_is_unchanged_by_executor_loss_after_each_stage(
    spark, sample_tables, monkeypatch
):
    expected = collect_sorted_rows(queries.simhash_near_dedup(spark, sample_tables))
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_stage = frames.stage

    def stage_and_simulate_executor_loss(df):
        staged_df = original_stage(df)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return staged_df

    monkeypatch.setattr(frames, "stage", stage_and_simulate_executor_loss)
    assert_same_rows(queries.simhash_near_dedup(spark, sample_tables), expected)


@pytest.mark.parametrize(
    "query", [queries.quality_rules, queries.url_filter, queries.source_mix]
)
def test_dataframe_only_operators_have_no_python_in_any_plan(
    spark, sample_tables, monkeypatch, capsys, query
):
    original_stage = frames.stage
    monkeypatch.setattr(frames, "stage", lambda df: df.explain() or original_stage(df))
    query(spark, sample_tables).explain()
    assert not re.findall(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", capsys.readouterr().out
    )
