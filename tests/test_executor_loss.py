"""Test that results are unchanged when executors lose cached blocks and shuffle outputs between steps."""

import pytest

from siftline.model import Model, Recipe
from siftline.operators import fitting, ordered
from siftline.operators.features import vectorize
from siftline.plans.ingest.queries import push_csv_to_lists
from siftline.plans.lists.queries import encode_list_items
from siftline.plans.scoring.queries import predict_resume_after_stop
from tests.helpers import assert_matches_sql
from tests.odd_rows import make_labeled_texts

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def lose_executors_after(spark, monkeypatch):
    """Patch a function to drop all cached blocks and shuffle outputs after each call, recording the evicted RDD IDs."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    evicted_rdd_ids = []

    def inject_executor_loss(module, func_name: str) -> list[int]:
        original_func = getattr(module, func_name)

        def call_and_evict(*args):
            result = original_func(*args)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, True)
                evicted_rdd_ids.append(rdd_id)
            return result

        monkeypatch.setattr(module, func_name, call_and_evict)
        return evicted_rdd_ids

    return inject_executor_loss


@pytest.mark.parametrize(
    "query", [push_csv_to_lists, encode_list_items, predict_resume_after_stop]
)
def test_positions_are_stable_when_sorted_rows_are_evicted_after_counting(
    spark, odd_tables, lose_executors_after, query
):
    evicted_rdd_ids = lose_executors_after(ordered, "stage_for_lookup")
    assert_matches_sql(query(spark, odd_tables), query, odd_tables)
    assert evicted_rdd_ids


def test_fit_recovers_from_executor_loss_between_iterations(
    table, lose_executors_after
):
    recipe = Recipe(max_iter=3, penalty=0.01)
    vectors_df = vectorize(
        table("text string, label int", make_labeled_texts(40)), recipe
    )
    fit_args = (
        vectors_df,
        fitting.update_document_frequencies(Model.untrained(recipe), vectors_df),
        recipe.penalty,
        recipe.max_iter,
    )
    baseline = fitting.fit_with_prior(*fit_args)
    evicted_rdd_ids = lose_executors_after(fitting, "broadcasting")
    assert fitting.fit_with_prior(*fit_args).coef == pytest.approx(baseline.coef)
    assert len(evicted_rdd_ids) > recipe.max_iter
