"""Physical plan checks for performance problems that would go unnoticed on small test data."""

import re
from itertools import compress, product

import pytest

from siftline.jobs.predict import ResumablePrediction
from siftline.operators.items import filter_valid_items
from siftline.operators.metrics import evaluate
from siftline.operators.scoring import score
from siftline.plans import inputs
from siftline.plans.evaluation.queries import saved_model_leaderboard
from siftline.plans.lists.queries import list_store_roundtrip
from siftline.plans.monitoring import queries as monitoring
from siftline.plans.training.queries import monthly_backtest
from siftline.sources.catalog import ModelCatalog
from siftline.sources.current import CurrentPredictions
from siftline.sources.datasets import from_table
from siftline.sources.lists import ListStore
from siftline.sources.tables import read_table
from tests.brute_force import bucket
from tests.helpers import assert_matches_sql, write_tables
from tests.odd_rows import at


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scoring_parses_once_without_shuffle_join_or_python_udf(
    spark, odd_tables, model, plan_of
):
    scored_df = score(
        filter_valid_items(read_table(spark, odd_tables, "list_entries")), model
    )
    plan = plan_of(scored_df.filter("pred = 1 AND list_key = 'spam:input'"))
    assert not [
        node for node in ("Exchange", "Join", "Python", "Arrow") if node in plan
    ]
    assert plan.count("from_json(ArrayType") == 1
    assert "EqualTo(list_key,spam:input)" in plan


def test_dataset_scan_uses_predicate_pushdown_and_column_pruning(
    spark, odd_tables, plan_of
):
    plan = plan_of(
        from_table(
            read_table(spark, odd_tables, "messages"), inputs.MESSAGE_COLUMNS
        ).rows
    )
    assert "PushedFilters: [IsNotNull(body), In(is_spam, [0,1])]" in plan
    assert "ReadSchema: struct<msg_id:string,body:string,is_spam:bigint>" in plan


def assert_partition_pruning(plans: list[str], column: str) -> None:
    filters = [
        match
        for plan in plans
        for match in re.findall(rf"PartitionFilters: .*\({column}#\d+ = ", plan)
    ]
    assert 0 < len(filters) == sum(plan.count("ReadSchema") for plan in plans)


def test_backtest_prunes_partitions_by_month(spark, sample_tables, plan_of):
    assert_partition_pruning(
        [plan_of(monthly_backtest(spark, sample_tables))], "month_start"
    )


def test_upsert_prunes_partitions_by_month(spark, odd_tables, plan_of, monkeypatch):
    plans = []
    monkeypatch.setattr(
        CurrentPredictions,
        "merge",
        lambda _, batch_df, name: plans.append(plan_of(batch_df)),
    )
    monitoring.latest_predictions_upsert(spark, odd_tables)
    assert_partition_pruning(plans, "month")


def test_resumable_prediction_prunes_partitions_per_batch(
    spark, odd_tables, journal, tmp_path, plan_of, monkeypatch
):
    plans = []
    catalog = ModelCatalog(spark, odd_tables)
    monkeypatch.setattr(
        ResumablePrediction,
        "_commit",
        lambda _, batch_df: plans.append(plan_of(batch_df)),
    )
    job = ResumablePrediction(
        spark, str(tmp_path / "out"), "out", journal, inputs.SERVING_MODEL, catalog
    )
    job.run(inputs.list_entries(spark, odd_tables))
    assert_partition_pruning(plans, "portion")


def test_list_store_roundtrip_prunes_partitions_per_append(
    spark, odd_tables, plan_of, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        ListStore, "append", lambda _, items, order_by: plans.append(plan_of(items))
    )
    list_store_roundtrip(spark, odd_tables)
    assert len(plans) == 2
    assert_partition_pruning(plans, "half")


@pytest.mark.parametrize(
    "query", [monitoring.status_daily_summary, monitoring.train_report_history]
)
def test_running_totals_do_not_reparse_log(spark, odd_tables, plan_of, query):
    assert "from_json" not in plan_of(query(spark, odd_tables))


def count_shuffled_rows(node) -> int:
    """Return the total shuffle records written by all Exchange nodes in an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def test_leaderboard_shuffles_each_distinct_margin_only_twice(spark, tmp_path):
    weights = {"always": 1.0} | {f"word{i}": 2.0 ** -(7 + i) for i in range(10)}
    texts = [
        " ".join(compress(weights, (1, *mask))) for mask in product((0, 1), repeat=10)
    ]
    tables = {
        "messages": [
            (None, None, None, None, text, int(i % 3 == 0))
            for i, text in enumerate(texts)
        ],
        "saved_models": [("model", at(0), 2**14, 50, 1, -0.5)],
        "model_weights": [
            ("model", bucket(word, 2**14), 1, 1.0, weight)
            for word, weight in weights.items()
        ],
    }
    leaderboard_df = saved_model_leaderboard(spark, write_tables(tmp_path, tables))
    assert_matches_sql(leaderboard_df, saved_model_leaderboard, str(tmp_path))
    assert (
        len(texts)
        < count_shuffled_rows(leaderboard_df._jdf.queryExecution().executedPlan())
        < 2.2 * len(texts)
    )


def test_evaluation_scans_each_table_once_and_prunes_text_column(
    spark, odd_tables, plan_of
):
    plan = plan_of(
        evaluate(
            inputs.read_labeled_predictions(spark, odd_tables), ["out_key"], "prob"
        )
    )
    assert plan.count("ReadSchema") == 2
    assert "body" not in plan
