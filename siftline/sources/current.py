"""Tables holding the current state of each id, updated incrementally from append-only lists."""

from pyspark.sql import DataFrame, SparkSession

from siftline.sources.batches import MergeTable


def _latest_by_position_rules(*columns: str) -> dict[str, str]:
    """Build merge rules that select the latest row by list position, since timestamps are subject to clock skew."""
    return {"pos": "max(pos)", **{name: f"max_by({name}, pos)" for name in columns}}


class CurrentPredictions(MergeTable):
    """The latest prediction and prediction count for each output list and id."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "out_key string, id string, pos bigint, pred int, prob double, ts timestamp, n_scored bigint"
        rules = {
            **_latest_by_position_rules("pred", "prob", "ts"),
            "n_scored": "sum(n_scored)",
        }
        super().__init__(spark, path, schema, ["out_key", "id"], rules)

    def merge_predictions(self, predictions_df: DataFrame, write_id: str) -> None:
        self.merge(predictions_df.selectExpr("*", "1L AS n_scored"), write_id)


class CurrentItems(MergeTable):
    """The latest labeled item and version count for each list and id."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "list_key string, id string, pos bigint, text string, label int, n_versions bigint, n_spam bigint"
        rules = {
            **_latest_by_position_rules("text", "label"),
            "n_versions": "sum(n_versions)",
            "n_spam": "sum(n_spam)",
        }
        super().__init__(spark, path, schema, ["list_key", "id"], rules)

    def merge_items(self, items_df: DataFrame, write_id: str) -> None:
        self.merge(
            items_df.selectExpr(
                "*", "1L AS n_versions", "CAST(label AS bigint) AS n_spam"
            ),
            write_id,
        )

    def current(self) -> DataFrame:
        """Return the current items with a ``relabeled`` flag for ids whose label changed between versions."""
        return self.read().selectExpr(
            "* EXCEPT (n_spam)", "n_spam NOT IN (0, n_versions) AS relabeled"
        )
