"""End-to-end workflow: load training data, train, bundle the model, load scoring data and predict."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from siftline.jobs.pack import pack_model
from siftline.jobs.predict import predict_from_lists
from siftline.jobs.push import push_uploads
from siftline.jobs.train import train_from_lists
from siftline.operators.items import PREDICTION_FIELDS, unpack_payload
from siftline.session import run_concurrently
from siftline.sources.journal import Journal
from siftline.sources.lists import Lists
from siftline.sources.scratch import frees_scratch


@frees_scratch
def load_train_predict(
    records: DataFrame,
    store: Lists,
    journal: Journal,
    in_key: str,
    out_key: str,
    model_dir: str,
    bundle_path: str,
) -> DataFrame:
    """Train on the CSV files with ``has_label`` and score the rest, staging both through the list ``in_key``.

    Returns the predictions with their source ``upload_id`` and ``record_no``.
    """
    spark = records.sparkSession

    def load_uploads(condition: str) -> DataFrame:
        uploads = records.filter(condition).withColumns(
            {"list_key": lit(in_key), "flush_first": lit(False)}
        )
        return push_uploads(uploads, store, journal, flush=[in_key]).entries

    load_uploads("has_label")
    train_from_lists(store.read([in_key]), journal, model_dir)
    loaded, _ = run_concurrently(
        spark,
        [
            lambda: load_uploads("NOT has_label"),
            lambda: pack_model(spark, model_dir, bundle_path),
        ],
    )
    result = predict_from_lists(
        store.read([in_key]), store, out_key, journal, model_dir, in_key=in_key
    )
    lineage = loaded.selectExpr("pos AS source_pos", "upload_id", "record_no")
    return unpack_payload(result.entries, PREDICTION_FIELDS).join(lineage, "source_pos")
