"""Model scoring for texts. Scoring is a projection: it works on streams and never shuffles."""

from collections.abc import Mapping

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct

from siftline.functions.numeric import sigmoid
from siftline.model import Model
from siftline.operators import features
from siftline.operators.ordered import top_n_per_group

SPAM_THRESHOLD = 0.5


def with_margin(
    vectors: DataFrame, model: Model, output_col: str = "z", vector_col: str = "tf"
) -> DataFrame:
    """Add the model's log odds of spam for a term frequency vector."""
    dot_products = features.with_dot_product(
        vectors, vector_col, model.weights(), output_col
    )
    return dot_products.withColumn(output_col, col(output_col) + model.intercept)


def with_prediction(rows: DataFrame, margin_col: str = "z") -> DataFrame:
    """Add ``prob``, the probability of spam, and the predicted label ``pred``."""
    scored = rows.withColumn("prob", sigmoid(margin_col))
    return scored.selectExpr("*", f"CAST(prob > {SPAM_THRESHOLD} AS int) AS pred")


def score_vectors(vectors: DataFrame, model: Model) -> DataFrame:
    """Replace ``tf`` with the margin ``z``, ``prob`` and ``pred``."""
    return with_prediction(with_margin(vectors, model).drop("tf"))


def score(rows: DataFrame, model: Model) -> DataFrame:
    """Replace the non-null ``text`` with the margin ``z``, ``prob`` and ``pred``."""
    return score_vectors(features.vectorize(rows, model.recipe), model)


def score_with_pipeline(rows: DataFrame, pipeline: PipelineModel) -> DataFrame:
    """Replace the non-null ``text`` with ``pred`` and ``prob``, using any Spark ML pipeline ending in a classifier."""
    return pipeline.transform(rows).select(
        *rows.drop("text").columns,
        col("prediction").cast("int").alias("pred"),
        vector_to_array(col("probability"))[1].alias("prob"),
    )


def with_margins(rows: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Score ``text`` with several models in one pass, adding one margin column per key of ``models``."""
    scored, vector_cols = features.with_vectors_for(
        rows, {name: model.recipe for name, model in models.items()}
    )
    for output_col, model in models.items():
        scored = with_margin(scored, model, output_col, vector_cols[output_col])
    return scored.select(*rows.columns, *models)


def explode_by_model(
    columns_by_model: Mapping[str, Mapping[str, Column | str]],
) -> Column:
    """Return a generator expression that unpivots per-model columns into one row per ``model_dir``."""

    def build_struct(model_dir: str, values: Mapping[str, Column | str]) -> Column:
        fields = [
            (expr(v) if isinstance(v, str) else v).alias(name)
            for name, v in values.items()
        ]
        return struct(lit(model_dir).alias("model_dir"), *fields)

    return inline(
        array(
            *(
                build_struct(model_dir, values)
                for model_dir, values in columns_by_model.items()
            )
        )
    )


def margins_by_model(rows: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Return one row per input row and model, with ``model_dir`` and the margin ``z`` in place of ``text``."""
    margin_cols = {model_dir: f"_z{i}" for i, model_dir in enumerate(models)}
    scored = with_margins(
        rows, {margin_cols[model_dir]: model for model_dir, model in models.items()}
    )
    unpivot_expr = explode_by_model(
        {model_dir: {"z": margin_col} for model_dir, margin_col in margin_cols.items()}
    )
    return scored.select(*rows.drop("text").columns, unpivot_expr)


def get_top_contributing_tokens(
    rows: DataFrame, model: Model, keys: list[str], limit: int
) -> DataFrame:
    """Return the tokens with the largest positive ``contribution`` for each text classified as spam.

    Tokens are counted within each row by run-length encoding the sorted token array, so that only the
    top tokens are shuffled.
    """
    vectors = features.make_hashing_tf(model.recipe.num_features).transform(
        features.with_tokens(rows, model.recipe.collapse_whitespace)
    )
    run_starts_sql = "filter(sequence(0, size(tokens) - 1), i -> NOT tokens[i] <=> get(tokens, i - 1))"
    run_sql = "struct(tokens[start] AS token, coalesce(get(starts, i + 1), size(tokens)) - start AS occurrences)"
    token_counts = (
        with_margin(vectors, model)
        .filter("z > 0")
        .selectExpr(*keys, "sort_array(tokens) AS tokens")
        .selectExpr("*", f"if(size(tokens) = 0, array(), {run_starts_sql}) AS starts")
        .selectExpr(*keys, f"inline(transform(starts, (start, i) -> {run_sql}))")
    )
    one_hot = features.with_token_vector(token_counts, model.recipe.num_features)
    contributions = (
        features.with_dot_product(one_hot, "tf", model.weights(), "weight")
        .filter("weight > 0")
        .selectExpr(*keys, "token", "occurrences * weight AS contribution")
    )
    return top_n_per_group(contributions, keys, ["contribution DESC", "token"], limit)


def whitespace_effect(texts: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Report retokenized texts, label flips and the max probability shift per model if whitespace is not collapsed.

    Only repeated whitespace before a token has any effect, so all other texts are counted but not scored.
    """
    variants, columns_by_model = {}, {}
    for i, (name, model) in enumerate(models.items()):
        variants[f"collapsed{i}"] = model.with_recipe(collapse_whitespace=True)
        variants[f"raw{i}"] = model.with_recipe(collapse_whitespace=False)
        columns_by_model[name] = {
            "collapsed": sigmoid(f"collapsed{i}"),
            "raw": sigmoid(f"raw{i}"),
        }
    affected = texts.select("text").filter(col("text").rlike(r"\s\s\S"))
    effects = (
        with_margins(affected, variants)
        .select(explode_by_model(columns_by_model))
        .groupBy("model_dir")
        .agg(
            count("*").alias("n_retokenized"),
            expr(
                f"count_if((collapsed > {SPAM_THRESHOLD}) <> (raw > {SPAM_THRESHOLD})) AS n_flipped"
            ),
            expr("max(abs(collapsed - raw)) AS max_shift"),
        )
    )
    totals = texts.agg(count("*").alias("n")).select(
        explode_by_model({name: {"n_messages": "n"} for name in models})
    )
    reports = totals.join(effects, "model_dir", "left").fillna(0)
    return reports.withColumn("max_shift", expr("if(n_messages > 0, max_shift, NULL)"))
