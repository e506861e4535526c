"""Propensity model that predicts a suggestion's acceptance from features known at posting time.

A logistic regression estimates a base probability for each feature combination. It is fitted on
aggregated counts, so iteration cost does not grow with the row count. Rep cardinality is too high for a
coefficient vector, so per-rep offsets are stored in a table, each estimated by one regularized Newton
step from the regression's predictions.
"""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedwise.functions.fields import customer_type
from heedwise.operators.groups import with_running_sum
from heedwise.operators.joins import prepare_lookup
from heedwise.schemas import POSTED_DATE_COLUMN
from heedwise.sinks.output import Output
from heedwise.sources.parquet import read_parquet
from heedwise.workspace import checkpoint, spill

log = logging.getLogger(__name__)

CATEGORICAL_COLUMNS = (
    "country",
    "medicine",
    "sugg_name",
    "suggestion_type",
    "customer_type",
)
HASHED_FEATURES = 2**16

# The precision of the normal prior on every coefficient and offset, on the log-odds scale.
SHRINKAGE = 2.0

MODEL_NAME = "propensity_model"


def fit(train_df: DataFrame, output: Output) -> None:
    """Fit the model on clean rows and save it in the output folder."""
    df = train_df.withColumn("customer_type", customer_type())
    counts = checkpoint(df.groupBy(*CATEGORICAL_COLUMNS, "is_accepted").count())
    total, accepted = counts.selectExpr(
        "zeroifnull(sum(count))", "zeroifnull(sum(count * is_accepted))"
    ).first()
    if 0 < accepted < total:
        stages = [
            FeatureHasher(
                inputCols=list(CATEGORICAL_COLUMNS),
                outputCol="features",
                numFeatures=HASHED_FEATURES,
            ),
            LogisticRegression(
                labelCol="is_accepted",
                weightCol="count",
                probabilityCol="chances",
                regParam=SHRINKAGE / total,
                standardization=False,
                tol=1e-4,
            ),
        ]
    else:
        base_rate = accepted / total if total else 0.5
        stages = [
            SQLTransformer(
                statement=f"SELECT *, double({base_rate}) AS appeal FROM __THIS__"
            )
        ]
    Pipeline(stages=stages).fit(counts).write().overwrite().save(
        output.path(f"{MODEL_NAME}/regression")
    )
    # Reload: a freshly fitted model references its session, which is not serializable once it has observed metrics.
    model = PipelineModel.load(output.path(f"{MODEL_NAME}/regression"))

    newton_step = F.expr("sum(is_accepted - appeal)") / (
        F.expr("sum(appeal * (1 - appeal))") + SHRINKAGE
    )
    per_rep = _with_base_probability(df.filter("rep_id IS NOT NULL"), model).groupBy(
        "rep_id"
    )
    output.parquet(
        f"{MODEL_NAME}/rep_offsets", per_rep.agg(newton_step.alias("offset"))
    )


def score(suggestions: DataFrame, output: Output) -> DataFrame:
    """Add ``probability`` using the model saved in the output folder. Null and unseen values contribute nothing."""
    model = PipelineModel.load(output.path(f"{MODEL_NAME}/regression"))
    offsets = prepare_lookup(
        read_parquet(output.spark, [output.path(f"{MODEL_NAME}/rep_offsets.parquet")])
    )
    df = _with_base_probability(
        suggestions.withColumn("customer_type", customer_type()), model
    )
    accept_weight = F.expr("appeal * exp(zeroifnull(offset))")
    probability = accept_weight / (accept_weight + 1 - F.col("appeal"))
    # Rows with a null rep_id never match. Salt the join key so they do not all land in one partition.
    salt = F.when(F.col("rep_id").isNull(), F.hash(*suggestions.columns)).otherwise(
        F.hash("rep_id")
    )
    join_keys = ["rep_id", "_spread"]
    joined = df.withColumn("_spread", salt).join(
        offsets.withColumn("_spread", F.hash("rep_id")), join_keys, "left"
    )
    return joined.select(*suggestions.columns, probability.alias("probability"))


def _with_base_probability(df: DataFrame, model: PipelineModel) -> DataFrame:
    predictions = model.transform(df)
    if "appeal" in predictions.columns:
        return predictions
    return predictions.withColumn("appeal", vector_to_array("chances")[1])


def evaluate(scored: DataFrame) -> DataFrame:
    """Return one row with the exact ROC AUC and log loss. Tied scores get half credit in the AUC."""
    likelihood = "if(is_accepted = 1, probability, 1 - probability)"
    per_score = scored.groupBy("probability").agg(
        F.expr("double(sum(is_accepted)) AS hits"),
        F.expr("double(sum(1 - is_accepted)) AS misses"),
        F.expr(f"-sum(ln(greatest({likelihood}, 1e-15))) AS loss"),
    )
    return with_running_sum(
        checkpoint(per_score), "misses_below", "misses", ["probability"]
    ).selectExpr(
        "bigint(zeroifnull(sum(hits + misses))) AS scored_rows",
        "try_divide(sum(hits * (misses_below + misses / 2)), sum(hits) * sum(misses)) AS area_under_roc",
        "sum(loss) / sum(hits + misses) AS log_loss",
    )


def backtest(clean_df: DataFrame, output: Output, cutoff_date: date) -> DataFrame:
    """Train on rows posted before ``cutoff_date``, score the rest, and write the scores and evaluation metrics."""
    predictors = (
        "country",
        "medicine",
        "sugg_name",
        "suggestion_type",
        "hcp_id",
        "rep_id",
    )
    is_new = (F.to_date(POSTED_DATE_COLUMN) >= cutoff_date).alias("is_new")
    df = spill(clean_df.select("guid", "is_accepted", *predictors, is_new))
    fit(df.filter("NOT is_new"), output)
    scored = score(df.filter("is_new"), output).select(
        "guid", "is_accepted", "probability"
    )
    saved = output.parquet("acceptance_propensity", scored)
    log.info(
        "Propensity model: %s",
        output.csv("propensity_quality", evaluate(saved)).first().asDict(),
    )
    return saved
