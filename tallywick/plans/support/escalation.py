"""Ticket escalation prediction.

The model is a logistic regression on hashed indicator features for the priority and for every word,
tag and custom field. L1 regularisation keeps only features with a clear signal, so with few labels
the model falls back to the priority alone.
"""

import math
from datetime import date
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywick.functions.nested import clean_labels
from tallywick.functions.times import start_of_day
from tallywick.operators.measures import running_sum
from tallywick.operators.windows import order_groups
from tallywick.sizing import parallelism, repartition_small_input
from tallywick.sources.scratch import create_scratch_folder
from tallywick.sources.stored import publish
from tallywick.sources.tables import read_table

_TOLERANCE = 1e-4
_EXAMPLES_PER_TASK = 10_000
# The priority feature has this value instead of 1, which reduces its L1 penalty by that factor.
_PRIORITY_WEIGHT = 10
# Divided by sqrt(label count), this is about 2.5 standard errors of the gradient for a common but
# uninformative word, so such words get a zero coefficient.
_PENALTY_SCALE = 0.5


def ticket_escalation_model(
    spark: SparkSession,
    sf_dir: str,
    *,
    cutoff: date = date(2025, 10, 1),
    num_features: int = 2**14,
    max_iterations: int = 500,
    output_dir: str | None = None,
) -> DataFrame:
    """Train an escalation model on labelled tickets before `cutoff`, and score all later tickets.

    Terms are hashed into `num_features` features, and training runs until it converges or reaches
    `max_iterations`. The model is saved under `escalation_models` and reloaded for scoring.
    Writes and returns the `escalation_scores` table. Also writes `escalation_quality`, which
    records the model path, whether training `converged`, and the ROC AUC on the later tickets
    that have a label.
    """
    output_dir = output_dir or create_scratch_folder(spark, "escalation")
    tickets = read_table(spark, sf_dir, "tickets")
    is_before_cutoff = F.col("opened_at") < start_of_day(cutoff)

    model_path = f"{output_dir}/escalation_models/{uuid4().hex}"
    training_tickets = tickets.where(is_before_cutoff & F.col("escalated").isNotNull())
    fitted_model = train_model(training_tickets, num_features, max_iterations)
    iterations = fitted_model.summary.totalIterations
    fitted_model.save(model_path)
    model = LogisticRegressionModel.load(model_path)

    predictions = score_tickets(model, tickets.where(~is_before_cutoff))
    scores = publish(predictions, f"{output_dir}/escalation_scores")
    metrics = evaluate_scores(scores).select(
        "*",
        F.lit(model_path).alias("model_path"),
        F.lit(iterations).alias("iterations"),
        F.lit(iterations < max_iterations).alias("converged"),
    )
    publish(metrics, f"{output_dir}/escalation_quality")
    return scores


def train_model(
    tickets: DataFrame, num_features: int, max_iterations: int
) -> LogisticRegressionModel:
    """Fit the model to `tickets`, which must all have a non-null `escalated` label."""
    label = F.col("escalated").cast("int").alias("label")
    examples = repartition_small_input(tickets).select(_terms(), label)
    # Laplace smoothing: one empty example per class keeps the model well defined and its scores
    # strictly between 0 and 1 when a class is missing from the training data.
    empty_terms = F.array().cast("array<string>")
    prior = tickets.sparkSession.range(2, numPartitions=1).select(empty_terms, "id")
    label_count = tickets.count() + 2
    estimator = LogisticRegression(
        regParam=_PENALTY_SCALE / math.sqrt(label_count),
        elasticNetParam=1.0,
        standardization=False,
        maxIter=max_iterations,
        tol=_TOLERANCE,
    )
    # Training makes dozens of passes, so size the partitions to limit task scheduling overhead.
    num_partitions = min(
        math.ceil(label_count / _EXAMPLES_PER_TASK), parallelism(tickets.sparkSession)
    )
    return estimator.fit(
        _with_features(examples.union(prior), num_features).repartition(num_partitions)
    )


def score_tickets(model: LogisticRegressionModel, tickets: DataFrame) -> DataFrame:
    """Return `ticket_id`, the escalation probability as `score`, and the actual label."""
    inputs = repartition_small_input(tickets).select("ticket_id", "escalated", _terms())
    score = vector_to_array(F.col("probability"))[1]
    predictions = model.transform(_with_features(inputs, model.numFeatures))
    return predictions.select("ticket_id", score.alias("score"), "escalated")


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return one row with the exact `roc_auc` (ties count as 0.5) and calibration metrics."""
    labelled = scores.where(F.col("escalated").isNotNull())
    positives = F.col("positives")
    negatives = F.col("negatives")
    counts_by_score = labelled.groupBy("score").agg(
        F.count_if("escalated").alias("positives"),
        F.count_if(~F.col("escalated")).alias("negatives"),
    )
    concordant_pairs = F.sum(positives * (F.col("negatives_through") - negatives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    ticket_count = F.sum(positives + negatives)
    return (
        order_groups(counts_by_score, [], ["score"], distributed_like=labelled)
        .with_measures(negatives_through=running_sum(negatives))
        .to_frame()
        .agg(
            F.zeroifnull(ticket_count).alias("labelled_tickets"),
            F.try_divide(concordant_pairs, total_pairs).alias("roc_auc"),
            (F.sum(F.col("score") * (positives + negatives)) / ticket_count).alias(
                "mean_score"
            ),
            (F.sum(positives) / ticket_count).alias("escalated_share"),
        )
    )


def _terms() -> Column:
    text = F.lower(F.concat_ws(" ", "subject", "body"))
    words = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    tags = F.transform(
        clean_labels(F.col("tags")), lambda tag: F.concat(F.lit("tag:"), tag)
    )
    fields = F.transform(
        F.coalesce("custom_fields", F.array()),
        lambda field: F.concat_ws(
            ":", F.lit("field"), field["field_name"], field["field_value"]
        ),
    )
    priority = F.concat(F.lit("priority:"), F.coalesce("priority", F.lit("normal")))
    indicators = F.array_distinct(F.concat(words, tags, fields))
    return F.concat(F.array_repeat(priority, _PRIORITY_WEIGHT), indicators).alias(
        "terms"
    )


def _with_features(examples: DataFrame, num_features: int) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features
    ).transform(examples)
