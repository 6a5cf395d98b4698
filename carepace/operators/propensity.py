"""Booking propensity model, trained on past campaigns with the priority score inputs as features."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepace.config import DEFAULT_POLICY, Event, Policy, Status
from carepace.functions.contact import is_true
from carepace.functions.dispatch import has_status
from carepace.functions.priority import is_finite, score_input
from carepace.functions.text import all_present
from carepace.operators.skew import salted_lookup_join
from carepace.sources import catalog
from carepace.sources.catalog import PAIR_KEY
from carepace.sources.inline import create_inline_table

INTERCEPT = "intercept"


def build_booking_examples(
    scored: DataFrame,
    ledger: DataFrame,
    events: DataFrame,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Build one example per campaign and texted patient, with the first send time, features and ``booked`` label.

    Eligibility and the outcome flags are consequences of booking, so they are excluded to avoid target leakage.
    """
    sent = ledger.where(has_status(Status.SENT)).select(*PAIR_KEY, "dispatch_ts")
    bookings = events.where(F.col("event_type") == Event.SCHEDULED).select(
        *PAIR_KEY, F.lit(True).alias("booked")
    )
    labels = (
        sent.unionByName(bookings, allowMissingColumns=True)
        .where(all_present(*PAIR_KEY))
        .groupBy(*PAIR_KEY)
        .agg(
            F.min("dispatch_ts").alias("first_sent_ts"),
            F.bool_or(is_true("booked")).alias("booked"),
        )
    )
    features = scored.select(
        "patient_id",
        is_finite("weighted_priority_score").alias("is_finite"),
        *(
            score_input(term).cast("double").alias(term.name)
            for term in policy.score_terms
        ),
    )
    return salted_lookup_join(
        labels.where(F.isnotnull("first_sent_ts")),
        features,
        ["patient_id"],
        "inner",
        skewed_like=sent,
    )


@dataclass(frozen=True)
class BookingModel:
    """Logistic regression: the log-odds of booking are the intercept plus each feature times its coefficient."""

    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, policy: Policy = DEFAULT_POLICY) -> BookingModel:
        """Fit by unregularized maximum likelihood, with coefficients on the original feature scales.

        With so few features, iteratively reweighted least squares needs fewer passes than a gradient method and does
        not stall on outliers such as a visit in the year 9999. Features are max-abs scaled for the fit, so no finite
        value can overflow a sum of squares. With no examples, the model predicts a probability of 0.5.
        """
        feature_names = [term.name for term in policy.score_terms]
        training = examples.where("is_finite").withColumn(
            "label", F.col("booked").cast("double")
        )
        max_abs = training.agg(*(F.max(F.abs(name)) for name in feature_names)).first()
        if max_abs[0] is None:
            return cls(0.0, dict.fromkeys(feature_names, 0.0))
        scales = {
            name: max(magnitude, 1.0) for name, magnitude in zip(feature_names, max_abs)
        }
        scaled = training.withColumns(
            {name: F.col(name) / scale for name, scale in scales.items()}
        )
        features = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(scaled)
        model = GeneralizedLinearRegression(
            family="binomial", tol=1e-7, maxIter=50
        ).fit(features)
        scaled_coefs = model.coefficients.toArray().tolist()
        return cls(
            model.intercept,
            {
                name: coef / scales[name]
                for name, coef in zip(feature_names, scaled_coefs)
            },
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> BookingModel:
        """Load a model from a table with one row per term, as produced by ``as_table``."""
        coefficients = dict(table.collect())
        return cls(coefficients.pop(INTERCEPT), coefficients)

    def as_table(self, spark: SparkSession) -> DataFrame:
        terms = [*self.coefficients.items(), (INTERCEPT, self.intercept)]
        return create_inline_table(spark, terms, catalog.BOOKING_MODEL.schema)

    def probability(self) -> Column:
        """Return the booking probability for a ``build_booking_examples`` row. Infinite features count as missing."""
        terms = (
            F.when(is_finite(name), F.col(name) * coef).otherwise(0)
            for name, coef in self.coefficients.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


class PredictionMetrics(NamedTuple):
    """``roc_auc`` measures ranking quality and requires both classes; ``brier_score`` is the mean squared error."""

    examples: int
    roc_auc: float | None
    brier_score: float | None


def evaluate_predictions(predictions: DataFrame) -> PredictionMetrics:
    """Evaluate ``booking_probability`` against the ``booked`` label."""
    labelled = predictions.withColumn("label", F.col("booked").cast("double"))
    mse = F.avg(F.pow(F.col("booking_probability") - F.col("label"), 2))
    total, positives, brier_score = labelled.agg(
        F.count("*"), F.count_if("booked"), mse
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="booking_probability")
    return PredictionMetrics(
        total,
        evaluator.evaluate(labelled) if 0 < positives < total else None,
        brier_score,
    )
