"""Train the booking model on earlier campaigns and evaluate it on later ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepace.config import DEFAULT_POLICY, Policy
from carepace.functions.dates import instant
from carepace.operators.propensity import BookingModel, evaluate_predictions
from carepace.sources import catalog
from carepace.sources.catalog import PAIR_KEY
from carepace.sources.inline import create_inline_table
from carepace.sources.warehouse import Warehouse


def train_booking_model(
    warehouse: Warehouse,
    examples: DataFrame,
    train_before: datetime,
    policy: Policy = DEFAULT_POLICY,
) -> DataFrame:
    """Fit the model on patients first texted before ``train_before`` and return predictions for the holdout set.

    The split is time-based to match production use. The model is persisted and its holdout metrics are appended to
    the model quality table. ``examples`` is read several times and should be stored or materialized.
    """
    is_training = F.col("first_sent_ts") < instant(train_before)
    training = examples.where(is_training)
    holdout = examples.where(~is_training)
    model = BookingModel.fit(training, policy)
    warehouse[catalog.BOOKING_MODEL].replace(model.as_table(warehouse.spark))

    predictions = holdout.select(
        *PAIR_KEY, "booked", model.probability().alias("booking_probability")
    )
    metrics_row = (train_before, training.count(), *evaluate_predictions(predictions))
    quality_table = warehouse[catalog.BOOKING_MODEL_QUALITY]
    quality_table.append(
        create_inline_table(warehouse.spark, [metrics_row], quality_table.spec.schema)
    )
    return predictions
