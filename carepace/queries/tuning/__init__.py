"""Queries for tuning the manually weighted priority score against observed bookings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepace.operators.outcomes import curate_events
from carepace.operators.propensity import BookingModel, build_booking_examples
from carepace.plans.tuning import train_booking_model
from carepace.queries.defaults import LAUNCH_TIME, load_scores
from carepace.session import materialize
from carepace.sources.dataset import Dataset

LAUNCH_DAY_START = LAUNCH_TIME.replace(hour=0)


def fit_priority_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the booking model on all texted patients and return each score feature's per-unit log-odds coefficient."""
    examples = _load_booking_examples(Dataset(spark, sf_dir))
    counts = examples.where("is_finite").agg(F.count("*"), F.count_if("booked")).first()
    count_cols = {
        name: F.lit(count).cast("long")
        for name, count in zip(["example_count", "booked_count"], counts)
    }
    return BookingModel.fit(examples).as_table(spark).withColumns(count_cols)


def booking_propensity(
    spark: SparkSession, sf_dir: str, train_before: datetime = LAUNCH_DAY_START
) -> DataFrame:
    """Predict booking probability for recently texted patients, training on those texted before ``train_before``."""
    data = Dataset(spark, sf_dir)
    return train_booking_model(
        data.working_copy(), _load_booking_examples(data), train_before
    )


def _load_booking_examples(data: Dataset) -> DataFrame:
    return materialize(
        build_booking_examples(
            load_scores(data), data.ledger(), curate_events(data.raw_outcomes())
        )
    )
