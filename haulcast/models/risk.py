"""Logistic regression models for document rejection and late arrival risk."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    hour,
    least,
    length,
    lit,
    trim,
    weekday,
    when,
)

from haulcast.feeds import TRACE, Feed
from haulcast.functions.responses import REJECTED, SENT
from haulcast.functions.text import place_name
from haulcast.functions.times import timestamp_ntz_literal, utc_date
from haulcast.operators.filters import filter_not_null
from haulcast.operators.joins import join_skewed
from haulcast.operators.ledger import join_ledger
from haulcast.reports.fleet import get_driver_arrivals
from haulcast.sources.scratch import materialize

DOCUMENT_FEATURES = (
    "feed",
    "load",
    "city",
    "state",
    "has_stop",
    "zone",
    "subject",
    "detail",
)
ARRIVAL_FEATURES = ("carrier_id", "stop_number", "day_part", "weekday", "state")

# Feature hashing keeps the model size fixed regardless of feature cardinality.
_NUM_FEATURES = 2**13
# L2 penalty, in units of training examples. Limits the effect of rare feature values.
_PRIOR_STRENGTH = 2.0


def predict_risk(
    train_df: DataFrame,
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Add the predicted probability of boolean `label_col` to `df`, using categorical features.

    Identical training examples are aggregated into weighted rows, so the optimizer only iterates
    over distinct combinations. Falls back to the smoothed base rate if either class is missing.
    """
    weighted_df = materialize(
        filter_not_null(train_df, label_col)
        .groupBy(*feature_cols, col(label_col).cast("int").alias("label"))
        .count()
    )
    label_counts = dict(weighted_df.groupBy("label").sum("count").collect())
    num_examples = sum(label_counts.values())
    if len(label_counts) < 2:
        return df.withColumn(
            output_col, lit((label_counts.get(1, 0) + 1) / (num_examples + 2))
        )

    columns = list(feature_cols)
    hasher = FeatureHasher(
        numFeatures=_NUM_FEATURES,
        inputCols=columns,
        categoricalCols=columns,
        outputCol="features",
    )
    model = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_STRENGTH / num_examples,
        standardization=False,
        maxIter=20,
    ).fit(hasher.transform(weighted_df))
    scored_df = model.transform(hasher.transform(df))
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def extract_document_features(
    feed: Feed, documents: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Extract DOCUMENT_FEATURES from each payload and the `was_rejected` label from the ledger."""
    payload = col("payload")
    status = col("delivery_status")
    if feed is TRACE:
        event = payload["traces"][0]
        subject = event["resourceType"]
        detail = _format_pattern(event["resourceId"])
    else:
        event = payload
        subject = payload["eventCode"]
        detail = payload["reasonCode"]
    return join_ledger(documents, ledger, "left").select(
        "feed",
        "natural_key",
        "event_time",
        when(status.isin(SENT, REJECTED), status == REJECTED).alias("was_rejected"),
        _format_pattern(payload["loadNumber"]).alias("load"),
        _format_pattern(payload["eventCity"]).alias("city"),
        _format_pattern(payload["eventState"]).alias("state"),
        event["stopsequenceNumber"].isNotNull().alias("has_stop"),
        event["time"]["timeZoneCode"].alias("zone"),
        coalesce(subject, lit("missing")).alias("subject"),
        detail.alias("detail"),
    )


def predict_rejection_risk(features_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on `extract_document_features` rows before `cutoff` and score those at or after it."""
    features_df = materialize(features_df)
    is_training = col("event_time") < timestamp_ntz_literal(cutoff)
    return predict_risk(
        features_df.filter(is_training),
        features_df.filter(~is_training),
        DOCUMENT_FEATURES,
        "was_rejected",
        "rejection_risk",
    ).select("feed", "natural_key", "was_rejected", "rejection_risk")


def predict_late_arrival_risk(
    stop_events: DataFrame, stops: DataFrame, routes: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on arrivals before `cutoff` and score those at or after it."""
    arrivals = get_driver_arrivals(stop_events).drop("route_id")
    arrivals_with_stops = join_skewed(arrivals, stops, "route_stop_id", "left")
    arrived_at = col("actual_event_at_utc")
    features_df = materialize(
        join_skewed(arrivals_with_stops, routes, "route_id", "left").select(
            "stop_event_id",
            "was_late",
            (arrived_at < timestamp_ntz_literal(cutoff)).alias("is_past"),
            "carrier_id",
            least(greatest("stop_sequence", lit(0)), lit(5)).alias("stop_number"),
            floor(hour(arrived_at) / 4).alias("day_part"),
            weekday(utc_date(arrived_at)).alias("weekday"),
            place_name(col("administrative_area1_code")).alias("state"),
        )
    )
    return predict_risk(
        features_df.filter("is_past"),
        features_df.filter("NOT is_past"),
        ARRIVAL_FEATURES,
        "was_late",
        "late_risk",
    ).select("stop_event_id", "was_late", "late_risk")


def _format_pattern(text: Column) -> Column:
    """Classify a field by format, since receivers validate format rather than content."""
    return (
        when(text.isNull(), "missing")
        .when(trim(text) == "", "blank")
        .when(trim(text) != text, "padded")
        .when(length(text) > 100, "long")
        .when(text.rlike(r"\A[A-Za-z]{2}\z"), "two letters")
        .when(text.rlike(r"\A[A-Za-z0-9 ]+\z"), "plain")
        .when(text.rlike(r"\A\p{Print}+\z"), "punctuated")
        .otherwise("beyond printable ASCII")
    )
