"""Predict the time zone of a position from device-reported zones.

Each cell of a multi-resolution grid is assigned its most frequently reported zone. A position uses
the finest enclosing cell with enough reports, so model size is bounded by the grid rather than
data volume. Time zones run north to south, so tall cells may perform better; the aspect ratio is
tuned on the last day of training data.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from haulcast.functions.geo import grid_cell
from haulcast.functions.times import timestamp_ntz_literal
from haulcast.operators.filters import filter_not_null, filter_not_deleted
from haulcast.operators.joins import join_skewed
from haulcast.operators.zones import is_zone_name
from haulcast.reports.tracks import filter_valid_coordinates
from haulcast.sources.scratch import materialize

_CELLS_PER_DEGREE = 2
# Largest stretch to try, where a cell's height-to-width ratio is 2**stretch.
_MAX_STRETCH = 4
_VALIDATION_WINDOW = timedelta(days=1)
# Each level doubles the cell side length; one cell at the top level covers the globe.
_MAX_LEVEL = 10
# Fewer reports than this could come from a single misconfigured device.
_MIN_REPORTS = 5

_CELL_KEY = ["cell_y", "cell_x"]
_AREA_KEY = ["stretch", "level", "area_y", "area_x"]


def predict_zones(pings: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on pings updated before `cutoff` and add `predicted_zone` to those at or after it."""
    zone_col = "source_created_at_timezone"
    points = filter_valid_coordinates(filter_not_deleted(pings)).select(
        "tracking_update_id",
        (col("updated_at_utc") < timestamp_ntz_literal(cutoff)).alias("is_past"),
        (
            col("updated_at_utc") >= timestamp_ntz_literal(cutoff - _VALIDATION_WINDOW)
        ).alias("is_recent"),
        when(is_zone_name(zone_col), col(zone_col)).alias("reported_zone"),
        grid_cell(col("current_location_latitude") + 90, _CELLS_PER_DEGREE).alias(
            "cell_y"
        ),
        grid_cell(col("current_location_longitude") + 180, _CELLS_PER_DEGREE).alias(
            "cell_x"
        ),
    )
    votes = materialize(
        filter_not_null(points.filter("is_past"), "reported_zone")
        .groupBy(*_CELL_KEY, "reported_zone", "is_recent")
        .agg(approx_count_distinct("tracking_update_id", 0.1).alias("votes"))
    )
    target_df = points.filter("NOT is_past").select(
        "tracking_update_id", "reported_zone", *_CELL_KEY
    )
    predictions = _predict_cell_zones(votes, target_df, [_select_best_stretch(votes)])
    return join_skewed(target_df.distinct(), predictions, _CELL_KEY, "left").drop(
        "stretch", *_CELL_KEY
    )


def _select_best_stretch(votes: DataFrame) -> int:
    """Return the stretch with the highest accuracy on the held-out validation window."""
    validation_df = votes.filter("is_recent")
    predictions = _predict_cell_zones(
        votes.filter("NOT is_recent"), validation_df, list(range(_MAX_STRETCH + 1))
    )
    correct_df = validation_df.join(predictions, _CELL_KEY).filter(
        "predicted_zone = reported_zone"
    )
    scores = dict(correct_df.groupBy("stretch").agg(F.sum("votes")).collect())
    return max(sorted(scores), key=scores.get, default=0)


def _predict_cell_zones(
    votes: DataFrame, target_df: DataFrame, stretches: list[int]
) -> DataFrame:
    """Return the `predicted_zone` for each cell in `target_df` and each `stretch`."""
    top_zones = (
        _expand_cells_to_areas(votes, stretches)
        .groupBy(*_AREA_KEY, "reported_zone")
        .agg(F.sum("votes").alias("votes"))
        .groupBy(*_AREA_KEY)
        .agg(F.max(struct("votes", "reported_zone")).alias("winner"))
    )
    sort_key = struct(col("winner.votes") < _MIN_REPORTS, "level")
    return (
        join_skewed(
            _expand_cells_to_areas(target_df.select(*_CELL_KEY).distinct(), stretches),
            top_zones,
            _AREA_KEY,
        )
        .groupBy("stretch", *_CELL_KEY)
        .agg(min_by("winner.reported_zone", sort_key).alias("predicted_zone"))
    )


def _expand_cells_to_areas(cells: DataFrame, stretches: list[int]) -> DataFrame:
    """Explode each cell into one row per stretch and level, with its enclosing area."""
    return (
        cells.withColumn("stretch", explode(lit(stretches)))
        .selectExpr("*", f"explode(sequence(0, {_MAX_LEVEL})) AS level")
        .selectExpr(
            "*",
            "shiftright(cell_y, level + stretch) AS area_y",
            "shiftright(cell_x, level) AS area_x",
        )
    )
