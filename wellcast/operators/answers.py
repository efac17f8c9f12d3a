"""Post-process raw model output into the predictions served to users."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellcast.functions.intervals import interval_radius
from wellcast.functions.numbers import clip_and_round_volume


def with_served_predictions(
    forecasts: DataFrame, interval: Column, residual_quantiles: Column
) -> DataFrame:
    """Add ``interval_kind`` and the clipped, rounded prediction with its lower and upper bounds.

    A conformal interval takes precedence over the fixed offsets of legacy models. If neither is
    available, the bounds are null.
    """
    forecast = F.col("predicha")
    radius = F.col("_radius")
    is_conformal = interval.isNotNull()
    lower_offset = F.when(is_conformal, -radius).otherwise(
        residual_quantiles["lower_q"]
    )
    upper_offset = F.when(is_conformal, radius).otherwise(residual_quantiles["upper_q"])
    kind = F.when(is_conformal, "conformal").when(
        residual_quantiles.isNotNull(), "legacy"
    )
    output_columns = {
        "interval_kind": kind.otherwise("none"),
        "produccion_predicha": clip_and_round_volume(forecast),
        "inferior": clip_and_round_volume(forecast + lower_offset),
        "superior": clip_and_round_volume(forecast + upper_offset),
    }
    with_radius = forecasts.withColumn("_radius", interval_radius(interval))
    return with_radius.withColumns(output_columns).drop("_radius")
