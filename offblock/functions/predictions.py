"""Row-level expressions for predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when


def floored(prediction: Column, floor: float | None = 0.0) -> Column:
    """Clip the prediction to a minimum of ``floor``. Unlike ``greatest``, this preserves nulls."""
    prediction = prediction.cast("double")
    return (
        prediction
        if floor is None
        else when(prediction < floor, floor).otherwise(prediction)
    )


def baseline_prediction(departure_delay: Column) -> Column:
    """Return the baseline arrival delay prediction: the departure delay, clipped to a minimum of 0."""
    return floored(departure_delay)


def absolute_error(prediction: Column, label: Column) -> Column:
    return F.abs(prediction.cast("double") - label)
