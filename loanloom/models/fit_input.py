"""Validate training data once and cache it in the form that MLlib's classifiers read.

A classifier projects the label, weight and feature vector through validation expressions that
Spark interprets element by element, and scans that projection up to three times before training.
For a random forest this is about half of the total work. Spark reuses cached data when query plans
match, so this module caches an identical projection, including its error messages. A mismatch
would only cause a cache miss and a slower fit.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    lit,
    raise_error,
    unwrap_udt,
    when,
)

from loanloom.sources.schemas import TARGET

FEATURES = "features"

# Marking the label as binary saves MLlib a pass to count the classes.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "binary"}}
_MAX_CLASSES = 2**31 - 1

_active_inputs: dict[tuple[DataFrame, bool], Callable[[], DataFrame]] = {}


@contextmanager
def checked_once(
    training: DataFrame, *, linear: bool
) -> Iterator[Callable[[], DataFrame]]:
    """Yield a function that returns the training input for a tree-based or ``linear`` model.

    The first call validates the data and caches it until the context exits. Other threads block
    until then, as each would otherwise populate the cache on different executors. Inside
    :func:`sharing_checks`, the cache is kept until that outer context exits.
    """
    if get_shared_input := _active_inputs.get((training, linear)):
        yield get_shared_input
        return
    df, lock, validated_df = (
        training.withMetadata(TARGET, _BINARY_LABEL_METADATA),
        Lock(),
        None,
    )

    def get_input() -> DataFrame:
        nonlocal validated_df
        with lock:
            if validated_df is None:
                cast_df = df.withColumn(TARGET, col(TARGET).cast("double"))
                validated_df = cast_df.select(
                    _validate_label(linear), lit(1.0), _validate_vector()
                )
                validated_df.persist().count()
        return df

    try:
        yield get_input
    finally:
        if validated_df is not None:
            validated_df.unpersist()


@contextmanager
def sharing_checks(training: DataFrame) -> Iterator[None]:
    """Share one cache per model type (tree-based or linear) across all fits on ``training``."""
    with ExitStack() as stack:
        for linear in (False, True):
            _active_inputs[training, linear] = stack.enter_context(
                checked_once(training, linear=linear)
            )
            stack.callback(_active_inputs.pop, (training, linear))
        yield


def _raise_validation_error(message: str, value: Column) -> Column:
    return raise_error(concat(lit(f"{message}, but got "), value))


def _validate_label(linear: bool) -> Column:
    label = col(TARGET).cast("double")
    case_expr = when(
        label.isNull() | label.isNaN(), raise_error("Labels MUST NOT be Null or NaN")
    )
    if linear:
        error_conditions = {
            f"Labels MUST be in [0, {_MAX_CLASSES})": (label < 0)
            | (label >= _MAX_CLASSES),
            "Labels MUST be Integers": label != label.cast("int"),
        }
    else:
        error_conditions = {"Labels MUST be in {0, 1}": (label != 0) & (label != 1)}
    for message, is_invalid in error_conditions.items():
        case_expr = case_expr.when(is_invalid, _raise_validation_error(message, label))
    return case_expr.otherwise(label)


def _validate_vector() -> Column:
    vector = col(FEATURES)
    message = "Vector values MUST NOT be NaN or Infinity"
    values = unwrap_udt(vector)["values"]
    is_invalid = exists(
        values, lambda x: x.isNaN() | (x == -math.inf) | (x == math.inf)
    )
    return (
        when(vector.isNull(), raise_error("Vectors MUST NOT be Null"))
        .when(is_invalid, _raise_validation_error(message, vector.cast("string")))
        .otherwise(vector)
    )
