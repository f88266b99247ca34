"""Column expressions shared by operators and jobs."""

from pyspark import cloudpickle

from dartboard.functions import vectorized

from dartboard.functions.draws import fresh_unit, keyed_unit, scale_unit
from dartboard.functions.numbers import (
    PI,
    hit_flag,
    ratio_estimate,
    with_answer_message,
    with_double_text,
)
from dartboard.functions.requests import route, with_scale_check

# Worker-side code travels with the tasks instead of being imported there.
cloudpickle.register_pickle_by_value(vectorized)

__all__ = [
    "PI",
    "fresh_unit",
    "hit_flag",
    "keyed_unit",
    "ratio_estimate",
    "route",
    "scale_unit",
    "with_answer_message",
    "with_double_text",
    "with_scale_check",
]
