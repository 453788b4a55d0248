"""Scalar column expressions shared by the warehouse jobs (all JVM-side built-ins)."""

from lakestar.functions.expressions import (
    CUTOFF,
    INITIAL_LOAD_DATE,
    OPEN_END,
    date_key,
    date_of_key,
    is_blank_number_text,
    month_start,
    open_ended,
    path_date,
    previous_day,
    strip_quotes,
    to_day,
    whole_number,
    whole_number_text_ok,
    yes_no_flag,
)
