"""Column-level rules: parsing, bounds, flags, bins, text and date helpers."""

from loanlake.functions.dates import (
    days_between,
    month_calendar,
    month_dates,
    months_back,
    on_calendar,
    snapshot_key,
)
from loanlake.functions.numbers import (
    ceil_div,
    ceil_div_exact,
    parse_float_text,
    parse_int_text,
    percent_to_fraction,
    round_money,
    safe_ratio,
    strip_underscores,
    to_cents,
)
from loanlake.functions.predicates import (
    band,
    cut,
    null_if_negative,
    null_if_sentinel,
    null_outside_range,
    threshold_flag,
)
from loanlake.functions.text import duration_months, label_definition, replace_token, token_at, trim_text

__all__ = [
    "band",
    "ceil_div",
    "ceil_div_exact",
    "cut",
    "days_between",
    "duration_months",
    "label_definition",
    "month_calendar",
    "month_dates",
    "months_back",
    "null_if_negative",
    "null_if_sentinel",
    "null_outside_range",
    "on_calendar",
    "parse_float_text",
    "parse_int_text",
    "percent_to_fraction",
    "replace_token",
    "round_money",
    "safe_ratio",
    "snapshot_key",
    "strip_underscores",
    "threshold_flag",
    "to_cents",
    "token_at",
    "trim_text",
]
