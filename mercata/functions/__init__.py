"""Scalar column expressions: rounding, parsing, text clean-up, labels."""

from mercata.functions.expressions import (
    MONTH_NAMES_PT,
    coerce_to_timestamp,
    div_round_half_away,
    exact_mean,
    fold_lower,
    fold_upper,
    from_cents,
    last_path_segment,
    list_size,
    month_label,
    month_name_pt,
    month_start,
    non_empty,
    null_as,
    nulls_last_key,
    parse_event_time,
    parse_iso_datetime,
    round_half_away,
    round_half_even,
    share_at_least,
    to_cents,
    trim_space,
)

__all__ = [
    "MONTH_NAMES_PT",
    "coerce_to_timestamp",
    "div_round_half_away",
    "exact_mean",
    "fold_lower",
    "fold_upper",
    "from_cents",
    "last_path_segment",
    "list_size",
    "month_label",
    "month_name_pt",
    "month_start",
    "non_empty",
    "null_as",
    "nulls_last_key",
    "parse_event_time",
    "parse_iso_datetime",
    "round_half_away",
    "round_half_even",
    "share_at_least",
    "to_cents",
    "trim_space",
]
