"""Column expressions shared by the reports. All are built-in Spark SQL
expressions, so they run inside whole-stage code generation."""

from arrears.functions.dates import (day_bounds, day_number, dpd_bucket, dpd_bucket_order,
                                     period_start, ts_literal, week_of_year_label)
from arrears.functions.numeric import mean_half_up, percent_half_up, ratio_half_up
from arrears.functions.text import case_number, full_name, joined_name, sar_text

__all__ = [
    "case_number", "day_bounds", "day_number", "dpd_bucket", "dpd_bucket_order", "full_name",
    "joined_name", "mean_half_up", "percent_half_up", "period_start", "ratio_half_up", "sar_text",
    "ts_literal", "week_of_year_label",
]
