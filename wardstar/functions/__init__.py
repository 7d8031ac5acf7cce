"""Column expressions (``Column -> Column``) shared by every job.

All are built from Spark's own functions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from wardstar.functions.calendar import (
    date_key,
    day_name,
    month_name,
    quarter_label,
    year_month,
)
from wardstar.functions.keys import surrogate_key
from wardstar.functions.masks import mask_dob, mask_email, mask_phone
from wardstar.functions.parse import (
    decimal_number,
    exact_double,
    exact_int,
    safe_date,
    safe_timestamp,
    whole_number,
)
from wardstar.functions.text import age_band, clean_text, flag, title_case

__all__ = [
    "age_band",
    "clean_text",
    "date_key",
    "day_name",
    "decimal_number",
    "exact_double",
    "exact_int",
    "flag",
    "mask_dob",
    "mask_email",
    "mask_phone",
    "month_name",
    "quarter_label",
    "safe_date",
    "safe_timestamp",
    "surrogate_key",
    "title_case",
    "whole_number",
    "year_month",
]
