"""Column -> Column building blocks. All are built-in Spark expressions."""

from cartwright.functions.bands import discount_band, discount_band_rank, inventory_status
from cartwright.functions.dates import parse_date, utc_date, week_start
from cartwright.functions.labels import map_labels, standardize_country, standardize_status, standardize_warehouse_country
from cartwright.functions.numeric import line_revenue, ratio_half_up
from cartwright.functions.percent import parse_percent

__all__ = [
    "discount_band",
    "discount_band_rank",
    "inventory_status",
    "line_revenue",
    "map_labels",
    "parse_date",
    "parse_percent",
    "ratio_half_up",
    "standardize_country",
    "standardize_status",
    "standardize_warehouse_country",
    "utc_date",
    "week_start",
]
