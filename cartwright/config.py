"""Vocabularies and thresholds used by the cleaning rules and reports.

Every operator takes these as parameters; the values here are the defaults.
"""

from __future__ import annotations

# Date layouts accepted for order, launch and stock dates, tried in this order.
# Each entry: (Spark datetime pattern, whole-string shape guard). Guards demand a
# four-digit year and two-digit month and day; nothing is trimmed.
DATE_LAYOUTS: tuple[tuple[str, str], ...] = (
    ("yyyy-MM-dd", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
    ("yyyy/MM/dd", r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}\z"),
    ("yyyy.MM.dd", r"\A[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z"),
    ("dd-MM-yyyy", r"\A[0-9]{2}-[0-9]{2}-[0-9]{4}\z"),
    ("dd/MM/yyyy", r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
)

# Buyer country aliases: canonical name -> lower-case spellings that map to it.
COUNTRY_ALIASES: dict[str, tuple[str, ...]] = {
    "Austria": ("at", "austria"),
    "Czech Republic": ("cz", "czech", "czech republic", "czechia"),
    "Germany": ("de", "ger", "germany", "deutschland"),
    "Spain": ("es", "spain"),
    "France": ("fr", "france"),
    "Netherlands": ("holland", "netherlands", "nl"),
    "Italy": ("it", "italy"),
    "Poland": ("pl", "poland", "polska", "pol"),
    "Sweden": ("se", "sweden"),
    "Slovakia": ("sk", "slovak", "slovakia"),
}

# Warehouse country aliases: only the three warehouse countries are mapped.
WAREHOUSE_ALIASES: dict[str, tuple[str, ...]] = {
    "Czech Republic": ("cz", "czech", "czech republic", "czechia"),
    "Germany": ("de", "ger", "germany", "deutschland"),
    "Poland": ("pl", "poland", "polska", "pol"),
}

# Order status labels: canonical status -> upper-case labels that map to it.
STATUS_ALIASES: dict[str, tuple[str, ...]] = {
    "COMPLETED": ("COMPLETE", "COMPLETED", "DONE"),
    "SHIPPED": ("SHIP", "SHIPPED"),
    "CANCELLED": ("CANCELLED",),
}
STATUS_OTHER = "OTHER"

# Plain unsigned decimal number, used by the discount parser and its audit.
UNSIGNED_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"

# Validity rule for sales used by every report.
MIN_QUANTITY = 1
MAX_QUANTITY = 100

# Discount bands, closed on the right: (label, lower exclusive, upper inclusive).
DISCOUNT_BANDS: tuple[tuple[str, float, float | None], ...] = (
    ("0-10%", 0, 10),
    ("10-20%", 10, 20),
    ("20-30%", 20, 30),
    ("30%+", 30, None),
)

# Inventory thresholds.
RECENT_SALES_SINCE = "2024-07-01"
LOW_STOCK_MAX = 15
OUTDATED_ON_OR_BEFORE = "2023-06-30"
OVERSTOCK_RATIO = 20
EXTREME_OVERSTOCK_RATIO = 50

# Stock cover: trailing window of valid sales ending on the as-of day.
COVER_AS_OF = "2024-12-31"
COVER_WINDOW_DAYS = 90

# Days within which an order record counts as on time in the streamed feed.
ON_TIME_DAYS = 30
