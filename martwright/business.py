"""Business parameters shared by the models, the checks and the reports."""

from decimal import Decimal

# Fee charged by each marketplace, as a fraction of gross sales.
CHANNEL_FEE_RATES = {
    "amazon": Decimal("0.150"),
    "walmart": Decimal("0.120"),
    "ebay": Decimal("0.130"),
    "etsy": Decimal("0.065"),
    "faire": Decimal("0.150"),
}
CHANNELS = tuple(CHANNEL_FEE_RATES)
WHOLESALE_CHANNEL = "faire"

# Days from placing a purchase order to having the goods in stock.
LEAD_TIME_DAYS = 21

# Orders are expected in the next day's run; anything arriving after that is late.
ON_TIME_LAG_DAYS = 1

# The two trailing windows, in days, over which sales velocity is measured.
SHORT_WINDOW_DAYS = 7
LONG_WINDOW_DAYS = 28

# Stockout-risk classes, most urgent first.
REORDER_NOW = "reorder_now"
WATCH = "watch"
HEALTHY = "healthy"
NO_RECENT_SALES = "no_recent_sales"
RISK_CLASSES = (REORDER_NOW, WATCH, HEALTHY, NO_RECENT_SALES)


def validate_lead_time(days: int) -> int:
    """Return the lead time, raising ``ValueError`` if it is less than one day."""
    if days < 1:
        raise ValueError(f"the lead time must be at least one day, not {days}")
    return days
