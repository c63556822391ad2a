"""Event, column and table names shared across the package."""

USER = "user_pseudo_id"

PURCHASE = "purchase"
CART = "add_to_cart"
NO_AVAILABILITY = "no_availability"
REFUND = "refund"

# Events that signal booking intent. Visitors with at least one are included in the stored tables.
KEY_EVENTS = (
    "purchase",
    "no_availability",
    "refund",
    "cancel_booking_attempt",
    "cancel_booking_error",
    "add_to_cart",
)

# Events that count as a conversion.
CONVERSION_EVENTS = (PURCHASE, CART)

# Booking funnel steps, from top to bottom.
FUNNEL_STEPS = ("page_view", "view_item_list", "add_to_cart", "purchase")

# User table columns that measure visitor activity.
ACTIVITY_COUNTERS = ("num_views", "num_events", "num_engagement", "num_scrolls")
ACTIVITY_METRICS = (*ACTIVITY_COUNTERS, "seconds_since_first_touch")

# Maps each booking event type to its fact table.
FACT_TABLES = {PURCHASE: "purchases", CART: "carts", NO_AVAILABILITY: "no_availability"}

# Placeholders for missing categories and for categories outside the top N.
UNKNOWN = "Unknown"
OTHER = "Other"

# Seed for all random operations, so that runs are reproducible.
SEED = 42
