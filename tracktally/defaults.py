"""Default values for the store's business rules, which callers can override."""

HOME_MARKET = "USA"

# A customer has churned once this many months pass without a purchase.
CHURN_MONTHS = 12

# A customer is inactive after this many months without a purchase.
INACTIVE_MONTHS = 3

# A customer counts as new for this many months after their first purchase.
NEW_CUSTOMER_MONTHS = 12
