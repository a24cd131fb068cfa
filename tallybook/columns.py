"""Shared column names and category constants."""

# Category of transfers between the holder's own accounts.
INTERNAL_CATEGORY = "Savings"

# Fallback categories for rows that no rule matches.
UNKNOWN_INCOME = "Unknown Income"
UNKNOWN_PAYMENT = "Unknown Payment"

# The three text fields a category rule may test.
RULE_FIELDS = ("payment_party", "description", "type_of_transfer")

LEDGER_COLUMNS = (
    "account_id",
    "posting_id",
    "date",
    "payment_party",
    "amount",
    "description",
    "type_of_transfer",
    "category",
)

MONEY = "decimal(18,2)"
