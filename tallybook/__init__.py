"""tallybook: bank-transaction analytics on Spark DataFrames.

Merges bank statement exports and a bank feed into a categorised ledger,
expands declared recurring schedules, reports monthly and per-category
figures, and detects recurring payments.  Every operator takes and returns
Spark DataFrames; nothing is collected to the driver except small,
size-checked configuration (the category rule table).
"""

from tallybook.columns import INTERNAL_CATEGORY, UNKNOWN_INCOME, UNKNOWN_PAYMENT

__all__ = ["INTERNAL_CATEGORY", "UNKNOWN_INCOME", "UNKNOWN_PAYMENT"]
