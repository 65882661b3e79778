"""SQL conditions for validating email, country and status columns."""

from cupel.functions.sql_text import build_full_match_condition

# Valid email format, supported countries and allowed account statuses.
EMAIL_PATTERN = "[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}"
COUNTRIES = ("US", "GB", "CA", "AU", "DE", "FR", "IT", "ES")
STATUSES = ("active", "inactive", "pending")


def is_email(column: str) -> str:
    return build_full_match_condition(column, EMAIL_PATTERN)


def is_country(column: str) -> str:
    return f"{column} IN {COUNTRIES}"


def is_status(column: str) -> str:
    return f"{column} IN {STATUSES}"
