"""String expressions for identifiers, keywords and contact details."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix for the synthetic click id used in uploads when a visitor has no known ad click.
SYNTHETIC_CLICK_PREFIX = "LEAD_SCORE_"
NOT_SET = "(not set)"
MIN_PHONE_DIGITS = 7


def is_present(text: Column) -> Column:
    """Check that a string is neither null nor empty. Whitespace-only strings count as present."""
    return text.isNotNull() & (text != "")


def or_not_set(label: Column) -> Column:
    """Replace a null report label with the ``NOT_SET`` placeholder."""
    return F.coalesce(label, F.lit(NOT_SET))


def synthetic_click_id(visitor_id: Column) -> Column:
    """Build a synthetic click id from a visitor id."""
    return F.concat(F.lit(SYNTHETIC_CLICK_PREFIX), visitor_id)


def normalized_keyword(keyword: Column) -> Column:
    """Trim and lowercase a search keyword. Returns null if the result is empty."""
    return F.lower(F.nullif(F.trim(keyword), F.lit("")))


def normalized_email(email: Column) -> Column:
    """Trim and lowercase an email address. Returns null if it has no ``@``."""
    return F.when(email.contains("@"), F.lower(F.trim(email)))


def normalized_phone(phone: Column) -> Column:
    """Normalize a phone number to ``+`` followed by its digits. Returns null if it has too few digits."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= MIN_PHONE_DIGITS, F.concat(F.lit("+"), digits))


def contact_hash(contact: Column) -> Column:
    """Hash a normalized contact to the lowercase SHA-256 hex digest that ad platforms use for matching."""
    return F.sha2(contact, 256)
