"""Expressions for cleaning names, phone numbers and other strings."""

from string import ascii_lowercase, ascii_uppercase

from tierflow.functions.sql import matches


def full_name(first_name: str, last_name: str) -> str:
    """Concatenate the first and last name with a space; null if either is null."""
    return f"concat(string({first_name}), ' ', string({last_name}))"


def digits_only(text: str) -> str:
    """Remove all characters except 0-9. A phone's country code, number and extension end up concatenated."""
    return f"regexp_replace(string({text}), '[^0-9]+', '')"


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only. Unlike `lower`, this keeps distinct non-Latin strings distinct."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def is_blank(text: str) -> str:
    """Build a predicate that checks whether a string is null, empty or only spaces, tabs and line breaks."""
    is_whitespace = matches(text, r"[ \t\r\n]*+")
    return f"({text} IS NULL OR {is_whitespace})"
