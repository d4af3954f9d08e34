"""Rules for splitting CSV lines into fields and validating values for each column type.

Ingestion, type inference and quarantine share these rules, so they treat every line consistently. The rules are
stricter than a cast, which would accept ` 12`, `12d` or `NaN` as numbers and `2025` as a date.
"""

from tierflow.functions.sql import case_when, literal, matches
from tierflow.functions.times import CLOCK_PATTERN, DATE_PATTERN

_INTEGER_PATTERN = "[+-]?[0-9]+"

# Regex for the values of each column type, narrowest type first. Any text is a valid string.
TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)",
    "date": DATE_PATTERN,
    "timestamp_ntz": f"{DATE_PATTERN} {CLOCK_PATTERN}",
    "boolean": "(?i:true|false)",
}

# Sets of types are encoded as bitmasks, so `bit_and` finds the types that fit a whole column.
TYPE_BITS = {name: 1 << position for position, name in enumerate(TYPE_PATTERNS)}

_WIDER_TYPES = {
    "int": ("bigint", "double"),
    "bigint": ("double",),
    "date": ("timestamp_ntz",),
}

# Any decimal number with up to this many digits round-trips through a double.
_DOUBLE_DIGITS = 15

_QUOTED_TEXT_PATTERN = '[^"]*+(?:""[^"]*+)*+'


def split_fields(line: str) -> str:
    """Split a CSV line into an array of fields. Double-quoted fields may contain commas and doubled quotes."""
    field_regex = literal(f',("{_QUOTED_TEXT_PATTERN}"?[^,]*+|[^,]*+)')
    quoted_regex = literal(rf'\A"({_QUOTED_TEXT_PATTERN})"?\z')
    unquoted = f"""if(field RLIKE {quoted_regex}, replace(regexp_extract(field, {quoted_regex}), '""', '"'), field)"""
    quote_aware_split = f"transform(regexp_extract_all(concat(',', {line}), {field_regex}), field -> {unquoted})"
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ','))"""


def typed_value(field: str, data_type: str) -> str:
    """Cast a field to `data_type`, returning null if it is empty or invalid. Strings pass through unchanged."""
    if data_type == "string":
        return field
    is_valid = matches(field, TYPE_PATTERNS[data_type])
    if data_type == "int":
        is_valid += f" AND {_fits_int32(field)}"
    return f"if({is_valid}, try_cast({field} AS {data_type}), NULL)"


def cast_to_inferred_type(field: str, data_type: str) -> str:
    """Like `typed_value`, but for an inferred type: dates in a timestamp column are cast to midnight."""
    if data_type == "timestamp_ntz":
        return f"coalesce({typed_value(field, data_type)}, CAST({typed_value(field, 'date')} AS timestamp_ntz))"
    return typed_value(field, data_type)


def type_mask(*type_names: str) -> int:
    """Return the bitmask of the given types. `string` has no bit because it fits every value."""
    return sum(TYPE_BITS.get(name, 0) for name in type_names)


def compatible_type_mask(type_name: str) -> int:
    """Return the bitmask of `type_name` and the types it can be widened to."""
    return type_mask(type_name, *_WIDER_TYPES.get(type_name, ()))


def narrowest_type(mask: int | None) -> str:
    """Return the narrowest type in a bitmask, or `string` if the mask is empty or the column had no values."""
    return next(
        (name for name, bit in TYPE_BITS.items() if (mask or 0) & bit), "string"
    )


def fitting_types(field: str) -> str:
    """Return an expression for the bitmask of column types that fit a field; null for an empty field."""
    int_cases = {
        _fits_int32(field): compatible_type_mask("int"),
        f"try_cast({field} AS bigint) IS NOT NULL": compatible_type_mask("bigint"),
    }
    cases = {
        matches(field, _INTEGER_PATTERN): case_when(
            int_cases, compatible_type_mask("double")
        )
    }
    for name in ("double", "date", "timestamp_ntz", "boolean"):
        cases[f"{typed_value(field, name)} IS NOT NULL"] = compatible_type_mask(name)
    return case_when({**cases, f"{field} != ''": type_mask("string")})


def lossless_types(field: str) -> str:
    """Like `fitting_types`, but keep codes such as `007` and `+49` as strings and exclude lossy casts to double."""
    is_code = matches(field, "(?:[+]|-?0[0-9])[0-9.]*")
    too_precise = f"length(replace(replace({field}, '-'), '.')) > {_DOUBLE_DIGITS}"
    allowed_mask = case_when(
        {is_code: type_mask("string"), too_precise: ~type_mask("double")},
        type_mask(*TYPE_BITS),
    )
    return f"({fitting_types(field)} & {allowed_mask})"


def _fits_int32(field: str) -> str:
    """Check the int32 range via bigint. A failed `try_cast` throws internally, which is slow on columns of large ids."""
    return f"try_cast({field} AS bigint) BETWEEN {-(2**31)} AND {2**31 - 1}"
