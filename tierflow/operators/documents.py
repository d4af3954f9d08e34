"""Parse JSON documents from the string column `value` using a declared schema. Parsing never fails.

* If the text does not begin with a complete JSON object, every field is null.
* A field or array element with the wrong JSON type becomes null, at any depth, and the others are preserved.
* Undeclared fields and trailing text after the object are ignored.
* The `timestamp` field is parsed as a local ISO timestamp; any other format becomes null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierflow.functions.sql import schema_ddl, literal, matches, quoted
from tierflow.functions.times import CLOCK_PATTERN, DATE_PATTERN
from tierflow.operators.skew import repartition_if_small

TIME_FIELD = "timestamp"

_ISO_TIME = rf"{DATE_PATTERN}T{CLOCK_PATTERN}(?:\.[0-9]{{1,6}})?"

# Spark stores the raw text of any document with a parse error in this column.
_CORRUPT_RECORD_COLUMN = "_flagged"

_STRICT_JSON_OPTIONS = f"""map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '{_CORRUPT_RECORD_COLUMN}'
)"""


@dataclass(frozen=True)
class Document:
    """Schema of a JSON document: the SQL type of each top-level field and the name of the ID field."""

    fields: Mapping[str, str]
    id_field: str

    def parse(
        self,
        messages: DataFrame,
        field_names: Sequence[str] = (),
        keep: Sequence[str] = (),
    ) -> DataFrame:
        """Return one row per message with the `keep` columns and the fields in `field_names` (default: all).

        Selecting fewer fields is faster because the parser skips the rest.
        """
        return self._parsed(messages, field_names or list(self.fields), keep)

    def inspect(self, messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Like `parse`, but add `malformed` and `wrong_type` flags. Blank messages are not flagged."""
        error_flags = [
            "_malformed AS malformed",
            f"{_CORRUPT_RECORD_COLUMN} IS NOT NULL AND NOT _malformed AS wrong_type",
        ]
        return self._parsed(messages, list(self.fields), keep, *error_flags)

    def require_sound(self, messages: DataFrame) -> DataFrame:
        """Return the messages unchanged, failing on malformed JSON, a type mismatch or a missing or invalid timestamp."""
        error = literal(
            "a message is malformed, has a field of the wrong type or has no valid timestamp"
        )
        is_valid = f"if(malformed OR wrong_type OR {TIME_FIELD} IS NULL, raise_error({error}), true)"
        return (
            self.inspect(messages, keep=messages.columns)
            .where(is_valid)
            .select(*messages.columns)
        )

    def _parsed(
        self,
        messages: DataFrame,
        field_names: Sequence[str],
        keep: Sequence[str],
        *extra_exprs: str,
    ) -> DataFrame:
        """Parse valid messages once and reparse corrupt ones, since Spark returns partial results for truncated JSON."""
        document_expr = _from_json(
            "value",
            schema_ddl(
                {name: self.fields[name] for name in field_names}
                | {_CORRUPT_RECORD_COLUMN: "string"}
            ),
        )
        syntax_check_expr = _from_json(
            _CORRUPT_RECORD_COLUMN, f"{_CORRUPT_RECORD_COLUMN} string"
        )
        field_exprs = [
            f"if(_malformed, NULL, {self._field(name)}) AS {quoted(name)}"
            for name in field_names
        ]
        return (
            repartition_if_small(messages)
            # Expand the fields with a generator so the optimizer cannot duplicate from_json in downstream filters.
            .selectExpr(*keep, f"inline_outer(array({document_expr}))")
            .selectExpr(
                "*",
                f"{_CORRUPT_RECORD_COLUMN} IS NOT NULL AND {syntax_check_expr}.{_CORRUPT_RECORD_COLUMN} IS NOT NULL AS _malformed",
            )
            .selectExpr(*keep, *field_exprs, *extra_exprs)
        )

    def _field(self, name: str) -> str:
        field, data_type = quoted(name), self.fields[name]
        if name == TIME_FIELD:
            return f"if({matches(field, _ISO_TIME)}, try_cast({field} AS timestamp_ntz), NULL)"
        if data_type.startswith("array<struct"):
            # Spark nulls the whole array if any element is not an object, so fall back to parsing each element.
            element_expr = _from_json(
                "text", data_type.removeprefix("array<").removesuffix(">")
            )
            raw_elements = f"{_from_json(_CORRUPT_RECORD_COLUMN, f'{field} array<string>')}.{field}"
            return f"coalesce({field}, transform({raw_elements}, text -> if(startswith(text, '{{'), {element_expr}, NULL)))"
        return field


def prefilter_by_keyword(messages: DataFrame, keyword: str) -> DataFrame:
    """Discard, without parsing them, messages that cannot hold `word`, which is letters and digits only.

    JSON can spell such a word only plainly or with the escapes of ASCII characters.
    """
    if not (keyword.isascii() and keyword.isalnum()):
        raise ValueError(f"{keyword!r} must consist of ASCII letters and digits")
    escape_prefixes = sorted({f"\\u{ord(character):04x}"[:-1] for character in keyword})
    return messages.where(
        " OR ".join(
            f"contains(value, {literal(text)})" for text in [keyword, *escape_prefixes]
        )
    )


def _from_json(json_expr: str, schema: str) -> str:
    return f"from_json({json_expr}, {literal(schema)}, {_STRICT_JSON_OPTIONS})"
