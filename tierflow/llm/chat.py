"""Render conversations as training text and verify that it parses back into the same turns.

    text := turn*
    turn := OPEN(role) content CLOSE(role)  |  OTHER_ROLE content OTHER_TEXT content OTHER_END

Content must not contain control tokens. Each turn is rendered unescaped, parsed, and compared with its source. If the
round trip fails, escaping is added in stages: first control tokens, whose first character becomes a numeric character
reference, then also literal text that looks like such a reference. Most turns therefore stay unescaped.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierflow.frames import union_by_name
from tierflow.llm.tokens import iter_chunks
from tierflow.sources.scratch import materialize_lookup

_CHARS_PER_BATCH = 1 << 20
_ROWS_PER_BATCH = 2000

_FORMATTED_SCHEMA = """conv_id long, section long, piece int, is_whole boolean, text string,
    loss_spans array<struct<start: int, end: int>>"""
_DIGEST_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""


class Turn(NamedTuple):
    role: str
    text: str


class GrammarError(ValueError):
    """Raised when text cannot be parsed as a sequence of turns."""


class ChatTemplate:
    """Defines the control tokens that open and close the turns of each role.

    `other` holds the three delimiters around the name and text of any role not in `roles`. `reserved` lists the
    tokenizer's special tokens, which must never appear in the output.
    """

    def __init__(
        self,
        roles: Mapping[str, tuple[str, str]],
        other: tuple[str, str, str],
        reserved: Sequence[str] = (),
    ):
        tokens = {
            *other,
            *reserved,
            *(token for pair in roles.values() for token in pair),
        }
        self._roles, self._other = dict(roles), other
        self._opened_by = {open_token: role for role, (open_token, _) in roles.items()}
        if len({other[0], *self._opened_by}) <= len(roles) or any(
            token[:1] in "&#;0123456789" for token in tokens
        ):
            raise ValueError(
                "each role needs its own opening, and no control string may be empty or begin like &#1;"
            )
        token_regex = "|".join(map(re.escape, sorted(tokens, reverse=True)))
        codes = "|".join(sorted({str(ord(token[0])) for token in [*tokens, "&"]}))
        self._control = re.compile(f"({token_regex})")
        self._reference = re.compile(f"&#({codes});")
        self._escapes = [
            re.compile(f"(?s)(?={regex}).")
            for regex in (token_regex, f"{token_regex}|&#(?:{codes});")
        ]

    def render(self, turn: Turn) -> str:
        """Render a turn using the lowest level of escaping that round-trips."""
        for pattern in (None, *self._escapes):
            role, text = (
                (
                    pattern.sub(lambda match: f"&#{ord(match[0])};", raw)
                    if pattern
                    else raw
                )
                for raw in turn
            )
            if turn.role in self._roles:
                rendered = text.join(self._roles[turn.role])
            else:
                rendered = (
                    f"{self._other[0]}{role}{self._other[1]}{text}{self._other[2]}"
                )
            try:
                if [parsed for parsed, _ in self.parse(rendered)] == [turn]:
                    return rendered
            except GrammarError:
                continue
        raise GrammarError(
            "the template's control strings run into each other, which no escape can mend"
        )

    def parse(self, rendered: str) -> Iterator[tuple[Turn, tuple[int, int]]]:
        """Yield each turn with the span of its text. Each control token determines what is expected next."""
        parts = iter(self._control.split(rendered))
        position = 0

        def read_until(close_token: str) -> str:
            nonlocal position
            content = next(parts)
            if next(parts, None) != close_token:
                raise GrammarError(
                    f"expected {close_token} at character {position + len(content)}"
                )
            position += len(content) + len(close_token)
            return content

        while not next(parts):
            open_token = next(parts, None)
            if open_token is None:
                return
            position += len(open_token)
            if open_token in self._opened_by:
                role = self._opened_by[open_token]
                close_token = self._roles[role][1]
            elif open_token == self._other[0]:
                role, close_token = (
                    self.unescape(read_until(self._other[1])),
                    self._other[2],
                )
            else:
                break
            start, content = position, read_until(close_token)
            yield Turn(role, self.unescape(content)), (start, start + len(content))
        raise GrammarError(f"expected a turn near character {position}")

    def unescape(self, content: str) -> str:
        return self._reference.sub(lambda match: chr(int(match[1])), content)


INSTRUCT_TEMPLATE = ChatTemplate(
    {
        "system": ("[SYS]", "[/SYS]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("[REPLY]", "</s>"),
    },
    other=("[ROLE]", "[TEXT]", "[/ROLE]"),
    reserved=("<s>", "<unk>"),
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCT_TEMPLATE,
    trained_role: str = "assistant",
    turns_per_section: int = 1024,
    chars_per_piece: int = 1 << 20,
) -> DataFrame:
    """Apply a chat template to rows of `conv_id`, `turn`, `role` and `text`, with a loss mask for `trained_role`.

    Returns `conv_id`, `text` and `loss_spans` (offsets in code points). A typical conversation is one row with
    `is_whole` set. Very long ones are split at turn boundaries to limit task and row size: by turn number into
    sections, then by size into pieces. To reassemble one, order its rows by `section` (nulls last) and `piece`.

    Null roles and texts become empty strings, and rows with a null `conv_id` form one conversation. Null turn
    numbers sort last, ties are broken by role and text, and duplicates are kept. Empty input gives empty output.
    """
    df = turns_df.selectExpr(
        "bigint(conv_id) AS conv_id",
        f"bigint(turn) div {turns_per_section} AS section",
        "turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
    )
    section_counts_df = (
        df.select("conv_id", "section")
        .distinct()
        .groupBy(F.expr("struct(conv_id) AS long_one"))
        .count()
    )
    sorted_df = (
        df.join(
            materialize_lookup(section_counts_df.where("count > 1"), "long"),
            F.expr("struct(conv_id) = long_one"),
            "left",
        )
        .selectExpr(*df.columns, "long_one IS NULL AS only_section")
        .repartition("conv_id", "section")
        .sortWithinPartitions(*map(F.asc_nulls_last, df.columns))
    )
    render_pieces = partial(_pieces, template, trained_role, chars_per_piece)
    return sorted_df.drop("turn").mapInArrow(
        partial(_map_rows, render_pieces, _arrow_schema(_FORMATTED_SCHEMA)),
        _FORMATTED_SCHEMA,
    )


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = INSTRUCT_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and compute checksums for auditing them against their source.

    Returns, per `conv_id`: `n_turns`, the SHA-256 of the turns (each as role, newline, text, newline), the length
    and SHA-256 of the unescaped text in the loss spans, and `formatted_chars`. Hashing is sequential, so the pieces
    of a split conversation are streamed through a single task. Unsplit conversations are not shuffled.
    """
    sort_keys = map(F.asc_nulls_last, ["conv_id", "section", "piece"])
    split_df = (
        formatted_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions(*sort_keys)
    )
    digest_batches = partial(
        _map_rows, partial(_compute_digests, template), _arrow_schema(_DIGEST_SCHEMA)
    )
    return union_by_name(
        df.select("conv_id", "text", "loss_spans").mapInArrow(
            digest_batches, _DIGEST_SCHEMA
        )
        for df in (formatted_df.where("is_whole"), split_df)
    )


def _pieces(
    template: ChatTemplate,
    trained_role: str,
    chars_per_piece: int,
    rows: Iterable[tuple],
) -> Iterator[tuple]:
    for (conv_id, section, is_only_section), section_rows in groupby(
        rows, itemgetter(0, 1, 4)
    ):
        turn_batches = _batch_rows(
            (Turn(role, text) for _, _, role, text, _ in section_rows), chars_per_piece
        )
        for piece, (turns, next_turns) in enumerate(
            pairwise(chain(turn_batches, [None]))
        ):
            text = "".join(map(template.render, turns))
            parsed = list(template.parse(text))
            if [turn for turn, _ in parsed] != turns:
                raise GrammarError(
                    f"the turns of conversation {conv_id} run into each other"
                )
            is_whole = is_only_section and piece == 0 and next_turns is None
            yield conv_id, section, piece, is_whole, text, [
                span for turn, span in parsed if turn.role == trained_role
            ]


def _compute_digests(template: ChatTemplate, rows: Iterable[tuple]) -> Iterator[tuple]:
    for conv_id, pieces in groupby(rows, itemgetter(0)):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for _, text, loss_spans in pieces:
            formatted_chars += len(text)
            for turn, _ in template.parse(text):
                n_turns += 1
                turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            for span in loss_spans:
                loss_text = template.unescape(text[span["start"] : span["end"]])
                loss_chars += len(loss_text)
                loss_hash.update(loss_text.encode())
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def _batch_rows(rows: Iterable[tuple], target_chars: int) -> Iterator[list]:
    """Batch consecutive rows, flushing at `_ROWS_PER_BATCH` rows or once total string length reaches `target_chars`."""
    batch, batch_chars = [], 0
    for row in rows:
        batch.append(row)
        batch_chars += sum(len(value) for value in row if isinstance(value, str))
        if batch_chars >= target_chars or len(batch) == _ROWS_PER_BATCH:
            yield batch
            batch, batch_chars = [], 0
    if batch:
        yield batch


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _map_rows(
    transform: partial, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply `transform`, which takes and returns an iterator of rows, to Arrow record batches."""
    rows = (
        row
        for chunk in iter_chunks(batches)
        for row in zip(*chunk.to_pydict().values())
    )
    for batch in _batch_rows(transform(rows), _CHARS_PER_BATCH):
        yield pa.record_batch(list(zip(*batch)), schema=schema)
