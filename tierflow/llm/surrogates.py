"""Pseudonymise personal data (PII) with synthetic values of the same kind, using only DataFrame operations.

Regexes detect identifiers, as well as names that follow a title or an introduction or start with a known given name.
Each part of a detected name is replaced throughout the document, so "Mary Smith", "Ms. Smith" and "MARY" still refer
to the same person. Every distinct value in the corpus maps to one HMAC-derived surrogate that preserves its format,
script and gender. A candidate that collides with another surrogate or with a real value is regenerated.

Surrogate assignment shuffles only the mentions, and every step keyed on a frequent value is an aggregation or join
that can be split across tasks. Real values remain in scratch storage until the application ends, and query plans
expose the padded key, so both need the same protection as the corpus.
"""

import hashlib
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.sql import (
    array_of,
    case_when,
    first_matching_label,
    is_in,
    literal,
    matches,
)
from tierflow.llm.corpus import ROW_KEY
from tierflow.llm.identifiers import (
    IDENTIFIERS,
    WORD_CHARACTER,
    split_characters,
    draw_from_digest,
    scramble_text,
)
from tierflow.llm.person_names import (
    FEMALE_TITLES,
    INTRODUCTIONS,
    MALE_TITLES,
    OTHER_TITLES,
    SCRIPTS,
    Script,
)
from tierflow.sources.scratch import StagingTable, materialize_lookup, materialize

_NAME_PATTERN = r"(?:[OD]['’])?\p{Lu}\p{Ll}++(?:-?\p{Lu}\p{Ll}++){0,2}"
_TITLES_PATTERN = (
    rf"(?:(?:{'|'.join([*FEMALE_TITLES, *MALE_TITLES, *OTHER_TITLES])})\.? ){{1,3}}+"
)
_NAME_KINDS = ("female name", "male name", "family name")

# Factor by which the number of attempts grows each round for values that still have no surrogate.
_EXTRA_ATTEMPTS = 4

# Attempt limits after which listed names are prefixed with random syllables and exhausted formats get extra digits.
_ATTEMPTS_FROM_LIST = 4
_ATTEMPTS_IN_FORMAT = 64


def replace_personal_data(
    docs: DataFrame,
    secret_key: bytes,
    scripts: Sequence[Script] = SCRIPTS,
    count_into: str | None = None,
) -> DataFrame:
    """Replace PII in `text` with surrogates, optionally adding the replacement count as the column `count_into`.

    Covers emails, phone numbers, street, IP and MAC addresses, card, bank account and social security numbers,
    secrets and names. Card and account numbers must have valid check digits. The result is deterministic for a given
    corpus and `secret_key`; a value keeps its surrogate across corpora unless there is a collision.

    Texts without PII, including null and empty ones, are unchanged, as are all other columns. All rows are
    preserved, including duplicates and rows without an id. Empty input produces empty output.
    """
    if not secret_key:
        raise ValueError("surrogates need a secret key")
    mentions = materialize(find_mentions(docs, scripts), "mentions")
    surrogates = assign_surrogates(mentions, secret_key, scripts)
    sorted_replacements = f"sort_array(collect_set(struct(position, {_format_like_mention()} AS text, kind)))"
    replacements_by_row = (
        mentions.join(surrogates, ["kind", "value"], "left")
        .groupBy("row_key")
        .agg(
            F.expr(f"{sorted_replacements} AS found"),
            F.expr(
                f"collect_set(value) FILTER (WHERE {is_in('kind', _NAME_KINDS)}) AS names"
            ),
        )
        .selectExpr(
            "row_key",
            "names",
            "found.text AS replacements",
            "size(array_compact(found.kind)) AS replaced",
        )
    )
    segments = f"split(string(doc.text), {_mention_pattern('names')})"
    new_text = f"array_join(zip_with({segments}, replacements, (gap, next) -> concat_ws('', gap, next)), '')"
    updated_doc = F.col("doc").withField(
        "text", F.expr(f"if(replaced > 0, {new_text}, doc.text)")
    )
    if count_into:
        updated_doc = updated_doc.withField(
            count_into, F.expr("bigint(coalesce(replaced, 0))")
        )
    keyed_docs = docs.selectExpr("struct(*) AS doc", f"{ROW_KEY} AS row_key")
    joined = keyed_docs.join(
        materialize_lookup(replacements_by_row, "replacements"), "row_key", "left"
    )
    return joined.select(updated_doc.alias("doc")).select("doc.*")


def find_mentions(docs: DataFrame, scripts: Sequence[Script] = SCRIPTS) -> DataFrame:
    """Return one row per PII match: `row_key`, `position` among the row's matches, `mention`, `kind` and `value`.

    `kind` is null for numbers that fail validation.
    """
    people = f"array_join(regexp_extract_all(text, {literal(_person_pattern(scripts))}, 0), ',')"
    without_titles = (
        f"regexp_replace(people, {literal(f'(?<![^,]){_TITLES_PATTERN}')}, '')"
    )
    mentions = (
        docs.selectExpr(f"{ROW_KEY} AS row_key", "string(text) AS text")
        .selectExpr("*", f"{people} AS people")
        .selectExpr(
            "row_key",
            "text",
            f"array_distinct(regexp_extract_all({without_titles}, {literal(_NAME_PATTERN)}, 0)) AS names",
            f"{_given_names_after(FEMALE_TITLES)} AS women",
            f"{_given_names_after(MALE_TITLES)} AS men",
        )
        .selectExpr(
            "*",
            f"posexplode(regexp_extract_all(text, {_mention_pattern('names')}, 0)) AS (position, mention)",
        )
    )
    name_expr = f"coalesce(get(names, int(array_position({_uppercase_names('names')}, mention)) - 1), mention)"
    kind_conditions = {
        identifier.kind: matches("mention", identifier.pattern)
        for identifier in IDENTIFIERS
    }
    for gender, names_col in (("female", "women"), ("male", "men")):
        is_common_name = is_in(
            "substring_index(name, '-', 1)", _get_common_names(scripts, gender)
        )
        kind_conditions[f"{gender} name"] = (
            f"{is_common_name} OR array_contains({names_col}, name)"
        )
    value_cases = {
        f"kind = '{identifier.kind}'": identifier.value for identifier in IDENTIFIERS
    }
    validation_cases = {
        f"kind = '{identifier.kind}'": identifier.is_valid for identifier in IDENTIFIERS
    }
    return (
        mentions.selectExpr("*", f"{name_expr} AS name")
        .selectExpr(
            "*", f"{first_matching_label(kind_conditions, 'family name')} AS kind"
        )
        .selectExpr(
            "row_key",
            "position",
            "mention",
            "kind",
            f"{case_when(value_cases, 'name')} AS value",
        )
        .withColumn(
            "kind", F.expr(f"if({case_when(validation_cases, 'true')}, kind, NULL)")
        )
    )


def assign_surrogates(
    mentions: DataFrame, secret_key: bytes, scripts: Sequence[Script] = SCRIPTS
) -> DataFrame:
    """Assign each distinct (`kind`, `value`) a unique `surrogate` that does not collide with any real value.

    If several values generate the same candidate in a round, the one with the lowest attempt number takes precedence.
    """
    staging = StagingTable("surrogates")
    metric_exprs = {"pending": "count_if(surrogate IS NULL)"}
    distinct_values = (
        mentions.where("kind IS NOT NULL").select("kind", "value").distinct()
    )
    mapping, metrics = staging.save(
        distinct_values.selectExpr("*", "string(NULL) AS surrogate"), **metric_exprs
    )
    digest = hmac_sha256(secret_key, "concat_ws(':', kind, attempt, value)")
    for round_no in count():
        if not metrics["pending"]:
            break
        attempts = _EXTRA_ATTEMPTS**round_no
        candidates = (
            mapping.where("surrogate IS NULL")
            .selectExpr(
                "kind",
                "value",
                f"explode(sequence({attempts // _EXTRA_ATTEMPTS}, {attempts - 1})) AS attempt",
            )
            .selectExpr("*", f"{digest} AS digest")
            .selectExpr(
                f"{_candidate_surrogate(scripts)} AS candidate",
                "struct(attempt, kind, value) AS claim",
            )
        )
        reserved = mapping.selectExpr(
            "explode(array_compact(array(value, surrogate))) AS candidate",
            "struct(-1 AS attempt, kind, value) AS claim",
        )
        accepted = (
            candidates.union(reserved)
            .groupBy("candidate")
            .agg(F.expr("min(claim) AS claim"))
            .where("claim.attempt >= 0")
            .groupBy("claim.kind", "claim.value")
            .agg(F.expr("min_by(candidate, claim.attempt) AS won"))
        )
        joined = mapping.join(accepted, ["kind", "value"], "left")
        mapping, metrics = staging.save(
            joined.selectExpr("kind", "value", "coalesce(surrogate, won) AS surrogate"),
            **metric_exprs,
        )
    return mapping


def hmac_sha256(key: bytes, message: str) -> str:
    """Build SQL for the hex-encoded HMAC-SHA256 of a string expression. Spark has no built-in HMAC function."""
    padded_key = (key if len(key) <= 64 else hashlib.sha256(key).digest()).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in padded_key).hex() for pad in (0x36, 0x5C)
    )
    return f"sha2(concat(X'{outer_key}', unhex(sha2(concat(X'{inner_key}', binary({message})), 256))), 256)"


def _get_common_names(scripts: Sequence[Script], *genders: str) -> list[str]:
    return [
        name
        for script in scripts
        for gender in genders
        for name in getattr(script, gender).split()
    ]


def _given_names_after(titles: Sequence[str]) -> str:
    """Build SQL to extract given names from full names after `titles`, which imply gender even for unlisted names."""
    pattern = (
        rf"(?<![^,])(?=(?:{'|'.join(titles)})\.? ){_TITLES_PATTERN}({_NAME_PATTERN}) "
    )
    return f"array_distinct(regexp_extract_all(people, {literal(pattern)}, 1))"


def _person_pattern(scripts: Sequence[Script]) -> str:
    capitalised_pair = r"(?=\p{Lu})(?<!\p{L})(?=[\p{L}-]{2,40}+\.? \p{Lu})"
    given_name = rf"(?:{'|'.join(_get_common_names(scripts, 'female', 'male'))})(?:-\p{{Lu}}\p{{Ll}}++)? "
    initial = r"(?:\p{Lu}\. )?"
    after_intro = f"(?<=(?i:{'|'.join(INTRODUCTIONS)}) )"
    return rf"{capitalised_pair}(?:{_TITLES_PATTERN}(?:{given_name})?|{given_name}|{after_intro}){initial}{_NAME_PATTERN}(?: {initial}{_NAME_PATTERN})?"


def _mention_pattern(names_col: str) -> str:
    """Build SQL for a regex that matches any identifier or any name in `names_col`, as written or in uppercase.

    If one name is a prefix of another, the longer one is tried first.
    """
    identifiers = f"(?<!{WORD_CHARACTER})(?:" + "|".join(
        identifier.pattern for identifier in IDENTIFIERS
    )
    alternatives = f"concat_ws('|', {literal(identifiers)}, sort_array({names_col} || {_uppercase_names(names_col)}, false))"
    return f"concat({alternatives}, {literal(f')(?!{WORD_CHARACTER})')})"


def _uppercase_names(names_col: str) -> str:
    return f"regexp_extract_all(upper(array_join({names_col}, ' ')), '[^ ]+', 0)"


def _candidate_surrogate(scripts: Sequence[Script]) -> str:
    cases = {
        f"kind = '{identifier.kind}'": identifier.surrogate
        for identifier in IDENTIFIERS
    }
    cases |= {
        f"value RLIKE {literal(rf'^\p{{Is{script.name}}}')}": _person_name_surrogate(
            script
        )
        for script in scripts[1:]
    }
    suffix = f"if(attempt < {_ATTEMPTS_IN_FORMAT}, '', string({draw_from_digest(-1, 10**6)}))"
    return f"concat({case_when(cases, _person_name_surrogate(scripts[0]))}, {suffix})"


def _person_name_surrogate(script: Script) -> str:
    """Build SQL to pick a listed name of the same gender. Later attempts prepend syllables, preserving its ending."""
    name_lists = {
        "kind = 'female name'": script.female,
        "kind = 'male name'": script.male,
    }
    if script.female_ending:
        name_lists[f"value RLIKE {literal(script.female_ending + '$')}"] = (
            script.female_family
        )

    def pick_name(names: str) -> str:
        return f"{array_of(map(literal, names.split()))}[{draw_from_digest(-2, len(names.split()))}]"

    base_name = case_when(
        {condition: pick_name(names) for condition, names in name_lists.items()},
        pick_name(script.family),
    )
    num_syllables = f"if(attempt < {_ATTEMPTS_FROM_LIST}, 0, 1 + int(log2(attempt div {_ATTEMPTS_FROM_LIST})))"
    prefix_template = (
        f"repeat({literal(script.consonants[0] + script.vowels[0])}, {num_syllables})"
    )
    return f"initcap(concat({scramble_text(prefix_template, [script.consonants, script.vowels])}, {base_name}))"


def _format_like_mention() -> str:
    """Build SQL to format the surrogate with the original mention's separators, letter case or prefix."""
    num_remaining = "length(regexp_replace(substr(mention, i + 1), '[^0-9A-Z]', ''))"
    surrogate_char = f"substr(surrogate, length(value) - {num_remaining} + 1, 1)"
    replace_char = f"(c, i) -> if(c RLIKE '[0-9A-Z]' AND {num_remaining} <= length(value), {surrogate_char}, c)"
    suffix = "substr(surrogate, length(value) + 1)"
    match_case = (
        "(c, i) -> if(substr(mention, i + 1, 1) = substr(value, i + 1, 1), c, upper(c))"
    )
    has_separators = is_in(
        "kind", [identifier.kind for identifier in IDENTIFIERS if identifier.separated]
    )
    return case_when(
        {
            "surrogate IS NULL": "mention",
            has_separators: f"concat_ws('', transform({split_characters('mention')}, {replace_char}), {suffix})",
            "endswith(mention, value)": "concat(left(mention, length(mention) - length(value)), surrogate)",
            "mention = upper(value)": "upper(surrogate)",
        },
        f"array_join(transform({split_characters('surrogate')}, {match_case}), '')",
    )
