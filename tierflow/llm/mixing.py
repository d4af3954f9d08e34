"""Mix corpus sources to target weights using only DataFrame operations.

Each source's documents are logically concatenated in a seeded random order, repeated for each allowed epoch, and
split into blocks of equal word count. Output positions (seats) are apportioned by the Sainte-Laguë method:
each source has quotients target / 1, target / 3, target / 5, ... and seats go to the highest. Consecutive seats
form a shard, so every shard has integer quotas close to the targets. A source's seats are filled with blocks
sampled in a seeded order, exhausting one epoch before starting the next.

Only `extract_spans` shuffles text. Prefix sums are range-partitioned, so no source is collected into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.functions.sql import array_of, literal
from tierflow.llm.corpus import ROW_KEY, with_prefix_sum
from tierflow.sources.scratch import StagingTable, materialize_lookup, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_AND_SPACE_PATTERN = _WORD_PATTERN + r"[\x20\x09-\x0D]*"

# The default block size is reduced only if the mix would otherwise have fewer than _MIN_SEATS seats.
_BLOCK_WORDS = 1024
_MIN_SEATS = 4096


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    sources = (
        docs.selectExpr("string(source) AS source")
        .distinct()
        .selectExpr("*", "source IS NULL AS unnamed")
    )
    ranked_sources = with_prefix_sum(sources, [], ["unnamed", "source"], "1", "place")
    return ranked_sources.selectExpr(
        "source", f"double({array_of(weights)}[place % {len(weights)}]) AS weight"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 1,
    block_words: int | None = None,
    blocks_per_shard: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Sample `share` times the corpus word count from the sources, in proportion to each source's `weight`.

    Each source is capped at `max_epochs` times its size, and any shortfall is redistributed to the others by weight.
    Returns one row per input row with its `doc_id`, `source`, `size` in words, `source_size`, `target`, the number
    of words `taken`, the sampled `spans`, and a `row_key` join key for `extract_spans`. Each source's sampled word
    count is within about one block of its target, and the result is deterministic.

    A null source is treated as its own source, and null text has no words. Sources without a positive weight are
    not sampled, and multiple weights for a source are summed. Duplicate rows count as separate documents. Empty
    input returns an empty DataFrame.
    """
    if (
        share < 0
        or min(max_epochs, blocks_per_shard, 1 if block_words is None else block_words)
        < 1
    ):
        raise ValueError(
            "the share must not be negative, and epochs, blocks and shards must be at least 1"
        )
    doc_sizes = docs.selectExpr(
        f"{ROW_KEY} AS row_key",
        "named_struct('name', string(source)) AS source",
        f"bigint(coalesce(regexp_count(string(text), {literal(_WORD_PATTERN)}), 0)) AS size",
    ).selectExpr("*", f"xxhash64(row_key, {seed}) AS draw")
    doc_offsets = with_prefix_sum(
        doc_sizes, ["source"], ["draw", "row_key"], "size", "start"
    )
    staged_docs, metrics = StagingTable("line").save(
        doc_offsets.selectExpr(
            "* EXCEPT (draw)", "monotonically_increasing_id() AS row_no"
        ),
        words="sum(size)",
    )

    targets, target_words = _compute_source_targets(
        staged_docs, weights, share * (metrics["words"] or 0), max_epochs
    )
    block_words = block_words or max(
        min(_BLOCK_WORDS, int(target_words // _MIN_SEATS)), 1
    )
    docs_with_targets = staged_docs.join(targets, "source")
    candidate_spans = _pieces(docs_with_targets, max_epochs, block_words)
    seats = _allocate_seats(
        candidate_spans.where("opens_block"),
        round(target_words / block_words),
        block_words,
        seed,
    )

    span_expr = f"struct(epoch, first_word, n_words, seat div {blocks_per_shard} AS shard, seat)"
    sampled_spans = (
        candidate_spans.join(seats, ["source", "block"])
        .groupBy("row_no")
        .agg(
            F.expr("sum(n_words) AS taken"),
            F.expr(f"sort_array(collect_list({span_expr})) AS spans"),
        )
    )
    return docs_with_targets.join(sampled_spans, "row_no", "left").selectExpr(
        "row_key.id AS doc_id",
        "source.name AS source",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "coalesce(spans, array()) AS spans",
        "row_key",
    )


def shard_quotas(mix: DataFrame) -> DataFrame:
    """Count the `blocks` and `words` in a mix per shard and source."""
    return (
        mix.selectExpr("source", "inline(spans)")
        .groupBy("shard", "source")
        .agg(F.expr("count(DISTINCT seat) AS blocks"), F.expr("sum(n_words) AS words"))
    )


def extract_spans(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Return one row per sampled span (the part of a document in one block), with its `shard`, `seat` and `text`."""
    texts = docs.selectExpr(
        f"{ROW_KEY} AS row_key", "string(text) AS text"
    ).dropDuplicates(["row_key"])
    return (
        mix.where("taken > 0")
        .join(texts, "row_key")
        .selectExpr(
            "doc_id",
            "source",
            "spans",
            f"regexp_extract_all(text, {literal(_WORD_AND_SPACE_PATTERN)}, 0) AS words",
        )
        .selectExpr("doc_id", "source", "words", "inline(spans)")
        .selectExpr(
            "* EXCEPT (words)",
            "array_join(slice(words, int(first_word) + 1, int(n_words)), '') AS text",
        )
    )


def _compute_source_targets(
    docs: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> tuple[DataFrame, float]:
    """Return each source's size and `target`, and the total target, which is `budget` unless all sources are capped."""
    size_rows = docs.selectExpr("source", "size", "0D AS weight")
    weight_rows = weights.where("weight > 0").selectExpr(
        "named_struct('name', string(source))", "0L", "double(weight)"
    )
    agg_exprs = [F.expr("sum(size) AS source_size"), F.expr("sum(weight) AS weight")]
    sources = materialize(
        size_rows.union(weight_rows).groupBy("source").agg(*agg_exprs), "sources"
    )

    cap = f"{max_epochs}D * source_size"
    words_per_weight = 0.0
    while True:
        is_capped = f"{cap} <= {words_per_weight}D * weight"
        capped_words, uncapped_weight = sources.selectExpr(
            f"coalesce(sum(if({is_capped}, {cap}, 0)), 0)",
            f"sum(if({is_capped}, 0, weight))",
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            break
        words_per_weight = (budget - capped_words) / uncapped_weight
    targets = sources.selectExpr(
        "source", "source_size", f"least({cap}, {words_per_weight}D * weight) AS target"
    )
    return materialize_lookup(targets, "targets"), (
        budget if uncapped_weight else capped_words
    )


def _pieces(
    docs_with_targets: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Explode each document into one row per epoch and overlapping `block`."""
    return (
        docs_with_targets.where("size > 0 AND target > 0")
        .selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .withColumn("start", F.expr("start + epoch * source_size"))
        .selectExpr(
            "*",
            f"explode(sequence(start div {block_words}, (start + size - 1) div {block_words})) AS block",
        )
        .selectExpr("*", f"block * {block_words} - start AS block_start")
        .selectExpr(
            "*",
            "block_start >= 0 AS opens_block",
            "greatest(block_start, 0) AS first_word",
            f"least(block_start + {block_words}, size) - greatest(block_start, 0) AS n_words",
        )
    )


def _allocate_seats(
    blocks: DataFrame, n_seats: int, block_words: int, seed: int
) -> DataFrame:
    """Return the selected blocks with their `seat`. A source gets no more seats once it reaches its target."""
    hashed_blocks = blocks.selectExpr(
        "source", "target", "epoch", "block", f"xxhash64(source, block, {seed}) AS draw"
    )
    quotients = (
        with_prefix_sum(
            hashed_blocks, ["source"], ["epoch", "draw", "block"], "1", "held"
        )
        .where(f"held * {block_words} < target")
        .selectExpr("source", "block", "-target / (2 * held + 1) AS negated_quotient")
    )
    ranked_blocks = with_prefix_sum(
        quotients, [], ["negated_quotient", "source"], "1", "seat"
    )
    return ranked_blocks.where(f"seat < {n_seats}").select("source", "block", "seat")
