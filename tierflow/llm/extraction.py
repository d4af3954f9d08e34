"""Extract the main text of web pages by classifying their blocks in two passes.

The first pass classifies each block by link density, length and stop-word density. The second labels undecided blocks
from their nearest good or bad neighbours (Pomikálek, "Removing Boilerplate and Duplicate
Content from Web Corpora", 2011). Both passes also use markup: blocks marked as boilerplate or outside the article
are dropped. A paragraph without stop words is classified by context, since it may be a list or a quotation.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator
from enum import IntEnum
from functools import partial
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from tierflow.llm.html_blocks import HEADING_TAGS, Block, parse_blocks
from tierflow.llm.tokens import iter_chunks

# The most frequent function words of English, German, French and Spanish, two lines per language.
STOP_WORDS = frozenset("""
    a about an and are as at be been but by can for from had has have he her his i if in is it its not of on or our
    she so that the their there they this to was we were which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im ist mit nach
    nicht noch oder sich sie sind und von war wie wird zu
    au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui sa se ses son
    sont sur un une vous à
    al como con del el ella entre era esta fue ha las lo los más no para pero por sin sobre su sus también una
    y ya
    """.split())

_MAX_LINK_DENSITY = 0.2
_MAX_LINK_DENSITY_IN_TEXT = 0.6
_SHORT_CHARS, _LONG_CHARS = 70, 200
_SOME_STOP_WORDS, _MANY_STOP_WORDS = 0.1, 0.2

_PARAGRAPH_TAGS = ("p", "pre", "blockquote")
_ITEM_TAGS = ("li", "dd", "dt", "td", "th", "caption", "figcaption")

# Patterns for the start of comment or related-article sections, and for site notices, in the same four languages.
_APPENDIX_PATTERN = re.compile(
    r"""(?:\d+\ |reader\ |user\ )?(?:comments?|replies|responses|kommentare?|commentaires?|comentarios?)(?:\ \(\d+\))?:?
    |leave\ a\ (?:comment|reply)|related(?:\ \w+)?|most\ (?:read|popular)|you\ (?:may|might)\ also\ like
    |ähnliche\ artikel|à\ lire\ aussi|artículos\ relacionados|.+\ (?:says|wrote|schrieb|a\ écrit|escribió)\ ?:""",
    re.IGNORECASE | re.VERBOSE,
)
_NOTICE_PATTERN = re.compile(
    r"""(?:uses?|verwende[nt]|utilis\w+\ des|utiliza\w*|usamos)\ cookies|enable\ javascript
    |(?:our|unseren|notre)\ newsletter|\A(?:advertisement|sponsored|anzeige|publicité|publicidad)\b(?!\ \w)""",
    re.IGNORECASE | re.VERBOSE,
)


class _Label(IntEnum):
    BAD = 0
    UNSURE = 1
    NEARLY_GOOD = 2
    GOOD = 3


def extract_main_text(
    pages_df: DataFrame, stop_words: frozenset[str] = STOP_WORDS
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of each row's `html`, with one block per line.

    Character references are decoded, and whitespace within a block is collapsed. Null, empty and boilerplate-only
    pages yield an empty string. Rows are processed independently without a shuffle, so null ids, null URLs and
    duplicate rows are preserved. Empty input gives empty output.
    """
    input_df = pages_df.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", "string(html) AS html"
    )
    return input_df.mapInArrow(
        partial(_extract_batches, stop_words), "page_id long, url string, text string"
    )


def _extract_batches(
    stop_words: frozenset[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "html"):
        texts = [
            _extract_page_text(html or "", stop_words)
            for html in chunk["html"].to_pylist()
        ]
        yield chunk.drop_columns("html").append_column(
            "text", pa.array(texts, chunk["html"].type)
        )


def _extract_page_text(html: str, stop_words: frozenset[str]) -> str:
    blocks = [block for block in parse_blocks(html) if not block.element.is_furniture]
    classified = [
        (block, _classify_context_free(block, stop_words))
        for block in _drop_appendices(blocks)
    ]
    content = _select_main_content(classified)
    main_blocks = _filter_by_context(
        content or _select_around_title(_promote_fallback_blocks(classified)),
        _Label.GOOD if content else _Label.BAD,
    )
    return "\n".join(block.text for block in main_blocks)


def _drop_appendices(blocks: list[Block]) -> Iterator[Block]:
    """Drop sections after the main text, from a line such as "3 comments" to the end of that line's container.

    The line must start its container or be a heading above other containers. A heading followed by paragraphs in
    the main text's own container is treated as an ordinary subheading.
    """
    seen_text, skip_to = False, 0
    for block, next_block in pairwise([*blocks, None]):
        element = block.element
        container = block.element.container or block.element
        if (
            seen_text
            and len(block.text) < _SHORT_CHARS
            and _APPENDIX_PATTERN.fullmatch(block.text)
        ):
            starts_container = (
                block.number == container.blocks.start
                and not container.holds_title
                and element.tag not in _ITEM_TAGS
            )
            precedes_paragraph = (
                next_block
                and next_block.element.tag in _PARAGRAPH_TAGS
                and next_block.element.parent is element.parent
            )
            if (
                starts_container
                or element.tag in HEADING_TAGS
                and not precedes_paragraph
            ):
                skip_to = max(skip_to, container.blocks.stop)
        if _is_title(block):
            seen_text, skip_to = False, 0
        elif element.tag in _PARAGRAPH_TAGS or len(block.text) >= _SHORT_CHARS:
            seen_text = True
        if block.number >= skip_to:
            yield block


def _classify_context_free(block: Block, stop_words: frozenset[str]) -> _Label:
    in_content = bool(block.element.content)
    is_body_text = (
        in_content
        or block.element.tag in _PARAGRAPH_TAGS
        and len(block.text) >= _SHORT_CHARS
    )
    max_link_density = _MAX_LINK_DENSITY_IN_TEXT if is_body_text else _MAX_LINK_DENSITY
    if block.link_chars > len(block.text) * max_link_density and not (
        block.is_headline and in_content
    ):
        return _Label.BAD
    if (
        not in_content
        and len(block.text) <= _LONG_CHARS
        and ("©" in block.text or _NOTICE_PATTERN.search(block.text))
    ):
        return _Label.BAD
    if len(block.text) < _SHORT_CHARS:
        return _Label.UNSURE
    words = block.text.lower().split()
    stop_word_density = sum(word.strip(".,;:!?") in stop_words for word in words) / len(
        words
    )
    if stop_word_density >= _MANY_STOP_WORDS and len(block.text) > _LONG_CHARS:
        return _Label.GOOD
    if stop_word_density >= _SOME_STOP_WORDS:
        return _Label.NEARLY_GOOD
    return (
        _Label.UNSURE
        if in_content or block.element.tag in _PARAGRAPH_TAGS
        else _Label.BAD
    )


def _is_title(block: Block) -> bool:
    return block.is_headline or block.element.tag == "h1"


def _select_main_content(
    classified: list[tuple[Block, _Label]],
) -> list[tuple[Block, _Label]]:
    """Return the `article` blocks, falling back to `main`, or an empty list if the title and prose are elsewhere."""
    has_prose = any(label == _Label.GOOD for _, label in classified)
    for content_types in (("article",), ("article", "main")):
        candidates = [
            (block, label)
            for block, label in classified
            if block.element.content in content_types
        ]
        if any(
            label == _Label.GOOD or _is_title(block) or not has_prose
            for block, label in candidates
        ):
            return candidates
    return []


def _promote_fallback_blocks(
    classified: list[tuple[Block, _Label]],
) -> list[tuple[Block, _Label]]:
    """If a page has no good blocks, promote its nearly good blocks to good, falling back to its title."""
    best_label = max((label for _, label in classified), default=_Label.GOOD)

    def should_promote(block: Block, label: _Label) -> bool:
        return label == best_label and (
            best_label > _Label.UNSURE
            or best_label == _Label.UNSURE
            and _is_title(block)
        )

    return [
        (block, _Label.GOOD if should_promote(block, label) else label)
        for block, label in classified
    ]


def _select_around_title(
    classified: list[tuple[Block, _Label]],
) -> list[tuple[Block, _Label]]:
    """Return the blocks of the smallest element with the headline (or all titles) and a third of the good text."""
    good_blocks = [block for block, label in classified if label == _Label.GOOD]
    positions = [block.number for block in good_blocks]
    cumulative_chars = [0, *accumulate(len(block.text) for block in good_blocks)]
    titles = [block for block, _ in classified if block.is_headline] or [
        block for block, _ in classified if _is_title(block)
    ]
    element = titles[0].element.parent if titles else None
    while element and element.parent:
        low, high = (
            bisect_left(positions, bound)
            for bound in (element.blocks.start, element.blocks.stop)
        )
        if (
            3 * (cumulative_chars[high] - cumulative_chars[low]) >= cumulative_chars[-1]
            and titles[-1].number in element.blocks
        ):
            return [
                (block, label)
                for block, label in classified
                if block.number in element.blocks
            ]
        element = element.parent
    return classified


def _filter_by_context(
    classified: list[tuple[Block, _Label]], boundary_label: _Label
) -> Iterator[Block]:
    """Yield the blocks to keep given their neighbours. `boundary_label` is used for missing neighbours at either end."""
    before = _previous_decided_blocks(classified, boundary_label)
    after = _previous_decided_blocks(classified[::-1], boundary_label)[::-1]
    for (block, label), *neighbours in zip(classified, before, after):
        good_neighbours = [
            other for other, other_label in neighbours if other_label == _Label.GOOD
        ]
        if label == _Label.UNSURE and len(good_neighbours) == 1:
            # With one good and one bad neighbour, break the tie by proximity in the DOM tree.
            should_keep = boundary_label == _Label.GOOD or _belongs_with(
                block, good_neighbours[0], neighbours
            )
        else:
            should_keep = (
                label == _Label.GOOD or label != _Label.BAD and bool(good_neighbours)
            )
        if should_keep:
            yield block


def _previous_decided_blocks(
    classified: list[tuple[Block, _Label]], boundary_label: _Label
) -> list[tuple[Block | None, _Label]]:
    """Return, for each block, the nearest preceding block that the first pass classified as good or bad."""
    predecessors = []
    last_decided = (None, boundary_label)
    for block, label in classified:
        predecessors.append(last_decided)
        if label in (_Label.GOOD, _Label.BAD):
            last_decided = block, label
    return predecessors


def _belongs_with(
    block: Block, good_block: Block, neighbours: list[tuple[Block | None, _Label]]
) -> bool:
    """Return whether a short block is a heading above `good_block`, or a paragraph, item or cell in its container."""
    element = block.element
    if element.tag in HEADING_TAGS:
        return good_block is neighbours[1][0]
    is_similar = (
        not block.link_chars
        if element.tag in _ITEM_TAGS
        else element.tag in (good_block.element.tag, *_PARAGRAPH_TAGS)
    )
    return (
        element is good_block.element
        or is_similar
        and element.container is good_block.element.container
    )
