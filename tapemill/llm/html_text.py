"""Main-text extraction from web pages by two-pass, rule-based block classification (after Pomikálek, 2011).

The first pass classifies each block by its length, link density and stop-word density. The second
labels blocks that are too short to classify using their nearest classified neighbours.

Both passes use markup hints. Blocks marked up as menus, adverts, comments or similar are boilerplate,
unless the element wraps the headline and most of the prose. If the markup identifies the main content, the
rest of the page is dropped and ambiguous blocks within the content are kept by default. This preserves
short articles, tables and languages without a stop-word list.
"""

import re
from collections.abc import Iterable, Iterator, Set
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapemill.llm.batches import map_text_batches
from tapemill.llm.html_blocks import Block, Zone, parse_blocks
from tapemill.llm.stop_words import STOP_WORDS

SHORT_CHARS = 70
LONG_CHARS = 200
LOW_STOP_WORD_DENSITY = 0.06
HIGH_STOP_WORD_DENSITY = 0.15
MAX_LINK_DENSITY = 0.3
MAX_LINK_DENSITY_IN_CONTENT = 0.6

# The fraction of a page's text a zone needs to count as main content, so that teasers do not displace the article.
# An article or main element that contains the headline always qualifies.
_CONTENT_SHARES = {Zone.ARTICLE: 0.2, Zone.MAIN: 0.2, Zone.HINTED: 0.4}
_HEADLINE_SHARE = 0.3

_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_PUNCTUATION = ".,;:!?¡¿()\"'«»“”„"

# Matches comment-section headings in the languages covered by the stop-word list.
_COMMENTS_HEADING = re.compile(
    r"(\d+ |readers?'? |user )?(comments?|replies|responses|commentaires?|kommentare?|comentarios?)( ?\(\d+\))?:?"
    r"|leave a (comment|reply)",
    re.IGNORECASE,
)


class _Label(Enum):
    GOOD = auto()
    BAD = auto()
    LIKELY = auto()
    SHORT = auto()


def extract_text(pages: DataFrame, stop_words: Set[str] = STOP_WORDS) -> DataFrame:
    """Return ``page_id, url, text`` for every row of ``page_id, url, html``, including duplicates and null keys.

    The text contains the retained blocks in page order, one per line. It is empty if the page is null or has no
    main text. Malformed and truncated markup is parsed on a best-effort basis.
    """

    def extract_batch(texts: pa.StringArray) -> list[pa.Array]:
        return [
            pa.array(
                [extract_main_text(page, stop_words) for page in texts.to_pylist()],
                pa.string(),
            )
        ]

    return map_text_batches(
        pages.select("page_id", "url", F.col("html").alias("text")),
        extract_batch,
        "text string",
    )


def extract_main_text(page: str, stop_words: Set[str] = STOP_WORDS) -> str:
    """Extract a page's main text. If little is found, reparse in case it is inside a mislabelled or unclosed element."""
    blocks = parse_blocks(page)
    text = _remove_boilerplate(blocks, stop_words)
    headlines = [block for block in blocks if block.tag == "h1"]
    has_content_markup = any(block.zone >= Zone.MAIN for block in blocks)
    has_main_content = has_content_markup or (
        len(text) > SHORT_CHARS and any(map(_is_readable, headlines))
    )
    if has_main_content or not headlines or headlines[-1].zone >= Zone.PAGE:
        return text
    fallback_text = _remove_boilerplate(
        parse_blocks(page, set(headlines[-1].region.numbers())), stop_words
    )
    return (
        fallback_text if len(fallback_text) > max(2 * len(text), LONG_CHARS) else text
    )


def _remove_boilerplate(blocks: list[Block], stop_words: Set[str]) -> str:
    blocks = list(_mark_comment_sections(blocks))
    content_blocks = _find_content_blocks(blocks)
    blocks = content_blocks or blocks
    labels = [
        _classify_block(block, stop_words, bool(content_blocks)) for block in blocks
    ]
    if _Label.GOOD not in labels or content_blocks:
        labels = [_Label.GOOD if label is _Label.LIKELY else label for label in labels]
    prev_classified = _find_nearest_classified(labels, range(len(labels)))
    next_classified = _find_nearest_classified(labels, reversed(range(len(labels))))
    should_keep = _should_keep_in_content if content_blocks else _should_keep_on_page
    return "\n".join(
        block.text
        for index, (block, label) in enumerate(zip(blocks, labels))
        if label is _Label.GOOD
        or (
            label is not _Label.BAD
            and should_keep(
                blocks, labels, index, prev_classified[index], next_classified[index]
            )
        )
    )


def _mark_comment_sections(blocks: list[Block]) -> Iterator[Block]:
    """Mark a section under a comments heading as boilerplate, unless its text shares the preceding block's parent."""
    heading = None
    for index, block in enumerate(blocks):
        if heading and (
            block.shared_depth < heading.depth or _is_next_heading(block, heading)
        ):
            heading = None
        if (
            not heading
            and index
            and block.tag in _HEADINGS[1:]
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            continues_article = any(
                next_block.parent == blocks[index - 1].parent
                for next_block in blocks[index + 1 : index + 2]
            )
            heading = None if continues_article else block
        yield block._replace(zone=Zone.FURNITURE) if heading else block


def _is_next_heading(block: Block, heading: Block) -> bool:
    is_sibling_heading = (
        block.tag in _HEADINGS
        and block.tag <= heading.tag
        and block.parent == heading.parent
    )
    return is_sibling_heading or block.tag == "h1"


def _find_content_blocks(blocks: list[Block]) -> list[Block]:
    """Return the blocks that the markup reliably identifies as content, with any headline directly before them."""
    readable_blocks = list(filter(_is_readable, blocks))
    total_chars = sum(len(block.text) for block in readable_blocks)
    for zone, min_fraction in _CONTENT_SHARES.items():
        content_blocks = [block for block in blocks if block.zone >= zone]
        has_headline = any(block.tag == "h1" for block in content_blocks)
        has_enough_text = (
            sum(len(block.text) for block in readable_blocks if block.zone >= zone)
            > min_fraction * total_chars
        )
        if has_headline and (has_enough_text or zone >= Zone.MAIN):
            return (
                _drop_teasers(content_blocks)
                if zone == Zone.ARTICLE
                else content_blocks
            )
        if has_enough_text:
            preceding = blocks[: blocks.index(content_blocks[0])][-1:]
            return [
                block
                for block in preceding
                if block.tag == "h1" and _is_readable(block)
            ] + content_blocks
    return [
        block
        for block in _find_blocks_under_headline(blocks, _HEADLINE_SHARE * total_chars)
        if block.zone >= Zone.PAGE
    ]


def _drop_teasers(content_blocks: list[Block]) -> list[Block]:
    """Keep only the article elements with a headline, provided they hold more than ``_HEADLINE_SHARE`` of the text."""
    headline_article_ids = {
        block.article for block in content_blocks if block.tag == "h1"
    }
    article_blocks = [
        block for block in content_blocks if block.article in headline_article_ids
    ]
    article_chars, total_chars = (
        sum(len(block.text) for block in blocks)
        for blocks in (article_blocks, content_blocks)
    )
    return (
        article_blocks
        if article_chars > _HEADLINE_SHARE * total_chars
        else content_blocks
    )


def _find_blocks_under_headline(blocks: list[Block], min_chars: float) -> list[Block]:
    """Return the blocks from the headline to the end of its nearest ancestor with enough text, if more blocks follow."""
    start, depth, num_chars = None, 0, 0
    for index, block in enumerate(blocks):
        if start is not None and block.shared_depth < depth:
            if num_chars > min_chars:
                return blocks[start:index]
            depth = block.shared_depth
        if not _is_readable(block):
            # A heading directly followed by a menu is the site name, not a headline.
            start = start if num_chars >= SHORT_CHARS else None
        elif start is None and block.tag == "h1":
            start, depth, num_chars = index, block.depth, 0
        else:
            num_chars += len(block.text)
    return []


def _is_readable(block: Block) -> bool:
    return block.zone >= Zone.PAGE and block.link_density <= MAX_LINK_DENSITY


def _classify_block(block: Block, stop_words: Set[str], in_content: bool) -> _Label:
    if block.zone < Zone.PAGE:
        return _Label.BAD
    if in_content and block.tag == "h1":
        return _Label.GOOD
    if block.link_density > (
        MAX_LINK_DENSITY_IN_CONTENT if in_content else MAX_LINK_DENSITY
    ):
        return _Label.BAD
    if not in_content and "©" in block.text and len(block.text) <= LONG_CHARS:
        return _Label.BAD
    if len(block.text) < SHORT_CHARS:
        return _Label.SHORT
    words = block.text.lower().split()
    stop_word_density = sum(
        word.strip(_PUNCTUATION) in stop_words for word in words
    ) / len(words)
    is_long = len(block.text) > LONG_CHARS
    if stop_word_density < LOW_STOP_WORD_DENSITY:
        return _Label.BAD if is_long and not in_content else _Label.SHORT
    return (
        _Label.GOOD
        if is_long and stop_word_density >= HIGH_STOP_WORD_DENSITY
        else _Label.LIKELY
    )


def _find_nearest_classified(
    labels: list[_Label], indices: Iterable[int]
) -> dict[int, int | None]:
    """Map each index to the closest earlier one in ``indices`` that is labelled good or bad, or to None."""
    nearest, last_classified = {}, None
    for index in indices:
        nearest[index] = last_classified
        if labels[index] in (_Label.GOOD, _Label.BAD):
            last_classified = index
    return nearest


def _should_keep_in_content(
    blocks: list[Block], labels: list[_Label], index: int, *neighbours: int | None
) -> bool:
    """Keep an ambiguous block unless it lies between two bad blocks or is the heading of a bad block."""
    bad_before, bad_after = (
        neighbour is not None and labels[neighbour] is _Label.BAD
        for neighbour in neighbours
    )
    is_heading_of_next = blocks[index].tag in _HEADINGS and neighbours[1] == index + 1
    return not (bad_after and (bad_before or is_heading_of_next))


def _should_keep_on_page(
    blocks: list[Block], labels: list[_Label], index: int, *neighbours: int | None
) -> bool:
    """Keep an ambiguous block with two good neighbours, or with one if it is prose or that neighbour's sibling or heading."""
    good_neighbours = [
        neighbour
        for neighbour in neighbours
        if neighbour is not None and labels[neighbour] is _Label.GOOD
    ]
    if len(good_neighbours) != 1:
        return bool(good_neighbours)
    is_heading_of_next = blocks[index].tag in _HEADINGS and good_neighbours[0] > index
    return (
        labels[index] is _Label.LIKELY
        or blocks[index].parent == blocks[good_neighbours[0]].parent
        or is_heading_of_next
    )
