"""Main-text extraction by diffing each page against a reference: the nearest URL on the same host.

Pages with adjacent URLs share a template. Their lines are aligned by longest common subsequence,
and shared lines are removed as boilerplate. Layout heuristics correct two cases that the diff alone
gets wrong. Ads and comments vary between pages, so only the container with the most page-specific
text is kept. Two articles may also share a sentence, so a shared line is kept if it is styled like
the article's paragraphs and appears among them.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchcast.llm.html_lines import Line, Outline, is_prose, extract_outline
from switchcast.llm.ordering import add_row_numbers
from switchcast.llm.selection import text_or_empty
from switchcast.llm.skew import HotKeys, salted_join

# Captures a URL's host and path. The query string is kept because it may identify the page.
_URL_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d*)?([^#]*)"
)
# Minimum number of characters for a line to count as a paragraph rather than a byline or date.
_MIN_PARAGRAPH_LENGTH = 80


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract each page's article, returning ``page_id``, ``url``, ``text`` and ``partner_id``.

    Character references are decoded, whitespace is collapsed, and lines are joined with a space.
    The reference page (``partner_id``) is whichever of the two neighbours in path order has the
    longer common prefix, with ties going to the earlier one. A page has no reference if it has no
    URL or its host has no other path. Extraction then falls back to layout alone, as it also does
    when the reference is a duplicate of the page.

    Null or empty HTML produces empty text, and pages are never truncated. Null ids and duplicate
    rows pass through, other columns are ignored, and empty input produces empty output. Pages are
    compared using line hashes; only the compressed lines are shuffled, never the raw HTML.
    """

    @F.arrow_udf("array<int>")
    def hash_lines(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_hash_page_lines(extract_outline(html.as_py())) for html in htmls],
            pa.list_(pa.int32()),
        )

    @F.arrow_udf("binary")
    def serialize_outline(htmls: pa.Array) -> pa.Array:
        payloads = (
            json.dumps(extract_outline(html.as_py()), ensure_ascii=False)
            for html in htmls
        )
        return pa.array(
            [zlib.compress(payload.encode(), 1) for payload in payloads], pa.binary()
        )

    @F.arrow_udf("string")
    def extract_article(outlines: pa.Array, references: pa.Array) -> pa.Array:
        texts = []
        for compressed, reference_hashes in zip(outlines, references):
            title, declared, lines = json.loads(zlib.decompress(compressed.as_py()))
            page = Outline(title, declared, [Line(*line) for line in lines])
            texts.append(
                " ".join(_extract_main_lines(page, reference_hashes.as_py() or []))
            )
        return pa.array(texts, pa.string())

    url = text_or_empty("url")
    parsed_df = pages.select(
        "page_id",
        "url",
        F.lower(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
        text_or_empty("html").alias("html"),
    )
    hashed_df = parsed_df.filter(F.col("host") != "").withColumn(
        "keys", hash_lines("html")
    )
    outlines_df = parsed_df.withColumn("outline", serialize_outline("html")).drop(
        "html"
    )
    hot_keys = HotKeys(parsed_df, F.xxhash64("host", "path"))
    paired_df = salted_join(
        outlines_df,
        _find_reference_pages(hashed_df),
        ["host", "path"],
        "left",
        hot_keys,
    )
    return paired_df.select(
        "page_id",
        "url",
        extract_article("outline", "partner_keys").alias("text"),
        "partner_id",
    )


def _find_reference_pages(hashed_df: DataFrame) -> DataFrame:
    """Find each path's nearest neighbour on its host. A global sort avoids skew from large hosts."""
    first_page = F.min(F.struct("page_id", "keys")).alias("page")
    paths_df = hashed_df.groupBy("host", "path").agg(first_page)
    exploded_df = add_row_numbers(paths_df, "host", "path").withColumn(
        "step", F.explode(F.lit([-1, 0, 1]))
    )
    neighbours_df = exploded_df.groupBy("host", F.col("number") - F.col("step")).agg(
        *(
            F.max(F.when(F.col("step") == step, F.struct("path", "page"))).alias(name)
            for step, name in ((-1, "before"), (0, "own"), (1, "after"))
        )
    )

    def first_mismatch_position(neighbour_col: str) -> Column:
        path_chars = (F.split(f"{side}.path", "") for side in ("own", neighbour_col))
        char_matches = F.zip_with(
            *path_chars, lambda left, right: left.eqNullSafe(right)
        )
        return F.coalesce(F.array_position(char_matches, False), F.lit(0))

    is_next_closer = first_mismatch_position("after") > first_mismatch_position(
        "before"
    )
    reference_page = F.when(is_next_closer, F.col("after.page")).otherwise(
        F.col("before.page")
    )
    return neighbours_df.filter(F.isnotnull("own")).select(
        "host",
        "own.path",
        reference_page["page_id"].alias("partner_id"),
        reference_page["keys"].alias("partner_keys"),
    )


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence (Hirschberg, linear space)."""

    def compute_lcs_lengths(
        left_items: np.ndarray, right_items: np.ndarray
    ) -> np.ndarray:
        row = np.zeros(len(right_items) + 1, np.int32)
        for item in left_items:
            row[1:] = np.maximum.accumulate(
                np.maximum(row[1:], row[:-1] + (right_items == item))
            )
        return row

    def align(positions: np.ndarray, right_items: np.ndarray) -> Iterator[int]:
        min_length = min(len(positions), len(right_items))
        prefix_length = np.argmin(
            np.append(left[positions[:min_length]] == right_items[:min_length], False)
        )
        yield from positions[:prefix_length]
        positions = positions[prefix_length:]
        right_items = right_items[prefix_length:]
        if len(positions) == 1 and left[positions[0]] in right_items:
            yield positions[0]
        elif len(positions) > 1 and len(right_items):
            head, tail = np.array_split(positions, 2)
            backward_lengths = compute_lcs_lengths(left[tail][::-1], right_items[::-1])[
                ::-1
            ]
            split_idx = np.argmax(
                compute_lcs_lengths(left[head], right_items) + backward_lengths
            )
            yield from align(head, right_items[:split_idx])
            yield from align(tail, right_items[split_idx:])

    common_values = list(set(left.tolist()) & set(right.tolist()))
    if not common_values:
        return []
    return list(
        align(
            np.flatnonzero(np.isin(left, common_values)),
            right[np.isin(right, common_values)],
        )
    )


def _hash_page_lines(page: Outline) -> list[int]:
    """Return a hash of the title and headlines, followed by a hash of each line's style and text."""
    headlines = [line.text for line in page.lines if line.style.startswith("h1")]
    texts = [
        " ".join([page.title, *headlines]),
        *(f"{x.style} {x.text}" for x in page.lines),
    ]
    return [zlib.crc32(text.encode()) - 2**31 for text in texts]


def _extract_main_lines(page: Outline, reference_hashes: Sequence[int]) -> list[str]:
    title_hash, *line_hashes = _hash_page_lines(page)
    shared_positions = set(
        longest_common_subsequence(
            np.array(line_hashes), np.array(reference_hashes[1:])
        )
    )
    total_chars = sum(len(line.text) for line in page.lines)
    unique_chars = total_chars - sum(
        len(page.lines[position].text) for position in shared_positions
    )
    if (
        shared_positions
        and title_hash == reference_hashes[0]
        and unique_chars <= (total_chars / 4 if page.title else 0)
    ):
        # The reference page is the same article under a different URL, so ignore the diff.
        shared_positions = set()

    unique_lines = [
        line
        for position, line in enumerate(page.lines)
        if position not in shared_positions
    ]
    headline_containers = {
        tuple(line.boxes) for line in unique_lines if line.style.startswith("h1")
    } - {()}
    if page.declared:
        root = max(line.boxes[:1] for line in page.lines)
    else:
        root = _find_article_container(unique_lines, headline_containers)

    def is_in_article(line: Line) -> bool:
        is_lead = is_prose(line) and tuple(line.boxes) in headline_containers
        return line.boxes[: len(root)] == root or is_lead

    unique_lines = list(filter(is_in_article, unique_lines))
    article_styles = {(line.style, *line.boxes) for line in unique_lines}
    article_containers = {
        tuple(root),
        *(tuple(line.boxes) for line in unique_lines),
    } - {()}

    def should_keep(position: int, line: Line) -> bool:
        if position not in shared_positions:
            return is_in_article(line) or line.style.startswith("h1")
        has_article_style = (
            is_prose(line) or (line.style, *line.boxes) in article_styles
        )
        return has_article_style and tuple(line.boxes) in article_containers

    return [
        line.text
        for position, line in enumerate(page.lines)
        if should_keep(position, line)
    ]


def _find_article_container(
    lines: list[Line], headline_containers: set[tuple[int, ...]]
) -> list[int]:
    """Return the container that directly holds the most text.

    A container that wraps a single bare line is treated as a paragraph of its parent. Comments may
    be longer than the article, so a separate container with the headline and more than a lead
    paragraph takes precedence, unless it is much shorter.
    """
    line_counts = Counter(tuple(line.boxes) for line in lines)
    char_counts = Counter()
    paragraph_counts = Counter()
    for line in lines:
        container = tuple(line.boxes)
        is_paragraph = line.style == "div" and line_counts[container] == 1
        container = container[:-1] if is_paragraph else container
        char_counts[container] += len(line.text)
        paragraph_counts[container] += len(
            line.text
        ) >= _MIN_PARAGRAPH_LENGTH and not line.style.startswith("h1")
    largest = max(char_counts, key=char_counts.get, default=())
    candidates = [
        candidate
        for candidate in sorted(headline_containers)
        if largest[: len(candidate)] != candidate
        and paragraph_counts[candidate] > 1
        and 3 * char_counts[candidate] >= char_counts[largest]
    ]
    return list(max(candidates, key=char_counts.get, default=largest))
