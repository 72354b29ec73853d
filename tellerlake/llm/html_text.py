"""Extract the main text of web pages using line-block text density.

Stripping the markup produces text lines, with blank lines in place of layout tags and boilerplate.
Text lengths are summed over a sliding window of lines. The article starts where that sum rises to the
`surge` threshold and ends where it last drops to the `dive` threshold. Markup then refines the result:
it can exclude text outside an `<article>` or `<main>` element and attach short lines at the boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tellerlake.llm.html_lines import Line, is_same_content_group, strip_markup


def extract_main_text(
    pages: DataFrame, window: int = 3, surge: int = 120, dive: int = 60
) -> DataFrame:
    """Add a `text` column with the main content of each row's `html`, one block per line in page order.

    `window` is the number of lines summed, and `surge` is the sum at which a range counts as dense; a page
    that never reaches it uses its own maximum instead. A range ends where the sum drops to `dive` next to a
    blank line. The extracted text runs from the headline through the last dense range.

    Null, empty or boilerplate-only HTML produces an empty string. Pages are parsed in full, in linear
    time, and malformed markup is tolerated. Rows are independent, so duplicate rows, nulls in other
    columns and empty input pass through. An existing `text` column is replaced.
    """
    if window < 2:
        raise ValueError("window must span at least two lines")

    @arrow_udf("string")
    def extract(documents: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py() or "", window, surge, dive) for html in documents),
            pa.string(),
        )

    return pages.withColumn("text", extract("html"))


def main_text(html: str, window: int = 3, surge: int = 120, dive: int = 60) -> str:
    lines = strip_markup(html)
    lengths = [line.plain_length if line else 0 for line in lines]
    dense_ranges = list(find_dense_ranges(lengths, window, surge, dive))
    if marked_indices := [i for i, line in enumerate(lines) if line and line.is_marked]:
        lines = [line if line and line.is_marked else None for line in lines]
        dense_ranges = [
            (start, end) for start, end in dense_ranges if any(lines[start:end])
        ] or [(marked_indices[0], marked_indices[-1] + 1)]
    if not dense_ranges:
        return ""
    start, end = _find_article_span(lines, dense_ranges, surge)
    article = list(filter(None, lines[start:end]))
    before = _find_related_lines(article[0], reversed(lines[:start]), surge)
    after = _find_related_lines(article[-1], lines[end:], surge)
    return "\n".join(line.text for line in (*reversed(before), *article, *after))


def find_dense_ranges(
    lengths: Sequence[int], window: int, surge: int, dive: int = 60
) -> Iterator[tuple[int, int]]:
    """Split the lines at low-density points and yield the ranges whose window sum reaches the density threshold.

    A split requires a blank line, so consecutive short lines, such as a dialogue or a list, stay together.
    """
    window_sums = [
        sum(lengths[max(i - window + 1, 0) : i + 1]) for i in range(len(lengths))
    ]
    high_threshold = min(surge, max(window_sums, default=0))
    # If no window reaches `surge`, scale `dive` down proportionally so that a text of short lines is not split.
    low_threshold = (
        dive * high_threshold / max(surge, 1) if high_threshold > dive else 0
    )
    split_points = [
        i
        for i in range(1, len(window_sums))
        if window_sums[i] <= low_threshold and 0 in (lengths[i - 1], lengths[i])
    ]
    for start, end in pairwise([0, *split_points, len(window_sums)]):
        if any(lengths[start:end]) and max(window_sums[start:end]) >= high_threshold:
            yield start, end


def _find_article_span(
    lines: Sequence[Line | None], dense_ranges: list[tuple[int, int]], surge: int
) -> tuple[int, int]:
    """Return the span from the headline (or the range with most text, if earlier) to the article's last dense range."""
    sections = [
        [line for line in lines[start:end] if line] for start, end in dense_ranges
    ]
    section_lengths = [
        sum(line.plain_length for line in section) for section in sections
    ]
    headline_indices = [i for i, line in enumerate(lines) if line and line.is_headline]
    if not headline_indices:
        return dense_ranges[0][0], dense_ranges[-1][1]
    first = min(
        sum(end <= headline_indices[0] for _, end in dense_ranges),
        section_lengths.index(max(section_lengths)),
    )
    start, last = dense_ranges[first][0], len(dense_ranges) - 1
    headline = next((line for line in sections[first] if line.is_headline), None)
    if headline is None:
        start = max((i for i in headline_indices if i < start), default=start)
    elif (
        sum(
            line.plain_length >= surge and not line.is_headline
            for line in sections[first]
        )
        > 1
    ):
        # The headline's section has body text, not just a lead, so trailing sections may not belong to the article.
        while last > first and _is_comment_or_teaser_section(
            sections[last], headline, section_lengths[first]
        ):
            last -= 1
    return start, dense_ranges[last][1]


def _is_comment_or_teaser_section(
    section: Sequence[Line], headline: Line, article_length: int
) -> bool:
    """Check that each block is outside the headline's containers, alone in its own, and shorter than the article."""
    headline_containers = {
        container for container in headline.boxes if not container.is_page
    }
    headline_classes = {
        container.classes for container in headline_containers if container.classes
    }
    blocks_per_container = Counter(line.boxes for line in section)
    return bool(headline_containers) and all(
        blocks_per_container[line.boxes] == 1
        and line.plain_length < article_length
        and not any(
            e in headline_containers
            or e.classes in headline_classes
            or e.tag == "section"
            for e in line.boxes
        )
        for line in section
    )


def _find_related_lines(
    boundary_line: Line, adjacent_lines: Iterable[Line | None], surge: int
) -> list[Line]:
    """Return adjacent lines structurally related to `boundary_line`, such as a trailing table of short cells."""
    lines = list(filter(None, adjacent_lines))
    boundary_context = (boundary_line.tag, boundary_line.ancestors[:-1])
    # Poetry or dialogue may use one plain container per line and reach `surge` only in aggregate.
    related_lines = list(
        takewhile(
            lambda line: (line.tag, line.ancestors[:-1]) == boundary_context
            or is_same_content_group(boundary_line, line),
            lines,
        )
    )
    if sum(line.plain_length for line in related_lines) >= surge:
        return related_lines
    return list(
        takewhile(
            lambda line: is_same_content_group(boundary_line, line), related_lines
        )
    )
