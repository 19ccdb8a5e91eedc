"""Main content extraction from web pages, based on line-block text density.

Stripping the markup produces lines of text, with blank lines at section boundaries. The text
length, summed over a sliding window of lines, rises sharply at the start of an article and drops
to zero at its end. The text between those points is extracted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from strataledger.llm.documents import valid_text
from strataledger.llm.html_lines import Element, Line, is_section, strip_markup
from strataledger.llm.tasks import map_slices

WINDOW_LINES = 3
MIN_PEAK_CHARS = 80
# Lines with at least this fraction of link text are treated as navigation and get zero weight.
MAX_LINK_DENSITY = 0.7
# Region score multiplier for selecting the article. Applied once for a title, and again for an
# enclosing content marker such as <article> or <main>.
CONTENT_MARKER_BOOST = 4

_ROOT_TAGS = ("", "body")


class _LayoutRow(NamedTuple):
    """A line of page text. ``frame`` is its container: the enclosing section or content element."""

    text: str = ""
    weight: int = 0
    number: int = -1
    frame: Element | None = None
    is_title: bool = False


def extract_main_text(
    pages: DataFrame, window: int = WINDOW_LINES, surge: int = MIN_PEAK_CHARS
) -> DataFrame:
    """Transform ``page_id, url, html`` into ``page_id, url, text, n_chars`` without a shuffle.

    ``text`` contains the article's blocks in document order, joined by single spaces, with
    character references decoded. ``surge`` is the peak density threshold, in characters per
    ``window`` lines. It is capped at the page's highest window sum.

    Each input row produces one output row, including duplicates and rows with a null id or url.
    Pages are parsed in full, in linear time. Null or boilerplate-only pages produce empty text.
    If two regions have the same score, the earlier one is selected.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    input_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), valid_text("html")
    )
    extract = partial(_extract_batch, window=window, surge=surge)
    extracted_df = map_slices(
        input_df, extract, "page_id long, url string, text string", by="html"
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(
    html: str, window: int = WINDOW_LINES, surge: int = MIN_PEAK_CHARS
) -> str:
    """Return the main text of one page."""
    rows = list(_build_layout_rows(*strip_markup(html), gap=window))
    regions = list(_split_regions(rows, window))
    if not regions:
        return ""
    surge = min(surge, max(peak for peak, _ in regions))
    candidates = [
        region
        for peak, region in regions
        if peak >= surge or _has_content_marker(region)
    ]
    container = _find_article_container(max(candidates, key=_score_region), rows)
    # Images and callouts can split an article, so extend it to the last region in its container.
    article_regions = [
        region for _, region in regions if _is_in_container(region[0], container)
    ]
    first_line = article_regions[0][0].number
    last_line = article_regions[-1][-1].number
    article_rows = (row for row in rows if first_line <= row.number <= last_line)
    runs = (
        list(run) for _, run in groupby(article_rows, key=lambda row: row.weight > 0)
    )
    # Keep an isolated link line as content, but drop consecutive link lines as navigation.
    return " ".join(
        row.text for run in runs if run[0].weight or len(run) == 1 for row in run
    )


def _extract_batch(batch: pa.RecordBatch, window: int, surge: int) -> dict:
    texts = [
        extract_page_text(html, window, surge) for html in batch["html"].to_pylist()
    ]
    return {
        "page_id": batch["page_id"],
        "url": batch["url"],
        "text": pa.array(texts, pa.string()),
    }


def _build_layout_rows(
    lines: list[Line], elements: list[Element], gap: int
) -> Iterator[_LayoutRow]:
    """Yield non-boilerplate lines, inserting ``gap`` blank rows wherever the container changes."""
    containers = _resolve_containers(elements)
    previous_container = None
    for line_number, line in enumerate(lines):
        container = containers[line.element]
        if container is None:
            continue
        if container is not previous_container:
            yield from [_LayoutRow()] * gap
        is_title = line.element.tag == "h1"
        has_weight = is_title or line.linked < MAX_LINK_DENSITY
        yield _LayoutRow(
            line.text,
            len(line.text) if has_weight else 0,
            line_number,
            container,
            is_title,
        )
        previous_container = container


def _resolve_containers(elements: list[Element]) -> dict[Element, Element | None]:
    """Map each element to its enclosing content element or section, or to None for boilerplate.

    Boilerplate keywords and form tags are ignored if the element contains the title and either
    holds most of the page's text or is marked as content.
    """
    root = elements[0]
    containers: dict[Element, Element | None] = {root: root}
    for element in elements[1:]:
        parent_container = containers[element.parent]
        wraps_page = element.has_title and (
            element.is_content or 2 * element.length > root.length
        )
        if (
            parent_container is None
            or element.is_furniture
            or (element.seems_furniture and not wraps_page)
        ):
            containers[element] = None
        elif element.is_content or (
            is_section(element) and parent_container.tag != "article"
        ):
            containers[element] = element
        else:
            containers[element] = parent_container
    return containers


def _split_regions(
    rows: list[_LayoutRow], window: int
) -> Iterator[tuple[int, list[_LayoutRow]]]:
    """Split rows where the window sum is zero; yield each region's peak sum and weighted rows."""
    prefix_sums = [0, *accumulate(row.weight for row in rows)]
    window_sums = [
        prefix_sums[min(start + window, len(rows))] - prefix_sums[start]
        for start in range(len(rows))
    ]
    for has_text, run in groupby(zip(rows, window_sums), key=lambda pair: pair[1] > 0):
        if has_text:
            region, region_sums = zip(*run)
            yield max(region_sums), [row for row in region if row.weight]


def _has_content_marker(stretch: list[_LayoutRow]) -> bool:
    return stretch[0].frame.in_content or any(row.is_title for row in stretch)


def _score_region(stretch: list[_LayoutRow]) -> tuple[bool, int]:
    container = stretch[0].frame
    has_title = container.has_title and container.tag not in _ROOT_TAGS
    has_title |= len(stretch) > 1 and any(row.is_title for row in stretch)
    weight = sum(row.weight for row in stretch)
    boost = CONTENT_MARKER_BOOST ** (has_title + container.in_content)
    return container.tag == "article" and container.has_title, weight * boost


def _find_article_container(
    best_region: list[_LayoutRow], rows: list[_LayoutRow]
) -> Element:
    """Expand the region's container to the nearest enclosing section that starts with a title."""
    first_row = best_region[0]
    if first_row.frame.is_content and first_row.frame.has_title:
        return first_row.frame
    title_containers = (
        row.frame
        for row in reversed(rows)
        if row.is_title and row.number <= first_row.number
    )
    return next(
        (
            container
            for container in title_containers
            if _is_in_container(first_row, container)
        ),
        first_row.frame,
    )


def _is_in_container(row: _LayoutRow, container: Element) -> bool:
    """Return whether a row is in the container. The page root excludes rows in nested sections."""
    if container.tag in _ROOT_TAGS:
        return row.frame is container
    return container.first <= row.number < container.end
