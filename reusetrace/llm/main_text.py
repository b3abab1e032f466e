"""Extract the main text of web pages using the line-block distribution function (Chen, 2010).

Stripping the markup produces one line per text block, with blank lines at layout breaks. Summing
line lengths over a sliding window gives a text density curve, which rises sharply (a "surge") where
content begins and drops to zero where it ends. The dense segments of the article are kept.
Line lengths are weighted by tag and class name, and only hidden text and user comments get zero
weight, so dense text is still found under a misleading class name.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from reusetrace.llm.batches import make_text_udf
from reusetrace.llm.columns import clean_text_column
from reusetrace.llm.page_lines import (
    BURIED,
    HINTED,
    NAMED,
    PAGE,
    Line,
    Place,
    extract_text_blocks,
)

# Weight multiplier for text outside the page's content zone and for likely user comments.
_BOILERPLATE_WEIGHT = 0.2
# Minimum length of an opening segment relative to the longest one. Shorter ones count as notices.
_OPENING_SHARE = 0.15
_BYLINE_CHARS = 40
_SENTENCE_ENDS = tuple(".!?\N{IDEOGRAPHIC FULL STOP}")
_COMMENTS_HEADING = re.compile(
    r"(?i)(\d+ |reader )?(?:comments?|replies|responses)( \(\d+\))?:?"
)
_COPYRIGHT_NOTICE = re.compile(r"(?i)©|copyright (©|\(c\)|\d{4})")


class _TextSegment(NamedTuple):
    """A run of lines with nonzero density, with its peak density and weighted length (``mass``).

    ``span`` is the segment's index range among the page's non-blank lines.
    """

    lines: list[Line]
    peak: float
    mass: float
    trust: float
    span: slice
    is_reply: bool = False


def extract_main_text(
    pages: DataFrame, *, window: int = 3, min_surge: int = 80, surge_share: float = 0.3
) -> DataFrame:
    """Replace each page's ``html`` with its main ``text``, overwriting any existing ``text``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null, empty and boilerplate-only pages produce an empty string. Markup may be
    malformed or truncated, and of any size or depth. Other columns and duplicate rows are preserved.

    Args:
        window: Sliding window size in lines. This many consecutive blank lines end a segment.
        min_surge: Minimum characters per window to count as a surge, unless no window has that many.
        surge_share: Minimum fraction of the peak density that a surge must also reach (inclusive).
    """

    def extract_batch(sources: pa.Array) -> pa.Array:
        texts = [
            extract_page_text(source, window, min_surge, surge_share)
            for source in sources.to_pylist()
        ]
        return pa.array(texts, pa.string())

    text = make_text_udf(lambda: extract_batch, "string")(clean_text_column("html"))
    return pages.withColumn("text", text).drop("html")


def extract_page_text(
    source: str, window: int = 3, min_surge: int = 80, surge_share: float = 0.3
) -> str:
    """Extract the main text from a single HTML page."""
    lines = _remove_inline_boilerplate(
        list(_remove_comments(extract_text_blocks(source))), min_surge
    )
    lines, zone = _insert_breaks(lines, window), _find_content_zone(lines)
    weights = [
        line.place.trust * (1 if line.place.zone >= zone else _BOILERPLATE_WEIGHT)
        for line in lines
    ]
    weighted_lengths = [line.length * weight for line, weight in zip(lines, weights)]
    segments = []
    text_offsets = list(accumulate((bool(line.text) for line in lines), initial=0))
    for run, peak in find_dense_segments(weighted_lengths, window):
        span = slice(text_offsets[run.start], text_offsets[run.stop])
        segments.append(
            _TextSegment(
                lines[run], peak, sum(weighted_lengths[run]), weights[run.start], span
            )
        )
    candidates = [
        segment for segment in segments if _is_content_candidate(segment, min_surge)
    ]
    if not candidates:
        return ""
    selected = _select_article_lines(
        list(_mark_comments(candidates, min_surge)), min_surge, surge_share
    )
    if (
        len(selected) > 1
        and selected[-1].heading
        and _COMMENTS_HEADING.fullmatch(selected[-1].text)
    ):
        selected.pop()
    return "\n".join(line.text for line in selected)


def find_dense_segments(
    weighted_lengths: Sequence[float], window: int
) -> Iterator[tuple[slice, float]]:
    """Yield the slice and peak density of each run of lines with a positive sliding window sum."""
    densities = [
        sum(weighted_lengths[i : i + window]) for i in range(len(weighted_lengths) + 1)
    ]
    start = None
    for index, density in enumerate(densities):
        if start is None and density and weighted_lengths[index]:
            start = index
        elif start is not None and not density:
            yield slice(start, index), max(densities[start:index])
            start = None


def _select_article_lines(
    segments: list[_TextSegment], min_surge: int, surge_share: float
) -> list[Line]:
    """Select the lines of dense segments, starting at the title or the first long enough segment.

    The relative threshold is halved for a segment separated from the preceding text only by layout.
    Such a segment needs no minimum density if it starts with a heading or lies between dense ones.
    """
    longest = max(segments, key=lambda segment: segment.mass)
    selected, pending, title, end = [], [], [], None
    for segment in segments:
        # Any penalty on the longest segment was a false positive, so it must not favor the others.
        scale = min(1, longest.trust / segment.trust)
        headline = [line for line in segment.lines if line.heading == "h1"]
        has_leading_title = bool(headline) and segment.span.start <= longest.span.start
        if has_leading_title and not any(line.heading == "h1" for line in selected):
            selected, pending = [], []
        is_adjacent = bool(selected) and segment.span.start == end
        threshold_factor = (
            0.5
            if is_adjacent or has_leading_title and not longest.lines[0].heading
            else 1
        )
        threshold = min(
            longest.peak,
            max(
                min_surge * longest.trust, threshold_factor * surge_share * longest.peak
            ),
        )
        is_content = (
            segment.peak * scale >= threshold
            or is_adjacent
            and segment.lines[0].heading
        )
        is_long = (
            segment.mass * scale >= threshold_factor * _OPENING_SHARE * longest.mass
        )
        if (
            segment is longest
            or _can_continue_article(segment, longest)
            and is_content
            and (selected or is_long)
        ):
            if is_adjacent:
                selected += pending
            elif not selected and not headline:
                selected += title
            selected += segment.lines
            pending, end = [], segment.span.stop
        elif is_adjacent and _can_continue_article(segment, longest):
            pending += segment.lines if segment.trust >= longest.trust else []
            end = segment.span.stop
        elif not selected:
            # A title separated from the article by a notice is assumed to be the site name.
            has_notice = any(
                _is_sentence(line) for line in segment.lines if line.heading != "h1"
            )
            title = [] if has_notice else headline or title
    return selected


def _is_sentence(line: Line) -> bool:
    return line.text.endswith(_SENTENCE_ENDS)


def _can_continue_article(segment: _TextSegment, longest: _TextSegment) -> bool:
    """Return False for comments, copyright notices, other articles and much lower-weighted text."""
    first = segment.lines[0]
    is_other_article = first.place.article not in (0, longest.lines[0].place.article)
    is_low_weight = segment.trust < HINTED * longest.trust
    return not (
        segment.is_reply
        or _COPYRIGHT_NOTICE.match(first.text)
        or is_other_article
        or is_low_weight
    )


def _find_content_zone(lines: list[Line]) -> int:
    """Return the innermost zone containing the title or much of the text, which excludes teasers."""
    sizes = Counter()
    content_lines = [line for line in lines if line.place.trust > NAMED]
    total = sum(line.length for line in content_lines)
    for line in content_lines:
        sizes[line.place.zone, line.place.article] += (
            total if line.heading == "h1" else line.length
        )
    return max(
        (zone for (zone, _), size in sizes.items() if 3 * size > total), default=PAGE
    )


def _is_content_candidate(segment: _TextSegment, min_surge: int) -> bool:
    """Return False for boilerplate, unless it is dense enough to suggest misleading markup."""
    context = segment.lines[0].place
    weighted_peak = segment.peak / segment.trust * context.trust
    return (
        context.trust > (NAMED if context.zone else BURIED)
        or weighted_peak >= min_surge / 4
    )


def _mark_comments(
    segments: list[_TextSegment], min_surge: int
) -> Iterator[_TextSegment]:
    """Flag and down-weight likely comments: containers after body text that start with a byline."""
    follows_text = False
    for segment in segments:
        first, *rest = segment.lines
        has_byline = first.length < _BYLINE_CHARS and not (
            first.heading or _is_sentence(first)
        )
        is_container_text = (
            first.place.boxes and rest and not any(line.heading for line in rest)
        )
        if follows_text and has_byline and is_container_text:
            peak, weighted_length, weight = (
                _BOILERPLATE_WEIGHT * value for value in segment[1:4]
            )
            yield segment._replace(
                peak=peak, mass=weighted_length, trust=weight, is_reply=True
            )
        else:
            yield segment
        follows_text |= sum(line.length for line in rest) >= min_surge


def _remove_comments(lines: Iterator[Line]) -> Iterator[Line]:
    """Drop a heading like "3 comments" and the rest of its container.

    A bare "Comments" heading is kept because it may be a topic of the article.
    """
    container = None
    for line in lines:
        if container is not None and container.issubset(line.place.boxes):
            continue
        match = line.heading not in ("", "h1") and _COMMENTS_HEADING.fullmatch(
            line.text
        )
        starts_comments = match and any(match.groups())
        container = set(line.place.boxes[-1:]) if starts_comments else None
        if not starts_comments:
            yield line


def _remove_inline_boilerplate(lines: list[Line], min_surge: int) -> list[Line]:
    """Remove boilerplate that interrupts continuous text, including short ``HINTED`` blocks."""
    for max_weight in (NAMED, HINTED):
        groups = [
            list(run)
            for _, run in groupby(lines, lambda line: line.place.trust <= max_weight)
        ]
        lines = []
        for group, next_group in zip(groups, [*groups[1:], []]):
            if lines and group[0].place.trust <= max_weight:
                context = lines[-1].place
                is_dense = sum(line.length for line in group) * HINTED >= min_surge
                is_content = group[0].place.trust == HINTED and (
                    is_dense or group[0].heading
                )
                if is_content and context.is_continued_by(group[0].place):
                    group = [_inherit_text_place(context, line) for line in group]
                elif (
                    not is_content
                    and next_group
                    and context.is_continued_by(next_group[0].place)
                ):
                    group = [line for line in group if line.place.trust == BURIED]
            lines += group
    return lines


def _inherit_text_place(context: Place, line: Line) -> Line:
    is_continuation = line.place.trust == HINTED and context.is_continued_by(line.place)
    return line._replace(place=context) if is_continuation else line


def _insert_breaks(lines: list[Line], window: int) -> list[Line]:
    padded = lines[:1]
    for line in lines[1:]:
        previous = padded[-1].place
        same_weight_and_zone = (previous.trust, previous.zone) == (
            line.place.trust,
            line.place.zone,
        )
        if not (same_weight_and_zone and previous.is_continued_by(line.place)):
            padded += [Line()] * window
        padded.append(line)
    return padded
