"""Extract the main text of web pages using text-to-tag ratios (Weninger et al., 2010).

The parser emits one line per text block, since source line breaks are meaningless in minified
HTML. Articles have a high text-to-tag ratio and menus a low one. The ratios are smoothed with a
Gaussian kernel and split into high and low clusters. Elements containing high-ratio (dense) lines
become content regions, which also captures their headings and short paragraphs. An enclosing
``<article>`` or ``<main>`` expands a region but never excludes text elsewhere.

Long ads and comments have the same ratio as articles, so text that the markup identifies as
boilerplate is not counted.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length

from ratewright.llm.batches import apply_text_udf

SMOOTHING_SIGMA = 1.0
# Regions with less than this fraction of the top region's dense text are treated as noise.
MIN_REGION_SHARE = 0.25
MAX_LINK_DENSITY = 0.5


def _parse_names(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tag categories.
_VOID_TAGS = _parse_names(
    "area base br col embed hr img input link meta param source track wbr"
)
_IGNORED_TAGS = _parse_names(
    "audio button canvas datalist iframe noscript object script select style svg template "
    "textarea title video"
)
_ROOT_TAGS = _parse_names("#document html body")
_HEADING_TAGS = _parse_names("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _HEADING_TAGS | _parse_names(
    "blockquote caption dd dl dt figcaption figure hgroup li ol p pre table tbody td tfoot th "
    "thead tr ul"
)
# A multi-line table cell is a layout column rather than prose, so it can be a container.
_NON_CONTAINER_TAGS = _PROSE_TAGS - {"td"}
_BOILERPLATE_TAGS = _parse_names("aside dialog footer form header menu nav")
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS
_BLOCK_TAGS |= _parse_names(
    "address article body center details div fieldset hr html main section summary"
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = _parse_names(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer disqus foot footer gdpr header login masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo related replies reply search "
    "share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_Attributes = list[tuple[str, str | None]]


@dataclass(eq=False)
class _Element:
    """An HTML element spanning the line range ``[first, end)``."""

    tag: str
    parent: "_Element | None"
    first: int
    furniture: bool = False
    unseen: bool = False
    end: int = 0
    article: "_Element | None" = None


@dataclass
class _Line:
    text: str
    link_chars: int
    tags: int
    element: _Element

    @property
    def is_links(self) -> bool:
        return self.link_chars > MAX_LINK_DENSITY * len(self.text)


def _is_hidden(attributes: _Attributes) -> bool:
    return any(
        name == "hidden"
        or name == "style"
        and _HIDDEN_STYLE_PATTERN.search(value or "")
        for name, value in attributes
    )


def _has_boilerplate_name(attributes: _Attributes) -> bool:
    names = " ".join(
        value or "" for name, value in attributes if name in ("class", "id", "role")
    )
    return any(
        word.lower() in _BOILERPLATE_KEYWORDS
        for word in _NAME_TOKEN_PATTERN.findall(names)
    )


class _LineReader(HTMLParser):
    """Parse HTML into text lines, tolerating unmatched start and end tags."""

    def __init__(self, html: str):
        super().__init__()
        self.lines: list[_Line] = []
        self.elements = [_Element("#document", None, 0)]
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = self._tags = 0
        self._in_link = False
        self.feed(html)
        self.close()
        self._end_line()
        while self._current:
            self._leave()

    def handle_starttag(self, tag: str, attributes: _Attributes) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            while (
                self._current.tag == "p"
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
        self._tags += 1
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attributes)
        check_attributes = bool(attributes) and tag not in _ROOT_TAGS and tag != "main"
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or check_attributes
            and _has_boilerplate_name(attributes)
        )
        is_hidden = tag in _IGNORED_TAGS or check_attributes and _is_hidden(attributes)
        if tag in _BLOCK_TAGS:
            self._enter(tag, is_boilerplate and tag not in _HEADING_TAGS, is_hidden)
        elif is_hidden or is_boilerplate or self._open[tag]:
            self._enter(tag, furniture=False, unseen=True)

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        if self._open[tag]:
            while self._leave() != tag:
                continue

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._pieces.append(data)
            self._link_chars += self._in_link and len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, where the standard library would raise an error."""
        return self.parse_bogus_comment(start, report)

    def _enter(self, tag: str, furniture: bool, unseen: bool) -> None:
        parent = self._current
        self._current = _Element(
            tag, parent, len(self.lines), furniture, unseen or parent.unseen
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _leave(self) -> str:
        element, self._current = self._current, self._current.parent
        element.end = len(self.lines)
        self._open[element.tag] -= 1
        return element.tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._current
            while element.unseen:
                element = element.parent
            self.lines.append(_Line(text, self._link_chars, self._tags, element))
            self._tags = 0
        self._pieces, self._link_chars = [], 0


def _propagate_boilerplate_flags(elements: list[_Element], lines: list[_Line]) -> None:
    """Propagate each element's boilerplate flag and enclosing article to its descendants.

    Two cases are exempt from the flag: a form or keyword-matched wrapper containing an ``<h1>``
    and most of the page's text, and a heading in an article's header.
    """
    cum_chars = np.cumsum([0, *(len(line.text) for line in lines)]).tolist()
    cum_headlines = np.cumsum(
        [0, *(line.element.tag == "h1" for line in lines)]
    ).tolist()
    for element in elements[1:]:
        parent = element.parent
        if element.furniture and (
            element.tag == "form" or element.tag not in _BOILERPLATE_TAGS
        ):
            has_headline = cum_headlines[element.end] > cum_headlines[element.first]
            has_most_text = (
                2 * (cum_chars[element.end] - cum_chars[element.first]) > cum_chars[-1]
            )
            element.furniture = not (has_headline and has_most_text)
        is_title = (
            element.tag == "h1"
            or element.tag in _HEADING_TAGS
            and parent.tag == "header"
        )
        element.furniture |= (
            parent.parent if is_title and parent.article else parent
        ).furniture
        in_article = parent.article is not None and parent.article.tag == "article"
        opens_article = element.tag in ("article", "main") and not in_article
        element.article = (
            element if opens_article and not element.furniture else parent.article
        )


def smooth(ratios: np.ndarray, sigma: float = SMOOTHING_SIGMA) -> np.ndarray:
    """Convolve the ratios with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(ratios, kernel / kernel.sum())[radius:-radius]


def upper_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask for the upper cluster of the two-way split that minimizes squared error.

    A zero is appended so that a page containing only content still has a lower cluster.
    """
    sorted_values = np.sort(np.append(values, 0.0))
    lower_sizes = np.arange(1, len(sorted_values))
    cum_deviation = np.cumsum(sorted_values - sorted_values.mean())[:-1]
    between_variance = cum_deviation**2 / (
        lower_sizes * (len(sorted_values) - lower_sizes)
    )
    return values > sorted_values[np.argmax(between_variance)]


def _find_container(line: _Line) -> _Element:
    """Return the line's nearest enclosing article or multi-line container."""
    element = line.element
    while element.parent and element is not element.article:
        if element.tag not in _NON_CONTAINER_TAGS and element.end - element.first != 1:
            break
        element = element.parent
    return element


def _line_range(regions: set[_Element]) -> range:
    return range(
        min(region.first for region in regions), max(region.end for region in regions)
    )


def _select_content_lines(
    lines: list[_Line], char_counts: np.ndarray, is_dense: np.ndarray
) -> tuple[list[int], set[_Element]]:
    """Return the line indices spanned by the content regions, and their article elements.

    If the headline's region has enough dense text, neighbouring regions with less are excluded.
    The span expands to enclosing articles and immediately preceding headings, but not to other
    articles with little dense text, such as teasers.
    """
    cum_dense_chars = np.cumsum([0, *(char_counts * is_dense)])

    def count_dense_chars(region: _Element) -> int:
        return cum_dense_chars[region.end] - cum_dense_chars[region.first]

    region_chars: Counter[_Element] = Counter()
    for index in np.flatnonzero(is_dense):
        region_chars[_find_container(lines[index])] += char_counts[index]
    min_chars = MIN_REGION_SHARE * max(map(count_dense_chars, region_chars))

    def filter_regions(candidates: Iterable[_Element | None]) -> set[_Element]:
        return {
            region
            for region in candidates
            if region and count_dense_chars(region) >= min_chars
        }

    headlines = (
        line
        for line, size in zip(lines, char_counts)
        if size and line.element.tag == "h1"
    )
    h1_regions = [
        region
        for region in map(_find_container, headlines)
        if region.tag not in _ROOT_TAGS
    ]
    selected = filter_regions(
        region if count_dense_chars(region) >= min_chars else region.article
        for region in h1_regions
    )
    selected = (selected or filter_regions(region_chars)) | {
        max(region_chars, key=region_chars.get)
    }

    enclosing_articles = {region.article for region in selected if region.article}
    core_span = _line_range(selected)
    expanded_span = _line_range(selected | enclosing_articles)
    articles = enclosing_articles | filter_regions(
        {lines[index].element.article for index in expanded_span}
    )
    start = expanded_span.start
    while start and lines[start - 1].element.tag in _HEADING_TAGS:
        start -= 1
    content_indices = (
        index
        for index in expanded_span
        if index in core_span or lines[index].element.article in articles
    )
    return [*range(start, expanded_span.start), *content_indices], articles


def extract_text(html: str, sigma: float = SMOOTHING_SIGMA) -> str:
    """Extract the main text from a single HTML page."""
    parser = _LineReader(html)
    lines = parser.lines
    _propagate_boilerplate_flags(parser.elements, lines)
    is_candidate = np.array([not line.element.furniture for line in lines], bool)
    char_counts = np.array([len(line.text) - line.link_chars for line in lines])
    if not (char_counts := char_counts * is_candidate).any():
        return ""

    ratios = char_counts / np.array([max(line.tags, 1) for line in lines])
    is_dense = upper_cluster_mask(smooth(ratios, sigma) * (char_counts > 0))
    prose_tags = _PROSE_TAGS | {
        lines[index].element.tag for index in np.flatnonzero(is_dense)
    }
    content_indices, articles = _select_content_lines(lines, char_counts, is_dense)

    def is_content(line: _Line) -> bool:
        if line.element.article in articles:
            return not line.is_links or line.element.tag in _HEADING_TAGS | {"p"}
        return not line.is_links and line.element.tag in prose_tags

    candidate_lines = (lines[index] for index in content_indices if is_candidate[index])
    return " ".join(line.text for line in candidate_lines if is_content(line))


def main_text(html: Column | str, sigma: float = SMOOTHING_SIGMA) -> Column:
    """Return each page's main text, with HTML entities decoded and whitespace collapsed.

    The result is an empty string for pages that are null, empty or only boilerplate and links.
    Pages are parsed in full regardless of length, nesting depth or malformed markup.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_text(page, sigma) for page in pages.to_pylist()], pa.string()
        )

    return apply_text_udf(extract_batch, "string", html)


def extract_pages(pages: DataFrame, sigma: float = SMOOTHING_SIGMA) -> DataFrame:
    """Apply ``main_text`` to each row, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Null IDs, null URLs and duplicate rows are preserved. Other columns are ignored, and empty
    input produces empty output.
    """
    extracted_df = pages.select(
        "page_id", "url", main_text("html", sigma).alias("text")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("long"))
