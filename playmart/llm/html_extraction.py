"""Extract a page's main text as its maximum-scoring subsequence (Pasternack and Roth, 2009).

Words have positive scores and tags negative scores, so the best contiguous run of tokens is the
region with the densest text. A word is weighted by the probability that its kind appears in the
main text of labelled pages, and a tag by the probability that its kind does not. Labels come from
pages whose markup declares an article. They are used only for training: a token's kind does not
encode whether it is inside the declared article.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from playmart.llm.batches import (
    ColumnBatch,
    map_batches,
    sanitize_text,
    with_text_columns,
)
from playmart.llm.html_pages import (
    HEADING_TAGS,
    INLINE_TAGS,
    TEXT_TAGS,
    Token,
    parse_page,
)
from playmart.llm.sampling import sample_per_label
from playmart.session import get_shuffle_partitions

# Prior probability that each kind of word is in the main text. "Furniture" means boilerplate.
WORD_PRIORS = {
    "paragraph word": 0.9,
    "loose word": 0.5,
    "link word": 0.05,
    "furniture word": 0.02,
}
# For each kind of tag: the same prior, and its penalty in words if it is never in the main text.
TAG_PRIORS = {
    "inline": (0.8, 0.2),
    "link": (0.3, 0.5),
    "text": (0.8, 0.4),
    "inset": (0.9, 0.1),
    "layout": (0.2, 4.0),
    "hinted": (0.1, 8.0),
    "furniture": (0.05, 8.0),
    "inside furniture": (0.05, 0.01),
    "boundary": (0.05, 100.0),
}
# Pseudo-count given to each prior, in tokens.
PRIOR_TOKENS = 20
# Bonus for the headline, in words, since layout markup often separates it from the body.
HEADLINE_WORDS = 12


def _token_kind(token: Token) -> str:
    element = token.element
    if token.text is not None:
        if element.furniture or element.in_link:
            return "furniture word" if element.furniture else "link word"
        return "paragraph word" if element.in_paragraph else "loose word"
    if element.parent.furniture:
        return "inside furniture"
    if element.inset and (element.furniture or element.tag not in TEXT_TAGS):
        return "inset"
    if element.furniture:
        return "furniture"
    if element.tag in INLINE_TAGS:
        return "link" if element.tag == "a" else "inline"
    if (
        element.tag == "article"
        or element.declares_article
        and not element.parent.in_content
    ):
        return "boundary"
    return (
        "text" if element.tag in TEXT_TAGS else "hinted" if element.hinted else "layout"
    )


def _token_size(token: Token) -> int:
    return 1 if token.text is None else token.words


def _is_block_boundary(token: Token) -> bool:
    return token.text is None and token.element.tag not in INLINE_TAGS


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the start and end of the first subarray with the largest positive sum (Kadane)."""
    best_sum = 0.0
    best_span = (0, 0)
    running_sum = 0.0
    start = 0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, i
        running_sum += score
        if running_sum > best_sum:
            best_sum, best_span = running_sum, (start, i + 1)
    return best_span


@dataclass(frozen=True)
class TokenWeights:
    """Token weights derived from the counts of each kind inside and outside the main text."""

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    def _chance(self, kind: str, prior: float) -> float:
        main_count, other_count = self.counts.get(kind, (0, 0))
        return (main_count + PRIOR_TOKENS * prior) / (
            main_count + other_count + PRIOR_TOKENS
        )

    def table(self) -> dict[str, float]:
        weights = {
            kind: self._chance(kind, prior) for kind, prior in WORD_PRIORS.items()
        }
        for kind, (prior, max_penalty) in TAG_PRIORS.items():
            weights[kind] = max_penalty * (self._chance(kind, prior) - 1)
        return weights

    def extract(self, pages: pa.Array) -> ColumnBatch:
        weights = self.table()
        return [
            [
                _region_to_text(find_main_region(html, weights))
                for html in pages.to_pylist()
            ]
        ]


def _score_token(token: Token, weights: Mapping[str, float]) -> float:
    element, size = token.element, _token_size(token)
    if token.words and element.furniture:
        # Weight each boilerplate element as one word, so long comment sections cannot dominate.
        size /= element.furniture.words
    elif token.words and element.holds_headline and element.tag in HEADING_TAGS:
        size += HEADLINE_WORDS * token.words / element.words
    return weights[_token_kind(token)] * size


def find_main_region(html: str, weights: Mapping[str, float]) -> list[Token]:
    """Return the maximum-scoring run of a page's tokens, extended to block boundaries."""
    tokens = parse_page(html).tokens
    start, end = find_max_subarray(_score_token(token, weights) for token in tokens)
    if start == end:
        return []
    while start and not _is_block_boundary(tokens[start - 1]):
        start -= 1
    while end < len(tokens) and not _is_block_boundary(tokens[end]):
        end += 1
    return tokens[start:end]


def _region_to_text(region: list[Token]) -> str:
    """Return the region's text, excluding embedded boilerplate such as adverts."""
    pieces = (
        (
            " "
            if _is_block_boundary(token)
            else "" if token.element.furniture else token.text or ""
        )
        for token in region
    )
    return " ".join("".join(pieces).split())


def _count_labelled_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    counts = Counter()
    for page in (
        parse_page(html.as_py()) for batch in batches for html in batch["html"]
    ):
        article_elements = page.declared_article()
        for token in page.tokens if article_elements else ():
            # The article's own tags delimit the main text, so they are counted as outside it.
            container = (
                token.element if token.text is not None else token.element.parent
            )
            counts[
                _token_kind(token),
                container in article_elements and not container.furniture,
            ] += _token_size(token)
    if counts:
        yield *zip(*counts), list(counts.values())


def fit_token_weights(pages: DataFrame, max_pages: int = 5000) -> TokenWeights:
    """Fit token weights on at most ``max_pages`` pages, sampled by ``page_id``.

    Only sampled pages that declare an article are used. If there are none, the weights fall back
    to the priors.
    """
    html_df = pages.select("page_id", lit(0).alias("label"), sanitize_text("html"))
    sample_df = sample_per_label(html_df, "page_id", max_pages)
    repartitioned_df = sample_df.repartition(
        get_shuffle_partitions(pages.sparkSession), "rank"
    ).select("html")
    counts_df = map_batches(
        repartitioned_df, _count_labelled_tokens, "kind string, main boolean, n long"
    )
    sums = [
        F.sum(when(col("main") == is_main, col("n")).otherwise(0))
        for is_main in (True, False)
    ]
    totals = counts_df.groupBy("kind").agg(*sums).collect()
    return TokenWeights(
        {kind: (main_count, other_count) for kind, main_count, other_count in totals}
    )


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Add a ``text`` column with the main content of ``html``, without markup or boilerplate.

    Character references are decoded, and blocks are joined in document order with single spaces.
    Null, empty and boilerplate-only pages give an empty string. Malformed markup is parsed on a
    best-effort basis, and long pages are not truncated. If regions tie, the first is used. There is
    one output row per input row, including duplicates, and empty input gives empty output.
    """
    return with_text_columns(pages, "html", weights.extract, "text string")
