"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Texts are normalized to templates in which those words become typed placeholders (slots). Token
n-gram windows of the templates are hash-joined with the benchmark's windows. Hits with the same
alignment must then fill the slots consistently: where the item repeats a value, the text must
also repeat its value. A window that is mostly slots would match too many texts, so it is joined
on its original words instead.

The implementation uses only built-in DataFrame functions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_sort,
    array_union,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zip_with,
)

from playmart.functions.names import unique_column_name
from playmart.operators.joins import lookup_join, union_all
from playmart.session import Scratch

# Scripts written without spaces between words: Thai and Lao, Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\x{20000}-\x{3FFFF}"
# Number of letters in these scripts that carry about as much information as one word.
LETTERS_PER_WORD = 3
# A token is a word, one letter of an unspaced script, a number with separators, or a unit symbol.
TOKEN_PATTERN = (
    rf"[a-z[\p{{L}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]]]++"
    r"|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥°\p{L}\p{M}]"
)
# English words that are masked as numbers.
NUMBER_WORDS = (
    """zero one two three four five six seven eight nine ten eleven twelve thirteen
    fourteen fifteen sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy
    eighty ninety hundred thousand million billion dozen""".split()
)
# Units of currency, length, weight, volume, time, etc. UNIT_WORDS also match with a plural "s".
UNIT_SYMBOLS = (
    """$ € £ ¥ usd eur gbp yen mm cm km ft inch inches foot feet mg kg lb lbs oz ml mph
    % percent ° celsius fahrenheit""".split()
)
UNIT_WORDS = (
    """dollar cent euro pound millimeter centimeter meter metre kilometer kilometre yard
    mile gram kilogram ounce ton liter litre gallon cup second minute hour day week month year
    degree""".split()
)
# Broadcast threshold in benchmark windows (about 200 bytes each). Larger benchmarks are shuffled.
BROADCAST_WINDOWS = 250_000

_NUMBER = "<number>"
_UNIT = "<unit>"
_NAME = "<name>"
_UNITS = [*UNIT_SYMBOLS, *UNIT_WORDS, *(f"{word}s" for word in UNIT_WORDS)]


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds that decide whether a text contains a benchmark item.

    Matching windows of ``window`` tokens must cover ``min_tokens`` of the item's tokens, or the
    fraction ``min_share`` of them, whichever is smaller. An item shorter than a window forms a
    single window, and an item with fewer than ``min_embedded`` tokens, such as "Yes", must match
    the whole text. A window with fewer than ``min_literals`` non-placeholder tokens only matches
    verbatim. Where the item repeats a slot value, the text must also repeat its value in at least
    the fraction ``min_consistency`` of cases.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.7
    min_literals: int = 4
    min_consistency: float = 0.5
    min_embedded: int = 3


def _mask_numbers_and_units(word: Column) -> Column:
    starts_with_digit = (word >= "0") & (word < ":")
    return (
        when(starts_with_digit | word.isin(NUMBER_WORDS), _NUMBER)
        .when(word.isin(_UNITS), _UNIT)
        .otherwise(word)
    )


def _is_placeholder(token: Column) -> Column:
    return token.startswith("<")


def _build_templates(
    rows: DataFrame, key: Column, include_verbatim: bool = False
) -> DataFrame:
    """Return two rows per text, each with its ``key``, lowercase ``words`` and a ``template``.

    Any capitalised word may be a name, so one template masks them all. The other keeps them, so
    it still matches a copy with different capitalisation or sentence breaks. With
    ``include_verbatim``, the unmasked words are a third template and templates are deduplicated.
    """
    tokens = regexp_extract_all(coalesce("text", lit("")), lit(TOKEN_PATTERN), 0)

    def mask_name(token: Column, normalized: Column) -> Column:
        is_not_name = (
            (token == normalized)
            | _is_placeholder(normalized)
            | (token == upper(token))
        )
        return when(is_not_name, normalized).otherwise(_NAME)

    masked_templates = array("plain", zip_with("tokens", "plain", mask_name))
    templates = (
        array_union(masked_templates, array("words"))
        if include_verbatim
        else masked_templates
    )
    return (
        rows.select(key.alias("key"), tokens.alias("tokens"))
        .withColumn("words", transform("tokens", lambda token: lower(token)))
        .withColumn("plain", transform("words", _mask_numbers_and_units))
        .select("key", "words", explode(templates).alias("template"))
    )


def _build_ngram_windows(
    templates_df: DataFrame, sizes: Sequence[int], config: MatchConfig
) -> DataFrame:
    """Explode templates into n-grams of the given ``sizes``.

    Each row has the ``start`` offset, the ``window`` hash and the words from there on, ``values``.
    """
    length, start = F.size("template"), col("start")

    def hash_window(size: int) -> Column:
        fits = start + size <= length
        if size < config.min_embedded:
            fits &= length == size
        return when(fits, xxhash64(*(col("template")[start + i] for i in range(size))))

    starts = when(length >= min(sizes), sequence(lit(0), length - min(sizes)))
    return (
        templates_df.withColumn("start", explode(starts))
        .withColumn("window", explode_outer(array(*map(hash_window, sizes))))
        .withColumn("values", F.slice("words", start + 1, max(sizes)))
    )


def _build_benchmark_windows(
    items_df: DataFrame, size: int, config: MatchConfig
) -> DataFrame:
    """Return the distinct windows of the benchmark items whose window size is ``size``.

    A window with too few literals is marked ``verbatim``: it is hashed on its words, with no slots.
    """
    tokens = F.slice("template", col("start") + 1, size)
    is_verbatim = col("verbatim")
    num_literals = F.size(F.filter(tokens, lambda token: ~_is_placeholder(token)))
    words_hash = xxhash64(*(col("values")[i] for i in range(size)))
    slots = transform(tokens, lambda token: _is_placeholder(token) & ~is_verbatim)
    return (
        _build_ngram_windows(items_df.filter(col("size") == size), [size], config)
        .withColumn("verbatim", num_literals < config.min_literals)
        # Drop verbatim windows with masked names: the other template covers the same offset.
        .filter(~(is_verbatim & array_contains(tokens, _NAME)))
        .select(
            when(is_verbatim, words_hash).otherwise(col("window")).alias("window"),
            "verbatim",
            col("key").alias("item_id"),
            "needed",
            col("start").alias("item_start"),
            col("values").alias("item_values"),
            slots.alias("slots"),
        )
        .distinct()
    )


def _prepare_benchmark_items(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the item templates with their window ``size`` and the tokens ``needed`` to match."""
    length = F.size("words")
    num_unspaced = F.size(
        F.filter("words", lambda word: word.rlike(f"[{UNSPACED_SCRIPT_RANGES}]"))
    )
    tokens_per_word = 1 + (LETTERS_PER_WORD - 1) * try_divide(num_unspaced, length)
    return _build_templates(benchmark, col("item_id")).withColumns(
        {
            "size": least(length, lit(config.window)),
            "needed": least(
                config.min_tokens * tokens_per_word, config.min_share * length
            ),
        }
    )


def _find_window_hits(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, scratch: Scratch
) -> DataFrame:
    """Join document windows to benchmark windows, for all sizes in one pass over the documents."""
    items_df = scratch.store(_prepare_benchmark_items(benchmark, config))
    size_rows = items_df.filter(col("size") > 0).select("size").distinct().collect()
    sizes = sorted(row.size for row in size_rows) or [config.window]
    item_windows_df = scratch.store(
        union_all([_build_benchmark_windows(items_df, size, config) for size in sizes])
    )
    num_windows, num_verbatim = item_windows_df.agg(
        count("*"), count_if("verbatim")
    ).first()
    return (
        _build_ngram_windows(
            _build_templates(docs, xxhash64("text"), num_verbatim > 0), sizes, config
        )
        .drop("template", "words")
        .join(
            (
                broadcast(item_windows_df)
                if num_windows <= BROADCAST_WINDOWS
                else item_windows_df
            ),
            "window",
        )
        .withColumn("values", F.slice("values", 1, F.size("item_values")))
    )


def _aggregate_matches(hits_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Count the matched tokens and changed slots for each text ``key`` and item it contains."""
    group_cols = ["key", "item_id", "needed"]
    tokens_df = hits_df.select(
        *group_cols,
        "item_start",
        (col("start") - col("item_start")).alias("shift"),
        posexplode(arrays_zip("item_values", "values", "slots")).alias(
            "place", "token"
        ),
    )
    position = col("item_start") + col("place")
    is_slot = col("token.slots")
    substitution = struct(
        col("token.item_values").alias("old"), col("token.values").alias("new")
    )
    alignments_df = tokens_df.groupBy(*group_cols, "shift").agg(
        collect_set(position).alias("places"),
        F.size(collect_set(when(is_slot, position))).alias("slots"),
        collect_set(when(is_slot, substitution)).alias("fills"),
    )
    item_repeats = col("slots") - F.size(array_distinct(col("fills.old")))
    shared_repeats = col("slots") - F.size("fills")
    num_changed = F.size(F.filter("fills", lambda pair: pair.old != pair.new))
    num_covered = F.size(array_distinct(flatten(collect_set(array_sort("places")))))
    return (
        alignments_df.filter(shared_repeats >= config.min_consistency * item_repeats)
        .groupBy(*group_cols)
        .agg(
            num_covered.alias("matched_tokens"),
            F.max(num_changed).alias("changed_slots"),
        )
        .filter(col("matched_tokens") >= col("needed"))
    )


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return one row per distinct contaminated text, keyed by the text hash ``_text``."""
    best_match = F.min(
        struct((-col("matched_tokens")).alias("order"), "item_id", "changed_slots")
    )
    with Scratch(docs.sparkSession) as scratch:
        contaminated_df = (
            _aggregate_matches(
                _find_window_hits(docs, benchmark, config, scratch), config
            )
            .groupBy(col("key").alias("_text"))
            .agg(
                count("*").alias("n_items"),
                F.max("matched_tokens").cast("long").alias("matched_tokens"),
                best_match["changed_slots"].cast("long").alias("changed_slots"),
                best_match["item_id"].alias("item_id"),
            )
        )
        return scratch.keep(scratch.store(contaminated_df))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Flag each row of ``docs`` whose ``text`` contains an item from ``benchmark``.

    Returns ``doc_id``, ``contaminated`` and ``n_items``, plus ``matched_tokens``, ``changed_slots``
    and ``item_id`` for the item with the most matched tokens (ties go to the smallest id).
    Matching ignores case, whitespace and punctuation. Null or empty documents and items never
    match, and an empty benchmark flags nothing. There is one output row per input row, including
    duplicates and rows with a null id. Each text is tokenized once, without truncation, and its
    windows are streamed through the join.
    """
    keyed_df = docs.select("doc_id", xxhash64("text").alias("_text"))
    joined_df = lookup_join(
        keyed_df, _find_contaminated_texts(docs, benchmark, config), ["_text"], "left"
    )
    count_cols = ("n_items", "matched_tokens", "changed_slots")
    return joined_df.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        *(coalesce(name, lit(0)).alias(name) for name in count_cols),
        "item_id",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_contamination`` does not flag, unchanged."""
    join_key = unique_column_name("_text", docs)
    contaminated_df = _find_contaminated_texts(docs, benchmark, config).select(
        col("_text").alias(join_key)
    )
    return (
        docs.withColumn(join_key, xxhash64("text"))
        .join(contaminated_df, join_key, "left_anti")
        .drop(join_key)
    )
