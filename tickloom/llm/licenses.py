"""License text detection by n-gram matching and diagonal voting.

Every word k-gram of every document is hashed and joined to the template k-grams. Each match votes for its *diagonal*
(document position minus template position), so an exact copy puts all its votes on one diagonal. Insertions and
deletions shift later matches to a nearby diagonal, so nearby diagonals are merged into bands. Each band is then
verified: its words, compared as strings, must align in order with enough of the template.

Texts are read once, and only matches are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    isnotnull,
    lag,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tickloom.functions.columns import let_bind, evaluate_once
from tickloom.llm.license_templates import TEMPLATES, LicenseTemplate
from tickloom.llm.tables import (
    broadcast_or_salted_join,
    select_id_and_text,
    lower_ascii,
)
from tickloom.plans.scratch import materialize

# When merging diagonals, allow a gap of one word per this many template words.
_WORDS_PER_DRIFT = 5


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(
        lower_ascii(text_col), lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), 0
    )


def _sliding_windows(k: int) -> Column:
    """Build a struct of ``k`` consecutive words at each position of ``words``, padded with nulls past the end."""
    return arrays_zip(
        *(
            F.slice("words", offset + 1, size("words")).alias(f"w{offset}")
            for offset in range(k)
        )
    )


def _window_prefix_columns(length: int) -> list[str]:
    return [f"window.w{offset}" for offset in range(length)]


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], k: int
) -> DataFrame:
    """Return the k-grams of all templates. A template with fewer than ``k`` words yields one shorter n-gram."""
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    templates_df = spark.createDataFrame(
        rows, "template int, label string, text string"
    ).coalesce(1)
    tokenized = templates_df.select(
        "template", "label", _tokenize("text").alias("words")
    ).withColumn("length", size("words"))
    positions = explode(sequence(lit(0), greatest(col("length") - k, lit(0))))
    ngrams = tokenized.filter("length > 0").withColumn("template_place", positions)
    ngrams = ngrams.withColumn("words", F.slice("words", col("template_place") + 1, k))
    return ngrams.withColumn("gram", xxhash64(size("words"), "words"))


def _match_ngrams(docs: DataFrame, template_ngrams: DataFrame, k: int) -> DataFrame:
    """Join document n-grams to template n-grams. Each document's first position is kept even if it has no match."""
    lengths = [
        row[0] for row in template_ngrams.select(size("words")).distinct().collect()
    ] or [k]
    indexed_docs = select_id_and_text(docs, monotonically_increasing_id().alias("row"))
    doc_windows = indexed_docs.select(
        "row", "doc_id", _tokenize("text").alias("words")
    ).select(
        "row",
        "doc_id",
        size("words").cast("long").alias("n_words"),
        posexplode_outer(_sliding_windows(k)).alias("place", "window"),
    )
    hashes = explode(
        array(
            *(
                xxhash64(lit(length), *_window_prefix_columns(length))
                for length in lengths
            )
        )
    )
    joined = broadcast_or_salted_join(
        doc_windows.withColumn("gram", hashes),
        template_ngrams,
        "gram",
        "doc_id",
        "left",
    )
    words_match = F.slice(
        array(*_window_prefix_columns(k)), 1, array_size("words")
    ) == col("words")
    return joined.filter(isnotnull("template") | (zeroifnull("place") == 0)).select(
        "row",
        "doc_id",
        "n_words",
        when(words_match, struct("template", "label", "length")).alias("template"),
        (col("place") - col("template_place")).cast("long").alias("diagonal"),
        sequence(
            "template_place", col("template_place") + array_size("words") - 1
        ).alias("covered"),
    )


def _longest_increasing_subsequence(pairs: Column) -> Column:
    """Return the length of the longest subsequence that increases in both document and template position.

    Uses patience sorting. ``pairs`` must already be sorted.
    """

    def update_tails(tails: Column, pair: Column) -> Column:
        def replace_next(prefix: Column) -> Column:
            return concat(
                prefix,
                array(-pair.behind),
                F.slice(tails, size(prefix) + 2, size(tails)),
            )

        return let_bind(F.filter(tails, lambda tail: tail < -pair.behind), replace_next)

    return size(aggregate(pairs, array().cast("array<int>"), update_tails))


def _find_match_spans(
    matches: DataFrame, exact_below: int, min_score: float
) -> DataFrame:
    """Count votes, merge nearby diagonals and return the verified ``spans`` of each ``row`` that has any."""
    length = col("template.length")
    by_diagonal = matches.filter(isnotnull("template")).groupBy(
        "row", "template", "diagonal"
    )
    diagonals = by_diagonal.agg(
        count("*").alias("votes"), flatten(collect_list("covered")).alias("covered")
    )

    window = Window.partitionBy("row", "template").orderBy("diagonal")
    max_gap = when(length >= exact_below, length / _WORDS_PER_DRIFT).otherwise(0)
    banded = diagonals.withColumn(
        "apart", col("diagonal") - lag("diagonal").over(window) > max_gap
    )
    banded = banded.withColumn("band", count_if("apart").over(window))
    pairs = transform(
        array_distinct("covered"),
        lambda pos: struct(
            (pos + col("diagonal")).alias("word"), (-pos).alias("behind")
        ),
    )
    bands = banded.groupBy("row", "template", "band").agg(
        F.sum("votes").alias("votes"),
        sort_array(flatten(collect_list(pairs))).alias("pairs"),
    )

    scored = bands.withColumn(
        "score", evaluate_once(_longest_increasing_subsequence(col("pairs")) / length)
    )
    verified = scored.filter(
        col("score") >= when(length >= exact_below, min_score).otherwise(1.0)
    )
    span_bounds = array_min("pairs.word").alias("first_word"), array_max(
        "pairs.word"
    ).alias("last_word")
    span = struct(*span_bounds, "template.template", "template.label", "votes", "score")
    return verified.groupBy("row").agg(sort_array(collect_list(span)).alias("spans"))


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    k: int = 3,
    exact_below: int = 10,
    min_score: float = 0.7,
) -> DataFrame:
    """Find all spans in each document that match a license template.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A null or empty text has no
    words, and long texts are not truncated. Rows are processed independently, so null IDs and duplicate rows are
    allowed. Empty input gives empty output, and other columns are ignored.

    Args:
        k: The number of words per n-gram.
        exact_below: Templates with fewer words than this require an exact, contiguous match.
        min_score: For longer templates, the minimum fraction of words that must match in order.

    Returns:
        One row per input row, with ``doc_id``, ``n_words`` and ``spans`` sorted by position. Each span has
        ``first_word`` and ``last_word`` (zero-based), the ``template`` index, ``label``, ``votes`` and ``score``.
    """
    if k < 1:
        raise ValueError(f"a gram needs at least one word, got {k}")
    matches = materialize(
        _match_ngrams(
            docs,
            materialize(_build_template_ngrams(docs.sparkSession, templates, k)),
            k,
        )
    )
    all_docs = matches.select("row", "doc_id", "n_words").distinct()
    with_spans = all_docs.join(
        _find_match_spans(matches, exact_below, min_score), "row", "left"
    )
    return with_spans.select(
        "doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )
