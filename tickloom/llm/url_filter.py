"""Rule-based URL filtering, with a word-based classifier for URLs that match no rule.

Names in URLs are often concatenated words. The Viterbi algorithm segments each distinct name into its most probable
words under a unigram model. Multinomial naive Bayes then scores a URL's host and path words. It is trained on the URLs
that match a rule or contain a seed word, which generalizes curated lists to unlisted sites.

The rules, lexicon and classifier are all joined as tables, so none of them has to fit on one machine.
"""

from collections.abc import Collection
from math import inf, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    exp,
    explode,
    explode_outer,
    isnotnull,
    least,
    length,
    lit,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring,
    substring_index,
    udf,
    when,
    zeroifnull,
)

from tickloom.llm.tables import broadcast_or_salted_join, lower_ascii
from tickloom.plans.scratch import materialize, materialize_with_cleanup

MAX_WORD_LENGTH = 24

# 63 is the maximum length of a DNS label. A longer run of letters is split into several names.
_NAME_PATTERN = r"\p{L}{1,63}"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1|\z)[^>]*+>?|<[^<>]*+>|&#?\w++;"
# Per-letter penalty for an out-of-vocabulary substring.
_UNKNOWN_LETTER_LOG_PROB = log(0.1)


def build_page_lexicon(pages: DataFrame) -> DataFrame:
    """Return each lowercased ``word`` in the visible text of the pages' ``html``, with its ``count``."""
    words = regexp_extract_all(
        regexp_replace("html", _MARKUP_PATTERN, " "), lit(r"\p{L}+"), 0
    )
    return (
        pages.select(explode_outer(words).alias("word"))
        .groupBy(lower("word").alias("word"))
        .count()
        .dropna()
    )


def find_best_segmentation(
    name: str, log_probs: dict[str, float], oov_log_prob: float
) -> list[str]:
    """Return the most probable segmentation of ``name`` into words. Ties go to the longer last word."""
    scores = [0.0] + [-inf] * len(name)
    backpointers = [0] * (len(name) + 1)
    for end in range(1, len(name) + 1):
        for start in range(end):
            score = scores[start] + log_probs.get(
                name[start:end], oov_log_prob + _UNKNOWN_LETTER_LOG_PROB * (end - start)
            )
            if score > scores[end]:
                scores[end], backpointers[end] = score, start
    words, end = [], len(name)
    while end:
        words.append(name[backpointers[end] : end])
        end = backpointers[end]
    return words[::-1]


def segment_names(names: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Segment each distinct ``name`` into ``words``, using the frequencies in ``lexicon`` (``word``, ``count``)."""
    names = materialize(names.select("name").distinct())
    lexicon = materialize(
        lexicon.filter(isnotnull("word") & (col("count") > 0)).select("word", "count")
    )
    total = lexicon.agg(F.sum("count")).first()[0] or 1
    starts = names.withColumn("start", explode(sequence(lit(1), length("name"))))
    lengths = sequence(
        lit(1), least(length("name") - col("start") + 1, lit(MAX_WORD_LENGTH))
    )
    substrings = starts.withColumn("length", explode(lengths))
    substrings = substrings.select(
        "name", substring("name", col("start"), col("length")).alias("word")
    )
    matched_words = lexicon.join(substrings.select("word").distinct(), "word").groupBy(
        "word"
    )
    word_log_probs = materialize(
        matched_words.agg(F.log(F.sum("count") / total).alias("chance"))
    )
    candidates = broadcast_or_salted_join(
        substrings, word_log_probs, "word", "name"
    ).groupBy("name")
    candidates = candidates.agg(
        map_from_entries(collect_set(struct("word", "chance"))).alias("options")
    )
    segment_udf = udf(
        lambda name, log_probs: find_best_segmentation(
            name, log_probs or {}, -log(total + 1)
        ),
        "array<string>",
        useArrow=True,
    )
    return names.join(candidates, "name", "left").select(
        "name", segment_udf("name", "options").alias("words")
    )


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each URL's longest matching ``rule``, and that rule's verdict as ``ruling``."""
    rules = rules.select(
        lower_ascii(col("host")).alias("suffix"), col("path").alias("prefix"), "verdict"
    )
    rules = materialize(rules.dropna())
    max_depth = rules.agg(F.max(size(split("suffix", r"\.")))).first()[0] or 1
    parsed = urls.select("row", "path", split("host", r"\.").alias("labels"))
    depths = parsed.withColumn(
        "depth", explode(sequence(lit(1), least(size("labels"), lit(max_depth))))
    )
    suffix = array_join(F.slice("labels", -col("depth"), col("depth")), ".")
    matches = broadcast_or_salted_join(
        depths.select("row", "path", suffix.alias("suffix")), rules, "suffix", "row"
    )
    rule = concat("suffix", "prefix").alias("rule")
    priority = struct(
        length(rule), length("suffix"), col("verdict").alias("ruling"), rule
    )
    best_matches = (
        matches.filter(startswith("path", "prefix"))
        .groupBy("row")
        .agg(F.max(priority).alias("best"))
    )
    return urls.join(
        best_matches.select("row", "best.rule", "best.ruling"), "row", "left"
    )


def _tokenize_urls(urls: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per word of each URL. Each ``token`` is prefixed to distinguish host words from path words."""
    parts = urls.unpivot(["row", "example"], ["host", "path"], "part", "text")
    exploded = posexplode(
        regexp_extract_all(lower("text"), lit(_NAME_PATTERN), 0)
    ).alias("name_place", "name")
    names = parts.select("row", "example", "part", exploded)
    words = broadcast_or_salted_join(
        names, materialize(segment_names(names, lexicon)), "name", "row"
    )
    words = words.select("*", posexplode("words").alias("word_place", "word"))
    position = struct("part", "name_place", "word_place")
    return words.select(
        "row",
        "example",
        position.alias("place"),
        concat_ws(":", "part", "word").alias("token"),
    )


def _label_examples(
    urls: DataFrame, tokens: DataFrame, seeds: Collection[str]
) -> tuple[DataFrame, DataFrame]:
    """Set each URL's training label (``example``): block if it has a seed word, else its rule's verdict, else allow."""
    seed_hits = tokens.filter(substring_index("token", ":", -1).isin(*seeds)).select(
        "row", lit("block").alias("seed")
    )
    seed_hits, label = materialize(seed_hits.distinct()), coalesce(
        "seed", "example", lit("allow")
    )
    urls, tokens = (
        df.join(seed_hits, "row", "left").withColumn("example", label)
        for df in (urls, tokens)
    )
    return urls, tokens


def _score_naive_bayes(urls: DataFrame, tokens: DataFrame) -> DataFrame:
    """Fit naive Bayes with add-one smoothing on the labelled URLs, and add every URL's ``tokens`` and ``log_odds``."""
    count_exprs = [
        count_if(col("example") == verdict).alias(verdict)
        for verdict in ("block", "allow")
    ]
    counts = materialize(
        tokens.filter(isnotnull("example")).groupBy("token").agg(*count_exprs)
    )
    block_total, allow_total = (
        n or 1
        for n in counts.agg(F.sum(col("block") + 1), F.sum(col("allow") + 1)).first()
    )
    log_ratio = F.log((col("block") + 1) / block_total) - F.log(
        (col("allow") + 1) / allow_total
    )
    weighted = broadcast_or_salted_join(
        tokens,
        counts.select("token", log_ratio.alias("evidence")),
        "token",
        "row",
        "left",
    )
    sorted_tokens = sort_array(collect_list(struct("place", "token", "evidence")))
    tokens_by_url = weighted.groupBy("row").agg(sorted_tokens.alias("all"))
    class_counts = urls.agg(*count_exprs).first()
    prior = lit(log((class_counts.block + 1) / (class_counts.allow + 1)))
    log_odds = aggregate("all.evidence", prior, lambda acc, x: acc + zeroifnull(x))
    scored = tokens_by_url.select(
        "row", col("all.token").alias("tokens"), log_odds.alias("log_odds")
    )
    output_columns = {
        "tokens": coalesce("tokens", array()),
        "log_odds": coalesce("log_odds", prior),
    }
    if not (class_counts.block and class_counts.allow):
        output_columns["log_odds"] = lit(0.0)
    return urls.join(scored, "row", "left").withColumns(output_columns)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    lexicon: DataFrame,
    *,
    seeds: Collection[str] = (),
    block_above: float = 0.9
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``) as ``allow`` or ``block``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased, and the path from there
    to the next ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Each row is classified separately,
    so null ids and duplicate rows are allowed. Empty input returns no rows, and extra columns are ignored.

    Args:
        rules: ``host``, ``path`` and ``verdict`` (``allow`` or ``block``); rules with a null are ignored. A rule
            matches its host and all subdomains if its path is a prefix of the URL's path. The longest match wins, with
            ties going to the longer host, then to ``block``.
        lexicon: ``word`` and ``count``, for example from :func:`build_page_lexicon`.
        seeds: Lowercase words that indicate unwanted sites. If any are given, URLs containing one are labelled
            ``block`` for training, and other URLs that match no rule are labelled ``allow``. A matching rule still
            determines the final verdict.
        block_above: A URL that matches no rule is blocked if its block probability exceeds this threshold. The
            probability is 0.5 unless there are training examples of both classes.

    Returns:
        For each row: ``page_id``, ``host``, ``path``, ``rule`` (host and path; null if none matches), ``verdict``,
        ``block_probability`` and ``tokens``.
    """

    def score_urls() -> DataFrame:
        host, path = (
            regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
            for group in (1, 2)
        )
        row_id = monotonically_increasing_id().alias("row")
        urls = materialize(
            pages.select(
                row_id, "page_id", lower_ascii(host).alias("host"), path.alias("path")
            )
        )
        urls = materialize(_with_matching_rule(urls, rules)).withColumn(
            "example", col("ruling")
        )
        if not seeds:
            return _score_naive_bayes(urls, materialize(_tokenize_urls(urls, lexicon)))
        seed_lexicon = pages.sparkSession.range(1).select(
            explode(lit(list(seeds))), lit(1)
        )
        tokens = materialize(
            _tokenize_urls(urls, lexicon.select("word", "count").union(seed_lexicon))
        )
        return _score_naive_bayes(*_label_examples(urls, tokens, seeds))

    probability = 1 / (1 + exp(-col("log_odds")))
    verdict = coalesce(
        "ruling", when(probability > block_above, "block").otherwise("allow")
    )
    return materialize_with_cleanup(pages.sparkSession, score_urls).select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        probability.alias("block_probability"),
        "tokens",
    )
