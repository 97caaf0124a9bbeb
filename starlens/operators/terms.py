"""Tokens and word frequencies of review text.

Tokens are the pieces of the white-space-normalised text between single
spaces, kept as they are: case and punctuation stay, so 'Great', 'great!' and
'great' are three different tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.columns import is_all_digits
from starlens.operators.joins import broadcast_if_bounded
from starlens.session import shared_dir


def tokenize(
    df: DataFrame, text: str = "clean_text_norm", keep: tuple[str, ...] = ("review_id", "rating_group")
) -> DataFrame:
    """One row per token occurrence: ``keep..., token``.

    An empty text gives one empty token; null text gives none.  Tokenising is
    a map-side ``Generate``: it runs in the partitions of its input.
    """
    return df.select(*keep, F.explode(F.split(F.col(text), " ")).alias("token"))


def filter_tokens(tokens: DataFrame, min_length: int = 3, token: str = "token") -> DataFrame:
    """Keep tokens of at least ``min_length`` code points that are not all ASCII digits."""
    t = F.col(token)
    return tokens.filter((F.length(t) >= min_length) & ~is_all_digits(t))


def stop_words(lexicons: DataFrame, name: str = "stop") -> DataFrame:
    """The distinct words of one list of a lexicon table, as a one-column ``word`` frame."""
    return lexicons.filter((F.col("lexicon") == name) & F.col("word").isNotNull()).select("word").distinct()


def remove_stopwords(tokens: DataFrame, lexicons: DataFrame, token: str = "token", name: str = "stop") -> DataFrame:
    """Drop occurrences whose token equals, case-sensitively, a word of list ``name``.

    An anti join against the (size-checked, broadcast) word list.
    """
    words = broadcast_if_bounded(stop_words(lexicons, name))
    return tokens.join(words, F.col(token) == words["word"], "left_anti")


def content_tokens(
    df: DataFrame,
    lexicons: DataFrame,
    text: str = "clean_text_norm",
    keep: tuple[str, ...] = ("review_id", "rating_group"),
    min_length: int = 3,
) -> DataFrame:
    """Tokenise, drop short and numeric tokens, then drop stop words."""
    return remove_stopwords(filter_tokens(tokenize(df, text, keep), min_length), lexicons)


def term_frequencies(tokens: DataFrame, group: str = "rating_group") -> DataFrame:
    """Occurrences per ``group, token``: ``rating_group, token, count``."""
    return tokens.groupBy(group, "token").agg(F.count(F.lit(1)).alias("count"))


def _shared_reviews(polar: DataFrame, group: str) -> DataFrame:
    """The ``group, review_id`` that several rows have."""
    shared_dir(polar.sparkSession)
    shared = polar.groupBy(group, "review_id").count().filter("count > 1 and review_id is not null")
    return broadcast_if_bounded(shared.select(group, "review_id").checkpoint())


def _new_words(polar: DataFrame, text: str, *keep: str) -> DataFrame:
    """One row per token occurrence: ``keep..., token, first``, the last true once for each distinct token of a row."""
    words = polar.select(*keep, F.sort_array(F.split(text, " ")).alias("_words"))
    # Next to each word the one before in order: where they differ, the text has a new word.
    before = F.concat(F.array(F.lit(None).cast("string")), "_words")
    pairs = F.arrays_zip(F.col("_words").alias("token"), before.alias("_before"))
    tokens = words.select(*keep, F.inline(pairs).alias("token", "_before")).filter("token is not null")
    return filter_tokens(tokens.select(*keep, "token", (~F.col("token").eqNullSafe(F.col("_before"))).alias("first")))


def occurrences(polar: DataFrame, text: str = "clean_text_norm", group: str = "rating_group") -> DataFrame:
    """Occurrences per ``group, token``, and how many rows with a review id have the token.

    Returns ``rating_group, token, count, rows``, one row per word, however many
    reviews use it.
    """
    tokens = _new_words(polar, text, group, "review_id")
    own = F.col("first") & F.col("review_id").isNotNull()
    return tokens.groupBy(group, "token").agg(F.count(F.lit(1)).alias("count"), F.count_if(own).alias("rows"))


def repeats(polar: DataFrame, text: str = "clean_text_norm", group: str = "rating_group") -> DataFrame:
    """Per ``group, token``, the rows beyond the first that repeat it under the same review id.

    Returns ``rating_group, token, again``.  Only reviews that several rows share are split.
    """
    rows = polar.join(_shared_reviews(polar, group), [group, "review_id"], "left_semi")
    tokens = _new_words(rows, text, group, "review_id").filter("first")
    each = tokens.groupBy(group, "token", "review_id").agg((F.count(F.lit(1)) - 1).alias("again"))
    return each.groupBy(group, "token").agg(F.sum("again").alias("again"))


def term_frequencies_with_reviews(polar: DataFrame, lexicons: DataFrame, group: str = "rating_group") -> DataFrame:
    """Occurrences and distinct reviews per ``group, token``, over the tokens of :func:`content_tokens`.

    Returns ``rating_group, token, count, n_reviews``.  Where ``n_reviews`` isn't
    used, Spark leaves out the join that it takes.
    """
    found = occurrences(polar, group=group).join(repeats(polar, group=group), [group, "token"], "left")
    n_reviews = F.col("rows") - F.coalesce("again", F.lit(0))
    return remove_stopwords(found.select(group, "token", "count", n_reviews.alias("n_reviews")), lexicons)


def top_words(freqs: DataFrame, group_value: str, k: int = 30, group: str = "rating_group") -> DataFrame:
    """The ``k`` most frequent tokens of one group, ties by token ascending."""
    return (
        freqs.filter(F.col(group) == group_value)
        .select(group, "token", "count")
        .orderBy(F.col("count").desc(), F.col("token").asc())
        .limit(k)
    )


def top_words_per_group(freqs: DataFrame, k: int = 30, group: str = "rating_group") -> DataFrame:
    """The ``k`` most frequent tokens of every group: ``rating_group, rank, token, count``.

    ``row_number <= k`` plans as a partial ``WindowGroupLimit`` before the
    shuffle, so each partition sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(group).orderBy(F.col("count").desc(), F.col("token").asc())
    return (
        freqs.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(group, "rank", "token", "count")
        .orderBy(group, "rank")
    )


def frequent_terms(freqs: DataFrame, support: float = 0.01, group: str = "rating_group") -> DataFrame:
    """Tokens whose count is at least ``support`` of their group's occurrences.

    Returns ``rating_group, token, count_approx``.  The counts come from an
    exact partial-then-final aggregation, so they carry no error at all; the
    group totals are a second, tiny aggregation joined back by group.  The
    counts (one row per group and token) are checkpointed to the shared
    checkpoint folder first, so the text behind them is scanned and split
    once for both the totals and the filter.
    """
    shared_dir(freqs.sparkSession)
    freqs = freqs.checkpoint()
    totals = freqs.groupBy(group).agg(F.sum("count").alias("_total"))
    return (
        freqs.join(F.broadcast(totals), group)
        .filter(F.col("count") >= F.lit(support) * F.col("_total"))
        .select(group, "token", F.col("count").alias("count_approx"))
    )


def distinctive_words(freqs: DataFrame) -> DataFrame:
    """Words that set low-rated reviews apart from high-rated ones.

    Input is :func:`term_frequencies` output.  Returns ``token, low_count,
    high_count, log_ratio, z_score``: the logarithm of the ratio of the word's
    smoothed shares in both groups, and that in units of its standard error.
    Positive values mark words of low-rated reviews.
    """
    shared_dir(freqs.sparkSession)
    count = lambda group: F.coalesce(F.sum(F.when(F.col("rating_group") == group, F.col("count"))), F.lit(0))
    words = freqs.groupBy("token").agg(count("low").alias("low_count"), count("high").alias("high_count")).checkpoint()
    low, high, distinct = words.agg(F.sum("low_count"), F.sum("high_count"), F.count(F.lit(1))).first()
    share = lambda n, total: F.log((F.col(n) + 1) / F.lit(float((total or 0) + distinct)))
    words = words.withColumn("log_ratio", share("low_count", low) - share("high_count", high))
    error = F.sqrt(1 / (F.col("low_count") + 1) + 1 / (F.col("high_count") + 1))
    return words.withColumn("z_score", F.col("log_ratio") / error)


def phrases(polar: DataFrame, lexicons: DataFrame, text: str = "clean_text_norm", group: str = "rating_group") -> DataFrame:
    """Two-word phrases and how much more often they occur than their single words suggest.

    A phrase is two neighbouring tokens that :func:`content_tokens` would both
    keep; any other token between two words parts them.  Returns ``rating_group,
    first_word, second_word, count, expected, t_score``: the count if words
    followed each other at random, and the excess in units of its standard error.

    Stop words are looked up among distinct phrases, not in the running text.
    """
    shared_dir(polar.sparkSession)
    tokens = polar.select(group, F.split(F.col(text), " ").alias("_t")).filter(F.size("_t") > 1)
    rest = F.size("_t") - 1
    pairs = F.arrays_zip(F.slice("_t", F.lit(1), rest).alias("first_word"), F.slice("_t", F.lit(2), rest).alias("second_word"))
    found = tokens.select(group, F.inline(pairs).alias("first_word", "second_word"))
    for word in ("first_word", "second_word"):
        found = filter_tokens(found, token=word)
    found = found.groupBy(group, "first_word", "second_word").agg(F.count(F.lit(1)).alias("count"))
    for word in ("first_word", "second_word"):
        found = remove_stopwords(found, lexicons, token=word)
    found = found.checkpoint()
    with_totals = found
    for keys, total in (([group, "first_word"], "_first"), ([group, "second_word"], "_second"), ([group], "_all")):
        sums = found.groupBy(*keys).agg(F.sum("count").cast("double").alias(total))
        with_totals = with_totals.join(F.broadcast(sums) if keys == [group] else sums, keys)
    expected = F.col("_first") * F.col("_second") / F.col("_all")
    return with_totals.select(
        group, "first_word", "second_word", "count", expected.alias("expected"),
        ((F.col("count") - expected) / F.sqrt("count")).alias("t_score"),
    )
