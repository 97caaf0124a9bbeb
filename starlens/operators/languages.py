"""In which languages a business's guests write.

A text's language is the one whose sample texts use its letters and its runs of three
characters most.  Case, accents and the form in which accents are stored don't matter.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.joins import broadcast_if_bounded
from starlens.session import shared_dir

_SIZES = (1, 3)
_HANGUL = range(0xAC00, 0xD7A4)
_SURROGATES = range(0xD800, 0xE000)


def _accented() -> tuple[str, str]:
    """Every letter that Unicode composes of a base and marks, and the base of each."""
    letters, bases = [], []
    for code in range(0xC0, 0x10000):
        if code in _HANGUL or code in _SURROGATES:
            continue
        base = unicodedata.normalize("NFD", chr(code))[0]
        if base != chr(code):
            letters.append(chr(code))
            bases.append(base)
    return "".join(letters), "".join(bases)


def plain_letters(text: Column | str) -> Column:
    """Lower-case letters without accents; one space stands for all else, also at both ends."""
    bare = F.translate(F.regexp_replace(F.lower(text), r"\p{M}+", ""), *_accented())
    return F.regexp_replace(F.concat(F.lit(" "), bare, F.lit(" ")), r"[^\p{L}]+", " ")


def _grams(texts: DataFrame, *keep: str) -> DataFrame:
    """``keep..., size, gram``: every letter and every three neighbouring characters of ``text``."""
    plain = texts.select(*keep, plain_letters("text").alias("_t")).filter(F.length("_t") > 2)

    def runs(size: int) -> Column:
        starts = F.sequence(F.lit(1), F.length("_t") - (size - 1))
        return F.transform(starts, lambda i: F.struct(F.lit(size).alias("size"), F.substring(F.col("_t"), i, F.lit(size)).alias("gram")))

    return plain.select(*keep, F.inline(F.concat(*map(runs, _SIZES)))).filter("gram != ' '")


def _weights(samples: DataFrame) -> tuple[list[str], DataFrame]:
    """The languages of the samples, and ``gram, weights``: the log probability of a gram in each."""
    shared_dir(samples.sparkSession)
    counts = _grams(samples.dropna(subset=["language"]), "language").groupBy("language", "size", "gram").count().checkpoint()
    totals = {(r.language, r.size): r.n for r in counts.groupBy("language", "size").agg(F.sum("count").alias("n")).collect()}
    distinct = {r.size: r.n for r in counts.groupBy("size").agg(F.count_distinct("gram").alias("n")).collect()}
    languages = sorted({language for language, _ in totals})

    def weight(language: str) -> Column:
        seen = F.coalesce(F.sum(F.when(F.col("language") == language, F.col("count"))), F.lit(0)) + 0.5
        total = F.lit(None)
        for size, n in distinct.items():
            total = F.when(F.col("size") == size, F.lit(totals.get((language, size), 0) + 0.5 * n)).otherwise(total)
        return F.log(seen / total)

    weights = F.array(*map(weight, languages)) if languages else F.array().cast("array<double>")
    return languages, counts.groupBy("size", "gram").agg(weights.alias("weights")).drop("size")


def text_languages(texts: DataFrame, samples: DataFrame, key: str) -> DataFrame:
    """``key, language`` of each of ``texts``, which has a unique ``key`` and ``text``.

    The language is null for a text that is null or has no letter.  Texts in
    letters that no sample has get the first language by name.
    """
    languages, weights = _weights(samples)
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    sums = [F.sum(F.col("weights")[i]) for i in range(len(languages))]
    scores = _grams(texts, key).join(broadcast_if_bounded(weights), "gram").groupBy(key)
    named = F.array(*(F.struct((-s).alias("s"), F.lit(name).alias("language")) for s, name in zip(sums, languages)))
    best = scores.agg(F.array_min(named)["language"].alias("language"))
    first = F.lit(languages[0] if languages else None)
    return texts.select(key, letters.alias("_letters")).join(best, key, "left").select(
        key, F.when(F.col("_letters"), F.coalesce("language", first)).alias("language")
    )


def language_mix(guest_reviews: DataFrame, samples: DataFrame) -> DataFrame:
    """Share of each language among the guest reviews of each business.

    Copies of a review count once.  Returns ``business_id, language, n_reviews,
    n_total, share``; texts without letters count under a null language.
    """
    shared_dir(guest_reviews.sparkSession)
    reviews = guest_reviews.filter("business_id is not null").dropDuplicates(["guest_review_id"]).checkpoint()
    found = text_languages(reviews, samples, "guest_review_id")
    counts = reviews.select("guest_review_id", "business_id").join(found, "guest_review_id").groupBy("business_id", "language")
    # A business has one row per language here, however many reviews it has.
    total = F.sum("n_reviews").over(Window.partitionBy("business_id"))
    mix = counts.agg(F.count(F.lit(1)).alias("n_reviews")).withColumn("n_total", total)
    return mix.withColumn("share", F.col("n_reviews") / F.col("n_total"))
