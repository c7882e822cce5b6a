"""Distinguish texts in trained languages from texts in unknown languages with the same alphabet.

Languages with the same alphabet share many trigrams, and cosine similarity grows with text length,
so no single threshold separates a long unknown-language text from a short known-language one. Each
text is therefore compared with held-out texts of similar length in its predicted language.
"""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starloom.llm.language import UNDETERMINED, identify_language, learn_prototypes

# Noise floor: three standard deviations (3 * 0.022) of the cosine similarity of unrelated profiles.
NOISE_SCORE = 0.066
# A score must be closer to the median than to zero. A quantile would always reject some clean texts.
SHARE_OF_MEDIAN = 0.5

# Band n covers text lengths in [2 ** n, 2 ** (n + 1)).
_BANDS = 32
_MIN_BAND_TEXTS = 5
# Prefixes of held-out texts are also scored at these lengths, since short texts may be rare.
_PREFIX_LENGTHS = (24, 96, 384)


def with_distinct_words(docs: DataFrame) -> DataFrame:
    """Deduplicate the words in ``text`` so that a repeated phrase does not dominate the score."""
    words = F.array_distinct(F.split(F.lower("text"), r"\P{L}+"))
    return docs.withColumn("text", F.array_join(words, " "))


def learn_thresholds(labelled: DataFrame) -> dict[str, list[float]]:
    """Learn the minimum score for a text's distinct words, per language and length band.

    Half of the labelled texts are held out and scored against prototypes trained on the other half.
    Duplicate texts fall in the same split and count once. Languages missing from either split are
    omitted.
    """
    texts = labelled.select(F.col("lang").cast("string"), "text").dropna()
    is_held_out = F.xxhash64("text") % 2 == 0
    prefixes = F.array_distinct(
        F.array("text", *[F.left("text", F.lit(n)) for n in _PREFIX_LENGTHS])
    )
    validation_texts = texts.filter(is_held_out).select(
        "lang", F.explode(prefixes).alias("text")
    )
    validation_texts = with_distinct_words(validation_texts)
    bands = (
        identify_language(
            validation_texts, learn_prototypes(texts.filter(~is_held_out))
        )
        .filter("lang_pred = lang")
        .select("lang", _length_band().alias("band"), "score", F.xxhash64("text"))
        .distinct()
        # Rounding limits the number of distinct values that the exact median has to buffer.
        .groupBy("lang", "band")
        .agg(F.count("*").alias("texts"), F.median(F.round("score", 3)).alias("median"))
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("band", "texts", "median"))))
    )
    return {
        lang: _fill_missing_bands(band_stats) for lang, band_stats in bands.collect()
    }


def is_known_language(thresholds: dict[str, list[float]]) -> Column:
    """Check whether an ``identify_language`` score reaches the noise floor and its threshold."""
    score = F.col("score")
    above_noise = (F.col("lang_pred") != UNDETERMINED) & (score >= NOISE_SCORE)
    if not thresholds:
        return above_noise
    threshold_map = F.create_map(
        *[F.lit(part) for entry in thresholds.items() for part in entry]
    )
    band_thresholds = F.try_element_at(threshold_map, F.col("lang_pred"))
    # Most texts pass the threshold of every band, so short-circuit before computing their length.
    meets_threshold = (score >= F.array_max(band_thresholds)) | (
        score >= F.get(band_thresholds, _length_band())
    )
    return above_noise & F.coalesce(meets_threshold, F.lit(True))


def _length_band() -> Column:
    return F.log2(F.greatest(F.length("text"), F.lit(1))).cast("int")


def _fill_missing_bands(band_stats: list[Row]) -> list[float]:
    """Derive each band's threshold from the nearest band with enough texts, or the most populated.

    Cosine similarity grows at most with the square root of text length, so a threshold taken from
    longer texts is scaled down by the square root of the length ratio.
    """
    min_texts = min(_MIN_BAND_TEXTS, max(row.texts for row in band_stats))
    medians = {row.band: row.median for row in band_stats if row.texts >= min_texts}

    def compute_threshold(band: int) -> float:
        nearest = min(medians, key=lambda other: abs(other - band))
        return (
            SHARE_OF_MEDIAN * medians[nearest] * math.sqrt(2 ** min(band - nearest, 0))
        )

    return [compute_threshold(band) for band in range(_BANDS)]
