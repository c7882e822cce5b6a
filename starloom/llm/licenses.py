"""Finding licence notices with a trained paragraph classifier.

A multinomial logistic regression on the presence of words and word pairs names a paragraph's
family of licences, or ``unknown``. Its probabilities are calibrated on held-out paragraphs. A
prediction counts only if the paragraph also contains a template of that family. The model is
fitted on a bounded sample; the scan itself uses built-in functions only.
"""

import json
import math
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.columns import with_struct_fields
from starloom.llm.license_notices import UNKNOWN, labelled_paragraphs, templates

MAX_EXAMPLES = 5_000
MAX_EXAMPLE_CHARS = 5_000
# Bounds the weights, which are broadcast.
MAX_FEATURES = 10_000
MIN_PROBABILITY = 0.5
MIN_CONTAINMENT = 0.8
# Source headers and licence files wrap their sentences. So a line feed ends a paragraph only after
# the end of a sentence, beside a line too long to be wrapped, or before a line without a word.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?][ \t\r]{0,4}\n)|(?<=[^\n]{121}\n)|(?=[^\n]{121})|(?![^\n]*?[\p{L}\p{N}]))"

_WORD = "[a-z0-9]+"
_BUILT_IN_PER_FAMILY = 120
_TRAINING_STEPS = 120
_PENALTY = 1e-4


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated weights per n-gram and class, and the word pairs of each family's templates."""

    families: list[str]
    weights: dict[str, list[float]]
    bias: list[float]
    templates: dict[str, list[list[str]]]


def fit_license_model(
    labelled: DataFrame | None = None,
    more_templates: list[tuple[str, str]] | None = None,
    max_examples: int = MAX_EXAMPLES,
) -> LicenseModel:
    """Train on the built-in notices and on up to ``max_examples`` rows of ``text`` and ``family``.

    Rows with a null, or with more than ``MAX_EXAMPLE_CHARS``, are not sampled. A family of your
    own also needs ``more_templates``, as pairs of text and family, to confirm it. A fifth of the
    paragraphs is held out to fit a temperature and the threshold of the unknown class.
    """
    examples = labelled_paragraphs(_BUILT_IN_PER_FAMILY)
    if labelled is not None:
        rows = labelled.select("text", "family").dropna()
        rows = rows.filter(F.length("text") <= MAX_EXAMPLE_CHARS)
        examples += rows.orderBy(F.xxhash64("text", "family")).take(max_examples)
    families = sorted({family for _, family in examples})
    labels = np.array([families.index(family) for _, family in examples])
    held_out = np.array(
        [zlib.crc32(f"{n}".encode()) % 5 == 0 for n in range(len(examples))]
    )
    grams = [
        sorted({*_tokenise(text), *_distinct_bigrams(text)}) for text, _ in examples
    ]
    common = Counter(gram for own in grams for gram in own).most_common(MAX_FEATURES)
    # Feature 0 is the bias, which every paragraph has.
    index = {gram: number for number, (gram, _) in enumerate(common, 1)}
    features = [[0, *(index[gram] for gram in own if gram in index)] for own in grams]
    weights, logits = _fit_weights(features, np.eye(len(families))[labels], ~held_out)
    scale, shift = _calibrate(
        logits[held_out], labels[held_out], families.index(UNKNOWN)
    )
    weights *= scale
    confirming = {}
    for text, family in [*templates(), *(more_templates or [])]:
        if not _distinct_bigrams(text):
            raise ValueError(f"A template needs at least two words: {text!r}")
        confirming.setdefault(family, []).append(_distinct_bigrams(text))
    by_gram = dict(zip(index, weights[1:].round(4).tolist()))
    return LicenseModel(
        families, by_gram, (weights[0] + shift).round(4).tolist(), confirming
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_containment: float = MIN_CONTAINMENT,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """One row per ``doc_id`` with its likeliest ``license``, its ``probability`` and ``notices``.

    ``notices`` has an entry for each family found, in order of ``family``: the first ``paragraph``
    that has it (from 0), how many ``paragraphs`` do, and the best ``probability`` and
    ``containment``, which is the share of a template's word pairs that the paragraph holds.
    Paragraphs end at the pattern ``paragraph_break``, and one may offer several licences.

    A document without a confirmed notice, as with a null or empty text, is ``unknown`` with a null
    probability. Ties go to the family that sorts first. Rows with the same ``doc_id``, null too,
    are scanned as one document, so repeats change nothing. Texts of any length are scanned whole,
    other columns are ignored, and an empty table gives an empty one.
    """
    paragraphs = docs.select(
        "doc_id",
        F.posexplode_outer(F.split("text", paragraph_break)).alias("paragraph", "text"),
    )
    words = F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0)
    paragraphs = with_struct_fields(paragraphs, F.struct(words.alias("words"))).drop(
        "text"
    )
    anchors = _select_anchor_words(model, min_containment)
    confirmable = paragraphs.filter(
        F.exists("words", lambda word: word.isin(anchors))
    ).distinct()
    notices = (
        _confirm_families(
            _score_paragraphs(confirmable, model),
            model,
            min_probability,
            min_containment,
        )
        .groupBy("doc_id", "family")
        .agg(
            F.min("paragraph").alias("paragraph"),
            F.count("*").alias("paragraphs"),
            F.max("probability").alias("probability"),
            F.max("containment").alias("containment"),
        )
    )
    found = notices.select("doc_id", F.struct(*notices.columns[1:]).alias("notice"))
    best = F.min_by(
        "notice", F.expr("struct(coalesce(-notice.probability, 0), notice.family)")
    )
    return (
        found.unionByName(docs.select("doc_id"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.coalesce(best["family"], F.lit(UNKNOWN)).alias("license"),
            best["probability"].alias("probability"),
            F.sort_array(F.collect_list("notice")).alias("notices"),
        )
    )


def _score_paragraphs(paragraphs: DataFrame, model: LicenseModel) -> DataFrame:
    """Each paragraph's known ``grams``, and the ``odds`` of every class against the likeliest."""
    nothing = [0.0] * len(model.families)
    compared = {
        pair: nothing for own in model.templates.values() for one in own for pair in one
    }
    table = _typed_literal(compared | model.weights, "map<string, array<double>>")
    weights = paragraphs.sparkSession.range(1).select(
        F.explode(table).alias("gram", "weights")
    )
    pairs = F.expr(
        "transform(words, (word, at) -> concat(word, ' ', get(words, at + 1)))"
    )
    features = (
        paragraphs.withColumn("wording", F.xxhash64("words"))
        .withColumn("gram", F.explode(F.array_union("words", pairs)))
        .join(F.broadcast(weights), "gram")
        .groupBy("doc_id", "paragraph", "wording")
        .agg(
            F.sort_array(F.collect_list(F.struct("gram", "weights"))).alias("features")
        )
    )
    logits = F.aggregate(
        "features.weights",
        F.lit(model.bias),
        lambda a, b: F.zip_with(a, b, lambda x, y: x + y),
    )
    known = F.struct(logits.alias("logits"), F.col("features.gram").alias("grams"))
    odds = F.transform("logits", lambda logit: F.exp(logit - F.array_max("logits")))
    return with_struct_fields(
        with_struct_fields(features, known), F.struct(odds.alias("odds"))
    )


def _confirm_families(
    scored: DataFrame,
    model: LicenseModel,
    min_probability: float,
    min_containment: float,
) -> DataFrame:
    """A row per paragraph and confirmed ``family``, with its ``probability`` and ``containment``.

    Families whose templates share a word pair are rival readings of one notice, such as CC BY and
    CC BY-SA, and the likelier wins. Others are notices of their own, as in a dual licence, so each
    is weighed only against the classes that are not confirmed.
    """
    by_family = [model.templates.get(family, []) for family in model.families]
    templates_of = _typed_literal(by_family, "array<array<array<string>>>")
    unknown = F.col("odds")[model.families.index(UNKNOWN)]

    def compared(template: Column) -> Column:
        held = F.array_intersect(template, "grams")
        return F.struct(
            (F.size(held) / F.size(template)).alias("containment"), held.alias("pairs")
        )

    def reading(odds: Column, at: Column) -> Column:
        best = F.array_max(F.transform(templates_of[at], compared))
        plausible = odds >= min_probability * (odds + unknown)
        return F.struct(
            at.alias("at"), odds.alias("odds"), F.when(plausible, best).alias("match")
        )

    def unrivalled(one: Column) -> Column:
        def beats(other: Column) -> Column:
            rivals = F.arrays_overlap(one["match"]["pairs"], other["match"]["pairs"])
            ahead = F.array(other["odds"], -other["at"]) > F.array(
                one["odds"], -one["at"]
            )
            return rivals & ahead

        return ~F.exists("readings", beats)

    readings = F.filter(
        F.transform("odds", reading),
        lambda one: one["match"]["containment"] >= min_containment,
    )
    read = with_struct_fields(scored, F.struct(readings.alias("readings")))
    read = with_struct_fields(
        read, F.struct(F.filter("readings", unrivalled).alias("readings"))
    )
    others = F.filter("odds", lambda _, at: ~F.array_contains("readings.at", at))
    against = F.aggregate(others, F.lit(0.0), lambda total, odds: total + odds)
    notices = read.withColumn("one", F.explode("readings")).select(
        "doc_id",
        "paragraph",
        F.lit(model.families)[F.col("one.at")].alias("family"),
        F.try_divide("one.odds", F.col("one.odds") + against).alias("probability"),
        "one.match.containment",
    )
    return notices.filter(F.col("probability") >= min_probability)


def _typed_literal(value: dict | list, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), kind)


def _select_anchor_words(model: LicenseModel, min_containment: float) -> list[str]:
    """Words of which a paragraph needs one to be confirmed, so that others need not be scored.

    Take one more of a template's pairs than may be missing: a match has at least one of them.
    """
    anchors = set()
    for own in model.templates.values():
        for template in own:
            may_miss = len(template) - math.ceil(min_containment * len(template) - 1e-9)
            longer_words = [max(pair.split(), key=len) for pair in template]
            anchors.update(sorted(longer_words, key=len, reverse=True)[: may_miss + 1])
    return sorted(anchors)


def _tokenise(text: str) -> list[str]:
    return re.findall(_WORD, text.lower())


def _distinct_bigrams(text: str) -> list[str]:
    return list(dict.fromkeys(map(" ".join, pairwise(_tokenise(text)))))


def _softmax(logits: np.ndarray) -> np.ndarray:
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def _fit_weights(
    features: list[list[int]], targets: np.ndarray, trains: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Weights by gradient descent with momentum on the sparse rows, and every row's logits."""
    columns = np.concatenate(features)
    rows = np.repeat(np.arange(len(features)), [len(own) for own in features])
    row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
    by_column = np.argsort(columns, kind="stable")
    column_starts = np.flatnonzero(np.diff(columns[by_column], prepend=-1))
    rows = rows[by_column]
    weights, velocity = np.zeros((2, targets.shape[1], len(column_starts)))

    def logits() -> np.ndarray:
        return np.add.reduceat(weights.take(columns, axis=1), row_starts, axis=1).T

    for _ in range(_TRAINING_STEPS):
        errors = (_softmax(logits()) - targets).T * trains / trains.sum()
        gradient = np.add.reduceat(errors.take(rows, axis=1), column_starts, axis=1)
        velocity = 0.95 * velocity - 2 * (gradient + _PENALTY * weights)
        weights += velocity
    return weights.T, logits()


def _calibrate(
    logits: np.ndarray, labels: np.ndarray, unknown: int
) -> tuple[float, np.ndarray]:
    """The scale of all logits and the shift of the unknown one that make ``labels`` likeliest."""
    lift = np.eye(logits.shape[1])[unknown]

    def loss(choice: tuple[float, float]) -> float:
        chances = _softmax(choice[0] * logits + choice[1] * lift)[
            np.arange(len(labels)), labels
        ]
        return -np.log(chances + 1e-12).mean()

    scale, shift = min(
        product(np.geomspace(0.5, 2, 9), np.linspace(-2, 2, 9)), key=loss
    )
    return scale, shift * lift
