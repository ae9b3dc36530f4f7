"""Detect license notices in documents with a trained paragraph classifier.

A multinomial logistic regression on sparse word unigrams and bigrams predicts each paragraph's license family, or
``unknown``. Its probabilities and the unknown-class threshold are calibrated on a holdout set. A prediction is
confirmed only if the paragraph also contains most of one of that family's templates. Consecutive lines are also
classified together, so notices are detected regardless of line wrapping.

Null and empty texts have no paragraphs, and long texts are not truncated. Ties are broken by family name. Null ids
are treated as regular ids, and rows with the same id and text are deduplicated. Empty input produces empty output,
and extra columns are ignored.
"""

import json
import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    exp,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    inline_outer,
    isnotnull,
    lit,
    lower,
    pmod,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyvault.functions.columns import ColumnOrName, exprs
from tallyvault.llm.documents import document_key
from tallyvault.llm.license_notices import (
    LICENSE_KEYWORD_PATTERN,
    TEMPLATES,
    UNKNOWN,
    generate_training_paragraphs,
)
from tallyvault.llm.text import TERM, WORD, let, shingles, words
from tallyvault.operators.learning import fit_regression
from tallyvault.sources.folders import materialize

# By default each line is a paragraph, and each block of lines between blank lines is classified as well.
LINE_BREAK, BLANK_LINE = r"\n", r"\n\s*\n"
MIN_SIMILARITY = 0.7

_HOLDOUT_MODULUS = 4
_MAX_NEGATIVE_EXAMPLE_LENGTH = 2000


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated classifier whose classes are ``families`` followed by ``unknown``.

    Logits are divided by ``temperature``. A paragraph is classified as ``unknown`` unless the combined probability
    of all license families exceeds ``threshold``.
    """

    classifier: PipelineModel
    families: Sequence[str]
    temperature: float
    threshold: float
    held_out_accuracy: float


def train_license_model(
    examples: DataFrame,
    max_examples: int = 50_000,
    max_features: int = 20_000,
    false_positive_rate: float = 0.002,
) -> LicenseModel:
    """Fit and calibrate a model on ``paragraph`` and ``family`` rows, which must include ``unknown`` examples.

    Up to ``max_examples`` distinct rows are sampled by hash, and a quarter of them are held out. The features are
    the ``max_features`` most frequent n-grams in notices. The threshold is the conformal quantile that gives
    ``false_positive_rate`` on unknown paragraphs, with a minimum of 0.5. Rows containing nulls are ignored.
    """
    valid_examples = examples.select("paragraph", "family").dropna().distinct()
    sampled = _hash_sample(
        valid_examples, "paragraph", max_examples, valid_examples.count()
    )
    is_holdout = pmod(F.hash("paragraph"), _HOLDOUT_MODULUS) == 0
    dataset = materialize(
        sampled.select(
            _extract_ngrams("paragraph").alias("grams"),
            "family",
            is_holdout.alias("held_out"),
        )
    )
    notices = dataset.filter(col("family") != UNKNOWN)
    families = sorted(
        row.family for row in notices.select("family").distinct().collect()
    )
    ngram_counts = (
        notices.filter("NOT held_out")
        .select(explode("grams").alias("gram"))
        .groupBy("gram")
        .count()
    )
    ngrams = [
        row.gram
        for row in ngram_counts.filter("count > 2")
        .orderBy(desc("count"), "gram")
        .take(max_features)
    ]
    classes = [*families, UNKNOWN]
    if not ngrams or dataset.select("family", "held_out").distinct().count() < 2 * len(
        classes
    ):
        raise ValueError(
            f"Each family, and the class {UNKNOWN}, needs enough examples to train on and to hold out"
        )

    vectorizer = CountVectorizerModel.from_vocabulary(
        ngrams, "grams", "features", binary=True
    )
    labeled = dataset.withColumn(
        "label", array_position(lit(classes), col("family")) - 1
    )
    regression = LogisticRegression(maxIter=40, regParam=1e-4, standardization=False)
    regression_model = fit_regression(
        regression, vectorizer.transform(labeled.filter("NOT held_out"))
    )
    classifier = PipelineModel([vectorizer, regression_model])

    holdout_rows = (
        _score_rows(classifier, labeled.filter("held_out"))
        .select("scores", "label")
        .collect()
    )
    scores = np.array([row.scores for row in holdout_rows])
    labels = np.array([row.label for row in holdout_rows])
    return LicenseModel(
        classifier, families, *_calibrate(scores, labels, false_positive_rate)
    )


def build_template_examples(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    examples_per_family: int = 300,
    max_negatives: int = 3000,
    separator: str = LINE_BREAK,
) -> DataFrame:
    """Build training examples for an unlabeled corpus from augmented templates and the corpus's own text.

    Up to ``max_negatives`` corpus paragraphs are used as negative examples, one per sampled document.
    """
    sampled = _hash_sample(
        docs.select("text"),
        "text",
        max_negatives,
        docs.count(),
        _sample_paragraph(separator),
    )
    negatives = sorted(
        {
            text
            for (text,) in sampled.collect()
            if text and not re.search(LICENSE_KEYWORD_PATTERN, text)
        }
    )
    examples = list(
        generate_training_paragraphs(templates, negatives, examples_per_family)
    )
    return docs.sparkSession.createDataFrame(
        examples, "paragraph string, family string"
    )


def classify_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
    separator: str = LINE_BREAK,
) -> DataFrame:
    """Classify each ``paragraph``, returning it with its ``position`` and its document's ``key`` and ``n_paragraphs``.

    The prediction columns are ``family``, ``probability``, ``similarity`` (the highest fraction of a template's
    n-grams found in the paragraph, across that family's templates) and ``confirmed`` (whether the similarity
    reaches ``min_similarity``). A document without paragraphs produces one row with a null paragraph.

    When splitting on line breaks, each multiline block produces an extra row flagged as ``wrapped``. That row has
    the position of its first line and does not count toward ``n_paragraphs``.
    """
    split_docs = docs.select(
        document_key(), explode(array(_numbered_paragraphs(separator))).alias("pieces")
    )
    passages = transform(
        "pieces",
        lambda piece, position: _passage_struct(position, piece.text, wrapped=False),
    )
    if separator == LINE_BREAK:
        passages = concat(passages, _wrapped_passages(col("pieces")))
    paragraphs = split_docs.withColumn(
        "n_paragraphs", size("pieces").cast("long")
    ).select("key", "n_paragraphs", inline_outer(passages))
    scored = _score_rows(
        model.classifier, paragraphs.withColumn("grams", _extract_ngrams("paragraph"))
    )
    predictions = scored.select(
        *paragraphs.columns,
        inline(array(let(col("scores"), lambda s: _predict_family(s, model)))),
    )
    result = predictions.withColumn(
        "similarity", when(col("family") != UNKNOWN, _template_similarity(templates))
    )
    return result.withColumn(
        "confirmed", expr(f"coalesce(similarity >= {min_similarity}, false)")
    )


def scan_licenses(docs: DataFrame, model: LicenseModel, **options) -> DataFrame:
    """Return one license summary row per document. ``options`` are passed to ``classify_paragraphs``.

    ``license`` is the family of the most probable confirmed notice, or ``unknown``. ``probability``, ``similarity``
    and ``position`` describe that notice. A multiline block is used only if no single line confirms its family.
    ``families`` lists all confirmed families, and ``unconfirmed`` lists those predicted but never confirmed.
    """
    notice_expr = "min(struct(wrapped, -probability AS doubt, position, probability, similarity)) FILTER (WHERE confirmed)"
    sort_key = "struct(notice.doubt, family, notice.position, notice.probability, notice.similarity)"
    best_expr = f"min({sort_key}) FILTER (WHERE confirmed) AS best"
    list_families = "array_join(sort_array(collect_set(family) FILTER (WHERE {})), ',') AS {}".format
    predictions = classify_paragraphs(docs, model, **options).filter(
        f"family != '{UNKNOWN}' OR coalesce(position, 0) = 0"
    )
    # The threshold is calibrated on single paragraphs, so keep multiline blocks only if a template confirms them.
    predictions = predictions.filter("confirmed OR wrapped IS NOT TRUE")
    per_family = predictions.groupBy("key", "n_paragraphs", "family").agg(
        *exprs(f"{notice_expr} AS notice", "bool_or(confirmed) AS confirmed")
    )
    summaries = per_family.groupBy("key", "n_paragraphs").agg(
        *exprs(
            best_expr,
            list_families("confirmed", "families"),
            list_families(f"NOT confirmed AND family != '{UNKNOWN}'", "unconfirmed"),
        )
    )
    return summaries.selectExpr(
        "key.doc_id",
        f"coalesce(best.family, '{UNKNOWN}') AS license",
        "best.probability",
        "best.similarity",
        "best.position",
        "families",
        "unconfirmed",
        "n_paragraphs",
    )


def _split_paragraphs(separator: str) -> Column:
    return F.filter(
        split(coalesce("text", lit("")), separator),
        lambda paragraph: paragraph.rlike(WORD),
    )


def _numbered_paragraphs(separator: str) -> Column:
    """Return each non-blank paragraph's ``text`` and ``number``, its index before blank paragraphs are dropped."""
    pieces = split(coalesce("text", lit("")), separator)
    numbered = transform(
        pieces, lambda text, index: struct(text.alias("text"), index.alias("number"))
    )
    return F.filter(numbered, lambda piece: piece.text.rlike(WORD))


def _passage_struct(position: Column, text: Column, wrapped: bool) -> Column:
    return struct(
        position.alias("position"),
        text.alias("paragraph"),
        lit(wrapped).alias("wrapped"),
    )


def _wrapped_passages(lines: Column) -> Column:
    """Merge numbered lines into multiline blocks, split at blank lines and lines without terms (e.g. a bare ``#``)."""

    def mark_block_start(line: Column, position: Column) -> Column:
        previous = get(lines, position - 1)
        is_continuation = (
            (previous.number == line.number - 1)
            & previous.text.rlike(TERM)
            & line.text.rlike(TERM)
        )
        return when((position == 0) | ~is_continuation, position)

    def build_blocks(starts: Column) -> Column:
        def build_block(start: Column, index: Column) -> Column:
            length = coalesce(get(starts, index + 1), size(lines)) - start
            text = array_join(F.slice(lines, start + 1, length).text, "\n")
            return when(length > 1, _passage_struct(start, text, wrapped=True))

        return F.filter(transform(starts, build_block), isnotnull)

    return let(F.filter(transform(lines, mark_block_start), isnotnull), build_blocks)


def _sample_paragraph(separator: str) -> Column:
    candidates = F.filter(
        _split_paragraphs(separator),
        lambda paragraph: F.length(paragraph) <= _MAX_NEGATIVE_EXAMPLE_LENGTH,
    )
    return let(
        candidates,
        lambda arr: get(arr, pmod(F.hash("text"), greatest(size(arr), lit(1)))),
    )


def _extract_ngrams(text: ColumnOrName) -> Column:
    return let(
        words(lower(text), TERM), lambda terms: concat(terms, shingles(terms, 2))
    )


def _hash_sample(
    df: DataFrame,
    hash_col: str,
    max_rows: int,
    n_rows: int,
    projection: ColumnOrName = "*",
) -> DataFrame:
    """Sample up to ``max_rows`` of the ``n_rows`` input rows by hash, prefiltering to keep the sort small."""
    candidates = df.filter(
        pmod(xxhash64(hash_col), max(n_rows // (2 * max_rows), 1)) == 0
    )
    return (
        candidates.select(projection, xxhash64(hash_col).alias("draw"))
        .orderBy("draw")
        .limit(max_rows)
        .drop("draw")
    )


def _score_rows(classifier: PipelineModel, df: DataFrame) -> DataFrame:
    return classifier.transform(df).withColumn(
        "scores", vector_to_array("rawPrediction")
    )


def _softmax(scores: np.ndarray, temperature: float) -> np.ndarray:
    exp_scores = np.exp((scores - scores.max(axis=1, keepdims=True)) / temperature)
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _calibrate(
    scores: np.ndarray, labels: np.ndarray, false_positive_rate: float
) -> tuple[float, float, float]:
    """Return the maximum-likelihood temperature, the unknown-class threshold and the resulting accuracy.

    Labels are smoothed as in Platt scaling. Otherwise, an error-free holdout set would push probabilities to 0 or 1.
    """
    unknown_label = scores.shape[1] - 1
    smoothing = 1 / (np.bincount(labels)[labels, None] + 2)
    targets = np.where(
        labels[:, None] == np.arange(unknown_label + 1),
        1 - smoothing,
        smoothing / unknown_label,
    )

    def cross_entropy(temperature: float) -> float:
        return -(targets * np.log(_softmax(scores, temperature) + 1e-300)).sum()

    temperature = min(np.geomspace(0.25, 4, 33), key=cross_entropy)
    notice_probs = 1 - _softmax(scores, temperature)[:, unknown_label]
    negative_example_probs = np.sort(notice_probs[labels == unknown_label])
    rank = min(
        math.ceil((len(negative_example_probs) + 1) * (1 - false_positive_rate)),
        len(negative_example_probs),
    )
    threshold = max(negative_example_probs[rank - 1], 0.5)
    predictions = np.where(
        notice_probs > threshold,
        scores[:, :unknown_label].argmax(axis=1),
        unknown_label,
    )
    return float(temperature), float(threshold), float(np.mean(predictions == labels))


def _predict_family(scores: Column, model: LicenseModel) -> Column:
    """Return a struct of the predicted ``family`` and its calibrated ``probability``."""
    n_families = len(model.families)

    def build_prediction(exp_scores: Column) -> Column:
        total = aggregate(exp_scores, lit(0.0), lambda acc, x: acc + x)
        best_score = array_max(F.slice(exp_scores, 1, n_families))
        family = element_at(
            lit(list(model.families)),
            array_position(exp_scores, best_score).cast("int"),
        )
        notice = struct(
            family.alias("family"), (best_score / total).alias("probability")
        )
        unknown = struct(
            lit(UNKNOWN).alias("family"),
            (exp_scores[n_families] / total).alias("probability"),
        )
        return when(
            1 - exp_scores[n_families] / total > model.threshold, notice
        ).otherwise(unknown)

    exp_scores = let(
        array_max(scores),
        lambda max_score: transform(
            scores, lambda s: exp((s - max_score) / model.temperature)
        ),
    )
    return let(exp_scores, build_prediction)


def _template_similarity(templates: Mapping[str, Sequence[str]]) -> Column:
    notices = from_json(lit(json.dumps(dict(templates))), "map<string, array<string>>")[
        col("family")
    ]

    def max_containment(paragraph_ngrams: Column) -> Column:
        def containment(template_ngrams: Column) -> Column:
            return try_divide(
                size(array_intersect(paragraph_ngrams, template_ngrams)),
                size(template_ngrams),
            )

        return array_max(
            transform(
                notices,
                lambda notice: let(
                    array_distinct(_extract_ngrams(notice)), containment
                ),
            )
        )

    return let(_extract_ngrams("paragraph"), max_containment)
