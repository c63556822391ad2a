"""Gradient-boosted trees that classify candidate spans by format and context, compiled into a column expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    explode,
    length,
    lit,
    regexp_extract_all,
    size,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from staytrail.functions.literals import constant
from staytrail.llm.arrays import let
from staytrail.llm.pii.candidates import (
    AMBIGUOUS_GENERATORS,
    extract_digits,
    passes_luhn,
    find_candidates,
)
from staytrail.names import SEED
from staytrail.operators.lineage import materialize

# Character classes whose counts in a span are used as features.
_CHAR_COUNT_PATTERNS = ("(?s).", "[0-9]", "[A-Z]", "[a-z]", "[ ./-]", ":")

# Span formats, in order: date, social security number, two phone number formats, number with thousands separators,
# hexadecimal, key with a well-known prefix, and trailing domain.
_FORMAT_PATTERNS = (
    r"^((19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](19|20)\d\d|(1\d|20)\d\d ?- ?(1\d|20)\d\d)\b",
    r"^\d{3}-\d\d-\d{4}$",
    r"^(\(\d{2,5}\) ?|\d{3}[.-])\d{3,4}[ .-]\d{4}$",
    r"^0\d{1,4}[ ./-]",
    r"^\d{1,3}([ .]\d{3}){2,6}$",
    r"^[0-9a-f]++$",
    r"^(AKIA|ASIA|AIza|gh[pos]_|[sr]k_(live|test)_|hf_)",
    r"(?i)(\.|dot\W{1,2})[a-z]{2,12}$",
)

# Keywords preceding a span, by category: phone, card or account, identity, credential, network, and non-PII.
_CONTEXT_PATTERNS = (
    "phone|tel|call|mobile|cell|fax|whatsapp",
    "card|visa|amex|mastercard|iban|account|bank",
    "ssn|social security|tax id|passport|insurance",
    "password|passwd|pwd|secret|token|key|bearer",
    "ip|ipv6|host|client|address",
    "order|invoice|isbn|version|commit|checksum|sha|md5|serial|tracking|ticket|part|total|date|timestamp",
)

# One in this many training texts is held out for calibration.
_CALIBRATION_FOLDS = 4

_ROWS_PER_TASK = 100_000

# Either a leaf value or (feature index, threshold, left subtree, right subtree). Values <= threshold go left.
Tree = float | tuple[int, float, "Tree", "Tree"]


@dataclass(frozen=True)
class SpanModel:
    """Tree ensemble with a calibration curve and a probability threshold for each PII kind.

    The curve is a step function of the summed tree outputs: ``probabilities[i]`` applies from ``margins[i]`` upwards.
    """

    trees: Sequence[Tree] = ()
    margins: Sequence[float] = ()
    probabilities: Sequence[float] = ()
    thresholds: Mapping[str, float] | None = None

    def margin(self, features: Column) -> Column:
        return let(
            features,
            lambda values: sum(
                (_evaluate_tree(tree, values) for tree in self.trees), lit(0.0)
            ),
        )

    def probability(self, margin: Column) -> Column:
        boundaries = constant(list(self.margins), "array<double>")
        bin_index = let(
            margin,
            lambda value: size(
                F.filter(boundaries, lambda boundary: boundary <= value)
            ),
        )
        return constant([0.0, *self.probabilities], "array<double>")[bin_index]

    def selects(self, candidate: Column) -> Column:
        """Return whether a candidate should be redacted, or null if its kind has no threshold."""
        threshold = try_element_at(
            constant(self.thresholds or {}, "map<string,double>"), candidate["kind"]
        )
        return self.probability(self.margin(span_features(candidate))) >= threshold


def span_features(candidate: Column) -> Column:
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    features = [
        *[candidate["kind"] == generator.kind for generator in AMBIGUOUS_GENERATORS],
        *[
            size(regexp_extract_all(value, lit(pattern), 0))
            for pattern in _CHAR_COUNT_PATTERNS
        ],
        *[value.rlike(pattern) for pattern in _FORMAT_PATTERNS],
        length(extract_digits(value)).between(13, 19)
        & value.rlike("^[3-6]")
        & passes_luhn(value),
        *[
            before.rlike(f"(?i)(?<![a-z])({keywords})(?![a-z])")
            for keywords in _CONTEXT_PATTERNS
        ],
        before.rlike(r"(\w|[0-9][ ().-]{1,2})\z"),
        after.rlike(r"^(\w|[ .:-][0-9])"),
    ]
    return array(*[feature.cast("double") for feature in features])


def fit_span_model(
    examples_df: DataFrame,
    num_trees: int = 16,
    max_depth: int = 6,
    min_precision: float = 0.98,
) -> SpanModel:
    """Train the classifier on ``text`` and ``marked``, an array of labelled PII spans (``kind``, ``start``, ``end``).

    A candidate is positive if it exactly matches a labelled span. Isotonic regression on a holdout set calibrates the
    margins into probabilities. Each kind's threshold is the lowest probability above 0.5 that reaches ``min_precision``
    on the holdout set. Unless both the training and holdout sets contain both classes, the model selects nothing.
    """
    span = col("span")
    span_key = struct(span["kind"], span["start"], span["end"])
    labelled_df = materialize(
        examples_df.select(
            "text",
            "marked",
            explode(find_candidates(col("text"), AMBIGUOUS_GENERATORS)).alias("span"),
        ).select(
            span["kind"].alias("kind"),
            span_features(span).alias("features"),
            coalesce(array_contains("marked", span_key), lit(False))
            .cast("double")
            .alias("label"),
            (xxhash64("text") % _CALIBRATION_FOLDS == 0).alias("held"),
        )
    )
    class_counts = labelled_df.groupBy("held", "label").count().collect()
    if len(class_counts) < 4:
        return SpanModel()
    num_partitions = 1 + sum(row["count"] for row in class_counts) // _ROWS_PER_TASK
    classifier = GBTClassifier(
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.5,
        minInstancesPerNode=5,
        seed=SEED,
    )
    train_df = labelled_df.filter(~col("held")).withColumn(
        "features", array_to_vector("features")
    )
    gbt_model = classifier.fit(train_df.coalesce(num_partitions))
    trees = [
        _read_tree(tree._java_obj.rootNode(), weight)
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    ]

    margin = SpanModel(trees).margin(col("features")).alias("margin")
    holdout_df = materialize(labelled_df.filter("held").select("kind", "label", margin))
    isotonic_model = IsotonicRegression(featuresCol="margin").fit(holdout_df)
    boundaries = isotonic_model.boundaries.toArray().tolist()
    # Each calibration step starts at the midpoint between its boundary and the previous one.
    margins = [
        (lower + upper) / 2
        for lower, upper in zip([boundaries[0], *boundaries], boundaries)
    ]
    calibrated_model = SpanModel(
        trees, margins, isotonic_model.predictions.toArray().tolist()
    )
    scored_df = holdout_df.withColumn(
        "probability", calibrated_model.probability(col("margin"))
    )
    return SpanModel(
        trees,
        margins,
        calibrated_model.probabilities,
        _fit_thresholds(scored_df, min_precision),
    )


def _fit_thresholds(scored_df: DataFrame, min_precision: float) -> dict[str, float]:
    counts_df = (
        scored_df.filter(col("probability") > 0.5)
        .groupBy("kind", "probability")
        .agg(F.sum("label"), F.count("*"))
    )
    thresholds = {}
    for kind, kind_rows in groupby(
        sorted(counts_df.collect(), reverse=True), key=lambda row: row.kind
    ):
        true_positives = predicted_positives = 0
        for _, probability, positives, count in kind_rows:
            true_positives = true_positives + positives
            predicted_positives = predicted_positives + count
            if true_positives >= min_precision * predicted_positives:
                thresholds[kind] = probability
    return thresholds


def _read_tree(node, weight: float) -> Tree:
    if not node.numDescendants():
        return weight * node.prediction()
    split = node.split()
    left = _read_tree(node.leftChild(), weight)
    right = _read_tree(node.rightChild(), weight)
    return split.featureIndex(), split.threshold(), left, right


def _evaluate_tree(tree: Tree, features: Column) -> Column:
    if not isinstance(tree, tuple):
        return lit(tree)
    feature_index, threshold, left, right = tree
    return when(
        features[feature_index] <= threshold, _evaluate_tree(left, features)
    ).otherwise(_evaluate_tree(right, features))
