"""Map tokens to grammar symbols. Function words are hard-coded; most insults are learned from labelled data."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, sort_array

from staytrail.llm.batches import measure_texts, text_bytes
from staytrail.llm.families import with_family_weights
from staytrail.llm.sampling import SampleSize, bottom_k_sample
from staytrail.llm.toxicity import grammar
from staytrail.operators.lineage import materialize

# Closed word classes in English, German, French and Spanish, plus sentence punctuation.
_CLASSES = {
    grammar.TARGET: "you your yourself he she him her they them du dich dir ihr tu toi vous tú usted eres",
    grammar.NEGATOR: "not no never isn aren wasn weren ain don doesn wouldn nicht kein keine nie pas jamais nunca",
    grammar.REPORT: "said says wrote writes called calls told claimed quoted sagte nannte dit traité dijo llamó",
    grammar.INTENT: "will ll shall gonna going should must go werde werden vais allons voy vamos",
    grammar.HARM: "kill hurt shoot stab strangle murder punch beat töten umbringen tuer frapper matar golpear",
    grammar.QUOTE: '" “ ” „ « »',
    grammar.PAUSE: ", : but aber sondern mais pero sino",
    grammar.END: ". ! ? ;",
}

# Common English insults, mapped to the probability that the word alone makes a text toxic. Words in the second group
# also have harmless meanings.
COMMON_INSULTS = {
    **dict.fromkeys(
        "idiot idiots moron morons imbecile cretin bastard asshole scumbag dumbass".split(),
        0.7,
    ),
    **dict.fromkeys(
        "stupid dumb fool jerk loser scum pathetic worthless ugly garbage trash pig".split(),
        0.2,
    ),
}

# Prefix length for stemming. Words are also counted under their stem to pool evidence across inflected forms.
_STEM_LETTERS = 5

_TOKEN_PATTERN = re.compile(r'\w+|[.!?;,:"“”„«»\n]')

# Minimum log-likelihood ratio for a candidate insult. It has to overcome a low prior, since few words are insults.
_MIN_EVIDENCE = 6.0

# Learned terms below this probability are dropped.
_MIN_PROBABILITY = 0.2

# A task flushes its partial counts once it holds this many distinct terms.
_MAX_TERMS_IN_MEMORY = 200_000


def tokenize(text: bytes) -> list[str]:
    return _TOKEN_PATTERN.findall(text.decode(errors="replace").lower())


def stem(word: str) -> str:
    return word[:_STEM_LETTERS] + "*"


def terms(text: bytes) -> set[str]:
    """Return the distinct words in a text, plus the stems of words longer than the stem prefix."""
    words = {token for token in set(tokenize(text)) if token.isalnum()}
    return words | {stem(word) for word in words if len(word) > _STEM_LETTERS}


def word_classes(insults: Mapping[str, float]) -> dict[str, str]:
    """Map known words, stems and punctuation to grammar symbols. Insults get the grade closest to their probability."""
    grade_probs = {
        grade: 1 / (1 + math.exp(-log_odds))
        for grade, log_odds in grammar.INSULT_GRADES.items()
    }
    grades = {
        term: min(grade_probs, key=lambda grade: abs(grade_probs[grade] - p))
        for term, p in insults.items()
    }
    fixed_classes = {
        word: symbol for symbol, words in _CLASSES.items() for word in words.split()
    }
    return {**grades, **fixed_classes, "\n": grammar.LINE}


def learn_insults(
    labelled_df: DataFrame, sample: SampleSize = SampleSize(20_000, 256 * 2**20)
) -> dict[str, float]:
    """Learn insult probabilities from labelled texts (``label`` 1 is toxic) and merge them with ``COMMON_INSULTS``.

    Terms are counted over all rows, with each cluster of exact or near duplicates weighted as a single text. Terms
    strongly associated with toxic texts are then fitted jointly in a noisy-OR model on a bounded ``sample`` of those
    texts, one per cluster. This removes words that only co-occur with a real insult. Nothing is learned unless both
    toxic and non-toxic rows are present. Rows with a null label are ignored.
    """
    labelled_df = labelled_df.filter(col("label").isNotNull()).select(
        "text", (col("label") == 1).alias("toxic")
    )
    labelled_df = with_family_weights(labelled_df, "toxic")
    class_totals = dict(
        labelled_df.groupBy("toxic").agg(_rounded_sum("weight")).collect()
    )
    if len(class_totals) < 2:
        return dict(COMMON_INSULTS)
    counts_df = (
        labelled_df.select(text_bytes(), "toxic", "weight")
        .mapInArrow(_count_terms, "term string, toxic double, total double")
        .groupBy("term")
        .agg(_rounded_sum("toxic"), _rounded_sum("total"))
    )
    # Log-likelihood ratio of a term's counts: a toxic rate of 90% or more versus independence from the label.
    base_rate = class_totals[True] / sum(class_totals.values())
    alt_rate = max(0.9, (1 + base_rate) / 2)
    toxic_count = col("toxic")
    clean_count = col("total") - col("toxic")
    evidence = toxic_count * math.log(alt_rate / base_rate) + clean_count * math.log(
        (1 - alt_rate) / (1 - base_rate)
    )
    sampled_terms_df = _sample_terms(
        labelled_df.filter("toxic AND representative"), sample
    )
    candidates = (
        counts_df.filter(evidence > _MIN_EVIDENCE)
        .join(sampled_terms_df, "term")
        .toArrow()
        .sort_by("term")
    )
    toxic_counts = candidates["toxic"].to_numpy()
    total_counts = candidates["total"].to_numpy()
    probs = _fit_noisy_or(
        candidates["draws"].combine_chunks(), toxic_counts, total_counts
    )
    # Double the probabilities: a word and its stem share credit in the fit, but scoring uses only one of them.
    adjusted = dict(
        zip(
            candidates["term"].to_pylist(),
            np.minimum(2 * probs, toxic_counts / total_counts).tolist(),
        )
    )
    learned = {
        term: prob for term, prob in adjusted.items() if prob >= _MIN_PROBABILITY
    }
    return {
        term: max(learned.get(term, 0), COMMON_INSULTS.get(term, 0))
        for term in COMMON_INSULTS | learned
    }


def _sample_terms(docs: DataFrame, size: SampleSize) -> DataFrame:
    """Build an inverted index over a sample of texts, mapping each ``term`` to its texts' sampling keys (``draws``)."""
    candidates_df = materialize(bottom_k_sample(docs, size)[0])
    max_draw = (
        candidates_df.select("draw")
        .orderBy("draw")
        .limit(size.rows)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample_df = candidates_df.filter(col("draw") <= lit(max_draw))
    terms_df = measure_texts(
        sample_df, lambda text: (list(terms(text)),), "terms array<string>"
    )
    exploded_df = terms_df.select("draw", explode("terms").alias("term"))
    return exploded_df.groupBy("term").agg(
        sort_array(collect_list("draw")).alias("draws")
    )


def _rounded_sum(column: str) -> Column:
    """Sum a column and round off floating-point noise, which depends on the order in which task results are merged."""
    return F.round(F.sum(column), 6).alias(column)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial weighted document frequencies per term, for toxic texts and for all texts."""
    toxic, total = Counter(), Counter()
    schema = pa.schema(
        {"term": pa.string(), "toxic": pa.float64(), "total": pa.float64()}
    )

    def flush_counts() -> pa.RecordBatch:
        columns = {
            "term": list(total),
            "toxic": [toxic[term] for term in total],
            "total": list(total.values()),
        }
        toxic.clear()
        total.clear()
        return pa.record_batch(columns, schema=schema)

    for batch in batches:
        for text, is_toxic, weight in zip(*batch.columns):
            doc_terms = terms(text.as_py())
            if weight.as_py() != 1:
                doc_terms = dict.fromkeys(doc_terms, weight.as_py())
            total.update(doc_terms)
            toxic.update(doc_terms if is_toxic.as_py() else ())
            if len(total) >= _MAX_TERMS_IN_MEMORY:
                yield flush_counts()
    yield flush_counts()


def _fit_noisy_or(
    draws: pa.ListArray, toxic: np.ndarray, total: np.ndarray, num_iterations: int = 10
) -> np.ndarray:
    """Estimate each term's probability of making a text toxic, using expectation-maximisation on a noisy-OR model.

    ``draws`` identifies the sampled toxic texts that contain each term. Probabilities start near zero and grow with
    the texts that a term explains. The many rare words in a heavily duplicated text share the credit for it, so their
    probabilities stay low.
    """
    term = draws.value_parent_indices().to_numpy()
    doc = np.unique(draws.flatten().to_numpy(), return_inverse=True)[1]
    sample_counts = np.maximum(1, np.bincount(term, minlength=len(total)))
    max_probs = toxic / (total + 1)
    probs = max_probs / 100
    for _ in range(num_iterations):
        doc_probs = 1 - 0.999 * np.exp(np.bincount(doc, np.log1p(-probs[term])))
        probs = (
            max_probs
            * np.bincount(term, probs[term] / doc_probs[doc], len(total))
            / sample_counts
        )
    return probs
