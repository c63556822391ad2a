"""Regex patterns that generate candidate PII spans. Spans from different generators may overlap.

Quantifiers are possessive and matches start only at the beginning of a run of matching characters, so every pattern
runs in linear time and constant stack space on any input.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

from staytrail.llm.arrays import let, prefix_scan, total

# Number of context characters captured on each side of a span.
CONTEXT_CHARS = 32

_CANDIDATES_SCHEMA = "array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>"


@dataclass(frozen=True)
class CandidateGenerator:
    """Regex matcher for one kind of PII.

    ``pattern`` runs only on texts that match ``hint``, a cheaper prefilter. ``proof`` is an optional validator, and
    matches that pass it are treated as confirmed PII.
    """

    kind: str
    hint: str
    pattern: str
    proof: Callable[[Column], Column] | None = None


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Check whether the digits pass the Luhn checksum used for payment cards."""

    def luhn_term(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        total(transform(reverse(regexp_extract_all(value, lit("[0-9]"), 0)), luhn_term))
        % 10
        == 0
    )


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


# Strict formats. Leftmost matches are always redacted if they pass validation, and discarded otherwise.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    CandidateGenerator(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ipv4_address
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?+[0-9])++",
        lambda value: length(extract_digits(value)).between(16, 19)
        & passes_luhn(value),
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(extract_digits(value)).between(8, 15),
    ),
)

# Ambiguous formats, which also match dates, order numbers and checksums. The span model classifies their matches.
AMBIGUOUS_GENERATORS = (
    CandidateGenerator(
        "spelled_email",
        r"[\[(]",
        r"(?i)(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]++)*+",
    ),
    CandidateGenerator(
        "ipv6",
        "[=:]",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+(?![\w:])",
    ),
    CandidateGenerator(
        "other_card", "[0-9]", r"(?<![0-9])[0-9](?:[ .-]?[0-9]){12,18}(?![0-9])"
    ),
    CandidateGenerator(
        "local_phone",
        "[0-9]",
        r"(?<![0-9])\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,12}(?![0-9])",
    ),
    CandidateGenerator(
        "national_id", "[0-9]", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban", "[0-9]", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"
    ),
    CandidateGenerator(
        "key", "[0-9]", r"(?<!\w)(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])\w{16,}+"
    ),
    CandidateGenerator("secret", "[=:]", r"""(?<=[=:] ?["']?)(?!//)[^\s"']{6,}+"""),
)

KINDS = tuple(
    generator.kind for generator in (*STRICT_GENERATORS, *AMBIGUOUS_GENERATORS)
)


def find_candidates(text: Column, generators: Sequence[CandidateGenerator]) -> Column:
    """Return an array of matches with ``kind``, ``start``, ``end``, ``value`` and the context ``before`` and ``after``.

    Offsets are zero-based, in code points, and end-exclusive. Context is truncated at adjacent matches from the same
    generator.
    """
    matches_by_hint: dict[str, list[Column]] = {}
    for generator in generators:
        matches_by_hint.setdefault(generator.hint, []).append(
            _find_match_spans(text, generator)
        )
    return concat(
        *[
            _candidates_or_empty(text.rlike(hint), concat(*matches))
            for hint, matches in matches_by_hint.items()
        ]
    )


def _candidates_or_empty(condition: Column, candidates: Column) -> Column:
    return when(condition, candidates).otherwise(array().cast(_CANDIDATES_SCHEMA))


def _find_match_spans(text: Column, generator: CandidateGenerator) -> Column:
    """Return one generator's matches with their offsets and context.

    Spark returns matches without offsets, so these are computed as cumulative sums of the match and gap lengths.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        end_offsets = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            lambda a, b: a + b,
        )
        return transform(
            end_offsets,
            lambda end, i: struct(
                lit(generator.kind).alias("kind"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"),
                substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
            ),
        )

    def build_spans_if_matched(values: Column) -> Column:
        return _candidates_or_empty(
            size(values) > 0,
            let(split(text, generator.pattern), lambda gaps: build_spans(values, gaps)),
        )

    spans = let(
        regexp_extract_all(text, lit(generator.pattern), 0), build_spans_if_matched
    )
    return (
        F.filter(spans, lambda span: generator.proof(span["value"]))
        if generator.proof
        else spans
    )
