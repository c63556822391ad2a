"""Synthetic sentences with labelled spans, for training the span model when no annotated data is available.

Real PII is hard to obtain and should not be retained, so the default model is trained on random values in PII formats
and in similar non-PII formats (hard negatives).
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    size,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from staytrail.functions.literals import constant
from staytrail.llm.arrays import let
from staytrail.llm.pii.candidates import passes_luhn
from staytrail.names import SEED
from staytrail.operators.lineage import with_columns_once

# Character set for each template placeholder. A trailing "?" is replaced with a Luhn check digit.
_PLACEHOLDERS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "%": string.digits + "abcdef",
    "$": string.digits + string.ascii_uppercase,
    "*": string.digits + string.ascii_letters,
}

_NEUTRAL_PREFIXES = ["", "~~~~ ~~~~~~ ", "it is ", "~~~, ~~~~~ and ", "~~~~~~.\n"]
_SUFFIXES = ["", " ~~~~~ ~~~", " and ~~~~.", "\n^~~~ ~~"]
_PHONE_PREFIXES = [
    "call ",
    "Tel. ",
    "my phone number is ",
    "mobile ",
    "fax ",
    "cell no. ",
]
_CARD_PREFIXES = ["card ", "paid with Amex ", "credit card number ", "Visa "]
_IDENTITY_PREFIXES = ["SSN ", "social security number ", "tax id ", "passport no. "]
_CREDENTIAL_PREFIXES = [
    "password=",
    "Password: ",
    'token = "',
    "api_key=",
    "secret: '",
    "pwd=",
    "DB_PASSWORD=",
]
_SETTING_PREFIXES = [
    "name=",
    "Note: ",
    'title = "',
    "colour: '",
    "~~~~~: ",
    "~~~=",
    "ref=",
]
_ITEM_PREFIXES = [
    "order ",
    "invoice no. ",
    "serial ",
    "tracking number ",
    "ticket ",
    "part ",
    "total ",
]
_DIGEST_PREFIXES = ["commit ", "checksum ", "sha ", "md5 "]

# Each entry is (PII kind or None for negative examples, value templates, possible prefixes).
_EXAMPLE_TEMPLATES = [
    (
        "local_phone",
        ["(###) ###-####", "###-###-####", "###.###.####", "(0##) #### ####"],
        _PHONE_PREFIXES + _NEUTRAL_PREFIXES,
    ),
    (
        "local_phone",
        ["0## #### ####", "0# ## ## ## ##", "0###/#######", "0### ######"],
        _PHONE_PREFIXES + _NEUTRAL_PREFIXES,
    ),
    (
        "local_phone",
        ["##########", "###-####", "### ### ####", "### ### ###", "#### ####"],
        _PHONE_PREFIXES,
    ),
    (
        "other_card",
        ["37## ###### ####?", "34############?", "4###.####.####.###?"],
        _CARD_PREFIXES + _NEUTRAL_PREFIXES,
    ),
    ("other_card", ["4### #### #### ####", "5###############"], _CARD_PREFIXES),
    ("national_id", ["###-##-####"], _IDENTITY_PREFIXES + _NEUTRAL_PREFIXES),
    ("national_id", ["#########", "### ## ####"], _IDENTITY_PREFIXES),
    (
        "iban",
        [
            "DE## #### #### #### #### ##",
            "GB##^^^^##############",
            "NL## ^^^^ #### #### ##",
        ],
        ["IBAN ", *_NEUTRAL_PREFIXES],
    ),
    (
        "ipv6",
        ["2001:%%%:%%%%::%%%%", "2%%%" + ":%%%%" * 7, "fe80::%%%:%%%%"],
        ["client ", *_NEUTRAL_PREFIXES],
    ),
    (
        "ipv6",
        ["2%%%:%%%::%%", "2%%%:%%:%::%%%", "fd%%:%%%%:%%::%:%%"],
        ["host ", *_NEUTRAL_PREFIXES],
    ),
    (
        "spelled_email",
        [
            "~~~~ [at] ~~~~~ [dot] com",
            "~.~~~~~(at)~~~~~~.org",
            "~~~## (at) ~~~ dot net",
        ],
        _NEUTRAL_PREFIXES,
    ),
    (
        "key",
        [
            "AKIA#" + "$" * 15,
            "ghp_#" + "*" * 35,
            "sk_live_#" + "*" * 23,
            "AIza#" + "*" * 34,
        ],
        ["key ", *_NEUTRAL_PREFIXES],
    ),
    (
        "key",
        ["#a" + "%" * 30, "#a" + "%" * 38, "#a" + "*" * 26],
        ["Bearer ", "the API key is ", "use token "],
    ),
    (
        "secret",
        ["*" * 10, "%" * 18, "%" * 40, "^~~~~~##!", "~~~~~~#", "*" * 32, "~~~~~~~~~"],
        _CREDENTIAL_PREFIXES,
    ),
    (
        None,
        ["~~~~~~~", "^~~~~~~~~", "~~~~_~~~~", "*" * 10, "%" * 18, "~~~~~~#"],
        _SETTING_PREFIXES,
    ),
    (
        None,
        ["20##-0#-1#", "1#.0#.19##", "0#/1#/20##", "19##-20##", "20##-0#-2# 1#:0#:3#"],
        ["date ", *_NEUTRAL_PREFIXES],
    ),
    (
        None,
        [
            "#######",
            "#########",
            "##########",
            "#############",
            "###-####",
            "####-####-####",
        ],
        _ITEM_PREFIXES + _NEUTRAL_PREFIXES,
    ),
    (
        None,
        ["# ### ###", "##.###.###", "### ### ###", "1###############", "#.########"],
        _ITEM_PREFIXES + _NEUTRAL_PREFIXES,
    ),
    (None, ["978-#-###-#####-#", "978##########"], ["ISBN ", *_NEUTRAL_PREFIXES]),
    (
        None,
        ["1#.#.####.###", "#.##.#.####", "##.###.##.###"],
        ["version ", *_NEUTRAL_PREFIXES],
    ),
    (None, ["1#:0#:3#", "#:1#:2#", "a:b:c", "::#"], _NEUTRAL_PREFIXES),
    (None, ["%" * 32, "%" * 40, "%" * 64], _DIGEST_PREFIXES + _NEUTRAL_PREFIXES),
    (
        None,
        ["^^##########", "1Z" + "$" * 16, "~~~~~_~~~~~~_v#_~~~~"],
        _ITEM_PREFIXES + _NEUTRAL_PREFIXES,
    ),
    (None, ["~~~~ (at) ~~~~~"], _NEUTRAL_PREFIXES),
]


def generate_synthetic_examples(
    spark: SparkSession, rows: int = 6000, seed: int = SEED
) -> DataFrame:
    """Generate ``rows`` sentences with the ``text`` and ``marked`` columns that ``fit_span_model`` expects."""
    specs = [
        {"kind": kind, "layout": template, "leads": prefixes}
        for kind, templates, prefixes in _EXAMPLE_TEMPLATES
        for template in templates
    ]
    specs_array = constant(
        specs, "array<struct<kind:string,layout:string,leads:array<string>>>"
    )

    def random_index(bound: Column, *salts: Column | str) -> Column:
        return pmod(xxhash64(lit(seed), "id", *map(lit, salts)), bound).cast("int")

    def render_template(template: Column, salt: str) -> Column:
        def sample_char(symbol: Column, i: Column) -> Column:
            charset = coalesce(
                try_element_at(constant(_PLACEHOLDERS, "map<string,string>"), symbol),
                symbol,
            )
            return substring(charset, random_index(length(charset), salt, i) + 1, 1)

        return array_join(
            transform(regexp_extract_all(template, lit("(?s)."), 0), sample_char), ""
        )

    def with_check_digit(value: Column) -> Column:
        candidates = transform(
            lit(list(string.digits)), lambda digit: replace(value, lit("?"), digit)
        )
        return when(
            value.endswith("?"), F.filter(candidates, passes_luhn)[0]
        ).otherwise(value)

    spec = specs_array[col("id") % len(specs)]
    parts_df = with_columns_once(
        spark.range(rows, numPartitions=1 + rows // 2000),
        kind=spec["kind"],
        lead=render_template(
            spec["leads"][random_index(size(spec["leads"]), "lead")], "lead"
        ),
        value=let(render_template(spec["layout"], "value"), with_check_digit),
        ending=render_template(
            lit(_SUFFIXES)[random_index(lit(len(_SUFFIXES)), "ending")], "ending"
        ),
    )
    span = struct(
        "kind",
        length("lead").alias("start"),
        (length("lead") + length("value")).alias("end"),
    )
    labelled_spans = F.filter(array(span), lambda s: s["kind"].isNotNull())
    return parts_df.select(
        concat("lead", "value", "ending").alias("text"), labelled_spans.alias("marked")
    )
