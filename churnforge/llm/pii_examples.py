"""Synthetic labelled sentences for training a PII detector when no labelled data is available.

Each sentence contains one value: either PII or a similar-looking non-PII number or code. Some also have a second,
adjacent number. Values are generated from masks or are test numbers published by card networks and banks.
None is taken from a real person.
"""

import string
from itertools import cycle, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.operators.reshape import create_literal_df

# Character set for each mask placeholder; all other characters are literals.
_MASK_CHARSETS = {
    "#": string.digits,
    "!": "123456789",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase + string.digits,
    "%": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}
_PII_PREFIXES = {
    "email": ["email ", "write to ", "contact: ", "e-mail me: "],
    "ip": ["client ", "login from ", "IP address: "],
    "card": ["card number ", "my Visa is ", "card: ", "tarjeta "],
    "phone": ["call ", "phone: ", "Tel. ", "my mobile is ", "Telefon "],
    "ssn": ["SSN ", "social security number: ", "taxpayer number "],
    "iban": ["IBAN ", "transfer it to ", "account: "],
    "secret": ['token = "', "api_key=", "Bearer ", "the secret is ", "password: "],
}
_NON_PII_PREFIXES = [
    "order ",
    "invoice no. ",
    "ISBN ",
    "serial: ",
    "version ",
    "commit ",
    "sha256 = ",
    "$",
    "ref #",
]
# Values that are PII regardless of context.
_UNAMBIGUOUS_MASKS = {
    "email": [
        "~~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~(at)~~~~.org",
        "~~~~ at ~~~~~ dot net",
        "~~~~## @ ~~~~~.de",
    ],
    "ip": [
        "2001:%%%:%%%%:%:%%:%%%%:%%%:%%%%",
        "2001:db8::%%%%:%%",
        "fe80::%%%:%%%%:%%%%:%%%%",
    ],
    "card": [
        "4111.1111.1111.1111",
        "5555/5555/5555/4444",
        "3782 822463 10005",
        "4012888888881881",
    ],
    "phone": [
        "(!##) ###-####",
        "!##-###-####",
        "!##.###.####",
        "+1 (!##) ###-####",
        "0! ## ## ## ##",
        "0!# #### ####",
    ],
    "ssn": ["!##-##-####"],
    "iban": [
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
        "NL91 ABNA 0417 1643 00",
        "BE68539007547034",
    ],
    "secret": ["AKIA" + "^" * 16, "ghp_#" + "*" * 35, "sk-#" + "*" * 31],
}
# Values that are PII only when preceded by a PII context keyword.
_AMBIGUOUS_MASKS = {
    "email": ["~~~~~ at ~~~~~~.com"],
    "card": [
        "4###############",
        "5### #### #### ####",
        "!###-####-####-####",
        "!############",
    ],
    "phone": ["!#########", "!##-####", "!## ### ###", "0##########"],
    "ssn": ["!########", "!## ## ####"],
    "iban": ["DE## #### #### #### #### ##", "GB##^^^^##############"],
    "secret": ["a#" + "%" * 38, "#b" + "%" * 30, "#~" + "*" * 22],
}
# Values that are never PII.
_NON_PII_MASKS = {
    "date": ["20##-0!-1#", "1#.0!.20##", "0!/1#/19##", "19##-20##"],
    "time": ["20##-0!-1# 1#:##:##", "1#:##:##", "!#:##:##:##", "starts at !.##"],
    "version": ["!.##.###.####", "!##.!##.!##.!#", "!#.!#.!.!##", "3##.4##.5##.6##"],
    "amount": [
        "!.###.###",
        "!.########",
        "!#.######",
        "! ### ### ###",
        "!###### km",
        "!######## views",
        "+!# ### ##",
    ],
    "series": [
        "978-!-##-######-#",
        "! ! !# !# !# !##",
        "!#.### !#.## !.### !#.#",
        "!##-#### !##.# !#.###",
    ],
    "table": [
        "19## 19## 20## 20## 20## 20##",
        "# # # # # # # # # # # # # #",
        "!# !## !# !### !## ! !## !#",
    ],
    "name": [
        "%%%%%%%#-%%%%-4%%%-a%%%-%%%%%%%%%%%%",
        "~~~~~/~~~~/20##/~~~~~~",
        "~~~~~_~~~~~~~_v#_~~~~",
    ],
    "phrase": ["~~~~~-~~~-~~~~~~-20##", "look at ~~~~.~~~~~", "abc::def"],
}
# Numbers placed next to each other in a single run of digits and separators.
_ADJACENT_MASKS = {
    "card": [
        "4000056655665556",
        "5200 8282 8282 8210",
        "5105-1051-0510-5100",
        "6011 0009 9013 9424",
        "3714 496353 98431",
        "378734493671000",
        "2223.0031.2200.3222",
    ],
    "phone": ["(!##) ###-####", "!##-###-####", "0! ## ## ## ##", "0!# #### ####"],
    None: ["1#/2#", "0!/20## ###", "20##", "!####", "20##-0!-1#"],
}
_FILLERS = [
    "and",
    "so we",
    "then",
    "as I said,",
    "see",
    "it was",
    "here.",
    "but",
    "de la",
    "und",
    "Thanks.\n",
    "",
]


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 8000, seed: int = 0
) -> DataFrame:
    """Generate `num_rows` rows of `text` with ground-truth `spans` (`kind, start, end`)."""
    cases = []
    for masks in _NON_PII_MASKS.values():
        cases += [
            (None, prefix, mask)
            for mask in masks
            for prefix in ["", "", *_NON_PII_PREFIXES[:2]]
        ]
    for kind, masks in _UNAMBIGUOUS_MASKS.items():
        cases += [
            (kind, prefix, mask)
            for mask in masks
            for prefix in ["", "", *_PII_PREFIXES[kind]]
        ]
    for kind, masks in _AMBIGUOUS_MASKS.items():
        cases += [
            (kind, prefix, mask) for mask in masks for prefix in _PII_PREFIXES[kind]
        ]
        cases += [
            (None, prefix, mask)
            for mask in masks
            for prefix in ["", "", "", *_NON_PII_PREFIXES]
        ]
    cases = [(*case, "", None, "") for case in cases] + _adjacent_cases()
    rows = ((n, *case) for n, case in enumerate(cases))
    schema = "n bigint, kind string, lead string, mask string, gap string, next_kind string, next_mask string"
    cases_df = create_literal_df(spark, rows, schema)

    def random_index(num_choices: Column | int, *salt: Column) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), "id", *salt), F.lit(num_choices)).cast(
            "int"
        )

    def sample_char(mask_char: Column, position: Column) -> Column:
        choices = F.coalesce(
            *(
                F.when(mask_char == key, charset)
                for key, charset in _MASK_CHARSETS.items()
            ),
            mask_char
        )
        return F.substr(
            choices, random_index(F.length(choices), position) + 1, F.lit(1)
        )

    def fill_mask(mask_col: str, offset: Column) -> Column:
        mask_chars = F.regexp_extract_all(mask_col, F.lit("."), 0)
        return F.array_join(
            F.transform(
                mask_chars, lambda mask_char, i: sample_char(mask_char, offset + i)
            ),
            "",
        )

    def sample_filler(slot: str) -> Column:
        return F.lit(_FILLERS)[random_index(len(_FILLERS), F.lit(slot))]

    examples_df = (
        spark.range(num_rows)
        .withColumn("n", F.col("id") % len(cases))
        .join(F.broadcast(cases_df), "n")
    )
    parts_df = examples_df.select(
        "kind",
        F.concat_ws(" ", sample_filler("first"), sample_filler("second"), "lead").alias(
            "opening"
        ),
        fill_mask("mask", F.lit(0)).alias("value"),
        "gap",
        "next_kind",
        fill_mask("next_mask", F.length("mask")).alias("next_value"),
        F.concat(
            F.lit([" ", ", ", ". ", '" '])[random_index(4)], sample_filler("last")
        ).alias("ending"),
    )

    def build_span(kind_col: str, preceding_text: Column, value_col: str) -> Column:
        start = F.length(preceding_text)
        return F.struct(
            F.col(kind_col).alias("kind"),
            start.alias("start"),
            (start + F.length(value_col)).alias("end"),
        )

    text_before_next = F.concat("opening", "value", "gap")
    spans = F.array(
        build_span("kind", F.col("opening"), "value"),
        build_span("next_kind", text_before_next, "next_value"),
    )
    return parts_df.select(
        F.concat(text_before_next, "next_value", "ending").alias("text"),
        F.filter(spans, lambda span: span["kind"].isNotNull()).alias("spans"),
    )


def _adjacent_cases() -> list[tuple]:
    """Return `(kind, prefix, mask, gap, next_kind, next_mask)` cases for pairs of adjacent numbers."""
    number_masks = [
        (kind, mask) for kind, masks in _ADJACENT_MASKS.items() for mask in masks
    ]
    cases = []
    for kind, mask in number_masks:
        prefixes = cycle(["", "", *_PII_PREFIXES.get(kind, _NON_PII_PREFIXES[:2])])
        cases += [(kind, next(prefixes), mask, " ", *other) for other in number_masks]
    cases += [
        ("card", "", mask, gap, None, "1#/2#")
        for mask in _ADJACENT_MASKS["card"]
        for gap in "/-"
    ]
    for kind in ("card", "phone"):
        for mask, prefix in product(_AMBIGUOUS_MASKS[kind], _PII_PREFIXES[kind][:2]):
            cases += [
                (kind, prefix, mask, " ", None, "1#/2#"),
                (kind, prefix, mask, " ", kind, mask),
            ]
        cases += [
            (None, prefix, mask, " ", None, mask)
            for mask in _AMBIGUOUS_MASKS[kind]
            for prefix in ("", "order ")
        ]
    return cases
