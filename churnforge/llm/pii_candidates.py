"""PII candidate generation and extraction of format and context features.

Everything is a column expression over a single text, so there is no shuffle. The patterns run in linear time and
without recursion on any input: they match only at the start of a run of their characters and never backtrack into it.
A run may contain several adjacent numbers, so subspans are generated from each digit group to every later one. The
number of digits per subspan is bounded, which keeps this step linear too.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that typically precede each kind of PII.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|write|contact|reach|courriel|correo",
    "ip": "ip|ipv6|address|host|client|login",
    "card": "card|visa|mastercard|amex|karte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|dial|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "secret": "token|key|secret|password|passwd|pwd|bearer",
}
KINDS = tuple(CONTEXT_KEYWORDS)
# Leading keywords and trailing units that indicate a number or code is not PII.
_NON_PII_KEYWORDS = "order|invoice|isbn|serial|version|build|commit|checksum|sha|hash|part|tracking|total|page|ref|id"
_UNITS = "%|€|usd|eur|km|kg|bytes|people|units|views"

_CONTEXT_BEFORE, _CONTEXT_AFTER = 32, 12
_SUM_BLOCK = 128
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_AT = r"(?: ?[\[({<] ?(?i:at) ?[\])}>] ?| (?i:at) | @ )"
_DOT = r"(?: ?[\[({<] ?(?i:dot) ?[\])}>] ?| (?i:dot) |\.)"
_NUMBER_START = r"(?<![\w+])(?<![0-9][ ./-])"
_CARD_LAYOUT = r"[0-9]{13,19}|[0-9]{4}([ ./-])(?:(?:[0-9]{4}\1){2}[0-9]{4}(?:\1[0-9]{3})?|[0-9]{6}\1[0-9]{4,5})"
_CARD_ISSUER = "[3-6]|2[2-7]"
_EUROPEAN_PHONE = (
    r"0[1-9](?:[ .][0-9]{2}){4}|\(?0[1-9][0-9]{1,3}\)?[ /][0-9]{3,4} ?[0-9]{3,4}"
)
_AMERICAN_PHONE = r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}"


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of how often `func` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def _count_chars(value: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(value, f"[^{char_class}]+", ""))


def _full_matcher(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(rf"\A(?:{pattern})\z")


def _is_card(value: Column) -> Column:
    """Check that `value` has 13 to 19 digits and a valid Luhn checksum."""

    def luhn_addend(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    addends = F.transform(
        F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)), luhn_addend
    )
    return _count_chars(value, "0-9").between(13, 19) & (_array_sum(addends) % 10 == 0)


def _is_iban(value: Column) -> Column:
    """Check that `value` has a valid ISO 13616 mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        return F.concat(remainder.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from leftmost non-overlapping matches of `pattern`; `well_formed` strictly validates each.

    `hint` is a cheaper prefilter that must match every text that `pattern` matches. If `digits` is set to (min, max),
    each match is treated as a run of numbers and replaced by all subspans of consecutive digit groups whose digit
    count is in that range.
    """

    kind: str
    hint: str
    pattern: str
    well_formed: Callable[[Column], Column]
    digits: tuple[int, int] | None = None


# Well-formed matches of these patterns are always treated as PII.
STRICT_GENERATORS = (
    CandidateGenerator(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    CandidateGenerator(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _full_matcher(rf"(?>{_OCTET}\.){{3}}{_OCTET}"),
    ),
    CandidateGenerator("card", "[0-9]", r"[0-9](?:[ -]?[0-9]){12,}+", _is_card),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _count_chars(value, "0-9").between(9, 15),
    ),
)
# These patterns produce many false positives and often match the same span, so a model must filter their matches.
LOOSE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?i)at ?[\])}>]| at [a-z0-9-]++(?:\.[a-z]| ?.?dot)| @ ",
        rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+{_AT}[A-Za-z0-9-]{{1,63}}+(?:{_DOT}[A-Za-z0-9-]{{1,63}}+){{1,4}}+",
        _full_matcher(r"(?i).*\W(?:com|org|net|edu|gov|io|uk|de|fr|es)"),
    ),
    CandidateGenerator(
        "ip",
        ":",
        r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])",
        _full_matcher(r"(?:\w+:){7}\w+|(?=.*[0-9])\w{4}:.*(?<=:):.*"),
    ),
    CandidateGenerator(
        "card",
        "[0-9]",
        r"(?<![\w+])[0-9](?:[ ./-]?[0-9]){11,}+",
        _is_card,
        digits=(12, 19),
    ),
    CandidateGenerator(
        "phone", "[0-9]", rf"(?<![\w+.-]){_AMERICAN_PHONE}(?![0-9])", F.isnotnull
    ),
    CandidateGenerator(
        "phone",
        "[0-9]",
        r"(?<![\w+])\+?\(?[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+",
        _full_matcher(f"{_AMERICAN_PHONE}|{_EUROPEAN_PHONE}"),
        digits=(7, 15),
    ),
    CandidateGenerator(
        "ssn",
        "[0-9]",
        rf"{_NUMBER_START}[0-9]{{3}}[ -]?[0-9]{{2}}[ -]?[0-9]{{4}}(?![.-]?[0-9])",
        _full_matcher("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    ),
    CandidateGenerator(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b",
        _is_iban,
    ),
    CandidateGenerator(
        "secret",
        "[0-9]|AKIA",
        r"(?<![\w+/-])(?=AKIA|[A-Za-z_+/-]*+[0-9])(?![0-9+/-]++(?!\w))[\w+/-]{16,}+={0,2}",
        _full_matcher(r"(?:AKIA|gh[pous]_|sk[-_]|xox[bp]-).*"),
    ),
)


def candidates(
    text: Column,
    generators: Sequence[CandidateGenerator],
    selector: Callable[[Column], Column] = lambda spans: spans,
) -> Column:
    """Return candidates as `kind, start, end, value, before, after, well_formed`, with zero-based code point offsets.

    `selector` maps an array of candidates to the results to keep. It receives the subspans of a digit run in small
    batches, so a long run's subspans are never all in memory at once.
    """
    hints = sorted({generator.hint for generator in generators})

    def generate_candidates(hint_flags: Column) -> Column:
        def get_matches(generator: CandidateGenerator) -> Column:
            return F.when(
                hint_flags[hints.index(generator.hint)], _find_matches(text, generator)
            ).otherwise(F.array())

        def get_subspans(generator: CandidateGenerator) -> Column:
            return F.flatten(
                F.transform(
                    get_matches(generator),
                    lambda run: _select_digit_subspans(run, generator, selector),
                )
            )

        full_matches = [
            get_matches(generator) for generator in generators if not generator.digits
        ]
        subspans = [
            get_subspans(generator) for generator in generators if generator.digits
        ]
        return F.concat(
            *([selector(F.concat(*full_matches))] if full_matches else []), *subspans
        )

    return bound(F.array(*(text.rlike(hint) for hint in hints)), generate_candidates)


def running(
    numbers: Column,
    combine: Callable[[Column, Column], Column] = lambda acc, x: acc + x,
) -> Column:
    """Compute an inclusive prefix scan with initial value 0, in blocks to avoid quadratic cost on large arrays."""

    def aggregate_block(
        block_idx: Column, length: Column | int, initial: Column
    ) -> Column:
        return F.aggregate(
            F.slice(numbers, block_idx * _SUM_BLOCK + 1, length), initial, combine
        )

    def exclusive_scan(totals: Column) -> Column:
        return F.transform(
            totals,
            lambda _, block_idx: F.aggregate(
                F.slice(totals, 1, block_idx), F.lit(0), combine
            ),
        )

    def scan_blocks(block_offsets: Column) -> Column:
        def aggregate_prefix(_: Column, i: Column) -> Column:
            block_idx = (i / _SUM_BLOCK).cast("int")
            return aggregate_block(
                block_idx, i % _SUM_BLOCK + 1, block_offsets[block_idx]
            )

        return F.transform(numbers, aggregate_prefix)

    block_indices = F.sequence(F.lit(0), (F.size(numbers) / _SUM_BLOCK).cast("int"))
    totals = F.transform(
        block_indices,
        lambda block_idx: aggregate_block(block_idx, _SUM_BLOCK, F.lit(0)),
    )
    return bound(bound(totals, exclusive_scan), scan_blocks)


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return regex matches as candidates. Spark gives no match offsets, so derive them from match and gap lengths."""

    def locate_matches(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]

        def build_candidate(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(_CONTEXT_BEFORE)).alias("before"),
                F.left(gaps[i + 1], F.lit(_CONTEXT_AFTER)).alias("after"),
                (
                    F.lit(False)
                    if generator.digits
                    else generator.well_formed(values[i])
                ).alias("well_formed"),
            )

        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(bound(segment_lengths, running), build_candidate)

    def to_candidates(values: Column) -> Column:
        parts = F.struct(
            values.alias("values"), F.split(text, generator.pattern).alias("gaps")
        )
        return F.when(F.size(values) > 0, bound(parts, locate_matches)).otherwise(
            F.array()
        )

    return bound(F.regexp_extract_all(text, F.lit(generator.pattern), 0), to_candidates)


def _select_digit_subspans(
    run: Column, generator: CandidateGenerator, selector: Callable[[Column], Column]
) -> Column:
    """Apply `selector` to a run's subspans of one or more consecutive digit groups within the digit count limits."""
    min_digits, max_digits = generator.digits

    def generate_subspans(parts: Column) -> Column:
        groups = parts["groups"]
        ends = parts["ends"]
        digit_offsets = parts["digits"]

        def concat_groups(first: Column, count: Column | int) -> Column:
            return F.array_join(F.slice(groups, first + 1, count), "")

        def select_subspans_from(gap: Column, first: Column) -> Column:
            lookback = F.least(first, F.lit(_CONTEXT_BEFORE))
            before = F.right(
                F.concat(run["before"], concat_groups(first - lookback, lookback), gap),
                F.lit(_CONTEXT_BEFORE),
            )

            def build_candidate(last: Column) -> Column:
                value = F.substr(
                    concat_groups(first, last - first + 1), F.length(gap) + 1
                )
                after = F.concat(concat_groups(last + 1, _CONTEXT_AFTER), run["after"])
                return F.struct(
                    run["kind"].alias("kind"),
                    (
                        run["start"]
                        + ends[first]
                        - F.length(groups[first])
                        + F.length(gap)
                    ).alias("start"),
                    (run["start"] + ends[last]).alias("end"),
                    value.alias("value"),
                    before.alias("before"),
                    F.left(after, F.lit(_CONTEXT_AFTER)).alias("after"),
                    generator.well_formed(value).alias("well_formed"),
                )

            window = F.sequence(first, F.least(first + max_digits, F.size(groups)) - 1)
            last_indices = F.filter(
                window,
                lambda last: (digit_offsets[last + 1] - digit_offsets[first]).between(
                    min_digits, max_digits
                ),
            )
            return selector(F.transform(last_indices, build_candidate))

        gaps = F.transform(
            groups, lambda group: F.regexp_replace(group, r"\+?\(?[0-9]++", "")
        )
        return F.flatten(F.transform(gaps, select_subspans_from))

    def with_offsets(groups: Column) -> Column:
        ends = bound(F.transform(groups, lambda group: F.length(group)), running)
        digit_totals = bound(
            F.transform(groups, lambda group: _count_chars(group, "0-9")), running
        )
        return F.struct(
            groups.alias("groups"),
            ends.alias("ends"),
            F.array_prepend(digit_totals, 0).alias("digits"),
        )

    # Each digit group includes its leading separators.
    return bound(
        bound(
            F.regexp_extract_all(run["value"], F.lit("[^0-9]*+[0-9]++"), 0),
            with_offsets,
        ),
        generate_subspans,
    )


def features(candidate: Column) -> Column:
    """Encode a candidate's kind, format and context as a numeric feature array."""
    kind, value, before, after = (
        candidate[field] for field in ("kind", "value", "before", "after")
    )

    def is_preceded_by(keywords: str) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{keywords})(?!\p{{L}})")

    format_features = [
        *(kind == name for name in KINDS),
        candidate["well_formed"],
        F.length(value),
        *(
            _count_chars(value, char_class)
            for char_class in ("0-9", "a-z", "A-Z", " ", ".", "/-", r"\[({<@")
        ),
        F.size(F.array_distinct(F.regexp_extract_all(value, F.lit("[ ./-]"), 0))),
        value.rlike("(?i) dot "),
        (kind == "card") & _full_matcher(_CARD_LAYOUT)(value),
        (kind == "card")
        & candidate["well_formed"]
        & _full_matcher(f"(?={_CARD_ISSUER})(?:{_CARD_LAYOUT})")(value),
    ]
    context_features = [
        F.coalesce(
            *(
                F.when(kind == name, is_preceded_by(keywords))
                for name, keywords in CONTEXT_KEYWORDS.items()
            )
        ),
        is_preceded_by(_NON_PII_KEYWORDS),
        before.rlike(r"""[:=] ?["']?\z"""),
        before.rlike(r"[$€£#/] ?\z"),
        after.rlike(rf"(?i)\A ?(?:{_UNITS})"),
        F.right(before, F.lit(3)).rlike(r"[0-9][ ()./-]{1,2}\z")
        | after.rlike(r"\A[ ()./-]{1,2}[0-9]"),
        F.right(before, F.lit(2)).rlike(r"[0-9][./-]") | after.rlike(r"\A[./-][0-9]"),
    ]
    return F.array(
        *(feature.cast("double") for feature in format_features + context_features)
    )
