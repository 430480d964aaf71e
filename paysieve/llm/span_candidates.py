"""Candidate generation and feature extraction for PII span detection."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    conv,
    explode,
    get,
    inline,
    least,
    left,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    when,
)

from paysieve.llm.columns import count_characters

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id")

CONTEXT_CHARACTERS = 32


def extract_digits(value: Column) -> Column:
    """Extract the ASCII digits from `value`."""
    return regexp_replace(value, "[^0-9]+", "")


def passes_luhn(value: Column) -> Column:
    """Check whether `value` has the 12 to 19 digits of a card number and a valid Luhn checksum."""
    doubled_digit_sums = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    digits = split(reverse(extract_digits(value)), "").cast("array<int>")
    terms = transform(
        digits,
        lambda digit, index: when(
            index % 2 == 1, get(doubled_digit_sums, digit)
        ).otherwise(digit),
    )
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        length(extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def passes_mod_97(value: Column) -> Column:
    """Check whether `value` is an IBAN with a valid mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        char_value = conv(character, 36, 10).cast("int")
        return (remainder * when(char_value < 10, 10).otherwise(100) + char_value) % 97

    compact = replace(value, lit(" "))
    rotated_chars = split(regexp_replace(compact, "^(.{4})(.*)", "$2$1"), "")
    has_iban_format = compact.rlike("^[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}$")
    return when(
        has_iban_format, aggregate(rotated_chars, lit(0), update_remainder) == 1
    ).otherwise(False)


def is_ipv4(value: Column) -> Column:
    """Check whether `value` is an IPv4 address: four dot-separated octets of at most 255."""
    return value.rlike(
        r"^(?:(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})|0++)(?:\.|$)){4}$"
    )


class CandidateGenerator(NamedTuple):
    """Generates candidates from the leftmost non-overlapping matches of `pattern`.

    Matches that satisfy the `certain` predicate are base spans, which are reported regardless of model predictions.
    """

    kind: str
    pattern: str
    certain: Callable[[Column], Column] = lambda value: lit(False)


# Quantifiers are possessive and anchored to the start of a run. This doesn't change the matches, but it prevents
# quadratic backtracking and stack overflows on long runs of letters or digits.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_OBFUSCATED_AT = r"\x20?[\[({](?i:at)[\])}]\x20?"
_DOT = r"(?:\.|\x20?[\[({](?i:dot)[\])}]\x20?)"
_AREA_CODE = r"(?:\+[0-9]{1,3}\x20?)?\(?[0-9]{2,5}\)?"
GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", is_ipv4),
    CandidateGenerator("card", r"[0-9](?:[\x20-]?[0-9])++", passes_luhn),
    CandidateGenerator(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: length(extract_digits(value)).between(9, 15),
    ),
    CandidateGenerator(
        "email",
        r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)*+",
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++{_OBFUSCATED_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{1,4}+"
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}([\x20.-]?)[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{4})?(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        rf"(?<![0-9]){_AREA_CODE}[\x20./-][0-9]{{3,4}}[\x20.-]?[0-9]{{3,4}}(?![0-9])",
    ),
    CandidateGenerator("phone", r"(?<![0-9])0[0-9](?:[\x20.-][0-9]{2}){4}(?![0-9])"),
    CandidateGenerator(
        "iban", r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}+(?:\x20?[0-9]{1,3})?+"
    ),
    CandidateGenerator("national_id", r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"),
)

# Every generator match contains a match of this pattern, so a single search rules out most texts.
_PREFILTER_PATTERN = r"[0-9@]|[\[({](?i:at)[\])}]|:[0-9A-Fa-f]{0,4}+:"

# Context keywords in English, German, French and Spanish that indicate whether the following value is PII.
PII_CUES = {
    "email": ("email", "e-mail", "mail", "contact", "courriel", "correo"),
    "ip": ("ip", "host", "client", "login", "address", "adresse"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "social security", "taxpayer"),
}
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "tracking",
        "isbn",
        "sku",
        "serial",
        "part",
        "version",
        "build",
        "timestamp",
        "total",
    ),
    *("bestellung", "rechnung", "commande", "facture", "pedido", "factura"),
)


def generate_candidates(texts_df: DataFrame) -> DataFrame:
    """Generate possibly overlapping candidate spans from a DataFrame with a `document` key and a `text` column.

    Each candidate has a `generator`, `kind`, `start` and `end` offsets in code points, `value`, a `base` flag, and the
    context `before` and `after` it, cut off at the generator's adjacent matches. Only candidates are shuffled.
    """

    def extract_matches(generator_id: int, generator: CandidateGenerator) -> Column:
        values = regexp_extract_all("text", lit(generator.pattern), 0)
        return struct(lit(generator_id).alias("generator"), values.alias("values"))

    def dispatch_by_generator(
        build_expr: Callable[[CandidateGenerator], Column],
    ) -> Column:
        return coalesce(
            *[
                when(col("generator") == i, build_expr(generator))
                for i, generator in enumerate(GENERATORS)
            ]
        )

    def add_context(value: Column, index: Column) -> Column:
        preceding_text = get("gaps", index)
        return struct(
            index.alias("index"),
            value.alias("value"),
            (length(preceding_text) + length(value)).alias("advance"),
            right(preceding_text, lit(CONTEXT_CHARACTERS)).alias("before"),
            left(get("gaps", index + 1), lit(CONTEXT_CHARACTERS)).alias("after"),
        )

    matches_df = texts_df.filter(col("text").rlike(_PREFILTER_PATTERN))
    matches_df = matches_df.select(
        "*",
        inline(array(*[extract_matches(*entry) for entry in enumerate(GENERATORS)])),
    )
    # Spark has no function that returns all match offsets, so derive them from the lengths of the gaps between matches.
    gaps = explode(
        array(dispatch_by_generator(lambda generator: split("text", generator.pattern)))
    ).alias("gaps")
    matches_df = matches_df.filter(size("values") > 0).select(
        "document", "generator", "values", gaps
    )
    candidates_df = matches_df.select(
        "document", "generator", inline(transform("values", add_context))
    ).distinct()
    end_offset = (
        F.sum("advance")
        .over(Window.partitionBy("document", "generator").orderBy("index"))
        .cast("int")
    )
    return candidates_df.withColumn("end", end_offset).select(
        "document",
        "generator",
        dispatch_by_generator(lambda generator: lit(generator.kind)).alias("kind"),
        (col("end") - length("value")).alias("start"),
        "end",
        dispatch_by_generator(lambda generator: generator.certain(col("value"))).alias(
            "base"
        ),
        "value",
        "before",
        "after",
    )


def features() -> dict[str, Column]:
    """Return features of a candidate's format and context, as non-negative integers capped at 63."""
    value = col("value")
    before = col("before")
    after = col("after")

    def has_preceding_cue(cues: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues)})(?!\p{{L}})")

    feature_exprs = {
        "generator_number": col("generator"),
        "length": length(value),
        "digits": length(extract_digits(value)),
        "digit_groups": regexp_count(value, lit("[0-9]+")),
        "first_group": length(regexp_extract(value, "[0-9]+", 0)),
        "letters": count_characters(value, r"\p{L}"),
        "dots": count_characters(value, r"\."),
        "dashes": count_characters(value, "-"),
        "colons": count_characters(value, ":"),
        "brackets": count_characters(value, r"[(\[{]"),
        "has_plus": value.startswith("+"),
        "has_double_colon": value.contains("::"),
        "checks_out": passes_luhn(value) | passes_mod_97(value) | is_ipv4(value),
        "like_date": value.rlike(
            r"^(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3][0-9]-[01][0-9]-(?:19|20)[0-9]{2})"
        ),
        "round_number": value.rlike(r"(?:0[\x20.-]?){6}$"),
        "attached_before": before.rlike(r"(?:[\p{L}0-9_/#$€£]|[0-9][.,-])\z"),
        "attached_after": after.rlike(r"^(?:[\p{L}0-9_/]|[.,-][0-9])"),
        "personal_cue": coalesce(
            *[
                when(col("kind") == kind, has_preceding_cue(cues))
                for kind, cues in PII_CUES.items()
            ]
        ),
        "harmless_cue": has_preceding_cue(NON_PII_CUES),
    }
    return {
        name: least(feature.cast("int"), lit(63))
        for name, feature in feature_exprs.items()
    }
