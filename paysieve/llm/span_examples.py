"""Synthetic labeled examples to bootstrap a span classifier, for teams that have not annotated any text yet.

Each example inserts a synthetic PII or non-PII value between words sampled from real documents. No real PII is
needed, and the examples are used for training only.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    length,
    lit,
    regexp_extract,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from paysieve.functions.draws import bernoulli_trial, random_choice, random_bits
from paysieve.llm.rows import document_key
from paysieve.llm.span_candidates import NON_PII_CUES, PII_CUES

# In these formats `#` is any digit, `~` a hexadecimal digit and `?` a lower-case letter.
PII_FORMATS = {
    "email": (
        *(
            "?????.????@example.org",
            "??é???.##@example.com",
            "ñ????@????.example.net",
            "ü??????@example.de",
        ),
        *(
            "?????? [at] example [dot] com",
            "????(at)example.org",
            "???.???? (AT) example (DOT) net",
        ),
    ),
    "ip": (
        "1##.##.1##.#",
        "##.1##.#.##",
        "2001:db8:~~~~:~~:~~~~:~~~:~~~~:~~~~",
        "2001:db8::~~~~:~~~",
        "fe80::~~~~",
    ),
    "card": (
        *(
            "################",
            "#### #### #### ####",
            "####-####-####-####",
            "####.####.####.####",
        ),
        *("3##############", "3### ###### #####"),
    ),
    "phone": (
        *(
            "+1 (###) 555-####",
            "+## ### ### ####",
            "(###) 555-####",
            "###-555-####",
            "###.555.####",
        ),
        *("0## #### ####", "0###/#######", "0# ## ## ## ##", "0#.##.##.##.##"),
    ),
    "iban": (
        "DE## #### #### #### #### ##",
        "FR#########################",
        "ES## #### #### #### #### ####",
    ),
    "national_id": ("###-##-####",),
}
NON_PII_FORMATS = (
    *(
        "##",
        "###",
        "####",
        "######",
        "########",
        "##########",
        "17###########",
        "####-####",
        "## ###",
        "###-###",
    ),
    *(
        "20##-0#-1#",
        "1#-0#-19##",
        "20##-0#-2# 1#:3#:0#",
        "1#:2#:4#",
        "## ### ###",
        "### 000 000",
        "# 000 000 000 000",
    ),
    *(
        "#.################",
        "978-#-###-#####-#",
        "1#.#.9###.###",
        "3##.##.#.4##",
        "## ## ## ## ## ## ##",
    ),
    *("~~~a############f~~~~~~~", "~~b################c~~", "########################"),
    *(
        "~~~~~~~~-####-####-####-~~~~~~",
        "????@?????",
        "???::face",
        "#A#EC#F#DB##A#C##F#E#B#D",
        "~~:~~:~~",
    ),
)

_CUE_SUFFIXES = (" ", ": ", " no. ", " is ", " = ")
_ALPHABETS = {
    "#": "0123456789",
    "~": "0123456789abcdef",
    "?": "abcdefghijklmnopqrstuvwxyz",
}


def generate_synthetic_examples(
    docs: DataFrame, max_documents: int = 2_000, examples: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate about `examples` rows of `text` and its PII `spans`, with context from up to `max_documents` documents.

    Half of the rows use a PII format, and half of those are preceded by a matching cue word. A PII format after a
    non-PII cue such as `invoice` is labeled non-PII, unless it is an email address. Empty input produces no examples.
    """
    sampled_df = docs.select(document_key().alias("document"), "text").filter(
        "text IS NOT NULL"
    )
    sampled_df = sampled_df.select(
        "document",
        regexp_extract("text", r"(?:\p{L}{1,20}+[,.]?\x20){4}", 0).alias("words"),
    )
    sampled_df = sampled_df.orderBy(random_bits(seed, "sample", "document")).limit(
        max_documents
    )
    contexts_df = sampled_df.agg(
        sort_array(collect_list("words")).alias("all_words")
    ).filter(size("all_words") > 0)
    examples_df = contexts_df.select(
        "all_words", explode(sequence(lit(1), lit(examples))).alias("example")
    )

    def draw_bits(salt: str) -> Column:
        return random_bits(seed, salt, "example")

    def sample_context(salt: str) -> Column:
        return get("all_words", (draw_bits(salt) % size("all_words")).cast("int"))

    def sample_for_type(salt: str, options: dict[str, tuple[str, ...]]) -> Column:
        return coalesce(
            *[
                when(pii_type == name, random_choice(draw_bits(salt), choices))
                for name, choices in options.items()
            ]
        )

    def fill_placeholder(character: Column, index: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(draw_bits("fill"), index), 1)
        replacements = [
            when(character == placeholder, random_choice(bits, alphabet))
            for placeholder, alphabet in _ALPHABETS.items()
        ]
        return coalesce(*replacements, character)

    pii_type = when(
        bernoulli_trial(draw_bits("personal"), 0.5),
        random_choice(draw_bits("kind"), list(PII_FORMATS)),
    )
    template = coalesce(
        sample_for_type("format", PII_FORMATS),
        random_choice(draw_bits("format"), NON_PII_FORMATS),
    )
    has_non_pii_cue = bernoulli_trial(draw_bits("excused"), 0.2) & ~pii_type.eqNullSafe(
        "email"
    )
    cue = when(has_non_pii_cue, random_choice(draw_bits("cue"), NON_PII_CUES))
    cue = cue.when(
        bernoulli_trial(draw_bits("announced"), 0.5), sample_for_type("cue", PII_CUES)
    )
    parts_df = examples_df.select(
        concat_ws(
            "",
            sample_context("before"),
            concat(cue, random_choice(draw_bits("ending"), _CUE_SUFFIXES)),
        ).alias("before"),
        array_join(transform(split(template, ""), fill_placeholder), "").alias("value"),
        concat(
            random_choice(draw_bits("stop"), (" ", " ", ". ", ", ", "\n")),
            sample_context("after"),
        ).alias("after"),
        (pii_type.isNotNull() & ~has_non_pii_cue).alias("personal"),
    )
    span = struct(
        length("before").alias("start"),
        (length("before") + length("value")).alias("end"),
    )
    spans = array_repeat(span, col("personal").cast("int"))
    return parts_df.select(
        concat("before", "value", "after").alias("text"), spans.alias("spans")
    )
