"""Synthetic training data for the PII model, for use when no annotated texts are available.

Template placeholders: # is a digit, % a non-zero digit, ? a lowercase letter, ^ an uppercase letter, ~ a hexadecimal
digit, and * any letter or digit.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.llm.spans import CONTEXT_KEYWORDS, NON_PII_KEYWORDS

PLACEHOLDERS = {
    "#": string.digits,
    "%": string.digits[1:],
    "?": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "~": string.digits + "abcdef",
    "*": string.digits + string.ascii_letters,
}

# Templates that are PII unless a preceding keyword indicates otherwise.
UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "?????? [at] ????? [dot] ???",
        "????.?????(at)??????.??",
        "??é??@????ü??.??",
        "???.##@????#.???????.???",
    ),
    "ip": (
        "2001:~~~:~~~~:~:~~~~:~~~~:~~~:~~~~",
        "fe80::~~~~:~~~~:~~~~",
        "2a0#:~~~~::~~",
        "%#[.]1##[.]#[.]%#",
    ),
    "card": (
        "#" * 16,
        "%" + "#" * 15,
        "%### #### #### ####",
        "%###-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "0% ## ## ## ##",
        "0%#/########",
        "+%# %## ######",
    ),
    "national_id": ("###-##-####",),
    "iban": ("^^## #### #### #### #### ##", "^^##^^^^##############"),
    "secret": ("??-" + "*" * 32, "???_" + "*" * 36, "^^^^#^^^^^#^^^^^#^^^"),
}
# Templates that are PII only when preceded by a matching context keyword.
AMBIGUOUS_TEMPLATES = {
    "email": ("??????@????????",),
    "card": ("%" + "#" * 14, "%" + "#" * 12),
    "phone": ("%#########", "%##-####", "%## ### ###"),
    "national_id": ("%########", "### ## ####"),
    "secret": ("~" * 32, "~" * 40, "~" * 64),
}
# Dates, times, amounts, lists, versions, paths and identifiers.
NON_PII_TEMPLATES = (
    *(
        "20##-0%-1#",
        "1#.0%.20##",
        "0%/1#/19##",
        "20##-0%-2# 1#:##:##",
        "1#:##:##",
        "19##-19##",
        "(19##-20##)",
    ),
    *(
        "%.###.###",
        "% ### ###",
        "%#####.##",
        "#.################",
        "%#.######",
        "%#######",
        "978-#-###-#####-#",
    ),
    *(
        "# ## # ### ## #",
        "19## 19## 20##",
        "%#.#.#####.###",
        "??????@#.##.#",
        "/???/???????#/??????/?????",
    ),
    *(
        "????_??????_????_v#_?????",
        "?????-???-20##-??????-????",
        "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
    ),
    "^^##########",
)
PREFIXES = (
    "",
    "see the notes and ",
    "Das steht hier. ",
    "pour plus de détails, ",
    "it was in\n",
    "datos del usuario | ",
)
SEPARATORS = (" ", ": ", ' = "', " no. ", " is ", "=")
SUFFIXES = ("", ".", ", and so on", " for the rest", '" und weiter', "\nLa suite", "!")


def _choose_by_hash(salt: str, options: Sequence | Column) -> Column:
    """Select an option deterministically, using a salted hash of the row id."""
    choices = options if isinstance(options, Column) else F.lit(list(options))
    return choices[F.pmod(F.xxhash64("id", F.lit(salt)), F.size(choices))]


def _fill_template(template: Column) -> Column:
    alphabets = F.create_map(
        *(F.lit(part) for pair in PLACEHOLDERS.items() for part in pair)
    )

    def fill_placeholder(char: Column, position: Column) -> Column:
        index = F.pmod(F.xxhash64("id", position), F.length(alphabets[char])).cast(
            "int"
        )
        return F.coalesce(F.substr(alphabets[char], index + 1, F.lit(1)), char)

    return F.array_join(F.transform(F.split(template, ""), fill_placeholder), "")


def generate_examples(spark: SparkSession, n_rows: int = 6000) -> DataFrame:
    """Generate (text, spans) rows, each with one synthetic value after a PII keyword, a non-PII keyword or neither."""
    specs = [
        [kind, category, template, *CONTEXT_KEYWORDS[kind]]
        for category, templates in (
            ("evident", UNAMBIGUOUS_TEMPLATES),
            ("ambiguous", AMBIGUOUS_TEMPLATES),
        )
        for kind in templates
        for template in templates[kind]
    ]
    specs += [
        ["", "harmless", template, *NON_PII_KEYWORDS] for template in NON_PII_TEMPLATES
    ]
    spec = F.split(
        _choose_by_hash("form", ["\t".join(fields) for fields in specs]), "\t"
    )
    sample_df = spark.range(n_rows).select(
        "id",
        spec.alias("form"),
        _choose_by_hash("cue", ["own", "harmless", "", ""]).alias("cue"),
    )

    keyword = F.when(
        F.col("cue") == "own",
        _choose_by_hash("word", F.expr("slice(form, 4, size(form))")),
    )
    keyword = keyword.when(
        F.col("cue") == "harmless", _choose_by_hash("word", NON_PII_KEYWORDS)
    )
    left_context = F.concat_ws(
        "",
        _choose_by_hash("lead", PREFIXES),
        F.concat(keyword, _choose_by_hash("link", SEPARATORS)),
    )
    # A non-PII keyword makes the example negative, except for email addresses, IP addresses and IBANs.
    is_pii_sql = """CASE form[1] WHEN 'evident' THEN cue != 'harmless' OR form[0] IN ('email', 'ip', 'iban')
        WHEN 'ambiguous' THEN cue = 'own' ELSE false END"""
    span_sql = "named_struct('kind', form[0], 'start', length(before), 'end', length(before) + length(value))"
    return sample_df.withColumns(
        {"before": left_context, "value": _fill_template(F.col("form")[2])}
    ).select(
        F.concat("before", "value", _choose_by_hash("tail", SUFFIXES)).alias("text"),
        F.expr(f"if({is_pii_sql}, array({span_sql}), array())").alias("spans"),
    )
