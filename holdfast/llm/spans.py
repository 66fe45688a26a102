"""SQL expressions that locate potential PII spans in the ``text`` column.

All expressions are evaluated per row in near-linear time. The patterns are possessive and start only where a match can
begin, which avoids backtracking and stack overflows on long runs of letters or digits.
"""

from collections.abc import Iterable

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

# Context keywords that indicate each kind of PII, followed by those that indicate a non-PII number or code.
CONTEXT_KEYWORDS = {
    "email": ("mail", "email", "contact", "correo", "courriel"),
    "ip": ("ip", "host", "client", "address"),
    "card": ("card", "visa", "amex", "karte", "carte", "tarjeta"),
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
    "national_id": ("ssn", "social security", "passport", "tax id"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": ("token", "key", "api_key", "secret", "password", "bearer"),
}
NON_PII_KEYWORDS = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "version",
    "commit",
    "checksum",
    "timestamp",
    "sku",
)

_ASCII_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_UNICODE_LOCAL_PART_CHAR = r"[\p{L}\p{N}._%+-]"
_DOMAIN_LABEL_PATTERN = r"[\p{L}\p{N}-]++"
_DIGITS_SQL = "regexp_replace(span.value, '[^0-9]', '')"
_LUHN_SQL = f"""aggregate(
    transform(regexp_extract_all(reverse({_DIGITS_SQL}), '.', 0), (digit, at) -> int(digit) * (1 + at % 2)),
    0, (total, term) -> total + term - if(term > 9, 9, 0)) % 10 = 0"""

# Rules for definite PII: each kind maps to a regex and a SQL predicate that validates its matches.
BASE_RULES = {
    "email": (
        rf"(?:\G|(?<!{_ASCII_LOCAL_PART_CHAR})){_ASCII_LOCAL_PART_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(span.value, '[.]'), part -> coalesce(try_cast(part AS int) <= 255, false))",
    ),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        f"if(length({_DIGITS_SQL}) BETWEEN 13 AND 19, {_LUHN_SQL}, false)",
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", f"length({_DIGITS_SQL}) BETWEEN 9 AND 15"),
}

# High-recall candidate patterns. Their spans overlap, and most matches are not PII.
CANDIDATE_PATTERNS = (
    (
        "email",
        rf"(?<!{_UNICODE_LOCAL_PART_CHAR}){_UNICODE_LOCAL_PART_CHAR}++(?:@| ?[\[(]at[\])] ?){_DOMAIN_LABEL_PATTERN}(?:(?:\.| ?[\[(]dot[\])] ?){_DOMAIN_LABEL_PATTERN})*+",
    ),
    ("ip", r"(?<![\w:])\p{XDigit}{1,4}+(?:::?\p{XDigit}{1,4}+){2,7}+"),
    ("ip", r"(?<![0-9])[0-9]{1,3}+(?:\[\.\][0-9]{1,3}+){3}"),
    ("card", r"(?<![0-9])[0-9]{12,19}+(?![0-9])"),
    ("card", r"(?<![0-9])[0-9]{4}(?:[ .-][0-9]{4,6}+){2,3}+(?![0-9])"),
    ("phone", r"[(+]?[0-9](?:[ ()./-]{0,2}+[0-9]){6,}+"),
    ("national_id", r"(?<![0-9])[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}(?![0-9])"),
    ("iban", r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3}+)?"),
    ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{20,}+"),
)

# Every pattern above requires a digit or one of these characters.
PREFILTER_PATTERN = r"[0-9@:(\[]"
CONTEXT_LENGTH = 24


def _count_matches_sql(pattern: str) -> str:
    return f"regexp_count(span.value, r'{pattern}')"


def _has_keyword_sql(keywords: Iterable[str]) -> str:
    return rf"span.before RLIKE r'(?iu)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})'"


FEATURES = {
    **{f"is_{kind}": f"span.kind = {index}" for index, kind in enumerate(PII_KINDS)},
    "n_chars": "span.end - span.start",
    "n_digits": _count_matches_sql("[0-9]"),
    "n_capitals": _count_matches_sql(r"\p{Lu}"),
    "n_groups": _count_matches_sql(r"[\p{L}\p{N}]+"),
    "n_dots": _count_matches_sql(r"\.|dot"),
    "n_dashes": _count_matches_sql("-"),
    "n_spaces": _count_matches_sql(" "),
    "n_slashes": _count_matches_sql("/"),
    "n_brackets": _count_matches_sql(r"[(\[]"),
    "first_group": r"length(regexp_extract(span.value, r'[\p{L}\p{N}]+', 0))",
    "last_group": r"length(regexp_extract(reverse(span.value), r'[\p{L}\p{N}]+', 0))",
    "dialling_start": "span.value RLIKE '^[(]?[0+]'",
    "ends_in_digit": "right(span.value, 1) BETWEEN '0' AND '9'",
    "hexadecimal": r"span.value RLIKE r'^[\p{XDigit}:-]++$'",
    "glued_before": r"right(span.before, 2) RLIKE r'[\p{L}\p{N}]\z|[0-9][.,:/-]'",
    "glued_after": r"span.after RLIKE r'^[\p{L}\p{N}]|[.,:/-][0-9]'",
    "own_cue": f"CASE span.kind {' '.join(f'WHEN {index} THEN {_has_keyword_sql(CONTEXT_KEYWORDS[kind])}' for index, kind in enumerate(PII_KINDS))} END",
    "harmless_cue": _has_keyword_sql(NON_PII_KEYWORDS),
}


def let_sql(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``. The value is evaluated once, even if a lambda in the body uses it."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan_sql(array_sql: str, combine: str) -> str:
    """Build SQL for a prefix scan over non-negative numbers; ``combine`` is a template over ``own`` and ``earlier``.

    Doubling the stride at each level takes O(n log n) steps, whereas appending to an array would take O(n^2).
    """
    previous_sql = "coalesce(get(totals, at - shiftleft(1, level)), 0)"
    step_sql = f"transform(totals, (own, at) -> {combine.format(own='own', earlier=previous_sql)})"
    levels_sql = "sequence(0, int(log2(size(numbers) + 1)))"
    return let_sql(
        "numbers",
        array_sql,
        f"aggregate({levels_sql}, numbers, (totals, level) -> {step_sql})",
    )


def _match_spans_sql(kind: str, pattern: str) -> str:
    """Build SQL for the leftmost non-overlapping matches, with offsets from cumulative match and gap lengths."""
    ends_sql = prefix_scan_sql(
        "transform(found, (value, at) -> length(gaps[at]) + length(value))",
        "{own} + {earlier}",
    )
    spans_sql = f"""transform({ends_sql}, (stop, at) -> named_struct(
        'kind', {PII_KINDS.index(kind)}, 'start', stop - length(found[at]), 'end', stop, 'value', found[at],
        'before', right(gaps[at], {CONTEXT_LENGTH}), 'after', left(gaps[at + 1], 2)))"""
    with_gaps_sql = let_sql("gaps", f"split(text, r'{pattern}')", spans_sql)
    return let_sql(
        "found",
        f"regexp_extract_all(text, r'{pattern}', 0)",
        f"if(size(found) = 0, array(), {with_gaps_sql})",
    )


def base_spans_sql() -> str:
    """Build SQL for an array of ``BASE_RULES`` matches as (kind, start, end), where kind indexes ``PII_KINDS``."""
    valid_spans = (
        f"filter({_match_spans_sql(kind, pattern)}, span -> {predicate})"
        for kind, (pattern, predicate) in BASE_RULES.items()
    )
    return f"transform(concat({', '.join(valid_spans)}), span -> struct(span.kind, span.start, span.end))"


def candidate_spans_sql() -> str:
    """Build SQL for an array of all ``CANDIDATE_PATTERNS`` matches as (kind, start, end, features)."""
    candidates_sql = ", ".join(
        _match_spans_sql(kind, pattern) for kind, pattern in CANDIDATE_PATTERNS
    )
    features_sql = ", ".join(
        f"double({expr}) AS {name}" for name, expr in FEATURES.items()
    )
    struct_sql = (
        f"struct(span.kind, span.start, span.end, struct({features_sql}) AS features)"
    )
    return f"transform(concat({candidates_sql}), span -> {struct_sql})"
