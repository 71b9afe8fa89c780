"""SQL expressions that generate candidate PII spans and extract their format and context features."""

from typing import NamedTuple

from tallystream.llm.expressions import let, cumulative_sql

KINDS = ("email", "ip", "card", "phone", "national_id", "iban", "secret")

_CONTEXT_CHARS = 32
_SEPARATORS = r"[\s,;/|&*\x22\x27-]*+"
_BETWEEN_ITEMS = rf"(?i)\A{_SEPARATORS}(?:and|or|und|oder|et|ou|y|o)?{_SEPARATORS}\z"


class CandidateGenerator(NamedTuple):
    """Generates candidates from the leftmost, non-overlapping matches of a regex.

    Candidates from different generators may overlap.
    """

    kind: str
    pattern: str

    needs: str = "has_digit"
    """A cheap SQL prefilter that must be true for every `body` containing a match."""

    certain_if: str | None = None
    """For a rule-based generator, the predicate on `found.value` that accepts or rejects a match.

    If None, matches are scored by the trees.
    """


def digits_sql(value: str) -> str:
    """Return SQL that strips non-digit characters from a string."""
    return f"regexp_replace({value}, '[^0-9]', '')"


def iban_remainder_sql(value: str) -> str:
    """Return SQL for an IBAN's mod-97 remainder, which is 1 if its check digits are valid."""
    characters = f"regexp_extract_all(concat(substring({value}, 5), left({value}, 4)), '[0-9A-Z]', 0)"
    return f"aggregate({characters}, 0, (rest, c) -> (rest * if(c < 'A', 10, 100) + int(conv(c, 36, 10))) % 97)"


_DIGITS = digits_sql("found.value")
_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

# Look-behinds and possessive quantifiers keep matching linear and avoid stack overflows on long inputs.
GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(body, '@')",
        certain_if="true",
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        certain_if=rf"found.value RLIKE r'^({_OCTET}\.){{3}}{_OCTET}$'",
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        certain_if=f"length({_DIGITS}) <= 19 AND luhn_check({_DIGITS})",
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        certain_if=f"length({_DIGITS}) BETWEEN 8 AND 15",
    ),
    CandidateGenerator(
        "email",
        r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++(?:@| ?[\[(]at[\])] ?)[\p{L}\p{N}-]++"
        r"(?:(?:\.| ?[\[(]dot[\])] ?)[\p{L}\p{N}-]++)*+",
        needs="contains(body, '@') OR contains(body, '[at') OR contains(body, '(at')",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])",
        needs="contains(body, ':')",
    ),
    CandidateGenerator(
        "card",
        r"\d(?<!\w\d)(?:\d{12,18}|\d{3}([ .-])\d{4,6}\1\d{4,5}(?:\1\d{4})?)(?!\w)",
    ),
    CandidateGenerator(
        "phone",
        r"(?=[(\d])(?<![\w+])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-]?)\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\w)",
    ),
    CandidateGenerator(
        "national_id", r"\d(?<![\w-]\d)\d{2}[ -]?\d{2}[ -]?\d{4}(?![\w-])"
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z]\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    ),
    CandidateGenerator(
        "secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)[\w+/-]{20,}+={0,2}"
    ),
)

# Context keywords that indicate each kind of PII, and those that indicate a non-PII number or code.
CUES = {
    "email": ("email", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "address", "host", "client", "server"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "teléfono",
        "téléphone",
    ),
    "national_id": ("ssn", "social security", "taxpayer"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": ("token", "key", "secret", "password", "bearer", "passwort"),
}
NON_PII_CUES = (
    "order",
    "invoice",
    "isbn",
    "version",
    "commit",
    "checksum",
    "sha",
    "serial",
    "tracking",
    "total",
    "date",
    "part",
)


def _has_cue_sql(cues: tuple[str, ...], context: str = "found.lead") -> str:
    return rf"{context} RLIKE r'(?iu)(?<!\p{{L}})({'|'.join(cues)})(?!\p{{L}})'"


# Model features, as SQL expressions over the candidate struct `found`.
FEATURES = {
    **{f"is_{kind}": f"found.kind = '{kind}'" for kind in KINDS},
    "length": "length(found.value)",
    "digits": f"length({_DIGITS})",
    "capitals": "regexp_count(found.value, '[A-Z]')",
    "letters_beyond_hex": "regexp_count(found.value, '[g-zG-Z]')",
    "numbers": "regexp_count(found.value, '[0-9]+')",
    "first_number_digits": "length(regexp_extract(found.value, '[0-9]+', 0))",
    "last_number_digits": "length(regexp_extract(reverse(found.value), '[0-9]+', 0))",
    "first_character": "ascii(found.value)",
    **{
        name: f"length(found.value) - length(replace(found.value, '{char}'))"
        for name, char in {
            "dots": ".",
            "hyphens": "-",
            "spaces": " ",
            "colons": ":",
            "slashes": "/",
            "low_lines": "_",
        }.items()
    },
    "checksum_holds": (
        f"CASE found.kind WHEN 'card' THEN luhn_check({_DIGITS}) "
        f"WHEN 'iban' THEN {iban_remainder_sql('found.value')} = 1 ELSE false END"
    ),
    "has_key_prefix": "found.value RLIKE '^([a-z]{2,4}[_-][A-Za-z0-9_]{16}|AKIA)'",
    "follows_cue": "CASE found.kind "
    + " ".join(f"WHEN '{kind}' THEN {_has_cue_sql(CUES[kind])}" for kind in KINDS)
    + " END",
    "follows_harmless_cue": _has_cue_sql(NON_PII_CUES),
    "continues_number": (
        r"(found.is_first AND found.before RLIKE r'\d[ .,:-]?\z') OR (found.is_last AND found.after RLIKE r'^[ .,:-]?\d')"
    ),
}
FEATURE_VECTOR = (
    f"array({', '.join(f'int({feature})' for feature in FEATURES.values())})"
)


def candidates_sql(text: str) -> str:
    """Return SQL for the array of all candidates in a text.

    Each candidate is (kind, start, end, value, before, after, lead, is_first, is_last, is_certain).
    A generator's matches with only separators between them form a list, whose ends are flagged by
    `is_first` and `is_last`. All items share the first item's `lead`, the context searched for cues.
    """
    return let(
        f"concat({', '.join(map(_generator_matches_sql, GENERATORS))})",
        body=text,
        has_digit="body RLIKE '[0-9]'",
    )


def _generator_matches_sql(generator: CandidateGenerator) -> str:
    """Return SQL for one generator's candidates.

    To avoid rescanning the text, offsets come from the gaps between matches and contexts from UTF-32 slices.
    """

    def substring_sql(start: str, end: str) -> str:
        # The decoder strips a leading byte order mark, so prepend one to preserve any in the text.
        return f"decode(concat(X'0000FEFF', substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))), 'UTF-32')"

    def left_context_sql(index: str) -> str:
        start = f"(ends[{index} + 1] - length(matches[{index}]))"
        return substring_sql(f"greatest({start} - {_CONTEXT_CHARS}, 0)", start)

    # A cue after the previous match takes precedence over the cue before that match.
    cue_context = let(
        f"if({_has_cue_sql(CUES[generator.kind] + NON_PII_CUES, 'gap')}, gap, {left_context_sql('head')})",
        head="heads[no + 1]",
        gap="gap_tails[head]",
    )
    candidates = f"""transform(matches, (value, no) -> named_struct(
        'kind', '{generator.kind}', 'start', ends[no + 1] - length(value), 'end', ends[no + 1], 'value', value,
        'before', {left_context_sql('no')}, 'after', {substring_sql('ends[no + 1]', f'ends[no + 1] + {_CONTEXT_CHARS}')},
        'lead', {cue_context}, 'is_first', heads[no + 1] = no, 'is_last', NOT get(heads, no + 2) <=> heads[no + 1],
        'is_certain', {generator.certain_if is not None}
    ))"""
    valid_candidates = let(
        f"filter({candidates}, found -> {generator.certain_if or 'true'})",
        gaps=f"split(body, r'{generator.pattern}')",
        ends=cumulative_sql(
            "transform(matches, (value, no) -> length(gaps[no]) + length(value))",
            "so_far + number",
        ),
        heads=cumulative_sql(
            f"transform(matches, (value, no) -> if(gaps[no] RLIKE r'{_BETWEEN_ITEMS}', 0, no))",
            "greatest(so_far, number)",
        ),
        gap_tails=f"transform(gaps, gap -> right(gap, {_CONTEXT_CHARS}))",
        wide="encode(body, 'UTF-32')",
    )
    matches = f"if({generator.needs}, regexp_extract_all(body, r'{generator.pattern}', 0), array())"
    return let(f"if(size(matches) = 0, array(), {valid_candidates})", matches=matches)
