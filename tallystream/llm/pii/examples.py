"""Synthetic labelled sentences for training a detector when no annotated text is available."""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallystream.llm.pii.candidates import (
    CUES,
    NON_PII_CUES,
    digits_sql,
    iban_remainder_sql,
)

# Each placeholder in a mask is replaced by a random character from its alphabet. A trailing `!` is a
# valid Luhn check digit and a trailing `¡` an invalid one; `??` stands for the IBAN check digits.
_MASK_ALPHABETS = {
    "#": string.digits,
    "$": "3456",
    "%": "0123456789abcdef",
    "~": string.ascii_lowercase,
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}
_FILLERS = (
    "",
    "see",
    "and then",
    "it was",
    "voici le",
    "das ist",
    "para el",
    "as noted in",
    "thanks,",
    "new",
    "|",
)
_CUE_SEPARATORS = (" ", " ", ": ", " is ", " = ", ' = "', "=", " no. ")


class _ExampleFormat(NamedTuple):
    kind: str
    """The PII kind, or an empty string for a negative example."""

    mask: str
    cues: Sequence[str]


def _unambiguous_formats(kind: str, *masks: str) -> list[_ExampleFormat]:
    """Return formats that are PII with or without a cue."""
    return [
        _ExampleFormat(kind, mask, cues)
        for mask in masks
        for cues in (CUES[kind], _FILLERS)
    ]


def _ambiguous_formats(kind: str, *masks: str) -> list[_ExampleFormat]:
    """Return formats that are PII only after a matching cue, along with their negative counterparts."""
    return [
        _ExampleFormat(kind, mask, CUES[kind]) for mask in masks
    ] + _non_pii_formats(*masks)


def _non_pii_formats(*masks: str) -> list[_ExampleFormat]:
    return [
        _ExampleFormat("", mask, cues)
        for mask in masks
        for cues in (NON_PII_CUES, _FILLERS)
    ]


_EXAMPLE_FORMATS = [
    *_unambiguous_formats(
        "email",
        "~~~~ [at] ~~~~~ [dot] com",
        "~~~.~~~~(at)~~~~~~.org",
        "~~é~~@~~~~~.fr",
        "~~~~##@~~~~.~~~~~~.net",
    ),
    *_non_pii_formats("~~~~@localhost", "~~~~~@#x", "~~~~~~@latest", "~~~@" + "~" * 40),
    *_unambiguous_formats(
        "ip",
        "2001:db8:%%%%:%%%%:%%%:%%%%:%%%%:%%%%",
        "2001:db8::%%%%:%%%",
        "fe80::%%%%:%%%%:%%%%:%%%%",
    ),
    *_non_pii_formats("1#:3#:4#", "#:2#:0#", "%%::%%%", "0#:1#:2#:1#"),
    *_unambiguous_formats(
        "card",
        "$##############!",
        "$### #### #### ###!",
        "$###-####-####-###!",
        "$###.####.####.###!",
    ),
    *_unambiguous_formats("card", "37## ###### ####!", "34############!"),
    *_ambiguous_formats("card", "$##############¡", "$### #### #### ###¡"),
    *_non_pii_formats(
        "###############¡", "978##########", "1############", "#################¡"
    ),
    *_unambiguous_formats(
        "phone",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
        "(0##) #### ####",
    ),
    *_ambiguous_formats(
        "phone", "##########", "### ### ###", "0###/######", "###-####", "###########"
    ),
    *_non_pii_formats(
        "20##-0#-1#",
        "1#.0#.20##",
        "19##-20##",
        "## ### ###",
        "#####.##",
        "######",
        "########",
        "##.###.###",
    ),
    *_non_pii_formats("3##.4##.##.###", "## ## ##"),
    *(_ExampleFormat("", mask, CUES["phone"]) for mask in ("20##-0#-1#", "1#.0#.20##")),
    *_unambiguous_formats("national_id", "###-##-####"),
    *_ambiguous_formats("national_id", "#########", "### ## ####"),
    *_unambiguous_formats(
        "iban",
        "DE??##################",
        "DE?? #### #### #### #### ##",
        "GB?? ^^^^ #### #### #### ##",
    ),
    *_unambiguous_formats("iban", "ES??####################"),
    *_non_pii_formats("^^############", "^^##^^^^########", "^^## #### #### ####"),
    *_unambiguous_formats(
        "secret",
        "sk-#*******************************",
        "ghp_#***********************************",
        "AKIA#^^^^^^^^#^^^^^^",
    ),
    *_ambiguous_formats(
        "secret",
        "%" * 32,
        "%" * 40,
        "%" * 64,
        "#" + "*" * 23,
        "#" + "*" * 39,
        "#^" * 20,
    ),
    *_ambiguous_formats("secret", "%%%%%%%%-%%%%-4%%%-%%%%-%%%%%%%%%%%%"),
    *_non_pii_formats("#" * 21, "#" * 32, "#" * 100),
    *_non_pii_formats(
        "~~~/~~~~~~/20##/~~~~~-~~~~",
        "~~~~~~_~~~~~~~_~~~~_v#",
        "~~~~-~~~~~~-~~~-~~~~~-20##",
    ),
]


def generate_synthetic_examples(
    spark: SparkSession, per_form: int = 40, seed: int = 0
) -> DataFrame:
    """Return (text, spans) rows, each a sentence containing one PII value or one non-PII look-alike."""

    def random_choice_sql(choices: str, salt: str) -> str:
        return f"{choices}[pmod(hash({seed}, id, {salt}), size({choices}))]"

    formats = ", ".join(
        f"struct('{fmt.kind}' AS kind, '{fmt.mask}' AS mask, {_array_sql(fmt.cues)} AS cues)"
        for fmt in _EXAMPLE_FORMATS
    )
    alphabets = ", ".join(
        f"'{placeholder}', '{alphabet}'"
        for placeholder, alphabet in _MASK_ALPHABETS.items()
    )
    random_char = random_choice_sql(
        f"split(coalesce(try_element_at(map({alphabets}), sign), sign), '')", "place"
    )
    luhn_digit = f"get(filter(sequence(0, 9), digit -> luhn_check(concat({digits_sql('drawn')}, digit))), 0)"
    iban_digits = (
        f"""lpad(98 - {iban_remainder_sql("replace(drawn, '??', '00')")}, 2, '0')"""
    )
    return (
        spark.range(
            0,
            per_form * len(_EXAMPLE_FORMATS),
            1,
            spark.sparkContext.defaultParallelism,
        )
        .selectExpr(
            "id",
            f"inline(slice(array({formats}), int(id % {len(_EXAMPLE_FORMATS)}) + 1, 1))",
        )
        .selectExpr(
            "*",
            f"explode(array(array_join(transform(split(mask, ''), (sign, place) -> {random_char}), ''))) AS drawn",
        )
        .selectExpr(
            "kind",
            f"concat({random_choice_sql(_array_sql(_FILLERS), '-1')}, ' ', {random_choice_sql('cues', '-2')}, {random_choice_sql(_array_sql(_CUE_SEPARATORS), '-3')}) AS lead",
            f"""replace(replace(replace(drawn, '??', {iban_digits}), '!', string({luhn_digit})),
                '¡', string(({luhn_digit} + 1 + id % 9) % 10)) AS value""",
            f"concat({random_choice_sql(_array_sql([' ', '. ', ', ']), '-4')}, {random_choice_sql(_array_sql(_FILLERS), '-5')}) AS tail",
        )
        .selectExpr(
            "concat(lead, value, tail) AS text",
            "if(kind = '', array(), array(struct(kind, length(lead) AS start, length(lead || value) AS end))) AS spans",
        )
    )


def _array_sql(values: Sequence[str]) -> str:
    return f"split('{';'.join(values)}', ';')"
