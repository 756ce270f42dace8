"""PII candidate patterns and the regex, gazetteer and context labeling functions that vote on them.

All patterns run in linear time and without recursion: they match only from the start of a run of
their leading characters, and their repeated groups are possessive.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers for English, German, French and Spanish.
GIVEN_NAMES = """
    Ahmed Alejandro Alice Andrew Anna Antonio Barbara Carlos Carmen Catherine Charles Christopher
    Claire Daniel David Elizabeth Emily Emma Fatima Francisco François Hans Isabel Jacques James
    Jane Javier Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lucía
    Luis Manuel Margaret Maria María Marie Mary Matthew Michael Michel Miguel Mohammed Monika
    Nathalie Olivia Patricia Paul Pedro Peter Philippe Pierre Richard Robert Sabine Sarah Sophie
    Stefan Susan Thomas Ursula William Wolfgang
"""
STREET_WORDS = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Terrace"
)
MAIL_PROVIDERS = (
    "aol gmail gmx hotmail icloud orange outlook proton protonmail web yahoo"
)
ROLE_MAILBOXES = (
    "abuse admin contact info no-reply noreply postmaster sales support webmaster"
)
NON_NAME_WORDS = """
    Airport And Avenue Bank Church City College Company Corporation Foundation Hospital Hotel Inc
    Institute Island Lake License Ltd Museum Of Park Prize Public River Road Saint San Santa School
    Station Street The University
"""

# Words that precede a name, and words that indicate a number is not PII.
SALUTATIONS = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Monsieur Madame Señor Señora Dear Contact Call"
NON_PII_CUES = (
    "build commit invoice isbn item model order part ref serial sku tracking version"
)

CONTEXT_CHARACTERS = 40


class PiiKind(NamedTuple):
    """A PII type: its candidate pattern and the rules each labeler applies to a match.

    ``hint`` is a cheap prefilter pattern that matches every text containing a candidate. A ``base``
    kind is classified by ``is_valid`` alone; votes on its candidates are used only for training.
    """

    name: str
    pattern: str
    hint: str
    cues: str
    is_valid: Callable[[Column], Column] | None = None
    known: str | None = None
    ordinary: str | None = None
    base: bool = False


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    values = F.transform(F.split(F.reverse(_extract_digits(match)), ""), luhn_value)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def _is_ip(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_iban(match: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rotated = F.regexp_replace(F.translate(match, " ", ""), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        cues="e-?mail mail contact write courriel correo",
        is_valid=lambda match: F.lit(True),
        known=rf"(?i)@{_regex_alternation(MAIL_PROVIDERS)}\.|^{_regex_alternation(GIVEN_NAMES)}\b",
        ordinary=rf"(?i)^{_regex_alternation(ROLE_MAILBOXES)}@",
        base=True,
    ),
    PiiKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint="[0-9]",
        cues="ip address host client login",
        is_valid=_is_ip,
        ordinary=r"^(?:0|127|255)\.",
        base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){15,}+",
        hint="[0-9]",
        cues="card visa mastercard karte carte tarjeta",
        is_valid=lambda match: (F.length(_extract_digits(match)) <= 19)
        & _passes_luhn(match),
        known="^(?:4|5[1-5]|2[2-7]|35|6011|62|65)",
        base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="[0-9]",
        cues="call cell fax mobile phone tel telefon téléphone teléfono",
        is_valid=lambda match: F.length(_extract_digits(match)).between(8, 15),
        known=r"^\+(?:1|33|34|41|43|44|49|52|61|91)",
        base=True,
    ),
    PiiKind(
        "local_phone",
        r"(?<![\w+(.-])(?<![0-9] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}"
        r"(?![ .-]?[0-9]|\w)",
        hint="[0-9]",
        cues="call cell fax mobile phone tel telefon téléphone teléfono",
        is_valid=lambda match: F.when(match.rlike(r"[(.-]"), match.rlike(r"^\(?[2-9]")),
        ordinary=r"^\(?8(?:00|33|44|55|66|77|88)",
    ),
    PiiKind(
        "short_card",
        r"(?<![\w+])(?<![0-9)][ -])3(?:[ -]?[0-9]){13,14}+(?![ -]?[0-9]|\w)",
        hint="[0-9]",
        cues="card amex diners karte carte tarjeta",
        is_valid=_passes_luhn,
    ),
    PiiKind(
        "social_security",
        r"(?<![\w+-])(?<![0-9] )[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?\w)",
        hint="[0-9]",
        cues="ssn social security",
        is_valid=lambda match: ~match.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    PiiKind(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[A-Z0-9]{1,3})?(?!\w)",
        hint="[0-9]",
        cues="iban account konto compte cuenta",
        is_valid=_is_iban,
    ),
    PiiKind(
        "birth_date",
        r"(?<![\w./-])(?:[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)[0-9]{2}"
        r"|(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9])(?![./-]?\w)",
        hint="[0-9]",
        cues="born birth birthday dob geboren née? naissance nacid[ao] nacimiento",
    ),
    PiiKind(
        "address",
        r"(?<![\w.+-])(?<![0-9] )[1-9][0-9]{0,4}+(?: \p{Lu}\p{Ll}++){2,4}+",
        hint="[0-9]",
        cues="address lives? living resides?",
        known=rf" {_regex_alternation(STREET_WORDS)}$",
    ),
    PiiKind(
        "person",
        rf"\p{{Lu}}(?<![\p{{L}}\p{{N}}].)\p{{Ll}}++(?= \p{{Lu}})(?<!{_regex_alternation(SALUTATIONS)})"
        r"(?: \p{Lu}\p{Ll}++){1,3}+",
        hint="",
        cues=rf"(?:name\sis|name(?=:)|{_regex_alternation(SALUTATIONS)}(?<!Contact|Call))(?=\W*$)",
        known=rf"(?:^| )({_regex_alternation(GIVEN_NAMES)}) (?!\1(?: |$))",
        ordinary=rf"(?:^| ){_regex_alternation(NON_NAME_WORDS)}(?: |$)",
    ),
)

LABELERS = ("format", "repetition", "known_word", "ordinary_word", "cue", "other_use")
CONTEXT_FEATURES = ("after_colon", "after_lower_case", "before_punctuation")


def apply_labelers(kind: PiiKind, match: Column, left_context: Column) -> Column:
    """Return the ``LABELERS`` votes for a candidate: 1 for PII, -1 for non-PII, 0 to abstain."""

    def vote(text: Column, pattern: str | None, label: int) -> Column:
        return F.when(text.rlike(pattern), label).otherwise(0) if pattern else F.lit(0)

    is_valid = kind.is_valid(match) if kind.is_valid else F.lit(None)
    return F.array(
        F.coalesce(is_valid.cast("int") * 2 - 1, F.lit(0)),
        vote(match, r"^\W*+(\d)(?:\W*+\1)++$|(?<!\S)(\p{L}++) \2(?!\S)", -1),
        vote(match, kind.known, 1),
        vote(match, kind.ordinary, -1),
        vote(
            left_context, rf"(?iU)\b{_regex_alternation(kind.cues)}\b[^\n]{{0,20}}\z", 1
        ),
        vote(
            left_context,
            rf"(?i)\b{_regex_alternation(NON_PII_CUES)}(?: id| no| number)?\W{{0,3}}\z",
            -1,
        ),
    )


def extract_context_features(left_context: Column, right_context: Column) -> Column:
    """Return a candidate's ``CONTEXT_FEATURES``, which feed the classifier but no labeler."""
    features = (
        left_context.rlike(r": *\z"),
        left_context.rlike(r"\p{Ll} \z"),
        right_context.rlike(r"^(?:[.,;)\n]|\z)"),
    )
    return F.array(*(feature.cast("int") for feature in features))
