"""PII candidate span extraction and labeling functions."""

import ipaddress
import re
import zlib
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_CHARS = 40
CONTEXT_WORDS = 3
CONTEXT_BUCKETS = 64


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given and family names in English, German, Spanish and French.
GIVEN_NAMES = _words(
    "Alice Ana Andreas Anna Antonio Barbara Camille Carlos Carmen Claire Daniel David Elizabeth"
    " Emma Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer John José Juan Julia Klaus"
    " Laura Linda Louis Lucía Manuel Maria Marie Mary María Michael Michel Monika Nathalie Patricia"
    " Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William"
)
FAMILY_NAMES = _words(
    "Becker Bernard Brown Davis Dubois Durand Fernández Fischer García González Johnson Jones"
    " Leroy López Martin Martínez Meyer Miller Moreau Müller Petit Pérez Rodríguez Schmidt"
    " Schneider Smith Sánchez Taylor Wagner Weber Williams Wilson"
)
TITLES = _words(
    "Doña Don Dr Frau Herr Madame Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"
)
# Words indicating that a name refers to a place or institution rather than a person.
INSTITUTIONS = _words(
    "Airport Avenue College Foundation Hospital Museum Park Street University"
)
# Role-based mailbox names and placeholder values.
GENERIC_VALUES = _words(
    "admin changeme example info noreply none null placeholder sales support"
)

# Context keywords that typically precede each kind of PII.
CUES = {
    "email": _words("contact correo courriel email mail reach write"),
    "ip": _words("address client host ip login"),
    "card": _words("amex card carte karte mastercard tarjeta visa"),
    "phone": _words(
        "call fax handy mobile móvil phone tel telefon telephone teléfono téléphone"
    ),
    "iban": _words("account compte cuenta iban konto transfer"),
    "identifier": _words(
        "account ausweis dni licence nif passport pasaporte security ssn"
    ),
    "birth_date": _words(
        "birth birthday born dob geboren nacida nacido naissance né née"
    ),
    "secret": _words("apikey contraseña key passwd password passwort pwd secret token"),
    "address": _words("address adresse at dirección lives wohnt"),
    "name": _words("appelle dear heiße llamo name signed")
    | {title.lower() for title in TITLES},
}
KINDS = tuple(CUES)
# Context keywords that typically precede non-personal numbers and dates.
TECHNICAL_CUES = _words(
    "build doi invoice isbn item order page part published release sku version"
)


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if "0" <= character <= "9"]


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


class PatternRecognizer(NamedTuple):
    """Regex recognizer that extracts group 1 of each `pattern` match as a candidate.

    `hint` is a cheap regex used to prefilter texts. If the `is_certain` validator is set, matches
    that pass it are treated as PII regardless of the votes, and matches that fail it are dropped.
    """

    kind: str
    hint: str
    pattern: str
    is_certain: Callable[[str], bool] | None = None


def _regex_alternation(words: frozenset[str]) -> str:
    return f"(?:{'|'.join(sorted(words))})"


_DIGIT = "[0-9]"
_MAILBOX = "[A-Za-z0-9._%+-]++"
_CAPITALISED = "[A-ZÀ-Þ][a-zß-ÿ]{1,24}"
_AT = r" ?[\[(]at[\])] ?"
_DOT = r"(?: ?[\[(]dot[\])] ?|\.)"
_SECRET_ASSIGNMENT = rf"(?i:{_regex_alternation(CUES['secret'])})[\"']? ?[:=] ?[\"']?"
_TITLED_NAME = (
    rf"\b{_regex_alternation(TITLES)}\.? ({_CAPITALISED}(?: {_CAPITALISED})?)"
)
_FULL_NAME = rf"\b({_regex_alternation(GIVEN_NAMES)}(?: {_CAPITALISED}){{1,2}})"
_HEX = "[0-9A-Fa-f]"
_IPV6_GROUP = f"{_HEX}{{1,4}}"
_IPV6 = "|".join(
    [
        f"(?:{_IPV6_GROUP}:){{7}}{_IPV6_GROUP}",
        f"(?:{_IPV6_GROUP}:){{2,6}}(?::{_IPV6_GROUP}){{1,5}}",
        f"{_IPV6_GROUP}:(?::{_IPV6_GROUP}){{2,6}}",
    ]
)
_MAC_ADDRESS = f"(?:{_HEX}{{2}}:){{5}}{_HEX}{{2}}"
# Credentials with a recognizable format: AWS access keys, GitHub tokens, JWTs and private keys.
_CREDENTIAL = "|".join(
    [
        "AKIA[0-9A-Z]{16}",
        "gh[opsu]_[A-Za-z0-9]{36}",
        r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ]
)

# In the first two patterns, the last alternative consumes a non-matching run in one step to avoid
# retrying the match at every character.
RECOGNIZERS = (
    PatternRecognizer(
        "email",
        "@",
        rf"({_MAILBOX}@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)|{_MAILBOX}",
        bool,
    ),
    PatternRecognizer("ip", _DIGIT, r"([0-9]++(?:\.[0-9]++){3})|[0-9]++", _is_ipv4),
    PatternRecognizer("card", _DIGIT, r"([0-9](?:[ -]?[0-9])++)", _is_card),
    PatternRecognizer("phone", _DIGIT, r"(\+[0-9][ ().0-9-]+[0-9])", _is_phone),
    PatternRecognizer(
        "email",
        _AT,
        rf"\b([\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,4}})",
    ),
    PatternRecognizer("ip", _IPV6, rf"(?<![\w:])({_IPV6})(?!:?\w)"),
    PatternRecognizer(
        "phone",
        _DIGIT,
        r"(?<![\w.-])(\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{3,4})(?![.-]?\w)",
    ),
    PatternRecognizer(
        "iban", _DIGIT, r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"
    ),
    PatternRecognizer(
        "identifier",
        _DIGIT,
        r"\b([0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{0,2}[0-9]{6,12}[A-Z]?)\b",
    ),
    PatternRecognizer(
        "identifier", _MAC_ADDRESS, rf"(?<![\w:])({_MAC_ADDRESS})(?!:?\w)"
    ),
    PatternRecognizer(
        "birth_date",
        _DIGIT,
        r"\b((?:[0-9]{1,2}[./]){2}[0-9]{4}|[0-9]{4}(?:-[0-9]{2}){2})\b",
    ),
    PatternRecognizer(
        "secret", _SECRET_ASSIGNMENT, rf"{_SECRET_ASSIGNMENT}([^\s\"',;]{{6,}})"
    ),
    PatternRecognizer("secret", _CREDENTIAL, rf"(?<![\w-])({_CREDENTIAL})(?!\w)"),
    PatternRecognizer(
        "address",
        _DIGIT,
        rf"\b([0-9]{{1,5}}(?: {_CAPITALISED}){{1,3}} (?:Avenue|Drive|Lane|Road|Street)"
        rf"|(?:(?:Avenida|Calle|Rue)(?: \w{{1,24}}){{1,3}}?,?"
        rf"|{_CAPITALISED}straße) [0-9]{{1,4}})\b",
    ),
    PatternRecognizer("name", _TITLED_NAME, rf"{_TITLED_NAME}\b"),
    PatternRecognizer("name", _FULL_NAME, rf"{_FULL_NAME}\b"),
)


class Candidate(NamedTuple):
    """A candidate PII span.

    Offsets are in code points with an exclusive end. `before` holds the lowercased preceding words.
    """

    kind: str
    start: int
    end: int
    value: str
    before: list[str]
    is_certain: bool


def find_candidates(texts: pa.Array) -> dict[int, list[Candidate]]:
    """Return candidates by row index, ordered by recognizer and then by start offset.

    Rows without candidates are omitted.
    """
    rows_by_hint = {
        hint: pc.indices_nonzero(pc.match_substring_regex(texts, hint)).to_pylist()
        for hint in {recognizer.hint for recognizer in RECOGNIZERS}
    }
    decoded = {row: texts[row].as_py() for row in set().union(*rows_by_hint.values())}
    candidates_by_row: dict[int, list[Candidate]] = {}
    for kind, hint, pattern, validator in RECOGNIZERS:
        for row in rows_by_hint[hint]:
            for match in re.finditer(pattern, decoded[row]):
                if match[1] and (validator is None or validator(match[1])):
                    start, end = match.span(1)
                    context = decoded[row][
                        max(start - CONTEXT_CHARS, 0) : start
                    ].lower()
                    prev_words = re.findall(r"[^\W\d_]+", context)[-CONTEXT_WORDS:]
                    candidate = Candidate(
                        kind, start, end, match[1], prev_words, bool(validator)
                    )
                    candidates_by_row.setdefault(row, []).append(candidate)
    return candidates_by_row


def _vote_validated_format(span: Candidate) -> int:
    if span.kind == "iban":
        return 1 if _is_iban(span.value) else -1
    if span.kind == "ip" and not span.is_certain:
        return 1 if _is_ipv6(span.value) else -1
    return int(span.is_certain)


def _vote_common_format(span: Candidate) -> int:
    pattern = r"\(\d{3}\) \d{3}-\d{4}|\d{3}-\d{2,3}-\d{4}|\d{8}[A-Z]"
    pattern += f"|{_MAC_ADDRESS}|{_CREDENTIAL}"
    return int(
        span.kind in ("email", "address") or bool(re.fullmatch(pattern, span.value))
    )


def _vote_low_diversity(span: Candidate) -> int:
    distinct_chars = set(filter(str.isalnum, span.value))
    if span.kind == "secret":
        return (
            1
            if len(distinct_chars) > 4 and any(map(str.isdigit, distinct_chars))
            else -1
        )
    return -1 if len(distinct_chars) < 3 and span.kind != "name" else 0


def _vote_known_name(span: Candidate) -> int:
    words = span.value.split()
    if span.kind != "name" or not INSTITUTIONS.isdisjoint(words):
        return -int(span.kind == "name")
    return int(words[-1] in FAMILY_NAMES)


def _vote_generic_value(span: Candidate) -> int:
    return -int(re.match(r"\w*", span.value)[0].lower() in GENERIC_VALUES)


def _vote_context_cue(span: Candidate) -> int:
    return int(not CUES[span.kind].isdisjoint(span.before))


def _vote_technical_context(span: Candidate) -> int:
    return -int(not TECHNICAL_CUES.isdisjoint(span.before[-2:]))


# Each labeling function returns 1 (PII), -1 (not PII) or 0 (abstain).
LABELERS = {
    "checked_form": _vote_validated_format,
    "customary_form": _vote_common_format,
    "variety": _vote_low_diversity,
    "known_name": _vote_known_name,
    "impersonal_value": _vote_generic_value,
    "announced": _vote_context_cue,
    "technical_context": _vote_technical_context,
}
_CHARACTER_CLASSES = (str.isdigit, str.isalpha, str.isupper, str.isspace)
NUM_FEATURES = (
    1 + len(LABELERS) + len(KINDS) + len(_CHARACTER_CLASSES) + CONTEXT_BUCKETS
)


class Description(NamedTuple):
    """Span features: labeling function `votes`, plus kind, shape and context for the classifier."""

    votes: list[int]
    kind: int
    shape: list[float]
    context: list[int]

    @classmethod
    def of(cls, span: Candidate) -> "Description":
        """Extract a span's features without retaining any of its raw text."""
        return cls(
            [labeler(span) for labeler in LABELERS.values()],
            KINDS.index(span.kind),
            [
                sum(map(predicate, span.value)) / len(span.value)
                for predicate in _CHARACTER_CLASSES
            ],
            [zlib.crc32(word.encode()) % CONTEXT_BUCKETS for word in span.before],
        )

    def features(self) -> np.ndarray:
        """Build the feature vector: intercept, votes, one-hot kind, shape and multi-hot context."""
        kinds = np.zeros(len(KINDS))
        contexts = np.zeros(CONTEXT_BUCKETS)
        kinds[self.kind] = contexts[self.context] = 1
        return np.concatenate([[1], self.votes, kinds, self.shape, contexts])
