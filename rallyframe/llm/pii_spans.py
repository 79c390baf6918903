"""Extraction of candidate PII spans, and the labeling functions that vote on them.

The four base kinds are defined solely by a regex and an optional validator. The other patterns are
deliberately permissive and only generate candidates. Every pattern runs in linear time.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

YES, ABSTAIN, NO = 1, 0, -1
_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 3

# Gazetteers: common given names, top-level domains, card issuer prefixes, IBAN country codes
# and API key prefixes.
_GIVEN_NAMES = """
    Ahmed Alice Ana Andrea Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena
    Elizabeth Emily Emma Fatima François Hans Isabel James Jane Javier Jean Jennifer John José Juan
    Julia Jürgen Karl Laura Linda Lucía Luis Maria María Marie Mary Michael Michel Mohammed Monika
    Nathalie Olivia Patricia Paul Peter Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan
    Thomas Ursula William Wolfgang
""".split()
_KNOWN_NAME_PATTERN = rf"^(?:{'|'.join(_GIVEN_NAMES)}) "
_KNOWN_DOMAIN_PATTERN = r"(?i)\b(?:com|org|net|edu|gov|io|de|fr|es|uk)$"
_KNOWN_ISSUER_PATTERN = r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"
_KNOWN_COUNTRY_PATTERN = r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)"
_KEY_PREFIX_PATTERN = r"(?:AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk[-_]|xox[abp]-)"

# Context keywords that indicate a kind of PII, or a non-PII string with a similar format.
_EMAIL_CUES = "email mail contact write courriel correo"
_IP_CUES = "ip address host client login"
_CARD_CUES = "card visa mastercard amex account karte konto carte compte tarjeta cuenta"
_PHONE_CUES = "phone tel telephone mobile call fax telefon téléphone teléfono"
_SECRET_CUES = "password passwd passwort secret token key apikey bearer"
_TITLES = (
    "mr mrs ms miss dr prof herr frau monsieur madame señor señora name dear signed"
)
_NON_PII_CUES = (
    "version release isbn commit sha md checksum hash uuid order serial sku part"
)
_COMMON_WORDS = """
    a an and der des die das du el en for in la las le les los new of on the this to un und une
    city company general license public street university
"""


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _has_valid_octets(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _passes_luhn(text: str) -> bool:
    digits = _extract_digits(text)
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _has_phone_length(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15


def _passes_mod_97(text: str) -> bool:
    iban = text.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` only runs on texts that match the ``trigger`` prefilter. The span is its last
    capture group, or the whole match if it has none. ``usual`` is the strict format regex,
    ``known`` is the gazetteer regex and ``check`` is a validator, such as a checksum.
    """

    name: str
    trigger: str
    pattern: str
    cues: str
    usual: str | None = None
    known: str | None = None
    check: Callable[[str], bool] | None = None


BASE_KINDS = (
    PiiKind(
        "email",
        "@",
        # The second alternative consumes a non-address run so it is not retried at every offset.
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+",
        _EMAIL_CUES,
        usual=r".{1,64}@.*\.[A-Za-z]{2,}",
        known=_KNOWN_DOMAIN_PATTERN,
    ),
    PiiKind(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _IP_CUES,
        usual=r"[1-9][0-9]{1,2}(?:\.[0-9]{1,3}){3}",
        check=_has_valid_octets,
    ),
    PiiKind(
        "card",
        "[0-9]",
        r"[0-9](?:[ -]?[0-9])++",
        _CARD_CUES,
        usual=r"[0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3}",
        known=_KNOWN_ISSUER_PATTERN,
        check=_passes_luhn,
    ),
    PiiKind(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _PHONE_CUES,
        usual=r"\+[1-9].*",
        check=_has_phone_length,
    ),
)
EXTENDED_KINDS = (
    PiiKind(
        "spelled_email",
        r"[\[(]at[\])]| dot ",
        r"(?<![\w.+-])[\w.+-]{1,64}+(?: ?[\[(]at[\])] ?| at )[\w-]{1,63}+"
        r"(?:(?: ?[\[(]dot[\])] ?| dot |\.)[\w-]{1,63}+){1,4}",
        _EMAIL_CUES,
        usual=r".*(?:[\[(]at[\])]| dot ).*",
        known=_KNOWN_DOMAIN_PATTERN,
    ),
    PiiKind(
        "ipv6",
        "[0-9]",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])",
        _IP_CUES,
        usual=r"(?:\w+:){7}\w+|.*::.*",
        known=r"(?i)^(?:2[0-9a-f]{3}|fe80|fd[0-9a-f]{2}):",
    ),
    PiiKind(
        "account_number",
        "[0-9]",
        r"(?<![0-9])(?:[0-9]{12,19}|[0-9]{4}(?:[ .-][0-9]{4}){3})(?![0-9])",
        _CARD_CUES,
        usual=r"[0-9]{15,16}|[0-9]{4}(?:[ .-][0-9]{4}){3}",
        known=_KNOWN_ISSUER_PATTERN,
        check=_passes_luhn,
    ),
    PiiKind(
        "dialled_number",
        "[0-9]",
        r"(?:\+[0-9]{1,3}[ .-]|(?<![0-9.]))(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])"
        r"[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
        _PHONE_CUES,
        usual=r"\+.*|0.*|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}",
        check=_has_phone_length,
    ),
    PiiKind(
        "national_id",
        "[0-9]",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        "ssn social security taxpayer",
        usual=r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
    ),
    PiiKind(
        "iban",
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b",
        f"iban {_CARD_CUES}",
        known=_KNOWN_COUNTRY_PATTERN,
        check=_passes_mod_97,
    ),
    PiiKind(
        "secret",
        f"[0-9]|{_KEY_PREFIX_PATTERN}",
        rf"(?<![\w-])(?:{_KEY_PREFIX_PATTERN}[A-Za-z0-9_-]{{16,}}+"
        r"|(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{8,}+)",
        _SECRET_CUES,
        usual=rf"{_KEY_PREFIX_PATTERN}.{{16,}}|[A-Za-z0-9]{{16,}}",
    ),
    PiiKind(
        "person",
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        r"\b(?=([A-ZÀ-Þ][a-zß-ÿ]{1,20} [A-ZÀ-Þ][a-zß-ÿ]{1,20})\b)",
        _TITLES,
        known=_KNOWN_NAME_PATTERN,
    ),
)
KINDS = BASE_KINDS + EXTENDED_KINDS


class Span(NamedTuple):
    """A match over the code point range ``[start, end)``. ``kind`` is an index into `KINDS`."""

    start: int
    kind: int
    end: int
    text: str
    before: list[str]
    after: list[str]

    @property
    def is_base(self) -> bool:
        return self.kind < len(BASE_KINDS)


def find_spans(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield the row index, text and sorted spans of each text with base or candidate spans."""
    trigger_masks = {
        trigger: pc.match_substring_regex(texts, trigger).to_numpy(zero_copy_only=False)
        for trigger in {kind.trigger for kind in KINDS}
    }
    for row_idx in np.flatnonzero(
        np.any(list(trigger_masks.values()), axis=0)
    ).tolist():
        text, spans = texts[row_idx].as_py(), []
        base_span_mask = bytearray(len(text))
        for kind_idx, kind in enumerate(KINDS):
            if not trigger_masks[kind.trigger][row_idx]:
                continue
            for match in re.finditer(kind.pattern, text):
                start, end = match.span(match.re.groups)
                if start < 0:
                    continue
                if kind_idx >= len(BASE_KINDS):
                    if base_span_mask.find(0, start, end) >= 0:
                        spans.append(_build_span(text, kind_idx, start, end))
                elif not kind.check or kind.check(text[start:end]):
                    base_span_mask[start:end] = b"\1" * (end - start)
                    spans.append(_build_span(text, kind_idx, start, end))
        if spans:
            yield row_idx, text, sorted(spans)


def _build_span(text: str, kind: int, start: int, end: int) -> Span:
    words_before = re.findall(
        r"[^\W\d_]+", text[max(0, start - _CONTEXT_CHARS) : start].lower()
    )
    words_after = re.findall(r"[^\W\d_]+", text[end : end + _CONTEXT_CHARS].lower())
    return Span(
        start,
        kind,
        end,
        text[start:end],
        words_before[-_CONTEXT_WORDS:],
        words_after[:1],
    )


def _vote_strict_format(span: Span, kind: PiiKind) -> int:
    return (
        ABSTAIN
        if not kind.usual
        else YES if re.fullmatch(kind.usual, span.text) else NO
    )


def _vote_validator(span: Span, kind: PiiKind) -> int:
    return ABSTAIN if not kind.check else YES if kind.check(span.text) else NO


def _vote_placeholder(span: Span, kind: PiiKind) -> int:
    words = span.text.split()
    is_repeated_word = len(words) > 1 and len(set(words)) == 1
    return (
        NO if is_repeated_word or re.search(r"(?i)x{6}|0{10}", span.text) else ABSTAIN
    )


def _vote_gazetteer(span: Span, kind: PiiKind) -> int:
    return (
        ABSTAIN if not kind.known else YES if re.search(kind.known, span.text) else NO
    )


def _vote_key_prefix(span: Span, kind: PiiKind) -> int:
    return (
        YES
        if kind.name == "secret" and re.match(_KEY_PREFIX_PATTERN, span.text)
        else ABSTAIN
    )


def _vote_common_word(span: Span, kind: PiiKind) -> int:
    common_words = set(span.text.lower().split()) & {
        *_COMMON_WORDS.split(),
        *_TITLES.split(),
    }
    return NO if kind.name == "person" and common_words else ABSTAIN


def _vote_context_cue(span: Span, kind: PiiKind) -> int:
    return YES if set(span.before) & set(kind.cues.split()) else ABSTAIN


def _vote_non_pii_cue(span: Span, kind: PiiKind) -> int:
    return NO if set(span.before[-2:]) & set(_NON_PII_CUES.split()) else ABSTAIN


LABELERS: dict[str, Callable[[Span, PiiKind], int]] = {
    "regex_usual_format": _vote_strict_format,
    "regex_arithmetic": _vote_validator,
    "regex_filler": _vote_placeholder,
    "gazetteer_known_part": _vote_gazetteer,
    "gazetteer_key_prefix": _vote_key_prefix,
    "gazetteer_ordinary_word": _vote_common_word,
    "context_cue": _vote_context_cue,
    "context_harmless_cue": _vote_non_pii_cue,
}


def votes_on(span: Span) -> list[int]:
    return [labeler(span, KINDS[span.kind]) for labeler in LABELERS.values()]
