"""Rule-based PII detection using regex patterns and validators."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A range of text in code point offsets; `end` is exclusive."""

    kind: str
    start: int
    end: int


class Rule(NamedTuple):
    """The detection rule for one kind of PII.

    Attributes:
        pattern: the regex for the standard format.
        is_valid: validates a match of the pattern.
        is_plausible: the minimum check that a value in any other format must pass.
    """

    pattern: regex.Pattern
    is_valid: Callable[[str], bool]
    is_plausible: Callable[[str], bool]


def extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if "0" <= char <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _make_matcher(pattern: str) -> Callable[[str], bool]:
    compiled = regex.compile(pattern, regex.IGNORECASE)
    return lambda text: compiled.fullmatch(text) is not None


# The lookbehinds do not affect the matches. They stop the search from restarting at every character
# of a long word or number, which would take quadratic time.
RULES: Mapping[str, Rule] = {
    "email": Rule(
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        lambda text: True,
        _make_matcher(
            r"[\w.%+-]++ ?(?:@|[\[(]at[\])]|\bat\b) ?"
            r"[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?| dot )[\w-]++)++"
        ),
    ),
    "ip": Rule(
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ip_address,
        _make_matcher(
            r"[0-9]{1,3}(?:\[\.\][0-9]{1,3}){3}|[0-9a-f]{1,4}(?::[0-9a-f]{0,4}){3,7}"
        ),
    ),
    "card": Rule(
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
        _make_matcher(r"[0-9](?:[ .-]?[0-9]){14,18}"),
    ),
    "phone": Rule(
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(extract_digits(text)) <= 15,
        _make_matcher(r"\+?(?:[ ()./-]{0,2}[0-9]){9,15}"),
    ),
}
KINDS = tuple(RULES)

# Every pattern match contains at least one of these characters.
_TRIGGER_CHARS = "@0123456789"


def rule_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, excluding those that fail validation."""
    if not any(char in text for char in _TRIGGER_CHARS):
        return []
    return [
        Span(kind, *match.span())
        for kind, rule in RULES.items()
        for match in rule.pattern.finditer(text)
        if rule.is_valid(match[0])
    ]
