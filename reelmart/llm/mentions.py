"""Detection of text spans that may contain personally identifiable information (PII)."""

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate
from typing import NamedTuple

import regex

MIN_IDENTIFIER_DIGITS = 4


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdecimal()]


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(text: str) -> bool:
    return 8 <= len(_extract_digits(text)) <= 15


def _is_identifier(token: str) -> bool:
    return not token.isalpha() and (
        "@" in token or len(_extract_digits(token)) >= MIN_IDENTIFIER_DIGITS
    )


class SeedRule(NamedTuple):
    kind: str
    pattern: "regex.Pattern"
    is_valid: Callable[[str], bool]


# The lookbehinds do not affect results; they avoid retrying a match at each position of a long run.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
SEED_RULES = (
    SeedRule("email", regex.compile(_EMAIL), bool),
    SeedRule("ip", regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip_address),
    SeedRule("card", regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card_number),
    SeedRule("phone", regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
)
KINDS = tuple(rule.kind for rule in SEED_RULES)

# Every mention contains one of these characters and never spans multiple lines.
TRIGGER = "[0-9@]"
_TRIGGER = re.compile(TRIGGER)
_WORD = r"[\w\p{N}]++"
_AREA_CODE = r"\([0-9]++\)[ -]?(?=[0-9])"
_BRACKETED_SIGN = r" ?[\[({](?i:at|dot)[\])}] ?"
_SPELLED_DOMAIN = rf" (?i:at) {_WORD}(?:-{_WORD})*+(?: (?i:dot) {_WORD})++"
# Alphanumeric runs joined by punctuation, which may be spelled out ("at", "dot"). Digit groups may
# also be joined by a space.
_TOKEN = regex.compile(
    rf"(?:@|{_AREA_CODE})?{_WORD}(?:(?:[-./:@]|(?<=[0-9]) (?=[0-9])|{_BRACKETED_SIGN}){_WORD})*+"
    rf"(?:{_SPELLED_DOMAIN})?"
)


class Mention(NamedTuple):
    """A candidate PII span.

    ``kind`` identifies the seed rule that accepted it, if any. ``is_refused`` is true if it
    matched a rule's pattern but failed validation.
    """

    start: int
    end: int
    kind: str | None = None
    is_refused: bool = False


def _find_mentions_in_line(line: str) -> Iterator[Mention]:
    seeds, rejected_ends = [], set()
    for rule in SEED_RULES:
        for match in rule.pattern.finditer(line):
            if rule.is_valid(match[0]):
                seeds.append(Mention(*match.span(), rule.kind))
            elif len(_extract_digits(match[0])) >= 16 or rule.kind != "card":
                rejected_ends.add(match.end())
    seeds.sort()
    yield from seeds
    prefix_max_ends = [0, *accumulate((seed.end for seed in seeds), max)]
    for token in _TOKEN.finditer(line):
        start, end = token.span()
        if (
            _is_identifier(token[0])
            and prefix_max_ends[bisect_left(seeds, (end,))] <= start
        ):
            yield Mention(start, end, is_refused=end in rejected_ends)


def find_mentions(text: str) -> Iterator[Mention]:
    """Yield seed rule matches and all other tokens that look like identifiers."""
    line_offset = 0
    for line in text.split("\n"):
        if _TRIGGER.search(line):
            for mention in _find_mentions_in_line(line):
                yield mention._replace(
                    start=line_offset + mention.start, end=line_offset + mention.end
                )
        line_offset += len(line) + 1


def find_non_mention_tokens(text: str) -> Iterator[tuple[int, int]]:
    """Yield the span of every token that does not overlap a mention, regardless of its content."""
    mention_spans = sorted(mention[:2] for mention in find_mentions(text))
    prefix_max_ends = [0, *accumulate((end for _, end in mention_spans), max)]
    for token in _TOKEN.finditer(text):
        start, end = token.span()
        if prefix_max_ends[bisect_left(mention_spans, (end,))] <= start:
            yield start, end


def get_token_shape(value: str) -> str:
    """Replace each digit with ``9`` and each run of letters with ``a``: ``AB-12`` gives ``a-99``."""
    return re.sub(r"[^\W\d_]+", "a", re.sub(r"\d", "9", value))
