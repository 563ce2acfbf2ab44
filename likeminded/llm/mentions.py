"""Extract personal data (PII) in known formats, and other candidate identifiers, from one text."""

from collections.abc import Iterator
from typing import NamedTuple

import regex
from xxhash import xxh3_128_digest

# Prefilter: a text can only contain mentions if it matches this pattern.
TRIGGER = r"[0-9@]|[\[(]at[\])]"

_CONTEXT_CHARS = 64
_CONTEXT_TOKEN = regex.compile(r"\w+|[^\w\s]")
_DIGITS = regex.compile(r"[0-9]+")

_PART = r"[A-Za-z0-9_.@:%+\[\]()-]"
_CODE = rf"(?<!{_PART})(?={_PART}*?(?:{TRIGGER}))(?={_PART}*?[A-Za-z]){_PART}++"
_NUMBER = r"\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,}"
_CANDIDATE = regex.compile(f"{_CODE}|{_NUMBER}")
_AT_SIGN_PATTERN = regex.compile(r".(?:@|[\[(]at[\])]).")
_MIN_CHARS, _MIN_DIGITS = 7, 3


class Mention(NamedTuple):
    """A span in code points, with its ``kind`` (seeds only), value digest and context patterns."""

    kind: int | None
    start: int
    end: int
    instance: bytes
    patterns: list[str]


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _is_ip(value: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


# Regex and validator for each known format. When a match attempt fails, the rest of that run of
# characters would fail too; (*SKIP) and the lookbehind skip it, which keeps the search linear.
_SEED_RULES = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}
KINDS = tuple(_SEED_RULES)


def find_mentions(text: str) -> Iterator[Mention]:
    """Yield seeds ordered by kind and position, then the candidates that don't overlap a seed."""
    seed_mask = bytearray(len(text))
    for kind, (pattern, is_valid) in enumerate(_SEED_RULES.values()):
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                seed_mask[match.start() : match.end()] = b"\1" * len(match[0])
                yield _build_mention(text, kind, *match.span())
    for match in _CANDIDATE.finditer(text):
        value = _strip_punctuation(match[0])
        start = match.start() + match[0].index(value)
        looks_like_id = len(
            _extract_digits(value)
        ) >= _MIN_DIGITS or _AT_SIGN_PATTERN.search(value)
        if (
            len(value) >= _MIN_CHARS
            and looks_like_id
            and seed_mask.find(1, *match.span()) < 0
        ):
            yield _build_mention(text, None, start, start + len(value))


def _strip_punctuation(value: str) -> str:
    """Strip surrounding punctuation, keeping the opening parenthesis of a leading area code."""
    value = value.rstrip("_.@:%+[]()-")
    return value.lstrip("_.@:%[])-" if ")" in value else "_.@:%[]()-")


def _build_mention(text: str, kind: int | None, start: int, end: int) -> Mention:
    before = _tokenize_context(text[max(0, start - _CONTEXT_CHARS) : start])
    after = _tokenize_context(text[end : end + _CONTEXT_CHARS])
    patterns = [
        " ".join([*before[len(before) - n_before :], "<>", *after[:n_after]])
        for n_before, n_after in ((1, 0), (2, 0), (3, 0), (1, 1), (0, 1), (0, 2))
        if n_before <= len(before) and n_after <= len(after)
    ]
    return Mention(
        kind, start, end, xxh3_128_digest(text[start:end].lower().encode()), patterns
    )


def _tokenize_context(text: str) -> list[str]:
    return _CONTEXT_TOKEN.findall(_DIGITS.sub("0", text.lower()))
