"""Detection, validation and format-preserving pseudonymization for each type of PII.

A pseudonymizer takes the text matched by its pattern and returns a replacement in the same format,
or None if the value is invalid. Only month names can change length. Formatting does not affect the
permutation, so the same value written in two ways maps to the same pseudonym.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from textgate.llm.feistel import FeistelPermuter

FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()
# Value ranges of IPv4 octets with one, two and three digits.
OCTET_RANGES = (range(10), range(10, 100), range(100, 256))
# North American area codes and exchange codes cannot start with 0 or 1.
NANP_ALPHABETS = [digits[2:], digits, digits] * 2 + [digits] * 4
SECRET_NAMES = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "apikey",
    "access_key",
)
# Long secrets are permuted in chunks of this many characters.
SECRET_CHUNK_LENGTH = 256
MONTHS = (
    "January February March April May June July August September October November December"
).split()
# Country codes from the IBAN registry, keyed by IBAN length.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Non-ASCII letters and marks, for scripts written with and without spaces between words.
SPACED_SCRIPT_RANGES = (
    "\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u0dff\u10a0-\u135f\u1e00-\u1fff\uac00-\ud7a3"
)
UNSPACED_SCRIPT_RANGES = "\u0e00-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"


class PiiFormat(NamedTuple):
    """A PII format. `pattern` has a single capture group: the text that `disguise` replaces."""

    kind: str
    pattern: str
    disguise: Callable[[str, FeistelPermuter], str | None]


def _pseudonymize_email(address: str, permuter: FeistelPermuter) -> str:
    """Pseudonymize all but the top-level domain. Addresses that share a domain still do."""
    lowercased = "".join(map(_to_reversible_lowercase, address))
    mailbox, _, domain = lowercased.rpartition("@")
    domain_name, _, tld = domain.rpartition(".")
    permuted = _permute_by_char_class(
        mailbox, permuter, "mailbox"
    ), _permute_by_char_class(domain_name, permuter, "domain")
    aligned_chars = zip("{}@{}.{}".format(*permuted, tld), address, lowercased)
    return "".join(
        new if old == lower else new.upper() for new, old, lower in aligned_chars
    )


def _to_reversible_lowercase(symbol: str) -> str:
    """Lowercase a character only if uppercasing the result restores the original."""
    return symbol.lower() if symbol.lower().upper() == symbol else symbol


def _pseudonymize_secret(value: str, permuter: FeistelPermuter) -> str:
    """Pseudonymize a secret, preserving whether or not it is hexadecimal."""

    def is_hex(symbols: Iterable[str]) -> bool:
        return set(symbols).isdisjoint(ascii_lowercase[6:] + ascii_uppercase[6:])

    def permute_chunk(chunk: str) -> str:
        if is_hex(chunk):
            return _permute_by_char_class(chunk, permuter, "hex secret", letters=6)
        return _permute_by_char_class(
            chunk, permuter, "secret", accept=lambda symbols: not is_hex(symbols)
        )

    chunks = (
        value[start : start + SECRET_CHUNK_LENGTH]
        for start in range(0, len(value), SECRET_CHUNK_LENGTH)
    )
    return "".join(map(permute_chunk, chunks))


def _pseudonymize_access_key(value: str, permuter: FeistelPermuter) -> str:
    return _permute_by_char_class(value, permuter, "access key")


def _pseudonymize_iban(written: str, permuter: FeistelPermuter) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and recomputing the check digits."""
    compact = re.sub("[ -]", "", written)
    country, account = compact[:2], compact[4:]
    if compact[2:4] != _iban_check_digits(country, account):
        return None
    account = _permute_by_char_class(account, permuter, country)
    return _fill_slots(
        written, country + _iban_check_digits(country, account) + account, r"\w"
    )


def _iban_check_digits(country: str, account: str) -> str:
    numeric_value = int(
        "".join(str(int(symbol, 36)) for symbol in f"{account}{country}00")
    )
    return f"{98 - numeric_value % 97:02}"


def _pseudonymize_card(written: str, permuter: FeistelPermuter) -> str | None:
    """Pseudonymize a card number, preserving the network digit and recomputing the Luhn digit."""
    number = _extract_digits(written)
    if number[-1] != _luhn_digit(number[:-1]):
        return None
    payload = number[0] + _permute_by_char_class(number[1:-1], permuter, "card")
    return _fill_slots(written, payload + _luhn_digit(payload))


def _luhn_digit(payload: str) -> str:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in payload[::-2])
    return str(-(doubled_sum + sum(map(int, payload[-2::-2]))) % 10)


def _pseudonymize_ssn(written: str, permuter: FeistelPermuter) -> str | None:
    def is_valid_ssn(number: Iterable[str]) -> bool:
        return bool(
            re.fullmatch("(?!000|666|9)...(?!00)..(?!0000)....", "".join(number))
        )

    number = _extract_digits(written)
    if not is_valid_ssn(number):
        return None
    return _fill_slots(
        written, permuter.symbols(number, [digits] * 9, "social security", is_valid_ssn)
    )


def _pseudonymize_nanp_phone(written: str, permuter: FeistelPermuter) -> str:
    return _fill_slots(
        written, permuter.symbols(_extract_digits(written), NANP_ALPHABETS, "phone")
    )


def _pseudonymize_international_phone(
    written: str, permuter: FeistelPermuter
) -> str | None:
    """Pseudonymize a phone number, preserving the first digit (the world numbering zone)."""
    zone, *rest = _extract_digits(written)
    if not 7 <= len(rest) <= 14:
        return None

    def is_non_nanp(number: list[str]) -> bool:
        return not re.fullmatch("1[2-9]..[2-9].{6}", zone + "".join(number))

    alphabets = [digits] * len(rest)
    return _fill_slots(
        written,
        [zone, *permuter.symbols(rest, alphabets, f"phone {zone}", is_non_nanp)],
    )


def _pseudonymize_ip_address(written: str, permuter: FeistelPermuter) -> str | None:
    parts = written.split(".")
    octets = list(map(int, parts))
    alphabets = [OCTET_RANGES[len(part) - 1] for part in parts]
    if not all(octet in alphabet for octet, alphabet in zip(octets, alphabets)):
        return None
    return ".".join(map(str, permuter.symbols(octets, alphabets, "address")))


def _make_date_pseudonymizer(
    field_order: str,
) -> Callable[[str, FeistelPermuter], str | None]:
    """Build a pseudonymizer for dates with the given field order, such as `dmy`.

    The date is permuted as a whole, then rendered in the original format. `May` is treated as a
    full month name rather than an abbreviation.
    """

    def pseudonymize(written: str, permuter: FeistelPermuter) -> str | None:
        fields = dict(zip(field_order, re.findall(r"\w+", written)))
        has_month_name = fields["m"].isalpha()
        month_names = MONTHS if fields["m"] in MONTHS else [name[:3] for name in MONTHS]
        try:
            month = (
                month_names.index(fields["m"]) + 1
                if has_month_name
                else int(fields["m"])
            )
            original = date(int(fields["y"]), month, int(fields["d"]))
        except ValueError:
            return None
        permuted = _permute_date(original, permuter)
        values = {"y": permuted.year, "m": permuted.month, "d": permuted.day}
        formatted_fields = (
            (
                month_names[permuted.month - 1]
                if field.isalpha()
                else str(values[key]).zfill(len(field))
            )
            for key, field in fields.items()
        )
        return _fill_slots(written, formatted_fields, r"\w+")

    return pseudonymize


def _permute_date(original: date, permuter: FeistelPermuter) -> date:
    """Permute a date, preserving the day and month digit counts so field widths do not change."""

    def has_same_widths(day_offset: int) -> bool:
        candidate = date.fromordinal(FIRST_DAY + day_offset)
        return (candidate.day < 10, candidate.month < 10) == (
            original.day < 10,
            original.month < 10,
        )

    day_offset = original.toordinal() - FIRST_DAY
    num_days = LAST_DAY - FIRST_DAY + 1
    return date.fromordinal(
        FIRST_DAY + permuter.number(day_offset, num_days, "date", has_same_widths)
    )


def _permute_by_char_class(
    value: str,
    permuter: FeistelPermuter,
    tweak: str,
    letters: int = 26,
    accept: Callable[[list], bool] = lambda _: True,
) -> str:
    """Permute a string, keeping each character within its class, such as digit or lowercase.

    The lowercase and uppercase ASCII classes cover only the first `letters` letters.
    """
    char_classes = (digits, ascii_lowercase[:letters], ascii_uppercase[:letters])
    alphabets = [
        next((char_class for char_class in char_classes if symbol in char_class), None)
        or _alphabet_for_letter(symbol)
        for symbol in value
    ]
    return "".join(permuter.symbols(value, alphabets, tweak, accept))


def _alphabet_for_letter(symbol: str) -> str:
    """Return the letters in the same 128-code-point block with matching Unicode properties.

    ASCII characters and non-letters are returned unchanged.
    """

    def get_properties(letter: str) -> tuple:
        script_flags = (
            bool(re.match(f"[{ranges}]", letter))
            for ranges in (SPACED_SCRIPT_RANGES, UNSPACED_SCRIPT_RANGES)
        )
        has_uppercase = (
            letter.upper() != letter == _to_reversible_lowercase(letter.upper())
        )
        return (
            unicodedata.category(letter),
            letter == _to_reversible_lowercase(letter),
            has_uppercase,
            *script_flags,
        )

    if symbol.isascii() or not symbol.isalpha():
        return symbol
    block_start = ord(symbol) // 128 * 128
    properties = get_properties(symbol)
    return "".join(
        char
        for char in map(chr, range(block_start, block_start + 128))
        if get_properties(char) == properties
    )


def _extract_digits(written: str) -> str:
    return re.sub("[^0-9]", "", written)


def _fill_slots(
    written: str, replacements: Iterable[str], slot_pattern: str = "[0-9]"
) -> str:
    remaining = iter(replacements)
    return re.sub(slot_pattern, lambda _: next(remaining), written)


def build_pii_formats(day_first: bool = False) -> tuple[PiiFormat, ...]:
    """Return all formats in match order. `day_first` parses slash-separated dates as D/M/Y."""
    left_boundary = r"(?<!\w)(?<!\d[.-])"
    right_boundary = r"(?!\w)(?![.-]\d)"
    labels = rf"(?:[\w{SPACED_SCRIPT_RANGES}-]{{1,63}}\.|[{UNSPACED_SCRIPT_RANGES}]{{1,63}}\.){{1,8}}"
    domain = rf"{labels}(?:[A-Za-z]{{2,24}}\b|[{SPACED_SCRIPT_RANGES}]{{2,24}}|[{UNSPACED_SCRIPT_RANGES}]{{2,24}})"
    mailbox_chars = rf"\w{SPACED_SCRIPT_RANGES}.%+-"
    mailbox = f"(?<![{mailbox_chars}])[{mailbox_chars}]['{mailbox_chars}]{{0,63}}|[{UNSPACED_SCRIPT_RANGES}]{{1,16}}"
    # Match each country's exact IBAN length, so the next word is not mistaken for another group.
    registered_iban = "|".join(
        rf"(?:{countries.replace(' ', '|')})\d\d(?:[ -]?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    )
    secret_name = "(?i:{})".format("|".join(SECRET_NAMES))
    # Require a digit, so that an ordinary word after "token:" is not matched as a secret.
    secret = r"""(?=[^\s"'\d]{0,128}\d)[^\s"']{8,}"""
    area_code = r"[2-9]\d\d"
    local_number = r"[2-9]\d\d[ .-]?\d{4}"
    national_number = (
        rf"(?:\({area_code}\)[ .-]?|{area_code}[ .-]){area_code}[ .-]\d{{4}}"
    )
    year, number = r"(?:19|20)\d\d", r"\d\d?"
    month = "(?:{})[a-z]*".format("|".join(name[:3] for name in MONTHS))
    pseudonymize_slash_date = _make_date_pseudonymizer("dmy" if day_first else "mdy")
    return (
        PiiFormat("email", f"((?:{mailbox})@{domain})", _pseudonymize_email),
        PiiFormat(
            "secret", r"\b(?:AKIA|ASIA)([A-Z0-9]{16})\b", _pseudonymize_access_key
        ),
        PiiFormat(
            "secret",
            rf"""{secret_name}["']? ?[=:] ?["']?({secret})""",
            _pseudonymize_secret,
        ),
        PiiFormat(
            "iban", rf"\b(?=[A-Z]{{2}}\d)({registered_iban})\b", _pseudonymize_iban
        ),
        PiiFormat("iban", r"\b([A-Z]{2}\d\d[A-Z0-9]{11,30})\b", _pseudonymize_iban),
        PiiFormat(
            "iban",
            r"\b([A-Z]{2}\d\d(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
            _pseudonymize_iban,
        ),
        PiiFormat(
            "card",
            rf"{left_boundary}([2-6]\d{{12,18}}){right_boundary}",
            _pseudonymize_card,
        ),
        PiiFormat(
            "card",
            rf"{left_boundary}([2-6]\d{{3}}(?:[ -]\d{{4}}){{3}}){right_boundary}",
            _pseudonymize_card,
        ),
        PiiFormat(
            "card",
            rf"{left_boundary}(3\d{{3}}[ -]\d{{6}}[ -]\d{{4,5}}){right_boundary}",
            _pseudonymize_card,
        ),
        PiiFormat(
            "ssn",
            rf"{left_boundary}(\d{{3}}-\d\d-\d{{4}}){right_boundary}",
            _pseudonymize_ssn,
        ),
        PiiFormat(
            "phone",
            rf"\+1[ .-]?(\(?{area_code}\)?[ .-]?{local_number}){right_boundary}",
            _pseudonymize_nanp_phone,
        ),
        PiiFormat(
            "phone",
            rf"{left_boundary}(?:1[.-])?({national_number}){right_boundary}",
            _pseudonymize_nanp_phone,
        ),
        PiiFormat(
            "phone",
            rf"(?<!\w)\+([1-9](?:\)?[ .-]?\(?\d){{7,14}}){right_boundary}",
            _pseudonymize_international_phone,
        ),
        PiiFormat(
            "ip",
            r"(?<![\w.])(\d{1,3}(?:\.\d{1,3}){3})(?!\w)(?!\.\d)",
            _pseudonymize_ip_address,
        ),
        PiiFormat(
            "date",
            rf"\b({year}[-/]{number}[-/]{number})(?!\d)",
            _make_date_pseudonymizer("ymd"),
        ),
        PiiFormat(
            "date",
            rf"\b(?<!\d\.)({number}\.{number}\.{year})\b(?!\.\d)",
            _make_date_pseudonymizer("dmy"),
        ),
        PiiFormat("date", rf"\b({number}/{number}/{year})\b", pseudonymize_slash_date),
        PiiFormat(
            "date", rf"\b({number} {month} {year})\b", _make_date_pseudonymizer("dmy")
        ),
        PiiFormat(
            "date", rf"\b({month} {number},? {year})\b", _make_date_pseudonymizer("mdy")
        ),
    )
