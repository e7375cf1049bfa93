"""PII patterns for pseudonymisation: the regex, validation rule and replaceable fields of each type.

Each regex matches only the format, and pseudonyms pass the same validation as the original values. A pseudonym is
therefore detected again at the same position and can be reversed with the key.
"""

import datetime
from collections.abc import Mapping
from dataclasses import dataclass

from siftframe.functions import sql
from siftframe.llm.expressions import let, matches

# The date range that is permuted. Its 73,049 days are encoded as two mixed-radix fields with these radices.
FIRST_DAY = datetime.date(1900, 1, 1)
LAST_DAY = datetime.date(2099, 12, 31)
DAY_RADICES = (17, 4297)

# The English month names.
MONTHS = "January February March April May June July August September October November December".split()


@dataclass(frozen=True)
class PiiPattern:
    """One PII format. All attributes except ``kind`` and ``pattern`` are SQL over ``found``, the matched text.

    ``parts`` defines named intermediate values for the other expressions. ``fields`` are the integers to permute,
    each less than its entry in ``radices``, and ``pseudonym`` builds the replacement from ``moved``, the permuted
    fields. Formats of the same kind share a permutation, so a value maps consistently across formats; ``tweak``
    distinguishes values that have the same fields.
    """

    kind: str
    pattern: str
    parts: Mapping[str, str]
    is_valid: str
    fields: str
    radices: str
    pseudonym: str
    tweak: str = "''"


def _extract_ints(pattern: str) -> str:
    return f"CAST({matches('found', pattern)} AS ARRAY<INT>)"


def _replace_parts(pattern: str, values: str) -> str:
    """Return SQL that replaces the matches of ``pattern`` in ``found`` with ``values``, preserving the separators."""
    separators = f"split(found, {sql.text(pattern)})"
    return f"concat_ws('', zip_with({separators}, CAST({values} AS ARRAY<STRING>), (gap, part) -> concat_ws('', gap, part)))"


def _luhn_check_digit(digits: str) -> str:
    weighted = f"transform(reverse({digits}), (digit, at) -> IF(at % 2 = 1, digit, 2 * digit - IF(digit > 4, 9, 0)))"
    return f"pmod(-aggregate({weighted}, 0, (total, digit) -> total + digit), 10)"


def _iban_remainder(iban: str) -> str:
    """Return SQL for the ISO 7064 remainder, moving the first four characters to the end and mapping A-Z to 10-35."""
    rotated = matches(rf"regexp_replace({iban}, '(....)(.*)', '$2$1')", "[0-9A-Z]")
    appended = (
        "IF(mark < 'A', 10 * rest + ascii(mark) - 48, 100 * rest + ascii(mark) - 55)"
    )
    return f"aggregate({rotated}, 0, (rest, mark) -> {appended} % 97)"


def _date_pii_pattern(
    pattern: str, field_order: str, output_formats: tuple[str, str, str]
) -> PiiPattern:
    """Build a date pattern with components in ``field_order`` (e.g. "ymd"), formatted using ``output_formats``."""
    year, month, day = (f"pieces[{field_order.index(letter)}]" for letter in "ymd")
    month = f"coalesce(try_cast({month} AS INT), array_position(array({', '.join(map(sql.text, MONTHS))}), {month}))"
    high_radix, low_radix = DAY_RADICES
    formatted_parts = ", ".join(
        f"date_format(new_date, '{fmt}')" for fmt in output_formats
    )
    return PiiPattern(
        "date",
        pattern,
        parts={
            "pieces": matches("found", r"\w+"),
            "days": f"datediff(try_cast(concat_ws('-', {year}, {month}, {day}) AS DATE), DATE '{FIRST_DAY}')",
        },
        is_valid=f"days >= 0 AND days <= {(LAST_DAY - FIRST_DAY).days}",
        fields=f"array(CAST(days DIV {low_radix} AS INT), days % {low_radix})",
        radices=f"array({high_radix}, {low_radix})",
        pseudonym=let(
            _replace_parts(r"\w+", f"array({formatted_parts})"),
            new_date=f"date_add(DATE '{FIRST_DAY}', moved[0] * {low_radix} + moved[1])",
        ),
    )


# Permutes ASCII letters and digits before the top-level domain. Case is preserved and does not affect the mapping.
EMAIL = PiiPattern(
    "email",
    r"[\w\xC0-\u024F][\w\xC0-\u024F.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
    parts={
        "head": rf"regexp_extract(found, {sql.text(r'.*[.]')}, 0)",
        "codes": f"transform({matches('head', '.')}, mark -> ascii(mark))",
        "bases": "transform(codes, code -> CASE WHEN code >= 48 AND code <= 57 THEN 48"
        " WHEN code >= 65 AND code <= 90 THEN 65 WHEN code >= 97 AND code <= 122 THEN 97 ELSE code END)",
    },
    is_valid="true",
    fields="zip_with(codes, bases, (code, base) -> code - base)",
    radices="transform(bases, base -> CASE base WHEN 48 THEN 10 WHEN 65 THEN 26 WHEN 97 THEN 26 ELSE 1 END)",
    pseudonym=f"concat_ws('', transform({matches('head', '.')},"
    " (mark, at) -> IF(codes[at] < 128, chr(bases[at] + moved[at]), mark)), substr(found, length(head) + 1))",
    tweak="lower(regexp_replace(head, '[0-9A-Za-z]', '') || substr(found, length(head) + 1))",
)

# Preserves the country code and all other letters, and recomputes the check digits.
IBAN = PiiPattern(
    "iban",
    r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4})(?: (?=[A-Z]{0,3}\d)[A-Z\d]{4}){1,6}(?: \d{1,3})?)",
    parts={"digits": _extract_ints(r"\d")},
    is_valid=f"{_iban_remainder('found')} = 1 AND substr(found, 3, 2) NOT IN ('00', '01', '99')",
    fields="slice(digits, 3, size(digits))",
    radices="array_repeat(10, size(digits) - 2)",
    pseudonym=let(
        f"overlay(unchecked, lpad(CAST(98 - {_iban_remainder('unchecked')} AS STRING), 2, '0'), 3)",
        unchecked=_replace_parts(r"\d", "concat(array(0, 0), moved)"),
    ),
)

# Preserves the first digit, which identifies the card network, and recomputes the Luhn check digit. Numbers starting
# with 0 or 1 are skipped because they are typically IDs or timestamps.
CARD = PiiPattern(
    "card",
    r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})",
    parts={
        "digits": _extract_ints(r"\d"),
        "payload": "slice(digits, 1, size(digits) - 1)",
    },
    is_valid=f"digits[0] >= 2 AND {_luhn_check_digit('payload')} = element_at(digits, -1)",
    fields="slice(payload, 2, size(payload))",
    radices="array_repeat(10, size(payload) - 1)",
    pseudonym=let(
        _replace_parts(
            r"\d", f"concat(new_payload, array({_luhn_check_digit('new_payload')}))"
        ),
        new_payload="concat(array(digits[0]), moved)",
    ),
)

# US Social Security number. No group may be zero, and the first may not be 666 or above 899.
SOCIAL_SECURITY = PiiPattern(
    "ssn",
    r"\d{3}-\d\d-\d{4}",
    parts={"groups": _extract_ints(r"\d+")},
    is_valid="array_min(groups) > 0 AND groups[0] != 666 AND groups[0] < 900",
    fields="array(groups[0] - IF(groups[0] > 666, 2, 1), groups[2] - 1, groups[1] - 1)",
    radices="array(898, 9999, 99)",
    pseudonym="format_string('%03d-%02d-%04d', moved[0] + IF(moved[0] >= 665, 2, 1), moved[2] + 1, moved[1] + 1)",
)

# The area code and exchange must start with 2-9 unless the number has a +1 prefix, in which case a leading 0 or 1
# maps to 0 or 1.
NORTH_AMERICAN_PHONE = PiiPattern(
    "phone",
    r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}|\(\d{3}\)\s?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4}",
    parts={
        "digits": _extract_ints(r"\d"),
        "lowest": "transform(slice(digits, -10, 10), (digit, at) -> IF(at IN (0, 3) AND digit >= 2, 2, 0))",
    },
    is_valid="startswith(found, '+') OR lowest[0] + lowest[3] = 4",
    fields="zip_with(slice(digits, -10, 10), lowest, (digit, low) -> digit - low)",
    radices="transform(lowest, (low, at) -> IF(at IN (0, 3) AND low = 0, 2, 10 - low))",
    pseudonym=_replace_parts(
        r"\d",
        "concat(slice(digits, 1, size(digits) - 10), zip_with(moved, lowest, (field, low) -> field + low))",
    ),
)

# A plus sign followed by 8 to 15 digits. Preserves the first three digits, which contain the country code.
INTERNATIONAL_PHONE = PiiPattern(
    "phone",
    r"\+[2-9](?:[ -]?\d){7,14}",
    parts={"digits": _extract_ints(r"\d")},
    is_valid="true",
    fields="slice(digits, 4, size(digits))",
    radices="array_repeat(10, size(digits) - 3)",
    pseudonym=_replace_parts(r"\d", "concat(slice(digits, 1, 3), moved)"),
    tweak="CAST(100 * digits[0] + 10 * digits[1] + digits[2] AS STRING)",
)

# Preserves the number of digits in each octet.
IPV4 = PiiPattern(
    "ipv4",
    r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
    parts={
        "octets": _extract_ints(r"\d+"),
        "lowest": "transform(octets, octet -> CASE WHEN octet < 10 THEN 0 WHEN octet < 100 THEN 10 ELSE 100 END)",
    },
    is_valid="array_max(octets) <= 255 AND found = concat_ws('.', CAST(octets AS ARRAY<STRING>))",
    fields="zip_with(octets, lowest, (octet, low) -> octet - low)",
    radices="transform(lowest, low -> CASE low WHEN 0 THEN 10 WHEN 10 THEN 90 ELSE 156 END)",
    pseudonym=_replace_parts(
        r"\d+", "zip_with(moved, lowest, (field, low) -> field + low)"
    ),
)

YEAR_FIRST_DATE = _date_pii_pattern(
    r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d", "ymd", ("yyyy", "MM", "dd")
)
DOTTED_DATE = _date_pii_pattern(r"\d\d?\.\d\d?\.\d{4}", "dmy", ("dd", "MM", "yyyy"))
MONTH_FIRST_DATE = _date_pii_pattern(r"\d\d?/\d\d?/\d{4}", "mdy", ("MM", "dd", "yyyy"))
DAY_FIRST_DATE = _date_pii_pattern(r"\d\d?/\d\d?/\d{4}", "dmy", ("dd", "MM", "yyyy"))
MONTH_NAME_FIRST_DATE = _date_pii_pattern(
    rf"(?:{'|'.join(MONTHS)}) \d\d?, \d{{4}}", "mdy", ("MMMM", "d", "yyyy")
)
MONTH_NAME_SECOND_DATE = _date_pii_pattern(
    rf"\d\d? (?:{'|'.join(MONTHS)}) \d{{4}}", "dmy", ("d", "MMMM", "yyyy")
)

# In order of precedence. For dd/MM/yyyy dates, use DAY_FIRST_DATE instead of MONTH_FIRST_DATE.
PII_PATTERNS = (
    EMAIL,
    IBAN,
    CARD,
    SOCIAL_SECURITY,
    NORTH_AMERICAN_PHONE,
    INTERNATIONAL_PHONE,
    IPV4,
    YEAR_FIRST_DATE,
    DOTTED_DATE,
    MONTH_FIRST_DATE,
    MONTH_NAME_FIRST_DATE,
    MONTH_NAME_SECOND_DATE,
)
