"""Format-preserving pseudonyms for personal numbers and dates in text.

Payment card and bank account numbers (IBANs) with right check digits, telephone
and US social security numbers, IPv4 addresses and calendar dates, also written
out in English, are replaced by others of the same format. Each kind is numbered, and a
keyed Feistel network permutes the numbers: equal values get equal pseudonyms in
every document, different values never the same one. The name in an e-mail
address gets a keyed name of equal length (a hash, so not reversible).
NULL stays NULL, and a text without such values stays as it is.
All work is done in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8
ADDRESS = r"\d{1,3}(?:\.\d{1,3}){3}"
MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
#: The formats of dates, and what they look like.
DATES = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "d MMMM yyyy": rf"[1-3]?\d {MONTH} \d{{4}}",
    "MMMM d, yyyy": rf"{MONTH} [1-3]?\d, \d{{4}}",
}
DATE = "|".join(DATES.values())
SOCIAL_SECURITY = r"\d{3}-\d\d-\d{4}"
#: A country, two check digits and up to 30 letters and digits, often in groups of four.
IBAN = r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
#: North American numbers, then others with their country code.
PHONE = (
    r"(?:\+1[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|\+[1-9]\d{0,2}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}"
)
EMAIL = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
#: Digits that don't go on as a word or a decimal number.
DIGITS = r"\d++(?!(?:-\d++)*+(?:\w|\.\d))"
#: A run of 13 or more digits in groups: it may hold several card numbers, and other numbers around them.
CARDS = rf"(?=\d(?:[ -]?\d){{12}}){DIGITS}(?:[ -](?!(?:{EMAIL}|{DATE}|{PHONE})(?!\w|[.-]\d)){DIGITS})*+"
PERSONAL = rf"(?<![\w.%+-])(?:{EMAIL}|{DATE}|{ADDRESS}|{SOCIAL_SECURITY}|{PHONE}|{CARDS}|{IBAN})(?!\w|[.-]\d)"
#: Dates from 1900-01-01 to 2099-12-31 are permuted among themselves: 73,049 days, 17 times 4,297.
FIRST_DAY, DAY_GROUPS, GROUP_DAYS = "1900-01-01", 17, 4297


def permute(value: Column, a: Column, b: Column, key: str) -> Column:
    """A keyed permutation of the numbers from 0 to a * b - 1, by a Feistel network over (value / b, value mod b)."""
    a, b = a.cast("bigint"), b.cast("bigint")

    def mixed(i: Column, half: Column) -> Column:
        digest = F.sha2(F.concat_ws("/", F.lit(key), i.cast("string"), half.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 14), 16, 10).cast("bigint")

    def one_round(state: Column, i: Column) -> Column:
        left, right = state["left"], state["right"]
        odd = i % 2 == 1
        return F.struct(
            F.when(odd, (left + mixed(i, right)) % a).otherwise(left).alias("left"),
            F.when(odd, right).otherwise((right + mixed(i, left)) % b).alias("right"),
        )

    value = value.cast("bigint")
    start = F.struct(((value - value % b) / b).cast("bigint").alias("left"), (value % b).alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round, lambda s: s["left"] * b + s["right"])


def luhn_sum(digits: Column) -> Column:
    """The sum of digits in which every second one from the right is doubled (and 9 taken off above 9)."""
    reverse = F.reverse(digits)

    def weighed(i: Column) -> Column:
        digit = F.substring(reverse, i, F.lit(1)).cast("int")
        doubled = digit * 2
        return F.when(i % 2 == 1, digit).otherwise(F.when(doubled > 9, doubled - 9).otherwise(doubled))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + weighed(i))


def _in_format(found: Column, digits: Column) -> Column:
    """``found`` with its digits replaced by ``digits``, in order; everything else stays."""

    def letter(i: Column) -> Column:
        at = F.length(F.regexp_replace(F.substring(found, F.lit(1), i), r"\D", ""))
        own = F.substring(found, i, F.lit(1))
        return F.when(own.between("0", "9"), F.substring(digits, at, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(found)), letter), "")


def _permute_digits(digits: Column, key: str) -> Column:
    """Two or more digits permuted among all numbers of as many digits."""
    n = F.length(digits)
    low = F.floor(n / 2)
    power = lambda e: F.rpad(F.lit("1"), (e + 1).cast("int"), F.lit("0")).cast("bigint")
    return F.lpad(permute(digits, power(n - low), power(low), key).cast("string"), n, F.lit("0"))


def _is_card(digits: Column) -> Column:
    return F.when(F.length(digits).between(13, 19), luhn_sum(digits) % 10 == 0).otherwise(False)


def _card_parts(found: Column) -> Column:
    """A run of digit groups cut into card numbers (the longest from each group on) and the single groups between them."""
    groups = F.regexp_extract_all(found, F.lit(r"[ -]?\d+"), F.lit(0))
    joined = lambda start, end: F.array_join(F.slice(groups, start, end - start + 1), "")

    def add(state: Column, i: Column) -> Column:
        ends = F.sequence(i, F.least(F.size(groups), i + 18))
        last = F.array_max(F.filter(ends, lambda end: _is_card(F.regexp_replace(joined(i, end), "[ -]", ""))))
        longer = F.transform(
            F.array(F.coalesce(last, i)),
            lambda end: F.struct(F.concat(state["parts"], F.array(joined(i, end))).alias("parts"), (end + 1).alias("next")),
        )
        return F.when(i < state["next"], state).otherwise(longer[0])

    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(1).alias("next"))
    parts = F.aggregate(F.sequence(F.lit(1), F.size(groups)), start, add, lambda state: state["parts"])
    return F.when(_is_card(F.regexp_replace(found, "[ -]", "")), F.array(found)).otherwise(parts)


def _cards(found: Column, key: str) -> Column:
    return F.array_join(F.transform(_card_parts(found), lambda part: _card(part, key)), "")


def count_replaced(found: Column, new: Column) -> Column:
    """How many values were replaced in ``found``: a run of digits can hold several card numbers."""
    cards = F.filter(_card_parts(found), lambda part: _is_card(F.regexp_replace(part, "[ -]", "")))
    return F.when(found == new, 0).when(found.rlike(r"^\d[\d -]{25,}$"), F.size(cards)).otherwise(1)


def _card(found: Column, key: str) -> Column:
    digits = F.regexp_replace(found, "[ -]", "")
    body = _permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    new = F.concat(body, ((10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10).cast("string"))
    return F.when(_is_card(digits), _in_format(found, new)).otherwise(found)


def _remainder_97(letters: Column) -> Column:
    """The remainder by 97 of the number that ``letters`` spell, with 10 to 35 for A to Z."""

    def add(total: Column, letter: Column) -> Column:
        return F.when(letter <= "9", total * 10 + F.try_to_number(letter, F.lit("9"))).otherwise(total * 100 + F.ascii(letter) - 55) % 97

    return F.aggregate(F.regexp_extract_all(letters, F.lit("."), F.lit(0)), F.lit(0).cast("bigint"), lambda total, letter: add(total, letter).cast("bigint"))


def _iban(found: Column, key: str) -> Column:
    """The longest valid account number that ``found`` begins with, its digits permuted; country and letters stay.

    What follows it, or all of ``found`` after the first group if there is none, may hold card numbers.
    """
    groups = F.split(found, " ")
    start = lambda end: F.array_join(F.slice(groups, F.lit(1), end), " ")
    plain = lambda text: F.replace(text, F.lit(" "))
    valid = lambda text: _remainder_97(F.concat(F.substring(plain(text), 5, 30), F.substring(text, 1, 4))) == 1
    ends = F.filter(F.sequence(F.lit(1), F.size(groups)), lambda end: F.when(F.length(plain(start(end))) >= 15, valid(start(end))).otherwise(False))

    def replaced(end: Column) -> Column:
        number = start(end)
        account = F.substring(number, F.lit(5), F.length(number))
        digits = F.regexp_replace(account, r"\D", "")
        half = F.floor(F.length(digits) / 2).cast("int")
        halves = F.concat(
            _permute_digits(F.substring(digits, F.lit(1), half), key),
            _permute_digits(F.substring(digits, half + 1, F.length(digits)), key),
        )
        new = _in_format(account, F.when(half >= 2, halves).otherwise(digits))
        check = 98 - _remainder_97(F.concat(plain(new), F.substring(number, 1, 2), F.lit("00")))
        return F.concat(F.substring(number, 1, 2), F.lpad(check.cast("string"), 2, "0"), new)

    number = F.transform(F.slice(F.reverse(ends), 1, 1), replaced)
    after = F.when(F.size(ends) > 0, F.length(start(F.array_max(ends)))).otherwise(4)
    rest = F.substring(found, after + 1, F.length(found))
    cards = F.when(rest.rlike(r"^ \d[\d ]*$"), F.concat(F.lit(" "), _cards(F.substring(rest, F.lit(2), F.length(rest)), key))).otherwise(rest)
    return F.concat(F.coalesce(F.get(number, F.lit(0)), F.substring(found, 1, 4)), cards)


def _social_security(found: Column, key: str) -> Column:
    """Areas run from 001 to 899 without 666, groups from 01 and serial numbers from 0001."""
    area, group, serial = (F.split_part(found, F.lit("-"), F.lit(i)).cast("bigint") for i in (1, 2, 3))
    areas = area - F.when(area > 666, 2).otherwise(1)
    new = permute((areas * 99 + group - 1) * 9999 + serial - 1, F.lit(898 * 99), F.lit(9999), key)
    new_area = F.floor(new / (99 * 9999)) + 1
    parts = (
        (new_area + F.when(new_area >= 666, 1).otherwise(0), 3),
        (F.floor(new / 9999) % 99 + 1, 2),
        (new % 9999 + 1, 4),
    )
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, F.concat_ws("-", *[F.lpad(part.cast("string"), n, "0") for part, n in parts])).otherwise(found)


def _phone(found: Column, key: str) -> Column:
    """North American area codes and exchanges run from 200 to 999; of other numbers the first three digits stay."""
    digits = F.regexp_replace(found, r"\D", "")
    part = lambda start, n: F.substring(digits, start, n).cast("bigint")
    area, exchange = part(-10, 3), part(-7, 3)
    number = permute(((area - 200) * 800 + exchange - 200) * 10_000 + part(-4, 4), F.lit(80_000), F.lit(80_000), key)
    codes = F.floor(number / 10_000)
    local = (F.floor(codes / 800) + 200) * 10_000_000 + (codes % 800 + 200) * 10_000 + number % 10_000
    american = F.concat(F.when(F.length(digits) > 10, "1").otherwise(""), local.cast("string"))
    foreign = F.concat(F.substring(digits, 1, 3), _permute_digits(F.substring(digits, F.lit(4), F.length(digits) - 3), key))
    return (
        F.when(found.rlike(r"^\+[2-9]"), _in_format(found, foreign))
        .when((F.length(digits) >= 10) & (area >= 200) & (exchange >= 200), _in_format(found, american))
        .otherwise(found)
    )


def _address(found: Column, key: str) -> Column:
    part = lambda i: F.split_part(found, F.lit("."), F.lit(i)).cast("bigint")
    number = permute(((part(1) * 256 + part(2)) * 256 + part(3)) * 256 + part(4), F.lit(65536), F.lit(65536), key)
    octets = F.transform(F.array(*[F.lit(s) for s in (24, 16, 8, 0)]), lambda s: F.pmod(F.floor(number / F.pow(F.lit(2.0), s)), F.lit(256)).cast("string"))
    return F.when(F.greatest(*[part(i) for i in (1, 2, 3, 4)]) <= 255, F.array_join(octets, ".")).otherwise(found)


def _date(found: Column, pattern: str, key: str) -> Column:
    day = F.datediff(F.try_to_timestamp(found, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    new = F.date_add(F.lit(FIRST_DAY).cast("date"), permute(day, F.lit(DAY_GROUPS), F.lit(GROUP_DAYS), key).cast("int"))
    return F.when(day.between(0, DAY_GROUPS * GROUP_DAYS - 1), F.date_format(new, pattern)).otherwise(found)


def _email(found: Column, key: str) -> Column:
    name = F.split_part(found, F.lit("@"), F.lit(1))
    letters = F.translate(F.sha2(F.concat_ws("/", F.lit(key), F.lower(found)), 256), "0123456789", "ghijklmnop")
    return F.concat(F.rpad(F.substring(letters, F.lit(1), F.length(name)), F.length(name), letters), F.lit("@"), F.split_part(found, F.lit("@"), F.lit(2)))


def personal_values(text: Column) -> Column:
    """What looks like a personal value in ``text`` (array, in order); which of them are valid shows when they are replaced."""
    return F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0))).otherwise(
        F.array().cast("array<string>")
    )


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one value; numbers that fail their check and dates that don't exist stay."""
    new = F.when(found.contains("@"), _email(found, key))
    for pattern, looks in DATES.items():
        new = new.when(found.rlike(f"^{looks}$"), _date(found, pattern, key))
    return (
        new.when(found.rlike(rf"^{ADDRESS}$"), _address(found, key))
        .when(found.rlike(f"^{SOCIAL_SECURITY}$"), _social_security(found, key))
        .when(found.rlike(rf"^(?:{PHONE})$"), _phone(found, key))
        .when(found.rlike("^[A-Z]"), _iban(found, key))
        .otherwise(_cards(found, key))
    )


def replace_values(text: Column, values: Column, pseudonyms: Column) -> Column:
    """``text`` with the ``values`` found in it replaced one by one."""
    between = F.split(text, PERSONAL, -1)
    whole = F.array_join(F.zip_with(between, pseudonyms, lambda t, p: F.concat(t, F.coalesce(p, F.lit("")))), "")
    return F.when(F.size(values) > 0, whole).otherwise(text)
