"""Pseudonyms for personal data that keep each value's format.

Numbers and dates that pass validation are permuted within their own format by a keyed
Feistel network: a card number becomes another valid number of the same length, a date
another calendar day, an address another address. A long number whose check digit is wrong
is no card and stays. The permutation depends on the value and the key only, so equal values
stay equal in every document, and different values stay different. Text names (mail boxes,
access tokens) are replaced by keyed hashes of the same shape and length.

Everything is a column expression; texts without a match pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# Kinds of personal data, in the order in which they are looked for at a place in a text.
EMAIL = r"(?<![\p{L}0-9._%+\-])[\p{L}0-9._%+\-]++@(?:[A-Za-z0-9\-]++\.)+[A-Za-z]{2,24}"
SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])"
DATE = r"(?<![0-9\-])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9\-])"
ADDRESS = (r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}"
           r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?![0-9]|\.[0-9])")
PHONE = r"(?<![0-9+])\+[0-9]{1,3}[ .\-]?\(?[0-9]{2,4}\)?[ .\-]?[0-9]{3,4}[ .\-]?[0-9]{3,4}(?![0-9])"
# No social security number begins with 000, 666 or 9, or has a part of zeros only.
SOCIAL = r"(?<![0-9\-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9\-])"
# A card number is unbroken or in the groups printed on cards, with one separator throughout;
# looser layouts would take in a number beside the card. Groups of four are matched as a whole
# row, since only checksums tell where in it a card starts; a group that begins another kind
# of value, such as a date, is not part of the row.
CARD_GROUPS = [(4, 6, 5), (4, 6, 4), (4, 3, 3, 3), (6, 13)]
_ENDS = r"(?![.@_%+\-]?[\p{L}0-9])"
CARD = "(?<![0-9])(?:%s)(?![0-9])" % "|".join(["[0-9]{13,19}", *(
    gap.join(f"[0-9]{{{n}}}" for n in groups) for gap in " -" for groups in CARD_GROUPS), *(
    f"[0-9]{{4}}(?:{gap}[0-9]{{4}}){{3}}(?![0-9])(?:{gap}[0-9]{{4}}{_ENDS})*+"
    f"(?:{gap}[0-9]{{3}}{_ENDS})?" for gap in " -")])
PRIVATE = "|".join([EMAIL, SECRET, DATE, ADDRESS, PHONE, SOCIAL, CARD])


def _keyed(value: Column, key: str) -> Column:
    """A keyed 60-bit number of a value."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def feistel(value: Column, left: Column, right: Column, key: str) -> Column:
    """Permute ``value`` within [0, left * right) by an unbalanced Feistel network.

    The value is split into a high part below ``left`` and a low part below ``right``;
    rounds add a keyed number of one part to the other in turn. Each round can be undone,
    so the whole is a permutation for every key.
    """
    start = F.struct(F.floor(value / right).cast("long").alias("high"),
                     (value % right).cast("long").alias("low"))

    def turn(parts: Column, i: Column) -> Column:
        high = F.when(i % 2 == 0, (parts["high"] + _keyed(F.concat_ws(":", i, parts["low"]), key)
                                   % left) % left).otherwise(parts["high"])
        low = F.when(i % 2 == 1, (parts["low"] + _keyed(F.concat_ws(":", i, parts["high"]), key)
                                  % right) % right).otherwise(parts["low"])
        return F.struct(high.cast("long").alias("high"), low.cast("long").alias("low"))

    rounds = F.sequence(F.lit(0), F.lit(ROUNDS - 1))
    return F.aggregate(rounds, start, turn, lambda parts: parts["high"] * right + parts["low"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _power(exponent: Column) -> Column:
    return F.pow(F.lit(10.0), exponent).cast("long")


def _permuted_digits(digits: Column, key: str) -> Column:
    """A digit string of at most 18 digits, permuted among the strings of its length."""
    size = F.length(digits)
    half = F.floor(size / 2)
    mixed = feistel(digits.cast("long"), _power(half), _power(size - half), key)
    return F.lpad(mixed.cast("string"), size, "0")


def checksum(digits: Column) -> Column:
    """Luhn sum modulo 10: 0 for a valid card number."""
    backwards = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(backwards, F.lit(0), lambda total, d: total + d) % 10


def _laid_out(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced, in order, by ``digits``."""
    def put(done: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(
            F.concat(done["text"], F.when(is_digit, F.substr(digits, done["next"], F.lit(1)))
                     .otherwise(char)).alias("text"),
            (done["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(F.split(pattern, ""),
                       F.struct(F.lit("").alias("text"), F.lit(1).alias("next")),
                       put, lambda done: done["text"])


def is_card(value: Column) -> Column:
    """Whether a number's check digit is right; order numbers and times mostly fail."""
    return checksum(_digits(value)) == 0


def card_pseudonym(value: Column, key: str) -> Column:
    """Another valid number of the same layout."""
    digits = _digits(value)
    body = _permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    last = F.pmod(checksum(digits) - checksum(F.concat(body, F.lit("0"))), F.lit(10))
    return _laid_out(value, F.concat(body, last.cast("string")))


def row_parts(value: Column) -> Column:
    """A row of four-digit groups cut into its cards and what is between them.

    A card has four groups, or those and three digits more.
    """
    def card_size(i: Column) -> Column:
        rest = F.substr(value, 5 * i + 1)
        return F.struct(i.alias("at"), F.when((F.length(rest) >= 19) & is_card(F.left(rest, F.lit(19))), 19)
                        .when((F.length(rest) == 23) & is_card(rest), 23).otherwise(0).alias("size"))

    def cut(done: Column, group: Column) -> Column:
        start, size = 5 * group["at"] + 1, group["size"]
        parts = F.when(size > 0, F.array(F.substr(value, start, size), F.substr(value, start + size, F.lit(1)))
                       ).otherwise(F.array(F.substr(value, start, F.lit(5))))
        return F.when(group["at"] < done["next"], done).otherwise(F.struct(
            F.concat(done["parts"], parts).alias("parts"),
            (group["at"] + F.greatest(F.lit(1), F.ceil(size / 5).cast("int"))).alias("next")))

    groups = F.sequence(F.lit(0), F.floor((F.length(value) - 1) / 5).cast("int"))
    return F.aggregate(F.transform(groups, card_size),
                       F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("next")),
                       cut, lambda done: done["parts"])


def long_number_pseudonym(value: Column, key: str) -> Column:
    """A match of ``CARD`` with the valid cards in it replaced."""
    parts = F.when(value.rlike("^[0-9]{4}([ -])[0-9]{4}\\1[0-9]{4}\\1"), row_parts(value)).otherwise(F.array(value))
    return F.array_join(F.transform(parts, lambda part: F.when(
        (F.length(part) >= 13) & is_card(part), card_pseudonym(part, key)).otherwise(part)), "")


def phone_pseudonym(value: Column, key: str) -> Column:
    """Another number under the same country code."""
    code = F.regexp_extract(value, r"^\+[0-9]{1,3}", 0)
    rest = F.substr(value, F.length(code) + 1)
    return F.concat(code, _laid_out(rest, _permuted_digits(_digits(rest), key)))


def social_pseudonym(value: Column, key: str) -> Column:
    """Another valid social security number: they are counted without gaps and permuted."""
    area, group, serial = (F.split(value, "-")[i].cast("long") for i in range(3))
    number = ((area - 1 - (area > 666).cast("int")) * 99 + group - 1) * 9999 + serial - 1
    mixed = feistel(number, F.lit(898 * 99), F.lit(9999), key)
    group_number = F.floor(mixed / 9999)
    area = F.floor(group_number / 99) + 1
    return F.format_string("%03d-%02d-%04d", area + (area >= 666).cast("int"), group_number % 99 + 1, mixed % 9999 + 1)


def address_pseudonym(value: Column, key: str) -> Column:
    """Another IPv4 address."""
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"),
                         lambda total, part: total * 256 + part.cast("long"))
    mixed = feistel(number, F.lit(1 << 16), F.lit(1 << 16), key)
    return F.array_join(F.transform(F.array(*[F.lit(s) for s in (24, 16, 8, 0)]),
                                    lambda s: (F.floor(mixed / F.pow(F.lit(2.0), s)).cast("long")
                                               % 256).cast("string")), ".")


def date_pseudonym(value: Column, key: str) -> Column:
    """Another day of 1900 to 2099, which have 17 * 4297 days; an impossible date stays."""
    first = F.lit("1900-01-01").cast("date")
    day = F.datediff(value.try_cast("date"), first)
    mixed = feistel(day.cast("long"), F.lit(17), F.lit(4297), key)
    return F.coalesce(F.date_add(first, mixed.cast("int")).cast("string"), value)


def email_pseudonym(value: Column, key: str) -> Column:
    """Another mail box, of at least twelve letters, under the same domain."""
    name = F.substring_index(value, "@", 1)
    letters = F.translate(F.sha2(F.concat_ws("|", F.lit(key), F.lower(value)), 256),
                          "0123456789", "ghijklmnop")
    return F.concat(F.substr(letters, F.lit(1), F.greatest(F.lit(12), F.length(name))),
                    F.lit("@"), F.substring_index(value, "@", -1))


def secret_pseudonym(value: Column, key: str) -> Column:
    """Other hexadecimal digits, as many and in the same case."""
    digest = F.substr(F.sha2(F.concat_ws("|", F.lit(key), F.lower(value)), 256),
                      F.lit(1), F.length(value))
    return F.when(value == F.upper(value), F.upper(digest)).otherwise(digest)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``PRIVATE``."""
    return (F.when(value.contains("@"), email_pseudonym(value, key))
            .when(value.startswith("+"), phone_pseudonym(value, key))
            .when(value.rlike("^(?:[0-9a-f]{32,}|[0-9A-F]{32,})$"), secret_pseudonym(value, key))
            .when(value.contains("."), address_pseudonym(value, key))
            .when(value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), date_pseudonym(value, key))
            .when(value.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), social_pseudonym(value, key))
            .otherwise(long_number_pseudonym(value, key)))


def private_values(text: Column) -> Column:
    """The personal data in a text, in order."""
    return F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(PRIVATE), F.lit(0)))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace the personal data in ``text_col``; every other column passes through.

    A null text stays null and an empty one empty. Values are found in the whole text.
    """
    text = F.col(text_col)
    between = F.split(text, PRIVATE)
    replaced = F.array_join(F.zip_with(
        between, F.transform(private_values(text), lambda v: pseudonym(v, key)),
        lambda before, value: F.concat(before, F.coalesce(value, F.lit("")))), "")
    return docs.withColumn(text_col, F.when(text.rlike("[0-9@]") & text.rlike(PRIVATE), replaced)
                           .otherwise(text))
