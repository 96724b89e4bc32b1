"""Format-preserving pseudonyms for personal data in texts.

Numbers that pass their own checks (payment cards, phone numbers, IPv4 addresses, social security
numbers), dates, e-mail addresses and long hexadecimal secrets are replaced by others of the same
format. Each is read as a pair of residues and sent through a keyed Feistel network, a permutation
of all values of the format: equal values get equal pseudonyms in every document, different ones
different pseudonyms, and only the key's owner can undo it. All else in the text stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

CARD = r"(?<![\d.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\d])"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}|\(\d{3}\) ?\d{3}[ .-]\d{4})(?!\d)"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<!\d)\d{4}-\d{2}-\d{2}(?!\d)"
SECURITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
SECRET = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?![0-9A-Za-z])"
#: Mail first: its name may hold digits that look like another kind.
ANY = "|".join([MAIL, PHONE, ADDRESS, DATE, SECURITY, CARD, SECRET])

#: The Gregorian calendar repeats after 400 years, which have 27 * 5411 days.
FIRST_DAY, DAYS = "1800-01-01", (27, 5411)


def feistel(pair: Column, left: Column, right: Column, key: str, kind: str) -> Column:
    """A keyed permutation of all pairs a, b with 0 <= a < left and 0 <= b < right.

    a and b take turns: each is moved, within its range, by a keyed hash of the other.
    """

    def moved(part: Column, other: Column, size: Column, turn: Column) -> Column:
        sizes = (left.cast("string"), right.cast("string"))
        seed = F.concat_ws("|", F.lit(key), F.lit(kind), *sizes, turn.cast("string"), other.cast("string"))
        step = F.conv(F.substring(F.sha2(seed, 256), 1, 14), 16, 10).cast("bigint")
        return F.pmod(part + F.pmod(step, size), size)

    def turn(now: Column, k: Column) -> Column:
        a, b = now["a"], now["b"]
        return F.when(k % 2 == 0, F.struct(moved(a, b, left, k).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), moved(b, a, right, k).alias("b"))
        )

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), pair, turn)


def permuted(text: Column, radix: int, key: str, kind: str) -> Column:
    """A string of up to 19 decimal digits, or ten of a greater radix, as another of its length."""
    half = F.floor(F.length(text) / 2).cast("int")
    rest = F.length(text) - half

    def number(part: Column) -> Column:
        return F.coalesce(F.conv(part, radix, 10), F.lit("0")).cast("bigint")

    def size(digits: Column) -> Column:
        return F.round(F.pow(F.lit(float(radix)), digits)).cast("bigint")

    pair = F.struct(number(F.substr(text, F.lit(1), half)).alias("a"), number(F.substr(text, half + 1)).alias("b"))
    out = F.transform(F.array(feistel(pair, size(half), size(rest), key, kind)), lambda p: F.concat(
        F.lpad(F.lower(F.conv(p["a"].cast("string"), 10, radix)), half, F.lit("0")),
        F.lpad(F.lower(F.conv(p["b"].cast("string"), 10, radix)), rest, F.lit("0")),
    ))
    return F.element_at(out, 1)


def in_pieces(text: Column, radix: int, key: str, kind: str) -> Column:
    """Letters and digits permuted, ten at a time and apart for each place; other characters stay."""
    pieces = F.regexp_extract_all(text, F.lit("[a-z0-9]{1,10}|[^a-z0-9]+"), F.lit(0))
    return F.array_join(
        F.transform(pieces, lambda p: F.when(p.rlike("^[a-z0-9]"), permuted(p, radix, key, kind)).otherwise(p)), ""
    )


def luhn_sum(digits: Column, doubled: int) -> Column:
    """Sum of a card number's digits from the right, every second one doubled.

    ``doubled`` is 1 if doubling begins with the second digit from the right, 0 if with the last.
    """

    def add(total: Column, at: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - at, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(at % 2 == doubled, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by the given ones."""

    def at(k: Column) -> Column:
        before = F.length(F.regexp_replace(F.substr(form, F.lit(1), k), "[^0-9]", ""))
        own = F.substr(form, k, F.lit(1))
        return F.when(own.rlike("[0-9]"), F.substr(digits, before, F.lit(1))).otherwise(own)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), at), "")


def _card(found: Column, key: str) -> Column:
    """All digits but the last are permuted; the last is the new check digit."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    body = permuted(F.substr(digits, F.lit(1), F.length(digits) - 1), 10, key, "card")
    checked = F.transform(F.array(body), lambda b: F.concat(b, F.pmod(-luhn_sum(b, 0), F.lit(10)).cast("string")))
    return F.when(F.pmod(luhn_sum(digits, 1), F.lit(10)) == 0, refilled(found, F.element_at(checked, 1))).otherwise(found)


def _phone(found: Column, key: str) -> Column:
    """The country code stays; the digits after it are permuted."""
    code = F.regexp_extract(found, r"^\+\d{1,3}(?=\D)|^\+\d", 0)
    rest = F.substr(found, F.length(code) + 1)
    digits = F.regexp_replace(rest, "[^0-9]", "")
    valid = F.length(F.regexp_replace(found, "[^0-9]", "")).between(8, 15)
    return F.when(valid, F.concat(code, refilled(rest, permuted(digits, 10, key, "phone")))).otherwise(found)


def _address(found: Column, key: str) -> Column:
    """Four numbers up to 255, permuted among all 2^32 addresses."""
    parts = F.transform(F.split(found, "[.]"), lambda p: p.cast("bigint"))
    pair = F.struct((parts[0] * 256 + parts[1]).alias("a"), (parts[2] * 256 + parts[3]).alias("b"))
    half = F.lit(65536).cast("bigint")
    out = F.transform(F.array(feistel(pair, half, half, key, "address")), lambda p: F.concat_ws(
        ".", *[x.cast("string") for n in ("a", "b") for x in (F.shiftright(p[n], 8), F.pmod(p[n], F.lit(256)))]
    ))
    return F.when(F.forall(parts, lambda p: p < 256), F.element_at(out, 1)).otherwise(found)


def _date(found: Column, key: str) -> Column:
    """A date from 1800 to 2199, permuted among all of them."""
    day = F.datediff(F.try_to_date(found, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date")).cast("bigint")
    left, right = (F.lit(n).cast("bigint") for n in DAYS)
    pair = F.struct(F.floor(day / right).alias("a"), F.pmod(day, right).alias("b"))
    out = F.transform(F.array(feistel(pair, left, right, key, "date")), lambda p: F.date_format(
        F.date_add(F.lit(FIRST_DAY).cast("date"), (p["a"] * right + p["b"]).cast("int")), "yyyy-MM-dd"
    ))
    return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), F.element_at(out, 1)).otherwise(found)


def _security(found: Column, key: str) -> Column:
    """A social security number that can have been issued, permuted among all of these.

    Areas run from 001 to 899 without 666, groups from 01 to 99, serial numbers from 0001 to 9999.
    """
    area, group, serial = (F.substr(found, F.lit(at), F.lit(size)).cast("bigint") for at, size in ((1, 3), (5, 2), (8, 4)))
    issued = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    place = area - F.when(area > 666, 2).otherwise(1)
    pair = F.struct((place * 99 + group - 1).alias("a"), (serial - 1).alias("b"))

    def number(p: Column) -> Column:
        new = F.floor(p["a"] / 99) + 1
        return F.format_string("%03d-%02d-%04d", new + F.when(new >= 666, 1).otherwise(0), p["a"] % 99 + 1, p["b"] + 1)

    out = F.transform(F.array(feistel(pair, F.lit(898 * 99).cast("bigint"), F.lit(9999).cast("bigint"), key, "security")), number)
    return F.when(issued, F.element_at(out, 1)).otherwise(found)


def _mail(found: Column, key: str) -> Column:
    """The letters and digits of the name are permuted; the provider's part stays."""
    name = F.substring_index(found, "@", 1)
    return F.concat(in_pieces(F.lower(name), 36, key, "mail"), F.lit("@"), F.substring_index(found, "@", -1))


def _secret(found: Column, key: str) -> Column:
    hidden = in_pieces(F.lower(found), 16, key, "secret")
    return F.when(found.rlike("[A-F]"), F.upper(hidden)).otherwise(hidden)


def pseudonym(found: Column, key: str) -> Column:
    """The replacement of one match; a match that fails its kind's check stays as it is."""

    def whole(pattern: str) -> Column:
        return found.rlike(f"^(?:{pattern})$")

    return (
        F.when(found.contains("@"), _mail(found, key))
        .when(found.startswith("+") | found.startswith("("), _phone(found, key))
        .when(whole(ADDRESS), _address(found, key))
        .when(whole(DATE), _date(found, key))
        .when(whole(SECURITY), _security(found, key))
        .when(whole(CARD), _card(found, key))
        .otherwise(_secret(found, key))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """The documents with private values in ``text`` replaced, and n_replaced, how many were.

    Whoever has the same ``key`` gets the same pseudonyms. Null and empty texts stay as they are,
    with none replaced. A column n_replaced is replaced.
    """
    columns = [c for c in docs.columns if c != "n_replaced"]
    text = F.col("text")
    private = F.when(text.rlike("[0-9@]|[a-fA-F]{32}"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
    # The caller's columns travel in one struct, so none can clash with those made here.
    found = docs.select(F.struct(*columns).alias("row"), text, private.alias("found"))
    hidden = found.select("*", F.transform("found", lambda f: pseudonym(f, key)).alias("hidden"))
    joined = F.array_join(
        F.zip_with(F.split("text", ANY, -1), F.col("hidden"), lambda p, h: F.concat(p, F.coalesce(h, F.lit("")))), ""
    )
    changed = F.size(F.filter(F.zip_with("found", "hidden", lambda f, h: f != h), lambda c: c))
    some = F.size("found") > 0
    return hidden.select(
        *[F.when(some, joined).otherwise(text).alias(c) if c == "text" else F.col("row")[c].alias(c) for c in columns],
        F.when(some, changed).otherwise(0).cast("bigint").alias("n_replaced"),
    )
