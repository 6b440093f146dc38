"""Format-preserving pseudonyms for personal data.

Personal values are found by pattern and, where that can be done, checked (a card number by
its check digit, a date by the calendar, an address by its ranges). Each is replaced by another valid value
of the same format, computed by a keyed Feistel permutation. Equal values therefore get
equal pseudonyms in all documents, different ones stay different, and nobody without
the key can tell which value stood there. Only DataFrame functions are used.

Numbers and dates are permuted as numbers, exactly within their range. E-mail
addresses and secrets are permuted as texts: a letter stays a letter of its case and a
digit a digit, and other characters stay as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.shared import read_table

ROUNDS = 8
_SECRET_NAME = r"(?i:password|passwd|secret|token|api_?key) ?[=:] ?\"?"
#: Each kind of value and how it is written. Where two could begin at one place, the
#: first is taken. Every repeat has a bound, so the search takes time in proportion to the
#: text, whatever it holds. A secret mixes letters and digits; a word after "secret:" doesn't.
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,256}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,9}\.[A-Za-z]{2,63}",
    "secret": r"(?<![A-Za-z0-9])(?:AKIA[0-9A-Z]{16}(?![A-Za-z0-9])"
    rf"|{_SECRET_NAME}(?=[A-Za-z_/+-]{{0,255}}\d)(?=[\d_/+-]{{0,255}}[A-Za-z])[A-Za-z0-9_/+-]{{8,256}})",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "phone": r"(?<![\d+])(?:\+1 ?)?\(\d{3}\) ?\d{3}[ .-]?\d{4}(?!\d)|(?<![\d+])\+1[ .-]?\d{3}[ .-]?\d{3}[ .-]?\d{4}(?!\d)"
    r"|(?<![\d+])\+[1-9](?:[ .-]?\(?\d\)?){7,14}(?!\d)|(?<![\d+.-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![\d-])",
    "card": r"(?<![\d.-])(?:\d{4}(?:[ -]?\d{4}){3}(?:[ -]?\d{1,3})?|\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?![\d-])",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "date": r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])|(?<![\d./-])(?:\d{1,2}\.\d{1,2}\.|\d{1,2}/\d{1,2}/)\d{4}(?![\d/-]|\.\d)",
    "ip": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
}
#: All begin at the start of a word or a number, or at + or (. Testing that first is quick.
FOUND = rf"(?:(?<![A-Za-z0-9])(?=[A-Za-z0-9._%+(-])|(?<=[A-Za-z])(?=[0-9+(]))(?:{'|'.join(KINDS.values())})"
#: Country codes of phone numbers; those not listed have three digits.
_COUNTRY = r"^\+((?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\d{3})"
#: Dates move within blocks of this many days, 270 times 270 (about 200 years).
_DAYS = 270
_LOWER, _UPPER, _DIGIT = r"[a-z]", r"[A-Z]", r"[0-9]"


def _keyed(key: str, kind: str, round_no: Column, value: Column) -> Column:
    """A number below 2**56 that depends on the key, the round and the value."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), round_no.cast("string"), value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")


def permuted_number(value: Column, high: int | Column, low: int | Column, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``high * low - 1``.

    The number's two parts take turns: each round adds a keyed function of one part to
    the other, modulo its range, which can be undone and never leaves the range.
    """

    def step(halves: Column, round_no: Column) -> Column:
        a, b = halves["a"], halves["b"]
        even = round_no % 2 == 0
        return F.struct(
            F.when(even, F.pmod(a + _keyed(key, kind, round_no, b), F.lit(high))).otherwise(a).alias("a"),
            F.when(even, b).otherwise(F.pmod(b + _keyed(key, kind, round_no, a), F.lit(low))).alias("b"),
        )

    start = F.struct(F.call_function("div", value, F.lit(low)).cast("long").alias("a"), F.pmod(value, F.lit(low)).cast("long").alias("b"))
    return F.aggregate(F.array(*[F.lit(r) for r in range(ROUNDS)]), start, step, lambda h: h["a"] * low + h["b"])


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the texts of as many digits, up to 18."""
    size = F.length(digits)
    power = lambda exponent: F.rpad(F.lit("1"), exponent.cast("int") + 1, "0").cast("long")
    low = F.floor(size / 2)
    return F.lpad(permuted_number(digits.try_cast("long"), power(size - low), power(low), key, kind).cast("string"), size, F.lit("0"))


def _shifted(half: Column, other: Column, key: str, round_no: Column) -> Column:
    """Each letter and digit of ``half`` moved within its kind by a keyed amount."""

    def moved(char: Column, at: Column) -> Column:
        by = F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), round_no.cast("string"), at.cast("string"), other), 256), 1, 8), 16, 10)
        code, by = F.ascii(char), by.cast("long")
        within = lambda first, size: F.char(F.pmod(code - first + by, F.lit(size)) + first)
        return (
            F.when(char.rlike(_LOWER), within(97, 26)).when(char.rlike(_UPPER), within(65, 26))
            .when(char.rlike(_DIGIT), within(48, 10)).otherwise(char)
        )

    return F.array_join(F.transform(F.split(half, ""), moved), "")


def permuted_text(value: Column, key: str) -> Column:
    """A keyed permutation of the texts that have letters and digits at the same places."""

    def step(halves: Column, round_no: Column) -> Column:
        return F.struct(halves["b"].alias("a"), _shifted(halves["a"], halves["b"], key, round_no).alias("b"))

    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), middle).alias("a"), F.substr(value, middle + 1).alias("b"))
    return F.aggregate(F.array(*[F.lit(r) for r in range(4)]), start, step, lambda h: F.concat(h["a"], h["b"]))


def _luhn_sum(digits: Column, odd: Column) -> Column:
    """Sum of the digits, with every second one (from the ``odd``-th place) doubled."""

    def weighed(char: Column, at: Column) -> Column:
        digit = char.cast("int")
        return F.when(at % 2 == odd, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.transform(F.split(digits, ""), weighed), F.lit(0), lambda a, b: a + b)


def _iban_remainder(text: Column) -> Column:
    """The text read as a number, with A to Z as 10 to 35, modulo 97."""

    def step(rest: Column, char: Column) -> Column:
        return F.when(char.rlike(_DIGIT), rest * 10 + char.try_cast("int")).otherwise(rest * 100 + F.ascii(char) - 55) % 97

    return F.aggregate(F.split(text, ""), F.lit(0), step)


def _moved_date(value: Column, key: str) -> Column:
    """The pseudonym of a date, written as ``value`` is: yyyy-MM-dd, d.M.yyyy or M/d/yyyy (or
    d/M/yyyy where that can't be), with or without zeros."""
    pads = ~value.rlike(r"(^|[./])\d[./]")
    forms = [("yyyy-MM-dd", "yyyy-MM-dd"), ("d.M.yyyy", "dd.MM.yyyy"), ("M/d/yyyy", "MM/dd/yyyy"), ("d/M/yyyy", "dd/MM/yyyy")]
    moved = []
    for plain, padded in forms:
        day = F.unix_date(F.try_to_date(value, plain)).cast("long")
        within = permuted_number(F.pmod(day, F.lit(_DAYS**2)), _DAYS, _DAYS, key, "date")
        date = F.date_from_unix_date((F.floor(day / _DAYS**2) * _DAYS**2 + within).cast("int"))
        moved.append(F.when(pads, F.date_format(date, padded)).otherwise(F.date_format(date, plain)))
    return F.when(value.contains("-"), moved[0]).when(value.contains("."), moved[1]).otherwise(F.coalesce(*moved[2:]))


def _moved_iban(value: Column, key: str) -> Column:
    """The pseudonym of an account number, with the same country and valid check digits."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    country, account = F.left(compact, F.lit(2)), F.substr(compact, F.lit(5))
    moved = permuted_text(account, key)
    check = _padded(98 - _iban_remainder(F.concat(moved, country, F.lit("00"))), 2)
    is_valid = _iban_remainder(F.concat(account, F.left(compact, F.lit(4)))) == 1
    return F.when(is_valid, _refilled(value, F.concat(country, check, moved), "[A-Z0-9]", "[^A-Z0-9]"))


def _refilled(format_: Column, characters: Column, filled: str = _DIGIT, others: str = r"\D") -> Column:
    """``format_`` with its digits (or what ``filled`` matches) replaced by ``characters``, in order."""
    chars = F.split(format_, "")
    place = lambda at: F.length(F.regexp_replace(F.substr(format_, F.lit(1), at + 1), others, ""))
    return F.array_join(
        F.transform(chars, lambda c, at: F.when(c.rlike(filled), F.substr(characters, place(at), F.lit(1))).otherwise(c)), ""
    )


def _padded(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that isn't valid is returned as it is."""
    digits = F.regexp_replace(value, r"\D", "")
    part = lambda start, size: F.substring(digits, start, size).try_cast("long")

    # A card of 16 digits may have another number behind it.
    valid = lambda number: _luhn_sum(number, F.length(number) % 2) % 10 == 0
    number = F.when(valid(digits), digits).when(valid(F.left(digits, F.lit(16))), F.left(digits, F.lit(16)))
    body = permuted_digits(F.substr(number, F.lit(1), F.length(number) - 1), key, "card")
    check = F.pmod(-_luhn_sum(body, F.length(number) % 2), F.lit(10)).cast("string")
    card = F.concat(body, check, F.substr(digits, F.length(number) + 1))

    country = F.when(value.startswith("+"), F.regexp_extract(F.concat(F.lit("+"), digits), _COUNTRY, 1)).otherwise(
        F.substr(digits, F.lit(1), F.length(digits) - 10)
    )
    phone = F.concat(country, permuted_digits(F.substr(digits, F.length(country) + 1), key, "phone"))

    ssn = _padded(permuted_number(part(1, 9), 10**5, 10**4, key, "ssn"), 9)

    octets = F.transform(F.split(value, r"\."), lambda x: x.try_cast("long"))
    address = reduce(lambda a, k: a * 256 + F.get(octets, F.lit(k)), range(1, 4), F.get(octets, F.lit(0)))
    host = permuted_number(address, 1 << 16, 1 << 16, key, "ip")
    ip = F.concat_ws(".", *[(F.floor(host / 256**k) % 256).cast("string") for k in (3, 2, 1, 0)])

    name = F.regexp_extract(value, rf"^({_SECRET_NAME}|AKIA)", 1)
    secret = F.concat(name, permuted_text(F.substr(value, F.length(name) + 1), key))
    at = F.instr(value, "@")
    email = F.concat(permuted_text(F.substr(value, F.lit(1), at - 1), key), F.substr(value, at))

    is_ = lambda kind: value.rlike(f"^(?:{KINDS[kind]})$")
    return F.coalesce(
        F.when(is_("email"), email)
        .when(is_("secret"), secret)
        .when(is_("iban"), _moved_iban(value, key))
        .when(is_("phone"), _refilled(value, phone))
        .when(is_("card"), F.when(number.isNotNull(), _refilled(value, card)))
        .when(is_("ssn"), _refilled(value, ssn))
        .when(is_("date"), _moved_date(value, key))
        .when(is_("ip") & F.forall(octets, lambda x: x < 256), ip),
        value,
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced; all else stays.

    Null texts stay null, and texts without personal values are unchanged. Repeated rows
    stay repeated, each with the same pseudonyms.
    """
    source = F.col(text)
    between = F.split(source, FOUND, -1)
    values = F.transform(F.regexp_extract_all(source, F.lit(FOUND), 0), lambda v: pseudonym(v, key))
    replaced = F.array_join(F.flatten(F.transform(between, lambda part, at: F.array(part, F.coalesce(F.get(values, at), F.lit(""))))), "")
    return docs.withColumn(text, F.when(source.rlike(FOUND), replaced).otherwise(source))


def pseudonymised_documents(docs: DataFrame, key: str) -> DataFrame:
    """One row per document: doc_id, text with pseudonyms, and whether it changed."""
    named = docs.select("doc_id", "text", F.col("text").alias("original"))
    done = pseudonymise(named, key)
    return done.select("doc_id", "text", (~F.col("text").eqNullSafe(F.col("original"))).alias("changed"))


def session_key(spark: SparkSession) -> str:
    """The key in the session's ``spark.tripflow.pseudonymKey``. Without that setting a
    known key is used: pseudonyms are then stable but not secret."""
    return spark.conf.get("spark.tripflow.pseudonymKey", "tripflow")


def pseudonyms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal values."""
    return pseudonymised_documents(read_table(spark, tables_dir, "documents"), session_key(spark))
