"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Every value found is replaced by a keyed permutation of its own format: a card number
that passes its checksum becomes another that does, a date another date, an IPv4
address another one. Equal values get equal pseudonyms in all documents, so records
stay linked, also where one number is grouped in different ways. The permutations are Feistel networks: one half of the value shifts the
other, round by round, which can always be undone with the key. All of it runs as SQL
expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

#: What counts as a personal value, first match first.
SECRET = r"(?<![0-9A-Za-z])(?=[A-Fa-f]*+[0-9])[0-9A-Fa-f]{32,}+(?![0-9A-Za-z])"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}+(?:\.[\p{L}\p{N}-]{1,63}+){1,8}+"
#: Year first, or day and month in either order.
DATE = r"(?<![0-9./-])(?:(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-3][0-9]([./])[0-3][0-9]\1(?:19|20)[0-9]{2})(?![0-9]|[./-][0-9])"
ADDRESS = r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])(?![0-9]|\.[0-9])"
PHONE = r"(?<![0-9])\+[0-9]{1,3}[ .-]?(?:\([0-9]{1,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])"
#: Social security numbers that can have been issued.
SOCIAL = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9]|-[0-9])"
#: Digits that may be a card number, or four and more groups of which some may be one.
CARD = r"(?<![0-9])(?:[0-9]{4}(?: [0-9]{6} [0-9]{5}(?![0-9])|-[0-9]{6}-[0-9]{5}(?![0-9])|(?: [0-9]{4}(?![0-9])){3,}+|(?:-[0-9]{4}(?![0-9])){3,}+)|[0-9]{13,19}(?![0-9]))"
VALUE = "|".join([SECRET, EMAIL, DATE, ADDRESS, PHONE, SOCIAL, CARD])

FIRST_DAY, DAYS = "1900-01-01", (17, 4297)  # 17 * 4297 days: 1900 to 2099


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _hash(key: str, *parts: Column) -> Column:
    """A keyed hash as a number under 2^48."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *parts), 256), 1, 12), 16, 10).cast("long")


def _permuted_pair(left: Column, right: Column, sizes: tuple[int, int], key: str) -> Column:
    """A permutation of the pairs (left, right) with left < sizes[0] and right < sizes[1]."""
    a, b = sizes
    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))

    def step(held: Column, i: Column) -> Column:
        even = i % 2 == 0
        shifted_l = F.pmod(held["l"] + _hash(key, i.cast("string"), held["r"].cast("string")), F.lit(a))
        shifted_r = F.pmod(held["r"] + _hash(key, i.cast("string"), held["l"].cast("string")), F.lit(b))
        return F.struct(F.when(even, shifted_l).otherwise(held["l"]).alias("l"), F.when(even, held["r"]).otherwise(shifted_r).alias("r"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _shifted(text: Column, by: Column, letters: int) -> Column:
    """Each digit and ASCII letter of ``text`` moved within its alphabet, of ``letters``
    letters, by the bytes of the hex string ``by``."""

    def move(char: Column, i: Column) -> Column:
        amount = F.conv(F.substr(by, (i % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")
        code = F.ascii(char)
        within = lambda first, size: F.char(F.lit(first) + F.pmod(code - first + amount, F.lit(size)))
        return (
            F.when(char.between("0", "9"), within(48, 10))
            .when(char.between("a", "z"), within(97, letters))
            .when(char.between("A", "Z"), within(65, letters))
            .otherwise(char)
        )

    return F.array_join(F.transform(F.split(text, "", F.length(text)), move), "")


def _permuted_text(value: Column, key: str, letters: int = 26) -> Column:
    """A permutation of all texts with the same kinds of characters in the same places."""
    half = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), half).alias("l"), F.substr(value, half + 1).alias("r"))

    def step(held: Column, i: Column) -> Column:
        even = i % 2 == 0
        other = F.lower(F.when(even, held["r"]).otherwise(held["l"]))
        moved = _shifted(F.when(even, held["l"]).otherwise(held["r"]), F.sha2(F.concat_ws("|", F.lit(key), i.cast("string"), other), 256), letters)
        return F.struct(F.when(even, moved).otherwise(held["l"]).alias("l"), F.when(even, held["r"]).otherwise(moved).alias("r"))

    done = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)
    return F.concat(done["l"], done["r"])


def _checksum(digits: Column) -> Column:
    """Luhn sum of the digits before a check digit, modulo 10."""
    places = F.split(F.reverse(digits), "", F.length(digits))
    each = F.transform(places, lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10


def _digits(text: Column) -> Column:
    return F.translate(text, " -", "")


def _valid(number: Column) -> Column:
    """Whether the last digit is the right check digit of those before it."""
    digits = _digits(number)
    return (_checksum(F.substr(digits, F.lit(1), F.length(digits) - 1)) + F.right(digits, F.lit(1)).cast("int")) % 10 == 0


def _in_place(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits``, in order; all else stays where it is."""
    before = lambda i: F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), "[^0-9]", ""))

    def put(made: Column) -> Column:
        each = lambda char, i: F.when(char.between("0", "9"), F.substr(made, before(i), F.lit(1))).otherwise(char)
        return F.array_join(F.transform(F.split(value, "", F.length(value)), each), "")

    return _once(digits, put)


def _card(value: Column, key: str) -> Column:
    """Another valid number in the same grouping: all digits but the last are permuted, the last is their check digit."""
    digits = _digits(value)
    made = _permuted_text(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    checked = _once(made, lambda m: F.concat(m, F.pmod(-_checksum(m), F.lit(10)).cast("string")))
    return _in_place(value, checked)


def _phone(value: Column, key: str) -> Column:
    """Another number in the same grouping. The first digit, the zone of the country code, stays."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    return _in_place(value, F.concat(F.substr(digits, F.lit(1), F.lit(1)), _permuted_text(F.substr(digits, F.lit(2)), key)))


def _social(value: Column, key: str) -> Column:
    """Another number that can have been issued: 898 areas, 99 groups, 9999 serials."""
    part = lambda at, size: F.substr(value, F.lit(at), F.lit(size)).cast("long")
    area = part(1, 3) - 1 - (part(1, 3) > 666).cast("long")
    pair = _permuted_pair(area, (part(5, 2) - 1) * 9999 + part(8, 4) - 1, (898, 99 * 9999), key)
    padded = lambda n, size: F.lpad(n.cast("long").cast("string"), size, "0")
    return _once(pair, lambda p: F.concat_ws(
        "-", padded(p["l"] + 1 + (p["l"] >= 665).cast("long"), 3), padded(F.floor(p["r"] / 9999) + 1, 2), padded(p["r"] % 9999 + 1, 4)
    ))


def _cards(value: Column, key: str) -> Column:
    """``value`` with its valid card numbers replaced; other numbers, such as times or
    orders, stay. Groups of digits are read one by one, as a card may follow a year."""
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit("").alias("done"), F.lit("").alias("held"))

    def step(state: Column, group: Column) -> Column:
        now = F.concat(state["held"], group)
        number, first = F.rtrim(now, F.lit(" -")), F.regexp_extract(now, "^[0-9]+[ -]?", 0)
        whole = F.length(_digits(now)) >= 13
        card = whole & _valid(number)
        settled = F.when(card, F.concat(_card(number, key), F.substr(now, F.length(number) + 1))).when(whole, first).otherwise("")
        held = F.when(card, "").when(whole, F.substr(now, F.length(first) + 1)).otherwise(now)
        full = F.length(state["done"]) > 4000  # a long text is not copied for each group
        return F.struct(
            F.when(full, F.concat(state["parts"], F.array(state["done"]))).otherwise(state["parts"]).alias("parts"),
            F.concat(F.when(full, "").otherwise(state["done"]), settled).alias("done"), held.alias("held"),
        )

    groups = F.regexp_extract_all(value, F.lit("[0-9]+[ -]?"), F.lit(0))
    return F.aggregate(groups, start, step, lambda s: F.concat(F.array_join(s["parts"], ""), s["done"], s["held"]))


def _date(value: Column, key: str) -> Column:
    """Another day of 1900 to 2099 in the same notation. The day comes before the month
    where both readings are dates; what is no date either way stays."""
    iso = value.rlike("^[0-9]{4}")
    mark = F.substr(value, F.lit(3), F.lit(1))
    first, second, year = F.substr(value, F.lit(1), F.lit(2)), F.substr(value, F.lit(4), F.lit(2)), F.substr(value, F.lit(7))
    day_of = lambda text: F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    day_first, month_first = day_of(F.concat_ws("-", year, second, first)), day_of(F.concat_ws("-", year, first, second))
    found = F.when(iso, day_of(value)).otherwise(F.coalesce(day_first, month_first))
    number = F.datediff(found, F.lit(FIRST_DAY).cast("date"))
    pair = _permuted_pair(F.floor(number / DAYS[1]), number % DAYS[1], DAYS, key)
    days = _once(pair, lambda p: (p["l"] * DAYS[1] + p["r"]).cast("int"))

    def written(day: Column) -> Column:
        dd, mm, yyyy = (F.date_format(day, part) for part in ("dd", "MM", "yyyy"))
        local = F.when(day_first.isNull(), F.concat(mm, mark, dd, mark, yyyy)).otherwise(F.concat(dd, mark, mm, mark, yyyy))
        return F.when(iso, F.concat_ws("-", yyyy, mm, dd)).otherwise(local)

    return F.when(number.isNull(), value).otherwise(_once(F.date_add(F.lit(FIRST_DAY).cast("date"), days), written))


def _address(value: Column, key: str) -> Column:
    """Another IPv4 address."""
    byte = lambda i: F.split_part(value, F.lit("."), F.lit(i)).cast("long")
    pair = _permuted_pair(byte(1) * 256 + byte(2), byte(3) * 256 + byte(4), (65536, 65536), key)
    return _once(pair, lambda p: F.concat_ws(".", *[x.cast("string") for half in ("l", "r") for x in (F.floor(p[half] / 256), p[half] % 256)]))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``VALUE`` matched."""
    return (
        F.when(value.contains("@"), F.concat(_permuted_text(F.regexp_replace(value, r"\.[^.@]*$", ""), key), F.regexp_extract(value, r"\.[^.@]*$", 0)))
        .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
        .when(value.rlike(f"^(?:{DATE})$"), _date(value, key))
        .when(value.rlike(f"^(?:{CARD})$"), _cards(value, key))
        .when(value.startswith("+"), _phone(value, key))
        .when(value.rlike(f"^(?:{SOCIAL})$"), _social(value, key))
        .otherwise(_permuted_text(value, key, letters=6))
    )


def pseudonymised(text: Column, key: str) -> Column:
    """``text`` with a pseudonym in place of every personal value; NULL stays NULL."""
    made = F.transform(F.regexp_extract_all(text, F.lit(VALUE), F.lit(0)), lambda v: pseudonym(v, key))
    between = F.split(text, VALUE, -1)
    joined = F.array_join(F.zip_with(between, made, lambda t, v: F.concat(t, F.coalesce(v, F.lit("")))), "")
    return F.when(text.rlike(VALUE), joined).otherwise(text)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``n_chars``, where there is one, brought up to date.

    Other columns, repeated rows and row order within partitions stay. The same key gives
    the same pseudonyms in any run and table; keep it secret.
    """
    done = docs.withColumn("text", pseudonymised(F.col("text"), key))
    return done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else done
