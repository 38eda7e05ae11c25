"""Replace personal data with keyed pseudonyms of the same format.

Card numbers, bank accounts, phone numbers, social-security numbers, IP
addresses and dates are checked for validity and then permuted inside their own
format by a Feistel network whose round function is a keyed SHA-256. The
permutation depends only on key and value, so equal values stay linked across
documents and different values stay apart. A mail address and a cloud access
key get letters derived from their keyed digest.

All work is SQL expressions. Texts without a digit or ``@`` are passed on as they are.
"""

from __future__ import annotations

from functools import cache
from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .staging import table

ROUNDS = 8
#: Setting that holds the secret key on a cluster.
KEY_SETTING = "exitpulse.pseudonym.key"

EMAIL = r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}@[A-Za-z0-9][A-Za-z0-9-]{0,62}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
IPV4 = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])"
PHONE = r"(?:(?<![0-9+])\+?1[ .-]?)?(?:\([0-9]{3}\) ?|(?<![0-9])[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
SSN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])|(?<![0-9./])[0-9]{2}(?:\.[0-9]{2}\.|/[0-9]{2}/)[0-9]{4}(?![0-9])"
_OTHERS = "|".join((EMAIL, IPV4, PHONE, SSN, DATE))
#: Groups of digits up to the next value of another kind; a card number may stand anywhere among them.
DIGITS = rf"(?<![0-9])[0-9](?:[0-9]|[ -](?!{_OTHERS})[0-9]){{12,}}+"
#: Country codes of phone numbers: of one digit, of two, and of three.
_CODES = "1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2}"
WORLD_PHONE = rf"(?<![0-9+])\+(?:{_CODES})(?:[ .-]?\(?[0-9]\)?){{7,12}}(?![0-9])"
IBAN = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
#: Eight groups, or fewer around ``::`` with a digit in the first.
IPV6 = (r"(?<![0-9A-Za-z:])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
        r"|(?=[A-Fa-f]{0,3}[0-9])(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![0-9A-Za-z:])")
ACCESS_KEY = r"(?<![A-Za-z0-9])AKIA[A-Z0-9]{16}(?![A-Za-z0-9])"
ANY = f"{ACCESS_KEY}|{IBAN}|{IPV6}|{_OTHERS}|{WORLD_PHONE}|{DIGITS}"
#: Texts without any of these hold no personal data.
_SUSPECT = "@|[0-9]{2}|[0-9][.][0-9]|AKIA|:[0-9A-Fa-f]{0,4}:"
#: Cards have groups of three digits or more, but for the last; tables of short numbers don't.
_CARD_GROUPS = "^[ -]?[0-9]{3,}(?:[ -][0-9]{3,})*(?:[ -][0-9]+)?$"
#: Usual ways to write a card number.
_CARD_SHAPE = r"^[2-6](?:[0-9]{12,18}|[0-9]{3}(?:[ -][0-9]{4}){3}(?:[ -][0-9]{1,3})?|[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5})$"

#: Dates are permuted among 365 * 200 days from 1900-01-01 on, older ones among the 365 * 300 days before.
_FIRST_DAY, _YEARS, _OLDER_YEARS = "1900-01-01", 200, 300
#: Most further permutations of a month-first date; two in five results need another one.
_STEPS = 60
#: Characters that are put together before they count as finished text.
_PIECE = 2000


def feistel(key: str, kind: str, left: Column, right: Column, a: int | Column, b: int | Column) -> Column:
    """Permute the pairs of 0 <= left < a and 0 <= right < b; returns a struct of both."""
    a, b = (x if isinstance(x, Column) else F.lit(x) for x in (a, b))

    def add(value: Column, other: Column, i: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), i.cast("string"), other.cast("string")), 256)
        return F.pmod(value + F.conv(F.substring(digest, 1, 14), 16, 10).cast("long"), size)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.cast("long").alias("x"), right.cast("long").alias("y")),
        lambda s, i: F.struct(F.when(i % 2 == 1, add(s["x"], s["y"], i, a.cast("long"))).otherwise(s["x"]).alias("x"),
                              F.when(i % 2 == 0, add(s["y"], s["x"], i, b.cast("long"))).otherwise(s["y"]).alias("y")))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum of a digit string; places with index % 2 == ``doubled`` from the right count twice."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == doubled, F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)).otherwise(d.cast("int")))
    return F.aggregate(F.filter(each, lambda x: x.isNotNull()), F.lit(0), lambda a, x: a + x)


def _refill(value: Column, digits: Column) -> Column:
    """Put ``digits`` in the places of the digits of ``value``."""
    out = F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), lambda s, c: F.when(
        c.rlike("^[0-9]$"), F.struct(F.concat(s["text"], F.substring(digits, s["next"], F.lit(1))).alias("text"), (s["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["next"].alias("next"))))
    return out["text"]


def permuted_digits(key: str, kind: str, digits: Column) -> Column:
    """Permute the digit strings of each length among themselves (up to 36 digits)."""
    cut = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - cut
    size = lambda n: F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")
    pair = feistel(key, kind, F.substring(digits, F.lit(1), cut), F.substring(digits, cut + 1, rest), size(cut), size(rest))
    # One-element transform: evaluates the network once for both halves.
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["x"].cast("string"), cut, F.lit("0")),
                                                        F.lpad(p["y"].cast("string"), rest, F.lit("0"))))[0]


def _card(key: str, value: Column) -> Column:
    digits = _digits(value)
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new = F.transform(F.array(permuted_digits(key, "card", body)), lambda b: F.concat(
        b, F.pmod(10 - _luhn_sum(b, 0) % 10, F.lit(10)).cast("string")))[0]
    return _refill(value, new)


def _cards(key: str, value: Column) -> Column:
    """Replace the card numbers among groups of digits; returns a struct of ``text`` and their number ``n``.

    Every run of whole groups with 13 to 19 digits and a valid check digit may be
    one. Groups of one or two digits count only in the longest run from the start,
    or most tables of numbers would hold a card by chance. One pass from left to
    right takes the first run, but one that isn't written like a card gives way to
    one that is and begins inside it. Of runs with one beginning, one written like
    a card goes first, then the longest.
    """
    none = "cast(array() as array<struct<odd:boolean,short:int,last:int,raw:string>>)"

    def beginning(groups: Column, i: Column) -> Column:
        """Possible cards from group ``i`` on."""
        # Groups of three digits or more, and one shorter, reach 19 digits within seven.
        last = F.sequence(i, F.least(i + F.when(i == 1, 18).otherwise(6), F.size(groups)))
        texts = F.transform(last, lambda j: F.struct(j.alias("last"), F.array_join(F.slice(groups, i, j - i + 1), "").alias("raw")))
        fitting = F.filter(texts, lambda r: F.length(_digits(r["raw"])).between(13, 19))

        def valid(sized: Column) -> Column:
            likely = F.filter(sized, lambda r: r["raw"].rlike(_CARD_GROUPS) | ((i == 1) & (r["last"] == F.array_max(sized["last"]))))
            return F.transform(F.filter(likely, lambda r: _luhn_sum(_digits(r["raw"]), 1) % 10 == 0), lambda r: F.struct(
                (~F.ltrim(F.lit(" -"), r["raw"]).rlike(_CARD_SHAPE)).alias("odd"), (-F.length(_digits(r["raw"]))).alias("short"),
                r["last"].alias("last"), r["raw"].alias("raw")))

        found = F.transform(F.array(fitting), valid)[0]
        return F.when((i == 1) | F.element_at(groups, i).rlike("[0-9]{3}"), found).otherwise(F.expr(none))

    def best(runs: Column, shaped: Column) -> Column:
        """The card to take at each group that is still free, or null."""
        return F.transform(runs, lambda own, i: F.array_min(F.filter(own, lambda r: ~r["odd"] | ~F.array_contains(
            F.slice(shaped, i + 2, r["last"] - i - 1), True))))

    def written(groups: Column, cards: Column) -> Column:
        # Finished text moves to a list in pieces, so that no long string is copied at every step.
        start = F.struct(F.lit(1).alias("free"), F.lit(0).alias("n"), F.lit("").alias("text"), F.expr("cast(array() as array<string>)").alias("done"))

        def step(s: Column, x: Column) -> Column:
            full = F.length(s["text"]) > _PIECE
            text, done = F.when(full, "").otherwise(s["text"]), F.when(full, F.concat(s["done"], F.array(s["text"]))).otherwise(s["done"])
            state = lambda free, n, new: F.struct(free.alias("free"), n.alias("n"), F.concat(text, new).alias("text"), done.alias("done"))
            return (F.when(x["no"] < s["free"], state(s["free"], s["n"], F.lit("")))
                    .when(x["card"].isNull(), state(s["free"], s["n"], x["digits"]))
                    .otherwise(state(x["card"]["last"] + 1, s["n"] + 1, _card(key, x["card"]["raw"]))))

        each = F.transform(groups, lambda g, i: F.struct((i + 1).alias("no"), g.alias("digits"), F.get(cards, i).alias("card")))
        return F.aggregate(each, start, step, lambda s: F.struct(F.concat(F.array_join(s["done"], ""), s["text"]).alias("text"), s["n"].alias("n")))

    # One-element transforms: each step is evaluated once.
    x = F.array(F.regexp_extract_all(value, F.lit("[ -]?[0-9]+"), F.lit(0)))
    x = F.transform(x, lambda g: F.struct(g.alias("groups"), F.transform(g, lambda _, i: beginning(g, i + 1)).alias("runs")))
    x = F.transform(x, lambda s: F.struct(s["groups"].alias("groups"), s["runs"].alias("runs"), F.transform(
        s["runs"], lambda own: F.exists(own, lambda r: ~r["odd"])).alias("shaped")))
    x = F.transform(x, lambda s: F.struct(s["groups"].alias("groups"), best(s["runs"], s["shaped"]).alias("cards")))
    return F.transform(x, lambda s: written(s["groups"], s["cards"]))[0]


def _phone(key: str, value: Column) -> Column:
    code = F.regexp_extract(value, r"^\+?1(?=[ .(-])[ .-]?", 0)
    local = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _refill(local, permuted_digits(key, "phone", _digits(local))))


def _world_phone(key: str, value: Column) -> Column:
    """Keep the country code; a number within code 1 gets what it gets without the code."""
    code = F.regexp_extract(value, rf"^\+(?:{_CODES})", 0)
    local = F.substring(value, F.length(code) + 1, F.length(value))
    new = permuted_digits(key, "phone", _digits(local))
    abroad = permuted_digits(key + "|abroad", "phone", _digits(local))
    return F.concat(code, _refill(local, F.when(code == "+1", new).otherwise(abroad)))


def _social_security(key: str, value: Column) -> Column:
    """Permute the numbers that can exist: areas 001 to 899 but 666, groups from 01, serials from 0001."""
    part = lambda first, n: F.substring(value, first, n).cast("int")
    area, group, serial = part(1, 3), part(5, 2), part(8, 4)
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    pair = feistel(key, "ssn", area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, 898, 99 * 9999)
    new = F.transform(F.array(pair), lambda p: F.format_string(
        "%03d-%02d-%04d", p["x"] + F.when(p["x"] >= 665, 2).otherwise(1), F.floor(p["y"] / 9999) + 1, p["y"] % 9999 + 1))[0]
    return F.when(valid, new).otherwise(value)


def _mod97(text: Column) -> Column:
    """Remainder of a bank account number in which a letter stands for 10 to 35."""
    return F.aggregate(F.split(text, ""), F.lit(0), lambda a, c: F.when(c == "", a).when(
        c.rlike("[0-9]"), (a * 10 + F.ascii(c) - 48) % 97).otherwise((a * 100 + F.ascii(c) - 55) % 97))


def _iban(key: str, value: Column) -> Column:
    """Permute the digits of an account whose check digits are right, and make new check digits."""
    country = F.substring(value, 1, 2)
    account = F.substring(value, F.lit(5), F.length(value))
    plain = lambda c: F.replace(c, F.lit(" "), F.lit(""))
    valid = _mod97(F.concat(plain(account), F.substring(value, 1, 4))) == 1
    changed = F.transform(F.array(_refill(account, permuted_digits(key, "iban", _digits(account)))), lambda new: F.concat(
        country, F.lpad((98 - _mod97(F.concat(plain(new), country, F.lit("00")))).cast("string"), 2, "0"), new))[0]
    return F.when(valid & (F.length(_digits(account)) > 1), changed).otherwise(value)


def _ipv6(key: str, value: Column) -> Column:
    """Permute both halves by themselves, so that addresses of one network stay in one; written in full."""
    sides = F.split(F.lower(value), "::")
    left, right = F.split(sides[0], ":"), F.when(F.size(sides) > 1, F.split(F.element_at(sides, -1), ":")).otherwise(F.expr("cast(array() as array<string>)"))
    groups = F.transform(F.concat(left, F.array_repeat(F.lit("0"), 8 - F.size(left) - F.size(right)), right),
                         lambda g: F.conv(g, 16, 10).cast("long"))

    def written(g: Column) -> Column:
        halves = [feistel(key, f"ipv6 {i}", g[i] * 65536 + g[i + 1], g[i + 2] * 65536 + g[i + 3], 1 << 32, 1 << 32) for i in (0, 4)]
        return F.concat_ws(":", *[F.transform(F.array(h), lambda p: F.concat_ws(":", *[
            F.lower(F.hex(n)) for v in (p["x"], p["y"]) for n in (F.floor(v / 65536), v % 65536)]))[0] for h in halves])

    return F.when(F.size(left) + F.size(right) <= 8, F.transform(F.array(groups), written)[0]).otherwise(value)


def _access_key(key: str, value: Column) -> Column:
    digest = F.upper(F.sha2(F.concat(F.lit(key + "|access|"), value), 256))
    return F.concat(F.lit("AKIA"), F.translate(F.substring(digest, 1, 16), "0189", "GHIJ"))


def _ip(key: str, value: Column) -> Column:
    part = lambda i: F.split(value, r"\.")[i].cast("int")
    pair = feistel(key, "ip", part(0) * 256 + part(1), part(2) * 256 + part(3), 65536, 65536)
    new = F.transform(F.array(pair), lambda p: F.concat_ws(
        ".", *[x.cast("string") for v in (p["x"], p["y"]) for x in (F.floor(v / 256), v % 256)]))[0]
    return F.when(F.greatest(*map(part, range(4))) <= 255, new).otherwise(value)


def _date_as(key: str, value: Column, pattern: str, least_day: int = 1) -> Column:
    """Permute the dates whose day of the month is ``least_day`` or more among themselves."""
    first = F.lit(_FIRST_DAY).cast("date")

    def permuted(day: Column) -> Column:
        older = day < 0
        years, shift = F.when(older, _OLDER_YEARS).otherwise(_YEARS), F.when(older, 365 * _OLDER_YEARS).otherwise(0)
        pair = feistel(key, "date", F.floor((day + shift) / years), (day + shift) % years, 365, years)
        return F.transform(F.array(pair), lambda p: (p["x"] * years + p["y"] - shift).cast("int"))[0]

    day = F.datediff(F.try_to_timestamp(value, F.lit(pattern)).cast("date"), first)
    new = permuted(day)
    if least_day > 1:  # permute on until the result is one of these dates
        new = F.aggregate(F.sequence(F.lit(1), F.lit(_STEPS)), new, lambda d, _: F.when(
            F.dayofmonth(F.date_add(first, d)) < least_day, permuted(d)).otherwise(d))
    return F.when((day >= -365 * _OLDER_YEARS) & (day < 365 * _YEARS), F.date_format(F.date_add(first, new), pattern)).otherwise(value)


def _date(key: str, value: Column) -> Column:
    # With slashes the day goes first; only a day above 12 in second place tells that the month does.
    month_first = F.substring(value, 4, 2).cast("int") > 12
    return (F.when(value.contains("-"), _date_as(key, value, "yyyy-MM-dd"))
            .when(value.contains("/") & month_first, _date_as(key, value, "MM/dd/yyyy", 13))
            .when(value.contains("/"), _date_as(key, value, "dd/MM/yyyy"))
            .otherwise(_date_as(key, value, "dd.MM.yyyy")))


def _email(key: str, value: Column) -> Column:
    digest = F.sha2(F.concat(F.lit(key + "|mail|"), F.lower(value)), 256)
    return F.concat(F.translate(F.substring(digest, 1, 16), "0123456789", "ghijklmnop"), F.lit("@example.org"))


def pseudonym(key: str, value: Column) -> Column:
    """The replacement of one match of ``ANY``: ``text``, and the number ``n`` of values replaced; what isn't valid stays."""
    whole = lambda p: value.rlike(f"^(?:{p})$")
    one = lambda new: F.transform(F.array(new), lambda t: F.struct(t.alias("text"), (t != value).cast("int").alias("n")))[0]
    return (F.when(value.contains("@"), one(_email(key, value))).when(whole(IPV4), one(_ip(key, value)))
            .when(whole(ACCESS_KEY), one(_access_key(key, value))).when(whole(IBAN), one(_iban(key, value))).when(whole(IPV6), one(_ipv6(key, value)))
            .when(whole(PHONE), one(_phone(key, value)))
            .when(whole(SSN), one(_social_security(key, value)))
            .when(whole(DATE), one(_date(key, value))).when(whole(WORLD_PHONE), one(_world_phone(key, value))).otherwise(_cards(key, value)))


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """Replace personal data in the ``text`` column; all other columns stay as they are.

    ``count`` names an optional new column with the number of replaced values.
    A null text stays null, an empty one empty; repeated rows and an empty
    table need no special care. Time grows in step with a text's length, however
    many numbers stand in it.
    """
    t = F.col(f"`{text}`")
    suspect = t.rlike(_SUSPECT)
    found = F.when(suspect, F.regexp_extract_all(t, F.lit(ANY), F.lit(0)))
    old = docs.withColumn("__found", found).withColumn(
        "__new", F.when(F.size("__found") > 0, F.transform("__found", lambda v: pseudonym(key, v))))
    if count:
        changed = F.aggregate("__new", F.lit(0), lambda n, v: n + v["n"])
        old = old.withColumn(count, F.when(F.col("__new").isNotNull(), changed).otherwise(0).cast("int"))
    joined = F.array_join(F.zip_with(F.split(t, ANY, -1), "__new", lambda s, v: F.concat(s, F.coalesce(v["text"], F.lit("")))), "")
    return old.withColumn(text, F.when(F.col("__new").isNotNull(), joined).otherwise(t)).drop("__found", "__new")


@cache
def _random_key() -> str:
    return token_hex(32)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret of this deployment; without the setting, a random one that is forgotten with this process.

    Nobody can undo pseudonyms made with a forgotten key, but those of another process don't link to them.
    """
    return spark.conf.get(KEY_SETTING, None) or _random_key()


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every row of ``documents`` with pseudonyms for personal data, and how many values were replaced."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return pseudonymise(docs, pseudonym_key(spark), count="n_replaced")
