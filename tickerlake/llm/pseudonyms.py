"""Format-preserving pseudonyms for personal data in texts.

E-mail addresses, phone, card, bank account and social security numbers,
network addresses, dates and hexadecimal secrets are replaced by values of the
same form.  Card and account numbers whose check digits are wrong stay.  A Feistel
network with a key permutes the values of each form, so equal values stay
equal in all documents, different ones stay different, and nobody without
the key can go back.
"""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_BYTE = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
EMAIL = r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]++@[\p{L}\p{M}\p{N}-]+(?:\.[\p{L}\p{M}\p{N}-]+)+"
ADDRESS = rf"(?<![0-9.]){_BYTE}(?:\.{_BYTE}){{3}}(?!\.?[0-9])"
DATE = r"(?<![0-9-])[12][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])"
# Country codes of two digits; 1 and 7 stand alone, all others have three.
_CODE = r"\+(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})(?: ?\(0\))?"
# Digits after the country code where all numbers of a country have as many.
DIGITS = {8: "45|47|65|852", 9: "27|31|33|34|40|41|48|51|61|66|84|351|353|380|420|421|971|972", 10: "1|7|20|30|44|52|63|90|91|92", 11: "86"}
# A number of another country ends with the first group that gives it eight
# digits.  So what follows a number never changes where it ends.
PHONE = "(?:" + "|".join(
    [rf"\+(?:{codes})(?: ?\(0\))?(?:[ .()/-]{{0,2}}[0-9]){{{n}}}" for n, codes in DIGITS.items()]
    + [rf"(?!\+(?:{'|'.join(DIGITS.values())})){_CODE}(?:[ .()/-]{{0,2}}[0-9]){{8,12}}?(?![0-9])"]
) + ")(?![0-9])"
# Ten digits as in North America, and numbers that begin with a trunk 0.
NATIONAL = r"(?<![0-9A-Za-z+.-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4}(?![0-9]|[ .-][0-9])"
TRUNK = r"(?<![0-9A-Za-z+.-])(?:0[1-9](?:[ .-][0-9]{2}){4}|(?:\(0[1-9][0-9]{1,3}\) ?|0[1-9][0-9]{1,3}[ /-])[0-9]{3,4}[ -][0-9]{3,4})(?![0-9]|[ .-][0-9])"
# Day and month in either order, then the year.
_DAY, _MONTH = "(?:0?[1-9]|[12][0-9]|3[01])", "(?:0?[1-9]|1[0-2])"
DAY = "(?<![0-9./-])(?:" + "|".join(f"(?:{_DAY}{sign}{_MONTH}|{_MONTH}{sign}{_DAY}){sign}[12][0-9]{{3}}" for sign in ("/", "[.]", "-")) + ")(?![0-9]|[./-][0-9])"
SECRET = r"(?<![0-9A-Za-z])(?=[0-9]*[A-Fa-f])[0-9A-Fa-f]{32,}(?![0-9A-Za-z])"
SOCIAL = r"(?<![0-9A-Za-z-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9A-Za-z-])"
# Characters after the country code and check digits of an account number.
ACCOUNTS = {11: "NO", 12: "BE", 14: "DK|FI|NL", 15: "SI", 16: "AT|BA|EE|LT|LU", 17: "CH|HR|LI|LV", 18: "BG|DE|GB|GE|IE|ME|RS", 19: "AE|IL", 20: "AD|CZ|ES|RO|SA|SE|SK|TN", 21: "PT", 22: "IS|TR", 23: "FR|GR|IT|MC|SM", 24: "AL|AZ|CY|DO|HU|LB|PL", 25: "BR", 27: "MT"}
ACCOUNT = "(?<![0-9A-Za-z])(?:" + "|".join(f"(?:{lands})[0-9]{{2}}(?: ?[0-9A-Z]){{{n}}}" for n, lands in ACCOUNTS.items()) + ")(?![0-9A-Za-z])"
# Addresses of the ranges in use, written in full or with one gap.
_FIRST, _GROUP = "(?:[23][0-9A-Fa-f]{3}|[Ff][CcDdEe][0-9A-Fa-f]{2})", "[0-9A-Fa-f]{1,4}"
LONG_ADDRESS = f"(?<![0-9A-Za-z:.]){_FIRST}(?:(?::{_GROUP}){{7}}|(?::{_GROUP}){{0,5}}::(?:{_GROUP}(?::{_GROUP}){{0,5}})?)(?![0-9A-Za-z:])"
# Groups of digits in a row, which may hold card numbers of 12 to 19 digits.
NUMBER = r"(?<![0-9])[0-9](?:[ -]?[0-9]){11,63}(?![0-9])"
PERSONAL = "|".join((EMAIL, ACCOUNT, LONG_ADDRESS, ADDRESS, SOCIAL, DATE, DAY, PHONE, NATIONAL, TRUNK, SECRET, NUMBER))
# Forms that may consist of digits, spaces and hyphens like a long number.
_FORMS = f"^(?:{SOCIAL}|{DATE}|{DAY}|{NATIONAL}|{TRUNK})$"

# Dates move within blocks of 36,500 days, 250 times 146, from year 1000 on.
_LEFT_DAYS, _RIGHT_DAYS = 250, 146


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, computing ``value`` once."""
    return F.transform(F.array(value), use)[0]


def _network(left: Column, right: Column, mix: Callable[[Column, Column, Column], Column], key: str) -> Column:
    """A struct ``l``, ``r`` after all rounds; each round changes one half by
    a keyed hash of the other.  ``mix`` gets the half, the hash and the round."""
    def one(state: Column, number: Column) -> Column:
        secret = F.sha2(F.concat_ws("|", F.lit(key), number.cast("string"), state["r"].cast("string")), 256)
        return F.struct(state["r"].alias("l"), _with(secret, lambda h: mix(state["l"], h, number)).alias("r"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(left.alias("l"), right.alias("r")), one)


def _permute_number(left: Column, right: Column, of_left: int, of_right: int, key: str) -> Column:
    """Permute a pair of numbers below ``of_left`` and ``of_right``."""
    def mix(half: Column, secret: Column, number: Column) -> Column:
        size = F.when(number % 2 == 1, of_left).otherwise(of_right)
        return F.pmod(half + F.conv(F.substring(secret, 1, 12), 16, 10).cast("long"), size)

    return _network(left.cast("long"), right.cast("long"), mix, key)


# First and last letters of alphabets that have no gaps, by code point.
ALPHABETS = ("àö", "øÿ", "ÀÖ", "ØÞ", "αω", "ΑΡ", "ая", "АЯ", "את", "ぁゖ", "ァヺ", "一\u9fff", "가힣")


def _other_letter(char: Column, step: Column) -> Column:
    """A letter beyond ASCII moved within its alphabet, or else within sixteen
    neighbouring characters."""
    code = F.ascii(char)
    moved = code - code % 16 + (code + step) % 16
    for first, last in ALPHABETS:
        moved = F.when(code.between(ord(first), ord(last)), ord(first) + (code - ord(first) + step) % (ord(last) - ord(first) + 1)).otherwise(moved)
    return F.decode(F.unhex(F.lpad(F.hex(moved), 8, "0")), "UTF-32")


def _permute_text(value: Column, letters: int, key: str, others: bool = False) -> Column:
    """Permute digits among digits and the first ``letters`` letters among
    themselves, upper and lower case apart; with ``others`` also those beyond
    ASCII.  Other characters stay."""
    def moved(char: Column, step: Column) -> Column:
        code = F.ascii(char)
        def within(first: str, size: int) -> Column:
            return F.char(F.lit(ord(first)) + F.pmod(code - ord(first) + step, F.lit(size)))
        return (
            F.when(char.between("0", "9"), within("0", 10)).when(char.between("a", chr(96 + letters)), within("a", letters))
            .when(char.between("A", chr(64 + letters)), within("A", letters))
            .when(code > 127, _other_letter(char, step) if others else char).otherwise(char)
        )

    def mix(half: Column, secret: Column, number: Column) -> Column:
        def step(at: Column) -> Column:
            # Four hex digits of the hash for each character, beginning anew after 61.
            return F.conv(F.substr(secret, at % 61 + 1, F.lit(4)), 16, 10).cast("int")
        return F.array_join(F.transform(F.split(half, ""), lambda c, i: moved(c, step(i * 4 + F.floor(i / 15).cast("int")))), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = _network(F.substr(value, F.lit(1), middle), F.substr(value, middle + 1, F.length(value)), mix, key)
    return _with(halves, lambda s: F.concat(s["l"], s["r"]))


def _check_digit(digits: Column) -> Column:
    """The Luhn check digit that ``digits`` call for."""
    each = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(i % 2 == 0, F.floor(d.cast("int") / 5) + d.cast("int") * 2 % 10).otherwise(d.cast("int")).cast("int"))
    return F.pmod(-F.aggregate(each, F.lit(0), lambda a, b: a + b), F.lit(10))


def _card(value: Column, key: str) -> Column:
    """Permute all digits of a card number but the last, which becomes the
    new check digit."""
    head = F.substr(value, F.lit(1), F.length(value) - 1)
    return _with(_permute_text(head, 26, key), lambda new: F.concat(new, _check_digit(F.regexp_replace(new, "[^0-9]", "")).cast("string")))


def _is_card(value: Column) -> Column:
    """Whether ``value`` has 12 to 19 digits and the last one checks the others."""
    def checked(digits: Column) -> Column:
        head = F.substr(digits, F.lit(1), F.length(digits) - 1)
        return F.when(F.length(digits).between(12, 19), F.right(digits, F.lit(1)) == _check_digit(head).cast("string")).otherwise(False)

    return _with(F.regexp_replace(value, "[^0-9]", ""), checked)


def _pieces(value: Column) -> Column:
    """A run of digit groups cut into card numbers and what stands between
    them; where card numbers would overlap, the longest counts."""
    def cut(groups: Column) -> Column:
        n = F.size(groups)
        def run(at: Column, end: Column) -> Column:
            text = F.regexp_replace(F.array_join(F.slice(groups, at, end - at + 1), ""), "[ -]$", "")
            return _with(text, lambda t: F.struct((-F.length(F.regexp_replace(t, "[ -]", ""))).alias("size"), at.alias("at"), end.alias("end"), t.alias("text")))

        runs = F.flatten(F.transform(F.sequence(F.lit(1), n), lambda at: F.transform(F.sequence(at, F.least(n, at + 18)), lambda end: run(at, end))))
        cards = F.array_sort(F.filter(runs, lambda r: _is_card(r["text"])))
        free = lambda taken, r: ~F.exists(taken, lambda t: (t["at"] <= r["end"]) & (t["end"] >= r["at"]))
        taken = F.aggregate(cards, F.slice(cards, 1, 0), lambda t, r: F.when(free(t, r), F.concat(t, F.array(r))).otherwise(t))

        def pieces(taken: Column) -> Column:
            def piece(at: Column) -> Column:
                group, sign = F.regexp_extract(F.element_at(groups, at), "^[0-9]+", 0), F.regexp_extract(F.element_at(groups, at), "[ -]?$", 0)
                def place(card: Column) -> Column:
                    text = F.when(card.isNull(), group).when(card["at"] == at, card["text"]).otherwise("")
                    return F.array(text, F.when(card.isNull() | (card["end"] == at), sign).otherwise(""))
                return _with(F.get(F.filter(taken, lambda t: at.between(t["at"], t["end"])), F.lit(0)), place)
            return F.flatten(F.transform(F.sequence(F.lit(1), n), piece))

        return _with(taken, pieces)

    return _with(F.regexp_extract_all(value, F.lit("[0-9]+[ -]?"), F.lit(0)), cut)


def _laid(value: Column, new: Column, signs: str = "0-9") -> Column:
    """``value`` with its characters among ``signs`` replaced by those of
    ``new`` in turn, so that equal numbers written differently stay linked."""
    place = lambda i: F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), f"[^{signs}]", ""))
    return F.array_join(F.transform(F.split(value, ""), lambda c, i: F.when(c.rlike(f"[{signs}]"), F.substr(new, place(i), F.lit(1))).otherwise(c)), "")


def _phone(value: Column, key: str) -> Column:
    """Permute the digits after the country code."""
    code = F.regexp_extract(value, f"^{_CODE}", 0)
    rest = F.substr(value, F.length(code) + 1, F.length(value))
    digits = F.regexp_replace(rest, "[^0-9]", "")
    return F.concat(code, _with(_permute_text(digits, 26, key), lambda new: _laid(rest, new)))


def _account_check(land: Column, account: Column) -> Column:
    """The two check digits of an account number."""
    def add(rest: Column, char: Column) -> Column:
        letter = char >= "A"
        return (rest * F.when(letter, 100).otherwise(10) + F.when(letter, F.ascii(char) - 55).otherwise(F.ascii(char) - 48)) % 97

    return F.lpad((98 - F.aggregate(F.split(F.concat(account, land, F.lit("00")), ""), F.lit(0), add)).cast("string"), 2, "0")


def _account(value: Column, key: str) -> Column:
    """Another account of the same country with right check digits; NULL if
    those of ``value`` are wrong."""
    def move(plain: Column) -> Column:
        land, account = F.substr(plain, F.lit(1), F.lit(2)), F.substr(plain, F.lit(5), F.length(plain))
        new = _with(_permute_text(account, 26, key), lambda a: F.concat(land, _account_check(land, a), a))
        return F.when(F.substr(plain, F.lit(3), F.lit(2)) == _account_check(land, account), _with(new, lambda n: _laid(value, n, "0-9A-Z")))

    return _with(F.regexp_replace(value, " ", ""), move)


def _is_account(value: Column) -> Column:
    return _with(F.regexp_replace(value, " ", ""), lambda v: F.substr(v, F.lit(3), F.lit(2)) == _account_check(F.substr(v, F.lit(1), F.lit(2)), F.substr(v, F.lit(5), F.length(v))))


def _social(value: Column, key: str) -> Column:
    """Another social security number of a valid area, group and serial."""
    area, group, serial = (F.substr(value, F.lit(at), F.lit(n)).cast("long") for at, n in ((1, 3), (5, 2), (8, 4)))
    index = area - F.when(area < 666, 1).otherwise(2)
    def written(s: Column) -> Column:
        area = F.floor(s["l"] / 99) + 1
        parts = (area + (area >= 666).cast("int"), 3), (s["l"] % 99 + 1, 2), (s["r"] + 1, 4)
        return F.concat_ws("-", *[F.lpad(part.cast("string"), n, "0") for part, n in parts])

    return _with(_permute_number(index * 99 + group - 1, serial - 1, 898 * 99, 9999, key), written)


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    moved = _permute_number(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 65536, 65536, key)
    return _with(moved, lambda s: F.concat_ws(".", *[x.cast("string") for half in ("l", "r") for x in (F.floor(s[half] / 256), s[half] % 256)]))


def _date(value: Column, key: str) -> Column:
    """Another day of the same block; days that no calendar has stay."""
    first = F.lit("1000-01-01").cast("date")
    def move(day: Column) -> Column:
        within = day % (_LEFT_DAYS * _RIGHT_DAYS)
        moved = _permute_number(F.floor(within / _RIGHT_DAYS), within % _RIGHT_DAYS, _LEFT_DAYS, _RIGHT_DAYS, key)
        return _with(moved, lambda s: F.date_add(first, (day - within + s["l"] * _RIGHT_DAYS + s["r"]).cast("int")).cast("string"))

    return F.coalesce(_with(F.datediff(F.try_to_date(value, "yyyy-MM-dd"), first), move), value)


def _day_lists() -> dict[str, list[str]]:
    """Days of a common year as written, such as ``25 03``, by what they have
    in common: the lengths of both numbers and which of them can't be a month."""
    lists: dict[str, set[str]] = {}
    for month in range(1, 13):
        for day in range(1, monthrange(2023, month)[1] + 1):
            for a, b in ((day, month), (month, day)):
                for first in {str(a), f"{a:02}"}:
                    for second in {str(b), f"{b:02}"}:
                        lists.setdefault(f"{len(first)}{len(second)}{int(a > 12)}{int(b > 12)}", set()).add(f"{first} {second}")
    return {kind: sorted(days) for kind, days in lists.items()}


def _day(value: Column, key: str) -> Column:
    """Another day of the same century, written alike; 29 February moves
    among leap years, and days that no calendar has stay."""
    part = lambda n: F.regexp_extract(value, "^([0-9]+)[^0-9]([0-9]+)[^0-9]([0-9]{2})([0-9]{2})$", n)
    sign, days = F.substr(value, F.length(value) - 4, F.lit(1)), F.concat_ws(" ", part(1), part(2))
    kind = F.concat(*[F.length(part(n)).cast("string") for n in (1, 2)], *[(part(n).cast("int") > 12).cast("int").cast("string") for n in (1, 2)])
    century, year = part(3).cast("int"), part(4).cast("int")

    def written(days: Column, year: Column) -> Column:
        return F.concat(F.translate(days, " ", "/"), F.lit("/"), part(3), F.lpad(year.cast("string"), 2, "0"))

    def common(listed: Column) -> Column:
        at = F.array_position(listed, days)
        moved = _permute_number(at - 1, year, F.size(listed), 100, key)
        return F.when(at > 0, _with(moved, lambda s: written(F.element_at(listed, (s["l"] + 1).cast("int")), s["r"])))

    lists = F.coalesce(*[F.when(kind == k, F.array(*map(F.lit, v))) for k, v in _day_lists().items()])
    # A century has 24 leap years, and 25 if its first year is one.
    leaps = F.when(century % 4 == 0, 25).otherwise(24)
    leap = _permute_number(F.lit(0), F.floor(year / 4) - 25 + leaps, 1, leaps, key)
    is_leap = days.rlike("^(29 0?2|0?2 29)$") & (year % 4 == 0) & ((year > 0) | (century % 4 == 0))
    moved = F.when(is_leap, _with(leap, lambda s: written(days, (s["r"] + 25 - leaps) * 4))).otherwise(_with(lists, common))
    return F.coalesce(F.regexp_replace(moved, F.lit("/"), sign), value)


def _national(value: Column, key: str) -> Column:
    """Another number whose area and exchange begin with 2 to 9."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    part = lambda start, size: F.substr(digits, F.lit(start), F.lit(size)).cast("long")
    index = ((part(1, 3) - 200) * 800 + part(4, 3) - 200) * 10_000 + part(7, 4)
    moved = _with(index, lambda n: _permute_number(F.floor(n / 80_000), n % 80_000, 80_000, 80_000, key))
    signs = lambda n: F.regexp_extract(value, r"^([^0-9]*)[0-9]{3}([^0-9]+)[0-9]{3}([^0-9])", n)

    def written(n: Column) -> Column:
        area, exchange, line = F.floor(n / 8_000_000) + 200, F.floor(n / 10_000) % 800 + 200, F.lpad((n % 10_000).cast("string"), 4, "0")
        return F.concat(signs(1), area.cast("string"), signs(2), exchange.cast("string"), signs(3), line)

    return _with(_with(moved, lambda s: s["l"] * 80_000 + s["r"]), written)


def _trunk(value: Column, key: str) -> Column:
    """Permute all digits after the trunk 0 and the first digit of the area."""
    start = F.instr(value, "0") + 1
    return F.concat(F.substr(value, F.lit(1), start), _permute_text(F.substr(value, start + 1, F.length(value)), 26, key))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``PERSONAL`` matches; a number that is
    no card number stays."""
    at = F.instr(value, "@")
    return (
        F.when(at > 0, F.concat(_permute_text(F.substr(value, F.lit(1), at - 1), 26, key, others=True), F.substr(value, at, F.length(value))))
        .when(value.rlike(f"^{ACCOUNT}$"), F.coalesce(_account(value, key), value))
        .when(value.rlike(f"^{LONG_ADDRESS}$"), F.concat(F.substr(value, F.lit(1), F.lit(4)), _permute_text(F.substr(value, F.lit(5), F.length(value)), 6, key)))
        .when(value.rlike(f"^{SOCIAL}$"), _social(value, key))
        .when(value.rlike(f"^{ADDRESS}$"), _address(value, key))
        .when(value.rlike(f"^{DATE}$"), _date(value, key))
        .when(value.rlike(f"^{DAY}$"), _day(value, key))
        .when(value.rlike(f"^{NATIONAL}$"), _national(value, key))
        .when(value.rlike(f"^{TRUNK}$"), _trunk(value, key))
        .when(value.startswith("+"), _phone(value, key))
        .when(value.rlike("[A-Fa-f]"), _permute_text(value, 6, key))
        .when(_is_card(value), _card(value, key)).otherwise(value)
    )


def pseudonymise(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in its whole texts and ``n_replaced``, how
    many values were found.

    Texts without personal data stay as they are, NULL and empty ones too.
    E-mail addresses keep their domain, phone and account numbers their country
    and long network addresses their first group.  Phone and account numbers
    have one pseudonym however their digits are grouped.  Who knows ``key`` can
    go back, so it must not be empty.
    Repeated rows get the same pseudonyms.  A column ``n_replaced`` of the
    input is replaced.
    """
    if not key:
        raise ValueError("name a secret key")
    body = F.col(f"`{text}`")
    found = F.when(body.rlike("[0-9@]"), F.regexp_extract_all(body, F.lit(PERSONAL), F.lit(0)))
    # Runs of digits give several pieces, of which only card numbers count.
    digits = lambda v: v.rlike("^[0-9][0-9 -]*$") & ~v.rlike(_FORMS)
    pieces = F.transform("_found", lambda v: F.when(digits(v), _pieces(v)).otherwise(F.array(v)))
    personal = lambda v: F.when(v.rlike(f"^{ACCOUNT}$"), _is_account(v)).otherwise(~v.rlike("^[0-9 -]*$") | v.rlike(_FORMS) | _is_card(v))
    n = F.coalesce(F.size(F.filter(F.flatten("_pieces"), personal)), F.lit(0))
    n = F.when(F.col("_found").isNull(), 0).otherwise(n)
    # The parts between the values and the new values, in turn.
    new = F.transform("_pieces", lambda v: F.array_join(F.transform(v, lambda piece: F.when(personal(piece), pseudonym(piece, key)).otherwise(piece)), ""))
    parts = F.zip_with(F.split(body, PERSONAL, -1), new, lambda part, new: F.concat(part, F.coalesce(new, F.lit(""))))
    changed = docs.withColumn("_found", found).withColumn("_pieces", pieces).withColumn("n_replaced", n)
    return changed.withColumn(text, F.when(F.col("n_replaced") > 0, F.array_join(parts, "")).otherwise(body)).drop("_found", "_pieces")
