"""Pseudonyms keep forms and links.  All values are made up for the test."""

import re

import pytest
from pyspark.sql import functions as F

from tickerlake.llm.pseudonyms import ADDRESS, DATE, NUMBER, pseudonym, pseudonymise
from tickerlake.llm.queries import run_pseudonyms
from tickerlake.sources.tables import read_table


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "0", text)))


VALUES = ["jo.doe+7@mail.example.com", "+1 (974) 555-3436", "4111 1111 1111 1111", "9807915762804495", "97.51.17.173", "1987-02-28", "0f" * 20]


def test_values_keep_their_form_and_differ(spark):
    data = spark.createDataFrame([(v,) for v in VALUES], "v string")
    got = {r.v: (r.a, r.b, r.c) for r in data.select("v", pseudonym(F.col("v"), "k").alias("a"), pseudonym(F.col("v"), "k").alias("b"), pseudonym(F.col("v"), "other").alias("c")).collect()}
    for v, (a, b, c) in got.items():
        assert a == b and a != v and c != a, v
        if v != "97.51.17.173" and v != "0f" * 20:
            assert shape(a) == shape(v)
    assert luhn(got["4111 1111 1111 1111"][0]) == luhn(got["9807915762804495"][0]) == 0
    assert got["+1 (974) 555-3436"][0].startswith("+1 (") and got["jo.doe+7@mail.example.com"][0].endswith("@mail.example.com")
    assert all(0 <= int(p) < 256 for p in got["97.51.17.173"][0].split("."))


def test_no_two_values_share_a_pseudonym(spark):
    days = spark.range(40_000).select(F.date_add(F.lit("1950-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("v"))
    numbers = spark.range(20_000).select(F.concat(F.lit("77000000"), F.lpad(F.col("id").cast("string"), 5, "0")).alias("v"))
    for rows, form in ((days, DATE), (numbers, NUMBER)):
        new = rows.select(pseudonym(F.col("v"), "k").alias("n"))
        assert new.where(F.col("n").rlike(f"^(?:{form})$")).distinct().count() == rows.count()


def test_texts_change_only_where_personal_data_stands(spark):
    text = "Write to jo.doe@mail.example.com, call +1 (974) 555-3436!! or 97.51.17.173.\nBorn 1987-02-28; card 9807915762804495%%% version 2.0, 12 pages, 1999."
    docs = spark.createDataFrame([(1, text, 5), (2, "again jo.doe@mail.example.com", 5), (3, "", None), (4, None, 1), (5, "clean 1.2.3 text, 2024", 1), (6, "x " * 50_000 + "jo.doe@mail.example.com", 1)], "doc_id long, text string, n_replaced int")
    got = {r.doc_id: r for r in pseudonymise(docs, "k").collect()}
    assert [got[i].n_replaced for i in range(1, 7)] == [5, 1, 0, 0, 0, 1]
    assert (got[3].text, got[4].text, got[5].text) == ("", None, "clean 1.2.3 text, 2024")
    new = got[2].text.removeprefix("again ")
    assert got[1].text.startswith(f"Write to {new}, call +1 (") and got[6].text.endswith(" " + new) and got[1].text.endswith("%%% version 2.0, 12 pages, 1999.")
    assert not any(v in got[1].text for v in ("jo.doe", "555-3436", "97.51.17.173", "1987-02-28", "9807915762804495"))
    assert pseudonymise(docs.limit(0), "k").count() == 0


def test_only_numbers_with_a_right_check_digit_are_replaced(spark):
    other = ["9807915762804490", "1700000000123", "4111 1111 1111 1112", "12345678901234567890123"]
    card, run = "4111 1111 1111 1111", "2024 4111 1111 1111 1111 12"
    docs = spark.createDataFrame([(i, f"no {v}, sir") for i, v in enumerate([*other, card, run, f"{card} {card}"])], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_replaced) for r in pseudonymise(docs, "k").collect()}
    assert [got[i] for i in range(4)] == [(f"no {v}, sir", 0) for v in other]
    new = got[4][0][3:-5]
    assert new != card and luhn(new) == 0 and got[4][1] == 1
    assert got[5] == (f"no 2024 {new} 12, sir", 1) and got[6] == (f"no {new} {new}, sir", 2)


def test_national_phone_numbers_and_written_days_are_replaced(spark):
    values = ["(212) 555-0123", "212-555-0123", "020 7946 0958", "01 23 45 67 89", "04/07/1988", "25.3.1988", "12-31-1999", "29/02/2000"]
    docs = spark.createDataFrame([(i, f"so {v}, sir") for i, v in enumerate([*values, "31/02/1988 99/99/1988 112-055-0123"])], "doc_id long, text string")
    got = {r.doc_id: (r.text[3:-5], r.n_replaced) for r in pseudonymise(docs, "k").collect()}
    for i, v in enumerate(values):
        assert got[i][1] == 1 and got[i][0] != v and shape(got[i][0]) == shape(v), (v, got[i])
    assert got[8][0] == "31/02/1988 99/99/1988 112-055-0123"
    days = spark.range(36_000).select(F.date_format(F.date_add(F.lit("1900-01-01").cast("date"), F.col("id").cast("int")), "dd/MM/yyyy").alias("v"))
    new = days.select(pseudonym(F.col("v"), "k").alias("n"))
    assert new.where(F.try_to_date("n", "dd/MM/yyyy").isNotNull()).distinct().count() == 36_000


def replaced(spark, values, form="so {}, sir"):
    """The pseudonym of each value, or None if it stays, with the count."""
    docs = spark.createDataFrame([(i, form.format(v)) for i, v in enumerate(values)], "doc_id long, text string")
    before, after = form.split("{}")
    got = {r.doc_id: (r.text, r.n_replaced) for r in pseudonymise(docs, "k").collect()}
    assert all(t.startswith(before) and t.endswith(after) for t, _ in got.values()), got
    return [(got[i][0][len(before) : len(got[i][0]) - len(after)], got[i][1]) for i in range(len(values))]


def test_a_phone_number_has_one_pseudonym_whatever_follows(spark):
    phones = ["+1 (974) 555-3436", "+44 20 7946 0958", "+33 1 23 45 67 89", "+49 30 12345678", "+44 (0)20 7946 0958"]
    alone = replaced(spark, phones)
    for form in ("so {} 2024 was", "so {} 12", "{} 555-3436 7", "({})", "{}"):
        assert replaced(spark, phones, form) == alone, form
    assert all(n == 1 and new != old and shape(new) == shape(old) and new[:3] == old[:3] for old, (new, n) in zip(phones, alone))
    digits = lambda text: re.sub(r"\D", "", text)
    assert digits(replaced(spark, ["+1-974-555-3436"])[0][0]) == digits(alone[0][0])


def test_names_of_any_alphabet_are_replaced(spark):
    names = ["李雷", "josé", "jose\u0301", "мария.иванова", "Ωmega", "\U00010400\U00010401"]
    for name, (new, n) in zip(names, replaced(spark, [f"{name}@example.com" for name in names])):
        own = new.removesuffix("@example.com")
        assert n == 1 and len(own) == len(name) and own != name, (name, new)
        assert all(a != b for a, b in zip(name, own) if a > "\x7f") or len(name) > 4, (name, new)
    assert replaced(spark, ["jo@bücher.example"])[0][0].endswith("@bücher.example")


def account_is_right(account):
    plain = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_accounts_addresses_and_social_numbers_are_replaced_whole(spark):
    accounts = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NL91 ABNA 0417 1643 00"]
    for old, (new, n) in zip(accounts, replaced(spark, accounts, "pay {} 2024 now")):
        assert n == 1 and new != old and shape(new) == shape(old) and new[:2] == old[:2] and account_is_right(new), (old, new)
    assert replaced(spark, ["DE88 3704 0044 0532 0130 00", "std::abc::de", "12:30:45", "000-12-3456", "feed::me"]) == [(v, 0) for v in ("DE88 3704 0044 0532 0130 00", "std::abc::de", "12:30:45", "000-12-3456", "feed::me")]
    for old, (new, n) in zip(others := ["2001:db8:0:1:1:1:1:1", "fe80::1ff:fe23:4567:890a", "2001:db8::1", "123-45-6789"], replaced(spark, others)):
        assert n == 1 and new != old and len(new) == len(old) and re.sub("[0-9a-f]", "0", new) == re.sub("[0-9a-f]", "0", old), (old, new)


def test_a_key_is_required(spark):
    with pytest.raises(ValueError):
        pseudonymise(spark.createDataFrame([("x",)], "text string"), "")


def test_documents_keep_their_rows_and_lengths_of_words(spark, sf001):
    old = {r.doc_id: r.text for r in read_table(spark, sf001, "documents").collect()}
    for r in run_pseudonyms(spark, sf001).collect():
        assert len(r.text.split()) == len(old[r.doc_id].split()) and (r.n_replaced > 0 or r.text == old[r.doc_id])
        numbers = re.findall(r"(?<![\da-f])\d{16}(?![\da-f])", old[r.doc_id])
        found = re.findall(r"\S*@\S*|\+1 \S+ \S+|" + ADDRESS, old[r.doc_id]) + [v for v in numbers if luhn(v) == 0]
        assert not any(v in r.text for v in found), (r.doc_id, found)
        assert all(v in r.text for v in numbers if luhn(v)), (r.doc_id, numbers)
