import re

from spendlens.llm.pseudonyms import luhn_digit, permute, pseudonymise, pseudonymised

KEY = b"made up for the tests"


def test_permutation():
    for size in (1, 2, 10, 997, 1000):
        assert sorted(permute(i, size, KEY, "x") for i in range(size)) == list(range(size))
    assert permute(5, 1000, KEY, "x") != permute(5, 1000, KEY, "y")


def test_formats_stay_and_equal_values_stay_equal():
    # All values are made up.
    text = (
        "Card 4111 1111 1111 1111, call +49 (30) 555-12345 or (212) 555-0199 on 2021-02-28 or 31/12/1999;"
        " Jo.Doe9@mail.example.com from 10.0.0.255, password=hunter22x"
    )
    new, count = pseudonymised(text, KEY)
    assert count == 8 and re.sub(r"[a-z]", "a", re.sub(r"\d", "0", new.lower())).count("0") >= 60
    card = re.search(r"Card ([\d ]+),", new)[1]
    digits = card.replace(" ", "")
    assert card != "4111 1111 1111 1111" and luhn_digit(digits[:-1]) == digits[-1] and card.count(" ") == 3
    assert re.search(r"\+49 \(\d\d\) \d{3}-\d{5} or \(\d{3}\) \d{3}-\d{4} on \d{4}-\d\d-\d\d or \d\d/\d\d/\d{4};", new)
    for value in ("4111", "555-12345", "hunter22x", "Doe9", "10.0.0.255", "2021-02-28"):
        assert value not in new
    assert pseudonymised(f"again {text}", KEY)[0] == f"again {new}"
    assert pseudonymised(text, b"other")[0] != new


def test_invalid_values_stay():
    text = "4111111111111112 2021-02-30 300.1.1.1 v1.2.3.4.5 12345 3.14159265358979 99/99/9999"
    assert pseudonymised(text, KEY) == (text, 0)


def test_numbers_beside_other_numbers():
    # All values are made up.
    card, phone, day = "4111 1111 1111 1111", "212-555-0199", "1990-01-02"
    new = {value: pseudonymised(value, KEY)[0] for value in (card, phone, day, "31/12/1999", "10.0.0.1", "(212) 555-0199")}
    assert all(old != value for old, value in new.items())
    for text, count in {
        f"{card} 123": 1,
        f"{card} 12/27": 1,
        f"12 {card}": 1,
        f"{card} {card} 123": 2,
        f"{card} {phone}": 2,
        f"{phone} {phone}": 2,
        f"{card} 31/12/1999": 2,
        f"{phone} {day}": 2,
        f"{card} 10.0.0.1 {day}": 3,
        f"(212) 555-0199 {card}": 2,
        f"{day}T10:00": 1,
        f"{day}T10:00:00Z {card} 99": 2,
        "4111 1111 1111 1112": 0,
        "4111-1111-1111-1112 12/27": 0,
        f"{day}Tuesday": 0,
    }.items():
        wanted = text
        for old, value in new.items() if count else ():
            wanted = wanted.replace(old, value)
        assert pseudonymised(text, KEY) == (wanted, count)


def test_one_pseudonym_however_a_phone_number_is_written():
    # All numbers are made up.
    for spellings in (["+1 212 555 0199", "+12125550199", "+1 (212) 555-0199"], ["+49 30 5550199", "+49305550199", "0049 30 555 0199"], ["+353 1 555 0199", "+35315550199"]):
        found = {re.sub(r"\D", "", pseudonymised(s, KEY)[0]).removeprefix("00") for s in spellings}
        assert len(found) == 1 and found != {re.sub(r"\D", "", spellings[0])}


def test_book_numbers_and_counts_stay():
    for text in ("ISBN 978-3-16-148410-0", "ISBN 0-306-40615-2", "978 3 16 148410 0", "1 234 567 890 people", "12.345.678.901 EUR"):
        assert pseudonymised(text, KEY) == (text, 0)


def test_account_numbers():
    # The account numbers are the usual examples of their format; the card number is made up.
    for account in ("DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "BE68 5390 0754 7034"):
        new, count = pseudonymised(f"Pay {account} CODE now", KEY)
        made = new[4:-9]
        plain = made.replace(" ", "")
        assert count == 1 and new == f"Pay {made} CODE now" and made != account
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
        assert re.sub(r"\d", "0", re.sub("[A-Z]", "A", made)) == re.sub(r"\d", "0", re.sub("[A-Z]", "A", account))
    card = pseudonymised("4111 1111 1111 1111", KEY)[0]
    assert pseudonymised("ID42 4111 1111 1111 1111", KEY) == (f"ID42 {card}", 1)


def test_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "10.1.2.3 " * 20_000, 5), (3, "10.1.2.3 " * 20_000, 5), (4, "plain", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int")
    found = pseudonymise(docs, KEY).orderBy("doc_id").collect()
    assert [r.n_replaced for r in found] == [0, 0, 20_000, 20_000, 0]
    assert [r.text for r in found[:2]] == [None, ""] and found[4].text == "plain" and found[0].n == 5
    assert pseudonymise(docs, KEY, count=None).columns == docs.columns
    assert pseudonymise(docs.limit(0), KEY).count() == 0
