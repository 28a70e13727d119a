import hashlib
import random
import re

import pytest

from habitscope.llm import jobs, pii
from tests.llm.samples import by_id, corpus, texts_of

# All addresses and numbers here are made up for the tests.
EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(d))) % 10 == 0
    found = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
    found += [("ip", *m.span()) for m in re.finditer(IP, text) if all(int(x) <= 255 for x in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(CARD, text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return found + [("phone", *m.span()) for m in re.finditer(PHONE, text) if 8 <= len(digits(m)) <= 15]


def hard_texts() -> list[str]:
    pick = random.Random(7)
    out = ["a@b@c.de", "a@b.cd@e.fg", "x@y..z", "@b.c", "a@b-.c-d.", "1.2.3.4.5.6.7.8", "300.1.1.1 and 1.1.1.1", "1..2.3.4.5", "0001.0.0.0255", "+1 (555) 010-9999.", "+1+2 34567890", "4111 1111 1111 1111", "4111-1111-1111-1111-", "4111  1111 1111 1111", "é@é.fr x.é@a.fr", "+49" + " " * 50 + "1"]
    out += ["".join(pick.choices("0123456789.+-@ ()a\n", weights=[4] * 10 + [6, 2, 2, 2, 3, 1, 1, 3, 1], k=300)) for _ in range(300)]
    return out + ["".join(pick.choices("0149 -", weights=[9, 9, 9, 9, 1, 1], k=60)) for _ in range(300)]


@pytest.mark.parametrize("source", ["odd", "hard", "table"])
def test_base_spans_equal_plain_patterns(spark, data_dir, source):
    docs = {"odd": lambda: corpus(spark), "hard": lambda: corpus(spark, hard_texts()), "table": lambda: jobs.table(spark, str(data_dir / "sf0.001"), "documents")}[source]()
    found, texts = by_id(pii.find_pii(docs)), texts_of(docs)
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        want = plain_spans(text)
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert found[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest(), text
        assert found[i]["spans"].startswith(listed)
        assert [found[i][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(s[0] == k for s in want) for k in ("email", "ip", "card", "phone")]


def test_cues_and_schemes_add_validated_spans():
    named = lambda text: [(k, text[a:b]) for k, a, b in pii.spans_of(text) if k not in pii.BASE_KINDS]
    assert named("IBAN: DE89 3704 0044 0532 0130 00.") == [("account", "DE89 3704 0044 0532 0130 00")]
    assert named("IBAN: DE88 3704 0044 0532 0130 00") == []
    assert named("Account number: 1234-5678-90, on account of it") == [("account", "1234-5678-90")]
    assert named("accounts 12345678 accountant 12345678") == []
    assert named("see https://example.org/license and ftp://me:secret@example.org/x") == [("url", "ftp://me:secret@example.org/x")]


@pytest.mark.parametrize("number", ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "NO93 8601 1117 947", "GB29 NWBK 6016 1331 9268 19", "DZ58 0002 1000 0111 3000 0005 70"])
def test_iban_ends_before_the_next_word(number):
    for after in ("", " BIC: X", " Please pay", " 5 days", ", A", " IBAN"):
        assert pii.masked(f"IBAN: {number}{after}") == f"IBAN: <account>{after}"


@pytest.mark.parametrize("text", [
    "Social Security number: <123-45-6789>", "SOCIAL security <123-45-6789>.", "Tax ID: <12-3456789>", "İ Tax Id no. <12-3456789>", "Iban <12345678>",
    "Passport No. <C01X00T47>, valid", "passport: <X1234567>", "PassPort number <AB 1234567> of", "passport <a1234567>", "passport <123 456 789>", "Passport <123456789>",
    "passport OFFICE 12", "passport notes of 2024", "Passport is needed", "tax idea 12-3456789"])
def test_cues_in_any_case_and_passports_with_letters(text):
    plain, number = text.replace("<", "").replace(">", ""), text.partition("<")[2].partition(">")[0]
    assert pii.masked(plain) == (text.replace(f"<{number}>", "<account>") if number else plain)


def test_masking_keeps_the_rest(spark):
    docs = corpus(spark, ["write to a.b@example.org or +1 555 010 9999!", None, "", "plain"])
    out = pii.mask_pii(docs)
    assert out.schema == docs.schema
    assert {r["doc_id"]: r["text"] for r in out.collect()} == {0: "write to <email> or <phone>!", 1: None, 2: "", 3: "plain"}
    assert pii.masked("ftp://me@example.org/1.2.3.4 x") == "<url> x"
    assert pii.find_pii(docs.limit(0)).count() == 0
