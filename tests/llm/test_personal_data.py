"""Personal data in awkward texts. All values are made up, or published as examples."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import functions as F

from tripflow.llm.pseudonyms import pseudonymise


def _done(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in pseudonymise(docs, "key").orderBy("doc_id").collect()]


def test_endless_words_and_addresses_take_seconds(spark):
    texts = ["a" * 1_000_000, "x@" + "a." * 20_000 + "com", "jo@" + "ab." * 20_000 + "com", "1" * 300_000, "a.b" * 100_000 + "@",
             "password=" + "a1" * 100_000, "A" * 300_000, "-" * 300_000]
    begun = time.monotonic()
    done = _done(spark, texts)
    assert [len(d) for d in done] == [len(t) for t in texts] and time.monotonic() - begun < 30
    assert done[0] == texts[0]


def test_prose_about_secrets_stays(spark):
    texts = ["The secret: everything matters", "token: something-or-other", "password = ********", "see 3.14.2 and 1/2/3", "v1.2.2024.5", "31.02.2024"]
    assert _done(spark, texts) == texts


def test_dates_keep_their_form_and_accounts_their_check_digits(spark):
    dates = {"31.12.1980": "%d.%m.%Y", "12/31/1980": "%m/%d/%Y", "31/12/1980": "%d/%m/%Y", "1.2.1999": "%d.%m.%Y", "2/29/2024": "%m/%d/%Y"}
    for text, form in dates.items():
        first, second = _done(spark, [f"born {text}.", f"({text})"])
        assert first[5:-1] == second[1:-1] != text
        assert abs(datetime.strptime(first[5:-1], form).year - 1980) < 210
    accounts = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "FR14 2004 1010 0505 0001 3M02 606"]
    for text, done in zip(accounts, _done(spark, accounts), strict=True):
        compact = done.replace(" ", "")
        assert done != text and done[:2] == text[:2] and [c == " " for c in done] == [c == " " for c in text]
        assert int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    assert _done(spark, ["DE88 3704 0044 0532 0130 00"]) == ["DE88 3704 0044 0532 0130 00"]


def test_pseudonyms_need_no_python(spark):
    plan = pseudonymise(spark.range(3).select(F.lit("a@b.de").alias("text")), "key")._jdf.queryExecution().toString()
    assert "Python" not in plan
