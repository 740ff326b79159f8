"""Texts that once took minutes or were misjudged: made-up long runs and signs without letters."""

import re
import time

import pytest

from traintrack.llm.language import UNKNOWN, identify_languages, learning_texts
from traintrack.llm.line_spread import drop_spread_lines
from traintrack.llm.secret_scan import endpoints, scan_text

LONG = 1_000_000


def test_a_million_blanks_in_a_line(spark):
    lines = ["shared notice", "\t shared notice \r", "a" + " " * LONG + "b"]
    docs = spark.createDataFrame([(i, f"{lines[i % 2]}\n{lines[2]}\nown text {i}", f"site {i}") for i in range(12)], "doc_id long, text string, source string")
    start = time.perf_counter()
    texts = {r.doc_id: r.text for r in drop_spread_lines(docs).collect()}
    assert time.perf_counter() - start < 60
    assert texts[0].count("\n") == 2 and all(texts[i] == f"own text {i}" for i in range(1, 12))


def test_a_million_letters_beside_an_identifier():
    # A made-up access identifier and address.
    text = "AKIA" + "Z" * 16 + " " + "a" * LONG + " db://host"
    start = time.perf_counter()
    found = scan_text(text)
    assert time.perf_counter() - start < 5
    assert (len(text) - 9, 4, len(text)) in found


@pytest.mark.parametrize("text", ["see ftp://a.b/c, http://x and ://none", "a://b://c d+1.x://'e'", "9a://x A://y -z://w", "x:// y://\"", "k://a k://b"])
def test_addresses_are_what_one_pattern_finds(text):
    assert list(endpoints(text)) == [m.span() for m in re.finditer(r"[a-z][a-z0-9+.-]*://[^\s\"'<>]+", text)]


def test_signs_without_a_letter_have_no_language(spark):
    known = spark.createDataFrame([(1, "one two three", "en"), (2, "uno dos tres", "es")], "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, "12 \u2764\ufe0f 34"), (2, "\u0301" * 10), (3, "dos tres"), (4, None), (5, "")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(odd, learning_texts(known)).collect()}
    assert got == {1: UNKNOWN, 2: UNKNOWN, 3: "es", 4: UNKNOWN, 5: UNKNOWN}
