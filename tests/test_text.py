"""Tests for cleaning, tokenization, transliteration and word counts. Garbled text is synthetic."""

from __future__ import annotations

import json
import random
import re
import unicodedata
from collections import Counter

import pytest

from tests.helpers import bag
from twinfold.functions import text
from twinfold.operators.frames import create_local_df
from twinfold.operators.words import find_frequent_words
from twinfold.plans import listings, words, words_sql


def evaluate(spark, function, values):
    df = create_local_df(spark, [[value] for value in values], "value string")
    return dict(df.select("value", function("value")).collect())


def test_clean_text_examples(spark):
    expected = {
        "  Foo   BAR ": "foo bar",
        "a \n b": "a   b",
        "a\r\nb\rc": "a b c",
        "\"'x'\"": "x",
        "'\"x\"'": '"x"',
        '" x "': "x",
        "\tA\tB\t": "a\tb",
        "\x1fa\x1c": "a",
        '""': None,
        "": None,
        None: None,
        "bớớk": "book",
        "Straße ẞ Ǣ Œ Ø Ł Đ": "strasse ss ae oe o l d",
        "é ́ x": "e x",
        "“It’s\xa0\xa0A–Z”": "it's a-z",
        "ЙОД ガ İ 😀": "йод ガ i 😀",
    }
    assert evaluate(spark, text.clean_text, expected) == expected


def test_clean_text_matches_reference_implementation(spark):
    replacements = str.maketrans("øłđ‘’“”–\xa0", "old''\"\"- ")
    replacements.update(str.maketrans({"ß": "ss", "æ": "ae", "œ": "oe"}))
    whitespace = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f "

    def reference_clean(value):
        value = "".join(
            unicodedata.normalize("NFD", c) if "LATIN" in unicodedata.name(c, "") else c
            for c in re.sub("\r\n?", "\n", value)
        )
        value = re.sub("[̀-ͯ]", "", value).lower().translate(replacements)
        value = " ".join(re.split(" +", value)).replace("\n", " ")
        for strip_chars in (whitespace, '"', "'", whitespace):
            value = value.strip(strip_chars)
        return value or None

    alphabet = list(" \t\n\r\"'“’\xa0́\x85 \\") * 30
    alphabet += map(
        chr, [*range(0x21, 0x250), *range(0x400, 0x460), *range(0x1E00, 0x1F00)]
    )
    rng = random.Random(1)
    values = {"".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(3000)}
    assert evaluate(spark, text.clean_text, values) == {
        v: reference_clean(v) for v in values
    }


def test_clean_text_lowercases_word_final_sigma(spark):
    assert evaluate(spark, text.clean_text, ["ΣΟΦΟΣ Σ"]) == {"ΣΟΦΟΣ Σ": "σοφος σ"}


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (text.split_at_spaces, {"a  b ": ["a", "", "b", ""], "": [""], None: None}),
        (text.tokens, {"a  b\tc a": ["a", "b\tc", "a"]}),
        (text.words, {"a-b2, é": ["a", "b2"]}),
        (
            lambda value: text.grams(value, 3),
            {"a😀\nb": ["a😀\n", "😀\nb"], "😀😀": []},
        ),
        (text.digits, {"a1-2٣": "12", "none": None}),
        (
            text.phone_numbers,
            {"(1) 555-0100/12345/555 0101 x2": ["15550100", "55501012"]},
        ),
    ],
)
def test_tokenization_and_extraction(spark, function, expected):
    assert evaluate(spark, function, expected) == expected


def test_filter_on_transliterated_listings_compiles_without_codegen_fallback(
    spark, odd
):
    codegen_session = spark.newSession()
    codegen_session.conf.set("spark.sql.codegen.fallback", "false")
    codegen_session.conf.set("spark.sql.codegen.factoryMode", "CODEGEN_ONLY")
    ascii_df = listings.transliterate_all_scripts(codegen_session, odd.path)
    filtered_df = ascii_df.filter(
        "site_name_ascii = 'ioshkar gagigu' AND address_ascii IS NOT NULL"
    )
    assert sorted(row.id for row in filtered_df.collect()) == [-7, -6]


def test_transliteration_outputs_ascii_and_preserves_latin_names(spark, odd):
    cleaned = dict(
        listings.clean_listings(spark, odd.path).select("row_no", "site_name").collect()
    )
    rows = listings.transliterate_all_scripts(spark, odd.path).collect()
    assert sorted(row.row_no for row in rows) == sorted(cleaned)
    for row in rows:
        assert f"{row.site_name_ascii}{row.address_ascii}".isascii()
        if (cleaned[row.row_no] or "").isascii():
            assert row.site_name_ascii == cleaned[row.row_no]


def test_stored_words_are_ranked_by_count(spark):
    documents_df = create_local_df(
        spark, [["b a  b"], ["a b c"], [None]], "document string"
    )
    documents_df.createOrReplaceTempView("few_documents")
    ranked = words.count_stored_words(spark, "few_documents").collect()
    assert list(map(tuple, ranked)) == [
        ("b", 3, 1),
        ("a", 2, 2),
        ("", 1, 3),
        ("c", 1, 3),
    ]


@pytest.mark.parametrize("limit", [1000, 100_000])
def test_top_words_json_round_trip(spark, odd, limit):
    counts = odd.query(words_sql.WORD_OCCURRENCES)
    expected = sorted(counts, key=lambda pair: (-pair[1], pair[0]))[:limit]
    [row] = words.top_words_json(spark, odd.path, limit).collect()
    assert list(zip(row.words, row.counts)) == expected
    assert list(json.loads(row.response)["word_counts"].items()) == expected


def test_approx_frequent_words_stay_within_error_bounds(spark, medium):
    counts = Counter(dict(medium.query(words_sql.WORD_OCCURRENCES)))
    bound = counts.total() / 2000
    estimates = dict(words.approx_frequent_words(spark, medium.path).collect())
    assert {word for word, count in counts.items() if count >= 2 * bound} <= set(
        estimates
    )
    assert all(
        counts[w] >= bound and abs(counts[w] - n) <= bound for w, n in estimates.items()
    )


def test_frequent_words_with_empty_partitions(spark, unmerged_partitions):
    documents_df = create_local_df(spark, [["a  a"], [None]], "text string")
    assert bag(find_frequent_words(documents_df, "text", share=0.1)) == bag(
        [("a", 2), ("", 1)]
    )


def test_word_reports_handle_empty_input(spark, empty):
    assert bag(words.top_words_json(spark, empty.path)) == bag(
        [([], [], '{"word_counts":{}}')]
    )
    assert words.approx_frequent_words(spark, empty.path).isEmpty()
