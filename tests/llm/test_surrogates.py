"""Tests for PII pseudonymisation. All names, addresses and numbers are synthetic."""

import ipaddress
import re

import pytest
import regex
from pyspark.sql.functions import length, lit

from spokehouse.llm.personal_data import GIVEN_NAMES, find_mentions
from spokehouse.llm.queries import pseudonymised_documents
from spokehouse.llm.surrogates import assign_surrogates, replace_personal_data
from tests.llm.helpers import assert_native_plan, make_documents, generate_text

TEXTS = {
    "people": "Anna Schmidt met Peter Schmidt and Mr. O'Neil. Later Anna left Schmidt.",
    "again": "Frau Schmidt",
    "cyrillic": "Ольга Смирнова",
    "greek": "Νίκος Παπαδόπουλος",
    "email": "jo.doe42@mail.example.com JO.DOE42@MAIL.EXAMPLE.COM",
    "phone": "+1 (202) 555-0143 202.555.0143",
    "card": "4111 1111 1111 1111 4111111111111111",
    "numbers": "203.0.113.7 +1 (202) 555-0188 078-05-1120 +33 1 99 00 12 34",
    "clean": "Order 4111111111111112 of 2024-12-31, version 1.2.3.4.5, 999.1.1.1, 3.4111111111111111. Anna is nice.",
}


def character_pattern(text):
    return regex.sub(
        r"\d", "9", regex.sub(r"\p{Lu}", "A", regex.sub(r"\p{Ll}", "a", text))
    )


def extract_digits(text):
    return re.sub(r"\D", "", text)


def pseudonymised_texts(spark, key):
    rows = sorted(
        replace_personal_data(
            make_documents(spark, enumerate(TEXTS.values())), key
        ).collect()
    )
    return dict(zip(TEXTS, (row.text for row in rows), strict=True))


@pytest.fixture(scope="module")
def new(spark):
    return pseudonymised_texts(spark, "one key")


def test_name_surrogates_preserve_gender_script_and_coreference(new):
    pattern = r"(\w+) (\w+) met (\w+) \2 and Mr\. (\w'\w+)\. Later \1 left \2\."
    anna, schmidt, peter, oneil = re.fullmatch(pattern, new["people"]).groups()
    assert anna in set(GIVEN_NAMES["Latin", "female"]) - {"Anna"}
    assert peter in set(GIVEN_NAMES["Latin", "male"]) - {"Peter"}
    assert (
        new["again"] == f"Frau {schmidt}" != TEXTS["again"]
        and character_pattern(oneil) == "A'Aaaa"
    )
    given_name, surname = new["cyrillic"].split()
    assert given_name in GIVEN_NAMES["Cyrillic", "female"] and regex.fullmatch(
        r"(?!Смирн)\p{Cyrillic}{5}ова", surname
    )
    given_name, surname = new["greek"].split()
    assert given_name in GIVEN_NAMES["Greek", "male"] and regex.fullmatch(
        r"(?!Παπαδ)\p{Greek}+ος", surname
    )


def test_preserves_formats_and_maps_variants_to_same_surrogate(new):
    for name in ("email", "phone", "card", "numbers"):
        assert (
            character_pattern(new[name]) == character_pattern(TEXTS[name])
            and new[name] != TEXTS[name]
        )
    lower, upper = new["email"].split()
    assert lower == upper.lower() and lower.endswith(".com")
    assert (
        new["phone"].startswith("+1 ")
        and extract_digits(new["phone"])[1:11] == extract_digits(new["phone"])[11:]
    )
    card = extract_digits(new["card"])
    assert card[:16] == card[16:] and card[0] == "4"
    assert (
        sum(
            sum(divmod(int(digit) * (2 - index % 2), 10))
            for index, digit in enumerate(card[:16])
        )
        % 10
        == 0
    )
    assert ipaddress.ip_address(new["numbers"].split()[0]) != ipaddress.ip_address(
        "203.0.113.7"
    )
    assert not re.search("555-0188|05-1120|00 12 34", new["numbers"])
    assert new["clean"] == TEXTS["clean"]


def test_surrogates_are_deterministic_per_key(spark, new):
    assert pseudonymised_texts(spark, "one key") == new
    assert [
        name
        for name, text in pseudonymised_texts(spark, "another key").items()
        if text == new[name]
    ] == ["clean"]


def test_resolves_surrogate_collisions_in_small_value_space(spark):
    entities = [
        ("ip_address", f"1.{a}.{b}.{c}")
        for a in range(10)
        for b in range(10)
        for c in range(10)
    ]
    entities += [
        ("surname", consonant + vowel)
        for consonant in "bcdfghjklmnp"
        for vowel in "aeiou"
    ]
    entities_df = spark.createDataFrame(entities, "kind string, entity string")
    rows = assign_surrogates(entities_df, "key").collect()
    assert sorted(row[:2] for row in rows) == sorted(entities)
    assert len(
        {row.surrogate for row in rows} - {entity for _, entity in entities}
    ) == len(entities)
    with pytest.raises(RuntimeError, match="no free surrogate"):
        assign_surrogates(entities_df, "key", max_attempts=1)


def test_handles_edge_case_rows_and_column_name_conflicts(spark):
    long_text = f"{generate_text(1, 50_000)} é{' a@b.org' * 5000}"
    texts = [None, "", "é a@b.org é", "é a@b.org é", long_text]
    conflicting_columns = {
        name: lit("mine") for name in ("kind", "value", "n_replaced", "edits")
    }
    documents_df = make_documents(
        spark, [(None, text, None, None) for text in texts]
    ).withColumns(conflicting_columns)
    result = replace_personal_data(documents_df, "key")
    rows = result.orderBy(length("text")).collect()
    surrogate = rows[2].text.split()[1]
    assert (
        [row.text for row in rows]
        == [text and text.replace("a@b.org", surrogate) for text in texts]
        != texts
    )
    assert [(row.n_replaced, row.kind) for row in rows] == [
        (n, "mine") for n in (0, 0, 1, 1, 5000)
    ]
    assert replace_personal_data(documents_df.limit(0), "key").isEmpty()
    assert_native_plan(result)
    assert_native_plan(find_mentions(documents_df))


def test_query_replaces_pii_and_preserves_other_text(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = pseudonymised_documents(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.n_replaced for row in rows)
    for row in rows:
        original = texts[row.doc_id]
        assert character_pattern(row.text) == character_pattern(original)
        assert not any(
            pii in row.text
            for pii in re.findall(r"\S+@\S+|\(\d+\) \d+-\d+|\d+(?:\.\d+){3}", original)
        )
        assert row.text == original or re.search(r"\d\d", original)
