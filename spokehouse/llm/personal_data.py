"""Finding personal data in texts by patterns, check digits and a list of given names, in built-in functions only."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    split,
    transform,
    translate,
    when,
)

from spokehouse.functions.arrays import evaluate_once
from spokehouse.llm.corpus import DOC_KEY_COLUMNS, doc_key_exprs
from spokehouse.llm.text import array_sum, find_spans

GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Common given names by script and gender.
GIVEN_NAMES: GivenNames = {
    (
        "Latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah Isabel
        Jane Jennifer Julia Laura Linda Lucia Maria Marie Mary Monika Nathalie Olivia Patricia Petra Priya Sarah Sofia
        Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Andreas Antonio Carlos Charles Daniel David Francisco George Hans Jacques James Javier
        John José Joseph Juan Klaus Louis Luis Manuel Michael Miguel Nicolas Paul Peter Philippe Pierre Richard Robert
        Stefan Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("Greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}
# Forms of address that a surname follows.
TITLES = "Mr Mrs Ms Miss Dr Prof Mme Mlle Monsieur Madame Herr Frau Sr Sra Señor Señora".split()

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
# The written forms of each kind of number. Telephones: North American, international, French.
NUMBER_PATTERNS = {
    "ip_address": rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}",
    "card": r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5}",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "phone": r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
    r"|\+\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d){7,12}"
    r"|0[1-9](?:[ .]\d\d){4}",
}
_ANY_NUMBER_PATTERN = rf"(?=[\d(+])(?<![\p{{L}}\p{{N}}])(?<!\d\.)(?:{'|'.join(NUMBER_PATTERNS.values())})(?![\p{{L}}\p{{N}}]|\.\d)"
_EMAIL_PATTERN = (
    r"(?<![\p{L}\p{N}._+-])[\p{L}\p{N}._+-]++@(?:[\p{L}\p{N}-]++\.){1,8}\p{L}{2,}+"
)
_NAME_PATTERN = r"\p{Lu}(?:'\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)?"
_NATIONAL_PHONE_DIGITS = 9


def find_mentions(
    documents: DataFrame, given_names: GivenNames = GIVEN_NAMES
) -> DataFrame:
    """One row per mention: its document, ``start`` in UTF-8 bytes, written ``value``, ``kind`` and ``entity``.

    The kinds are ``email``, ``given_name``, ``surname`` and those of ``NUMBER_PATTERNS``. A card must pass the Luhn
    check. A person is a title or a listed given name before a capitalised word; once a text has introduced them, each
    part of their name is a mention anywhere in that text. ``entity`` is what all spellings of one thing share: lower
    case for words, digits for numbers, and for a telephone the last nine, as prefixes depend on who is calling.
    """
    text = col("text")
    value = col("value")
    kind = col("kind")
    listed = [name for names in given_names.values() for name in names]
    spans = evaluate_once(
        _build_mention_pattern(text, listed), lambda pattern: find_spans(text, pattern)
    )
    found = (
        documents.select(*doc_key_exprs(), text)
        .select(*DOC_KEY_COLUMNS, inline(spans))
        .drop("before", "after")
    )

    kinds = when(value.contains("@"), "email").when(value.isin(listed), "given_name")
    for name, pattern in NUMBER_PATTERNS.items():
        kinds = kinds.when(value.rlike(rf"\A(?:{pattern})\z"), name)
    digits = regexp_replace(value, r"\D", "")
    entity = (
        when(kind == "phone", right(digits, lit(_NATIONAL_PHONE_DIGITS)))
        .when(kind.isin("card", "national_id"), digits)
        .otherwise(lower(value))
    )
    is_valid = when(kind == "card", luhn_remainder(digits) == 0).otherwise(True)
    return (
        found.withColumn("kind", kinds.otherwise("surname"))
        .where(is_valid)
        .withColumn("entity", entity)
    )


def luhn_remainder(digits: Column) -> Column:
    """0 for a number whose last digit is its Luhn check digit."""

    def weighted(digit: Column, from_right: Column) -> Column:
        return (
            when(from_right % 2 == 0, digit)
            .otherwise(translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    return (
        array_sum(
            transform(regexp_extract_all(reverse(digits), lit(r"\d"), 0), weighted)
        )
        % 10
    )


def _build_mention_pattern(text: Column, listed: Sequence[str]) -> Column:
    """The regular expression for one text: addresses, numbers, and the names of the people whom it introduces."""
    given = f"(?:{'|'.join(map(re.escape, listed)) or '(?!)'})"
    person = rf"(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{'|'.join(TITLES)})\.? |(?={given} \p{{Lu}}\p{{Ll}}|{given} \p{{Lu}}'))"
    full_names = regexp_extract_all(
        coalesce(text, lit("")),
        lit(rf"{person}((?:{given} ){{0,3}}{_NAME_PATTERN})"),
        1,
    )
    parts = concat_ws("|", array_distinct(split(concat_ws(" ", full_names), "[ -]")))
    any_part = evaluate_once(parts, lambda found: when(found != "", found))
    names = concat(lit(r"(?=\p{Lu})(?<!\p{L})(?:"), any_part, lit(r")(?!\p{L})"))
    return concat_ws("|", lit(_EMAIL_PATTERN), lit(_ANY_NUMBER_PATTERN), names)
