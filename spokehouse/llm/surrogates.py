"""PII pseudonymisation with realistic surrogates derived from a secret key. Uses only built-in Spark functions.

Entities map one-to-one to surrogates across the corpus, which preserves referential integrity between mentions. Given
names map to another name of the same script and gender. All other surrogates are generated from a keyed hash in the
format of the original, and are regenerated if they collide with another surrogate or any real entity in the corpus.

Keep the key secret: anyone who has it can verify guesses. A value derived from it appears in Spark query plans.
"""

from __future__ import annotations

import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    left,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from spokehouse.functions.arrays import evaluate_once, literal_map
from spokehouse.llm.corpus import DOC_KEY_COLUMNS, join_document_results
from spokehouse.llm.personal_data import (
    GIVEN_NAMES,
    GivenNames,
    find_mentions,
    luhn_remainder,
)
from spokehouse.llm.text import replace_spans
from spokehouse.operators.keyed import lookup_join, union_all
from spokehouse.scratch import materialize

# Replacement characters come from the first matching script. Its two alphabets alternate to keep words pronounceable.
ALPHABETS = {
    r"\p{N}": ("0123456789", "0123456789"),
    r"\p{IsCyrillic}": ("бвгдзклмнпрстфхш", "аеиоу"),
    r"\p{IsGreek}": ("βγδζθκλμνπρτφχ", "αεηιο"),
    r"\p{IsArabic}": ("بتجحدرسعفقكلمنه", "اوي"),
    r"\p{IsHebrew}": ("בגדזחטלמנסרשת", "אהוי"),
    r"\p{IsHan}": ("王李张刘陈杨黄赵周吴", "明华文安林海"),
    r"\p{L}": ("bcdfghjklmnprstvz", "aeiou"),
}
# Gendered surname suffixes: Russian, Greek, Polish, Czech and Icelandic.
GENDERED_ENDINGS = (
    "ов ова ев ева ин ина ский ская ος ου ης η ας α ski ska ová son dóttir".split()
)

# From this attempt on, words get longer and IP addresses may change length, so a larger value space reduces collisions.
_FIRST_RELAXED_ATTEMPT = 4


def replace_personal_data(
    documents: DataFrame,
    key: str,
    given_names: GivenNames = GIVEN_NAMES,
    max_attempts: int = 64,
) -> DataFrame:
    """Replace each PII mention in ``text`` with its surrogate, and add ``n_replaced`` and sorted ``replaced_kinds``.

    Punctuation, letter case, phone prefixes, card networks and Luhn validity are preserved. All other text, including
    null and empty values, is unchanged. Duplicate rows get identical results, empty input returns an empty DataFrame,
    and existing columns with the same name as an output column are overwritten.
    """
    mentions = materialize(find_mentions(documents, given_names))
    surrogates = assign_surrogates(
        mentions.select("kind", "entity").distinct(), key, given_names, max_attempts
    )
    replacement = _match_original_format(col("surrogate"), col("value"), col("kind"))
    edit = struct(
        "start",
        octet_length("value").alias("length"),
        replacement.alias("replacement"),
        "kind",
    )
    by_document = lookup_join(mentions, surrogates, ["kind", "entity"]).groupBy(
        *DOC_KEY_COLUMNS
    )
    edits = by_document.agg(sort_array(collect_set(edit)).alias("edits"))

    def build_output_columns(result: Column) -> dict[str, Column]:
        kinds = coalesce(result["edits"]["kind"], array())
        return {
            "text": replace_spans(col("text"), result["edits"]),
            "n_replaced": size(kinds),
            "replaced_kinds": sort_array(array_distinct(kinds)),
        }

    return join_document_results(documents, edits, build_output_columns)


def assign_surrogates(
    entities: DataFrame,
    key: str,
    given_names: GivenNames = GIVEN_NAMES,
    max_attempts: int = 64,
) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct (``kind``, ``entity``) pair.

    If several entities generate the same value in one attempt, the first in sort order keeps it and the rest retry.
    Raises ``RuntimeError`` if collisions remain after ``max_attempts``, so no entity is ever left unreplaced.
    """
    if not key:
        raise ValueError("surrogates need a key")
    entities = materialize(entities.select("kind", "entity"))
    is_given_name = col("kind") == "given_name"
    surrogate_name = literal_map(_build_name_permutation(key, given_names)).cast(
        "map<string, string>"
    )[col("entity")]
    assigned = [entities.where(is_given_name).withColumn("surrogate", surrogate_name)]
    reserved = entities.withColumn("surrogate", col("entity"))

    pending = entities.where(~is_given_name)
    for attempt in range(max_attempts):
        seed_expr = sha2(
            concat_ws(":", lit(_hmac_hex(key, f"attempt {attempt}")), "kind", "entity"),
            256,
        )
        candidates = pending.withColumn(
            "surrogate",
            evaluate_once(seed_expr, lambda seed: _generate_surrogate(seed, attempt)),
        )
        available = materialize(candidates).join(
            union_all([reserved, *assigned]).select("surrogate"),
            "surrogate",
            "left_anti",
        )
        deduplicated = available.groupBy("surrogate").agg(
            F.min(struct("kind", "entity")).alias("winner")
        )
        assigned.append(materialize(deduplicated.select("winner.*", "surrogate")))
        pending = materialize(
            pending.join(assigned[-1], ["kind", "entity"], "left_anti")
        )
        if pending.isEmpty():
            return union_all(assigned)
    raise RuntimeError(
        f"{pending.count()} entities found no free surrogate in {max_attempts} attempts"
    )


def _hmac_hex(key: str, message: str) -> str:
    return hmac.digest(key.encode(), message.encode(), "sha256").hex()


def _build_name_permutation(key: str, given_names: GivenNames) -> dict[str, str]:
    """Map each name to the next in its group in HMAC order. The mapping is one-to-one and no name maps to itself."""
    permutation = {}
    for group, names in given_names.items():
        sorted_names = sorted(
            {name.lower() for name in names}, key=lambda name: _hmac_hex(key, name)
        )
        if len(sorted_names) < 2 or not permutation.keys().isdisjoint(sorted_names):
            raise ValueError(
                f"the given names {group} must be at least two, and be in no other class"
            )
        permutation.update(zip(sorted_names, sorted_names[1:] + sorted_names[:1]))
    return permutation


def _generate_surrogate(seed: Column, attempt: int) -> Column:
    entity, kind = col("entity"), col("kind")
    relaxation_level = max(attempt - _FIRST_RELAXED_ATTEMPT + 1, 0)

    def sample_int(upper_bound: Column | int, idx: Column) -> Column:
        digest = sha2(concat(seed, idx.cast("string")), 256)
        return conv(substring(digest, 1, 15), 16, 10).cast("long") % upper_bound

    def replace_character(char: Column, idx: Column) -> Column:
        by_script = (
            when(char.rlike(script), lit(list(pair))[idx % 2])
            for script, pair in ALPHABETS.items()
        )
        alphabet = coalesce(*by_script, char)
        return evaluate_once(
            _split_characters(alphabet),
            lambda letters: letters[sample_int(size(letters), idx)],
        )

    def replace_octet(octet: Column, idx: Column) -> Column:
        if relaxation_level:
            return sample_int(254, idx) + 1
        by_length = array(
            sample_int(9, idx) + 1, sample_int(90, idx) + 10, sample_int(155, idx) + 100
        )
        return by_length[length(octet) - 1]

    def replace_text(text: Column) -> Column:
        return concat_ws("", transform(_split_characters(text), replace_character))

    def replace_stem(suffix_pattern: str) -> Column:
        stem = regexp_replace(entity, suffix_pattern, "")
        padded_stem = concat(repeat(left(stem, lit(2)), relaxation_level), stem)
        return concat(
            replace_text(padded_stem), regexp_extract(entity, suffix_pattern, 0)
        )

    def append_check_digit(payload: Column) -> Column:
        return concat(
            payload,
            ((10 - luhn_remainder(concat(payload, lit("0")))) % 10).cast("string"),
        )

    card_payload = concat(left(entity, lit(1)), replace_text(substr(entity, lit(3))))
    return (
        when(kind == "email", replace_stem(r"\.[^.]+\z"))
        .when(
            kind == "surname",
            replace_stem(rf"(?<=..)(?:{'|'.join(GENDERED_ENDINGS)})\z"),
        )
        .when(
            kind == "ip_address",
            concat_ws(
                ".",
                transform(split(entity, r"\."), replace_octet).cast("array<string>"),
            ),
        )
        .when(kind == "card", evaluate_once(card_payload, append_check_digit))
        .otherwise(replace_text(entity))
    )


def _match_original_format(surrogate: Column, value: Column, kind: Column) -> Column:
    """Format a surrogate like the original ``value``: substitute its trailing digits, or copy its letter case."""

    def replace_digit(char: Column, idx: Column) -> Column:
        remaining_digits = regexp_count(substr(value, idx + 1), lit(r"\d"))
        should_replace = char.rlike(r"\d") & (remaining_digits <= length(surrogate))
        return when(
            should_replace, substr(surrogate, -remaining_digits, lit(1))
        ).otherwise(char)

    def match_case(surrogate_char: Column, original_char: Column) -> Column:
        return when(original_char.rlike(r"\p{Lu}"), upper(surrogate_char)).otherwise(
            surrogate_char
        )

    digits = transform(_split_characters(value), replace_digit)
    letters = zip_with(
        _split_characters(surrogate), _split_characters(value), match_case
    )
    return concat_ws(
        "", when(kind.isin("phone", "card", "national_id"), digits).otherwise(letters)
    )


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)
