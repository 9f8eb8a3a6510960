"""Secret scanning: high-recall regex patterns find candidates, and a random forest filters out false positives.

The forest is trained with Spark ML on labelled findings and compiled to SQL, so scans use only built-in functions.
A *finding* consists of a ``value``, the text ``before`` and ``after`` it, and the ``path`` of its document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    expr,
    inline,
    lit,
    log2,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    reverse,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from spokehouse.functions.arrays import evaluate_once
from spokehouse.llm.corpus import DOC_KEY_COLUMNS, doc_key_exprs, join_document_results
from spokehouse.llm.text import find_spans, replace_spans
from spokehouse.operators.keyed import lookup_join, disable_broadcast
from spokehouse.scratch import materialize

# Candidate credentials: private keys, JWTs, passwords in URLs, assigned values and long tokens.
CANDIDATE_PATTERNS = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
    r"\beyJ[\w-]++\.[\w-]++\.[\w-]++",
    r"(?<=\w:)[^\s:@/\"']{6,128}+(?=@[\w-]+\.)",
    r"(?<=[=:] ?[\"']|= ?|: )[^\s\"'<>=,;]{8,}+={0,2}",
    r"(?<![\w+/-])[\w+/-]{20,}+(?:={1,2}(?![\w\"'=]))?",
)
# Context keywords that suggest a credential or a false positive, respectively.
SECRET_WORDS = (
    "key token secret password passwd pwd credential auth bearer private".split()
)
BENIGN_WORDS = "sha md5 hash checksum digest commit revision etag uuid integrity example sample dummy public".split()
# Path substrings that indicate test data or documentation, and those that indicate configuration.
SAMPLE_PATHS = "test spec fixture mock example sample doc readme lock".split()
CONFIG_PATHS = (
    "env conf setting secret credential deploy prod yml yaml ini properties".split()
)

_CONTEXT_CHARS = 48
_NEIGHBOURS = 3
_WORD_PART_PATTERN = "[A-Z]?[a-z]{3,}|[A-Z]{3,}(?![a-z])"
_FINDING_COLUMNS = ("value", "before", "after", "path")


@dataclass(frozen=True)
class Forest:
    """A trained random forest. Each tree is a SQL expression over the features that returns 1 for a secret, else 0."""

    trees: tuple[str, ...]

    def score(self) -> Column:
        """Return the fraction of trees that predict a secret."""
        votes = array(*map(expr, self.trees))
        return aggregate(votes, lit(0), lambda acc, vote: acc + vote) / len(self.trees)


def build_corpus_dictionary(documents: DataFrame, min_documents: int = 3) -> DataFrame:
    """Return each lowercased whole ``word`` of 3 to 20 ASCII letters that occurs in at least ``min_documents`` rows."""
    words = regexp_extract_all(lower("text"), lit(r"\b[a-z]{3,20}+\b"), 0)
    doc_counts = (
        documents.select(explode(array_distinct(words)).alias("word"))
        .groupBy("word")
        .count()
    )
    return doc_counts.where(col("count") >= min_documents).select("word")


def find_candidates(documents: DataFrame, path: str = "source") -> DataFrame:
    """Return one finding per ``CANDIDATE_PATTERNS`` match, with its document key and ``start`` in UTF-8 bytes."""
    spans = find_spans(col("text"), lit("|".join(CANDIDATE_PATTERNS)), _CONTEXT_CHARS)
    return documents.select(*doc_key_exprs(), col(path).alias("path"), "text").select(
        *DOC_KEY_COLUMNS, "path", inline(spans)
    )


def train_forest(
    labelled_findings: DataFrame,
    dictionary: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 31,
    max_depth: int = 10,
    seed: int = 0,
) -> Forest:
    """Train a random forest on a hash-based sample of at most ``max_examples`` findings with a boolean ``is_secret``.

    Duplicate and unlabelled findings are dropped. Training is deterministic regardless of input partitioning. With no
    training examples, the returned forest classifies every candidate as a secret.
    """
    deduplicated = (
        labelled_findings.where(col("is_secret").isNotNull())
        .select(*_FINDING_COLUMNS, "is_secret")
        .distinct()
    )
    sort_key = xxhash64(lit(seed), *deduplicated.columns)
    sample = materialize(deduplicated.orderBy(sort_key).limit(max_examples))
    if sample.isEmpty():
        return Forest(("1",))

    feature_names = list(_feature_exprs())
    features = with_features(sample, dictionary).withColumn(
        "label", col("is_secret").cast("double")
    )
    # Bootstrap sampling runs per partition, so sort the bounded sample into one partition for reproducibility.
    examples = materialize(
        features.repartition(1)
        .sortWithinPartitions(sort_key)
        .select(*feature_names, "label")
    ).coalesce(1)
    classifier = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, seed=seed, maxMemoryInMB=64
    )
    model = classifier.fit(
        VectorAssembler(inputCols=feature_names, outputCol="features").transform(
            examples
        )
    )
    return Forest(
        tuple(
            _tree_to_sql(iter(tree.toDebugString.splitlines()[1:]), feature_names)
            for tree in model.trees
        )
    )


def scan_secrets(
    documents: DataFrame,
    forest: Forest,
    dictionary: DataFrame,
    path: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each document's full text and return every candidate finding with its ``score`` and ``is_secret`` flag.

    Null or empty text yields no candidates, and a null path sets no path features. Duplicate rows are reported once,
    other columns are ignored, and empty input returns an empty DataFrame. ``threshold`` is inclusive.
    """
    candidates = materialize(find_candidates(documents, path).distinct())
    return classify(candidates, forest, dictionary, threshold)


def classify(
    findings: DataFrame, forest: Forest, dictionary: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Add each finding's ``score`` and ``is_secret``."""
    scored = (
        with_features(findings, dictionary)
        .withColumn("score", forest.score())
        .drop(*_feature_exprs())
    )
    return scored.withColumn("is_secret", col("score") >= threshold)


def redact_secrets(
    documents: DataFrame, findings: DataFrame, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret that :func:`scan_secrets` found in ``text`` with ``mask``."""
    edit = struct(
        "start", octet_length("value").alias("length"), lit(mask).alias("replacement")
    )
    secret_edits = sort_array(collect_set(when(col("is_secret"), edit)))
    edits = findings.groupBy(*DOC_KEY_COLUMNS).agg(secret_edits.alias("edits"))
    return join_document_results(
        documents,
        edits,
        lambda result: {"text": replace_spans(col("text"), result["edits"])},
    )


def with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the model's feature columns. ``dictionary`` needs a lowercase ``word`` column and can be of any size."""
    findings = findings.withColumn("_value_hash", xxhash64("value"))
    word_parts = explode(regexp_extract_all("value", lit(_WORD_PART_PATTERN), 0)).alias(
        "word"
    )
    distinct_values = findings.select("_value_hash", "value").distinct()
    words = distinct_values.select("_value_hash", word_parts).withColumn(
        "word", lower("word")
    )
    matched_words = lookup_join(
        words, disable_broadcast(dictionary.select("word")), ["word"], "left_semi"
    )
    coverage = matched_words.groupBy("_value_hash").agg(
        F.sum(F.length("word")).alias("_known_chars")
    )
    features = {
        name: zeroifnull(feature.cast("double"))
        for name, feature in _feature_exprs().items()
    }
    return (
        lookup_join(findings, coverage, ["_value_hash"])
        .withColumns(features)
        .drop("_value_hash", "_known_chars")
    )


def _feature_exprs() -> dict[str, Column]:
    value, length = col("value"), F.length("value")

    def match_ratio(pattern: str) -> Column:
        return try_divide(regexp_count(value, lit(pattern)), length)

    def contains_any(text: Column, keywords: Sequence[str]) -> Column:
        return lower(text).rlike("|".join(keywords))

    def add_entropy_term(acc: Column, character: Column) -> Column:
        frequency = (length - F.length(replace(value, character))) / length
        return acc - evaluate_once(frequency, lambda p: p * log2(p))

    context_pattern = rf"(?U)\A(?:\W*+\w++){{0,{_NEIGHBOURS}}}"
    words_before = reverse(regexp_extract(reverse("before"), context_pattern, 0))
    words_after = regexp_extract("after", context_pattern, 0)
    characters = array_distinct(regexp_extract_all(value, lit("[!-~]"), 0))
    return {
        "value_length": length,
        "entropy": aggregate(characters, lit(0.0), add_entropy_term),
        "digit_share": match_ratio("[0-9]"),
        "capital_share": match_ratio("[A-Z]"),
        "letter_digit_transitions": match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_ratio("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "symbol_transitions": match_ratio(r"[\p{L}\p{N}](?=[^\p{L}\p{N}])"),
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "dictionary_coverage": try_divide(col("_known_chars"), length),
        "in_sample_path": contains_any(col("path"), SAMPLE_PATHS),
        "in_config_path": contains_any(col("path"), CONFIG_PATHS),
        "is_assigned": col("before").rlike(r"[=:] ?[\"']?\z"),
        "secret_word_before": contains_any(words_before, SECRET_WORDS),
        "harmless_word_before": contains_any(words_before, BENIGN_WORDS),
        "secret_word_after": contains_any(words_after, SECRET_WORDS),
        "harmless_word_after": contains_any(words_after, BENIGN_WORDS),
    }


def _tree_to_sql(lines: Iterator[str], feature_names: Sequence[str]) -> str:
    """Compile the next subtree in ``toDebugString`` output to SQL: either a leaf or an "If"/"Else" pair of subtrees."""
    line = next(lines).strip()
    if line.startswith("Predict: "):
        return str(int(float(line.removeprefix("Predict: "))))
    feature_idx, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left_sql = _tree_to_sql(lines, feature_names)
    next(lines)
    return f"if({feature_names[int(feature_idx)]} <= {threshold}D, {left_sql}, {_tree_to_sql(lines, feature_names)})"
