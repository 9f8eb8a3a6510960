"""Synthetic text, small document DataFrames and reference implementations shared by the operator tests."""

import random
import re

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"


def make_documents(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    return spark.createDataFrame(
        [(*row, *("en", "web")[len(row) - 2 :]) for row in rows], DOCUMENT_SCHEMA
    )


def generate_text(seed, n_words=60):
    """Generate random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.25:
            return rng.choice(["the", "of", "and", "to", "that"])
        return "".join(
            rng.choice("bdfgklmnprstv") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        )

    return " ".join(generate_word() for _ in range(n_words))


def apply_random_edits(text, seed, n_edits=1):
    """Return the text with ``n_edits`` random word substitutions, deletions or insertions."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = rng.choice(
            [[f"x{rng.randrange(10**4)}"], [], [tokens[index], "zz"]]
        )
    return " ".join(tokens)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_components(nodes, are_linked):
    """Map each node to its connected component (a frozenset) using pairwise comparisons."""
    components, unvisited = {}, set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {other for other in unvisited if are_linked(node, other)}
            unvisited -= neighbours
            component.extend(neighbours)
        components.update(dict.fromkeys(component, frozenset(component)))
    return components


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    assert not re.search(
        "Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", executed_plan(df)
    )
