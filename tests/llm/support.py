"""Small test corpora and brute-force reference implementations. All text is synthetic."""

import random

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
PAGES_SCHEMA = "page_id long, url string, html string"

# Column and variable names that the operators use internally.
CONFLICTING_COLUMNS = """id item size digest key score kept count stratum queue block ids start end value path
    host weight toxic payload original copies c f i found n_words component_id""".split()


def generate_text(n_words, seed=0):
    """Generate a text of ``n_words`` random pseudo-words, nearly all distinct."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(n_words)
    )


def replace_random_words(text, n_edits, seed):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = generate_text(1, rng.random())
    return " ".join(words)


def with_conflicting_columns(df):
    """Add extra columns that the operators must not confuse with their internal ones."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def make_documents_df(spark, rows):
    """Build documents from ``(doc_id, text, ...)`` tuples, with conflicting columns, in up to 3 partitions."""
    return with_conflicting_columns(
        frame(spark, DOCUMENTS_SCHEMA, list(rows)).coalesce(3)
    )


def brute_force_link_summary(items, is_linked):
    """Compare all pairs to get each ID's link count and its connected component's minimum ID."""
    neighbours = {
        a: [b for b in items if a != b and is_linked(items[a], items[b])] for a in items
    }
    component_ids = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return {key: (len(neighbours[key]), component_ids[key]) for key in items}
