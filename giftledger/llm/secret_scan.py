"""Detect credentials in text and filter out false positives with a random forest.

High-recall regexes extract candidates. A forest trained on labelled findings classifies each one by
its length, character-class transitions, dictionary-word ratio, document path and surrounding words.
The trees are compiled to SQL, so scanning and redaction are projections of built-in Spark
functions: they need no shuffle and no model on the executors.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, xxhash64

from giftledger.learning.forest import Forest, fit_forest

MASK = "<SECRET>"
CONTEXT_CHARS = 40

# Context that precedes a secret: an assignment to a credential-like name, or the user in a URL.
_KEY_NAME = (
    r"(?i:passw(?:or)?d|pwd|secret|token|(?:api|access|private)[_-]?key|credential)"
)
_ASSIGNMENT = (
    rf"{_KEY_NAME}\w{{0,20}}[\x22\x27]?[ \t]{{0,3}}[:=][ \t]{{0,3}}[\x22\x27]?"
)
_URL_USER = r"://[^\s:/@]{1,64}:"
_KEY_BLOCK = "[A-Z ]{0,20}PRIVATE KEY"
CONTEXT_PREFIX_PATTERN = f"^(?:{_ASSIGNMENT}|{_URL_USER})"
CANDIDATE_PATTERN = "|".join(
    [
        rf"-----BEGIN {_KEY_BLOCK}-----[\w+/=\s\\]++-----END {_KEY_BLOCK}-----",
        rf"{_ASSIGNMENT}[^\s\x22\x27,;]{{6,}}+",
        rf"{_URL_USER}[^\s:/@]{{4,}}+(?=@)",
        r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+",
        r"(?:AKIA|ASIA)[A-Z0-9]{16}\b",
        rf"(?<![\w+/-])(?=[\w+/-]{{16}})[A-Za-z_+/-]*+\d[\w+/-]*+(?<!{_KEY_NAME})={{0,2}}",
    ]
)
# Every candidate contains one of these, and checking for them is far cheaper than the full regex.
_PREFILTER_PATTERN = r"[0-9:=-]"
_PREFILTER_PREFIXES = ("eyJ", "AKIA", "ASIA")

# Key prefixes used by well-known issuers.
ISSUER_PREFIX = r"^(?:AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abp]-|[sr]k[-_]|eyJ|-----BEGIN)"

# Words commonly found in placeholders and identifiers.
DICTIONARY = (
    """access account admin api application auth bearer build cache change client config
connection controller data default demo dummy enter env environ example factory fake false field
file get handler hash header here hidden image index input insert item key list load local login
manager message model name none null number option page param pass password path placeholder
private project provider public read redacted release replace report request required response
sample secret server service session settings size storage string system test text this todo token
true type undefined update user util value variable version with your""".split()
)

_SECRET_WORDS = r"passw|pwd|secret|token|key|credential|auth|bearer|://\S+:$"
_BENIGN_WORDS = (
    r"\b(commit|sha\d*|md5|checksum|digest|hash|etag|uuid|id|example|sample|dummy)\b"
)
_TEST_PATHS = r"test|spec|example|sample|fixture|mock|docs?/|readme|\.md$|\.lock$"
_CONFIG_PATHS = (
    r"\.env|config|settings|credential|secret|deploy|\.ya?ml$|\.ini$|\.properties$"
)


def _match_ratio_sql(pattern: str) -> str:
    return f"1 - length(regexp_replace(c.value, r'{pattern}', '')) / greatest(length(c.value), 1)"


# SQL feature expressions over a candidate struct ``c``.
FEATURES = {
    "length": "length(c.value)",
    "transitions": r"regexp_count(c.value, r'[a-z]+|[A-Z]+|\d+|[\W_]+') / (length(c.value) + 1)",
    "digits": _match_ratio_sql(r"\d+"),
    "capitals": _match_ratio_sql("[A-Z]+"),
    "hex_digits": _match_ratio_sql("[0-9A-Fa-f]+"),
    "separators": _match_ratio_sql(r"[-_./]+"),
    "repeats": _match_ratio_sql(r"(.)(?=\1)"),
    "brackets": r"c.value rlike r'[<>(){}\[\]]'",
    "issuer_prefix": f"c.value rlike r'{ISSUER_PREFIX}'",
    "dictionary": _match_ratio_sql(
        f"(?i){'|'.join(sorted(DICTIONARY, key=len, reverse=True))}"
    ),
    "test_path": f"lower(c.path) rlike r'{_TEST_PATHS}'",
    "config_path": f"lower(c.path) rlike r'{_CONFIG_PATHS}'",
    "announced": f"c.before rlike r'(?:{_ASSIGNMENT}|{_URL_USER})$'",
    "secret_neighbours": f"lower(c.before) rlike r'{_SECRET_WORDS}'",
    "harmless_neighbours": f"lower(concat_ws(' ', c.before, c.after)) rlike r'{_BENIGN_WORDS}'",
}
_FEATURE_STRUCT = "struct({})".format(
    ", ".join(f"coalesce(double({sql}), 0) AS {name}" for name, sql in FEATURES.items())
)


def score(forest: Forest) -> str:
    """Build SQL for the fraction of trees that classify the candidate ``c`` as a secret."""
    return forest.vote_share(_FEATURE_STRUCT)


def fit(findings_df: DataFrame, max_findings: int = 100_000) -> Forest:
    """Train a forest on findings (``value``, ``before``, ``after``, ``path``, ``is_secret``).

    Uses a hash-based sample of at most ``max_findings`` rows and ignores unlabelled ones. With only
    one class, every candidate gets that class; with no labels, every candidate scores 0.5.
    """
    training_df = (
        findings_df.filter("is_secret IS NOT NULL")
        .selectExpr(
            "struct(value, before, after, path) AS c", "double(is_secret) AS label"
        )
        .orderBy(xxhash64("c", "label"))
        .limit(max_findings)
        .selectExpr(f"inline(transform(array(c), c -> {_FEATURE_STRUCT}))", "label")
    )
    return fit_forest(training_df, list(FEATURES), "label")


def _split_spans_sql(path: str) -> str:
    """Build SQL that splits ``text`` into spans: a ``plain`` prefix, then a candidate ``value``.

    The last span has a null value. The result is null for null text.
    """
    prefix_sql = f"regexp_extract(get(cut.found, i), r'{CONTEXT_PREFIX_PATTERN}', 0)"
    prefilters = [
        f"text rlike r'{_PREFILTER_PATTERN}'",
        *(f"contains(text, '{p}')" for p in _PREFILTER_PREFIXES),
    ]
    matches_sql = f"if({' OR '.join(prefilters)}, regexp_extract_all(text, r'{CANDIDATE_PATTERN}', 0), array())"
    gaps_sql = f"if(size(found) > 0, split(text, r'{CANDIDATE_PATTERN}'), array(text))"
    return f"""transform(
        transform(array({matches_sql}), found -> struct(found AS found, {gaps_sql} AS gaps)),
        cut -> transform(cut.gaps, (gap, i) -> struct(
            concat(gap, coalesce({prefix_sql}, '')) AS plain,
            substr(get(cut.found, i), length({prefix_sql}) + 1) AS value,
            right(concat(gap, {prefix_sql}), {CONTEXT_CHARS}) AS before,
            left(get(cut.gaps, i + 1), {CONTEXT_CHARS}) AS after,
            string(`{path}`) AS path)))[0]"""


def _prefix_sums_sql(array_sql: str) -> str:
    """Build SQL for the prefix sums of the array expression ``array_sql``.

    Each step doubles the window of every sum (a Hillis-Steele scan). Appending sums one by one
    would copy the array each time, and a lock file can have hundreds of thousands of candidates.
    """
    steps_sql = f"sequence(0, int(log2(greatest(size({array_sql}), 1))))"
    return f"""aggregate({steps_sql}, {array_sql}, (sums, step) ->
        transform(sums, (own, i) -> own + coalesce(get(sums, i - shiftleft(1, step)), 0)))"""


def find_candidates(docs_df: DataFrame, path: str = "source") -> DataFrame:
    """Return one row per candidate, ready for analysts to label and pass to :func:`fit`.

    ``value`` is ``text[start:end]``, with offsets in code points. The output contains secrets in
    plaintext.
    """
    end_offsets_sql = _prefix_sums_sql(
        "transform(stretches, s -> bigint(length(s.plain) + length(s.value)))"
    )
    return (
        docs_df.selectExpr(
            "doc_id", f"explode(array({_split_spans_sql(path)})) AS stretches"
        )
        .filter("size(stretches) > 1")
        .withColumn("stretches", expr("filter(stretches, s -> s.value IS NOT NULL)"))
        .selectExpr("doc_id", "stretches", f"{end_offsets_sql} AS `end`")
        .selectExpr("doc_id", "inline(arrays_zip(stretches, `end`))")
        .selectExpr(
            "doc_id", "`end` - length(stretches.value) AS start", "`end`", "stretches.*"
        )
        .drop("plain")
    )


def scan(
    docs_df: DataFrame, forest: Forest, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Classify every candidate in each document's full text, omitting the matched values.

    Null and empty texts yield no findings, and a null path is treated as neutral. Duplicate rows
    yield duplicate findings. ``threshold`` is inclusive. Other columns are ignored.

    Returns:
        ``doc_id``, ``start`` and ``end`` in code points, ``score`` and ``is_secret``.
    """
    return (
        find_candidates(docs_df, path)
        .withColumn("c", struct("value", "before", "after", "path"))
        .selectExpr("doc_id", "start", "`end`", f"{score(forest)} AS score")
        .withColumn("is_secret", col("score") >= threshold)
    )


def redact(
    docs_df: DataFrame, forest: Forest, path: str = "source", threshold: float = 0.5
) -> DataFrame:
    """Replace detected secrets in ``text`` with ``MASK``, preserving all rows and columns.

    The rest of the text is unchanged, and null text stays null.
    """
    masked_value_sql = f"""CASE WHEN c.value IS NULL THEN ''
        WHEN {score(forest)} >= {threshold} THEN '{MASK}' ELSE c.value END"""
    spans_sql = (
        f"transform({_split_spans_sql(path)}, c -> concat(c.plain, {masked_value_sql}))"
    )
    return docs_df.withColumn(
        "text", expr(f"if(text IS NULL, NULL, array_join({spans_sql}, ''))")
    )
