"""Synthetic labelled findings for bootstrapping until analysts have labelled a real corpus.

All credentials and false positives here are fake: Spark generates their characters from a hash.
"""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from giftledger.llm.secret_scan import DICTIONARY, find_candidates

HEX = "0123456789abcdef"
ALPHANUMERIC = ascii_letters + digits

# Context templates, where "|" is the placeholder for the value.
ASSIGNMENT_CONTEXTS = [
    "password=|",
    'token = "|"',
    "api_key: |",
    '"client_secret": "|",',
    "DB_PASSWORD=|",
]
NEUTRAL_CONTEXTS = ["|", "|", "(|)", "use |"]
AUTH_CONTEXTS = ["Authorization: Bearer |", "key |", "db://admin:|@host"]
IDENTIFIER_CONTEXTS = ["commit |", "sha256: |", "checksum |", "request id |", "| (md5)"]

NEUTRAL_PATHS = ["", "web", "forum", "src/main.py"]
SECRET_PATHS = [*NEUTRAL_PATHS * 2, ".env", "deploy/config.yaml", "tests/test_login.py"]
NON_SECRET_PATHS = [
    *NEUTRAL_PATHS * 2,
    "docs/setup.md",
    "tests/test_login.py",
    "deploy/config.yaml",
]


def _random_int(upper_bound: int, salt: str, index_sql: str = "0") -> str:
    return f"int(pmod(xxhash64(id, '{salt}', {index_sql}), {upper_bound}))"


def _random_choice(options: list[str], salt: str, index_sql: str = "0") -> str:
    return f"array({', '.join(map(repr, options))})[{_random_int(len(options), salt, index_sql)}]"


def _random_sequence(
    element_sql: str, min_length: int, max_length: int, separator_sql: str = "''"
) -> str:
    length_sql = f"{min_length} + {_random_int(max_length - min_length + 1, 'count')}"
    return f"array_join(transform(sequence(1, {length_sql}), i -> {element_sql}), {separator_sql})"


def _random_string(
    alphabet: str, min_length: int, max_length: int, salt: str = "value"
) -> str:
    char_sql = f"substr('{alphabet}', 1 + {_random_int(len(alphabet), salt, 'i')}, 1)"
    return _random_sequence(char_sql, min_length, max_length)


def _with_random_prefix(prefixes: list[str], value_sql: str) -> str:
    return f"concat({_random_choice(prefixes, 'prefix')}, {value_sql})"


def _with_random_case(value_sql: str) -> str:
    return f"if({_random_int(4, 'case')} = 0, upper({value_sql}), {value_sql})"


def _example_specs() -> list[tuple[bool, list[str], str]]:
    """Return an ``(is_secret, contexts, value_sql)`` tuple for each type of finding."""
    word = _random_choice(DICTIONARY, "word", "i")
    words = _random_sequence(
        word, 1, 4, _random_choice(["_", "-", ".", ""], "separator")
    )
    name = _random_sequence(
        f"initcap({word})", 3, 5, _random_choice(["", "_", "/", "-"], "separator")
    )
    issuer_prefixes = ["ghp_", "glpat-", "xoxb-", "sk_live_", "AIza", "eyJ"]
    key_block = _random_string(ALPHANUMERIC + "+/", 64, 400)
    key_block = f"concat('-----BEGIN PRIVATE KEY----- ', {key_block}, ' -----END PRIVATE KEY-----')"
    key_id = _with_random_prefix(
        ["AKIA", "ASIA"], _random_string(ascii_uppercase + digits, 16, 16)
    )
    numbered_name = f"concat({name}, {_random_choice(['', '-'], 'dash')}, {_random_int(3000, 'number')})"
    placeholder = f"replace({_random_choice(['${|}', '<|>', '{{|}}', '|()'], 'form')}, '|', {words})"
    uuid_regex_args = "'(.{8})(.{4})(.{4})(.{4})(.*)', '$1-$2-$3-$4-$5'"
    return [
        (
            True,
            ASSIGNMENT_CONTEXTS + AUTH_CONTEXTS,
            _with_random_case(_random_string(HEX, 16, 64)),
        ),
        (True, ASSIGNMENT_CONTEXTS, _with_random_case(_random_string(HEX, 10, 24))),
        (
            True,
            ASSIGNMENT_CONTEXTS + AUTH_CONTEXTS,
            _random_string(ALPHANUMERIC + "+/", 20, 48),
        ),
        (
            True,
            ASSIGNMENT_CONTEXTS + AUTH_CONTEXTS,
            _random_string(ALPHANUMERIC + "!#%&", 8, 20),
        ),
        (True, NEUTRAL_CONTEXTS, key_id),
        (
            True,
            NEUTRAL_CONTEXTS + ASSIGNMENT_CONTEXTS,
            _with_random_prefix(issuer_prefixes, _random_string(ALPHANUMERIC, 24, 120)),
        ),
        (True, NEUTRAL_CONTEXTS, key_block),
        (
            False,
            IDENTIFIER_CONTEXTS + NEUTRAL_CONTEXTS,
            _with_random_case(_random_string(HEX, 16, 64)),
        ),
        (
            False,
            IDENTIFIER_CONTEXTS + NEUTRAL_CONTEXTS,
            f"regexp_replace({_random_string(HEX, 32, 32)}, {uuid_regex_args})",
        ),
        (False, IDENTIFIER_CONTEXTS + NEUTRAL_CONTEXTS, _random_string(digits, 16, 24)),
        (
            False,
            IDENTIFIER_CONTEXTS + NEUTRAL_CONTEXTS,
            _random_string(ALPHANUMERIC + "+/", 20, 200),
        ),
        (False, NEUTRAL_CONTEXTS + AUTH_CONTEXTS, _with_random_case(numbered_name)),
        (False, NEUTRAL_CONTEXTS, f"lower({numbered_name})"),
        (False, ASSIGNMENT_CONTEXTS + AUTH_CONTEXTS, _with_random_case(words)),
        (False, ASSIGNMENT_CONTEXTS, placeholder),
        (
            False,
            ASSIGNMENT_CONTEXTS,
            _random_sequence(_random_choice(["x", "X", "*", "0"], "filler"), 6, 40),
        ),
    ]


def generate_labelled_findings(
    spark: SparkSession, rows_per_type: int = 250
) -> DataFrame:
    """Generate about ``rows_per_type`` synthetic findings per type, labelled with ``is_secret``."""
    specs = _example_specs()

    def build_case_sql(expressions: list[str]) -> str:
        branches = " ".join(
            f"WHEN {index} THEN {expr}" for index, expr in enumerate(expressions)
        )
        return f"CASE id % {len(specs)} {branches} END"

    lines = [
        f"replace({_random_choice(contexts, 'frame')}, '|', {value_sql})"
        for _, contexts, value_sql in specs
    ]
    padding = [
        _random_string(ascii_lowercase + " " * 7, 0, 40, side)
        for side in ("left", "right")
    ]
    is_secret = build_case_sql([str(label) for label, _, _ in specs])
    docs_df = spark.range(rows_per_type * len(specs)).selectExpr(
        "id AS doc_id",
        f"explode(array(concat_ws(' ', {padding[0]}, {build_case_sql(lines)}, {padding[1]}))) AS text",
        f"if({is_secret}, {_random_choice(SECRET_PATHS, 'path')}, {_random_choice(NON_SECRET_PATHS, 'path')}) AS source",
    )
    candidates_df = find_candidates(docs_df).withColumnRenamed("doc_id", "id")
    return candidates_df.selectExpr(
        "value", "before", "after", "path", f"{is_secret} AS is_secret"
    )
