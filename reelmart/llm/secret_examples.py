"""Synthetic labelled findings to train on until a team has reviewed findings of its own.

All values are generated from hashes of row ids, and none is a real credential.
"""

from collections.abc import Sequence
from string import ascii_letters, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

EXAMPLE_ROWS = 6000

_HEX = digits + "abcdef"
_ALPHANUMERIC = ascii_letters + digits
_WORDS = """account builder client default factory handler manager message number output request
    response server service session source status stream string system update value""".split()
_SECRET_NAMES = (
    "api_key token secret password passwd pwd access_token client_secret AUTH".split()
)
_PUBLIC_NAMES = (
    "sha256 md5 hash checksum commit revision etag id request_id public_key".split()
)
_PASSWORD_PREFIXES = [
    "password=",
    "PWD=",
    'passwd="',
    'pwd: "',
    'password = "',
    'password": "',
]
_KEYWORDS = (
    "None null nil true False yes no off str String int None) str) { [] ... -".split()
)
_PATHS = [
    "",
    "",
    "",
    "web",
    "src/app.py",
    "config/prod.yaml",
    ".env",
    "notes.txt",
    "tests/a.py",
]
_TEST_PATHS = [
    "tests/test_api.py",
    "docs/setup.md",
    "examples/run.sh",
    "package-lock.json",
]


class _DeterministicRandomSql:
    """Builds SQL expressions for pseudorandom values that are deterministic per row ``id``."""

    def __init__(self):
        self._throws = 0

    def number(self, low: int, high: int | str, *seeds: str) -> str:
        self._throws += 1
        hash_sql = f"xxhash64({', '.join(['id', str(self._throws), *seeds])})"
        return f"int({low} + pmod({hash_sql}, {high} - {low} + 1))"

    def either(self, *options: str) -> str:
        return f"elt({self.number(1, len(options))}, {', '.join(options)})"

    def one_of(self, literals: Sequence[str]) -> str:
        return self.either(*(f"'{literal}'" for literal in literals))

    def _joined(
        self, element: str, min_count: int, max_count: int, separator: str = ""
    ) -> str:
        positions = f"sequence(1, {self.number(min_count, max_count)})"
        return f"array_join(transform({positions}, place -> {element}), '{separator}')"

    def characters(
        self, alphabet: str, min_length: int, max_length: int | None = None
    ) -> str:
        character = f"substr('{alphabet}', {self.number(1, len(alphabet), 'place')}, 1)"
        return self._joined(character, min_length, max_length or min_length)

    def words(
        self, min_count: int, max_count: int, separator: str = "", case: str = "lower"
    ) -> str:
        word = f"{case}(element_at(words, {self.number(1, 'size(words)', 'place')}))"
        return self._joined(word, min_count, max_count, separator)


def _build_example_cases(rng: _DeterministicRandomSql) -> list[tuple[bool, str, str]]:
    """Return an (is_secret, value SQL, prefix SQL) tuple for each type of finding."""
    chars = rng.characters
    words = rng.words
    either = rng.either
    assign_op = rng.one_of(["=", " = ", ": ", '="', ' = "', '": "'])
    secret_prefix = f"{rng.one_of(_SECRET_NAMES)} || {assign_op}"
    public_prefix = f"{rng.one_of(_PUBLIC_NAMES)} || {either(assign_op, repr(' '))}"
    generic_prefix = f"{words(1, 2, '_')} || {assign_op}"
    optional_prefix = either("''", generic_prefix)
    hexadecimal = either(chars(_HEX, 16, 64), f"upper({chars(_HEX, 16, 64)})")
    opaque_token = either(
        chars(_ALPHANUMERIC, 16, 48), chars(_ALPHANUMERIC + "+/", 24, 64)
    )
    uuid = (
        f"concat_ws('-', {', '.join(chars(_HEX, size) for size in (8, 4, 4, 4, 12))})"
    )
    password = either(
        chars(_ALPHANUMERIC + "!#@_", 8, 20),
        f"{words(1, 2, case='initcap')} || {chars(digits + '!', 2, 5)}",
    )
    service_key = either(
        f"'AKIA' || {chars(ascii_uppercase + '234567', 16)}",
        f"'AKIA' || {chars(ascii_uppercase, 16)}",
        f"{rng.one_of(['ghp_', 'sk_live_', 'xoxb-', 'AIza'])} || {chars(_ALPHANUMERIC, 35, 40)}",
        f"concat_ws('.', 'eyJ' || {opaque_token}, {opaque_token}, {chars(_ALPHANUMERIC, 43)})",
        f"'-----BEGIN PRIVATE KEY----- ' || {chars(_ALPHANUMERIC + '+/', 60, 200)}",
    )
    placeholder = either(
        f"{rng.one_of(['AKIA', 'ghp_', ''])} || repeat('X', {rng.one_of(['16', '36'])})",
        f"'AKIA' || {chars(ascii_uppercase + '234567', 9)} || 'EXAMPLE'",
        f"{rng.one_of(['your_', 'dummy-', 'changeme', '<', '$'])} || {words(1, 3, '_')}",
    )
    identifier = either(
        words(3, 5, "_"),
        words(3, 5, "-"),
        words(3, 5, "/"),
        words(2, 5, case="initcap"),
    )
    uppercase_identifier = either(words(2, 4, case="upper"), words(2, 4, "_", "upper"))
    short_word = f"left({either(words(1, 1), words(1, 1, case='initcap'))}, 7)"
    short_password = either(
        f"{chars(_ALPHANUMERIC, 1, 2)} || {chars(digits, 1)} || "
        f"{chars(_ALPHANUMERIC + '!#$@_', 1, 4)}",
        f"left({short_word}, 6) || {chars(digits, 1)}",
        f"left({short_word}, 4) || {chars(digits, 2, 3)}",
        chars(digits, 4, 7),
    )
    short_literal = either(short_word, chars(_ALPHANUMERIC, 1, 7))
    short_placeholder = f"{rng.one_of(['$', '<', '%', '{'])} || left({short_word}, 6)"
    unquoted_prefix = f"{rng.one_of(_SECRET_NAMES)} || {rng.one_of([': ', ' = '])}"
    return [
        (True, service_key, "''"),
        (True, service_key, either(secret_prefix, generic_prefix, public_prefix)),
        (True, hexadecimal, secret_prefix),
        (True, either(opaque_token, uuid), either(secret_prefix, "'Bearer '")),
        (True, password, either(secret_prefix, f"'https://' || {words(1, 1)} || ':'")),
        (True, short_password, secret_prefix),
        (True, short_literal, rng.one_of(_PASSWORD_PREFIXES)),
        (False, either(rng.one_of(_KEYWORDS), short_placeholder), secret_prefix),
        (False, either(short_word, short_word, chars(digits, 1, 2)), unquoted_prefix),
        (False, either(hexadecimal, uuid, opaque_token), public_prefix),
        (False, either(hexadecimal, uuid), optional_prefix),
        (
            False,
            either(chars(digits, 8, 24), chars(digits + ".-:", 8, 24)),
            optional_prefix,
        ),
        (False, placeholder, secret_prefix),
        (False, placeholder, optional_prefix),
        (
            False,
            either(identifier, uppercase_identifier, words(2, 3, ".")),
            secret_prefix,
        ),
        (False, either(identifier, uppercase_identifier, words(1, 2)), optional_prefix),
    ]


def generate_synthetic_findings(
    spark: SparkSession,
    dictionary: Sequence[str],
    num_rows: int = EXAMPLE_ROWS,
    first_id: int = 0,
) -> DataFrame:
    """Generate findings labelled with ``is_secret``: keys and passwords, plus similar-looking hashes,
    ids, identifiers and placeholders. Identifiers and context text use words from ``dictionary``.
    """
    rng = _DeterministicRandomSql()
    cases = [
        f"named_struct('is_secret', {is_secret}, 'value', {value}, 'lead', {prefix})"
        for is_secret, value, prefix in _build_example_cases(rng)
    ]
    when_clauses = " ".join(
        f"WHEN {index} THEN {case}" for index, case in enumerate(cases)
    )
    base_rows = spark.range(first_id, first_id + num_rows, numPartitions=1).selectExpr(
        "id", f"split('{' '.join([*_WORDS, *dictionary])}', ' ') AS words"
    )
    findings = base_rows.selectExpr(
        "*", f"inline(array(CASE id % {len(cases)} {when_clauses} END))"
    )
    return findings.selectExpr(
        "value",
        f"{rng.words(1, 3, ' ')} || ' ' || lead AS before",
        f"' ' || {rng.words(1, 3, ' ')} || "
        f"if(NOT is_secret AND {rng.number(1, 8)} = 1, ' (example)', '') AS after",
        f"if(is_secret, {rng.one_of(_PATHS)}, {rng.one_of(_PATHS + _TEST_PATHS)}) AS path",
        "is_secret",
    )
