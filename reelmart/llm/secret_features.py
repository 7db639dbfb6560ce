"""Regex patterns for candidate secrets, and the SQL features used to classify them.

A finding is a struct of the candidate's ``value``, the context ``before`` and ``after`` it, and
the ``path`` of its document.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DICTIONARY_WORDS = 4000
CONTEXT_CHARS = 40

_TOKEN = "[A-Za-z0-9_+/-]"
_NOT_PLAIN_WORD = rf"(?![A-Za-z][a-z]*+(?!{_TOKEN}))"
_VALUE = r"[^\s\"',;:=]"
_PASSWORD_NAME = "pass(?:word|wd|phrase)?|pwd"
_SECRET_NAME = rf"key|token|secret|{_PASSWORD_NAME}|auth\w{{0,{CONTEXT_CHARS}}}|bearer|credentials?"
CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[^-]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        # A JWT, or any long alphanumeric token.
        rf"(?<!{_TOKEN})(?:eyJ[\w-]{{8,}}+\.[\w-]{{8,}}+\.[\w-]{{8,}}+"
        rf"|(?={_TOKEN}{{16}}){_NOT_PLAIN_WORD}{_TOKEN}++(?:==?+(?![\"']?\w))?)",
        # A password in a URL, or an assigned value (of any length if the name suggests a secret).
        r"(?<=[=:\"' ])(?:(?<=:)(?<=://[^\s:/@]{1,40}:)[^\s@/]{4,80}+(?=@)"
        r"|(?<=[=:][\"' ]?|[=:] [\"'])(?!//)"
        rf"(?:{_VALUE}{{8,}}+|(?={_VALUE})(?<=(?i:{_SECRET_NAME})\W{{1,{CONTEXT_CHARS}}})"
        rf"{_VALUE}++))",
    ]
)
# A much cheaper prefilter: text that doesn't match it cannot contain a candidate.
CANDIDATE_PREFILTER_PATTERN = r"[=:0-9_+/-]|eyJ|[A-Za-z][A-Z]"

# Formats of access keys for widely used services, JWTs and private keys.
_KNOWN_FORMAT = (
    r"^((AKIA|ASIA)[A-Z0-9]{16}$|gh[pousr]_\w{30}|github_pat_\w{20}|glpat-[\w-]{20}"
    r"|xox[abprs]-.{10}|[sr]k_live_\w{16}|sk-[\w-]{20}|AIza[\w-]{35}|eyJ.*[.]|-----BEGIN )"
)
_PLACEHOLDER = r"(?i)example|sample|dummy|changeme|placeholder|your|redacted|xxxx|00000000|^[$<{%*]"
# Literals and type names from code and config files, or punctuation only.
_KEYWORD = (
    r"(?i)^(none|null|nil|true|false|yes|no|on|off|str|string|bytes|int|bool)?\W*$"
)
# Context keywords that make a secret more or less likely.
_SECRET_WORD = rf"(?i)({_SECRET_NAME})\W*$"
# Assignment syntax that rules out prose, so even a plain word is a password.
_PASSWORD_LITERAL = rf"(?i)({_PASSWORD_NAME})(=|\W*[\x22\x27])$"
_PUBLIC_WORD = (
    r"(?i)(sha\d*|md5|hash|digest|checksum|commit|revision|etag|integrity|version"
    r"|(\b|_)(uu)?id|public.?key)\W*$"
)
_EXAMPLE_WORD = r"(?i)\b(example|sample|dummy|fake|placeholder)\b"
_TEST_PATH = (
    r"(?i)(\b|_)(test|spec|example|sample|fixture|doc)s?(\b|_)|lock(\.json)?$|\.sum$"
)
_CONFIG_PATH = (
    r"(?i)\.env|config|settings|secrets?|credentials|\.(ya?ml|ini|toml|properties)$"
)


def _has_match_sql(column: str, pattern: str) -> str:
    return f"int(finding.{column} RLIKE r'{pattern}')"


def _match_ratio_sql(pattern: str) -> str:
    return f"regexp_count(finding.value, r'{pattern}') / greatest(length(finding.value), 1)"


def _dictionary_coverage_sql(dictionary: Sequence[str]) -> str:
    """Build SQL for the fraction of a value, split like an identifier, covered by dictionary words."""
    words = ", ".join(f"'{word}'" for word in ["", *dictionary])
    parts = "regexp_extract_all(finding.value, '[A-Z]?[a-z]++|[A-Z]++', 0)"
    matched_parts = f"filter({parts}, part -> lower(part) IN ({words}))"
    return (
        f"length(array_join({matched_parts}, '')) / greatest(length(finding.value), 1)"
    )


def feature_sql(dictionary: Sequence[str]) -> str:
    """Build SQL for the feature array of ``finding``."""
    features = [
        "length(finding.value)",
        # Character transitions: between digits and letters, between cases, between consonants.
        _match_ratio_sql("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"),
        _match_ratio_sql("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        _match_ratio_sql("(?i)[b-df-hj-np-tv-xz](?=[b-df-hj-np-tv-xz])"),
        _match_ratio_sql(r"(.)(?=\1)"),
        _match_ratio_sql("[0-9]"),
        _match_ratio_sql("[^A-Za-z0-9]"),
        _dictionary_coverage_sql(dictionary),
        _has_match_sql("value", _KNOWN_FORMAT),
        _has_match_sql("value", _PLACEHOLDER),
        _has_match_sql("value", _KEYWORD),
        _has_match_sql("path", _TEST_PATH),
        _has_match_sql("path", _CONFIG_PATH),
        _has_match_sql("before", _SECRET_WORD),
        _has_match_sql("before", _PASSWORD_LITERAL),
        _has_match_sql("before", _PUBLIC_WORD),
        _has_match_sql("before", r"://[^\s/]+:$"),
        f"{_has_match_sql('before', _EXAMPLE_WORD)} + {_has_match_sql('after', _EXAMPLE_WORD)}",
    ]
    return f"array({', '.join(f'double({feature})' for feature in features)})"


def find_common_words(docs: DataFrame, limit: int = DICTIONARY_WORDS) -> list[str]:
    """Return the top ``limit`` words of 3 to 20 ASCII letters by document frequency."""
    words = F.regexp_extract_all(
        F.lower("text"), F.lit(r"(?<!\S)[a-z]{3,20}+(?!\p{L})"), 0
    )
    doc_words = docs.select(F.explode_outer(F.array_distinct(words)).alias("word"))
    doc_frequencies = doc_words.groupBy("word").count()
    return [
        row.word
        for row in doc_frequencies.dropna().orderBy(F.desc("count"), "word").take(limit)
    ]
