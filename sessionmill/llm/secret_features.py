"""What a string that may be a secret looks like, and what stands around it. All of it is SQL."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common words of identifiers, file names and placeholders.
DICTIONARY = tuple("""
    abstract access account address admin api application auth base bean build cache change check
    class client config connection content context controller create data default delete dummy
    element error event example factory file format function get handler here http index input
    insert instance internal item key list local main manager message method model module name
    number object output package password path placeholder private process project provider public
    read redacted replace request resource response result sample secret server service session set
    source src string system table test the token type update user util value version with write
    your
    """.split())
# Words that announce a credential, and words that announce a harmless hash or id.
SECRET_KEYWORD_PATTERN = "auth|bearer|credential|key|passw|pwd|secret|token"
BENIGN_KEYWORD_PATTERN = (
    r"checksum|commit|digest|etag|hash|(?<![a-z])id\b|integrity|md5|revision|sha\d|uuid"
)
# The published prefixes of common kinds of credentials.
ISSUER_PREFIX_PATTERN = (
    "-----BEGIN|AIza|AKIA|ASIA|eyJ|gh[opsu]_|github_pat_|glpat-|[rs]k[-_]|xox[abp]-"
)
# Paths that hold credentials, made-up values and generated hashes.
PATH_PATTERNS = {
    "path_of_settings": r"\.env|\.netrc|\.pem|credential|secret",
    "path_of_examples": "docs/|example|fixture|sample|test",
    "path_of_hashes": r"[-.]lock|\.sum|checksum|manifest",
}
CONTEXT_CHARS = 48

_CHAR_CLASS_RUN_PATTERN = "[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"


def extract_features(
    candidate: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> dict[str, Column]:
    """Numbers for a candidate's length, transitions, dictionary coverage, path and neighbours."""
    candidate = F.coalesce(candidate, F.lit(""))
    before = F.lower(F.right(F.coalesce(before, F.lit("")), F.lit(CONTEXT_CHARS)))
    after = F.lower(F.left(F.coalesce(after, F.lit("")), F.lit(CONTEXT_CHARS)))
    path = F.lower(F.coalesce(path, F.lit("")))
    size = F.greatest(F.length(candidate), F.lit(1))

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(candidate, pattern, "")) / size

    def rate(pattern: str) -> Column:
        return F.regexp_count(candidate, F.lit(pattern)) / size

    longest_first = "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True)))
    values = {
        "length": F.length(candidate),
        "class_transitions": rate(_CHAR_CLASS_RUN_PATTERN),
        "digit_transitions": rate("[0-9](?=[a-zA-Z])|[a-zA-Z](?=[0-9])"),
        "standstills": rate(r"(.)(?=\1)"),
        "digits": share("[0-9]+"),
        "hex_digits": share("[0-9a-fA-F]+"),
        "punctuation": share("[^a-zA-Z0-9]+"),
        "dictionary_coverage": share(f"(?i){longest_first}"),
        "issuer_prefix": candidate.rlike(f"^(?:{ISSUER_PREFIX_PATTERN})"),
        **{name: path.rlike(pattern) for name, pattern in PATH_PATTERNS.items()},
        "secret_word_before": before.rlike(
            rf"(?:{SECRET_KEYWORD_PATTERN})\w*(?: is)?\W{{1,8}}\z|://\S*:\z"
        ),
        "harmless_word_before": before.rlike(
            rf"(?:{BENIGN_KEYWORD_PATTERN})\w*\W{{1,8}}\z"
        ),
        "assigned": before.rlike(r"""[:=]\s*["']?\z"""),
        "secret_word_after": after.rlike(
            rf"^\W+(?:\w+ ){{0,4}}(?:{SECRET_KEYWORD_PATTERN})"
        ),
    }
    return {name: value.cast("double") for name, value in values.items()}
