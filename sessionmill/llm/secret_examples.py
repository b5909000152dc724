"""Synthetic labelled findings to bootstrap a secret scanner until real triaged data is available.

All examples are generated from row ids; none is a real credential. The same value formats appear
with both labels, so the classifier has to consider the value, its context and its file path.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionmill.llm.secret_features import DICTIONARY
from sessionmill.sources.scratch import materialize

# Context templates, where `@@` marks the position of the candidate.
_CREDENTIAL_CONTEXTS = (
    'token = "@@"',
    "API_KEY=@@",
    '"client_secret": "@@",',
    "password: @@",
    "db_passwd = '@@'",
    "Authorization: Bearer @@",
    "aws_secret_access_key = @@",
    "my access token is @@",
    "postgres://admin:@@@db.example.org/shop",
)
_HASH_CONTEXTS = (
    "commit @@",
    'checksum = "@@"',
    "sha256: @@",
    '"integrity": "@@",',
    "request_id=@@",
    'ETag: "@@"',
    "md5 @@",
    'uuid = "@@"',
)
_PLAIN_CONTEXTS = (
    "@@",
    "see @@.",
    "(@@)",
    'name = "@@"',
    "value: @@",
    "the key point of @@",
)
_ALL_CONTEXTS = _CREDENTIAL_CONTEXTS + _HASH_CONTEXTS + _PLAIN_CONTEXTS

_CONFIG_PATHS = (".env", "deploy/secrets.yml", "home/.aws/credentials")
_EXAMPLE_PATHS = ("tests/fixtures/login.py", "docs/setup.md", "examples/demo.js")
_HASH_PATHS = ("package-lock.json", "go.sum", "dist/manifest.txt")
_OTHER_PATHS = ("", "web", "forum/thread", "src/app/client.py", "notes.txt", "run.sh")
_ALL_PATHS = _CONFIG_PATHS + _EXAMPLE_PATHS + _HASH_PATHS + _OTHER_PATHS

_PLACEHOLDERS = (
    "your_api_key_here",
    "<insert-token-here>",
    "${SECRET_ACCESS_KEY}",
    "{{client_secret}}",
    "REPLACE_WITH_YOUR_PASSWORD",
    "changeme",
    "[REDACTED]",
    "************",
    "xxxxxxxxxxxxxxxxxxxxxxxx",
    "00000000000000000000000000000000",
    "sk-xxxxxxxxxxxxxxxxxxxxxxxx",
)


def generate_training_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows with columns `candidate`, `before`, `after`, `path` and `is_secret`."""

    def random_int(salt: str, upper_bound: int) -> Column:
        return F.pmod(
            F.xxhash64("id", F.lit(f"{seed} {salt}")), F.lit(upper_bound)
        ).cast("int")

    def choose(salt: str, options: Sequence[Column | str | int]) -> Column:
        return F.array(*map(F.lit, options))[random_int(salt, len(options))]

    def choose_string(salt: str, options: Sequence[str]) -> Column:
        return F.split(F.lit("\n".join(options)), "\n")[random_int(salt, len(options))]

    digest = F.sha2(F.concat_ws(" ", "id", F.lit(seed)), 512)
    words = [choose_string(f"word {i}", DICTIONARY) for i in range(4)]
    base_df = spark.range(count, numPartitions=1).withColumns(
        {
            "hex": digest,
            "base64": F.translate(F.base64(F.unhex(digest)), "\r\n=", ""),
            "base62": F.translate(F.base64(F.unhex(digest)), "\r\n=+/", ""),
            "words": F.array(*words),
            "size": random_int("size", 32) + 16,
        }
    )
    hex_value = F.left("hex", choose("hex size", (24, 32, 40, 40, 64)))
    random_values = (
        hex_value,
        F.upper(hex_value),
        F.left("base62", "size"),
        F.concat(F.left("base64", F.lit(43)), F.lit("=")),
        F.regexp_replace("hex", "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"),
    )
    prefixed_credentials = (
        F.concat(F.lit("AKIA"), F.upper(F.left("base62", F.lit(16)))),
        F.concat(
            choose("issuer", ("ghp_", "glpat-", "AIza")), F.left("base62", F.lit(36))
        ),
        F.concat(
            choose("issuer", ("sk-", "sk_live_", "xoxb-")), F.left("base62", "size")
        ),
        F.regexp_replace("base62", "(.{17})(.{30})(.*)", "eyJ$1.eyJ$2.$3"),
        F.format_string(
            "-----BEGIN PRIVATE KEY-----\n%s\n-----END PRIVATE KEY-----", "base64"
        ),
    )
    strong_passwords = (
        F.left(F.translate("base64", "+/AQ", "!#$%"), random_int("short", 8) + 10),
    )
    weak_passwords = (
        F.concat(F.initcap(F.col("words")[0]), random_int("year", 9000) + 1000),
    )
    letters = F.translate(
        F.lower("base62"), string.digits + "jqxzkvwy", "aeiouetnreaeiohsnt"
    )
    benign_values = (
        F.array_join("words", "_"),
        F.array_join("words", "."),
        F.concat_ws("/", "words", F.left("hex", F.lit(4))),
        F.replace(F.initcap(F.array_join("words", " ")), F.lit(" ")),
        choose_string("placeholder", _PLACEHOLDERS),
    )
    long_word = F.left(letters, random_int("short", 12) + 16)
    digits = F.translate("hex", "abcdef", "135790")
    prose_values = (
        long_word,
        F.initcap(long_word),
        F.upper(long_word),
        F.left(digits, random_int("short", 8) + 16),
        F.regexp_replace(digits, "(..)(...)(.{4})(.{4}).*", "+$1-$2-$3-$4"),
    )
    scenarios = [
        (True, random_values, _CREDENTIAL_CONTEXTS, _ALL_PATHS),
        (True, random_values + strong_passwords * 3, _CREDENTIAL_CONTEXTS, _ALL_PATHS),
        (True, prefixed_credentials, _ALL_CONTEXTS, _ALL_PATHS),
        (True, random_values, _PLAIN_CONTEXTS, _CONFIG_PATHS),
        (
            True,
            random_values,
            ("use @@ as the API key", "@@ is my token"),
            _OTHER_PATHS,
        ),
        (True, weak_passwords, _CREDENTIAL_CONTEXTS, _CONFIG_PATHS + _OTHER_PATHS),
        (False, weak_passwords, _CREDENTIAL_CONTEXTS, _EXAMPLE_PATHS),
        (False, random_values, _HASH_CONTEXTS, _ALL_PATHS),
        (
            False,
            random_values,
            _PLAIN_CONTEXTS,
            _EXAMPLE_PATHS + _HASH_PATHS + _OTHER_PATHS,
        ),
        (False, benign_values, _CREDENTIAL_CONTEXTS, _ALL_PATHS),
        (False, benign_values, _ALL_CONTEXTS, _ALL_PATHS),
        (False, prose_values, _PLAIN_CONTEXTS + _HASH_CONTEXTS, _ALL_PATHS),
    ]
    examples = [
        F.struct(
            choose("value", values).alias("candidate"),
            F.split(choose_string("setting", contexts), "@@", 2).alias("around"),
            choose_string("path", paths).alias("path"),
            F.lit(is_secret).alias("is_secret"),
        )
        for is_secret, values, contexts, paths in scenarios
    ]
    return materialize(
        base_df.select(F.inline(F.array(choose("kind", examples))))
    ).select(
        "candidate",
        F.col("around")[0].alias("before"),
        F.col("around")[1].alias("after"),
        "path",
        "is_secret",
    )
