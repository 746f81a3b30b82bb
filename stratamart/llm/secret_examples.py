"""Synthetic training data to bootstrap the secret classifier until enough real findings have been labelled.

All values come from a seeded random generator. None of them is, or ever was, a real credential.
"""

import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession

from stratamart.llm.secret_features import PLACEHOLDER_WORDS, Lexicon
from stratamart.sources.scratch import create_literal_df

LABELLED_FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)

_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
# Common variable names for credentials and non-secret identifiers, and service-specific API key prefixes.
_SECRET_NAMES = (
    "token",
    "api_key",
    "apiKey",
    "secret",
    "client_secret",
    "access_token",
    "auth token",
    "SIGNING_KEY",
)
_PASSWORD_NAMES = ("password", "passwd", "pwd", "db_password", "secret")
_IDENTIFIER_NAMES = (
    "commit",
    "sha256",
    "md5",
    "checksum",
    "etag",
    "request_id",
    "traceId",
    "revision",
    "digest",
)
_KEY_PREFIXES = ("sk-", "sk_live_", "ghp_", "glpat-", "xoxb-", "AIza", "hf_")
_PRODUCTION_PATHS = ("config/production.yml", ".env", "deploy/settings.py")
_TEST_PATHS = ("tests/fixtures/user.json", "docs/examples/start.md", "spec/mocks.js")
_NEUTRAL_PATHS = ("", "src/main.py", "web", "forum/thread", "notes.txt")


def generate_synthetic_findings(
    spark: SparkSession, lexicon: Lexicon, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate a balanced set of synthetic secrets and false positives, labelled with ``is_secret``."""
    generator = _FindingGenerator(lexicon, seed)
    return create_literal_df(
        spark,
        [generator.finding(index % 2 == 0) for index in range(count)],
        LABELLED_FINDINGS_SCHEMA,
    )


class _FindingGenerator(random.Random):
    """Generates random findings. Each finding type has a method that returns ``(value, before, after)``."""

    def __init__(self, lexicon: Lexicon, seed: int):
        super().__init__(seed)
        self._words = sorted(lexicon.words - PLACEHOLDER_WORDS)

    def finding(self, is_secret: bool) -> tuple[str, str, str, str, bool]:
        if is_secret:
            factory = self.choice(
                [self._named_key] * 3
                + [self._bare_key, self._password, self._private_key]
            )
            path = self.choice(_PRODUCTION_PATHS + _NEUTRAL_PATHS * 2)
        else:
            factory = self.choice(
                [
                    self._identifier,
                    self._long_word,
                    self._long_word,
                    self._stand_in,
                    self._test_key,
                ]
            )
            path = self.choice(
                _TEST_PATHS
                if factory == self._test_key
                else _PRODUCTION_PATHS + _TEST_PATHS + _NEUTRAL_PATHS * 3
            )
        value, before, after = factory()
        parts = (value, f"{self._prose()} {before}", f"{after} {self._prose()}")
        uppercase = self.random() < 0.1
        return *(part.upper() if uppercase else part for part in parts), path, is_secret

    def _named_key(self) -> tuple[str, str, str]:
        if self.random() < 0.15:
            return self._key(), "Authorization: Bearer ", ""
        return self._key(), *self._assignment(_SECRET_NAMES)

    def _bare_key(self) -> tuple[str, str, str]:
        if self.random() < 0.25:
            return (
                "AKIA" + self._text(string.ascii_uppercase + string.digits, 16, 16),
                "",
                "",
            )
        return self.choice(_KEY_PREFIXES) + self._text(_ALPHANUMERIC, 24, 48), "", ""

    def _password(self) -> tuple[str, str, str]:
        if self.random() < 0.3:
            return (
                self._text(_ALPHANUMERIC, 8, 20),
                f"postgres://{self.choice(self._words)}:",
                "@db/main",
            )
        return self._text(_ALPHANUMERIC + "!#%*+-", 8, 20), *self._assignment(
            _PASSWORD_NAMES
        )

    def _private_key(self) -> tuple[str, str, str]:
        lines = "".join(
            f"{self._text(_BASE64, 64, 64)}\n" for _ in range(self.randint(1, 6))
        )
        return f"\n{lines}", "-----BEGIN PRIVATE KEY-----", "-----END PRIVATE KEY-----"

    def _identifier(self) -> tuple[str, str, str]:
        value = self.choice(
            [
                self._text(_HEX, 32, 64),
                str(uuid.UUID(int=self.getrandbits(128))),
                self._text(string.digits, 20, 30),
            ]
        )
        name = self.choice(_IDENTIFIER_NAMES)
        return value, *self.choice(
            [self._assignment((name,)), (f"{name} ", ""), ("", "")]
        )

    def _long_word(self) -> tuple[str, str, str]:
        separator = self.choice(["", "", "", "_", "-", "/"])
        capitalize = self.random() < 0.3
        value, min_length = "", self.randint(20, 30)
        while len(value) < min_length:
            word = self.choice(self._words)[: self.randint(2, 12)]
            value += (word.capitalize() if capitalize else word) + separator
        return (
            value.rstrip(separator)
            + self.choice(["", "", "", str(self.randint(1, 2030))]),
            "",
            "",
        )

    def _stand_in(self) -> tuple[str, str, str]:
        name = self.choice(_SECRET_NAMES + _PASSWORD_NAMES).replace(" ", "_")
        word = self.choice(sorted(PLACEHOLDER_WORDS))
        masked_value = self.choice("x*0") * self.randint(8, 40)
        placeholders = [
            f"{word}_{name}",
            f"<{word}-{name}>",
            f"${{{name.upper()}}}",
            f"settings.{name}",
            f"read_{name}",
        ]
        value = self.choice([*placeholders, masked_value, self.choice(self._words)])
        return value, *self._assignment(_SECRET_NAMES + _PASSWORD_NAMES)

    def _test_key(self) -> tuple[str, str, str]:
        before, after = self._assignment(_SECRET_NAMES)
        return (
            self._key(),
            f"{self.choice(['fake', 'dummy', 'example', 'sample'])}_{before}",
            after,
        )

    def _key(self) -> str:
        return self._text(self.choice([_HEX, _HEX, _ALPHANUMERIC, _BASE64]), 20, 64)

    def _assignment(self, names: tuple[str, ...]) -> tuple[str, str]:
        quote = self.choice(['"', "'", ""])
        return self.choice(names) + self.choice([" = ", "=", ": "]) + quote, quote

    def _text(self, alphabet: str, min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def _prose(self) -> str:
        return " ".join(
            self._text(string.ascii_lowercase, 4, 8) for _ in range(self.randint(0, 4))
        )
