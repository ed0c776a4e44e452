"""Synthetic labelled findings, for teams that have no labelled data of their own yet.

All values are randomly generated by the rules below; none is a real credential.
"""

import json
import random
import string
import uuid

from pyspark.sql import DataFrame, SparkSession

from voxelmill.llm.secret_features import (
    DICTIONARY,
    EXAMPLE_WORDS,
    HARMLESS_PATH_WORDS,
    IDENTIFIER_WORDS,
    ISSUER_PREFIXES,
    SECRET_WORDS,
    CONFIG_PATH_WORDS,
)
from voxelmill.sinks.files import Folder, new_shared_folder_path

_LETTERS_AND_DIGITS = string.ascii_letters + string.digits
_ASSIGNMENTS = (
    (' = "', '"'),
    ("='", "'"),
    ('": "', '",'),
    (": ", "\n"),
    ("=", "\n"),
    (" ", " "),
    (" is ", ". "),
)
_PLACEHOLDERS = (
    "your_{}_here",
    "insert-your-{}",
    "<replace_with_{}>",
    "${{SERVICE_{}}}",
    "change_this_{}",
)
_NEUTRAL_DIRS = ["app", "src", "lib", "", "", "", "", ""]


def generate_synthetic_findings(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` synthetic rows of ``path``, ``before``, ``value``, ``after`` and ``is_secret``."""
    generator = _FindingGenerator(seed)
    folder = Folder(spark, new_shared_folder_path(spark))
    folder.create(
        "findings.json",
        "\n".join(json.dumps(generator.finding()) for _ in range(count)),
    )
    return spark.read.json(
        folder.uri,
        "path string, before string, value string, after string, is_secret boolean",
    )


class _FindingGenerator(random.Random):
    def finding(self) -> dict:
        """Generate a finding from a random scenario: a value generator, its keywords and an ``is_secret`` label."""
        generate_value, keywords, is_secret = self.choice(
            [
                (self.random_key, SECRET_WORDS, True),
                (self.hex_string, SECRET_WORDS, True),
                (self.password, SECRET_WORDS, True),
                (
                    self.issued_key,
                    self.choice([SECRET_WORDS, IDENTIFIER_WORDS, None]),
                    True,
                ),
                (
                    self.choice([self.hex_string, self.random_key]),
                    IDENTIFIER_WORDS,
                    False,
                ),
                (
                    self.choice([self.hex_string, self.random_key, self.password]),
                    None,
                    False,
                ),
                (
                    self.choice(
                        [self.placeholder, self.program_name, self.plain_words]
                    ),
                    SECRET_WORDS,
                    False,
                ),
                (
                    self.choice([self.program_name, self.number, self.long_word]),
                    None,
                    False,
                ),
            ]
        )
        before, after = self.setting(self.choice(keywords) if keywords else self.word())
        folders = [*CONFIG_PATH_WORDS, *_NEUTRAL_DIRS, self.choice(HARMLESS_PATH_WORDS)]
        if not is_secret:
            folders += HARMLESS_PATH_WORDS
            if self.random() < 0.05:
                before = f"{self.prose()} mailto:"
                after = f"@{self.word()} {self.prose()}"
        elif generate_value == self.password and self.random() < 0.25:
            before = f"{self.prose()} {self.word()}://{self.word()}:"
            after = f"@{self.word()}/{self.prose()}"
        elif generate_value != self.issued_key and self.random() < 0.15:
            before, after = self.as_illustration(before, after)
            folders = HARMLESS_PATH_WORDS + _NEUTRAL_DIRS
            is_secret = False
        path = f"{self.choice(folders)}/{self.word()}"
        return {
            "path": path,
            "before": before,
            "value": generate_value(),
            "after": after,
            "is_secret": is_secret,
        }

    def setting(self, keyword: str) -> tuple[str, str]:
        identifier = self.choice(
            [
                keyword,
                keyword,
                keyword.upper(),
                f"{self.word()}_{keyword}",
                self.word() + keyword.capitalize(),
            ]
        )
        opening, closing = self.choice(_ASSIGNMENTS)
        return f"{self.prose()} {identifier}{opening}", f"{closing} {self.prose()}"

    def as_illustration(self, before: str, after: str) -> tuple[str, str]:
        example_word, (*leading_words, assignment) = self.choice(
            EXAMPLE_WORDS
        ), before.split(" ", 3)
        if self.random() < 0.5:
            return " ".join([*leading_words, example_word, assignment]), after
        return before, f"{after[0]} # {example_word} {self.prose()}"

    def letters(self, alphabet: str, least: int, most: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(least, most)))

    def word(self) -> str:
        return "".join(
            self.choice("bcdfghlmnprst") + self.choice("aeiou")
            for _ in range(self.randint(1, 4))
        )

    def prose(self) -> str:
        return " ".join(self.word() for _ in range(3))

    def random_key(self) -> str:
        return self.letters(
            _LETTERS_AND_DIGITS + self.choice(["", "+/", "-_"]), 16, 88
        ) + self.choice(["", "", "=="])

    def hex_string(self) -> str:
        digits = self.randbytes(self.choice([12, 16, 20, 32])).hex()
        return self.choice(
            [digits, digits, digits.upper(), str(uuid.UUID(bytes=self.randbytes(16)))]
        )

    def password(self) -> str:
        memorable = (
            self.word().capitalize()
            + self.word()
            + self.letters(string.digits, 2, 4)
            + self.choice("!#%*")
        )
        generated = self.letters(
            _LETTERS_AND_DIGITS + "!#$%*&", 6, self.choice([10, 24, 24, 400])
        )
        return self.choice(
            [
                memorable,
                generated,
                generated,
                self.letters(string.ascii_lowercase, 12, 32),
            ]
        )

    def issued_key(self) -> str:
        prefix = self.choice(ISSUER_PREFIXES)
        type_selector = self.random()
        if type_selector < 0.1:
            pem_body = "\n".join(
                self.letters(_LETTERS_AND_DIGITS + "+/", 64, 64)
                for _ in range(self.randint(1, 12))
            )
            pem_label = self.choice(
                ["PRIVATE KEY", "RSA PRIVATE KEY", "PGP PRIVATE KEY BLOCK"]
            )
            return f"-----BEGIN {pem_label}-----\n{pem_body}\n-----END {pem_label}-----".replace(
                "\n", self.choice(["\n", "\\n"])
            )
        if type_selector < 0.2:
            return "eyJ" + ".".join(
                self.letters(_LETTERS_AND_DIGITS + "-_", 20, 90) for _ in range(3)
            )
        if prefix.isupper():
            return prefix + self.letters(string.ascii_uppercase + "234567", 16, 16)
        return prefix + self.letters(_LETTERS_AND_DIGITS, 20, 48)

    def placeholder(self) -> str:
        templated = self.choice(_PLACEHOLDERS).format(self.choice(SECRET_WORDS))
        masked = self.choice(["", self.choice(ISSUER_PREFIXES)]) + self.choice(
            "xX0*"
        ) * self.randint(8, 40)
        return self.choice([templated, templated.upper(), masked])

    def program_name(self) -> str:
        words = self.choices(DICTIONARY, k=self.randint(1, 5))
        styles = [
            "".join(map(str.capitalize, words)),
            "_".join(words).upper(),
            self.choice("_./-").join(words),
        ]
        return self.choice(styles) + self.letters(string.digits, 0, 2)

    def plain_words(self) -> str:
        text = self.choice(
            [
                self.word(),
                self.prose(),
                self.choice(DICTIONARY),
                self.letters(string.digits, 1, 4),
            ]
        )
        return self.choice([text, text, text.capitalize(), f"{text}."])

    def number(self) -> str:
        return self.letters(string.digits + self.choice(["", "", "-", "."]), 8, 24)

    def long_word(self) -> str:
        word = self.letters("aaeeeiioou" + string.ascii_lowercase, 8, 30)
        return self.choice([word, word.upper(), word.capitalize()])
