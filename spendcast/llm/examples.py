"""Building blocks for the synthetic training data used by the starter models."""

import random
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

# Character sets for template placeholders, as in "{digit:3}-{hex:8-12}".
_ALPHABETS = {
    "digit": string.digits,
    "lead": "23456789",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "hex": "0123456789abcdef",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.ascii_lowercase + string.digits,
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "mark": "!#$%&*?",
}
_COMMON_WORDS = "the of and to in is was for with we then see here new please our report team from und der les que".split()
_SYLLABLES = "ba co da el fi gor han is jo ka lem mi nor op pra qui ro sul ta un ver wi xe yo zu sch str nth ck".split()


class FakeDataGenerator(random.Random):
    """A seeded generator of synthetic words and values."""

    def word(self, min_syllables: int = 1, max_syllables: int = 4) -> str:
        """Return a pronounceable word made of random syllables."""
        return "".join(
            self.choices(_SYLLABLES, k=self.randint(min_syllables, max_syllables))
        )

    def prose(self) -> str:
        """Return up to eight filler words that carry no signal about the text that follows."""
        words = (
            self.choice([self.word(), self.choice(_COMMON_WORDS)])
            for _ in range(self.randint(0, 8))
        )
        return " ".join(
            word + self.choice(["", "", "", "", ",", "."]) for word in words
        )

    def fill(self, template: "str | Callable[[Inventor], str]") -> str:
        """Replace each `{alphabet:length}`, `{alphabet:min-max}`, `{number:min-max}` and `{word}` with random data."""

        def generate_value(match: re.Match) -> str:
            name, low, high = match.groups()
            if name == "word":
                return self.word(int(low or 1), int(high or low or 4))
            n = self.randint(int(low), int(high or low))
            return (
                f"{n:0{len(low)}d}"
                if name == "number"
                else "".join(self.choices(_ALPHABETS[name], k=n))
            )

        return (
            template(self)
            if callable(template)
            else re.sub(
                r"\{([a-z]\w+)(?::(\d+)(?:-(\d+))?)?\}", generate_value, template
            )
        )


@dataclass(frozen=True)
class ExampleFamily:
    """Templates for positive examples of `kind`, or for hard negatives.

    A value generated from one of the `shapes` replaces the `~` in one of the context templates in `settings`.
    """

    kind: str | None
    shapes: Sequence[str | Callable[[FakeDataGenerator], str]]
    settings: Sequence[str] = ("~",)

    def continued(
        self, text: str, generator: FakeDataGenerator
    ) -> tuple[str, int, int]:
        """Append a generated value with its context. Return the new text and the value's start and end offsets."""
        prefix, suffix = generator.fill(generator.choice(self.settings)).split("~")
        value = generator.fill(generator.choice(self.shapes))
        start = len(text) + 1 + len(prefix)
        return f"{text} {prefix}{value}{suffix}", start, start + len(value)
