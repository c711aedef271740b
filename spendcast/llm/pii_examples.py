"""Synthetic annotated texts for training the starter PII model. All names and numbers are randomly generated."""

from pyspark.sql import DataFrame, SparkSession

from spendcast.llm.examples import ExampleFamily, FakeDataGenerator
from spendcast.session import create_literal_df

ANNOTATED_COLUMNS = (
    "text string, marked array<struct<start: int, end: int, kind: string>>"
)


def _generate_card(inventor: FakeDataGenerator, error: int = 0) -> str:
    templates = (
        "4{digit:14}",
        "5{digit:14}",
        "37{digit:12}",
        "6011{digit:11}",
        "4{digit:11}",
    )
    payload = inventor.fill(inventor.choice(templates))
    weighted_digits = (
        int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(payload))
    )
    digits = payload + str(
        (error - sum(value // 10 + value % 10 for value in weighted_digits)) % 10
    )
    group_offsets = {15: (0, 4, 10, 15), 16: (0, 4, 8, 12, 16)}.get(
        len(digits), (0, len(digits))
    )
    return inventor.choice(["", "", " ", "-", "."]).join(
        digits[start:end] for start, end in zip(group_offsets, group_offsets[1:])
    )


def _generate_invalid_card(inventor: FakeDataGenerator) -> str:
    return _generate_card(inventor, inventor.randint(1, 9))


def _generate_iban(inventor: FakeDataGenerator, error: int = 0) -> str:
    country, template = inventor.choice(
        [
            ("DE", "{digit:18}"),
            ("FR", "{digit:23}"),
            ("ES", "{digit:20}"),
            ("GB", "{upper:4}{digit:14}"),
        ]
    )
    account = inventor.fill(template)
    check_digits = (
        98
        - (int("".join(str(int(char, 36)) for char in f"{account}{country}00")) + error)
        % 97
    )
    iban = f"{country}{check_digits:02d}{account}"
    return inventor.choice(["", " "]).join(
        iban[start : start + 4] for start in range(0, len(iban), 4)
    )


def _generate_invalid_iban(inventor: FakeDataGenerator) -> str:
    return _generate_iban(inventor, inventor.randint(1, 96))


_DATE_FORMATS = (
    "{number:1940-2030}-{number:01-12}-{number:01-28}",
    "{number:01-28}.{number:01-12}.{number:1940-2030}",
    "{number:1-12}/{number:1-28}/{number:1940-2030}",
)
_BASIC_PHONE_FORMATS = (
    "({lead:1}{digit:2}) {lead:1}{digit:2}-{digit:4}",
    "{lead:1}{digit:2}-{lead:1}{digit:2}-{digit:4}",
    "{lead:1}{digit:2}.{lead:1}{digit:2}.{digit:4}",
)
_PHONE_FORMATS = (
    *_BASIC_PHONE_FORMATS,
    "+1 ({lead:1}{digit:2}) {lead:1}{digit:2}-{digit:4}",
    "1-{lead:1}{digit:2}-{lead:1}{digit:2}-{digit:4}",
    "+{number:30-99} {digit:2-3} {digit:3-4} {digit:4}",
    "+33 {lead:1} {digit:2} {digit:2} {digit:2} {digit:2}",
)
_AMBIGUOUS_PHONE_FORMATS = (
    "{lead:1}{digit:9}",
    "{lead:1}{digit:2}-{digit:4}",
    "{lead:1}{digit:2} {digit:3} {digit:3-4}",
    "0{digit:2-4} {digit:6-8}",
    "0{lead:1} {digit:2} {digit:2} {digit:2} {digit:2}",
)
_SSN_FORMAT = "{number:001-665}-{number:01-99}-{number:0001-9999}"
_PHONE_CONTEXTS = (
    "call ~",
    "Tel. ~",
    "phone: ~",
    "Telefon ~",
    "mobile ~",
    "fax ~",
    "teléfono ~",
    "call me at ~.",
    "tél ~",
)
_REFERENCE_CONTEXTS = (
    "order ~",
    "invoice no. ~",
    "ref ~",
    "serial ~",
    "part number ~",
    "tracking ~",
    "SKU ~",
    "ticket #~",
)

_EXAMPLE_FAMILIES = (
    ExampleFamily("phone", _PHONE_FORMATS, ("~", "~,", "~.")),
    ExampleFamily(
        "phone", (*_PHONE_FORMATS, *_AMBIGUOUS_PHONE_FORMATS), _PHONE_CONTEXTS
    ),
    ExampleFamily("card", (_generate_card,), ("~", "~", "~.", "card ~", "Visa ~ exp")),
    ExampleFamily("iban", (_generate_iban,), ("~", "~.", "IBAN ~", "account: ~")),
    ExampleFamily("ssn", (_SSN_FORMAT,), ("~", "~.", "SSN ~")),
    ExampleFamily(
        "ssn",
        (_SSN_FORMAT, _SSN_FORMAT.replace("}-", "}"), _SSN_FORMAT.replace("}-", "} ")),
        ("SSN: ~", "social security number ~"),
    ),
    ExampleFamily(
        "birthdate",
        _DATE_FORMATS,
        (
            "born ~",
            "born on ~,",
            "DOB: ~",
            "date of birth ~",
            "geboren am ~",
            "née le ~",
        ),
    ),
    ExampleFamily(
        "ip",
        ("2{hex:3}" + ":{hex:1-4}" * 7, "2{hex:3}:{hex:3-4}:{hex:2-4}::{hex:1-4}"),
        ("~", "IP ~"),
    ),
    ExampleFamily(
        "email",
        (
            "{word}.{word} [at] {word} [dot] com",
            "{word}(at){word}.org",
            "{word}{digit:2} at {word} dot net",
            "{word} AT {word} DOT edu",
            "{word}é{word}@{word}.fr",
            "{word}@m{word}ü{word}.de",
            "{word} @ {word}.com",
        ),
        ("~", "~,", "mail ~", "contact: ~"),
    ),
    ExampleFamily(
        None,
        (
            "look at {word} dot product",
            "{word} at {word} dot {word:2-3}",
            "{word} @ {digit:1-2}.{digit:2}",
        ),
    ),
    ExampleFamily(
        None,
        (
            "{word} at {word}.com",
            "{word} at www.{word}.org",
            "{word} at {word}.{word:2-3}",
        ),
    ),
    ExampleFamily(
        None,
        (
            _generate_invalid_card,
            _generate_invalid_iban,
            "1{digit:12}",
            "978{digit:10}",
        ),
        ("~", "~.", *_REFERENCE_CONTEXTS),
    ),
    ExampleFamily(
        None,
        (*_BASIC_PHONE_FORMATS[1:], *_AMBIGUOUS_PHONE_FORMATS, _SSN_FORMAT),
        _REFERENCE_CONTEXTS,
    ),
    ExampleFamily(
        None,
        (
            *_AMBIGUOUS_PHONE_FORMATS[:3],
            "{digit:9}",
            "1{digit:9}",
            "000-{digit:2}-{digit:4}",
        ),
        ("~", "~.", "~ km", "$~"),
    ),
    ExampleFamily(
        None,
        _DATE_FORMATS,
        ("~", "on ~", "published ~", "since ~,", "~ {number:00-23}:{number:00-59}"),
    ),
    ExampleFamily(
        None,
        (
            "978-{digit:1}-{digit:3}-{digit:5}-{digit:1}",
            "{number:1500-2030}-{number:1500-2030}",
            "{number:1900-2030} {number:1900-2030} {number:1900-2030}",
            "{digit:5}-{digit:4}",
            "{number:1-99} {digit:3} {digit:3}",
            "{number:1-99}.{digit:3}.{digit:3}",
            "{number:1-179}.{digit:5-8}",
            "{digit:1-2}.{digit:1}.{digit:4}.{digit:2-3}",
            "{digit:1-3} {digit:1-3} {digit:1-3} {digit:1-3} {digit:1-3}",
            "({number:1900-2030}) {digit:2-3}-{digit:3}",
        ),
        ("~", "~", "~.", "version ~", "ISBN ~", "~ EUR"),
    ),
    ExampleFamily(
        None,
        (
            ":".join(["{hex:2}"] * 6),
            "{digit:2}:{digit:2}:{digit:2}:{digit:2-3}",
            ":".join(["{hex:2}"] * 8),
        ),
    ),
)


def generate_pii_examples(spark: SparkSession, num_examples: int = 5000) -> DataFrame:
    """Generate synthetic texts with their PII spans in `marked`. Some texts contain two adjacent values."""
    inventor, rows = FakeDataGenerator(0), []
    for _ in range(num_examples):
        text, pii_spans = inventor.prose(), []
        for family in inventor.choices(_EXAMPLE_FAMILIES, k=inventor.choice([1, 1, 2])):
            text, start, end = family.continued(text, inventor)
            if family.kind:
                pii_spans.append({"start": start, "end": end, "kind": family.kind})
        rows.append((f"{text} {inventor.prose()}", pii_spans))
    return create_literal_df(spark, rows, ANNOTATED_COLUMNS)
