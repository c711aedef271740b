"""Synthetic labeled texts for the starter secret model. All keys and passwords are random, not real credentials."""

from pyspark.sql import DataFrame, SparkSession

from spendcast.llm.examples import ExampleFamily, FakeDataGenerator
from spendcast.session import create_literal_df

# Words that are common in identifiers, paths and placeholders, in alphabetical order.
DICTIONARY = tuple("""
    abstract access account add admin api app application args async auth base buffer build cache change check class
    client code com common component config connection content context controller count create current data database
    default delete demo dev docs document dummy element enter env environ error event example factory fake false field
    file filter find for format from function get group handler header here host http image index info input insert
    item java json key lib list load local log main manager message method model module name new none null number
    object option output page param parse pass password path placeholder prod project property provider public query
    read redacted replace request required resource response result sample secret self server service session set
    setting src state static store string system test text the this time todo token true type undefined update url user
    util value version view web with write www your
    """.split())


def _generate_identifier(inventor: FakeDataGenerator) -> str:
    words = inventor.choices(DICTIONARY, k=inventor.randint(2, 7))
    camel_case = "".join(word.capitalize() for word in words) + inventor.choice(
        ["", "", "2", "V1", "64"]
    )
    return inventor.choice(
        [
            camel_case,
            "_".join(words),
            "_".join(words).upper(),
            "-".join(words),
            "/".join(words),
        ]
    )


def _generate_long_word(inventor: FakeDataGenerator) -> str:
    word = inventor.word(8, 16)
    return inventor.choice([word, word, word.capitalize(), word.upper()])


def _generate_uppercase_hex(inventor: FakeDataGenerator) -> str:
    return inventor.fill("{hex:16-48}").upper()


def _generate_private_key(inventor: FakeDataGenerator) -> str:
    pem_label = f"{inventor.choice(['', 'RSA ', 'EC ', 'OPENSSH '])}PRIVATE KEY"
    body = inventor.fill("{base64:64}\n" * inventor.randint(0, 3) + "{base64:16-64}")
    return f"-----BEGIN {pem_label}-----\n{body}\n-----END {pem_label}-----"


_RANDOM_KEY_FORMATS = (
    "{hex:12-24}",
    "{hex:32}",
    "{hex:40}",
    "{hex:64}",
    _generate_uppercase_hex,
    "{base62:16-48}",
    "{base64:40}",
)
_PASSWORD_FORMATS = (
    "{word:2-3}{digit:2-4}{mark:1}",
    "{upper:1}{word:2-3}{mark:1}{digit:2-4}",
    "{base62:8-16}",
    "{base36:10-24}",
)
_PROVIDER_KEY_FORMATS = (
    "AKIA{base32:16}",
    "AKIA{upper:16}",
    "ghp_{base62:36}",
    "xoxb-{digit:12}-{digit:12}-{base62:24}",
    "sk_live_{base62:24}",
    "AIza{base62:35}",
    "eyJ{base62:17-33}.eyJ{base62:30-90}.{base62:43}",
)
_ASSIGNMENT_CONTEXTS = (
    "password=~",
    "PASSWORD=~",
    "passwd: ~",
    'token = "~"',
    "secret: '~'",
    '"api_key": "~",',
    "export DB_PASSWORD=~",
    "accessToken := `~`",
    "client_secret=~",
    "postgres://{word}:~@{word}.example/db",
)
_MENTION_CONTEXTS = (
    "Authorization: Bearer ~",
    "the token is ~",
    'token "~"',
    "my password is ~",
    "use the API key ~ for",
)
_DIGEST_CONTEXTS = (
    "commit ~",
    "sha256:~",
    "md5 ~",
    'checksum = "~"',
    '"id": "~"',
    "ETag: ~",
    "revision ~",
    "hash ~",
    "base64,~",
)
_PLACEHOLDERS = (
    "changeme",
    "<your-token-here>",
    "${API_KEY}",
    "x" * 24,
    "********",
    "None",
    "null",
    "os.environ[",
)
_SAMPLE_KEY_FORMATS = (
    "AKIA{base32:9}EXAMPLE",
    "AKIA" + "X" * 16,
    "ghp_" + "x" * 36,
    "sk_live_" + "0" * 24,
)

_EXAMPLE_FAMILIES = (
    ExampleFamily("secret", _PROVIDER_KEY_FORMATS, ("~", "~", "~,", '"~"', "key ~")),
    ExampleFamily("secret", _PROVIDER_KEY_FORMATS, _ASSIGNMENT_CONTEXTS),
    ExampleFamily("secret", _RANDOM_KEY_FORMATS, _ASSIGNMENT_CONTEXTS),
    ExampleFamily("secret", _RANDOM_KEY_FORMATS, _MENTION_CONTEXTS),
    ExampleFamily(
        "secret", (*_PASSWORD_FORMATS, "{hex:12-24}{mark:1-3}"), _ASSIGNMENT_CONTEXTS
    ),
    ExampleFamily("secret", (_generate_private_key, "{base62:32-48}")),
    ExampleFamily(
        None,
        (_generate_identifier,),
        ("~", "~(", "import ~", "https://{word}.example/~", *_ASSIGNMENT_CONTEXTS),
    ),
    ExampleFamily(
        None,
        (_generate_long_word,),
        ("~", "~", "~,", "~.", '"~"', "token {word} ~", "password {word} {word} ~"),
    ),
    ExampleFamily(
        None,
        (*_RANDOM_KEY_FORMATS, "{base64:86}==", "{base64:120-400}"),
        _DIGEST_CONTEXTS,
    ),
    ExampleFamily(
        None,
        (
            "{hex:32}",
            "{hex:40}",
            "{hex:64}",
            "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}",
            "{digit:20-40}",
        ),
    ),
    ExampleFamily(None, (*_PLACEHOLDERS, "{word:2-4}"), _ASSIGNMENT_CONTEXTS),
    ExampleFamily(None, _SAMPLE_KEY_FORMATS, ("~", *_ASSIGNMENT_CONTEXTS)),
)

_GENERIC_PATHS = (None, None, "", "{word}", "src/{word}.py", "web/{word}.html")
_POSITIVE_EXAMPLE_PATHS = (*_GENERIC_PATHS, ".env", "config/{word}.yml")
_NEGATIVE_EXAMPLE_PATHS = (
    *_GENERIC_PATHS,
    "docs/{word}.md",
    "tests/{word}.py",
    "config/{word}.yml",
)
_GENERATED_VALUE_FAMILY = ExampleFamily(None, ("{base62:32-48}", "{base64:43}="))


def generate_secret_examples(
    spark: SparkSession, num_examples: int = 5000
) -> DataFrame:
    """Generate rows with `text`, `path` and one secret's start and end offsets, which are null for negative examples."""
    inventor, rows = FakeDataGenerator(0), []
    for _ in range(num_examples):
        family = inventor.choice((*_EXAMPLE_FAMILIES, _GENERATED_VALUE_FAMILY))
        path_templates = (
            _POSITIVE_EXAMPLE_PATHS if family.kind else _NEGATIVE_EXAMPLE_PATHS
        )
        path_template = inventor.choice(
            ("yarn.lock", "go.sum", "dist/{word}.min.js")
            if family is _GENERATED_VALUE_FAMILY
            else path_templates
        )
        text, *offsets = family.continued(inventor.prose(), inventor)
        secret_offsets = offsets if family.kind else (None, None)
        rows.append(
            (
                f"{text} {inventor.prose()}",
                path_template and inventor.fill(path_template),
                *secret_offsets,
            )
        )
    return create_literal_df(
        spark, rows, "text string, path string, secret_start int, secret_end int"
    )
