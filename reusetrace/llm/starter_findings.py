"""Labelled findings to bootstrap a secret detection model until a team has triaged its own.

All findings are synthetic: each pairs a randomly generated value of a given format with a context
in which that format is, or is not, a credential. They contain no real secrets.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.llm.secret_words import (
    IDENTIFIER_WORDS,
    ISSUER_PREFIXES,
    PLACEHOLDER_WORDS,
)

# Templates for the text surrounding a value. The tilde is the placeholder for the value.
_CONTEXT_TEMPLATES = {
    "credential": (
        'api_key = "~"|apiKey: \'~\',|"access_token": "~"|export AUTH_TOKEN=~|client_secret=~&x=1|'
        "SECRET_ACCESS_KEY = ~|Authorization: Bearer ~|?token=~|my key is ~ and|use the token ~ to"
    ),
    "password": (
        "password = \"~\"|DB_PASSWORD=~|passwd: ~|pwd='~'|secret: ~|postgres://admin:~@db.invalid/|"
        "<password>~</password>|smtp.pass\t= ~|login admin password ~|'passphrase' => '~',"
    ),
    "phrase": 'password = "~"|passphrase: \'~\'|<passwd>~</passwd>|name="pwd" value="~"',
    "mention": "the password ~ was|a passphrase ~|Password ~ and",
    "digest": (
        'commit ~|sha256: ~|checksum = "~"|md5=~|ETag: "~"|request_id: ~|"uuid": "~",|'
        "public_key = ~|order ~ was|data:image/png;base64,~|integrity sha512 ~"
    ),
    "code": 'name = "~"|import ~|return ~(|print("~")|class ~:|"type": "~",|Note: ~ is|path: ~',
    "prose": "~|see ~ for more|and then ~ was the|it is ~.|of the ~, which|in ~ or",
}

# Value format -> (contexts where it is a secret, contexts where it is not).
_CASES = {
    "issued": ("credential code prose", ""),
    "issued_capitals": ("credential prose", ""),
    "key_block": ("credential prose", ""),
    "hex": ("credential password", "digest code prose"),
    "hex_capitals": ("credential", "digest prose"),
    "base62": ("credential password", "digest prose"),
    "base64": ("credential", "digest prose"),
    "uuid": ("credential", "digest prose"),
    "password": ("password", "code"),
    "any_characters": ("credential password phrase", "code"),
    "word_and_digits": ("credential password phrase", "code"),
    "pin": ("password phrase", "code"),
    "label": ("", "credential phrase code"),
    "words": ("phrase", "code"),
    "reference": ("", "credential password phrase code"),
    "address": ("", "credential code"),
    "short_word": ("", "credential mention code"),
    "constant": ("", "credential password code"),
    "placeholder": ("", "credential password code"),
    "mask": ("", "credential password"),
    "identifier": ("", "credential password code prose"),
    "path": ("", "credential code prose"),
    "word": ("", "credential mention code prose"),
    "number": ("", "digest code prose"),
}

_PATHS = "|web|src/app/client.py|config/settings.yaml|.env|docs/setup.md|tests/fixtures/users.json"
_SAMPLE_PATHS = "^(docs|tests)/"
_VARIABLE_REFERENCES = (
    """${~} $~ {{~}} <~> %(~)s os.environ["~"] getenv('~') settings.~ argv[1""".split()
)
_ADDRESSES = [
    "https://~.invalid/v2/index",
    "~@mail.invalid",
    "~.invalid:8080",
    "~-1.4.2",
]
_SYLLABLES = "ba con de fi lo man ra ster tu ver".split()


def generate_starter_findings(
    spark: SparkSession, count: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate ``value, before, after, path, is_secret`` rows, deterministic in count and seed."""
    cases = [
        f"{value_format} {context} {is_secret}"
        for value_format, context_groups in _CASES.items()
        for is_secret, contexts in zip((True, False), context_groups)
        for context in contexts.split()
    ]
    case = F.split(_random_choice("case", cases), " ")
    samples = spark.range(count).select(F.xxhash64("id", F.lit(seed)).alias("draw"))
    samples = samples.withColumns(
        {
            "shape": case[0],
            "setting": case[1],
            "path": _random_choice("path", _PATHS.split("|")),
        }
    )
    contexts = {
        name: _random_choice("setting", templates.split("|"))
        for name, templates in _CONTEXT_TEMPLATES.items()
    }
    context_parts = F.split(_case_when("setting", contexts), "~")
    # Short passwords in docs or tests are examples, not secrets.
    is_example = (F.col("shape") == "password") & F.col("path").rlike(_SAMPLE_PATHS)
    return samples.select(
        _case_when("shape", _build_value_generators()).alias("value"),
        context_parts[0].alias("before"),
        context_parts[1].alias("after"),
        "path",
        (case[2].cast("boolean") & ~is_example).alias("is_secret"),
    )


def _build_value_generators() -> dict[str, Column]:
    base62 = string.ascii_letters + string.digits
    hexadecimal = string.digits + "abcdef"
    words = [_random_choice(f"word {i}", IDENTIFIER_WORDS) for i in range(4)]
    sep = _random_choice("joint", ["_", "-", ".", ""])
    placeholders = [_random_choice(f"filler {i}", PLACEHOLDER_WORDS) for i in range(2)]
    syllables = [_random_choice(f"syllable {i}", _SYLLABLES) for i in range(4)]
    name = F.initcap(F.concat(*syllables[:3]))
    stem = F.left(
        F.when(_random_int("lower", 2) == 0, F.lower(name)).otherwise(name), F.lit(7)
    )
    short_word = F.left(F.concat(*syllables[::-1]), 2 + _random_int("letters", 6))
    variable = F.upper(F.concat_ws("_", *words[:2]))

    def maybe_uppercase(text: Column) -> Column:
        return F.when(_random_int("capitals", 3) == 0, F.upper(text)).otherwise(text)

    def make_pem_boundary(marker: str) -> Column:
        return F.lit(f"-----{marker} PRIVATE KEY-----")

    uuid_parts = [
        _random_string(f"uuid {i}", hexadecimal, n, n)
        for i, n in enumerate((8, 4, 4, 4, 12))
    ]
    camel_case = F.concat(words[0], *map(F.initcap, words[1:3]), name)
    delimited = F.concat(
        words[0], sep, words[1], sep, words[2], _random_string("n", string.digits, 0, 2)
    )
    return {
        "issued": F.concat(
            _random_choice("prefix", ISSUER_PREFIXES),
            _random_string("body", base62, 20, 70),
        ),
        "issued_capitals": F.concat(
            F.lit("AKIA"), F.upper(_random_string("body", base62, 16, 16))
        ),
        "key_block": F.concat_ws(
            "\n",
            make_pem_boundary("BEGIN"),
            _random_string("body", f"{base62}+/", 64, 400),
            make_pem_boundary("END"),
        ),
        "hex": _random_string("body", hexadecimal, 20, 64),
        "hex_capitals": _random_string("body", hexadecimal.upper(), 20, 64),
        "base62": _random_string("body", base62, 16, 48),
        "base64": F.concat(
            _random_string("body", f"{base62}+/", 22, 120),
            _random_choice("pad", ["", "=", "=="]),
        ),
        "uuid": F.concat_ws("-", *uuid_parts),
        "password": F.when(
            _random_int("style", 2) == 0,
            _random_string("body", f"{base62}!#$%*", 6, 16),
        ).otherwise(F.concat(stem, _random_string("n", "0123456789!", 1, 5))),
        "any_characters": F.concat(
            _random_string("start", base62, 2, 4),
            _random_string("body", f"{base62}{string.digits}!#$%&*+-?@^_~", 6, 24),
        ),
        "words": F.concat_ws(" ", stem, F.concat(*syllables[2:]), words[0], short_word),
        "label": F.concat(
            F.initcap(placeholders[0]),
            F.lit(" "),
            words[0],
            _random_choice("end", ["", ": "]),
        ),
        "word_and_digits": F.concat(stem, _random_string("n", string.digits, 1, 4)),
        "pin": _random_string("body", string.digits, 4, 12),
        "reference": F.replace(
            _random_choice("form", _VARIABLE_REFERENCES), F.lit("~"), variable
        ),
        "address": F.replace(
            _random_choice("form", _ADDRESSES), F.lit("~"), F.lower(name)
        ),
        "short_word": F.concat(short_word, _random_choice("end", ["", "", "."])),
        "constant": _random_choice(
            "constant", "true false null None 0 1 30 [] {} ... ? *".split()
        ),
        "placeholder": maybe_uppercase(
            F.concat(placeholders[0], sep, words[0], sep, placeholders[1])
        ),
        "mask": F.concat(
            _random_choice("prefix", [""] * len(ISSUER_PREFIXES) + ISSUER_PREFIXES),
            F.repeat(_random_choice("mask", "xX*0"), 8 + _random_int("length", 33)),
        ),
        "identifier": F.when(_random_int("style", 2) == 0, camel_case).otherwise(
            maybe_uppercase(delimited)
        ),
        "path": F.concat_ws("/", _random_choice("root", ["", "org", "."]), *words),
        "word": maybe_uppercase(F.concat(*syllables)),
        "number": _random_string("body", f"{string.digits * 3}-", 8, 24),
    }


def _random_int(salt: str, upper_bound: int, *extra_cols: Column) -> Column:
    return F.pmod(F.xxhash64("draw", F.lit(salt), *extra_cols), upper_bound).cast("int")


def _random_choice(salt: str, options: Sequence[str]) -> Column:
    return F.split(F.lit("\n".join(options)), "\n")[_random_int(salt, len(options))]


def _random_string(
    salt: str, alphabet: str, min_length: int, max_length: int
) -> Column:
    slots = F.array_repeat(
        F.lit(0), min_length + _random_int(salt, max_length - min_length + 1)
    )
    chars = F.transform(
        slots,
        lambda _, i: F.substring(
            F.lit(alphabet), _random_int(salt, len(alphabet), i) + 1, 1
        ),
    )
    return F.array_join(chars, "")


def _case_when(column: str, options: dict[str, Column]) -> Column:
    return F.coalesce(
        *[F.when(F.col(column) == name, value) for name, value in options.items()]
    )
