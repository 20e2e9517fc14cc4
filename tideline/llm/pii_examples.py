"""A small synthetic dataset for training the PII tagger when no annotated data is available.

All names, numbers, addresses and credentials are randomly generated.
"""

from __future__ import annotations

import re
import string
from functools import partial
from itertools import repeat
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tideline.llm.pii import GIVEN_NAMES, passes_check

# Context templates for each PII kind. Placeholders in braces are filled in, and labelled if they name a kind.
_PII_TEMPLATES = {
    "name": (
        "Mr. {name}|Mrs. {name}|Ms. {name}|Dr. {name}|Prof. {name}|Herr {name}|Frau {name}|Madame {name}|"
        "Monsieur {name}|Señor {name}|Señora {name}|my name is {name}|My name is {name}|Name: {name}|Dear {name},|"
        "signed by {name}|written by {name}|please contact {name}|Regards, {name}|Patient: {name}|"
        "ich heiße {name}|je m'appelle {name}|me llamo {name}"
    ),
    "address": "{address}|lives at {address}|Address: {address}|send it to {address}|Adresse: {address}",
    "secret": (
        'password={secret}|password: {secret}|Password: {secret}|password = "{secret}"|my password is {secret}|'
        'token = "{secret}"|token={secret}|token: {secret}|api_key={secret}|api_key = "{secret}"|secret: {secret}|'
        "secret = '{secret}'|secret={secret}|Bearer {secret}|pwd={secret}|Passwort: {secret}"
    ),
    "access_key": "{access_key}|{access_key}|key {access_key}",
    "card_number": "{card_number}|{card_number}|card {card_number}|##.#.###.## {card_number}|{card_number} ###.##.#.##",
    "id_number": "{id_number}|SSN {id_number}|SSN: {id_number}|IBAN {id_number}|account {id_number}",
    "local_phone": "{local_phone}|call {local_phone}|Tel: {local_phone}|Phone: {local_phone}|call me at {local_phone}",
    "birth_date": "born on {birth_date}|DOB: {birth_date}|date of birth: {birth_date}|geboren am {birth_date}",
}
_NON_PII_TEMPLATES = (
    "on {date}|published {date}|Updated: {date}|{date}|version #.#|Version #.#.|v#.##.#|in 19##|in 20##,|page ###|"
    "## {word}|### {Word}|#### {Word} {Word}|Chapter ##|$##.##|##%|#,### {word}|at ##:##|###-###|19##-20##|"
    "ISBN 978-#-###-#####-#|order ########|#### ####|###.##.#.###|##.###.###.##|"
    "+# ### #######|{word}.##@{word}#.example.org|https://example.org/{word}/####|{Word} {Word}|{Word} {Word} {Word}|"
    "the {Word} {Word} {Word}, {word} #.|{WORD} {WORD} {WORD}|{WORD} {WORD}-{WORD} #.#.|(c) 20## {Word} {Word}.|"
    "the password {word}|a token {word}|the secret of {word}|the name of {Word}|{word} = {word}|{word}: {Word}|"
    "{word}={word}|{word}=##|{Word}: {word}|{word}?? {word}!!|{word}*** {word}$$$|{WORD}!! {WORD}!!|{word}_{word}|"
    '"{word}"|the street {word}|{word}{word}{word}{word}|{WORD}{WORD}{WORD}{WORD}|by {Word}|is {Word}'
)
# Contexts that identify a full name as a person even without a title.
_PERSON_TEMPLATES = (
    "{name} said|{name} told|{name} wrote|{name} asked|{name} who|{name} was born|said {name}|met {name}|"
    "spoke to {name}|interview with {name}|my colleague {name}|her husband {name}|his wife {name}"
)
# Negative examples: source code and technical prose contain many quotes, symbols and numbers that are not PII.
_TECHNICAL_TEMPLATES = (
    '{word} = "{Word} {word}"|{word} = "{word}"|{word} = \'{Word}\'|{word}="{term}"|{word} = "{term}"|{word}: {term}|'
    '{word} = {term}|{word}={term}|"{term}"|"{term}",|\'{term}\'|is {term}|is "{term}"|# {sign} #|## {sign} {term}|'
    "{term} {sign} {term}|{term} {term} {term}|# {term} {term}|{sign} {term} {sign} #|password = {word}.{word}()|"
    "token = None|token {sign} {term}|name = {term}|name {term}|name is {word}|key {term}|#### {Word} {Word} {Word}|"
    "# {Word} {word}|#. {Word} {Word}|{WORD} {WORD} {WORD} {WORD},|{WORD}_{WORD} = ##|call {term}|by {term}"
)
# Placeholders: "#" is a digit, "^" an uppercase letter or digit, "~" a hex digit and "¤" any letter or digit.
_VALUE_FORMATS = {
    "name": [
        "{Word} {Word}",
        "{Word} {Word}",
        "{Word}",
        "{Word} {Word}-{Word}",
        "{given} {Word}",
    ],
    "given": GIVEN_NAMES,
    "address": [
        *(f"{'#' * n_digits} {{Word}} {{street}}" for n_digits in (1, 2, 3, 4)),
        "### {Word} {Word} {street}",
        "## rue {Word}",
        "Calle {Word} ##",
        "{Word} Straße ##",
    ],
    "secret": [
        *(
            placeholder * length
            for placeholder in "~¤"
            for length in (8, 12, 16, 18, 24, 32, 40)
        ),
        "{Word}##",
        "{word}#",
    ],
    "access_key": [
        "AKIA" + "^" * 16,
        "AKIA" + "^" * 16,
        "ghp_" + "¤" * 36,
        "sk_live_" + "¤" * 24,
        "xoxb-" + "¤" * 30,
    ],
    "card_number": ["#" * 16, "#" * 16, "#" * 15, "####-####-####-####"],
    "id_number": [
        "###-##-####",
        "###-##-####",
        "DE" + "#" * 20,
        "FR" + "#" * 25,
        "ES" + "#" * 22,
    ],
    "local_phone": ["(###) ###-####", "###-###-####", "###.###.####"],
    "birth_date": ["19##-0#-1#", "0#/1#/19##", "1#.0#.19##"],
    "date": ["20##-0#-1#", "0#/1#/20##", "1#.0#.20##"],
    "sign": "+ - * / = == != < > <= -> | & % ** += ... >>> ::= -- : ( ) [ ]".split(),
    "term": (
        "{word}() {word}({word}) {word}({word}, {word}): {word}.{word} {word}.{word}() {word}_{word} __{word}__ _{word}"
        " {word}[#] {word}[{word}] {Word}{Word} {word}{Word} {Word}.{word} {WORD} {WORD}_{WORD} ({word}) [{word}]"
        " <{word}> *{word}* `{word}` --{word} {word}-{word} {word}/{word} {word}; “{word}” {word}'s x i n # ## #.# -#"
        " #, #) #.#e-# 0x~~ utf-# True False None ---------- ========== ********** +------+------+"
    ).split(),
    "street": [
        "Street",
        "St",
        "Avenue",
        "Ave",
        "Road",
        "Rd",
        "Lane",
        "Drive",
        "Boulevard",
    ],
}
_PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase + "234567",
    "~": "0123456789abcdef",
    "¤": string.ascii_letters + string.digits,
}
_COMMON_WORDS = (
    "the of and to a in is that it for was on are as with at by this from be der die das und ist mit den"
    " le la les de des et en un une que el los las y por con para"
).split()


def starter_table(spark: SparkSession, n_rows: int = 4000, seed: int = 0) -> DataFrame:
    """Return a training DataFrame of ``text`` and ``spans`` that mixes eight kinds of PII with hard negatives."""
    span_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
    )
    random = Random(seed)
    rows = [dict(zip(("text", "spans"), example(random))) for _ in range(n_rows)]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            rows, pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
        )
    )


def example(random: Random) -> tuple[str, list[tuple[str, int, int]]]:
    """Generate a line of filler text and non-PII phrases, usually with one PII value, and return it with its spans."""
    phrases = [
        _fill_template(random.choice(templates.split("|")), random)
        for templates in (_NON_PII_TEMPLATES, _TECHNICAL_TEMPLATES)
    ]
    non_pii_parts = random.sample(
        [_generate_filler(random), *phrases, _generate_filler(random)], 4
    )
    if random.random() < 0.35:
        # Mimic headlines and lists so the model learns that capitalisation alone does not indicate a name.
        non_pii_parts.append(
            _generate_filler(random, most=14, capitalised=random.choice([0.05, 0.6, 1]))
        )
        line = " ".join(filter(None, non_pii_parts))
        return line[0].upper() + line[1:], []
    kind = random.choices(
        list(_PII_TEMPLATES),
        [3 + templates.count("|") for templates in _PII_TEMPLATES.values()],
    )[0]
    prefix, suffix = (
        _fill_template(part, random)
        for part in random.choice(_PII_TEMPLATES[kind].split("|")).split(f"{{{kind}}}")
    )
    before, after = random.sample([non_pii_parts, [_generate_filler(random)]], 2)
    value_template = f"{{{kind}}}"
    if kind == "name" and random.random() < 0.3:
        (prefix, suffix), value_template = (
            random.choice(_PERSON_TEMPLATES.split("|")).split("{name}"),
            "{Word} {Word}",
        )
    elif kind == "name" and random.random() < 0.4:
        prefix, value_template = "", "{given} {Word}"
    left_context = " ".join([*filter(None, before), prefix])
    value = next(
        filter(
            partial(passes_check, kind),
            map(_fill_template, repeat(value_template), repeat(random)),
        )
    )
    right_context = " ".join(
        [suffix or random.choice(["", "", ",", "."]), *filter(None, after)]
    )
    return left_context + value + right_context, [
        (kind, len(left_context), len(left_context) + len(value))
    ]


def generate_pseudoword(random: Random) -> str:
    """Generate a random pronounceable pseudoword."""
    vowels = "aeiou" * 4 + "éüó"
    word = "".join(
        random.choice("bdfghklmnprstvz") + random.choice(vowels)
        for _ in range(random.randint(2, 5))
    )
    return word[random.randint(0, 1) : len(word) - random.randint(0, 1)]


def _fill_template(form: str, random: Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        if match[0] in _PLACEHOLDER_ALPHABETS:
            return random.choice(_PLACEHOLDER_ALPHABETS[match[0]])
        if match[1] in _VALUE_FORMATS:
            return _fill_template(random.choice(_VALUE_FORMATS[match[1]]), random)
        return {"word": str.lower, "Word": str.capitalize, "WORD": str.upper}[match[1]](
            generate_pseudoword(random)
        )

    return re.sub(r"\{(\w+)\}|[#^~¤]", expand_placeholder, form)


def _generate_filler(random: Random, most: int = 5, capitalised: float = 0.05) -> str:
    words: list[str] = []
    for _ in range(random.randint(0, most)):
        word = (
            random.choice(_COMMON_WORDS)
            if random.random() < 0.35
            else generate_pseudoword(random)
        )
        if words and (words[-1].endswith(".") or random.random() < capitalised):
            word = word.capitalize()
        words.append(word + random.choice(["", "", "", "", "", ",", "."]))
    return " ".join(words)
