"""Synthetic examples for training the PII model when no annotated data is available.

Names and filler are random syllables, so the model must rely on a span's shape and context words.
"""

import random
import re
import string
from collections.abc import Iterable, Iterator
from itertools import batched

from skystrata.llm.pii_patterns import Span
from skystrata.llm.pii_segments import TITLES
from skystrata.llm.words import STOP_WORDS

# In the templates, # is a digit, ~ a word, ^ a capitalized word, ! a capital letter and $ a hexadecimal group.
_DATE_TEMPLATES = ("##/##/19##", "19##-##-##", "##.##.19##", "## ^ 19##", "^ ##, 19##")
# Maps each entity kind to its context prefixes and value templates.
_ENTITY_TEMPLATES = {
    "mailbox": (
        ("", "", "write to", "email:", "contact"),
        (
            "~@~.~",
            "~.~@~.~",
            "~.##@~#.~.~",
            "^.##@~#.~.~",
            "~ [at] ~ [dot] ~",
            "~.~ (at) ~.~",
            "~ @ ~.~",
            "~[at]~.~",
        ),
    ),
    "dial_number": (
        ("", "", "call", "tel.", "phone:", "fax", "mobile"),
        (
            "+# (###) ###-####",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+## ## #### ####",
            "0# ## ## ## ##",
        ),
    ),
    "account": (
        ("card", "account", "account:", "IBAN", "IBAN:", "card number:"),
        (
            "#" * 16,
            "#### #### #### ####",
            "####-####-####-####",
            "!!## #### #### #### #### ##",
            "!!" + "#" * 20,
        ),
    ),
    "host": (
        ("", "", "from", "address", "IP"),
        ("###.###.##.###", "##.###.###.##", "###.##.#.###", "$:$:$:$:$:$:$:$"),
    ),
    "national_id": (
        ("SSN", "SSN:", "social security number", "passport", "tax id"),
        ("###-##-####", "!########"),
    ),
    "birth_date": (
        (
            "born",
            "born on",
            "DOB",
            "DOB:",
            "date of birth:",
            "geboren am",
            "né le",
            "nacido el",
        ),
        _DATE_TEMPLATES,
    ),
    "person": (
        (
            *TITLES,
            *(f"{title}." for title in TITLES[:5]),
            "my name is",
            "Name:",
            "Dear",
            "signed",
            "Regards,",
        ),
        ("^ ^", "^ ^", "^", "^ !. ^", "^ ^-^"),
    ),
    "street": (
        ("", "lives at", "address:", "ship to"),
        (
            "### ^ Street",
            "## ^ Road",
            "#### ^ Avenue",
            "## ^ ^ Lane",
            "## ^ Street",
            "## rue ^",
            "Calle ^ ##",
        ),
    ),
}
# Hard negatives: values that resemble PII but are not.
_HARD_NEGATIVE_TEMPLATES = (
    *_DATE_TEMPLATES,
    *"# ## ### #### ###### #. ##. #.# #.#. #.#.# #,### ##.## ##:## ##:##:## ####-#### ##-## (####) ##% $$$$$$".split(),
    *(
        "version #.#.#",
        "ISBN ###-#-##-######-#",
        "order ########",
        "page ##",
        "in 19##",
        "!!-###",
        "# ## ### ## #",
    ),
    *(
        "License #.#.",
        "## ^ ~",
        '~ = "$$$$$$$$$$"',
        "@~",
        "the name of",
        "name ~",
        "dear ~",
        "signed ~",
        "(at ~)",
    ),
    *(
        "#,###,###",
        "## ## ## ## ## ## ## ##",
        "###.##",
        "+##",
        "~#",
        "$",
        "^ ^",
        "~: ^",
        "Name ~",
        "$" * 8,
        "$" * 10,
    ),
    *(f"{prefix} {date}" for prefix in ("on", "~:") for date in _DATE_TEMPLATES),
    *(
        f"{'#' * digits} {words}"
        for digits in (1, 2, 3, 4)
        for words in ("^", "^ ^", "^ ^ ^")
    ),
    *("#" * digits for digits in (10, 13, 16, 16, 16, 16, 20)),
)
MODEL_KINDS = tuple(_ENTITY_TEMPLATES)

# Templates and separators for PII-free sentences, headings, menus and lists.
_PLAIN_WORD_TEMPLATES = (
    "~",
    "~",
    "~ ~ ~",
    "^",
    "^",
    "^ ~ ~",
    "^ ^",
    "!!!!",
    "~-~",
    "~'~",
)
_PLAIN_SEPARATORS = (
    " ",
    " ",
    ", ",
    ", ",
    ". ",
    ".\n",
    "\n",
    ": ",
    "; ",
    "! ",
    "? ",
    " | ",
    " - ",
)

_ENTITY_PROBABILITY = 0.45
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield annotated snippets with one or two entities or hard negatives among filler words."""
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = _generate_filler(rng), []
        for _ in range(rng.choice((1, 1, 2))):
            if rng.random() < _ENTITY_PROBABILITY:
                kind = rng.choice(MODEL_KINDS)
                prefix, template = map(rng.choice, _ENTITY_TEMPLATES[kind])
                value = _fill_template(template, rng)
                text = f"{text} {prefix}".rstrip() + f" {value}"
                spans.append(Span(kind, len(text) - len(value), len(text)))
            else:
                text += f" {_fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng)}"
            text += _generate_filler(rng)
        yield text, spans


def interleave_negative_examples(
    examples: Iterable[tuple[str, list[Span]]], seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Insert a snippet of plain words and punctuation after every third example, since most corpus text has no PII."""
    rng = random.Random(seed)
    for batch in batched(examples, 3):
        yield from batch
        templates, separators = (
            rng.choices(options, k=rng.randint(1, 3))
            for options in (_PLAIN_WORD_TEMPLATES, _PLAIN_SEPARATORS)
        )
        words = [
            _fill_template(rng.choice(templates), rng) for _ in range(rng.randint(1, 8))
        ]
        words += rng.choices(STOP_WORDS, k=rng.randint(0, 2))
        words += [
            rng.choice(string.punctuation) * rng.randint(1, 4)
            for _ in range(rng.randint(0, 2))
        ]
        rng.shuffle(words)
        yield "".join(word + rng.choice(separators) for word in words), []


def _generate_filler(rng: random.Random) -> str:
    templates = (
        " ~",
        " ~",
        f" {rng.choice(STOP_WORDS)}",
        f" {rng.choice(STOP_WORDS)}",
        ", ~",
        ". ^",
        " | ~",
    )
    return _fill_template("".join(rng.choices(templates, k=rng.randint(0, 3))), rng)


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))

    generators = {
        "#": lambda: rng.choice(string.digits),
        "~": generate_word,
        "^": lambda: generate_word().capitalize(),
        "!": lambda: rng.choice(string.ascii_uppercase),
        "$": lambda: f"{rng.getrandbits(16):04x}",
    }
    return re.sub(r"[#~^!$]", lambda match: generators[match[0]](), template)
