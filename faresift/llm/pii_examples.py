"""Synthetic training examples for the PII tagger, for corpora without labels.

Synthetic entities are injected into corpus excerpts, once with a context cue and otherwise without
one, so that only a skip edge can identify the other mentions. Non-PII hard negatives are injected
the same way, so the model cannot rely on capitalisation or digits alone.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator, Sequence

Span = tuple[str, int, int]

# Context templates for each entity kind, followed by the templates for hard negatives.
PII_TEMPLATES = {
    "name": (
        *(
            "Mr {}",
            "Mr. {}",
            "Mrs {}",
            "Mrs. {}",
            "Ms {}",
            "Ms. {}",
            "Miss {}",
            "Dr {}",
            "Dr. {}",
        ),
        *(
            "Prof. {}",
            "Dear {},",
            "my name is {}",
            "Name: {}",
            "Contact {}",
            "Signed, {}",
        ),
        *(
            "Herr {}",
            "Frau {}",
            "Madame {}",
            "Monsieur {}",
            "Mme {}",
            "Señor {}",
            "Señora {}",
        ),
    ),
    "secret": (
        *('token = "{}"', "token: {}", "password: {}", "api_key={}", 'secret = "{}"'),
        *("Bearer {}", "password={}"),
    ),
    "phone": (
        "call {}",
        "Tel. {}",
        "tel: {}",
        "phone: {}",
        "phone {}",
        "fax {}",
        "mobile {}",
    ),
    "account": (
        "account {}",
        "Account: {}",
        "IBAN {}",
        "passport {}",
        "Konto {}",
        "cuenta {}",
    ),
}
NON_PII_TEMPLATES = {
    "name": ("{}", "{}", "in {}", "the {}", "{},", "{}."),
    "secret": ("{}", "commit {}", "checksum: {}", 'id = "{}"', "model {}"),
    "phone": ("{}", "pages {}", "version {}", "ISBN {}"),
    "account": ("{}", "order {}", "item {}", "total: {}"),
}
# Each # in these formats is replaced with a random digit.
PHONE_FORMATS = (
    "###-###-####",
    "(###) ###-####",
    "0## #######",
    "0# ## ## ## ##",
    "###-####",
)
NUMBER_FORMATS = (
    "#",
    "##",
    "###",
    "19##",
    "20##",
    "#.#",
    "20##-0#-1#",
    "##.##.###.##",
    "#,###",
    "##:##",
)


def generate_examples(
    excerpts: Sequence[str], count: int, seed: int
) -> Iterator[tuple[str, list[Span]]]:
    """Yield `count` texts with their (kind, start, end) spans, using code point offsets."""
    rng = random.Random(seed)
    for i in range(count):
        # Drop words with digits or "@": they may be real PII and must not be labelled as non-PII.
        words = (excerpts[i % len(excerpts)] if excerpts else "").split(" ")
        words = [word for word in words if word and not re.search("[0-9@]", word)]
        words += [_generate_word(rng) for _ in range(30 - len(words))]
        if rng.random() < 0.1:
            words = list(map(rng.choice((str.upper, str.capitalize)), words))
            words += rng.choices(words, k=len(words))
        mentions = [
            mention for _ in range(2) for mention in _generate_mentions(rng, len(words))
        ]
        if rng.random() < 0.3:
            mentions.append(
                (rng.randrange(len(words)), "{}", _generate_heading(rng), None)
            )
        text, spans, cursor = "", [], 0
        for position, template, value, kind in sorted(
            mentions, key=lambda mention: mention[0]
        ):
            prefix, suffix = template.split("{}")
            text += " ".join([*words[cursor:position], prefix])
            if kind:
                spans.append((kind, len(text), len(text) + len(value)))
            text, cursor = f"{text}{value}{suffix} ", position
        yield text + " ".join(words[cursor:]), spans


def _generate_mentions(
    rng: random.Random, n_words: int
) -> Iterator[tuple[int, str, str, str | None]]:
    """Yield (position, template, value, kind) for each mention of one entity or hard negative."""
    kind = rng.choices(list(PII_TEMPLATES), weights=(6, 2, 1, 2))[0]
    is_pii = rng.random() < 0.5
    value = _generate_value(rng, kind, is_pii)
    n_mentions = int(2 ** rng.expovariate(0.7 if kind == "name" else 1.5))
    positions = sorted(rng.sample(range(n_words + 1), min(n_mentions, n_words // 3)))
    cue_position = rng.choice(positions) if rng.random() < 0.3 else positions[0]
    for position in positions:
        if position == cue_position:
            template = rng.choice(
                (PII_TEMPLATES if is_pii else NON_PII_TEMPLATES)[kind]
            )
            surface_form = value
        else:
            last_word = value.split()[-1]
            template = rng.choice(("{}", "{}", "{},", "{}."))
            surface_form = (
                rng.choice((value, last_word, last_word, last_word.upper()))
                if kind == "name"
                else value
            )
        yield position, template, surface_form, kind if is_pii else None


def _generate_value(rng: random.Random, kind: str, is_pii: bool) -> str:
    if kind == "name":
        return " ".join(
            _generate_word(rng).capitalize() for _ in range(rng.randint(1, 2))
        )
    if kind == "secret":
        alphabet = rng.choice(
            (string.hexdigits[:16], string.ascii_letters + string.digits)
        )
        return "".join(rng.choices(alphabet, k=rng.choice((6, 10, 18, 30, 38)))) + "7a"
    if kind == "phone":
        number_format = rng.choice(
            PHONE_FORMATS if is_pii else NUMBER_FORMATS + PHONE_FORMATS[:2]
        )
    else:
        number_format = "#" * rng.randint(8 if is_pii else 1, 19)
    return re.sub("#", lambda _: rng.choice(string.digits), number_format)


def _generate_heading(rng: random.Random) -> str:
    """Generate a non-PII run of capitalised words, like a title, a list or a repeated word."""
    words = [_generate_word(rng).capitalize() for _ in range(rng.choice((1, 8)))]
    separator = rng.choice((" ", ", ", ". ", " | "))
    return separator.join(rng.choices(words, k=rng.randint(3, 12)))


def _generate_word(rng: random.Random) -> str:
    letters = (rng.choice("aeiou" if i % 2 else "bdfgklmnprstvz") for i in range(12))
    return "".join(letters)[: rng.randint(3, 11)]
