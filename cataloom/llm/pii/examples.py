"""Synthetic lines with labelled PII, used to train the default model. All values are randomly generated.

In a template, ``#`` is a digit, ``%`` a digit from 2 to 9, ``^`` a hexadecimal digit, and a name in angle
brackets is a placeholder expanded by ``_ExampleGenerator.part``.
"""

import re
from collections.abc import Iterator
from random import Random
from string import ascii_lowercase, ascii_uppercase

from cataloom.llm.pii.patterns import luhn_sum
from cataloom.llm.pii.span_model import Span

_ENTITY_TEMPLATES = {
    "email": (
        "<user>@<host>.<tld>",
        "<user>@<host>.<word>.<tld>",
        "<user> @ <host>.<tld>",
        "<user> at <host> dot <tld>",
        "<user> AT <host> DOT <tld>",
        "<word> dot <word> at <host> dot <tld>",
        "<user> [at] <host> [dot] <tld>",
        "<user> (at) <host> (dot) <tld>",
        "<user>[at]<host>.<tld>",
        "<user>(at)<host>.<tld>",
    ),
    "ip": (
        "<byte>.<byte>.<byte>.<byte>",
        "2^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^:^^^^",
        "2001:^^^:^^^^::^^^^:^^^:^^^^",
        "fe80::^^^^:^^^^:^^^^:^^^^",
    ),
    "card": (
        "%" + "#" * 15,
        "%### #### #### ####",
        "%###-####-####-####",
        "%###.####.####.####",
        "3### ###### #####",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+1-%##-###-####",
        "+%# %# #### ####",
        "+%# % ## ## ## ##",
        "+%##########",
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "0% ## ## ## ##",
        "0%# #### ####",
    ),
    "national_id": ("###-##-####",),
    "name": (
        "<surname>",
        "<surname>",
        "<Word> <surname>",
        "<Word> <surname>",
        "<person>",
    ),
    "address": ("<count> <Word> <street>", "<count> <Word> <Word> <street>"),
}
_ENTITY_WEIGHTS = {
    "email": 4,
    "ip": 2,
    "card": 2,
    "phone": 4,
    "national_id": 1,
    "name": 8,
    "address": 3,
}
# Context that may precede each entity kind. Names are recognized by this context or by a leading common given name.
_CONTEXT_PREFIXES = {
    "email": ("", "", "mail ", "e-mail: ", "write to ", "contact "),
    "ip": ("", "", "from ", "host ", "IP: "),
    "card": ("", "", "card ", "card number: "),
    "phone": ("", "", "call ", "Tel. ", "phone: ", "at "),
    "national_id": ("", "SSN ", "SSN: "),
    "name": (
        "Mr. ",
        "Mrs. ",
        "Ms. ",
        "Mr ",
        "Mrs ",
        "Dr. ",
        "Dr ",
        "Prof. ",
        "Mme ",
        "Herr ",
        "Frau ",
        "Sr. ",
        "Sra. ",
    )
    + ("my name is ", "Name: "),
    "address": ("", "at ", "to ", "lives at ", "Address: "),
}
# Hard negatives: values that resemble PII but are not.
_NON_PII_TEMPLATES = (
    *(
        "<year>-0%-1#",
        "1#/0%/<year>",
        "1#.0%.<year>",
        "<year>-<year>",
        "in <year>",
        "(<year>)",
        "1#:##",
        "1#:##:##",
    ),
    *(
        "version #.#",
        "Version #.#.",
        "v#.#.##",
        "#.#.#.#.##",
        "%###.<byte>.<byte>.<byte>",
        "<byte>.<byte>.9##.<byte>",
    ),
    *(
        "$<count>.##",
        "<count>,###,###",
        "#.######",
        "#." + "#" * 16,
        "<count> <count> <count> <count>",
        "#.",
        "#.#.#",
    ),
    *(
        "order ########",
        "ref ##########",
        "ISBN 978-#-###-#####-#",
        "<count>",
        "<count> <word>",
        "<count>-<count>",
    ),
    *(
        "^" * 40,
        'key = "' + "^" * 32 + '"',
        "^^^^^^^^-^^^^-^^^^-^^^^-^^^^^^^^^^^^",
        "<word>##",
        "<WORD>-<WORD> #.#",
    ),
    *(
        "@<word>",
        "<count> @ $#.##",
        "https://<host>.<tld>/<word>/<count>",
        "at the dot",
        "at <count> on the dot",
    ),
    *(
        "a dot <word>",
        "the name is <word>",
        "name: <word>",
        "the Dr <word>",
        "die Frau <word>",
        "der Herr <word>",
    ),
    *(
        "<word> at <host>.<tld>",
        "<word> at <common> dot <word>",
        "<word> @ <word>",
        "<word>[#:#]",
        "<word>::<word>",
    ),
    *(
        "<count> <Words>",
        "<year> <Words>",
        "<Words>",
        "<code>",
        '"<code>"',
        "<code>(<word>, <count>)",
    )
    * 3,
    *(
        "In <year> <Word> <street>",
        "<common> <year> <Words> <street>",
        "the <Words> <street>",
        "<given> <word>",
    )
    * 2,
    *(
        "U+####",
        "U+0###",
        "+<count>",
        "<count>+<count>",
        "1e+##",
        "+0#00",
        "-<count>",
        "<WORD>",
    ),
    # These differ from names only in the word that replaces the title, label or given name.
    *(
        "<Word>. <surname>",
        "<Word>. <Word> <surname>",
        "<Word> <surname>",
        "<Common> <surname>",
    )
    * 4,
    *(
        "<Word>: <Words>",
        "<word> is <Words>",
        "<surname> <surname>",
        "<Word> <initial>. <surname>",
    )
    * 2,
)
_PLACEHOLDER_VALUES = {
    "#": "0123456789",
    "%": "23456789",
    "^": "0123456789abcdef",
    "initial": ascii_uppercase,
    "common": "the of and to a in is at for with on by that it as or was you not der die und de la le et en el".split(),
    "tld": "com org net edu io de fr es".split(),
    "street": "Street St Avenue Ave Road Rd Lane Drive Boulevard Court".split(),
    # Given names that are common in English, German, French and Spanish.
    "given": """Alice Andrew Anna Barbara Carlos Carmen Charles Daniel David Elizabeth Emily Emma Hans James Jane Javier
        Jean Jennifer Jessica John José Joseph Juan Julia Karen Klaus Laura Linda Lisa Maria Marie Mary Matthew Michael
        Miguel Patricia Paul Peter Pierre Richard Robert Sarah Sophie Stefan Susan Thomas William""".split(),
    "surname": ("<Word>",) * 6 + ("<Word>-<Word>", "O'<Word>", "Mc<Word>"),
    "person": ("<given> <surname>",) * 5 + ("<given> <initial>. <surname>",),
    "Words": (
        "<Word>",
        "<Word> <Word>",
        "<Word> <Word>",
        "<Word> <Word> <Word>",
        "<Word> <initial>. <Word>",
    ),
    "count": ("%", "%#", "1#", "1##", "%##", "%###"),
    "year": ("18##", "19##", "19##", "200#", "201#", "202#"),
    "host": ("<word>", "<word>", "<word>#", "<word>-<word>"),
    "user": (
        "<word>",
        "<word>",
        "<word>.<word>",
        "<word>_<word>",
        "<word>##",
        "<word>.##",
    ),
    "code": (
        "<user>",
        "<word>.<host>",
        "<word>.<host>.<word>",
        "__<word>__",
        "<word>_<word>.<word>",
        "<Word>.<word>",
    ),
}
_FILLER_WEIGHTS = {
    "<common>": 16,
    "<word>": 18,
    "<Word>": 4,
    "<WORD>": 1,
    "<word>'s": 1,
    "<word>-<word>": 1,
    "<code>": 1,
}
# Word separators for prose, and for tables and noisy text.
_PROSE_SEPARATORS = (" ",) * 16 + (", ", ", ", ". ", ". ", "; ", ": ", " - ", "? ")
_NOISE_SEPARATORS = (
    " | ",
    ". | ",
    "!! ",
    "### ",
    "*** ",
    "$$$ ",
    '" ',
    ' "',
    ") ",
    " (",
    " <",
    "> ",
    " = ",
)
_PLACEHOLDER = re.compile(r"<\w+>|[#%^]")


def generate_examples(n_lines: int, seed: int = 0) -> Iterator[tuple[str, list[Span]]]:
    generator = _ExampleGenerator(seed)
    return (generator.line() for _ in range(n_lines))


class _ExampleGenerator(Random):
    def line(self) -> tuple[str, list[Span]]:
        separators = _PROSE_SEPARATORS if self.random() < 0.85 else _NOISE_SEPARATORS
        text, spans = self.filler(separators, 0), []
        for n_remaining in reversed(range(self.choice((1, 1, 2)))):
            if self.random() < 0.5:
                text += (
                    self.card(is_valid=False)
                    if self.random() < 0.09
                    else self.filled(self.choice(_NON_PII_TEMPLATES))
                )
            else:
                kind, prefix, value = self.entity()
                spans.append((kind, len(text + prefix), len(text + prefix + value)))
                text += (
                    prefix
                    + value
                    + ("'s" if kind == "name" and self.random() < 0.05 else "")
                )
            text += self.choice(separators) + self.filler(
                separators, n_remaining and text[-1].isalpha()
            )
        return text.rstrip(), spans

    def entity(self) -> tuple[str, str, str]:
        """Generate a random entity as (kind, context prefix, value)."""
        kind = self.choices(list(_ENTITY_WEIGHTS), _ENTITY_WEIGHTS.values())[0]
        if kind == "name" and self.random() < 0.5:
            return kind, "", self.part("person")
        value = (
            self.card(is_valid=True)
            if kind == "card"
            else self.filled(self.choice(_ENTITY_TEMPLATES[kind]))
        )
        return kind, self.choice(_CONTEXT_PREFIXES[kind]), value

    def filler(self, separators: tuple[str, ...], min_words: int) -> str:
        templates = self.choices(
            list(_FILLER_WEIGHTS),
            _FILLER_WEIGHTS.values(),
            k=self.randrange(min_words, 5),
        )
        # Lowercase the first word, since a capitalized word right after a name would read as part of it.
        templates[:1] = map(str.lower, templates[:1])
        return "".join(
            self.filled(template) + self.choice(separators) for template in templates
        )

    def card(self, is_valid: bool) -> str:
        payload = self.filled(self.choice(_ENTITY_TEMPLATES["card"]))[:-1]
        check_offset = 0 if is_valid else self.randrange(1, 10)
        return payload + str(
            (check_offset - luhn_sum("".join(filter(str.isdigit, payload)) + "0")) % 10
        )

    def filled(self, template: str) -> str:
        return _PLACEHOLDER.sub(
            lambda placeholder: self.part(placeholder[0].strip("<>")), template
        )

    def part(self, name: str) -> str:
        if name in _PLACEHOLDER_VALUES:
            return self.filled(self.choice(_PLACEHOLDER_VALUES[name]))
        if name == "Common":
            return self.part("common").title()
        if name == "byte":
            return str(self.randrange(self.choice((10, 256, 256))))
        word = "".join(self.choices(ascii_lowercase, k=self.randint(4, 8)))
        return {"word": word, "Word": word.title(), "WORD": word.upper()}[name]
