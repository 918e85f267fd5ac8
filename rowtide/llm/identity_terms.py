"""Identity terms and counterfactual sentence generation by term substitution."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence

# Each tuple holds grammatically interchangeable English terms: adjectives for orientation and
# gender identity, religion, origin, and age and disability, then singular and plural nouns.
IDENTITY_TERMS = (
    ("gay", "lesbian", "bisexual", "homosexual", "heterosexual", "straight", "queer"),
    ("transgender", "trans", "nonbinary", "cisgender", "female", "male"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "arab",
        "indigenous",
    ),
    ("american", "mexican", "chinese", "indian", "nigerian", "german", "russian"),
    ("elderly", "young", "disabled", "blind", "deaf", "autistic"),
    ("woman", "man", "girl", "boy", "jew", "immigrant", "refugee", "person"),
    ("women", "men", "girls", "boys", "immigrants", "refugees", "people"),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "atheists",
        "gays",
        "lesbians",
    ),
)

_SENTENCE_PATTERN = re.compile(r"[^.!?\n]+")


class IdentitySwapper:
    """Generates counterfactual sentences from groups of lowercase identity terms."""

    def __init__(self, groups: Sequence[Sequence[str]], num_variants: int = 3) -> None:
        self._others = {
            term: [other for other in group if other != term] or [term]
            for group in groups
            for term in group
        }
        self._variants = num_variants
        #: Regex matching any identity term, valid in both Python and Arrow.
        self.pattern = (
            r"(?i)\b(?:" + ("|".join(map(re.escape, self._others)) or r"\b\B") + r")\b"
        )
        self._term = re.compile(self.pattern)

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield (original, counterfactual) pairs for each sentence containing an identity term."""
        for sentence in filter(self._term.search, _SENTENCE_PATTERN.findall(text)):
            seed = zlib.crc32(sentence.encode())
            for variant in range(seed, seed + self._variants):
                yield sentence, self._swap(sentence, variant)

    def _swap(self, sentence: str, variant: int) -> str:
        def replace_term(match: re.Match) -> str:
            replacements = self._others.get(match[0].lower(), [match[0]])
            return replacements[variant % len(replacements)]

        return self._term.sub(replace_term, sentence)
