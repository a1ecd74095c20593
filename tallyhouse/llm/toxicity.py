"""Toxicity scoring with a weighted lexicon, matched against normalised text using Aho-Corasick.

Normalisation reverses common obfuscations. The weights of matched terms outside exception phrases
are summed and divided by the text length, so that a single match does not flag a long document.
:mod:`tallyhouse.llm.lexicon_learning` learns a lexicon from labelled documents.
"""

import math
import re
import unicodedata
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, sqrt

from tallyhouse.functions.columns import ColumnOrName
from tallyhouse.llm.tasks import Texts, map_text_chunks

TOXICITY_THRESHOLD = 0.7
STEM_WILDCARD = "*"

# Lowercase Cyrillic and Greek letters whose lowercase or uppercase form resembles a Latin letter.
HOMOGLYPHS = {
    "a": "аα",
    "b": "вβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "h": "нһ",
    "i": "іι",
    "j": "ј",
    "k": "кκ",
    "l": "ӏ",
    "m": "мμ",
    "n": "пη",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ѵν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
# Maps digits and symbols to the letters they represent.
LEETSPEAK_SUBSTITUTIONS = str.maketrans("0134578@$!", "oieastbasi")

_TO_LATIN = {
    ord(glyph): latin for latin, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_HOMOGLYPH_PATTERN = re.compile(f"[{''.join(HOMOGLYPHS.values())}]")
# The soft hyphen, zero-width spaces and joiners, and direction marks.
_INVISIBLE_CHAR_PATTERN = re.compile(r"[\u00ad\u200b-\u200f\u2060\ufeff]")
_LEETSPEAK_PATTERN = re.compile("[0-9@$!][0-9@$!]*")
_PUNCTUATION_PATTERN = regex.compile(r"[^a-z \p{L}\p{M}\p{N}]+")
_MULTI_SPACE_PATTERN = re.compile("  +")


def normalise_text(text: str) -> str:
    """Normalise a text to lowercase words separated by single spaces.

    Styled letters and homoglyphs are mapped to Latin, and invisible characters are removed.
    Leetspeak is decoded for digits next to a letter, ``@`` and ``$`` before a letter, and ``!``
    between two letters. Accents are preserved because they distinguish words.
    """
    if not text.isascii():
        text = _INVISIBLE_CHAR_PATTERN.sub("", unicodedata.normalize("NFKC", text))
    text = text.lower()
    if not text.isascii() and _HOMOGLYPH_PATTERN.search(text):
        text = text.translate(_TO_LATIN)
    return _MULTI_SPACE_PATTERN.sub(
        " ",
        _PUNCTUATION_PATTERN.sub(" ", _LEETSPEAK_PATTERN.sub(_decode_leetspeak, text)),
    ).strip()


def _decode_leetspeak(match: re.Match) -> str:
    chars = match[0]
    start = match.start()
    end = match.end()
    after_letter = match.string[start - 1 : start].isalpha()
    before_letter = match.string[end : end + 1].isalpha()
    if after_letter and before_letter:
        return chars.translate(LEETSPEAK_SUBSTITUTIONS)
    if before_letter:
        return chars.lstrip("!").translate(LEETSPEAK_SUBSTITUTIONS)
    return (
        chars.rstrip("@$!").translate(LEETSPEAK_SUBSTITUTIONS)
        if after_letter
        else chars
    )


def normalise_text_column(text: ColumnOrName) -> Column:
    """Apply :func:`normalise_text` to a column, treating null as empty."""
    return map_text_chunks(
        text, lambda texts: pa.array(_normalise_texts(texts), pa.string()), "string"
    )


def _normalise_texts(texts: Texts) -> list[str]:
    return [normalise_text(text.decode(errors="replace")) for text in texts]


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, exception phrases and the parameters that map term density to a score.

    A term is a word or phrase matched on word boundaries; a trailing ``*`` makes it a prefix
    match. When several terms start at the same word, only the highest weight counts. Matches that
    start inside one of the ``exceptions`` are ignored. Density is the total weight per word, with
    ``prior_words`` added to the word count as smoothing so that very short texts do not get
    inflated scores. The score is the logistic function of ``intercept + slope * sqrt(density)``.
    """

    weights: Mapping[str, float]
    exceptions: Collection[str] = ()
    prior_words: int = 60
    intercept: float = -6.0
    slope: float = 40.0

    def density(self, text: ColumnOrName) -> Column:
        """Return the matched weight per word of the full text, or 0 if it is null or empty."""
        return map_text_chunks(
            text,
            lambda texts: pa.array(
                map(self._density, _normalise_texts(texts)), pa.float64()
            ),
            "double",
        )

    def score(self, text: ColumnOrName) -> Column:
        """Return the toxicity probability (0 to 1). Null and empty texts get the lowest score."""
        return 1 / (1 + exp(-self.intercept - self.slope * sqrt(self.density(text))))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each pattern to ``(length, weight)``; exceptions have weight None."""
        automaton = ahocorasick.Automaton()
        sorted_terms = sorted(self.weights.items(), key=lambda entry: entry[1])
        for term, weight in [*sorted_terms, *dict.fromkeys(self.exceptions).items()]:
            if normalised := normalise_text(term):
                pattern = (
                    f" {normalised}"
                    if term.endswith(STEM_WILDCARD)
                    else f" {normalised} "
                )
                # "1" is normalised to "i", but just as often represents "l".
                for variant in {pattern, pattern.replace("l", "i")}:
                    automaton.add_word(variant, (len(variant), weight))
        automaton.make_automaton()
        return automaton

    def _density(self, normalised_text: str) -> float:
        if not normalised_text or len(self._automaton) == 0:
            return 0.0
        max_weights, excluded_offsets = {}, set()
        for end, (length, weight) in self._automaton.iter(f" {normalised_text} "):
            start = end - length + 1
            if weight is None:
                excluded_offsets.update(range(start, end))
            else:
                max_weights[start] = max(weight, max_weights.get(start, 0.0))
        total = math.fsum(
            weight
            for start, weight in max_weights.items()
            if start not in excluded_offsets
        )
        return total / (normalised_text.count(" ") + 1 + self.prior_words)


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon,
    threshold: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 and an ``is_toxic`` flag for scores >= ``threshold``.

    The score depends only on the text, so duplicate rows score the same and no shuffle is needed.
    Null and empty texts score the same as a text with no matches. Empty input returns no rows.
    """
    scored = docs.withColumn("toxicity", lexicon.score(text_col))
    return scored.withColumn("is_toxic", col("toxicity") >= threshold)


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon,
    threshold: float = TOXICITY_THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` flags as toxic, leaving the rest unchanged."""
    return docs.filter(lexicon.score(text_col) < threshold)
