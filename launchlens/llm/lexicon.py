"""Match a weighted lexicon against text that may be obfuscated with homoglyphs or leetspeak."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

import ahocorasick

# Digits, symbols and Cyrillic, Greek and Latin letters used as substitutes for each Latin letter.
# Since 1 can replace either i or l, both letters normalize to i.
_HOMOGLYPHS = {
    "a": "4@аАαΑɑ",
    "b": "8ВΒьЬ",
    "c": "сСϲϹ",
    "d": "ԁԀ",
    "e": "3еЕεΕ",
    "g": "9ɡ",
    "h": "һҺНΗ",
    "i": "1lіІӏӀιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "пηΝ",
    "o": "0оОοΟ",
    "p": "рРρΡ",
    "q": "ԛԚ",
    "s": "5$ѕЅ",
    "t": "7тТτΤ",
    "u": "υ",
    "v": "ѵѴν",
    "w": "ԝԜω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    char: letter for letter, chars in _HOMOGLYPHS.items() for char in chars
}

# Standalone numbers and the leading @ of a mention are not obfuscated letters.
_NON_LETTER_PATTERN = re.compile(r"[0-9@](?<![\w$].)(?:(?<=@)|[0-9]*(?![\w$]))")


class TextNormalizer(dict):
    """Normalizes text to lowercase words of plain letters, with one space around each word."""

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        category = unicodedata.category(char)
        if char in _HOMOGLYPH_TO_LATIN:
            normalized = _HOMOGLYPH_TO_LATIN[char]
        elif (nfkc_lower := unicodedata.normalize("NFKC", char).lower()) != char:
            normalized = nfkc_lower.translate(self)
        elif category == "Cf" or unicodedata.combining(char):
            normalized = ""
        else:
            normalized = char if category[0] in "LMN" else " "
        self[code_point] = normalized
        return normalized

    def __call__(self, text: str) -> str:
        normalized = _NON_LETTER_PATTERN.sub(
            " ", unicodedata.normalize("NFC", text)
        ).translate(self)
        return " ".join(["", *normalized.split(), ""])


@dataclass(frozen=True)
class Lexicon:
    """Weighted words and phrases. A trailing `*` makes a term a prefix match.

    Matches contained in one of the `exceptions` are ignored. A text whose matched weight per word
    equals `threshold` scores 0.5.
    """

    terms: Mapping[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = ()
    threshold: float = 0.005

    def __post_init__(self) -> None:
        if self.threshold <= 0 or not all(weight > 0 for weight in self.terms.values()):
            raise ValueError("The threshold and all weights must be positive")


class LexiconMatcher:
    """Matches a lexicon's normalized terms and exceptions with a single Aho-Corasick automaton."""

    def __init__(self, terms: Mapping[str, float], exceptions: Iterable[str]) -> None:
        self.fold = TextNormalizer()
        self._automaton = ahocorasick.Automaton()
        sorted_terms = sorted(terms.items(), key=lambda term: term[1])
        for entry, weight in [
            *sorted_terms,
            *((phrase, None) for phrase in exceptions),
        ]:
            pattern = self.fold(entry)[:-1] if entry.endswith("*") else self.fold(entry)
            if pattern.strip():
                self._automaton.add_word(pattern, (len(pattern), weight))
        self._automaton.make_automaton()

    def hits(self, normalized_text: str) -> dict[int, float]:
        """Return the highest weight matched at each word, keyed by its leading space's offset."""
        if not len(self._automaton):
            return {}
        matches = sorted(
            (end + 1 - length, weight is not None, end, weight)
            for end, (length, weight) in self._automaton.iter(normalized_text)
        )
        hits, exception_end = {}, -1
        for start, is_term, end, weight in matches:
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                hits[start] = max(weight, hits.get(start, 0.0))
        return hits
