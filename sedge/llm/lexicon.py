"""Single-pass matching of a weighted lexicon against text normalized to remove obfuscation."""

import math
import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick

# Maps lowercase Cyrillic and Greek letters to the Latin letters that they or their uppercase forms resemble.
_HOMOGLYPHS = dict(
    zip(
        "авеѕіјкмнорстухԁԛԝαβεηικμνορτυχıɡ",
        "abesijkmhopctyxdqwabenikmvoptuxig",
        strict=True,
    )
)
# Digits and symbols used as substitutes for letters.
_LEETSPEAK_TABLE = str.maketrans("0134578@$", "oieastbas")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$]+")
_INVISIBLE_CATEGORIES = ("Cf", "Mn", "Me")

# Hit rates are per _PER_WORDS words. Padding smooths the word count so that one hit cannot dominate the score.
_PER_WORDS, _PADDING_WORDS = 100, 50
# Log-odds for a text with no hits.
INTERCEPT = -2.5


class _LazyTranslationTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str | None:
        char = chr(code_point)
        if unicodedata.category(char) in _INVISIBLE_CATEGORIES:
            self[code_point] = None
        else:
            self[code_point] = (
                _HOMOGLYPHS.get(char, char) if char.isalnum() or char in "@$" else " "
            )
        return self[code_point]


_TRANSLATION_TABLE = _LazyTranslationTable()


def _decode_leetspeak(run: re.Match) -> str:
    text, (start, stop) = run.string, run.span()
    in_word = text[start - 1 : start].isalpha() or text[stop : stop + 1].isalpha()
    return run[0].translate(_LEETSPEAK_TABLE) if in_word else run[0]


def normalize_text(text: str | None) -> str:
    """Lowercase the text, replace homoglyphs and leetspeak, and surround each word with spaces.

    Digits are replaced only when adjacent to a letter, so numbers are preserved. Accented letters are also preserved.
    """
    normalized = (
        unicodedata.normalize("NFKC", text or "").lower().translate(_TRANSLATION_TABLE)
    )
    return " ".join(
        ["", *_LEETSPEAK_PATTERN.sub(_decode_leetspeak, normalized).split(), ""]
    )


def effective_length(normalized: str) -> float:
    """Return the smoothed length of a normalized text, used as the denominator of its hit rate."""
    return (normalized.count(" ") - 1 + _PADDING_WORDS) / _PER_WORDS


class Lexicon:
    """A set of positively weighted terms, with exception phrases that suppress the matches they contain.

    A term is a word or phrase; a trailing ``*`` makes it a prefix match. Terms and exceptions are normalized in the
    same way as input text.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str] = ()):
        self.weights = dict(weights)
        self.exceptions = sorted(exceptions)
        if not all(weight > 0 for weight in self.weights.values()):
            raise ValueError("weights must be positive")
        self._weights = list(self.weights.values())
        self._automaton = ahocorasick.Automaton()
        for term_id, term in [
            *enumerate(self.weights),
            *((-1, phrase) for phrase in self.exceptions),
        ]:
            pattern = (
                normalize_text(term).rstrip()
                if term.endswith("*")
                else normalize_text(term)
            )
            if pattern.strip():
                self._automaton.add_word(pattern, (term_id, len(pattern)))
        self._automaton.make_automaton()

    def hits(self, normalized: str) -> list[tuple[int, int]]:
        """Return (term ID, offset of the leading space) for each match not contained in an exception phrase."""
        if not len(self._automaton):
            return []
        matches = sorted(
            (end + 1 - size, -end, term_id)
            for end, (term_id, size) in self._automaton.iter(normalized)
        )
        hits, exception_end = [], -1
        for start, negated_end, term_id in matches:
            if term_id < 0:
                exception_end = max(exception_end, -negated_end)
            elif -negated_end > exception_end:
                hits.append((term_id, start))
        return hits

    def score(self, text: str | None) -> float:
        """Return a score from 0 to 1: the sigmoid of ``INTERCEPT`` plus the weighted hits per hundred words."""
        normalized = normalize_text(text)
        total_weight = sum(
            self._weights[term_id] for term_id, _ in self.hits(normalized)
        )
        return 1 / (
            1 + math.exp(-INTERCEPT - total_weight / effective_length(normalized))
        )
