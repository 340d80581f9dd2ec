"""Text normalisation that reverses common obfuscations: homoglyphs, leetspeak and invisible characters."""

import re
import unicodedata
from functools import partial

# Cyrillic, Greek and phonetic homoglyphs of each Latin letter. Compatibility forms, such as full-width
# and mathematical letters, are handled by Unicode normalisation.
HOMOGLYPHS = {
    "a": "аАαΑɑᴀ",
    "b": "вВΒʙ",
    "c": "сСᴄ",
    "d": "ԁᴅ",
    "e": "еЕεΕᴇ",
    "g": "ɡɢ",
    "h": "һнНΗʜ",
    "i": "іІιΙıİɪ",
    "j": "јЈᴊ",
    "k": "кКκΚᴋ",
    "l": "ӏӀʟ",
    "m": "мМΜᴍ",
    "n": "ηΝɴ",
    "o": "оОοΟᴏ",
    "p": "рРρΡᴘ",
    "q": "ԛԚ",
    "r": "ʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υᴜ",
    "v": "νᴠ",
    "w": "ԝԜᴡ",
    "x": "хХχΧ",
    "y": "уУΥʏ",
    "z": "Ζᴢ",
}
# Digits and symbols commonly substituted for letters.
LEET_SUBSTITUTIONS = str.maketrans("01345789@$!|", "oieastbgasil")
# Vertical strokes can mean either i or l. Their placeholder is uppercase, so it cannot collide with folded text.
STROKES, STROKE_MARK = "1!|", "I"
# Unicode blocks for script-independent combining marks and variation selectors.
COMBINING_MARK_RANGES = (
    (0x300, 0x36F),
    (0x1AB0, 0x1AFF),
    (0x1DC0, 0x1DFF),
    (0x20D0, 0x20FF),
    (0xFE00, 0xFE0F),
)


def _chars_in_category(prefix: str) -> str:
    return "".join(
        chr(code)
        for code in range(0x10000)
        if unicodedata.category(chr(code)).startswith(prefix)
    )


_IGNORED_CHARS = _chars_in_category("Cf") + "".join(
    chr(code) for low, high in COMBINING_MARK_RANGES for code in range(low, high + 1)
)
_STROKE_MARK_SUBSTITUTIONS = LEET_SUBSTITUTIONS | str.maketrans(
    dict.fromkeys(STROKES, STROKE_MARK)
)
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_DEOBFUSCATION_TABLE = str.maketrans(
    _HOMOGLYPH_TO_LATIN | dict.fromkeys(_IGNORED_CHARS)
)
_OBFUSCATED_CHAR = re.compile(f"[{''.join(map(chr, _DEOBFUSCATION_TABLE))}]")
_LEET_RUN = re.compile(r"[0-9@$!|]+")
_REPEATED_SYMBOLS = re.compile(r"([@$!|])\1\1+")
_WORD = re.compile(rf"\w[\w{_chars_in_category('M')}]*")


def fold_text(text: str, mark_strokes: bool = False) -> str:
    """Normalise text to deobfuscated lowercase words separated by single spaces.

    Digits and symbols are decoded as leetspeak only next to a letter, so standalone numbers are preserved. A
    symbol is treated as punctuation if it repeats three or more times, or is ``!`` or ``|`` at the end of a word.
    Accented letters and script-specific vowel signs are preserved, while invisible characters and other combining
    marks are removed without splitting the word. A vertical stroke maps to its most likely letter, or to the
    ``STROKE_MARK`` placeholder if ``mark_strokes`` is set.
    """
    text = unicodedata.normalize("NFKC", text)
    if _OBFUSCATED_CHAR.search(text):
        text = text.translate(_DEOBFUSCATION_TABLE)
    decode_leet = partial(
        _decode_leet_run,
        _STROKE_MARK_SUBSTITUTIONS if mark_strokes else LEET_SUBSTITUTIONS,
    )
    return " ".join(
        _WORD.findall(_LEET_RUN.sub(decode_leet, text.lower().replace("_", " ")))
    )


def skeleton(folded: str) -> str:
    """Map i, l and stroke placeholders in folded text to one letter, so ambiguous spellings compare equal."""
    return folded.replace("l", "i").replace(STROKE_MARK, "i")


def matches_word(folded: str, word: str) -> bool:
    """Return whether folded text matches ``word``, with strokes as wildcards. Assumes their skeletons are equal."""
    return folded == word or all(
        char in (letter, STROKE_MARK) for char, letter in zip(folded, word)
    )


def _decode_leet_run(substitutes: dict, run: re.Match) -> str:
    text, (start, end) = run.string, run.span()
    precedes_letter = text[end : end + 1].isalpha()
    if not precedes_letter and not text[start - 1 : start].isalpha():
        return run[0]
    return _REPEATED_SYMBOLS.sub(
        " ", run[0] if precedes_letter else run[0].rstrip("!|")
    ).translate(substitutes)
