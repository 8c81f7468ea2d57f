"""Character folding: normalise text so that obfuscated words match their plain spelling."""

import unicodedata

import numpy as np

from tickerframe.llm.arrays import lengths_to_offsets

# Cyrillic, Greek and other letters, and digits, that resemble a Latin letter. Because 1 resembles both i and l,
# those two letters fold to the same character.
_HOMOGLYPHS = {
    "a": "аαɑ4",
    "b": "вьβ8",
    "c": "сϲ",
    "d": "ԁđ",
    "e": "еεє3",
    "g": "ɡ9",
    "h": "нһ",
    "i": "lіιıłӏ1",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ωԝ",
    "x": "хχ",
    "y": "уγ",
}

# Symbols that substitute for a letter inside a word. The first two also count at the start or end of a word.
_SYMBOL_TO_LETTER = {"@": "a", "$": "s", "!": "i", "|": "i"}

_SPACE, _DROPPED = ord(" "), 0
_NUM_UNICODE_PLANES = 2


def build_folding_table() -> np.ndarray:
    """Build the folding lookup table for the first two Unicode planes; the last entry covers all other code points."""
    homoglyph_to_latin = {
        glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
    }

    def fold_char(char: str) -> int:
        if unicodedata.category(char) in ("Mn", "Me", "Cf"):
            return _DROPPED
        if char.isalpha() and "à" <= char.lower() <= "ÿ":
            return ord(char.lower())
        base = unicodedata.normalize("NFKD", char)[0].lower()[0]
        if unicodedata.category(base) in ("Lo", "Mc"):
            return ord(char)
        return (
            ord(homoglyph_to_latin.get(base, base))
            if base.isalnum() or base in _SYMBOL_TO_LETTER
            else _SPACE
        )

    return np.array(
        [*map(fold_char, map(chr, range(_NUM_UNICODE_PLANES << 16))), _SPACE], np.uint32
    )


def fold_texts(texts: list[str], table: np.ndarray) -> list[str]:
    """Fold each text into normalised words, with a single space before, between and after them.

    Case, width and style variants are normalised, invisible characters are removed, and homoglyphs are mapped to
    Latin letters. Accents are stripped except on Latin-1 letters, where they distinguish common words. A run of one
    or two substitute symbols becomes letters inside a word, and ``@`` and ``$`` also do at a word boundary. All
    other symbols are word separators.
    """
    joined = "".join(f" {text} " for text in texts)
    codes = table.take(np.frombuffer(joined.encode("utf-32-le"), "<u4"), mode="clip")
    offsets = lengths_to_offsets(np.array([len(text) + 2 for text in texts], np.int64))
    codes, offsets = _drop_code_points(codes, offsets, codes == _DROPPED)
    _replace_symbols(codes)
    is_space = codes == _SPACE
    is_repeated_space = is_space & np.roll(is_space, 1)
    is_repeated_space[offsets[:-1]] = False
    codes, offsets = _drop_code_points(codes, offsets, is_repeated_space)
    folded = codes.astype("<u4", copy=False).tobytes().decode("utf-32-le")
    return [
        folded[start:end]
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
    ]


def _drop_code_points(
    codes: np.ndarray, offsets: np.ndarray, drop_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return codes[~drop_mask], offsets - np.searchsorted(
        np.flatnonzero(drop_mask), offsets
    )


def _replace_symbols(codes: np.ndarray) -> None:
    """Replace each run of substitute symbols with letters or spaces, in place."""
    positions = np.flatnonzero(
        np.logical_or.reduce([codes == ord(symbol) for symbol in _SYMBOL_TO_LETTER])
    )
    if not len(positions):
        return
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_ids = np.cumsum(is_run_start) - 1
    run_starts = positions[is_run_start]
    run_ends = positions[np.roll(is_run_start, -1)]
    neighbour_counts = (
        (codes[run_starts - 1] != _SPACE).astype(int) + (codes[run_ends + 1] != _SPACE)
    ) * (run_ends - run_starts < 2)
    symbol_codes = codes[positions]
    for i, (symbol, letter) in enumerate(_SYMBOL_TO_LETTER.items()):
        mask = symbol_codes == ord(symbol)
        codes[positions[mask]] = np.where(
            neighbour_counts[run_ids[mask]] >= (1 if i < 2 else 2), ord(letter), _SPACE
        )
