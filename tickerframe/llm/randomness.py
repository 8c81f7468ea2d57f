"""Statistical randomness tests that distinguish random strings from words, names and paths."""

import math
from collections import Counter
from itertools import pairwise
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# Alphabets of common key encodings, smallest first.
ENCODINGS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": "+/" + digits + ascii_letters,
    "base64url": "-_" + digits + ascii_letters,
}

# Natural language and identifiers deviate from random by at least this many standard deviations times sqrt(length).
_MIN_EFFECT_SIZE = 0.7


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that contains all the token's symbols, or None.

    Purely alphabetic tokens are treated as base62, since ordinary words would otherwise match a single-case encoding.
    """
    if token.isalpha():
        return "base62"
    symbols = set(token)
    return next(
        (name for name, alphabet in ENCODINGS.items() if symbols.issubset(alphabet)),
        None,
    )


def uniformity_z_score(token: str, alphabet: str) -> float:
    """Return the z-score of Pearson's chi-squared statistic for the symbol counts against a uniform distribution."""
    length = len(token)
    degrees_of_freedom = len(alphabet) - 1
    chi_squared = (
        len(alphabet) / length * sum(count * count for count in Counter(token).values())
        - length
    )
    return (chi_squared - degrees_of_freedom) / math.sqrt(
        2 * degrees_of_freedom * (1 - 1 / length)
    )


def runs_z_score(token: str, alphabet: str) -> float:
    """Return the z-score of a runs test over digits, lowercase letters, uppercase letters and punctuation.

    Decimal strings have only one character class, so runs of low (0-4) and high (5-9) digits are counted instead.
    """
    classify = (lambda symbol: symbol < "5") if alphabet == digits else _get_char_class
    class_probs = [
        count / len(alphabet) for count in Counter(map(classify, alphabet)).values()
    ]
    p_same_pair = sum(p**2 for p in class_probs)
    p_same_triple = sum(p**3 for p in class_probs)
    num_pairs = len(token) - 1
    transitions = sum(left != right for left, right in pairwise(map(classify, token)))
    variance = num_pairs * p_same_pair * (1 - p_same_pair) + 2 * (num_pairs - 1) * (
        p_same_triple - p_same_pair**2
    )
    return (transitions - num_pairs * (1 - p_same_pair)) / math.sqrt(variance)


def serial_correlation_z_score(token: str, alphabet: str) -> float:
    """Return the z-score of the lag-1 autocorrelation of the symbols' alphabet indices."""
    mean = (len(alphabet) - 1) / 2
    variance = (len(alphabet) ** 2 - 1) / 12
    centred_indices = [alphabet.index(symbol) - mean for symbol in token]
    return (
        sum(left * right for left, right in pairwise(centred_indices))
        / variance
        / math.sqrt(len(token) - 1)
    )


def structure_p_value(token: str) -> float:
    """Return the probability that structured text of this length looks as random as the token on the three tests.

    Randomness tests have little power on short strings, so the hypotheses are reversed, as in an equivalence test:
    the null hypothesis is a deviation that grows with the square root of the length, and a small p-value is
    evidence that the string is random. Returns 1 if the token matches no known encoding.
    """
    encoding = infer_encoding(token)
    if encoding is None:
        return 1.0
    z_norm = math.hypot(
        *(
            test(token, ENCODINGS[encoding])
            for test in (uniformity_z_score, runs_z_score, serial_correlation_z_score)
        )
    )
    return _noncentral_chi_cdf(z_norm, _MIN_EFFECT_SIZE * math.sqrt(len(token)))


def _get_char_class(symbol: str) -> tuple[bool, bool, bool]:
    return symbol.isdigit(), symbol.islower(), symbol.isupper()


def _noncentral_chi_cdf(x: float, noncentrality: float) -> float:
    """Evaluate the CDF of the noncentral chi distribution with three degrees of freedom at ``x``."""
    lower = (noncentrality - x) / math.sqrt(2)
    upper = (noncentrality + x) / math.sqrt(2)
    density_term = (math.exp(-lower * lower) - math.exp(-upper * upper)) / (
        noncentrality * math.sqrt(2 * math.pi)
    )
    return min(1.0, max(0.0, (math.erfc(lower) - math.erfc(upper)) / 2 - density_term))
