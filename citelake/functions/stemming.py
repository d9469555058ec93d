"""English (Porter2) stemmer, based on Martin Porter's published description. Spark has no built-in stemmer."""

import re
from collections.abc import Iterable

from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The algorithm's exceptions and suffix tables. Y marks a y that acts as a consonant.
_IRREGULAR = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
}
_INVARIANT = {"sky", "news", "howe", "atlas", "cosmos", "bias", "andes"}
_INVARIANT_SINGULARS = {
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
}
_VERB_SUFFIXES = ("eed", "eedly", "ed", "edly", "ing", "ingly")
_DOUBLE_CONSONANTS = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
_COMPOUND_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
_DERIVED_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
_RESIDUAL_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
_REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

_VOWEL = re.compile("[aeiouy]")
_CONSONANT_Y = re.compile("(^|[aeiouy])y")
_SYLLABLE = re.compile(".*?[aeiouy][^aeiouy]")
_FIRST_SYLLABLE = re.compile(f"gener|commun|arsen|{_SYLLABLE.pattern}")
_SHORT_ENDING = re.compile("(^[aeiouy][^aeiouy]|[^aeiouy][aeiouy][^aeiouywxY])$")


def stem(word: str) -> str:
    """Return the stem of a lowercase word that contains no apostrophes."""
    if len(word) <= 2 or word in _INVARIANT:
        return word
    if word in _IRREGULAR:
        return _IRREGULAR[word]
    word = _CONSONANT_Y.sub(r"\1Y", word)
    region1 = _find_region_start(_FIRST_SYLLABLE, word, 0)
    region2 = _find_region_start(_SYLLABLE, word, region1)
    word = _strip_plural_suffix(word)
    if word in _INVARIANT_SINGULARS:
        return word
    word = _strip_verb_suffix(word, region1)
    if len(word) > 2 and word[-1] in "yY" and not _VOWEL.match(word[-2]):
        word = word[:-1] + "i"
    word = _replace_suffix(word, _COMPOUND_SUFFIXES, region1)
    word = _replace_suffix(
        word, _DERIVED_SUFFIXES, region2 if word.endswith("ative") else region1
    )
    word = _replace_suffix(word, _RESIDUAL_SUFFIXES, region2)
    return _strip_final_letter(word, region1, region2).replace("Y", "y")


def _find_region_start(pattern: re.Pattern, word: str, start: int) -> int:
    match = pattern.match(word, start)
    return match.end() if match else len(word)


def _split_suffix(word: str, suffixes: Iterable[str]) -> tuple[str, str]:
    if not word.endswith(tuple(suffixes)):
        return word, ""
    suffix = max(filter(word.endswith, suffixes), key=len)
    return word.removesuffix(suffix), suffix


def _strip_plural_suffix(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if (
        word.endswith("s")
        and not word.endswith(("us", "ss"))
        and _VOWEL.search(word[:-2])
    ):
        return word[:-1]
    return word


def _strip_verb_suffix(word: str, region1: int) -> str:
    base, suffix = _split_suffix(word, _VERB_SUFFIXES)
    if suffix.startswith("eed"):
        return base + "ee" if len(base) >= region1 else word
    if not suffix or not _VOWEL.search(base):
        return word
    if base.endswith(_DOUBLE_CONSONANTS):
        return base[:-1]
    is_short = len(base) <= region1 and _SHORT_ENDING.search(base)
    return base + "e" if is_short or base.endswith(("at", "bl", "iz")) else base


def _replace_suffix(word: str, replacements: dict[str, str], region: int) -> str:
    """Replace the longest matching suffix if it lies inside the region. Shorter matches are not tried."""
    base, suffix = _split_suffix(word, replacements)
    if (
        not suffix
        or len(base) < region
        or (
            suffix in _REQUIRED_PRECEDING_LETTERS
            and base[-1] not in _REQUIRED_PRECEDING_LETTERS[suffix]
        )
    ):
        return word
    return base + replacements[suffix]


def _strip_final_letter(word: str, region1: int, region2: int) -> str:
    base = word[:-1]
    if word.endswith(("e", "ll")) and len(base) >= region2:
        return base
    if word.endswith("e") and len(base) >= region1 and not _SHORT_ENDING.search(base):
        return base
    return word
