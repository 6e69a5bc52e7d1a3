"""English word stems by the published Snowball rules for English (Porter2)."""

from __future__ import annotations

import re

VOWELS = "aeiouy"
#: Words with a stem of their own.
IRREGULAR = {"skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie", "idly": "idl",
             "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli", "singly": "singl"}
UNCHANGED = {"sky", "news", "howe", "atlas", "cosmos", "bias", "andes"}
#: Words that keep their ending once a plural s is gone.
KEPT = {"inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"}
#: Beginnings after which the first region starts, whatever follows.
OPENINGS = ("gener", "commun", "arsen")
DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")

#: Endings replaced within the first region; the longest one that fits decides.
SECOND_STEP = {
    "tional": "tion", "enci": "ence", "anci": "ance", "abli": "able", "entli": "ent", "izer": "ize", "ization": "ize",
    "ational": "ate", "ation": "ate", "ator": "ate", "alism": "al", "aliti": "al", "alli": "al", "fulness": "ful",
    "ousli": "ous", "ousness": "ous", "iveness": "ive", "iviti": "ive", "biliti": "ble", "bli": "ble", "ogi": "og",
    "fulli": "ful", "lessli": "less", "li": ""}
THIRD_STEP = {"tional": "tion", "ational": "ate", "alize": "al", "icate": "ic", "iciti": "ic", "ical": "ic", "ful": "",
              "ness": "", "ative": ""}
#: Endings removed within the second region.
FOURTH_STEP = ("al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent", "ism", "ate", "iti",
               "ous", "ive", "ize", "ion")

_REGION = re.compile(r"[aeiouy][^aeiouy]")
_SHORT_END = re.compile(r"(?:^|.*[^aeiouy])[aeiouy][^aeiouywxY]|[aeiouy][^aeiouy]", re.DOTALL)
_MARKED_Y = re.compile(r"^y|(?<=[aeiouy])y")


def _ends_short(word: str) -> bool:
    return _SHORT_END.fullmatch(word) is not None and (len(word) == 2 or word[-3] not in VOWELS)


def _longest(word: str, endings) -> str:
    return max((e for e in endings if word.endswith(e)), key=len, default="")


def _regions(word: str) -> tuple[int, int]:
    """Where the first and the second region begin."""
    first = next((len(o) for o in OPENINGS if word.startswith(o)), None)
    if first is None:
        first = m.end() if (m := _REGION.search(word)) else len(word)
    return first, m.end() if (m := _REGION.search(word, first)) else len(word)


def _plural(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if word.endswith("s") and not word.endswith(("us", "ss")) and any(c in VOWELS for c in word[:-2]):
        return word[:-1]
    return word


def _past(word: str, first: int) -> str:
    ending = _longest(word, ("eed", "eedly", "ed", "edly", "ing", "ingly"))
    if ending.startswith("ee"):
        return word[: -len(ending)] + "ee" if len(word) - len(ending) >= first else word
    rest = word[: len(word) - len(ending)]
    if not ending or not any(c in VOWELS for c in rest):
        return word
    if rest.endswith(("at", "bl", "iz")):
        return rest + "e"
    if rest.endswith(DOUBLES):
        return rest[:-1]
    return rest + "e" if first >= len(rest) and _ends_short(rest) else rest


def english_stem(word: str) -> str:
    """The stem of a lower-case word; words of one or two letters stay as they are."""
    if len(word) < 3 or word in UNCHANGED:
        return word
    if word in IRREGULAR:
        return IRREGULAR[word]
    # A y that is a consonant is written Y until the end. Of two in a row the second follows no vowel any more.
    word = re.sub("(?<=Y)Y", "y", _MARKED_Y.sub("Y", word))
    first, second = _regions(word)
    word = _plural(word)
    if word in KEPT:
        return word
    word = _past(word, first)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"
    ending = _longest(word, SECOND_STEP)
    rest = word[: len(word) - len(ending)]
    if ending and len(rest) >= first and (ending != "ogi" or rest.endswith("l")) and (
            ending != "li" or rest[-1:] in tuple("cdeghkmnrt")):
        word = rest + SECOND_STEP[ending]
    ending = _longest(word, THIRD_STEP)
    rest = word[: len(word) - len(ending)]
    if ending and len(rest) >= (second if ending == "ative" else first):
        word = rest + THIRD_STEP[ending]
    ending = _longest(word, FOURTH_STEP)
    rest = word[: len(word) - len(ending)]
    if ending and len(rest) >= second and (ending != "ion" or rest.endswith(("s", "t"))):
        word = rest
    rest = word[:-1]
    if word.endswith("e") and (len(rest) >= second or (len(rest) >= first and not _ends_short(rest))):
        word = rest
    elif word.endswith("ll") and len(rest) >= second:
        word = rest
    return word.replace("Y", "y")
