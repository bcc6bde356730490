"""Snowball stemming algorithm for Russian, written from the published description.

Used on the distinct vocabulary of a corpus (see :mod:`marketlens.operators.matching`);
a stem is a pure function of its word.
"""

from __future__ import annotations

VOWELS = set("аеиоуыэюя")

# Suffix groups of the algorithm.  Endings in the first list of a pair must
# follow "а" or "я" (which stays); endings in the second list stand alone.
PERFECTIVE_GERUND = (("в", "вши", "вшись"), ("ив", "ивши", "ившись", "ыв", "ывши", "ывшись"))
ADJECTIVE = (
    "ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым", "ом", "его", "ого", "ему",
    "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею",
)
PARTICIPLE = (("ем", "нн", "вш", "ющ", "щ"), ("ивш", "ывш", "ующ"))
REFLEXIVE = ("ся", "сь")
VERB = (
    ("ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют", "ны", "ть", "ешь", "нно"),
    ("ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл", "им", "ым", "ен", "ило",
     "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить", "ыть", "ишь", "ую", "ю"),
)
NOUN = (
    "а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей", "ой", "ий", "й", "иям",
    "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях", "ы", "ь", "ию", "ью", "ю", "ия", "ья", "я",
)
SUPERLATIVE = ("ейш", "ейше")
DERIVATIONAL = ("ост", "ость")


def _regions(word: str) -> tuple[int, int]:
    """Start of RV and of R2."""
    n = len(word)
    rv = next((i + 1 for i, ch in enumerate(word) if ch in VOWELS), n)

    def after_vc(start: int) -> int:
        for i in range(start + 1, n):
            if word[i] not in VOWELS and word[i - 1] in VOWELS:
                return i + 1
        return n

    r1 = after_vc(0)
    r2 = after_vc(r1)
    return rv, r2


def _longest(word: str, start: int, endings) -> str | None:
    best = None
    for e in endings:
        if word.endswith(e) and len(word) - len(e) >= start and (best is None or len(e) > len(best)):
            best = e
    return best


def _remove_grouped(word: str, start: int, groups) -> str | None:
    """Remove the longest ending of two groups; a first-group ending needs a preceding а/я in the region."""
    first, second = groups
    e = _longest(word, start, first + second)
    if e is None:
        return None
    cut = len(word) - len(e)
    if e in first and e not in second:
        if cut - 1 < start or word[cut - 1] not in "ая":
            return None
    return word[:cut]


def _remove(word: str, start: int, endings) -> str | None:
    e = _longest(word, start, endings)
    return word[: len(word) - len(e)] if e is not None else None


def stem(word: str) -> str:
    """The Snowball stem of one lower-case word."""
    if not word:
        return word
    word = word.replace("ё", "е")
    rv, r2 = _regions(word)
    # Step 1
    w = _remove_grouped(word, rv, PERFECTIVE_GERUND)
    if w is not None:
        word = w
    else:
        w = _remove(word, rv, REFLEXIVE)
        if w is not None:
            word = w
        w = _remove(word, rv, ADJECTIVE)
        if w is not None:
            word = w
            p = _remove_grouped(word, rv, PARTICIPLE)
            if p is not None:
                word = p
        else:
            w = _remove_grouped(word, rv, VERB)
            if w is None:
                w = _remove(word, rv, NOUN)
            if w is not None:
                word = w
    # Step 2
    if word.endswith("и") and len(word) - 1 >= rv:
        word = word[:-1]
    # Step 3
    w = _remove(word, r2, DERIVATIONAL)
    if w is not None:
        word = w
    # Step 4
    e = _longest(word, rv, SUPERLATIVE + ("н", "ь"))
    if e in SUPERLATIVE:
        word = word[: -len(e)]
        if word.endswith("нн") and len(word) - 2 >= rv:
            word = word[:-1]
    elif e == "н":
        if word.endswith("нн") and len(word) - 2 >= rv:
            word = word[:-1]
    elif e == "ь":
        word = word[:-1]
    return word
