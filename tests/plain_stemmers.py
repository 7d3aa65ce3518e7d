"""Pure-Python reference implementations of the Porter and Porter2 stemmers, used to verify the Spark expressions."""

VOWELS = "aeiouy"


def _table(text):
    return dict(entry.split(">") for entry in text.split())


# The suffix rules of the published algorithms, as "suffix>replacement".
STEP_2 = _table(
    "ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent ousli>ous ization>ize "
    "ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble"
)
STEP_3 = _table("icate>ic ative> alize>al iciti>ic ical>ic ful> ness>")
STEP_4 = _table(
    "al> ance> ence> er> ic> able> ible> ant> ement> ment> ent> ion> ism> ate> iti> ous> ive> ize>"
)
SPECIAL_CASES = _table(
    "skis>ski skies>sky dying>die lying>lie tying>tie idly>idl gently>gentl ugly>ugli early>earli only>onli "
    "singly>singl sky>sky news>news howe>howe atlas>atlas cosmos>cosmos bias>bias andes>andes"
)
REQUIRED_PRECEDING_LETTERS = {"ion": "st", "ogi": "l", "li": "cdeghkmnrt"}


def _mark_y(word):
    marked = ""
    for letter in word:
        marked += (
            "Y" if letter == "y" and (not marked or marked[-1] in VOWELS) else letter
        )
    return marked


def _cv_pattern(word):
    return "".join("v" if letter in VOWELS else "c" for letter in word)


def _measure(stem):
    return _cv_pattern(stem).count("vc")


def _ends_cvc(stem):
    return _cv_pattern(stem).endswith("cvc") and stem[-1] not in "wxY"


def _split_suffix(word, suffixes):
    suffix = max(
        (suffix for suffix in suffixes if word.endswith(suffix)), key=len, default=""
    )
    return word.removesuffix(suffix), suffix


def _replace(word, rules, condition):
    stem, suffix = _split_suffix(word, rules)
    if (
        suffix
        and condition(stem, suffix)
        and stem[-1] in REQUIRED_PRECEDING_LETTERS.get(suffix, stem)
    ):
        return stem + rules[suffix]
    return word


def porter(word):
    plural_rules = {"sses": "ss", "ies": "i", "ss": "ss", "s": "", "": ""}
    stem, suffix = _split_suffix(_mark_y(word), plural_rules)
    word = stem + plural_rules[suffix]

    stem, suffix = _split_suffix(word, ["eed", "ed", "ing"])
    if suffix == "eed":
        word = stem + "ee" if _measure(stem) > 0 else word
    elif suffix and "v" in _cv_pattern(stem):
        if stem.endswith(("at", "bl", "iz")) or (
            _measure(stem) == 1 and _ends_cvc(stem)
        ):
            word = stem + "e"
        else:
            word = (
                stem[:-1]
                if stem.endswith(stem[-1] * 2) and stem[-1] not in VOWELS + "lsz"
                else stem
            )
    if word.endswith(("y", "Y")) and "v" in _cv_pattern(word[:-1]):
        word = word[:-1] + "i"

    word = _replace(word, STEP_2 | {"eli": "e"}, lambda stem, _: _measure(stem) > 0)
    word = _replace(word, STEP_3, lambda stem, _: _measure(stem) > 0)
    word = _replace(word, STEP_4 | {"ou": ""}, lambda stem, _: _measure(stem) > 1)
    word = _replace(
        word, {"e": ""}, lambda stem, _: _measure(stem) > int(_ends_cvc(stem))
    )
    if word.endswith("ll") and _measure(word) > 1:
        word = word[:-1]
    return word.replace("Y", "y")


def porter2(word):
    if len(word) < 3 or word in SPECIAL_CASES:
        return SPECIAL_CASES.get(word, word)
    word = _mark_y(word.removeprefix("'"))

    def find_region_start(start):
        index = _cv_pattern(word).find("vc", start)
        return index + 2 if index >= 0 else len(word)

    def ends_in_short_syllable(stem):
        return _ends_cvc(stem) or _cv_pattern(stem) == "vc"

    r1 = next(
        (
            len(prefix)
            for prefix in ("gener", "commun", "arsen")
            if word.startswith(prefix)
        ),
        find_region_start(0),
    )
    r2 = find_region_start(r1)

    word = _split_suffix(word, ["'", "'s", "'s'"])[0]
    stem, suffix = _split_suffix(word, ["sses", "ied", "ies", "us", "ss", "s"])
    if suffix == "sses":
        word = stem + "ss"
    elif suffix in ("ied", "ies"):
        word = stem + ("i" if len(stem) > 1 else "ie")
    elif suffix == "s" and "v" in _cv_pattern(stem[:-1]):
        word = stem
    if word in (
        "inning",
        "outing",
        "canning",
        "herring",
        "earring",
        "proceed",
        "exceed",
        "succeed",
    ):
        return word

    stem, suffix = _split_suffix(word, ["eed", "eedly", "ed", "edly", "ing", "ingly"])
    if suffix.startswith("eed"):
        word = stem + "ee" if len(stem) >= r1 else word
    elif suffix and "v" in _cv_pattern(stem):
        if stem.endswith(("at", "bl", "iz")) or (
            len(stem) == r1 and ends_in_short_syllable(stem)
        ):
            word = stem + "e"
        else:
            word = (
                stem[:-1]
                if stem.endswith(stem[-1] * 2) and stem[-1] in "bdfgmnprt"
                else stem
            )
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"

    step_2 = STEP_2 | _table("bli>ble ogi>og fulli>ful lessli>less li>")
    step_3 = STEP_3 | _table("tional>tion ational>ate")
    word = _replace(word, step_2, lambda stem, _: len(stem) >= r1)
    word = _replace(
        word,
        step_3,
        lambda stem, suffix: len(stem) >= (r2 if suffix == "ative" else r1),
    )
    word = _replace(word, STEP_4, lambda stem, _: len(stem) >= r2)
    stem = word[:-1]
    drop_final_e = word.endswith("e") and (
        len(stem) >= r2 or (len(stem) >= r1 and not ends_in_short_syllable(stem))
    )
    if drop_final_e or (word.endswith("ll") and len(stem) >= r2):
        word = stem
    return word.replace("Y", "y")
