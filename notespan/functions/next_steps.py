"""Extract the recommended next step for the lungs, and its follow-up interval, from a text.

A mentioned step is not necessarily recommended: it may be negated, historical, or about another
organ. Each sentence is therefore first encoded with the letter codes from
`notespan.functions.advice_words`. Rewrite rules then remove every negated, historical or unrelated
step, and the remaining steps count only if they are part of a request. "No biopsy is needed, please
repeat the CT in 3 months" is encoded as ``NWA,VFS90T`` and reduces to ``FS90T``. Everything runs as
Spark SQL within a single row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cache, reduce
from itertools import groupby

from notespan.functions import advice_words as words
from notespan.functions.openings import (
    split_alternatives,
    alternation_by_first_letter,
    with_prefix_guard,
)
from notespan.functions.regex import all_matches, regex, replace_all
from notespan.functions.sql import case_when, let, literal, is_in, struct
from notespan.functions.text import phrases

NO_STEP, SCAN, WORKUP = range(3)

# A preamble section ends at the next heading or, failing that, at the end of its sentence.
_SECTION = rf"(?:[^:]*?(?={with_prefix_guard(words.HEADING)})|.*?(?=\.\s|\z))"
_PREAMBLE = f"(?s){with_prefix_guard(f'(?<![a-z]){words.PREAMBLE}')}{_SECTION}"

# Patterns over encoded text: an interval, steps with their attributes, and a list of such steps.
_TIME = "[0-9]++T"
_STEPS = rf"(?:{_TIME})?[LO]{{0,2}}[WSF][WSFL]{{0,8}}+"
_STEP_LIST = rf"{_STEPS}(?:(?:,{_STEPS}){{0,8}},?&{_STEPS}){{0,8}}"

# Rewrite rules for the encoded text, applied in order.
_REWRITE_RULES = (
    # "CT findings suggest infection" is not a recommendation, and "ENT referral" is not lung-related.
    (r"V(?=[^.;]{0,12}[WCSF])", "A"),
    (r"V", "w"),
    (r"(?<=[.;,A&])wC(?![LMW])|(?<![LW])Cw(?![wA]{0,3}[LMW])", "OW"),
    (r"C", "W"),
    # Historical: "prior CT and PET", "was referred", "PET from 2019 was negative".
    (
        rf"(?:(?<=P)BA|B[wL]?)(?:{_TIME})?(?:F?L?(?:W|S{{1,2}})|F)(?:&B?L?[WS](?!A))?",
        "w",
    ),
    (rf"{_STEP_LIST}[wLMO]{{0,3}}N?PB?N?A?", "w"),
    # Negated: "biopsy is not indicated", "no need for CT or PET", "but not PET".
    (rf"{_STEP_LIST}(?:{_TIME})?[wLM]{{0,4}}(?:A?NA++(?![LO]?[WSF])|[A,]?X)", "w"),
    (rf"Nw{{0,2}}(?:A{{1,2}}&?)?w?{_STEP_LIST}(?:{_TIME})?A?", "w"),
    # Specific to another organ: "cardiology referral", "MRI of the liver". E is a non-lung lesion.
    (r"O{1,3}w?M|Mw{0,2}O", "E"),
    (r"OS&W", "OS"),
    (
        rf"(?<!L)(?:F?[OE][WSF]{{1,3}}|[WSF]{{1,3}}w?[OE])(?![,&]?L(?![WS]))(?:A?{_TIME})?",
        "O",
    ),
    # Non-lung indication: "referral is advised for the aneurysm", "liver lesion, suggest MRI".
    (r"(?<=[.;])[^LM.;&]*?[WSF][Aw0-9T]{0,12}[OE][^LM.;&,]*+(?=[.;,])", "O"),
    (r"(?<=[.;])[^LMN.;WSFAOE]*+[OE][^LM.,;A]*+[,;A][^LM.]*+(?=\.)", "O"),
    (r"(?<=\.)[w,]*+E[wE,]*+\.[^LM.]*+(?=\.)", "O"),
)

# A step is requested if its clause has a recommendation cue or an interval, or if it stands alone.
_REQUEST = "|".join(
    [
        r"(?<=[.;])(?=[^.;]*A)[^.;]++",
        rf"{_TIME}L?[WSF]++(?!,[NwL]*M)[^.;]*+",
        rf"{_STEP_LIST}[wLM]{{0,3}},?{_TIME}[^.;]*+",
        rf"(?<=[.;,])(?=[MLS&,]{{0,9}}[WF])M?{_STEP_LIST}(?=[.;,])",
        r"(?<=[.;,])F(?![wL]{0,3}M)[^.;]*+",
    ]
)

# Matches a work-up's interval, which must not be treated as a scan interval.
_WORKUP_TIME = rf"(?<![SF]&L?)W[LMAw]*+{_TIME}(?!L?[SF])|{_TIME}F?L{{0,2}}W"


def extract_recommendation(text: str) -> str:
    """Return a struct of the highest recommended ``step`` and the ``days`` until the next scan.

    The step is `WORKUP` for PET, MRI, tissue sampling, a consultation or a board review, else `SCAN`
    for another scan or any follow-up, else `NO_STEP` (including for null text). Conditional
    recommendations count. ``days`` is the shortest interval, using the upper bound of any range, or
    null if there is none.
    """
    has_scan = "asked RLIKE '[SF]'"
    step = case_when(
        [("contains(asked, 'W')", f"{WORKUP}"), (has_scan, f"{SCAN}")], f"{NO_STEP}"
    )
    periods = all_matches(replace_all("asked", _WORKUP_TIME, ""), "[0-9]+")
    days = f"IF({has_scan}, array_min(CAST({periods} AS array<int>)), NULL)"
    requests = _matches(
        _apply_rewrite_rules(encode_sentences(text), _REWRITE_RULES), _REQUEST
    )
    return let("asked", f"array_join({requests}, '.')", struct(step=step, days=days))


def encode_sentences(text: str) -> str:
    """Encode each sentence that may mention a step, and the previous one if it mentions a lesion."""
    tokens = _matches(
        _apply_rewrite_rules("sentence", words.NORMALIZATION_RULES.items()),
        _build_token_pattern(),
    )
    codes = f"array_join(transform({tokens}, token -> {_encode_token('token')}), '')"

    is_relevant = (
        f"named[i] OR get(named, i + 1) AND sentence RLIKE {literal(words.LESION)}"
    )
    encoded = f"transform(sentences, (sentence, i) -> IF({is_relevant}, {codes}, ''))"
    step_flags = f"transform(sentences, sentence -> sentence RLIKE {literal(_build_stem_pattern())})"
    joined = let("named", step_flags, f"concat('.', array_join({encoded}, '.'), '.')")
    unescaped = rf"replace(lower(coalesce({text}, '')), r'\r\n', '\n')"
    return let("sentences", phrases(replace_all(unescaped, _PREAMBLE, ". ")), joined)


def _build_stem_pattern() -> str:
    """Build a regex for the step stems, grouped by first letter so few are tried on each word."""
    groups = groupby(sorted(words.STEP_STEMS), lambda stem: stem[0])
    alternatives = (
        f"{initial}(?:{'|'.join(stem[1:] for stem in stems)})"
        for initial, stems in groups
    )
    return f"(?<![a-z])(?:{'|'.join(alternatives)})"


@cache
def _build_token_pattern() -> str:
    lexicon_pattern = alternation_by_first_letter(
        split_alternatives("|".join(pattern for _, pattern in words.LEXICON))
    )
    return rf"(?! )(?:(?:{lexicon_pattern})(?!\w)|[0-9.]++ ?[mc]m|\w++|[,;:])"


def _encode_token(token: str) -> str:
    cases = [(is_in(token, ",:"), "','"), (f"{token} = ';'", "';'")]
    cases.append((is_in(token, words.FILLERS), "''"))
    encoded = f"IF(letters = 'T', concat({_period_to_days(token)}, 'T'), letters)"
    return case_when(cases, let("letters", _lookup_token_code(token), encoded))


@cache
def _lookup_token_code(token: str) -> str:
    """Return the code of the first lexicon pattern that matches the whole token, or ``w``.

    To do this in one regex search, a line of all codes in fixed-width cells is appended to the token,
    and each pattern skips ahead to the cell holding its code.
    """
    lexicon = (*words.LEXICON, ("w", ".*"))
    codes = sorted({code for code, _ in lexicon})
    width = max(map(len, codes))
    skip_to_code = alternation_by_first_letter(
        rf"{alternative}\n.{{{width * codes.index(code)}}}"
        for code, term_pattern in lexicon
        for alternative in split_alternatives(term_pattern)
    )
    lookup_line = literal("".join(code.ljust(width) for code in codes))
    pattern = regex(rf"^(?:{skip_to_code})(.{{{width}}})", any_case=False)
    return (
        f"rtrim(regexp_extract(concat({token}, chr(10), {lookup_line}), {pattern}, 1))"
    )


def _period_to_days(period: str) -> str:
    upper_bound_pattern = regex(
        rf"(?<![a-z0-9.])({words.AMOUNT}) ?({words.UNIT})\z", any_case=False
    )
    amount, unit = (
        f"regexp_extract({period}, {upper_bound_pattern}, {group})" for group in (1, 2)
    )
    number = f"coalesce(try_cast({amount} AS double), {_map(words.AMOUNTS)}[{amount}])"
    return f"int(round({number} * {_map(words.UNIT_DAYS)}[left({unit}, 1)]))"


def _map(table: Mapping[str, int]) -> str:
    return (
        f"map({', '.join(f'{literal(key)}, {value}' for key, value in table.items())})"
    )


def _matches(text: str, pattern: str) -> str:
    return f"regexp_extract_all({text}, {regex(pattern, any_case=False)}, 0)"


def _apply_rewrite_rules(text: str, rules: Iterable[tuple[str, str]]) -> str:
    return reduce(lambda acc, rule: replace_all(acc, *rule), rules, text)
