"""Recommendation vocabulary and the tag that represents each token class in an outline.

    W  work-up                 A  recommendation, either side   L  lung term
    C  consultation            V  recommends what follows       O  other organ or condition
    S  scan                    N  negates what follows          M  lesion
    F  follow-up               X  negates what precedes         &  conjunction (and, or)
    T  interval, preceded by   B  marks what follows as past    ;  clause boundary
       its length in days      P  marks what precedes as past   w  any other word

All patterns expect lowercase text. `LEXICON` patterns are applied after `NORMALIZATION_RULES`.
"""

from __future__ import annotations

from notespan.vocabulary import NUMBER_WORDS

# Values of spelled-out amounts, and days per unit keyed by the unit's first letter.
AMOUNTS = {word: number for number, word in enumerate(NUMBER_WORDS, 1)}
AMOUNTS |= {"a": 1, "an": 1, "next": 1, "every": 1, "twentyfour": 24, "thirty": 30}
AMOUNTS |= {"thirtysix": 36, "sixty": 60, "ninety": 90}
UNIT_DAYS = {"d": 1, "w": 7, "m": 30, "y": 365}

AMOUNT = rf"(?:[0-9]{{1,3}}(?:\.[0-9])?|{'|'.join(AMOUNTS)})"
UNIT = "(?:day|w(?:ee)?k|mo(?:nth)?|mth|y(?:ea)?r)s?"
_PERIOD = rf"(?:{AMOUNT} ?(?:(?:{UNIT} )?to |or | ))?{AMOUNT} ?{UNIT}"
_DATE = r"(?:[a-z]{3,9} )?(?:[0-9]{1,2}[/ ]){0,2}(?:19|20)[0-9]{2}|[0-9]{1,2}(?:/[0-9]{1,2}){1,2}"

# Regex replacements that normalize spelling variants, applied in order.
NORMALIZATION_RULES = {
    r"(?:\s|[-‐-―()]|q(?=[0-9]))++": " ",
    r"(twenty|thirty) (?=four|six)": "$1",
    r"(?:semi|bi) ?annual(?:ly)?|half (?:a )?year(?:ly)?": "6 month",
    r"annual(?:ly)?|yearly": "1 year",
    rf"between ({AMOUNT}) and": "$1 to",
    # Unlike a range, "at 3, 9 and 24 months" lists several intervals; only the first matters.
    rf"(?<= )({AMOUNT})(?:, {AMOUNT}){{0,4}},? and {AMOUNT}(?= {UNIT})": "$1",
}

# PREAMBLE matches headings for why and how the study was done; HEADING matches any heading.
PREAMBLE = "(?:exam(?:ination)?|procedure|history|indications?|reason|comparisons?|technique) ?:"
HEADING = r"(?:\n[a-z ]{1,30}|findings|impression|conclusion|recommendations?|plan) ?:"

# Word stems for follow-up actions and their timing.
STEP_STEMS = (
    r"""pet mr posit magnet biops fna ebus needle sampl bronchos direct work\W*up
    tissue\W+[dcp] histol pathol consult refer board confer mdt pulmon(?:ol|ary\W+(?:med|eva|cli))
    oncol surg ldct hrct ct comput scan imaging exam stud screen radiog ray xray cxr follow fu\b
    f/u f-u repeat surveil monitor return re\W?(?:biops|check|scan|screen|imag|assess|evaluat)
    timing""".split()
)

_LUNG_WORKUP = (
    r"pet(?: ?/? ?(?:ct|mri?))?(?: scan| imaging| study)?|positron emission tomography|ebus"
    r"|bronchoscop\w+|pulmonolog(?:y|ist)|pulmonary (?:medicine|evaluation|clinic)"
    r"|thoracic surge(?:ry|on)"
)
_WORKUP = (
    r"(?:mri?|magnetic resonance)(?: scan| imaging| study)?|direct visuali[sz]ation|work ?up"
    r"|(?:(?:ct|image|ultrasound) guided )?(?:(?:re)?biops\w+|fna|needle aspiration|sampl\w+)"
    r"|(?:tissue|histolog\w+|patholog\w+) (?:diagnosis|confirmation|correlation|proof)"
    r"|(?:tumou?r |nodule |case )?(?:board|conference)|mdt|oncolog(?:y|ist)"
    r"|surgical (?:opinion|evaluation)"
)
_SCAN = (
    r"(?:hr)?cts?|computed tomography|scans?|imaging|exam(?:ination)?s?|stud(?:y|ies)"
    r"|screen(?:ing)?|radiographs?|x ?rays?"
)
_FOLLOWUP = (
    r"follow(?: ?up| with| in| by| per| closely)|f[/ ]?u|repeat(?:ing)?|surveillance|return"
    r"|monitor(?:ing)?|re ?(?:check|scan|screen|imag(?:e|ing)|assess(?:ment)?|evaluat(?:e|ion))"
    r"|be (?:followed(?: up)?|monitored|repeated|re ?(?:checked|imaged|assessed|evaluated))"
)
_RECOMMENDATION_CUE = (
    r"recommend\w*|advis\w+|suggested|considered|should|must|ought|timing|need(?:s|ed)?|necessary"
    r"|requir\w+|warrant\w*|indicated|proposed|urged|encouraged|planned|scheduled|due|optional\w*"
    r"|prudent|reasonable|appropriate|helpful|useful|beneficial"
    r"|(?:may|might|can|could|would|will) be (?:performed|obtained|done|pursued|of \w+)"
)
_RECOMMENDATION_VERB = (
    r"suggest|consider(?:ation)?|please|continue[ds]?|resume|plan|indication|merits?|benefit from"
    r"|obtain|order|schedule|arrange|book|perform|proceed|propose|urge|encourage|next|attention"
    r"|(?:evaluate|assess|correlate|confirm) with|(?:review|present|discuss\w*) (?:at|in)"
)
_NON_LUNG_TERM = (
    r"(?:para)?thyroid\w*|cardi\w+|coronary|heart|(?:thoracic )?aort\w+|aneurysm\w*|vascular"
    r"|hypertension|diabetes|(?:smoking|tobacco) cessation|(?:ad)?renal|kidneys?|urolog\w+"
    r"|nephrolog\w+|liver|hepat\w+|pancrea\w+|splee?n\w*|gall ?bladder|biliary|gastr\w+"
    r"|o?esophag\w+|colon\w*|bowel|abdom\w+|pelvi[sc]|breasts?|brain|head|neck|neuro\w+"
    r"|(?:thoracic )?spin(?:e|al)|vertebra\w*|bones?|osseous|ribs?|orthop\w+|shoulders?|knees?"
    r"|endocrin\w+|dermatolog\w+|skin|prostat\w+|ovar\w+|gyn\w+|nutrition\w*|genetics?"
)
_LUNGS = r"lungs?|pulmonary|chest|thora(?:x|cic)|[rl][uml]l|lingula|(?:upper|middle|lower) ?lobes?"
LESION = r"nodul\w+|mass(?:es)?|lesions?|opacit\w+|tumou?rs?"

# Cues that a nodule is adjacent to a structure rather than part of it.
ADJACENCY_CUE = r"(?:(?:abut|contact|invad|encas|touch)\w*|(?:adjacent|next|close)\s+to|near|along|behind)"

# Untagged stop words: connectives and qualifiers must not separate an action from its negation.
FILLERS = (
    """a an the is are be of for to in at with within by we i do does any this it either
    routine further additional dedicated specific immediate urgent prompt longer other short term
    interval close low dose contrast enhanced diagnostic fdg tissue needle core percutaneous
    surgical multidisciplinary amenable candidate currently protocol specialist outpatient
    management evaluation treatment staging opinion clinic service""".split()
)

# (tags, pattern) pairs. The first match takes precedence.
LEXICON = (
    ("w", rf"{ADJACENCY_CUE} the (?:\w+ )?(?:{_NON_LUNG_TERM})|due to|to suggest"),
    (
        "w",
        rf"(?:stable|stability|unchanged|present) (?:for|over) (?:\w+ ){{0,2}}?{_PERIOD}",
    ),
    (
        "w",
        rf"{_PERIOD} old|lung ?rads\W*recommendation|biopsy (?:site|tract|clip|marker)s?",
    ),
    (
        "",
        r"(?:with(?:out)?|non) ?(?:iv )?contrast|without delay|not? (?:later|more) than",
    ),
    ("P", rf"{_PERIOD} (?:ago|earlier|back|prior)|last (?:week|month|year)"),
    (
        "P",
        rf"(?:from|of|dated) (?:{_DATE})|(?:show|reveal|confirm|yield)(?:s|ed|ing)|proven?",
    ),
    (
        "P",
        r"demonstrat(?:es|ed|ing)|negative|positive|avid|non ?diagnostic|results?|tolerated",
    ),
    ("PB", r"w(?:as|ere)|ha(?:s|ve|d) (?:not )?been"),
    ("T", _PERIOD),
    (
        "B",
        r"previous(?:ly)?(?: (?:recommend|advis|suggest)ed)?|prior(?! to)|recent|outside|last",
    ),
    (
        "B",
        r"earlier|old|baseline|current|today'?s|this is|history of|s/p|post|underwent|had",
    ),
    (
        "B",
        r"lost to|(?:stable|unchanged|seen|noted|visible|resolved|larger|smaller) (?:at|on)",
    ),
    ("B", r"since|compar\w+ (?:to|with)"),
    ("BS", r"this (?:follow ?up|ct|scan|exam(?:ination)?|study|screening)"),
    (
        "X",
        r"unnecessary|unwarranted|contraindicated|not (?:feasible|possible|safe)|omitted|none",
    ),
    ("XN", r"(?:declin|refus)e[ds]|deferred|cancell?ed|discontinued"),
    ("NA", r"(?:should|would|could|can|will|must|need) ?not(?: be)?|unlikely to"),
    ("N", r"not?|\w+n't|neither|never|without|avoid|defer|discontinue|stop|against"),
    ("N", r"rather than|instead of|too small"),
    ("LW", _LUNG_WORKUP),
    ("W", _WORKUP),
    ("C", r"consult\w*|refer(?:ral|red)?"),
    ("F", _FOLLOWUP),
    ("LS", r"ldcts?|cxr"),
    ("OS", r"ultraso\w+|sonogra\w+|mammogra\w+|echo\w*|colonoscopy|dexa"),
    ("S", _SCAN),
    (
        "A",
        rf"{_RECOMMENDATION_CUE}|further (?:evaluat|assess|characteri[sz])\w*|to follow(?! )",
    ),
    ("V", _RECOMMENDATION_VERB),
    ("O", _NON_LUNG_TERM),
    ("L", _LUNGS),
    ("M&", rf"(?:{LESION}) (?:with|causing)"),
    ("M", LESION),
    ("&", r"and(?:/or)?|n?or|as well as"),
    (
        ";",
        r"but|however|so|therefore|if|unless|which|because|as|given|although|then|otherwise",
    ),
)
