"""Name normalization for lines, operators and stations.

The functions used by staging take and return SQL expression strings, so they can be used in view definitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lower, when

KeywordRules = Mapping[str, Sequence[str]]

SUKHUMVIT_LINE = "BTS Sukhumvit Line"
SILOM_LINE = "BTS Silom Line"
GOLD_LINE = "BTS Gold Line"
BLUE_LINE = "MRT Blue Line"
PURPLE_LINE = "MRT Purple Line"
YELLOW_LINE = "MRT Yellow Line"
PINK_LINE = "MRT Pink Line"
REPORT_TOTAL = "BTS Total"

# Per-source mappings from canonical line name to matching keywords. The first match wins.
MONTHLY_LINE_KEYWORDS: KeywordRules = {BLUE_LINE: ["blue"], PURPLE_LINE: ["purple"]}
FISCAL_LINE_KEYWORDS: KeywordRules = {
    SUKHUMVIT_LINE: ["sukhumvit"],
    SILOM_LINE: ["silom"],
    GOLD_LINE: ["gold"],
    REPORT_TOTAL: ["total"],
}
STATION_LINE_KEYWORDS: KeywordRules = {
    SUKHUMVIT_LINE: ["sukhumvit"],
    SILOM_LINE: ["silom"],
    GOLD_LINE: ["gold"],
    BLUE_LINE: ["blue"],
    PURPLE_LINE: ["purple"],
    YELLOW_LINE: ["yellow"],
    PINK_LINE: ["pink"],
}
REPORT_HEADER_LINE_KEYWORDS: KeywordRules = {
    SUKHUMVIT_LINE: ["sukhumvit", "สุขุมวิท"],
    SILOM_LINE: ["silom", "สีลม"],
    REPORT_TOTAL: ["total", "รวม"],
    GOLD_LINE: ["gold", "ทอง"],
}


def label_by_keyword(text: Column | str, rules: KeywordRules) -> Column:
    """Return the first label with a keyword in ``text`` (case-insensitive), or null if none matches."""
    lower_text = lower(text)
    return coalesce(
        *(
            when(lower_text.contains(keyword), label)
            for label, keywords in rules.items()
            for keyword in keywords
        )
    )


def canonical_line(name: str, rules: KeywordRules) -> str:
    """Return SQL that maps a line name to its canonical form, leaving unmatched names unchanged."""
    cases = (
        f"WHEN contains(lower({name}), '{keyword}') THEN '{line}'"
        for line in rules
        for keyword in rules[line]
    )
    return f"CASE {' '.join(cases)} ELSE {name} END"


def canonical_operator(name: str) -> str:
    """Return SQL that maps the three known operators to their canonical names, leaving others unchanged."""
    return f"""CASE
        WHEN upper({name}) IN ('BTSC', 'BTS') THEN 'BTSC'
        WHEN upper({name}) = 'BEM' THEN 'BEM'
        WHEN contains(upper({name}), 'SRTET') THEN 'SRTET'
        ELSE {name} END"""


def operator_of_line(name: str) -> str:
    """Return SQL that derives the operator from the brand prefix of a line name."""
    return f"CASE WHEN startswith({name}, 'BTS') THEN 'BTSC' WHEN startswith({name}, 'MRT') THEN 'BEM' ELSE 'Other' END"


def title_case(text: str) -> str:
    """Return SQL that capitalizes each alphanumeric token. Spark's ``initcap`` only splits words on spaces."""
    tokens = rf"regexp_extract_all({text}, r'[\pL\pN]+|[^\pL\pN]+', 0)"
    capitalized = (
        r"IF(run RLIKE r'^[\pL\pN]', upper(left(run, 1)) || lower(substr(run, 2)), run)"
    )
    return f"array_join(transform({tokens}, run -> {capitalized}), '')"
