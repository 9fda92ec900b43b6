"""Sentence-level licence detection using only built-in Spark expressions.

Based on German et al., "A sentence-matching method for automatic license identification of source
code files" (2010): normalised sentences are mapped to the IDs of known licence sentences, and
ordered rules map sequences of IDs to licences. A sentence that only mentions a licence matches no
known pattern and is not reported.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    exists,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillbook.llm.expressions import bind
from tillbook.llm.shards import sanitize_text

# Prefilter: every known sentence contains one of these keywords, so the rest can be skipped.
_LEGAL_WORDS = (
    r"(?i)licen[cs]|right|permission|redistribut|warrant|public\W+domain|creative\W+commons"
    r"|gpl|mpl\W|cc\W+by|cc0|apache|bsd|endorse|under\W+(?:the\W+)?(?:mit|isc)\b"
)
# Terminal punctuation before whitespace or end of text, or a blank or comment-marker-only line.
_SENTENCE_END = r"[.!?](?=\s|$)|\n[ \t\r#*/;-]*+\n"

# Phrases that introduce a licence grant, excluding negated forms.
_GRANT = (
    r"(?:(?<!not |never |longer |n t )(?:licensed|released|distributed|available|published"
    r"|provided) under(?: the terms of)?(?: the| an?)?|spdx license identifier)"
)
_GNU = {
    "AGPL": "(?:gnu affero general public license(?: agpl)?|(?:gnu )?agpl)",
    "LGPL": "(?:gnu (?:lesser|library) general public license(?: lgpl)?|(?:gnu )?lgpl)",
    "GPL": "(?:gnu general public license(?: gpl)?|(?:gnu )?gpl)",
}
_GNU_GRANT = f"(?:{_GRANT}|redistribute it and or modify it under the terms of the)"
_GNU_VERSION = (
    "(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
)
_GNU_VERSIONS = {"AGPL": ("3.0",), "LGPL": ("3.0", "2.1"), "GPL": ("3.0", "2.0")}
_CC_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?derivs|no ?derivatives)",
}


def _build_gnu_patterns() -> dict[str, str]:
    return {
        f"{name}-{version}": (
            f"{_GNU_GRANT} {_GNU[name]}{_GNU_VERSION}{version.removesuffix('.0').replace('.', ' ')}"
        )
        for name, versions in _GNU_VERSIONS.items()
        for version in versions
    }


def _build_creative_commons_patterns() -> dict[str, str]:
    prefix = f"{_GRANT} (?:cc by|creative commons attribution)"
    no_extra_terms = rf"(?! (?:{'|'.join(_CC_TERMS.values())})\b)"
    return {
        "-".join(["CC-BY", *terms]): " ".join([prefix, *map(_CC_TERMS.get, terms)])
        + no_extra_terms
        for terms in ([], ["SA"], ["ND"], ["NC"], ["NC", "SA"], ["NC", "ND"])
    }


# Patterns for normalised sentences that name their licence explicitly.
_GRANTS = {
    "MIT": f"{_GRANT} mit",
    "ISC": f"{_GRANT} isc",
    "Apache-2.0": f"{_GRANT} apache(?: software)?(?: license)? (?:version |v ?)?2",
    "MPL-2.0": (
        f"(?:{_GRANT}|subject to the terms of the) (?:mozilla public license|mpl) "
        "(?:version |v ?)?2"
    ),
    "BSD-2-Clause": f"{_GRANT} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": f"{_GRANT} (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "CC0-1.0": f"{_GRANT} (?:cc0|creative commons zero)",
    "Unlicense": f"{_GRANT} unlicense|unencumbered software released into the public domain",
    **_build_gnu_patterns(),
    **_build_creative_commons_patterns(),
}

# All known sentences by ID: explicit grants, plus boilerplate from the licence texts.
SENTENCE_PATTERNS = {
    **{f"grant:{name}": pattern for name, pattern in _GRANTS.items()},
    "rights-reserved": "all rights reserved",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "above copyright notice and this permission notice shall be included in all",
    "isc-permission": "permission to use copy modify and(?: or)? distribute this software for any",
    "bsd-permission": "redistribution and use in source and binary forms with or without",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "as-is": "software is provided (?:by [a-z0-9 ]{1,80} )?as is",
}
UNKNOWN_SENTENCE = "?"


class Rule(NamedTuple):
    """A sequence of consecutive sentence IDs that identifies a licence."""

    license: str
    sentences: tuple[str, ...]


_BSD_OPENING = ("bsd-permission", "bsd-source", "bsd-binary")

# A rule consumes the sentences it matches, so longer rules must precede the rules they contain.
RULES = (
    Rule("BSD-3-Clause", (*_BSD_OPENING, "bsd-endorsement")),
    Rule("BSD-2-Clause", _BSD_OPENING),
    Rule("MIT", ("mit-permission", "mit-notice")),
    Rule("ISC", ("isc-permission", "as-is")),
    *(Rule(name, (f"grant:{name}",)) for name in _GRANTS),
    Rule("All-Rights-Reserved", ("rights-reserved",)),
)

# Licence families, most restrictive first, each with a regex that matches its licence names.
FAMILIES = {
    "proprietary": "^All-Rights",
    "restricted": "-N[CD]",
    "copyleft": "GPL|MPL|-SA",
    "permissive": ".",
}


def _normalise_sentence(sentence: Column) -> Column:
    """Lowercase, collapse non-alphanumeric runs to a space and respell "licence" as "license"."""
    normalised = lower(regexp_replace(sentence, "[^A-Za-z0-9]+", " "))
    return replace(normalised, lit("licenc"), lit("licens"))


def _match_sentence_ids(sentence: Column) -> Column:
    """Return the matching sentence IDs in text order, or ``UNKNOWN_SENTENCE`` if none match.

    Lines without a full stop are treated as one sentence, so several patterns may match.
    """

    def match_patterns(normalised: Column) -> Column:
        candidates = (
            struct(
                regexp_instr(normalised, lit(rf"\b(?:{pattern})\b")).alias("at"),
                lit(name),
            )
            for name, pattern in SENTENCE_PATTERNS.items()
        )
        matched_ids = sort_array(
            F.filter(array(*candidates), lambda match: match["at"] > 0)
        )["col2"]
        return array_join(matched_ids, " ")

    sentence_ids = when(
        sentence.rlike(_LEGAL_WORDS),
        bind(_normalise_sentence(sentence), match_patterns),
    )
    return bind(
        sentence_ids, lambda ids: when(ids != "", ids).otherwise(UNKNOWN_SENTENCE)
    )


def _build_sentence_sequence(text: Column) -> Column:
    """Return the text's sentence IDs joined by spaces, skipping fragments like clause numbers."""
    sentences = F.filter(
        split(text, _SENTENCE_END), lambda part: part.rlike(r"\p{L}{2}")
    )
    sequence = array_join(transform(sentences, _match_sentence_ids), " ")
    return regexp_replace(sequence, r"\?[ ?]*\?", UNKNOWN_SENTENCE)


def _apply_rules(sequence: Column) -> Column:
    """Return the sorted, distinct licence names of the matching rules.

    "All rights reserved" directly before a grant is treated as part of that grant.
    """

    def apply_rule(acc: Column, rule: Rule) -> Column:
        pattern = rf"(?<!\S)(?:rights-reserved )?\Q{' '.join(rule.sentences)}\E(?!\S)"
        return regexp_replace(acc, pattern, f"={rule.license}")

    licenses = regexp_extract_all(
        reduce(apply_rule, RULES, sequence), lit(r"=(\S+)"), 1
    )
    return sort_array(array_distinct(licenses))


def _strictest_family(licenses: Column) -> Column:
    def match_family(family: str, pattern: str) -> Column:
        return when(exists(licenses, lambda name: name.rlike(pattern)), family)

    return coalesce(*map(match_family, FAMILIES, FAMILIES.values()), lit("none"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add each document's detected ``licenses``, matched sentences and strictest licence family.

    ``license_sentences`` lists the matched sentence IDs in text order, even if they satisfy no
    rule. ``license_family`` is a key of ``FAMILIES``, or ``none`` if no licence is found.
    """
    sentences_df = docs.withColumn(
        "license_sentences", _build_sentence_sequence(sanitize_text())
    )
    licenses_df = sentences_df.withColumn(
        "licenses", _apply_rules(col("license_sentences"))
    )
    matched_ids = regexp_extract_all("license_sentences", lit(r"[^ ?]+"), 0)
    return licenses_df.withColumns(
        {
            "license_sentences": matched_ids,
            "license_family": _strictest_family(col("licenses")),
        }
    )
