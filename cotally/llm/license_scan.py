"""Find license names and grants in documents by ordered signature rules.

A document's text is reduced to its lower-case words.  Signature rules (regular
expressions over the words, each with a keyword) run only where their keyword occurs, and
only in documents that mention licensing at all.  Where detections overlap, one that lies
inside another is suppressed; of two on the same words, the rule listed first wins.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cotally.llm.matches import match_lengths, with_positions
from cotally.llm.storage import corpus, stored

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that always count, wherever their words stand consecutively.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: A text without any of these holds no signature; every rule's keyword contains one.
GATES = ("licen", "public domain", "creative commons", "redistribut", "permission is hereby")


#: Label of a grant whose license is not recognised; it gives way to any other label.
UNNAMED = "unnamed"


#: Short identifiers of licenses, as source files name them in "SPDX-License-Identifier" lines.
SPDX_IDENTIFIERS = """
    0BSD AFL-2.1 AFL-3.0 AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.1 Apache-2.0 APSL-2.0
    Artistic-1.0 Artistic-2.0 BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause
    BSD-3-Clause-Clear BSD-4-Clause BSL-1.0 BUSL-1.1 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-4.0
    CC-BY-NC-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0
    CDDL-1.1 CECILL-2.1 CPL-1.0 ECL-2.0 EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 GFDL-1.3
    GFDL-1.3-only GFDL-1.3-or-later GPL-1.0 GPL-1.0-or-later GPL-2.0 GPL-2.0-only
    GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later HPND ISC LGPL-2.0 LGPL-2.0-only
    LGPL-2.0-or-later LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only
    LGPL-3.0-or-later LPPL-1.3c MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA ODbL-1.0
    OFL-1.1 OpenSSL OSL-3.0 PHP-3.01 PostgreSQL Python-2.0 Ruby SSPL-1.0 Unlicense UPL-1.0 Vim
    W3C WTFPL X11 Zlib ZPL-2.1
"""


class Rule(NamedTuple):
    """A signature: what it says, the words it needs, its pattern and how sure it is."""

    label: str
    keyword: str
    pattern: str
    weight: float


def versioned(label: str, keyword: str, name: str, versions: str) -> list[Rule]:
    """Rules for each version of a license family, most specific first.

    Versions are matched as words: ``2.0`` reads "2 0", and a trailing ``0`` may be absent.
    """
    rules = []
    for version in versions.split():
        major, _, minor = version.partition(".")
        number = f"{major} {minor}" if minor not in ("", "0") else f"{major}(?: 0)?"
        said = rf"{name}(?: (?:version|v))? v?{number}"
        rules += [
            Rule(f"{label}-{version}-or-later", keyword, rf" {said} or (?:any )?later ", 1.0),
            Rule(f"{label}-{version}-only", keyword, rf" {said} only ", 1.0),
            Rule(f"{label}-{version}", keyword, rf" {said} ", 0.95),
        ]
    return rules


def free_software_notices() -> list[Rule]:
    """Rules for the notices that the GNU licenses ask authors to put into their files."""
    rules = []
    for family, kind, versions in (("agpl", "affero ", "3"), ("lgpl", "(?:lesser|library) ", "2 2.1 3"), ("gpl", "", "1 2 3")):
        name = rf"(?:gnu )?{kind}general public licen[sc]e"
        published = r"(?: as published by the free software foundation)?"
        for version in versions.split():
            label = f"{family}-{version}" if "." in version else f"{family}-{version}.0"
            number = version.replace(".", " ") if "." in version else rf"{version}(?: 0)?"
            later = r"or (?:at your option )?any later version"
            rules += [
                Rule(f"{label}-or-later", "general public licen", rf" {name}{published} either version {number} of the licen[sc]e {later} ", 1.0),
                Rule(f"{label}-or-later", "general public licen", rf" {name}{published} version {number}(?: of the licen[sc]e)? {later} ", 1.0),
                Rule(f"{label}-or-later", "general public licen", rf" version {number} of the {name}{published} {later} ", 1.0),
                Rule(f"{label}-only", "general public licen", rf" {name}{published} version {number} of the licen[sc]e(?: only)? ", 0.95),
                Rule(f"{label}-only", "general public licen", rf" version {number} of the {name}{published} ", 0.9),
            ]
    return rules


def identifier_rules() -> list[Rule]:
    """A rule for each short identifier in an SPDX line, alone or joined by "or" and "and"."""
    line = r" spdx licen[sc]e identifier"
    rules = []
    for name in SPDX_IDENTIFIERS.split():
        said = " " + name.lower().replace("-", " ").replace(".", " ")
        # What stands before is looked at only where the identifier's words stand.
        named = rf"{said}(?<={line}{said}|{line}[\S ]{{1,60}} (?:or|and){said}) "
        rules.append(Rule(name.lower(), "spdx licen", named, 1.0))
    return rules


def signature_rules() -> list[Rule]:
    """All rules in order of priority."""
    gpl = r"(?:gnu )?general public licen[sc]e"
    rules = [
        *identifier_rules(),
        *free_software_notices(),
        *versioned("agpl", "affero general public licen", r"(?:gnu )?affero general public licen[sc]e", "1.0 3.0"),
        *versioned("lgpl", "general public licen", r"(?:gnu )?(?:lesser|library) general public licen[sc]e", "2.0 2.1 3.0"),
        *versioned("gpl", "general public licen", gpl, "1.0 2.0 3.0"),
        *versioned("gfdl", "free documentation licen", r"(?:gnu )?free documentation licen[sc]e", "1.1 1.2 1.3"),
        *versioned("apache", "apache licen", r"apache licen[sc]e", "1.0 1.1 2.0"),
        *versioned("apache", "apache software licen", r"apache software licen[sc]e", "1.0 1.1 2.0"),
        *versioned("mpl", "mozilla public licen", r"mozilla public licen[sc]e", "1.0 1.1 2.0"),
        *versioned("epl", "eclipse public licen", r"eclipse public licen[sc]e", "1.0 2.0"),
        *versioned("cddl", "distribution licen", r"common development and distribution licen[sc]e", "1.0 1.1"),
        *versioned("cpl", "common public licen", r"common public licen[sc]e", "0.5 1.0"),
        *versioned("ipl", "ibm public licen", r"ibm public licen[sc]e", "1.0"),
        *versioned("eupl", "european union public licen", r"european union public licen[sc]e", "1.0 1.1 1.2"),
        *versioned("osl", "open software licen", r"open software licen[sc]e", "1.0 1.1 2.0 2.1 3.0"),
        *versioned("afl", "academic free licen", r"academic free licen[sc]e", "1.1 1.2 2.0 2.1 3.0"),
        *versioned("artistic", "artistic licen", r"artistic licen[sc]e", "1.0 2.0"),
        *versioned("bsl", "boost software licen", r"boost software licen[sc]e", "1.0"),
        *versioned("busl", "business source licen", r"business source licen[sc]e", "1.0 1.1"),
        *versioned("sspl", "server side public licen", r"server side public licen[sc]e", "1.0"),
        *versioned("elastic", "elastic licen", r"elastic licen[sc]e", "1.0 2.0"),
        *versioned("ofl", "open font licen", r"(?:sil )?open font licen[sc]e", "1.0 1.1"),
        *versioned("odbl", "open database licen", r"open database licen[sc]e", "1.0"),
        *versioned("odc-by", "commons attribution licen", r"open data commons attribution licen[sc]e", "1.0"),
        *versioned("php", "php licen", r"php licen[sc]e", "3.0 3.01"),
        *versioned("python", "python software foundation licen", r"python software foundation licen[sc]e", "2.0"),
        *versioned("zpl", "zope public licen", r"zope public licen[sc]e", "1.1 2.0 2.1"),
        *versioned("qpl", "q public licen", r"q public licen[sc]e", "1.0"),
        *versioned("npl", "netscape public licen", r"netscape public licen[sc]e", "1.0 1.1"),
        *versioned("apsl", "apple public source licen", r"apple public source licen[sc]e", "1.0 1.1 1.2 2.0"),
        *versioned("cecill", "cecill licen", r"cecill licen[sc]e", "1.0 1.1 2.0 2.1"),
        *versioned("lppl", "latex project public licen", r"latex project public licen[sc]e", "1.0 1.1 1.2 1.3"),
        *versioned("rpl", "reciprocal public licen", r"reciprocal public licen[sc]e", "1.1 1.5"),
        *versioned("mulanpsl", "mulan permissive software licen", r"mulan permissive software licen[sc]e", "1.0 2.0"),
    ]
    for code, words in (
        ("by-nc-sa", r"attribution non ?commercial share ?alike"),
        ("by-nc-nd", r"attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
        ("by-nc", r"attribution non ?commercial"),
        ("by-sa", r"attribution share ?alike"),
        ("by-nd", r"attribution no ?deriv(?:ative)?s?(?: works)?"),
        ("by", r"attribution"),
    ):
        rules += versioned(f"cc-{code}", "creative commons", rf"creative commons {words}(?: (?:international|unported|generic))?(?: public)?(?: licen[sc]e)?", "1.0 2.0 2.5 3.0 4.0")
        rules.append(Rule(f"cc-{code}", "creative commons", rf" creative commons {words} ", 0.8))
    rules += [
        Rule("mit", "permission is hereby", r" permission is hereby granted free of charge to any person obtaining a copy ", 1.0),
        Rule("isc", "licen", r" isc licen[sc]e ", 0.9),
        Rule("bsd", "redistribut", r" redistribution and use in source and binary forms with or without modification are permitted ", 1.0),
        Rule("bsd-4-clause", "licen", r" (?:bsd (?:4|four) clause|original bsd) licen[sc]e ", 0.95),
        Rule("bsd-3-clause", "licen", r" (?:bsd (?:3|three) clause|(?:new|modified|revised) bsd) licen[sc]e ", 0.95),
        Rule("bsd-2-clause", "licen", r" (?:bsd (?:2|two) clause|(?:simplified|free) ?bsd) licen[sc]e ", 0.95),
        Rule("0bsd", "licen", r" (?:0bsd|zero clause bsd|bsd zero clause) licen[sc]e ", 0.95),
        Rule("bsd", "licen", r" bsd (?:style )?licen[sc]e ", 0.85),
        Rule("mit-0", "licen", r" mit no attribution licen[sc]e ", 0.95),
        Rule("mit", "licen", r" (?:mit|expat|x11) (?:style )?licen[sc]e ", 0.9),
        Rule("apache", "apache", r" apache (?:software )?licen[sc]e ", 0.9),
        Rule("agpl", "licen", r" (?:gnu )?affero general public licen[sc]e ", 0.9),
        Rule("lgpl", "licen", r" (?:gnu )?(?:lesser|library) general public licen[sc]e ", 0.9),
        Rule("gpl", "licen", r" (?:gnu )?general public licen[sc]e ", 0.9),
        Rule("mpl", "licen", r" mozilla public licen[sc]e ", 0.9),
        Rule("epl", "licen", r" eclipse public licen[sc]e ", 0.9),
        Rule("zlib", "licen", r" zlib(?: libpng)? licen[sc]e ", 0.9),
        Rule("unlicense", "unlicen", r" (?:the )?unlicense ", 0.9),
        Rule("wtfpl", "public licen", r" do what the fuck you want to public licen[sc]e ", 0.95),
        Rule("cc0-1.0", "creative commons", r" creative commons (?:cc0|zero)(?: 1(?: 0)?)? ", 0.95),
        Rule("public-domain", "public domain", r" (?:released|placed|dedicated|is|are) (?:in|into|to) the public domain ", 0.85),
        Rule("all-rights-reserved", "licen", r" all rights reserved (?:\S+ ){0,12}licen[sc]e ", 0.6),
        Rule("proprietary", "licen", r" (?:proprietary|commercial) licen[sc]e ", 0.7),
        Rule(UNNAMED, "licen", r" (?:released|licen[sc]ed|distributed|available) under (?:the |a |an )?(?:terms of )?(?:\S+ ){0,4}licen[sc]e ", 0.5),
    ]
    # A keyword must itself pass the gate; short product words are tied to "licen".
    return [r if any(g in r.keyword for g in GATES) else r._replace(keyword="licen") for r in rules]


def spaced_words(text: Column) -> Column:
    """The text's lower-case words, each with one space of its own on either side.

    Only A-Z change case.  ``lower`` does just that on pure ASCII text; any other text is
    translated letter by letter.
    """
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )
    return F.concat(F.lit("  "), F.trim(F.regexp_replace(lowered, NOT_A_WORD, "  ")), F.lit("  "))


def _count(text: Column, part: str) -> Column:
    less = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part), F.lit("")))
    return F.floor(less / len(part)).cast("long")


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """One row per document with its license phrases and labels.

    Result: ``doc_id, n_words, n_base`` (places where a phrase stands), ``first_word`` and
    ``last_word`` (smallest and largest word number where one starts, else null),
    ``base_labels``, ``labels`` (both distinct, sorted, comma-joined) and ``score``, the
    weight of the surest detection.  Texts that are null, empty or without words give zero
    counts, null positions, empty labels and score 0.  Each input row gives its own row.
    """
    rules = signature_rules() if rules is None else rules
    texts = corpus(docs).select(
        F.monotonically_increasing_id().alias("row_no"), "doc_id", spaced_words(F.col("text")).alias("words")
    )
    words = F.col("words")
    n_words = F.when(F.octet_length(words) == 4, F.lit(0)).otherwise(_count(words, "  ") - 1).cast("long")
    counted = texts.withColumn("n_words", n_words)
    found = {phrase: " " + phrase.replace(" ", "  ") + " " for phrase in PHRASES}
    licensed = words.contains(" license ")
    here = {p: F.when(licensed & words.contains(s), F.lit(True)) for p, s in found.items()}
    counts = [F.when(here[p], _count(words, s)).otherwise(0) for p, s in found.items()]
    firsts = [F.when(here[p], _count(F.substring_index(words, s, 1), "  ")) for p, s in found.items()]
    lasts = [
        F.when(here[p], F.col("n_words") - _count(F.substring_index(words, s, -1), "  ") - len(p.split()))
        for p, s in found.items()
    ]
    labels = F.array_sort(F.array_compact(F.array(*[F.when(here[p], F.lit(PHRASES[p])) for p in found])))
    gated = F.lit(False)
    for gate in GATES:
        gated = gated | words.contains(gate.replace(" ", "  "))
    base = counted.select(
        "row_no",
        "doc_id",
        "n_words",
        sum(counts[1:], counts[0]).cast("long").alias("n_base"),
        F.least(*firsts).alias("first_word"),
        F.greatest(*lasts).alias("last_word"),
        labels.alias("base"),
        F.when(gated, _detections(F.replace(words, F.lit("  "), F.lit(" ")), rules)).alias("detections"),
    )
    return _resolved(base, rules)


def _detections(text: Column, rules: list[Rule]) -> Column:
    """Match lengths of every rule whose keyword the text holds."""
    table = F.array(
        *[
            F.struct(F.lit(i).alias("rule"), F.lit(r.keyword).alias("keyword"), F.lit(r.pattern.rstrip(" ") + "(?= )").alias("pattern"))
            for i, r in enumerate(rules)
        ]
    )
    # The look-ahead gives back the closing space, which may open the next match.
    return F.filter(
        F.transform(
            F.filter(table, lambda r: F.contains(text, r["keyword"])),
            lambda r: F.struct(r["rule"].alias("rule"), match_lengths(text, r["pattern"]).alias("lengths")),
        ),
        lambda d: F.size(d["lengths"]) > 1,
    )


def _resolved(base: DataFrame, rules: list[Rule]) -> DataFrame:
    """Suppress contained detections and attach the labels that stay to their documents.

    Only match lengths of the few documents with detections are shuffled, never texts.
    """
    base = stored(base, "license-detections")
    weights = F.array(*[F.lit(r.weight) for r in rules])
    names = F.array(*[F.lit(r.label) for r in rules])
    each = base.where(F.size("detections") > 0).select("row_no", F.explode("detections").alias("d"))
    spans = with_positions(
        each.select("row_no", F.col("d.rule").alias("rule"), F.col("d.lengths").alias("lengths")),
        ["row_no", "rule"],
    )
    before = (
        Window.partitionBy("row_no")
        .orderBy("start_at", F.desc("end_at"), "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    kept = spans.withColumn("covered_to", F.max("end_at").over(before)).where(
        F.col("covered_to").isNull() | (F.col("end_at") > F.col("covered_to"))
    )
    labelled = kept.groupBy("row_no").agg(
        F.collect_set(F.get(names, F.col("rule"))).alias("more"),
        F.max(F.get(weights, F.col("rule"))).alias("weight"),
    )
    labels = F.array_sort(F.array_union("base", F.coalesce("more", F.array().cast("array<string>"))))
    phrase_weight = F.when(F.size("base") > 0, F.lit(0.9)).otherwise(F.lit(0.0))
    return base.join(labelled, "row_no", "left").select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_distinct("base"), ",").alias("base_labels"),
        F.array_join(F.when(F.size(labels) > 1, F.array_remove(labels, UNNAMED)).otherwise(labels), ",").alias("labels"),
        F.greatest(phrase_weight, F.coalesce("weight", F.lit(0.0))).alias("score"),
    )
