"""Licence notices in documents, found by ordered signature rules.

Every rule is a regular expression over the words of a text in lower case with
single spaces between them. A rule runs only on texts that hold its keyword, a
piece of text that is part of all that the rule matches, with the spaces around.
Where detections overlap, one that lies within a detection of the same or a
better rank is dropped. Everything here is built from Spark SQL functions.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmix.llm.tables import read

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that are always reported: label, keyword, words.
PHRASES = [
    ("cc-by", " cc by ", "cc by"),
    ("gpl", "general public licen", "general public license"),
    ("reserved", "rights reserved", "all rights reserved"),
]

#: Label, keyword, and the name as it is written in notices.
LICENCES = [
    ("apache-1.1", "apache", "apache (software )?licen[cs]e( version)? v?1 1"),
    ("apache-2.0", "apache", "apache( software)?( licen[cs]e)?( version)? v?2( 0)?(?! ([0-9]|web |http |server ))"),
    ("apache", "apache", "apache (software )?licen[cs]e"),
    ("mit", " mit ", "(the )?mit( x11)? licen[cs]e"),
    ("isc", " isc ", "(the )?isc licen[cs]e"),
    ("bsd-2-clause", "bsd", "((simplified|freebsd|2 clause) bsd( licen[cs]e)?|bsd 2 clause( licen[cs]e)?)"),
    ("bsd-3-clause", "bsd", "((new|modified|revised|3 clause) bsd( licen[cs]e)?|bsd 3 clause( licen[cs]e)?)"),
    ("bsd-4-clause", "bsd", "((original|4 clause) bsd( licen[cs]e)?|bsd 4 clause( licen[cs]e)?)"),
    ("bsd", "bsd", "bsd( style)? licen[cs]e"),
    ("gpl-1.0", "general public licen", "(gnu )?general public licen[cs]e( version)? v?1( 0)?"),
    ("gpl-2.0", "general public licen", "(gnu )?general public licen[cs]e( version)? v?2( 0)?( or( at your option)?( any)? later( version)?)?"),
    ("gpl-3.0", "general public licen", "(gnu )?general public licen[cs]e( version)? v?3( 0)?( or( at your option)?( any)? later( version)?)?"),
    ("lgpl-2.1", "lesser general public licen", "(gnu )?lesser general public licen[cs]e( version)? v?2 1( or later)?"),
    ("lgpl-3.0", "lesser general public licen", "(gnu )?lesser general public licen[cs]e( version)? v?3( 0)?( or later)?"),
    ("lgpl", "lesser general public licen", "(gnu )?lesser general public licen[cs]e"),
    ("lgpl-2.0", "library general public licen", "(gnu )?library general public licen[cs]e( version)? v?2( 0)?"),
    ("agpl-3.0", "affero general public licen", "(gnu )?affero general public licen[cs]e( version)?( v?3( 0)?)?"),
    ("mpl-1.1", "mozilla public licen", "mozilla public licen[cs]e( version)? v?1 1"),
    ("mpl-2.0", "mozilla public licen", "mozilla public licen[cs]e( version)? v?2( 0)?"),
    ("epl-1.0", "eclipse public licen", "eclipse public licen[cs]e( version)? v?1( 0)?"),
    ("epl-2.0", "eclipse public licen", "eclipse public licen[cs]e( version)? v?2( 0)?"),
    ("cddl-1.0", "development and distribution licen", "common development and distribution licen[cs]e( version)?( v?1( 0)?)?"),
    ("eupl-1.2", "european union public licen", "european union public licen[cs]e( version)?( v?1 2)?"),
    ("artistic-2.0", "artistic licen", "artistic licen[cs]e( version)? v?2( 0)?"),
    ("artistic-1.0", "artistic licen", "(perl artistic licen[cs]e|(?<=(under|terms of) (the )?)artistic licen[cs]e|artistic licen[cs]e( version)? v?1( 0)?)"),
    ("bsl-1.0", "boost software licen", "boost software licen[cs]e( version)?( v?1( 0)?)?"),
    ("busl-1.1", "business source licen", "business source licen[cs]e( version)?( v?1 1)?"),
    ("sspl-1.0", "server side public licen", "server side public licen[cs]e( version)?( v?1( 0)?)?"),
    ("zlib", "zlib", "(the )?zlib( libpng)? licen[cs]e"),
    ("unlicense", "unlicense", "(the )?unlicense"),
    ("wtfpl", "wtfpl", "(the )?wtfpl( version)?( v?2( 0)?)?"),
    ("psf-2.0", "python software foundation licen", "python software foundation licen[cs]e( version)?( v?2( 0)?)?"),
    ("postgresql", "postgresql licen", "(the )?postgresql licen[cs]e"),
    ("ofl-1.1", "open font licen", "sil open font licen[cs]e( version)?( v?1 1)?"),
    ("odbl-1.0", "database licen", "open (data commons open )?database licen[cs]e( v?1( 0)?)?"),
    ("gfdl", "free documentation licen", "(gnu )?free documentation licen[cs]e( version)?( v?1( [1-3])?)?"),
    ("ms-pl", "microsoft public licen", "microsoft public licen[cs]e"),
    ("cc0-1.0", "cc0", "cc0( 1 0)?( universal)?"),
    ("public-domain", "the public domain", "(released |dedicated |placed )?(in(to)? |to )?the public domain"),
]

#: Label, keyword, and the abbreviations that notices use instead of a name.
ABBREVIATIONS = [
    ("mit", " mit licen", "mit licen[cs]ed"),
    ("apache-2.0", " asl", "asl( version)? ?v?2( 0)?"),
    ("gpl-1.0", " gpl", "(gnu )?gpl( version)? ?v?1( 0)?( only| or( any)? later)?"),
    ("gpl-2.0", " gpl", "(gnu )?gpl( version)? ?v?2( 0)?( only| or( any)? later)?"),
    ("gpl-3.0", " gpl", "(gnu )?gpl( version)? ?v?3( 0)?( only| or( any)? later)?"),
    ("lgpl-2.0", " lgpl", "(gnu )?lgpl( version)? ?v?2( 0)?( only| or( any)? later)?"),
    ("lgpl-2.1", " lgpl", "(gnu )?lgpl( version)? ?v?2 1( only| or( any)? later)?"),
    ("lgpl-3.0", " lgpl", "(gnu )?lgpl( version)? ?v?3( 0)?( only| or( any)? later)?"),
    ("agpl-3.0", " agpl", "(gnu )?agpl( version)? ?v?3( 0)?( only| or( any)? later)?"),
    ("mpl-1.1", " mpl", "mpl( version)? ?v?1 1"),
    ("mpl-2.0", " mpl", "mpl( version)? ?v?2( 0)?"),
    ("epl-1.0", " epl", "epl( version)? ?v?1( 0)?"),
    ("epl-2.0", " epl", "epl( version)? ?v?2( 0)?"),
    ("cddl-1.0", " cddl", "cddl( version)? ?v?1( 0)?"),
    ("eupl-1.2", " eupl", "eupl( version)? ?v?1 2"),
    ("ofl-1.1", " ofl", "ofl( version)? ?v?1 1"),
    ("sspl-1.0", " sspl", "sspl( version)? ?v?1( 0)?"),
    ("gfdl", " gfdl", "gfdl( version)?( ?v?1( [1-3])?)?"),
]

#: Identifiers as they follow "SPDX-License-Identifier:", also within an expression with "or" and "and".
SPDX_IDENTIFIERS = """
    0BSD AFL-2.1 AFL-3.0 AGPL-1.0 AGPL-3.0 Apache-1.0 Apache-1.1 Apache-2.0 APSL-2.0 Artistic-1.0 Artistic-2.0 Beerware
    BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-4-Clause BSL-1.0
    BUSL-1.1 CC-BY-2.0 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0
    CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 CECILL-2.1 CECILL-B CECILL-C CPL-1.0 ECL-2.0 EPL-1.0 EPL-2.0
    EUPL-1.1 EUPL-1.2 FTL GFDL-1.1 GFDL-1.2 GFDL-1.3 GPL-1.0 GPL-2.0 GPL-3.0 HPND ICU IJG IPL-1.0 ISC LGPL-2.0 LGPL-2.1
    LGPL-3.0 Libpng LPL-1.02 LPPL-1.3c MIT MIT-0 MPL-1.0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA ODbL-1.0 OFL-1.1
    OpenSSL OSL-3.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 Ruby SSPL-1.0 Unicode-3.0 Unlicense UPL-1.0 Vim W3C
    WTFPL X11 Zlib ZPL-2.1
""".split()
SPDX_FORM = "(?={0} )(?<=spdx licen[cs]e identifier |spdx licen[cs]e identifier .{{1,40}} (or|and) ){0}( only| or later)?"

#: Label, keyword, and sentences that stand in the text of a licence or in the notice that it asks for.
SENTENCES = [
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsl-1.0", "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "permission to use copy modify", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use in source", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "to endorse or promote products", "neither the name of ([^ ]+ ){1,12}may be used to endorse or promote products"),
    ("bsd-4-clause", "all advertising materials", "all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0", "apache org licenses license 2 0", "apache org licenses license 2 0"),
    ("gpl-2.0", "either version 2 of the license", "gnu general public license as published by the free software foundation either version 2 of the license"),
    ("gpl-3.0", "either version 3 of the license", "gnu general public license as published by the free software foundation either version 3 of the license"),
    ("mpl-2.0", "this source code form is subject", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("zlib", "this software is provided as is", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software released into the public domain"),
]

#: Rank, certainty and surroundings of a name; a notice that grants something outranks a bare name.
FORMS = [
    (1, 0.95, "(licen[cs]ed|released|distributed|published|available|provided|redistributed|covered) (by|under) ((the )?terms (and conditions )?of )?(the )?{}"),
    (1, 0.9, "(subject to|governed by|in accordance with) (the )?(terms (and conditions )?of )?(the )?{}"),
    (2, 0.8, "(see|read|visit|copy of|terms of) (the )?{}"),
    (3, 0.6, "{}"),
]

#: Creative Commons licences share one form of name; their elements and versions are written out below.
CREATIVE_COMMONS = {
    "by": "(by|attribution)",
    "by-sa": "(by sa|attribution share ?alike)",
    "by-nd": "(by nd|attribution no ?deriv(ative)?s?)",
    "by-nc": "(by nc|attribution non ?commercial)",
    "by-nc-sa": "(by nc sa|attribution non ?commercial share ?alike)",
    "by-nc-nd": "(by nc nd|attribution non ?commercial no ?deriv(ative)?s?)",
}
CREATIVE_COMMONS_VERSIONS = ("2.0", "3.0", "4.0")

#: Notices that name no licence: label, keyword, words.
NOTICES = [
    ("copyright", "copyright", "copyright( c)?( [0-9]{4})+"),
    ("copyright", "©", "(copyright )?© ?[0-9]{4}( [0-9]{4})*"),
    ("reserved", "rights reserved", "(some|no) rights reserved"),
    ("no-warranty", "without warranty of any kind", "without warranty of any kind"),
    ("no-warranty", "absolutely no warranty", "(comes with )?absolutely no warranty"),
    ("proprietary", "confidential", "(proprietary and confidential|confidential and proprietary)"),
    ("permission", "permission is hereby granted", "permission is hereby granted( free of charge)?"),
]


def signature_rules() -> list[dict]:
    """All rules in order of rank; each has label, keyword, pattern, rank, certainty, and whether it is always kept."""
    names = LICENCES + ABBREVIATIONS
    for elements, words in CREATIVE_COMMONS.items():
        for version in CREATIVE_COMMONS_VERSIONS:
            spoken = version.replace(".", " ")
            names.append((f"cc-{elements}-{version}", " cc ", f"cc {words} {spoken}"))
            names.append((f"cc-{elements}-{version}", "creative commons ", f"creative commons {words}( [0-9])? {spoken}"))
    rules = [(label, keyword, form.format(name), rank, sure, False) for rank, sure, form in FORMS for label, keyword, name in names]
    for identifier in SPDX_IDENTIFIERS:
        words = identifier.lower().replace("-", " ").replace(".", " ")
        rules.append((identifier.lower(), "spdx licen", SPDX_FORM.format(words), 1, 1.0, False))
    rules += [(label, keyword, words, 1, 0.9, False) for label, keyword, words in SENTENCES]
    rules += [(label, keyword, words, 3, 0.5, False) for label, keyword, words in NOTICES]
    rules += [(label, keyword, words, 4, 0.5, True) for label, keyword, words in PHRASES]
    fields = ("label", "keyword", "pattern", "rank", "certainty", "always")
    return [dict(zip(fields, rule, strict=True)) for rule in sorted(rules, key=lambda r: r[3])]


DETECTIONS_AT_ONCE = 256
RULE_TYPE = "array<struct<label:string,keyword:string,pattern:string,rank:int,certainty:double,always:boolean>>"
DETECTION_TYPE = "array<struct<start:int,upto:int,rank:int,label:string,certainty:double,always:boolean>>"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` names it."""
    return F.transform(F.array(value), body)[0]


def _places(words: Column, holds: Callable[[Column], Column]) -> Column:
    return F.filter(F.transform(words, lambda word, i: F.when(holds(word), i)), lambda i: i.isNotNull())


def _detections(text: Column, rule: Column) -> Column:
    """Where a rule matches, in words; ``upto`` is negative so that of equal starts the longest sorts first."""
    marked = F.regexp_replace(text, F.concat(F.lit("(?<= )("), rule.pattern, F.lit(")(?= )")), F.lit("\u0001$1\u0002"))

    def matches(words: Column) -> Column:
        # the text starts with a space, so its first word is the second part
        starts = _places(words, lambda word: F.startswith(word, F.lit("\u0001")))
        ends = _places(words, lambda word: F.endswith(word, F.lit("\u0002")))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(
                (start - 1).alias("start"),
                (-end).alias("upto"),
                rule.rank.alias("rank"),
                rule.label.alias("label"),
                rule.certainty.alias("certainty"),
                rule.always.alias("always"),
            ),
        )

    none = F.array().cast(DETECTION_TYPE)
    return _bound(marked, lambda m: F.when(F.contains(m, F.lit("\u0001")), _bound(F.split(m, " "), matches)).otherwise(none))


def _kept(ordered: Column) -> Column:
    """Drops detections within one of the same or a better rank, in one pass over them by start and length.

    Appending to an array copies it, so the pass fills one short array after another.
    """

    def add(state: Column, d: Column) -> Column:
        inside = F.exists(F.slice(state.reach, F.lit(1), d["rank"]), lambda upto: upto <= d.upto)
        reach = F.transform(state.reach, lambda upto, i: F.when(i == d["rank"] - 1, F.least(upto, d.upto)).otherwise(upto))
        kept = F.when(d.always | ~inside, F.concat(state.kept, F.array(d))).otherwise(state.kept)
        return F.struct(reach.alias("reach"), kept.alias("kept"))

    none = F.array().cast(DETECTION_TYPE)

    def add_part(state: Column, first: Column) -> Column:
        part = F.aggregate(
            F.slice(ordered, first, F.lit(DETECTIONS_AT_ONCE)), F.struct(state.reach.alias("reach"), none.alias("kept")), add
        )
        return _bound(part, lambda p: F.struct(p.reach.alias("reach"), F.concat(state.parts, F.array(p.kept)).alias("parts")))

    start = F.struct(F.array(*[F.lit(0)] * 4).alias("reach"), F.array().cast(f"array<{DETECTION_TYPE}>").alias("parts"))
    firsts = F.sequence(F.lit(1), F.size(ordered), F.lit(DETECTIONS_AT_ONCE))
    return F.flatten(F.aggregate(firsts, start, add_part).parts)


def with_licences(docs: DataFrame) -> DataFrame:
    """Adds ``n_words`` and ``licences``: what was found, by start, with first word, end, rank, label and certainty.

    Words are runs of letters, digits and characters beyond ASCII. A null or
    empty text has no words and no licences. Columns of ``docs`` with these two
    names are replaced; all others stay as they are.
    """
    rules = signature_rules()
    table = F.from_json(F.lit(json.dumps(rules)), RULE_TYPE)
    keywords = F.array(*[F.lit(k) for k in sorted({r["keyword"] for r in rules})])
    lower = F.concat(F.lit(" "), F.lower(F.coalesce("text", F.lit(""))), F.lit(" "))
    split = docs.select(F.struct("*").alias("row"), F.regexp_replace(lower, BETWEEN_WORDS, " ").alias("words"))
    gated = split.withColumn("keys", F.filter(keywords, lambda keyword: F.contains("words", keyword)))
    ready = F.filter(table, lambda rule: F.array_contains("keys", rule.keyword))
    found = F.array_sort(F.flatten(F.transform(ready, lambda rule: _detections(F.col("words"), rule))))
    none = F.array().cast(DETECTION_TYPE)
    detected = gated.withColumn("found", F.when(F.size("keys") > 0, found).otherwise(none))
    return detected.select(
        *(F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_words", "licences")),
        (_spaces(F.col("words")) - 1).cast("long").alias("n_words"),
        F.when(F.size("found") > 0, _kept(F.col("found"))).otherwise(none).alias("licences"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of the whole ``documents`` table, one row for each document."""
    found = with_licences(read(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("licences", lambda d: d.always)

    def listed(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d.label))), ",")

    starts = F.transform(base, lambda d: d.start.cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        listed(base).alias("base_labels"),
        listed(F.col("licences")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licences", lambda d: d.certainty)), F.lit(0.0)).alias("score"),
    )
