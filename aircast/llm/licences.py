"""Recognise licences by their sentences.

A text is put in a plain form, in which line breaks and comment marks don't
count, and searched for known licence sentences, for grants of the form
"released under" a licence's name, and for SPDX identifiers.  Any subject may
stand before them ("This project is ...").  The sequence of those found is then matched against ordered rules,
longer ones first, and a sentence that a rule has used counts for no other.
Everything is a column expression, so a scan reads each text once and moves none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences by identifier, in plain form: lower case, one space between runs of letters and digits.
SENTENCES = {
    "apache2-short": "licensed under the apache license version 2 0",
    "apache2-header": "licensed under the apache license version 2 0 the license",
    "apache2-may-not": "you may not use this file except in compliance with the license",
    "apache2-copy": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "apache2-spdx": "spdx license identifier apache 2 0",
    "mit-short": "released under the mit license",
    "mit-under": "licensed under the mit license",
    "mit-spdx": "spdx license identifier mit",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the software",
    "gpl3-work": "this work is licensed under the gnu general public license version 3",
    "gpl3-short": "licensed under the gnu general public license version 3",
    "gpl3-spdx": "spdx license identifier gpl 3 0 or later",
    "gpl-hope": "this program is distributed in the hope that it will be useful but without any warranty",
    "gpl-received": "you should have received a copy of the gnu general public license along with this program",
    "bsd-conditions": "redistribution and use in source and binary forms with or without modification are permitted "
                      "provided that the following conditions are met",
    "bsd-no-endorsement": "endorse or promote products derived from this software without specific prior written permission",
    "mpl2": "this source code form is subject to the mozilla public license v 2 0",
    "cc-by-nc4": "licensed under cc by nc 4 0",
    "cc-by4": "licensed under cc by 4 0",
    "cc-by-sa4": "licensed under cc by sa 4 0",
    "all-rights": "all rights reserved",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                 "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                  "hereby granted",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "apache2-title": "apache license version 2 0 january 2004",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "lgpl2-title": "gnu lesser general public license version 2 1 february 1999",
    "lgpl3-title": "gnu lesser general public license version 3 29 june 2007",
    "agpl3-title": "gnu affero general public license version 3 19 november 2007",
    "mpl2-title": "mozilla public license version 2 0 1 definitions",
} | {
    f"{short}{version[0]}-header": f"gnu {kind}general public license as published by the free software foundation "
                                   f"either version {version} of the license"
    for short, kind, versions in (("gpl", "", ("2", "3")), ("lgpl", "lesser ", ("2 1", "3")), ("agpl", "affero ", ("3",)))
    for version in versions
}

_VERSIONED = {
    "GPL": (("gnu general public license", "gnu gpl", "gpl"), ("2", "3")),
    "LGPL": (("gnu lesser general public license", "gnu lgpl", "lgpl"), ("2 1", "3")),
    "AGPL": (("gnu affero general public license", "gnu agpl", "agpl"), ("3",)),
    "Apache": (("apache license", "apache software license", "apache"), ("2",)),
    "MPL": (("mozilla public license", "mpl"), ("2",)),
    "EPL": (("eclipse public license", "epl"), ("1", "2")),
}
_CREATIVE = {"": "", "-NC": " noncommercial", "-SA": " sharealike", "-ND": " noderivatives",
             "-NC-SA": " noncommercial sharealike", "-NC-ND": " noncommercial noderivatives"}


def _names() -> dict[str, str]:
    """Licences by the names and SPDX identifiers that texts use for them, in plain form."""
    out = {"unlicense": "Unlicense", "cc0": "CC0-1.0", "cc0 1 0": "CC0-1.0", "creative commons zero": "CC0-1.0",
           "0bsd": "0BSD", "zlib": "Zlib", "zlib license": "Zlib", "bsl 1 0": "BSL-1.0", "boost software license": "BSL-1.0"}
    for name in ("MIT", "ISC"):
        out |= {name.lower(): name, f"{name.lower()} license": name}
    for k, other in (("2", "simplified"), ("3", "new")):
        out |= dict.fromkeys((f"bsd {k} clause", f"{k} clause bsd", f"{other} bsd"), f"BSD-{k}-Clause")
    for family, (names, versions) in _VERSIONED.items():
        for name in names:
            out[name] = family
            for version in versions:
                number = version if " " in version else f"{version} 0"
                for form in {version, number}:
                    out |= {f"{name} {v}{form}": f"{family}-{number.replace(' ', '.')}" for v in ("", "v", "v ", "version ")}
    for part, words in _CREATIVE.items():
        for version in ("3 0", "4 0"):
            licence = f"CC-BY{part}-{version.replace(' ', '.')}"
            out |= {f"cc by{part.lower().replace('-', ' ')} {version}": licence,
                    f"creative commons attribution{words} {version}": licence}
    return out


#: Licences by name in plain form.
NAMES = _names()

#: Licences and the sentence sequences that show them, in the order in which they are tried.
RULES = [
    ("Apache-2.0", ["apache2-header", "apache2-may-not", "apache2-copy"]),
    ("Apache-2.0", ["apache2-header"]),
    ("Apache-2.0", ["apache2-short"]),
    ("Apache-2.0", ["apache2-spdx"]),
    ("MIT", ["mit-short", "mit-condition"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-under"]),
    ("MIT", ["mit-spdx"]),
    ("MIT", ["mit-condition"]),
    ("GPL-3.0", ["gpl3-work"]),
    ("GPL-3.0", ["gpl3-short"]),
    ("GPL-3.0", ["gpl3-spdx"]),
    *((licence, [header, *rest]) for licence, header in (
        ("GPL-2.0", "gpl2-header"), ("GPL-3.0", "gpl3-header"), ("LGPL-2.1", "lgpl2-header"), ("LGPL-3.0", "lgpl3-header"),
        ("AGPL-3.0", "agpl3-header")) for rest in (["gpl-hope", "gpl-received"], ["gpl-received"], ["gpl-hope"], [])),
    ("GPL", ["gpl-hope", "gpl-received"]),
    ("GPL", ["gpl-received"]),
    ("BSD-3-Clause", ["bsd-conditions", "bsd-no-endorsement"]),
    ("BSD-2-Clause", ["bsd-conditions"]),
    ("MPL-2.0", ["mpl2"]),
    ("CC-BY-NC-4.0", ["cc-by-nc4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa4"]),
    ("CC-BY-4.0", ["cc-by4"]),
    ("Proprietary", ["all-rights"]),
    ("MIT", ["mit-grant"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense"]),
    *((licence, [f"{short}-title"]) for licence, short in (
        ("Apache-2.0", "apache2"), ("GPL-2.0", "gpl2"), ("GPL-3.0", "gpl3"), ("LGPL-2.1", "lgpl2"), ("LGPL-3.0", "lgpl3"),
        ("AGPL-3.0", "agpl3"), ("MPL-2.0", "mpl2"))),
    *((name, [f"named-{name}"]) for name in sorted(set(NAMES.values()))),
]

#: Every known sentence and grant has one of these words.  None spans a gap, so line breaks can't hide them.
CLUES = ("licen", "under", "subject", "copyright", "redistribution", "warranty", "reserved", "hereby", "unencumbered",
         "endorse")

_GRANT = "(?:(?:licensed|released|distributed|available|published|provided) under|subject to) (?:the )?"
#: Words before a grant that take it back.
_DENIED = "(?:not|never|n t|no longer)(?: be| been| currently| yet)? "
_SPDX = "spdx license identifier "


def _any(phrases) -> str:
    return "(?:" + "|".join(sorted(phrases, key=lambda x: (-len(x), x))) + ")(?= |$)"


def plain(text: Column) -> Column:
    """Lower case, with one space for every run of characters other than letters and digits."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def known_sentences(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order; ``named-`` and the licence for one given by name."""
    # "License: MIT" and "license = MIT" say the same as an SPDX line.
    words = plain(F.regexp_replace(F.lower(text), r"(?<![\p{L}\p{N}-])licen[sc]e[\"']?\s*[:=]", f" {_SPDX}"))
    words = F.regexp_replace(words, "(?<![^ ])licence", "license")
    words = F.regexp_replace(words, "(under|subject to) (?:the )?terms (?:and conditions )?of ", "$1 ")
    for _ in range(2):  # each choice of an SPDX expression counts as a line of its own
        words = F.regexp_replace(words, f"({_SPDX}{_any(NAMES)}(?: only| or later)?) (?:or|and) (?={_any(NAMES)})", f"$1 {_SPDX}")
    known = f"(?<![^ ])(?<!{_DENIED})(?:{_any(SENTENCES.values())}|(?:{_GRANT}|{_SPDX}){_any(NAMES)})"
    sentences = F.create_map(*(F.lit(x) for name, sentence in SENTENCES.items() for x in (sentence, name)))
    names = F.create_map(*(F.lit(x) for name, licence in NAMES.items() for x in (name, f"named-{licence}")))
    return F.transform(F.regexp_extract_all(words, F.lit(known), F.lit(0)), lambda x: F.coalesce(
        F.element_at(sentences, x), F.element_at(names, F.regexp_replace(x, f"^(?:{_GRANT}|{_SPDX})", ""))))


def scan_licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licences each whole text states.

    Returns one row per input row: the id, ``sentences`` (identifiers of the
    known sentences in order) and ``licences`` (distinct, in the order of the
    text).  Both are empty for a text that is null or states none.  Reserved
    rights make a text proprietary only if it states no other licence.
    """
    text, low = F.col(text_column), F.lower(F.col(text_column))
    clue = low.contains(CLUES[0])
    for word in CLUES[1:]:
        clue = clue | low.contains(word)
    nothing = F.array().cast("array<string>")
    found = F.when(clue, known_sentences(text)).otherwise(nothing)
    # Each sentence stands between bars of its own, so that neighbouring matches don't compete for one.
    sequence = F.concat_ws("", F.transform("sentences", lambda x: F.concat(F.lit("|"), x, F.lit("|"))))
    for name, sentences in RULES:
        sequence = F.replace(sequence, F.lit("".join(f"|{x}|" for x in sentences)), F.lit(f"<{name}>"))
    stated = F.array_distinct(F.regexp_extract_all(sequence, F.lit("<([^>]+)>"), F.lit(1)))
    return (docs.select(F.col(id_column), found.alias("sentences"))
            .select(id_column, "sentences", F.when(F.size("sentences") > 0, stated).otherwise(nothing).alias("licences"))
            .withColumn("licences", F.when(F.size("licences") > 1, F.array_remove("licences", "Proprietary"))
                        .otherwise(F.col("licences"))))
