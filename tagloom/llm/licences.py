"""Finding software and content licences by their sentences.

A text is split into sentences, each normalised to lower-case words.  A sentence
that a known licence contains gets that sentence's identifier; all others are
passed over.  Where a licence names its holder, any words fit.  A licence is
recognised when the identifiers of its rule occur in their order.  Licences share
sentences, and their order and company tell them apart: a rule that is part of a
longer one counts only where the longer one does not match.  Who or what "is licensed" does
not matter, and ``SPDX-License-Identifier`` marks count as sentences too.

Everything is one projection of built-in functions over a table of sentences that
is fixed in size.  Texts that contain none of the words that every known sentence
has one of are not split.

Defined cases: a null or empty text has no licence.  Sentences may wrap over
lines, also behind comment signs.  Repeated rows get equal results; extra columns
are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Identifier -> sentence, as the licences and their usual notices have it; <holder> and <work>
# stand for any words.
SENTENCES = {
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this '
                 'software and associated documentation files (the "Software"), to deal in the Software '
                 'without restriction, including without limitation the rights to use, copy, modify, merge, '
                 'publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons '
                 'to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-keep": "The above copyright notice and this permission notice shall be included in all copies or "
                "substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
                 "without fee is hereby granted, provided that the above copyright notice and this "
                 "permission notice appear in all copies.",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software:",
    "gpl3-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License "
                  "as published by the Free Software Foundation, either version 3 of the License, or (at your "
                  "option) any later version.",
    "gpl2-grant": "you can redistribute it and/or modify it under the terms of the GNU General Public License "
                  "as published by the Free Software Foundation; either version 2 of the License, or (at your "
                  "option) any later version.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are "
                 "permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of "
                  "conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of "
                  "conditions and the following disclaimer in the documentation and/or other materials "
                  "provided with the distribution.",
    "bsd-names": "Neither the name of <holder> nor the names of its contributors may be used to "
                 "endorse or promote products derived from this software without specific prior written "
                 "permission.",
    "bsd-author": "The name of <holder> may not be used to endorse or promote products derived from this "
                  "software without specific prior written permission.",
    "bsd-adverts": "All advertising materials mentioning features or use of this software must display the "
                   "following acknowledgement:",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-notice": "Licensed under CC0 1.0.",
    "cc0-waiver": "To the extent possible under law, <holder> has waived all copyright and related or "
                  "neighboring rights to <work>.",
    "lgpl3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "apache-title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "gpl3-title": "GNU General Public License Version 3, 29 June 2007",
    "gpl2-title": "GNU General Public License Version 2, June 1991",
    "mpl-title": "Mozilla Public License Version 2.0",
    "boost-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "boost-notice": "Distributed under the Boost Software License, Version 1.0.",
    "bsd2-notice": "Licensed under the BSD 2-Clause License.",
    "bsd3-notice": "Licensed under the BSD 3-Clause License.",
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
}
# (licence, identifiers in their order)
RULES = (
    ("MIT", ("mit-notice",)),
    ("MIT", ("mit-notice-2",)),
    ("MIT", ("mit-grant", "mit-keep")),
    ("ISC", ("isc-grant",)),
    ("Apache-2.0", ("apache-notice",)),
    ("Apache-2.0", ("apache-grant", "apache-comply")),
    ("GPL-3.0", ("gpl3-notice",)),
    ("GPL-3.0-or-later", ("gpl3-grant",)),
    ("GPL-2.0-or-later", ("gpl2-grant",)),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-author")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-adverts", "bsd-names")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-adverts", "bsd-author")),
    ("MPL-2.0", ("mpl-grant",)),
    ("CC-BY-4.0", ("cc-by",)),
    ("CC-BY-SA-4.0", ("cc-by-sa",)),
    ("CC-BY-NC-4.0", ("cc-by-nc",)),
    ("Unlicense", ("unlicense",)),
    ("CC0-1.0", ("cc0-title",)),
    ("CC0-1.0", ("cc0-notice",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("LGPL-3.0", ("lgpl3-title",)),
    ("Apache-2.0", ("apache-title",)),
    ("GPL-3.0", ("gpl3-title",)),
    ("GPL-2.0", ("gpl2-title",)),
    ("MPL-2.0", ("mpl-title",)),
    ("BSL-1.0", ("boost-title",)),
    ("BSL-1.0", ("boost-notice",)),
    ("BSD-2-Clause", ("bsd2-notice",)),
    ("BSD-3-Clause", ("bsd3-notice",)),
)


def _versions() -> Iterator[tuple[str, str, str]]:
    """(licence, identifier, sentence) of the GNU and Creative Commons licences, whose notices
    differ in names and versions only."""
    for short, kind, version in (("GPL", "", "2.0"), ("GPL", "", "3.0"), ("LGPL", "Library ", "2.0"),
                                 ("LGPL", "Lesser ", "2.1"), ("LGPL", "Lesser ", "3.0"), ("AGPL", "Affero ", "3.0")):
        licence, number = f"{short}-{version}", version.removesuffix(".0")
        name = licence.lower().replace(".", "-")
        gnu = f"the GNU {kind}General Public License"
        terms = f"you can redistribute it and/or modify it under the terms of {gnu}"
        by = "as published by the Free Software Foundation"
        yield licence, f"{name}-notice", f"This work is licensed under {gnu}, version {number}."
        for mark, end in ((",", ""), (";", "-2")):
            yield (f"{licence}-or-later", f"{name}-later{end}", f"{terms} {by}{mark} either version {number} of "
                   "the License, or (at your option) any later version.")
            yield f"{licence}-only", f"{name}-only{end}", f"{terms} {by}{mark} version {number}."
            yield f"{licence}-only", f"{name}-only-of{end}", f"{terms} {by}{mark} version {number} of the License."
        yield f"{licence}-only", f"{name}-only-3", f"{terms} version {number} {by}."
        yield (f"{licence}-only", f"{name}-only-4",
               f"{terms.replace('terms', 'terms and conditions')}, version {number}, {by}.")
    for rights, words in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"),
                          ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                          ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
        for version, port in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"),
                              ("4.0", "International")):
            licence = f"CC-{rights}-{version}"
            name = licence.lower().replace(".", "-")
            full = words if version == "4.0" else words.replace("NoDerivatives", "NoDerivs")
            yield licence, name, f"Licensed under CC {rights} {version}."
            yield licence, f"{name}-work", f"This work is licensed under CC {rights} {version}."
            yield (licence, f"{name}-name",
                   f"This work is licensed under a Creative Commons {full} {version} {port} License.")


MORE = [row for row in _versions() if row[2] not in SENTENCES.values()]
SENTENCES |= {name: sentence for _, name, sentence in MORE}
RULES += tuple((licence, (name,)) for licence, name, _ in MORE)
# Marks in source files name licences by these identifiers.
RULES += tuple((licence, (f"spdx-{licence.lower().replace('.', '-')}",)) for licence in dict(RULES))
MARKED = {licence: wanted[0] for licence, wanted in RULES if wanted[0].startswith("spdx-")}
# Every known sentence contains one of these, in any case.
HINTS = ("licen", "permi", "redistribut", "copyright", "free software", "public domain", "cc0",
         "advertising materials")

# A sentence ends at a stop followed by white space, at an empty line, and at a line end
# after anything but a letter, digit, comma or bracket: such a line is not wrapped.  It also
# ends before a line that opens with the first two words of a known sentence.
OPENINGS = "|".join(sorted({r"\W+".join(text.split()[:2]) for text in SENTENCES.values()}))
BREAKS = (r"(?<=[.;:!?])\s+|\n\s*\n|(?<=[^\p{L}\p{N},()\s])[ \t]*\n"
          rf"|\n(?=[^\p{{L}}\n]*(?:{OPENINGS})\b)")


def normalised(text: str) -> str:
    return " ".join(re.findall("[a-z0-9]+", text.lower()))


def _pieces(sentence: str) -> list[str]:
    """A known sentence as :data:`BREAKS` would split it (``v. 2.0`` breaks inside)."""
    return [p for p in (normalised(x) for x in re.split(r"(?<=[.;:!?])\s+", sentence)) if p]


# What is licensed, and the words that lead from there to the licence.
SUBJECT = r"^(?:(?:.* )?(?:is|are) )?(?:licensed|released|distributed) under (?:the terms of )?"
KNOWN = {re.sub(SUBJECT, "licensed under ", "~".join(_pieces(text))): name for name, text in SENTENCES.items() if "<" not in text}
# Names may hold stops ("Example Inc."), which split the sentence.
PATTERNS = {r"\b[a-z0-9 ~]*?\b".join(map(normalised, re.split("<[a-z]+>", text.rstrip(".")))): name
            for name, text in SENTENCES.items() if "<" in text}


def sentence_ids(text: Column) -> Column:
    """The identifiers of the known sentences of a text, in their order, each as ``,id,``."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    hinted = lower.rlike("|".join(HINTS))
    sentences = F.transform(F.split(text, BREAKS, -1), lambda s: F.regexp_replace(F.trim(
        F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")), SUBJECT, "licensed under "))
    joined = F.concat(F.lit("~"), F.array_join(F.filter(sentences, lambda s: s != ""), "~~"), F.lit("~"))
    for known, name in sorted(KNOWN.items(), key=lambda pair: -len(pair[0])):
        joined = F.replace(joined, F.lit("~" + known.replace("~", "~~") + "~"), F.lit(f"<{name}>"))
    for pattern, name in PATTERNS.items():
        joined = F.regexp_replace(joined, f"~{pattern}~", f"<{name}>")
    ids = F.regexp_extract_all(joined, F.lit("<([a-z0-9-]+)>"), F.lit(1))
    marks = F.array_join(F.regexp_extract_all(text, F.lit(r"SPDX-License-Identifier:([^\n]*)"), F.lit(1)), " ")
    named = F.create_map(*[F.lit(x) for pair in MARKED.items() for x in pair])
    marked = F.array_compact(F.transform(F.split(marks, "[^A-Za-z0-9.+-]+"), lambda name: named[name]))
    ids = F.when(lower.contains("spdx-license-identifier"), F.concat(ids, marked)).otherwise(ids)
    return F.when(hinted, ids).otherwise(F.array().cast("array<string>"))


def _occurrence(wanted: tuple[str, ...]) -> str:
    """A pattern of the identifiers in their order; others may stand between, but not the first again."""
    between = f"((?:(?!,{wanted[0]},).)*?)"
    return between.join(f",{name}," for name in wanted)


def _is_part(short: tuple[str, ...], long: tuple[str, ...]) -> bool:
    rest = iter(long)
    return len(short) < len(long) and all(name in rest for name in short)


def licence_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``licences`` (distinct, in the order of the rules) and ``sentences`` (the
    identifiers found) for every document."""
    found = docs.select("doc_id", sentence_ids(F.col("text")).alias("sentences"))
    listed = F.concat(F.lit(","), F.array_join("sentences", ",,"), F.lit(","))
    named = found.select("doc_id", "sentences", listed.alias("listed"))
    matches, left = {}, F.col("listed")
    for licence, wanted in sorted(RULES, key=lambda rule: -len(rule[1])):
        pattern = _occurrence(wanted)
        matches[wanted] = F.when(left.rlike(pattern), licence)
        if any(_is_part(shorter, wanted) for _, shorter in RULES):
            # What belongs to the longer rule no longer counts for the shorter ones.
            left = F.regexp_replace(left, pattern, "".join(f"${i}" for i in range(1, len(wanted))))
    matches = [matches[wanted] for _, wanted in RULES]
    licences = F.when(F.size("sentences") > 0, F.array_distinct(F.array_compact(F.array(*matches)))) \
        .otherwise(F.array().cast("array<string>"))
    return named.select("doc_id", licences.alias("licences"), "sentences")
